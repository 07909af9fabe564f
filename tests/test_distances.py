"""Shortest distances: how much a search reads and reaches, and weights at the ends of 64 bits."""

import json
import random

from frameops.operators import distances as D

EDGES = "src string, dst string, weight long"


def rows_read(log, begin):
    """Rows that tasks read from files or caches since byte ``begin`` of the event log."""
    with log.open() as events:
        events.seek(begin)
        tasks = [json.loads(line) for line in events if '"Event":"SparkListenerTaskEnd"' in line and line.endswith("\n")]
    return sum(task["Task Metrics"]["Input Metrics"]["Records Read"] for task in tasks if task.get("Task Metrics"))


def test_rounds_of_one_vertex_do_not_read_all_distances(spark, event_log):
    leaves, links = 400_000, 12
    star = spark.range(leaves).selectExpr("'hub' as src", "concat('leaf', id) as dst", "1L as weight")
    chain = spark.range(links).selectExpr("if(id = 0, 'leaf0', concat('link', id)) as src", "concat('link', id + 1) as dst", "1L as weight")
    (log,) = event_log.iterdir()
    begin = log.stat().st_size
    found = D.frontier_distances(spark, star.union(chain), ["hub"])
    # Set-up and the first round read every vertex a few times, the other rounds hardly any.
    assert rows_read(log, begin) < 9 * leaves
    assert found.where(f"vertex = 'link{links}'").first()["distance"] == links + 1
    assert found.count() == leaves + links + 1


def test_several_sources_follow_each_edge_together(spark, event_log):
    leaves, starts = 60_000, [f"start{i}" for i in range(8)]
    ways = spark.range(len(starts)).selectExpr("concat('start', id) as src", "'hub' as dst", "id as weight")
    edges = ways.union(spark.range(leaves).selectExpr("'hub' as src", "concat('leaf', id) as dst", "1L as weight"))
    (log,) = event_log.iterdir()
    read = []
    for sources in (starts[:1], starts):
        begin = log.stat().st_size
        found = D.frontier_distances(spark, edges, sources, parents=False)
        read.append(rows_read(log, begin))
        assert found.where("vertex = 'leaf7' AND distance = substr(source, 6) + 1").count() == len(sources)
        assert found.count() == len(sources) * (leaves + 2)
    assert read[1] < 1.5 * read[0]


def test_more_sources_than_share_a_row(spark):
    n = D.STARTS_PER_ROW + 2
    ways = [(f"v{i}", "middle", i + 1) for i in range(n)] + [("middle", "end", 1)]
    found = D.frontier_distances(spark, spark.createDataFrame(ways, EDGES), [f"v{i}" for i in range(n)]).collect()
    want = [(f"v{i}", *at) for i in range(n) for at in ((f"v{i}", 0, None), ("middle", i + 1, f"v{i}"), ("end", i + 2, "middle"))]
    assert sorted((r.source, r.vertex, r.distance, r.parent or "") for r in found) == sorted((*w[:3], w[3] or "") for w in want)


def test_a_target_is_found_without_reaching_most_vertices(spark):
    side = 14
    at = lambda x, y: f"{x},{y}"
    rng = random.Random(4)
    streets = [(at(x, y), at(x + dx, y + dy), rng.randint(1, 3))
               for x in range(side) for y in range(side) for dx, dy in ((0, 1), (1, 0), (0, -1), (-1, 0))
               if 0 <= x + dx < side and 0 <= y + dy < side]
    frame = spark.createDataFrame(streets, EDGES)
    distance, _, ahead, back = D._searches_that_meet(frame, at(5, 5), at(7, 6))
    whole = D.frontier_distances(spark, frame, [at(5, 5)])
    assert distance == whole.where(f"vertex = '{at(7, 6)}'").first()["distance"]
    assert ahead.distances().count() + back.distances().count() < whole.count() / 3


def test_weights_at_the_ends_of_64_bits(spark):
    most = (1 << 63) - 1
    far = spark.createDataFrame([("a", "b", most), ("b", "c", 5), ("a", "d", 1), ("d", "c", 1), ("b", "e", 1)], EDGES)
    assert {r.vertex: r.distance for r in D.frontier_distances(spark, far, ["a"]).collect()} == {"a": 0, "b": most, "c": 2, "d": 1}
    assert D.least_distance(spark, far, "a", "c").first()["distance"] == 2
    assert D.least_distance(spark, far, "a", "b").first()["distance"] == most
    assert D.least_distance(spark, far, "a", "e").first()["distance"] is None
    # a path that leaves the range and comes back into it
    back = spark.createDataFrame([("a", "b", most), ("b", "c", 5), ("c", "d", -10)], EDGES)
    assert {r.vertex: r.distance for r in D.frontier_distances(spark, back, ["a"]).collect()} == {"a": 0, "b": most, "d": most - 5}
