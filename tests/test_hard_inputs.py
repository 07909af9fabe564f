"""Inputs that are easy to get wrong: negative cycles, huge coordinates, hubs, empty and clean tables."""

import os
import random

import pytest
from pyspark.sql import functions as F
from frameops.operators import distances as D
from frameops.operators import graph as G
from frameops.operators import spatial as S
from frameops.operators import text as T
from frameops.plans import  text
from frameops.sources.files import read_routes
from frameops.sources.sinks import read_corpus_files

EDGES = "src string, dst string, weight long"


def test_negative_cycle_is_found_early_beside_many_vertices(spark):
    chain = [(f"v{n}", f"v{n + 1}", 1) for n in range(3000)] + [("v0", "a", 1), ("a", "b", -3), ("b", "a", 2)]
    with pytest.raises(D.NegativeCycleError, match="after (8|16|32) rounds"):
        D.frontier_distances(spark, spark.createDataFrame(chain, EDGES), ["v0"])


def test_path_follows_edges_and_adds_up(spark, monkeypatch):
    monkeypatch.setattr(D, "MERGE_RUNS", 3)
    rng = random.Random(8)
    edges = {(f"n{a}", f"n{rng.randrange(a + 1, min(a + 4, 31))}"): rng.choice([-1, 0, 2, 5]) for a in range(30) for _ in range(3)}
    frame = spark.createDataFrame([(a, b, w) for (a, b), w in edges.items()], EDGES)
    best = {"n0": 0}
    for n in range(30):
        for (a, b), w in edges.items():
            if a == f"n{n}" and a in best:
                best[b] = min(best.get(b, best[a] + w), best[a] + w)
    distances = D.frontier_distances(spark, frame, ["n0"])
    assert {r.vertex: r.distance for r in distances.collect()} == best
    path = sorted(tuple(r) for r in D.path_to(distances, "n30").collect())
    assert path[0] == (0, "n0", 0) and path[-1][1:] == ("n30", best["n30"]) and [p[0] for p in path] == list(range(len(path)))
    assert all(edges[a[1], b[1]] == b[2] - a[2] for a, b in zip(path, path[1:]))
    assert D.path_to(distances, "n0").count() == 1 and D.path_to(distances, "elsewhere").count() == 0


def test_points_near_the_ends_of_64_bits(spark):
    far = (1 << 63) - 1
    points = [(1, 1 << 60, 5), (2, (1 << 60) + 1, 6), (3, -far, -far), (4, far, far), (5, far - 3, far), (6, (1 << 60) + 40, 5)]
    frame = spark.createDataFrame(points, "id long, x long, y long")
    assert {(r.id_a, r.id_b, r.d2) for r in S.pairs_within(frame, 3).collect()} == {(1, 2, 2), (5, 4, 9)}
    assert [(r.id_a, r.id_b) for r in S.closest_pairs(spark, frame).collect()] == [(1, 2)]
    grouped = S.closest_pairs(spark, frame.withColumn("zone", F.col("id") > 3), ["zone"]).collect()
    assert {(r.zone, r.id_a, r.id_b) for r in grouped} == {(False, 1, 2), (True, 5, 4)}
    assert S.closest_pairs(spark, frame.where("id in (3, 4)")).collect() == []


def test_cells_at_the_ends_of_64_bits(spark):
    most = (1 << 63) - 1
    points = spark.createDataFrame([(1, most, most), (2, most - 1, most), (3, -most - 1, 0)], "id long, x long, y long")
    cells = {(r.id, r.cx, r.cy) for r in S.neighbor_cells(points).collect()}
    assert {c for c in cells if c[0] == 1} == {(1, most, most - 1), (1, most - 1, most), (1, most - 1, most - 1)}
    assert {tuple(r.ids) for r in S.shared_cells(points).collect()} == {(1, 2)}


def test_plus_signs_and_one_character_stops(spark, tmp_path):
    (tmp_path / "a+b c%.txt").write_text("one line\n")
    assert [r.doc_id for r in read_corpus_files(spark, str(tmp_path)).collect()] == ["a+b c%.txt"]
    (tmp_path / "routes").mkdir()
    (tmp_path / "routes" / "r").write_text("ABC\n\nZ9\n")
    stops = [r.stops for r in read_routes(spark, str(tmp_path / "routes"), one_character_stops=True).collect()]
    assert stops == [["A", "B", "C"], [], ["Z", "9"]]


def test_lines_of_a_large_corpus_are_dealt_to_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(T, "TASK_LINES", 10)
    lines = spark.range(100).selectExpr("concat('file ', id % 7) as doc_id", "cast(id as int) as line_no", "'a b' as line")
    once = T.distinct_lines(lines.union(lines))
    assert once.count() == 100 and once.rdd.getNumPartitions() == 20
