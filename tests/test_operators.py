"""Hand-sized cases for each operator family, with inputs built in the test."""

import os
import re
import tempfile

import pytest
from pyspark.sql import functions as F

from frameops.functions.columns import format_g
from frameops.operators import distances as D
from frameops.operators import graph as G
from frameops.operators import spatial as S
from frameops.operators import text as T
from frameops.sources.lines import (
    latest_locations,
    parse_adjacency_lines,
    parse_edge_lines,
    parse_place_lines,
    parse_point_lines,
    parse_route_lines,
)
from frameops.sources.sinks import read_corpus_files


def lines_df(spark, lines):
    return spark.createDataFrame(list(enumerate(lines, start=1)), "line_id long, line string")


# ---------------------------------------------------------------- text


def test_keyword_counts_and_postings(spark):
    lines = spark.createDataFrame(
        [("a.txt", 1, "TCP UDP TCP"), ("a.txt", 2, "tcp TCP,"), ("b.txt", 1, "UDP\tUDP"),
         ("b.txt", 1, "UDP\tUDP"),  # a re-ingested copy of the line above
         ("b.txt", 2, None), ("b.txt", 3, " \f "), ("c d.txt", 1, "x\u000bTCP TCP")],
        "doc_id string, line_no long, line string",
    )
    keywords = spark.createDataFrame([("TCP",), ("UDP",), ("LAN",), ("TCP",), ("",), (None,)], "keyword string")
    kw = T.keyword_set(keywords.withColumn("list_id", F.lit(1)), 1)
    counts = {(r.keyword, r.doc_id): r.tf for r in T.keyword_counts(lines, kw).collect()}
    assert counts == {("TCP", "a.txt"): 2, ("UDP", "a.txt"): 1, ("UDP", "b.txt"): 2, ("TCP", "c d.txt"): 1}
    postings = T.keyword_postings(T.keyword_counts(lines, kw))
    out = {r.keyword: r.line for r in postings.select("keyword", T.posting_line(F.col("keyword"), F.col("postings")).alias("line")).collect()}
    assert out == {"TCP": "TCP\ta.txt 2 c d.txt 1 ", "UDP": "UDP\ta.txt 1 b.txt 2 "}


def test_few_tokens_but_keywords_become_rows(spark):
    from frameops.operators import text

    words = [f"word{n}" for n in range(20_000)]
    lines = spark.createDataFrame([("a", n, " ".join(words[n : n + 100])) for n in range(0, 20_000, 100)], "doc_id string, line_no long, line string")
    keywords = spark.createDataFrame([(word,) for word in words[::100]], "keyword string")
    may_be_keyword = text._may_be_keyword(keywords)
    tokens = text.tokenize(lines)
    assert tokens.join(keywords, tokens["token"] == keywords["keyword"]).where(~may_be_keyword(F.col("token"))).count() == 0
    assert tokens.where(may_be_keyword(F.col("token"))).count() < 800
    assert {(r.keyword, r.tf) for r in text.keyword_counts(lines, keywords).collect()} == {(word, 1) for word in words[::100]}


def test_tokenize_positions_and_separators(spark):
    lines = spark.createDataFrame([("f", 1, "  a\t\tb\r\nc\u000bd  "), ("f", 2, ""), ("f", 3, None)],
                                  "doc_id string, line_no long, line string")
    got = [(r.pos, r.token) for r in T.tokenize(lines).orderBy("line_no", "pos").collect()]
    assert got == [(1, "a"), (2, "b"), (3, "c\u000bd")]


def test_read_corpus_files_tags_lines_with_file_names(spark):
    folder = tempfile.mkdtemp(prefix="corpus-")
    with open(os.path.join(folder, "a b.txt"), "w") as f:
        f.write("TCP UDP TCP\ntcp TCP,\n")
    with open(os.path.join(folder, "b.txt"), "w") as f:
        f.write("UDP\tUDP\n")
    docs = read_corpus_files(spark, folder)
    kw = spark.createDataFrame([("TCP",), ("UDP",)], "keyword string")
    counts = {(r.keyword, r.doc_id): r.tf for r in T.keyword_counts(docs, kw).collect()}
    assert counts == {("TCP", "a b.txt"): 2, ("UDP", "a b.txt"): 1, ("UDP", "b.txt"): 2}


def test_keyword_file_stats_never_exceed_matches(spark):
    lines = spark.createDataFrame([("a", 1, "k k k"), ("b", 1, "k")], "doc_id string, line_no long, line string")
    kw = spark.createDataFrame([("k",)], "keyword string")
    row = T.keyword_file_stats(lines, kw).collect()[0]
    assert (row.matches, row.files) == (4, 2)


# ---------------------------------------------------------------- graph


def test_edge_parser_skips_blanks_and_rejects_bad_lines(spark):
    raw = lines_df(spark, ["1 2", "\t3\t4 9 ", "", None, "5", "6 x", "99999999999999999999 1", "+7 -8", "1.5 2"])
    parsed = parse_edge_lines(raw)
    assert sorted((r.u, r.v) for r in parsed.rows.collect()) == [(1, 2), (3, 4), (7, -8)]
    assert sorted(r.line_id for r in parsed.rejects.collect()) == [5, 6, 7, 9]


def test_triangles_fixture(spark):
    raw = lines_df(spark, ["1 2", "1 3", "1 4", "2 3", "2 4", "3 4", "4 5", "5 5"])
    rows = parse_edge_lines(raw).rows
    simple = G.simple_edges(rows)
    vertices = G.line_vertices(rows)
    assert G.orient_edges(simple).count() == 7
    assert G.descending_wedges(simple).count() == 7
    assert G.triangle_total(simple).collect()[0].triangles == 4
    apex = {r.vertex: r.triangles for r in G.triangles_by_apex(simple, vertices).collect()}
    assert apex == {1: 0, 2: 0, 3: 1, 4: 3, 5: 0}
    per = {r.vertex: r.triangles for r in G.triangles_per_vertex(simple, vertices).collect()}
    assert per == {1: 3, 2: 3, 3: 3, 4: 3, 5: 0}
    deg = {r.vertex: (r.degree, r.self_loop) for r in G.vertex_degrees(simple).collect()}
    assert deg[5] == (1, True) and deg[4] == (4, False)


def test_triangles_ignore_direction_and_repeats(spark):
    edges = ["1 2", "2 1", "1 3", "3 1", "1 4", "2 3", "3 2", "2 4", "3 4", "4 3", "4 5", "5 5", "1 2"]
    simple = G.simple_edges(parse_edge_lines(lines_df(spark, edges)).rows)
    assert G.triangle_total(simple).collect()[0].triangles == 4


ADJACENCY = ["a=b,4;c,1", "c=b,2;d,7;", "b=d,1", "e=a,1"]


def test_shortest_distances_fixture(spark):
    rows = parse_adjacency_lines(lines_df(spark, ADJACENCY)).rows
    dist = D.frontier_distances(spark, D.least_weight_edges(rows), ["a"])
    assert {r.vertex: r.distance for r in dist.collect()} == {"a": 0, "c": 1, "b": 3, "d": 4}


def test_negative_cycle_raises(spark):
    rows = parse_adjacency_lines(lines_df(spark, ADJACENCY + ["d=a,-10"])).rows
    with pytest.raises(D.NegativeCycleError):
        D.frontier_distances(spark, D.least_weight_edges(rows), ["a"]).collect()


def test_relax_frontier_rounds(spark):
    rows = parse_adjacency_lines(lines_df(spark, ADJACENCY)).rows
    one = D.frontier_distances(spark, D.least_weight_edges(rows), ["a"], rounds=1)
    assert {r.vertex: (r.distance, r.active) for r in one.collect()} == {
        "a": (0, False), "b": (4, True), "c": (1, True)}
    two = D.frontier_distances(spark, D.least_weight_edges(rows), ["a"], rounds=2)
    assert {r.vertex: (r.distance, r.active) for r in two.collect()} == {
        "a": (0, False), "b": (3, True), "c": (1, False), "d": (5, True)}


def test_adjacency_parser_rules(spark):
    raw = lines_df(spark, [" v = x , 3 ; y,4 ;", "w=", "no separator", "=x,1", "z=x,one", "q=x,1,2", "", "  "])
    parsed = parse_adjacency_lines(raw)
    rows = sorted((r.src, r.dst, r.weight) for r in parsed.rows.collect() if r.dst is not None)
    assert rows == [("v", "x", 3), ("v", "y", 4)]
    assert sorted(r.src for r in parsed.rows.collect()) == ["v", "v", "w"]
    assert sorted(r.line_id for r in parsed.rejects.collect()) == [3, 4, 5, 6]


# ---------------------------------------------------------------- spatial


def points(spark, coords):
    return spark.createDataFrame([(i, x, y) for i, (x, y) in enumerate(coords, start=1)], "id long, x long, y long")


@pytest.mark.parametrize(
    "coords,d2",
    [
        ([(0, 0), (3, 4), (10, 10), (-20, 5)], 25),
        ([(0, 0), (10, 0), (20, 0), (21, 0), (60, 0), (100, 0)], 1),
        ([(0, 0), (7, 0), (20, 20), (26, 24)], 49),
        ([(1, 1), (1, 1), (5, 5)], 0),
    ],
)
def test_closest_pair_fixture(spark, coords, d2):
    got = S.closest_pairs(spark, points(spark, coords)).collect()
    assert len(got) == 1 and got[0].d2 == d2


def test_closest_pair_needs_two_points(spark):
    assert S.closest_pairs(spark, points(spark, [(1, 1)])).count() == 0


def test_pairs_within_radius(spark):
    pts = points(spark, [(0, 0), (3, 4), (10, 10), (-20, 5)])
    assert S.pairs_within(pts, 5).count() == 1
    assert S.pairs_within(pts, 4).count() == 0
    assert S.pairs_within(points(spark, [(1, 1), (1, 1), (5, 5)]), 0).count() == 1


def test_neighbor_and_shared_cells(spark):
    pts = points(spark, [(0, 0), (2, 0)])
    cells = S.neighbor_cells(pts, "moore", bounds=(2, 2))
    assert cells.count() == 6
    shared = {(r.cx, r.cy): r.ids for r in S.shared_cells(pts, bounds=(2, 2)).collect()}
    assert shared == {(1, 0): [1, 2], (1, 1): [1, 2]}
    # (0,0) reaches (1,0) and (0,1); (2,0) reaches (1,0) and (2,1)
    assert S.neighbor_cells(pts, "von_neumann", bounds=(2, 2)).count() == 4


def test_stripes_split_coincident_points_by_id(spark):
    pts = points(spark, [(5, 5), (5, 5), (1, 0), (9, 9), (5, 5)])
    got = {r.id: r.stripe for r in S.x_stripes(spark, pts, 2).collect()}
    assert got == {3: 0, 1: 0, 2: 1, 5: 1, 4: 2}


def test_point_parser(spark):
    raw = spark.createDataFrame(
        [(1, "z", " 3 , -4 "), (2, "Z ", "1;2"), (3, None, "1.5,2"), (4, "z", None), (5, "z", "1,2,3")],
        "line_id long, zone string, line string")
    parsed = parse_point_lines(raw, zone=True)
    assert [(r.id, r.zone, r.x, r.y) for r in parsed.rows.collect()] == [(1, "z", 3, -4)]
    assert sorted(r.line_id for r in parsed.rejects.collect()) == [2, 3, 5]


def test_a_point_looks_for_neighbours_only_in_cells_that_its_bound_reaches(spark):
    points = spark.createDataFrame([(1, 8, 8, 9), (2, 1, 8, 4), (3, 1, -2, 8), (4, 15, 0, 256)], "id long, x long, y long, bound long")
    reached = S._reached_cells(points, 4).groupBy("id").agg(F.sort_array(F.collect_list(F.array("cx", "cy"))).alias("cells"))
    assert {row.id: row.cells for row in reached.collect()} == {
        1: [[0, 0]], 2: [[-1, 0], [0, 0]], 3: [[-1, -1], [-1, 0], [0, -1], [0, 0]],
        4: [[-1, 0], [0, -1], [0, 0], [0, 1], [1, -1], [1, 0]],
    }


def test_nearest_neighbors_run_as_many_queries_however_many_scales_the_points_have(spark, event_log):
    (log,) = event_log.iterdir()

    def queries_run(xs):
        before = log.stat().st_size
        points = spark.createDataFrame([(n, x, 0) for n, x in enumerate(xs)], "id long, x long, y long")
        near = {row.id: row.near_id for row in S.nearest_neighbors(spark, points).collect()}
        assert near == {n: max(n - 1, 0) or int(n == 0) for n in range(len(xs))}
        with log.open() as events:
            events.seek(before)
            return sum("SparkListenerSQLExecutionStart" in line for line in events)

    assert queries_run([4**n for n in range(16)]) == queries_run([n * n for n in range(16)])


def test_nearest_neighbors_of_odd_rows(spark):
    rows = [
        (1, None, 5), (2, 5, None), (3, None, None), (None, 0, 0), (4, 3, 4), (5, 100, 100), (5, 100, 101),
        (6, 7, 7), (6, 7, 7), (7, -9, 0), (8, -9, 0), (9, -9, 0), (10, 2**63 - 1, 0),
    ]
    found = S.nearest_neighbors(spark, spark.createDataFrame(rows, "id long, x long, y long")).collect()
    assert sorted(((r.id, r.x, r.y, r.near_id, r.d2) for r in found), key=str) == sorted([
        (None, 0, 0, 4, 25), (4, 3, 4, None, 25), (5, 100, 100, 5, 1), (5, 100, 101, 5, 1),
        (7, -9, 0, 8, 0), (8, -9, 0, 7, 0), (9, -9, 0, 7, 0),
    ], key=str)


# ---------------------------------------------------------------- routes


def route_inputs(spark, rows):
    locs = spark.createDataFrame([("A", 3, 4), ("B", 6, 8), ("C", 6, 0)], "loc_id string, x long, y long")
    raw = spark.createDataFrame(rows, "route_id long, batch int, line string")
    return parse_route_lines(raw), locs


def test_locations_latest_line_holds(spark):
    raw = lines_df(spark, ["name\tx\ty", "A\t1\t2", "B  5  6", "A 7 8", "C\tn/a\t1", ""])
    parsed = parse_place_lines(raw)
    locs = {r.loc_id: (r.x, r.y) for r in latest_locations(parsed.rows).collect()}
    assert locs == {"A": (7, 8), "B": (5, 6)}
    assert sorted(r.line_id for r in parsed.rejects.collect()) == [1, 5]


def test_only_heavy_keys_are_salted(spark):
    from frameops.operators.joins import HOT_KEY_FACTOR, hot_keys, with_salts

    # one key holds a third of the rows, the rest are spread over many keys
    rows = [("hot", i) for i in range(3000)] + [(f"k{i % 600}", i) for i in range(6000)]
    df = spark.createDataFrame(rows, "key string, v long")
    hot = hot_keys(df, "key", parts=8)
    chunk = -(-9000 // (8 * HOT_KEY_FACTOR))
    assert [tuple(r) for r in hot.collect()] == [("hot", -(-3000 // chunk))]
    salted = with_salts(df, "key", hot).select("key", F.pmod(F.xxhash64("v"), "salts").alias("salt"))
    per_salt = salted.where("key = 'hot'").groupBy("salt").count().collect()
    assert len(per_salt) == -(-3000 // chunk)
    assert max(r["count"] for r in per_salt) <= 2 * chunk
    assert salted.where("key <> 'hot'").where("salt <> 0").count() == 0


# ---------------------------------------------------------------- grid


def cells_df(spark, rows):
    return spark.createDataFrame(rows, "layer string, t long, i int, j int, value double, recorded_at timestamp")


def test_format_g_like_c(spark):
    values = [5.0, 0.0, 12.595, 1234567.0, 0.0001234, 123456.0, 1e-5, -2.5, 100.0, 999999.5]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    got = [r.s for r in df.select(format_g(F.col("v")).alias("s")).collect()]
    assert got == ["5", "0", "12.595", "1.23457e+06", "0.0001234", "123456", "1e-05", "-2.5", "100", "1e+06"]


def test_zone_less_timestamps_read_as_utc_instants_in_any_session_zone(spark):
    import datetime

    from frameops.sources.tables import with_utc_instants

    df = spark.createDataFrame(
        [(datetime.datetime(2026, 3, 29, 1, 30, 0, 5),)], "ts timestamp_ntz"
    )
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        micros = set()
        for zone in ("UTC", "America/Los_Angeles", "Asia/Kolkata"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            converted = with_utc_instants(df)
            assert converted.schema["ts"].dataType.simpleString() == "timestamp"
            micros.add(converted.select(F.unix_micros("ts")).first()[0])
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    expected = int((datetime.datetime(2026, 3, 29, 1, 30, 0, 5) - datetime.datetime(1970, 1, 1)).total_seconds() * 1_000_000)
    assert micros == {expected}
