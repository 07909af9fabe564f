"""Property tests: operators against brute-force answers on generated small inputs,
including repeated rows, both edge directions, self-loops and coincident points."""

import heapq
import itertools
import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from frameops.operators import distances as D
from frameops.operators import graph as G
from frameops.operators import spatial as S

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
# For operators that run many Spark jobs.
FEW = settings(SETTINGS, max_examples=4)


def dijkstra(edges, source):
    best = {}
    for u, v, w in edges:
        best[(u, v)] = min(w, best.get((u, v), w))
    out = {}
    for (u, v), w in best.items():
        out.setdefault(u, []).append((v, w))
    dist = {source: 0}
    heap = [(0, source)]
    while heap:
        d, u = heapq.heappop(heap)
        if d > dist[u]:
            continue
        for v, w in out.get(u, []):
            if v not in dist or d + w < dist[v]:
                dist[v] = d + w
                heapq.heappush(heap, (d + w, v))
    return dist


names = st.sampled_from([f"v{k}" for k in range(8)])
weighted = st.lists(st.tuples(names, names, st.integers(0, 20)), min_size=1, max_size=30)


@SETTINGS
@given(edges=weighted, extra_sources=st.lists(names, max_size=2))
def test_frontier_distances_equal_dijkstra(spark, edges, extra_sources):
    sources = sorted({"v0", *extra_sources})
    df = spark.createDataFrame(edges, "src string, dst string, weight long")
    got = {(r.source, r.vertex): r.distance for r in D.frontier_distances(spark, D.least_weight_edges(df), sources).collect()}
    want = {(s, v): d for s in sources for v, d in dijkstra(edges, s).items()}
    assert got == want


@FEW
@given(edges=weighted, target=names)
def test_two_searches_meet_on_a_least_path(spark, edges, target):
    df = D.least_weight_edges(spark.createDataFrame(edges, "src string, dst string, weight long"))
    want = dijkstra(edges, "v0").get(target)
    assert tuple(D.least_distance(spark, df, "v0", target).first()) == ("v0", target, want)
    path = sorted(tuple(r) for r in D.least_path(spark, df, "v0", target).collect())
    assert bool(path) == (want is not None)
    if path:
        assert path[0] == (0, "v0", 0) and path[-1] == (len(path) - 1, target, want) and len({p[1] for p in path}) == len(path)
        least = {(u, v): min(w for a, b, w in edges if (a, b) == (u, v)) for u, v, _ in edges}
        assert all(least[a[1], b[1]] == b[2] - a[2] for a, b in zip(path, path[1:]))


ids = st.integers(1, 9)
undirected = st.lists(st.tuples(ids, ids), max_size=30)


def brute_triangles(edges):
    simple = {(min(u, v), max(u, v)) for u, v in edges if u != v}
    vertices = sorted({x for e in simple for x in e})
    tri = [t for t in itertools.combinations(vertices, 3)
           if (t[0], t[1]) in simple and (t[0], t[2]) in simple and (t[1], t[2]) in simple]
    return tri, {x for e in edges for x in e}


@SETTINGS
@given(edges=undirected)
def test_triangles_equal_brute_force(spark, edges):
    uv = spark.createDataFrame(edges, "u long, v long")
    simple = G.simple_edges(uv)
    tri, vertices = brute_triangles(edges)
    assert G.triangle_total(simple).first().triangles == len(tri)
    per = {r.vertex: r.triangles for r in G.triangles_per_vertex(simple, G.line_vertices(uv)).collect()}
    assert per == {v: sum(v in t for t in tri) for v in vertices}
    assert sorted(tuple(r) for r in G.triangle_listing(simple).collect()) == sorted((c, b, a) for a, b, c in tri)
    apex = {r.vertex: r.triangles for r in G.triangles_by_apex(simple, G.line_vertices(uv)).collect()}
    assert apex == {v: sum(max(t) == v for t in tri) for v in vertices}


coords = st.integers(-1_000_000_000, 1_000_000_000)
clustered = st.one_of(coords, st.integers(-5, 5))
point_lists = st.lists(st.tuples(clustered, clustered), max_size=25)


def brute_closest(points):
    best = None
    for (i, p), (j, q) in itertools.combinations(enumerate(points, start=1), 2):
        a, b = sorted([(p[0], p[1], i), (q[0], q[1], j)])
        d2 = (a[0] - b[0]) ** 2 + (a[1] - b[1]) ** 2
        key = (d2, a[0], a[1], b[0], b[1], a[2], b[2])
        best = key if best is None or key < best else best
    return best


@SETTINGS
@given(points=point_lists)
def test_closest_pair_equals_brute_force(spark, points):
    df = spark.createDataFrame([(i, x, y) for i, (x, y) in enumerate(points, start=1)], "id long, x long, y long")
    rows = S.closest_pairs(spark, df).collect()
    want = brute_closest(points)
    if want is None:
        assert rows == []
        return
    r = rows[0]
    assert (r.d2, r.x_a, r.y_a, r.x_b, r.y_b, r.id_a, r.id_b) == want
    assert math.isclose(r.distance, math.sqrt(want[0]))


@SETTINGS
@given(points=point_lists, radius=st.integers(0, 12))
def test_pairs_within_equal_brute_force(spark, points, radius):
    df = spark.createDataFrame([(i, x, y) for i, (x, y) in enumerate(points, start=1)], "id long, x long, y long")
    got = sorted((r.id_a, r.id_b) for r in S.pairs_within(df, radius).collect())
    want = []
    for (i, p), (j, q) in itertools.combinations(enumerate(points, start=1), 2):
        if (p[0] - q[0]) ** 2 + (p[1] - q[1]) ** 2 <= radius * radius:
            a, b = sorted([(p[0], p[1], i), (q[0], q[1], j)])
            want.append((a[2], b[2]))
    assert got == sorted(want)


@FEW
@given(edges=undirected, least=st.integers(1, 2))
def test_dense_communities_equal_peeling_one_edge_at_a_time(spark, edges, least):
    kept = {(min(u, v), max(u, v)) for u, v in edges if u != v}
    joined = lambda u, v: (min(u, v), max(u, v)) in kept
    while short := [e for e in kept if sum(joined(e[0], w) and joined(e[1], w) for w in range(1, 10)) < least]:
        kept.remove(short[0])
    group = {v: v for e in kept for v in e}
    for _ in group:
        for u, v in kept:
            group[u] = group[v] = min(group[u], group[v])
    want = {(v, c, list(group.values()).count(c)) for v, c in group.items()}
    simple = G.simple_edges(spark.createDataFrame(edges, "u long, v long"))
    assert {tuple(r) for r in G.communities(G.dense_edges(simple, least)).collect()} == want


# Few places for many points, dense spots, and points so far apart that no squared distance fits 64 bits.
spots = st.one_of(st.integers(0, 2), st.integers(-40, 40), st.sampled_from([-(2**63), 2**33, 2**62, 2**62 + 3]))
scattered = st.lists(st.tuples(spots, spots), max_size=25)


def ordered_pairs(places):
    """All pairs that count, as ``(d2, a, b)`` of points ``(x, y, id)``, in order."""
    points = sorted((x, y, n) for n, (x, y) in enumerate(places))
    pairs = [((a[0] - b[0]) ** 2 + (a[1] - b[1]) ** 2, a, b) for a, b in itertools.combinations(points, 2)]
    return sorted((d2, a[:2], b[:2], a[2], b[2]) for d2, a, b in pairs if d2 < 2**63)


@FEW
@given(places=scattered, k=st.sampled_from([1, 4, 30, 400]))
def test_k_closest_pairs_equal_brute_force(spark, places, k):
    frame = spark.createDataFrame([(n, x, y) for n, (x, y) in enumerate(places)], "id long, x long, y long")
    rows = sorted(S.k_closest_pairs(spark, frame, k).collect())
    assert [r["rank"] for r in rows] == list(range(1, len(rows) + 1))
    got = [(r.d2, (r.x_a, r.y_a), (r.x_b, r.y_b), r.id_a, r.id_b) for r in rows]
    assert got == ordered_pairs(places)[:k]


@FEW
@given(places=scattered)
def test_nearest_neighbors_equal_brute_force(spark, places):
    frame = spark.createDataFrame([(n, x, y) for n, (x, y) in enumerate(places)], "id long, x long, y long")
    want = {}
    for d2, a, b, id_a, id_b in ordered_pairs(places):
        for at, near in ((id_a, (d2, *b, id_b)), (id_b, (d2, *a, id_a))):
            want[at] = min(near, want.get(at, near))
    rows = S.nearest_neighbors(spark, frame).collect()
    assert len(rows) == len(want)
    assert {r.id: (r.d2, r.near_x, r.near_y, r.near_id) for r in rows} == want
