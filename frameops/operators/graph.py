"""Undirected graph operators: edge sets, triangles, and communities.

Undirected graphs arrive as ``(u, v)`` rows and are reduced to a *simple*
edge set ``(lo, hi)`` with ``lo <= hi``: direction and repeats collapse, and a
self-loop is kept as ``lo == hi`` only where an operator needs to know of it.

Scaling notes:

* Triangle counting orients every edge from the endpoint of lower
  ``(degree, id)`` rank to the higher one. Each vertex then has at most
  ``O(sqrt(m))`` out-neighbours, so hubs do not blow up the work, and every
  triangle is found exactly once as the intersection of two sorted
  out-neighbour arrays. Those travel with the edges, at most ``O(m^1.5)`` ids in
  all; wedges are never materialised as rows.
* ``adjacency_lists`` builds one array per vertex whose length is its degree;
  ``symmetrize`` is the unbounded form of the same data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from frameops.session import stored


def simple_edges(uv: DataFrame) -> DataFrame:
    """``(u, v)`` -> distinct ``(lo, hi)`` with ``lo <= hi``; self-loops stay as ``lo == hi``."""
    return uv.select(F.least("u", "v").alias("lo"), F.greatest("u", "v").alias("hi")).distinct()


def line_vertices(uv: DataFrame) -> DataFrame:
    """Every vertex named by a kept edge line, self-loop-only vertices included: ``(vertex)``."""
    return uv.select(F.explode(F.array("u", "v")).alias("vertex")).distinct()


def symmetrize(simple: DataFrame) -> DataFrame:
    """Each edge in both directions once: ``(src, dst)``; a self-loop appears once."""
    return simple.select(
        F.inline(
            F.when(F.col("lo") == F.col("hi"), F.array(F.struct(F.col("lo").alias("src"), F.col("hi").alias("dst"))))
            .otherwise(
                F.array(
                    F.struct(F.col("lo").alias("src"), F.col("hi").alias("dst")),
                    F.struct(F.col("hi").alias("src"), F.col("lo").alias("dst")),
                )
            )
        )
    )


def adjacency_lists(simple: DataFrame) -> DataFrame:
    """``(vertex, neighbors)`` with neighbours distinct and ascending; a self-loop lists itself."""
    return (
        symmetrize(simple)
        .groupBy(F.col("src").alias("vertex"))
        .agg(F.array_sort(F.collect_list("dst")).alias("neighbors"))
    )


def orient_edges(simple: DataFrame) -> DataFrame:
    """Each non-loop edge once, from the higher id to the lower: ``(hi, lo)``."""
    return simple.where(F.col("lo") != F.col("hi")).select("hi", "lo")


def vertex_degrees(simple: DataFrame) -> DataFrame:
    """``(vertex, degree, self_loop)``: distinct other neighbours, and whether a loop exists."""
    ends = simple.select(
        F.inline(
            F.when(
                F.col("lo") == F.col("hi"),
                F.array(F.struct(F.col("lo").alias("vertex"), F.lit(0).alias("d"), F.lit(True).alias("loop"))),
            ).otherwise(
                F.array(
                    F.struct(F.col("lo").alias("vertex"), F.lit(1).alias("d"), F.lit(False).alias("loop")),
                    F.struct(F.col("hi").alias("vertex"), F.lit(1).alias("d"), F.lit(False).alias("loop")),
                )
            )
        )
    )
    return ends.groupBy("vertex").agg(
        F.sum("d").cast("bigint").alias("degree"), F.max("loop").alias("self_loop")
    )


def descending_wedges(simple: DataFrame) -> DataFrame:
    """All paths ``a - b - c`` with ``a > b > c``: ``(a, b, c)``, each once."""
    oriented = orient_edges(simple)
    upper = oriented.select(F.col("hi").alias("a"), F.col("lo").alias("b"))
    lower = oriented.select(F.col("hi").alias("b"), F.col("lo").alias("c"))
    return upper.join(lower, "b").select("a", "b", "c")


def rank_oriented(simple: DataFrame) -> DataFrame:
    """Non-loop edges oriented from lower ``(degree, id)`` rank to higher: ``(src, dst)``."""
    edges = stored(simple.where(F.col("lo") != F.col("hi")), "edges")
    deg = (
        edges.select(F.explode(F.array("lo", "hi")).alias("vertex"))
        .groupBy("vertex")
        .agg(F.count(F.lit(1)).alias("deg"))
    )
    # Stored, here and below, so that the joins can split a hub's edges.
    deg = stored(deg, "degrees")
    with_deg = edges.join(
        deg.select(F.col("vertex").alias("lo"), F.col("deg").alias("deg_lo")), "lo"
    ).join(deg.select(F.col("vertex").alias("hi"), F.col("deg").alias("deg_hi")), "hi")
    lo_first = (F.col("deg_lo") < F.col("deg_hi")) | (
        (F.col("deg_lo") == F.col("deg_hi")) & (F.col("lo") < F.col("hi"))
    )
    return with_deg.select(
        F.when(lo_first, F.col("lo")).otherwise(F.col("hi")).alias("src"),
        F.when(lo_first, F.col("hi")).otherwise(F.col("lo")).alias("dst"),
    )


def closing_vertices(simple: DataFrame) -> DataFrame:
    """``(src, dst, common)``: for each rank-oriented edge, the vertices closing a triangle on it.

    Every triangle appears exactly once, at its two lowest-ranked vertices.
    """
    oriented = stored(rank_oriented(simple), "oriented-edges")
    out = stored(oriented.groupBy("src").agg(F.array_sort(F.collect_list("dst")).alias("out")), "out-neighbours")
    joined = oriented.join(out.select("src", F.col("out").alias("out_src")), "src").join(
        out.select(F.col("src").alias("dst"), F.col("out").alias("out_dst")), "dst"
    )
    return joined.select("src", "dst", F.array_intersect("out_src", "out_dst").alias("common"))


def triangle_total(simple: DataFrame) -> DataFrame:
    """One row ``(triangles)``: the number of triangles of the simple graph, 0 if none."""
    return closing_vertices(simple).agg(
        F.coalesce(F.sum(F.size("common")), F.lit(0)).cast("bigint").alias("triangles")
    )


def _triangle_rows(simple: DataFrame) -> DataFrame:
    return closing_vertices(simple).select("src", "dst", F.explode("common").alias("w"))


def triangle_listing(simple: DataFrame) -> DataFrame:
    """Every triangle once, as ``(a, b, c)`` with ``a > b > c``.

    Each triangle is found once, at its two lowest-ranked vertices, so the
    listing is as skew-safe as the count; it is the unbounded form of the
    per-vertex counts.
    """
    ordered = _triangle_rows(simple).select(F.array_sort(F.array("src", "dst", "w")).alias("t"))
    return ordered.select(F.col("t")[2].alias("a"), F.col("t")[1].alias("b"), F.col("t")[0].alias("c"))


def triangles_per_vertex(simple: DataFrame, vertices: DataFrame) -> DataFrame:
    """``(vertex, triangles)``: triangles containing each vertex, 0 included."""
    closing = closing_vertices(simple).where(F.size("common") > 0)
    # One pass credits both ends of the edge with every triangle on it, and each
    # closing vertex with one.
    n = F.size("common").cast("bigint")
    credits = closing.select(
        F.inline(
            F.concat(
                F.array(
                    F.struct(F.col("src").alias("vertex"), n.alias("n")),
                    F.struct(F.col("dst").alias("vertex"), n.alias("n")),
                ),
                F.transform("common", lambda w: F.struct(w.alias("vertex"), F.lit(1).cast("bigint").alias("n"))),
            )
        )
    )
    counts = credits.groupBy("vertex").agg(F.sum("n").alias("triangles"))
    return vertices.join(counts, "vertex", "left").select(
        "vertex", F.coalesce("triangles", F.lit(0)).cast("bigint").alias("triangles")
    )


def triangles_by_apex(simple: DataFrame, vertices: DataFrame) -> DataFrame:
    """``(vertex, triangles)``: each triangle credited only to its greatest vertex id."""
    apex = _triangle_rows(simple).select(F.greatest("src", "dst", "w").alias("vertex"))
    counts = apex.groupBy("vertex").agg(F.count(F.lit(1)).alias("triangles"))
    return vertices.join(counts, "vertex", "left").select(
        "vertex", F.coalesce("triangles", F.lit(0)).cast("bigint").alias("triangles")
    )


def dense_edges(simple: DataFrame, least: int = 2) -> DataFrame:
    """``(lo, hi)``: the largest set of edges that each lie in ``least`` or more triangles of that set.

    Triangles are listed once. Every round drops those on an edge that is in
    too few, which can leave other edges short, until none is.
    """
    if least < 1:
        raise ValueError("least must be at least 1")
    triangles = stored(triangle_listing(simple), "triangles")
    sides = [("c", "b"), ("c", "a"), ("b", "a")]
    while True:
        edges = triangles.select(
            F.inline(F.array(*[F.struct(F.col(lo).alias("lo"), F.col(hi).alias("hi")) for lo, hi in sides]))
        )
        counts = stored(edges.groupBy("lo", "hi").agg(F.count(F.lit(1)).alias("n")), "triangles-per-edge")
        short = counts.where(F.col("n") < least)
        if short.isEmpty():
            return counts.select("lo", "hi")
        for lo, hi in sides:
            dropped = short.select(F.col("lo").alias(lo), F.col("hi").alias(hi))
            triangles = triangles.join(dropped, [lo, hi], "left_anti")
        triangles = stored(triangles, "triangles")


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of the links ``(a, b)``: ``root`` is the least node it is connected to.

    Every round points each node's larger neighbours, and then its smaller
    ones, to the least node around, until links form stars.
    """

    def pointed(edges: DataFrame, larger: bool) -> DataFrame:
        """Edges ``(a, b)``, a > b, with the larger or the smaller neighbours of each node linked to its least one."""
        around = edges.select(F.col("a").alias("node"), F.col("b").alias("near"))
        if larger:
            around = around.union(edges.select(F.col("b").alias("node"), F.col("a").alias("near")))
        least = stored(around.groupBy("node").agg(F.least(F.min("near"), F.col("node")).alias("least")), "least-neighbours")
        moved = around.join(least.hint("merge"), "node")
        if larger:
            return moved.where("near > node").select(F.col("near").alias("a"), F.col("least").alias("b")).distinct()
        kept = moved.where("near != least").select(F.col("near").alias("a"), F.col("least").alias("b"))
        return kept.union(least.select(F.col("node").alias("a"), F.col("least").alias("b"))).distinct()

    edges = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    summary = F.struct(F.count("*"), F.sum(F.hash("a", "b").cast("long")))
    before = None
    while (now := edges.agg(summary).first()[0]) != before:
        before = now
        edges = stored(pointed(stored(pointed(edges, True), "links"), False), "links")
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(edges.select("b", "b").distinct())


def communities(edges: DataFrame) -> DataFrame:
    """``(vertex, community, members)`` of vertices linked by edges ``(lo, hi)``; a community's id is its least vertex."""
    placed = stored(
        connected_components(edges.select(F.col("lo").alias("a"), F.col("hi").alias("b"))).select(
            F.col("node").alias("vertex"), F.col("root").alias("community")
        ),
        "communities",
    )
    sizes = stored(placed.groupBy("community").agg(F.count(F.lit(1)).alias("members")), "community-sizes")
    return placed.join(sizes, "community").select("vertex", "community", "members")


def clustering_coefficients(simple: DataFrame, vertices: DataFrame) -> DataFrame:
    """``(vertex, degree, triangles, coefficient)``; coefficient is null below degree 2."""
    deg = vertex_degrees(simple).select("vertex", "degree")
    tri = triangles_per_vertex(simple, vertices)
    joined = vertices.join(deg, "vertex", "left").join(tri, "vertex", "left")
    d = F.coalesce(F.col("degree"), F.lit(0)).cast("bigint")
    pairs = d * (d - 1) / 2
    return joined.select(
        "vertex",
        d.alias("degree"),
        F.coalesce("triangles", F.lit(0)).cast("bigint").alias("triangles"),
        F.when(d >= 2, F.col("triangles") / pairs).cast("double").alias("coefficient"),
    )
