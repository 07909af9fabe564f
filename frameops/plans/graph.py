"""Graph queries over ``edge_lines`` (undirected) and ``adjacency_lines`` (weighted, directed).

Each query function takes ``(spark, tables_dir)`` and returns a DataFrame; the
``*_SQL`` constants state the same results in DuckDB SQL and serve as test
oracles.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from frameops.operators import distances as D
from frameops.operators import graph as G
from frameops.plans.oracle_sql import is_int, trim_ws
from frameops.session import run_folder
from frameops.sources.lines import parse_adjacency_lines, parse_edge_lines
from frameops.sources.tables import read_table

DEFAULT_SOURCE = "hub-0"
DEFAULT_SOURCES = ("hub-0", "hub-1", "hub-2", "hub-3", "hub-4")
DEFAULT_TARGET = "r00.0000010"
DEFAULT_RELAX_ROUNDS = 3


# ---------------------------------------------------------------- undirected


def _edge_rows(spark: SparkSession, tables_dir: str):
    return parse_edge_lines(read_table(spark, tables_dir, "edge_lines"))


def _simple(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    rows = _edge_rows(spark, tables_dir).rows
    return G.simple_edges(rows), G.line_vertices(rows)


def symmetrize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every undirected edge in both directions, once each: ``(src, dst)``."""
    simple, _ = _simple(spark, tables_dir)
    return G.symmetrize(simple)


def adjacency_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sorted neighbour list of every vertex: ``(vertex, neighbors)``."""
    simple, _ = _simple(spark, tables_dir)
    return G.adjacency_lists(simple)


def orient_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each undirected non-loop edge once, higher id first: ``(hi, lo)``."""
    simple, _ = _simple(spark, tables_dir)
    return G.orient_edges(simple)


def descending_wedges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two-edge paths ``a > b > c``: ``(a, b, c)``."""
    simple, _ = _simple(spark, tables_dir)
    return G.descending_wedges(simple)


def vertex_degrees(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(vertex, degree, self_loop)`` for every vertex of a kept line."""
    simple, _ = _simple(spark, tables_dir)
    return G.vertex_degrees(simple)


def triangle_listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every triangle of the undirected graph once: ``(a, b, c)`` with ``a > b > c``."""
    simple, _ = _simple(spark, tables_dir)
    return G.triangle_listing(simple)


def triangles_by_apex(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Triangles credited to their greatest vertex id: ``(vertex, triangles)``."""
    simple, vertices = _simple(spark, tables_dir)
    return G.triangles_by_apex(simple, vertices)


def triangles_per_vertex(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Triangles containing each vertex: ``(vertex, triangles)``."""
    simple, vertices = _simple(spark, tables_dir)
    return G.triangles_per_vertex(simple, vertices)


def clustering_coefficients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Local clustering coefficient: ``(vertex, degree, triangles, coefficient)``."""
    simple, vertices = _simple(spark, tables_dir)
    return G.clustering_coefficients(simple, vertices)


def approx_triangle_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Triangle count estimate ``(triangles)``, exact in fact.

    The degree-ordered count does ``O(m^1.5)`` work spread evenly over the
    cluster however skewed the degrees are, and an exact count is within any
    stated error. Edge sampling would be cheaper but its error on graphs with
    few triangles can exceed a few percent, so no rows are sampled.
    """
    simple, _ = _simple(spark, tables_dir)
    return G.triangle_total(simple)


def triangle_count_job(
    spark: SparkSession, tables_dir: str, rejects_dir: str | None = None
) -> DataFrame:
    """Parse the edge list, write rejected lines aside, and count triangles: ``(triangles)``.

    Rejected lines are written as Parquet ``(line_id, reason)`` to
    ``rejects_dir`` (a fresh run folder by default).
    """
    parsed = _edge_rows(spark, tables_dir)
    out = rejects_dir or os.path.join(run_folder(spark, "triangle-count"), "rejects")
    parsed.rejects.write.mode("overwrite").parquet(out)
    return G.triangle_total(G.simple_edges(parsed.rows))


def dense_communities_job(
    spark: SparkSession, tables_dir: str, least: int = 2, rejects_dir: str | None = None
) -> DataFrame:
    """Parse the edge list, write rejected lines aside, and find tightly knit groups of vertices.

    All edges of a group lie in ``least`` or more triangles within it. Returns
    ``(vertex, community, members)`` for the vertices in groups.
    """
    parsed = _edge_rows(spark, tables_dir)
    out = rejects_dir or os.path.join(run_folder(spark, "dense-communities"), "rejects")
    parsed.rejects.write.mode("overwrite").parquet(out)
    return G.communities(G.dense_edges(G.simple_edges(parsed.rows), least))


# ---------------------------------------------------------------- weighted, directed


def _adjacency_rows(spark: SparkSession, tables_dir: str):
    return parse_adjacency_lines(read_table(spark, tables_dir, "adjacency_lines"))


def shortest_distances(
    spark: SparkSession, tables_dir: str, source: str = DEFAULT_SOURCE
) -> DataFrame:
    """Least path weight from ``source`` to every named vertex: ``(vertex, distance)``, null if unreachable."""
    rows = _adjacency_rows(spark, tables_dir).rows
    dist = D.frontier_distances(spark, D.least_weight_edges(rows), [source], parents=False)
    vertices = D.named_vertices(rows).unionByName(
        spark.createDataFrame([(source,)], "vertex string")
    ).distinct()
    return vertices.join(dist.select("vertex", "distance"), "vertex", "left")


def multi_source_distances(
    spark: SparkSession, tables_dir: str, sources: tuple[str, ...] = DEFAULT_SOURCES
) -> DataFrame:
    """Least path weights from several sources: ``(source, vertex, distance)``, reachable only."""
    rows = _adjacency_rows(spark, tables_dir).rows
    dist = D.frontier_distances(spark, D.least_weight_edges(rows), list(sources), parents=False)
    return dist.select("source", "vertex", "distance")


def hop_distances(spark: SparkSession, tables_dir: str, source: str = DEFAULT_SOURCE) -> DataFrame:
    """Fewest edges from ``source``: ``(vertex, hops)`` for reachable vertices."""
    rows = _adjacency_rows(spark, tables_dir).rows
    dist = D.frontier_distances(spark, D.unit_edges(D.least_weight_edges(rows)), [source], parents=False)
    return dist.select("vertex", F.col("distance").alias("hops"))


def distances_to_target(
    spark: SparkSession, tables_dir: str, target: str = DEFAULT_SOURCE
) -> DataFrame:
    """Least path weight from every vertex to ``target``: ``(vertex, distance)``, reaching ones only."""
    rows = _adjacency_rows(spark, tables_dir).rows
    dist = D.frontier_distances(spark, D.reverse_edges(D.least_weight_edges(rows)), [target], parents=False)
    return dist.select("vertex", "distance")


def relax_frontier(
    spark: SparkSession,
    tables_dir: str,
    source: str = DEFAULT_SOURCE,
    rounds: int = DEFAULT_RELAX_ROUNDS,
) -> DataFrame:
    """Distances after ``rounds`` relaxation rounds: ``(vertex, distance, active)``."""
    if rounds < 1:
        raise ValueError("rounds must be at least 1")
    rows = _adjacency_rows(spark, tables_dir).rows
    dist = D.frontier_distances(spark, D.least_weight_edges(rows), [source], rounds=rounds, parents=False)
    return dist.select("vertex", "distance", "active")


def reachability_summary(
    spark: SparkSession, tables_dir: str, source: str = DEFAULT_SOURCE
) -> DataFrame:
    """One row: ``(source, vertices, reached, distance_sum, distance_max)``."""
    per_vertex = shortest_distances(spark, tables_dir, source)
    return per_vertex.agg(
        F.lit(source).alias("source"),
        F.count(F.lit(1)).alias("vertices"),
        F.count("distance").alias("reached"),
        F.sum("distance").cast("bigint").alias("distance_sum"),
        F.max("distance").cast("bigint").alias("distance_max"),
    )


def shortest_distance_job(
    spark: SparkSession,
    tables_dir: str,
    source: str = DEFAULT_SOURCE,
    target: str = DEFAULT_TARGET,
    rejects_dir: str | None = None,
) -> DataFrame:
    """Parse adjacency lines, write rejects aside, report ``(source, target, distance)``.

    Fails with ``NegativeCycleError`` when a negative cycle is reachable from
    ``source``; the distance is null when ``target`` is unreachable or unknown.
    """
    parsed = _adjacency_rows(spark, tables_dir)
    out = rejects_dir or os.path.join(run_folder(spark, "shortest-distance"), "rejects")
    parsed.rejects.write.mode("overwrite").parquet(out)
    return D.least_distance(spark, D.least_weight_edges(parsed.rows), source, target)


def shortest_path_job(
    spark: SparkSession,
    tables_dir: str,
    source: str = DEFAULT_SOURCE,
    target: str = DEFAULT_TARGET,
    rejects_dir: str | None = None,
) -> DataFrame:
    """Parse adjacency lines, write rejects aside, report the vertices along a path of least
    total weight: ``(seq, vertex, distance)`` with ``seq`` 0 at the source.

    There are no rows if there is no path. Fails with ``NegativeCycleError``
    when a negative cycle is reachable from ``source``.
    """
    parsed = _adjacency_rows(spark, tables_dir)
    out = rejects_dir or os.path.join(run_folder(spark, "shortest-path"), "rejects")
    parsed.rejects.write.mode("overwrite").parquet(out)
    return D.least_path(spark, D.least_weight_edges(parsed.rows), source, target)


# ---------------------------------------------------------------- oracle SQL (DuckDB)


EDGES_CTE = f"""
edge_fields AS (
    SELECT line_id, string_split_regex({trim_ws('line')}, '[ \\t\\n\\r\\f\\v]+') AS f
    FROM edge_lines WHERE line IS NOT NULL AND {trim_ws('line')} <> ''
),
kept AS (
    SELECT line_id, CAST(f[1] AS BIGINT) AS u, CAST(f[2] AS BIGINT) AS v FROM edge_fields
    WHERE len(f) >= 2 AND {is_int('f[1]')} AND {is_int('f[2]')}
),
simple AS (SELECT DISTINCT least(u, v) AS lo, greatest(u, v) AS hi FROM kept),
plain AS (SELECT lo, hi FROM simple WHERE lo <> hi),
vertices AS (SELECT u AS vertex FROM kept UNION SELECT v FROM kept),
tri AS (
    SELECT e1.lo AS a, e1.hi AS b, e2.hi AS c
    FROM plain e1 JOIN plain e2 ON e1.hi = e2.lo JOIN plain e3 ON e3.lo = e1.lo AND e3.hi = e2.hi
)"""

SYMMETRIZE_SQL = f"WITH {EDGES_CTE} SELECT lo AS src, hi AS dst FROM simple UNION SELECT hi, lo FROM simple"

ADJACENCY_LISTS_SQL = f"""WITH {EDGES_CTE},
sym AS (SELECT lo AS src, hi AS dst FROM simple UNION SELECT hi, lo FROM simple)
SELECT src AS vertex, list_sort(list(dst)) AS neighbors FROM sym GROUP BY src"""

ORIENT_EDGES_SQL = f"WITH {EDGES_CTE} SELECT hi, lo FROM plain"

DESCENDING_WEDGES_SQL = f"""WITH {EDGES_CTE}
SELECT e1.hi AS a, e1.lo AS b, e2.lo AS c FROM plain e1 JOIN plain e2 ON e1.lo = e2.hi"""

VERTEX_DEGREES_SQL = f"""WITH {EDGES_CTE},
ends AS (SELECT lo AS vertex, hi AS other FROM simple UNION ALL SELECT hi, lo FROM simple)
SELECT vertex, count(DISTINCT other) FILTER (WHERE other <> vertex) AS degree,
       bool_or(other = vertex) AS self_loop
FROM ends GROUP BY vertex"""

TRIANGLE_COUNT_SQL = f"WITH {EDGES_CTE} SELECT count(*) AS triangles FROM tri"

TRIANGLE_LISTING_SQL = f"WITH {EDGES_CTE} SELECT c AS a, b, a AS c FROM tri"

TRIANGLES_BY_APEX_SQL = f"""WITH {EDGES_CTE}
SELECT v.vertex, count(t.c) AS triangles FROM vertices v LEFT JOIN tri t ON t.c = v.vertex GROUP BY v.vertex"""

TRIANGLES_PER_VERTEX_SQL = f"""WITH {EDGES_CTE},
credit AS (SELECT a AS vertex FROM tri UNION ALL SELECT b FROM tri UNION ALL SELECT c FROM tri)
SELECT v.vertex, count(c.vertex) AS triangles FROM vertices v LEFT JOIN credit c USING (vertex) GROUP BY v.vertex"""

CLUSTERING_COEFFICIENTS_SQL = f"""WITH {EDGES_CTE},
credit AS (SELECT a AS vertex FROM tri UNION ALL SELECT b FROM tri UNION ALL SELECT c FROM tri),
tcount AS (SELECT vertex, count(*) AS t FROM credit GROUP BY vertex),
ends AS (SELECT lo AS vertex, hi AS other FROM plain UNION ALL SELECT hi, lo FROM plain),
deg AS (SELECT vertex, count(DISTINCT other) AS d FROM ends GROUP BY vertex)
SELECT v.vertex, coalesce(d.d, 0) AS degree, coalesce(t.t, 0) AS triangles,
       CASE WHEN coalesce(d.d, 0) >= 2 THEN coalesce(t.t, 0) / (d.d * (d.d - 1) / 2.0) END AS coefficient
FROM vertices v LEFT JOIN deg d USING (vertex) LEFT JOIN tcount t USING (vertex)"""

ADJACENCY_CTE = f"""
adj AS (
    SELECT line_id, line, strpos(line, '=') AS eq FROM adjacency_lines
    WHERE line IS NOT NULL AND {trim_ws('line')} <> ''
),
adj_items AS (
    SELECT line_id, {trim_ws('substr(line, 1, eq - 1)')} AS src,
           list_filter(list_transform(string_split(substr(line, eq + 1), ';'), lambda s: {trim_ws('s')}),
                       lambda s: s <> '') AS items
    FROM adj WHERE eq > 0
),
adj_kept AS (
    SELECT line_id, src, items FROM adj_items
    WHERE src <> '' AND coalesce(list_bool_and(list_transform(items, lambda it:
          len(string_split(it, ',')) = 2
          AND {trim_ws("string_split(it, ',')[1]")} <> ''
          AND {is_int(trim_ws("string_split(it, ',')[2]"))})), true)
),
adj_edges AS (
    SELECT src, {trim_ws("string_split(it, ',')[1]")} AS dst,
           CAST({trim_ws("string_split(it, ',')[2]")} AS BIGINT) AS weight
    FROM (SELECT src, unnest(items) AS it FROM adj_kept)
),
wedges AS (SELECT src, dst, min(weight) AS w FROM adj_edges GROUP BY src, dst),
names AS (SELECT src AS vertex FROM adj_kept UNION SELECT dst FROM adj_edges)"""


def _distances_cte(seed: str, edge_table: str = "wedges") -> str:
    return f"""
dist(source, vertex, distance) USING KEY (source, vertex) AS (
    {seed}
    UNION
    SELECT d.source, e.dst, min(d.distance + e.w)
    FROM dist d JOIN {edge_table} e ON d.vertex = e.src
    LEFT JOIN recurring.dist AS old ON old.source = d.source AND old.vertex = e.dst
    GROUP BY d.source, e.dst
    HAVING min(d.distance + e.w) < coalesce(min(old.distance), 9223372036854775807)
)"""


SHORTEST_DISTANCES_SQL = f"""WITH RECURSIVE {ADJACENCY_CTE},
{_distances_cte(f"SELECT '{DEFAULT_SOURCE}' AS source, '{DEFAULT_SOURCE}' AS vertex, CAST(0 AS BIGINT) AS distance")}
SELECT n.vertex, d.distance
FROM (SELECT vertex FROM names UNION SELECT '{DEFAULT_SOURCE}') n LEFT JOIN dist d USING (vertex)"""

MULTI_SOURCE_DISTANCES_SQL = f"""WITH RECURSIVE {ADJACENCY_CTE},
{_distances_cte(" UNION ".join(f"SELECT '{s}', '{s}', CAST(0 AS BIGINT)" for s in DEFAULT_SOURCES))}
SELECT source, vertex, distance FROM dist"""

HOP_DISTANCES_SQL = f"""WITH RECURSIVE {ADJACENCY_CTE},
hops_e AS (SELECT src, dst, CAST(1 AS BIGINT) AS w FROM wedges),
{_distances_cte(f"SELECT '{DEFAULT_SOURCE}', '{DEFAULT_SOURCE}', CAST(0 AS BIGINT)", "hops_e")}
SELECT vertex, distance AS hops FROM dist"""

DISTANCES_TO_TARGET_SQL = f"""WITH RECURSIVE {ADJACENCY_CTE},
rev AS (SELECT dst AS src, src AS dst, w FROM wedges),
{_distances_cte(f"SELECT '{DEFAULT_SOURCE}', '{DEFAULT_SOURCE}', CAST(0 AS BIGINT)", "rev")}
SELECT vertex, distance FROM dist"""

REACHABILITY_SUMMARY_SQL = f"""WITH RECURSIVE {ADJACENCY_CTE},
{_distances_cte(f"SELECT '{DEFAULT_SOURCE}', '{DEFAULT_SOURCE}', CAST(0 AS BIGINT)")},
per AS (
    SELECT n.vertex, d.distance
    FROM (SELECT vertex FROM names UNION SELECT '{DEFAULT_SOURCE}') n LEFT JOIN dist d USING (vertex)
)
SELECT '{DEFAULT_SOURCE}' AS source, count(*) AS vertices, count(distance) AS reached,
       CAST(sum(distance) AS BIGINT) AS distance_sum, max(distance) AS distance_max FROM per"""

SHORTEST_DISTANCE_JOB_SQL = f"""WITH RECURSIVE {ADJACENCY_CTE},
{_distances_cte(f"SELECT '{DEFAULT_SOURCE}', '{DEFAULT_SOURCE}', CAST(0 AS BIGINT)")}
SELECT '{DEFAULT_SOURCE}' AS source, '{DEFAULT_TARGET}' AS target,
       (SELECT distance FROM dist WHERE vertex = '{DEFAULT_TARGET}') AS distance"""

RELAX_FRONTIER_SQL = f"""WITH RECURSIVE {ADJACENCY_CTE},
walks(vertex, distance, k) USING KEY (vertex) AS (
    SELECT '{DEFAULT_SOURCE}', CAST(0 AS BIGINT), 0
    UNION
    SELECT e.dst, min(w.distance + e.w), max(w.k) + 1
    FROM walks w JOIN wedges e ON w.vertex = e.src
    LEFT JOIN recurring.walks AS old ON old.vertex = e.dst
    WHERE w.k < {DEFAULT_RELAX_ROUNDS}
    GROUP BY e.dst
    HAVING min(w.distance + e.w) < coalesce(min(old.distance), 9223372036854775807)
)
SELECT vertex, distance, k = {DEFAULT_RELAX_ROUNDS} AS active FROM walks"""
