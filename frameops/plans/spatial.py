"""Point queries over ``point_lines``.

Each query function takes ``(spark, tables_dir)`` and returns a DataFrame; the
``*_SQL`` constants state the same results in DuckDB SQL (brute force where
needed) and serve as test oracles.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from frameops.operators import spatial as S
from frameops.plans.oracle_sql import is_int, trim_ws
from frameops.session import run_folder
from frameops.sources.lines import parse_point_lines
from frameops.sources.tables import read_table

DEFAULT_RADIUS = 2
DEFAULT_STRIPE = 3
DEFAULT_PAIRS = 10_000
DEFAULT_QUANTILES = tuple(round(0.01 * k, 2) for k in range(1, 100))


def _parsed(spark: SparkSession, tables_dir: str):
    return parse_point_lines(read_table(spark, tables_dir, "point_lines"), zone=True)


def _points(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _parsed(spark, tables_dir).rows


def point_extent(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(n, max_x, max_y)`` of the parsed points."""
    return S.point_extent(_points(spark, tables_dir))


def zone_extents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per zone: ``(zone, n, min_x, max_x, min_y, max_y)``."""
    return S.zone_extents(_points(spark, tables_dir))


def coincident_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Locations held by two or more points: ``(x, y, n, ids)``."""
    return S.coincident_points(_points(spark, tables_dir))


def x_stripes(spark: SparkSession, tables_dir: str, size: int = DEFAULT_STRIPE) -> DataFrame:
    """Equal-count stripes in ``(x, y, id)`` order: ``(id, x, y, stripe)``."""
    return S.x_stripes(spark, _points(spark, tables_dir), size)


def stripe_closest_pairs(spark: SparkSession, tables_dir: str, size: int = DEFAULT_STRIPE) -> DataFrame:
    """Closest pair inside each stripe: ``(stripe, pair)``."""
    return S.stripe_closest_pairs(spark, _points(spark, tables_dir), size)


def closest_pair_per_group(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Closest pair within each (normalised, non-null) zone: ``(zone, pair)``."""
    pts = _points(spark, tables_dir).where(F.col("zone").isNotNull())
    return S.closest_pairs(spark, pts, ["zone"])


def pairs_within(spark: SparkSession, tables_dir: str, radius: float = DEFAULT_RADIUS) -> DataFrame:
    """All pairs at most ``radius`` apart: ``pair`` rows."""
    return S.pairs_within(_points(spark, tables_dir).select("id", "x", "y"), radius)


def closest_pair_job(spark: SparkSession, tables_dir: str, rejects_dir: str | None = None) -> DataFrame:
    """Parse point lines, write rejected lines aside, report the globally closest pair (one row)."""
    parsed = _parsed(spark, tables_dir)
    out = rejects_dir or os.path.join(run_folder(spark, "closest-pair"), "rejects")
    parsed.rejects.write.mode("overwrite").parquet(out)
    return S.closest_pairs(spark, parsed.rows.select("id", "x", "y"))


def approx_closest_pair(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A pair within ten percent of the closest distance; the exact pair is returned."""
    return S.closest_pairs(spark, _points(spark, tables_dir).select("id", "x", "y"))


def k_closest_pairs(spark: SparkSession, tables_dir: str, k: int = DEFAULT_PAIRS) -> DataFrame:
    """The ``k`` closest pairs of the whole table, ranked from 1: ``(rank, pair)``."""
    return S.k_closest_pairs(spark, _points(spark, tables_dir), k)


def nearest_neighbors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The nearest other point of every point: ``(id, x, y, near_id, near_x, near_y, d2, distance)``."""
    return S.nearest_neighbors(spark, _points(spark, tables_dir))


def neighbor_cells(spark: SparkSession, tables_dir: str, kind: str = "moore") -> DataFrame:
    """Adjacent cells of each point within the point set's bounds: ``(id, cx, cy)``."""
    return S.neighbor_cells(_points(spark, tables_dir), kind)


def shared_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cells reached by two or more points spreading one Moore step: ``(cx, cy, ids)``."""
    return S.shared_cells(_points(spark, tables_dir))


def approx_x_quantiles(
    spark: SparkSession, tables_dir: str, probabilities: tuple[float, ...] = DEFAULT_QUANTILES
) -> DataFrame:
    """Approximate x quantiles ``(q, x)``, each within one percent of rank."""
    return S.approx_quantiles(_points(spark, tables_dir), "x", probabilities)


# ---------------------------------------------------------------- oracle SQL (DuckDB)

POINTS_CTE = f"""
pts_raw AS (
    SELECT line_id, zone, string_split(line, ',') AS f FROM point_lines
    WHERE line IS NOT NULL AND {trim_ws('line')} <> ''
),
pts AS (
    SELECT line_id AS id, lower({trim_ws('zone')}) AS zone,
           CAST({trim_ws('f[1]')} AS BIGINT) AS x, CAST({trim_ws('f[2]')} AS BIGINT) AS y
    FROM pts_raw WHERE len(f) = 2 AND {is_int(trim_ws('f[1]'))} AND {is_int(trim_ws('f[2]'))}
)"""

_BEFORE = "(p.x < q.x OR (p.x = q.x AND (p.y < q.y OR (p.y = q.y AND p.id < q.id))))"
_PAIR_SELECT = """p.id AS id_a, p.x AS x_a, p.y AS y_a, q.id AS id_b, q.x AS x_b, q.y AS y_b,
       (p.x - q.x) * (p.x - q.x) + (p.y - q.y) * (p.y - q.y) AS d2,
       sqrt(CAST((p.x - q.x) * (p.x - q.x) + (p.y - q.y) * (p.y - q.y) AS DOUBLE)) AS distance"""
_PAIR_ORDER = "d2, x_a, y_a, x_b, y_b, id_a, id_b"

POINT_EXTENT_SQL = f"WITH {POINTS_CTE} SELECT count(*) AS n, max(x) AS max_x, max(y) AS max_y FROM pts"

ZONE_EXTENTS_SQL = f"""WITH {POINTS_CTE}
SELECT zone, count(*) AS n, min(x) AS min_x, max(x) AS max_x, min(y) AS min_y, max(y) AS max_y
FROM pts GROUP BY zone"""

COINCIDENT_POINTS_SQL = f"""WITH {POINTS_CTE}
SELECT x, y, count(*) AS n, list_sort(list(id)) AS ids FROM pts GROUP BY x, y HAVING count(*) >= 2"""

X_STRIPES_SQL = f"""WITH {POINTS_CTE}
SELECT id, x, y, (row_number() OVER (ORDER BY x, y, id) - 1) // {DEFAULT_STRIPE} AS stripe FROM pts"""

STRIPE_CLOSEST_PAIRS_SQL = f"""WITH {POINTS_CTE},
st AS (SELECT id, x, y, (row_number() OVER (ORDER BY x, y, id) - 1) // {DEFAULT_STRIPE} AS stripe FROM pts),
pairs AS (SELECT p.stripe, {_PAIR_SELECT} FROM st p JOIN st q ON p.stripe = q.stripe AND {_BEFORE})
SELECT DISTINCT ON (stripe) * FROM pairs ORDER BY stripe, {_PAIR_ORDER}"""

CLOSEST_PAIR_PER_GROUP_SQL = f"""WITH {POINTS_CTE},
pairs AS (
    SELECT p.zone, {_PAIR_SELECT}
    FROM pts p JOIN pts q ON p.zone = q.zone AND {_BEFORE} WHERE p.zone IS NOT NULL
)
SELECT DISTINCT ON (zone) * FROM pairs ORDER BY zone, {_PAIR_ORDER}"""

PAIRS_WITHIN_SQL = f"""WITH {POINTS_CTE}
SELECT {_PAIR_SELECT} FROM pts p JOIN pts q
ON q.x BETWEEN p.x - {DEFAULT_RADIUS} AND p.x + {DEFAULT_RADIUS} AND {_BEFORE}
WHERE (p.x - q.x) * (p.x - q.x) + (p.y - q.y) * (p.y - q.y) <= {DEFAULT_RADIUS * DEFAULT_RADIUS}"""

CLOSEST_PAIR_SQL = f"""WITH {POINTS_CTE}
SELECT {_PAIR_SELECT} FROM pts p JOIN pts q ON {_BEFORE} ORDER BY {_PAIR_ORDER} LIMIT 1"""

K_CLOSEST_PAIRS_SQL = f"""WITH {POINTS_CTE},
pairs AS (SELECT {_PAIR_SELECT} FROM pts p JOIN pts q ON {_BEFORE} ORDER BY {_PAIR_ORDER} LIMIT {DEFAULT_PAIRS})
SELECT CAST(row_number() OVER (ORDER BY {_PAIR_ORDER}) AS INTEGER) AS rank, * FROM pairs"""

NEAREST_NEIGHBORS_SQL = f"""WITH {POINTS_CTE},
best AS (
    SELECT p.id, p.x, p.y, min({{'d2': (p.x - q.x) * (p.x - q.x) + (p.y - q.y) * (p.y - q.y),
                                'x': q.x, 'y': q.y, 'id': q.id}}) AS near
    FROM pts p JOIN pts q ON p.id <> q.id GROUP BY ALL
)
SELECT id, x, y, near.id AS near_id, near.x AS near_x, near.y AS near_y, near.d2 AS d2,
       sqrt(CAST(near.d2 AS DOUBLE)) AS distance
FROM best"""

_MOORE = "VALUES (-1, -1), (-1, 0), (-1, 1), (0, -1), (0, 1), (1, -1), (1, 0), (1, 1)"

NEIGHBOR_CELLS_SQL = f"""WITH {POINTS_CTE},
b AS (SELECT max(x) AS mx, max(y) AS my FROM pts),
o(dx, dy) AS ({_MOORE})
SELECT id, x + dx AS cx, y + dy AS cy FROM pts, o, b
WHERE x + dx BETWEEN 0 AND mx AND y + dy BETWEEN 0 AND my"""

SHARED_CELLS_SQL = f"""WITH {POINTS_CTE},
b AS (SELECT max(x) AS mx, max(y) AS my FROM pts),
o(dx, dy) AS ({_MOORE} , (0, 0)),
v AS (SELECT DISTINCT id, x + dx AS cx, y + dy AS cy FROM pts, o, b
      WHERE x + dx BETWEEN 0 AND mx AND y + dy BETWEEN 0 AND my)
SELECT cx, cy, list_sort(list(id)) AS ids FROM v GROUP BY cx, cy HAVING count(*) >= 2"""
