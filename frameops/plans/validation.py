"""Validation across the line-oriented inputs: every rejected raw line with a reason."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from frameops.plans.oracle_sql import is_int, trim_ws
from frameops.session import run_folder
from frameops.sources.lines import (
    parse_adjacency_lines,
    parse_edge_lines,
    parse_place_lines,
    parse_point_lines,
)
from frameops.sources.tables import read_table

PARSERS = {
    "edge_lines": parse_edge_lines,
    "adjacency_lines": parse_adjacency_lines,
    "point_lines": parse_point_lines,
    "place_lines": parse_place_lines,
}


def rejected_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(source_table, line_id, reason)`` for every non-blank line a parser rejects."""
    report = None
    for name, parser in PARSERS.items():
        rejects = parser(read_table(spark, tables_dir, name)).rejects.select(
            F.lit(name).alias("source_table"), "line_id", "reason"
        )
        report = rejects if report is None else report.unionByName(rejects)
    return report


def write_parse_error_report(spark: SparkSession, tables_dir: str, path: str) -> None:
    """Write the rejected lines as a quarantine table partitioned by source table."""
    rejected_lines(spark, tables_dir).write.mode("overwrite").partitionBy("source_table").parquet(path)


def parse_error_report(
    spark: SparkSession, tables_dir: str, quarantine_dir: str | None = None
) -> DataFrame:
    """Write the quarantine table of rejected lines and return it as read back.

    ``quarantine_dir`` defaults to a fresh run folder below the session's
    checkpoint folder; the table is partitioned by ``source_table`` so each
    input's bad lines can be inspected or reprocessed on their own.
    """
    path = quarantine_dir or os.path.join(run_folder(spark, "parse-errors"), "quarantine")
    write_parse_error_report(spark, tables_dir, path)
    return spark.read.schema("line_id bigint, reason string, source_table string").parquet(path).select("source_table", "line_id", "reason")


# DuckDB statement listing the rejected (source_table, line_id) keys; reasons are free text.
REJECTED_KEYS_SQL = f"""
WITH e AS (
    SELECT line_id, string_split_regex({trim_ws('line')}, '[ \\t\\n\\r\\f\\v]+') AS f FROM edge_lines
    WHERE line IS NOT NULL AND {trim_ws('line')} <> ''
),
p AS (
    SELECT line_id, string_split(line, ',') AS f FROM point_lines
    WHERE line IS NOT NULL AND {trim_ws('line')} <> ''
),
l AS (
    SELECT line_id, string_split_regex({trim_ws('line')}, '[ \\t\\n\\r\\f\\v]+') AS f FROM place_lines
    WHERE line IS NOT NULL AND {trim_ws('line')} <> ''
),
a AS (
    SELECT line_id, line, strpos(line, '=') AS eq FROM adjacency_lines
    WHERE line IS NOT NULL AND {trim_ws('line')} <> ''
),
a_items AS (
    SELECT line_id, eq, CASE WHEN eq > 0 THEN {trim_ws('substr(line, 1, eq - 1)')} END AS src,
           CASE WHEN eq > 0 THEN list_filter(list_transform(string_split(substr(line, eq + 1), ';'),
                lambda s: {trim_ws('s')}), lambda s: s <> '') END AS items
    FROM a
)
SELECT 'edge_lines' AS source_table, line_id FROM e
WHERE NOT (len(f) >= 2 AND {is_int('f[1]')} AND {is_int('f[2]')})
UNION ALL
SELECT 'point_lines', line_id FROM p
WHERE NOT (len(f) = 2 AND {is_int(trim_ws('f[1]'))} AND {is_int(trim_ws('f[2]'))})
UNION ALL
SELECT 'place_lines', line_id FROM l
WHERE NOT (len(f) = 3 AND {is_int('f[2]')} AND {is_int('f[3]')})
UNION ALL
SELECT 'adjacency_lines', line_id FROM a_items
WHERE eq = 0 OR src = '' OR NOT coalesce(list_bool_and(list_transform(items, lambda it:
      len(string_split(it, ',')) = 2 AND {trim_ws("string_split(it, ',')[1]")} <> ''
      AND {is_int(trim_ws("string_split(it, ',')[2]"))})), true)
"""
