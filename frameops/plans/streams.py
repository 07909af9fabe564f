"""Streaming queries: each runs its stream over the whole input table to completion
(``availableNow``) in a fresh run folder and returns the resulting table.

The jobs themselves live in ``frameops.streaming.jobs`` and can equally run
continuously against a folder that keeps receiving files.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from frameops.operators import text as T
from frameops.plans.grid import read_cell_table
from frameops.plans.routes import locations
from frameops.plans.text import DEFAULT_LIST_ID
from frameops.session import run_folder
from frameops.sources.tables import read_table, table_path
from frameops.streaming import jobs as J


def corpus_ingest_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The de-duplicated line table ``(file_name, line_no, line, loaded_at)``."""
    run = run_folder(spark, "corpus-ingest")
    table = os.path.join(run, "lines")
    J.ingest_corpus(spark, table_path(tables_dir, "corpus_lines"), table, os.path.join(run, "checkpoint"))
    return spark.read.parquet(table).select("file_name", "line_no", "line", "loaded_at")


def _keywords(spark: SparkSession, tables_dir: str, list_id: int) -> DataFrame:
    return T.keyword_set(read_table(spark, tables_dir, "keyword_lists"), list_id)


def keyword_counts_stream(spark: SparkSession, tables_dir: str, list_id: int = DEFAULT_LIST_ID) -> DataFrame:
    """Per-file counts ``(keyword, doc_id, tf)`` of one keyword list, kept by a stream."""
    run = run_folder(spark, "keyword-counts-stream")
    counts = os.path.join(run, "counts")
    J.count_keywords(spark, table_path(tables_dir, "corpus_lines"), _keywords(spark, tables_dir, list_id),
                     counts, os.path.join(run, "checkpoint"))
    return J.read_keyword_counts(spark, counts)


def keyword_counts_by_day(spark: SparkSession, tables_dir: str, list_id: int = DEFAULT_LIST_ID) -> DataFrame:
    """Daily matches and files ``(day, keyword, matches, files)`` by ingest day, kept by a stream."""
    run = run_folder(spark, "keyword-counts-by-day")
    counts = os.path.join(run, "counts")
    J.count_keywords(spark, table_path(tables_dir, "corpus_lines"), _keywords(spark, tables_dir, list_id),
                     counts, os.path.join(run, "checkpoint"), by_day=True)
    return J.read_daily_keyword_counts(spark, counts)


def edge_stream_triangles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Triangle count ``(triangles)`` of all edges received by the stream."""
    run = run_folder(spark, "edge-stream-triangles")
    state = os.path.join(run, "state")
    J.count_triangles(spark, table_path(tables_dir, "edge_lines"), state, os.path.join(run, "checkpoint"))
    return J.read_triangle_count(spark, state)


def grid_cells_stream_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The merged cell table ``(layer, t, i, j, value, recorded_at)`` kept by a stream."""
    run = run_folder(spark, "grid-cells-stream")
    table = os.path.join(run, "cells")
    J.merge_grid_cells(spark, table_path(tables_dir, "grid_cells"), read_table(spark, tables_dir, "grid_layers"),
                       table, os.path.join(run, "out_of_range"), os.path.join(run, "checkpoint"))
    return read_cell_table(spark, table)


def route_scoring_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scored valid routes ``(route_id, batch, n_stops, length)`` kept by a stream."""
    run = run_folder(spark, "route-scoring-stream")
    log = os.path.join(run, "candidates")
    J.score_route_stream(spark, table_path(tables_dir, "route_lines"), locations(spark, tables_dir), log,
                         os.path.join(run, "rejected"), os.path.join(run, "checkpoint"))
    return J.read_scored_routes(spark, log)


# ---------------------------------------------------------------- oracle SQL (DuckDB)
# A stream over the whole table ends in the same state as the batch computation.

CORPUS_INGEST_SQL = """
SELECT DISTINCT ON (file_name, line_no) file_name, line_no, line, loaded_at FROM corpus_lines
"""

_KEYWORD_LINES = rf"""
lines AS (SELECT DISTINCT ON (file_name, line_no) file_name, line_no, line, loaded_at FROM corpus_lines),
kw AS (SELECT DISTINCT keyword FROM keyword_lists
       WHERE list_id = {DEFAULT_LIST_ID} AND keyword IS NOT NULL AND keyword <> ''),
tokens AS (
    SELECT file_name, CAST(loaded_at AS DATE) AS day,
           unnest(string_split_regex(line, '[ \t\n\r\f]+')) AS token
    FROM lines WHERE line IS NOT NULL
)"""

KEYWORD_COUNTS_STREAM_SQL = f"""WITH {_KEYWORD_LINES}
SELECT token AS keyword, file_name AS doc_id, count(*) AS tf
FROM tokens WHERE token IN (SELECT keyword FROM kw) GROUP BY 1, 2"""

KEYWORD_COUNTS_BY_DAY_SQL = f"""WITH {_KEYWORD_LINES}
SELECT day, token AS keyword, count(*) AS matches, count(DISTINCT file_name) AS files
FROM tokens WHERE token IN (SELECT keyword FROM kw) GROUP BY 1, 2"""
