"""Keyword queries over the ``corpus_lines`` and ``keyword_lists`` tables.

Each query function takes ``(spark, tables_dir)`` and returns a DataFrame; the
``*_SQL`` constants state the same results in DuckDB SQL over tables
registered under their own names, and serve as test oracles.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from frameops.operators import text as T
from frameops.session import run_folder
from frameops.sources.sinks import read_lines, write_sorted_lines, write_sorted_lines_per_group
from frameops.sources.tables import read_table

DEFAULT_LIST_ID = 1000
DEFAULT_TERMS = 10


def corpus_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``corpus_lines`` as ``(doc_id, line_no, line)``; copies are still present."""
    return read_table(spark, tables_dir, "corpus_lines").select(
        F.col("file_name").alias("doc_id"), "line_no", "line"
    )


def corpus_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every token occurrence of every distinct corpus line: ``(doc_id, line_no, pos, token)``."""
    # Copies of a line are identical in every column, so a whole-row distinct (a hash
    # aggregate) keeps one of each.
    lines = corpus_rows(spark, tables_dir).distinct()
    return T.tokenize(lines)


def keyword_counts_all_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(list_id, keyword, doc_id, tf)`` for every keyword list, in one corpus pass."""
    return T.keyword_counts_by_list(
        corpus_rows(spark, tables_dir), read_table(spark, tables_dir, "keyword_lists")
    )


def keyword_index_lines_all_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posting text lines for every list: ``(list_id, keyword, line)``."""
    counts = keyword_counts_all_lists(spark, tables_dir)
    postings = T.keyword_postings(counts, by=("list_id",))
    return postings.select(
        "list_id", "keyword", T.posting_line(F.col("keyword"), F.col("postings")).alias("line")
    )


def write_keyword_index_all_lists(spark: SparkSession, tables_dir: str, out_dir: str) -> None:
    """Write one posting text output per list, ``out_dir/list_id=<id>/``, lines sorted by keyword."""
    lines = keyword_index_lines_all_lists(spark, tables_dir)
    write_sorted_lines_per_group(lines, "list_id", "line", ["keyword"], out_dir)


def keyword_index_all_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posting lines of every list, written per list and read back: ``(list_id, keyword, line)``."""
    out_dir = run_folder(spark, "keyword-index-all-lists")
    write_keyword_index_all_lists(spark, tables_dir, out_dir)
    back = spark.read.schema("line string, list_id string").text(out_dir)
    return back.select(
        F.col("list_id").cast("bigint").alias("list_id"),
        F.substring_index("line", "\t", 1).alias("keyword"),
        "line",
    )


def keyword_index_job(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    list_id: int = DEFAULT_LIST_ID,
) -> DataFrame:
    """Build the inverted index of one keyword list and write it as posting text lines.

    The output folder is replaced whole on a rerun; the written lines are
    read back and returned as ``(keyword, line)``.
    """
    out = out_dir or run_folder(spark, f"keyword-index-{list_id}")
    keywords = T.keyword_set(read_table(spark, tables_dir, "keyword_lists"), list_id)
    counts = T.keyword_counts(corpus_rows(spark, tables_dir), keywords)
    postings = T.keyword_postings(counts)
    lines = postings.select("keyword", T.posting_line(F.col("keyword"), F.col("postings")).alias("line"))
    write_sorted_lines(lines, "line", ["keyword"], out)
    return read_lines(spark, out).select(F.substring_index("line", "\t", 1).alias("keyword"), "line")


def approx_keyword_file_counts(
    spark: SparkSession, tables_dir: str, list_id: int = DEFAULT_LIST_ID
) -> DataFrame:
    """``(keyword, matches, files)`` for one list: matches and files."""
    keywords = T.keyword_set(read_table(spark, tables_dir, "keyword_lists"), list_id)
    return T.keyword_file_stats(corpus_rows(spark, tables_dir), keywords)


def _file_count(spark: SparkSession, tables_dir: str) -> int:
    return corpus_rows(spark, tables_dir).select("doc_id").distinct().count()


def file_ranking_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files ranked for every keyword list, rare keywords weighing more: ``(list_id, doc_id, score, rank)``."""
    keyword_lists = read_table(spark, tables_dir, "keyword_lists")
    counts = T.keyword_counts(corpus_rows(spark, tables_dir), T.keyword_set(keyword_lists))
    return T.ranked_files(spark, counts, T.list_memberships(keyword_lists), _file_count(spark, tables_dir))


def key_terms_per_file(spark: SparkSession, tables_dir: str, k: int = DEFAULT_TERMS) -> DataFrame:
    """The ``k`` terms that set each file apart from the others: ``(doc_id, rank, token, tf, score)``."""
    return T.key_terms(T.distinct_lines(corpus_rows(spark, tables_dir)), _file_count(spark, tables_dir), k)


_LINES_SQL = r"""
lines AS (SELECT DISTINCT ON (file_name, line_no) file_name, line_no, line FROM corpus_lines),
tokens AS (
    SELECT file_name, line_no, unnest(string_split_regex(line, '[ \t\n\r\f]+')) AS token
    FROM lines WHERE line IS NOT NULL
)"""

CORPUS_TOKENS_SQL = r"""
WITH lines AS (SELECT DISTINCT ON (file_name, line_no) file_name, line_no, line FROM corpus_lines),
arrays AS (
    SELECT file_name, line_no,
           list_filter(string_split_regex(line, '[ \t\n\r\f]+'), lambda t: t <> '') AS toks
    FROM lines WHERE line IS NOT NULL
)
SELECT file_name AS doc_id, line_no, CAST(generate_subscripts(toks, 1) AS INTEGER) AS pos,
       unnest(toks) AS token
FROM arrays
"""

KEYWORD_COUNTS_ALL_LISTS_SQL = rf"""
WITH {_LINES_SQL},
members AS (SELECT DISTINCT list_id, keyword FROM keyword_lists WHERE keyword IS NOT NULL AND keyword <> ''),
counts AS (
    SELECT token AS keyword, file_name AS doc_id, count(*) AS tf
    FROM tokens WHERE token IN (SELECT keyword FROM members) GROUP BY 1, 2
)
SELECT m.list_id, c.keyword, c.doc_id, c.tf FROM counts c JOIN members m USING (keyword)
"""

KEYWORD_INDEX_ALL_LISTS_SQL = rf"""
WITH counts AS ({KEYWORD_COUNTS_ALL_LISTS_SQL})
SELECT list_id, keyword,
       keyword || chr(9) || string_agg(doc_id || ' ' || CAST(tf AS VARCHAR) || ' ', '' ORDER BY doc_id) AS line
FROM counts GROUP BY list_id, keyword
"""

KEYWORD_INDEX_JOB_SQL = rf"""
WITH {_LINES_SQL},
kw AS (SELECT DISTINCT keyword FROM keyword_lists
       WHERE list_id = {DEFAULT_LIST_ID} AND keyword IS NOT NULL AND keyword <> ''),
counts AS (
    SELECT token AS keyword, file_name AS doc_id, count(*) AS tf
    FROM tokens WHERE token IN (SELECT keyword FROM kw) GROUP BY 1, 2
)
SELECT keyword,
       keyword || chr(9) || string_agg(doc_id || ' ' || CAST(tf AS VARCHAR) || ' ', '' ORDER BY doc_id) AS line
FROM counts GROUP BY keyword
"""

KEYWORD_FILE_COUNTS_SQL = rf"""
WITH {_LINES_SQL},
kw AS (SELECT DISTINCT keyword FROM keyword_lists
       WHERE list_id = {DEFAULT_LIST_ID} AND keyword IS NOT NULL AND keyword <> '')
SELECT token AS keyword, count(*) AS matches, count(DISTINCT file_name) AS files
FROM tokens WHERE token IN (SELECT keyword FROM kw) GROUP BY 1
"""

FILE_RANKING_JOB_SQL = rf"""
WITH counts AS ({KEYWORD_COUNTS_ALL_LISTS_SQL}),
spread AS (SELECT keyword, count(DISTINCT doc_id) AS df FROM counts GROUP BY 1),
scores AS (
    SELECT list_id, doc_id, sum(CAST(round(
        tf * ln((SELECT count(DISTINCT file_name) FROM corpus_lines) / df), 6) * 1000000 AS BIGINT)) AS micros
    FROM counts JOIN spread USING (keyword) GROUP BY 1, 2
)
SELECT list_id, doc_id, CAST(micros AS DOUBLE) / 1000000 AS score,
       CAST(row_number() OVER (PARTITION BY list_id ORDER BY micros DESC, doc_id) AS INTEGER) AS rank
FROM scores
"""

KEY_TERMS_PER_FILE_SQL = rf"""
WITH {_LINES_SQL},
counts AS (SELECT file_name, token, count(*) AS tf FROM tokens WHERE token <> '' GROUP BY 1, 2),
spread AS (SELECT token, count(*) AS df FROM counts GROUP BY 1),
scores AS (
    SELECT file_name, token, tf,
           round(tf * ln((SELECT count(DISTINCT file_name) FROM corpus_lines) / df), 6) AS score
    FROM counts JOIN spread USING (token)
),
ranked AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY file_name ORDER BY score DESC, token) AS INTEGER) AS rank FROM scores
)
SELECT file_name AS doc_id, rank, token, tf, score FROM ranked WHERE rank <= {DEFAULT_TERMS}
"""
