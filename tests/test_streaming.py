"""Streaming jobs stopped after part of their input and resumed from the same checkpoint
end in the same state as the batch queries over all of it: nothing lost, nothing twice."""

import os

import pyarrow.parquet as pq

from helpers import assert_same_rows, duck_for, scale_dir
from frameops.operators import text as T
from frameops.plans import graph, streams, text
from frameops.sources.tables import read_table
from frameops.streaming import jobs as J


def split_into(tmp, table, parts):
    """Copy a table into a stream folder in ``parts`` files; returns a function adding the next one."""
    rows = pq.read_table(os.path.join(scale_dir("odd"), f"{table}.parquet"))
    size = -(-rows.num_rows // parts)
    chunks = [rows.slice(k * size, size) for k in range(parts)]
    folder = tmp / table
    folder.mkdir()
    state = {"next": 0}

    def add_next():
        k = state["next"]
        pq.write_table(chunks[k], folder / f"part-{k:03d}.parquet")
        state["next"] += 1

    return str(folder), add_next


def test_corpus_ingest_resumes_without_loss_or_duplicates(spark, tmp_path):
    source, add = split_into(tmp_path, "corpus_lines", 3)
    table, checkpoint = str(tmp_path / "lines"), str(tmp_path / "checkpoint")
    add()
    J.ingest_corpus(spark, source, table, checkpoint)
    add()
    add()
    J.ingest_corpus(spark, source, table, checkpoint, max_files_per_trigger=1)
    got = spark.read.parquet(table).select("file_name", "line_no", "line", "loaded_at")
    assert got.count() == got.select("file_name", "line_no").distinct().count()
    assert_same_rows(got, duck_for(scale_dir("odd")).execute(streams.CORPUS_INGEST_SQL).fetchall())


def test_keyword_counts_resume_without_double_counting(spark, tmp_path):
    source, add = split_into(tmp_path, "corpus_lines", 3)
    counts, checkpoint = str(tmp_path / "counts"), str(tmp_path / "checkpoint")
    keywords = T.keyword_set(read_table(spark, scale_dir("odd"), "keyword_lists"), text.DEFAULT_LIST_ID)
    add()
    J.count_keywords(spark, source, keywords, counts, checkpoint)
    add()
    add()
    J.count_keywords(spark, source, keywords, counts, checkpoint, max_files_per_trigger=1)
    want = duck_for(scale_dir("odd")).execute(streams.KEYWORD_COUNTS_STREAM_SQL).fetchall()
    assert_same_rows(J.read_keyword_counts(spark, counts), want)


def test_triangle_count_resumes(spark, tmp_path):
    source, add = split_into(tmp_path, "edge_lines", 4)
    state, checkpoint = str(tmp_path / "state"), str(tmp_path / "checkpoint")
    add()
    add()
    J.count_triangles(spark, source, state, checkpoint)
    add()
    add()
    J.count_triangles(spark, source, state, checkpoint, max_files_per_trigger=1)
    want = duck_for(scale_dir("odd")).execute(graph.TRIANGLE_COUNT_SQL).fetchall()[0][0]
    assert J.read_triangle_count(spark, state).first().triangles == want
