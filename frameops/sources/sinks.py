"""Writers for the text outputs: posting files and dense raster frames."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_sorted_lines(df: DataFrame, line_col: str, sort_cols: list[str], path: str) -> None:
    """Write one text output of ``line_col`` in ``sort_cols`` order, replacing ``path`` whole.

    The global sort range-partitions the rows, so part files are written in
    order and each one is sorted; no single task holds the whole output.
    """
    df.orderBy(*sort_cols).select(line_col).write.mode("overwrite").text(path)


def write_sorted_lines_per_group(
    df: DataFrame, group_col: str, line_col: str, sort_cols: list[str], path: str
) -> None:
    """Write one text output per value of ``group_col`` (``path/<group_col>=<value>/``)."""
    (
        df.orderBy(group_col, *sort_cols)
        .select(group_col, line_col)
        .write.mode("overwrite")
        .partitionBy(group_col)
        .text(path)
    )


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a text output back as ``(line)`` rows."""
    return spark.read.text(path).withColumnRenamed("value", "line")


def read_corpus_files(spark: SparkSession, path: str) -> DataFrame:
    """Scan a folder of text files line by line -> ``(doc_id, line_no, line)``.

    ``doc_id`` is the base file name, decoded from the URL form Spark's file
    metadata uses. Text splits carry no line numbers, so ``line_no`` is a key
    unique to each scanned line (increasing in file order within a split),
    which is all the keyword jobs need to tell lines apart.
    """
    raw = spark.read.text(path).select(
        F.col("value").alias("line"),
        F.url_decode(F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B"))).alias("doc_id"),
    )
    return raw.select("doc_id", F.monotonically_increasing_id().alias("line_no"), "line")
