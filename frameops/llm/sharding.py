"""Splitting a corpus into a fixed number of shards of nearly equal size.

Equal texts must not be parted. Texts are grouped into slices of a hash space,
which the cuts can't part, and the slices are ordered by size. The smallest
shard capacity for which that order can be cut into the given number of shards
is found by binary search, with a greedy pass to check each guess, and the
order is cut there.

The number of slices is fixed, so what the driver sees of the corpus, a total
for each slice, is as small at any input size.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from frameops.session import run_folder

#: Slices of the hash space: 4096 for each of 16 shards, so one is a small part of any shard.
SLICES = 65_536
#: Tasks that number a shard's rows, at most; each writes a file.
FILES_PER_SHARD = 32


def _runs(ends: np.ndarray, shards: int, capacity: int) -> list[int] | None:
    """Where ``shards`` runs end if each is filled up to ``capacity`` in turn; None if they can't hold all."""
    stops, filled = [], 0
    for _ in range(shards):
        stops.append(int(np.searchsorted(ends, filled + capacity, side="right")))
        filled = int(ends[stops[-1] - 1]) if stops[-1] else 0
    return stops if stops[-1] == len(ends) else None


def contiguous_shards(sizes: np.ndarray, shards: int) -> list[int]:
    """Where each shard but the first begins, so that the largest of ``shards`` runs of ``sizes`` is as small as can be.

    Within that capacity, each cut is as near as possible to an even share of
    what is left, so that the last shard is not the one that stays small.
    """
    if not len(sizes):
        return []
    ends = np.cumsum(sizes)
    low, high = int(sizes.max()), int(ends[-1])
    while low < high:
        middle = (low + high) // 2
        if _runs(ends, shards, middle) is None:
            low = middle + 1
        else:
            high = middle
    # From the back, the same greedy pass tells how early a shard may stop.
    earliest = [len(sizes) - stop for stop in _runs(np.cumsum(sizes[::-1]), shards, low)[-2::-1]]
    begins, filled = [], 0
    for left, least in zip(range(shards, 1, -1), earliest, strict=True):
        even = filled + (int(ends[-1]) - filled) / left
        cut = int(np.searchsorted(ends, even))
        if cut < len(ends) and ends[cut] - even < even - (ends[cut - 1] if cut else 0):
            cut += 1
        most = int(np.searchsorted(ends, filled + low, side="right"))
        cut = min(max(cut, least), most)
        begins.append(cut)
        filled = int(ends[cut - 1]) if cut else 0
    return begins


def text_slice(text: Column, slices: int = SLICES) -> Column:
    """The slice of the hash space that a text falls into; null counts as empty."""
    return F.pmod(F.xxhash64(F.coalesce(text, F.lit(""))), F.lit(slices)).cast("int")


def shard_documents(
    spark: SparkSession, docs: DataFrame, shards: int = 16, *, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """``(doc_id, size, text_crc32, shard, slot)``: every document's shard, with nearly equal bytes in each.

    ``size`` is the text's UTF-8 bytes and 1 for the row. Equal texts share a
    shard; null counts as an empty text. ``slot`` numbers a shard's rows from 0
    without gaps. Repeated rows get a slot each. Other columns are ignored.

    The slim rows are written below the checkpoint folder twice: as read, and
    by shard, where a row's slot is its place in its file after the rows of the
    shard's earlier files. So no task holds a whole shard, however large.
    """
    text = F.col(text_column)
    measured, placed = run_folder(spark, "text-sizes"), run_folder(spark, "shards")
    docs.select(
        F.col(id_column).cast("long").alias("doc_id"),
        (F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 1).alias("size"),
        F.crc32(F.coalesce(text, F.lit("")).cast("binary")).alias("text_crc32"),
        text_slice(text).alias("slice"),
    ).write.parquet(measured)
    rows = spark.read.parquet(measured)

    totals = rows.groupBy("slice").agg(F.sum("size").alias("size")).toPandas()
    # Large slices first: the many small ones that follow even out the last shards.
    totals = totals.sort_values(["size", "slice"], ascending=[False, True])
    begins = contiguous_shards(totals["size"].to_numpy(), shards)
    totals["shard"] = np.searchsorted(begins, np.arange(len(totals)), side="right").astype("int32")
    shard_of = spark.createDataFrame(totals[["slice", "shard"]], "slice int, shard int")

    dealt = F.pmod(F.xxhash64("doc_id", "size"), F.lit(FILES_PER_SHARD))
    (
        rows.join(F.broadcast(shard_of), "slice")
        .select("doc_id", "size", "text_crc32", "shard")
        .repartition("shard", dealt)
        .write.partitionBy("shard")
        .parquet(placed)
    )
    kinds = "doc_id long, size long, text_crc32 long, shard int"
    files = spark.read.schema(kinds).parquet(placed).select("*", "_metadata.file_path", "_metadata.row_index")
    earlier = Window.partitionBy("shard").orderBy("file_path").rowsBetween(Window.unboundedPreceding, -1)
    before = (
        files.groupBy("shard", "file_path")
        .count()
        .select("file_path", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"))
    )
    return files.join(before, "file_path").select(
        "doc_id", "size", "text_crc32", "shard", (F.col("before") + F.col("row_index")).alias("slot")
    )
