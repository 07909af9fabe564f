"""Near-duplicate documents by SimHash fingerprints a few bits apart.

A fingerprint bit is set if it is set in most hashes of the text's shingles.
Fingerprints at most ``max_distance`` bits apart are found by multi-index
hashing: one table for each half of a fingerprint holds the fingerprints by
the value of that half. Two that are near enough differ in one of their halves
by no more than half the distance, so each fingerprint looks up the small
Hamming ball around its value in each table, and what it meets there is
verified by the complete distance.

Near copies of one text can share a half by the thousand. Such a crowded value
is split by the other half: its fingerprints are entered under the complete
values around them, which few can share, and linked to one of those they meet
instead of to each other. Linked fingerprints are merged into components by
rounds of joins, each of which is written out.

Tables that grow with the number of texts are joined by sorting. Balls of values
shrink so much when they are stored that the planner would take them for small
ones and send them whole to the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from frameops.operators.graph import connected_components
from frameops.session import run_folder, stored

SEGMENT_BITS = 32
#: Fingerprints with one value of a half from which on the other half splits them.
CROWD = 64
#: Seed of the shingle hashes.
SEED = 42
#: Hashes whose bits are counted at a time, so that a very long text takes little memory.
COUNTED = 1 << 16


def simhash(text: str, shingle_words: int = 3) -> int:
    """The 64-bit fingerprint of a text, as a signed integer; 0 for a text without words.

    ASCII capitals are lower-cased, and ASCII white space separates words. A
    text with fewer words than a shingle is one shingle.
    """
    words = text.encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(word) + 1 for word in words]) - 1
    count = max(1, len(words) - shingle_words + 1)
    starts = [0, *(ends[: count - 1] + 1).tolist()]
    stops = ends[len(words) - count :].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], SEED) for a, b in zip(starts, stops, strict=True)), np.uint64, count)
    ones = np.zeros(64, np.int64)
    for at in range(0, count, COUNTED):
        part = hashes[at : at + COUNTED].astype(">u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > count).view(">i8")[0])


def simhash_documents(
    docs: DataFrame, *, shingle_words: int = 3, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """``(doc_id, text_hash, fingerprint)`` of every whole text; a null text counts as empty.

    ``text_hash`` tells rows with one id, or with none, apart.
    """

    def take(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [simhash(text.as_py(), shingle_words) for text in batch.column(2)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(found, pa.int64())], names=["doc_id", "text_hash", "fingerprint"]
            )

    text = F.coalesce(F.col(text_column), F.lit(""))
    return docs.select(F.col(id_column).cast("long"), F.xxhash64(text), text).mapInArrow(
        take, "doc_id long, text_hash long, fingerprint long"
    )


def _ball(radius: int, bits: int) -> list[int]:
    """Each change of at most ``radius`` of ``bits`` bits, as a signed 64-bit mask."""
    masks = [sum(1 << b for b in changed) for n in range(radius + 1) for changed in combinations(range(bits), n)]
    return [mask - (1 << 64) if mask >> 63 else mask for mask in masks]


def near_links(fingerprints: DataFrame, max_distance: int, crowd: int = CROWD) -> DataFrame:
    """``(a, b)``: links that join any two distinct fingerprints at most ``max_distance`` bits apart, directly or through others.

    Each link is itself between fingerprints that near. Values of a half that
    more than ``crowd`` fingerprints have are split by the other half.
    """
    low = F.col("fingerprint").bitwiseAND(F.lit((1 << SEGMENT_BITS) - 1))
    high = F.shiftrightunsigned("fingerprint", SEGMENT_BITS)
    table = fingerprints.select("fingerprint", F.explode(F.array(low, high + F.lit(1 << SEGMENT_BITS))).alias("value"))
    crowded = stored(table.groupBy("value").agg(F.count("*").alias("n")).where(F.col("n") > crowd).select("value"), "crowded-values")
    # Of two values, only the smaller one looks up the other.
    ball = F.array(*[F.lit(mask).cast("long") for mask in _ball(max_distance // 2, SEGMENT_BITS)])
    lookups = (
        table.select(F.col("fingerprint").alias("a"), F.col("value").alias("own"), F.explode(ball).alias("mask"))
        .select("a", "own", F.col("own").bitwiseXOR(F.col("mask")).alias("value"))
        .where("value >= own")
        .drop("own")
    )
    uncrowded = table.join(crowded, "value", "left_anti").withColumnRenamed("fingerprint", "b")
    met = lookups.join(uncrowded.hint("merge"), "value")
    in_crowds = lookups.join(crowded, "value", "left_semi").select(F.col("a").alias("fingerprint")).distinct()
    return _near(met.select("a", "b"), max_distance).union(_links_in_crowds(in_crowds, max_distance)).distinct()


def _near(pairs: DataFrame, max_distance: int) -> DataFrame:
    return pairs.where((F.col("a") != F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_distance))


def _links_in_crowds(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Links as in ``near_links``, from fingerprints that meet at a complete value halfway between them."""
    radius = -(-max_distance // 2)
    ball = F.array(*[F.lit(mask).cast("long") for mask in _ball(radius, 2 * SEGMENT_BITS)])
    entries = fingerprints.select("fingerprint", F.explode(ball).alias("mask")).select(
        F.col("fingerprint").bitwiseXOR(F.col("mask")).alias("value"), "fingerprint", F.bit_count("mask").alias("bits")
    )
    # Whoever is near enough to the value to be within the distance of all others there is their centre.
    centre = F.min(F.when(F.col("bits") <= max_distance - radius, F.col("fingerprint"))).over(Window.partitionBy("value"))
    return _near(entries.select(F.col("fingerprint").alias("a"), centre.alias("b")), max_distance)


def near_duplicate_components(
    spark: SparkSession,
    docs: DataFrame,
    *,
    shingle_words: int = 3,
    max_distance: int = 2,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """``(doc_id, text_hash, fingerprint, component, component_id)`` for every document.

    Documents whose fingerprints are at most ``max_distance`` bits apart are
    linked, and so are those linked through others. ``component`` is the least
    fingerprint of a document's component, and ``component_id`` its smallest
    id, or null if none of its rows has one. Texts without words all have
    fingerprint 0. Repeated rows are linked like any other; other columns are
    ignored.
    """
    folder = run_folder(spark, "fingerprints")
    simhash_documents(docs, shingle_words=shingle_words, id_column=id_column, text_column=text_column).write.parquet(f"{folder}/documents")
    rows = spark.read.parquet(f"{folder}/documents")
    rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")).write.parquet(f"{folder}/distinct")
    distinct = spark.read.parquet(f"{folder}/distinct")
    roots = connected_components(near_links(distinct, max_distance))
    placed = distinct.join(roots.withColumnRenamed("node", "fingerprint").hint("merge"), "fingerprint", "left").select(
        "fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("component")
    )
    placed.write.parquet(f"{folder}/placed")
    placed = spark.read.parquet(f"{folder}/placed")
    (
        placed.join(placed.groupBy("component").agg(F.min("first_id").alias("component_id")).hint("merge"), "component")
        .select("fingerprint", "component", "component_id")
        .write.parquet(f"{folder}/components")
    )
    # Both sides are stored tables, so a fingerprint that very many documents share can be split.
    components = spark.read.parquet(f"{folder}/components")
    return rows.join(components.hint("merge"), "fingerprint").select("doc_id", "text_hash", "fingerprint", "component", "component_id")


def without_near_duplicates(
    spark: SparkSession,
    docs: DataFrame,
    *,
    shingle_words: int = 3,
    max_distance: int = 2,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """``docs`` with one row of each component of near duplicates: the one with the smallest id.

    Ids that are null come last, and among equal ids the smallest text hash
    decides. ``docs`` is read more than once, so it should be a stored table.
    """
    members = near_duplicate_components(
        spark, docs, shingle_words=shingle_words, max_distance=max_distance, id_column=id_column, text_column=text_column
    )
    order = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_hash")
    kept = members.groupBy("component").agg(F.min(order).alias("kept")).select("kept.doc_id", "kept.text_hash")
    keyed = docs.withColumns({"_kept_id": F.col(id_column).cast("long"), "_kept_hash": F.xxhash64(F.coalesce(F.col(text_column), F.lit("")))})
    same = keyed["_kept_id"].eqNullSafe(kept["doc_id"]) & (keyed["_kept_hash"] == kept["text_hash"])
    return keyed.join(kept.hint("merge"), same, "left_semi").dropDuplicates(["_kept_id", "_kept_hash"]).drop("_kept_id", "_kept_hash")
