"""Context-triggered piecewise hashes: fingerprints that stay alike when texts are edited.

A hash rolls over the text, seven bytes at a time, and ends a chunk wherever it
first hits a pattern in some new way, so an edit changes few chunks, and
repeated lines don't end more of them. Each chunk leaves one symbol in the
signature. The pattern's length sets the mean chunk size; a fingerprint has
signatures for the size that suits the text's length and for the next one,
twice as large. Two fingerprints are compared at a size both have, by the edit
distance of their signatures.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from frameops.session import default_parallelism

WINDOW = 7
#: The pattern is long enough for at most so many chunks in a usual text, and has so many bits at least.
MEAN_CHUNKS = 64
LEAST_BITS = 3
#: A symbol has 12 bits, written as two of these.
ALPHABET = np.frombuffer(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/", np.uint8)


def _rolling_hashes(data: np.ndarray) -> np.ndarray:
    """A well-mixed 32-bit hash of the window that ends at each byte."""
    padded = np.zeros(len(data) + WINDOW - 1, np.uint32)
    padded[WINDOW - 1 :] = data
    hashes = np.zeros(len(data), np.uint32)
    for n in range(WINDOW):
        hashes *= np.uint32(0x01000193)
        hashes += padded[n : n + len(data)]
    hashes ^= hashes >> np.uint32(15)
    hashes *= np.uint32(0x85EBCA6B)
    hashes ^= hashes >> np.uint32(13)
    return hashes


def _signature(sums: np.ndarray, ends: np.ndarray) -> str:
    """A symbol for each chunk, from the sum of the window hashes that end in it."""
    bounds = sums[np.append(ends, len(sums) - 1)]
    chunks = np.diff(bounds, prepend=np.uint64(0)) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(52)
    if len(ends) and ends[-1] == len(sums) - 1:
        chunks = chunks[:-1]
    return np.column_stack([ALPHABET[chunks >> np.uint64(6)], ALPHABET[chunks & np.uint64(63)]]).tobytes().decode()


def fingerprint(text: bytes) -> str:
    """``bits:signature:signature of chunks twice as large``; no signatures for an empty text."""
    if not text:
        return f"{LEAST_BITS}::"
    hashes = _rolling_hashes(np.frombuffer(text, np.uint8))
    sums = np.cumsum(hashes, dtype=np.uint64)
    bits = max(LEAST_BITS, (len(text) // MEAN_CHUNKS).bit_length())
    fine = np.flatnonzero((hashes & np.uint32((1 << bits) - 1)) == 0)
    fine = np.sort(fine[np.unique(hashes[fine], return_index=True)[1]])
    coarse = fine[hashes[fine] >> np.uint32(bits) & np.uint32(1) == 0]
    return f"{bits}:{_signature(sums, fine)}:{_signature(sums, coarse)}"


def _alike(left: str, right: str) -> float:
    """1 less the share of symbols to delete and insert to turn one signature into the other.

    The longest common subsequence is found a row at a time, as bits of an integer.
    """
    a = [left[n : n + 2] for n in range(0, len(left), 2)]
    b = [right[n : n + 2] for n in range(0, len(right), 2)]
    if not a or not b:
        return 0.0
    places: dict[str, int] = {}
    for n, symbol in enumerate(a):
        places[symbol] = places.get(symbol, 0) | 1 << n
    every = (1 << len(a)) - 1
    open_places = every
    for symbol in b:
        if matched := open_places & places.get(symbol, 0):
            open_places = ((open_places + matched) | (open_places - matched)) & every
    return 2 * (len(a) - open_places.bit_count()) / (len(a) + len(b))


def likeness(left: str, right: str) -> float:
    """Likeness of two fingerprints, 0 to 1; equal ones have 1, and those without a common chunk size 0."""
    if left == right:
        return 1.0
    left_bits, left_fine, left_coarse = left.split(":")
    right_bits, right_fine, right_coarse = right.split(":")
    match int(left_bits) - int(right_bits):
        case 0:
            return _alike(left_fine, right_fine)
        case 1:
            return _alike(left_fine, right_coarse)
        case -1:
            return _alike(left_coarse, right_fine)
    return 0.0


def fingerprint_documents(docs: DataFrame, *, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``(doc_id, fingerprint)`` of every whole text; null counts as empty, and other columns are ignored."""

    def take(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint((text.as_py() or "").encode()) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.string())], names=["doc_id", "fingerprint"])

    return docs.select(F.col(id_column).cast("long"), F.col(text_column)).mapInArrow(take, "doc_id long, fingerprint string")


SPLICED = (
    "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
    "near_edited double, near_next double"
)


def spliced_likeness(docs: DataFrame, *, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """How alike each document is to a half-rewritten copy of itself, and to the next document.

    The copy's last half (the shorter one, in code points) is replaced by as
    many code points from the start of the next document by id, or all it has;
    the first document follows the last. Returns ``SPLICED``, with ``near_edited``
    and ``near_next`` the two likenesses.

    A null text is an empty one. A null id comes before all others, and rows
    with one id follow each other by fingerprint. Other columns are ignored.

    Documents are dealt into ranges of ids, as many as there are shuffle
    partitions; the first document of each range also goes to the range before
    it. Texts travel compressed.
    """
    spark = docs.sparkSession
    lowest = -(1 << 63)
    keyed = docs.select(F.coalesce(F.col(id_column).cast("long"), F.lit(lowest)).alias("key"), F.col(text_column).alias("text"), F.col(id_column).cast("long").alias("id"))
    ranges = default_parallelism(spark)
    cuts = keyed.select(F.percentile_approx("key", [n / ranges for n in range(1, ranges)] or [0.5], 20 * ranges)).first()[0]
    cuts = np.unique(np.array([lowest, *(cuts or [])], np.int64))

    def first_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = np.sort(batch.column(0).to_numpy())
            at, first = np.unique(np.searchsorted(cuts, keys, side="right"), return_index=True)
            yield pa.RecordBatch.from_pydict({"range": at.astype(np.int64), "key": keys[first]})

    firsts = keyed.select("key").mapInArrow(first_keys, "range long, key long").groupBy("range").agg(F.min("key").alias("key"))
    begins = np.array(sorted(row["key"] for row in firsts.collect()), np.int64)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pack = zstandard.ZstdCompressor(level=1).compress
        for batch in batches:
            keys = batch.column(0).to_numpy()
            texts = [(text.as_py() or "").encode() for text in batch.column(1)]
            at = np.searchsorted(begins, keys, side="right") - 1
            again = np.flatnonzero(begins[at] == keys)
            rows = np.append(np.arange(len(keys)), again)
            columns = {
                "range": pa.array(np.append(at, (at[again] - 1) % len(begins)), pa.int64()),
                "follows": pa.array(rows != np.append(np.arange(len(keys)), np.full(len(again), -1))),
                "key": pa.array(keys[rows]),
                "id": batch.column(2).take(pa.array(rows)),
                "fingerprint": pa.array([fingerprint(text) for text in texts], pa.string()).take(pa.array(rows)),
                "text": pa.array([pack(text) for text in texts], pa.binary()).take(pa.array(rows)),
            }
            yield pa.RecordBatch.from_pydict(columns)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpack = zstandard.ZstdDecompressor().decompress
        kinds = [pa.int64(), pa.int64(), *[pa.string()] * 3, *[pa.float64()] * 2]
        names = [field.split()[0] for field in SPLICED.split(", ")]
        last = None
        for batch in batches:
            rows = []
            for in_range, follows, _, doc_id, own, packed in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                text = unpack(packed).decode()
                if last and last[0] == in_range:
                    _, last_id, last_own, last_text = last
                    half = len(last_text) // 2
                    edited = (last_text[: len(last_text) - half] + text[:half]).encode()
                    mark = fingerprint(edited)
                    rows.append(
                        (
                            last_id,
                            len(last_text),
                            hashlib.sha256(edited).hexdigest(),
                            last_own,
                            mark,
                            likeness(last_own, mark),
                            likeness(last_own, own),
                        )
                    )
                last = None if follows else (in_range, doc_id, own, text)
            if rows:
                columns = zip(*rows, strict=True)
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=names)

    return (
        keyed.mapInArrow(deal, "range long, follows boolean, key long, id long, fingerprint string, text binary")
        .repartition("range")
        .sortWithinPartitions("range", "follows", "key", "id", "fingerprint")
        .mapInArrow(compare, SPLICED)
    )
