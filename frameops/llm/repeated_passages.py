"""Removal of passages that an earlier document already holds, whatever surrounds them.

Passages are found by seed and extend. Of every ``least_words`` consecutive
words, the sequence of ``SEED_WORDS`` with the least hash is an anchor
(winnowing), so two documents that share so long a passage also share an anchor
in it, and neighbouring windows mostly share theirs. Documents are joined on
their anchors. What an anchor stands for is the stretch of all windows that
chose it, its context, and matches are extended over that in two steps:

* A context that an earlier document holds too is a repeat as a whole. This
  settles copies and the inside of passages, however many documents share them.
* What is left are contexts that occur here first, though others grow from the
  same anchor: the ends of passages, and edited places. There the anchor is
  extended both ways by single words, to every window that contains it, and
  windows that an earlier document reaches as well are repeats.

Overlapping repeats make up the maximal ones, whose words are removed. Only
hashes, ids and places are joined, one row for about 20 words, and a row for
each window only in the second step. Groups of equal contexts or windows are
reduced to their smallest id before they are shuffled, never to pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from frameops.session import stored

SEED_WORDS = 10
#: Words that are hashed together; a longer document is hashed by itself.
HASHED_WORDS = 200_000
#: Odd multiplier of the rolling hash, and its inverse modulo 2^64.
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)

_CONTEXTS = "doc_id long, text_hash long, anchor long, context long, start int, windows int"
_WINDOWS = "doc_id long, text_hash long, anchor long, window long, start int"
_KEY = ["doc_id", "text_hash"]


def split_words(text: bytes | None) -> list[bytes]:
    """The words between ASCII white space."""
    return (text or b"").split()


class HashedWords:
    """Hashes of any word sequence of some documents, whose words are numbered through."""

    def __init__(self, texts: list[list[bytes]]):
        words = pa.array([word for text in texts for word in text], pa.binary()).dictionary_encode()
        hashes = np.array([xxh64_intdigest(word) for word in words.dictionary.to_pylist()], np.uint64)
        lengths = np.array([len(text) for text in texts], np.int64)
        self.owner = np.repeat(np.arange(len(texts)), lengths)
        self.begins = np.cumsum(lengths) - lengths
        power = np.cumprod(np.full(len(words), _BASE, np.uint64))
        self.sums = np.zeros(len(words) + 1, np.uint64)
        np.cumsum(hashes[words.indices.to_numpy()] * power, out=self.sums[1:])
        self.shift = np.cumprod(np.full(len(words), _INVERSE, np.uint64))

    def between(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """A hash of the words from each start to before its end, the same wherever they stand."""
        mixed = (self.sums[ends] - self.sums[starts]) * self.shift[starts]
        mixed ^= mixed >> np.uint64(32)
        mixed *= np.uint64(_BASE)
        return mixed ^ mixed >> np.uint64(29)


def anchored_contexts(hashed: HashedWords, least_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """``(anchor, context, first window, windows)`` of every stretch of windows with one anchor."""
    size = len(hashed.owner)
    if size < least_words:
        return (np.zeros(0, np.int64),) * 4
    starts = np.arange(size - SEED_WORDS + 1)
    seeds = hashed.between(starts, starts + SEED_WORDS)
    # The first least seed of so many seeds, from spans that double.
    least, span, seeds_in_window = starts, 1, least_words - SEED_WORDS + 1
    while span < seeds_in_window:
        step = min(span, seeds_in_window - span)
        near, far = least[:-step], least[step:]
        least = np.where(seeds[far] < seeds[near], far, near)
        span += step
    windows = np.flatnonzero(hashed.owner[: size - least_words + 1] == hashed.owner[least_words - 1 :])
    chosen = least[windows]
    first = np.flatnonzero(np.r_[True, chosen[1:] != chosen[:-1]][: len(chosen)])
    counts = np.diff(np.r_[first, len(chosen)])
    begin = windows[first]
    return seeds[chosen[first]].view(np.int64), hashed.between(begin, begin + counts + least_words - 1).view(np.int64), begin, counts


def _hashed_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Table, HashedWords]]:
    """Rows whose third column is a text, a bounded number of words at a time, with their words."""
    for batch in batches:
        first, texts, count = 0, [], 0
        for row, text in enumerate(batch.column(2)):
            words = split_words(text.as_py())
            if texts and count + len(words) > HASHED_WORDS:
                yield batch.slice(first, row - first), HashedWords(texts)
                first, texts, count = row, [], 0
            texts.append(words)
            count += len(words)
        if texts:
            yield batch.slice(first), HashedWords(texts)


def _contexts(docs: DataFrame, least_words: int) -> DataFrame:
    """A row for each context of ``(doc_id, text_hash, text)``, with its first window and their number."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, hashed in _hashed_batches(batches):
            anchor, context, begin, counts = anchored_contexts(hashed, least_words)
            of = hashed.owner[begin]
            yield pa.RecordBatch.from_arrays(
                [
                    *[rows.column(c).take(pa.array(of)) for c in (0, 1)],
                    *[pa.array(x) for x in (anchor, context)],
                    *[pa.array(x, pa.int32()) for x in (begin - hashed.begins[of], counts)],
                ],
                names=["doc_id", "text_hash", "anchor", "context", "start", "windows"],
            )

    return docs.mapInArrow(find, _CONTEXTS)


def _extended(docs: DataFrame, least_words: int) -> DataFrame:
    """A row for each window of the contexts listed in ``(doc_id, text_hash, text, contexts)``."""

    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, hashed in _hashed_batches(batches):
            lists = rows.column("contexts")
            anchor, start, windows = (lists.flatten().field(n).to_numpy() for n in ("anchor", "start", "windows"))
            of = np.repeat(np.repeat(np.arange(len(rows)), lists.value_lengths().to_numpy()), windows)
            place = np.arange(len(of)) - np.repeat(np.cumsum(windows) - windows, windows) + np.repeat(start, windows)
            begin = place + hashed.begins[of]
            yield pa.RecordBatch.from_arrays(
                [
                    *[rows.column(c).take(pa.array(of)) for c in (0, 1)],
                    pa.array(np.repeat(anchor, windows)),
                    pa.array(hashed.between(begin, begin + least_words).view(np.int64)),
                    pa.array(place, pa.int32()),
                ],
                names=["doc_id", "text_hash", "anchor", "window", "start"],
            )

    return docs.mapInArrow(extend, _WINDOWS)


def _repeats(spark: SparkSession, texts: DataFrame, least_words: int) -> DataFrame:
    """``(doc_id, text_hash, start, end)``: words of ``(doc_id, text_hash, text)`` that an earlier document holds."""
    contexts = stored(_contexts(texts, least_words), "contexts")
    shared = contexts.groupBy("anchor").agg(
        (F.min("doc_id") < F.max("doc_id")).alias("shared"), (F.min("context") < F.max("context")).alias("varied")
    )
    # Each side of these joins is a stored table, so an anchor or context that very many documents share can be split.
    candidates = stored(contexts.join(stored(shared.where("shared").drop("shared"), "anchors"), "anchor"), "candidates")
    first = stored(candidates.groupBy("anchor", "context").agg(F.min("doc_id").alias("first")), "first-contexts")
    placed = stored(candidates.join(first, ["anchor", "context"]), "placed-contexts")
    whole = placed.where("doc_id > first").select(*_KEY, "start", (F.col("start") + F.col("windows") + (least_words - 1)).alias("end"))

    unsettled = placed.where("doc_id = first and varied").groupBy(_KEY).agg(F.collect_list(F.struct("anchor", "start", "windows")).alias("contexts"))
    windows = stored(_extended(texts.join(stored(unsettled, "unsettled"), _KEY), least_words), "windows")
    reached = windows.groupBy("anchor", "window").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
    reached = stored(reached.where("first < last").drop("last"), "first-windows")
    extended = windows.join(reached, ["anchor", "window"]).where("doc_id > first").select(*_KEY, "start", (F.col("start") + least_words).alias("end"))
    return whole.union(extended)


def remove_repeated_passages(
    spark: SparkSession,
    docs: DataFrame,
    *,
    least_words: int = 50,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """``(doc_id, words, removed, kept)``: each text without the passages that a document with a smaller id holds.

    A word is removed if it lies in ``least_words`` consecutive words that also
    follow each other in a document with a smaller id. ``words`` counts the
    text's words between ASCII white space, ``removed`` those removed, and
    ``kept`` joins the others by single spaces. Documents are compared as they
    came in, so removing words in one keeps none in another.

    A null, empty or blank text has no words. Rows with a null id lose nothing
    and take nothing from others. Rows with the same id take nothing from each
    other. Other columns are ignored. ``docs`` is read three times, so it should
    be a stored table.
    """
    if least_words < SEED_WORDS:
        raise ValueError(f"least_words must be at least {SEED_WORDS}")
    text = F.col(text_column).cast("binary")
    texts = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.xxhash64(text).alias("text_hash"), text.alias("text"))
    repeats = _repeats(spark, texts.where("doc_id is not null and text is not null"), least_words)
    spans = stored(repeats.groupBy(_KEY).agg(F.collect_list(F.struct("start", "end")).alias("spans")), "repeats")

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, removed, kept = [], [], []
            for text, found in zip(batch.column(1), batch.column(2), strict=True):
                words = split_words(text.as_py())
                dropped = np.zeros(0, np.int64)
                if found.is_valid:
                    change = np.zeros(len(words) + 1, np.int64)
                    np.add.at(change, found.values.field("start").to_numpy(), 1)
                    np.add.at(change, found.values.field("end").to_numpy(), -1)
                    covered = np.cumsum(change) > 0
                    dropped = np.flatnonzero(covered)
                counts.append(len(words))
                removed.append(len(dropped))
                kept.append(b" ".join([w for w, out in zip(words, covered.tolist(), strict=False) if not out] if len(dropped) else words))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())],
                names=["doc_id", "words", "removed", "kept"],
            )

    return texts.join(spans, _KEY, "left").select("doc_id", "text", "spans").mapInArrow(
        remove, "doc_id long, words long, removed long, kept string"
    )
