"""Stretches of text in which the same words follow each other again and again.

A run is a stretch of words with a smallest period that no neighbouring word
extends. At its right end lies a square, the period twice, whose two halves
continue differently: a branching tandem repeat. Those are read off an enhanced
suffix array. The suffixes in an interval of it share their first ``depth``
words; a suffix ``i`` begins such a square if ``i + depth`` is in the same
interval but in another child of it, and ends one if ``i - depth`` is. As one of
the two is never in the largest child, only the others are searched. Each
square is then rotated to the left as far as the words allow, which gives its
run, and runs found by several multiples of their period are merged.

Many documents are searched together. Their words are numbered by document, so
that nothing matches across them, and all steps work on whole arrays.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Words that are searched together; a longer document is searched by itself.
SEARCHED_WORDS = 200_000

_RUNS = "array<struct<start: long, length: long, period: long>>"


def prefix_ranks(symbols: np.ndarray) -> list[np.ndarray]:
    """Ranks of all suffixes by their first 1, 2, 4, ... symbols, until all differ; the last symbol must be unique.

    Equal prefixes share the rank of the first of them in sorted order, so the last ranks are a permutation.
    """
    _, inverse, counts = np.unique(symbols, return_inverse=True, return_counts=True)
    levels = [(np.cumsum(counts) - counts)[inverse]]
    tied = np.flatnonzero(counts[inverse] > 1)
    width = 1
    while len(tied):
        ranks = levels[-1]
        old, following = ranks[tied], ranks[tied + width]
        order = np.argsort(old * len(symbols) + following)
        tied, old, following = tied[order], old[order], following[order]
        new_old = np.r_[True, old[1:] != old[:-1]]
        new = new_old | np.r_[True, following[1:] != following[:-1]]
        at = np.arange(len(tied))
        first = np.maximum.accumulate(np.where(new, at, 0))
        ranks = ranks.copy()
        ranks[tied] = old + first - np.maximum.accumulate(np.where(new_old, at, 0))
        levels.append(ranks)
        alone = new & np.r_[new[1:], True]
        tied, width = tied[~alone], 2 * width
    return levels


def shared_words(levels: list[np.ndarray], left: np.ndarray, right: np.ndarray, backwards: bool = False) -> np.ndarray:
    """How many symbols from each pair of positions on are equal, or before them."""
    length = np.zeros(len(left), np.int64)
    for level in range(len(levels) - 1, -1, -1):
        ranks, width = levels[level], 1 << level
        if backwards:
            a, b = left - length - width, right - length - width
            same = (np.minimum(a, b) >= 0) & (ranks[np.maximum(a, 0)] == ranks[np.maximum(b, 0)])
        else:
            same = ranks[left + length] == ranks[right + length]
        length += width * same
    return length


def _last_below(values: np.ndarray, places: np.ndarray, or_equal: bool) -> np.ndarray:
    """For each place, the nearest one to its left whose value is smaller, or is not larger; ``values[0]`` is the least."""
    found = np.arange(-1, len(values) - 1)
    found[0] = 0
    open_ = places
    while len(open_):
        before = found[open_]
        passed = values[before] > values[open_] if or_equal else values[before] >= values[open_]
        open_, before = open_[passed], before[passed]
        # What lies between a place's candidate and the place is too large, so the candidate's own candidate is the next.
        found[open_] = found[before]
    return found[places]


def find_runs(symbols: np.ndarray, least_length: int, least_repeats: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(start, length, period)`` of the runs of ``symbols``, by start and period; the last symbol must be unique."""
    size = len(symbols)
    levels = prefix_ranks(symbols)
    rank = levels[-1]
    suffixes = np.empty(size, np.int64)
    suffixes[rank] = np.arange(size)
    # common[p]: symbols that the suffixes of ranks p - 1 and p share; -1 before the first and after the last.
    common = np.zeros(size + 1, np.int64)
    common[0] = common[size] = -1
    cuts = 1 + np.flatnonzero(levels[0][suffixes[:-1]] == levels[0][suffixes[1:]])
    common[cuts] = shared_words(levels, suffixes[cuts - 1], suffixes[cuts])

    mirrored, mirrored_cuts = common[::-1], size - cuts
    left, right = _last_below(common, cuts, False), size - _last_below(mirrored, mirrored_cuts, False) - 1
    child_left, child_right = _last_below(common, cuts, True), size - _last_below(mirrored, mirrored_cuts, True) - 1
    # Every cut has the child to its right; the first cut of an interval also has the one to its left.
    is_first = child_left == left
    depth = np.r_[common[cuts], common[cuts][is_first]]
    low, high = np.r_[left, left[is_first]], np.r_[right, right[is_first]]
    first, last = np.r_[cuts, left[is_first]], np.r_[child_right, cuts[is_first] - 1]
    # An interval's number: the end at which it is closer to what surrounds it. No two intervals share one.
    number = np.where(common[low] >= common[high + 1], low, high)
    largest = np.full(size, -1, np.int64)
    weight = (last - first) * size + first
    np.maximum.at(largest, number, weight)
    small = np.flatnonzero(weight < largest[number])

    counts = last[small] - first[small] + 1
    child = np.repeat(small, counts)
    member = suffixes[np.arange(len(child)) - np.repeat(np.cumsum(counts) - counts, counts) + first[child]]
    starts, periods = [], []
    for shift in (depth[child], -depth[child]):
        other = member + shift
        inside = np.flatnonzero((other >= 0) & (other < size))
        of, at = child[inside], rank[other[inside]]
        inside = inside[(low[of] <= at) & (at <= high[of]) & ((at < first[of]) | (last[of] < at))]
        starts.append(np.minimum(member[inside], other[inside]))
        periods.append(np.abs(shift[inside]))
    start, period = np.concatenate(starts), np.concatenate(periods)

    turns = shared_words(levels, start, start + period, backwards=True)
    start, length = start - turns, 2 * period + turns
    kept = np.flatnonzero(length >= np.maximum(least_length, least_repeats * period))
    start, length, period = start[kept], length[kept], period[kept]
    # The same stretch with several periods is one run, of the smallest.
    order = np.lexsort((period, length, start))
    start, length, period = start[order], length[order], period[order]
    own = np.r_[True, (start[1:] != start[:-1]) | (length[1:] != length[:-1])][: len(start)]
    start, length, period = start[own], length[own], period[own]
    order = np.lexsort((period, start))
    return start[order], length[order], period[order]


def _searched(ids: list, texts: list[list[bytes]], least_length: int, least_repeats: int) -> pa.RecordBatch:
    """The rows of some documents, given their words."""
    words = pa.array([word for text in texts for word in text], pa.binary()).dictionary_encode()
    lengths = np.array([len(text) for text in texts], np.int64)
    begins = np.cumsum(lengths + 1) - lengths - 1  # a mark follows each document
    owner = np.repeat(np.arange(len(texts)), lengths)
    numbers = len(words.dictionary) + 1
    symbols = np.empty(len(words) + len(texts), np.int64)
    symbols[begins + lengths] = np.arange(len(texts)) * numbers
    places = np.arange(len(words)) + owner
    symbols[places] = owner * numbers + 1 + words.indices.to_numpy()
    start, length, period = find_runs(symbols, least_length, least_repeats)

    of = np.searchsorted(begins, start, side="right") - 1
    change = np.zeros(len(symbols) + 1, np.int64)
    np.add.at(change, start + period, 1)
    np.add.at(change, start + length, -1)
    repeated = np.cumsum(change) > 0
    touched = set(of.tolist())
    collapsed = [
        b" ".join([word for word, drop in zip(text, repeated[begins[n] :].tolist(), strict=False) if not drop] if n in touched else text)
        for n, text in enumerate(texts)
    ]
    runs = pa.StructArray.from_arrays([pa.array(start - begins[of]), pa.array(length), pa.array(period)], ["start", "length", "period"])
    ends = np.searchsorted(of, np.arange(len(texts) + 1))
    return pa.RecordBatch.from_arrays(
        [
            pa.array(ids, pa.int64()),
            pa.array(lengths),
            pa.ListArray.from_arrays(pa.array(ends, pa.int32()), runs),
            pa.array(collapsed, pa.binary()).cast(pa.string()),
        ],
        names=["doc_id", "words", "runs", "collapsed"],
    )


def collapse_runs(
    docs: DataFrame,
    *,
    least_length: int = 6,
    least_repeats: int = 4,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """``(doc_id, words, runs, collapsed)``: each text's periodic runs, and the text with every run cut to its first period.

    ``words`` counts the words between ASCII white space. ``runs`` holds
    ``(start, length, period)``, in words, of every run of ``least_length``
    words and ``least_repeats`` periods or more, by start and then period.
    ``collapsed`` joins by single spaces the words that no run contains after
    its first period.

    A null, empty or blank text has no words, no runs and an empty
    ``collapsed``. Each row is searched by itself, so repeated rows and null ids
    give rows of their own. Other columns are ignored.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, texts, count = [], [], 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                words = (text.as_py() or b"").split()
                if texts and count + len(words) > SEARCHED_WORDS:
                    yield _searched(ids, texts, least_length, least_repeats)
                    ids, texts, count = [], [], 0
                ids.append(doc_id)
                texts.append(words)
                count += len(words) + 1
        if texts:
            yield _searched(ids, texts, least_length, least_repeats)

    return docs.select(F.col(id_column).cast("long"), F.col(text_column).cast("binary")).mapInArrow(
        search, f"doc_id long, words long, runs {_RUNS}, collapsed string"
    )
