"""Packing tokenized documents into fixed-length training sequences.

Every document is encoded and closed with an end token. Full windows are cut
off its front and need no packing. What is left over is pooled, cut into a few
parts, and dealt over the pool's windows by Karmarkar-Karp multiway
differencing: the two partial partitions with the largest imbalance are merged
again and again, the fullest windows of one onto the emptiest of the other.
The windows come out nearly equal; if one exceeds the sequence length, the
pool is dealt again over one window more.

Each task packs the documents of its own input partition, so no text is
shuffled, and holds one pool and one Arrow batch at a time.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from frameops.llm.vocabularies import byte_bpe, read_vocabulary, token_ids

#: Windows in a pool: enough parts to balance, few enough to deal quickly.
POOL_WINDOWS = 128
#: Left-over parts are at most this share of a window, so that several meet in each.
PARTS_PER_WINDOW = 4
#: Tokens per window that a full pool leaves free for what differencing cannot even out.
SPARE_TOKENS = 5

PIECES = "doc_id long, start long, ids binary, length long, doc_tokens long, sequence_id long, offset long"


def balanced_windows(sizes: list[int], windows: int) -> list[int]:
    """The window, from 0, of each size, by multiway differencing.

    A partial partition is an array of window loads less their minimum and an
    array of the trees of parts in those windows (-1: none).
    """
    if windows == 1 or not sizes:
        return [0] * len(sizes)
    heap = []
    for part, size in enumerate(sizes):
        loads, trees = np.zeros(windows, np.int64), np.full(windows, -1, np.int64)
        loads[-1], trees[-1] = size, part
        heap.append((-size, part, loads, trees))
    heapq.heapify(heap)
    children: list[tuple[int, int]] = []
    serial = len(sizes)
    while len(heap) > 1:
        _, _, loads, trees = heapq.heappop(heap)
        _, _, other_loads, other_trees = heapq.heappop(heap)
        # Loads are kept ascending, so the reversed array puts full windows onto empty ones.
        loads, other_trees = loads + other_loads[::-1], other_trees[::-1]
        both = np.flatnonzero((trees >= 0) & (other_trees >= 0))
        merged = np.maximum(trees, other_trees)
        first = len(sizes) + len(children)
        children.extend(zip(trees[both].tolist(), other_trees[both].tolist(), strict=True))
        merged[both] = np.arange(first, first + len(both))
        order = np.argsort(loads, kind="stable")
        loads = loads[order] - loads[order[0]]
        heapq.heappush(heap, (-int(loads[-1]), serial, loads, merged[order]))
        serial += 1
    window_of = [0] * len(sizes)
    for window, root in enumerate(heap[0][3].tolist()):
        waiting = [root] if root >= 0 else []
        while waiting:
            tree = waiting.pop()
            if tree < len(sizes):
                window_of[tree] = window
            else:
                waiting.extend(children[tree - len(sizes)])
    return window_of


def packed_windows(sizes: list[int], capacity: int) -> list[int]:
    """The window of each size so that no window exceeds ``capacity``, in as few as differencing finds."""
    windows = max(1, -(-sum(sizes) // capacity))
    while True:
        window_of = balanced_windows(sizes, windows)
        if np.bincount(window_of, weights=sizes, minlength=1).max(initial=0) <= capacity:
            return window_of
        windows += 1


def _cut(start: int, length: int, most: int) -> Iterator[tuple[int, int]]:
    """``length`` tokens from ``start`` in the fewest nearly equal parts of at most ``most``."""
    parts = -(-length // most)
    for n in range(parts):
        begin, end = length * n // parts, length * (n + 1) // parts
        yield start + begin, end - begin


class _Packer:
    """Takes documents one by one and hands out rows of pieces, sequence by sequence."""

    def __init__(self, first_sequence: int, length: int):
        self.sequence, self.length = first_sequence, length
        self.pool: list[tuple] = []  # (doc_id, start, ids, doc_tokens)
        self.pooled, self.rows = 0, []

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        total, start = len(ids), 0
        while total - start >= self.length:
            self._write([(doc_id, start, ids[start : start + self.length], total)])
            start += self.length
        room = POOL_WINDOWS * (self.length - SPARE_TOKENS)
        while start < total:
            taken = min(total - start, room - self.pooled)
            for begin, size in _cut(start, taken, max(1, self.length // PARTS_PER_WINDOW)):
                self.pool.append((doc_id, begin, ids[begin : begin + size].copy(), total))
            self.pooled += taken
            start += taken
            if self.pooled >= room:
                self.deal()

    def deal(self) -> None:
        """Empty the pool into sequences."""
        by_window: dict[int, list[tuple]] = {}
        for piece, window in zip(self.pool, packed_windows([len(p[2]) for p in self.pool], self.length), strict=True):
            by_window.setdefault(window, []).append(piece)
        for pieces in by_window.values():
            self._write(pieces)
        self.pool, self.pooled = [], 0

    def _write(self, pieces: list[tuple]) -> None:
        offset = 0
        for doc_id, start, ids, total in pieces:
            self.rows.append((doc_id, start, ids.tobytes(), len(ids), total, self.sequence, offset))
            offset += len(ids)
        self.sequence += 1

    def take_rows(self) -> pa.RecordBatch:
        columns = list(zip(*self.rows, strict=True)) or [()] * 7
        self.rows = []
        kinds = [pa.int64(), pa.int64(), pa.binary(), *[pa.int64()] * 4]
        names = ["doc_id", "start", "ids", "length", "doc_tokens", "sequence_id", "offset"]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=names)


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    length: int = 1024,
    end_id: int = 0,
) -> DataFrame:
    """Pack whole documents into sequences of at most ``length`` tokens.

    Returns a row per piece of a document: ``doc_id``; ``start``, the number of
    its document's tokens before it; ``ids``, its tokens as little-endian
    unsigned 32-bit integers; ``length``; ``doc_tokens``, the document's tokens
    with the end token; ``sequence_id``, unique but not gapless; and
    ``offset``, its place in the sequence. The pieces of a sequence follow each
    other without gaps; what a sequence lacks to ``length`` is padding.

    A null or empty text is packed as its end token alone. Repeated rows and
    rows with a null id are packed each by itself. An empty table gives no
    rows. Other columns are ignored.
    """
    vocabulary = read_vocabulary(tokenizer_path)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = byte_bpe(vocabulary)
        packer = _Packer(TaskContext.get().partitionId() << 40, length)
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                ids = token_ids(encoding, text.as_py() or "")
                ids.append(end_id)
                packer.add(doc_id, np.array(ids, "<u4"))
                if len(packer.rows) >= 10_000:
                    yield packer.take_rows()
        packer.deal()
        yield packer.take_rows()

    return docs.select(F.col(id_column).cast("long"), F.col(text_column)).mapInArrow(pack, PIECES)
