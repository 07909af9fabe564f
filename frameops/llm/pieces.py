"""Encoding texts into SentencePiece ids without running merges over them.

Merging by score gives each prefix of a word one encoding, and the last piece
of that encoding is the same however the word goes on up to there. So a table
of last pieces, one for each prefix, holds the whole result. An automaton finds
every piece that ends at a character; the one that belongs in the table is the
one whose left neighbour, taken from the table, it can stand beside: merging
the two pieces' characters gives just those two again. The ids are then read
off the table from the end of the word.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from functools import lru_cache
from struct import pack

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from frameops.llm.vocabularies import read_vocabulary

SPACE = "▁"
#: Words and piece pairs whose results are kept in each Python process.
KEPT_WORDS = 400_000
KEPT_PAIRS = 500_000


class PieceEncoder:
    """Encodes with the merge-type vocabulary of a SentencePiece model that keeps white space as it is."""

    def __init__(self, model: bytes):
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.size = size = self.library.vocab_size()
        special = lambda i: self.library.is_control(i) or self.library.is_unknown(i) or self.library.is_byte(i)
        self.piece = {i: self.library.id_to_piece(i) for i in range(size) if not special(i)}
        self.score = {piece: self.library.get_score(i) for i, piece in self.piece.items()}
        self.id_of = {piece: i for i, piece in self.piece.items()}
        self.characters = {piece for piece in self.id_of if len(piece) == 1}
        if any(SPACE in piece.lstrip(SPACE) for piece in self.id_of):
            raise ValueError("pieces of this vocabulary cross from one word into the next")
        self.byte_ids = [self.library.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.matches = ahocorasick.Automaton()
        for piece, i in self.id_of.items():
            self.matches.add_word(piece, (len(piece), i))
        self.matches.make_automaton()
        self.words: dict[str, bytes] = {}
        self.pairs: dict[int, bool] = {}

    def merged(self, text: str) -> list[str]:
        """Pieces of a short text by merging itself: the best-scored pair first, the leftmost of equals."""
        pieces: list[str | None] = list(text)
        after, before = list(range(1, len(text) + 1)), list(range(-1, len(text) - 1))
        waiting: list[tuple[float, int, int, str]] = []

        def offer(left: int, right: int) -> None:
            if 0 <= left and right < len(text) and (both := pieces[left] + pieces[right]) in self.score:
                heapq.heappush(waiting, (-self.score[both], left, right, both))

        for n in range(len(text) - 1):
            offer(n, n + 1)
        while waiting:
            _, left, right, both = heapq.heappop(waiting)
            if pieces[left] is None or pieces[right] is None or pieces[left] + pieces[right] != both or after[left] != right:
                continue
            pieces[left], pieces[right] = both, None
            after[left] = after[right]
            if after[left] < len(text):
                before[after[left]] = left
            offer(before[left], left)
            offer(left, after[left])
        return [piece for piece in pieces if piece is not None]

    def _beside(self, left: int, right: int) -> bool:
        """Whether ``right`` can follow ``left``; 0 on the left stands for the start of a word."""
        if len(self.pairs) >= KEPT_PAIRS:
            self.pairs.clear()
        pieces = [self.piece[i] for i in (left, right) if i]
        fits = self.pairs[left * self.size + right] = self.merged("".join(pieces)) == pieces
        return fits

    def _known(self, text: str) -> list[int]:
        """Ids of a text whose characters all are pieces."""
        last, pairs, size, done = [0] * (len(text) + 1), self.pairs, self.size, -1
        for end, (length, piece) in self.matches.iter(text):
            if end != done:
                left = last[end + 1 - length]
                fits = pairs.get(left * size + piece)
                if fits or fits is None and self._beside(left, piece):
                    last[end + 1], done = piece, end
        ids, at = [], len(text)
        while at:
            ids.append(last[at])
            at -= len(self.piece[last[at]])
        return ids[::-1]

    def _word(self, word: str) -> list[int]:
        """Ids of a word with its mark in front. Characters that are no pieces become their bytes, and part the rest."""
        if self.characters.issuperset(word):
            return self._known(word)
        ids, known = [], ""
        for c in word:
            if c in self.characters:
                known += c
            else:
                ids += self._known(known)
                ids += [self.byte_ids[b] for b in c.encode()]
                known = ""
        return ids + self._known(known)

    def _part(self, part: str) -> bytes:
        """Ids of spaces, a word, or both, as 32-bit integers.

        Spaces merge with each other last, so the word has first claim on the space before it.
        """
        word = part.lstrip(SPACE)
        spaces, ids = len(part) - len(word), []
        if word:
            ids = self._word(SPACE + word)
            if ids[0] == self.id_of[SPACE]:
                ids = ids[1:]
            else:
                spaces -= 1
        if spaces:
            ids = [self.id_of[piece] for piece in self.merged(SPACE * spaces)] + ids
        return pack(f"<{len(ids)}i", *ids)

    def encode(self, text: str) -> np.ndarray:
        if not text:
            return np.empty(0, "<i4")
        parts, spaces, words = [], 0, self.words
        for word in text.replace(SPACE, " ").split(" "):
            spaces += 1
            if word:
                part = SPACE * spaces + word if spaces > 1 else word
                ids = words.get(part)
                if ids is None:
                    ids = self._part(part if spaces > 1 else SPACE + word)
                    if len(words) < KEPT_WORDS:
                        words[part] = ids
                parts.append(ids)
                spaces = 0
        if spaces:
            parts.append(self._part(SPACE * spaces))
        return np.frombuffer(b"".join(parts), "<i4")


@lru_cache(maxsize=1)
def piece_encoder(model: bytes) -> PieceEncoder:
    return PieceEncoder(model)


def encode_documents(
    docs: DataFrame, model_path: str, *, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """``(doc_id, ids, decoded)``: each whole text's piece ids, and the text that the library reads from them.

    Ids are those of the library's own ``encode``, without begin or end ids. A
    null or empty text has none. Each row is encoded by itself; other columns
    are ignored.
    """
    model = read_vocabulary(model_path)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = piece_encoder(model)
        for batch in batches:
            ids = [encoder.encode(text.as_py() or "") for text in batch.column(1)]
            ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
            lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.empty(0, "<i4"), *ids])))
            decoded = pa.array([encoder.library.decode(i.tolist()) if len(i) else "" for i in ids], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column(0), lists, decoded], names=["doc_id", "ids", "decoded"])

    return docs.select(F.col(id_column).cast("long"), F.col(text_column)).mapInArrow(
        encode, "doc_id long, ids array<int>, decoded string"
    )
