"""Counting greedy word pieces in time linear in the text, without building them.

The vocabulary is a trie. Each node has a failure link: where matching goes on
when the next character has no edge, once the longest piece matched so far and
any that must follow it are popped off. How many pieces that pops is known
beforehand, so a word's piece count is a sum along its walk through the trie.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterable, Iterator
from functools import lru_cache

import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from frameops.llm.vocabularies import read_vocabulary

#: Stands before each word, and at the start of pieces that begin a word.
WORD_START = "▁"
#: Counts of so many distinct words are kept in each Python process.
KEPT_WORDS = 300_000


class PieceCounter:
    """Counts the pieces of a word under greedy longest match from the left."""

    def __init__(self, pieces: Iterable[str]):
        self.edges: list[dict[str, int]] = [{}]
        tokens = set()
        for piece in pieces:
            node = 0
            for c in piece:
                if c not in self.edges[node]:
                    self.edges[node][c] = len(self.edges)
                    self.edges.append({})
                node = self.edges[node][c]
            tokens.add(node)
        # Without a link, what has been matched cannot be cut into pieces.
        self.link: list[int | None] = [None] * len(self.edges)
        self.popped = [0] * len(self.edges)
        waiting = deque([0])
        while waiting:
            parent = waiting.popleft()
            for c, node in self.edges[parent].items():
                waiting.append(node)
                if node in tokens:
                    self.link[node], self.popped[node] = 0, 1
                    continue
                at, popped = self.link[parent], self.popped[parent]
                while at is not None and c not in self.edges[at]:
                    popped += self.popped[at]
                    at = self.link[at]
                if at is not None:
                    self.link[node], self.popped[node] = self.edges[at][c], popped

    def count(self, word: str) -> int | None:
        """Pieces in ``word``; None if it has no such segmentation."""
        edges, link, popped = self.edges, self.link, self.popped
        node, total = 0, 0
        for c in word:
            while c not in edges[node]:
                total += popped[node]
                node = link[node]
                if node is None:
                    return None
            node = edges[node][c]
        while node:
            total += popped[node]
            node = link[node]
            if node is None:
                return None
        return total


@lru_cache(maxsize=2)
def _counter(model: bytes) -> tuple[PieceCounter, dict[str, int | None]]:
    """The automaton of a SentencePiece vocabulary's ordinary pieces, and the counts found so far."""
    vocabulary = sentencepiece.SentencePieceProcessor(model_proto=model)
    ids = range(vocabulary.vocab_size())
    special = lambda i: vocabulary.is_control(i) or vocabulary.is_unknown(i) or vocabulary.is_byte(i) or vocabulary.is_unused(i)
    return PieceCounter(vocabulary.id_to_piece(i) for i in ids if not special(i)), {}


def count_tokens(
    docs: DataFrame, model_path: str, *, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """``(doc_id, n_words, n_tokens, n_unknown)`` of every whole text.

    Words are what white space separates. A word with a character that no piece
    covers counts as one token and as unknown. A null or empty text has no
    words. Each row is counted by itself; other columns are ignored.
    """
    model = read_vocabulary(model_path)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter, known = _counter(model)
        for batch in batches:
            rows = []
            for text in batch.column(1):
                words = (text.as_py() or "").split()
                for word in words:
                    if word not in known:
                        if len(known) >= KEPT_WORDS:
                            break
                        known[word] = counter.count(WORD_START + word)
                counts = [known[w] if w in known else counter.count(WORD_START + w) for w in words]
                unknown = counts.count(None)
                rows.append((len(words), sum(filter(None, counts)) + unknown, unknown))
            columns = zip(*rows, strict=True) if rows else [()] * 3
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c, pa.int64()) for c in columns)],
                names=["doc_id", "n_words", "n_tokens", "n_unknown"],
            )

    return docs.select(F.col(id_column).cast("long"), F.col(text_column)).mapInArrow(
        count, "doc_id long, n_words long, n_tokens long, n_unknown long"
    )
