"""Ranked lexical search of a whole corpus for many queries at once, by dense matrix products.

A document's impact for a term grows with how often it holds the term and
shrinks with its length; a query's weight for a term grows with how rare the
term is. The score is the sum of weight times impact over the query's terms, so
the scores of a block of queries for a tile of documents are the product of two
dense matrices over the terms that the block's queries use.

All numbers are whole. Products are taken in double precision over so few terms
at a time that no sum reaches 2^53, and added up as 64-bit integers, so scores
are exact and ties are true ties.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from frameops.session import stored

#: Query text, in bytes, that is searched for in one pass over the corpus; more takes more passes.
PASS_BYTES = 16 << 20
#: Sizes of the matrices: queries in a block, terms and documents in a tile.
BLOCK_QUERIES, TILE_TERMS, TILE_DOCUMENTS = 256, 2048, 2048
#: No document's impact for a term exceeds this.
MOST_IMPACT = 1_000_000
#: Share of the length norm, in percent, that follows the document's length.
LENGTH_PERCENT = 25

_COUNTED = "doc_id long, length long, terms array<int>, occurrences array<int>"
_letters = bytes(range(0x30, 0x3A)) + bytes(range(0x41, 0x5B)) + bytes(range(0x61, 0x7B))
_FOLDED = bytes(b if b > 0x7F else ord(chr(b).lower()) if b in _letters else 0x20 for b in range(256))


def terms_of(text: bytes | None) -> list[bytes]:
    """The runs of ASCII letters and digits and of all non-ASCII characters in UTF-8 ``text``; only A-Z are lower-cased."""
    return (text or b"").translate(_FOLDED).split()


def count_terms(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """``(doc_id, length, terms, occurrences)`` of ``(doc_id, text)``: all terms counted, those in ``vocabulary`` by number."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, terms, occurrences, ends = [], [], [], [0]
            for text in batch.column(1):
                words = terms_of(text.as_py())
                found = Counter(map(vocabulary.get, words))
                found.pop(None, None)
                lengths.append(len(words))
                terms.extend(found)
                occurrences.extend(found.values())
                ends.append(len(terms))
            lists = [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(x, pa.int32())) for x in (terms, occurrences)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(lengths, pa.int64()), *lists], names=["doc_id", "length", "terms", "occurrences"]
            )

    return docs.mapInArrow(count, _COUNTED)


class _Queries:
    """A block of queries: its terms, and each query's total weight for each of them."""

    def __init__(self, first: int, queries: list[dict[int, int]], weights: list[int]):
        self.first, self.size = first, len(queries)
        self.terms = np.array(sorted({term for query in queries for term in query}), np.int64)
        entries = [(row, term, n * weights[term]) for row, query in enumerate(queries) for term, n in query.items()]
        rows, terms, self.weights = np.array(entries, np.int64).reshape(-1, 3).T
        self.rows, self.columns = rows, np.searchsorted(self.terms, terms)

    def tiles(self) -> Iterator[tuple[int, np.ndarray]]:
        """The weights as matrices over consecutive terms: ``(first column, matrix)``; they add up to all of them."""
        for first in range(0, len(self.terms), TILE_TERMS):
            here = (self.columns >= first) & (self.columns < first + TILE_TERMS)
            tile = np.zeros((self.size, min(TILE_TERMS, len(self.terms) - first)), np.int64)
            tile[self.rows[here], self.columns[here] - first] = self.weights[here]
            # A query that repeats terms very often is spread over several matrices of smaller weights.
            parts = int(tile.sum(axis=1).max(initial=0)) * MOST_IMPACT // 2**52 + 1
            for part in range(parts):
                share = tile * (part + 1) // parts - tile * part // parts if parts > 1 else tile
                yield first, share.astype(float)

    def scores(self, terms: np.ndarray, documents: np.ndarray, impacts: np.ndarray, count: int) -> np.ndarray:
        """Every query's score for each of ``count`` documents, given the impacts of terms in documents."""
        column = np.searchsorted(self.terms, terms)
        used = np.flatnonzero(self.terms[np.minimum(column, len(self.terms) - 1)] == terms)
        matrix = np.zeros((len(self.terms), count))
        matrix[column[used], documents[used]] = impacts[used]
        total = np.zeros((self.size, count), np.int64)
        for first, tile in self.tiles():
            total += (tile @ matrix[first : first + tile.shape[1]]).astype(np.int64)
        return total


class _Best:
    """The ``k`` best rows of each query so far: parallel arrays of query, score, whether the id is null, and id."""

    def __init__(self, queries: int, k: int):
        self.k, self.least = k, np.ones(queries, np.int64)
        self.rows = [np.zeros(0, np.int64)] * 4

    def add(self, first: int, scores: np.ndarray, no_id: np.ndarray, ids: np.ndarray) -> None:
        """Take the scores of all queries from ``first`` on for one tile; of equal scores the smallest ids stay."""
        least = self.least[first : first + len(scores)]
        if scores.shape[1] > self.k:
            least = np.maximum(least, np.partition(scores, -self.k, axis=1)[:, -self.k])
        row, document = np.nonzero(scores >= least[:, None])
        new = [row + first, scores[row, document], no_id[document], ids[document]]
        query, score, none, doc_id = (np.concatenate(both) for both in zip(self.rows, new, strict=True))
        order = np.lexsort((doc_id, none, -score, query))
        place = np.arange(len(order)) - np.searchsorted(query[order], query[order])
        kept = order[place < self.k]
        self.rows = [query[kept], score[kept], none[kept], doc_id[kept]]
        last = order[place == self.k - 1]
        self.least[query[last]] = score[last]


def _scored(counted: DataFrame, blocks: list[_Queries], k: int, documents: int, all_terms: int) -> DataFrame:
    """``(query, doc_id, score)``: the best documents of each task for every query; no block may be without terms."""
    queries = max((block.first + block.size for block in blocks), default=0)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = _Best(queries, k)
        for batch in batches:
            for at in range(0, batch.num_rows, TILE_DOCUMENTS):
                tile = batch.slice(at, TILE_DOCUMENTS)
                lists = tile.column("terms")
                terms, tf = (tile.column(c).flatten().to_numpy().astype(np.int64) for c in ("terms", "occurrences"))
                owner = np.repeat(np.arange(tile.num_rows), lists.value_lengths().to_numpy())
                norms = [
                    100 - LENGTH_PERCENT + LENGTH_PERCENT * n * documents // all_terms
                    for n in tile.column("length").to_pylist()
                ]
                impacts = 1_000_000_000 * tf // (1000 * tf + 12 * np.array(norms, np.int64)[owner])
                no_id = tile.column("doc_id").is_null().to_numpy(zero_copy_only=False).astype(np.int64)
                ids = tile.column("doc_id").fill_null(0).to_numpy()
                for block in blocks:
                    best.add(block.first, block.scores(terms, owner, impacts, tile.num_rows), no_id, ids)
        query, scores, no_id, ids = best.rows
        yield pa.RecordBatch.from_arrays(
            [pa.array(query), pa.array(ids, mask=no_id.astype(bool)), pa.array(scores)], names=["query", "doc_id", "score"]
        )

    return counted.mapInArrow(score, "query long, doc_id long, score long")


def rank_documents(
    spark: SparkSession,
    docs: DataFrame,
    items: DataFrame,
    k: int = 20,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    item_id_column: str = "item_id",
    item_text_column: str = "text",
) -> DataFrame:
    """``(item_id, rank, doc_id, score)``: the ``k`` documents with the highest positive scores for each item's text.

    Terms and their weights are those of the module's description: with ``N``
    documents that hold any term, ``df`` of them this one, a term weighs
    ``floor(1000 * ln((2N + 2) / (2df + 1)))`` for each time the item repeats
    it; its impact for ``tf`` occurrences is ``10^9 tf / (1000 tf + 12 m)``,
    where ``m`` is 75 plus 25 times the document's length over the mean length,
    all rounded down.

    Equal scores are ranked by ascending id, null ids last. Items or documents
    with a null or empty text match nothing; neither do those of an empty
    table. Repeated rows of documents are ranked each by itself. Repeated rows
    of items count once, and rows with one id but different texts are separate
    items. Other columns are ignored.

    The corpus is read once for every ``PASS_BYTES`` of item text. What is sent
    to the tasks is bounded by that.
    """
    wanted = items.select(F.col(item_id_column).alias("item_id"), F.col(item_text_column).cast("binary").alias("text")).distinct()
    size = wanted.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = -(-size // PASS_BYTES) or 1
    texts = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).cast("binary").alias("text"))
    ranked = None
    for part in range(passes):
        chosen = wanted.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == part).toArrow()
        vocabulary: dict[bytes, int] = {}
        queries = [
            {vocabulary.setdefault(term, len(vocabulary)): n for term, n in Counter(terms_of(text)).items()}
            for text in chosen["text"].to_pylist()
        ]
        counted = stored(count_terms(texts, vocabulary), "term-counts")
        documents, all_terms = counted.agg(F.count_if(F.col("length") > 0), F.coalesce(F.sum("length"), F.lit(0))).first()
        holding = dict(counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
        weights = [math.floor(1000 * math.log((2 * documents + 2) / (2 * holding.get(t, 0) + 1))) for t in range(len(vocabulary))]
        blocks = [
            _Queries(first, queries[first : first + BLOCK_QUERIES], weights) for first in range(0, len(queries), BLOCK_QUERIES)
        ]
        found = _scored(counted.where("size(terms) > 0"), [b for b in blocks if len(b.terms)], k, documents, all_terms)
        names = spark.createDataFrame(chosen.select(["item_id"]).append_column("query", pa.array(range(len(queries)), pa.int64())))
        best_first = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
        top = found.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= k)
        top = top.join(names, "query").select("item_id", "rank", "doc_id", "score")
        ranked = top if ranked is None else ranked.union(top)
    return ranked
