"""Language identification by words first, backing off to character n-grams.

A word that training has seen is scored by its log frequency in each language.
For an unseen word, the character n-grams of the longest length of which any is
known stand in. A text gets the language with the best mean score of its words.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORDS = re.compile(r"[^\W\d_]+")
#: Longest character n-grams; a feature of length 0 is a whole word.
LONGEST_NGRAM = 5
#: Bound on what is learned: labelled texts for each language (about).
TRAINING_TEXTS = 1000
#: Base-10 log frequency taken for what a language never showed.
UNSEEN = -7.0
#: Scores of so many distinct words are kept in each Python process.
KEPT_WORDS = 200_000
UNDETERMINED = "und"


def ngrams(word: str, length: int) -> list[str]:
    """Character n-grams of ``word`` between spaces that mark its ends."""
    padded = f" {word} "
    return [padded[i : i + length] for i in range(len(padded) - length + 1)]


@dataclass
class LanguageModel:
    """Log frequencies of words and n-grams, a row of ``scores`` for each feature and a column for each language."""

    languages: list[str]
    rows: dict[tuple[int, str], int]
    scores: np.ndarray

    def word_scores(self, word: str) -> np.ndarray:
        if (row := self.rows.get((0, word))) is not None:
            return self.scores[row]
        for length in range(LONGEST_NGRAM, 0, -1):
            known = [row for gram in ngrams(word, length) if (row := self.rows.get((length, gram))) is not None]
            if known:
                return self.scores[known].mean(axis=0)
        return np.full(len(self.languages), UNSEEN, np.float32)


class Identifier:
    """Applies a model to texts, remembering the scores of words."""

    def __init__(self, model: LanguageModel):
        self.model = model
        self.seen: dict[str, int] = {}
        self.table = np.empty((KEPT_WORDS, len(model.languages)), np.float32)

    def identify(self, text: str | None) -> tuple[str, float]:
        """The language of ``text`` and its share among the languages' likelihoods of a mean word."""
        words = WORDS.findall((text or "").lower())
        languages = self.model.languages
        if not languages or not any(c.isalpha() for word in words for c in word):
            return UNDETERMINED, 0.0
        seen, rows, rest = self.seen, [], np.zeros(len(languages))
        for word in words:
            row = seen.get(word)
            if row is None:
                scores = self.model.word_scores(word)
                if len(seen) == KEPT_WORDS:
                    rest += scores
                    continue
                row = seen[word] = len(seen)
                self.table[row] = scores
            rows.append(row)
        mean = (self.table[rows].sum(axis=0, dtype=float) + rest) / len(words)
        likelihood = 10 ** (mean - mean.max())
        best = int(likelihood.argmax())
        return languages[best], float(likelihood[best] / likelihood.sum())


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Words and n-grams of labelled texts, counted within the task."""
    words: dict[str, Counter] = {}
    for batch in batches:
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            words.setdefault(lang, Counter()).update(WORDS.findall(text.as_py().lower()))
    for lang, counts in words.items():
        for length in range(LONGEST_NGRAM + 1):
            features = counts
            if length:
                features = Counter()
                for word, n in counts.items():
                    for gram in ngrams(word, length):
                        features[gram] += n
            yield pa.RecordBatch.from_pydict(
                {
                    "lang": [lang] * len(features),
                    "length": pa.array([length] * len(features), pa.int32()),
                    "feature": list(features),
                    "n": pa.array(features.values(), pa.int64()),
                }
            )


def fit_language_model(
    docs: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    language_column: str = "lang",
    training_texts: int = TRAINING_TEXTS,
) -> LanguageModel:
    """Learn a model from about ``training_texts`` labelled texts of each language, drawn by a hash of their ids.

    It keeps every word and n-gram of those texts, so its size does not grow
    with the input. Rows without a text or a language teach nothing; with none
    left, the model has no languages and identifies nothing.
    """
    labelled = docs.select(
        F.col(id_column).alias("id"), F.col(text_column).alias("text"), F.col(language_column).alias("lang")
    ).where("text is not null and lang is not null")
    counts = {row["lang"]: row["count"] for row in labelled.groupBy("lang").count().collect()}
    if not counts:
        return LanguageModel([], {}, np.empty((0, 0), np.float32))
    share = F.create_map(*[F.lit(x) for lang, n in counts.items() for x in (lang, training_texts / n)])
    draw = F.pmod(F.xxhash64("id"), F.lit(1_000_000)) / 1_000_000
    features = (
        labelled.where(draw < share[F.col("lang")])
        .select("lang", "text")
        .mapInArrow(_count_features, "lang string, length int, feature string, n long")
        .groupBy("lang", "length", "feature")
        .agg(F.sum("n").alias("n"))
    )
    table = features.toArrow()
    totals = table.group_by(["lang", "length"]).aggregate([("n", "sum")]).to_pydict()
    total_of = dict(zip(zip(totals["lang"], totals["length"], strict=True), totals["n_sum"], strict=True))
    learned = table.to_pydict()
    languages = sorted(set(learned["lang"]))
    column = {lang: i for i, lang in enumerate(languages)}
    rows: dict[tuple[int, str], int] = {}
    for key in zip(learned["length"], learned["feature"], strict=True):
        rows.setdefault(key, len(rows))
    scores = np.full((len(rows), len(languages)), UNSEEN, np.float32)
    for lang, length, feature, n in zip(*(learned[c] for c in ("lang", "length", "feature", "n")), strict=True):
        scores[rows[length, feature], column[lang]] = math.log10(n / total_of[lang, length])
    return LanguageModel(languages, rows, scores)


def identify_languages(
    docs: DataFrame, model: LanguageModel, *, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """``(doc_id, lang_pred, score)`` of every whole text.

    A text that is null or has no letter is ``und`` with score 0. Each row is
    identified by itself, from its text alone; other columns are ignored.
    """

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        identifier = Identifier(model)
        for batch in batches:
            found = [identifier.identify(text.as_py()) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())],
                names=["doc_id", "lang_pred", "score"],
            )

    return docs.select(F.col(id_column).cast("long"), F.col(text_column)).mapInArrow(
        identify, "doc_id long, lang_pred string, score double"
    )


def with_identified_language(
    docs: DataFrame, model: LanguageModel, *, text_column: str = "text", language_column: str = "lang"
) -> DataFrame:
    """``docs`` with ``language_column`` set to each text's identified language; ``und`` where there is none."""

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        identifier = Identifier(model)
        for batch in batches:
            at = batch.schema.get_field_index(language_column)
            found = [identifier.identify(text.as_py())[0] for text in batch.column(text_column)]
            yield batch.set_column(at, batch.schema.field(at).with_nullable(True), pa.array(found, batch.schema.field(at).type))

    return docs.mapInArrow(identify, docs.schema)


def held_out(id_column: str = "doc_id") -> Column:
    """Whether a document is kept from training, to measure accuracy on: about a quarter of all, by a checksum of the id."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string").cast("binary")) % 4 == 2, F.lit(False))
