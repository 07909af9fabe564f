import random

import pytest

from frameops.llm import repeated_passages
from frameops.llm.repeated_passages import remove_repeated_passages


def by_definition(docs, least_words):
    """``(doc_id, words, removed, kept)`` from the first document of every window."""
    texts = [(doc_id, (text or "").encode().split()) for doc_id, text in docs]
    first = {}
    for doc_id, words in texts:
        if doc_id is not None:
            for at in range(len(words) - least_words + 1):
                window = tuple(words[at : at + least_words])
                first[window] = min(first.get(window, doc_id), doc_id)
    rows = []
    for doc_id, words in texts:
        gone = set()
        for at in range(len(words) - least_words + 1):
            if doc_id is not None and first[tuple(words[at : at + least_words])] < doc_id:
                gone.update(range(at, at + least_words))
        rows.append((doc_id, len(words), len(gone), b" ".join(w for n, w in enumerate(words) if n not in gone).decode()))
    return sorted(rows, key=str)


def check(spark, docs, least_words):
    frame = spark.createDataFrame(docs, "doc_id long, text string").repartition(3)
    got = sorted(map(tuple, remove_repeated_passages(spark, frame, least_words=least_words).collect()), key=str)
    assert got == by_definition(docs, least_words)
    return sum(row[2] for row in got)


@pytest.mark.parametrize(("seed", "least_words"), [(1, 12), (2, 20), (3, 50), (4, 10)])
def test_removed_words_equal_the_definition(spark, seed, least_words, monkeypatch):
    """Made-up documents that share passages, edited copies, and stretches of one word."""
    monkeypatch.setattr(repeated_passages, "HASHED_WORDS", 700)
    rng = random.Random(seed)
    word = lambda: rng.choice(["a", "b", "the", "é", "x1", "on", "re"]) * rng.randint(1, 2)
    passages = [[word() for _ in range(rng.randint(least_words - 1, 3 * least_words))] for _ in range(8)]
    docs = []
    for doc_id in rng.sample(range(-50, 500), 120):
        words = []
        for _ in range(rng.randint(0, 5)):
            words += [word() for _ in range(rng.randint(0, 30))]
            passage = list(rng.choice(passages))
            if rng.random() < 0.4:
                passage[rng.randrange(len(passage))] = "edit"
            words += passage[rng.randint(0, 3) : len(passage) - rng.randint(0, 3)]
            if rng.random() < 0.1:
                words += ["na"] * rng.randint(5, 120)
        docs.append((doc_id, rng.choice([" ", "\n", "\t "]).join(words)))
    docs += [(900 + n, text) for n, (_, text) in enumerate(docs[:15])]
    assert check(spark, docs, least_words) > 1000


def test_odd_rows(spark, documents, no_documents):
    rows = [(r.doc_id, r.text) for r in documents.collect()]
    rows = [(i, t) for i, t in rows if i != 7] + [(7, rows[0][1]), (7, "other text with id seven"), (99, None), (98, "")]
    assert check(spark, rows, 50) > 0
    assert remove_repeated_passages(spark, no_documents).count() == 0
    assert sum(r.removed for r in remove_repeated_passages(spark, documents).collect()) > 0
    with pytest.raises(ValueError, match="least_words"):
        remove_repeated_passages(spark, documents, least_words=3)
