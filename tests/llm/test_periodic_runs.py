import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from frameops.llm import periodic_runs
from frameops.llm.periodic_runs import collapse_runs, find_runs


def runs_by_definition(words, least_length=6, least_repeats=4):
    """Every stretch that keeps a period and cannot grow, with its smallest period."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            end = start + period
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            if end - start >= 2 * period:
                found.setdefault((start, end - start), period)
            start = end - period + 1
    return sorted(
        ((s, n, p) for (s, n), p in found.items() if n >= max(least_length, least_repeats * p)), key=lambda r: (r[0], r[2])
    )


def found(words, least_length=6, least_repeats=4):
    symbols = np.append(np.array(words, np.int64), -1)
    return list(zip(*(a.tolist() for a in find_runs(symbols, least_length, least_repeats)), strict=True))


@settings(max_examples=400, deadline=None)
@given(st.lists(st.integers(0, 2), max_size=60), st.sampled_from([(6, 4), (2, 2), (3, 3)]))
def test_runs_equal_the_definition(words, least):
    assert found(words, *least) == runs_by_definition(words, *least)


@pytest.mark.parametrize("seed", range(30))
def test_planted_runs(seed):
    rng = random.Random(seed)
    words = []
    for _ in range(rng.randint(1, 6)):
        words += rng.choices(range(rng.choice([2, 30])), k=rng.randint(0, 40))
        block = rng.choices(range(4), k=rng.randint(1, 15))
        words += (block * 12)[: rng.randint(1, 12 * len(block))]
    assert found(words) == runs_by_definition(words)
    assert found(words, 2, 2) == runs_by_definition(words, 2, 2)


def test_long_texts_of_one_word_or_phrase():
    assert found([7] * 300_000) == [(0, 300_000, 1)]
    assert found([1, 2, 3] * 50_000 + [9]) == [(0, 150_000, 3)]


def test_documents_are_searched_apart(spark, documents, monkeypatch):
    made = spark.createDataFrame(
        [(100, "no \t no\nno no no no"), (101, "no no no no a b a b a b a b a"), (102, "b a b a b a B a"), (103, "é é é\x0bé é é\x1fé x")],
        "doc_id long, text string",
    )
    frame = documents.select("doc_id", "text").union(made).repartition(2)
    rows = collapse_runs(frame).collect()
    want = []
    for row in frame.collect():
        words = (row.text or "").encode().split()
        runs = runs_by_definition(words) if len(words) < 3000 else []
        dropped = {i for s, n, p in runs for i in range(s + p, s + n)}
        want.append((row.doc_id, len(words), runs, b" ".join(w for i, w in enumerate(words) if i not in dropped).decode()))
    got = [(r.doc_id, r.words, [tuple(x) for x in r.runs], r.collapsed) for r in rows]
    assert sorted(got, key=str) == sorted(want, key=str)
    assert {r.doc_id: r.collapsed for r in rows}[101] == "no no no no a b"
    assert sum(len(r.runs) for r in rows) == 2
    monkeypatch.setattr(periodic_runs, "SEARCHED_WORDS", 5)
    assert sorted(got, key=str) == sorted(((r.doc_id, r.words, [tuple(x) for x in r.runs], r.collapsed) for r in collapse_runs(frame).collect()), key=str)


def test_empty_table(no_documents):
    assert collapse_runs(no_documents).count() == 0
