import math
import re
from collections import Counter

import numpy as np

from frameops.llm import lexical_search
from frameops.llm.lexical_search import rank_documents

TERMS = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    folded = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return TERMS.findall(folded)


def ranked(docs, items, k):
    """The definition, term by term in whole numbers."""
    held = [(doc_id, Counter(terms(text))) for doc_id, text in docs]
    n, length = sum(1 for _, c in held if c), sum(c.total() for _, c in held)
    df = Counter(term for _, c in held for term in c)
    rows = []
    for item_id, text in set(items):
        found = []
        for doc_id, c in held:
            score = 0
            for term in terms(text):
                if c[term]:
                    m = 75 + 25 * c.total() * n // length
                    weight = math.floor(1000 * math.log((2 * n + 2) / (2 * df[term] + 1)))
                    score += weight * (1_000_000_000 * c[term] // (1000 * c[term] + 12 * m))
            if score > 0:
                found.append((-score, doc_id is None, doc_id or 0, doc_id))
        rows += [(item_id, rank, f[3], -f[0]) for rank, f in enumerate(sorted(found)[:k], 1)]
    return sorted(rows, key=str)


def both(spark, documents, items, k):
    frame = spark.createDataFrame(items, "item_id long, text string").selectExpr("*", "1 as query", "2 as score")
    got = sorted((tuple(r) for r in rank_documents(spark, documents, frame, k).collect()), key=str)
    return got, ranked([(r.doc_id, r.text) for r in documents.collect()], items, k)


def test_terms_keep_letters_of_all_scripts():
    text = "Ab-c1 É_é\x7f\n日本 x\x00y"
    assert [t.decode() for t in lexical_search.terms_of(text.encode())] == terms(text) == ["ab", "c1", "É", "é", "日本", "x", "y"]


def test_scores_equal_the_definition(spark, documents, monkeypatch):
    texts = {r.doc_id: r.text for r in documents.collect()}
    items = [(1, texts[2]), (2, texts[12][:400] + " the the THE"), (3, None), (4, "~ ~"), (5, "日本語 42"), (5, "wor"), (5, "wor"), (None, "re")]
    got, want = both(spark, documents, items, 4)
    assert got == want and len({row[2] for row in got}) > 5
    monkeypatch.setattr(lexical_search, "PASS_BYTES", 300)  # several passes give the same ranking
    monkeypatch.setattr(lexical_search, "BLOCK_QUERIES", 1)
    assert both(spark, documents, items, 4)[0] == want


def test_equal_scores_are_ranked_by_id_across_tiles(spark, monkeypatch):
    monkeypatch.setattr(lexical_search, "TILE_DOCUMENTS", 7)
    docs = spark.createDataFrame([((i * 37) % 101, "same words" if i % 3 else "same") for i in range(101)], "doc_id long, text string")
    got, want = both(spark, docs.repartition(2), [(1, "words"), (2, "same")], 20)
    assert got == want and len(got) == 40


def test_weights_beyond_exact_doubles_are_split():
    queries = lexical_search._Queries(0, [{0: 3_000_000, 1: 1}, {1: 2}], [40_000, 39_999])
    tiles = [tile for _, tile in queries.tiles()]
    assert len(tiles) > 1 and max(tile.sum(axis=1).max() for tile in tiles) * lexical_search.MOST_IMPACT < 2**53
    impacts = np.array([999_999, 999_983])
    got = queries.scores(np.array([0, 1]), np.array([0, 0]), impacts, 1)
    assert got.tolist() == [[3_000_000 * 40_000 * 999_999 + 39_999 * 999_983], [2 * 39_999 * 999_983]]


def test_empty_tables(spark, no_documents):
    nothing = spark.createDataFrame([], "item_id long, text string")
    some = spark.createDataFrame([(1, "word")], "item_id long, text string")
    docs = spark.createDataFrame([(1, "word")], "doc_id long, text string")
    assert rank_documents(spark, no_documents, some).count() == 0
    assert rank_documents(spark, docs, nothing).count() == 0
