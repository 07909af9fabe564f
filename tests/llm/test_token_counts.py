import random

from frameops.llm.token_counts import PieceCounter, count_tokens
from frameops.llm.vocabularies import vocabulary_path

PATH = vocabulary_path("piece_bpe_32k.model")


def greedy(word, pieces):
    count = 0
    while word:
        size = next((n for n in range(len(word), 0, -1) if word[:n] in pieces), None)
        if size is None:
            return None
        word, count = word[size:], count + 1
    return count


def test_counts_equal_greedy_longest_match():
    rng = random.Random(2)
    for _ in range(300):
        pieces = {"".join(rng.choices("abc", k=rng.randint(1, 5))) for _ in range(rng.randint(1, 12))}
        counter = PieceCounter(pieces)
        for _ in range(30):
            word = "".join(rng.choices("abc", k=rng.randint(0, 12)))
            assert counter.count(word) == greedy(word, pieces), (word, pieces)


def test_tables(documents, no_documents):
    rows = {r["doc_id"]: r for r in count_tokens(documents.where("doc_id is not null"), PATH).collect()}
    assert tuple(rows[3])[1:] == tuple(rows[4])[1:] == tuple(rows[6])[1:] == (0, 0, 0)
    assert rows[8]["n_words"] == 2 and rows[8]["n_tokens"] >= 2
    assert count_tokens(documents, PATH).count() == documents.count()
    assert count_tokens(no_documents, PATH).count() == 0
