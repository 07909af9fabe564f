import random

import pytest

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed: int, words: int) -> str:
    """Made-up text with a newline here and there."""
    rng = random.Random(seed)
    syllables = ["the", "an", "re", "ti", "on", "wor", "len", "ka", "é", "mu", "schl", "gen"]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) + rng.choice(["", "", "", ",", ".\nA"]) for _ in range(words)
    )


@pytest.fixture(scope="session")
def documents(spark):
    """Rows that a corpus may hold: nulls, empty and very long texts, copies, repeated rows, and columns named like results."""
    texts = {
        1: prose(1, 300), 2: prose(2, 40), 3: "", 4: None, 5: prose(1, 300), 6: " \n\t ", 7: prose(7, 60_000),
        8: "42 17", 9: "日本語 😀 text", 10: "z" * 5000, 11: prose(1, 299) + " altered", 12: prose(12, 1500), 40: prose(2, 40),
    }
    rows = [(i, t, "xx", None, None if t is None else len(t)) for i, t in texts.items()]
    rows += [rows[0], (None, prose(13, 80), None, "s", 5), (None, None, None, None, None), (None, prose(2, 40), None, "s", 5)]
    frame = spark.createDataFrame(rows, DOCUMENTS).repartition(3)
    return frame.selectExpr("*", "'x' as sequence_id", "1 as spans", "2 as shard", "3 as fingerprint", "4 as component", "5 as key")


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], DOCUMENTS)
