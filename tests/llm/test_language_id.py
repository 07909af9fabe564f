import random

import numpy as np
import pytest

from frameops.llm.language_id import (
    LanguageModel,
    fit_language_model,
    held_out,
    identify_languages,
    with_identified_language,
)

SYLLABLES = {"aa": ["ka", "lo", "mi", "tu", "zan"], "bb": ["ster", "und", "ach", "ge", "ka"], "cc": ["eau", "oi", "tion", "que", "mi"]}


def text(lang, seed, words=60):
    """Made-up words of a made-up language."""
    rng = random.Random(f"{lang}{seed}")
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 5))) for _ in range(words))


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [(n, text(lang := "abc"[n % 3] * 2, n), lang) for n in range(900)]
    rows += [(1000, None, "aa"), (1001, "no label", None), (1002, "12 34", "bb"), (None, text("aa", -1), "aa")]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string")


def test_held_out_accuracy(labelled):
    model = fit_language_model(labelled.where(~held_out()))
    assert model.languages == ["aa", "bb", "cc"]
    found = identify_languages(labelled, model).join(labelled.where(held_out()), "doc_id").where("text is not null and doc_id < 1000")
    assert found.count() > 150 and found.where("lang = lang_pred").count() == found.count()
    rows = {r["doc_id"]: (r["lang_pred"], r["score"]) for r in identify_languages(labelled, model).collect()}
    assert rows[1000] == rows[1002] == ("und", 0.0)
    assert rows[None][0] == "aa" and all(0 <= score <= 1 for _, score in rows.values())


def test_backs_off_from_words_to_shorter_ngrams():
    model = LanguageModel(["aa", "bb"], {(0, "word"): 0, (3, "wor"): 1, (1, "w"): 2}, np.eye(3, 2))
    assert model.word_scores("word").tolist() == [1, 0]
    assert model.word_scores("wort").tolist() == [0, 1]
    assert model.word_scores("w").tolist() == [0, 0]
    assert model.word_scores("x")[0] == model.word_scores("x")[1] < -1


def test_odd_tables(labelled, documents, no_documents):
    model = fit_language_model(labelled)
    assert identify_languages(documents, model).count() == documents.count()
    relabelled = with_identified_language(documents, model)
    assert relabelled.columns == documents.columns and relabelled.where("text is null and lang != 'und'").count() == 0
    assert identify_languages(no_documents, model).count() == 0
    untrained = fit_language_model(no_documents)
    assert {r["lang_pred"] for r in identify_languages(documents, untrained).collect()} == {"und"}
