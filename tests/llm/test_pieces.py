import random

import pytest
import sentencepiece

from frameops.llm.pieces import PieceEncoder, encode_documents
from frameops.llm.vocabularies import read_vocabulary, vocabulary_path

PATH = vocabulary_path("piece_bpe_32k.model")


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(model_file=PATH)


def test_ids_equal_the_library_s(library):
    encoder, rng = PieceEncoder(read_vocabulary(PATH)), random.Random(3)
    texts = ["", " ", "   a", "▁", "a▁b", "\n\n x", "日本語 ß ẞ", "😀 😀😀a", "a" * 3000, " " * 1000 + "x", " " * 47, "\x00a"]
    texts += ["".join(rng.choices(" ▁ab\ntheEr日😀ßин1,.²", k=rng.randint(0, 40))) for _ in range(5000)]
    assert [encoder.encode(text).tolist() for text in texts] == library.encode(texts)


def test_tables(library, documents, no_documents):
    expected = sorted((r["doc_id"] or 0, library.encode(r["text"] or ""), library.decode(library.encode(r["text"] or ""))) for r in documents.collect())
    assert sorted((r["doc_id"] or 0, r["ids"], r["decoded"]) for r in encode_documents(documents, PATH).collect()) == expected
    assert encode_documents(no_documents, PATH).count() == 0
