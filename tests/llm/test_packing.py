import random
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from frameops.llm.packing import balanced_windows, pack_documents, packed_windows
from frameops.llm.vocabularies import byte_bpe, read_vocabulary, token_ids, vocabulary_path

PATH = vocabulary_path("byte_bpe_50k.json")


def test_every_token_lies_in_one_piece_and_sequences_have_no_gaps(documents):
    library = Tokenizer.from_file(PATH)
    pieces = pack_documents(documents, PATH).collect()
    expected = sorted([*library.encode(row["text"] or "", add_special_tokens=False).ids, 0] for row in documents.collect())
    by_document, by_sequence = defaultdict(list), defaultdict(list)
    for n, piece in enumerate(pieces):
        assert len(piece["ids"]) == 4 * piece["length"]
        by_sequence[piece["sequence_id"]].append((piece["offset"], piece["length"]))
        if piece["doc_id"] not in (None, 1):  # ids that several rows have
            by_document[piece["doc_id"]].append((piece["start"], np.frombuffer(piece["ids"], "<u4").tolist(), piece["doc_tokens"]))
    for parts in by_document.values():
        ids, total = [], parts[0][2]
        for start, part, _ in sorted(parts):
            assert start == len(ids)
            ids += part
        assert len(ids) == total and ids in expected
    assert sum(p["length"] for p in pieces) == sum(map(len, expected))
    for parts in by_sequence.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 1024


def test_ids_equal_the_library_s():
    library, encoding = Tokenizer.from_file(PATH), byte_bpe(read_vocabulary(PATH))
    long = 3_000_000
    texts = [
        "", "a<|endoftext|>b  <|endoftext|> <|endoftext", " " * long + "word", "one" + "\n \t" * (long // 3), " " * long + "<|endoftext|>",
        "x" + " " * 100_000 + "\x1c" + "\u3000" * 100_001 + "!y", " " * 99_999 + "'s", "z" * long,
    ]
    for text in texts:
        assert token_ids(encoding, text) == library.encode(text, add_special_tokens=False).ids


def test_empty_table(no_documents):
    assert pack_documents(no_documents, PATH).collect() == []


def test_differencing_balances_and_respects_the_capacity():
    rng = random.Random(5)
    sizes = [rng.randint(1, 256) for _ in range(800)]
    loads = np.bincount(balanced_windows(sizes, 100), weights=sizes, minlength=100)
    assert loads.sum() == sum(sizes) and loads.max() - loads.min() <= 20
    assert sorted(np.bincount(balanced_windows([8, 7, 6, 5, 4], 2), weights=[8, 7, 6, 5, 4])) == [14, 16]
    for count in (1, 2, 30):
        sizes = [rng.randint(1, 100) for _ in range(count)]
        assert np.bincount(packed_windows(sizes, 100), weights=sizes).max() <= 100
    assert len(set(packed_windows([60, 60, 60], 100))) == 3  # two windows would hold the sum


def test_little_padding(spark):
    rows = [(n, " word" * random.Random(n).randint(1, 3000)) for n in range(600)]
    pieces = pack_documents(spark.createDataFrame(rows, "doc_id long, text string").coalesce(1), PATH)
    filled, sequences = pieces.selectExpr("sum(length)", "count(distinct sequence_id)").first()
    assert filled / (1024 * sequences) > 0.985
