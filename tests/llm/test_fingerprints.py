import hashlib
import random

from frameops.llm.fingerprints import _alike, fingerprint, fingerprint_documents, likeness, spliced_likeness


def words(seed, count):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghijklmnop", k=rng.randint(2, 9))) for _ in range(count))


def test_likeness_follows_edits():
    for seed in range(20):
        text = words(seed, 400)
        mark = fingerprint(text.encode())
        place = len(text) // 3
        edited = text[:place] + " inserted words " + text[place + 5 :]
        halved = text[: len(text) // 2] + words(seed + 100, 200)
        other = words(seed + 200, 400)
        near, half, far = (likeness(mark, fingerprint(t.encode())) for t in (edited, halved, other))
        assert near > 0.8 > half > 0.25 > far and likeness(mark, mark) == 1
    repeated = fingerprint(b"The same line.\n" * 5000)
    assert len(repeated) < 100


def test_edit_distance_of_signatures():
    rng = random.Random(1)
    for _ in range(300):
        a, b = (["A" + rng.choice("abc") for _ in range(rng.randint(1, 9))] for _ in range(2))
        table = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                table[i + 1][j + 1] = table[i][j] + 1 if x == y else max(table[i][j + 1], table[i + 1][j])
        assert _alike("".join(a), "".join(b)) == 2 * table[-1][-1] / (len(a) + len(b))


def test_spliced_copies_take_the_next_document(spark, documents, no_documents):
    rows = sorted(((r["doc_id"], r["text"] or "") for r in documents.where("doc_id is not null").distinct().collect()))
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r["doc_id"]: r for r in spliced_likeness(frame).collect()}
    assert len(found) == len(rows)
    for (doc_id, text), (_, following) in zip(rows, rows[1:] + rows[:1]):
        half = len(text) // 2
        edited = (text[: len(text) - half] + following[:half]).encode()
        row = found[doc_id]
        assert row["n_chars"] == len(text) and row["edited_sha256"] == hashlib.sha256(edited).hexdigest()
        assert row["fingerprint"] == fingerprint(text.encode()) and row["edited_fingerprint"] == fingerprint(edited)
        assert row["near_next"] == likeness(row["fingerprint"], fingerprint(following.encode()))
    lowest = -(1 << 63)
    ends = spliced_likeness(spark.createDataFrame([(lowest, "first"), (None, "no id"), (5, "last")], "doc_id long, text string"))
    assert {(r["doc_id"], r["n_chars"]) for r in ends.collect()} == {(lowest, 5), (None, 5), (5, 4)}
    assert spliced_likeness(documents).count() == fingerprint_documents(documents).count() == documents.count()
    assert spliced_likeness(no_documents).count() == 0
    assert spliced_likeness(frame.where("doc_id = 2")).first()["near_next"] == 1
