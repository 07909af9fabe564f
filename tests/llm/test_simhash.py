import random
from collections import defaultdict

import pytest
import xxhash

from frameops.llm.simhash import near_duplicate_components, near_links, simhash, without_near_duplicates
from frameops.operators.graph import connected_components


def plain_simhash(text):
    words = [w for w in text.translate({c: c + 32 for c in range(65, 91)}).translate({c: " " for c in range(9, 14)}).split(" ") if w]
    shingles = [" ".join(words[n : n + 3]) for n in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def least_reachable(nodes, near):
    root = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a in nodes:
            for b in nodes:
                if near(a, b) and root[b] < root[a]:
                    root[a], changed = root[b], True
    return root


@pytest.mark.parametrize(("distance", "crowd"), [(0, 64), (1, 64), (1, 1), (2, 64), (2, 3), (2, 0), (3, 2), (4, 64)])
def test_components_equal_brute_force(spark, distance, crowd):
    rng = random.Random(distance)
    values = {0, -1, 1 << 62, -(1 << 63)}
    for _ in range(12 if distance > 2 else 40):
        value = rng.getrandbits(64) - (1 << 63)
        values.add(value)
        for _ in range(rng.randint(0, 4)):
            for bit in rng.sample(range(63), rng.randint(1, 3)):
                value ^= 1 << bit
            values.add(value)
    bits = lambda a, b: ((a ^ b) & ((1 << 64) - 1)).bit_count()
    expected = least_reachable(sorted(values), lambda a, b: bits(a, b) <= distance)
    links = near_links(spark.createDataFrame([(v,) for v in values], "fingerprint long"), distance, crowd)
    found = {r["node"]: r["root"] for r in connected_components(links).collect()}
    assert {v: found.get(v, v) for v in values} == expected


def test_documents(spark, documents, no_documents):
    rows = near_duplicate_components(spark, documents).collect()
    texts = defaultdict(list)
    for row in documents.collect():
        texts[row["doc_id"]].append(plain_simhash(row["text"] or ""))
    assert len(rows) == documents.count()
    for row in rows:
        assert row["fingerprint"] & (1 << 64) - 1 in texts[row["doc_id"]]
    of = {r["doc_id"]: r["component_id"] for r in rows if r["doc_id"] is not None}
    assert of[1] == of[5] == 1 and of[2] == of[40] == 2 and of[3] == of[4] == of[6] == 3 and of[7] == 7
    kept = without_near_duplicates(spark, documents)
    assert kept.columns == documents.columns
    assert kept.count() == len({r["component"] for r in rows})
    assert {r["doc_id"] for r in kept.collect()} == {*of.values(), None}
    assert without_near_duplicates(spark, no_documents).count() == near_duplicate_components(spark, no_documents).count() == 0


def test_balls_of_values_are_not_broadcast(spark, capsys):
    near_links(spark.createDataFrame([(1,), (3,)], "fingerprint long"), 2).explain()
    assert "SortMergeJoin" in capsys.readouterr().out


def test_kept_documents_are_not_broadcast(spark, documents, capsys):
    without_near_duplicates(spark, documents).explain()
    assert "BroadcastHashJoin" not in capsys.readouterr().out


def test_long_text():
    text = "a b " * 100_000 + "C"
    assert simhash(text) & (1 << 64) - 1 == plain_simhash(text)
