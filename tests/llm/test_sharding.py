import random
import zlib
from collections import defaultdict
from itertools import combinations_with_replacement

import numpy as np

from frameops.llm.sharding import contiguous_shards, shard_documents


def loads(sizes, begins):
    ends = [0, *begins, len(sizes)]
    return [int(sizes[a:b].sum()) for a, b in zip(ends, ends[1:])]


def test_largest_shard_is_as_small_as_any_cut_allows():
    rng = np.random.default_rng(0)
    for _ in range(500):
        sizes, shards = rng.integers(0, 10, rng.integers(1, 8)), int(rng.integers(1, 5))
        best = min(max(loads(sizes, c)) for c in combinations_with_replacement(range(len(sizes) + 1), shards - 1))
        begins = contiguous_shards(sizes, shards)
        assert len(begins) == shards - 1 and max(loads(sizes, begins)) == best


def check(rows, shards):
    slots, of_text = defaultdict(list), defaultdict(set)
    for row in rows:
        slots[row["shard"]].append(row["slot"])
        of_text[row["size"], row["text_crc32"]].add(row["shard"])
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(len(s) == 1 for s in of_text.values()) and set(slots) <= set(range(shards))


def test_odd_rows(spark, documents, no_documents):
    rows = shard_documents(spark, documents, 4).collect()
    expected = sorted((r["doc_id"] or 0, len((r["text"] or "").encode()) + 1, zlib.crc32((r["text"] or "").encode())) for r in documents.collect())
    assert sorted((r["doc_id"] or 0, r["size"], r["text_crc32"]) for r in rows) == expected
    check(rows, 4)
    assert shard_documents(spark, no_documents, 4).count() == 0


def test_bytes_are_nearly_equal(spark):
    rng = random.Random(4)
    texts = [(n, "x" * rng.randint(0, 2000) + str(n)) for n in range(3000)] + [(n, "copied") for n in range(3000, 4000)]
    rows = shard_documents(spark, spark.createDataFrame(texts, "doc_id long, text string"), 8).collect()
    check(rows, 8)
    total = defaultdict(int)
    for row in rows:
        total[row["shard"]] += row["size"]
    assert len(total) == 8 and max(total.values()) < 1.01 * min(total.values())
