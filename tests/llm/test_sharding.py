"""Dealing documents to shards."""

from __future__ import annotations

import random
import zlib
from collections import defaultdict

from pyspark.sql import functions as F

from flowwatch.llm import sharding


def test_best_fit_takes_the_tightest_bin():
    draw = random.Random(3)
    sizes = sorted((draw.randint(1, 90) for _ in range(400)), reverse=True)
    rooms, expected = [], []
    for size in sizes:  # plain search through all bins
        fits = [(room, i) for i, room in enumerate(rooms) if room >= size]
        at = min(fits)[1] if fits else len(rooms)
        rooms[at:] = [100] if at == len(rooms) else rooms[at:]
        rooms[at] -= size
        expected.append(at)
    assert sharding.best_fit(sizes, 100, len(rooms)) == expected
    assert sharding.best_fit(sizes, 100, len(rooms) - 1) is None and sharding.best_fit([7], 6, 3) is None


def test_packing_is_near_equal():
    draw = random.Random(4)
    sizes = [draw.randint(1, 1_000) for _ in range(3_000)]
    bins = sharding.packed(sizes, 7)
    held = [sum(s for s, b in zip(sizes, bins) if b == i) for i in range(7)]
    assert max(held) - min(held) < 0.001 * max(held)
    assert sharding.packed([], 3) == [] and sharding.packed([0, 0], 3) == [0, 0] and sorted(sharding.packed([5, 5, 5], 3)) == [0, 1, 2]


def test_equal_texts_share_a_shard(spark):
    """Made-up texts: one a third of all rows, null, empty and very long ones."""
    draw = random.Random(5)
    texts = ["".join(draw.choices("abcdé ", k=draw.randint(0, 300))) for _ in range(3_000)]
    texts += texts[:200] + [None] * 30 + [""] * 20 + ["common text " * 9] * 1_700 + ["long " * 3_000]
    rows = spark.createDataFrame([(i, t, "x", 5) for i, t in enumerate(texts)], "doc_id long, text string, shard string, size int").repartition(7)
    found = sharding.shard_report(rows, 8).collect()
    assert sorted(r.doc_id for r in found) == list(range(len(texts)))
    bytes_of, slots, shards = defaultdict(int), defaultdict(list), defaultdict(set)
    for r in found:
        data = (texts[r.doc_id] or "").encode()
        assert (r["size"], r.text_crc32, r.law, r.grown_shard) == (len(data) + 16, zlib.crc32(data), "bytes", None)
        bytes_of[r.shard] += r["size"]
        slots[r.shard].append(r.slot)
        shards[data].add(r.shard)
    assert sorted(bytes_of) == list(range(8)) and max(bytes_of.values()) < 1.01 * min(bytes_of.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert {data[:6] for data, s in shards.items() if len(s) > 1} == {b"common"}  # larger than a shard
    dealt = sharding.shard_documents(rows, 8)
    assert set(dealt.columns) == set(rows.columns) and dealt.schema["shard"].dataType.simpleString() == "int"
    assert sharding.shard_report(rows.limit(0)).isEmpty()


def test_repeated_and_missing_ids(spark):
    rows = spark.createDataFrame([(None, "a"), (None, "a"), (1, "b"), (1, "b"), (1, "c")], "doc_id long, text string")
    found = sharding.shard_report(rows, 2)
    assert found.count() == 5 and found.groupBy("shard", "slot").count().filter(F.col("count") > 1).isEmpty()
