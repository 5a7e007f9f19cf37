"""Near-duplicate documents by SimHash fingerprints.

A fingerprint holds, for each of 64 bits, what most hashes of the document's
word shingles say. Documents whose fingerprints differ in few bits are linked,
and linked documents form groups.

Fingerprints are searched with vantage-point trees. A node of the tree has a
vantage point and a radius and splits fingerprints by their Hamming distance
from the point. Two fingerprints within ``max_bits`` of each other have
distances within ``max_bits`` too (triangle inequality), so when a split parts
them, the outer one lies in a shell of that width around the ball. Sending the
shell to the inner side as well keeps every such pair together in some shard,
and no other shard has to be searched. The upper levels of the tree form the
shards; each shard then goes on splitting in its own task.

Equal fingerprints are one point of the tree, and a shard returns a tree of
links, not all its pairs, so groups of copies cost no more than their members.

Defined results: a text without words (null, empty or blank) has fingerprint 0,
linked like any other; one with fewer words than a shingle is hashed whole; a
null doc_id joins its group but never names it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowwatch.llm.components import connected_components

SHINGLE_WORDS = 3
MAX_BITS = 2
HASH_SEED = 42
SAMPLE_FINGERPRINTS = 40_000  # fits the upper levels of the tree
SHARD_FINGERPRINTS = 20_000  # aimed at; copies at boundaries come on top
BLOCK = 1_024  # compared pair by pair


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()  # bytes: only ASCII letters and blanks
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words)))) if len(words) >= shingle_words else [b" ".join(words)]
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, HASH_SEED) for s in shingles), np.uint64)
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 65_536):
        block = hashes[at : at + 65_536].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(block, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(documents: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, bits): each document's fingerprint as a signed 64-bit number."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = np.array([fingerprint(t.as_py(), shingle_words) for t in batch.column("text")], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(bits.view(np.int64))], ["doc_id", "bits"])

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(hashed, "doc_id long, bits long")


def distances(point: np.uint64, points: np.ndarray) -> np.ndarray:
    return np.bitwise_count(points ^ point)


def _split(points: np.ndarray, max_bits: int, random: np.random.Generator) -> tuple[np.uint64, int] | None:
    """A vantage point and radius that leave the fewest pairs to compare, or
    None if no tried point saves a tenth of them."""
    best, found = 0.9 * len(points) ** 2.0, None
    for point in random.choice(points, 4):
        counts = np.bincount(distances(point, points), minlength=65 + max_bits).cumsum()
        inner, both = counts[:64], counts[max_bits : 64 + max_bits]
        cost = both.astype(float) ** 2 + (len(points) - inner).astype(float) ** 2
        radius = int(cost.argmin())
        if cost[radius] < best:
            best, found = cost[radius], (point, radius)
    return found


def grow_tree(sample: np.ndarray, leaf_points: float, max_bits: int = MAX_BITS) -> list[tuple[np.uint64, int, int, int]]:
    """Nodes (point, radius, inner, outer) of a tree whose leaves hold about
    ``leaf_points`` of the sample. Children are node numbers; a negative number
    -n is shard n. An empty list is a single shard."""
    random, nodes, shards = np.random.default_rng(7), [], 0
    todo = [(sample, -1, 0)]
    while todo:
        points, parent, side = todo.pop()
        split = _split(points, max_bits, random) if len(points) > max(leaf_points, 8) else None
        if split:
            away, child = distances(split[0], points), len(nodes)
            nodes.append([*split, 0, 0])
            todo += [(points[away <= split[1]], child, 2), (points[away > split[1]], child, 3)]
        else:
            shards += 1
            child = -shards
        if parent >= 0:
            nodes[parent][side] = child
    return [tuple(n) for n in nodes]


def shards_of(points: np.ndarray, tree: list, max_bits: int = MAX_BITS) -> Iterator[tuple[int, np.ndarray]]:
    """(shard, positions in ``points``) for every shard that a point belongs to
    or borders on."""
    todo = [(0 if tree else -1, np.arange(len(points)))]
    while todo:
        node, at = todo.pop()
        if not len(at):
            continue
        if node < 0:
            yield -node, at
            continue
        point, radius, inner, outer = tree[node]
        away = distances(point, points[at])
        todo += [(inner, at[away <= radius + max_bits]), (outer, at[away > radius])]


def link_points(points: np.ndarray, max_bits: int = MAX_BITS) -> np.ndarray:
    """For each of the distinct ``points``, the position of the first point
    that it reaches in steps of at most ``max_bits``."""
    random, root = np.random.default_rng(7), np.arange(len(points))

    def find(i: int) -> int:
        while root[i] != i:
            root[i] = root[root[i]]
            i = root[i]
        return i

    todo = [np.arange(len(points))]
    while todo:
        at = todo.pop()
        split = _split(points[at], max_bits, random) if len(at) > BLOCK else None
        if split:
            away = distances(split[0], points[at])
            todo += [at[away <= split[1] + max_bits], at[away > split[1]]]
            continue
        for start in range(0, len(at), BLOCK):
            rows = at[start : start + BLOCK]
            for other in range(start, len(at), BLOCK):
                cols = at[other : other + BLOCK]
                near = np.bitwise_count(points[rows][:, None] ^ points[cols][None, :]) <= max_bits
                if other == start:
                    np.fill_diagonal(near, False)
                for i in np.flatnonzero(near.any(axis=1)):
                    for j in cols[near[i]]:
                        a, b = find(rows[i]), find(j)
                        root[max(a, b)] = min(a, b)
    return np.array([find(i) for i in range(len(points))], np.int64)


def link_fingerprints(points: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """(a, b) links that join the names of all (name, bits) rows within
    ``max_bits`` of each other, directly or through others. ``bits`` are
    distinct."""
    count = points.count()
    sample = points.select("bits").orderBy(F.xxhash64("bits")).limit(SAMPLE_FINGERPRINTS).toPandas()["bits"].to_numpy(np.int64).view(np.uint64)
    tree = grow_tree(sample, SHARD_FINGERPRINTS * len(sample) / max(count, 1), max_bits)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard, at in shards_of(batch.column("bits").to_numpy().view(np.uint64), tree, max_bits):
                part = batch.take(pa.array(at))
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(at), shard, np.int32)), part.column("name"), part.column("bits")], ["shard", "name", "bits"])

    def link(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("name")
        names = shard.column("name").to_numpy()
        root = link_points(shard.column("bits").to_numpy().view(np.uint64), max_bits)
        linked = root != np.arange(len(root))
        return pa.table({"a": names[linked], "b": names[root[linked]]})

    return points.select("name", "bits").mapInArrow(deal, "shard int, name long, bits long").groupBy("shard").applyInArrow(link, "a long, b long")


def near_duplicates(documents: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """(doc_id, fingerprint, component_id) of every document: its fingerprint
    in hexadecimal and the smallest doc_id of its group."""
    hashed = fingerprints(documents, shingle_words).checkpoint()
    points = hashed.groupBy("bits").agg(F.min("doc_id").alias("least")).checkpoint()
    groups = connected_components(link_fingerprints(points.select(F.col("bits").alias("name"), "bits"), max_bits))
    linked = groups.withColumnRenamed("node", "bits").join(points, "bits").checkpoint()
    names = linked.groupBy("component").agg(F.min("least").alias("name"))
    named = points.join(linked.join(names, "component").select("bits", "name"), "bits", "left").select("bits", F.coalesce("name", "least").alias("component_id"))
    return hashed.join(named, "bits").select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_duplicates(documents: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """The document with the smallest doc_id of each group, and all documents
    without a doc_id."""
    others = near_duplicates(documents, shingle_words, max_bits).filter("doc_id != component_id").select("doc_id")
    return documents.join(others, "doc_id", "left_anti").select(*documents.columns)
