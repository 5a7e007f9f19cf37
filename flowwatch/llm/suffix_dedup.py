"""Removal of long passages that occurred before, byte by byte.

A string of ``LENGTH`` bytes that also starts earlier in the corpus is removed,
wherever it stands. Equal strings are found by sorting suffixes with a
difference cover (Kärkkäinen and Sanders, 2003): suffixes at two of three
places are sorted by triples of names, recursing on the names while they tie;
the remaining suffixes are sorted by one letter and the rank that follows, and
merged in; neighbours in the order are then compared.

The order is only needed among strings that can be equal. Every string is
therefore sent to a bucket that its content chooses: the smallest hash of its
32-byte pieces. Neighbouring strings mostly share that piece, so they travel as
one stretch of text. Hashes that occur in one stretch only are dropped before
any text moves.

Neither a common passage nor a common piece fills a bucket. Of equal stretches,
told by digests, all but the first are repeated as a whole, and only the first
is sorted; so copies of whole documents are never sorted. A hash that still has more than ``BUCKET_BYTES`` of different
stretches, such as a common phrase in ever new surroundings, is not sorted: its
strings are told apart by digests of their own.

Texts are UTF-8 bytes and matches never cross documents. Earlier means a
smaller doc_id, or an earlier place in the same document. Defined results: null
texts are empty; texts shorter than ``LENGTH`` lose nothing; rows without a
doc_id take no part and lose nothing; rows that repeat a doc_id and its text
are one document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from flowwatch.llm.batches import parts_by_size

LENGTH = 100
PIECE = 32  # a power of 2; shorter pieces are more often shared by chance
BUCKET_BYTES = 1_000_000  # of text sorted in one call
CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def window_hashes(data: np.ndarray, length: int = LENGTH) -> tuple[np.ndarray, np.ndarray]:
    """For each string of ``length`` bytes, the smallest hash of its pieces,
    and whether its first piece has that hash."""
    odd = np.uint64(0x9E3779B97F4A7C15)
    hashed, size = (data.astype(np.uint64) + np.uint64(1)) * odd, 1
    while size < PIECE:
        hashed = (hashed[:-size] ^ (hashed[:-size] >> np.uint64(29))) * odd + hashed[size:]
        size *= 2
    hashed = (hashed ^ (hashed >> np.uint64(32))) * odd
    pieces = hashed = hashed ^ (hashed >> np.uint64(31))
    span, size = length - PIECE + 1, 1
    while 2 * size <= span:
        hashed, size = np.minimum(hashed[:-size], hashed[size:]), 2 * size
    rest = span - size
    least = np.minimum(hashed[: len(hashed) - rest], hashed[rest:])
    return least.view(np.int64), pieces[: len(least)] == least


def stretches(documents: DataFrame, length: int = LENGTH) -> DataFrame:
    """(hash, doc_id, start, n, pieces, digest): ``n`` strings in a row, from
    ``start`` on, that share their smallest hash. ``pieces`` is 2 if more than
    one of their pieces has it, so that the strings may repeat each other, else
    1. ``digest`` is that of their text."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in parts_by_size(batch, "text"):
                texts = part.column("text").cast(pa.binary())
                ends = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1]
                data = np.frombuffer(texts.buffers()[2], np.uint8)[ends[0] : ends[-1]] if texts.buffers()[2] else np.zeros(0, np.uint8)
                if len(data) < length:
                    continue
                ends = ends.astype(np.int64) - ends[0]
                hashed, leads = window_hashes(data, length)
                owner = np.searchsorted(ends, np.arange(len(hashed)), side="right") - 1
                inside = np.arange(len(hashed)) + length <= ends[owner + 1]
                first = np.concatenate([[True], (np.diff(hashed) != 0) | (np.diff(owner) != 0) | ~inside[:-1]]) & inside
                start = np.flatnonzero(first)
                if not len(start):
                    continue
                count = np.add.reduceat(inside.astype(np.int64), start)
                again = np.concatenate([[False], leads[:-1]]) & ~first & inside  # the hash stays though its piece has left
                pieces = 1 + (np.add.reduceat(again.astype(np.int64), start) > 0)
                text = memoryview(data)
                digests = np.array([xxh3_64_intdigest(text[a:b]) for a, b in zip(start.tolist(), (start + count + length - 1).tolist())], np.uint64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(hashed[start]), part.column("doc_id").take(pa.array(owner[start])), pa.array((start - ends[owner[start]]).astype(np.int32)), pa.array(count.astype(np.int32)), pa.array(pieces), pa.array(digests.view(np.int64))],
                    ["hash", "doc_id", "start", "n", "pieces", "digest"],
                )

    return documents.mapInArrow(cut, "hash long, doc_id long, start int, n int, pieces long, digest long")


def _names(*keys: np.ndarray) -> np.ndarray:
    """Dense ranks of rows compared key by key."""
    named, size = keys[0], int(keys[0].max(initial=0)) + 1
    for key in keys[1:]:
        step = int(key.max(initial=0)) + 1
        if size * step >= 1 << 62:  # too large for one number: rank what there is first
            named = np.unique(named, return_inverse=True)[1]
            size = len(named)
        named, size = named * step + key, size * step
    return np.unique(named, return_inverse=True)[1]


def suffix_ranks(text: np.ndarray) -> np.ndarray:
    """The place of every suffix of ``text``, numbers from 1 on, in sorted
    order."""
    n = len(text)
    if n < 4:
        order = sorted(range(n), key=lambda i: text[i:].tolist())
        return np.argsort(np.array(order, np.int64)) if n else np.zeros(0, np.int64)
    padded = np.concatenate([text, [0, 0, 0]]).astype(np.int64)
    one, two, rest = np.arange(1, n + (n % 3 == 1), 3), np.arange(2, n, 3), np.arange(0, n, 3)
    sample = np.concatenate([one, two])  # a triple of zeros parts the two, where none ends the first
    names = _names(padded[sample], padded[sample + 1], padded[np.minimum(sample + 2, n + 2)]) + 1
    if names.max() < len(names):
        names = suffix_ranks(names) + 1
    rank = np.zeros(n + 3, np.int64)
    rank[sample] = names
    sample = sample[sample < n]

    size = n + 4
    pairs = _names(np.concatenate([padded[rest], padded[two]]), np.concatenate([padded[rest + 1], padded[two + 1]]))
    by_one, by_two = padded[rest] * size + rank[rest + 1], pairs[: len(rest)] * size + rank[rest + 2]
    order = np.argsort(by_one)
    ones, twos = one[one < n], two
    before = np.searchsorted(np.sort(padded[ones] * size + rank[ones + 1]), by_one[order])
    before += np.searchsorted(np.sort(pairs[len(rest) :] * size + rank[twos + 2]), by_two[order])
    place = np.empty(n, np.int64)
    place[rest[order]] = before + np.arange(len(rest))
    free = np.ones(n, bool)
    free[place[rest]] = False
    place[sample[np.argsort(rank[sample])]] = np.flatnonzero(free)
    return place


def repeated_starts(bucket: pa.Table, length: int = LENGTH) -> pa.Table:
    """(doc_id, start, n): runs of strings of the bucket's stretches that also
    start earlier."""
    texts = bucket.column("text").to_pylist()
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    data = np.frombuffer(b"".join(texts), np.uint8)
    begin = np.cumsum(sizes) - sizes
    counts = bucket.column("n").to_numpy().astype(np.int64)
    owner = np.repeat(np.arange(len(texts)), counts)
    offset = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
    at = begin[owner] + offset
    order = np.argsort(suffix_ranks(data.astype(np.int64) + 1)[at])
    windows = np.lib.stride_tricks.sliding_window_view(data, length)
    new = np.ones(len(order), bool)
    for i in range(1, len(order), 50_000):
        j = min(i + 50_000, len(order))
        new[i:j] = (windows[at[order[i:j]]] != windows[at[order[i - 1 : j - 1]]]).any(axis=1)
    group = np.empty(len(order), np.int64)
    group[order] = np.cumsum(new)
    document, start = bucket.column("doc_id").to_numpy()[owner], bucket.column("start").to_numpy()[owner] + offset
    ranked = np.lexsort((start, document, group))
    first = ranked[np.searchsorted(group[ranked], group)]
    repeated = (document != document[first]) | (start != start[first])
    run = np.flatnonzero(repeated & np.concatenate([[True], ~repeated[:-1] | (np.diff(owner) != 0)]))
    lengths = np.add.reduceat(repeated, run) if len(run) else run
    return pa.table({"doc_id": document[run], "start": start[run].astype(np.int32), "n": lengths.astype(np.int32)})


def written(rows: DataFrame) -> DataFrame:
    """A checkpoint of ``rows``. Spark drops the shuffled data behind it at
    once, not when the driver next collects its garbage."""
    conf = rows.sparkSession.conf
    before = conf.get(CLEANUP_SETTING)
    conf.set(CLEANUP_SETTING, "true")
    try:
        return rows.select("*").checkpoint()  # a new query, which takes the setting
    finally:
        conf.set(CLEANUP_SETTING, before)


def part_copies(places: DataFrame, *keys: str) -> tuple[DataFrame, DataFrame]:
    """Of the places with equal keys, the first one, and (doc_id, start, n) of
    all later ones."""
    others = [c for c in places.columns if c not in (*keys, "doc_id", "start")]
    # Written, so that the join below can split keys with very many places.
    first = written(places.groupBy(*keys).agg(F.min(F.struct("doc_id", "start", *others)).alias("first")))
    later = (F.col("doc_id") != F.col("first.doc_id")) | (F.col("start") != F.col("first.start"))
    return first.select(*keys, "first.*"), places.join(first, [*keys]).filter(later).select("doc_id", "start", "n")


def _strip(text: str | None, start: np.ndarray, n: np.ndarray, length: int) -> tuple[int, int, int, bytes]:
    data = (text or "").encode("utf-8", "surrogatepass")
    end = start + n + length - 1
    inside = end <= len(data)
    change = np.bincount(start[inside], minlength=len(data) + 1) - np.bincount(end[inside], minlength=len(data) + 1)
    gone = np.cumsum(change[:-1]) > 0
    kept = np.frombuffer(data, np.uint8)[~gone].tobytes()
    spans = int((gone & ~np.concatenate([[False], gone[:-1]])).sum()) if len(data) else 0
    return len(data), int(gone.sum()), spans, kept


def drop_repeated_passages(documents: DataFrame, length: int = LENGTH) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept) for every document; ``kept``
    holds the bytes that are left."""
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    found = stretches(texts.filter("doc_id is not null"), length)
    shared = written(found.groupBy("hash").agg(F.sum("pieces").alias("times")).filter("times > 1").select("hash"))
    places = written(found.join(shared, "hash"))
    distinct, repeated = part_copies(places, "hash", "digest")
    size = F.col("n").cast("long") + length - 1
    hashes = distinct.groupBy("hash").agg(F.sum("pieces").alias("times"), F.sum(size).alias("bytes")).filter("times > 1")
    hashes = written(hashes.select("hash", (F.col("bytes") > BUCKET_BYTES).alias("large")))
    compared = written(distinct.join(hashes, "hash").select("hash", "doc_id", "start", "n", "large"))
    sizes = {r["large"]: r["bytes"] for r in compared.groupBy("large").agg(F.sum(size).alias("bytes")).collect()}
    buckets = sizes.get(False, 0) // BUCKET_BYTES + 1

    def quoted(batches: Iterator[pa.RecordBatch]) -> Iterator[list[tuple[int, int, int, int, bytes]]]:
        """(hash, doc_id, start, n, text) of the places in each part of a batch."""
        for batch in batches:
            for part in parts_by_size(batch, "text"):
                rows = []
                part = part.filter(part.column("places").is_valid())
                for doc_id, text, places in zip(*(c.to_pylist() for c in part.columns)):
                    data = text.encode("utf-8", "surrogatepass")
                    for p in places:
                        end = p["start"] + p["n"] + length - 1
                        if end <= len(data):
                            rows.append((p["hash"], doc_id, p["start"], p["n"], data[p["start"] : end]))
                if rows:
                    yield rows

    def quote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in quoted(batches):
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.binary()))], ["hash", "doc_id", "start", "n", "text"])

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in quoted(batches):
            for _, doc_id, start, n, text in rows:
                for at in range(0, n, 100_000):
                    some = range(at, min(at + 100_000, n))
                    digests = pa.array([xxh3_128_digest(text[i : i + length]) for i in some], pa.binary())
                    yield pa.RecordBatch.from_arrays(
                        [digests, pa.array(np.full(len(some), doc_id)), pa.array(np.arange(start + at, start + some.stop, dtype=np.int32)), pa.array(np.ones(len(some), np.int32))],
                        ["digest", "doc_id", "start", "n"],
                    )

    def by_document(places: DataFrame) -> DataFrame:
        return places.groupBy("doc_id").agg(F.collect_list(F.struct("hash", "start", "n")).alias("places"))

    if True in sizes:
        strings = texts.join(by_document(compared.filter("large")), "doc_id").select("doc_id", "text", "places")
        repeated = repeated.union(part_copies(written(strings.mapInArrow(spell, "digest binary, doc_id long, start int, n int")), "digest")[1])
    # A left join, as below, so that both read the same exchange of the texts.
    stretched = texts.join(by_document(compared.filter("not large")), "doc_id", "left").select("doc_id", "text", "places")
    repeated = repeated.union(
        stretched.mapInArrow(quote, "hash long, doc_id long, start int, n int, text binary")
        .withColumn("bucket", F.pmod("hash", F.lit(buckets)))
        .groupBy("bucket")
        .applyInArrow(lambda bucket: repeated_starts(bucket, length), "doc_id long, start int, n int")
    )
    runs = repeated.groupBy("doc_id").agg(F.collect_list(F.struct("start", "n")).alias("runs"))

    def strip(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in parts_by_size(batch, "text"):
                runs = part.column("runs")
                start, n = (c.to_numpy().astype(np.int64) for c in runs.flatten().flatten())
                ends = np.cumsum(pc.fill_null(pc.list_value_length(runs), 0).to_numpy())
                done = [_strip(t, start[a:b], n[a:b], length) for t, a, b in zip(part.column("text").to_pylist(), [0, *ends], ends)]
                columns = zip(*done) if done else ([],) * 4
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), *(pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.int64(), pa.binary())))],
                    ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"],
                )

    return texts.join(runs, "doc_id", "left").select("doc_id", "text", "runs").mapInArrow(strip, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
