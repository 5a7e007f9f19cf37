"""Phrases whose words stand together more often than their parts suggest.

Texts are cut into pieces at punctuation and line ends, and pieces into words.
Each task indexes the words of some megabytes of text at a time: a bidirectional
FM-index over word numbers (Lam et al., 2009) extends the intervals of all
phrases by one word, to the left or to the right, and gives each longer phrase
with its count. Counts are summed over the indexes of a task, and then over all tasks:
a frequent phrase is in most indexes, but leaves a task once or a few times only.

A phrase is frequent only if its parts are. So pairs of words are counted first,
then phrases of three whose pairs are frequent, and at last all that have frequent
parts only, with the words that are in frequent pairs. The first two counts go by a hash, which takes little
room; what is frequent by its hash reaches the tasks as a bitmap of fixed size. Two
phrases may share a hash or a bit: then a rare one is counted to the end, but a
frequent one is never missed. The last count goes by the phrases themselves.

Everything is counted per language; a document without one is in ``und``. Null
and empty texts have no words. Rows that repeat count each time.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowwatch.llm.batches import joined_by_size

LONGEST = 5
LEAST = 100  # occurrences of a frequent phrase
BEST = 2_000  # phrases of each language in the report
UNKNOWN = "und"
SHARD_BYTES = 3_000_000  # of text in one index; larger ones outgrow the caches
FILTER_BITS = 1 << 26
ROWS_AT_ONCE = 50_000
HELD_BYTES = 48_000_000  # of counts that a task sums before it passes them on

# What each byte is: 0 part of a word, 1 a gap between words, 2 the end of a piece.
KINDS = np.zeros(256, np.uint8)
KINDS[list(b" \t")] = 1
KINDS[list(b".,;:!?\n\v\f\r")] = 2
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32
ODD = np.uint64(0x9E3779B97F4A7C15)


@dataclass
class Words:
    """The words of some texts in order. ``ids`` point into ``texts``, the
    distinct (language, word) pairs; ``piece`` rises from piece to piece."""

    ids: np.ndarray
    piece: np.ndarray
    langs: pa.Array
    texts: pa.Array

    @cached_property
    def hashes(self) -> np.ndarray:
        """A hash of each distinct word and its language."""
        sizes = pc.binary_length(self.texts).to_numpy()
        ends = np.cumsum(sizes)
        letters = np.frombuffer(b"".join(self.texts.to_pylist()), np.uint8).astype(np.uint64) + np.uint64(1)
        at = np.arange(len(letters)) - np.repeat(ends - sizes, sizes)
        weights = np.multiply.accumulate(np.full(int(sizes.max(initial=0)), ODD))
        langs = self.langs.dictionary_encode()
        seeds = np.array([zlib.crc32(lang.encode()) for lang in langs.dictionary.to_pylist()], np.uint64)
        return np.add.reduceat(_mixed(letters) * weights[at], ends - sizes) + _mixed(seeds)[langs.indices.to_numpy()]


def _mixed(numbers: np.ndarray) -> np.ndarray:
    numbers = (numbers ^ (numbers >> np.uint64(31))) * ODD
    return numbers ^ (numbers >> np.uint64(29))


def split_words(texts: pa.Array, langs: pa.Array) -> Words:
    texts = pc.fill_null(texts, "").cast(pa.large_binary())
    ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[ends[0] : ends[-1]]
    ends = ends - ends[0]
    kinds = KINDS[data]
    inside = kinds == 0
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    begins = ends[:-1][np.diff(ends) > 0]
    first[begins] = inside[begins]
    start = np.flatnonzero(first)
    letters = LOWER[data[inside]]
    offsets = np.append(np.cumsum(inside)[start] - 1, len(letters))
    words = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(start), [None, pa.py_buffer(offsets), pa.py_buffer(letters)]).dictionary_encode()
    owner = np.searchsorted(ends, start, side="right") - 1
    langs = pc.fill_null(langs, UNKNOWN).dictionary_encode()
    key = langs.indices.to_numpy().astype(np.int64)[owner] * max(1, len(words.dictionary)) + words.indices.to_numpy()
    used = np.flatnonzero(np.bincount(key)) if len(key) else key
    number = np.zeros(int(used[-1]) + 1 if len(used) else 0, np.int64)
    number[used] = np.arange(len(used))
    lang, word = np.divmod(used, max(1, len(words.dictionary)))
    piece = np.cumsum(kinds == 2)[start] + owner if len(start) else start
    return Words(number[key], piece, langs.dictionary.take(pa.array(lang)), words.dictionary.take(pa.array(word)))


def separated(ids: np.ndarray, joined: np.ndarray) -> np.ndarray:
    """Word numbers from 1 on, with a 0 before each word that is not ``joined``
    to the last one, and at the end."""
    cut = np.append(True, ~joined)
    kept = ~(cut & np.append(cut[1:], True))  # a word on its own begins no phrase
    cut = cut[kept]
    text = np.zeros(len(cut) + int(cut.sum()) + 1, np.int64)
    text[np.cumsum(1 + cut) - 1] = ids[kept] + 1
    return text


def _sorted(keys: np.ndarray, stable: bool = True) -> np.ndarray:
    """The order of ``keys``. Where there is room for their places, sorting both
    is faster than a stable sort."""
    if stable and int(keys.max(initial=0)) < (1 << 62) // max(1, len(keys)):
        return np.argsort(keys * len(keys) + np.arange(len(keys)))
    return np.argsort(keys, kind="stable" if stable else None)


class Side:
    """The Burrows-Wheeler transform of a text of numbers. Places are sorted by
    the ``depth`` numbers that follow, which is enough for phrases that long."""

    def __init__(self, text: np.ndarray, depth: int) -> None:
        size, bits = len(text), max(1, int(text.max()).bit_length())
        padded = np.concatenate([text, np.zeros(depth, np.int64)])
        order = np.arange(size)
        at_once = max(1, 62 // bits)
        for end in range(depth, 0, -at_once):  # the last numbers first
            key = np.zeros(size, np.int64)
            for i in range(max(0, end - at_once), end):
                key = (key << bits) | padded[i : i + size]
            order = order[_sorted(key[order], end < depth)]
        self.before = text[order - 1]

    @cached_property
    def step(self) -> np.ndarray:
        """The row of the place before each row's."""
        step = np.empty(len(self.before), np.int64)
        step[_sorted(self.before)] = np.arange(len(step))
        return step


@dataclass
class Phrases:
    """Phrases as rows of word numbers. The places of phrase ``i`` are ``count[i]``
    rows from ``start[0][i]`` on in the index that is read to the left, and from
    ``start[1][i]`` on in the one that is read to the right."""

    words: np.ndarray
    start: list[np.ndarray]
    count: np.ndarray

    def where(self, kept: np.ndarray) -> Phrases:
        return Phrases(self.words[kept], [s[kept] for s in self.start], self.count[kept])


class WordIndex:
    """A bidirectional FM-index over word numbers; 0 parts the pieces."""

    def __init__(self, text: np.ndarray, depth: int = LONGEST) -> None:
        self.text, self.depth = text, depth
        self.counts = np.bincount(text)

    @cached_property
    def leftward(self) -> Side:
        return Side(self.text, self.depth)

    @cached_property
    def rightward(self) -> Side:
        return Side(self.text[::-1], self.depth)

    def single(self) -> Phrases:
        found = np.flatnonzero(self.counts[1:]) + 1
        start = (np.cumsum(self.counts) - self.counts)[found]
        return Phrases(found[:, None], [start, start], self.counts[found])

    def extended(self, phrases: Phrases, right: bool) -> Phrases:
        """All phrases that have one word more, on the given side."""
        side, near, far = self.rightward if right else self.leftward, int(right), int(not right)
        begin = np.cumsum(phrases.count) - phrases.count
        owner = np.repeat(np.arange(len(begin)), phrases.count)
        row = np.arange(len(owner)) + (phrases.start[near] - begin)[owner]
        word = side.before[row]
        order = _sorted(owner * len(self.counts) + word)
        owner, word, row = owner[order], word[order], row[order]
        new = np.flatnonzero(np.concatenate([[True], (np.diff(owner) != 0) | (np.diff(word) != 0)])) if len(row) else row
        count = np.diff(np.append(new, len(row)))
        inside = word[new] > 0
        new, count = new[inside], count[inside]
        start = []
        if phrases.words.shape[1] + 1 < self.depth:  # else it cannot be extended
            start = [side.step[row[new]], phrases.start[far][owner[new]] + new - begin[owner[new]]][:: -1 if right else 1]
        parts = [phrases.words[owner[new]], word[new][:, None]]
        return Phrases(np.hstack(parts if right else parts[::-1]), start, count)


class Filter:
    """Which phrases may be frequent: a bitmap over the last bits of hashes."""

    def __init__(self) -> None:
        self.bits = np.zeros(FILTER_BITS // 8, np.uint8)

    def add(self, keys: DataFrame) -> None:
        slot = keys.select((F.col("key").bitwiseAND(F.lit(FILTER_BITS - 1)) + 1).alias("slot"))
        filled = slot.groupBy(F.bitmap_bucket_number("slot").alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("bits"))
        for bucket, part in filled.collect():  # ``FILTER_BITS`` bits at most
            self.bits[(bucket - 1) * len(part) : bucket * len(part)] |= np.frombuffer(part, np.uint8)

    def holds(self, keys: np.ndarray) -> np.ndarray:
        slots = keys & np.uint64(FILTER_BITS - 1)
        return (self.bits[slots >> np.uint64(3)] >> (slots & np.uint64(7)).astype(np.uint8)) & 1 == 1


def phrase_keys(*hashes: np.ndarray) -> np.ndarray:
    """The hashes of phrases, given those of their first words, second words
    and so on."""
    key = np.zeros(len(hashes[0]), np.uint64)
    for own in hashes:
        key = _mixed(key + own)
    return key


def _keys(words: Words, found: Phrases, first: int = 0, length: int | None = None) -> np.ndarray:
    part = found.words[:, first : first + length if length else None]
    return phrase_keys(*(words.hashes[column - 1] for column in part.T))


def _spelled(words: Words, found: Phrases) -> Iterator[pa.RecordBatch]:
    for at in range(0, len(found.count), ROWS_AT_ONCE):
        part = found.words[at : at + ROWS_AT_ONCE] - 1
        columns = [words.texts.take(pa.array(part[:, i])) for i in range(part.shape[1])]
        text = pc.binary_join_element_wise(*columns, pa.scalar(b" ", pa.large_binary()))
        yield pa.RecordBatch.from_arrays([words.langs.take(pa.array(part[:, 0])), text.cast(pa.binary()).cast(pa.string()), pa.array(found.count[at : at + ROWS_AT_ONCE])], ["lang", "phrase", "n"])


def _hashed(words: Words, found: Phrases) -> Iterator[pa.RecordBatch]:
    keys = _keys(words, found).view(np.int64)
    for at in range(0, len(keys), ROWS_AT_ONCE):
        yield pa.RecordBatch.from_arrays([pa.array(keys[at : at + ROWS_AT_ONCE]), pa.array(found.count[at : at + ROWS_AT_ONCE])], ["key", "n"])


def summed(counts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts ``n`` added up over rows that are equal otherwise. What is held is
    passed on when its sums take more than half of ``HELD_BYTES``, so a row may come again."""

    def total() -> pa.Table:
        table = pa.Table.from_batches(held)
        keys = [name for name in table.column_names if name != "n"]
        return table.group_by(keys, use_threads=False).aggregate([("n", "sum")]).rename_columns([*keys, "n"])

    held, size = [], 0
    for batch in counts:
        held.append(batch)
        size += batch.nbytes
        if size > HELD_BYTES:
            sums = total()
            held, size = sums.to_batches(), sums.nbytes
            if size > HELD_BYTES // 2:
                yield from sums.to_batches(ROWS_AT_ONCE)
                held, size = [], 0
    if held:
        yield from total().to_batches(ROWS_AT_ONCE)


def _in_parts(texts: DataFrame, rows_of: Callable[[Words], Iterator[pa.RecordBatch]], columns: str) -> DataFrame:
    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in joined_by_size(batches, "text", SHARD_BYTES):
            words = split_words(part.column("text"), part.column("lang"))
            if len(words.ids):
                yield from rows_of(words)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from summed(counts(batches))

    return texts.mapInArrow(run, columns)


def _single(words: Words) -> Phrases:
    return Phrases(np.arange(1, len(words.texts) + 1)[:, None], [], np.bincount(words.ids))


def frequent_phrases(documents: DataFrame, least: int = LEAST) -> DataFrame:
    """(lang, phrase, n): the phrases of two to ``LONGEST`` words that occur
    ``least`` times or more, the words they are made of, and an empty phrase with
    the number of all words."""
    texts = documents.select(F.col("text").cast("string").alias("text"), F.coalesce(F.col("lang").cast("string"), F.lit(UNKNOWN)).alias("lang"))
    likely = Filter()

    def count(phrases_of: Callable[[Words], Iterator[Phrases]]) -> None:
        hashed = _in_parts(texts, lambda words: (rows for found in phrases_of(words) for rows in _hashed(words, found)), "key long, n long")
        likely.add(hashed.groupBy("key").agg(F.sum("n").alias("n")).filter(F.col("n") >= least))

    def pairs(words: Words) -> Iterator[Phrases]:
        index = WordIndex(separated(words.ids, words.piece[:-1] == words.piece[1:]), 2)
        yield index.extended(index.single(), right=False)

    def indexed(words: Words, depth: int) -> tuple[WordIndex, Phrases]:
        """The runs of frequent pairs, and these pairs."""
        hashes = words.hashes[words.ids]
        index = WordIndex(separated(words.ids, (words.piece[:-1] == words.piece[1:]) & likely.holds(phrase_keys(hashes[:-1], hashes[1:]))), depth)
        return index, index.extended(index.single(), right=True)

    def triples(words: Words) -> Iterator[Phrases]:
        index, found = indexed(words, 3)
        yield index.single()  # a word of a frequent pair is there as often as the pair
        yield index.extended(found, right=False)

    def spell(words: Words) -> Iterator[pa.RecordBatch]:
        langs = words.langs.take(pa.array(words.ids)).value_counts()
        yield pa.RecordBatch.from_arrays([langs.field(0), pa.array([""] * len(langs)), langs.field(1)], ["lang", "phrase", "n"])
        single = _single(words)
        yield from _spelled(words, single.where(likely.holds(_keys(words, single))))
        index, found = indexed(words, LONGEST)
        yield from _spelled(words, found)
        for length in range(3, LONGEST + 1):
            found = index.extended(found, right=length % 2 == 0)
            found = found.where(np.logical_and.reduce([likely.holds(_keys(words, found, i, 3)) for i in range(length - 2)]))
            yield from _spelled(words, found)

    count(pairs)
    count(triples)
    counted = _in_parts(texts, spell, "lang string, phrase string, n long").groupBy("lang", "phrase").agg(F.sum("n").alias("n"))
    return counted.filter((F.col("n") >= least) | (F.col("phrase") == "")).checkpoint()


def collocations(documents: DataFrame, least: int = LEAST, best: int = BEST) -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): each language's ``best`` phrases.

    A phrase that occurs ``a`` times is cut into two parts, which occur ``l`` and
    ``r`` times among ``n`` words; its score is 1000 a n / (l r), rounded down, at
    the cut where that is lowest. Phrases that only occur inside a longer one are
    left out."""
    counted = frequent_phrases(documents, least)
    sizes = counted.filter("phrase = ''").select("lang", "n")
    found = counted.filter("phrase <> ''").withColumn("words", F.size(F.split("phrase", " ")))
    longer = found.filter("words > 2")
    inner = longer.select("lang", "n", F.explode(F.array(F.expr("substring_index(phrase, ' ', words - 1)"), F.expr("substring_index(phrase, ' ', 1 - words)"))).alias("phrase"))
    # A phrase inside one that is longer by more is also inside one longer by one, which is as frequent.
    inner = inner.groupBy("lang", "phrase").agg(F.max("n").alias("inside"))
    left = found.filter("words > 1").join(inner, ["lang", "phrase"], "left").filter("inside is null or inside < n")
    cuts = left.select("lang", "phrase", F.col("n").alias("a"), F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k"), "words")
    cuts = cuts.withColumns({"first": F.expr("substring_index(phrase, ' ', k)"), "rest": F.expr("substring_index(phrase, ' ', k - words)")})
    parts = found.select("lang", "phrase", "n")
    cuts = cuts.join(parts.select("lang", F.col("phrase").alias("first"), F.col("n").alias("l")), ["lang", "first"])
    cuts = cuts.join(parts.select("lang", F.col("phrase").alias("rest"), F.col("n").alias("r")), ["lang", "rest"]).join(sizes, "lang")
    score = F.expr("(cast(1000 * a as decimal(19,0)) * cast(n as decimal(18,0))) div (cast(l as decimal(19,0)) * cast(r as decimal(18,0)))")
    lowest = cuts.withColumn("score", score).groupBy("lang", "phrase").agg(F.min(F.struct("score", "k", "a", "l", "r", "n")).alias("cut"))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("cut.a"), "phrase"))
    return lowest.withColumn("rank", rank).filter(F.col("rank") <= best).select("lang", "rank", "phrase", "cut.a", "cut.l", "cut.r", "cut.n", "cut.score")
