"""Training documents that contain test items, copied or edited.

Runs of three words that a test item shares with a document are seeds. Seeds
that are common in the corpus say little, so each item is sought by its rarer
runs only; how rare a run is gets counted over all documents first. Around the
seeds, the document is aligned with the item word by word (Smith-Waterman), and
an alignment that reaches a share of the item's own score is reported.

Test items are a query set: blocks of at most ``BLOCK_ITEMS`` are sent to every
task and compared with all documents there, so no document text moves between
tasks and a passage that many documents share costs no more than its matches.

Defined results: case and punctuation don't matter; null and empty texts match
nothing; an item of fewer than three words is ignored; rows that repeat an item
or a document are reported each.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowwatch.llm.batches import parts_by_size

SEED_WORDS = 3
RARER_SHARE = 0.75  # of an item's runs that may be seeds
MIN_SIMILARITY = 0.5  # alignment score over the item's number of words
BLOCK_ITEMS = 20_000
SCHEMA = "doc_id long, item_id long, similarity double, first_word int"


def text_words(texts: pa.Array) -> pa.ListArray:
    """The words of test items and documents alike; a text without any has one
    empty word."""
    plain = pc.replace_substring_regex(pc.utf8_lower(pc.fill_null(texts, "")), r"[^\pL\pN]+", " ")
    return pc.split_pattern(pc.utf8_trim_whitespace(plain), " ")


class ItemBlock:
    """Test items as word numbers, with an index of their runs of words."""

    def __init__(self, items: list[tuple[int, str]]) -> None:
        words = text_words(pa.array([t for _, t in items], pa.string())).to_pylist()
        split = [(i, w) for (i, _), w in zip(items, words) if len(w) >= SEED_WORDS]
        self.vocabulary = {w: n for n, w in enumerate(dict.fromkeys(w for _, ws in split for w in ws), 1)}
        self.ids = [i for i, _ in split]
        self.words = [np.array([self.vocabulary[w] for w in ws]) for _, ws in split]
        self.runs = np.unique(np.concatenate([self.run_codes(w) for w in self.words])) if split else np.zeros(0, np.int64)

    def run_codes(self, words: np.ndarray) -> np.ndarray:
        """One number per run of words; 0 where a word is in no item."""
        n, base = len(words) - SEED_WORDS + 1, len(self.vocabulary) + 1
        code, known = np.zeros(max(n, 0), np.int64), np.ones(max(n, 0), bool)
        for i in range(SEED_WORDS if n > 0 else 0):
            code = code * base + words[i : i + n]
            known &= words[i : i + n] > 0
        return np.where(known, code, 0)

    def hits(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """The texts as word numbers, where each starts, and the places and
        numbers of the runs that some item has."""
        lists = text_words(texts)
        coded = lists.flatten().dictionary_encode()
        number = np.array([self.vocabulary.get(w, 0) for w in coded.dictionary.to_pylist()], np.int64)
        starts = lists.offsets.to_numpy() - lists.offsets[0].as_py()
        words = number[coded.indices.to_numpy()]
        codes = self.run_codes(words)
        at = np.flatnonzero(codes)
        place = np.searchsorted(self.runs, codes[at])
        found = self.runs[np.minimum(place, len(self.runs) - 1)] == codes[at]
        at, place = at[found], place[found]
        text = np.searchsorted(starts, at, side="right") - 1
        inside = at + SEED_WORDS <= starts[text + 1]
        return words, starts, at[inside], place[inside]

    def choose_seeds(self, counts: dict[int, int]) -> None:
        """Keeps, for each item, the rarer share of its runs."""
        self.seeds: dict[int, list[tuple[int, int]]] = defaultdict(list)
        for item, words in enumerate(self.words):
            runs = np.searchsorted(self.runs, self.run_codes(words))
            common = np.array([counts.get(int(r), 0) for r in runs])
            for at in np.argsort(common, kind="stable")[: max(1, int(np.ceil(len(runs) * RARER_SHARE)))]:
                self.seeds[int(runs[at])].append((item, int(at)))

    def matches(self, texts: pa.Array) -> list[tuple[int, int, float, int]]:
        """(text, item, similarity, first word) of each pair that aligns."""
        words, starts, at, runs = self.hits(texts)
        near: dict[tuple[int, int], set[int]] = defaultdict(set)
        owner = np.searchsorted(starts, at, side="right") - 1
        for place, run, text in zip(at.tolist(), runs.tolist(), owner.tolist()):
            for item, offset in self.seeds.get(run, ()):
                size = len(self.words[item])
                near[item, text].add((place - offset - int(starts[text])) // max(size // 2, 1))
        by_item = defaultdict(list)
        for (item, text), slots in near.items():
            by_item[item] += [(text, slot) for slot in slots]
        found: dict[tuple[int, int], tuple[float, int]] = {}
        for item, places in by_item.items():
            size = len(self.words[item])
            half = max(size // 2, 1)
            for begin in range(0, len(places), 1_000):
                text, slot = np.array(places[begin : begin + 1_000]).T
                first = starts[text] + slot * half - half // 2
                index = first[:, None] + np.arange(size + 2 * half)
                inside = (index >= starts[text][:, None]) & (index < starts[text + 1][:, None])
                windows = np.where(inside, words[np.clip(index, 0, len(words) - 1)], 0)
                for t, f, s in zip(text, first - starts[text], align(self.words[item], windows) / size):
                    if s >= MIN_SIMILARITY and s > found.get((t, item), (0.0,))[0]:
                        found[int(t), item] = (float(s), max(int(f), 0))
        return [(text, self.ids[item], *what) for (text, item), what in sorted(found.items())]


def align(item: np.ndarray, windows: np.ndarray) -> np.ndarray:
    """Best local alignment score of ``item`` with each row of ``windows``: 1
    for equal words, -1 for another or a missing word."""
    steps = np.arange(windows.shape[1] + 1)
    above, best = np.zeros((len(windows), len(steps))), np.zeros(len(windows))
    for word in item:
        row = np.maximum(above - 1, 0)
        row[:, 1:] = np.maximum(row[:, 1:], above[:, :-1] + np.where(windows == word, 1, -1))
        above = np.maximum.accumulate(row + steps, axis=1) - steps  # gaps along the window
        best = np.maximum(best, above.max(axis=1))
    return best


def _count_runs(documents: DataFrame, block: ItemBlock) -> dict[int, int]:
    """Occurrences in the corpus of the block's runs."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(block.runs), np.int64)
        for batch in batches:
            for part in parts_by_size(batch, "text"):
                total += np.bincount(block.hits(part.column("text"))[3], minlength=len(total))
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["run", "n"])

    counted = documents.select("text").mapInArrow(count, "run long, n long").groupBy("run").agg(F.sum("n").alias("n"))
    return {r["run"]: r["n"] for r in counted.collect()}  # at most the runs of one block of items


def item_blocks(documents: DataFrame, benchmark: DataFrame) -> Iterator[ItemBlock]:
    """The test items in blocks of bounded size, with their seeds chosen."""
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), "text").filter("text is not null")
    blocks = -(-items.count() // BLOCK_ITEMS)
    for number in range(blocks):
        mine = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == number).orderBy("item_id", "text")
        block = ItemBlock([tuple(r) for r in mine.collect()])
        if block.ids:
            block.choose_seeds(_count_runs(documents, block))
            yield block


def contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(doc_id, item_id, similarity, first_word) for each document and test
    item that align."""
    documents = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    out = documents.sparkSession.createDataFrame([], SCHEMA)
    for block in item_blocks(documents, benchmark):

        def search(batches: Iterator[pa.RecordBatch], block: ItemBlock = block) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for part in parts_by_size(batch, "text"):
                    found = block.matches(part.column("text"))
                    if found:
                        text, item, similarity, first = zip(*found)
                        yield pa.RecordBatch.from_arrays(
                            [part.column("doc_id").take(pa.array(text)), pa.array(item, pa.int64()), pa.array(similarity), pa.array(first, pa.int32())],
                            ["doc_id", "item_id", "similarity", "first_word"],
                        )

        out = out.union(documents.mapInArrow(search, SCHEMA))
    return out


def drop_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``documents`` that align with no test item. Each task drops
    its own, so no text moves."""
    kept = documents
    for block in item_blocks(documents, benchmark):

        def keep(batches: Iterator[pa.RecordBatch], block: ItemBlock = block) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for part in parts_by_size(batch, "text"):
                    clean = np.ones(part.num_rows, bool)
                    clean[[text for text, *_ in block.matches(part.column("text"))]] = False
                    yield part.filter(pa.array(clean))

        kept = kept.mapInArrow(keep, documents.schema)
    return kept
