"""Token ids of whole documents in Parquet files made for selective reads.

Each row holds one document: its id, the number of its tokens, where they start
within the file's shard, and the ids as a list. Rows stand in ascending doc_id
order across and within shards. Token ids are dictionary-encoded, the other
columns delta-encoded. Row groups and pages are kept small, and Parquet's page
index lets a reader that asks for a range of doc_id, or for the metadata
columns only, skip all other pages.

Defined results: null and empty texts hold the end id alone; a null doc_id
sorts first; rows that repeat a doc_id stand side by side, in text order.
"""

from __future__ import annotations

import functools
import os
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowwatch.llm.batches import BATCH_ROWS, joined_by_size, small_batches

END_ID = 1
TEXT_BYTES = 10_000_000  # encoded together
FEW_SHARDS = 1_000_000  # of two numbers each, which every task can hold
WORDS_AT_ONCE = 2_000  # passed to the tokenizer
WORD_END = r"([A-Za-z])([!-/0-9:-@\[-`{}~])"  # without |, which stands inside special tokens
PLAIN_WORD = "^[A-Za-zÀ-ÖØ-öø-ÿ]+$"
FILE_OPTIONS = {
    "compression": "zstd",
    "parquet.writer.version": "PARQUET_2_0",
    "parquet.block.size": str(32 << 20),
    "parquet.page.size": str(256 << 10),
    "parquet.page.row.count.limit": "1000",
    "parquet.enable.dictionary": "true",
    "parquet.enable.dictionary#doc_id": "false",
    "parquet.enable.dictionary#n_tokens": "false",
    "parquet.enable.dictionary#start_in_shard": "false",
}


class PieceEncoder:
    """Encodes each different piece of many texts once. Pieces end at blanks, at
    line ends, and where an ASCII letter meets an ASCII digit or sign. The
    tokenizer drops white space and its words end there too, so the ids are
    those of the whole text.

    Plain words, which are most pieces, need no normalisation but lower case.
    They are encoded together, and cut apart after each id that ends a word."""

    def __init__(self, spec: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task on every core
        from tokenizers import Tokenizer, normalizers, pre_tokenizers

        self.tokenizer, self.plain = Tokenizer.from_str(spec), Tokenizer.from_str(spec)
        suffix = self.tokenizer.model.end_of_word_suffix
        if not suffix:
            raise ValueError("the tokenizer has to mark the ends of words")
        self.plain.normalizer = normalizers.Sequence([])
        self.plain.pre_tokenizer = pre_tokenizers.Sequence(
            [pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)]
        )
        vocabulary = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[[i for token, i in vocabulary.items() if token.endswith(suffix)]] = True

    def _words(self, words: pa.Array) -> pa.ListArray:
        lower = pc.utf8_lower(words).dictionary_encode()
        found = [np.zeros(0, np.int32)]
        for at in range(0, len(lower.dictionary), WORDS_AT_ONCE):
            line = " ".join(lower.dictionary.slice(at, WORDS_AT_ONCE).to_pylist())
            found.append(np.array(self.plain.encode_batch_fast([line], add_special_tokens=False)[0].ids, np.int32))
        ids = np.concatenate(found)
        ends = np.concatenate([[0], np.flatnonzero(self.ends_word[ids]) + 1])
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids)).take(lower.indices)

    def _others(self, pieces: pa.Array) -> pa.ListArray:
        found = []
        for at in range(0, len(pieces), WORDS_AT_ONCE):
            part = pieces.slice(at, WORDS_AT_ONCE).to_pylist()
            found += [e.ids for e in self.tokenizer.encode_batch_fast(part, add_special_tokens=False)]
        return pa.array(found, pa.list_(pa.int32()))

    def encode(self, texts: pa.Array, end_id: int) -> pa.ListArray:
        cut = pc.replace_substring_regex(pc.fill_null(texts, ""), WORD_END, r"\1 \2")
        pieces = pc.split_pattern(pc.replace_substring(cut, "\n", " "), " ")
        coded = pieces.flatten().dictionary_encode()
        plain = pc.match_substring_regex(coded.dictionary, PLAIN_WORD)
        lists = pa.concat_arrays([self._words(coded.dictionary.filter(plain)), self._others(coded.dictionary.filter(pc.invert(plain)))])
        place = np.empty(len(plain), np.int64)
        place[np.argsort(~plain.to_numpy(zero_copy_only=False), kind="stable")] = np.arange(len(plain))
        coded = lists.take(pa.array(place[coded.indices.to_numpy()]))
        ids, offsets = coded.flatten().to_numpy(), pieces.offsets.to_numpy()
        ends = coded.offsets.to_numpy()[offsets - offsets[0]].astype(np.int64)
        ids = np.insert(ids, ends[1:], end_id)
        return pa.ListArray.from_arrays(pa.array(ends + np.arange(len(ends)), pa.int32()), pa.array(ids, pa.int32()))


@functools.lru_cache(maxsize=1)
def piece_encoder(spec: str) -> PieceEncoder:
    """The encoder, kept for the next task of the same Python worker."""
    return PieceEncoder(spec)


def write_tokens(documents: DataFrame, path: str, tokenizer_file: str, end_id: int = END_ID) -> None:
    """Encodes the text of every document and writes the files to ``path``. The
    tokenizer has to be one of lower-case words whose last token is marked."""
    with open(tokenizer_file, encoding="utf-8") as file:
        spec = documents.sparkSession.sparkContext.broadcast(file.read())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, start, shard = piece_encoder(spec.value), 0, TaskContext.get().partitionId()
        for part in joined_by_size(batches, "text", TEXT_BYTES):
            tokens = encoder.encode(part.column("text"), end_id)
            counts = pc.list_value_length(tokens).to_numpy().astype(np.int64)
            starts = start + np.cumsum(counts) - counts
            start += int(counts.sum())
            coded = pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(np.full(len(counts), shard, np.int32)), pa.array(starts), pa.array(counts), tokens],
                ["doc_id", "shard", "start_in_shard", "n_tokens", "tokens"],
            )
            for at in range(0, len(counts), BATCH_ROWS):
                yield coded.slice(at, BATCH_ROWS)

    rows = (
        documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
        .mapInArrow(encode, "doc_id long, shard int, start_in_shard long, n_tokens long, tokens array<int>")
    )
    with small_batches(documents.sparkSession):
        rows.write.options(**FILE_OPTIONS).parquet(path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """The stored rows with ``start``, the number of ids in all documents
    before. Filters on doc_id and the choice of columns reach the files."""
    stored = spark.read.parquet(path)
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = stored.groupBy("shard").agg(F.sum("n_tokens").alias("ids")).select("shard", F.coalesce(F.sum("ids").over(before), F.lit(0)).alias("base"))
    if stored.select("shard").distinct().count() <= FEW_SHARDS:
        shards = F.broadcast(shards)  # so that no tokens move
    return stored.join(shards, "shard").select("doc_id", (F.col("base") + F.col("start_in_shard")).alias("start"), "n_tokens", "tokens")


def token_digests(tokens: DataFrame) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32): the checksum of each document's
    ids as little-endian unsigned 32-bit integers."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("tokens")
            flat, cuts = ids.flatten().to_numpy().astype("<u4"), ids.offsets.to_numpy() - ids.offsets[0].as_py()
            sums = [zlib.crc32(flat[a:b]) for a, b in zip(cuts, cuts[1:])]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("doc_id", "start", "n_tokens")), pa.array(sums, pa.int64())], ["doc_id", "start", "n_tokens", "ids_crc32"])

    return tokens.mapInArrow(digest, "doc_id long, start long, n_tokens long, ids_crc32 long")
