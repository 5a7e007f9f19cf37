"""The operators applied to a folder of tables: ``documents``, ``labels``,
``pages``, ``benchmark`` and ``embeddings``."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowwatch.llm.collocations import collocations
from flowwatch.llm.decontaminate import contaminated
from flowwatch.llm.line_dedup import drop_page_boilerplate
from flowwatch.llm.mixture import mix_report
from flowwatch.llm.nearest import nearest_neighbours
from flowwatch.llm.quality import score_quality
from flowwatch.llm.sharding import shard_report
from flowwatch.llm.simhash import near_duplicates
from flowwatch.llm.suffix_dedup import drop_repeated_passages
from flowwatch.llm.token_store import read_tokens, token_digests, write_tokens
from flowwatch.llm.toxicity import score_toxicity
from flowwatch.llm.url_filter import judge_urls
from flowwatch.llm.whitening import whitening_report
from flowwatch.workspace import checkpoint_root

TOKENIZER = "word_bpe_49k.json"


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def stored_tokens(spark: SparkSession, documents: DataFrame) -> DataFrame:
    """Writes the documents' token ids to a new folder under the checkpoint
    folder and reads them back. The tokenizer is in ``$TOKENIZER_DIR``."""
    path = f"{checkpoint_root(spark)}/tokens/{uuid.uuid4().hex}"
    write_tokens(documents, path, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))
    return read_tokens(spark, path)


def token_output(spark: SparkSession, data_dir: str) -> DataFrame:
    """Checksums of every document's stored token ids."""
    return token_digests(stored_tokens(spark, _table(spark, data_dir, "documents")))


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's fingerprint and near-duplicate group."""
    return near_duplicates(_table(spark, data_dir, "documents"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's toxicity."""
    return score_toxicity(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"))


def page_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The text of every page without its host's boilerplate lines."""
    return drop_page_boilerplate(_table(spark, data_dir, "pages"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What every document loses to passages that occurred before."""
    left = drop_repeated_passages(_table(spark, data_dir, "documents"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which pages' URLs to crawl."""
    return judge_urls(_table(spark, data_dir, "pages"))


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words the training mix takes of every document."""
    return mix_report(_table(spark, data_dir, "documents"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that contain test items."""
    return contaminated(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's quality."""
    return score_quality(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"))


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector."""
    return nearest_neighbours(_table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The phrases of each language whose words belong together most."""
    return collocations(_table(spark, data_dir, "documents"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard of every document and its place there."""
    return shard_report(_table(spark, data_dir, "documents"))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vector along the main directions in which vectors differ."""
    return whitening_report(_table(spark, data_dir, "embeddings"))
