"""From crawled documents to stored token ids, in five stages.

Each stage reads the Parquet files that the one before it wrote:

1. documents predicted toxic go;
2. of each group of near duplicates, one document stays;
3. documents that contain benchmark passages go;
4. sources are mixed to their target weights, some documents repeating;
5. what is left is stored as token ids.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from flowwatch.llm.decontaminate import drop_contaminated
from flowwatch.llm.mixture import mixed_documents
from flowwatch.llm.queries import stored_tokens
from flowwatch.llm.simhash import drop_near_duplicates
from flowwatch.llm.toxicity import drop_toxic
from flowwatch.workspace import checkpoint_root


def without_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return drop_toxic(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return drop_near_duplicates(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return drop_contaminated(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def mixed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return mixed_documents(docs)


def as_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return stored_tokens(spark, docs)


STAGES = [
    ("toxicity", without_toxic),
    ("near_duplicates", without_near_duplicates),
    ("benchmark_decontamination", without_benchmark),
    ("source_mixture", mixed),
    ("token_output", as_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applies the stages to ``documents`` and returns the last one's rows. The
    files of each stage stay in a new folder under the checkpoint folder."""
    folder = f"{checkpoint_root(spark)}/corpus/{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
