"""From raw labelled connection records to model input.

A record is *labelled* when its status, trimmed and lower-cased, reads normal
or anomaly. It is *usable* when, in addition, none of its 38 features is null,
NaN or negative. Copies of a record share its ``conn_id`` and are identical,
so each ``conn_id`` counts once. The held-out split is a pure function of the
key (``conn_id % 10 < 3`` is test), so it never changes with partitioning,
row order or re-runs.
"""

from __future__ import annotations

from pyspark.ml.feature import StringIndexer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from flowwatch.functions.columns import (
    all_present,
    features_array,
    label_of,
    missing,
    normalised_status,
    safe_ratio,
)
from flowwatch.schema import CLASS_NAMES, FEATURES, SEED
from flowwatch.sources.tables import csv_export, merge_by_key, read_table
from flowwatch.workspace import Workspace

TEST_SHARE_MODULUS = 10
TEST_RESIDUES = 3  # conn_id % 10 in 0, 1, 2 is held out: 30%


def split_of(key: str | Column = "conn_id") -> Column:
    """train or test, from the key alone."""
    k = F.col(key) if isinstance(key, str) else key
    return F.when(k % TEST_SHARE_MODULUS < TEST_RESIDUES, F.lit("test")).otherwise(F.lit("train"))


def labelled_connections(connections: DataFrame) -> DataFrame:
    """One row per distinct conn_id whose status normalises to a class name.

    The filter runs before the de-duplicating shuffle, and the shuffle
    combines copies map-side, so a hot key never reaches one task whole."""
    return (
        connections.withColumn("status", normalised_status("status"))
        .filter(F.col("status").isNotNull())
        .dropDuplicates(["conn_id"])
        .withColumn("label", label_of(F.col("status")))
        .withColumn("split", split_of("conn_id"))
    )


def usable_rows(connections: DataFrame) -> DataFrame:
    """Labelled rows with all 38 features present, features packed as doubles."""
    return (
        connections.filter(all_present())
        .transform(labelled_connections)
        .select(
            "conn_id",
            "event_time",
            "service",
            "attack_type",
            "status",
            "label",
            "split",
            features_array().alias("features"),
        )
    )


def prepared_table(spark: SparkSession, data_dir: str, refresh: bool = False) -> DataFrame:
    """The usable rows, written once as a table partitioned by split and read
    back by every training and evaluation job. Reading ``split = 'test'``
    then scans only the test files."""
    ws = Workspace(spark, data_dir)
    path = ws.table("prepared")
    if refresh or not ws.exists(path + "/_SUCCESS"):
        connections = read_table(spark, data_dir, "connections")
        usable_rows(connections).write.mode("overwrite").partitionBy("split").parquet(path)
    return spark.read.parquet(path)


def prepared_training_set(prepared: DataFrame) -> DataFrame:
    return prepared.select("conn_id", "features", "label", "split")


def train_test_split(prepared: DataFrame, train_share: float = 0.7, seed: int = SEED) -> DataFrame:
    """Each row to train with the given probability, else to test. The draw is
    a seeded hash of the key, so it does not depend on partitions or order."""
    draw = F.pmod(F.xxhash64(F.lit(seed), "conn_id"), F.lit(1_000_000)) / 1_000_000
    return prepared.select("conn_id", F.when(draw < train_share, "train").otherwise("test").alias("split"))


def split_counts(prepared: DataFrame) -> DataFrame:
    """Rows per split and class, with all four combinations present.

    One global aggregate of conditional counts, unpacked into rows, so empty
    combinations show as zero without a join."""
    combos = [(s, c) for s in ("train", "test") for c in CLASS_NAMES]
    aggs = [
        F.count(F.when((F.col("split") == s) & (F.col("status") == c), 1)).alias(f"{s}_{c}")
        for s, c in combos
    ]
    stack = ", ".join(f"'{s}', '{c}', {s}_{c}" for s, c in combos)
    return prepared.agg(*aggs).select(
        F.expr(f"stack({len(combos)}, {stack}) AS (split, status, n)")
    )


def class_balance(prepared: DataFrame) -> DataFrame:
    """Each attack type's share of the training and of the test rows."""
    per_split = Window.partitionBy("split")
    return (
        prepared.groupBy("split", "attack_type")
        .agg(F.count(F.lit(1)).alias("n"))
        .withColumn("share", F.col("n") / F.sum("n").over(per_split))
    )


def validate_connections(connections: DataFrame) -> DataFrame:
    """One row per distinct conn_id with its normalised label and, for an
    unusable record, the first reason it cannot be used."""
    first_cols = ["status", "attack_type", *FEATURES]
    rows = connections.groupBy("conn_id").agg(
        F.count(F.lit(1)).alias("copies"),
        *[F.first(c).alias(c) for c in first_cols],
        *[F.first(c).alias(c) for c in ("event_time", "service")],
    )
    status = normalised_status("status")
    any_null = F.lit(False)
    any_nan = F.lit(False)
    any_negative = F.lit(False)
    for c in FEATURES:
        v = F.col(c).cast("double")
        any_null = any_null | v.isNull()
        any_nan = any_nan | F.isnan(v)
        any_negative = any_negative | (v < 0)
    reason = (
        F.when(F.col("status").isNull(), "unlabelled")
        .when(any_null, "missing_feature")
        .when(any_nan, "nan_feature")
        .when(any_negative, "negative_feature")
    )
    conflict = F.when(
        F.col("status").isNotNull() & F.col("attack_type").isNotNull(),
        ((F.col("status") == "normal") & (F.col("attack_type") != "normal"))
        | ((F.col("status") == "anomaly") & (F.col("attack_type") == "normal")),
    )
    return (
        rows.withColumn("status", status)
        .withColumn("label", label_of(F.col("status")))
        .withColumn("reason", reason)
        .withColumn("label_conflict", conflict)
    )


VALIDATION_COLUMNS = ["conn_id", "copies", "status", "attack_type", "label", "reason", "label_conflict"]


def validate_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """The validation job: judges each record once, writes the judgement as a
    table, then from it the clean table, the quarantine, a headed CSV export
    of usable rows (38 features, then status) and a merge into the
    connection store keyed by conn_id. Returns the judgement table."""
    ws = Workspace(spark, data_dir)
    judged_path = ws.table("validation/judged")
    connections = read_table(spark, data_dir, "connections")
    validate_connections(connections).write.mode("overwrite").parquet(judged_path)
    judged = spark.read.parquet(judged_path)
    usable = judged.filter(F.col("reason").isNull())
    usable.write.mode("overwrite").parquet(ws.table("validation/clean"))
    judged.filter(F.col("reason").isNotNull()).select(*VALIDATION_COLUMNS).write.mode(
        "overwrite"
    ).parquet(ws.table("validation/quarantine"))
    csv_export(
        usable.select(*[F.col(c).cast("double" if c.endswith("_rate") else "bigint").alias(c) for c in FEATURES], "status"),
        ws.path("exports", "training_csv"),
    )
    merge_by_key(
        spark,
        usable.select("conn_id", "event_time", "service", "status", "attack_type", *FEATURES),
        ws.store("connection_store"),
        "conn_id",
    )
    return judged.select(*VALIDATION_COLUMNS)


def label_index(connections: DataFrame) -> DataFrame:
    """Numbers the stored status texts as the frequency-ordered label indexer
    does (most frequent 0, ties in text order). Spelling variants each get a
    number of their own, which is why the models use the fixed class order."""
    statuses = connections.select("status").filter(F.col("status").isNotNull())
    indexer = StringIndexer(
        inputCol="status", outputCol="label", stringOrderType="frequencyDesc", handleInvalid="skip"
    ).fit(statuses)
    counts = statuses.groupBy("status").agg(F.count(F.lit(1)).alias("n"))
    return indexer.transform(counts).select("status", "n", "label")


def service_anomaly_rates(connections: DataFrame) -> DataFrame:
    """Share of labelled connections that are anomalous, per service."""
    return (
        labelled_connections(connections)
        .groupBy("service")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count(F.when(F.col("status") == "anomaly", 1)).alias("anomalies"),
        )
        .withColumn("anomaly_share", safe_ratio(F.col("anomalies"), F.col("rows")))
    )


PROFILE_FEATURES = ("duration", "src_bytes", "dst_bytes", "count", "serror_rate", "rerror_rate")


def attack_type_profile(connections: DataFrame) -> DataFrame:
    """Records and mean traffic features per attack type; missing values
    (null, NaN, negative) are skipped."""
    rows = connections.filter(F.col("attack_type").isNotNull()).dropDuplicates(["conn_id"])
    return rows.groupBy("attack_type").agg(
        F.count(F.lit(1)).alias("rows"),
        *[
            F.avg(F.when(~missing(c), F.col(c).cast("double"))).alias(f"mean_{c}")
            for c in PROFILE_FEATURES
        ],
    )


def duplicate_audit(connections: DataFrame, packets: DataFrame) -> DataFrame:
    """Rows, distinct ids and extra copies per source table and sensor."""

    def audit(df: DataFrame, source: str, key: str) -> DataFrame:
        return (
            df.groupBy("sensor")
            .agg(F.count(F.lit(1)).alias("rows"), F.countDistinct(key).alias("distinct_ids"))
            .select(
                F.lit(source).alias("source"),
                "sensor",
                "rows",
                "distinct_ids",
                (F.col("rows") - F.col("distinct_ids")).alias("extra_copies"),
            )
        )

    return audit(connections, "connections", "conn_id").unionByName(
        audit(packets, "packets", "packet_id")
    )
