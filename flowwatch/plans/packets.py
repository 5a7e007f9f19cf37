"""Batch jobs over captured packet headers: cleaning, the date-partitioned
archive, traffic summaries, and connection records with traffic features."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowwatch.functions.columns import features_array, utc_date
from flowwatch.operators import models as md
from flowwatch.operators import packets as pk
from flowwatch.operators import prepare as pr
from flowwatch.operators import traffic as tr
from flowwatch.schema import FEATURES, HEADER_FEATURES
from flowwatch.sources.tables import csv_export, merge_by_key, read_table
from flowwatch.workspace import Workspace

# The tables that connections are built from.
CONNECTION_INPUTS = ("packets", "port_services")
# The read-back range of the archive check.
ARCHIVE_RANGE = (
    dt.datetime(2026, 3, 4, 0, 0, tzinfo=dt.timezone.utc),
    dt.datetime(2026, 3, 5, 12, 0, tzinfo=dt.timezone.utc),
)


def _packets(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "packets")


def _clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return pk.clean_packets(_packets(spark, data_dir))


def clean_packets(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per valid packet, repeated loads collapsed, protocol named.
    The rows it sets aside go to a quarantine table with their reason;
    ``flowwatch.operators.packets.filter_packets`` narrows the result by
    protocol, port or time range."""
    _, quarantine = pk.archive_paths(spark, data_dir)
    merge_by_key(spark, pk.packet_rejects(_packets(spark, data_dir)), quarantine, "packet_id")
    return _clean(spark, data_dir)


def packet_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Packets that cleaning sets aside, with the first rule each breaks."""
    return pk.packet_rejects(_packets(spark, data_dir))


def _ensure_archive(spark: SparkSession, data_dir: str) -> str:
    archive, quarantine = pk.archive_paths(spark, data_dir)
    ws = Workspace(spark, data_dir, "packets")
    stored = ws.table("packets_archived")
    if not ws.exists(stored + "/_SUCCESS"):
        pk.store_packets(spark, _packets(spark, data_dir), archive, quarantine)
        spark.range(1).write.mode("overwrite").parquet(stored)
    return archive


def packet_store_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes valid packets to the archive by date and rejects to the
    quarantine, then reports what each archived day holds."""
    archive, quarantine = pk.archive_paths(spark, data_dir)
    pk.store_packets(spark, _packets(spark, data_dir), archive, quarantine)
    return pk.daily_summary(spark.read.parquet(archive))


def packet_archive_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Packets of a time range, read back from only the overlapping days."""
    archive = _ensure_archive(spark, data_dir)
    start, end = ARCHIVE_RANGE
    return pk.read_archive_range(spark, archive, start, end).select(
        "packet_id", "event_time", "src_ip", "dst_ip", "src_port", "dst_port", "protocol", "payload_len"
    )


def hourly_packet_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Packets, bytes, sources and destinations per hour and protocol."""
    return pk.hourly_volume(_clean(spark, data_dir))


def top_talkers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each day's ten sources sending the most payload bytes."""
    return pk.top_talkers(_clean(spark, data_dir))


def syn_flood_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hosts flooded with mostly unanswered SYNs, per minute."""
    return pk.syn_flood_hosts(_clean(spark, data_dir))


def approx_distinct_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct sources per destination host and hour."""
    return pk.approx_distinct_sources(_clean(spark, data_dir))


def approx_payload_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate payload size percentiles per protocol and port."""
    return pk.approx_payload_percentiles(_clean(spark, data_dir))


def packet_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connections with basic features, built once per input folder and
    kept as a table, since every traffic-feature job starts from them."""
    ws = Workspace(spark, data_dir, *CONNECTION_INPUTS)
    path = ws.table("packet_connections")
    if not ws.exists(path + "/_SUCCESS"):
        conns = tr.connection_features(_clean(spark, data_dir), read_table(spark, data_dir, "port_services"))
        conns.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def connection_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two-way connections with the six basic features, service and flag."""
    return packet_connections(spark, data_dir)


def time_traffic_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nine two-second traffic features of each connection."""
    return tr.time_traffic_features(packet_connections(spark, data_dir))


def host_traffic_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten last-hundred-connection host features of each connection."""
    return tr.host_traffic_features(packet_connections(spark, data_dir))


def scan_suspects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sources probing many targets within an hour."""
    return tr.scan_suspects(packet_connections(spark, data_dir))


def packet_connection_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connection records with all 25 header-derived features, written as a
    table partitioned by start date, plus a headed CSV export of the 25
    features in model order."""
    ws = Workspace(spark, data_dir, *CONNECTION_INPUTS)
    full = tr.with_traffic_features(packet_connections(spark, data_dir))
    path = ws.table("packet_connection_records")
    full.withColumn("start_date", utc_date(F.col("start_time"))).write.mode("overwrite").partitionBy(
        "start_date"
    ).parquet(path)
    stored = spark.read.parquet(path).drop("start_date")
    csv_export(stored.select(*[F.col(c).cast("double").alias(c) for c in HEADER_FEATURES]), ws.path("exports", "packet_connections_csv"))
    return stored


def picked_features(prepared: DataFrame, names: tuple[str, ...]) -> DataFrame:
    """Prepared records with some of their features only."""
    return prepared.withColumn("features", F.array(*[F.col("features")[FEATURES.index(c)] for c in names]))


def header_forest(spark: SparkSession, data_dir: str, names: tuple[str, ...] = HEADER_FEATURES):
    """The forest trained on the 25 header features only, or on some of them,
    saved apart from the 38-feature model. Other features are neither used nor
    filled."""
    prepared = picked_features(pr.prepared_table(spark, data_dir), names)
    left_out = [c for c in HEADER_FEATURES if c not in names]
    return md.fit_or_load(
        spark,
        Workspace(spark, data_dir).model("_without_".join(["random_forest_header", *left_out])),
        lambda: md.random_forest().fit(md.training_rows(prepared)),
        md.model_class_of("random_forest"),
    )


def packet_connection_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """What ``packet_connection_job`` wrote, with the 25 features as one array."""
    ws = Workspace(spark, data_dir, *CONNECTION_INPUTS)
    path = ws.table("packet_connection_records")
    if not ws.exists(path + "/_SUCCESS"):
        packet_connection_job(spark, data_dir)
    return spark.read.parquet(path).withColumn("features", features_array(HEADER_FEATURES))


def score_packet_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connections built from packets, scored by the header-feature forest."""
    return md.score(header_forest(spark, data_dir), packet_connection_records(spark, data_dir), keep=["conn_id"])


def labelled_packet_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connections built from packets with the analysts' label that fits each."""
    return tr.label_connections(packet_connections(spark, data_dir), read_table(spark, data_dir, "flow_labels"))


def labelled_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The labelled connections with their 25 features and their split, written
    as a table: training data that comes from packets alone."""
    ws = Workspace(spark, data_dir, *CONNECTION_INPUTS, "flow_labels")
    path = ws.table("labelled_packet_records")
    if not ws.exists(path + "/_SUCCESS"):
        labels = labelled_packet_connections(spark, data_dir).filter(F.col("label").isNotNull())
        records = packet_connection_records(spark, data_dir).select("conn_id", "features")
        records.join(labels.select("conn_id", "attack_type", "label"), "conn_id").withColumn("split", pr.split_of("conn_id")).write.mode(
            "overwrite"
        ).partitionBy("split").parquet(path)
    return spark.read.parquet(path)


def packet_forest(spark: SparkSession, data_dir: str):
    """The forest trained on labelled connections from packets, saved apart from
    those trained on sensor records."""
    return md.fit_or_load(
        spark,
        Workspace(spark, data_dir, *CONNECTION_INPUTS, "flow_labels").model("random_forest_packets"),
        lambda: md.random_forest().fit(md.training_rows(labelled_records(spark, data_dir))),
        md.model_class_of("random_forest"),
    )


def packet_training_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well the forest trained on packets and the one trained on sensor
    records judge the same held-out connections from packets, by attack type."""
    test = md.test_rows(labelled_records(spark, data_dir))
    models = {"packets": packet_forest(spark, data_dir), "records": header_forest(spark, data_dir)}
    scored = [md.score(m, test, keep=["attack_type", "label"]).withColumn("model", F.lit(name)) for name, m in models.items()]
    return (
        scored[0]
        .union(scored[1])
        .groupBy("model", "attack_type")
        .agg(F.count("*").alias("test_rows"), F.count_if(F.col("prediction") == F.col("label")).alias("correct"))
        .withColumn("accuracy", F.col("correct") / F.col("test_rows"))
    )


def activity_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-source activity sessions over cleaned packets, in one batch."""
    return pk.activity_sessions(_clean(spark, data_dir))
