"""Cleaning packet headers, archiving them by date, and traffic summaries.

A packet row is judged once, on the executors, against an ordered list of
rules; the first rule it breaks is its reason. Retried loads repeat a row
exactly, so rows sharing a ``packet_id`` collapse to one. De-duplication is
an aggregate, combined map-side before the shuffle, so even a key repeated
in a third of all rows never reaches one task whole.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from flowwatch.functions.columns import utc_date, utc_floor
from flowwatch.operators.ordering import gap_sessions
from flowwatch.sources.tables import merge_by_key
from flowwatch.workspace import Workspace, path_exists

PACKET_COLUMNS = [
    "packet_id", "sensor", "event_time", "ingested_at", "src_ip", "dst_ip", "src_port", "dst_port",
    "protocol", "tcp_flags", "ttl", "ip_len", "payload_len", "bad_fragment", "payload_head",
]

# Protocol numbers some sensors write, and the names they stand for.
PROTOCOL_NUMBERS = {"6": "tcp", "17": "udp", "1": "icmp"}
KNOWN_PROTOCOLS = ("tcp", "udp", "icmp")
# Packets stamped before this instant come from a capture point whose clock was not set.
EARLIEST_VALID_MICROS = 946_684_800_000_000  # 2000-01-01T00:00:00Z

SYN, RST, ACK, URG = 2, 4, 16, 32


def protocol_name(col: Column) -> Column:
    """Maps protocol numbers to names; names stay as they are."""
    out = col
    for number, name in PROTOCOL_NUMBERS.items():
        out = F.when(col == number, F.lit(name)).otherwise(out)
    return out


def _bad_port(port: Column) -> Column:
    return port.isNull() | (port == 0) | (port > 65535)


def reject_reason(protocol: Column | None = None) -> Column:
    """The first cleaning rule a packet breaks, or null when it is valid."""
    proto = protocol if protocol is not None else protocol_name(F.col("protocol"))
    return (
        F.when(F.col("src_ip").isNull(), F.lit("missing_source"))
        .when(~F.coalesce(proto.isin(*KNOWN_PROTOCOLS), F.lit(False)), F.lit("bad_protocol"))
        .when(F.col("payload_len") < 0, F.lit("bad_length"))
        .when(
            proto.isin("tcp", "udp") & (_bad_port(F.col("src_port")) | _bad_port(F.col("dst_port"))),
            F.lit("bad_port"),
        )
        .when(F.unix_micros(F.col("event_time")) < EARLIEST_VALID_MICROS, F.lit("bad_time"))
    )


def judge_packets(packets: DataFrame) -> DataFrame:
    """Adds the mapped protocol and the reject reason to every row."""
    return packets.withColumn("stored_protocol", F.col("protocol")).withColumn(
        "protocol", protocol_name(F.col("protocol"))
    ).withColumn("reason", reject_reason(F.col("protocol")))


def clean_packets(packets: DataFrame) -> DataFrame:
    """One row per valid packet_id, all columns as stored but the protocol
    mapped to its name. Addresses and payload text are never altered."""
    return (
        judge_packets(packets)
        .filter(F.col("reason").isNull())
        .select(*PACKET_COLUMNS)
        .dropDuplicates(["packet_id"])
    )


def packet_rejects(packets: DataFrame) -> DataFrame:
    """One row per rejected packet_id with the first rule it breaks and the
    number of input rows that carried it."""
    return (
        judge_packets(packets)
        .filter(F.col("reason").isNotNull())
        .groupBy("packet_id")
        .agg(
            F.first("sensor").alias("sensor"),
            F.first("event_time").alias("event_time"),
            F.first("stored_protocol").alias("protocol"),
            F.first("reason").alias("reason"),
            F.count(F.lit(1)).alias("copies"),
        )
    )


def filter_packets(
    packets: DataFrame,
    protocols: list[str] | None = None,
    ports: list[int] | None = None,
    start: dt.datetime | None = None,
    end: dt.datetime | None = None,
) -> DataFrame:
    """Optional narrowing after cleaning: by protocol, by either port, and to
    the time range [start, end)."""
    out = packets
    if protocols:
        out = out.filter(F.col("protocol").isin(*protocols))
    if ports:
        out = out.filter(F.col("src_port").isin(*ports) | F.col("dst_port").isin(*ports))
    if start is not None:
        out = out.filter(F.col("event_time") >= F.lit(start))
    if end is not None:
        out = out.filter(F.col("event_time") < F.lit(end))
    return out


def store_packets(spark: SparkSession, packets: DataFrame, archive: str, quarantine: str) -> None:
    """Adds valid packets to an archive partitioned by UTC event date, and
    rejects with their reason to a quarantine. Only packets that neither holds
    yet are added, so late packets join those of their day and a repeated load
    changes nothing. The archive is searched on the days that the input
    touches only. Every task writes its own files for the dates it holds; no
    day is gathered into one task."""
    judged = judge_packets(packets)
    valid = judged.filter(F.col("reason").isNull()).withColumn("event_date", utc_date(F.col("event_time")))
    fresh = valid.select(*PACKET_COLUMNS, "event_date").dropDuplicates(["packet_id"])
    if path_exists(spark, archive + "/_SUCCESS"):
        days = [r[0] for r in valid.select("event_date").distinct().collect()]
        held = spark.read.parquet(archive).filter(F.col("event_date").isin(days)).select("packet_id")
        fresh = fresh.join(held, "packet_id", "left_anti")
    fresh.select(*PACKET_COLUMNS, "event_date").write.mode("append").partitionBy("event_date").parquet(archive)
    merge_by_key(spark, packet_rejects(packets), quarantine, "packet_id")


def archive_paths(spark: SparkSession, data_dir: str) -> tuple[str, str]:
    ws = Workspace(spark, data_dir)
    return ws.store("packet_archive"), ws.store("packet_quarantine")


def daily_summary(stored: DataFrame) -> DataFrame:
    """What each archived day holds."""
    return stored.groupBy("event_date").agg(
        F.count(F.lit(1)).alias("packets"),
        F.sum("payload_len").cast("bigint").alias("payload_bytes"),
        F.countDistinct("src_ip").alias("sources"),
        F.min("event_time").alias("first_time"),
        F.max("event_time").alias("last_time"),
    )


def read_archive_range(spark: SparkSession, archive: str, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """Packets with start <= event_time < end. The date bounds on the
    partition column let the scan open only the overlapping days."""
    first_day = start.astimezone(dt.timezone.utc).date()
    last_day = end.astimezone(dt.timezone.utc).date()
    return (
        spark.read.parquet(archive)
        .filter((F.col("event_date") >= F.lit(first_day)) & (F.col("event_date") <= F.lit(last_day)))
        .filter((F.col("event_time") >= F.lit(start)) & (F.col("event_time") < F.lit(end)))
    )


def hourly_volume(clean: DataFrame) -> DataFrame:
    """Packets, payload bytes, distinct sources and destinations per UTC hour
    and protocol."""
    return (
        clean.withColumn("hour_start", utc_floor(F.col("event_time"), 3600))
        .groupBy("hour_start", "protocol")
        .agg(
            F.count(F.lit(1)).alias("packets"),
            F.sum("payload_len").cast("bigint").alias("payload_bytes"),
            F.countDistinct("src_ip").alias("sources"),
            F.countDistinct("dst_ip").alias("destinations"),
        )
    )


def top_talkers(clean: DataFrame, k: int = 10) -> DataFrame:
    """Each UTC day's k sources sending the most payload bytes, ties by
    address. The rank filter is applied within each partition before the
    shuffle by day, so a day never gathers all its sources in one task."""
    per_source = (
        clean.withColumn("day", utc_date(F.col("event_time")))
        .groupBy("day", "src_ip")
        .agg(
            F.sum("payload_len").cast("bigint").alias("payload_bytes"),
            F.count(F.lit(1)).alias("packets"),
        )
    )
    ranked = per_source.withColumn(
        "rank",
        F.row_number().over(
            Window.partitionBy("day").orderBy(F.col("payload_bytes").desc(), F.col("src_ip").asc())
        ),
    )
    return ranked.filter(F.col("rank") <= k).select(
        "day", F.col("rank").cast("int").alias("rank"), "src_ip", "payload_bytes", "packets"
    )


def _flag(bit: int) -> Column:
    return (F.coalesce(F.col("tcp_flags"), F.lit(0)).bitwiseAND(bit)) != 0


def syn_flood_hosts(clean: DataFrame, min_syns: int = 10, min_unanswered: float = 0.5) -> DataFrame:
    """Hosts receiving many connection openings per UTC minute that they
    mostly leave unanswered."""
    tcp = clean.filter(F.col("protocol") == "tcp").withColumn(
        "minute_start", utc_floor(F.col("event_time"), 60)
    )
    syns = (
        tcp.filter(_flag(SYN) & ~_flag(ACK))
        .groupBy("dst_ip", "minute_start")
        .agg(F.count(F.lit(1)).alias("syn_packets"), F.countDistinct("src_ip").alias("sources"))
    )
    answers = (
        tcp.filter(_flag(SYN) & _flag(ACK))
        .groupBy(F.col("src_ip").alias("dst_ip"), "minute_start")
        .agg(F.count(F.lit(1)).alias("answered"))
    )
    return (
        syns.filter(F.col("syn_packets") >= min_syns)
        .join(answers, ["dst_ip", "minute_start"], "left")
        .withColumn("answered", F.coalesce(F.col("answered"), F.lit(0)).cast("bigint"))
        .withColumn(
            "unanswered_share",
            F.lit(1.0) - F.least(F.col("answered"), F.col("syn_packets")) / F.col("syn_packets"),
        )
        .filter(F.col("unanswered_share") >= min_unanswered)
        .select("dst_ip", "minute_start", "syn_packets", "sources", "answered", "unanswered_share")
    )


def approx_distinct_sources(clean: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Exact packets and a HyperLogLog estimate of distinct sources, with relative
    standard deviation ``rsd``, per destination host and UTC hour. A group's sketch
    grows with its sources up to a fixed size, and a task with many groups sorts
    them, so it never holds all their sketches at once."""
    registers = math.ceil(2 * math.log2(1.04 / rsd))
    return (
        clean.withColumn("hour_start", utc_floor(F.col("event_time"), 3600))
        .groupBy("dst_ip", "hour_start")
        .agg(
            F.count(F.lit(1)).alias("packets"),
            F.hll_sketch_estimate(F.hll_sketch_agg("src_ip", registers)).alias("sources_estimate"),
        )
    )


def approx_payload_percentiles(clean: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median, 95th and 99th percentile of payload size per protocol and
    destination port, from a mergeable quantile sketch per group."""
    q = F.percentile_approx("payload_len", [0.5, 0.95, 0.99], accuracy)
    return (
        clean.groupBy("protocol", "dst_port")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
        .select(
            "protocol",
            "dst_port",
            "n",
            F.col("q")[0].cast("int").alias("p50"),
            F.col("q")[1].cast("int").alias("p95"),
            F.col("q")[2].cast("int").alias("p99"),
        )
    )


def activity_sessions(clean: DataFrame, gap_seconds: int = 60) -> DataFrame:
    """Per source, maximal runs of packets whose consecutive gaps are at
    most ``gap_seconds``: start, end (last packet + gap), packets, payload
    bytes and distinct destinations. Sessions are found per minute-long slice
    of each source and stitched, and aggregated map-side first, so a source sending a third of all
    packets never lands in one task."""
    gap = gap_seconds * 1_000_000
    marked = gap_sessions(
        clean.withColumn("_t", F.unix_micros("event_time")), ["src_ip"], "_t", "packet_id", gap, "session_no"
    )
    return (
        marked.groupBy("src_ip", "session_no")
        .agg(
            F.min("event_time").alias("session_start"),
            F.max("_t").alias("last_t"),
            F.count(F.lit(1)).alias("packets"),
            F.sum("payload_len").cast("bigint").alias("payload_bytes"),
            F.countDistinct("dst_ip").alias("destinations"),
        )
        .select(
            "src_ip",
            "session_start",
            F.timestamp_micros(F.col("last_t") + gap).alias("session_end"),
            "packets",
            "payload_bytes",
            "destinations",
        )
    )
