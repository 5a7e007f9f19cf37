"""Batch jobs over raw capture files.

Decoded files are kept in a store with one row per file, which is also the record
of files done: each run decodes only the files that have landed since the last.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowwatch.functions.columns import features_array
from flowwatch.operators import models as md
from flowwatch.operators import traffic as tr
from flowwatch.operators.packets import reject_reason
from flowwatch.plans.packets import header_forest
from flowwatch.schema import HEADER_FEATURES
from flowwatch.sources import captures as cp
from flowwatch.sources.tables import csv_export, merge_by_key, read_table
from flowwatch.workspace import Workspace, code_version

# Decoded packets do not say whether they are malformed fragments.
CAPTURE_FEATURES = tuple(c for c in HEADER_FEATURES if c != "wrong_fragment")


def capture_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every capture file landed so far, decoded once. Files of another format
    are listed in a table of their own, with the reason."""
    ws = Workspace(spark, data_dir, "captures")
    store = ws.store(f"capture_files-{code_version()}")
    captures = read_table(spark, data_dir, "captures")
    if ws.exists(store + "/_SUCCESS"):
        captures = captures.join(spark.read.parquet(store).select("capture_id"), "capture_id", "left_anti")
    cp.decoded_files(captures).write.mode("append").parquet(store)
    files = spark.read.parquet(store)
    merge_by_key(spark, cp.unreadable_files(files), ws.store("capture_rejects"), "capture_id")
    return files


def captures_to_packets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The packet-header rows of every capture file, also written as headed CSV."""
    packets = cp.packets_of(capture_files(spark, data_dir))
    csv_export(packets, Workspace(spark, data_dir, "captures").path("exports", "capture_packets_csv"))
    return packets


def capture_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per capture file: format, snap length, records, cut, packets yielded."""
    return cp.audit_of(capture_files(spark, data_dir))


def capture_connections(packets: DataFrame, port_services: DataFrame) -> DataFrame:
    """Connections with their traffic features over the valid packets of all
    capture files together, each named by its first packet. A connection may
    begin in one file and go on in another."""
    valid = packets.filter(reject_reason(F.col("protocol")).isNull())
    named = valid.withColumns({"packet_id": F.struct("capture_id", "record_no"), "bad_fragment": F.lit(False)})
    return tr.with_host_traffic_features(tr.with_time_traffic_features(tr.connection_features(named, port_services)))


def capture_detection_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """From capture files to verdicts: files that landed since the last run are
    decoded, connections are built over all files, and a forest trained on the
    sensors' records judges them. The verdicts are written as a table."""
    ws = Workspace(spark, data_dir, "captures", "port_services", "connections")
    conns = capture_connections(cp.packets_of(capture_files(spark, data_dir)), read_table(spark, data_dir, "port_services"))
    described = ["start_time", "protocol", "src_ip", "src_port", "dst_ip", "dst_port", "service", "flag", "packets", "src_bytes", "dst_bytes"]
    scored = md.score(header_forest(spark, data_dir, CAPTURE_FEATURES), conns.withColumn("features", features_array(CAPTURE_FEATURES)), keep=["conn_id.*", *described])
    path = ws.table("capture_verdicts")
    scored.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
