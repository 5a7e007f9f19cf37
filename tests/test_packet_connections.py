"""Building connections from packets, and how much of them is shuffled."""

from __future__ import annotations

import contextlib
import datetime as dt
import io
import random

import pytest

from flowwatch.operators import traffic

BASE = dt.datetime(2026, 3, 2, 12)
PACKETS = (
    "packet_id long, event_time timestamp, src_ip string, dst_ip string, src_port int, dst_port int, protocol string, "
    "tcp_flags int, payload_len int, bad_fragment boolean"
)
SERVICES = "port int, protocol string, service string"


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.mark.parametrize("gap", [0, 7, 60, 150])
def test_connections_end_at_gaps_of_any_length(spark, gap):
    """Made-up packets of two hosts, some at the same time or exactly a gap apart."""
    draw = random.Random(gap)
    ends, at, rows = [("10.0.0.1", 5000), ("10.0.0.2", 80)], 0, []
    for i in range(600):
        at += draw.choice([0, 1, gap, gap + 1, gap // 2])
        (a, p), (b, q) = draw.sample(ends, 2)
        rows.append((i, BASE + dt.timedelta(seconds=at), a, b, p, q, "tcp", draw.choice([None, 2, 4, 18, 32]), draw.randint(0, 90), draw.random() < 0.1))
    expected, held = [], []
    for row in [*rows, None]:
        if held and (row is None or (row[1] - held[-1][1]).total_seconds() > gap):
            first = held[0]
            sent = [r for r in held if r[2] == first[2]]
            size = sum(r[8] for r in sent)
            expected.append((first[0], first[1], held[-1][1], *first[2:4], size, sum(r[8] for r in held) - size, sum(r[9] for r in held), sum(r[7] == 32 for r in held), len(held)))
            held = []
        held.append(row)
    found = traffic.connection_features(spark.createDataFrame(rows, PACKETS), spark.createDataFrame([(80, "tcp", "http")], SERVICES), gap)
    found = found.select("conn_id", "start_time", "end_time", "src_ip", "dst_ip", "src_bytes", "dst_bytes", "wrong_fragment", "urgent", "packets")
    assert sorted(map(tuple, found.collect())) == expected and len(expected) > 50


def test_packets_are_shuffled_once_and_then_their_sums(spark):
    found = traffic.connection_features(spark.createDataFrame([], PACKETS), spark.createDataFrame([], SERVICES))
    assert plan(found).count("Arguments: hashpartitioning(protocol") == 2


def test_features_are_found_without_the_other_columns(spark, scratch):
    columns = {"start_time": "timestamp", "end_time": "timestamp", "duration": "double"}
    texts = ("protocol", "src_ip", "dst_ip", "service", "flag")
    schema = ", ".join(f"{c} {columns.get(c, 'string' if c in texts else 'long')}" for c in traffic.CONNECTION_COLUMNS)
    spark.createDataFrame([], schema).write.parquet(f"{scratch}/conns")
    steps = plan(traffic.with_traffic_features(spark.read.parquet(f"{scratch}/conns"))).split("\n\n")
    windows = [step for step in steps if ") Window" in step.split("\n")[0]]
    assert len(windows) > 5 and not any("urgent#" in step for step in windows)
