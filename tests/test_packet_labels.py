"""Labelling connections from packets, and training on them."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from flowwatch.operators import traffic
from flowwatch.plans import packets as pj

BASE = dt.datetime(2026, 3, 2, 12)


def test_labels_match_a_plain_search(spark):
    """Made-up flows of few hosts: ranges that overlap, touch buckets' edges or
    last for hours, swapped ends, undecided labels and null ports."""
    draw = random.Random(7)
    ends = [(ip, port) for ip in ("10.0.0.1", "10.0.0.2", "a::1") for port in (0, 80)]
    at = lambda: BASE + dt.timedelta(seconds=draw.randint(0, 40) * 150)
    conns = [(i, at(), draw.choice(["tcp", "icmp"]), *draw.choice(ends), *draw.choice(ends)) for i in range(400)]
    labels = []
    for i in range(300):
        first, (a, p), (b, q) = at(), draw.choice(ends), draw.choice(ends)
        last = first + dt.timedelta(seconds=draw.choice([0, 1, 600, 9_000]))
        labels.append((i, draw.choice(["tcp", "icmp"]), a, b, p or None, q or None, first, last, draw.choice(["normal", "port_scan", None])))
    draw.shuffle(labels)
    expected = {}
    for conn_id, start, protocol, src, sport, dst, dport in conns:
        fits = [
            (l[0], l[8]) for l in labels
            if l[8] and l[1] == protocol and l[6] <= start <= l[7] and sorted([(l[2], l[4] or 0), (l[3], l[5] or 0)]) == sorted([(src, sport), (dst, dport)])
        ]
        flow_id, kind = min(fits, default=(None, None))
        expected[conn_id] = (start, flow_id, kind, kind and float(kind != "normal"))
    found = traffic.label_connections(
        spark.createDataFrame(conns, "conn_id long, start_time timestamp, protocol string, src_ip string, src_port int, dst_ip string, dst_port int"),
        spark.createDataFrame(labels, "flow_id long, protocol string, client_ip string, server_ip string, client_port int, server_port int, first_seen timestamp, last_seen timestamp, attack_type string"),
    ).collect()
    assert len(found) == 400 and {r[0]: tuple(r[1:]) for r in found} == expected
    assert 50 < sum(r.flow_id is None for r in found) < 350


def test_forest_trained_on_packets(spark, sf001):
    rows = {(r.model, r.attack_type): r for r in pj.packet_training_job(spark, sf001).collect()}
    types = {t for _, t in rows}
    assert {"normal", "syn_flood"} <= types and len(rows) == 2 * len(types)
    assert all(rows["packets", t].test_rows == rows["records", t].test_rows for t in types)
    assert sum(rows["packets", t].correct for t in types) >= 0.9 * sum(rows["packets", t].test_rows for t in types)
    judged = pj.score_packet_connections(spark, sf001).join(pj.labelled_packet_connections(spark, sf001), "conn_id")
    correct = judged.filter((F.col("conn_id") % 10 < 3) & (F.col("prediction") == F.col("label"))).count()
    assert correct == sum(rows["records", t].correct for t in types)
