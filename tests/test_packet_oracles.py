"""Packet jobs against their DuckDB reference SQL, and approximate
summaries against exact counts within their stated error."""

from __future__ import annotations

import math

import pytest

from flowwatch.plans import packets as pj
from flowwatch.plans import packets_sql as sql
from tests.oracle import assert_same, duck

CASES = [
    (pj.clean_packets, sql.CLEAN_PACKETS_SQL),
    (pj.packet_rejects, sql.PACKET_REJECTS_SQL),
    (pj.packet_store_job, sql.PACKET_STORE_JOB_SQL),
    (pj.packet_archive_range, sql.PACKET_ARCHIVE_RANGE_SQL),
    (pj.hourly_packet_volume, sql.HOURLY_PACKET_VOLUME_SQL),
    (pj.top_talkers, sql.TOP_TALKERS_SQL),
    (pj.syn_flood_hosts, sql.SYN_FLOOD_HOSTS_SQL),
    (pj.connection_features, sql.CONNECTION_FEATURES_SQL),
    (pj.time_traffic_features, sql.TIME_TRAFFIC_FEATURES_SQL),
    (pj.host_traffic_features, sql.HOST_TRAFFIC_FEATURES_SQL),
    (pj.packet_connection_job, sql.PACKET_CONNECTION_JOB_SQL),
    (pj.scan_suspects, sql.SCAN_SUSPECTS_SQL),
    (pj.labelled_packet_connections, sql.LABELLED_PACKET_CONNECTIONS_SQL),
]


@pytest.mark.parametrize("job,reference", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf001, job, reference):
    assert_same(job(spark, sf001).collect(), duck(reference, sf001))


def test_distinct_source_estimates_within_bounds(spark, sf001):
    exact = {
        (r[0], r[1].replace(tzinfo=None)): (r[2], r[3])
        for r in duck(
            f"""WITH {sql.CLEAN_CTE}
            SELECT dst_ip, to_timestamp(floor(epoch_us(event_time) / 3600000000) * 3600) AT TIME ZONE 'UTC',
                   count(*), count(DISTINCT src_ip) FROM clean GROUP BY 1, 2""",
            sf001,
        )
    }
    rows = pj.approx_distinct_sources(spark, sf001).collect()
    assert len(rows) == len(exact)
    errors = []
    for r in rows:
        packets, sources = exact[(r.dst_ip, r.hour_start)]
        assert r.packets == packets
        errors.append(abs(r.sources_estimate - sources) / sources)
    assert max(errors) <= 0.15
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


def test_distinct_source_sketches_are_not_held_all_at_once(spark, sf0001):
    """Only this kind of aggregate turns to sorting once a task has many groups."""
    plan = pj.approx_distinct_sources(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "ObjectHashAggregate" in plan


def test_payload_percentiles_within_rank_error(spark, sf001):
    values = {}
    for proto, port, v in duck(f"WITH {sql.CLEAN_CTE} SELECT protocol, dst_port, payload_len FROM clean", sf001):
        values.setdefault((proto, port), []).append(v)
    rows = pj.approx_payload_percentiles(spark, sf001).collect()
    assert len(rows) == len(values)
    for r in rows:
        vs = sorted(values[(r.protocol, r.dst_port)])
        n = len(vs)
        assert r.n == n
        for q, got in ((0.5, r.p50), (0.95, r.p95), (0.99, r.p99)):
            target = math.ceil(q * n)
            first = vs.index(got) + 1
            last = n - vs[::-1].index(got)
            assert first - 0.01 * n <= target <= last + 0.01 * n


def test_activity_sessions_match_reference_sql(spark, sf001):
    assert_same(pj.activity_sessions(spark, sf001).collect(), duck(sql.PACKET_STREAM_SESSIONS_SQL, sf001))


def test_gap_sessions_split_a_hot_key_over_many_slices(spark):
    from pyspark.sql import functions as F

    from flowwatch.operators.ordering import gap_sessions, positions_within

    from pyspark.sql import Window

    # Made-up times: one key with most rows, gaps of 0..9 units, new session above 5.
    rows = [("hot", i, (i * 7) % 10) for i in range(2000)] + [("cold", i, 3) for i in range(50)]
    df = spark.createDataFrame(rows, "k string, id long, step long")
    df = df.withColumn("t", F.sum("step").over(Window.partitionBy("k").orderBy("id")))
    got = gap_sessions(df, ["k"], "t", "id", 5, "s", slice_micros=37)
    got = positions_within(got, ["k"], "t", "id", "pos", slice_micros=23).collect()
    expected = {}
    for k in ("hot", "cold"):
        mine = sorted((r for r in rows if r[0] == k), key=lambda r: r[1])
        t, prev, session = 0, None, 0
        for pos, (_, i, step) in enumerate(mine, start=1):
            t += step
            if prev is None or t - prev > 5:
                session += 1
            prev = t
            expected[(k, i)] = (session, pos)
    assert {(r.k, r.id): (r.s, r.pos) for r in got} == expected


def test_filter_after_cleaning(spark, sf001):
    import datetime as dt

    from flowwatch.operators import packets as pk

    start = dt.datetime(2026, 3, 3, 0, 0, tzinfo=dt.timezone.utc)
    end = dt.datetime(2026, 3, 4, 0, 0, tzinfo=dt.timezone.utc)
    got = pk.filter_packets(pj.clean_packets(spark, sf001), protocols=["tcp"], ports=[80, 443], start=start, end=end)
    expected = duck(
        f"""WITH {sql.CLEAN_CTE}
        SELECT * FROM clean WHERE protocol = 'tcp' AND (src_port IN (80, 443) OR dst_port IN (80, 443))
          AND event_time >= TIMESTAMPTZ '2026-03-03 00:00:00+00' AND event_time < TIMESTAMPTZ '2026-03-04 00:00:00+00'""",
        sf001,
    )
    assert len(expected) > 0
    assert_same(got.collect(), expected)
