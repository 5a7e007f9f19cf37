"""Streaming feed jobs on a small landing folder that the tests build,
checked against the batch parser over the same lines, including a stop and
restart at a file boundary."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from flowwatch.plans import feed as fj
from flowwatch.schema import FEATURES, FEED_STANDARD_ORDER
from flowwatch.sources import feed as fd
from flowwatch.streaming import feed as sf
from tests.oracle import assert_same

BASE = dt.datetime(2026, 3, 2, 12, 0, 0, tzinfo=dt.timezone.utc)


def _record(conn_id: int, seconds: float, status: str | None, seed: int) -> dict:
    # Made-up connection values for the test.
    values = {c: str((seed * (i + 3)) % 7) for i, c in enumerate(FEATURES)}
    values["serror_rate"] = "0.25"
    stamp = (BASE + dt.timedelta(seconds=seconds)).strftime("%Y-%m-%dT%H:%M:%S.%fZ")
    return {"conn_id": str(conn_id), "event_time": stamp, "service": "http", **values, "status": status or ""}


def _file(columns, records, extra_lines=(), crlf=False) -> list[str]:
    lines = [",".join(columns)]
    for r in records:
        lines.append(",".join(r[c] for c in columns))
    lines.extend(extra_lines)
    return [line + "\r" if crlf else line for line in lines]


def _files():
    standard = list(FEED_STANDARD_ORDER)
    reordered = ["status", *FEATURES, "conn_id", "event_time", "service"]
    no_status = [c for c in standard if c != "status"]
    a = _file(standard, [_record(1, 0, "normal", 1), _record(2, 1.5, "anomaly", 2), _record(3, 2.2, "normal", 3)],
              extra_lines=["", "4,not-a-time,http," + ",".join(["1"] * 38) + ",normal"])
    b = _file(reordered, [_record(5, 20, "anomaly", 5), _record(2, 1.5, "anomaly", 2), _record(6, 0.5, "normal", 6)])
    bad = _record(8, 31, "normal", 8)
    bad["duration"] = "1.2.3"
    c = _file(no_status, [_record(7, 30, None, 7), bad], crlf=True)
    return [
        ("landing/d1/a.csv", a, 0),
        ("landing/d1/b.csv", b, 60),
        ("landing/d2/c.csv", c, 120),
        ("landing/d2/a-r1.csv", a, 180),
    ]


def _land(root: str, files) -> None:
    for name, lines, offset in files:
        path = os.path.join(root, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", newline="") as fh:
            fh.write("\n".join(lines) + "\n")
        stamp = (BASE + dt.timedelta(minutes=10, seconds=offset)).timestamp()
        os.utime(path, (stamp, stamp))


def _lines_table(spark, files):
    rows = []
    for name, lines, offset in files:
        arrived = (BASE + dt.timedelta(minutes=10, seconds=offset)).replace(tzinfo=None)
        rows += [(name, arrived, i + 1, line) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "file_name string, arrived_at timestamp, line_no int, line string")


@pytest.fixture()
def landing(scratch):
    files = _files()
    _land(scratch, files)
    return scratch, files


def test_ingest_stream_equals_batch_parse(spark, landing, scratch):
    root, files = landing
    q = sf.start_ingest(spark, f"{root}/landing", root, f"{root}/out/records", f"{root}/out/quarantine", f"{root}/chk")
    q.awaitTermination()
    parsed = fd.parse_feed_table(_lines_table(spark, files))
    assert_same(
        sf.read_batches(spark, f"{root}/out/records").drop("arrived_at").collect(),
        fd.ingested_records(parsed).drop("arrived_at").collect(),
    )
    assert_same(sf.read_batches(spark, f"{root}/out/quarantine").collect(), fd.quarantined_lines(parsed).collect())
    reasons = {r.reason for r in fd.quarantined_lines(parsed).collect()}
    assert reasons == {"blank", "bad_time", "bad_number"}


def test_dedup_survives_restart(spark, scratch):
    files = _files()
    root = scratch
    _land(root, files[:2])
    first = sf.start_record_dedup(spark, f"{root}/landing", root, f"{root}/dedup", f"{root}/chk")
    first.awaitTermination()
    _land(root, files[2:])
    second = sf.start_record_dedup(spark, f"{root}/landing", root, f"{root}/dedup", f"{root}/chk")
    second.awaitTermination()
    resumed = sf.latest_by_key(spark.read.parquet(f"{root}/dedup"), "conn_id")
    batch = fd.record_dedup(fd.ingested_records(fd.parse_feed_table(_lines_table(spark, files))))
    assert_same(resumed.collect(), batch.collect())
    copies = {r.conn_id: r.copies for r in resumed.collect()}
    assert copies[2] == 3 and copies[1] == 2


def test_watermarked_counts_match_batch_rule(spark, landing):
    root, files = landing
    q = sf.start_watermarked_counts(spark, f"{root}/landing", root, f"{root}/wm", f"{root}/chk_wm", "update")
    q.awaitTermination()
    stream = sf.latest_counts(spark.read.parquet(f"{root}/wm"))
    records = fd.ingested_records(fd.parse_feed_table(_lines_table(spark, files)))
    batch = fj.watermarked_counts_batch(records).select("window_start", "window_end", "status", "n")
    assert_same(stream.collect(), batch.collect())
    complete = fj.sliding_status_counts_batch(records)
    assert batch.agg(F.sum("n")).first()[0] < complete.agg(F.sum("n")).first()[0]


def _batches(path: str) -> set[str]:
    return {name for name in os.listdir(path) if name.startswith("batch=")}


@pytest.mark.parametrize("mode", ["update", "append"])
def test_a_backlog_keeps_the_watermark_of_each_file(spark, scratch, mode):
    """Three files queue up, and a fourth lands after a stop."""
    files, root = _files(), scratch
    records = fd.ingested_records(fd.parse_feed_table(_lines_table(spark, files)))
    for part in (files[:3], files[3:]):
        _land(root, part)
        sf.start_watermarked_counts(spark, f"{root}/landing", root, f"{root}/wm", f"{root}/chk", mode).awaitTermination()
    assert _batches(f"{root}/wm") == {"batch=0", "batch=1"}
    log = spark.read.parquet(f"{root}/wm")
    found, expected = (sf.latest_counts(log), fj.watermarked_counts_batch(records)) if mode == "update" else (log.drop("batch"), fj.closed_counts_batch(records))
    assert expected.count() > 0
    assert_same(found.collect(), expected.select("window_start", "window_end", "status", "n").collect())


def test_a_backlog_of_alerts_is_one_micro_batch(spark, landing):
    """The first of a connection's copies gives its alert."""
    root, files = landing
    model = _tiny_forest(spark, files)
    sf.start_alerts(spark, model, f"{root}/landing", root, f"{root}/alerts", f"{root}/chk").awaitTermination()
    assert _batches(f"{root}/alerts") == {"batch=0"}
    found = {r.conn_id: r.first_file for r in spark.read.parquet(f"{root}/alerts").collect()}
    assert found[2] == "landing/d1/a.csv"


def test_complete_counts_cover_every_record_three_times(spark, landing):
    root, files = landing
    q = sf.start_complete_counts(sf.status_counts_stream(spark, f"{root}/landing", root, 2), f"{root}/cc", f"{root}/chk_cc")
    q.awaitTermination()
    total = spark.read.parquet(f"{root}/cc").agg(F.sum("n")).first()[0]
    records = fd.ingested_records(fd.parse_feed_table(_lines_table(spark, files))).count()
    assert total == 3 * records


def _tiny_forest(spark, files):
    from flowwatch.functions.columns import label_of
    from flowwatch.operators import models as md

    records = fd.ingested_records(fd.parse_feed_table(_lines_table(spark, files)))
    labelled = records.filter(F.col("status").isNotNull()).withColumn("label", label_of(F.col("status")))
    labelled = labelled.withColumn("split", F.lit("train"))
    return md.random_forest(num_trees=3, max_depth=3).fit(md.training_rows(labelled))


def test_alerts_are_raised_once_across_a_restart(spark, scratch):
    from flowwatch.operators import models as md

    files = _files()
    model = _tiny_forest(spark, files)
    root = scratch
    _land(root, files[:2])
    sf.start_alerts(spark, model, f"{root}/landing", root, f"{root}/alerts", f"{root}/chk").awaitTermination()
    _land(root, files[2:])
    sf.start_alerts(spark, model, f"{root}/landing", root, f"{root}/alerts", f"{root}/chk").awaitTermination()
    resumed = spark.read.parquet(f"{root}/alerts").collect()
    assert len(resumed) == len({r.conn_id for r in resumed})
    records = fd.ingested_records(fd.parse_feed_table(_lines_table(spark, files)))
    scored = md.score(model, records, keep=["conn_id", "file_name", "arrived_at"])
    expected = {r.conn_id for r in scored.filter("prediction = 1.0").collect()}
    assert expected
    assert {r.conn_id for r in resumed} == expected
    first_files = {r.conn_id: r.file_name for r in fd.record_dedup(records).withColumnRenamed("first_file", "file_name").collect()}
    assert all(r.first_file == first_files[r.conn_id] for r in resumed)


def test_many_landed_files_are_looked_up_in_few_tasks(spark, landing):
    """Only the session that reads the files gets the setting; it keeps all others."""
    key = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    (root, _), before = landing, spark.conf.get(key)
    session = sf.landed_lines(spark, f"{root}/landing", root).sparkSession
    assert session.conf.get(key) == str(sf.LISTING_TASKS) and spark.conf.get(key) == before
    for name in ("spark.sql.session.timeZone", "spark.sql.shuffle.partitions"):
        assert session.conf.get(name) == spark.conf.get(name)


def test_feature_cells_are_converted_as_one_array(spark):
    """One conversion for each feature makes a method that the JVM never compiles."""
    features = fd.parse_feed_table(_lines_table(spark, _files())).select("features")
    plan = features._jdf.queryExecution().optimizedPlan().toString()
    assert " as array<double>)" in plan and " as double)" not in plan


def test_a_line_is_judged_once(spark):
    """A filter on the reason must not work it out a second time."""
    records = fd.ingested_records(fd.parse_feed_table(_lines_table(spark, _files())))
    assert records._jdf.queryExecution().optimizedPlan().toString().count(fd.FEATURE_CELLS_PATTERN) == 1


def test_long_numbers_before_a_bad_cell_are_read_once(spark):
    """The line is made up: if each number could be cut in several ways, judging it would never end."""
    cells = {c: "123456789" for c in FEATURES} | {"conn_id": "1", "event_time": "2026-03-02T00:00:00.000000Z", "service": "http", FEATURES[-1]: "?"}
    columns = [c for c in FEED_STANDARD_ORDER if c != "status"]
    lines = [",".join(columns), ",".join(cells[c] for c in columns)]
    parsed = fd.parse_feed_table(_lines_table(spark, [("landing/long.csv", lines, 0)]))
    assert [r.reason for r in parsed.filter("line_no = 2").collect()] == ["bad_number"]
