"""Feed jobs, in batch, against their DuckDB reference SQL."""

from __future__ import annotations

import pytest

from flowwatch.plans import feed as fj
from flowwatch.plans import feed_sql as sql
from flowwatch.sources.tables import read_table
from tests.oracle import assert_same, duck

CASES = [
    (fj.feed_ingest, sql.FEED_INGEST_SQL),
    (fj.feed_quarantine, sql.FEED_QUARANTINE_SQL),
    (fj.feed_positional_scan, sql.FEED_POSITIONAL_SCAN_SQL),
    (fj.feed_file_audit, sql.FEED_FILE_AUDIT_SQL),
    (fj.feed_record_dedup, sql.FEED_RECORD_DEDUP_SQL),
    (fj.feature_array_float, sql.FEATURE_ARRAY_FLOAT_SQL),
    (fj.feed_late_rows, sql.FEED_LATE_ROWS_SQL),
]


@pytest.mark.parametrize("job,reference", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf001, job, reference):
    assert_same(job(spark, sf001).collect(), duck(reference, sf001))


def _records(spark, data_dir):
    return fj.feed_ingest(spark, data_dir)


@pytest.mark.parametrize(
    "builder,reference",
    [
        (lambda r: fj.sliding_status_counts_batch(r), sql.FEED_SLIDING_STATUS_COUNTS_SQL),
        (lambda r: fj.watermarked_counts_batch(r), sql.FEED_WINDOW_COUNTS_WATERMARKED_SQL),
        (lambda r: fj.closed_counts_batch(r), sql.FEED_CLOSED_WINDOW_COUNTS_SQL),
    ],
    ids=["sliding", "watermarked", "closed"],
)
def test_window_counts_match_reference_sql(spark, sf001, builder, reference):
    rows = builder(_records(spark, sf001)).select("window_start", "window_end", "status", "n").collect()
    assert_same(rows, duck(reference, sf001))


def test_tumbling_counts_match_reference_sql(spark, sf001):
    rows = fj.tumbling_service_counts_batch(fj.live_records(spark, sf001)).collect()
    assert_same(rows, duck(sql.FEED_TUMBLING_SERVICE_COUNTS_SQL, sf001))


def test_ingest_and_quarantine_cover_every_data_line(spark, sf001):
    lines = read_table(spark, sf001, "feed_lines").filter("line_no > 1").count()
    assert fj.feed_ingest(spark, sf001).count() + fj.feed_quarantine(spark, sf001).count() == lines


def test_float_array_rounds_to_nearest(spark):
    from pyspark.sql import functions as F

    df = spark.createDataFrame([("f", 2, [16777217.0, 0.1] + [0.0] * 36, None)], "file_name string, line_no int, features array<double>, status string")
    arr = fj.fd.feature_array_float(df).select(F.col("arr")).first()[0]
    assert arr[0] == 16777216.0
    assert abs(arr[1] - 0.100000001490116) < 1e-12
