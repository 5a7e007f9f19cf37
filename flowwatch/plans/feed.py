"""Batch jobs over the landed feed: parsing, quarantine, de-duplication,
re-scoring past traffic, and live-quality reports.

The same parser serves the streaming jobs in ``flowwatch.streaming.feed``;
here it runs over an archived table of landed lines, which lets past traffic
be re-processed in one batch. The watermark reports at the end state exactly
what a stream that takes one file per step in arrival order decides, so a
stream's output can be checked against them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from flowwatch.functions.columns import MICROS_PER_SECOND, class_name, label_of, safe_ratio, utc_date, utc_floor
from flowwatch.operators import evaluate as ev
from flowwatch.operators import models as md
from flowwatch.operators import prepare as pr
from flowwatch.schema import FEATURES
from flowwatch.sources import feed as fd
from flowwatch.sources.tables import read_table
from flowwatch.workspace import Workspace

WINDOW_SECONDS = 3
SLIDE_SECONDS = 1
WATERMARK_SECONDS = 5


def _parsed(spark: SparkSession, data_dir: str) -> DataFrame:
    return fd.parse_feed_table(read_table(spark, data_dir, "feed_lines"))


def feed_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed records of every valid landed line, bound by header name."""
    return fd.ingested_records(_parsed(spark, data_dir))


def feed_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every rejected data line with the first reason that applies."""
    return fd.quarantined_lines(_parsed(spark, data_dir))


def ingest_tables(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Parses the archived lines once and writes the typed records and the
    quarantine as tables side by side; returns both, read back. The tables
    are written once per input folder, so a second caller only reads them."""
    ws = Workspace(spark, data_dir, "feed_lines")
    records_path, quarantine_path = ws.table("feed_records"), ws.table("feed_quarantine")
    if not (ws.exists(records_path + "/_SUCCESS") and ws.exists(quarantine_path + "/_SUCCESS")):
        parsed = _parsed(spark, data_dir).persist()
        try:
            fd.ingested_records(parsed).write.mode("overwrite").parquet(records_path)
            fd.quarantined_lines(parsed).write.mode("overwrite").parquet(quarantine_path)
        finally:
            parsed.unpersist()
    return spark.read.parquet(records_path), spark.read.parquet(quarantine_path)


def feed_ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The batch ingest: records and quarantine written; records returned."""
    return ingest_tables(spark, data_dir)[0]


def feed_quarantine_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The batch ingest: records and quarantine written; quarantine returned."""
    return ingest_tables(spark, data_dir)[1]


def feed_positional_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines read as a fixed-schema reader binds them: by position."""
    return fd.positional_scan(read_table(spark, data_dir, "feed_lines"))


def feed_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per file: header layout, valid and rejected lines, new records."""
    return fd.file_audit(_parsed(spark, data_dir))


def live_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per distinct live conn_id, first arrival kept."""
    return fd.record_dedup(feed_ingest(spark, data_dir))


def feed_record_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per live conn_id with where it first arrived and its copies."""
    return live_records(spark, data_dir)


def feature_array_float(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each valid line's features packed as 32-bit floats, in model order."""
    return fd.feature_array_float(feed_ingest(spark, data_dir))


def saved_forest(spark: SparkSession, data_dir: str):
    """The forest trained on the labelled connections, saved once."""
    return md.trained_model(spark, data_dir, "random_forest", pr.prepared_table(spark, data_dir))


def saved_naive_bayes(spark: SparkSession, data_dir: str):
    return md.trained_model(spark, data_dir, "naive_bayes", pr.prepared_table(spark, data_dir))


def batch_score_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct live record scored by the saved forest in one batch;
    the scored rows are written as a table and read back."""
    scored = md.score(
        saved_forest(spark, data_dir),
        live_records(spark, data_dir),
        keep=["conn_id", "event_time", "service", "status"],
    )
    path = Workspace(spark, data_dir, "feed_lines", "connections").table("feed_scored")
    scored.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


FOREST_VERSIONS = ("current", "refreshed")


def model_refresh_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fits a forest on the training records and the labelled live records
    together, and chooses it over the current one only if it is right on more
    held-out rows of both. It is saved as a version of its own, the current one
    stays, and ``chosen_forest`` gives later jobs the one chosen."""
    ws = Workspace(spark, data_dir, "feed_lines", "connections")
    live = live_records(spark, data_dir).filter(F.col("status").isNotNull()).withColumns({"label": label_of(F.col("status")), "split": pr.split_of("conn_id")})
    columns = ["conn_id", "features", "label", "split"]
    records = pr.prepared_table(spark, data_dir).select(*columns, F.lit("records").alias("test_set"))
    path = ws.table("refresh_rows")
    records.union(live.select(*columns, F.lit("live"))).write.mode("overwrite").partitionBy("split").parquet(path)
    rows = spark.read.parquet(path)
    refreshed = md.fit_or_load(spark, ws.model("random_forest_refreshed"), lambda: md.random_forest().fit(md.training_rows(rows)), md.model_class_of("random_forest"))
    models = dict(zip(FOREST_VERSIONS, (saved_forest(spark, data_dir), refreshed)))
    right = {
        name: {r["test_set"]: r for r in md.score(m, md.test_rows(rows), keep=["test_set", "label"]).groupBy("test_set").agg(F.count("*").alias("n"), F.count_if(F.col("prediction") == F.col("label")).alias("correct")).collect()}
        for name, m in models.items()
    }
    total = {name: sum(r["correct"] for r in found.values()) for name, found in right.items()}
    chosen = max(FOREST_VERSIONS, key=total.get)  # the first of equals
    report = []
    for name, found in right.items():
        for test_set in ("records", "live"):
            n, correct = (found[test_set]["n"], found[test_set]["correct"]) if test_set in found else (0, 0)
            report.append((name, test_set, n, correct, correct / n if n else None, name == chosen))
    result = spark.createDataFrame(report, "model string, test_set string, test_rows long, correct long, accuracy double, chosen boolean")
    result.coalesce(1).write.mode("overwrite").parquet(ws.table("forest_choice"))
    return result


def chosen_forest(spark: SparkSession, data_dir: str):
    """The forest that the last refresh over these tables chose; the current one
    if there was none."""
    ws = Workspace(spark, data_dir, "feed_lines", "connections")
    choice = ws.table("forest_choice")
    if ws.exists(choice + "/_SUCCESS") and not spark.read.parquet(choice).filter("chosen and model = 'refreshed'").isEmpty():
        return md.model_class_of("random_forest").load(ws.model("random_forest_refreshed"))
    return saved_forest(spark, data_dir)


def live_accuracy_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily accuracy of the saved forest on live records with ground truth."""
    scored = md.score(
        saved_forest(spark, data_dir),
        live_records(spark, data_dir).filter(F.col("status").isNotNull()),
        keep=["event_time", "status"],
    )
    return (
        scored.withColumn("day", utc_date(F.col("event_time")))
        .groupBy("day")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.count(F.when(F.col("prediction") == label_of(F.col("status")), 1)).alias("correct"),
        )
        .withColumn("accuracy", safe_ratio(F.col("correct"), F.col("records")))
    )


def live_detection_rates_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily detection and false-positive rates of Naive Bayes on live
    records that carry ground truth."""
    live = live_records(spark, data_dir).filter(F.col("status").isNotNull())
    scored = md.score_naive_bayes(
        saved_naive_bayes(spark, data_dir),
        live.withColumn("label", label_of(F.col("status"))),
        keep=["event_time", "label"],
    ).withColumn("day", utc_date(F.col("event_time")))
    tp, fp, fn, tn = (F.col(c) for c in ("tp", "fp", "fn", "tn"))
    return ev.detection_rates(scored, "day").select(
        "day", (tp + fp + fn + tn).alias("records"), "tp", "fp", "fn", "tn", "detection_rate", "false_positive_rate"
    )


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each feature's live mean against its training mean, in training
    standard deviations. Both sides are one wide aggregate each."""
    prepared = pr.prepared_table(spark, data_dir).filter(F.col("split") == "train")
    live = live_records(spark, data_dir)
    n = len(FEATURES)
    train_stats = prepared.agg(
        *[F.avg(F.col("features")[i]).alias(f"m{i}") for i in range(n)],
        *[F.stddev_samp(F.col("features")[i]).alias(f"s{i}") for i in range(n)],
    )
    live_stats = live.agg(
        F.count(F.lit(1)).alias("live_rows"),
        *[F.avg(F.col("features")[i]).alias(f"l{i}") for i in range(n)],
    )
    train_rows = ", ".join(f"'{c}', {i + 1}, m{i}, s{i}" for i, c in enumerate(FEATURES))
    live_rows = ", ".join(f"'{c}', l{i}" for i, c in enumerate(FEATURES))
    train_long = train_stats.select(
        F.expr(f"stack({n}, {train_rows}) AS (feature, position, train_mean, train_sd)")
    )
    live_long = live_stats.select("live_rows", F.expr(f"stack({n}, {live_rows}) AS (feature, live_mean)"))
    shift = F.when(
        (F.col("train_sd") != 0) & (F.col("live_rows") > 0),
        (F.col("live_mean") - F.col("train_mean")) / F.col("train_sd"),
    )
    return train_long.join(live_long, "feature").select(
        "feature",
        F.col("position").cast("int").alias("position"),
        "train_mean",
        "train_sd",
        "live_mean",
        "live_rows",
        shift.alias("shift"),
    )


# ----------------------------------------------------------------------------
# What a stream taking one file per step decides, computed in one batch
# ----------------------------------------------------------------------------


def with_step_watermarks(records: DataFrame, delay_seconds: int = WATERMARK_SECONDS, before: int | None = None) -> DataFrame:
    """Adds, to each record, the watermark in force when its file was
    processed: the largest event time of all earlier files, minus the
    delay (null for the first file). ``before`` is the largest event time, in
    microseconds, of files that came before all these. Files are ordered by arrival,
    ties by name. The running maximum runs over one row per file, in two levels:
    within each hour of arrival, then across hours, so no task ever holds
    every file."""
    per_file = (
        records.groupBy("file_name")
        .agg(F.first("arrived_at").alias("arrived_at"), F.max(F.unix_micros("event_time")).alias("file_max"))
        .withColumn("hour", F.floor(F.unix_micros("arrived_at") / (3600 * MICROS_PER_SECOND)))
    )
    within = Window.partitionBy("hour").orderBy("arrived_at", "file_name").rowsBetween(Window.unboundedPreceding, -1)
    hours = per_file.groupBy("hour").agg(F.max("file_max").alias("hour_max"))
    earlier_hours = hours.select(
        "hour",
        F.max("hour_max").over(Window.orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)).alias("before"),
    )
    latest = F.greatest(F.max("file_max").over(within), F.col("before"), F.lit(before).cast("long"))
    marks = per_file.join(earlier_hours, "hour").select(
        "file_name",
        F.timestamp_micros(latest - delay_seconds * MICROS_PER_SECOND).alias("watermark"),
    )
    return records.join(marks, "file_name", "left")


def sliding_windows(records: DataFrame, size: int = WINDOW_SECONDS, slide: int = SLIDE_SECONDS) -> DataFrame:
    """One row per record and window holding it: starts s with s <= t < s + size."""
    return records.withColumn("window", F.window("event_time", f"{size} seconds", f"{slide} seconds")).select(
        "*", F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end")
    ).drop("window")


def feed_late_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid lines whose event time is behind the watermark of their step."""
    marked = with_step_watermarks(feed_ingest(spark, data_dir))
    return marked.filter(F.col("event_time") < F.col("watermark")).select(
        "file_name",
        "line_no",
        "conn_id",
        "event_time",
        "watermark",
        ((F.unix_micros("watermark") - F.unix_micros("event_time")) / F.lit(float(MICROS_PER_SECOND))).alias(
            "lag_seconds"
        ),
    )


def sliding_status_counts_batch(records: DataFrame) -> DataFrame:
    """Complete-mode sliding counts per status: every copy, nothing late."""
    return (
        sliding_windows(records)
        .groupBy("window_start", "window_end", "status")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def watermarked_counts_batch(records: DataFrame, before: int | None = None) -> DataFrame:
    """Sliding counts per status where a record skips the windows that had
    already closed (end at or before the watermark) when its file arrived.
    ``before`` is as in ``with_step_watermarks``."""
    marked = sliding_windows(with_step_watermarks(records, before=before))
    kept = marked.filter(F.col("watermark").isNull() | (F.col("window_end") > F.col("watermark")))
    return kept.groupBy("window_start", "window_end", "status").agg(F.count(F.lit(1)).alias("n"))


def closed_counts_batch(records: DataFrame, delay_seconds: int = WATERMARK_SECONDS) -> DataFrame:
    """The watermarked counts of windows closed by the final watermark."""
    latest = records.agg(F.max(F.unix_micros("event_time"))).first()[0]
    counts = watermarked_counts_batch(records)
    if latest is None:
        return counts
    final = latest - delay_seconds * MICROS_PER_SECOND
    return counts.filter(F.unix_micros("window_end") <= final)


def prediction_window_counts_batch(scored: DataFrame) -> DataFrame:
    """Complete-mode sliding counts per status and predicted class."""
    return (
        sliding_windows(scored.withColumn("prediction", class_name(F.col("prediction"))))
        .groupBy("window_start", "window_end", "status", "prediction")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def tumbling_service_counts_batch(live: DataFrame) -> DataFrame:
    """Per-minute counts of distinct live records by service."""
    return (
        live.withColumn("minute_start", utc_floor(F.col("event_time"), 60))
        .groupBy("minute_start", "service")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.count(F.when(F.col("status") == "anomaly", 1)).alias("anomalies"),
            F.count(F.when(F.col("status").isNull(), 1)).alias("unlabelled"),
        )
    )
