"""Streaming jobs over feed files as they land in a folder.

Each landed file is read whole (files are small), so its header line travels
with its data lines in one row and binding by name needs no shuffle. Files
are taken oldest first by modification time, which is their arrival time. A
micro-batch takes either a number of files or as many as fit into
``BYTES_PER_TRIGGER``. Each micro-batch has a fixed cost, so a backlog of many small
files is read by size. No result but processing-time windows depends on the choice:
where the order of files matters, it is kept within a micro-batch.

Every job keeps its progress and state under a checkpoint folder, so a stop
and restart neither loses nor repeats a file. Outputs are either Spark's
exactly-once file sink, or ``foreachBatch`` writes keyed by the batch id,
which a replayed batch overwrites rather than duplicates.

Models are loaded, never trained, here: the batch jobs fit and save them.
"""

from __future__ import annotations

import contextlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from flowwatch.functions.columns import MICROS_PER_SECOND, class_name
from flowwatch.operators import models as md
from flowwatch.plans import feed as batch
from flowwatch.sources import feed as fd

WINDOW = "3 seconds"
SLIDE = "1 second"
BYTES_PER_TRIGGER = 512 << 20
LISTING_TASKS = 64
STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _file_session(spark: SparkSession) -> SparkSession:
    """A session with the settings of ``spark`` that looks up a micro-batch's files
    in ``LISTING_TASKS`` tasks. By default each file gets a task of its own, up to
    10,000. A file stream asks the session it was read with, for as long as it
    runs, so the setting can't be limited to its start."""
    session = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if session.conf.isModifiable(key):
            session.conf.set(key, value)
    session.conf.set("spark.sql.sources.parallelPartitionDiscovery.parallelism", str(LISTING_TASKS))
    return session


def landed_lines(
    spark: SparkSession,
    landing_dir: str,
    names_relative_to: str,
    files_per_trigger: int | None = 1,
    pattern: str = "*.csv",
) -> DataFrame:
    """A stream of (file_name, arrived_at, line_no, line, text, fields,
    layout) rows, one per line of each newly landed file. ``file_name`` is the file's path
    relative to ``names_relative_to``; ``arrived_at`` its modification time. Without
    ``files_per_trigger``, a micro-batch is bounded by the size of its files."""
    reader = (
        _file_session(spark).readStream.format("binaryFile")
        .schema("path string, modificationTime timestamp, length long, content binary")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", pattern)
    )
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(files_per_trigger))
    else:
        reader = reader.option("maxBytesPerTrigger", str(BYTES_PER_TRIGGER))
    raw = reader.load(landing_dir)
    # Read as bytes, a small file costs a third of what the text reader takes to open it.
    body = F.col("content").cast("string")
    parts = F.split(body, "\n", -1)
    count = F.size(parts) - F.when(body.endswith("\n"), 1).otherwise(0)
    root = names_relative_to.rstrip("/")
    path = F.col("_metadata.file_path")
    files = raw.select(
        F.regexp_replace(path, "^.*?\\Q" + root + "\\E/", "").alias("file_name"),
        F.col("_metadata.file_modification_time").alias("arrived_at"),
        fd.file_layout(F.substring_index(body, "\n", 1)).alias("layout"),
        F.slice(parts, 1, count).alias("lines"),
    )
    lines = files.select("file_name", "arrived_at", "layout", F.posexplode("lines").alias("pos", "line"))
    return fd.with_split_lines(lines).select(
        "file_name",
        "arrived_at",
        (F.col("pos") + 1).cast("int").alias("line_no"),
        "line",
        "text",
        "fields",
        "layout",
    )


def parsed_stream(spark: SparkSession, landing_dir: str, names_relative_to: str, files_per_trigger=1, fill_values=None) -> DataFrame:
    return fd.parse_lines(landed_lines(spark, landing_dir, names_relative_to, files_per_trigger), fill_values)


def valid_records(parsed: DataFrame) -> DataFrame:
    return fd.ingested_records(parsed)


def _batch_writer(path: str, mode_overwrite_whole: bool = False, sort: list[str] | None = None):
    """A foreachBatch function writing each micro-batch to ``path`` keyed by
    its batch id, so a replayed batch replaces its own output."""

    def write(df: DataFrame, batch_id: int) -> None:
        out = df.orderBy(*sort) if sort else df
        if mode_overwrite_whole:
            out.write.mode("overwrite").parquet(path)
        else:
            out.write.mode("overwrite").parquet(f"{path}/batch={batch_id}")

    return write


@contextlib.contextmanager
def _start_settings(spark: SparkSession, settings: dict[str, str]):
    """Applies settings only while a query starts. A started query keeps its
    own copy of the session, so they bind that query and no other job."""
    old = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in old.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def _start(
    df_writer,
    checkpoint: str,
    available_now: bool,
    state_partitions: int | None = None,
    chained: bool = False,
) -> StreamingQuery:
    """Starts a checkpointed query. One watermark governs both late-row
    filtering and state eviction, so a record is judged against the
    watermark of the files before it even when files queue up; the number
    of state partitions, fixed for the life of the checkpoint, can be sized
    to the stream. State is kept on disk, since some jobs remember every record. A query with ``chained`` stateful steps judges late rows by
    the watermark before that, since rows must pass all steps before it moves."""
    w = df_writer.option("checkpointLocation", checkpoint)
    if available_now:
        w = w.trigger(availableNow=True)
    settings = {"spark.sql.streaming.statefulOperator.allowMultiple": str(chained).lower(), "spark.sql.streaming.stateStore.providerClass": STATE_STORE}
    if state_partitions:
        settings["spark.sql.shuffle.partitions"] = str(state_partitions)
    spark = df_writer._spark if hasattr(df_writer, "_spark") else SparkSession.getActiveSession()
    with _start_settings(spark, settings):
        return w.start()


def start_ingest(
    spark: SparkSession,
    landing_dir: str,
    names_relative_to: str,
    records_path: str,
    quarantine_path: str,
    checkpoint: str,
    files_per_trigger: int | None = 1,
    available_now: bool = True,
    state_partitions: int | None = None,
    fill_values: list[float | None] | None = None,
) -> StreamingQuery:
    """Typed records to one table and rejected lines, with their reason, to a
    quarantine beside it; every line lands in exactly one of the two. With
    ``fill_values``, a spoiled feature value is filled and spoils no line."""
    accepted = fd.ingested_records if fill_values is None else fd.filled_records

    def write(df: DataFrame, batch_id: int) -> None:
        df = df.persist()
        try:
            accepted(df).write.mode("overwrite").parquet(f"{records_path}/batch={batch_id}")
            fd.quarantined_lines(df).write.mode("overwrite").parquet(f"{quarantine_path}/batch={batch_id}")
        finally:
            df.unpersist()

    parsed = parsed_stream(spark, landing_dir, names_relative_to, files_per_trigger, fill_values)
    return _start(parsed.writeStream.foreachBatch(write), checkpoint, available_now, state_partitions)


def start_quarantine(
    spark: SparkSession,
    landing_dir: str,
    names_relative_to: str,
    quarantine_path: str,
    checkpoint: str,
    files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Rejected lines with their reason, beside a job that reads the valid
    ones of the same folder."""

    def write(df: DataFrame, batch_id: int) -> None:
        fd.quarantined_lines(df).write.mode("overwrite").parquet(f"{quarantine_path}/batch={batch_id}")

    parsed = parsed_stream(spark, landing_dir, names_relative_to, files_per_trigger)
    return _start(parsed.writeStream.foreachBatch(write), checkpoint, available_now)


def start_live_detection(
    spark: SparkSession,
    detect,
    landing_dir: str,
    names_relative_to: str,
    output_path: str,
    checkpoint: str,
    files_per_trigger: int | None = None,
    available_now: bool = True,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Appends what a saved detector says about each live connection once,
    however often its record is delivered. ``detect`` turns valid records into
    the rows to store."""

    def write(df: DataFrame, batch_id: int) -> None:
        detect(df).write.mode("overwrite").parquet(f"{output_path}/batch={batch_id}")

    records = valid_records(parsed_stream(spark, landing_dir, names_relative_to, files_per_trigger))
    return _start(records.dropDuplicates(["conn_id"]).writeStream.foreachBatch(write), checkpoint, available_now, state_partitions)


def start_hybrid_detection(
    spark: SparkSession,
    judge,
    fill_values: list[float | None],
    landing_dir: str,
    names_relative_to: str,
    output_path: str,
    checkpoint: str,
    files_per_trigger: int | None = 1,
    available_now: bool = True,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Gives each live connection one verdict and raises an alert for each that is
    not normal. ``judge`` turns records into verdicts.

    A micro-batch writes three tables below ``output_path``: ``verdicts``,
    ``alerts`` and ``quarantine``, the last for lines that cannot become records.
    Alerts are taken from the verdicts as written. Each table's part is named by
    the batch and replaced as a whole, so a batch that failed between two writes
    leaves nothing lost or repeated once it has run again. Which connections have
    been judged is kept in the checkpointed state; copies of a connection are
    identical lines, so it does not matter which one of a batch is taken."""
    parsed = parsed_stream(spark, landing_dir, names_relative_to, files_per_trigger, fill_values).filter(~F.col("is_header"))
    line = F.concat_ws(":", "line_no", "file_name")  # no connection's id has a colon
    once = parsed.withColumn("subject", F.when(F.col("reason").isNull(), F.col("conn_id").cast("string")).otherwise(line)).dropDuplicates(["subject"])

    def write(df: DataFrame, batch_id: int) -> None:
        df = df.persist()
        part = f"batch={batch_id}"
        try:
            judge(fd.filled_records(df)).write.mode("overwrite").parquet(f"{output_path}/verdicts/{part}")
            verdicts = df.sparkSession.read.parquet(f"{output_path}/verdicts/{part}")
            verdicts.filter("verdict <> 'normal'").write.mode("overwrite").parquet(f"{output_path}/alerts/{part}")
            fd.quarantined_lines(df).write.mode("overwrite").parquet(f"{output_path}/quarantine/{part}")
        finally:
            df.unpersist()

    return _start(once.writeStream.foreachBatch(write), checkpoint, available_now, state_partitions)


def read_batches(spark: SparkSession, path: str) -> DataFrame:
    """A table written batch by batch, without its batch column."""
    return spark.read.parquet(path).drop("batch")


def scored_records(model, records: DataFrame) -> DataFrame:
    """Valid records scored by a saved classifier."""
    return md.score(model, records, keep=["file_name", "line_no", "conn_id", "event_time", "service", "status", "arrived_at"])


def start_scored_append(
    spark: SparkSession,
    model,
    landing_dir: str,
    names_relative_to: str,
    output_path: str,
    checkpoint: str,
    files_per_trigger: int | None = 1,
    available_now: bool = True,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Every valid line once, scored, through the exactly-once file sink."""
    records = valid_records(parsed_stream(spark, landing_dir, names_relative_to, files_per_trigger))
    scored = scored_records(model, records).select(
        "file_name", "line_no", "conn_id", "event_time", "status", "prediction", "p_anomaly"
    )
    return _start(
        scored.writeStream.format("parquet").option("path", output_path).outputMode("append"),
        checkpoint,
        available_now,
        state_partitions,
    )


def sliding_counts(records: DataFrame, *keys: Column | str) -> DataFrame:
    """Counts per 3-second window sliding by 1 second and the given keys."""
    return (
        records.groupBy(F.window("event_time", WINDOW, SLIDE).alias("window"), *keys)
        .agg(F.count(F.lit(1)).alias("n"))
        .select(
            F.col("window.start").alias("window_start"),
            F.col("window.end").alias("window_end"),
            *[k if isinstance(k, str) else k for k in keys],
            "n",
        )
    )


def start_complete_counts(
    counts: DataFrame,
    output_path: str,
    checkpoint: str,
    available_now: bool = True,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Complete mode: every trigger rewrites the whole result, sorted by window."""
    return _start(
        counts.writeStream.outputMode("complete").foreachBatch(
            _batch_writer(output_path, mode_overwrite_whole=True, sort=["window_start"])
        ),
        checkpoint,
        available_now,
        state_partitions,
    )


def status_counts_stream(spark, landing_dir, names_relative_to, files_per_trigger=1) -> DataFrame:
    records = valid_records(parsed_stream(spark, landing_dir, names_relative_to, files_per_trigger))
    return sliding_counts(records, "status")


def prediction_counts_stream(spark, model, landing_dir, names_relative_to, files_per_trigger=1) -> DataFrame:
    """Live counts per window, actual status and predicted class name."""
    records = valid_records(parsed_stream(spark, landing_dir, names_relative_to, files_per_trigger))
    scored = scored_records(model, records).withColumn("prediction", class_name(F.col("prediction")))
    return sliding_counts(scored, "status", "prediction")


def naive_bayes_counts_stream(spark, model, landing_dir, names_relative_to, files_per_trigger=1) -> DataFrame:
    """Live counts per window, actual status and Naive Bayes class name."""
    records = valid_records(parsed_stream(spark, landing_dir, names_relative_to, files_per_trigger))
    scored = md.score_naive_bayes(model, records, keep=["event_time", "status"]).withColumn(
        "prediction", class_name(F.col("prediction"))
    )
    return sliding_counts(scored, "status", "prediction")


def processing_time_counts_stream(spark, model, landing_dir, names_relative_to, files_per_trigger=None) -> DataFrame:
    """Processing-time windowing: rows stamped with the micro-batch's clock
    time, counted per sliding window of that time, status and prediction.
    Replays give different windows; event-time windows do not."""
    records = valid_records(parsed_stream(spark, landing_dir, names_relative_to, files_per_trigger))
    scored = (
        scored_records(model, records)
        .withColumn("prediction", class_name(F.col("prediction")))
        .withColumn("processing_time", F.current_timestamp())
    )
    return (
        scored.groupBy(F.window("processing_time", WINDOW, SLIDE).alias("window"), "status", "prediction")
        .agg(F.count(F.lit(1)).alias("n"))
        .select(
            F.col("window.start").alias("window_start"),
            F.col("window.end").alias("window_end"),
            "status",
            "prediction",
            "n",
        )
    )


def start_watermarked_counts(
    spark: SparkSession,
    landing_dir: str,
    names_relative_to: str,
    output_path: str,
    checkpoint: str,
    mode: str = "update",
    available_now: bool = True,
    state_partitions: int | None = None,
    files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Sliding counts per status with a 5-second watermark that moves from file
    to file, also within a micro-batch.

    What the next micro-batch needs, the latest event time and the counts of the
    windows still open, is kept below the checkpoint by batch id; windows ending at
    or before the watermark are not carried on. ``update`` writes each trigger's changed
    windows to a log keyed by batch id (the latest row per window is its count);
    ``append`` writes each window once, when the watermark closes it."""
    if mode not in ("update", "append"):
        raise ValueError(f"unknown output mode {mode!r}")
    window = ["window_start", "window_end", "status"]

    def write(df: DataFrame, batch_id: int) -> None:
        session, kept = df.sparkSession, f"{checkpoint}/windows"
        before = session.read.parquet(f"{kept}/latest/batch={batch_id - 1}").first()[0] if batch_id else None
        df = df.persist()
        counts = batch.watermarked_counts_batch(df, before).select(*window, "n", F.lit(True).alias("changed"))
        if batch_id:
            counts = counts.union(session.read.parquet(f"{kept}/open/batch={batch_id - 1}").select(*window, "n", F.lit(False)))
        counts = counts.groupBy(*window).agg(F.sum("n").alias("n"), F.max("changed").alias("changed")).persist()
        try:
            latest = df.agg(F.greatest(F.max(F.unix_micros("event_time")), F.lit(before).cast("long")).alias("latest")).first()[0]
            session.createDataFrame([(latest,)], "latest long").coalesce(1).write.mode("overwrite").parquet(f"{kept}/latest/batch={batch_id}")
            closed = F.coalesce(F.unix_micros("window_end") <= F.lit(latest).cast("long") - batch.WATERMARK_SECONDS * MICROS_PER_SECOND, F.lit(False))
            counts.filter(~closed).select(*window, "n").write.mode("overwrite").parquet(f"{kept}/open/batch={batch_id}")
            found = counts.filter("changed" if mode == "update" else closed)
            found.select(*window, "n").write.mode("overwrite").parquet(f"{output_path}/batch={batch_id}")
        finally:
            counts.unpersist()
            df.unpersist()

    records = valid_records(parsed_stream(spark, landing_dir, names_relative_to, files_per_trigger))
    records = records.select("file_name", "arrived_at", "event_time", "status")
    return _start(records.writeStream.foreachBatch(write), checkpoint, available_now, state_partitions)


def latest_counts(log: DataFrame) -> DataFrame:
    """The final count of each window and status from an update log."""
    return log.groupBy("window_start", "window_end", "status").agg(
        F.max_by("n", "batch").alias("n")
    )


def start_record_dedup(
    spark: SparkSession,
    landing_dir: str,
    names_relative_to: str,
    output_path: str,
    checkpoint: str,
    files_per_trigger: int | None = 1,
    available_now: bool = True,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """One row per conn_id with its first arrival and its running number of
    copies, kept in the stream's state store. Each trigger appends the keys
    it changed to a log keyed by batch id; the latest row per key is current."""
    records = valid_records(parsed_stream(spark, landing_dir, names_relative_to, files_per_trigger))
    first = F.min(F.struct("arrived_at", "file_name", "line_no", "event_time", "service", "status", "features"))
    state = records.groupBy("conn_id").agg(first.alias("f"), F.count(F.lit(1)).alias("copies")).select(
        "conn_id",
        F.col("f.event_time").alias("event_time"),
        F.col("f.service").alias("service"),
        F.col("f.status").alias("status"),
        F.col("f.features").alias("features"),
        F.col("f.file_name").alias("first_file"),
        F.col("f.line_no").alias("first_line"),
        "copies",
    )
    return _start(
        state.writeStream.outputMode("update").foreachBatch(_batch_writer(output_path)),
        checkpoint,
        available_now,
        state_partitions,
    )


def latest_by_key(log: DataFrame, key: str) -> DataFrame:
    """The newest row per key of a log written batch by batch."""
    cols = [c for c in log.columns if c not in (key, "batch")]
    latest = F.max_by(F.struct(*cols), "batch")
    return log.groupBy(key).agg(latest.alias("r")).select(key, *[F.col(f"r.{c}").alias(c) for c in cols])


def start_alerts(
    spark: SparkSession,
    model,
    landing_dir: str,
    names_relative_to: str,
    output_path: str,
    checkpoint: str,
    available_now: bool = True,
    state_partitions: int | None = None,
    files_per_trigger: int | None = None,
) -> StreamingQuery:
    """One alert per conn_id the forest judges anomalous. The stream's state
    remembers every alerted conn_id with the time of the micro-batch that found it,
    so late copies, re-delivered files and restarts never raise it twice. Of the
    copies in one micro-batch, the first to arrive gives the alert."""
    records = valid_records(parsed_stream(spark, landing_dir, names_relative_to, files_per_trigger))
    first = F.min(F.struct("found_at", "arrived_at", "file_name", "line_no", "event_time", "service", "p_anomaly"))
    alerts = (
        scored_records(model, records)
        .filter(F.col("prediction") == 1.0)
        .withColumn("found_at", F.current_timestamp())
        .groupBy("conn_id")
        .agg(first.alias("f"))
        .filter(F.col("f.found_at") == F.current_timestamp())
        .select("conn_id", "f.event_time", "f.service", "f.p_anomaly", F.col("f.file_name").alias("first_file"))
    )
    return _start(
        alerts.writeStream.outputMode("update").foreachBatch(_batch_writer(output_path)),
        checkpoint,
        available_now,
        state_partitions,
    )


def start_tumbling_service_counts(
    spark: SparkSession,
    landing_dir: str,
    names_relative_to: str,
    output_path: str,
    checkpoint: str,
    files_per_trigger: int | None = 1,
    available_now: bool = True,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Per-minute counts of distinct live records by service. Repeated
    deliveries are dropped by conn_id in the stream's state, which a
    restart resumes from the checkpoint."""
    records = valid_records(parsed_stream(spark, landing_dir, names_relative_to, files_per_trigger))
    counts = (
        records.dropDuplicates(["conn_id"])
        .groupBy(F.window("event_time", "1 minute").alias("window"), "service")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.count(F.when(F.col("status") == "anomaly", 1)).alias("anomalies"),
            F.count(F.when(F.col("status").isNull(), 1)).alias("unlabelled"),
        )
        .select(F.col("window.start").alias("minute_start"), "service", "records", "anomalies", "unlabelled")
    )
    return _start(
        counts.writeStream.outputMode("complete").foreachBatch(
            _batch_writer(output_path, mode_overwrite_whole=True, sort=["minute_start"])
        ),
        checkpoint,
        available_now,
        state_partitions,
    )
