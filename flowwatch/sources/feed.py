"""Parsing landed feed files: CSV lines of connection records.

Files differ in column order, and some have no status column, so each line is
bound to its own file's header by name. Parsing is a chain of built-in
expressions over (file_name, arrived_at, line_no, line, header) rows: it runs
the same way whether the lines come from an archived table or from files
arriving in a stream, and never leaves the JVM.

A data line is kept when it is non-empty, has as many fields as its header,
an all-digit conn_id, an event_time of the form YYYY-MM-DDTHH:MM:SS.ffffffZ,
and a plain decimal in every feature cell. Anything else goes to the
quarantine with the first reason that applies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from flowwatch.schema import CLASS_NAMES, FEATURES, FEED_KEY_COLUMNS, FEED_STANDARD_ORDER

# Patterns of valid cells.
ID_PATTERN = r"^[0-9]+\z"
TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{6}Z\z"
DECIMAL_PATTERN = r"^([0-9]+\.?[0-9]*|\.[0-9]+)\z"
SIGNED_DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)\z"
SIGNED_INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSX"

FILLED_COLUMNS = ["file_name", "line_no", "conn_id", "event_time", "service", "status", "features", "filled"]
INGEST_COLUMNS = ["file_name", "line_no", "arrived_at", "conn_id", "event_time", "service", "status", "features"]
QUARANTINE_COLUMNS = ["file_name", "line_no", "reason", "line"]


def strip_carriage_return(col: Column) -> Column:
    """Drops one trailing carriage return."""
    return F.when(col.endswith("\r"), F.left(col, F.length(col) - 1)).otherwise(col)


# Columns a record is bound from, in this order: keys, the 38 features, status.
BOUND_COLUMNS = (*FEED_KEY_COLUMNS, *FEATURES, "status")
_N_KEYS = len(FEED_KEY_COLUMNS)
_N_FEATURES = len(FEATURES)


def file_layout(header: Column) -> Column:
    """What a header line says about its file: the 1-based field position of
    each bound column (0 when absent), the number of fields, whether every
    required column is present, and whether there is a status column."""
    names = F.split(strip_carriage_return(header), ",", -1)
    positions = [F.array_position(names, F.lit(c)).cast("int") for c in BOUND_COLUMNS]
    required_ok = F.lit(True)
    for p in positions[: _N_KEYS + _N_FEATURES]:
        required_ok = required_ok & (p > 0)
    return F.struct(
        F.array(*positions).alias("positions"),
        F.size(names).alias("width"),
        required_ok.alias("header_ok"),
        (positions[-1] > 0).alias("has_status"),
    )


def with_split_lines(lines: DataFrame) -> DataFrame:
    """Adds ``text`` (the line without its carriage return) and ``fields``
    (its comma-separated cells)."""
    text = strip_carriage_return(F.col("line"))
    return lines.withColumn("text", text).withColumn("fields", F.split(text, ",", -1))


def with_file_layout(lines: DataFrame) -> DataFrame:
    """Splits every line and adds its file's layout, read from the header
    line. Files are small, so the shuffle by file name never builds a large
    group; the header is read once per file, and each line is split once,
    below the window, so later expressions read the cells as a column."""
    per_file = Window.partitionBy("file_name")
    return with_split_lines(lines).withColumn(
        "layout", F.max(F.when(F.col("line_no") == 1, file_layout(F.col("line")))).over(per_file)
    )


# A data line's feature cells, joined by commas, when every one is a plain decimal.
# A number can be read in one way only, so a bad cell is not tried again with other cuts.
_NUMBER = "(?:[0-9]++(?:\\.[0-9]*+)?|\\.[0-9]++)"
FEATURE_CELLS_PATTERN = f"^{_NUMBER}(?:,{_NUMBER}){{{_N_FEATURES - 1}}}\\z"


def parse_lines(lines: DataFrame, fill_values: list[float | None] | None = None) -> DataFrame:
    """Judges and types every line of (file_name, arrived_at, line_no, line,
    text, fields, layout) rows. Adds ``is_header``, ``reason`` (null for a
    valid data line and for the header) and the typed record columns.

    Cells are picked by the layout's positions from the line's already split
    fields. The feature cells stay one array throughout: an expression for each of
    them would make a method too long for the JVM to compile.

    With ``fill_values``, one for each feature, a feature cell that is no plain
    decimal counts as missing and gets its feature's value, and ``filled`` says
    how many did. Only lines that have such a cell are looked at cell by cell."""
    fields = F.col("fields")
    positions = F.col("layout.positions")

    def cell(position: Column) -> Column:
        return F.when(position > 0, F.try_element_at(fields, position))

    df = lines.withColumn("is_header", F.col("line_no") == 1).withColumn(
        "values", F.transform(F.slice(positions, _N_KEYS + 1, _N_FEATURES), cell)
    )
    conn_id, event_time, service = (cell(positions[k]) for k in range(_N_KEYS))
    values = F.col("values")
    status = cell(positions[len(BOUND_COLUMNS) - 1])
    header_ok = F.coalesce(F.col("layout.header_ok"), F.lit(False))
    numbers_ok = F.coalesce(F.concat_ws(",", values).rlike(FEATURE_CELLS_PATTERN), F.lit(False))
    reason = (
        F.when(F.col("is_header"), F.lit(None).cast("string"))
        .when(F.col("text") == "", F.lit("blank"))
        .when(~header_ok, F.lit("bad_header"))
        .when(F.size(fields) != F.col("layout.width"), F.lit("field_count"))
        .when(~F.coalesce(conn_id.rlike(ID_PATTERN), F.lit(False)), F.lit("bad_id"))
        .when(~F.coalesce(event_time.rlike(TIME_PATTERN), F.lit(False)), F.lit("bad_time"))
    )
    features, filled = values.try_cast("array<double>"), []
    if fill_values is None:
        reason = reason.when(~numbers_ok, F.lit("bad_number"))
    else:
        def readable(cell: Column) -> Column:
            return F.coalesce(cell.rlike(DECIMAL_PATTERN), F.lit(False))

        defaults = F.array(*[F.lit(v).cast("double") for v in fill_values])
        repaired = F.zip_with(values, defaults, lambda cell, value: F.when(readable(cell), cell.try_cast("double")).otherwise(value))
        missing = F.size(F.filter(values, lambda cell: ~readable(cell)))
        features = F.when(numbers_ok, features).otherwise(repaired)
        filled = [F.when(numbers_ok, 0).otherwise(missing).alias("filled")]
    # A generated column is computed once; a filter on a plain one would judge each line again.
    df = df.select("*", F.explode(F.array(reason)).alias("reason"))
    valid = F.col("reason").isNull() & ~F.col("is_header")
    return df.select(
        "file_name",
        "line_no",
        "arrived_at",
        "line",
        "text",
        "is_header",
        header_ok.alias("header_ok"),
        F.coalesce(F.col("layout.has_status"), F.lit(False)).alias("has_status"),
        "reason",
        F.when(valid, conn_id.try_cast("bigint")).alias("conn_id"),
        F.when(valid, F.try_to_timestamp(event_time, F.lit(TIME_FORMAT))).alias("event_time"),
        F.when(valid, service).alias("service"),
        F.when(valid & status.isin(*CLASS_NAMES), status).alias("status"),
        F.when(valid, features).alias("features"),
        *filled,
    )


def ingested_records(parsed: DataFrame) -> DataFrame:
    """The valid lines as typed records; copies stay."""
    return parsed.filter(F.col("reason").isNull() & ~F.col("is_header")).select(*INGEST_COLUMNS)


def filled_records(parsed: DataFrame) -> DataFrame:
    """The valid lines of a parse with fill values; copies stay."""
    return parsed.filter(F.col("reason").isNull() & ~F.col("is_header")).select(*FILLED_COLUMNS)


def quarantined_lines(parsed: DataFrame) -> DataFrame:
    """Every rejected data line with its reason."""
    return parsed.filter(F.col("reason").isNotNull()).select(
        "file_name", "line_no", "reason", F.col("text").alias("line")
    )


def parse_feed_table(feed_lines: DataFrame) -> DataFrame:
    """Parses an archived table of landed lines."""
    return parse_lines(with_file_layout(feed_lines))


def positional_scan(feed_lines: DataFrame) -> DataFrame:
    """Reads lines the way a fixed-schema CSV reader does: field i binds to
    column i of the standard order whatever the header says, a cell that
    does not convert becomes null, extra fields are ignored."""
    df = (
        feed_lines.filter(F.col("line_no") > 1)
        .withColumn("text", strip_carriage_return(F.col("line")))
        .filter(F.col("text") != "")
        .withColumn("_f", F.split(F.col("text"), ",", -1))
        .withColumn(
            "_num",
            F.transform(F.col("_f"), lambda v: F.when(v.rlike(SIGNED_DECIMAL_PATTERN), v.try_cast("float"))),
        )
    )

    def field(i: int) -> Column:
        return F.try_element_at(F.col("_f"), F.lit(i + 1))

    cols = [F.col("file_name"), F.col("line_no")]
    for i, name in enumerate(FEED_STANDARD_ORDER):
        v = field(i)
        if name == "conn_id":
            c = F.when(v.rlike(SIGNED_INTEGER_PATTERN), v.try_cast("bigint"))
        elif name == "event_time":
            c = F.when(v.rlike(TIME_PATTERN), F.try_to_timestamp(v, F.lit(TIME_FORMAT)))
        elif name == "service":
            c = v
        elif name == "status":
            c = F.when(v != "", v)
        else:
            c = F.try_element_at(F.col("_num"), F.lit(i + 1))
        cols.append(c.alias(name))
    return df.select(*cols)


def record_dedup(records: DataFrame) -> DataFrame:
    """One row per conn_id: the first valid copy in arrival order (arrived_at,
    then file name, then line), and how many valid copies exist. A single
    aggregate, combined map-side, so a key repeated everywhere never
    gathers in one task."""
    first = F.min(
        F.struct("arrived_at", "file_name", "line_no", "event_time", "service", "status", "features")
    )
    return records.groupBy("conn_id").agg(first.alias("f"), F.count(F.lit(1)).alias("copies")).select(
        "conn_id",
        F.col("f.event_time").alias("event_time"),
        F.col("f.service").alias("service"),
        F.col("f.status").alias("status"),
        F.col("f.features").alias("features"),
        F.col("f.file_name").alias("first_file"),
        F.col("f.line_no").alias("first_line"),
        "copies",
    )


def file_audit(parsed: DataFrame) -> DataFrame:
    """Per landed file: header layout, valid and rejected lines, and how many
    records it brought that no earlier file held."""
    data = ~F.col("is_header")
    per_file = parsed.groupBy("file_name").agg(
        F.first("arrived_at").alias("arrived_at"),
        F.count(F.when(data, 1)).alias("data_lines"),
        F.count(F.when(data & F.col("reason").isNull(), 1)).alias("valid"),
        F.count(F.when(F.col("reason").isNotNull(), 1)).alias("rejected"),
        F.first("header_ok").alias("header_ok"),
        F.first("has_status").alias("has_status"),
    )
    firsts = (
        record_dedup(ingested_records(parsed))
        .groupBy(F.col("first_file").alias("file_name"))
        .agg(F.count(F.lit(1)).alias("new_records"))
    )
    return per_file.join(firsts, "file_name", "left").select(
        "file_name",
        "arrived_at",
        "data_lines",
        "valid",
        "rejected",
        "header_ok",
        "has_status",
        F.coalesce(F.col("new_records"), F.lit(0)).cast("bigint").alias("new_records"),
    )


def feature_array_float(records: DataFrame) -> DataFrame:
    """Each record's 38 features as 32-bit floats, nearest value, in model order."""
    return records.select(
        "file_name",
        "line_no",
        F.transform(F.col("features"), lambda x: x.cast("float")).alias("arr"),
        "status",
    )
