"""Order-dependent work within a key, without gathering a key in one task.

A plain ``Window.partitionBy(key)`` sends every row of a key to one task; a
key holding a third of all rows (a flooded host, the busiest service, one
chatty source) then stalls the stage. Here each key is cut into slices, one
per fixed span of its time column, and windows run per (key, slice), so a hot
key spreads over as many tasks as it has busy spans. A small table with one
row per (key, slice) then carries what a slice needs from the slices before
it (row counts, last timestamps, session starts), and one join on
(key, slice) stitches the results. Slices are a pure function of the data,
so every branch of a plan and every retried task sees the same ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

SLICE = "_slice"
# Default span of a slice: one minute of the time column, in microseconds.
SLICE_MICROS = 60_000_000


def _sliced(df: DataFrame, t: str, slice_micros: int) -> DataFrame:
    return df.withColumn(SLICE, F.floor(F.col(t) / slice_micros))


def _before(key: list[str]) -> Window:
    return Window.partitionBy(*key).orderBy(SLICE).rowsBetween(Window.unboundedPreceding, -1)


def positions_within(
    df: DataFrame, key: list[str], t: str, tiebreak: str, name: str, slice_micros: int = SLICE_MICROS
) -> DataFrame:
    """Adds the 1-based position of each row within its key, ordered by
    ``t`` (an integer time) then ``tiebreak``."""
    local = _sliced(df, t, slice_micros).withColumn(
        "_local", F.row_number().over(Window.partitionBy(*key, SLICE).orderBy(t, tiebreak))
    )
    sizes = local.groupBy(*key, SLICE).agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(*key, SLICE, F.coalesce(F.sum("_n").over(_before(key)), F.lit(0)).alias("_offset"))
    return (
        local.join(offsets, [*key, SLICE])
        .withColumn(name, (F.col("_offset") + F.col("_local")).cast("long"))
        .drop(SLICE, "_local", "_offset")
    )


def gap_sessions(
    df: DataFrame, key: list[str], t: str, tiebreak: str, gap: int, name: str, slice_micros: int = SLICE_MICROS
) -> DataFrame:
    """Adds a session number within each key: a new session starts at a
    key's first row and wherever ``t`` (an integer time) exceeds the
    previous row's by more than ``gap``."""
    local_order = Window.partitionBy(*key, SLICE).orderBy(t, tiebreak)
    local = _sliced(df, t, slice_micros).withColumn("_prev", F.lag(t).over(local_order))
    inner_start = F.col("_prev").isNotNull() & (F.col(t) - F.col("_prev") > gap)
    bounds = local.groupBy(*key, SLICE).agg(
        F.min(t).alias("_first_t"),
        F.max(t).alias("_last_t"),
        F.count(F.when(inner_start, 1)).alias("_inner"),
    )
    prev_last = F.lag("_last_t").over(Window.partitionBy(*key).orderBy(SLICE))
    bounds = bounds.withColumn(
        "_first_start", F.when(prev_last.isNull() | (F.col("_first_t") - prev_last > gap), 1).otherwise(0)
    )
    offsets = bounds.withColumn(
        "_offset", F.coalesce(F.sum(F.col("_inner") + F.col("_first_start")).over(_before(key)), F.lit(0))
    ).select(*key, SLICE, "_first_start", "_offset")
    starts: Column = F.when(F.col("_prev").isNull(), F.col("_first_start")).otherwise(inner_start.cast("int"))
    running = local_order.rowsBetween(Window.unboundedPreceding, 0)
    return (
        local.join(offsets, [*key, SLICE])
        .withColumn("_start", starts)
        .withColumn(name, (F.col("_offset") + F.sum("_start").over(running)).cast("long"))
        .drop(SLICE, "_prev", "_first_start", "_offset", "_start")
    )


def with_halo_buckets(df: DataFrame, position: str, span: int, reach: int, bucket: str, home: str) -> DataFrame:
    """Each row in the bucket of ``span`` positions holding it, plus a copy
    in the next bucket when it is among that bucket's ``reach`` predecessors,
    so a trailing frame of up to ``reach`` rows never crosses a bucket. The
    copies come from one generator over the rows, not a second pass."""
    own = F.floor((F.col(position) - 1) / span)
    in_tail = (F.col(position) - 1) % span >= span - reach
    targets = F.when(
        in_tail,
        F.array(F.struct(own.alias("b"), F.lit(True).alias("h")), F.struct((own + 1).alias("b"), F.lit(False).alias("h"))),
    ).otherwise(F.array(F.struct(own.alias("b"), F.lit(True).alias("h"))))
    return (
        df.withColumn("_copy", F.explode(targets))
        .withColumn(bucket, F.col("_copy.b"))
        .withColumn(home, F.col("_copy.h"))
        .drop("_copy")
    )
