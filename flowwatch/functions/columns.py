"""Column expressions shared by the jobs. All are built-in Spark expressions,
so they run inside whole-stage code generation on the executors."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from flowwatch.schema import CLASS_NAMES, FEATURES

MICROS_PER_SECOND = 1_000_000


def normalised_status(col: str | Column = "status") -> Column:
    """Status trimmed of surrounding white space and lower-cased; null unless
    that gives normal or anomaly."""
    c = F.lower(F.regexp_replace(F.col(col) if isinstance(col, str) else col, r"^\s+|\s+$", ""))
    return F.when(c.isin(*CLASS_NAMES), c)


def label_of(status: Column) -> Column:
    """Numeric label in the fixed order normal 0.0, anomaly 1.0 (null otherwise)."""
    return F.when(status == "normal", F.lit(0.0)).when(status == "anomaly", F.lit(1.0))


def class_name(label: Column) -> Column:
    """The class name of a numeric label or prediction; null for anything else."""
    return F.when(label == 0.0, F.lit(CLASS_NAMES[0])).when(label == 1.0, F.lit(CLASS_NAMES[1]))


def missing(col: str) -> Column:
    """A feature value is missing when it is null, NaN or negative."""
    c = F.col(col).cast("double")
    return c.isNull() | F.isnan(c) | (c < 0)


def all_present(cols: Iterable[str] = FEATURES) -> Column:
    """True when none of the columns is missing."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & ~missing(c)
    return cond


def features_array(cols: Iterable[str] = FEATURES) -> Column:
    """The features as one array of doubles, in the given order."""
    return F.array(*[F.col(c).cast("double") for c in cols])



def utc_floor(ts: Column, seconds: int) -> Column:
    """Start of the UTC period of the given length holding each timestamp,
    independent of the session time zone."""
    step = seconds * MICROS_PER_SECOND
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / step) * step)


def utc_date(ts: Column) -> Column:
    """UTC calendar date of a timestamp, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / (86_400 * MICROS_PER_SECOND)).cast("int"))


def seconds_between(later: Column, earlier: Column) -> Column:
    """Exact seconds from one timestamp to another, as a double."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(float(MICROS_PER_SECOND))


def safe_ratio(num: Column, den: Column) -> Column:
    """num / den as a double, null when den is 0 or null."""
    return F.try_divide(num.cast("double"), den.cast("double"))
