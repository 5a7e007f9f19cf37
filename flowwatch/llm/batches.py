"""Keeping Arrow batches small."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

PART_BYTES = 1_000_000
BATCH_ROWS = 500
BATCH_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"


@contextmanager
def small_batches(spark: SparkSession, rows: int = BATCH_ROWS) -> Iterator[None]:
    """Jobs started inside pass whole texts to Python a few at a time. A batch
    exists several times over, in the JVM and in Python."""
    before = spark.conf.get(BATCH_SETTING)
    spark.conf.set(BATCH_SETTING, min(rows, int(before)) if int(before) > 0 else rows)
    try:
        yield
    finally:
        spark.conf.set(BATCH_SETTING, before)


def parts_by_size(batch: pa.RecordBatch, column: str, part_bytes: int = PART_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of ``batch`` whose ``column`` holds about ``part_bytes`` bytes
    each; a longer value makes a part of its own."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    part = np.cumsum(sizes) // part_bytes
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1), batch.num_rows]
    for start, end in zip(cuts, cuts[1:]):
        if end > start:
            yield batch.slice(start, end - start)
    pa.default_memory_pool().release_unused()  # the worker serves other tasks after this one


def joined_by_size(batches: Iterator[pa.RecordBatch], column: str, part_bytes: int) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in order, joined until ``column`` holds about
    ``part_bytes`` bytes; a longer value makes a part of its own."""
    held, size = [], 0
    for batch in batches:
        for part in parts_by_size(batch, column, part_bytes):
            more = pc.sum(pc.binary_length(part.column(column))).as_py() or 0
            if held and size + more > part_bytes:
                yield pa.concat_batches(held)
                held, size = [], 0
            held.append(part)
            size += more
    if held:
        yield pa.concat_batches(held)
