"""Whitening of embeddings from an exact covariance.

Entries become whole numbers, ``STEPS`` to 1. Their products are summed without
multiplying: each dimension's numbers, shifted to start at 0, are sliced into bit
planes, 64 rows to a word, and the ones in the AND of two planes are counted. A
count weighs as much as its two planes together. One more dimension that is 1 in
every row gives the number of rows and the plain sums in the same way. Counts are
whole, so neither the order nor the number of partitions changes a bit of the
result. The covariance is centred as whole numbers too, and only then divided.

Vectors take no part if they are null, hold null or non-finite entries or such of
2**50 and more, or differ in length from most. Rows that repeat count each time,
and so do those without an id. A direction in which the vectors do not differ
cannot be scaled and gives no component. Without usable vectors there are none.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

COMPONENTS = 32
STEPS = 64
LARGEST = 2.0**50
LIMB = 16  # counts are summed by weight, so many bits at a time, to fit 64 bits


def vector_codes(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """(id, codes) of the vectors that take part."""
    found = vectors.select(F.col(key).alias("id"), F.col(vector).cast("array<double>").alias("v"))
    found = found.filter(F.forall("v", lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < LARGEST), F.lit(False))))
    length = found.groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return found.filter(F.size("v") == (length["n"] if length else 0)).select("id", F.transform("v", lambda x: F.floor(x * STEPS)).alias("codes"))


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    codes = batch.column("codes")
    return codes.flatten().to_numpy(zero_copy_only=False).reshape(len(codes), -1)


def _ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    ends = [(m.min(axis=0), m.max(axis=0)) for m in map(_matrix, batches) if m.size]
    if ends:
        low, high = np.min([e[0] for e in ends], axis=0), np.max([e[1] for e in ends], axis=0)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(low))), pa.array(low), pa.array(high)], ["d", "low", "high"])


def bit_planes(shifted: np.ndarray, planes: int) -> np.ndarray:
    """(plane, dimension, word): bit ``p`` of each number, 64 rows to a word."""
    rows, dimensions = shifted.shape
    bits = np.zeros((planes, dimensions, -(-rows // 64) * 64), bool)
    for p in range(planes):
        bits[p, :, :rows] = (shifted.T >> p) & 1
    return np.packbits(bits, axis=2).view(np.uint64)


def cross_products(planes: np.ndarray) -> np.ndarray:
    """(limb, a, b): the sum of the products of dimensions ``a`` <= ``b`` is
    that of all limbs, each shifted by ``LIMB`` bits more than the last."""
    count, dimensions, _ = planes.shape
    total = np.zeros((2 * count // LIMB + 1, dimensions, dimensions), np.int64)
    for p in range(count):
        for a in range(dimensions):
            ones = np.bitwise_count(planes[:, a:] & planes[p, a]).sum(axis=2, dtype=np.int64)
            for q in range(count):
                total[(p + q) // LIMB, a, a:] += ones[q] << (p + q) % LIMB
    return total


def _scatter(low: np.ndarray, planes: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            for at in range(0, batch.num_rows, 16_384):
                shifted = _matrix(batch.slice(at, 16_384)) - low
                total = total + cross_products(bit_planes(np.column_stack([np.ones(len(shifted), np.int64), shifted]), planes))
        if np.any(total):
            limb, a, b = np.nonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array(limb), pa.array(a), pa.array(b), pa.array(total[limb, a, b])], ["limb", "a", "b", "n"])

    return run


@dataclass
class Whitening:
    rows: int
    sums: list[int]  # of each dimension's codes
    reach: int  # no row's ``deviation`` is larger
    directions: np.ndarray  # (dimension, component)
    variances: np.ndarray
    explained: np.ndarray

    def apply(self, codes: np.ndarray) -> np.ndarray:
        mean = np.array([s / self.rows for s in self.sums])
        return (codes - mean) @ self.directions / np.sqrt(self.variances)

    def deviations(self, codes: np.ndarray) -> pa.Array:
        """Of each row, the sum of (rows x code - sum)**2, exactly; null if it
        does not fit 64 bits."""
        fits = self.reach < 1 << 63
        away = codes.astype(np.int64 if fits else object) * self.rows - np.array(self.sums, np.int64 if fits else object)
        found = (away * away).sum(axis=1)
        return pa.array(found if fits else [x if x < 1 << 63 else None for x in found], pa.int64())


def fit_whitening(coded: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """Only sums over all rows reach the driver, a few for each two dimensions."""
    ends = coded.mapInArrow(_ranges, "d long, low long, high long").groupBy("d").agg(F.min("low").alias("low"), F.max("high").alias("high")).orderBy("d").collect()
    if not ends:
        return None
    low, planes = np.array([e["low"] for e in ends]), max(1, *(int(e["high"] - e["low"]).bit_length() for e in ends))
    found = coded.mapInArrow(_scatter(low, planes), "limb long, a long, b long, n long").groupBy("limb", "a", "b").agg(F.sum("n").alias("n")).collect()
    product = np.zeros((len(ends) + 1,) * 2, object)
    for limb, a, b, n in found:
        product[a, b] += n << LIMB * limb
        product[b, a] = product[a, b]
    rows, shifted = product[0, 0], product[0, 1:]
    centred = product[1:, 1:] * rows - shifted[:, None] * shifted[None, :]
    covariance = np.array([[c / rows**2 for c in line] for line in centred])
    variances, directions = np.linalg.eigh(covariance)
    kept = [i for i in range(len(ends) - 1, -1, -1) if variances[i] > variances[-1] * len(ends) * 1e-14][:components]
    directions = directions[:, kept] * np.sign(directions[np.abs(directions[:, kept]).argmax(axis=0), kept])
    sums = [int(s) + rows * e["low"] for s, e in zip(shifted, ends)]
    reach = sum(max(rows * e["high"] - s, s - rows * e["low"]) ** 2 for s, e in zip(sums, ends))
    return Whitening(rows, sums, reach, directions, variances[kept], variances[kept] / (int(centred.trace()) / rows**2 or 1))


def whiten(coded: DataFrame, fitted: Whitening) -> DataFrame:
    """(id, deviation, whitened) of every row of ``coded``."""
    kind = coded.schema["id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = _matrix(batch)
            whitened = fitted.apply(codes)
            ends = np.arange(len(codes) + 1, dtype=np.int32) * whitened.shape[1]
            yield pa.RecordBatch.from_arrays([batch.column("id"), fitted.deviations(codes), pa.ListArray.from_arrays(ends, whitened.ravel())], ["id", "deviation", "whitened"])

    return coded.mapInArrow(run, f"id {kind}, deviation long, whitened array<double>")


def identity_error(whitened: DataFrame, rows: int) -> float:
    """How far the covariance of the whitened vectors is from the identity."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            w = batch.column("whitened")
            w = w.flatten().to_numpy().reshape(len(w), -1)
            total = total + w.T @ w
        if np.ndim(total):
            a, b = np.indices(total.shape).reshape(2, -1)
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b), pa.array(total.ravel())], ["a", "b", "s"])

    sums = whitened.select("whitened").mapInArrow(run, "a long, b long, s double").groupBy("a", "b").agg(F.sum("s").alias("s")).collect()
    return max((abs(r["s"] / rows - (r["a"] == r["b"])) for r in sums), default=0.0)


def whitening_report(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", components: int = COMPONENTS) -> DataFrame:
    """(key, component, n, deviation, whitened, explained, identity_error): one
    row for each usable vector and component."""
    coded = vector_codes(vectors, key, vector)
    fitted = fit_whitening(coded, components)
    kind = coded.schema["id"].dataType.simpleString()
    if fitted is None or not len(fitted.variances):
        return vectors.sparkSession.createDataFrame([], f"`{key}` {kind}, component int, n long, deviation long, whitened double, explained double, identity_error double")
    whitened = whiten(coded, fitted)
    error = identity_error(whitened, fitted.rows)
    explained = F.array(*[F.lit(float(e)) for e in fitted.explained])
    return whitened.select(F.col("id").alias(key), "deviation", F.posexplode("whitened").alias("at", "whitened")).select(
        key, (F.col("at") + 1).alias("component"), F.lit(fitted.rows).cast("long").alias("n"), "deviation", "whitened", F.get(explained, F.col("at")).alias("explained"), F.lit(error).alias("identity_error")
    )
