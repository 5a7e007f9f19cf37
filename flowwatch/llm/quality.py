"""Document quality from statistics of the text.

Some twenty statistics of each whole text (length, shares of letter kinds, repeated
words and lines, and the like) are spread into random Fourier features, whose
products approximate a Gaussian kernel. Ridge scores come from the normal
equations, which every partition sums for its own rows; isotonic regression
over all fitted rows then turns them into probabilities. The texts are read
once: everything after works on the statistics.

Defined results: null and empty texts have statistics of zero and are scored
like any other; without labelled documents every score is 0.5; with labels of
one class only, every score is that label.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowwatch.llm.labels import fitting_labels, held_out

FEATURES = 200
WIDTH = 4.0  # of the Gaussian kernel, in standard deviations of the statistics
RIDGE = 1e-4
SCORE_STEPS = 500  # steps in a ridge score of 1 when calibrating
PREDICT_FROM = 0.3
STATISTICS = 21

_BYTES = np.arange(256)
_KINDS = np.stack(
    [
        (_BYTES >= 97) & (_BYTES <= 122),
        (_BYTES >= 65) & (_BYTES <= 90),
        (_BYTES >= 48) & (_BYTES <= 57),
        _BYTES == 32,
        _BYTES == 10,
        _BYTES >= 128,
        np.isin(_BYTES, list(b".,;:'\"")),
        np.isin(_BYTES, list(b"!?")),
        np.isin(_BYTES, list(b"#$%&*+<>=@^_~\\")),
        np.isin(_BYTES, list(b"|/-()[]{}")),
    ]
).astype(float)


def statistics(text: str | None) -> np.ndarray:
    """The statistics of one text, each of moderate size."""
    data = (text or "").encode("utf-8", "surrogatepass")
    if not data:
        return np.zeros(STATISTICS)
    words, lines = data.split(), data.split(b"\n")
    counts = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    kinds = _KINDS @ counts / len(data)
    share = counts[counts > 0] / len(data)
    seen = Counter(words)
    n = max(len(words), 1)
    lengths = np.fromiter(map(len, words), float, len(words)) if words else np.zeros(1)
    pairs = len(set(zip(words, words[1:]))) / max(len(words) - 1, 1)
    return np.array(
        [
            *np.sqrt(kinds),
            np.log1p(len(words)) / 4,
            min(lengths.mean(), 30) / 5,
            min(lengths.std(), 30) / 5,
            -(share * np.log2(share)).sum() / 4,
            len(seen) / np.sqrt(n) / 8,
            max(seen.values(), default=0) / n * 3,
            pairs,
            sum(map(bytes.__eq__, words, words[1:])) / n,
            len(set(lines)) / len(lines),
            np.log1p(len(words) / len(lines)) / 3,
            sum(1 for w in words if not w[-1:].isalnum() and w[-1] < 128) / n,
        ]
    )


def document_statistics(documents: DataFrame) -> DataFrame:
    """(doc_id, x) with the statistics of every document."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = np.array([statistics(t.as_py()) for t in batch.column("text")]).reshape(-1)
            lists = pa.ListArray.from_arrays(pa.array(np.arange(0, len(x) + 1, STATISTICS), pa.int32()), pa.array(x))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), lists], ["doc_id", "x"])

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(measure, "doc_id long, x array<double>")


def _matrix(lists: pa.ListArray) -> np.ndarray:
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(len(lists), -1)


class FourierRidge:
    """Ridge regression on random Fourier features of standardised rows."""

    def __init__(self, mean: np.ndarray, deviation: np.ndarray, features: int = FEATURES, width: float = WIDTH, seed: int = 5) -> None:
        random = np.random.default_rng(seed)
        self.mean, self.deviation = mean, np.where(deviation > 1e-9, deviation, 1.0)
        self.waves = random.normal(0, 1 / width, (len(mean), features))
        self.phases = random.uniform(0, 2 * np.pi, features)
        self.weights = np.zeros(features + 1)

    def spread(self, x: np.ndarray) -> np.ndarray:
        z = np.clip((x - self.mean) / self.deviation, -6, 6)
        return np.hstack([np.cos(z @ self.waves + self.phases) * np.sqrt(2 / len(self.phases)), np.ones((len(x), 1))])

    def equations(self, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        """These rows' part of the normal equations, the right side last."""
        a = self.spread(x)
        return a.T @ np.column_stack([a, y])

    def solve(self, equations: np.ndarray, rows: int, ridge: float = RIDGE) -> None:
        left = equations[:, :-1] + ridge * rows * np.eye(len(equations))
        self.weights = np.linalg.solve(left, equations[:, -1])

    def score(self, x: np.ndarray) -> np.ndarray:
        return self.spread(x) @ self.weights


def summed(arrays: DataFrame) -> np.ndarray:
    """Sum, place by place, of an array column of fixed length."""
    return np.array([r[1] for r in sorted(arrays.toDF("sums").select(F.posexplode("sums")).groupBy("pos").agg(F.sum("col")).collect())])


def fit_ridge(train: DataFrame) -> FourierRidge | None:
    """Fits on (x, label) rows; None without rows."""
    moments = summed(train.select(F.concat(F.array(F.lit(1.0)), "x", F.transform("x", lambda v: v * v))))
    if not len(moments):
        return None
    rows, (total, squares) = moments[0], np.split(moments[1:], 2)
    model = FourierRidge(total / rows, np.sqrt(np.maximum(squares / rows - (total / rows) ** 2, 0)))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0.0
        for batch in batches:
            if batch.num_rows:
                total = total + model.equations(_matrix(batch.column("x")), batch.column("label").to_numpy())
        if np.ndim(total):
            yield pa.RecordBatch.from_arrays([pa.array([total.reshape(-1).tolist()], pa.list_(pa.float64()))], ["sums"])

    size = len(model.weights)
    model.solve(summed(train.select("x", "label").mapInArrow(add, "sums array<double>")).reshape(size, size + 1), int(rows))
    return model


def isotonic_steps(scores: np.ndarray, weights: np.ndarray, positives: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rising (score, probability) points that fit the shares best: blocks in
    the wrong order are merged until none is left."""
    blocks: list[list[float]] = []
    for score, weight, positive in zip(scores, weights, positives):
        blocks.append([score * weight, weight, positive])
        while len(blocks) > 1 and blocks[-2][2] * blocks[-1][1] >= blocks[-1][2] * blocks[-2][1]:
            last = blocks.pop()
            blocks[-1] = [a + b for a, b in zip(blocks[-1], last)]
    at, weight, positive = np.array(blocks).T
    return at / weight, positive / weight


def score_quality(documents: DataFrame, labels: DataFrame, label: str = "quality", predict_from: float = PREDICT_FROM) -> DataFrame:
    """(doc_id, held_out, score, predicted) of every document."""
    measured = document_statistics(documents).checkpoint()
    train = measured.join(fitting_labels(labels, label), "doc_id")
    model = fit_ridge(train)
    points = (np.zeros(1), np.full(1, 0.5))

    def ridge_scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                scores = model.score(_matrix(batch.column("x")))
                yield pa.RecordBatch.from_arrays([batch.column("label"), pa.array(np.round(np.clip(scores, -1, 2) * SCORE_STEPS).astype(np.int64))], ["label", "step"])

    if model:
        steps = train.select("x", "label").mapInArrow(ridge_scores, "label double, step long").groupBy("step").agg(F.count("*"), F.sum("label"))
        points = isotonic_steps(*np.array(sorted(steps.collect()), float).T)  # at most 3 * SCORE_STEPS + 1 rows

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                raw = model.score(_matrix(batch.column("x"))) * SCORE_STEPS if model else np.zeros(batch.num_rows)
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(np.interp(raw, *points))], ["doc_id", "score"])

    return measured.mapInArrow(judge, "doc_id long, score double").select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= predict_from).cast("int").alias("predicted")
    )
