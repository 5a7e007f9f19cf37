"""Evaluation reports over predictions.

Every report here is derived from at most one pass over the predictions: a
global aggregate of conditional counts (combined map-side, so one row leaves
each partition) that is then unpacked into rows with ``stack``. Empty
combinations come out as zero without any join, and no prediction ever
travels to the driver.
"""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowwatch.functions.columns import class_name, safe_ratio
from flowwatch.schema import CLASS_NAMES


def _cell(label: float, prediction: float) -> Column:
    return F.count(
        F.when((F.col("label") == label) & (F.col("prediction") == prediction), 1)
    )


def outcome_cells(predictions: DataFrame, *group: str) -> DataFrame:
    """tp, fp, fn, tn (anomaly positive) per group, in one aggregate."""
    aggs = [
        _cell(1.0, 1.0).alias("tp"),
        _cell(0.0, 1.0).alias("fp"),
        _cell(1.0, 0.0).alias("fn"),
        _cell(0.0, 0.0).alias("tn"),
    ]
    return predictions.groupBy(*group).agg(*aggs) if group else predictions.agg(*aggs)


def outcome_counts(predictions: DataFrame) -> DataFrame:
    """One row per observed (label, prediction) pair; absent pairs have no row."""
    return predictions.groupBy("label", "prediction").agg(F.count(F.lit(1)).alias("n"))


def prediction_summary(predictions: DataFrame) -> DataFrame:
    """Counts by prediction and label, sorted by both, with the actual class name."""
    return (
        outcome_counts(predictions)
        .select("prediction", "label", "n", class_name(F.col("label")).alias("status"))
        .orderBy("prediction", "label")
    )


def confusion_matrix(predictions: DataFrame) -> DataFrame:
    """Rows are actual classes, columns predicted classes, zero-filled."""
    return outcome_cells(predictions).select(
        F.expr(
            f"stack(2, '{CLASS_NAMES[0]}', tn, fp, '{CLASS_NAMES[1]}', fn, tp)"
            " AS (actual, predicted_normal, predicted_anomaly)"
        )
    )


def prediction_crosstab(predictions: DataFrame) -> DataFrame:
    """Rows are predicted classes, columns actual classes: the transpose of
    the confusion matrix."""
    return outcome_cells(predictions).select(
        F.expr(
            f"stack(2, '{CLASS_NAMES[0]}', tn, fn, '{CLASS_NAMES[1]}', fp, tp)"
            " AS (predicted, actual_normal, actual_anomaly)"
        )
    )


def accuracy_error(predictions: DataFrame) -> DataFrame:
    """Share of rows predicted correctly and its complement, unrounded; both
    null when there are no rows."""
    return (
        predictions.agg(
            F.count(F.lit(1)).alias("test_rows"),
            F.count(F.when(F.col("prediction") == F.col("label"), 1)).alias("correct"),
        )
        .withColumn("accuracy", safe_ratio(F.col("correct"), F.col("test_rows")))
        .withColumn("error", F.lit(1.0) - F.col("accuracy"))
    )


def cross_validate(train: DataFrame, fit, predict, folds: int = 3) -> DataFrame:
    """(fold, fit_rows, eval_rows, correct, accuracy) of any classifier. Rows are
    parted by ``conn_id % folds``; ``fit`` gets the rows outside a fold and
    returns a model, and ``predict(model, rows)`` adds a ``prediction``."""
    rows = train.withColumn("fold", (F.col("conn_id") % folds).cast("int"))
    parts = [predict(fit(rows.filter(F.col("fold") != k)), rows.filter(F.col("fold") == k)).agg(
        F.lit(k).alias("fold"), F.count("*").alias("eval_rows"), F.count_if(F.col("prediction") == F.col("label")).alias("correct")
    ) for k in range(folds)]
    total = train.count()
    return functools.reduce(DataFrame.union, parts).select(
        "fold", (F.lit(total) - F.col("eval_rows")).alias("fit_rows"), "eval_rows", "correct", safe_ratio(F.col("correct"), F.col("eval_rows")).alias("accuracy")
    )


def detection_rates(predictions: DataFrame, *group: str) -> DataFrame:
    """Detection rate tp / (tp + fn) and false-positive rate fp / (fp + tn)."""
    return (
        outcome_cells(predictions, *group)
        .withColumn("detection_rate", safe_ratio(F.col("tp"), F.col("tp") + F.col("fn")))
        .withColumn("false_positive_rate", safe_ratio(F.col("fp"), F.col("fp") + F.col("tn")))
    )


def _zero_if_null(c: Column) -> Column:
    return F.coalesce(c, F.lit(0.0))


def _f1(p: Column, r: Column) -> Column:
    return F.when(p + r == 0, F.lit(0.0)).otherwise(2 * p * r / (p + r))


def precision_recall_f1(predictions: DataFrame) -> DataFrame:
    """Per class and support-weighted precision, recall and F1."""
    cells = outcome_cells(predictions)
    tp, fp, fn, tn = (F.col(c) for c in ("tp", "fp", "fn", "tn"))
    p1 = _zero_if_null(safe_ratio(tp, tp + fp))
    r1 = _zero_if_null(safe_ratio(tp, tp + fn))
    p0 = _zero_if_null(safe_ratio(tn, tn + fn))
    r0 = _zero_if_null(safe_ratio(tn, tn + fp))
    s0 = tn + fp
    s1 = tp + fn
    total = s0 + s1
    metrics = cells.select(
        p0.alias("p0"), r0.alias("r0"), _f1(p0, r0).alias("f0"), s0.alias("s0"),
        p1.alias("p1"), r1.alias("r1"), _f1(p1, r1).alias("f1_"), s1.alias("s1"),
        total.alias("total"),
    )
    def w(a: str, b: str) -> Column:
        weighted = F.col(a) * F.col("s0") + F.col(b) * F.col("s1")
        return _zero_if_null(safe_ratio(weighted, F.col("total")))

    metrics = metrics.select(
        "*", w("p0", "p1").alias("pw"), w("r0", "r1").alias("rw"), w("f0", "f1_").alias("fw")
    )
    return metrics.select(
        F.expr(
            f"stack(3, '{CLASS_NAMES[0]}', p0, r0, f0, s0, '{CLASS_NAMES[1]}', p1, r1, f1_, s1,"
            " 'weighted', pw, rw, fw, total) AS (class, precision, recall, f1, support)"
        )
    )


def anomaly_class_metrics(predictions: DataFrame, *group: str) -> DataFrame:
    """tp, fp, fn, tn with accuracy, precision, recall and F1 for the anomaly class."""
    tp, fp, fn, tn = (F.col(c) for c in ("tp", "fp", "fn", "tn"))
    precision = _zero_if_null(safe_ratio(tp, tp + fp))
    recall = safe_ratio(tp, tp + fn)
    return (
        outcome_cells(predictions, *group)
        .withColumn("test_rows", tp + fp + fn + tn)
        .withColumn("accuracy", safe_ratio(tp + tn, F.col("test_rows")))
        .withColumn("precision", precision)
        .withColumn("recall", recall)
        .withColumn("f1", _f1(F.col("precision"), _zero_if_null(F.col("recall"))))
    )


def per_group_confusion(predictions: DataFrame, group: str) -> DataFrame:
    """Confusion counts and accuracy per value of a column."""
    tp, fp, fn, tn = (F.col(c) for c in ("tp", "fp", "fn", "tn"))
    return (
        outcome_cells(predictions, group)
        .withColumn("test_rows", tp + fp + fn + tn)
        .withColumn("accuracy", safe_ratio(tp + tn, F.col("test_rows")))
    )


SWEEP_THRESHOLDS = tuple(round(k / 10, 1) for k in range(1, 10))


def threshold_sweep(scored: DataFrame, p_col: str = "p", thresholds=SWEEP_THRESHOLDS) -> DataFrame:
    """Flagged rows, hits and false alarms for each threshold on a score.

    All thresholds are counted in the same single pass over the rows."""
    p, label = F.col(p_col), F.col("label")
    aggs = [F.count(F.when(label == 1.0, 1)).alias("anomalies"), F.count(F.when(label == 0.0, 1)).alias("normals")]
    for i, h in enumerate(thresholds):
        aggs += [
            F.count(F.when(p >= h, 1)).alias(f"flagged_{i}"),
            F.count(F.when((p >= h) & (label == 1.0), 1)).alias(f"tp_{i}"),
            F.count(F.when((p >= h) & (label == 0.0), 1)).alias(f"fp_{i}"),
        ]
    rows = ", ".join(
        f"CAST({h!r} AS DOUBLE), flagged_{i}, tp_{i}, fp_{i}" for i, h in enumerate(thresholds)
    )
    return (
        scored.agg(*aggs)
        .select("anomalies", "normals", F.expr(f"stack({len(thresholds)}, {rows}) AS (threshold, flagged, tp, fp)"))
        .select(
            "threshold",
            "flagged",
            "tp",
            "fp",
            safe_ratio(F.col("tp"), F.col("anomalies")).alias("detection_rate"),
            safe_ratio(F.col("fp"), F.col("normals")).alias("false_positive_rate"),
        )
    )


def confusion_long(predictions: DataFrame, *group: str) -> DataFrame:
    """Counts per actual and predicted class name, all four combinations."""
    return outcome_cells(predictions, *group).select(
        *group,
        F.expr(
            f"stack(4, '{CLASS_NAMES[0]}', '{CLASS_NAMES[0]}', tn, '{CLASS_NAMES[0]}', '{CLASS_NAMES[1]}', fp,"
            f" '{CLASS_NAMES[1]}', '{CLASS_NAMES[0]}', fn, '{CLASS_NAMES[1]}', '{CLASS_NAMES[1]}', tp)"
            " AS (actual, predicted, n)"
        ),
    )
