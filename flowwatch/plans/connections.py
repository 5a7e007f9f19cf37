"""Batch jobs over the labelled connection records.

Each function takes a Spark session and the folder holding the input tables
and returns a DataFrame; nothing is collected. Jobs that train share the
prepared table and the saved models of the workspace, so a model is fitted
once per input folder and every later job loads it.
"""

from __future__ import annotations

from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowwatch.functions.columns import safe_ratio
from flowwatch.operators import evaluate as ev
from flowwatch.operators import models as md
from flowwatch.operators import prepare as pr
from flowwatch.schema import FEATURES
from flowwatch.sources.tables import csv_profile, csv_scan, read_table, with_profile_types
from flowwatch.workspace import Workspace, checkpoint_root

# The classifiers of the batch comparison, in report order.
COMPARED_MODELS = ("decision_tree", "random_forest", "naive_bayes", "logistic_regression")
ALL_MODELS = COMPARED_MODELS + ("gradient_boosted_trees",)


def _connections(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "connections")


# ----------------------------------------------------------------------------
# Preparation
# ----------------------------------------------------------------------------


def prepared_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable labelled records as model input: features, label and split."""
    return pr.prepared_training_set(pr.prepared_table(spark, data_dir))


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each usable record's split, a pure function of its key (30% test)."""
    return pr.train_test_split(pr.prepared_table(spark, data_dir))


def split_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable rows per split and class."""
    return pr.split_counts(pr.prepared_table(spark, data_dir))


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each attack type's share of the training and the test split."""
    return pr.class_balance(pr.prepared_table(spark, data_dir))


def training_set_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judges every record: normalised label, copies, and why it is unusable."""
    return pr.validate_training_set(spark, data_dir)


def export_schema():
    from pyspark.sql.types import DoubleType, StringType, StructField, StructType

    return StructType([StructField(c, DoubleType()) for c in FEATURES] + [StructField("status", StringType())])


def training_csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reads back the headed CSV export of usable records (38 features, then
    status) with a fixed schema; a file whose header names other columns, or
    the same ones in another order, fails instead of binding by position."""
    return csv_scan(spark, _training_export(spark, data_dir), export_schema())


def _training_export(spark: SparkSession, data_dir: str) -> str:
    ws = Workspace(spark, data_dir)
    export = ws.path("exports", "training_csv")
    if not ws.exists(export + "/_SUCCESS"):
        pr.validate_training_set(spark, data_dir)
    return export


def training_csv_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the cells of the CSV export of usable records are: each column's type,
    rows and distinct values, found without a given schema."""
    return csv_profile(_exported_cells(spark, data_dir))


def inferred_training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The CSV export with the types found in its cells."""
    cells = _exported_cells(spark, data_dir)
    return with_profile_types(cells, csv_profile(cells))


def _exported_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    export = _training_export(spark, data_dir)
    return spark.read.option("header", True).csv(export)


def label_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency-ordered numbering of the stored status spellings."""
    return pr.label_index(_connections(spark, data_dir))


def service_anomaly_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of anomalous labelled connections per service."""
    return pr.service_anomaly_rates(_connections(spark, data_dir))


def attack_type_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records and mean traffic features per attack type."""
    return pr.attack_type_profile(_connections(spark, data_dir))


def duplicate_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated records per source table and sensor."""
    return pr.duplicate_audit(_connections(spark, data_dir), read_table(spark, data_dir, "packets"))


# ----------------------------------------------------------------------------
# Models
# ----------------------------------------------------------------------------


def _scored_test(spark: SparkSession, data_dir: str, name: str, keep=None) -> DataFrame:
    prepared = pr.prepared_table(spark, data_dir)
    model = md.trained_model(spark, data_dir, name, prepared)
    return md.score(model, md.test_rows(prepared), keep)


def naive_bayes_predictions(spark: SparkSession, data_dir: str, keep=None) -> DataFrame:
    """Held-out rows scored by the saved Naive Bayes model, with log odds."""
    prepared = pr.prepared_table(spark, data_dir)
    model = md.trained_model(spark, data_dir, "naive_bayes", prepared)
    return md.score_naive_bayes(model, md.test_rows(prepared), keep)


def naive_bayes_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Multinomial Naive Bayes (smoothing 1) fitted on train, scoring test."""
    return naive_bayes_predictions(spark, data_dir).select("conn_id", "label", "log_odds", "prediction")


def decision_tree_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """One depth-5 Gini tree fitted on train, scoring test."""
    return _scored_test(spark, data_dir, "decision_tree")


def random_forest_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 10-tree depth-5 forest fitted on train, scoring test."""
    return _scored_test(spark, data_dir, "random_forest")


def logistic_regression_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """L2-regularised logistic regression fitted on train, scoring test."""
    return _scored_test(spark, data_dir, "logistic_regression")


def gradient_boosted_trees_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """20 boosting rounds of depth-5 trees fitted on train, scoring test."""
    return _scored_test(spark, data_dir, "gradient_boosted_trees")


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much the saved forest relies on each feature, from its trees' splits."""
    md.trained_model(spark, data_dir, "random_forest", pr.prepared_table(spark, data_dir))
    return md.split_weights(spark.read.parquet(Workspace(spark, data_dir).model("random_forest") + "/data"), FEATURES)


def _score_all(spark: SparkSession, data_dir: str, names) -> DataFrame:
    """Scores the test rows with several saved models in one scan: each
    model writes its own prediction column, then the rows are unpivoted to
    (model, label, prediction)."""
    prepared = pr.prepared_table(spark, data_dir)
    df = md.with_vector(md.test_rows(prepared)).select("conn_id", "label", md.VECTOR)
    models = md.trained_models(spark, data_dir, names, prepared)
    for name in names:
        model = models[name]
        model.setPredictionCol(f"pred_{name}")
        model.setRawPredictionCol(f"raw_{name}")
        if hasattr(model, "setProbabilityCol"):
            model.setProbabilityCol(f"prob_{name}")
        df = model.transform(df)
    pairs = ", ".join(f"'{n}', pred_{n}" for n in names)
    return df.select(
        "conn_id", "label", F.expr(f"stack({len(names)}, {pairs}) AS (model, prediction)")
    )


def classifier_comparison_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The batch job: prepare, hold out 30%, fit four classifiers (saved for
    the scoring jobs) and report each one's accuracy on the same rows."""
    scored = _score_all(spark, data_dir, COMPARED_MODELS)
    return (
        scored.groupBy("model")
        .agg(
            F.count(F.lit(1)).alias("test_rows"),
            F.count(F.when(F.col("prediction") == F.col("label"), 1)).alias("correct"),
        )
        .withColumn("accuracy", safe_ratio(F.col("correct"), F.col("test_rows")))
        .withColumn("error", F.lit(1.0) - F.col("accuracy"))
    )


def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """All five classifiers on one held-out split: confusion counts,
    accuracy, and precision, recall and F1 for the anomaly class."""
    scored = _score_all(spark, data_dir, ALL_MODELS)
    return ev.anomaly_class_metrics(scored, "model").select(
        "model", "test_rows", "tp", "fp", "fn", "tn", "accuracy", "precision", "recall", "f1"
    )


def tree_model_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion counts of the tree and the forest, all four cells per
    model. The per-model printouts (sorted summary, crosstab with rows =
    predicted, confusion matrix with rows = actual, accuracy and error) are
    written as report tables from the same scoring pass."""
    scored = _score_all(spark, data_dir, ("decision_tree", "random_forest")).persist()
    try:
        ws = Workspace(spark, data_dir)
        for name in ("decision_tree", "random_forest"):
            rows = scored.filter(F.col("model") == name)
            reports = {
                "summary": ev.prediction_summary(rows),
                "crosstab": ev.prediction_crosstab(rows),
                "confusion": ev.confusion_matrix(rows),
                "accuracy": ev.accuracy_error(rows),
            }
            for kind, report in reports.items():
                report.coalesce(1).write.mode("overwrite").parquet(ws.table(f"reports/{name}/{kind}"))
        return _materialise(spark, data_dir, "tree_model_reports", ev.confusion_long(scored, "model"))
    finally:
        scored.unpersist()


def tune_forest_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three-fold cross-validation of the forest over tree counts and depths
    on the training split only; the best setting is refitted and saved."""
    prepared = pr.prepared_table(spark, data_dir)
    train = md.training_rows(prepared).withColumn("fold", (F.col("conn_id") % 3).cast("int"))
    rf = md.random_forest()
    grid = (
        ParamGridBuilder().addGrid(rf.numTrees, [10, 20]).addGrid(rf.maxDepth, [5, 10]).build()
    )
    # The grid is ordered by trees, then depth, so the first best point wins
    # ties the way the report wants: fewer trees, then smaller depth.
    grid = sorted(grid, key=lambda m: (m[rf.numTrees], m[rf.maxDepth]))
    evaluator = MulticlassClassificationEvaluator(
        labelCol="label", predictionCol="prediction", metricName="f1"
    )
    cv = CrossValidator(
        estimator=rf,
        estimatorParamMaps=grid,
        evaluator=evaluator,
        foldCol="fold",
        parallelism=4,
        seed=md.SEED,
    )
    train = train.persist()
    try:
        fitted = cv.fit(train)
    finally:
        train.unpersist()
    fitted.bestModel.write().overwrite().save(Workspace(spark, data_dir).model("random_forest_tuned"))
    scores = [float(x) for x in fitted.avgMetrics]
    best = max(range(len(scores)), key=lambda i: (scores[i], -i))
    rows = [
        (int(m[rf.numTrees]), int(m[rf.maxDepth]), scores[i], i == best) for i, m in enumerate(grid)
    ]
    return spark.createDataFrame(rows, "num_trees int, max_depth int, mean_f1 double, best boolean")


# ----------------------------------------------------------------------------
# Reports over the Naive Bayes predictions
# ----------------------------------------------------------------------------


def outcome_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each observed (label, prediction) pair and its count."""
    return ev.outcome_counts(naive_bayes_predictions(spark, data_dir))


def prediction_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts by prediction and label, sorted, with the actual class name."""
    return ev.prediction_summary(naive_bayes_predictions(spark, data_dir))


def prediction_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows = predicted class, columns = actual class, zero-filled."""
    return ev.prediction_crosstab(naive_bayes_predictions(spark, data_dir))


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows = actual class, columns = predicted class, zero-filled."""
    return ev.confusion_matrix(naive_bayes_predictions(spark, data_dir))


def accuracy_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out accuracy and error, unrounded."""
    return ev.accuracy_error(naive_bayes_predictions(spark, data_dir))


def precision_recall_f1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per class and weighted precision, recall and F1."""
    return ev.precision_recall_f1(naive_bayes_predictions(spark, data_dir))


def detection_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detection and false-positive rates, anomaly positive."""
    return ev.detection_rates(naive_bayes_predictions(spark, data_dir))


def prediction_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five held-out predictions with the smallest keys. ``limit`` after
    ``orderBy`` becomes a top-k on each partition, so only five rows per
    partition ever move."""
    return (
        naive_bayes_predictions(spark, data_dir)
        .select("conn_id", "label", "prediction", "log_odds")
        .orderBy("conn_id")
        .limit(5)
    )


def per_service_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion counts and accuracy per service."""
    p = naive_bayes_predictions(spark, data_dir, keep=["conn_id", "label", "service"])
    return ev.per_group_confusion(p, "service").select(
        "service", "tp", "fp", "fn", "tn", "test_rows", "accuracy"
    )


def detection_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detection against false alarms for thresholds 0.1 .. 0.9 on the Naive
    Bayes anomaly probability 1 / (1 + exp(-log_odds))."""
    p = naive_bayes_predictions(spark, data_dir).withColumn(
        "p", F.lit(1.0) / (F.lit(1.0) + F.exp(-F.col("log_odds")))
    )
    return ev.threshold_sweep(p, "p")


def cross_validate_naive_bayes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three folds of the training split (conn_id % 3): Naive Bayes refitted
    without each fold, then scored on it. Test rows are never read."""
    train = md.training_rows(pr.prepared_table(spark, data_dir)).persist()
    try:
        found = ev.cross_validate(train, md.naive_bayes().fit, md.naive_bayes_classes)
        return _materialise(spark, data_dir, "cross_validate_naive_bayes", found)
    finally:
        train.unpersist()


def _materialise(spark: SparkSession, data_dir: str, name: str, df: DataFrame) -> DataFrame:
    """Writes a small result as a table and reads it back, cutting lineage so
    that cached inputs can be released."""
    path = Workspace(spark, data_dir).table(f"results/{name}")
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def status_confusion(spark: SparkSession, rows: DataFrame, estimator_name: str) -> DataFrame:
    """Fits the named classifier on rows whose ``split`` is train and counts
    actual status against predicted class over the test rows, all four
    combinations present. ``rows`` carries conn_id, features, label, split;
    rows with a null or NaN feature cannot be scored and are set aside.

    The rows are computed once and kept: fitting reads them several times, and a
    filter on the features would otherwise compute each feature again."""
    checkpoint_root(spark)
    rows = rows.checkpoint()
    rows = rows.filter(F.forall("features", lambda x: x.isNotNull() & ~F.isnan(x)))
    fitted = md.ESTIMATORS[estimator_name]().fit(md.training_rows(rows))
    scored = md.score(fitted, md.test_rows(rows))
    return ev.confusion_long(scored).select(
        F.col("actual").alias("status"), "predicted", "n"
    )
