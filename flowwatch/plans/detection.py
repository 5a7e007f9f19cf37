"""Batch jobs for fill values, scaling, feature statistics and the anomaly
detectors. Fitted artefacts (imputers, scalers, forests, centres,
thresholds) are saved under the workspace for scoring live traffic."""

from __future__ import annotations

import json

from pyspark.ml.feature import ImputerModel, MinMaxScalerModel, StandardScalerModel
from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.ml.clustering import KMeansModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowwatch.operators import detect as dt
from flowwatch.operators import features as ft
from flowwatch.operators import models as md
from flowwatch.operators import prepare as pr
from flowwatch.sources.tables import read_table
from flowwatch.workspace import Workspace, path_exists

FOREST_TREES = 10
# Attack types left out of all training, to stand for attacks never seen before.
WITHHELD_TYPES = ("pw_guess", "file_drop")
LIVE_COLUMNS = ("conn_id", "event_time", "service", "status")


def _labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    return pr.labelled_connections(read_table(spark, data_dir, "connections"))


def fitted_imputer(spark: SparkSession, data_dir: str, strategy: str = "mean") -> ImputerModel:
    """Fill values fitted on labelled training rows, saved once."""
    train = ft.with_missing_as_null(_labelled(spark, data_dir).filter(F.col("split") == "train"))
    return md.fit_or_load(
        spark,
        Workspace(spark, data_dir).model(f"imputer_{strategy}"),
        lambda: ft.fit_imputer(train, strategy),
        ImputerModel,
    )


def saved_fill_values(spark: SparkSession, data_dir: str) -> list[float | None]:
    """The mean fill value of each feature, in order; null for a feature that
    never had a value."""
    return ft.fill_values(fitted_imputer(spark, data_dir))


def impute_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean fill value per feature, with missing counts."""
    return ft.fill_value_report(fitted_imputer(spark, data_dir, "mean"), _labelled(spark, data_dir))


def impute_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median fill value per feature, from a quantile sketch."""
    return ft.median_report(fitted_imputer(spark, data_dir, "median"), _labelled(spark, data_dir))


def impute_then_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled test rows, missing values filled with training means, scored
    by the saved forest instead of failing."""
    test = _labelled(spark, data_dir).filter(F.col("split") == "test")
    filled = ft.filled_features(fitted_imputer(spark, data_dir, "mean"), test)
    forest = md.trained_model(spark, data_dir, "random_forest", pr.prepared_table(spark, data_dir))
    return md.score(forest, filled, keep=["conn_id", "label", "imputed"])


def _scaler(spark: SparkSession, data_dir: str, kind: str):
    prepared = pr.prepared_table(spark, data_dir)
    train = md.with_vector(prepared.filter(F.col("split") == "train"))
    estimator, model_class = {
        "standard": (ft.standard_scaler, StandardScalerModel),
        "minmax": (ft.minmax_scaler, MinMaxScalerModel),
    }[kind]
    return md.fit_or_load(
        spark, Workspace(spark, data_dir).model(f"scaler_{kind}"), lambda: estimator().fit(train), model_class
    )


def scale_features_standard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable rows z-scored with the training means and deviations."""
    scaler = _scaler(spark, data_dir, "standard")
    return ft.scaled(scaler, pr.prepared_table(spark, data_dir)).select("conn_id", "split", "scaled")


def scale_features_minmax(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable rows rescaled to the training range."""
    scaler = _scaler(spark, data_dir, "minmax")
    return ft.scaled(scaler, pr.prepared_table(spark, data_dir)).select("conn_id", "split", "scaled")


def feature_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, deviation, range and zeros of each feature on train rows."""
    return ft.feature_statistics(pr.prepared_table(spark, data_dir).filter(F.col("split") == "train"))


# ----------------------------------------------------------------------------
# k-means
# ----------------------------------------------------------------------------


def _kmeans_fitting(spark: SparkSession, data_dir: str) -> DataFrame:
    prepared = pr.prepared_table(spark, data_dir)
    normal_train = prepared.filter((F.col("split") == "train") & (F.col("status") == "normal"))
    return md.stable_training_rows(ft.scaled(_scaler(spark, data_dir, "standard"), normal_train))


def kmeans_flagger(spark: SparkSession, data_dir: str):
    """The clustering detector, fitted on normal training rows and saved with
    its centres, distance threshold and small clusters: a function that adds
    cluster, distance and is_anomaly to rows with features."""
    ws = Workspace(spark, data_dir)
    params_path = ws.model("kmeans_params")
    if not path_exists(spark, params_path + "/_SUCCESS"):
        fitting = _kmeans_fitting(spark, data_dir).persist()
        try:
            model, centres, threshold, small = dt.kmeans_detector(fitting, k=3)
        finally:
            fitting.unpersist()
        model.write().overwrite().save(ws.model("kmeans"))
        params = json.dumps({"threshold": threshold, "small_clusters": small, "centres": centres})
        spark.createDataFrame([(params,)], "params string").write.mode("overwrite").json(params_path)
    model = KMeansModel.load(ws.model("kmeans"))
    params = json.loads(spark.read.json(params_path).first()["params"])
    scaler = _scaler(spark, data_dir, "standard")

    def flag(rows: DataFrame) -> DataFrame:
        flagged = dt.kmeans_flags(
            model, params["centres"], params["threshold"], params["small_clusters"], ft.scaled(scaler, rows)
        )
        return flagged.withColumn("cluster", F.col("cluster").cast("int"))

    return flag


def kmeans_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out rows far from every cluster of normal traffic, or in a very
    small cluster; labels only evaluate."""
    test = md.test_rows(pr.prepared_table(spark, data_dir))
    return kmeans_flagger(spark, data_dir)(test).select("conn_id", "label", "cluster", "distance", "is_anomaly")


def live_kmeans(spark: SparkSession, data_dir: str):
    """The clustering detector for live records."""
    flag = kmeans_flagger(spark, data_dir)
    return lambda records: flag(records).select(*LIVE_COLUMNS, "cluster", "distance", "is_anomaly")


def live_outliers(spark: SparkSession, data_dir: str):
    """The forest outlier detector for live records."""
    detect = outlier_detector(spark, data_dir)

    def judge(records: DataFrame) -> DataFrame:
        found = detect(records.select("conn_id", "service", "features")).drop("service")
        return records.select(*LIVE_COLUMNS).join(found, "conn_id")

    return judge


def kmeans_cost_by_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clustering cost and smallest cluster share for k = 2 .. 8."""
    fitting = _kmeans_fitting(spark, data_dir).persist()
    try:
        rows = []
        for k in range(2, 9):
            summary = dt.kmeans(k).fit(fitting).summary
            sizes = summary.clusterSizes
            rows.append((k, float(summary.trainingCost), min(sizes) / float(sum(sizes))))
    finally:
        fitting.unpersist()
    return spark.createDataFrame(rows, "k int, cost double, smallest_share double")


# ----------------------------------------------------------------------------
# Forest proximity outliers, misuse detection, hybrid
# ----------------------------------------------------------------------------


def _write_once(spark: SparkSession, path: str, build) -> DataFrame:
    """Writes a fitted artefact the first time it is needed and reads it
    back ever after, so DataFrames already reading it stay valid."""
    if not path_exists(spark, path + "/_SUCCESS"):
        build().write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def _normal_train(prepared: DataFrame) -> DataFrame:
    return prepared.filter((F.col("split") == "train") & (F.col("status") == "normal"))


def outlier_detector(spark: SparkSession, data_dir: str, exclude=()):
    """The forest outlier detector, fitted on normal training rows and saved:
    a function from (conn_id, service, features) rows to their score (null for
    an unseen service) and is_outlier. Rows whose attack type is in
    ``exclude`` are kept out of all fitting, however they are labelled."""
    ws = Workspace(spark, data_dir)
    part = "service_forest_partial" if exclude else "service_forest"
    normal = _normal_train(pr.prepared_table(spark, data_dir))
    if exclude:
        normal = normal.filter(F.col("attack_type").isNull() | ~F.col("attack_type").isin(*exclude))
    model = md.fit_or_load(
        spark,
        ws.model(part),
        lambda: dt.fit_service_forest(normal, FOREST_TREES),
        RandomForestClassificationModel,
    )
    model.setLeafCol("leaf_vec")
    sizes = _write_once(
        spark, ws.table(f"{part}_sizes"), lambda: normal.groupBy("service").agg(F.count(F.lit(1)).alias("n_s"))
    )
    counts = _write_once(
        spark, ws.table(f"{part}_leaf_pairs"), lambda: dt.proximity_counts(model, normal, FOREST_TREES)
    )
    train_raw = _write_once(
        spark,
        ws.table(f"{part}_train_raw"),
        lambda: dt.raw_outlier_scores(model, counts, sizes, normal, FOREST_TREES),
    )
    norms = _write_once(spark, ws.model(f"{part}_norms"), lambda: dt.normalise_by_service(train_raw))
    threshold_table = _write_once(
        spark,
        ws.model(f"{part}_threshold"),
        lambda: dt.standardised(train_raw, norms).agg(
            F.percentile_approx("score", 0.95, 10_000).cast("double").alias("threshold")
        ),
    )
    threshold = threshold_table.first()[0]

    def detect(rows: DataFrame) -> DataFrame:
        scored = dt.standardised(dt.raw_outlier_scores(model, counts, sizes, rows, FOREST_TREES), norms)
        return scored.select(
            "conn_id",
            "service",
            "score",
            (F.col("score").isNull() | (F.col("score") > F.lit(float(threshold)))).alias("is_outlier"),
        )

    return detect


def outlier_scores(spark: SparkSession, data_dir: str, exclude=()) -> DataFrame:
    """The forest outlier detector over held-out rows."""
    test = md.test_rows(pr.prepared_table(spark, data_dir)).select("conn_id", "service", "features")
    return outlier_detector(spark, data_dir, exclude)(test)


def forest_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each held-out connection departs from its service's pattern."""
    return outlier_scores(spark, data_dir)


def _misuse_model(spark: SparkSession, data_dir: str, name: str, exclude=()) -> PipelineModel:
    prepared = pr.prepared_table(spark, data_dir)
    train = prepared.filter((F.col("split") == "train") & F.col("attack_type").isNotNull())
    if exclude:
        train = train.filter(~F.col("attack_type").isin(*exclude))
    return md.fit_or_load(
        spark, Workspace(spark, data_dir).model(name), lambda: dt.fit_misuse_model(train), PipelineModel
    )


def live_hybrid(spark: SparkSession, data_dir: str):
    """Hybrid detection for live records, with the saved models: known attacks are
    named, and what looks normal goes to the outlier detector."""
    misuse = _misuse_model(spark, data_dir, "misuse_forest")
    detect = outlier_detector(spark, data_dir)

    def judge(records: DataFrame) -> DataFrame:
        typed = dt.misuse_predictions(misuse, records).select(*LIVE_COLUMNS, "filled", "predicted_type")
        outliers = detect(records.select("conn_id", "service", "features")).select("conn_id", "is_outlier")
        return typed.join(outliers, "conn_id").select(*LIVE_COLUMNS, "filled", *_verdict())

    return judge


def misuse_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """The known attack type each held-out record matches, with confidence."""
    model = _misuse_model(spark, data_dir, "misuse_forest")
    test = md.test_rows(pr.prepared_table(spark, data_dir)).filter(F.col("attack_type").isNotNull())
    return dt.misuse_predictions(model, test).select(
        "conn_id", "attack_type", "predicted_type", "confidence", "category"
    )


def detector_comparison_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """What share of each attack type, known or withheld from training, the
    misuse model, the outlier detector, both together and the clusters flag among
    the same held-out rows; for normal rows, the share of false alarms."""
    hybrid = hybrid_detection(spark, data_dir).filter(F.col("attack_type").isNotNull())
    outliers = outlier_scores(spark, data_dir, exclude=WITHHELD_TYPES).select("conn_id", "is_outlier")
    clusters = kmeans_anomalies(spark, data_dir).select("conn_id", "is_anomaly")
    flags = {"misuse": F.col("verdict") == "known_attack", "outlier": F.col("is_outlier"), "hybrid": F.col("verdict") != "normal", "kmeans": F.col("is_anomaly")}
    each = F.explode(F.array(*[F.struct(F.lit(name).alias("detector"), flag.alias("flag")) for name, flag in flags.items()])).alias("d")
    return (
        hybrid.join(outliers, "conn_id")
        .join(clusters, "conn_id")
        .select("attack_type", each)
        .groupBy("d.detector", "attack_type", F.col("attack_type").isin(*WITHHELD_TYPES).alias("novel"))
        .agg(F.count("*").alias("records"), F.count_if("d.flag").alias("flagged"))
        .withColumn("flagged_share", F.col("flagged") / F.col("records"))
    )


def hybrid_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Misuse detection first (trained without the withheld attack types);
    rows it passes as normal go to the forest outlier detector. Every
    held-out row gets one verdict: known_attack, novel or normal."""
    model = _misuse_model(spark, data_dir, "misuse_forest_partial", exclude=WITHHELD_TYPES)
    test = md.test_rows(pr.prepared_table(spark, data_dir))
    typed = dt.misuse_predictions(model, test).select("conn_id", "attack_type", "predicted_type")
    outliers = outlier_scores(spark, data_dir, exclude=WITHHELD_TYPES).select("conn_id", "is_outlier")
    return typed.join(outliers, "conn_id", "left").select("conn_id", "attack_type", *_verdict())


def _verdict() -> list[Column]:
    """verdict and predicted_type, from the misuse model's type and the outlier
    detector's flag."""
    known = F.col("predicted_type") != "normal"
    novel = F.coalesce(F.col("is_outlier"), F.lit(True))
    return [
        F.when(known, "known_attack").when(novel, "novel").otherwise("normal").alias("verdict"),
        F.when(known, F.col("predicted_type")).alias("predicted_type"),
    ]
