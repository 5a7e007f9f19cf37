"""Fill values, scaling and statistics against reference SQL; classifiers
and detectors against the laws they must keep."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from flowwatch.operators import evaluate as ev
from flowwatch.operators import models as md
from flowwatch.operators import prepare as pr
from flowwatch.plans import connections as conn
from flowwatch.plans import detection as dp
from flowwatch.plans import detection_sql as sql
from flowwatch.schema import FEATURES
from tests.oracle import assert_same, duck

CASES = [
    (dp.impute_missing, sql.IMPUTE_MISSING_SQL),
    (dp.feature_statistics, sql.FEATURE_STATISTICS_SQL),
    (dp.scale_features_standard, sql.SCALE_FEATURES_STANDARD_SQL),
    (dp.scale_features_minmax, sql.SCALE_FEATURES_MINMAX_SQL),
]


@pytest.mark.parametrize("job,reference", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf001, job, reference):
    assert_same(job(spark, sf001).collect(), duck(reference, sf001))


def test_median_fill_within_rank_error(spark, sf001):
    from flowwatch.sources.tables import read_table

    labelled = pr.labelled_connections(read_table(spark, sf001, "connections")).filter("split = 'train'").toPandas()
    for row in dp.impute_median(spark, sf001).collect():
        values = labelled[row.feature].astype(float)
        values = values[values.notna() & (values >= 0)]
        n = len(values)
        assert row.n == n
        below, at_most = (values < row.fill_value).sum(), (values <= row.fill_value).sum()
        assert below <= n / 2 + 0.001 * n and at_most >= n / 2 - 0.001 * n


def _accuracy(df):
    return df.filter(F.col("prediction") == F.col("label")).count() / df.count()


@pytest.mark.parametrize(
    "job,floor",
    [
        (conn.decision_tree_model, 0.93),
        (conn.random_forest_model, 0.93),
        (conn.logistic_regression_model, 0.90),
        (conn.gradient_boosted_trees_model, 0.93),
    ],
    ids=["tree", "forest", "logistic", "boosted"],
)
def test_classifier_laws(spark, sf001, job, floor):
    scored = job(spark, sf001)
    assert _accuracy(scored) >= floor
    assert scored.filter((F.col("prediction") == 1.0) != (F.col("p_anomaly") > 0.5)).count() == 0


def test_forest_is_the_same_however_rows_are_partitioned(spark, sf001):
    prepared = pr.prepared_table(spark, sf001)
    a = md.random_forest().fit(md.training_rows(prepared.repartition(3)))
    b = md.random_forest().fit(md.training_rows(prepared.repartition(11).orderBy(F.rand(7))))
    test = md.test_rows(prepared)
    left = md.score(a, test).select("conn_id", "p_anomaly").collect()
    right = md.score(b, test).select("conn_id", "p_anomaly").collect()
    assert sorted(left) == sorted(right)


def test_saved_forest_reloads_with_identical_predictions(spark, sf001, scratch):
    from pyspark.ml.classification import RandomForestClassificationModel

    prepared = pr.prepared_table(spark, sf001)
    model = md.trained_model(spark, sf001, "random_forest", prepared)
    model.write().overwrite().save(f"{scratch}/forest")
    again = RandomForestClassificationModel.load(f"{scratch}/forest")
    test = md.test_rows(prepared)
    assert sorted(md.score(model, test).collect()) == sorted(md.score(again, test).collect())


def test_naive_bayes_rejects_negative_features(spark):
    rows = spark.createDataFrame([(1, [1.0, -2.0], 0.0, "train")], "conn_id long, features array<double>, label double, split string")
    with pytest.raises(Exception):
        md.naive_bayes().fit(md.training_rows(rows)).transform(md.with_vector(rows)).collect()


def test_kmeans_laws(spark, sf001):
    flags = dp.kmeans_anomalies(spark, sf001)
    rates = flags.agg(
        F.avg(F.when(F.col("label") == 1.0, F.col("is_anomaly").cast("double"))).alias("dr"),
        F.avg(F.when(F.col("label") == 0.0, F.col("is_anomaly").cast("double"))).alias("fpr"),
    ).first()
    assert rates.dr > rates.fpr
    costs = dp.kmeans_cost_by_k(spark, sf001).collect()
    assert [r.k for r in sorted(costs)] == list(range(2, 9))
    assert all(0 < r.smallest_share <= 1 / r.k for r in costs)


def test_detector_laws(spark, sf001):
    outliers = dp.forest_outliers(spark, sf001).join(
        md.test_rows(pr.prepared_table(spark, sf001)).select("conn_id", "label"), "conn_id"
    )
    rates = outliers.agg(
        F.avg(F.when(F.col("label") == 1.0, F.col("is_outlier").cast("double"))).alias("dr"),
        F.avg(F.when(F.col("label") == 0.0, F.col("is_outlier").cast("double"))).alias("fpr"),
    ).first()
    assert rates.dr > rates.fpr
    misuse = dp.misuse_detection(spark, sf001)
    assert misuse.filter(F.col("attack_type") == F.col("predicted_type")).count() / misuse.count() >= 0.9
    assert misuse.filter((F.col("confidence") <= 0) | (F.col("confidence") > 1)).count() == 0
    hybrid = dp.hybrid_detection(spark, sf001)
    assert hybrid.count() == hybrid.select("conn_id").distinct().count() == outliers.count()
    normal = hybrid.filter(F.col("attack_type") == "normal")
    assert normal.filter(F.col("verdict") != "normal").count() / normal.count() <= 0.10


def test_feature_list_has_38_names():
    assert len(FEATURES) == 38 and len(set(FEATURES)) == 38


def test_cross_validation_of_another_model(spark, sf0001):
    """Five folds of a decision tree, each checked by fitting it by hand."""
    train = md.training_rows(pr.prepared_table(spark, sf0001)).persist()
    predict = lambda model, rows: model.transform(rows)
    found = {r.fold: r for r in ev.cross_validate(train, md.decision_tree().fit, predict, folds=5).collect()}
    assert sorted(found) == list(range(5)) and sum(r.eval_rows for r in found.values()) == train.count()
    model = md.decision_tree().fit(train.filter("conn_id % 5 <> 2"))
    assert found[2].correct == model.transform(train.filter("conn_id % 5 = 2")).filter("prediction = label").count()
    assert found[2].fit_rows == train.filter("conn_id % 5 <> 2").count()


def test_detectors_are_compared_on_the_same_rows(spark, sf001):
    rows = {(r.detector, r.attack_type): r for r in dp.detector_comparison_job(spark, sf001).collect()}
    detectors, types = {d for d, _ in rows}, {t for _, t in rows}
    assert detectors == {"misuse", "outlier", "hybrid", "kmeans"} and len(rows) == 4 * len(types)
    assert all(len({rows[d, t].records for d in detectors}) == 1 for t in types)
    assert {t for _, t in rows if rows["misuse", t].novel} == {"pw_guess", "file_drop"} & types
    for d in detectors:
        attacks = [rows[d, t] for t in types if t != "normal"]
        assert sum(r.flagged for r in attacks) / sum(r.records for r in attacks) > rows[d, "normal"].flagged_share
    assert all(max(rows["misuse", t].flagged, rows["outlier", t].flagged) <= rows["hybrid", t].flagged <= rows["misuse", t].flagged + rows["outlier", t].flagged for t in types)
