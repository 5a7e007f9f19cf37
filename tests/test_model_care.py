"""Looking into the forest, refreshing it, and training from untyped CSV."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from flowwatch.functions.columns import features_array, label_of
from flowwatch.operators import models as md
from flowwatch.operators import prepare as pr
from flowwatch.plans import connections, feed
from flowwatch.schema import FEATURES
from flowwatch.sources.tables import csv_profile


def test_weights_of_a_small_tree(spark):
    """Made-up nodes. The root parts 8 rows by the second feature and gains 0.5,
    its left child 4 rows by the first and gains 0.25: 4 and 1 of 5."""
    split = lambda at: (at, [0.5], -1)
    nodes = [(0, (0, 0.5, [4.0, 4.0], 0.5, 1, 4, split(1))), (0, (1, 0.25, [3.0, 1.0], 0.25, 2, 3, split(0)))]
    nodes += [(0, (i, 0.0, [2.0, 0.0], -1.0, -1, -1, (-1, [], -1))) for i in (2, 3, 4)]
    kind = "treeID int, nodeData struct<id int, impurity double, impurityStats array<double>, gain double, leftChild int, rightChild int, split struct<featureIndex int, leftCategoriesOrThreshold array<double>, numCategories int>>"
    found = md.split_weights(spark.createDataFrame(nodes, kind), ("a", "b", "c")).orderBy("position").collect()
    assert [tuple(r) for r in found] == [("a", 1, pytest.approx(0.2), 2), ("b", 2, pytest.approx(0.8), 1), ("c", 3, 0.0, 3)]
    leaves = md.split_weights(spark.createDataFrame(nodes[2:], kind), ("a", "b")).collect()
    assert [(r.importance, r.importance_rank) for r in leaves] == [(0.0, 1), (0.0, 2)]


def test_forest_weights_agree_with_the_model(spark, sf0001):
    found = {r.position: r.importance for r in connections.feature_importance(spark, sf0001).collect()}
    expected = feed.saved_forest(spark, sf0001).featureImportances.toArray()
    assert [found[i + 1] for i in range(len(FEATURES))] == pytest.approx(expected.tolist())


def test_the_better_forest_is_chosen(spark, sf0001):
    rows = {(r.model, r.test_set): r for r in feed.model_refresh_job(spark, sf0001).collect()}
    assert len(rows) == 4 and all(rows["current", s].test_rows == rows["refreshed", s].test_rows for s in ("records", "live"))
    total = {m: sum(rows[m, s].correct for s in ("records", "live")) for m in ("current", "refreshed")}
    best = "refreshed" if total["refreshed"] > total["current"] else "current"
    assert {m for (m, _), r in rows.items() if r.chosen} == {best}
    scored = connections.random_forest_model(spark, sf0001)
    assert rows["current", "records"].correct == scored.filter("prediction = label").count()
    current = feed.saved_forest(spark, sf0001).toDebugString.split("\n", 1)[1]
    assert (feed.chosen_forest(spark, sf0001).toDebugString.split("\n", 1)[1] == current) == (best == "current")


def test_types_are_found_in_the_cells(spark):
    rows = [("1", "3000000000", "1", "1", "x"), ("-7", "2", "0.5", "", "2"), ("1", "2", "1e3", "3", None)]
    found = csv_profile(spark.createDataFrame(rows, "a string, b string, `c.d` string, e string, f string")).orderBy("position").collect()
    assert [tuple(r) for r in found] == [(1, "a", "int", 3, 2), (2, "b", "bigint", 3, 2), (3, "c.d", "double", 3, 3), (4, "e", "string", 3, 3), (5, "f", "string", 3, 2)]
    empty = csv_profile(spark.createDataFrame([], "a string, b string")).collect()
    assert {tuple(r)[2:] for r in empty} == {("string", 0, 0)} and len(empty) == 2


def test_untyped_csv_trains_a_model(spark, sf0001):
    profile = {r.column: r for r in connections.training_csv_schema(spark, sf0001).collect()}
    usable = pr.prepared_table(spark, sf0001)
    assert list(sorted(profile, key=lambda c: profile[c].position)) == [*FEATURES, "status"] and {r.records for r in profile.values()} == {usable.count()}
    assert all(profile[c].type == ("double" if c.endswith("_rate") else "int") for c in FEATURES if c not in ("src_bytes", "dst_bytes"))
    assert profile["count"].distinct_values == usable.select(F.col("features")[FEATURES.index("count")]).distinct().count()
    rows = connections.inferred_training_rows(spark, sf0001).select(features_array().alias("features"), label_of(F.col("status")).alias("label"))
    model = md.decision_tree().fit(md.with_vector(rows))
    assert md.score(model, rows, keep=["label"]).agg(F.avg((F.col("prediction") == F.col("label")).cast("int"))).first()[0] > 0.9


def test_derived_features_are_computed_once(spark, capsys):
    """Neither fitting nor the counts go back to what the features are made from."""
    digit = F.expr("cast(conv(substr(md5(cast(id as string)), 1, 4), 16, 10) as double)")
    kinds = F.when(F.col("id") % 2 == 0, 1.0).otherwise(0.0).alias("label")
    rows = spark.range(200).select(F.col("id").alias("conn_id"), F.array(digit, digit + 1).alias("features"), kinds, F.when(F.col("id") % 5 > 0, "train").otherwise("test").alias("split"))
    found = connections.status_confusion(spark, rows, "naive_bayes")
    assert sum(r.n for r in found.collect()) == 40
    found.explain(True)
    assert "md5" not in capsys.readouterr().out
