"""Jobs over tables that grow, arrive late or hold edge cases."""

from __future__ import annotations

import struct

import pytest
from pyspark.sql import functions as F

from flowwatch.operators import  models, packets
from flowwatch.operators import prepare
from flowwatch.plans import connections, detection
from flowwatch.plans import packets as packet_jobs
from flowwatch.schema import FEATURES
from flowwatch.sources import feed
from flowwatch.sources.tables import read_table
from flowwatch.workspace import Workspace


def test_saved_tables_follow_their_input(spark, sf0001, scratch):
    rows = read_table(spark, sf0001, "connections")
    path = f"{scratch}/connections.parquet"
    rows.filter("conn_id % 2 = 0").write.parquet(path)
    before = connections.prepared_training_set(spark, scratch).count()
    rows.filter("conn_id % 2 = 1").write.mode("append").parquet(path)
    after = connections.prepared_training_set(spark, scratch).count()
    assert before < after == connections.prepared_training_set(spark, sf0001).count()


def test_late_packets_join_their_day(spark, sf0001, scratch):
    rows = read_table(spark, sf0001, "packets")
    late = F.col("packet_id") % 10 == 0
    archive, quarantine = f"{scratch}/archive", f"{scratch}/quarantine"
    for load in (rows.filter(~late), rows.filter(late), rows.filter(late), rows):
        packets.store_packets(spark, load, archive, quarantine)
    stored = spark.read.parquet(archive)
    expected = packets.clean_packets(rows)
    assert stored.count() == expected.count() == stored.select("packet_id").distinct().count()
    assert spark.read.parquet(quarantine).count() == packets.packet_rejects(rows).count()


def test_a_second_load_adds_to_the_archive(spark, sf0001, scratch):
    """The job's archive and store keep what earlier loads brought."""
    rows = read_table(spark, sf0001, "packets")
    for part in (0, 1):
        rows.filter(F.col("packet_id") % 2 == part).write.mode("overwrite").parquet(f"{scratch}/packets.parquet")
        days = packet_jobs.packet_store_job(spark, scratch)
    assert days.agg(F.sum("packets")).first()[0] == packets.clean_packets(rows).count()


def test_only_changed_inputs_renew_results(spark, sf0001, scratch):
    for name in ("connections", "feed_lines"):
        read_table(spark, sf0001, name).limit(5).write.parquet(f"{scratch}/{name}.parquet")
    one, feed_one = Workspace(spark, scratch), Workspace(spark, scratch, "feed_lines")
    read_table(spark, sf0001, "feed_lines").limit(5).write.mode("append").parquet(f"{scratch}/feed_lines.parquet")
    assert Workspace(spark, scratch).root == one.root and Workspace(spark, scratch, "feed_lines").root != feed_one.root


def test_packets_without_a_protocol_are_set_aside(spark, sf0001):
    rows = read_table(spark, sf0001, "packets").filter("src_ip is not null").limit(3).withColumn("protocol", F.lit(None).cast("string"))
    assert {r.reason for r in packets.packet_rejects(rows).collect()} == {"bad_protocol"} and packets.clean_packets(rows).isEmpty()


@pytest.mark.parametrize("name", ["decision_tree", "random_forest", "gradient_boosted_trees"])
def test_training_layout_follows_the_rows_only(spark, sf0001, name):
    prepared = prepare.prepared_table(spark, sf0001)
    layouts = [models.training_rows(part) for part in (prepared, prepared.repartition(3), prepared.coalesce(1))]
    assert {rows.rdd.getNumPartitions() for rows in layouts} == {models.LEAST_TRAINING_PARTITIONS}
    test = models.test_rows(prepared)
    scored = [
        models.score(models.ESTIMATORS[name]().fit(rows), test).orderBy("conn_id").collect() for rows in layouts[:2]
    ]
    assert scored[0] == scored[1]


def test_random_split_is_seeded(spark, sf001):
    prepared = prepare.prepared_table(spark, sf001)
    one = prepare.train_test_split(prepared)
    assert one.exceptAll(prepare.train_test_split(prepared.repartition(5))).isEmpty()
    assert one.exceptAll(prepare.train_test_split(prepared, seed=8)).count() > 0
    n = one.count()
    share = one.filter("split = 'test'").count() / n
    assert abs(share - 0.3) < 3 * (0.3 * 0.7 / n) ** 0.5


def test_trailing_carriage_return_spoils_a_number(spark):
    cells = ",".join(["1"] * len(FEATURES))
    rows = spark.createDataFrame([(cells,), (cells + "\r",), (cells + "\n",)], "cells string")
    assert [r[0] for r in rows.select(F.col("cells").rlike(feed.FEATURE_CELLS_PATTERN)).collect()] == [True, False, False]


def test_misuse_detection_finds_rare_types(spark, data_root):
    found = detection.misuse_detection(spark, f"{data_root}/sf0.1")
    hit = F.avg((F.col("attack_type") == F.col("predicted_type")).cast("double"))
    recall = {r[0]: (r[1], r[2]) for r in found.groupBy("attack_type").agg(F.count("*"), hit).collect()}
    assert all(share >= 0.8 for n, share in recall.values() if n >= 200), recall
    print("recall of rarer types:", {t: r for t, r in recall.items() if r[0] < 200})


def test_live_detectors_repeat_the_batch_verdicts(spark, sf0001):
    """A live record equal to a held-out one gets its flags."""
    rows = models.test_rows(prepare.prepared_table(spark, sf0001)).select("conn_id", "event_time", "service", "status", "features")
    for live, batch, columns in (
        (detection.live_kmeans, detection.kmeans_anomalies, ["conn_id", "cluster", "distance", "is_anomaly"]),
        (detection.live_outliers, detection.forest_outliers, ["conn_id", "score", "is_outlier"]),
    ):
        found, expected = live(spark, sf0001)(rows).select(columns), batch(spark, sf0001).select(columns)
        assert found.exceptAll(expected).isEmpty() and found.count() == expected.count()
