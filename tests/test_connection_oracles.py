"""Connection jobs against their DuckDB reference SQL."""

from __future__ import annotations

import pytest

from flowwatch.plans import connections as conn
from flowwatch.plans import connections_sql as sql
from tests.oracle import assert_same, duck

CASES = [
    (conn.prepared_training_set, sql.PREPARED_TRAINING_SET_SQL),
    (conn.split_counts, sql.SPLIT_COUNTS_SQL),
    (conn.class_balance, sql.CLASS_BALANCE_SQL),
    (conn.training_set_validation, sql.TRAINING_SET_VALIDATION_SQL),
    (conn.label_index, sql.LABEL_INDEX_SQL),
    (conn.service_anomaly_rates, sql.SERVICE_ANOMALY_RATES_SQL),
    (conn.attack_type_profile, sql.ATTACK_TYPE_PROFILE_SQL),
    (conn.duplicate_audit, sql.DUPLICATE_AUDIT_SQL),
    (conn.naive_bayes_model, sql.NAIVE_BAYES_MODEL_SQL),
    (conn.outcome_counts, sql.OUTCOME_COUNTS_SQL),
    (conn.prediction_crosstab, sql.PREDICTION_CROSSTAB_SQL),
    (conn.confusion_matrix, sql.CONFUSION_MATRIX_SQL),
    (conn.accuracy_error, sql.ACCURACY_ERROR_SQL),
    (conn.precision_recall_f1, sql.PRECISION_RECALL_F1_SQL),
    (conn.detection_rates, sql.DETECTION_RATES_SQL),
    (conn.prediction_preview, sql.PREDICTION_PREVIEW_SQL),
    (conn.per_service_confusion, sql.PER_SERVICE_CONFUSION_SQL),
    (conn.detection_threshold_sweep, sql.DETECTION_THRESHOLD_SWEEP_SQL),
    (conn.cross_validate_naive_bayes, sql.CROSS_VALIDATE_NAIVE_BAYES_SQL),
]


@pytest.mark.parametrize("job,reference", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf001, job, reference):
    assert_same(job(spark, sf001).collect(), duck(reference, sf001))


def test_prediction_summary_is_sorted(spark, sf001):
    rows = conn.prediction_summary(spark, sf001).collect()
    assert_same(rows, duck(sql.PREDICTION_SUMMARY_SQL, sf001), ordered=True)


def test_training_csv_round_trip(spark, sf001):
    from flowwatch.operators import prepare as pr
    from flowwatch.schema import FEATURES

    conn.training_set_validation(spark, sf001)
    back = conn.training_csv_scan(spark, sf001).collect()
    usable = pr.prepared_table(spark, sf001).select("features", "status").collect()
    assert sorted((tuple(r[c] for c in FEATURES), r.status) for r in back) == sorted(
        (tuple(r.features), r.status) for r in usable
    )


def test_training_csv_scan_rejects_a_reordered_header(spark, scratch):
    import pytest

    from flowwatch.sources.tables import csv_scan

    # Made-up rows with the first two columns swapped in the header.
    with open(f"{scratch}/x.csv", "w") as fh:
        fh.write("src_bytes,duration\n1,2\n")
    from pyspark.sql.types import DoubleType, StructField, StructType

    schema = StructType([StructField("duration", DoubleType()), StructField("src_bytes", DoubleType())])
    with pytest.raises(Exception):
        csv_scan(spark, f"{scratch}/x.csv", schema).collect()
