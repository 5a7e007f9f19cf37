"""DuckDB reference SQL for the connection jobs whose result SQL can state
exactly. Tests run each statement over the same Parquet tables, registered
as views under their table names, and compare it with the Spark job.

Naive Bayes is written out in closed form here: with class sizes n_c, N
training rows, per-class feature sums S_cj and S_c = sum_j S_cj, a row x
scores s_c = ln(n_c + 1) - ln(N + 2) + sum_j x_j ln((S_cj + 1) / (S_c + 38)).
"""

from __future__ import annotations

from flowwatch.schema import FEATURES

_FEATURE_LIST = ", ".join(FEATURES)
_FEATURE_ARRAY = "[" + ", ".join(f"CAST({c} AS DOUBLE)" for c in FEATURES) + "]"

# Labelled rows: one per distinct conn_id whose status normalises to a class.
LABELLED_CTE = f"""
labelled AS (
    SELECT * EXCLUDE (status), st AS status,
           CASE st WHEN 'normal' THEN 0.0 ELSE 1.0 END AS label,
           CASE WHEN conn_id % 10 < 3 THEN 'test' ELSE 'train' END AS split
    FROM (
        SELECT *, lower(regexp_replace(status, '^\\s+|\\s+$', '', 'g')) AS st,
               row_number() OVER (PARTITION BY conn_id) AS copy_no
        FROM connections
    )
    WHERE st IN ('normal', 'anomaly') AND copy_no = 1
)"""

# Usable rows: labelled rows with every feature non-null, not NaN, not negative.
USABLE_CTE = f"""{LABELLED_CTE},
usable AS (
    SELECT conn_id, service, attack_type, status, label, split,
           {_FEATURE_ARRAY} AS features
    FROM labelled
    WHERE COLUMNS([{", ".join(repr(c) for c in FEATURES)}]) IS NOT NULL
      AND NOT isnan(CAST(COLUMNS([{", ".join(repr(c) for c in FEATURES)}]) AS DOUBLE))
      AND CAST(COLUMNS([{", ".join(repr(c) for c in FEATURES)}]) AS DOUBLE) >= 0
)"""

# Naive Bayes fitted on usable train rows, scoring usable test rows.
NAIVE_BAYES_CTE = f"""{USABLE_CTE},
train AS (SELECT * FROM usable WHERE split = 'train'),
class_sizes AS (SELECT label, count(*) AS n_c FROM train GROUP BY label),
priors AS (
    SELECT label, ln(n_c + 1) - ln((SELECT sum(n_c) FROM class_sizes) + 2) AS prior
    FROM class_sizes
),
feature_sums AS (
    SELECT label, j, sum(x) AS s_cj
    FROM (SELECT label, unnest(features) AS x, generate_subscripts(features, 1) AS j FROM train)
    GROUP BY label, j
),
class_totals AS (SELECT label, sum(s_cj) AS s_c FROM feature_sums GROUP BY label),
weights AS (
    SELECT f.label, f.j, ln(f.s_cj + 1) - ln(t.s_c + {len(FEATURES)}) AS w
    FROM feature_sums f JOIN class_totals t USING (label)
),
test_values AS (
    SELECT conn_id, unnest(features) AS x, generate_subscripts(features, 1) AS j
    FROM usable WHERE split = 'test'
),
class_scores AS (
    SELECT v.conn_id, w.label AS c, sum(v.x * w.w) AS dot
    FROM test_values v JOIN weights w USING (j)
    GROUP BY v.conn_id, w.label
),
nb AS (
    SELECT u.conn_id, u.label, u.service,
           (max(CASE WHEN s.c = 1.0 THEN s.dot + p.prior END)
            - max(CASE WHEN s.c = 0.0 THEN s.dot + p.prior END)) AS log_odds
    FROM usable u
    JOIN class_scores s ON s.conn_id = u.conn_id
    JOIN priors p ON p.label = s.c
    WHERE u.split = 'test'
    GROUP BY u.conn_id, u.label, u.service
),
predictions AS (
    SELECT *, CASE WHEN log_odds > 0 THEN 1.0 ELSE 0.0 END AS prediction FROM nb
)"""

# Model input: features, fixed label order and the split.
PREPARED_TRAINING_SET_SQL = f"""WITH {USABLE_CTE}
SELECT conn_id, features, label, split FROM usable"""

# Usable rows per split and class, zero-filled.
SPLIT_COUNTS_SQL = f"""WITH {USABLE_CTE}
SELECT s.split, c.status, CAST(count(u.conn_id) AS BIGINT) AS n
FROM (VALUES ('train'), ('test')) s(split)
CROSS JOIN (VALUES ('normal'), ('anomaly')) c(status)
LEFT JOIN usable u ON u.split = s.split AND u.status = c.status
GROUP BY s.split, c.status"""

CLASS_BALANCE_SQL = f"""WITH {USABLE_CTE}
SELECT split, attack_type, CAST(count(*) AS BIGINT) AS n,
       count(*) / sum(count(*)) OVER (PARTITION BY split) AS share
FROM usable GROUP BY split, attack_type"""

TRAINING_SET_VALIDATION_SQL = f"""
WITH per_key AS (
    SELECT conn_id, CAST(count(*) AS BIGINT) AS copies, any_value(c) AS r
    FROM connections c GROUP BY conn_id
),
flat AS (SELECT conn_id, copies, unnest(r) FROM per_key),
judged AS (
    SELECT conn_id, copies,
           CASE WHEN lower(regexp_replace(status, '^\\s+|\\s+$', '', 'g')) IN ('normal', 'anomaly')
                THEN lower(regexp_replace(status, '^\\s+|\\s+$', '', 'g')) END AS st,
           attack_type,
           list_bool_or([{", ".join(f"{c} IS NULL" for c in FEATURES)}]) AS any_null,
           list_bool_or([{", ".join(f"coalesce(isnan(CAST({c} AS DOUBLE)), false)" for c in FEATURES)}]) AS any_nan,
           list_bool_or([{", ".join(f"coalesce(CAST({c} AS DOUBLE) < 0, false)" for c in FEATURES)}]) AS any_negative
    FROM flat
)
SELECT conn_id, copies, st AS status, attack_type,
       CASE st WHEN 'normal' THEN 0.0 WHEN 'anomaly' THEN 1.0 END AS label,
       CASE WHEN st IS NULL THEN 'unlabelled'
            WHEN any_null THEN 'missing_feature'
            WHEN any_nan THEN 'nan_feature'
            WHEN any_negative THEN 'negative_feature' END AS reason,
       CASE WHEN st IS NULL OR attack_type IS NULL THEN NULL
            ELSE (st = 'normal' AND attack_type <> 'normal') OR (st = 'anomaly' AND attack_type = 'normal')
       END AS label_conflict
FROM judged"""

# Frequency-ordered label numbers of the stored status texts.
LABEL_INDEX_SQL = """
SELECT status, CAST(count(*) AS BIGINT) AS n,
       CAST(row_number() OVER (ORDER BY count(*) DESC, status COLLATE "binary") - 1 AS DOUBLE) AS label
FROM connections WHERE status IS NOT NULL GROUP BY status"""

SERVICE_ANOMALY_RATES_SQL = f"""WITH {LABELLED_CTE}
SELECT service, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE status = 'anomaly') AS BIGINT) AS anomalies,
       count(*) FILTER (WHERE status = 'anomaly') / count(*) AS anomaly_share
FROM labelled GROUP BY service"""

ATTACK_TYPE_PROFILE_SQL = """
WITH rows AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY conn_id) AS copy_no FROM connections)
    WHERE copy_no = 1 AND attack_type IS NOT NULL
)
SELECT attack_type, CAST(count(*) AS BIGINT) AS rows,
""" + ",\n".join(
    f"       avg(CASE WHEN CAST({c} AS DOUBLE) >= 0 AND NOT isnan(CAST({c} AS DOUBLE)) THEN CAST({c} AS DOUBLE) END) AS mean_{c}"
    for c in ("duration", "src_bytes", "dst_bytes", "count", "serror_rate", "rerror_rate")
) + "\nFROM rows GROUP BY attack_type"

DUPLICATE_AUDIT_SQL = """
SELECT 'connections' AS source, sensor, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(DISTINCT conn_id) AS BIGINT) AS distinct_ids,
       CAST(count(*) - count(DISTINCT conn_id) AS BIGINT) AS extra_copies
FROM connections GROUP BY sensor
UNION ALL
SELECT 'packets', sensor, CAST(count(*) AS BIGINT), CAST(count(DISTINCT packet_id) AS BIGINT),
       CAST(count(*) - count(DISTINCT packet_id) AS BIGINT)
FROM packets GROUP BY sensor"""

NAIVE_BAYES_MODEL_SQL = f"""WITH {NAIVE_BAYES_CTE}
SELECT conn_id, label, log_odds, prediction FROM predictions"""

OUTCOME_COUNTS_SQL = f"""WITH {NAIVE_BAYES_CTE}
SELECT label, prediction, CAST(count(*) AS BIGINT) AS n FROM predictions GROUP BY label, prediction"""

PREDICTION_SUMMARY_SQL = f"""WITH {NAIVE_BAYES_CTE}
SELECT prediction, label, CAST(count(*) AS BIGINT) AS n,
       CASE label WHEN 0.0 THEN 'normal' ELSE 'anomaly' END AS status
FROM predictions GROUP BY prediction, label ORDER BY prediction, label"""

_CELLS = """
cells AS (
    SELECT CAST(count(*) FILTER (WHERE label = 1 AND prediction = 1) AS BIGINT) AS tp,
           CAST(count(*) FILTER (WHERE label = 0 AND prediction = 1) AS BIGINT) AS fp,
           CAST(count(*) FILTER (WHERE label = 1 AND prediction = 0) AS BIGINT) AS fn,
           CAST(count(*) FILTER (WHERE label = 0 AND prediction = 0) AS BIGINT) AS tn
    FROM predictions
)"""

CONFUSION_MATRIX_SQL = f"""WITH {NAIVE_BAYES_CTE},{_CELLS}
SELECT 'normal' AS actual, tn AS predicted_normal, fp AS predicted_anomaly FROM cells
UNION ALL SELECT 'anomaly', fn, tp FROM cells"""

PREDICTION_CROSSTAB_SQL = f"""WITH {NAIVE_BAYES_CTE},{_CELLS}
SELECT 'normal' AS predicted, tn AS actual_normal, fn AS actual_anomaly FROM cells
UNION ALL SELECT 'anomaly', fp, tp FROM cells"""

ACCURACY_ERROR_SQL = f"""WITH {NAIVE_BAYES_CTE}
SELECT CAST(count(*) AS BIGINT) AS test_rows,
       CAST(count(*) FILTER (WHERE prediction = label) AS BIGINT) AS correct,
       count(*) FILTER (WHERE prediction = label) / nullif(count(*), 0) AS accuracy,
       1 - count(*) FILTER (WHERE prediction = label) / nullif(count(*), 0) AS error
FROM predictions"""

DETECTION_RATES_SQL = f"""WITH {NAIVE_BAYES_CTE},{_CELLS}
SELECT tp, fp, fn, tn, tp / nullif(tp + fn, 0) AS detection_rate,
       fp / nullif(fp + tn, 0) AS false_positive_rate
FROM cells"""

PRECISION_RECALL_F1_SQL = f"""WITH {NAIVE_BAYES_CTE},{_CELLS},
per_class AS (
    SELECT 'normal' AS class, coalesce(tn / nullif(tn + fn, 0), 0) AS p,
           coalesce(tn / nullif(tn + fp, 0), 0) AS r, tn + fp AS support FROM cells
    UNION ALL
    SELECT 'anomaly', coalesce(tp / nullif(tp + fp, 0), 0),
           coalesce(tp / nullif(tp + fn, 0), 0), tp + fn FROM cells
),
scored AS (
    SELECT class, p, r, CASE WHEN p + r = 0 THEN 0 ELSE 2 * p * r / (p + r) END AS f1, support
    FROM per_class
)
SELECT class, p AS precision, r AS recall, f1, CAST(support AS BIGINT) AS support FROM scored
UNION ALL
SELECT 'weighted', coalesce(sum(p * support) / nullif(sum(support), 0), 0),
       coalesce(sum(r * support) / nullif(sum(support), 0), 0),
       coalesce(sum(f1 * support) / nullif(sum(support), 0), 0), CAST(sum(support) AS BIGINT)
FROM scored"""

PREDICTION_PREVIEW_SQL = f"""WITH {NAIVE_BAYES_CTE}
SELECT conn_id, label, prediction, log_odds FROM predictions ORDER BY conn_id LIMIT 5"""

PER_SERVICE_CONFUSION_SQL = f"""WITH {NAIVE_BAYES_CTE}
SELECT service,
       CAST(count(*) FILTER (WHERE label = 1 AND prediction = 1) AS BIGINT) AS tp,
       CAST(count(*) FILTER (WHERE label = 0 AND prediction = 1) AS BIGINT) AS fp,
       CAST(count(*) FILTER (WHERE label = 1 AND prediction = 0) AS BIGINT) AS fn,
       CAST(count(*) FILTER (WHERE label = 0 AND prediction = 0) AS BIGINT) AS tn,
       CAST(count(*) AS BIGINT) AS test_rows,
       count(*) FILTER (WHERE label = prediction) / count(*) AS accuracy
FROM predictions GROUP BY service"""

DETECTION_THRESHOLD_SWEEP_SQL = f"""WITH {NAIVE_BAYES_CTE},
scored AS (SELECT label, 1 / (1 + exp(-log_odds)) AS p FROM predictions),
thresholds AS (SELECT CAST(k AS DOUBLE) / 10 AS threshold FROM range(1, 10) t(k))
SELECT t.threshold,
       CAST(count(*) FILTER (WHERE s.p >= t.threshold) AS BIGINT) AS flagged,
       CAST(count(*) FILTER (WHERE s.p >= t.threshold AND s.label = 1) AS BIGINT) AS tp,
       CAST(count(*) FILTER (WHERE s.p >= t.threshold AND s.label = 0) AS BIGINT) AS fp,
       count(*) FILTER (WHERE s.p >= t.threshold AND s.label = 1)
           / nullif(count(*) FILTER (WHERE s.label = 1), 0) AS detection_rate,
       count(*) FILTER (WHERE s.p >= t.threshold AND s.label = 0)
           / nullif(count(*) FILTER (WHERE s.label = 0), 0) AS false_positive_rate
FROM thresholds t CROSS JOIN scored s GROUP BY t.threshold"""

# Naive Bayes refitted without each of three folds of the training split.
CROSS_VALIDATE_NAIVE_BAYES_SQL = f"""WITH {USABLE_CTE},
train AS (SELECT *, CAST(conn_id % 3 AS INTEGER) AS fold FROM usable WHERE split = 'train'),
folds AS (SELECT * FROM (VALUES (0), (1), (2)) f(k)),
fit AS (SELECT f.k, t.* FROM folds f JOIN train t ON t.fold <> f.k),
class_sizes AS (SELECT k, label, count(*) AS n_c FROM fit GROUP BY k, label),
priors AS (
    SELECT k, label, ln(n_c + 1) - ln(sum(n_c) OVER (PARTITION BY k) + 2) AS prior FROM class_sizes
),
feature_sums AS (
    SELECT k, label, j, sum(x) AS s_cj
    FROM (SELECT k, label, unnest(features) AS x, generate_subscripts(features, 1) AS j FROM fit)
    GROUP BY k, label, j
),
weights AS (
    SELECT k, label, j, ln(s_cj + 1) - ln(sum(s_cj) OVER (PARTITION BY k, label) + {len(FEATURES)}) AS w
    FROM feature_sums
),
eval_values AS (
    SELECT fold AS k, conn_id, label AS actual, unnest(features) AS x,
           generate_subscripts(features, 1) AS j
    FROM train
),
class_scores AS (
    SELECT v.k, v.conn_id, v.actual, w.label AS c, sum(v.x * w.w) AS dot
    FROM eval_values v JOIN weights w ON w.k = v.k AND w.j = v.j
    GROUP BY v.k, v.conn_id, v.actual, w.label
),
scored AS (
    SELECT s.k, s.conn_id, s.actual,
           max(CASE WHEN s.c = 1.0 THEN s.dot + p.prior END)
           - max(CASE WHEN s.c = 0.0 THEN s.dot + p.prior END) AS log_odds
    FROM class_scores s JOIN priors p ON p.k = s.k AND p.label = s.c
    GROUP BY s.k, s.conn_id, s.actual
)
SELECT CAST(k AS INTEGER) AS fold,
       CAST((SELECT count(*) FROM train) - count(*) AS BIGINT) AS fit_rows,
       CAST(count(*) AS BIGINT) AS eval_rows,
       CAST(count(*) FILTER (WHERE (log_odds > 0) = (actual = 1.0)) AS BIGINT) AS correct,
       count(*) FILTER (WHERE (log_odds > 0) = (actual = 1.0)) / count(*) AS accuracy
FROM scored GROUP BY k"""
