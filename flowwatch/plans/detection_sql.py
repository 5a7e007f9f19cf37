"""DuckDB reference SQL for fill values, scaling and feature statistics.
Tests run each statement over the same Parquet tables and compare it with
the Spark job."""

from __future__ import annotations

from flowwatch.plans.connections_sql import LABELLED_CTE, USABLE_CTE
from flowwatch.schema import FEATURES

_POSITIONS = ", ".join(f"('{c}', {i + 1})" for i, c in enumerate(FEATURES))
_NAMES = ", ".join(f"'{c}'" for c in FEATURES)
_VALUES = ", ".join(f"CAST({c} AS DOUBLE)" for c in FEATURES)

# Mean fill values from labelled training rows, and missing-value counts.
IMPUTE_MISSING_SQL = f"""WITH {LABELLED_CTE},
long AS (
    SELECT conn_id, split, unnest([{_NAMES}]) AS feature, unnest([{_VALUES}]) AS x FROM labelled
),
judged AS (SELECT *, (x IS NULL OR isnan(x) OR x < 0) AS miss FROM long),
positions AS (SELECT * FROM (VALUES {_POSITIONS}) p(feature, position))
SELECT j.feature, CAST(p.position AS INTEGER) AS position,
       avg(x) FILTER (WHERE split = 'train' AND NOT miss) AS fill_value,
       CAST(count(*) FILTER (WHERE split = 'train' AND miss) AS BIGINT) AS missing_train,
       CAST(count(*) FILTER (WHERE miss) AS BIGINT) AS missing_all
FROM judged j JOIN positions p USING (feature) GROUP BY j.feature, p.position"""

_USABLE_LONG = f"""{USABLE_CTE},
long AS (
    SELECT conn_id, split, unnest(features) AS x, generate_subscripts(features, 1) AS j FROM usable
),
stats AS (
    SELECT j, avg(x) AS mean, stddev_samp(x) AS sd, min(x) AS lo, max(x) AS hi,
           count(*) AS n, count(*) FILTER (WHERE x = 0) AS zeros
    FROM long WHERE split = 'train' GROUP BY j
)"""

FEATURE_STATISTICS_SQL = f"""WITH {_USABLE_LONG},
positions AS (SELECT * FROM (VALUES {_POSITIONS}) p(feature, position))
SELECT p.feature, CAST(p.position AS INTEGER) AS position, CAST(s.n AS BIGINT) AS n, s.mean,
       CASE WHEN s.n >= 2 THEN s.sd END AS stddev, s.lo AS min, s.hi AS max, CAST(s.zeros AS BIGINT) AS zeros
FROM stats s JOIN positions p ON p.position = s.j"""

SCALE_FEATURES_STANDARD_SQL = f"""WITH {_USABLE_LONG}
SELECT l.conn_id, l.split,
       list(CASE WHEN s.sd = 0 THEN 0.0 ELSE (l.x - s.mean) / s.sd END ORDER BY l.j) AS scaled
FROM long l JOIN stats s USING (j) GROUP BY l.conn_id, l.split"""

SCALE_FEATURES_MINMAX_SQL = f"""WITH {_USABLE_LONG}
SELECT l.conn_id, l.split,
       list(CASE WHEN s.hi = s.lo THEN 0.5 ELSE (l.x - s.lo) / (s.hi - s.lo) END ORDER BY l.j) AS scaled
FROM long l JOIN stats s USING (j) GROUP BY l.conn_id, l.split"""
