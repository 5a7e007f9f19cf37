"""DuckDB reference SQL for the feed jobs. Tests run each statement over the
same Parquet tables and compare it with the Spark job (batch, or a stream
drained to its end)."""

from __future__ import annotations

from flowwatch.schema import FEATURES, FEED_KEY_COLUMNS, FEED_STANDARD_ORDER

_REQUIRED = ", ".join(f"'{c}'" for c in (*FEED_KEY_COLUMNS, *FEATURES))


def _cell(name: str) -> str:
    return f"(CASE WHEN coalesce(list_position(names, '{name}'), 0) > 0 THEN fields[list_position(names, '{name}')] END)"


_NUMBERS_OK = " AND ".join(
    f"coalesce(regexp_full_match({_cell(c)}, '([0-9]+\\.?[0-9]*|\\.[0-9]+)'), false)" for c in FEATURES
)
_FEATURE_ARRAY = "[" + ", ".join(f"TRY_CAST({_cell(c)} AS DOUBLE)" for c in FEATURES) + "]"

# Every line bound to its file's header, judged, and typed when valid.
PARSED_CTE = f"""
lines AS (
    SELECT file_name, arrived_at, line_no, line, regexp_replace(line, '\\r$', '') AS text FROM feed_lines
),
headers AS (
    SELECT file_name, string_split(text, ',') AS names FROM lines WHERE line_no = 1
),
bound AS (
    SELECT l.*, h.names, string_split(l.text, ',') AS fields,
           coalesce(list_has_all(h.names, [{_REQUIRED}]), false) AS header_ok
    FROM lines l LEFT JOIN headers h USING (file_name)
    WHERE l.line_no > 1
),
judged AS (
    SELECT *, CASE
        WHEN text = '' THEN 'blank'
        WHEN NOT header_ok THEN 'bad_header'
        WHEN len(fields) <> len(names) THEN 'field_count'
        WHEN NOT coalesce(regexp_full_match({_cell("conn_id")}, '[0-9]+'), false) THEN 'bad_id'
        WHEN NOT coalesce(regexp_full_match({_cell("event_time")},
             '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}\\.[0-9]{{6}}Z'), false) THEN 'bad_time'
        WHEN NOT ({_NUMBERS_OK}) THEN 'bad_number'
    END AS reason
    FROM bound
),
records AS (
    SELECT file_name, line_no, arrived_at,
           TRY_CAST({_cell("conn_id")} AS BIGINT) AS conn_id,
           try_strptime({_cell("event_time")}, '%Y-%m-%dT%H:%M:%S.%fZ') AT TIME ZONE 'UTC' AS event_time,
           {_cell("service")} AS service,
           CASE WHEN {_cell("status")} IN ('normal', 'anomaly') THEN {_cell("status")} END AS status,
           {_FEATURE_ARRAY} AS features
    FROM judged WHERE reason IS NULL
)"""

FEED_INGEST_SQL = f"WITH {PARSED_CTE}\nSELECT * FROM records"

FEED_QUARANTINE_SQL = f"""WITH {PARSED_CTE}
SELECT file_name, line_no, reason, text AS line FROM judged WHERE reason IS NOT NULL"""

DEDUP_CTE = f"""{PARSED_CTE},
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY conn_id ORDER BY arrived_at, file_name, line_no) AS arrival_no,
              count(*) OVER (PARTITION BY conn_id) AS copies
    FROM records
),
dedup AS (
    SELECT conn_id, event_time, service, status, features, file_name AS first_file, line_no AS first_line,
           CAST(copies AS BIGINT) AS copies
    FROM ranked WHERE arrival_no = 1
)"""

FEED_RECORD_DEDUP_SQL = f"WITH {DEDUP_CTE}\nSELECT * FROM dedup"

FEED_FILE_AUDIT_SQL = f"""WITH {DEDUP_CTE},
files AS (
    SELECT file_name, any_value(arrived_at) AS arrived_at,
           any_value(coalesce(list_has_all(string_split(text, ','), [{_REQUIRED}]), false))
               FILTER (WHERE line_no = 1) AS header_ok,
           any_value(coalesce(list_contains(string_split(text, ','), 'status'), false))
               FILTER (WHERE line_no = 1) AS has_status
    FROM lines GROUP BY file_name
),
stats AS (
    SELECT file_name, CAST(count(*) AS BIGINT) AS data_lines,
           CAST(count(*) FILTER (WHERE reason IS NULL) AS BIGINT) AS valid,
           CAST(count(*) FILTER (WHERE reason IS NOT NULL) AS BIGINT) AS rejected
    FROM judged GROUP BY file_name
),
news AS (SELECT first_file AS file_name, CAST(count(*) AS BIGINT) AS new_records FROM dedup GROUP BY 1)
SELECT f.file_name, f.arrived_at, coalesce(s.data_lines, 0) AS data_lines, coalesce(s.valid, 0) AS valid,
       coalesce(s.rejected, 0) AS rejected, f.header_ok, f.has_status, coalesce(n.new_records, 0) AS new_records
FROM files f LEFT JOIN stats s USING (file_name) LEFT JOIN news n USING (file_name)"""

FEATURE_ARRAY_FLOAT_SQL = f"""WITH {PARSED_CTE}
SELECT file_name, line_no, CAST(features AS FLOAT[]) AS arr, status FROM records"""

_POSITIONAL = []
for _i, _name in enumerate(FEED_STANDARD_ORDER):
    _f = f"f[{_i + 1}]"
    if _name == "conn_id":
        _POSITIONAL.append(f"CASE WHEN regexp_full_match({_f}, '[+-]?[0-9]+') THEN TRY_CAST({_f} AS BIGINT) END AS conn_id")
    elif _name == "event_time":
        _POSITIONAL.append(
            f"try_strptime({_f}, '%Y-%m-%dT%H:%M:%S.%fZ') AT TIME ZONE 'UTC' AS event_time"
        )
    elif _name == "service":
        _POSITIONAL.append(f"{_f} AS service")
    elif _name == "status":
        _POSITIONAL.append(f"nullif({_f}, '') AS status")
    else:
        _POSITIONAL.append(
            f"CASE WHEN regexp_full_match({_f}, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)') THEN TRY_CAST({_f} AS FLOAT) END AS {_name}"
        )

FEED_POSITIONAL_SCAN_SQL = f"""
WITH lines AS (
    SELECT file_name, line_no, regexp_replace(line, '\\r$', '') AS text FROM feed_lines WHERE line_no > 1
)
SELECT file_name, line_no, {", ".join(_POSITIONAL)}
FROM (SELECT file_name, line_no, string_split(text, ',') AS f FROM lines WHERE text <> '')"""

WATERMARK_CTE = f"""{PARSED_CTE},
per_file AS (SELECT file_name, any_value(arrived_at) AS arrived_at, max(event_time) AS file_max FROM records GROUP BY 1),
marks AS (
    SELECT file_name, max(file_max) OVER (ORDER BY arrived_at, file_name
                                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - INTERVAL 5 SECOND AS watermark
    FROM per_file
),
marked AS (SELECT r.*, m.watermark FROM records r LEFT JOIN marks m USING (file_name)),
windowed AS (
    SELECT *, to_timestamp(floor(epoch_us(event_time) / 1000000) - i) AS window_start,
              to_timestamp(floor(epoch_us(event_time) / 1000000) - i + 3) AS window_end
    FROM marked, (SELECT unnest([0, 1, 2]) AS i)
)"""

FEED_LATE_ROWS_SQL = f"""WITH {WATERMARK_CTE}
SELECT file_name, line_no, conn_id, event_time, watermark,
       (epoch_us(watermark) - epoch_us(event_time)) / 1000000.0 AS lag_seconds
FROM marked WHERE event_time < watermark"""

FEED_SLIDING_STATUS_COUNTS_SQL = f"""WITH {WATERMARK_CTE}
SELECT window_start, window_end, status, CAST(count(*) AS BIGINT) AS n FROM windowed GROUP BY ALL"""

FEED_WINDOW_COUNTS_WATERMARKED_SQL = f"""WITH {WATERMARK_CTE}
SELECT window_start, window_end, status, CAST(count(*) AS BIGINT) AS n FROM windowed
WHERE watermark IS NULL OR window_end > watermark GROUP BY ALL"""

FEED_CLOSED_WINDOW_COUNTS_SQL = f"""WITH {WATERMARK_CTE}
SELECT window_start, window_end, status, CAST(count(*) AS BIGINT) AS n FROM windowed
WHERE (watermark IS NULL OR window_end > watermark)
  AND window_end <= (SELECT max(event_time) FROM records) - INTERVAL 5 SECOND
GROUP BY ALL"""

FEED_TUMBLING_SERVICE_COUNTS_SQL = f"""WITH {DEDUP_CTE}
SELECT to_timestamp(floor(epoch_us(event_time) / 60000000) * 60) AS minute_start, service,
       CAST(count(*) AS BIGINT) AS records,
       CAST(count(*) FILTER (WHERE status = 'anomaly') AS BIGINT) AS anomalies,
       CAST(count(*) FILTER (WHERE status IS NULL) AS BIGINT) AS unlabelled
FROM dedup GROUP BY 1, 2"""
