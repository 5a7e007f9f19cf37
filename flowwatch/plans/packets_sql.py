"""DuckDB reference SQL for the packet jobs. Tests run each statement over
the same Parquet tables and compare it with the Spark job. Windows here are
plain per-key windows: the brute-force form of what the Spark jobs compute
with time buckets."""

from __future__ import annotations

# Valid packets, one per packet_id, protocol numbers mapped to names.
CLEAN_CTE = """
judged AS (
    SELECT *, protocol AS stored_protocol,
           CASE protocol WHEN '6' THEN 'tcp' WHEN '17' THEN 'udp' WHEN '1' THEN 'icmp' ELSE protocol END AS proto
    FROM packets
),
reasons AS (
    SELECT *, CASE
        WHEN src_ip IS NULL THEN 'missing_source'
        WHEN proto IS NULL OR proto NOT IN ('tcp', 'udp', 'icmp') THEN 'bad_protocol'
        WHEN payload_len < 0 THEN 'bad_length'
        WHEN proto IN ('tcp', 'udp') AND (src_port IS NULL OR dst_port IS NULL OR src_port = 0
             OR dst_port = 0 OR src_port > 65535 OR dst_port > 65535) THEN 'bad_port'
        WHEN epoch_us(event_time) < 946684800000000 THEN 'bad_time'
    END AS reason
    FROM judged
),
clean AS (
    SELECT packet_id, sensor, event_time, ingested_at, src_ip, dst_ip, src_port, dst_port,
           proto AS protocol, tcp_flags, ttl, ip_len, payload_len, bad_fragment, payload_head
    FROM (SELECT *, row_number() OVER (PARTITION BY packet_id) AS copy_no FROM reasons WHERE reason IS NULL)
    WHERE copy_no = 1
)"""

CLEAN_PACKETS_SQL = f"WITH {CLEAN_CTE}\nSELECT * FROM clean"

PACKET_REJECTS_SQL = f"""WITH {CLEAN_CTE}
SELECT packet_id, any_value(sensor) AS sensor, any_value(event_time) AS event_time,
       any_value(stored_protocol) AS protocol, any_value(reason) AS reason,
       CAST(count(*) AS BIGINT) AS copies
FROM reasons WHERE reason IS NOT NULL GROUP BY packet_id"""

PACKET_STORE_JOB_SQL = f"""WITH {CLEAN_CTE}
SELECT CAST(event_time AT TIME ZONE 'UTC' AS DATE) AS event_date, CAST(count(*) AS BIGINT) AS packets,
       CAST(sum(payload_len) AS BIGINT) AS payload_bytes, CAST(count(DISTINCT src_ip) AS BIGINT) AS sources,
       min(event_time) AS first_time, max(event_time) AS last_time
FROM clean GROUP BY 1"""

PACKET_ARCHIVE_RANGE_SQL = f"""WITH {CLEAN_CTE}
SELECT packet_id, event_time, src_ip, dst_ip, src_port, dst_port, protocol, payload_len
FROM clean
WHERE event_time >= TIMESTAMPTZ '2026-03-04 00:00:00+00' AND event_time < TIMESTAMPTZ '2026-03-05 12:00:00+00'"""

HOURLY_PACKET_VOLUME_SQL = f"""WITH {CLEAN_CTE}
SELECT to_timestamp(floor(epoch_us(event_time) / 3600000000) * 3600) AS hour_start, protocol,
       CAST(count(*) AS BIGINT) AS packets, CAST(sum(payload_len) AS BIGINT) AS payload_bytes,
       CAST(count(DISTINCT src_ip) AS BIGINT) AS sources, CAST(count(DISTINCT dst_ip) AS BIGINT) AS destinations
FROM clean GROUP BY 1, 2"""

TOP_TALKERS_SQL = f"""WITH {CLEAN_CTE},
per_source AS (
    SELECT CAST(event_time AT TIME ZONE 'UTC' AS DATE) AS day, src_ip,
           CAST(sum(payload_len) AS BIGINT) AS payload_bytes, CAST(count(*) AS BIGINT) AS packets
    FROM clean GROUP BY 1, 2
)
SELECT day, CAST(rank AS INTEGER) AS rank, src_ip, payload_bytes, packets FROM (
    SELECT *, row_number() OVER (PARTITION BY day ORDER BY payload_bytes DESC, src_ip) AS rank FROM per_source
) WHERE rank <= 10"""

SYN_FLOOD_HOSTS_SQL = f"""WITH {CLEAN_CTE},
tcp AS (
    SELECT *, to_timestamp(floor(epoch_us(event_time) / 60000000) * 60) AS minute_start,
           coalesce(tcp_flags, 0) AS f
    FROM clean WHERE protocol = 'tcp'
),
syns AS (
    SELECT dst_ip, minute_start, CAST(count(*) AS BIGINT) AS syn_packets,
           CAST(count(DISTINCT src_ip) AS BIGINT) AS sources
    FROM tcp WHERE (f & 2) <> 0 AND (f & 16) = 0 GROUP BY 1, 2
),
answers AS (
    SELECT src_ip AS dst_ip, minute_start, CAST(count(*) AS BIGINT) AS answered
    FROM tcp WHERE (f & 18) = 18 GROUP BY 1, 2
)
SELECT s.dst_ip, s.minute_start, s.syn_packets, s.sources, coalesce(a.answered, 0) AS answered,
       1 - least(coalesce(a.answered, 0), s.syn_packets) / s.syn_packets AS unanswered_share
FROM syns s LEFT JOIN answers a USING (dst_ip, minute_start)
WHERE s.syn_packets >= 10 AND 1 - least(coalesce(a.answered, 0), s.syn_packets) / s.syn_packets >= 0.5"""

# Connections: conversations split at idle gaps over 60 s; first sender is the source.
CONNECTIONS_CTE = f"""{CLEAN_CTE},
p AS (
    SELECT packet_id, event_time, protocol, coalesce(tcp_flags, 0) AS f, payload_len, bad_fragment,
           src_ip, coalesce(src_port, 0) AS sp, dst_ip, coalesce(dst_port, 0) AS dp,
           epoch_us(event_time) AS t,
           (src_ip < dst_ip OR (src_ip = dst_ip AND coalesce(src_port, 0) <= coalesce(dst_port, 0))) AS a_low
    FROM clean
),
keyed AS (
    SELECT *, CASE WHEN a_low THEN src_ip ELSE dst_ip END AS lo_ip, CASE WHEN a_low THEN sp ELSE dp END AS lo_port,
              CASE WHEN a_low THEN dst_ip ELSE src_ip END AS hi_ip, CASE WHEN a_low THEN dp ELSE sp END AS hi_port
    FROM p
),
starts AS (
    SELECT *, CASE WHEN t - lag(t) OVER w <= 60000000 THEN 0 ELSE 1 END AS starts
    FROM keyed WINDOW w AS (PARTITION BY protocol, lo_ip, lo_port, hi_ip, hi_port ORDER BY t, packet_id)
),
seqd AS (
    SELECT *, sum(starts) OVER (PARTITION BY protocol, lo_ip, lo_port, hi_ip, hi_port ORDER BY t, packet_id
                                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS seq
    FROM starts
),
firsts AS (
    SELECT *, first_value(packet_id) OVER c AS conn_id, first_value(src_ip) OVER c AS c_src_ip,
              first_value(sp) OVER c AS c_sp, first_value(dst_ip) OVER c AS c_dst_ip, first_value(dp) OVER c AS c_dp
    FROM seqd WINDOW c AS (PARTITION BY protocol, lo_ip, lo_port, hi_ip, hi_port, seq ORDER BY t, packet_id
                           ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
),
conn_agg AS (
    SELECT conn_id, any_value(protocol) AS protocol, any_value(c_src_ip) AS src_ip, any_value(c_sp) AS src_port,
           any_value(c_dst_ip) AS dst_ip, any_value(c_dp) AS dst_port,
           min(event_time) AS start_time, max(event_time) AS end_time,
           (max(t) - min(t)) / 1000000.0 AS duration,
           CAST(sum(CASE WHEN src_ip = c_src_ip AND sp = c_sp THEN payload_len ELSE 0 END) AS BIGINT) AS src_bytes,
           CAST(sum(CASE WHEN src_ip = c_src_ip AND sp = c_sp THEN 0 ELSE payload_len END) AS BIGINT) AS dst_bytes,
           count(*) FILTER (WHERE NOT (src_ip = c_src_ip AND sp = c_sp)) AS other_sent,
           coalesce(bool_or(NOT (src_ip = c_src_ip AND sp = c_sp) AND (f & 4) <> 0), false) AS other_rst,
           coalesce(bool_or(NOT (src_ip = c_src_ip AND sp = c_sp) AND (f & 18) = 18), false) AS other_synack,
           CAST(count(*) FILTER (WHERE bad_fragment) AS INTEGER) AS wrong_fragment,
           CAST(count(*) FILTER (WHERE (f & 32) <> 0) AS INTEGER) AS urgent,
           CAST(count(*) AS BIGINT) AS packets
    FROM firsts GROUP BY conn_id
),
conns AS (
    SELECT c.conn_id, c.start_time, c.end_time, c.protocol, c.src_ip, CAST(c.src_port AS INTEGER) AS src_port,
           c.dst_ip, CAST(c.dst_port AS INTEGER) AS dst_port, coalesce(ps.service, 'other') AS service,
           CASE WHEN c.protocol <> 'tcp' THEN 'SF' WHEN c.other_sent = 0 THEN 'S0'
                WHEN c.other_rst AND NOT c.other_synack THEN 'REJ' ELSE 'SF' END AS flag,
           c.duration, c.src_bytes, c.dst_bytes,
           CASE WHEN c.src_ip = c.dst_ip AND c.src_port = c.dst_port THEN 1 ELSE 0 END AS land,
           c.wrong_fragment, c.urgent, c.packets
    FROM conn_agg c LEFT JOIN (SELECT DISTINCT port, protocol, service FROM port_services) ps
         ON ps.port = c.dst_port AND ps.protocol = c.protocol
)"""

CONNECTION_FEATURES_SQL = f"WITH {CONNECTIONS_CTE}\nSELECT * FROM conns"

# The label with the smallest flow_id whose ends and time range fit a connection.
LABELLED_PACKET_CONNECTIONS_SQL = f"""WITH {CONNECTIONS_CTE},
fits AS (
    SELECT c.conn_id, min(l.flow_id) AS flow_id
    FROM conns c JOIN flow_labels l ON l.protocol = c.protocol AND l.attack_type IS NOT NULL
     AND c.start_time BETWEEN l.first_seen AND l.last_seen
     AND ((l.client_ip = c.src_ip AND coalesce(l.client_port, 0) = c.src_port
           AND l.server_ip = c.dst_ip AND coalesce(l.server_port, 0) = c.dst_port)
       OR (l.client_ip = c.dst_ip AND coalesce(l.client_port, 0) = c.dst_port
           AND l.server_ip = c.src_ip AND coalesce(l.server_port, 0) = c.src_port))
    GROUP BY c.conn_id
)
SELECT c.conn_id, c.start_time, f.flow_id, l.attack_type,
       CASE WHEN l.attack_type = 'normal' THEN 0.0 WHEN l.attack_type IS NOT NULL THEN 1.0 END::DOUBLE AS label
FROM conns c LEFT JOIN fits f USING (conn_id) LEFT JOIN flow_labels l USING (flow_id)"""

TIME_TRAFFIC_CTE = f"""{CONNECTIONS_CTE},
timed AS (
    SELECT *, epoch_us(start_time) AS t, CASE WHEN flag = 'S0' THEN 1 ELSE 0 END AS s0,
           CASE WHEN flag = 'REJ' THEN 1 ELSE 0 END AS rej FROM conns
),
tw AS (
    SELECT conn_id,
           count(*) OVER h AS cnt, sum(s0) OVER h AS h_s0, sum(rej) OVER h AS h_rej,
           count(*) OVER s AS srv, sum(s0) OVER s AS s_s0, sum(rej) OVER s AS s_rej,
           count(*) OVER hs AS both_n
    FROM timed
    WINDOW h AS (PARTITION BY dst_ip ORDER BY t RANGE BETWEEN 2000000 PRECEDING AND CURRENT ROW),
           s AS (PARTITION BY service ORDER BY t RANGE BETWEEN 2000000 PRECEDING AND CURRENT ROW),
           hs AS (PARTITION BY dst_ip, service ORDER BY t RANGE BETWEEN 2000000 PRECEDING AND CURRENT ROW)
),
time_features AS (
    SELECT conn_id, CAST(cnt AS BIGINT) AS count, CAST(srv AS BIGINT) AS srv_count,
           h_s0 / cnt AS serror_rate, s_s0 / srv AS srv_serror_rate, h_rej / cnt AS rerror_rate,
           s_rej / srv AS srv_rerror_rate, both_n / cnt AS same_srv_rate, 1 - both_n / cnt AS diff_srv_rate,
           1 - both_n / srv AS srv_diff_host_rate
    FROM tw
)"""

TIME_TRAFFIC_FEATURES_SQL = f"WITH {TIME_TRAFFIC_CTE}\nSELECT * FROM time_features"

HOST_TRAFFIC_CTE = f"""{TIME_TRAFFIC_CTE},
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY dst_ip ORDER BY t, conn_id) AS r,
              row_number() OVER (PARTITION BY service ORDER BY t, conn_id) AS q
    FROM timed
),
hw AS (
    SELECT conn_id,
           count(*) OVER hr AS n, sum(s0) OVER hr AS h_s0, sum(rej) OVER hr AS h_rej,
           count(*) OVER hsr AS ns, sum(s0) OVER hsr AS hs_s0, sum(rej) OVER hsr AS hs_rej,
           count(*) OVER hpr AS hp, count(*) OVER sq AS svc, count(*) OVER shq AS svc_same_host
    FROM ranked
    WINDOW hr AS (PARTITION BY dst_ip ORDER BY r ROWS BETWEEN 99 PRECEDING AND CURRENT ROW),
           hsr AS (PARTITION BY dst_ip, service ORDER BY r RANGE BETWEEN 99 PRECEDING AND CURRENT ROW),
           hpr AS (PARTITION BY dst_ip, src_port ORDER BY r RANGE BETWEEN 99 PRECEDING AND CURRENT ROW),
           sq AS (PARTITION BY service ORDER BY q ROWS BETWEEN 99 PRECEDING AND CURRENT ROW),
           shq AS (PARTITION BY service, dst_ip ORDER BY q RANGE BETWEEN 99 PRECEDING AND CURRENT ROW)
),
host_features AS (
    SELECT conn_id, CAST(n AS BIGINT) AS dst_host_count, CAST(ns AS BIGINT) AS dst_host_srv_count,
           ns / n AS dst_host_same_srv_rate, 1 - ns / n AS dst_host_diff_srv_rate,
           hp / n AS dst_host_same_src_port_rate, (svc - svc_same_host) / svc AS dst_host_srv_diff_host_rate,
           h_s0 / n AS dst_host_serror_rate, hs_s0 / ns AS dst_host_srv_serror_rate,
           h_rej / n AS dst_host_rerror_rate, hs_rej / ns AS dst_host_srv_rerror_rate
    FROM hw
)"""

HOST_TRAFFIC_FEATURES_SQL = f"WITH {HOST_TRAFFIC_CTE}\nSELECT * FROM host_features"

PACKET_CONNECTION_JOB_SQL = f"""WITH {HOST_TRAFFIC_CTE}
SELECT c.*, t.* EXCLUDE (conn_id), h.* EXCLUDE (conn_id)
FROM conns c JOIN time_features t USING (conn_id) JOIN host_features h USING (conn_id)"""

SCAN_SUSPECTS_SQL = f"""WITH {CONNECTIONS_CTE}
SELECT src_ip, to_timestamp(floor(epoch_us(start_time) / 3600000000) * 3600) AS hour_start,
       CAST(count(*) AS BIGINT) AS probes, CAST(count(DISTINCT (dst_ip, dst_port)) AS BIGINT) AS targets,
       CAST(count(DISTINCT dst_ip) AS BIGINT) AS hosts
FROM conns WHERE flag IN ('REJ', 'S0') GROUP BY 1, 2
HAVING count(DISTINCT (dst_ip, dst_port)) >= 20"""

# Per-source sessions: runs of packets whose gaps are at most 60 seconds.
PACKET_STREAM_SESSIONS_SQL = f"""WITH {CLEAN_CTE},
marked AS (
    SELECT *, CASE WHEN epoch_us(event_time) - lag(epoch_us(event_time)) OVER w <= 60000000 THEN 0 ELSE 1 END AS starts
    FROM clean WINDOW w AS (PARTITION BY src_ip ORDER BY event_time, packet_id)
),
numbered AS (
    SELECT *, sum(starts) OVER (PARTITION BY src_ip ORDER BY event_time, packet_id
                                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session_no
    FROM marked
)
SELECT src_ip, min(event_time) AS session_start, max(event_time) + INTERVAL 60 SECOND AS session_end,
       CAST(count(*) AS BIGINT) AS packets, CAST(sum(payload_len) AS BIGINT) AS payload_bytes,
       CAST(count(DISTINCT dst_ip) AS BIGINT) AS destinations
FROM numbered GROUP BY src_ip, session_no"""
