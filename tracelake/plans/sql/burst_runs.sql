-- burst_runs
WITH packets_clean AS (
    SELECT DISTINCT host, seq, ts_ns FROM packets
    WHERE host IS NOT NULL AND seq IS NOT NULL AND ts_ns IS NOT NULL
),
packets_ordered AS (
    SELECT *, row_number() OVER w AS i, ts_ns - lag(ts_ns) OVER w AS gap
    FROM packets_clean WINDOW w AS (PARTITION BY host ORDER BY ts_ns, seq)
),
packets_counted AS (
    SELECT *, coalesce(max(CASE WHEN gap >= 1000000 THEN i END) OVER (
               PARTITION BY host ORDER BY ts_ns, seq ROWS UNBOUNDED PRECEDING), 0) AS r
    FROM packets_ordered
),
counted AS (
    SELECT host, seq, ts_ns, gap, i, i - r AS n_packets, greatest(r, 1) AS run_pos
    FROM packets_counted
),
runs AS (
    SELECT host,
           arg_min(seq, i) AS first_seq, min(ts_ns) AS first_ts_ns, max(ts_ns) AS last_ts_ns,
           count(*) AS run_packets, max(n_packets) AS max_n_packets,
           count(*) FILTER (WHERE n_packets > 1000) AS n_alerts,
           arg_min(seq, i) FILTER (WHERE n_packets > 1000) AS first_alert_seq,
           min(ts_ns) FILTER (WHERE n_packets > 1000) AS first_alert_ts_ns
    FROM counted
    GROUP BY host, run_pos
)
SELECT host, first_seq, first_ts_ns, last_ts_ns, run_packets, max_n_packets, n_alerts FROM runs
