-- threshold_sweep
WITH packets_clean AS (
    SELECT DISTINCT host, seq, ts_ns FROM packets
    WHERE host IS NOT NULL AND seq IS NOT NULL AND ts_ns IS NOT NULL
),
grid_gap AS (SELECT unnest([100000, 500000, 1000000, 2000000]) AS gap_ns),
grid_max AS (SELECT unnest([100, 500, 1000, 5000]) AS max_packets),
ordered AS (
    SELECT p.*, g.gap_ns, row_number() OVER w AS i, ts_ns - lag(ts_ns) OVER w AS gap
    FROM packets_clean p CROSS JOIN grid_gap g
    WINDOW w AS (PARTITION BY host, gap_ns ORDER BY ts_ns, seq)
),
counted AS (
    SELECT host, gap_ns, i - coalesce(max(CASE WHEN gap >= gap_ns THEN i END) OVER (
        PARTITION BY host, gap_ns ORDER BY ts_ns, seq ROWS UNBOUNDED PRECEDING), 0) AS n_packets
    FROM ordered
)
SELECT host, CAST(max_packets AS BIGINT) AS max_packets, CAST(gap_ns AS BIGINT) AS gap_ns,
       count(*) FILTER (WHERE n_packets > max_packets) AS n_alerts,
       count(*) FILTER (WHERE n_packets = max_packets + 1) AS n_episodes
FROM counted CROSS JOIN grid_max GROUP BY host, max_packets, gap_ns
