-- flood_detection_host_settings
WITH settings AS (
    SELECT DISTINCT host, max_packets, gap_ns FROM captures
),
packets_clean AS (
    SELECT DISTINCT p.host, seq, ts_ns, CASE WHEN max_packets >= 1 THEN max_packets ELSE 1000 END AS max_packets,
           CASE WHEN gap_ns >= 1 THEN gap_ns ELSE 1000000 END AS gap_ns
    FROM packets p LEFT JOIN settings s ON p.host = s.host WHERE seq IS NOT NULL AND ts_ns IS NOT NULL
),
gaps AS (
    SELECT *, ts_ns - lag(ts_ns) OVER (PARTITION BY host ORDER BY ts_ns, seq) AS gap FROM packets_clean
),
numbered AS (
    SELECT *, count(*) FILTER (WHERE gap >= gap_ns) OVER (PARTITION BY host ORDER BY ts_ns, seq ROWS UNBOUNDED PRECEDING) AS run
    FROM gaps
),
counted AS (
    SELECT *, row_number() OVER (PARTITION BY host, run ORDER BY ts_ns, seq) - CAST(run > 0 AS INTEGER) AS n_packets FROM numbered
)
SELECT host, seq, ts_ns, n_packets, max_packets, gap_ns FROM counted WHERE n_packets > max_packets
