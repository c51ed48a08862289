-- flood_attribution_job
WITH packets_clean AS (
    SELECT DISTINCT host, seq, ts_ns, saddr_raw FROM ip_packets
    WHERE host IS NOT NULL AND seq IS NOT NULL AND ts_ns IS NOT NULL
),
gaps AS (
    SELECT *, ts_ns - lag(ts_ns) OVER (PARTITION BY host ORDER BY ts_ns, seq) AS gap FROM packets_clean
),
numbered AS (
    SELECT *, count(*) FILTER (WHERE gap >= 1000000) OVER (PARTITION BY host ORDER BY ts_ns, seq ROWS UNBOUNDED PRECEDING) AS run
    FROM gaps
),
counted AS (
    SELECT *, row_number() OVER (PARTITION BY host, run ORDER BY ts_ns, seq) - CAST(run > 0 AS INTEGER) AS n FROM numbered
),
episodes AS (
    SELECT host, run, min(seq) FILTER (WHERE n = 1001) AS first_alert_seq, count(*) AS run_packets,
           count(DISTINCT coalesce(saddr_raw, -1)) AS n_senders, min(ts_ns) AS first, max(ts_ns) AS last
    FROM counted GROUP BY host, run HAVING max(n) > 1000
),
named AS (
    SELECT c.*, e.first_alert_seq, e.run_packets, e.n_senders,
           CASE WHEN saddr_raw IS NOT NULL THEN concat_ws('.', saddr_raw & 255, (saddr_raw >> 8) & 255,
                (saddr_raw >> 16) & 255, (saddr_raw >> 24) & 255) END AS saddr
    FROM counted c LEFT JOIN episodes e USING (host, run)
)
SELECT host, first_alert_seq, saddr, count(*) AS n_packets, run_packets, n_senders
FROM named WHERE first_alert_seq IS NOT NULL GROUP BY ALL
