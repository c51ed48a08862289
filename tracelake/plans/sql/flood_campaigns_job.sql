-- flood_campaigns_job
WITH RECURSIVE packets_clean AS (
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
),
shares AS (
    SELECT host, first_alert_seq AS seq, saddr, count(*) AS n, any_value(run_packets) AS total
    FROM named WHERE first_alert_seq IS NOT NULL GROUP BY ALL
),
links AS (
    SELECT a.host, a.seq, b.host AS host2, b.seq AS seq2
    FROM shares a JOIN shares b ON a.saddr = b.saddr AND (a.host, a.seq) <> (b.host, b.seq)
    GROUP BY ALL HAVING 10 * sum(least(a.n * b.total, b.n * a.total)) >= any_value(a.total * b.total)
),
reach AS (
    SELECT DISTINCT host, seq, host AS host2, seq AS seq2 FROM shares
    UNION
    SELECT r.host, r.seq, l.host2, l.seq2 FROM reach r JOIN links l ON l.host = r.host2 AND l.seq = r.seq2
),
campaigns AS (
    SELECT host, seq, min((host2, seq2)) AS campaign FROM reach GROUP BY host, seq
)
SELECT c.host, c.seq AS first_alert_seq, campaign[1] AS campaign_host, campaign[2] AS campaign_seq,
       count(DISTINCT (r.host2, r.seq2)) AS n_episodes, count(DISTINCT r.host2) AS n_hosts, count(DISTINCT s.saddr) AS n_senders
FROM campaigns c JOIN reach r USING (host, seq) JOIN shares s ON s.host = r.host2 AND s.seq = r.seq2
GROUP BY ALL
