-- flood_episode_overlap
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
boots AS (
    SELECT DISTINCT host, boot_unix_ns FROM captures WHERE boot_unix_ns IS NOT NULL
),
timed AS (
    SELECT host, first_alert_seq, first + boot_unix_ns AS s, last + boot_unix_ns AS e FROM episodes JOIN boots USING (host)
),
links AS (
    SELECT a.host, a.first_alert_seq, b.host AS host2, b.first_alert_seq AS seq2, b.s AS s2
    FROM timed a JOIN timed b ON a.host <> b.host AND a.s <= b.e AND b.s <= a.e
),
reach AS (
    SELECT host, first_alert_seq, host AS at_host, first_alert_seq AS at_seq, s AS at_s FROM timed
    UNION
    SELECT r.host, r.first_alert_seq, l.host2, l.seq2, l.s2 FROM reach r JOIN links l ON l.host = r.at_host AND l.first_alert_seq = r.at_seq
)
SELECT t.host, t.first_alert_seq, t.s AS start_unix_ns, t.e AS end_unix_ns,
       (SELECT count(*) FROM links l WHERE l.host = t.host AND l.first_alert_seq = t.first_alert_seq) AS n_overlapping,
       (SELECT min(at_s) FROM reach r WHERE r.host = t.host AND r.first_alert_seq = t.first_alert_seq) AS incident_start_unix_ns
FROM timed t WHERE (t.host, t.first_alert_seq) IN (SELECT (host, first_alert_seq) FROM links)
