-- alert_report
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
)
SELECT host, seq, printf('%-26s %s %d',
    CASE WHEN (ts_ns // 1000) % 1000000 = 0 THEN strftime(make_timestamp(ts_ns // 1000), '%Y-%m-%d %H:%M:%S')
         ELSE strftime(make_timestamp(ts_ns // 1000), '%Y-%m-%d %H:%M:%S.%f') END,
    'DDOS Attack => nb of packets up to now : ', n_packets) AS line
FROM counted WHERE n_packets > 1000
