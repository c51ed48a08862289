-- connections_during_floods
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
),
calls_clean AS (
    SELECT DISTINCT * FROM connect_calls
    WHERE host IS NOT NULL AND seq IS NOT NULL AND ts_ns IS NOT NULL
      AND phase IN ('entry', 'return')
),
calls_seq AS (
    SELECT *, lag(phase) OVER w AS prev_phase, lag(seq) OVER w AS prev_seq,
           lag(ts_ns) OVER w AS prev_ts_ns, lag(sock_id) OVER w AS prev_sock_id,
           lead(phase) OVER w AS next_phase, lead(seq) OVER w AS next_seq,
           lead(ts_ns) OVER w AS next_ts_ns
    FROM calls_clean WINDOW w AS (PARTITION BY host, tid ORDER BY ts_ns, seq)
),
pairs AS (
    SELECT host, seq, ts_ns, tid, comm, ret, saddr_raw, daddr_raw, dport_raw,
           prev_sock_id AS sock_id, prev_seq AS entry_seq, prev_ts_ns AS entry_ts_ns
    FROM calls_seq WHERE phase = 'return' AND prev_phase = 'entry'
),
connections AS (
    SELECT host, seq, ts_ns, tid AS pid, comm,
           CASE WHEN saddr_raw IS NOT NULL THEN concat_ws('.', saddr_raw & 255, (saddr_raw >> 8) & 255,
                (saddr_raw >> 16) & 255, (saddr_raw >> 24) & 255) END AS saddr,
           CASE WHEN daddr_raw IS NOT NULL THEN concat_ws('.', daddr_raw & 255, (daddr_raw >> 8) & 255,
                (daddr_raw >> 16) & 255, (daddr_raw >> 24) & 255) END AS daddr,
           CAST((dport_raw % 256) * 256 + dport_raw // 256 AS INTEGER) AS dport
    FROM pairs WHERE ret = 0
)
SELECT c.host, c.seq, c.ts_ns, c.pid, c.comm, c.daddr, c.dport, r.first_alert_seq
FROM connections c JOIN runs r ON c.host = r.host AND r.n_alerts > 0
 AND r.first_ts_ns <= c.ts_ns AND c.ts_ns <= r.last_ts_ns
