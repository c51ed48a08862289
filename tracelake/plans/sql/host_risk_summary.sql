-- host_risk_summary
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
),
events_clean AS (
    SELECT DISTINCT host, seq, ts_ns, probe, pid, comm FROM trace_events
    WHERE host IS NOT NULL AND seq IS NOT NULL AND ts_ns IS NOT NULL
),
trace AS (
    SELECT e.*, c.category FROM events_clean e JOIN probe_catalog c ON e.probe = c.probe
    WHERE e.comm IS NULL OR e.comm NOT IN ('bpftrace', 'tracer.bt', 'tcpconnect.py', 'dddos.py')
),
hosts AS (
    SELECT host FROM packets WHERE seq IS NOT NULL AND ts_ns IS NOT NULL
    UNION SELECT host FROM connect_calls WHERE seq IS NOT NULL AND ts_ns IS NOT NULL
    UNION SELECT host FROM trace_events WHERE seq IS NOT NULL AND ts_ns IS NOT NULL
)
SELECT h.host,
       (SELECT count(*) FROM counted c WHERE c.host = h.host AND n_packets > 1000) AS n_alerts,
       (SELECT count(*) FROM connections c WHERE c.host = h.host) AS n_connections,
       (SELECT count(*) FROM pairs p WHERE p.host = h.host AND (ret <> 0 OR ret IS NULL)) AS n_failed_connects,
       (SELECT count(*) FROM trace t WHERE t.host = h.host AND category = 'security') AS n_security_events,
       (SELECT count(*) FROM trace t WHERE t.host = h.host AND category = 'kernel_module') AS n_kernel_module_events
FROM hosts h WHERE h.host IS NOT NULL
