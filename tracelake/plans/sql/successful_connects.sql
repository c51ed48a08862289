-- successful_connects: paired calls with return code 0
WITH calls_clean AS (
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
)
SELECT host, seq, ts_ns, tid, comm, ret, saddr_raw, daddr_raw, dport_raw, sock_id, entry_seq FROM pairs WHERE ret = 0
