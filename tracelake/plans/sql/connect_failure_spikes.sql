-- connect_failure_spikes: minutes whose failed connects are at least 5 and more than
-- three times the host's mean per minute with any connect return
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
per_minute AS (
    SELECT host, ts_ns // 60000000000 AS minute,
           count(*) FILTER (WHERE prev_phase = 'entry' AND ret = 0) AS n_success,
           count(*) FILTER (WHERE prev_phase = 'entry' AND (ret <> 0 OR ret IS NULL)) AS n_failed,
           count(*) FILTER (WHERE prev_phase IS NULL OR prev_phase <> 'entry') AS n_unpaired
    FROM calls_seq WHERE phase = 'return'
    GROUP BY host, ts_ns // 60000000000
),
baseline AS (
    SELECT *, sum(n_failed) OVER (PARTITION BY host) AS total_failed,
           count(*) OVER (PARTITION BY host) AS active_minutes
    FROM per_minute
)
SELECT host, minute, n_success + n_failed + n_unpaired AS n_returns, n_failed,
       total_failed / active_minutes AS host_mean_failed
FROM baseline WHERE n_failed >= 5 AND n_failed * active_minutes > 3 * total_failed
