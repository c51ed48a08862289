-- process_runs
WITH trace AS (
    SELECT DISTINCT host, seq, ts_ns, probe, pid, comm FROM trace_events
    WHERE host IS NOT NULL AND seq IS NOT NULL AND ts_ns IS NOT NULL
      AND probe IN (SELECT probe FROM probe_catalog)
      AND coalesce(comm, '') NOT IN ('bpftrace', 'tracer.bt', 'tcpconnect.py', 'dddos.py')
),
numbered AS (
    SELECT *, count(*) FILTER (WHERE probe = 'tracepoint:sched:sched_process_exec') OVER (
        PARTITION BY host, pid ORDER BY ts_ns, seq ROWS UNBOUNDED PRECEDING) AS run
    FROM trace
),
placed AS (
    SELECT *, row_number() OVER (PARTITION BY host, pid, run ORDER BY ts_ns, seq) AS i,
           row_number() OVER (PARTITION BY host, pid, run ORDER BY ts_ns DESC, seq DESC) AS left_over
    FROM numbered
)
SELECT host, max(seq) FILTER (WHERE i = 1) AS start_seq, min(ts_ns) AS start_ts_ns, max(ts_ns) AS end_ts_ns, pid,
       max(comm) FILTER (WHERE i = 1) AS comm,
       max(probe) FILTER (WHERE i = 1) = 'tracepoint:sched:sched_process_exec' AS seen_start,
       max(probe) FILTER (WHERE left_over = 1) = 'tracepoint:sched:sched_process_exit' AS exited,
       count(*) AS n_events
FROM placed GROUP BY host, pid, run
