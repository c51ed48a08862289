-- process_activity_profile
WITH events_clean AS (
    SELECT DISTINCT host, seq, ts_ns, probe, pid, comm FROM trace_events
    WHERE host IS NOT NULL AND seq IS NOT NULL AND ts_ns IS NOT NULL
),
trace AS (
    SELECT e.*, c.category FROM events_clean e JOIN probe_catalog c ON e.probe = c.probe
    WHERE e.comm IS NULL OR e.comm NOT IN ('bpftrace', 'tracer.bt', 'tcpconnect.py', 'dddos.py')
)
SELECT host, comm, count(*) AS n_events, count(DISTINCT pid) AS n_pids,
       count(*) FILTER (WHERE category = 'file_system') AS file_system,
       count(*) FILTER (WHERE category = 'process_control') AS process_control,
       count(*) FILTER (WHERE category = 'network') AS network,
       count(*) FILTER (WHERE category = 'security') AS security,
       count(*) FILTER (WHERE category = 'scheduler') AS scheduler,
       count(*) FILTER (WHERE category = 'kernel_module') AS kernel_module,
       count(*) FILTER (WHERE category = 'cpu_frequency') AS cpu_frequency
FROM trace GROUP BY host, comm
