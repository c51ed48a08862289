-- activity_trace_job
WITH events_clean AS (
    SELECT DISTINCT host, seq, ts_ns, probe, pid, comm FROM trace_events
    WHERE host IS NOT NULL AND seq IS NOT NULL AND ts_ns IS NOT NULL
),
trace AS (
    SELECT e.*, c.category FROM events_clean e JOIN probe_catalog c ON e.probe = c.probe
    WHERE e.comm IS NULL OR e.comm NOT IN ('bpftrace', 'tracer.bt', 'tcpconnect.py', 'dddos.py')
)
SELECT host, seq, ts_ns, probe, pid, comm FROM trace
