-- category_coverage
WITH events_clean AS (
    SELECT DISTINCT host, seq, ts_ns, probe, pid, comm FROM trace_events
    WHERE host IS NOT NULL AND seq IS NOT NULL AND ts_ns IS NOT NULL
),
trace AS (
    SELECT e.*, c.category FROM events_clean e JOIN probe_catalog c ON e.probe = c.probe
    WHERE e.comm IS NULL OR e.comm NOT IN ('bpftrace', 'tracer.bt', 'tcpconnect.py', 'dddos.py')
),
coverage AS (
    SELECT h.host, c.probe, c.category,
           (SELECT count(*) FROM trace t WHERE t.host = h.host AND t.probe = c.probe) AS n_events
    FROM (SELECT DISTINCT host FROM events_clean) h CROSS JOIN probe_catalog c
)
SELECT host, category, count(*) AS n_probes, count(*) FILTER (WHERE n_events > 0) AS n_probes_seen,
       CAST(sum(n_events) AS BIGINT) AS n_events, sum(n_events) > 0 AS reached
FROM coverage GROUP BY host, category
