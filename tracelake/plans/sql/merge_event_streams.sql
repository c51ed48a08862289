-- merge_event_streams
WITH events_clean AS (
    SELECT DISTINCT host, seq, ts_ns, probe, pid, comm FROM trace_events
    WHERE host IS NOT NULL AND seq IS NOT NULL AND ts_ns IS NOT NULL
),
trace AS (
    SELECT e.*, c.category FROM events_clean e JOIN probe_catalog c ON e.probe = c.probe
    WHERE e.comm IS NULL OR e.comm NOT IN ('bpftrace', 'tracer.bt', 'tcpconnect.py', 'dddos.py')
),
lines AS (
    SELECT host, value, regexp_replace(value, '\r$', '') AS line FROM trace_log
),
fields AS (
    SELECT *, regexp_matches(line, '^([^|]*)\|([^|]*)\|([^|]*)\|', 's') AS has4,
           regexp_extract(line, '^([^|]*)\|([^|]*)\|([^|]*)\|(.*)$', ['f1', 'f2', 'f3', 'f4'], 's') AS f
    FROM lines
),
parsed AS (
    SELECT host, value, line,
           has4 AND regexp_full_match(f.f1, '[0-9]+') AND TRY_CAST(f.f1 AS BIGINT) IS NOT NULL
                AND regexp_full_match(f.f3, '-?[0-9]+') AND TRY_CAST(f.f3 AS BIGINT) IS NOT NULL
                AND length(f.f2) > 0 AS is_event,
           TRY_CAST(f.f1 AS BIGINT) AS ts_ns, f.f2 AS probe, TRY_CAST(f.f3 AS BIGINT) AS pid,
           f.f4 AS comm
    FROM fields
)
SELECT host, ts_ns, probe, pid, comm, 'events' AS source FROM events_clean
UNION ALL
SELECT host, ts_ns, probe, pid, comm, 'log' AS source FROM parsed WHERE is_event
