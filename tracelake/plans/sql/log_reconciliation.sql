-- log_reconciliation
WITH events_clean AS (
    SELECT DISTINCT host, seq, ts_ns, probe, pid, comm FROM trace_events
    WHERE host IS NOT NULL AND seq IS NOT NULL AND ts_ns IS NOT NULL
),
recorded AS (
    SELECT e.host, e.ts_ns, e.probe, e.pid, coalesce(e.comm, '') AS comm
    FROM events_clean e JOIN probe_catalog c ON e.probe = c.probe
    WHERE e.comm IS NULL OR e.comm NOT IN ('bpftrace', 'tracer.bt', 'tcpconnect.py', 'dddos.py')
),
lines AS (
    SELECT host, regexp_replace(value, '\r$', '') AS line FROM trace_log
),
fields AS (
    SELECT host, regexp_matches(line, '^([^|]*)\|([^|]*)\|([^|]*)\|', 's') AS has4,
           regexp_extract(line, '^([^|]*)\|([^|]*)\|([^|]*)\|(.*)$', ['f1', 'f2', 'f3', 'f4'], 's') AS f
    FROM lines
),
logged AS (
    SELECT host, CAST(f.f1 AS BIGINT) AS ts_ns, f.f2 AS probe, CAST(f.f3 AS BIGINT) AS pid, f.f4 AS comm
    FROM fields
    WHERE has4 AND regexp_full_match(f.f1, '[0-9]+') AND TRY_CAST(f.f1 AS BIGINT) IS NOT NULL
      AND regexp_full_match(f.f3, '-?[0-9]+') AND TRY_CAST(f.f3 AS BIGINT) IS NOT NULL
      AND length(f.f2) > 0
),
per_event AS (
    SELECT host, ts_ns, probe, pid, comm, sum(r) AS r, sum(g) AS g FROM (
        SELECT *, 1 AS r, 0 AS g FROM recorded
        UNION ALL SELECT *, 0 AS r, 1 AS g FROM logged)
    GROUP BY host, ts_ns, probe, pid, comm
)
SELECT host, CAST(sum(r) AS BIGINT) AS n_recorded, CAST(sum(g) AS BIGINT) AS n_logged,
       CAST(sum(least(r, g)) AS BIGINT) AS n_matched,
       CAST(sum(greatest(r - g, 0)) AS BIGINT) AS n_only_recorded,
       CAST(sum(greatest(g - r, 0)) AS BIGINT) AS n_only_logged
FROM per_event GROUP BY host
