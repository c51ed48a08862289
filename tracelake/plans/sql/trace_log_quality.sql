-- trace_log_quality
WITH lines AS (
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
SELECT host, count(*) AS n_lines, count(*) FILTER (WHERE is_event) AS n_events,
       count(*) FILTER (WHERE NOT is_event AND regexp_full_match(line, '\s*')) AS n_blank,
       count(*) FILTER (WHERE NOT is_event AND NOT regexp_full_match(line, '\s*')) AS n_other
FROM parsed GROUP BY host
