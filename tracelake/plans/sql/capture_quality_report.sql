-- capture_quality_report
WITH unused AS (SELECT 1)
SELECT 'packets' AS source, host, count(*) AS n_rows,
       count(*) FILTER (WHERE seq IS NULL OR ts_ns IS NULL) AS n_null_key,
       count(*) FILTER (WHERE seq IS NOT NULL AND ts_ns IS NOT NULL)
         - count(DISTINCT seq) FILTER (WHERE seq IS NOT NULL AND ts_ns IS NOT NULL) AS n_repeats,
       CAST(0 AS BIGINT) AS n_bad_phase
FROM packets GROUP BY host
UNION ALL
SELECT 'trace_events' AS source, host, count(*) AS n_rows,
       count(*) FILTER (WHERE seq IS NULL OR ts_ns IS NULL) AS n_null_key,
       count(*) FILTER (WHERE seq IS NOT NULL AND ts_ns IS NOT NULL)
         - count(DISTINCT seq) FILTER (WHERE seq IS NOT NULL AND ts_ns IS NOT NULL) AS n_repeats,
       CAST(0 AS BIGINT) AS n_bad_phase
FROM trace_events GROUP BY host
UNION ALL
SELECT 'connect_calls' AS source, host, count(*) AS n_rows,
       count(*) FILTER (WHERE seq IS NULL OR ts_ns IS NULL) AS n_null_key,
       count(*) FILTER (WHERE seq IS NOT NULL AND ts_ns IS NOT NULL)
         - count(DISTINCT seq) FILTER (WHERE seq IS NOT NULL AND ts_ns IS NOT NULL) AS n_repeats,
       count(DISTINCT seq) FILTER (WHERE seq IS NOT NULL AND ts_ns IS NOT NULL AND (phase IS NULL OR phase NOT IN ('entry', 'return'))) AS n_bad_phase
FROM connect_calls GROUP BY host
