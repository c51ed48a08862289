-- message_rejects
WITH classified AS (
    SELECT *, string_split(msg, ' ') AS t FROM trace_messages
),
reasons AS (
    SELECT *, CASE
        WHEN msg IS NULL OR len(t) <> 4 OR t[1] <> 'trace_tcp4connect' THEN 'other_tracer'
        WHEN NOT (regexp_full_match(t[2], '[0-9a-fA-F]{1,8}') AND regexp_full_match(t[3], '[0-9a-fA-F]{1,8}'))
            THEN 'bad_address'
        WHEN NOT (regexp_full_match(t[4], '[0-9]{1,5}') AND TRY_CAST(t[4] AS INTEGER) <= 65535) THEN 'bad_port'
        ELSE 'ok' END AS reason
    FROM classified
)
SELECT host, reason, count(*) AS n_messages FROM reasons GROUP BY host, reason
