-- connection_log_from_messages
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
SELECT host, ts, pid, task AS comm,
       concat_ws('.', a & 255, (a >> 8) & 255, (a >> 16) & 255, (a >> 24) & 255) AS saddr,
       concat_ws('.', b & 255, (b >> 8) & 255, (b >> 16) & 255, (b >> 24) & 255) AS daddr,
       CAST(t[4] AS INTEGER) AS dport
FROM (SELECT *, CAST(('0x' || t[2]) AS BIGINT) AS a, CAST(('0x' || t[3]) AS BIGINT) AS b
      FROM reasons WHERE reason = 'ok')
