-- message_call_reconciliation
WITH calls_clean AS (
    SELECT DISTINCT * FROM connect_calls
    WHERE host IS NOT NULL AND seq IS NOT NULL AND ts_ns IS NOT NULL
      AND phase IN ('entry', 'return')
),
calls_seq AS (
    SELECT *, lag(phase) OVER w AS prev_phase, lag(seq) OVER w AS prev_seq,
           lag(ts_ns) OVER w AS prev_ts_ns, lag(sock_id) OVER w AS prev_sock_id,
           lead(phase) OVER w AS next_phase, lead(seq) OVER w AS next_seq,
           lead(ts_ns) OVER w AS next_ts_ns
    FROM calls_clean WINDOW w AS (PARTITION BY host, tid ORDER BY ts_ns, seq)
),
pairs AS (
    SELECT host, seq, ts_ns, tid, comm, ret, saddr_raw, daddr_raw, dport_raw,
           prev_sock_id AS sock_id, prev_seq AS entry_seq, prev_ts_ns AS entry_ts_ns
    FROM calls_seq WHERE phase = 'return' AND prev_phase = 'entry'
),
connections AS (
    SELECT host, seq, ts_ns, tid AS pid, comm,
           CASE WHEN saddr_raw IS NOT NULL THEN concat_ws('.', saddr_raw & 255, (saddr_raw >> 8) & 255,
                (saddr_raw >> 16) & 255, (saddr_raw >> 24) & 255) END AS saddr,
           CASE WHEN daddr_raw IS NOT NULL THEN concat_ws('.', daddr_raw & 255, (daddr_raw >> 8) & 255,
                (daddr_raw >> 16) & 255, (daddr_raw >> 24) & 255) END AS daddr,
           CAST((dport_raw % 256) * 256 + dport_raw // 256 AS INTEGER) AS dport
    FROM pairs WHERE ret = 0
),
classified AS (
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
),
from_messages AS (
    SELECT host, pid, task AS comm,
           concat_ws('.', a & 255, (a >> 8) & 255, (a >> 16) & 255, (a >> 24) & 255) AS saddr,
           concat_ws('.', b & 255, (b >> 8) & 255, (b >> 16) & 255, (b >> 24) & 255) AS daddr,
           CAST(t[4] AS INTEGER) AS dport
    FROM (SELECT *, CAST(('0x' || t[2]) AS BIGINT) AS a, CAST(('0x' || t[3]) AS BIGINT) AS b
          FROM reasons WHERE reason = 'ok')
),
per AS (
    SELECT host, pid, comm, saddr, daddr, dport, sum(c) AS c, sum(m) AS m FROM (
        SELECT host, pid, comm, saddr, daddr, dport, 1 AS c, 0 AS m FROM connections
        UNION ALL SELECT host, pid, comm, saddr, daddr, dport, 0 AS c, 1 AS m FROM from_messages)
    GROUP BY host, pid, comm, saddr, daddr, dport
)
SELECT host, CAST(sum(c) AS BIGINT) AS n_from_calls, CAST(sum(m) AS BIGINT) AS n_from_messages,
       CAST(sum(least(c, m)) AS BIGINT) AS n_matched
FROM per GROUP BY host
