-- filter_messages: trace-pipe lines of exactly four single-space tokens tagged trace_tcp4connect
SELECT host, task, pid, cpu, flags, ts, msg FROM trace_messages
WHERE host IS NOT NULL AND msg IS NOT NULL
  AND len(string_split(msg, ' ')) = 4 AND string_split(msg, ' ')[1] = 'trace_tcp4connect'
