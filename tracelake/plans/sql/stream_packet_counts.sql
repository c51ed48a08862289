-- stream_packet_counts
WITH packets_clean AS (
    SELECT DISTINCT host, seq, ts_ns FROM packets
    WHERE host IS NOT NULL AND seq IS NOT NULL AND ts_ns IS NOT NULL
)
SELECT host, ts_ns // 1000000000 AS second, count(*) AS n_packets
FROM packets_clean GROUP BY host, ts_ns // 1000000000
