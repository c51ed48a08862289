-- scan_captures: the packets table with null keys dropped and repeated deliveries kept
SELECT host, seq, ts_ns FROM packets
WHERE host IS NOT NULL AND seq IS NOT NULL AND ts_ns IS NOT NULL
