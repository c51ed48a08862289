-- unusual_process_behaviour
WITH trace AS (
    SELECT DISTINCT host, seq, ts_ns, probe, pid, comm FROM trace_events
    WHERE host IS NOT NULL AND seq IS NOT NULL AND ts_ns IS NOT NULL AND comm IS NOT NULL
      AND probe IN (SELECT probe FROM probe_catalog)
      AND comm NOT IN ('bpftrace', 'tracer.bt', 'tcpconnect.py', 'dddos.py')
),
programs AS (
    SELECT host, comm, count(*) AS n_events, sum(count(*)) OVER (PARTITION BY comm) - count(*) AS n_other_events
    FROM trace GROUP BY host, comm
),
-- Every probe of a program, on every host that knows the program.
cells AS (
    SELECT p.*, probe, (SELECT count(*) FROM trace t WHERE t.host = p.host AND t.comm = p.comm AND t.probe = known.probe) AS here, known.n AS everywhere
    FROM programs p JOIN (SELECT comm, probe, count(*) AS n FROM trace GROUP BY comm, probe) known USING (comm)
    WHERE n_other_events > 0
),
shares AS (
    SELECT *, here / n_events AS p, (everywhere - here) / n_other_events AS q FROM cells
)
SELECT host, comm, n_events, n_other_events, count(*) FILTER (WHERE here > 0 AND here = everywhere) AS n_new_probes,
       sum(CASE WHEN p > 0 THEN p * log2(2 * p / (p + q)) ELSE 0 END + CASE WHEN q > 0 THEN q * log2(2 * q / (p + q)) ELSE 0 END) / 2 AS divergence
FROM shares GROUP BY host, comm, n_events, n_other_events
