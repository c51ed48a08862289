"""Matching connections to flood episodes of the same host."""

import random

import pytest

from tracelake.plans.fleet import flood_connections

EPISODES = "host string, run_start_ts_ns long, first_alert_seq long, first_alert_ts_ns long, " \
           "last_alert_ts_ns long, n_alerts long, max_n_packets long"
CONS = "host string, seq long, ts_ns long, pid long, comm string, daddr string, dport int"


@pytest.mark.parametrize("bucket_ns", [7, 100, 10**6])
def test_interval_match_equals_brute_force(spark, bucket_ns):
    rnd = random.Random(3)
    eps, cons = [], []
    for h in ("a", "b"):
        t = 0
        for k in range(40):
            t += rnd.randint(1, 300)
            length = rnd.randint(0, 250)
            eps.append((h, t, 1000 * k, t, t + length, 1, 1001))
            t += length + 1
        for s in range(400):
            cons.append((h, s, rnd.randint(0, t + 10), 1, "c", "1.2.3.4", 80))
    got = flood_connections(spark.createDataFrame(eps, EPISODES),
                            spark.createDataFrame(cons, CONS), bucket_ns=bucket_ns)
    got = sorted((r["host"], r["seq"], r["first_alert_seq"]) for r in got.collect())
    want = sorted((c[0], c[1], e[2]) for c in cons for e in eps
                  if c[0] == e[0] and e[1] <= c[2] <= e[4])
    assert got == want and len(want) > 50
