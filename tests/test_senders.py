"""Main senders of floods: exact where they fit, within the stated error where they do not."""

import random
from collections import Counter

from frames import duckdb_result

from tracelake.plans.sql import oracle_queries
from tracelake.streaming.senders import heaviest, stream_flood_top_senders


def test_summaries_add_up_within_their_error(spark):
    rng = random.Random(1)
    true, kept, n = Counter(), [], 0
    for _ in range(3):
        batch = Counter(int(rng.paretovariate(0.7)) % 5000 or None for _ in range(3000))
        true, n = true + batch, n + 3000
        counts = Counter(batch)
        for r in kept:
            counts[r["saddr_raw"]] += r["n"]
        rows = spark.createDataFrame([("h", s, c) for s, c in counts.items()], "host string, saddr_raw long, n long")
        kept = heaviest(rows, ["host"], counters=20, parts=3).collect()
        assert 0 < len(kept) <= 20
        found = {r["saddr_raw"]: r["n"] for r in kept}
        assert all(0 <= c - found.get(s, 0) <= n / 20 for s, c in true.items())


def check(got, exact):
    """Rows of the stream against exact counts of every sender, by the stated error."""
    found = {(r["host"], r["first_alert_seq"], r["saddr"]): (r["n_packets"], r["run_packets"]) for r in got}
    assert len(found) == len(got) > 0
    for r in exact:
        n, total = found.pop((r.host, r.first_alert_seq, r.saddr), (None, r.run_packets))
        assert total == r.run_packets
        assert n is not None or r.n_packets < 0.02 * total
        assert n is None or (r.n_packets >= 0.01 * total and 0 <= r.n_packets - n <= 0.01 * total)
    assert not found


def test_senders_of_recorded_floods(spark, data_dir, tmp_path):
    root = f"{data_dir}/sf0.01"
    exact = list(duckdb_result(oracle_queries()["flood_attribution_job"], root).itertuples())
    check(stream_flood_top_senders(spark, root).collect(), exact)
    # In three parts by time, with a restart: floods that go on keep their senders.
    rows = spark.read.parquet(f"{root}/ip_packets.parquet")
    alerts = spark.createDataFrame([(e.host, e.first_alert_seq) for e in exact], "host string, seq long").distinct()
    times = sorted(r["ts_ns"] for r in rows.join(alerts, ["host", "seq"]).collect())
    cuts = [-1, times[len(times) // 3], times[-1], 1 << 62]
    for k in range(3):
        part = rows.where((rows.ts_ns > cuts[k]) & (rows.ts_ns <= cuts[k + 1]))
        part.coalesce(1).write.parquet(f"{tmp_path}/feed/{k}")
        got = stream_flood_top_senders(spark, root, str(tmp_path / "out"), source=f"{tmp_path}/feed/*/*.parquet", max_files_per_trigger=1)
    check(got.collect(), exact)
