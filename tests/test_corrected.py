"""Alerts over packets in any order equal those of one batch job after every micro-batch."""

import random

import pytest

from tracelake.operators import bursts, ordered
from tracelake.schemas import PACKETS
from tracelake.streaming import corrected


def random_packets(rng):
    rows = []
    for host in "abc":
        ts = rng.randrange(500)
        for seq in range(rng.choice([30, 120])):
            ts += rng.choice([0, 1, 2, 3, 4, 5, 9, 9, 10, 300])
            rows.append((host, seq, ts))
    return rows


@pytest.mark.parametrize("seed, rows_per_bucket", [(1, 2_000_000), (2, 10)])
def test_every_batch_leaves_the_alerts_of_all_packets(spark, tmp_path, monkeypatch, seed, rows_per_bucket):
    monkeypatch.setattr(corrected, "SLICE_BITS", 5)
    monkeypatch.setattr(ordered, "ROWS_PER_BUCKET", rows_per_bucket)
    rng = random.Random(seed)
    rows = random_packets(rng)
    # Mostly in order, some very late, some twice.
    arrival = sorted(rows + rng.sample(rows, 20), key=lambda r: r[2] + rng.choice([0, 0, 0, 50, 2000]))
    table, so_far = corrected.CorrectedAlerts(str(tmp_path), max_packets=3, gap_ns=10), []
    table.packets.fan = table.slices.fan = 2
    withdrawn, before = 0, set()
    for k in range(5):
        batch = arrival[k * len(arrival) // 5:(k + 1) * len(arrival) // 5]
        so_far += batch
        for _ in range(1 + k % 2):  # a batch that is handed over again changes nothing
            table.add(spark.createDataFrame(batch, PACKETS), k)
        got = {tuple(r) for r in table.read(spark).collect()}
        assert got == {tuple(r) for r in bursts.burst_alerts(spark.createDataFrame(so_far, PACKETS), 3, 10, bucket_ns=None).collect()}
        withdrawn, before = withdrawn + len(before - got), got
    assert withdrawn and before


def test_first_packet_of_a_host_arrives_last(spark, tmp_path):
    table = corrected.CorrectedAlerts(str(tmp_path), max_packets=2, gap_ns=10)
    table.add(spark.createDataFrame([("h", k, 10**12 + k) for k in (5, 6, 7)], PACKETS), 0)
    assert [tuple(r)[1::2] for r in table.read(spark).collect()] == [(7, 3)]
    table.add(spark.createDataFrame([("h", 1, 5)], PACKETS), 1)
    assert table.read(spark).count() == 0
