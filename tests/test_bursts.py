"""Burst counter, alerts, runs and episodes on hand-built packet streams."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tracelake.operators import bursts
from tracelake.schemas import PACKETS


def packets(spark, rows):
    return spark.createDataFrame(rows, PACKETS)


def counts(df):
    return {r["seq"]: r["n_packets"] for r in df.collect()}


def plain_counter(ts, gap_ns):
    """Straightforward per-packet loop over one host's ordered times."""
    out, n, last = [], None, None
    for t in ts:
        if last is None:
            n = 1
        elif t - last < gap_ns:
            n += 1
        else:
            n = 0
        out.append(n)
        last = t
    return out


H5_TS = [0, 5, 10, 15, 25, 30, 35, 40, 40, 100]


@pytest.mark.parametrize("bucket_ns", [None, 1, 7, 20, 1000])
def test_hand_case_counts_and_alerts(spark, bucket_ns):
    df = packets(spark, [("h0", i, t) for i, t in enumerate(H5_TS)])
    got = counts(bursts.burst_counter(df, gap_ns=10, bucket_ns=bucket_ns))
    assert [got[i] for i in range(10)] == [1, 2, 3, 4, 0, 1, 2, 3, 4, 0]
    alerts = bursts.burst_alerts(df, max_packets=2, gap_ns=10, bucket_ns=bucket_ns)
    assert sorted(r["seq"] for r in alerts.collect()) == [2, 3, 7, 8]
    gaps = {r["seq"]: r["gap"] for r in
            bursts.inter_arrival_gaps(df, bucket_ns=bucket_ns).collect()}
    assert [gaps[i] for i in range(10)] == [None, 5, 5, 5, 10, 5, 5, 5, 0, 60]


def run_of(spark, length, start_seq=0, start_ts=0, host="h0"):
    return [(host, start_seq + i, start_ts + i * 500_000) for i in range(length)]


@pytest.mark.parametrize("first_len,alerts", [(1000, 0), (1001, 1)])
def test_first_run_threshold(spark, first_len, alerts):
    got = bursts.burst_alerts(packets(spark, run_of(spark, first_len))).collect()
    assert len(got) == alerts
    assert all(r["n_packets"] == 1001 for r in got)


@pytest.mark.parametrize("later_len,alerts", [(1001, 0), (1002, 1)])
def test_later_run_needs_one_more(spark, later_len, alerts):
    rows = run_of(spark, 10) + run_of(spark, later_len, start_seq=100, start_ts=10**9)
    got = bursts.burst_alerts(packets(spark, rows)).collect()
    assert len(got) == alerts
    assert all(r["n_packets"] == 1001 for r in got)


def test_empty_and_single_packet(spark):
    assert bursts.burst_alerts(packets(spark, [])).count() == 0
    assert bursts.burst_alerts(packets(spark, [("h", 1, 5)]), max_packets=1).count() == 0


def test_gap_equal_to_threshold_resets(spark):
    df = packets(spark, [("h", 0, 0), ("h", 1, 999_999), ("h", 2, 1_999_999)])
    assert counts(bursts.burst_counter(df)) == {0: 1, 1: 2, 2: 0}


def test_copies_count_once_and_null_free(spark):
    rows = [("h", 0, 0), ("h", 1, 5), ("h", 1, 5), ("h", 2, 9)]
    assert counts(bursts.burst_counter(packets(spark, rows), gap_ns=10)) == {0: 1, 1: 2, 2: 3}


def random_stream(seed, hosts=3, n=3000):
    rng = np.random.default_rng(seed)
    rows = []
    for h in range(hosts):
        gaps = rng.choice([0, 10, 999, 1000, 1001, 50_000], size=n,
                          p=[0.1, 0.4, 0.2, 0.1, 0.1, 0.1])
        ts = np.cumsum(gaps)
        rows += [(f"host-{h}", int(i), int(t)) for i, t in enumerate(ts)]
    return rows


@pytest.mark.parametrize("bucket_ns", [1, 333, 5000, 10**9])
def test_bucketed_counter_equals_per_packet_loop(spark, bucket_ns):
    rows = random_stream(7)
    df = packets(spark, rows).repartition(5)
    got = {(r["host"], r["seq"]): r["n_packets"]
           for r in bursts.burst_counter(df, gap_ns=1000, bucket_ns=bucket_ns).collect()}
    for h in {r[0] for r in rows}:
        mine = sorted((t, s) for hh, s, t in rows if hh == h)
        want = plain_counter([t for t, _ in mine], 1000)
        assert [got[(h, s)] for _, s in mine] == want


def test_order_and_partitioning_do_not_matter(spark):
    rows = random_stream(11, hosts=2, n=800)
    a = counts(bursts.burst_counter(packets(spark, rows).repartition(1), gap_ns=1000,
                                    bucket_ns=None).filter(F.col("host") == "host-0"))
    b = counts(bursts.burst_counter(packets(spark, rows[::-1]).repartition(7), gap_ns=1000,
                                    bucket_ns=500).filter(F.col("host") == "host-0"))
    assert a == b


def test_hosts_do_not_affect_each_other(spark):
    alone = random_stream(3, hosts=1, n=500)
    other = [("zz", s, t + 3) for _, s, t in random_stream(4, hosts=1, n=500)]
    a = counts(bursts.burst_counter(packets(spark, alone), gap_ns=1000))
    b = counts(bursts.burst_counter(packets(spark, alone + other), gap_ns=1000)
               .filter(F.col("host") == "host-0"))
    assert a == b


def test_runs_and_episodes(spark):
    rows = run_of(spark, 1003) + run_of(spark, 5, start_seq=2000, start_ts=10**9) \
        + run_of(spark, 1004, start_seq=3000, start_ts=2 * 10**9)
    runs = bursts.burst_runs(packets(spark, rows), bucket_ns=10**8).orderBy("first_seq").collect()
    assert [(r["first_seq"], r["run_packets"], r["max_n_packets"], r["n_alerts"])
            for r in runs] == [(0, 1003, 1003, 3), (2000, 5, 4, 0), (3000, 1004, 1003, 3)]
    eps = bursts.flood_episodes(packets(spark, rows)).orderBy("first_alert_seq").collect()
    assert [(e["first_alert_seq"], e["n_alerts"], e["run_start_ts_ns"]) for e in eps] == [
        (1000, 3, 0), (4001, 3, 2 * 10**9)]


def test_threshold_grid_equals_single_runs(spark):
    rows = random_stream(5, hosts=2, n=1500)
    df = packets(spark, rows)
    grid = bursts.burst_counter_grid(df, [999, 1000, 1001]).collect()
    for g in (999, 1000, 1001):
        single = counts(bursts.burst_counter(df.filter(F.col("host") == "host-1"), gap_ns=g))
        assert {r["seq"]: r[f"n_{g}"] for r in grid if r["host"] == "host-1"} == single


@pytest.mark.parametrize("rows_per_bucket", [3, 50, 10**6])
def test_adaptive_buckets_equal_per_packet_loop(spark, monkeypatch, rows_per_bucket):
    from tracelake.operators import ordered
    monkeypatch.setattr(ordered, "ROWS_PER_BUCKET", rows_per_bucket)
    rows = random_stream(13, hosts=3, n=1500) + [("lonely", 0, 5)]
    df = packets(spark, rows).repartition(4)
    got = {(r["host"], r["seq"]): r["n_packets"]
           for r in bursts.burst_counter(df, gap_ns=1000, bucket_ns=ordered.AUTO).collect()}
    for h in {r[0] for r in rows}:
        mine = sorted((t, s) for hh, s, t in rows if hh == h)
        want = plain_counter([t for t, _ in mine], 1000)
        assert [got[(h, s)] for _, s in mine] == want


def test_a_flood_is_split_by_its_rows(spark):
    """10,000 packets over hours and 90,000 within a tenth of a second."""
    from tracelake.operators.ordered import AUTO, BUCKET, bucketed, key_bounds
    sparse = spark.range(10_000).select(F.lit("a").alias("host"), F.col("id").alias("seq"), (F.col("id") * 1_000_000_000).alias("ts_ns"))
    flood = spark.range(90_000).select(F.lit("a").alias("host"), (F.col("id") + 10_000).alias("seq"), (F.col("id") * 1_000 + 5_000_000_500).alias("ts_ns"))
    quiet = spark.range(500).select(F.lit("b").alias("host"), F.col("id").alias("seq"), F.col("id").alias("ts_ns"))
    rows = sparse.union(flood).union(quiet)
    bounds = key_bounds(rows, ["host"], 1_000)
    assert {r["host"] for r in bounds.collect()} == {"a"}
    sizes = bucketed(rows, AUTO, ["host"], bounds).groupBy("host", BUCKET).count().collect()
    assert max(r["count"] for r in sizes) <= 2_000
    assert sum(r["count"] for r in sizes) == 100_500
    assert key_bounds(rows, ["host"], 2_000_000).count() == 0


def test_tasks_follow_the_rows(spark, monkeypatch):
    """200 hosts of 20 packets: no task gets a large share of them, however few shuffle partitions are set."""
    from tracelake.operators import ordered
    monkeypatch.setattr(ordered, "ROWS_PER_BUCKET", 50)
    monkeypatch.setattr(ordered, "ROWS_PER_TASK", 100, raising=False)
    df = packets(spark, [(f"h{h}", i, i * 500) for h in range(200) for i in range(20)])
    counted = bursts.burst_counter(df.union(df), gap_ns=1000)
    sizes = [r["count"] for r in counted.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 4000 and max(sizes) <= 400
