"""Streams equal the batch jobs across micro-batches, restarts and replays."""

import glob
import os
import tempfile
from contextlib import contextmanager
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tracelake.operators import bursts
from tracelake.schemas import CONNECT_CALLS, PACKETS
from tracelake.sinks.batches import BatchTable, KeyedTable
from tracelake.sources.growing import GrowingLogReader
from tracelake.sources.trace_log import non_event_lines, parse_trace_log, parsed_once
from tracelake.streaming import numbered
from tracelake.streaming.activity import stream_activity, stream_probe_coverage
from tracelake.streaming.carried import THREAD_STATE, continued
from tracelake.streaming.bursts import deliver_alerts, stream_burst_alerts_to, stream_flood_episodes, stream_packet_counts
from tracelake.streaming.connections import stream_connections_to, stream_message_connections
from tracelake.streaming.incremental import IncrementalFloodDetector
from tracelake.streaming.logs import LogTables, stream_trace_log_ingest

H5_TS = [0, 5, 10, 15, 25, 30, 35, 40, 40, 100]


class Feed:
    """A folder that receives one parquet folder per batch, in order."""

    def __init__(self, spark, schema):
        self.spark, self.schema = spark, schema
        self.root = tempfile.mkdtemp(prefix="feed-")
        self.n = 0

    def add(self, rows):
        self.spark.createDataFrame(rows, self.schema).coalesce(1).write.parquet(
            os.path.join(self.root, f"b{self.n:04d}"))
        self.n += 1

    @property
    def source(self):
        return os.path.join(self.root, "*", "*.parquet")


def packet(i):
    return ("h0", i, H5_TS[i])


def alerts_of(tables, spark):
    return sorted((r["seq"], r["n_packets"]) for r in tables.alerts.read(spark).collect())


def test_burst_stream_with_restart(spark):
    feed = Feed(spark, PACKETS)
    out = tempfile.mkdtemp(prefix="out-")
    feed.add([packet(i) for i in (2, 0, 1)])
    feed.add([packet(3)])
    kw = dict(max_packets=2, gap_ns=10, max_files_per_trigger=1)
    stream_burst_alerts_to(spark, feed.source, out, **kw)
    feed.add([packet(i) for i in (4, 5, 6, 7)])
    feed.add([packet(i) for i in (8, 9)])
    tables = stream_burst_alerts_to(spark, feed.source, out, **kw)
    assert alerts_of(tables, spark) == [(2, 3), (3, 4), (7, 3), (8, 4)]


def test_late_row_is_dropped_and_counted(spark):
    feed = Feed(spark, PACKETS)
    out = tempfile.mkdtemp(prefix="out-")
    for batch in ([0, 1, 2], [3, 4, 5, 6, 7], [1], [8, 9]):
        feed.add([packet(i) for i in batch])
    tables = stream_burst_alerts_to(spark, feed.source, out, max_packets=2, gap_ns=10,
                                    max_files_per_trigger=1)
    assert alerts_of(tables, spark) == [(2, 3), (3, 4), (7, 3), (8, 4)]
    late = tables.late.read(spark).collect()
    assert [(r["host"], r["n_late"]) for r in late] == [("h0", 1)]


def test_host_state_never_expires(spark):
    feed = Feed(spark, PACKETS)
    out = tempfile.mkdtemp(prefix="out-")
    feed.add([("h", 0, 0), ("h", 1, 1), ("h", 2, 2)])
    feed.add([("h", 3, 10**12), ("h", 4, 10**12 + 1), ("h", 5, 10**12 + 2), ("h", 6, 10**12 + 3)])
    tables = stream_burst_alerts_to(spark, feed.source, out, max_packets=2, gap_ns=10,
                                    max_files_per_trigger=1)
    assert alerts_of(tables, spark) == [(2, 3), (6, 3)]


def test_stream_equals_batch_on_random_runs(spark):
    import numpy as np
    rng = np.random.default_rng(1)
    rows = []
    for h in ("a", "b", "c"):
        ts = np.cumsum(rng.choice([0, 3, 9, 10, 40], size=600, p=[.2, .4, .2, .1, .1]))
        rows += [(h, int(i), int(t)) for i, t in enumerate(ts)]
    feed = Feed(spark, PACKETS)
    out = tempfile.mkdtemp(prefix="out-")
    for k in range(5):
        feed.add([r for r in rows if k * 120 <= r[1] < (k + 1) * 120])
        if k in (1, 3):
            stream_burst_alerts_to(spark, feed.source, out, max_packets=20, gap_ns=10,
                                   max_files_per_trigger=1)
    tables = stream_burst_alerts_to(spark, feed.source, out, max_packets=20, gap_ns=10,
                                    max_files_per_trigger=1)
    want = bursts.burst_alerts(spark.createDataFrame(rows, PACKETS), 20, 10)
    assert sorted(tuple(r) for r in tables.alerts.read(spark).collect()) == \
        sorted(tuple(r) for r in want.collect())
    episodes = stream_flood_episodes(spark, "", out_dir=tempfile.mkdtemp(prefix="ep-"),
                                     source=feed.source, max_files_per_trigger=1, max_packets=20, gap_ns=10)
    want_ep = bursts.flood_episodes(spark.createDataFrame(rows, PACKETS), 10, 20)
    assert want_ep.count() > 0
    assert sorted(map(tuple, episodes.collect())) == sorted(map(tuple, want_ep.select(*episodes.columns).collect()))


def call(seq, host, tid, phase, ret=None):
    ok = ret == 0
    return (host, seq, seq, tid, "nc", phase, 1000 + seq if phase == "entry" else None, ret,
            16777343 if ok else None, 16885952 if ok else None, 20480 if ok else None)


HAND = [call(1, "h0", 10, "entry"), call(2, "h0", 11, "entry"), call(3, "h0", 10, "return", 0),
        call(4, "h0", 11, "return", -101), call(5, "h0", 11, "return", 0),
        call(6, "h0", 12, "return", 0), call(7, "h0", 10, "entry"), call(8, "h0", 10, "entry"),
        call(9, "h1", 10, "return", 0), call(10, "h0", 10, "return", 0),
        call(11, "h0", 10, "return", 0), call(12, "h0", 13, "entry")]


def test_connection_stream_one_row_per_batch(spark):
    feed = Feed(spark, CONNECT_CALLS)
    out = tempfile.mkdtemp(prefix="out-")
    for i, row in enumerate(HAND):
        feed.add([row])
        if i == 6:
            stream_connections_to(spark, feed.source, out, max_files_per_trigger=1)
    tables = stream_connections_to(spark, feed.source, out, max_files_per_trigger=1)
    got = tables.connections.read(spark).collect()
    assert sorted(r["seq"] for r in got) == [3, 10]
    assert {r["saddr"] for r in got} == {"127.0.0.1"}
    # Every pair, the failed return 4 included; entry 8 replaced entry 7.
    pairs = tables.pairs.read(spark).collect()
    assert sorted((r["seq"], r["entry_seq"], r["ret"]) for r in pairs) == \
        [(3, 1, 0), (4, 2, -101), (10, 8, 0)]


def test_replayed_batch_is_delivered_once(spark):
    root = tempfile.mkdtemp(prefix="tables-")
    rows = [("h", i, i * 2) for i in range(1100)]
    spark.createDataFrame(rows, PACKETS).write.parquet(os.path.join(root, "packets.parquet"))
    out = tempfile.mkdtemp(prefix="deliver-")
    calls = []
    first = deliver_alerts(spark, root, out_dir=out,
                           handler=lambda df, bid: calls.append((bid, df.count())))
    assert first.count() == 100
    # Forget that the last micro-batch finished, so the restart replays it.
    commits = sorted(glob.glob(os.path.join(out, "checkpoint", "commits", "[0-9]*")))
    last = commits[-1]
    os.remove(last)
    crc = os.path.join(os.path.dirname(last), f".{os.path.basename(last)}.crc")
    if os.path.exists(crc):
        os.remove(crc)
    again = deliver_alerts(spark, root, out_dir=out,
                           handler=lambda df, bid: calls.append((bid, df.count())))
    assert again.count() == first.count()
    assert [c[0] for c in calls] == [0]


def test_a_failing_handler_gets_its_alerts_again(spark):
    root = tempfile.mkdtemp(prefix="tables-")
    spark.createDataFrame([("h", i, i * 2) for i in range(1100)], PACKETS).write.parquet(os.path.join(root, "packets.parquet"))
    out = tempfile.mkdtemp(prefix="deliver-")

    def fails(alerts, batch_id):
        raise RuntimeError("the consumer is down")

    with pytest.raises(Exception, match="the consumer is down"):
        deliver_alerts(spark, root, out_dir=out, handler=fails)
    got = []
    table = deliver_alerts(spark, root, out_dir=out, handler=lambda df, _: got.extend(r["seq"] for r in df.collect()))
    assert len(got) == 100
    assert sorted(got) == sorted(r["seq"] for r in table.collect())


def test_batch_table_rewrite_is_idempotent(spark):
    t = BatchTable(tempfile.mkdtemp(prefix="bt-"), PACKETS)
    df = spark.createDataFrame([("h", 1, 1), ("h", 2, 2)], PACKETS)
    t.write(df, 0)
    t.write(df, 0)
    t.write(df.filter(F.col("seq") == 2).withColumn("ts_ns", F.lit(9).cast("long")), 1)
    assert t.read(spark).count() == 3
    assert sorted(tuple(r) for r in t.read_latest(spark, ["host", "seq"]).collect()) == \
        [("h", 1, 1), ("h", 2, 9)]


def test_keyed_table_holds_the_latest_rows_and_writes_only_changes(spark, tmp_path):
    import random
    rng = random.Random(4)
    table, now = KeyedTable(str(tmp_path), PACKETS, ["host"], fan=3), {}
    for batch_id in range(20):
        if batch_id % 7 == 6:
            changes = {}
        else:
            changes = {f"h{rng.randrange(12)}": batch_id for _ in range(3)}
        now |= changes
        rows = [(h, n, n * 10) for h, n in changes.items()]
        for _ in range(1 + batch_id % 2):  # a replayed batch changes nothing
            table.write(spark.createDataFrame(rows, PACKETS), batch_id)
        written = table.read_batch(spark, batch_id).count()
        assert written == len(changes) if (batch_id + 1) % 3 else written <= len(now)
        assert {r["host"]: r["seq"] for r in table.read(spark).collect()} == now
        some = spark.createDataFrame([("h1",), ("h2",), ("h1",)], "host string")
        assert {r["host"]: r["seq"] for r in table.read_for(some, batch_id).collect()} == {h: now[h] for h in ("h1", "h2") if h in now}


def test_a_batch_looks_up_its_last_rows_once(spark, tmp_path):
    table, given = KeyedTable(str(tmp_path), PACKETS, ["host"]), []
    table.write(spark.createDataFrame([("h1", 1, 10), ("h2", 2, 20)], PACKETS), 0)

    @contextmanager
    def step(batch, last):
        given.append(last)
        yield SimpleNamespace(state=batch)

    continued(table, step, lambda found, batch_id: None)(spark.createDataFrame([("h1", 5, 50), ("h1", 6, 60)], PACKETS), 1)
    [last] = given
    assert [tuple(r) for r in last.collect()] == [("h1", 1, 10)]
    # The rows are stored: each use reads them, and does not join the state with the batch again.
    assert "Join" not in last._jdf.queryExecution().optimizedPlan().toString()


def test_seen_numbers_grow_with_their_gaps(spark, monkeypatch):
    import random
    monkeypatch.setattr(numbered, "BLOCK_BITS", 6)
    rng = random.Random(8)
    seen, before = spark.createDataFrame([], numbered.SEEN), set()
    for _ in range(4):
        rows = [(h, n, n) for h in "ab" for n in rng.choices(range(-10, 200), k=rng.choice([3, 150]))]
        with numbered.unseen_step(numbered.in_blocks(spark.createDataFrame(rows, PACKETS)), seen) as found:
            assert sorted(map(tuple, found.rows.collect())) == sorted(set(rows) - before)
            kept = found.state.collect()
        before |= set(rows)
        touched = {(r["host"], r["block"]) for r in kept}
        assert touched >= {(h, n >> 6) for h, n, _ in rows}
        kept += [r for r in seen.collect() if (r["host"], r["block"]) not in touched]
        seen = spark.createDataFrame(kept, numbered.SEEN)
        begins = {(h, n) for h, n, _ in before if n % 64 == 0 or (h, n - 1, n - 1) not in before}
        assert {(r["host"], s["first"]) for r in kept for s in r["spans"]} == begins


def test_a_batch_writes_only_the_threads_it_touched(spark):
    feed, out = Feed(spark, CONNECT_CALLS), tempfile.mkdtemp(prefix="out-")
    feed.add([call(i, "h0", i, "entry") for i in range(1, 41)])
    feed.add([call(50, "h0", 7, "return", 0), call(51, "h0", 99, "entry")])
    tables = stream_connections_to(spark, feed.source, out, max_files_per_trigger=1)
    state = KeyedTable(f"{out}/state", THREAD_STATE, ["host", "tid"])
    assert [state.read_batch(spark, k).count() for k in (0, 1)] == [40, 2]
    assert state.read(spark).count() == 41
    assert [r["seq"] for r in tables.connections.read(spark).collect()] == [50]


@pytest.mark.parametrize("bucket_ns", [50, "auto"])
def test_incremental_runs_equal_one_batch(spark, monkeypatch, bucket_ns):
    from tracelake.operators import ordered
    # With widths chosen per key, host a (20 rows a run) is split and host b
    # (3 rows a run) is not, so both ways of carrying a count are used.
    monkeypatch.setattr(ordered, "ROWS_PER_BUCKET", 7)
    rows = [("a", i, i * 3) for i in range(60)] + [("b", i, i * 20) for i in range(60)]
    landing = tempfile.mkdtemp(prefix="landing-")
    det = IncrementalFloodDetector(tempfile.mkdtemp(prefix="det-"), max_packets=5, gap_ns=10,
                                   bucket_ns=bucket_ns)
    for k in range(3):
        part = [r for r in rows if k * 60 <= r[2] < (k + 1) * 60 or (k == 2 and r[2] >= 180)]
        spark.createDataFrame(part, PACKETS).write.parquet(os.path.join(landing, f"b{k}"))
        assert det.run(spark, landing) == k
    assert det.run(spark, landing) is None
    # A batch delivering rows again: they are late and change nothing.
    spark.createDataFrame(rows[10:20], PACKETS).write.parquet(os.path.join(landing, "again"))
    det.run(spark, landing)
    want = bursts.burst_alerts(spark.createDataFrame(rows, PACKETS), 5, 10)
    got = det.read_alerts(spark)
    assert sorted(tuple(r) for r in got.collect()) == sorted(tuple(r) for r in want.collect())


def test_an_incremental_run_counts_its_packets_once(spark, monkeypatch, tmp_path):
    from tracelake.operators import ordered
    from tracelake.sinks import files
    monkeypatch.setattr(ordered, "LEAST_ROW_BYTES", 0)  # as if the batches were large
    sources, write = [], files.write_table
    monkeypatch.setattr(files, "write_table", lambda df, path: (sources.append(df.inputFiles()), write(df, path)))
    det = IncrementalFloodDetector(str(tmp_path / "det"), max_packets=2, gap_ns=10)
    for k in range(2):
        sources.clear()
        rows = [("a", 5 * k + i, 5 * k + i) for i in range(5)] + [(None, k, k), ("b", None, k)]
        spark.createDataFrame(rows, PACKETS).write.parquet(str(tmp_path / "landing" / f"b{k}"))
        assert det.run(spark, str(tmp_path / "landing")) == k
    # The hosts' last rows are looked up with what the count found, not with the packets.
    assert sum(any("/landing/" in file for file in found) for found in sources) == 1
    assert sorted(r["n_packets"] for r in det.read_alerts(spark).collect()) == [3, 4, 5, 6, 7, 8, 9, 10]


def brute_runs(ts, seq, cuts, max_packets, gap_ns):
    """Per row: count, run start time and the run's first alert seq when it
    is known by the end of the row's batch (else None)."""
    n, start, run_of = [], [], []
    for i, t in enumerate(ts):
        if i == 0:
            n.append(1)
            start.append(t)
        elif t - ts[i - 1] >= gap_ns:
            n.append(0)
            start.append(t)
        else:
            n.append(n[-1] + 1)
            start.append(start[-1])
        run_of.append(len(set(start[:i + 1])) if i == 0 or start[i] != start[i - 1]
                      else run_of[-1])
    first_alert = {}
    for i in range(len(ts)):
        if n[i] == max_packets + 1:
            first_alert[run_of[i]] = i
    batch_end = []
    for lo, hi in zip([0, *cuts], [*cuts, len(ts)]):
        batch_end += [hi - 1] * (hi - lo)
    fa = [seq[first_alert[run_of[i]]]
          if run_of[i] in first_alert and first_alert[run_of[i]] <= batch_end[i] else None
          for i in range(len(ts))]
    return n, start, fa


@pytest.mark.parametrize("rows_per_bucket", [6, 2_000_000])
def test_flood_step_tracks_runs_across_batches(spark, monkeypatch, rows_per_bucket):
    import numpy as np
    from tracelake.operators import ordered
    from tracelake.streaming.carried import HOST_STATE, flood_step
    monkeypatch.setattr(ordered, "ROWS_PER_BUCKET", rows_per_bucket)
    rng = np.random.default_rng(7)
    batches, want_alerts, want_state = [[], [], [], []], [set() for _ in range(4)], [{} for _ in range(4)]
    for trial in range(40):
        host, size = f"h{trial}", int(rng.integers(1, 120))
        ts = np.cumsum(rng.choice([0, 1, 3, 10, 30], size=size, p=[.2, .4, .25, .1, .05])).tolist()
        seq = list(range(100, 100 + size))
        # Some hosts have no row in some batches.
        cuts = sorted(int(c) for c in rng.integers(0, size + 1, size=3))
        n, start, first_alert = brute_runs(ts, seq, [c for c in sorted(set(cuts)) if 0 < c < size], 4, 10)
        for k, (lo, hi) in enumerate(zip([0, *cuts], [*cuts, size])):
            batches[k] += [(host, seq[i], ts[i]) for i in range(lo, hi)]
            want_alerts[k] |= {(host, seq[i], ts[i], n[i]) for i in range(lo, hi) if n[i] > 4}
            if hi:
                want_state[k][host] = (ts[hi - 1], seq[hi - 1], n[hi - 1], start[hi - 1], first_alert[hi - 1])
    state = spark.createDataFrame([], HOST_STATE)
    for rows, alerts, last in zip(batches, want_alerts, want_state):
        shuffled = [rows[i] for i in rng.permutation(len(rows))]
        with flood_step(spark.createDataFrame(shuffled, PACKETS), state, max_packets=4, gap_ns=10) as found:
            assert {tuple(r) for r in found.alerts.collect()} == alerts and alerts
            kept = found.state.collect()
        assert {r["host"]: tuple(r)[1:6] for r in kept} == last
        state = spark.createDataFrame(kept, HOST_STATE)


def most_shuffled(df):
    """Rows written by the largest shuffle of a query, which is run for it."""
    def sizes(node):
        kind = node.getClass().getSimpleName()
        if kind == "AdaptiveSparkPlanExec":
            inner = [node.executedPlan()]
        elif kind.endswith("QueryStageExec"):
            inner = [node.plan()]
        else:
            inner = [node.children().apply(i) for i in range(node.children().size())]
        written = node.metrics().get("shuffleRecordsWritten")
        return [written.get().value() if written.isDefined() else 0] + [n for child in inner for n in sizes(child)]

    df.collect()
    return max(sizes(df._jdf.queryExecution().executedPlan()))


def test_flood_step_does_not_gather_runs_without_alerts(spark, monkeypatch):
    from tracelake.operators import ordered
    from tracelake.streaming.carried import HOST_STATE, flood_step
    monkeypatch.setattr(ordered, "ROWS_PER_BUCKET", 500)
    # 3,000 packets far apart, each a run of its own, then one flood of 20 packets.
    ts = [i * 100 for i in range(3000)] + [300_000 + i for i in range(20)]
    packets = spark.createDataFrame([("h", i, t) for i, t in enumerate(ts)], PACKETS)
    with flood_step(packets, spark.createDataFrame([], HOST_STATE), max_packets=4, gap_ns=10) as found:
        assert [tuple(r) for r in found.episodes.collect()] == [("h", 300_000, 3005, 300_005, 300_019, 15, 19)]
        assert [tuple(r) for r in found.state.collect()] == [("h", 300_019, 3019, 19, 300_000, 3005, 300_005)]
        assert 0 < most_shuffled(found.state) < 100
        assert 0 < most_shuffled(found.episodes) < 100


def brute_late(pdf, chunks, keys):
    """Late rows per key: at or before the key's last handled (ts_ns, seq)
    from earlier chunks; repeats of a seq within a chunk count once."""
    last, late = {}, {}
    for part in chunks:
        part = part.drop_duplicates(keys + ["seq"])
        for k, rows in part.groupby(keys, sort=False):
            done = last.get(k)
            pos = list(zip(rows["ts_ns"], rows["seq"]))
            keep = [p for p in pos if done is None or p > done]
            if len(keep) < len(pos):
                late[k] = late.get(k, 0) + len(pos) - len(keep)
            if keep:
                last[k] = max(keep)
    return late


def test_late_rows_equal_a_loop_over_arrival_order(spark, sf001):
    import numpy as np
    import pandas as pd
    from tracelake.streaming.common import late_row_counts
    import time

    import pyarrow.parquet as pq
    n_chunks = 5
    found = {}
    for kind, keys in (("packets", ["host"]), ("connect_calls", ["host", "tid"])):
        table = pq.read_table(os.path.join(sf001, f"{kind}.parquet"))
        pdf = table.to_pandas()
        src = tempfile.mkdtemp(prefix="arrivals-")
        # One file per chunk in stored (arrival) order; file times follow it.
        for i, part in enumerate(np.array_split(np.arange(len(pdf)), n_chunks)):
            os.makedirs(os.path.join(src, f"b{i:04d}"))
            pq.write_table(table.slice(int(part[0]), len(part)),
                           os.path.join(src, f"b{i:04d}", "part.parquet"))
            time.sleep(0.05)
        source = os.path.join(src, "*", "*.parquet")
        clean = pdf.dropna(subset=["host", "seq", "ts_ns"])
        if kind == "connect_calls":
            clean = clean[clean["phase"].isin(["entry", "return"])]
        clean = clean.astype({"seq": "int64", "ts_ns": "int64"})
        chunks = [clean[clean.index.isin(part)]
                  for part in np.array_split(np.arange(len(pdf)), n_chunks)]
        out = tempfile.mkdtemp(prefix="late-")
        if kind == "packets":
            tables = stream_burst_alerts_to(spark, source, out, max_files_per_trigger=1)
        else:
            tables = stream_connections_to(spark, source, out, max_files_per_trigger=1)
        found[kind] = (brute_late(clean, chunks, keys), tables)
    got = late_row_counts((found["packets"][1].late, spark),
                          (found["connect_calls"][1].late, spark)).collect()
    flood = {(r["host"],): r["n_late"] for r in got if r["job"] == "stream_burst_alerts"}
    calls = {(r["host"], r["tid"]): r["n_late"] for r in got if r["job"] == "stream_connections"}
    want_flood = {(k if isinstance(k, tuple) else (k,)): v
                  for k, v in found["packets"][0].items()}
    assert flood == want_flood and sum(flood.values()) > 0
    assert calls == found["connect_calls"][0] and sum(calls.values()) > 0


def test_lines_added_to_a_log_are_parsed_once(spark, tmp_path):
    # Log lines are made up for the test.
    log = tmp_path / "logs" / "host=a%3Ab" / "log.txt"
    log.parent.mkdir(parents=True)
    line = "{}|tracepoint:syscalls:sys_enter_openat|7|cat\n".format
    log.write_text(line(1) + "2|trace")
    ingest = lambda **kw: sorted((r["host"], r["ts_ns"]) for r in stream_trace_log_ingest(spark, str(tmp_path / "logs"), str(tmp_path / "out"), **kw).collect())
    assert ingest() == [("a:b", 1)]
    with log.open("a") as f:
        f.write(line(2).removeprefix("2|trace") + line(3) + line(4).removesuffix("\n"))
    log.with_name("more.txt").write_text(line(9) + "no event\r\n")
    assert ingest() == [("a:b", n) for n in (1, 2, 3, 9)]
    assert ingest(stopped=True) == [("a:b", n) for n in (1, 2, 3, 4, 9)]
    assert len(ingest()) == 5
    assert [r["value"] for r in LogTables(str(tmp_path / "out")).quarantine.read(spark).collect()] == ["no event\r"]


def test_slices_of_a_log_hold_every_line_once(tmp_path):
    import random
    rng = random.Random(2)
    lines = ["é" * rng.randrange(9) for _ in range(200)]
    (tmp_path / "host=h").mkdir()
    (tmp_path / "host=h" / "log").write_text("\n".join(lines))
    for size in (1, 7, 64, 10_000):
        reader = GrowingLogReader({"path": str(tmp_path), "slicebytes": size, "stopped": "true"})
        start, end = {}, reader.latestOffset()
        got = [v for part in reader.partitions(start, end) for batch in reader.read(part) for v in batch["value"].to_pylist()]
        assert got == (lines if lines[-1] else lines[:-1])


def test_lines_of_a_stream_are_parsed_once(spark, tmp_path, monkeypatch):
    # Log lines are made up for the test.
    (tmp_path / "logs" / "host=h").mkdir(parents=True)
    (tmp_path / "logs" / "host=h" / "log").write_text("1|tracepoint:syscalls:sys_enter_openat|7|cat\nno event\n")
    plans, write = [], BatchTable.write
    monkeypatch.setattr(BatchTable, "write", lambda table, df, batch_id: (plans.append(df._jdf.queryExecution().optimizedPlan().toString()), write(table, df, batch_id)))
    assert stream_trace_log_ingest(spark, str(tmp_path / "logs"), str(tmp_path / "out")).count() == 1
    assert len(plans) == 2
    for plan in plans:
        above, kept, _ = plan.partition("InMemoryRelation")
        assert kept and "split(" not in above


def test_lines_parsed_once_give_the_same_rows(spark):
    # Log lines are made up for the test.
    event = "1|tracepoint:syscalls:sys_enter_openat|-7|a|b\r"
    texts = [event, event, "2|p|3|", "", "\r", " ", "99999999999999999999|p|1|c", "1||2|c", "1|p|x|c", "1|p|2", None, "é|p|1|c"]
    lines = spark.createDataFrame([(host, text) for host in ("h", None) for text in texts], "host string, value string")
    kept = parsed_once(lines).persist()
    for result in (parse_trace_log, non_event_lines):
        want = result(lines).collect()
        assert want and sorted(map(str, result(kept).collect())) == sorted(map(str, want))
    kept.unpersist()


def test_small_logs_share_a_task(tmp_path):
    # Log lines are made up for the test.
    want = {(f"h{i}", f"{i}|tracepoint:syscalls:sys_enter_openat|7|cat") for i in range(100)}
    for host, line in want:
        (tmp_path / f"host={host}").mkdir()
        (tmp_path / f"host={host}" / "log").write_text(line + "\n")
    reader = GrowingLogReader({"path": str(tmp_path)})
    parts = reader.partitions({}, reader.latestOffset())
    assert len(parts) < 10
    got = [(r["host"], r["value"]) for part in parts for batch in reader.read(part) for r in batch.to_pylist()]
    assert len(got) == 100 and set(got) == want
    # A long addition still has tasks of its own.
    (tmp_path / "host=h0" / "log").write_text("x" * 99 + "\n" + "y\n" * 500)
    small = GrowingLogReader({"path": str(tmp_path), "slicebytes": 110})
    assert len(small.partitions({}, {"host=h0/log": 1100})) == 10
