"""Connect-call pairing, endpoint decoding and trace-pipe messages."""

import pytest
from pyspark.sql import functions as F

from tracelake.operators import connections as conn
from tracelake.schemas import CONNECT_CALLS, TRACE_MESSAGES
from tracelake.sources import messages as msgs


def calls(spark, rows):
    full = []
    for seq, host, tid, phase, ret in rows:
        sock = 1000 + seq if phase == "entry" else None
        ok = phase == "return" and ret == 0
        full.append((host, seq, seq, tid, "nc", phase, sock, ret,
                     16777343 if ok else None, 16885952 if ok else None, 20480 if ok else None))
    return spark.createDataFrame(full, CONNECT_CALLS)


HAND = [
    (1, "h0", 10, "entry", None), (2, "h0", 11, "entry", None), (3, "h0", 10, "return", 0),
    (4, "h0", 11, "return", -101), (5, "h0", 11, "return", 0), (6, "h0", 12, "return", 0),
    (7, "h0", 10, "entry", None), (8, "h0", 10, "entry", None), (9, "h1", 10, "return", 0),
    (10, "h0", 10, "return", 0), (11, "h0", 10, "return", 0), (12, "h0", 13, "entry", None),
]


@pytest.mark.parametrize("bucket_ns", [None, 1, 3, 1000])
def test_pairing_hand_case(spark, bucket_ns):
    pairs = conn.pair_calls(calls(spark, HAND), bucket_ns=bucket_ns)
    got = {r["seq"]: (r["entry_seq"], r["ret"]) for r in pairs.collect()}
    assert got == {3: (1, 0), 4: (2, -101), 10: (8, 0)}
    ok = conn.connections(calls(spark, HAND), bucket_ns=bucket_ns)
    assert sorted(r["seq"] for r in ok.collect()) == [3, 10]


@pytest.mark.parametrize("bucket_ns", [None, 2])
def test_outcomes_hand_case(spark, bucket_ns):
    seqd = conn.thread_sequence(calls(spark, HAND), following=True, bucket_ns=bucket_ns)
    flags = {r["seq"]: r for r in conn.call_outcomes(seqd).collect()}
    assert {s for s, r in flags.items() if r["is_unpaired"]} == {5, 6, 9, 11}
    assert {s for s, r in flags.items() if r["is_replaced"]} == {7}
    assert {s for s, r in flags.items() if r["is_pending"]} == {12}
    assert {s for s, r in flags.items() if r["is_failed"]} == {4}


def test_other_phases_are_ignored(spark):
    rows = [("h", 1, 1, 5, "x", "entry", 9, None, None, None, None),
            ("h", 2, 2, 5, "x", "exit", None, None, None, None, None),
            ("h", 3, 3, 5, "x", "return", None, 0, 1, 2, 3)]
    pairs = conn.pair_calls(spark.createDataFrame(rows, CONNECT_CALLS))
    assert [r["entry_seq"] for r in pairs.collect()] == [1]


ENDPOINTS = [
    (16777343, "127.0.0.1", 20480, 80), (16885952, "192.168.1.1", 47873, 443),
    (3355574464, "192.0.2.200", 5632, 22), (10, "10.0.0.0", 3879, 9999),
    (0, "0.0.0.0", 0, 0), (4294967295, "255.255.255.255", 65535, 65535),
]


def test_endpoint_decoding(spark):
    rows = [("h", i, i, 1, "c", "return", None, 0, raw, raw, port)
            for i, (raw, _, port, _) in enumerate(ENDPOINTS)]
    pairs = spark.createDataFrame(rows, CONNECT_CALLS)
    got = {r["seq"]: (r["saddr"], r["dport"]) for r in conn.decode_endpoints(pairs).collect()}
    assert got == {i: (dotted, port) for i, (_, dotted, _, port) in enumerate(ENDPOINTS)}


def test_null_raw_fields_stay_null(spark):
    rows = [("h", 1, 1, 1, "c", "return", None, 0, None, None, None)]
    r = conn.decode_endpoints(spark.createDataFrame(rows, CONNECT_CALLS)).first()
    assert (r["saddr"], r["daddr"], r["dport"]) == (None, None, None)


MESSAGES = [
    ("trace_tcp4connect 100007f 101a8c0 80", "ok"),
    ("other_tag 100007f 101a8c0 80", "other_tracer"),
    ("trace_tcp4connect 100007f 80", "other_tracer"),
    ("trace_tcp4connect  100007f 101a8c0 80", "other_tracer"),
    ("trace_tcp4connect 100007f 101a8c0 80 ", "other_tracer"),
    ("trace_tcp4connect zz 101a8c0 80", "bad_address"),
    ("trace_tcp4connect 100007f 101a8c0 http", "bad_port"),
    ("trace_tcp4connect 0x1 101a8c0 80", "bad_address"),
    ("trace_tcp4connect 123456789 1 80", "bad_address"),
    ("trace_tcp4connect 1 1 65536", "bad_port"),
    ("trace_tcp4connect FFFFFFFF 1 65535", "ok"),
    ("TRACE_TCP4CONNECT 1 1 1", "other_tracer"),
    (None, "other_tracer"),
]


def test_message_validation(spark):
    rows = [("h", "nc", 7, 0, "d.h.", 1.5, m) for m, _ in MESSAGES]
    df = spark.createDataFrame(rows, TRACE_MESSAGES).withColumn("i", F.monotonically_increasing_id())
    got = [r["reason"] for r in msgs.classify_messages(df).orderBy("i").collect()]
    assert got == [r for _, r in MESSAGES]
    parsed = msgs.parse_connect_messages(df).orderBy("dport").collect()
    assert [(r["saddr"], r["daddr"], r["dport"]) for r in parsed] == [
        ("127.0.0.1", "192.168.1.1", 80), ("255.255.255.255", "1.0.0.0", 65535)]


def test_export_then_parse_round_trip(spark):
    rows = [("h", i, i, 1, "c", "return", None, 0, raw, raw, port)
            for i, (raw, _, port, _) in enumerate(ENDPOINTS)]
    pairs = spark.createDataFrame(rows, CONNECT_CALLS)
    back = msgs.parse_connect_messages(conn.export_connect_messages(pairs))
    want = conn.decode_endpoints(pairs)
    assert sorted((r["saddr"], r["daddr"], r["dport"]) for r in back.collect()) == \
        sorted((r["saddr"], r["daddr"], r["dport"]) for r in want.collect())
    assert conn.export_connect_messages(pairs).filter(F.col("msg").contains("100007f")).count() == 1


@pytest.mark.parametrize("rows_per_bucket", [1, 2, 100])
def test_pairing_with_adaptive_buckets(spark, monkeypatch, rows_per_bucket):
    from tracelake.operators import ordered
    monkeypatch.setattr(ordered, "ROWS_PER_BUCKET", rows_per_bucket)
    pairs = conn.pair_calls(calls(spark, HAND), bucket_ns=ordered.AUTO)
    got = {r["seq"]: (r["entry_seq"], r["ret"]) for r in pairs.collect()}
    assert got == {3: (1, 0), 4: (2, -101), 10: (8, 0)}
    seqd = conn.thread_sequence(calls(spark, HAND), following=True, bucket_ns=ordered.AUTO)
    flags = {r["seq"]: r for r in conn.call_outcomes(seqd).collect()}
    assert {s for s, r in flags.items() if r["is_replaced"]} == {7}
    assert {s for s, r in flags.items() if r["is_pending"]} == {12}


def test_failure_spike_rule(spark):
    from tracelake.plans.connect import failure_spikes
    # host a: ten quiet minutes with one failure, then 8 failures (mean 18/11).
    rows = [("a", m, 3, 1, 0) for m in range(10)] + [("a", 10, 0, 8, 1)]
    # host b: the same jump but under the minimum count.
    rows += [("b", m, 3, 0, 0) for m in range(10)] + [("b", 10, 0, 4, 0)]
    # host c: every minute alike, no spike.
    rows += [("c", m, 0, 6, 0) for m in range(5)]
    per = spark.createDataFrame(
        rows, "host string, minute long, n_success long, n_failed long, n_unpaired long")
    got = [tuple(r) for r in failure_spikes(per).collect()]
    assert got == [("a", 10, 9, 8, 18 / 11)]
