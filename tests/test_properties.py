"""Randomized properties of the burst counter and call pairing."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tracelake.operators import bursts, connections
from tracelake.schemas import CONNECT_CALLS, PACKETS

SETTINGS = settings(max_examples=15, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])


def loop_counts(ts, gap_ns):
    out, n, last = [], 0, None
    for t in ts:
        n = 1 if last is None else (n + 1 if t - last < gap_ns else 0)
        out.append(n)
        last = t
    return out


gaps = st.lists(st.sampled_from([0, 1, 4, 5, 6, 30]), min_size=1, max_size=60)


@SETTINGS
@given(gaps=gaps, bucket=st.sampled_from([None, 1, 3, 16, 1000]), copies=st.integers(0, 3))
def test_counter_matches_loop(spark, gaps, bucket, copies):
    ts, t = [], 7
    for g in gaps:
        t += g
        ts.append(t)
    rows = [("h", i, v) for i, v in enumerate(ts)]
    rows += rows[:copies]
    got = {r["seq"]: r["n_packets"]
           for r in bursts.burst_counter(spark.createDataFrame(rows, PACKETS), gap_ns=5,
                                         bucket_ns=bucket).collect()}
    assert [got[i] for i in range(len(ts))] == loop_counts(ts, 5)


def loop_pairs(rows):
    slot, out = {}, set()
    for seq, tid, phase in rows:
        if phase == "entry":
            slot[tid] = seq
        elif tid in slot:
            out.add((seq, slot.pop(tid)))
    return out


@SETTINGS
@given(events=st.lists(st.tuples(st.integers(0, 2), st.sampled_from(["entry", "return"])),
                       min_size=1, max_size=40),
       bucket=st.sampled_from([None, 1, 4]))
def test_pairing_matches_slot_loop(spark, events, bucket):
    rows = [(seq, tid, phase) for seq, (tid, phase) in enumerate(events)]
    df = spark.createDataFrame(
        [("h", seq, seq, tid, "c", phase, seq if phase == "entry" else None,
          0 if phase == "return" else None, None, None, None) for seq, tid, phase in rows],
        CONNECT_CALLS)
    got = {(r["seq"], r["entry_seq"]) for r in connections.pair_calls(df, bucket).collect()}
    assert got == loop_pairs(rows)
