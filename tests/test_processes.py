"""Event sequences against a loop over each process's events."""

import random

import pytest

from tracelake.catalog import SEQUENCES
from tracelake.operators import ordered, processes
from tracelake.schemas import TRACE_EVENTS


def matches(events, steps):
    """(end, start) of every match in one process's events, sorted (ts, seq, probe)."""
    found, floor = [], -1
    for i, event in enumerate(events):
        if event[2] != steps[-1]:
            continue
        at = i
        for probe in reversed(steps[:-1]):
            at = next((k for k in range(at - 1, floor, -1) if events[k][2] == probe), None)
            if at is None:
                break
        if at is not None:
            found.append((event[:2], events[at][:2]))
            floor = i
    return found


@pytest.mark.parametrize("rows_per_bucket", [2_000_000, 40])
def test_sequences_equal_a_loop(spark, monkeypatch, rows_per_bucket):
    monkeypatch.setattr(ordered, "ROWS_PER_BUCKET", rows_per_bucket)
    monkeypatch.setattr(ordered, "STRETCH_BITS", 6)
    rng = random.Random(rows_per_bucket)
    patterns = SEQUENCES | {"twice": ("a", "b", "a", "c"), "single": ("c",)}
    probes = sorted({p for steps in patterns.values() for p in steps})
    sizes = {("h", 1): 900, ("h", 2): 30, ("g", 1): 300, ("g", 5): 5}
    rows, want = [], set()
    for k, ((host, pid), size) in enumerate(sizes.items()):
        events = sorted((rng.randrange(2 * size), 1000 * k + i, rng.choice(probes)) for i in range(size))
        rows += [(host, seq, ts, probe, pid, None) for ts, seq, probe in events]
        want |= {(host, name, *end[::-1], *start[::-1], pid, None) for name, steps in patterns.items() for end, start in matches(events, steps)}
    found = processes.event_sequences(spark.createDataFrame(rows + rows[:50], TRACE_EVENTS), patterns)
    got = [tuple(r) for r in found.collect()]
    assert set(got) == want and len(got) == len(want)
    assert {r[1] for r in got} == set(patterns)
