"""Rate changes against the rule written out over a plain list of minutes."""

import random

from tracelake.operators.levels import MINUTE_NS, level_changes
from tracelake.schemas import PACKETS


def changes(counts, first):
    """The rule on all minutes of one host, looking back for every minute anew."""
    found, begin = [], 0
    while begin + 32 < len(counts):
        usual = sum(counts[begin:begin + 32]) / 32
        sums = {"up": [0.0], "down": [0.0]}
        for k in range(begin + 32, len(counts)):
            sums["up"].append(max(0, sums["up"][-1] + counts[k] - 1.5 * usual))
            sums["down"].append(max(0, sums["down"][-1] + 0.5 * usual - counts[k]))
            over = [d for d in sums if sums[d][-1] > max(10, 5 * usual)]
            if over:
                positive = next(n for n, v in enumerate(reversed(sums[over[0]])) if v == 0)
                found.append((first + k, over[0], usual, first + k - positive + 1, sum(counts[k - positive + 1:k + 1]) / positive))
                begin = k + 1
                break
        else:
            break
    return found


def test_changes_equal_the_rule(spark):
    rng = random.Random(3)
    rows, want = [], []
    for host in "abcdef":
        first, counts = rng.randrange(-5, 50), []
        for _ in range(6):
            level = rng.choice([0, 1, 3, 10, 30])
            counts += [rng.randrange(2 * level + 1) for _ in range(rng.randrange(5, 90))]
        counts = [1, *counts, 1]
        times = [(first + k) * MINUTE_NS + rng.randrange(MINUTE_NS) for k, n in enumerate(counts) for _ in range(n)]
        rows += [(host, seq, ts) for seq, ts in enumerate(times)]
        want += [(host, *c) for c in changes(counts, first)]
    got = level_changes(spark.createDataFrame(rows + rows[::7], PACKETS)).collect()
    assert sorted(map(tuple, got)) == sorted(want)
    assert {r["direction"] for r in got} == {"up", "down"}
    assert level_changes(spark.createDataFrame([], PACKETS)).count() == 0
