"""Periodic runs against a plain search of every period."""

import hashlib

import numpy as np
from pyspark.sql import functions as F

from tracelake.llm import runs


def every_period(words, times=4, shortest=6):
    """All runs, found by comparing the words with themselves at every distance."""
    found = {}
    for q in range(1, len(words) // times + 1):
        breaks = np.flatnonzero(np.concatenate([[True], words[:-q] != words[q:], [True]]))
        sizes = np.diff(breaks) - 1 + q
        for k in np.flatnonzero((sizes > q) & (sizes >= max(shortest, times * q))):
            found.setdefault((int(breaks[k]), int(sizes[k])), q)
    return sorted(((s, n, q) for (s, n), q in found.items()), key=lambda r: (r[0], r[2]))


def repeating(rng, n):
    """Words of a few repeated pieces, as runs in runs are the hard case."""
    parts = [np.zeros(0, np.int64)]
    while sum(map(len, parts)) < n:
        piece = rng.integers(0, rng.integers(1, 5), rng.integers(1, 20))
        parts.append(np.tile(piece, rng.integers(1, 9))[:rng.integers(1, 100)])
    return np.concatenate(parts)[:n]


def test_runs_equal_every_period():
    rng = np.random.default_rng(5)
    for _ in range(400):
        words = repeating(rng, int(rng.integers(0, 150)))
        assert [tuple(r) for r in runs.periodic_runs(words).tolist()] == every_period(words)


def test_periods_longer_than_a_block():
    rng = np.random.default_rng(6)
    words = np.concatenate([rng.integers(0, 500, 300), np.tile(rng.integers(0, 500, 2900), 5)[:12345], rng.integers(0, 3, 40)])
    found = [tuple(r) for r in runs.periodic_runs(words).tolist()]
    assert (300, 12345, 2900) in found
    assert found == every_period(words)


def test_transform_is_exact():
    rng = np.random.default_rng(7)
    for n in (2, 16, 32, 256, 4096):
        x = rng.integers(0, runs.PRIME, (2, n))
        back = runs.transform(runs.transform(runs._mod(x.astype(float))), inverse=True)
        assert ((back.astype(np.int64) - n * x) % runs.PRIME == 0).all()


def test_documents_with_odd_rows(spark):
    rng = np.random.default_rng(8)
    texts = [" ".join(f"w{k}" for k in repeating(rng, 90)) for _ in range(20)]
    texts += [None, "", " \n", "a a a a a a", "x " * 5000, "a b a b a b a", texts[0], "é é\té é é é ende"]
    rows = [(i if i % 7 else None, t, "clash") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string")
    found = runs.find_runs(docs)
    assert found.columns == ["doc_id", "n_words", "runs", "collapsed"]
    told = {r["doc_id"]: r for r in runs.run_digests(found).collect()}
    got = {r["doc_id"]: r for r in found.collect() if r["doc_id"]}
    assert found.count() == len(texts)
    for doc_id, text, _ in rows:
        if doc_id is None:
            continue
        words = (text or "").split()
        want = every_period(np.unique(words, return_inverse=True)[1]) if words else []
        assert [tuple(r) for r in got[doc_id]["runs"]] == want
        drop = {i for s, n, q in want for i in range(s + q, s + n)}
        kept = " ".join(w for i, w in enumerate(words) if i not in drop)
        assert got[doc_id]["collapsed"] == kept and got[doc_id]["n_words"] == len(words)
        best = min(want, key=lambda r: (-r[1], r[0], r[2]), default=(None,) * 3)
        row = told[doc_id]
        assert (row["start"], row["length"], row["period"]) == best
        assert row["exponent_milli"] == (1000 * best[1] // best[2] if want else None)
        assert row["runs_sha256"] == hashlib.sha256("".join(f"{s},{n},{q}\n" for s, n, q in want).encode()).hexdigest()
        assert row["collapsed_sha256"] == hashlib.sha256(kept.encode()).hexdigest()
    assert runs.find_runs(docs.where(F.lit(False))).count() == 0
