"""Campaigns of floods against a comparison of all pairs."""

import random
from fractions import Fraction

import pytest

from tracelake.operators.campaigns import campaigns
from tracelake.operators.links import components

SHARES = "episode long, sender long, n_packets long, total long"


def grouped(ids, linked):
    label = {i: i for i in ids}
    while True:
        new = {i: min([label[i], *(label[j] for j in ids if linked(i, j))]) for i in ids}
        if new == label:
            return label
        label = new


@pytest.mark.parametrize("seed", range(3))
def test_campaigns_equal_all_pairs(spark, seed):
    rng = random.Random(seed)
    floods = {}
    for i in range(60):
        pool = range(40 * rng.randrange(8), 40 * rng.randrange(8) + 400)[::rng.choice([1, 7])] or range(900, 950)
        senders = rng.sample(pool, min(len(pool), rng.choice([1, 3, 40])))
        floods[i] = {s: rng.choice([1, 1, 5, 50]) for s in senders} | {None: rng.choice([1, 300])}
    floods[100] = {None: 5}
    total = {i: sum(f.values()) for i, f in floods.items()}
    overlap = lambda i, j: sum(min(Fraction(n, total[i]), Fraction(floods[j][s], total[j])) for s, n in floods[i].items() if s is not None and s in floods[j])
    want = grouped(floods, lambda i, j: overlap(i, j) * 10 >= 1)
    assert 3 < len(set(want.values())) < len(floods)
    rows = [(i, s, n, total[i]) for i, f in floods.items() for s, n in f.items()]
    got = {r["node"]: r["component"] for r in campaigns(spark.createDataFrame(rows, SHARES)).collect()}
    assert {i: got.get(i, i) for i in floods} == want


def test_no_floods(spark):
    assert campaigns(spark.createDataFrame([], SHARES)).count() == 0


def test_components_of_named_nodes(spark):
    links = spark.createDataFrame([((f"h{k}", k), (f"h{k + 1}", k + 1)) for k in range(8)], "a struct<host:string,seq:long>, b struct<host:string,seq:long>")
    assert {tuple(r["component"]) for r in components(links).collect()} == {("h0", 0)}
