"""The quality classifier: exact features, a solved model, and accuracy on rows it has not seen."""

import random

import numpy as np
import pytest

from tracelake.llm import quality, queries


def test_descent_solves_the_dual():
    rng = np.random.default_rng(1)
    rows = [np.unique(rng.integers(0, 12, 4)) for _ in range(40)]
    good = np.array([(r < 6).mean() > 0.5 for r in rows])
    good[:3] = ~good[:3]
    ratios = quality.log_count_ratios(rows, good)
    x = np.zeros((40, 13))
    for i, r in enumerate(rows):
        x[i, r], x[i, 12] = ratios[r], 1
    sides = np.where(good, 1.0, -1.0)
    weights, bias = quality.fit_margins(rows, good, ratios, cost=0.1, epochs=2000)
    w = np.append(weights[:12], bias)
    loss = lambda w: w @ w / 2 + 0.1 * np.maximum(0, 1 - sides * (x @ w)).sum()
    # The loss is convex, so a minimum in random directions is the minimum.
    assert all(loss(w + d) >= loss(w) - 1e-3 for size in (1e-3, 0.1, 1) for d in size * rng.normal(size=(200, 13)))


def test_log_count_ratios():
    ratios = quality.log_count_ratios([np.array([0, 1]), np.array([1])], np.array([True, False]))
    n = quality.FEATURES
    assert np.allclose(ratios[:3], [np.log(2 / (n + 2) / (1 / (n + 1))), np.log(2 / (n + 2) / (2 / (n + 1))), np.log((n + 1) / (n + 2))])


def test_features_do_not_depend_on_the_texts_around():
    texts = ["One two two", None, "", "one 2 !!", "x " * 200_000, "ONE Two two"]
    alone = [next(quality.features([t]))[1].tolist() for t in texts]
    together = [found[a:b].tolist() for _, found, begins in quality.features(texts) for a, b in zip(begins, begins[1:])]
    assert together == alone and alone[1] == alone[2] == [] and len(alone[0]) == len(set(alone[0])) > 5


def test_held_out_accuracy(spark, sf001):
    labels = {r["doc_id"]: r["quality"] for r in queries.table(spark, sf001, "labels").collect()}
    rows = [r for r in queries.quality_scores(spark, sf001).collect() if r["held_out"] and r["doc_id"] in labels]
    assert len(rows) > 50
    assert np.mean([r["predicted"] == labels[r["doc_id"]] for r in rows]) > 0.95


@pytest.mark.parametrize("labelled", [[], [(1, 1)], [(None, 1), (2, None), (3, 0), (3, 0)]])
def test_odd_rows_and_too_few_labels(spark, labelled):
    docs = spark.createDataFrame([(1, "Some text", 0), (2, None, 1), (None, "", 0), (3, "x", 1), (3, "x", 1)], "doc_id long, text string, label int")
    model = quality.train(docs, spark.createDataFrame(labelled, "doc_id long, quality int"))
    scores = [r[0] for r in docs.select(quality.score("text", model)).collect()]
    assert len(scores) == 5 and len(set(scores)) == 1 and 0 < scores[0] < 1
    assert docs.where("false").select(quality.score("text", model)).count() == 0
