"""A quality classifier: a support vector machine on naive Bayes features.

A text's features are the n-grams that it holds: of its words, and of their forms,
which tell capitals, digits, marks and repeated words apart whatever the language.
Each is weighed by how much more often it occurs in texts of one class than of the
other (the log-count ratio), and a linear hinge-loss model is fitted to the weighed
features by dual coordinate descent.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TOKEN = re.compile(r"\w+|[^\w\s]+")
#: Number of features; n-grams share them by hash.
FEATURES = 1 << 18
#: Tokens of several texts that are handled at once.
TOKENS_AT_ONCE = 1 << 17


def _form(word: str) -> str:
    """What a word looks like: marks stand for themselves, words for their capitals and digits."""
    if not (word[0].isalnum() or word[0] == "_"):
        return word
    return "0" if word.isdigit() else "a" if word.islower() else "A" if word.isupper() and len(word) > 1 else "Aa" if word.istitle() else "aA"


class _Codes(dict):
    """Hashes of a token's lower-case word and of its form, computed once a token."""

    def __missing__(self, token: str) -> int:
        self[token] = code = zlib.crc32(token.lower().encode()) << 32 | zlib.crc32(b"form " + _form(token).encode())
        return code


def features(texts: list[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(first text, features, and where each text's features begin) of groups of texts; every feature once a text."""
    k = 0
    while k < len(texts):
        codes, group, sizes = _Codes(), [], []
        while k + len(sizes) < len(texts) and len(group) < TOKENS_AT_ONCE:
            tokens = TOKEN.findall(texts[k + len(sizes)] or "")
            group += map(codes.__getitem__, tokens)
            sizes.append(len(tokens))
        both = np.array(group, np.uint64)
        text = np.repeat(np.arange(len(sizes)), sizes)
        words, forms = both >> np.uint64(32), both & np.uint64(0xFFFFFFFF)
        # A word that its neighbour repeats has a form of its own.
        forms[1:][(words[1:] == words[:-1]) & (text[1:] == text[:-1])] = 7
        found = []
        for salt, (stream, longest) in enumerate(((words, 2), (forms, 3))):
            gram = np.zeros(len(stream), np.uint64)
            for n in range(longest):
                gram = (gram[:len(stream) - n] * np.uint64(0x9E3779B97F4A7C15) + stream[n:] + np.uint64(salt + 1)) * np.uint64(0xD6E8FEB86659FD93)
                gram ^= gram >> np.uint64(32)
                inside = text[n:] == text[:len(text) - n]
                found.append((text[n:] * FEATURES + (gram % np.uint64(FEATURES)).astype(np.int64))[inside])
        found = np.unique(np.concatenate(found))
        yield k, found % FEATURES, np.searchsorted(found, np.arange(len(sizes) + 1) * FEATURES)
        k += len(sizes)


@dataclass
class QualityModel:
    """``weights`` of the features and a ``bias`` make a text's margin; ``slope`` and ``offset`` turn that into a score."""

    weights: np.ndarray
    bias: float
    slope: float
    offset: float

    def scores(self, texts: list[str | None]) -> np.ndarray:
        margins = np.full(len(texts), self.bias)
        for k, found, begins in features(texts):
            total = np.concatenate([[0.0], np.cumsum(self.weights[found])])[begins]
            margins[k:k + len(begins) - 1] += np.diff(total)
        return _logistic(self.slope * margins + self.offset)


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -500, 500)))


def log_count_ratios(rows: list[np.ndarray], good: np.ndarray) -> np.ndarray:
    """Per feature, the logarithm of its share in good texts over that in others, counting one more of each."""
    counts = [np.bincount(np.concatenate([r for r, g in zip(rows, good) if g == side] + [np.zeros(0, int)]), minlength=FEATURES) + 1.0 for side in (True, False)]
    return np.log(counts[0] / counts[0].sum()) - np.log(counts[1] / counts[1].sum())


def fit_margins(rows: list[np.ndarray], good: np.ndarray, ratios: np.ndarray, cost: float = 0.1, epochs: int = 20) -> tuple[np.ndarray, float]:
    """Weights and bias of the linear hinge-loss model, by dual coordinate descent.

    Every text has one dual variable between 0 and ``cost``. Each step solves for one
    of them with the others fixed; epochs end early when none moves any more.
    """
    rng, sides = np.random.default_rng(0), np.where(good, 1.0, -1.0)
    weights, bias, dual = np.zeros(FEATURES), 0.0, np.zeros(len(rows))
    squares = [float(ratios[r] @ ratios[r]) + 1 for r in rows]
    for _ in range(epochs):
        moved = 0.0
        for i in rng.permutation(len(rows)):
            r = rows[i]
            slack = 1 - sides[i] * (weights[r] @ ratios[r] + bias)
            step = min(max(dual[i] + slack / squares[i], 0.0), cost) - dual[i]
            if step:
                dual[i] += step
                weights[r] += step * sides[i] * ratios[r]
                bias += step * sides[i]
                moved = max(moved, abs(step) * squares[i])
        if moved < 0.001:
            break
    return weights, bias


def fit_scores(margins: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the logistic curve that tells the probability of a good text from its margin."""
    # Targets just inside 0 and 1 keep the curve finite where the margins separate the classes.
    target = np.where(good, (good.sum() + 1) / (good.sum() + 2), 1 / ((~good).sum() + 2))
    x, curve = np.stack([margins, np.ones(len(margins))], axis=1), np.array([1.0, 0.0])
    for _ in range(50):
        p = _logistic(x @ curve)
        curve = curve + np.linalg.solve((x.T * (p * (1 - p) + 1e-6)) @ x + 1e-6 * np.eye(2), x.T @ (target - p))
        curve[0] = max(curve[0], 1e-3)
    return float(curve[0]), float(curve[1])


def train(docs: DataFrame, labels: DataFrame, label_col: str = "quality", text_col: str = "text", id_col: str = "doc_id", sample: int = 10_000) -> QualityModel:
    """A model of what ``labels`` mark as 1 (good) and 0, fitted to at most ``sample`` labelled documents.

    The sample is drawn by a hash of the ids, and every fifth of its texts only
    serves to turn margins into probabilities. Null labels and ids are left out. Without
    labels of both classes every text gets the same score, their smoothed share of ones.
    """
    drawn = labels.where(F.col(label_col).isin(0, 1) & F.col(id_col).isNotNull()).select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label"))
    drawn = drawn.withColumn("draw", F.xxhash64("id")).orderBy("draw", "label").limit(sample)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k, found, begins in features(batch.column(2).to_pylist()):
                lists = pa.ListArray.from_arrays(pa.array(begins, pa.int32()), pa.array(found, pa.int32()))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(k, len(lists)), batch.column(1).slice(k, len(lists)), lists], ["draw", "label", "features"])

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    found = texts.join(F.broadcast(drawn), "id").select("draw", "label", "text").mapInArrow(extract, "draw long, label int, features array<int>")
    table = found.limit(sample).toArrow().sort_by([("draw", "ascending"), ("label", "ascending")])
    good = table["label"].to_numpy() == 1
    rows = [r.values.to_numpy() for r in table["features"]]
    tried = np.arange(len(rows)) % 5 == 4
    if any(len(set(good[part])) < 2 for part in (tried, ~tried)):
        share = (good.sum() + 1) / (len(good) + 2)
        return QualityModel(np.zeros(FEATURES), 0.0, 1.0, float(np.log(share / (1 - share))))
    fitted = [r for r, t in zip(rows, tried) if not t]
    ratios = log_count_ratios(fitted, good[~tried])
    weights, bias = fit_margins(fitted, good[~tried], ratios)
    weights *= ratios
    margins = np.array([weights[r].sum() + bias for r, t in zip(rows, tried) if t])
    return QualityModel(weights, bias, *fit_scores(margins, good[tried]))


def score(text: Column | str, model: QualityModel) -> Column:
    """The probability, from 0 to 1, that a text is good. Null and empty texts get the score of a text without features."""

    @F.arrow_udf("double")
    def scored(texts: pa.Array) -> pa.Array:
        return pa.array(model.scores(texts.to_pylist()), pa.float64())

    return scored(text)
