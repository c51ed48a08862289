"""Periodic runs: the same words over and over, for any length of the repeated part.

A run is a stretch of words that repeats with a period and cannot be extended.
Periods are searched by scale. At the scale B (1, 2, 4, ...) a run with a period
of B to 2B - 1 words holds a block that begins at a multiple of B and occurs again
one period later. A number-theoretic transform gives the sum of squared differences
between each block and every place in the windows after it; where it is zero, the
distance is a candidate, and the run around it is found by extending the match to
both sides. Many texts are searched in one go, with a word between them that
matches nothing.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from functools import cache
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORD = re.compile(r"[^ \t-\r]+")

#: A prime with a 4096th root of unity. Sums of 64 products of two residues
#: between -PRIME/2 and PRIME/2 stay below 2**53, so doubles hold them exactly.
PRIME, GENERATOR = 23068673, 3
#: Longest block that is compared as a whole.
BLOCK = 2048
#: Words of several texts, and transformed values, that are handled at once.
WORDS_AT_ONCE, VALUES_AT_ONCE = 1 << 18, 1 << 16


def _mod(x: np.ndarray) -> np.ndarray:
    turns = x * (1 / PRIME)
    np.rint(turns, out=turns)
    turns *= -PRIME
    turns += x
    return turns


@cache
def _powers(n: int, rows: int, columns: int, inverse: bool) -> np.ndarray:
    """Powers i*k of an n-th root of unity, i < rows, k < columns."""
    root = pow(GENERATOR, (PRIME - 1) // n, PRIME)
    root = pow(root, -1, PRIME) if inverse else root
    table = [1]
    for _ in range(n - 1):
        table.append(table[-1] * root % PRIME)
    return _mod(np.array(table, float)[np.outer(np.arange(rows), np.arange(columns)) % n])


def transform(x: np.ndarray, inverse: bool = False) -> np.ndarray:
    """The number-theoretic transform of every row, of a power of two up to 4096 values; not scaled."""
    n = x.shape[-1]
    if n <= 16:
        return _mod(x @ _powers(n, n, n, inverse))
    a = 1 << (n.bit_length() // 2)
    b = n // a
    first = _mod(_powers(a, a, a, inverse) @ x.reshape(-1, a, b))
    second = _mod(_mod(first * _powers(n, a, b, inverse)) @ _powers(b, b, b, inverse))
    return second.swapaxes(1, 2).reshape(x.shape)


def block_matches(values: np.ndarray, starts: np.ndarray, size: int, offset: int) -> tuple[np.ndarray, np.ndarray]:
    """(start, distance) where the block of ``size`` values at a start occurs again, ``offset`` to ``offset + size - 1`` later."""
    at, far = [], []
    step = max(1, VALUES_AT_ONCE // (2 * size))
    unscaled = _mod(np.array([pow(2 * size, -1, PRIME)], float))
    for k in range(0, len(starts), step):
        s = starts[k:k + step, None]
        block, window = values[s + np.arange(size)], values[s + offset + np.arange(2 * size)]
        # Reversed, the block's product with the window gives their correlation.
        turned = np.zeros_like(window)
        turned[:, 0], turned[:, size + 1:] = block[:, 0], block[:, :0:-1]
        products = transform(_mod(transform(turned) * transform(window)), inverse=True)[:, :size]
        products = _mod(products * unscaled)
        squares = np.zeros((len(s), 2 * size + 1))
        np.cumsum(_mod(window * window), axis=1, out=squares[:, 1:])
        differences = _mod(_mod(block * block).sum(axis=1, keepdims=True) + squares[:, size:2 * size] - squares[:, :size] - 2 * products)
        row, distance = np.nonzero(differences == 0)
        at.append(s[row, 0])
        far.append(distance + offset)
    return (np.concatenate(at), np.concatenate(far)) if at else (np.zeros(0, int), np.zeros(0, int))


class Matches:
    """How far two places of a sequence agree, by comparing sums of random powers."""

    def __init__(self, words: np.ndarray) -> None:
        rng = np.random.default_rng(12)
        codes = rng.integers(0, 1 << 64, int(words.max()) + 1, np.uint64)[words]
        factor = np.full(len(words) + 1, 0x9E3779B97F4A7C15, np.uint64)
        factor[0] = 1
        self.n, self.power = len(words), np.cumprod(factor)
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(codes * self.power[:-1])])

    def _same(self, a: np.ndarray, b: np.ndarray, size: np.ndarray) -> np.ndarray:
        return (self.sums[a + size] - self.sums[a]) * self.power[b - a] == self.sums[b + size] - self.sums[b]

    def extended(self, a: np.ndarray, b: np.ndarray, forward: bool) -> np.ndarray:
        """Length of the longest match that begins at a and b > a, or ends before them."""
        length = np.zeros(len(a), np.int64)
        for bit in reversed(range(self.n.bit_length())):
            more = length + (1 << bit)
            fits = (b + more <= self.n) if forward else (more <= a)
            size = np.where(fits, more, 0)
            same = self._same(a, b, size) if forward else self._same(a - size, b - size, size)
            length = np.where(fits & same, more, length)
        return length


def _exact(words: np.ndarray, start: int, end: int, period: int) -> tuple[int, int]:
    """The part of a run around its middle in which the words really repeat."""
    differs = start + np.flatnonzero(words[start:end - period] != words[start + period:end])
    middle = (start + end - period) // 2
    left, right = differs[differs < middle], differs[differs >= middle]
    return (int(left[-1]) + 1 if len(left) else start), (int(right[0]) + period if len(right) else end)


def periodic_runs(words: np.ndarray, ends: np.ndarray | None = None, times: int = 4, shortest: int = 6) -> np.ndarray:
    """Rows (start, length, period) of all runs in a sequence of word numbers, by start, then period.

    A run has its smallest period, at least ``times`` (4 or more) periods and ``shortest``
    words, and no neighbouring word would extend it. With ``ends`` the sequence is
    made of several, each ending before a word that occurs once.
    """
    n, found = len(words), np.zeros((0, 3), np.int64)
    ends = np.array([n] if ends is None else ends)
    sizes = np.diff(ends, prepend=0)
    if n == 0 or sizes.max() < max(shortest, times):
        return found
    # Random residues tell words apart; a chance hit is dropped when it is extended.
    codes = _mod(np.random.default_rng(7).integers(0, PRIME, int(words.max()) + 2).astype(float))
    matches, scale = Matches(words), 1
    while times * scale <= sizes.max():
        size = min(scale, BLOCK)
        padded = codes[np.concatenate([words, np.full(4 * scale + 2 * size, len(codes) - 1)])]
        starts = np.arange(0, n - scale, scale)
        of = np.searchsorted(ends, starts, side="right")
        starts = starts[(sizes[of] >= times * scale) & (starts + 2 * scale <= ends[of])]
        # Inside a run of a shorter period a block repeats everywhere, and tells nothing new.
        reach = np.zeros(n + 1, np.int64)
        np.maximum.at(reach, found[:, 0], found[:, 0] + found[:, 1])
        starts = starts[np.maximum.accumulate(reach)[starts] < starts + 3 * scale]
        for offset in range(scale, 2 * scale, size):
            a, period = block_matches(padded, starts, size, offset)
            inside = a + period + size <= n
            a, period = a[inside], period[inside]
            start = a - matches.extended(a, a + period, forward=False)
            length = a + period + matches.extended(a, a + period, forward=True) - start
            runs = np.unique(np.stack([start, length, period], axis=1)[length >= np.maximum(shortest, times * period)], axis=0)
            checked = [(*_exact(words, s, s + size, p), p) for s, size, p in runs.tolist()]
            runs = np.array([(s, e - s, p) for s, e, p in checked if e - s >= max(shortest, times * p)], np.int64).reshape(-1, 3)
            found = np.concatenate([found, runs])
        # Multiples of a period give the same stretch again.
        found = found[np.lexsort((found[:, 2], found[:, 1], found[:, 0]))]
        found = found[np.concatenate([[True], (np.diff(found[:, :2], axis=0) != 0).any(axis=1)])[:len(found)]]
        scale *= 2
    return found[np.lexsort((found[:, 2], found[:, 0]))]


def _runs_of_texts(texts: list[list[str]]) -> Iterator[np.ndarray]:
    """Runs of each text, given as its words."""
    numbers: dict[str, int] = defaultdict(count().__next__)
    sizes = [len(t) for t in texts]
    ends = np.cumsum([size + 1 for size in sizes])
    words = np.zeros(int(ends[-1]), np.int64)
    for text, size, end in zip(texts, sizes, ends):
        words[end - 1 - size:end - 1] = list(map(numbers.__getitem__, text))
    words[ends - 1] = len(numbers) + np.arange(len(texts))
    runs = periodic_runs(words, ends)
    of = np.searchsorted(ends, runs[:, 0], side="right")
    runs[:, 0] -= (ends - np.array(sizes) - 1)[of]
    bounds = np.searchsorted(of, np.arange(len(texts) + 1))
    for a, b in zip(bounds, bounds[1:]):
        yield runs[a:b]


RUNS = "n_words long, runs array<struct<start:long,length:long,period:long>>, collapsed string"


def find_runs(docs: DataFrame, text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """One row per document: id, ``n_words``, all ``runs`` by start, and the ``collapsed`` text.

    The collapsed text leaves out what runs repeat: every word that some run holds
    after its first period. Its words are joined by one space. Null texts count as
    empty. Rows with equal or null ids are handled each by itself.
    """
    field = docs.schema[id_col]
    kind = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            k = 0
            while k < batch.num_rows:
                group, total = [], 0
                while k + len(group) < batch.num_rows and total < WORDS_AT_ONCE:
                    group.append(WORD.findall(batch.column(1)[k + len(group)].as_py() or ""))
                    total += len(group[-1])
                runs, kept = [], []
                for words, found in zip(group, _runs_of_texts(group)):
                    drop = np.zeros(len(words) + 1, np.int64)
                    np.add.at(drop, found[:, 0] + found[:, 2], 1)
                    np.add.at(drop, found[:, 0] + found[:, 1], -1)
                    kept.append(" ".join([words[i] for i in np.flatnonzero(np.cumsum(drop[:-1]) == 0)]) if len(found) else " ".join(words))
                    runs.append([{"start": s, "length": n, "period": p} for s, n, p in found.tolist()])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(k, len(group)), pa.array([len(w) for w in group], pa.int64()), pa.array(runs, kind), pa.array(kept, pa.string())],
                    [id_col, "n_words", "runs", "collapsed"])
                k += len(group)

    return docs.select(id_col, text_col).mapInArrow(search, f"`{id_col}` {field.dataType.simpleString()}, {RUNS}")


def run_digests(found: DataFrame) -> DataFrame:
    """``find_runs`` with its lists told by counts and digests, and the longest run (then the first, then that of the shortest period)."""
    best = F.array_max(F.transform("runs", lambda r: F.struct(
        r["length"].alias("length"), (-r["start"]).alias("first"), (-r["period"]).alias("short"))))
    lines = F.array_join(F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))), "")
    return found.select(
        *(c for c in found.columns if c not in ("n_words", "runs", "collapsed")), F.size("runs").cast("long").alias("n_runs"),
        (-best["first"]).alias("start"), best["length"].alias("length"), (-best["short"]).alias("period"),
        F.floor(1000 * best["length"] / -best["short"]).alias("exponent_milli"),
        F.sha2(lines, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
