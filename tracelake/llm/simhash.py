"""Near-duplicate texts by SimHash and the general pigeonhole principle.

A text's fingerprint has 64 bits, each the majority of that bit over the hashes
of the text's word shingles. Texts are linked when their fingerprints differ in
at most a few bits. To find all such pairs without comparing everything, the
bits are split into parts with a radius each: if the radii add up to
``distance - parts + 1``, any linked pair lies within the radius of at least one
part. Correlated bits share a part, and the number of parts and their radii are
those with the least estimated work.
"""

from __future__ import annotations

from itertools import accumulate, combinations
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracelake.llm.shared import outer_products, per_text
from tracelake.operators.links import components, saved

BITS = 64
SEED = 42


def simhash(text: str, words_per_shingle: int = 4, piece: int = 1 << 15) -> int:
    """The fingerprint as a signed 64-bit number; 0 for a text without words.

    A-Z count as a-z; words are separated by ASCII white space. A text with
    fewer words than a shingle is one shingle.
    """
    words = text.encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(accumulate(map(len, words), lambda end, n: end + 1 + n))
    starts = [0, *(e + 1 for e in ends)]
    ends = ends[words_per_shingle - 1:] or ends[-1:]
    counts = np.zeros(BITS, np.int64)
    digest = xxhash.xxh64_intdigest
    for k in range(0, len(ends), piece):
        hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(starts[k:k + piece], ends[k:k + piece])], np.uint64)
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(ends), bitorder="little").view(np.int64)[0])


def _bits(fingerprints: pa.Array) -> np.ndarray:
    raw = fingerprints.to_numpy(zero_copy_only=False).astype(np.int64)
    return np.unpackbits(raw.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").astype(float)


def group_bits(correlation: np.ndarray, parts: int) -> list[list[int]]:
    """Deals the bits to ``parts`` parts of nearly equal size, each bit to those it is most correlated with."""
    left, groups = list(range(len(correlation))), []
    for k in range(parts):
        group = [left.pop(0)]
        while len(group) < len(correlation) * (k + 1) // parts - len(correlation) * k // parts:
            group.append(left.pop(int(np.argmax(np.abs(correlation[np.ix_(group, left)]).sum(axis=0)))))
        groups.append(group)
    return groups


def allocate(groups: list[list[int]], differ: np.ndarray, rows: int, distance: int, probe_cost: float = 20.0) -> tuple[float, list[int]]:
    """(work, radius of each group): the least estimated work whose radii add up to distance - groups + 1.

    ``differ``: chance of each bit to differ between two fingerprints. Radius -1
    leaves a group out. Work is ``probe_cost`` for each key looked up plus one
    for each candidate pair.
    """
    best: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
    for group in groups:
        chance = np.array([1.0])
        for q in differ[group]:
            chance = np.convolve(chance, [1 - q, q])
        work = {-1: 0.0}
        for radius in range(min(distance, len(group)) + 1):
            keys = sum(comb(len(group), k) for k in range(radius + 1))
            work[radius] = rows * probe_cost * (1 + keys) + rows * rows * float(chance[:radius + 1].sum()) / 2
        step: dict[int, tuple[float, list[int]]] = {}
        for total, (so_far, radii) in best.items():
            for radius, more in work.items():
                if total + radius not in step or so_far + more < step[total + radius][0]:
                    step[total + radius] = (so_far + more, [*radii, radius])
        best = step
    return best[distance - len(groups) + 1]


def plan_parts(fingerprints: DataFrame, distance: int) -> list[tuple[list[int], int]]:
    """(bits, radius) of each part, from bit statistics over all fingerprints."""
    together, ones, rows = outer_products(fingerprints, "fingerprint", _bits)
    if rows < 2:
        return []
    mean = ones / rows
    spread = np.sqrt(np.maximum(mean * (1 - mean), 1e-12))
    correlation = (together / rows - np.outer(mean, mean)) / np.outer(spread, spread)
    plans = []
    for parts in range(1, distance + 2):
        groups = group_bits(correlation, parts)
        work, radii = allocate(groups, 2 * mean * (1 - mean), rows, distance)
        plans.append((work, parts, list(zip(groups, radii))))
    return [(group, radius) for group, radius in min(plans)[2] if radius >= 0]


def _signed(bits: tuple[int, ...] | list[int]) -> int:
    value = sum(1 << b for b in bits)
    return value - (1 << 64) if value >> 63 else value


def near_pairs(fingerprints: DataFrame, distance: int) -> DataFrame:
    """(a, b): ``first`` of every two of the distinct fingerprints that differ in at most ``distance`` bits.

    A pair may come more than once. Around a fingerprint there are only so many
    others within the distance, so the pairs grow with the rows.
    """
    parts = plan_parts(fingerprints, distance)

    def keyed(side: str, flips) -> DataFrame:
        keys = [F.struct(F.lit(i).alias("part"), F.lit(_signed(bits)).alias("mask"), F.lit(_signed(flip)).alias("flip"))
                for i, (bits, radius) in enumerate(parts) for flip in flips(bits, radius)]
        key = F.explode(F.array(*keys)).alias("key")
        return fingerprints.select("first", "fingerprint", key).select(
            F.col("first").alias(side), F.col("fingerprint").alias(f"{side}_bits"), "key.part",
            F.col("fingerprint").bitwiseXOR(F.col("key.flip")).bitwiseAND(F.col("key.mask")).alias("value"))

    if not parts:
        return fingerprints.select(F.col("first").alias("a"), F.col("first").alias("b")).limit(0)
    stored = keyed("a", lambda bits, radius: [()])
    probes = keyed("b", lambda bits, radius: [f for k in range(radius + 1) for f in combinations(bits, k)])
    close = (F.col("a_bits") < F.col("b_bits")) & (F.bit_count(F.col("a_bits").bitwiseXOR(F.col("b_bits"))) <= distance)
    return stored.join(probes, ["part", "value"]).where(close).select("a", "b")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words_per_shingle: int = 4, distance: int = 4) -> DataFrame:
    """(id, fingerprint, component_id) of every row: ``component_id`` is the smallest id it is linked to, itself included.

    Fingerprints link when at most ``distance`` bits differ, also through others.
    Null, empty and blank texts have fingerprint 0, which links like any other.
    Rows with equal fingerprints are compared once. Ids are integers; repeated
    rows stay repeated.
    """
    fingerprint = per_text(lambda t: simhash(t, words_per_shingle), "long", pa.int64())
    rows = saved(docs.select(F.col(id_col).alias("id"), fingerprint(F.col(text_col)).alias("fingerprint")), "fingerprints")
    distinct = saved(rows.groupBy("fingerprint").agg(F.min("id").alias("first")), "distinct-fingerprints")
    found = components(near_pairs(distinct, distance))
    classes = saved(distinct.join(found, distinct["first"] == found["node"], "left").select(F.col("fingerprint").alias("of"), F.coalesce("component", "first").alias("component_id")), "fingerprint-classes")
    return rows.join(classes, F.col("fingerprint") == F.col("of")).select(F.col("id").alias(id_col), "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """``docs`` with exactly one row of each group of near duplicates, the one with the smallest id.

    Rows are told apart by a number of their own, so repeated ids and repeated
    rows are fine: of those in one group a single row stays. A row without an
    id is grouped by its text like any other, and stays if no row of its group
    has an id.
    """
    rows = saved(docs.select(F.struct("*").alias("doc"), F.monotonically_increasing_id().alias("row")), "numbered-documents")
    groups = near_duplicates(rows.select("row", F.col("doc")[text_col].alias("text")), "row", "text", **options)
    ids = rows.select("row", F.col("doc")[id_col].alias("id"))
    order = F.struct(F.col("id").isNull(), "id", "row")
    kept = groups.join(ids, "row").groupBy("component_id").agg(F.min(order)["row"].alias("row")).select("row")
    return rows.join(kept.hint("merge"), "row", "left_semi").select("doc.*")
