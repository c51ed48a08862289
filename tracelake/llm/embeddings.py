"""Near-duplicate embeddings by tiled comparison along principal components.

Vectors are scaled to length 1 and turned so that their leading coordinates
carry most of the variance. Close vectors have close leading coordinates, so
those cut each label into cells, and only neighbouring cells are compared. Cells
are split into tiles of bounded size. For two tiles, products are summed over
the leading coordinates first; the rest cannot add more than the product of the
lengths that remain, and a tile pair is given up as soon as no cosine can reach
the threshold. What is left is computed in full from the given vectors.
"""

from __future__ import annotations

from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracelake.llm.shared import outer_products
from tracelake.operators.links import components, saved

#: For rounding in bounds.
SLACK = 1e-9


def usable(vector: Column) -> Column:
    """Not null, with finite components only, and not all of them zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Rows in double precision, filled up with zeros to ``width``."""
    sizes = np.diff(vectors.offsets.to_numpy())
    out = np.zeros((len(vectors), width))
    out[np.arange(width) < sizes[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    return out


def _unit(vectors: np.ndarray) -> np.ndarray:
    largest = np.abs(vectors).max(axis=1, keepdims=True, initial=1e-300)
    scaled = vectors / largest
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def principal_axes(vectors: DataFrame, column: str, width: int) -> np.ndarray:
    """Orthogonal axes of the unit vectors, by falling variance."""
    squares, total, rows = outer_products(vectors, column, lambda x: _unit(_matrix(x, width)))
    if not rows:
        return np.eye(width)
    mean = total / rows
    return np.linalg.eigh(squares / rows - np.outer(mean, mean))[1][:, ::-1]


def close_pairs(a: np.ndarray, b: np.ndarray, axes: np.ndarray, threshold: float, step: int = 16) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(rows of a, rows of b, matrix): which of these rows have a cosine of at least ``threshold``."""
    rows, cols = np.arange(len(a)), np.arange(len(b))
    ta, tb = _unit(a) @ axes, _unit(b) @ axes
    sums = np.zeros((len(a), len(b)))
    for k in range(0, axes.shape[1], step):
        sums += ta[:, k:k + step] @ tb[:, k:k + step].T
        rest_a, rest_b = (np.linalg.norm(t[:, k + step:], axis=1) for t in (ta, tb))
        possible = sums + np.outer(rest_a, rest_b) >= threshold - SLACK
        keep_a, keep_b = possible.any(axis=1), possible.any(axis=0)
        if not keep_a.any():
            return rows[:0], cols[:0], np.zeros((0, 0), bool)
        rows, cols, ta, tb, sums = rows[keep_a], cols[keep_b], ta[keep_a], tb[keep_b], sums[np.ix_(keep_a, keep_b)]
    lengths = np.outer(np.linalg.norm(a[rows], axis=1), np.linalg.norm(b[cols], axis=1))
    return rows, cols, (a[rows] @ b[cols].T) / lengths >= threshold


def near_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label", threshold: float = 0.98, tile_rows: int = 1_000) -> DataFrame:
    """(id, n_links, component_id, kept) of every row.

    Vectors of one label and length link when their cosine is at least
    ``threshold``. ``n_links`` counts the others linked directly, equal vectors
    among them; ``component_id`` is the smallest id reachable, and ``kept``
    marks the row that has it. Rows with a null label, or with a vector that is
    null, zero or has null or non-finite components, link with nothing. Equal
    vectors are compared once. Ids are distinct integers.
    """
    given = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).alias("label"), F.col(vector_col).alias("vector"))
    distinct = saved(given.where(F.col("label").isNotNull() & usable(F.col("vector"))).groupBy("label", "vector").agg(F.min("id").alias("first"), F.count("*").alias("copies")), "distinct-vectors")
    width = distinct.agg(F.max(F.size("vector"))).first()[0] or 0
    axes = principal_axes(distinct, "vector", width)
    side = float(np.sqrt(max(2 - 2 * threshold, 1e-12))) + SLACK
    leading = min(2, width)

    @F.arrow_udf("array<int>")
    def cell(x: pa.Array) -> pa.Array:
        return pa.array(np.floor(_unit(_matrix(x, width)) @ axes[:, :leading] / side).astype(int).tolist(), pa.list_(pa.int32()))

    placed = distinct.select("*", F.struct("label", F.size("vector").alias("size"), cell("vector").alias("at")).alias("cell"))
    sizes = saved(placed.groupBy("cell").count(), "cell-sizes")
    tiles = sizes.select("cell", F.explode(F.sequence(F.lit(0), F.floor((F.col("count") - 1) / tile_rows).cast("int"))).alias("tile"), F.ceil(F.col("count") / tile_rows).alias("tiles"))
    ahead = [d for d in product((-1, 0, 1), repeat=leading) if d >= (0,) * leading]
    moved = F.explode(F.array(*(F.array(*map(F.lit, d)) for d in ahead))).alias("move")
    near = F.struct("cell.label", "cell.size", F.zip_with("cell.at", "move", lambda x, d: x + d).alias("at"))
    right = tiles.select(F.col("cell").alias("right_cell"), F.col("tile").alias("right_tile"))
    pairs = tiles.select("*", moved).withColumn("right_cell", near).join(right, "right_cell").where((F.col("cell") != F.col("right_cell")) | (F.col("tile") <= F.col("right_tile")))
    pairs = saved(pairs.select(F.struct("cell", "tile").alias("left"), F.struct(F.col("right_cell").alias("cell"), F.col("right_tile").alias("tile")).alias("right")), "tile-pairs")

    pair = F.struct("left", "right")
    visits = pairs.select(F.col("left").alias("own"), pair.alias("pair"), F.lit(True).alias("is_left")).union(
        pairs.where(F.col("left") != F.col("right")).select("right", pair, F.lit(False)))
    spread = placed.join(sizes.withColumnRenamed("cell", "of"), F.col("cell") == F.col("of")).select(
        "first", "copies", "vector", F.struct("cell", F.pmod(F.xxhash64("first"), F.ceil(F.col("count") / tile_rows)).cast("int").alias("tile")).alias("own"))

    def compare(table: pa.Table) -> pa.Table:
        order = np.argsort(table["first"].to_numpy())
        ids, copies, left = (table[c].to_numpy()[order] for c in ("first", "copies", "is_left"))
        x = _matrix(table["vector"].combine_chunks().take(pa.array(order)), width)
        a = np.flatnonzero(left)
        same = len(a) == len(ids)
        b = a if same else np.flatnonzero(~left)
        rows, cols, linked = close_pairs(x[a], x[b], axes, threshold)
        if same:
            linked = linked & (a[rows][:, None] != b[cols][None, :])
        a, b = a[rows], b[cols]
        links = np.zeros(len(ids), np.int64)
        np.add.at(links, a, linked @ copies[b])
        lowest = ids.copy()
        while linked.any():
            before = lowest.copy()
            np.minimum.at(lowest, a, np.where(linked, lowest[b], np.iinfo(np.int64).max).min(axis=1))
            np.minimum.at(lowest, b, np.where(linked, lowest[a][:, None], np.iinfo(np.int64).max).min(axis=0))
            if (before == lowest).all():
                break
        if not same:
            np.add.at(links, b, copies[a] @ linked)
        found = links > 0
        return pa.table({"first": ids[found], "links": links[found], "lowest": lowest[found]})

    schema = "first long, links long, lowest long"
    found = saved(spread.join(visits, "own").select("first", "copies", "vector", "is_left", "pair").groupBy("pair").applyInArrow(
        lambda key, table: compare(table), schema), "vector-links")
    reached = components(found.select("first", "lowest"))
    classes = saved(
        distinct.join(found.groupBy(F.col("first").alias("linked")).agg(F.sum("links").alias("links")), F.col("first") == F.col("linked"), "left")
        .join(reached, F.col("first") == F.col("node"), "left")
        .select(F.struct("label", "vector").alias("of"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "first").alias("component_id")), "vector-classes")
    usual = F.when(F.col("label").isNotNull() & usable(F.col("vector")), F.struct("label", "vector"))
    component = F.coalesce("component_id", "id")
    return given.withColumn("key", usual).join(classes, F.col("key") == F.col("of"), "left").select(
        F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"), F.coalesce(F.col("id") == component, F.lit(False)).alias("kept"))
