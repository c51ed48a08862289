"""What several operators need: per-text functions, spans and sums of outer products."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def per_text(scan: Callable[[str], Any], spark_type: str, arrow_type: pa.DataType) -> Callable[[Column | str], Column]:
    """A column function applying ``scan`` to each whole text; null counts as empty."""

    @F.arrow_udf(spark_type)
    def apply(texts: pa.Array) -> pa.Array:
        return pa.array((scan(t.as_py() or "") for t in texts), type=arrow_type, size=len(texts))

    return apply


#: Found places in a text: code points, end exclusive; ``value_start`` is where
#: the sensitive part of the match begins.
SPANS = "array<struct<kind:string,start:int,end:int,value_start:int>>"
SPANS_ARROW = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("value_start", pa.int32())]))


def span_text(spans: Column, kinds: tuple[str, ...] | None = None) -> Column:
    """``kind:start:end`` of the spans of the given kinds (all by default), comma-joined."""
    if kinds is not None:
        spans = F.filter(spans, lambda s: s["kind"].isin(*kinds))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def span_count(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def redacted(text: str, spans: list[tuple], mark: str) -> str:
    """The text with the sensitive part of every span replaced by ``mark``; overlapping spans share one."""
    out, done = [], 0
    for start, end in sorted((s[3], s[2]) for s in spans):
        if start >= done:
            out += [text[done:start], mark]
        done = max(done, end)
    return "".join([*out, text[done:]])


def outer_products(rows: DataFrame, column: str, to_matrix: Callable[[pa.Array], np.ndarray]) -> tuple[np.ndarray, np.ndarray, int]:
    """Sum of x·xᵀ, sum of x and count over all rows, x being ``to_matrix`` of ``column``.

    Every task sends one partial row per dimension, and Spark adds them up;
    what reaches the driver is one d x d matrix whatever the row count.
    """

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            x = to_matrix(batch.column(0))
            x = np.hstack([x, np.ones((len(x), 1))])
            total = x.T @ x if total is None else total + x.T @ x
        if total is not None:
            i, j = np.indices(total.shape)
            yield pa.RecordBatch.from_arrays([pa.array(i.ravel()), pa.array(j.ravel()), pa.array(total.ravel())], ["i", "j", "total"])

    sums = rows.select(column).mapInArrow(partial, "i long, j long, total double").groupBy("i", "j").agg(F.sum("total").alias("total")).toPandas()
    if sums.empty:
        return np.zeros((0, 0)), np.zeros(0), 0
    d = int(sums["i"].max())
    full = np.zeros((d + 1, d + 1))
    full[sums["i"], sums["j"]] = sums["total"]
    return full[:d, :d], full[:d, d], int(full[d, d])
