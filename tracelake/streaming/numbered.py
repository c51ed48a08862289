"""Numbered rows of a stream, each handled once however often it is delivered.

A recorder numbers its rows, so what a stream has seen of a host is a set of
intervals, and its state grows with the gaps between them instead of with the rows.
Intervals are kept in blocks of a million numbers. A block is looked up, sorted and
stored by itself, so a busy host is spread over tasks, and a micro-batch touches only
the blocks of its own rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tracelake.sinks.batches import KeyedTable
from tracelake.streaming.carried import continued
from tracelake.streaming.common import run

BLOCK_BITS = 20
_SPAN = T.StructType().add("first", "long").add("last", "long")
#: The numbers of a block that were seen.
SEEN = T.StructType().add("host", "string").add("block", "long").add("spans", T.ArrayType(_SPAN))


@dataclass
class NumberedStep:
    """What a batch of numbered rows adds."""

    #: Rows whose number is new, without repeats.
    rows: DataFrame
    #: What is now seen of the blocks in the batch.
    state: DataFrame


def in_blocks(rows: DataFrame) -> DataFrame:
    return rows.withColumn("block", F.shiftright("seq", BLOCK_BITS))


@contextmanager
def unseen_step(rows: DataFrame, seen: DataFrame) -> Iterator[NumberedStep]:
    """The rows of a batch (with their ``block``) that are not in ``seen`` (:data:`SEEN`).

    Rows with one (host, seq) are copies of each other.
    """
    spans = seen.select("host", "block", F.explode("spans").alias("span")).select(
        "host", "block", F.col("span.first").alias("seq"), F.col("span.last").alias("_last"))
    distinct = rows.repartition("host", "block").distinct()
    # A span comes before the rows it covers. A row after a gap begins a new span.
    order = Window.partitionBy("host", "block").orderBy("seq", F.col("_last").isNull())
    so_far, before = order.rowsBetween(Window.unboundedPreceding, 0), order.rowsBetween(Window.unboundedPreceding, -1)
    end = F.coalesce("_last", "seq")
    sorted_rows = distinct.withColumn("_last", F.lit(None).cast("long")).unionByName(spans, allowMissingColumns=True).select(
        "*", F.max("_last").over(so_far).alias("_covered"),
        F.coalesce(F.col("seq") > F.max(end).over(before) + 1, F.lit(True)).cast("int").alias("_begins")
    ).withColumn("_span", F.sum("_begins").over(so_far)).persist()
    state = sorted_rows.groupBy("host", "block", "_span").agg(F.min("seq").alias("first"), F.max(end).alias("last")).groupBy("host", "block").agg(
        F.sort_array(F.collect_list(F.struct("first", "last"))).alias("spans"))
    fresh = F.col("_last").isNull() & (F.col("_covered").isNull() | (F.col("_covered") < F.col("seq")))
    try:
        yield NumberedStep(sorted_rows.where(fresh).select(*(c for c in rows.columns if c != "block")), state)
    finally:
        sorted_rows.unpersist()


def each_once(rows: DataFrame, out_dir: str, handle: Callable[[DataFrame, int], None], trigger: dict | None = None):
    """Call ``handle`` with the rows of each micro-batch whose (host, seq) did not occur before.

    What was seen and the checkpoint are kept in ``out_dir``. A batch is handed over
    again if ``handle`` failed or the stream stopped before its end.
    """
    seen = KeyedTable(f"{out_dir}/seen", SEEN, ["host", "block"])
    deliver = continued(seen, unseen_step, lambda found, batch_id: handle(found.rows, batch_id))
    return run(in_blocks(rows).writeStream.foreachBatch(deliver), f"{out_dir}/checkpoint", trigger)
