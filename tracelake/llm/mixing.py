"""Mixing sources to target weights over the course of a training run.

Every source has a weight for its share of all words and a ramp that says how
its weight changes from the start of training to the end. A source's documents
are read in a fixed shuffled order, again from the start when its target is
larger than the source. Integrating the ramp gives the words a source has
delivered at any moment; inverting that gives each document the moment at which
the run reaches it. Sorting by that position is the training order.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from tracelake.operators.links import saved

MAX_REPEATS = 3
WEIGHTS = (1.0, 2.0, 3.0)
#: Relative weight at the start and at the end of training.
RAMPS = ((1.5, 0.5), (1.0, 1.0), (0.5, 1.5))


def word_count(text: Column) -> Column:
    """Runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, ramps: Sequence[tuple[float, float]] = RAMPS) -> DataFrame:
    """Adds ``target``, ``ramp_start`` and ``ramp_end`` to one row per source (source, source_size).

    Sources in code point order, null last, take weights and ramps in turn.
    Targets share the size of all sources by weight, but none exceeds
    MAX_REPEATS times its source; what that frees is shared by weight again.
    So there is a level at which every target is weight x level or its limit:
    with sources sorted by limit / weight, it is the first level that the next
    source's limit can take.
    """
    number = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    pick = lambda values: F.element_at(F.array(*map(F.lit, values)), (number % len(values) + 1).cast("int"))
    limits = sizes.select("*", pick(weights).alias("weight"), pick([float(r[0]) for r in ramps]).alias("ramp_start"), pick([float(r[1]) for r in ramps]).alias("ramp_end")
                          ).withColumn("limit", F.col("source_size") * float(MAX_REPEATS)).withColumn("reach", F.col("limit") / F.col("weight"))
    before = Window.orderBy("reach", F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))) / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))
    found = limits.withColumn("level", level).withColumn("level", F.min(F.when(F.col("level") <= F.col("reach"), F.struct("reach", "level"))).over(everything)["level"])
    return found.withColumn("target", F.least("limit", F.col("weight") * F.col("level"))).drop("weight", "limit", "reach", "level")


def moment(share: Column, start: Column, end: Column) -> Column:
    """When, from 0 to 1, a source has delivered ``share`` of its words.

    Its weight goes in a line from ``start`` to ``end``, so the words delivered
    by t are start·t + (end - start)·t²/2, of (start + end)/2 in all.
    """
    bend = end - start
    root = F.sqrt(F.greatest(F.lit(0.0), start * start + bend * (start + end) * share))
    return F.least(F.lit(1.0), (start + end) * share / (start + root))


def mixed(docs: DataFrame, id_col: str = "doc_id", source_col: str = "source", text_col: str = "text", weights: Sequence[float] = WEIGHTS, ramps: Sequence[tuple[float, float]] = RAMPS) -> DataFrame:
    """``docs`` with a struct column ``mix`` that says what the run takes of each row.

    mix: size, source_size, target, taken (words, repeats counted), begin (word
    of the source at which the row starts), ramp_start, ramp_end. Sums over a
    source are built from buckets of about the square root of all rows, so no
    task holds a source. Ties are broken by the id; repeated rows count each.
    A null source is a source; a null text has size 0. A column of ``docs``
    called ``mix`` is replaced.
    """
    docs = docs.drop("mix")
    col = "__mix_{}".format
    buckets = max(1, math.isqrt(docs.count()))
    order = F.xxhash64(F.lit("training order"), F.col(id_col))
    dealt = docs.withColumns({col("size"): word_count(F.col(text_col)), col("order"): order, col("bucket"): F.pmod(order, F.lit(buckets)), col("source"): F.struct(F.col(source_col).alias("source"))})
    sums = saved(dealt.groupBy(F.col(source_col).alias("source"), F.col(col("bucket")).alias("bucket")).agg(F.sum(col("size")).alias("words")), "bucket-words")
    sources = source_targets(sums.groupBy("source").agg(F.sum("words").alias("source_size")), weights, ramps)
    so_far = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = (sums.withColumn("before", F.coalesce(F.sum("words").over(so_far), F.lit(0))).drop("words").alias("s")
              .join(sources.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")))
              .select(F.struct("source").alias(col("key")), F.col("bucket").alias(col("at")), F.struct("source_size", "target", "ramp_start", "ramp_end", "before").alias(col("total"))))
    placed = dealt.join(starts, (F.col(col("source")) == F.col(col("key"))) & (F.col(col("bucket")) == F.col(col("at"))))
    within = Window.partitionBy(col("source"), col("bucket")).orderBy(col("order"), id_col, col("size")).rowsBetween(Window.unboundedPreceding, -1)
    placed = placed.withColumn(col("begin"), F.coalesce(F.sum(col("size")).over(within), F.lit(0)) + F.col(col("total"))["before"])
    size, begin, total = F.col(col("size")), F.col(col("begin")), F.col(col("total"))
    whole = F.coalesce(F.floor(total["target"] / F.when(total["source_size"] > 0, total["source_size"])), F.lit(0))
    rest = F.round(total["target"] - whole * total["source_size"]).cast("long")
    taken = size * whole + F.greatest(F.lit(0), F.least(size, rest - begin))
    mix = F.struct(size.alias("size"), total["source_size"].alias("source_size"), total["target"].alias("target"), taken.cast("long").alias("taken"), begin.alias("begin"), total["ramp_start"].alias("ramp_start"), total["ramp_end"].alias("ramp_end"))
    return placed.select(*(F.col(f"`{c}`") for c in docs.columns), mix.alias("mix"))


def position(mix: Column, repeat: Column) -> Column:
    """When the run reaches a row for the ``repeat``-th time (from 0)."""
    share = (mix["begin"] + repeat * mix["source_size"]) / F.when(mix["target"] > 0, mix["target"])
    return moment(share, mix["ramp_start"], mix["ramp_end"])


def _readings(plan: DataFrame) -> DataFrame:
    """Rows of ``mixed`` as often as the run reads them, with ``repeat``, ``take_words`` and ``position``."""
    mix = F.col("mix")
    again = F.explode(F.sequence(F.lit(0), F.ceil(mix["taken"] / mix["size"]).cast("int") - 1)).alias("repeat")
    rows = plan.where(mix["taken"] > 0).select("*", again)
    return rows.withColumns({"take_words": F.least(mix["size"], mix["taken"] - F.col("repeat") * mix["size"]), "position": position(mix, F.col("repeat"))})


def training_starts(plan: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """The run's reading list for rows of ``mixed``, with ``first_word``: the words that the run reads before each reading.

    Readings are put in order within stretches of the run, about as many as the
    square root of all rows; sources are shuffled, so the stretches are alike.
    """
    stretches = max(1, math.isqrt(plan.count()))
    rows = saved(_readings(plan).withColumn("stretch", F.floor(F.col("position") * stretches)), "readings")
    so_far = Window.orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    before = rows.groupBy("stretch").agg(F.sum("take_words").alias("words")).select("stretch", F.coalesce(F.sum("words").over(so_far), F.lit(0)).alias("before"))
    within = Window.partitionBy("stretch").orderBy("position", id_col, "repeat").rowsBetween(Window.unboundedPreceding, -1)
    first_word = F.coalesce(F.sum("take_words").over(within), F.lit(0)) + F.col("before")
    return rows.join(F.broadcast(before), "stretch").withColumn("first_word", first_word).drop("stretch", "before")


def training_order(docs: DataFrame, id_col: str = "doc_id", **options) -> DataFrame:
    """The run's reading list: columns of ``docs``, repeat, take_words and position, sorted by position.

    A row stands as often as the run reads it. ``take_words`` is its size but
    for the one row of each source at which its target is reached. Columns of
    ``docs`` with the names of added ones are replaced.
    """
    docs = docs.drop("mix", "repeat", "take_words", "position")
    rows = _readings(mixed(docs, id_col, **options))
    return rows.select(*(F.col(f"`{c}`") for c in docs.columns), "repeat", "take_words", "position").orderBy("position", id_col, "repeat")
