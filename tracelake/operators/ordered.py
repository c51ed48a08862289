"""Per-key ordered sequences that stay distributed when one key is hot.

The monitors are order dependent: a packet's burst count depends on all
earlier packets of its host, a connect return pairs with the row just
before it on its thread. A plain window partitioned by the key puts a
whole key in one task, which fails when one host holds a large share of
all rows. Here each key is cut into time buckets; rows are windowed per
(key, bucket) in parallel, each bucket is reduced to a one-row summary,
and a window over the small summary table carries neighbours, positions
and resets across bucket boundaries. Joining the summary back gives
exactly the values of the plain per-key window.

Buckets (``bucket_ns``):

* ``AUTO`` (default): keys holding more than ``ROWS_PER_BUCKET`` rows are cut
  into buckets of about that many rows; every other key is one bucket. One
  pass over the keys counts the rows, and one over the busy keys' times finds
  the bounds. The next one brings each bucket together and stores its rows with
  what they know of their own bucket; summaries and results come from those
  stored rows. When no key is split, every key fits one task and the plain
  per-key window is used: one shuffle of the rows, no summary and no join. The
  number of tasks follows the rows, so a task needs no more memory for a larger
  table. A table too small for a busy key is not even counted.
* an integer: fixed width in nanoseconds for every key.
* ``None``: no buckets, one window partition per key.

Rows are ordered by ``(ts_ns, seq)``; ``seq`` is unique within a host, so
the order is total. Rows repeating a (key, seq) are copies and are
removed where a bucket is brought together and sorted.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TS = "ts_ns"
TIE = "seq"
BUCKET = "_bucket"
# True on rows of a key cut into several buckets; only those need the
# cross-bucket summary.
SPLIT = "_split"
STRETCH = "_stretch"
AUTO = "auto"
# Rows a bucket is sized to hold when bounds are chosen per key.
ROWS_PER_BUCKET = 500_000
# Rows a task gets on average. It may get several buckets by chance.
ROWS_PER_TASK = 250_000
# Tables of bounds or summaries (split keys only) stored in at most this many bytes are broadcast.
BROADCAST_BYTES = 16 * 1024 * 1024
# Bounds are found within stretches of this many nanoseconds (2**38, about
# five minutes), each cut into at most MOST_CUTS buckets.
STRETCH_BITS, MOST_CUTS = 38, 256
# Stored bytes that a row takes at least, for its time and number.
LEAST_ROW_BYTES = 4


def time_bucket(ts: str, bucket_ns: int) -> Column:
    """Bucket number of a nanosecond time; non-decreasing in the time."""
    return F.expr(f"`{ts}` div {int(bucket_ns)}")


def too_small_to_split(df: DataFrame) -> bool:
    """True if the size of the input, as the planner knows it, rules out ``ROWS_PER_BUCKET`` rows."""
    size = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return int(str(size)) <= LEAST_ROW_BYTES * ROWS_PER_BUCKET


def _stretch() -> Column:
    return F.shiftright(TS, STRETCH_BITS).alias(STRETCH)


def key_bounds(df: DataFrame, keys: Sequence[str], rows_per_bucket: int | None = None) -> DataFrame:
    """Bucket bounds of every key holding more than ``rows_per_bucket`` rows: one array of times per stretch.

    Bounds are quantiles of the key's times in a stretch, so a bucket holds
    about ``rows_per_bucket`` rows at most however unevenly they arrive: a
    flood is cut into as many buckets as its packets need. Only packets with
    one and the same time stay together. Keys left out are one bucket each.
    The table is written to a new folder under the shared root and read back,
    so every use sees the same bounds; it is broadcast when its files take at
    most ``BROADCAST_BYTES``.
    """
    from tracelake.sinks.files import stored, stored_bytes
    rows_per_bucket = int(rows_per_bucket or ROWS_PER_BUCKET)
    quantiles = F.percentile_approx(TS, [k / MOST_CUTS for k in range(1, MOST_CUTS)], 10_000)
    stats = df.groupBy(*keys, _stretch()).agg(F.count(F.lit(1)).alias("_n"), quantiles.alias("_quantiles"))
    # A stretch with fewer rows needs only every step-th quantile.
    cuts = F.least(F.lit(MOST_CUTS), F.ceil(F.col("_n") / rows_per_bucket))
    step = F.greatest(F.lit(1), F.floor(MOST_CUTS / cuts))
    bounds = F.when(cuts > 1, F.filter("_quantiles", lambda _, i: (i + 1) % step == 0)).otherwise(F.array().cast("array<long>"))
    stats = stats.withColumn("_all", F.sum("_n").over(Window.partitionBy(*keys))).filter(
        F.col("_all") > rows_per_bucket).select(*keys, STRETCH, bounds.alias("_bounds"))
    path, table = stored(stats, "bucket_bounds")
    return F.broadcast(table) if stored_bytes(df.sparkSession, path) <= BROADCAST_BYTES else table


def key_sizes(df: DataFrame, key: str) -> DataFrame:
    """Rows of every ``key``, as ``_n``, stored so that they are counted once."""
    from tracelake.sinks.files import stored
    return stored(df.groupBy(key).agg(F.count(F.lit(1)).alias("_n")), "key_sizes")[1]


def resolve_buckets(df: DataFrame, keys: Sequence[str], bucket_ns, sizes: DataFrame | None = None):
    """``(bucket_ns, bounds, tasks)`` to use: with ``AUTO``, the table of bounds, or
    ``None`` for both when no key holds more than ``ROWS_PER_BUCKET`` rows.

    ``sizes``: the ``key_sizes`` of the first key, if known. ``tasks`` is the number of tasks for the rows, ``None`` where they were not counted.
    """
    if bucket_ns != AUTO:
        return bucket_ns, None, None
    if too_small_to_split(df):
        return None, None, None
    from tracelake.sinks.files import stored
    n = F.count(F.lit(1)).alias("_n")
    sizes = key_sizes(df, keys[0]) if sizes is None else sizes
    rows, most = sizes.agg(F.coalesce(F.sum("_n"), F.lit(0)), F.coalesce(F.max("_n"), F.lit(0))).first()
    tasks = max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), math.ceil(rows / ROWS_PER_TASK))
    if most <= ROWS_PER_BUCKET:
        return None, None, tasks
    busy = sizes.filter(F.col("_n") > ROWS_PER_BUCKET)
    if len(keys) > 1:
        # A host has many threads. One can only be busy where its host is, so hosts are counted first.
        _, busy = stored(df.join(busy, keys[0], "left_semi").groupBy(*keys).agg(n).filter(F.col("_n") > ROWS_PER_BUCKET), "key_sizes")
        if busy.isEmpty():
            return None, None, tasks
    return AUTO, key_bounds(df.join(busy, list(keys), "left_semi"), keys), tasks


def bucketed(df: DataFrame, bucket_ns, keys: Sequence[str] = ("host",),
             widths: DataFrame | None = None) -> DataFrame:
    """Add the time bucket column, which rises with the time, and the ``SPLIT`` flag.

    With ``AUTO`` a key in ``widths`` (from ``key_bounds``) is cut at its
    stretches and their bounds; any other key is bucket 0 and not split. With
    a fixed width every key may be split.
    """
    if bucket_ns != AUTO:
        return df.withColumn(BUCKET, time_bucket(TS, bucket_ns)).withColumn(SPLIT, F.lit(True)).filter(F.col(BUCKET).isNotNull())
    before = F.size(F.filter("_bounds", lambda b: b < F.col(TS)))
    bucket = F.when(F.col("_bounds").isNotNull(), F.col(STRETCH) * MOST_CUTS + before).otherwise(F.lit(0).cast("long"))
    return (df.withColumn(STRETCH, _stretch()).join(widths, [*keys, STRETCH], "left")
            .withColumn(BUCKET, bucket).withColumn(SPLIT, F.col("_bounds").isNotNull()).drop("_bounds", STRETCH))


def split_only(df: DataFrame, bucket_ns) -> DataFrame:
    """Rows of split keys, the only ones whose buckets need a summary."""
    return df.filter(F.col(SPLIT)) if bucket_ns == AUTO else df


def distinct_in_buckets(df: DataFrame, keys: Sequence[str], bucket_ns,
                        widths: DataFrame | None = None, tasks: int | None = None) -> DataFrame:
    """Shuffle rows by (keys, bucket), to ``tasks`` tasks if given, and drop repeated rows there.

    Rows repeating a (key, seq) are exact copies: they share their time,
    hence their bucket, and follow each other in its order. The windows of
    the callers need that order too, so rows are sorted once, and no table of
    all rows seen is held in memory.
    """
    parts = [*keys]
    if bucket_ns is not None:
        df, parts = bucketed(df, bucket_ns, keys, widths), [*keys, BUCKET]
    w = Window.partitionBy(*parts).orderBy(TS, TIE)
    again = (F.lag(TS).over(w) == F.col(TS)) & (F.lag(TIE).over(w) == F.col(TIE))
    rows = df.repartition(*([tasks] if tasks else []), *parts).withColumn("_again", F.coalesce(again, F.lit(False)))
    return rows.filter(~F.col("_again")).drop("_again")


def partitioned(df: DataFrame, keys: Sequence[str], bucket_ns=AUTO) -> tuple[DataFrame, list[str]]:
    """Distinct rows, brought together by the columns of the second value: the keys, and the bucket if any key is split."""
    bucket_ns, bounds, tasks = resolve_buckets(df, keys, bucket_ns)
    rows = distinct_in_buckets(df, keys, bucket_ns, bounds, tasks)
    return rows, [*keys] if bucket_ns is None else [*keys, BUCKET]


def with_neighbours(df: DataFrame, keys: Sequence[str], carry: Sequence[str],
                    bucket_ns=AUTO, previous: bool = True,
                    following: bool = False) -> DataFrame:
    """Add ``prev`` and/or ``next``: the adjacent row of the same key.

    Each is a struct of ``ts_ns, seq`` and the ``carry`` columns, null
    at the key's first (last) row. Repeated (key, seq) rows are removed.
    """
    keys = list(keys)
    bucket_ns, widths, tasks = resolve_buckets(df, keys, bucket_ns)
    rec = F.struct(F.col(TS), F.col(TIE), *[F.col(c) for c in carry])
    rows = distinct_in_buckets(df, keys, bucket_ns, widths, tasks).withColumn("_rec", rec)
    if bucket_ns is None:
        w = Window.partitionBy(*keys).orderBy(TS, TIE)
        if previous:
            rows = rows.withColumn("prev", F.lag("_rec").over(w))
        if following:
            rows = rows.withColumn("next", F.lead("_rec").over(w))
        return rows.drop("_rec")

    from tracelake.sinks.files import stored
    w = Window.partitionBy(*keys, BUCKET).orderBy(TS, TIE)
    rows = rows.withColumn("_lp", F.lag("_rec").over(w)).withColumn("_ln", F.lead("_rec").over(w))
    _, rows = stored(rows, "bucketed_rows")
    # One row per bucket of a split key: its first and last record. A key in
    # one bucket has its neighbours from the local window.
    edge = lambda other: F.max(F.when(F.col(other).isNull(), F.col("_rec")))
    summary = split_only(rows, bucket_ns).filter("_lp is null or _ln is null").groupBy(*keys, BUCKET).agg(
        edge("_lp").alias("_first"), edge("_ln").alias("_last"))
    wb = Window.partitionBy(*keys).orderBy(BUCKET)
    cols = [*keys, BUCKET]
    if previous:
        cols.append(F.lag("_last").over(wb).alias("_pb"))
    if following:
        cols.append(F.lead("_first").over(wb).alias("_nb"))
    summary = summary.select(*cols)
    out = rows.join(summary, [*keys, BUCKET], "left")
    if previous:
        out = out.withColumn("prev", F.coalesce("_lp", "_pb"))
    if following:
        out = out.withColumn("next", F.coalesce("_ln", "_nb"))
    return out.drop("_rec", "_lp", "_ln", "_pb", "_nb", BUCKET, SPLIT)


def running_bursts(df: DataFrame, keys: Sequence[str], gaps: dict[str, int],
                   bucket_ns=AUTO, base_col: str | None = None, start_times: bool = False,
                   sizes: DataFrame | None = None) -> DataFrame:
    """Position, gap and burst counts per row of each key's ordered sequence.

    For every name ``g`` in ``gaps`` the row gets ``_r_g``, the position
    of the latest row at or before it whose gap to its predecessor is at
    least ``gaps[g]`` (0 if none), and the row gets ``_i``, its 1-based
    position, and ``gap``. The burst count is then ``_i - _r_g``, or
    ``_i + base`` while no reset has happened, where ``base`` is the
    key's value of ``base_col`` (a carried count; 0 without one).
    Output adds ``_base`` holding that per-key base and, with
    ``start_times``, ``_t_g``, the time of the first row of the row's run.
    ``sizes`` saves a pass over the rows (see ``resolve_buckets``).
    """
    keys = list(keys)
    bucket_ns, widths, tasks = resolve_buckets(df, keys, bucket_ns, sizes)
    rows = distinct_in_buckets(df, keys, bucket_ns, widths, tasks)
    if bucket_ns is None:
        w = Window.partitionBy(*keys).orderBy(TS, TIE)
        run = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        rows = (rows.withColumn("_i", F.count(F.lit(1)).over(run))
                .withColumn("gap", F.col(TS) - F.lag(TS).over(w)))
        for name, g in gaps.items():
            rows = rows.withColumn(
                f"_r_{name}",
                F.coalesce(F.max(F.when(F.col("gap") >= g, F.col("_i"))).over(run),
                           F.lit(0).cast("long")))
            if start_times:
                rows = rows.withColumn(f"_t_{name}", F.max(F.when(F.col("gap").isNull() | (F.col("gap") >= g), F.col(TS))).over(run))
        if base_col:
            rows = rows.withColumn(
                "_base", F.coalesce(F.max(base_col).over(Window.partitionBy(*keys)),
                                    F.lit(0).cast("long")))
        else:
            rows = rows.withColumn("_base", F.lit(0).cast("long"))
        return rows

    w = Window.partitionBy(*keys, BUCKET).orderBy(TS, TIE)
    run = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)

    def local(part: DataFrame) -> DataFrame:
        part = (part.withColumn("_li", F.row_number().over(w).cast("long"))
                .withColumn("_lgap", F.col(TS) - F.lag(TS).over(w)))
        for name, g in gaps.items():
            part = part.withColumn(
                f"_lr_{name}", F.max(F.when(F.col("_lgap") >= g, F.col("_li"))).over(run))
            if start_times:
                # Before the bucket's first reset this is the time of its first row.
                part = part.withColumn(f"_lt_{name}", F.max(F.when(F.col("_lgap").isNull() | (F.col("_lgap") >= g), F.col(TS))).over(run))
        return part

    from tracelake.sinks.files import stored, stored_bytes
    rows = local(rows)
    if base_col:
        whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        rows = rows.withColumn("_lbase", F.max(base_col).over(whole))
    _, rows = stored(rows, "bucketed_rows")
    # Only split keys need a summary; a key in one bucket is exact locally.
    summed = split_only(rows, bucket_ns)
    aggs = [F.count(F.lit(1)).alias("_cnt"), F.min(TS).alias("_fts"), F.max(TS).alias("_lts")]
    aggs += [F.max(f"_lr_{name}").alias(f"_blr_{name}") for name in gaps]
    if start_times:
        aggs += [F.max(f"_lt_{name}").alias(f"_blt_{name}") for name in gaps]
    if base_col:
        aggs.append(F.max(base_col).alias("_bbase"))
    summary = summed.groupBy(*keys, BUCKET).agg(*aggs)

    wb = Window.partitionBy(*keys).orderBy(BUCKET)
    before = wb.rowsBetween(Window.unboundedPreceding, -1)
    summary = summary.select(
        *keys, BUCKET, *[f"_blr_{name}" for name in gaps],
        *([f"_blt_{name}" for name in gaps] if start_times else []),
        *(["_bbase"] if base_col else []),
        F.coalesce(F.sum("_cnt").over(before), F.lit(0).cast("long")).alias("_off"),
        (F.col("_fts") - F.lag("_lts").over(wb)).alias("_fgap"))
    carried = []
    for name, g in gaps.items():
        last_reset = F.coalesce(F.col("_off") + F.col(f"_blr_{name}"),
                                F.when(F.col("_fgap") >= g, F.col("_off") + 1))
        carried.append(F.max(last_reset).over(before).alias(f"_cr_{name}"))
        if start_times:
            starts = F.col(f"_blr_{name}").isNotNull() | F.col("_fgap").isNull() | (F.col("_fgap") >= g)
            carried.append(F.max(F.when(starts, F.col(f"_blt_{name}"))).over(before).alias(f"_ct_{name}"))
    base = (F.coalesce(F.max("_bbase").over(Window.partitionBy(*keys)), F.lit(0).cast("long"))
            if base_col else F.lit(0).cast("long"))
    # The summary's size is known only once it is stored. A join planned before that
    # would shuffle all rows to meet one row per bucket.
    path, summary = stored(summary.select(*keys, BUCKET, "_off", "_fgap", *carried, base.alias("_base")), "bucket_summary")
    if stored_bytes(df.sparkSession, path) <= BROADCAST_BYTES:
        summary = F.broadcast(summary)

    # Rows of keys without a summary start at offset 0 with nothing carried.
    out = rows.join(summary, [*keys, BUCKET], "left").withColumn(
        "_off", F.coalesce(F.col("_off"), F.lit(0).cast("long")))
    if base_col:
        out = out.withColumn("_base", F.coalesce(F.col("_base"), F.col("_lbase"),
                                                 F.lit(0).cast("long")))
    else:
        out = out.withColumn("_base", F.lit(0).cast("long"))
    out = (out.withColumn("_i", F.col("_off") + F.col("_li"))
           .withColumn("gap", F.when(F.col("_li") == 1, F.col("_fgap")).otherwise(F.col("_lgap"))))
    for name, g in gaps.items():
        out = out.withColumn(
            f"_r_{name}",
            F.coalesce(F.col("_off") + F.col(f"_lr_{name}"),
                       F.when(F.col("_fgap") >= g, F.col("_off") + 1),
                       F.col(f"_cr_{name}"), F.lit(0).cast("long")))
        if start_times:
            # A run goes on from an earlier bucket until the first reset in this one.
            goes_on = F.col(f"_lr_{name}").isNull() & (F.col("_fgap") < g)
            out = out.withColumn(f"_t_{name}", F.when(goes_on, F.col(f"_ct_{name}")).otherwise(F.col(f"_lt_{name}")))
    drop = ["_li", "_lgap", "_off", "_fgap", "_lbase", BUCKET, SPLIT]
    drop += [f"{c}_{n}" for c in ("_lr", "_cr", "_lt", "_ct") for n in gaps]
    return out.drop(*drop)


def burst_count(name: str) -> Column:
    """The burst count from the columns ``running_bursts`` adds."""
    r = F.col(f"_r_{name}")
    return F.when(r == 0, F.col("_i") + F.col("_base")).otherwise(F.col("_i") - r)


def run_start(name: str) -> Column:
    """Position of the first row of the row's run (runs start at resets)."""
    return F.greatest(F.col(f"_r_{name}"), F.lit(1).cast("long"))
