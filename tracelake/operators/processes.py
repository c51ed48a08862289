"""What processes do over time: program runs, and telling sequences of events.

Events are ordered per (host, pid) by ``(ts_ns, seq)``. A busy process is cut into
time buckets (``tracelake.operators.ordered``). Each bucket is handled by itself and
summed up in one row; these rows, in order, tell what every bucket begins with.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tracelake.catalog import EXEC_PROBE, EXIT_PROBE, SEQUENCES
from tracelake.operators.ordered import AUTO, BUCKET, TIE, TS, partitioned
from tracelake.sinks.files import stored

PROCESS = ("host", "pid")


def process_runs(events: DataFrame, bucket_ns=AUTO) -> DataFrame:
    """One row per program run: from a process's first event, or an exec, up to the next exec.

    An exit event does not end a run, as every thread of a process causes one;
    ``exited`` tells whether the run's last event is one.
    """
    rows, parts = partitioned(events, PROCESS, bucket_ns)
    execs = F.coalesce(F.col("probe") == EXEC_PROBE, F.lit(False))
    ends = F.coalesce(F.col("probe") == EXIT_PROBE, F.lit(False))
    so_far = Window.partitionBy(*parts).orderBy(TS, TIE).rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.withColumn("run", F.count(F.when(execs, 1)).over(so_far))
    if BUCKET in parts:
        _, rows = stored(rows, "process_events")
        earlier = Window.partitionBy(*PROCESS).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
        before = rows.groupBy(*parts).agg(F.max("run").alias("run")).select(*parts, F.coalesce(F.sum("run").over(earlier), F.lit(0)).alias("_before"))
        rows = rows.join(before, parts).withColumn("run", F.col("run") + F.col("_before"))
    first = F.min(F.struct(TS, TIE, "comm", execs.alias("is_exec"))).alias("first")
    last = F.max(F.struct(TS, TIE, ends.alias("is_exit"))).alias("last")
    return rows.groupBy(*PROCESS, "run").agg(first, last, F.count(F.lit(1)).alias("n_events")).select(
        "host", F.col("first.seq").alias("start_seq"), F.col("first.ts_ns").alias("start_ts_ns"), F.col("last.ts_ns").alias("end_ts_ns"),
        "pid", "first.comm", F.col("first.is_exec").alias("seen_start"), F.col("last.is_exit").alias("exited"), "n_events")


def _chains(rows: DataFrame, parts: Sequence[str], steps: Sequence[str]) -> tuple[DataFrame, list[str]]:
    """Add a column for each step of a pattern: where the chain of steps that ends at this event starts.

    A chain goes back to the last event of the step before, and so on. Where that
    leads out of the bucket, ``ref`` says with which step it goes on before it.
    """
    before = Window.partitionBy(*parts).orderBy(TS, TIE).rowsBetween(Window.unboundedPreceding, -1)
    start = F.struct(F.col(TS), F.col(TIE), F.lit(0).alias("ref"))
    columns = []
    for k, probe in enumerate(steps):
        if k:
            outside = F.struct(F.lit(None).cast("long").alias(TS), F.lit(None).cast("long").alias(TIE), F.lit(k).alias("ref"))
            start = F.coalesce(F.last(columns[-1], ignorenulls=True).over(before), outside)
        columns.append(f"_step{k + 1}")
        rows = rows.withColumn(columns[-1], F.when(F.col("probe") == probe, start))
    return rows, columns


def _enter_buckets(rows: DataFrame, parts: Sequence[str], steps: list[str]) -> DataFrame:
    """Per bucket, where the chain of each step's last event before it starts (null: nowhere), as ``_in1``, ``_in2``, ..."""
    newest = [F.max_by(c, F.when(F.col(c).isNotNull(), F.struct(TS, TIE))).alias(c) for c in steps]
    names = [f"_in{k + 1}" for k in range(len(steps))]

    def enter(summaries: pa.Table) -> pa.Table:
        place = pa.struct([(TS, pa.int64()), (TIE, pa.int64())])
        state, out = [None] * len(steps), []
        for row in sorted(summaries.to_pylist(), key=lambda r: r[BUCKET]):
            out.append({c: row[c] for c in parts} | dict(zip(names, state)))
            found = [row[c] for c in steps]
            state = [old if f is None else state[f["ref"] - 1] if f["ref"] else {TS: f[TS], TIE: f[TIE]} for old, f in zip(state, found)]
        return pa.Table.from_pylist(out, pa.schema([summaries.schema.field(c) for c in parts] + [(n, place) for n in names]))

    schema = ", ".join([f"{f.name} {f.dataType.simpleString()}" for f in rows.select(*parts).schema] + [f"{n} struct<{TS}:long,{TIE}:long>" for n in names])
    return rows.groupBy(*parts).agg(*newest).groupBy(*PROCESS).applyInArrow(enter, schema)


def _one_after_another(chains: DataFrame) -> DataFrame:
    """Of the chains of each process and pattern, by end, those that start after the last one taken."""

    def take(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        of, ended = None, None
        for batch in batches:
            keep = []
            for host, pid, pattern, *places in zip(*(batch.column(c).to_pylist() for c in ("host", "pid", "pattern", "start_ts_ns", "start_seq", "end_ts_ns", "end_seq"))):
                new = of != (host, pid, pattern) or tuple(places[:2]) > ended
                if new:
                    of, ended = (host, pid, pattern), tuple(places[2:])
                keep.append(new)
            yield batch.filter(pa.array(keep, pa.bool_()))

    ordered = chains.repartition(*PROCESS).sortWithinPartitions(*PROCESS, "pattern", "end_ts_ns", "end_seq")
    return ordered.mapInArrow(take, chains.schema)


def event_sequences(events: DataFrame, patterns: Mapping[str, Sequence[str]] = SEQUENCES, bucket_ns=AUTO) -> DataFrame:
    """One row per match: a process whose events hold all steps of a pattern in order, whatever lies between.

    Every event of the last step ends at most one match. From it the match goes
    back to the last event of the step before, and so on. Matches of a pattern in
    one process do not overlap.
    """
    used = sorted({probe for steps in patterns.values() for probe in steps})
    rows, parts = partitioned(events.where(F.col("probe").isin(used)), PROCESS, bucket_ns)
    if BUCKET in parts:
        _, rows = stored(rows, "process_events")
    found = None
    for pattern, steps in patterns.items():
        chained, columns = _chains(rows, parts, steps)
        start: Column = F.col(columns[-1])
        if BUCKET in parts and len(steps) > 1:
            chained = chained.join(_enter_buckets(chained, parts, columns[:-1]), parts)
            entered = F.get(F.array(*(F.col(f"_in{k}") for k in range(1, len(steps)))), start["ref"] - 1)
            start = F.when(start["ref"] == 0, F.struct(start[TS].alias(TS), start[TIE].alias(TIE))).otherwise(entered)
        ends = chained.where(F.col("probe") == steps[-1]).select(
            *PROCESS, F.lit(pattern).alias("pattern"), start[TS].alias("start_ts_ns"), start[TIE].alias("start_seq"), F.struct(TS, TIE, "comm").alias("end"))
        found = ends if found is None else found.unionByName(ends)
    # Of the chains with one start only the first can be taken.
    chains = found.where("start_seq is not null").groupBy(*PROCESS, "pattern", "start_ts_ns", "start_seq").agg(F.min("end").alias("end")).select(
        *PROCESS, "pattern", "start_ts_ns", "start_seq", F.col("end.ts_ns").alias("end_ts_ns"), F.col("end.seq").alias("end_seq"), "end.comm")
    return _one_after_another(chains).select("host", "pattern", "end_seq", "end_ts_ns", "start_seq", "start_ts_ns", "pid", "comm")


def unusual_behaviour(events: DataFrame) -> DataFrame:
    """How unlike the same program elsewhere a program behaves on a host: one row per host and name that other hosts know too.

    ``divergence`` compares the shares of its probes here with those on all other
    hosts together (Jensen-Shannon, in bits): 0 for equal shares, 1 if they have no probe in common.
    """
    n, everywhere = F.col("n"), F.sum("n").over(Window.partitionBy("comm", "probe"))
    counts = events.where("comm is not null").groupBy("host", "comm", "probe").agg(F.count(F.lit(1)).alias("n")).withColumns({
        "elsewhere": everywhere - n, "n_events": F.sum("n").over(Window.partitionBy("host", "comm"))})
    totals = events.where("comm is not null").groupBy("comm").agg(F.count(F.lit(1)).alias("n_all"))
    rows = counts.join(totals, "comm").withColumn("n_other_events", F.col("n_all") - F.col("n_events")).where("n_other_events > 0")
    p, q = n / F.col("n_events"), F.col("elsewhere") / F.col("n_other_events")
    part = lambda share: F.when(share > 0, share * F.log2(2 * share / (p + q))).otherwise(0.0)
    # Probes that do not occur here add their share elsewhere, whatever they are.
    return rows.groupBy("host", "comm", "n_events", "n_other_events").agg(
        F.count(F.when(F.col("elsewhere") == 0, 1)).alias("n_new_probes"),
        (F.sum(part(p) + part(q)) + (F.first("n_other_events") - F.sum("elsewhere")) / F.first("n_other_events")).alias("twice")
    ).select("host", "comm", "n_events", "n_other_events", "n_new_probes", (F.col("twice") / 2).alias("divergence"))
