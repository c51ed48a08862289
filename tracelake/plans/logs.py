"""Queries over stored activity-trace text logs (``trace_log``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracelake.operators import activity as act
from tracelake.schemas import LOG_EVENTS
from tracelake.session import fresh_dir
from tracelake.sinks.files import read_back, write_table
from tracelake.sources import trace_log as tl
from tracelake.sources.captures import read_table


def log_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "trace_log")


def parse_trace_log(spark: SparkSession, root: str) -> DataFrame:
    """Typed events parsed from stored log lines, nothing written; other lines skipped."""
    return tl.parse_trace_log(log_lines(spark, root))


def trace_log_ingest(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Typed events from stored log lines; other lines quarantined.

    Writes ``<out_dir>/events`` and ``<out_dir>/quarantine`` (host, value)
    and returns the events read back.
    """
    out_dir = out_dir or fresh_dir(spark, "trace_log_ingest")
    lines = log_lines(spark, root)
    write_table(tl.parse_trace_log(lines), f"{out_dir}/events")
    write_table(tl.non_event_lines(lines), f"{out_dir}/quarantine")
    return read_back(spark, f"{out_dir}/events", LOG_EVENTS)


def trace_log_quality(spark: SparkSession, root: str) -> DataFrame:
    """Per host: lines, events, blank lines and other text."""
    kinds = tl.classify_log_lines(log_lines(spark, root))
    return kinds.groupBy("host").agg(
        F.count(F.lit(1)).alias("n_lines"),
        *[F.count(F.when(F.col("kind") == k, True)).alias(f"n_{k}")
          for k in ("event", "blank", "other")]).withColumnRenamed("n_event", "n_events")


def merge_event_streams(spark: SparkSession, root: str) -> DataFrame:
    """Recorded events and events parsed from stored logs, as one feed."""
    recorded = act.distinct_events(read_table(spark, root, "trace_events")).select(
        "host", "ts_ns", "probe", "pid", "comm", F.lit("events").alias("source"))
    parsed = tl.parse_trace_log(log_lines(spark, root)).withColumn("source", F.lit("log"))
    return act.merge_event_streams(recorded, parsed)


def log_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Per host, how the stored trace log agrees with the recorded events.

    The activity trace of ``trace_events`` and the events parsed from
    ``trace_log`` are compared as multisets of (ts_ns, probe, pid, comm),
    with a null name as the empty text the log writes for it. Events
    recorded but missing from the log point at lost output; logged events
    missing from the recording point at a gap in the capture. Both sides
    are unioned and counted per event key, so no join is needed.
    """
    from tracelake.plans.activity import trace
    key = ["host", "ts_ns", "probe", "pid", "comm"]
    recorded = trace(spark, root).select(
        "host", "ts_ns", "probe", "pid", F.coalesce("comm", F.lit("")).alias("comm"),
        F.lit(1).alias("_rec"), F.lit(0).alias("_log"))
    logged = tl.parse_trace_log(log_lines(spark, root)).select(
        *key, F.lit(0).alias("_rec"), F.lit(1).alias("_log"))
    per_event = (recorded.unionByName(logged).groupBy(*key)
                 .agg(F.sum("_rec").alias("r"), F.sum("_log").alias("g")))
    return per_event.groupBy("host").agg(
        F.sum("r").cast("long").alias("n_recorded"),
        F.sum("g").cast("long").alias("n_logged"),
        F.sum(F.least("r", "g")).cast("long").alias("n_matched"),
        F.sum(F.greatest(F.col("r") - F.col("g"), F.lit(0))).cast("long").alias("n_only_recorded"),
        F.sum(F.greatest(F.col("g") - F.col("r"), F.lit(0))).cast("long").alias("n_only_logged"))
