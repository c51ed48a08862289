"""The activity trace and its probe coverage as streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracelake.operators import activity as act
from tracelake.schemas import TRACE_EVENTS
from tracelake.session import fresh_dir
from tracelake.sinks.batches import BatchTable, KeyedTable
from tracelake.sources.captures import read_table, table_path
from tracelake.streaming.common import read_stream
from tracelake.streaming.numbered import each_once


def stream_activity(spark: SparkSession, root: str, out_dir: str | None = None,
                    source: str | None = None, trigger: dict | None = None,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Continuous activity trace, appended to a table.

    An event that is delivered again, in whatever micro-batch, is not repeated
    (``tracelake.streaming.numbered``).
    """
    out_dir = out_dir or fresh_dir(spark, "stream_activity")
    cat = act.ProbeCatalog(read_table(spark, root, "probe_catalog"))
    traced = BatchTable(f"{out_dir}/events", TRACE_EVENTS)
    events = read_stream(spark, source or table_path(root, "trace_events"), "trace_events", max_files_per_trigger)
    each_once(events, out_dir, lambda fresh, batch_id: traced.write(act.activity_trace(fresh, cat), batch_id), trigger)
    return traced.read(spark)


def stream_probe_coverage(spark: SparkSession, root: str, out_dir: str | None = None,
                          source: str | None = None, trigger: dict | None = None,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Per-host, per-probe activity counts kept up to date from a stream.

    One row per host holds a count for each catalogued probe; a micro-batch
    adds to the hosts it has events of. The result is exploded to one row per
    host and probe, zeros included.
    """
    out_dir = out_dir or fresh_dir(spark, "stream_probe_coverage")
    cat = act.ProbeCatalog(read_table(spark, root, "probe_catalog"))
    events = read_stream(spark, source or table_path(root, "trace_events"), "trace_events", max_files_per_trigger)
    activity = ~act.is_monitor(F.col("comm"))
    schema = act.probe_counts_per_host(events, cat, activity).schema
    table = KeyedTable(f"{out_dir}/per_host", schema, ["host"])
    each_once(events.select("host", "seq", "probe", "comm"), out_dir,
              lambda fresh, batch_id: table.add(act.probe_counts_per_host(fresh, cat, activity), batch_id), trigger)
    return act.explode_probe_counts(table.read(spark), cat)
