"""Queries of the activity trace over ``trace_events`` and ``probe_catalog``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tracelake.catalog import MONITOR_PROCESS_NAMES
from tracelake.operators import activity as act
from tracelake.operators import processes
from tracelake.schemas import TRACE_EVENTS
from tracelake.session import fresh_dir
from tracelake.sinks import files
from tracelake.sinks.files import read_back, write_table
from tracelake.sources.captures import read_table
from tracelake.sources.trace_log import read_trace_logs

EVENT_COLUMNS = ("host", "seq", "ts_ns", "probe", "pid", "comm")


def catalog(spark: SparkSession, root: str) -> act.ProbeCatalog:
    return act.ProbeCatalog(read_table(spark, root, "probe_catalog"))


def events(spark: SparkSession, root: str) -> DataFrame:
    """Distinct trace events with non-null host, seq and ts_ns."""
    return act.distinct_events(read_table(spark, root, "trace_events"))


def trace(spark: SparkSession, root: str, cat: act.ProbeCatalog | None = None) -> DataFrame:
    """The activity trace: distinct events, catalogued probes, monitors excluded.

    The filters are applied before the de-duplication shuffle, so only
    traced rows are shuffled.
    """
    cat = cat or catalog(spark, root)
    raw = read_table(spark, root, "trace_events")
    return act.distinct_events(act.activity_trace(raw, cat))


def activity_trace(spark: SparkSession, root: str) -> DataFrame:
    """The activity trace as a table, nothing written: time, probe, pid, comm per host."""
    return trace(spark, root).select(*EVENT_COLUMNS)


def trace_with_category(spark: SparkSession, root: str) -> DataFrame:
    cat = catalog(spark, root)
    return act.categorize_events(trace(spark, root, cat), cat)


def select_probes(spark: SparkSession, root: str,
                  categories=("network", "security")) -> DataFrame:
    """Distinct events of the chosen probe categories."""
    cat = catalog(spark, root)
    raw = read_table(spark, root, "trace_events")
    return act.distinct_events(act.select_probes(raw, cat, categories))


def exclude_processes(spark: SparkSession, root: str,
                      names=MONITOR_PROCESS_NAMES) -> DataFrame:
    """Distinct events not caused by the named monitoring tools."""
    raw = read_table(spark, root, "trace_events")
    return act.distinct_events(act.exclude_processes(raw, names))


def categorize_events(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct event with its catalog category (null if none)."""
    return act.categorize_events(events(spark, root), catalog(spark, root))


def probe_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Activity events per host and catalogued probe, zeros included."""
    return act.probe_coverage(events(spark, root), catalog(spark, root))


def category_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per host and category: probes, probes seen, events, reached."""
    cov = probe_coverage(spark, root)
    return cov.groupBy("host", "category").agg(
        F.count(F.lit(1)).alias("n_probes"),
        F.count(F.when(F.col("n_events") > 0, True)).alias("n_probes_seen"),
        F.sum("n_events").alias("n_events"),
        (F.sum("n_events") > 0).alias("reached"))


def events_per_category(spark: SparkSession, root: str) -> DataFrame:
    """Activity events per host and category with distinct pids and names."""
    return (trace_with_category(spark, root).groupBy("host", "category")
            .agg(F.count(F.lit(1)).alias("n_events"),
                 F.countDistinct("pid").alias("n_pids"),
                 F.countDistinct("comm").alias("n_comms")))


def process_activity_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per host and process name: events, pids and counts per category."""
    cat = catalog(spark, root)
    ev = act.categorize_events(trace(spark, root, cat), cat)
    per_cat = [F.count(F.when(F.col("category") == c, True)).alias(c) for c in cat.categories()]
    return ev.groupBy("host", "comm").agg(
        F.count(F.lit(1)).alias("n_events"), F.countDistinct("pid").alias("n_pids"), *per_cat)


def monitor_noise(spark: SparkSession, root: str, names=MONITOR_PROCESS_NAMES) -> DataFrame:
    """Catalogued events caused by the monitoring tools, per host and tool."""
    cat = catalog(spark, root)
    raw = read_table(spark, root, "trace_events")
    own = act.select_probes(raw, cat).filter(F.col("comm").isin(*names))
    return (act.distinct_events(own).groupBy("host", "comm")
            .agg(F.count(F.lit(1)).alias("n_events"), F.countDistinct("pid").alias("n_pids")))


def _squeeze(col: F.Column) -> F.Column:
    return F.lower(F.regexp_replace(col, r"\A\s+|\s+\z", ""))


def uncatalogued_probes(spark: SparkSession, root: str) -> DataFrame:
    """Probe names outside the catalog, with counts and a near-match flag."""
    cat = catalog(spark, root)
    known = cat.probes()
    squeezed = sorted({p.strip().lower() for p in known})
    ev = events(spark, root).filter(F.col("probe").isNotNull() & ~F.col("probe").isin(*known))
    return (ev.groupBy("probe")
            .agg(F.count(F.lit(1)).alias("n_events"), F.countDistinct("host").alias("n_hosts"))
            .withColumn("near_match", _squeeze(F.col("probe")).isin(*squeezed)))


def top_processes(spark: SparkSession, root: str, top: int = 5) -> DataFrame:
    """The busiest process names per host in the activity trace."""
    counts = (trace(spark, root).filter(F.col("comm").isNotNull())
              .groupBy("host", "comm").agg(F.count(F.lit(1)).alias("n_events")))
    w = Window.partitionBy("host").orderBy(F.desc("n_events"), F.asc("comm"))
    return (counts.withColumn("rank", F.row_number().over(w).cast("int"))
            .filter(F.col("rank") <= top).select("host", "rank", "comm", "n_events"))


def event_rate_per_minute(spark: SparkSession, root: str) -> DataFrame:
    """Activity events per host, minute of uptime and category."""
    return (trace_with_category(spark, root)
            .groupBy("host", F.expr("ts_ns div 60000000000").alias("minute"), "category")
            .agg(F.count(F.lit(1)).alias("n_events")))


def distinct_processes(spark: SparkSession, root: str) -> DataFrame:
    """Exact distinct pids, names and (pid, name) pairs per host."""
    return trace(spark, root).groupBy("host").agg(
        F.count(F.lit(1)).alias("n_events"), F.countDistinct("pid").alias("n_pids"),
        F.countDistinct("comm").alias("n_comms"),
        F.countDistinct(F.struct("pid", "comm")).alias("n_pid_comm"))


def approx_distinct_processes(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct pids per host, plus a fleet row with host null.

    HyperLogLog sketches merge across tasks and hosts; the fleet row
    counts distinct (host, pid) pairs.
    """
    return (trace(spark, root).rollup("host")
            .agg(F.count(F.lit(1)).alias("n_events"),
                 F.approx_count_distinct(F.struct("host", "pid"), rsd).cast("double")
                 .alias("approx_pids")))


def process_first_seen(spark: SparkSession, root: str) -> DataFrame:
    """First and last appearance of each process name per host."""
    first = F.min(F.struct("ts_ns", "seq", "probe"))
    return (trace(spark, root).filter(F.col("comm").isNotNull()).groupBy("host", "comm")
            .agg(first.alias("_f"), F.max("ts_ns").alias("last_ts_ns"),
                 F.count(F.lit(1)).alias("n_events"))
            .select("host", "comm", F.col("_f.seq").alias("first_seq"),
                    F.col("_f.ts_ns").alias("first_ts_ns"),
                    F.col("_f.probe").alias("first_probe"), "last_ts_ns", "n_events"))


def activity_trace_job(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """The activity trace, written as a table and as one text log per host.

    Writes ``<out_dir>/events`` (parquet) and ``<out_dir>/log``
    (``host=<name>`` text folders) and returns the table read back.
    """
    out_dir = out_dir or fresh_dir(spark, "activity_trace")
    write_table(trace(spark, root).select(*EVENT_COLUMNS), f"{out_dir}/events")
    written = read_back(spark, f"{out_dir}/events", TRACE_EVENTS)
    files.write_trace_log(written, f"{out_dir}/log")
    return written


def write_trace_log(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Write the activity trace as one ``TS|PROBE|PID|COMM`` text log per host.

    Writes ``<out_dir>/host=<name>/`` text folders, lines in time order,
    and returns the written logs read back as (host, value) lines, the
    input that ``trace_log_ingest`` parses.
    """
    out_dir = out_dir or fresh_dir(spark, "trace_log")
    files.write_trace_log(trace(spark, root), out_dir)
    return read_trace_logs(spark, out_dir)


def process_prevalence(spark: SparkSession, root: str) -> DataFrame:
    """On how many hosts each process name runs; names that one host alone has stand out."""
    per_host = trace(spark, root).filter(F.col("comm").isNotNull()).groupBy("comm", "host").agg(F.count(F.lit(1)).alias("n"))
    return per_host.groupBy("comm").agg(
        F.count(F.lit(1)).alias("n_hosts"), F.sum("n").alias("n_events"), F.min("host").alias("only_host")
    ).withColumn("only_host", F.when(F.col("n_hosts") == 1, F.col("only_host")))


def process_runs(spark: SparkSession, root: str) -> DataFrame:
    """When each program started, how long it was active, and whether it exited."""
    return processes.process_runs(trace(spark, root))


def event_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Processes whose events form a telling sequence, such as opening a socket, connecting and running a program."""
    return processes.event_sequences(trace(spark, root))


def unusual_process_behaviour(spark: SparkSession, root: str) -> DataFrame:
    """Hosts on which a program behaves unlike the same program elsewhere, a sign of a hijacked or disguised process."""
    return processes.unusual_behaviour(trace(spark, root))
