"""Queries that combine the monitors' tables per host."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tracelake.catalog import GAP_NS, MAX_PACKETS
from tracelake.operators import activity as act
from tracelake.operators import bursts
from tracelake.operators import connections as conn
from tracelake.operators.ordered import time_bucket
from tracelake.plans.activity import catalog, trace
from tracelake.schemas import BY_KIND
from tracelake.session import fresh_dir
from tracelake.sinks.files import read_back, write_table
from tracelake.sources.captures import boot_times, read_table, table_path

# Time bucket of the flood/connection interval match: 1 min.
MATCH_BUCKET_NS = 60_000_000_000


def _raw(spark: SparkSession, root: str, kind: str) -> DataFrame:
    """The table as recorded, null keys included."""
    return spark.read.schema(BY_KIND[kind]).parquet(table_path(root, kind))


def host_risk_summary(spark: SparkSession, root: str) -> DataFrame:
    """One row per host with alerts, connections, failed connects and
    security / kernel-module activity.

    Each monitor is reduced to one row per host with zeros where it has
    nothing; the rows are unioned and summed, so no join is needed.
    """
    zero = F.lit(0).cast("long")
    counted = bursts.burst_counter(read_table(spark, root, "packets"), GAP_NS)
    flood = counted.groupBy("host").agg(
        F.count(F.when(F.col("n_packets") > MAX_PACKETS, True)).alias("n_alerts"))
    seqd = conn.call_results(read_table(spark, root, "connect_calls"))
    paired = (F.col("phase") == "return") & F.coalesce(F.col("prev.phase") == "entry",
                                                        F.lit(False))
    ok = F.coalesce(F.col("ret") == 0, F.lit(False))
    calls = seqd.groupBy("host").agg(
        F.count(F.when(paired & ok, True)).alias("n_connections"),
        F.count(F.when(paired & ~ok, True)).alias("n_failed_connects"))
    call_hosts = read_table(spark, root, "connect_calls").select("host").distinct()
    cat = catalog(spark, root)
    ev = act.categorize_events(
        act.distinct_events(read_table(spark, root, "trace_events").drop("pid")), cat)
    traced = ~act.is_monitor(F.col("comm")) & F.col("category").isNotNull()
    activity = ev.groupBy("host").agg(
        F.count(F.when(traced & (F.col("category") == "security"), True))
        .alias("n_security_events"),
        F.count(F.when(traced & (F.col("category") == "kernel_module"), True))
        .alias("n_kernel_module_events"))
    cols = ["n_alerts", "n_connections", "n_failed_connects", "n_security_events",
            "n_kernel_module_events"]

    def widen(df):
        return df.select("host", *[F.col(c) if c in df.columns else zero.alias(c) for c in cols])

    parts = [widen(flood), widen(calls), widen(call_hosts), widen(activity)]
    return reduce(lambda a, b: a.unionByName(b), parts).groupBy("host").agg(
        *[F.sum(c).alias(c) for c in cols])


def capture_quality_report(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Per table and host: rows, null keys, repeated deliveries, bad phases.

    Writes the report table to ``<out_dir>/report`` and returns it read back.
    """
    out_dir = out_dir or fresh_dir(spark, "capture_quality")
    parts = []
    for kind in ("packets", "trace_events", "connect_calls"):
        df = _raw(spark, root, kind)
        keyed = F.col("seq").isNotNull() & F.col("ts_ns").isNotNull()
        bad = F.lit(None)
        if kind == "connect_calls":
            bad = F.when(keyed & ~F.coalesce(F.col("phase").isin("entry", "return"),
                                              F.lit(False)), F.col("seq"))
        agg = df.groupBy("host").agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count(F.when(~keyed, True)).alias("n_null_key"),
            (F.count(F.when(keyed, True))
             - F.countDistinct(F.when(keyed, F.col("seq")))).alias("n_repeats"),
            F.countDistinct(bad).alias("n_bad_phase"))
        parts.append(agg.select(F.lit(kind).alias("source"), "host", "n_rows", "n_null_key",
                                "n_repeats", "n_bad_phase"))
    report = reduce(lambda a, b: a.unionByName(b), parts)
    write_table(report, f"{out_dir}/report")
    return read_back(spark, f"{out_dir}/report")


def flood_connections(episodes: DataFrame, cons: DataFrame,
                      bucket_ns: int = MATCH_BUCKET_NS) -> DataFrame:
    """Connections made while their host was in a flood episode.

    An interval match without pairs: each episode is copied into every
    time bucket it overlaps, connections are placed in their bucket, and
    a window over (host, bucket) in time order gives each connection the
    latest episode that started at or before it. Episodes of one host
    never overlap, so that is the only candidate; it matches when the
    connection is not after the episode's last alert.
    """
    b0 = F.expr(f"run_start_ts_ns div {int(bucket_ns)}")
    b1 = F.expr(f"last_alert_ts_ns div {int(bucket_ns)}")
    ep = episodes.select(
        "host", F.explode(F.sequence(b0, b1)).alias("_b"),
        F.col("run_start_ts_ns").alias("_t"), F.lit(0).alias("_kind"),
        F.struct("run_start_ts_ns", "last_alert_ts_ns", "first_alert_seq").alias("_ep"))
    cs = cons.select("host", time_bucket("ts_ns", bucket_ns).alias("_b"),
                     F.col("ts_ns").alias("_t"), F.lit(1).alias("_kind"),
                     F.lit(None).cast(ep.schema["_ep"].dataType).alias("_ep"),
                     "seq", "ts_ns", "pid", "comm", "daddr", "dport")
    ep = ep.select(*ep.columns, *[F.lit(None).cast(cs.schema[c].dataType).alias(c)
                                  for c in ("seq", "ts_ns", "pid", "comm", "daddr", "dport")])
    w = (Window.partitionBy("host", "_b").orderBy("_t", "_kind")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    both = ep.unionByName(cs).withColumn("_cur", F.last("_ep", ignorenulls=True).over(w))
    return both.filter(
        (F.col("_kind") == 1) & (F.col("_cur.run_start_ts_ns") <= F.col("ts_ns"))
        & (F.col("ts_ns") <= F.col("_cur.last_alert_ts_ns"))
    ).select("host", "seq", "ts_ns", "pid", "comm", "daddr", "dport",
             F.col("_cur.first_alert_seq").alias("first_alert_seq"))


def connections_during_floods(spark: SparkSession, root: str) -> DataFrame:
    """Outbound connections a host made while it was under a flood."""
    pk = read_table(spark, root, "packets")
    episodes = bursts.flood_episodes(pk, GAP_NS, MAX_PACKETS)
    cons = conn.connections(read_table(spark, root, "connect_calls"), with_time=True)
    return flood_connections(episodes, cons)


def fleet_timeline_job(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """What all monitors saw on the whole fleet in each minute of wall time.

    Hosts whose moment of boot is unknown cannot be placed and are left out.
    Writes the table to ``<out_dir>/timeline`` and returns it read back.
    """
    out_dir = out_dir or fresh_dir(spark, "fleet_timeline")
    alerts = bursts.burst_alerts(read_table(spark, root, "packets"), MAX_PACKETS, GAP_NS)
    ended = conn.call_outcomes(conn.call_results(read_table(spark, root, "connect_calls"), following=True))
    returns = ended.filter("is_success or is_failed")
    outcome = F.when(F.col("is_success"), "n_connections").otherwise("n_failed_connects")
    seen = [(alerts, F.lit("n_alerts")), (returns, outcome), (trace(spark, root), F.lit("n_events"))]
    rows = reduce(DataFrame.unionByName, (df.select("host", "ts_ns", kind.alias("kind")) for df, kind in seen))
    minute = F.expr("(ts_ns + boot_unix_ns) div 60000000000").alias("minute")
    counts = ("n_alerts", "n_connections", "n_failed_connects", "n_events")
    per_host = rows.join(boot_times(spark, root), "host").groupBy(minute, "host").agg(
        *(F.count(F.when(F.col("kind") == c, 1)).alias(c) for c in counts))
    timeline = per_host.groupBy("minute").agg(F.count(F.lit(1)).alias("n_hosts"), *(F.sum(c).alias(c) for c in counts))
    write_table(timeline, f"{out_dir}/timeline")
    return read_back(spark, f"{out_dir}/timeline")
