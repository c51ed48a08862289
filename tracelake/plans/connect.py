"""Queries of the connection log over ``connect_calls`` and ``trace_messages``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tracelake.operators import connections as conn
from tracelake.operators import reports
from tracelake.operators.ordered import with_neighbours
from tracelake.schemas import TRACE_MESSAGES
from tracelake.session import fresh_dir
from tracelake.sinks.files import read_back, write_connection_report, write_table
from tracelake.sources import messages as msgs
from tracelake.sources.captures import read_table

CONNECTION_COLUMNS = ("host", "seq", "pid", "comm", "saddr", "daddr", "dport")


def calls(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "connect_calls")


def pairs(spark: SparkSession, root: str) -> DataFrame:
    return conn.pair_calls(calls(spark, root))


def pair_calls(spark: SparkSession, root: str) -> DataFrame:
    """Every return paired with its thread's pending entry, failures included."""
    return pairs(spark, root).drop("entry_ts_ns")


def successful_connects(spark: SparkSession, root: str) -> DataFrame:
    """Paired calls whose return code is 0, with the raw socket fields."""
    return conn.successful_connects(pair_calls(spark, root))


def connections(spark: SparkSession, root: str, with_time: bool = False) -> DataFrame:
    """Successful connects, decoded."""
    return conn.connections(calls(spark, root), with_time=with_time)


def decode_endpoints(spark: SparkSession, root: str) -> DataFrame:
    """Successful connects with dotted addresses and host-order port, nothing written."""
    return connections(spark, root).select(*CONNECTION_COLUMNS)


def connect_latency(spark: SparkSession, root: str) -> DataFrame:
    """Time each paired call spent in the kernel."""
    return pairs(spark, root).select(
        "host", "seq", "tid", "ret", (F.col("ts_ns") - F.col("entry_ts_ns")).alias("latency_ns"),
        F.coalesce(F.col("ret") == 0, F.lit(False)).alias("ok"))


def connect_latency_quantiles(spark: SparkSession, root: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 99th percentile of successful latency per host."""
    lat = connect_latency(spark, root).filter("ok")
    q = F.percentile_approx("latency_ns", [0.5, 0.99], accuracy)
    return (lat.groupBy("host").agg(F.count(F.lit(1)).alias("n_calls"), q.alias("q"))
            .select("host", "n_calls", F.col("q")[0].alias("p50_ns"),
                    F.col("q")[1].alias("p99_ns")))


def outcomes(spark: SparkSession, root: str) -> DataFrame:
    return conn.call_outcomes(conn.thread_sequence(calls(spark, root), following=True))


def connect_outcomes_per_host(spark: SparkSession, root: str) -> DataFrame:
    """How connect calls ended, per host."""
    flags = {"n_entries": "is_entry", "n_returns": "is_return", "n_success": "is_success",
             "n_failed": "is_failed", "n_unpaired": "is_unpaired",
             "n_replaced": "is_replaced", "n_pending": "is_pending"}
    ended = conn.call_outcomes(conn.call_results(calls(spark, root), following=True))
    return ended.groupBy("host").agg(
        *[F.count(F.when(F.col(flag), True)).alias(name) for name, flag in flags.items()])


def unmatched_returns(spark: SparkSession, root: str) -> DataFrame:
    """Returns with no pending entry on their thread, and why."""
    o = outcomes(spark, root).filter("is_unpaired")
    reason = F.when(F.col("prev").isNull(), F.lit("first")).otherwise(F.lit("after_return"))
    return o.select("host", "seq", "ts_ns", "tid", "comm", "ret", reason.alias("reason"))


def pending_entries(spark: SparkSession, root: str) -> DataFrame:
    """Entries that are their thread's last row."""
    return outcomes(spark, root).filter("is_pending").select(
        "host", "tid", "seq", "ts_ns", "sock_id", "comm")


def replaced_entries(spark: SparkSession, root: str) -> DataFrame:
    """Entries overwritten by a newer entry before any return."""
    return outcomes(spark, root).filter("is_replaced").select(
        "host", "seq", "ts_ns", "tid", "sock_id", F.col("next.seq").alias("replaced_by_seq"),
        (F.col("next.ts_ns") - F.col("ts_ns")).alias("replaced_after_ns"))


def failed_connects_by_code(spark: SparkSession, root: str) -> DataFrame:
    """Failed paired connects per host, thread name and error code."""
    failed = pairs(spark, root).filter(~F.coalesce(F.col("ret") == 0, F.lit(False)))
    return failed.groupBy("host", "comm", "ret").agg(
        F.count(F.lit(1)).alias("n_failed"), F.countDistinct("tid").alias("n_threads"))


def connections_per_process(spark: SparkSession, root: str) -> DataFrame:
    """Connections per host and thread name, with threads and endpoints."""
    return connections(spark, root).groupBy("host", "comm").agg(
        F.count(F.lit(1)).alias("n_connections"), F.countDistinct("pid").alias("n_threads"),
        F.countDistinct("daddr", "dport").alias("n_endpoints"))


def destination_fanout(spark: SparkSession, root: str) -> DataFrame:
    """Distinct destinations and endpoints per host."""
    return connections(spark, root).groupBy("host").agg(
        F.count(F.lit(1)).alias("n_connections"), F.countDistinct("daddr").alias("n_daddr"),
        F.countDistinct("daddr", "dport").alias("n_endpoints"),
        F.count(F.when(F.col("daddr").startswith("127."), True)).alias("n_loopback"))


def approx_destination_fanout(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct endpoints per host from mergeable sketches."""
    endpoint = F.when(F.col("daddr").isNotNull() & F.col("dport").isNotNull(),
                      F.struct("daddr", "dport"))
    return connections(spark, root).groupBy("host").agg(
        F.count(F.lit(1)).alias("n_connections"),
        F.approx_count_distinct(endpoint, rsd).cast("double").alias("approx_endpoints"))


def first_seen_destinations(spark: SparkSession, root: str) -> DataFrame:
    """First connection of each host to each endpoint, and how many since."""
    return (connections(spark, root, with_time=True)
            .groupBy("host", "daddr", "dport")
            .agg(F.min(F.struct("ts_ns", "seq")).alias("_f"),
                 F.count(F.lit(1)).alias("n_connections"))
            .select("host", "daddr", "dport", F.col("_f.seq").alias("first_seq"),
                    F.col("_f.ts_ns").alias("first_ts_ns"), "n_connections"))


def top_destinations(spark: SparkSession, root: str, top: int = 20) -> DataFrame:
    """The most contacted endpoints across all hosts."""
    per = (connections(spark, root)
           .filter(F.col("daddr").isNotNull() & F.col("dport").isNotNull())
           .groupBy("daddr", "dport")
           .agg(F.count(F.lit(1)).alias("n_connections"),
                F.countDistinct("host").alias("n_hosts")))
    order = [F.desc("n_connections"), F.asc("daddr"), F.asc("dport")]
    best = per.orderBy(*order).limit(top)
    return best.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                       "daddr", "dport", "n_connections", "n_hosts")


def connection_report(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Report lines of the reconstructed connections.

    Also writes them, one report per host with its header, to ``<out_dir>/report``.
    """
    return reports.connection_report(connection_log_job(spark, root, out_dir))


def connection_log_job(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Reconstruct successful connects; write the table and per-host reports.

    Writes ``<out_dir>/connections`` (parquet) and ``<out_dir>/report``
    (``host=<name>`` text folders) and returns the table read back.
    """
    out_dir = out_dir or fresh_dir(spark, "connection_log")
    write_table(connections(spark, root).select(*CONNECTION_COLUMNS), f"{out_dir}/connections")
    written = read_back(spark, f"{out_dir}/connections")
    write_connection_report(written, f"{out_dir}/report")
    return written


def export_connect_messages(spark: SparkSession, root: str,
                            out_dir: str | None = None) -> DataFrame:
    """Successful pairs as trace-pipe messages, written as a table and read back."""
    out_dir = out_dir or fresh_dir(spark, "connect_messages")
    write_table(conn.export_connect_messages(pairs(spark, root)), f"{out_dir}/messages")
    return read_back(spark, f"{out_dir}/messages", TRACE_MESSAGES)


def messages(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "trace_messages")


def filter_messages(spark: SparkSession, root: str) -> DataFrame:
    """The connect tracer's lines picked out of the shared pipe, undecoded."""
    return msgs.filter_messages(messages(spark, root))


def parse_connect_messages(spark: SparkSession, root: str) -> DataFrame:
    """Connections decoded from validated connect messages, nothing written."""
    return msgs.parse_connect_messages(messages(spark, root).filter(F.col("msg").isNotNull()))


def connection_log_from_messages(spark: SparkSession, root: str,
                                 out_dir: str | None = None) -> DataFrame:
    """Connections from trace-pipe messages; rejects quarantined.

    Writes ``<out_dir>/connections`` and ``<out_dir>/quarantine`` (tagged
    messages that failed validation, with reason) and returns the
    connections read back.
    """
    out_dir = out_dir or fresh_dir(spark, "message_connections")
    m = messages(spark, root).filter(F.col("msg").isNotNull())
    write_table(msgs.parse_connect_messages(m), f"{out_dir}/connections")
    write_table(msgs.rejected_messages(m), f"{out_dir}/quarantine")
    return read_back(spark, f"{out_dir}/connections")


def message_rejects(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Messages per host and reason; rejected tagged messages quarantined."""
    out_dir = out_dir or fresh_dir(spark, "message_rejects")
    classified = msgs.classify_messages(messages(spark, root))
    write_table(classified.filter(F.col("reason").isin("bad_address", "bad_port")),
                f"{out_dir}/quarantine")
    return classified.groupBy("host", "reason").agg(F.count(F.lit(1)).alias("n_messages"))


def connect_failures_per_minute(spark: SparkSession, root: str) -> DataFrame:
    """Per host and minute of uptime: successful, failed and unpaired returns.

    The failure timeline of the connection log: a burst of failures or
    of returns without an entry shows an outage or a capture problem.
    """
    o = outcomes(spark, root).filter("is_return")
    return (o.groupBy("host", F.expr("ts_ns div 60000000000").alias("minute"))
            .agg(F.count(F.when(F.col("is_success"), True)).alias("n_success"),
                 F.count(F.when(F.col("is_failed"), True)).alias("n_failed"),
                 F.count(F.when(F.col("is_unpaired"), True)).alias("n_unpaired")))


def failure_spikes(per_minute: DataFrame, factor: int = 3, min_failed: int = 5) -> DataFrame:
    """Rows of ``connect_failures_per_minute`` output that are failure spikes.

    A host's baseline is its failed connects per minute with any connect
    return. A minute is a spike when it has at least ``min_failed``
    failures and more than ``factor`` times that baseline; the test is
    done in integers, so it is exact. The baseline is a window over the
    host's per-minute rows (one per active minute), not over calls.
    """
    host = Window.partitionBy("host")
    rows = per_minute.select(
        "host", "minute", "n_failed",
        (F.col("n_success") + F.col("n_failed") + F.col("n_unpaired")).alias("n_returns"),
        F.sum("n_failed").over(host).alias("_total"),
        F.count(F.lit(1)).over(host).alias("_minutes"))
    spike = ((F.col("n_failed") >= min_failed)
             & (F.col("n_failed") * F.col("_minutes") > F.lit(int(factor)) * F.col("_total")))
    return rows.filter(spike).select(
        "host", "minute", "n_returns", "n_failed",
        (F.col("_total") / F.col("_minutes")).alias("host_mean_failed"))


def connect_failure_spikes(spark: SparkSession, root: str, factor: int = 3,
                           min_failed: int = 5) -> DataFrame:
    """Minutes of uptime in which a host's failed connects jump above its usual rate.

    Such minutes point at scanning, a service going down or a network
    outage seen from that host.
    """
    return failure_spikes(connect_failures_per_minute(spark, root), factor, min_failed)


def message_call_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Per host, how connections from trace-pipe messages agree with those
    reconstructed from connect calls.

    Both capture paths describe the same connects; they are compared as
    multisets of (pid, comm, saddr, daddr, dport) by a union and one
    aggregation per connection key.
    """
    key = ["host", "pid", "comm", "saddr", "daddr", "dport"]
    calls_side = connections(spark, root).select(*key, F.lit(1).alias("_c"), F.lit(0).alias("_m"))
    m = messages(spark, root).filter(F.col("msg").isNotNull())
    msg_side = msgs.parse_connect_messages(m).select(*key, F.lit(0).alias("_c"),
                                                     F.lit(1).alias("_m"))
    per = (calls_side.unionByName(msg_side).groupBy(*key)
           .agg(F.sum("_c").alias("c"), F.sum("_m").alias("m")))
    return per.groupBy("host").agg(
        F.sum("c").cast("long").alias("n_from_calls"),
        F.sum("m").cast("long").alias("n_from_messages"),
        F.sum(F.least("c", "m")).cast("long").alias("n_matched"))


def connection_regularity(spark: SparkSession, root: str) -> DataFrame:
    """How evenly spaced a host's connections to each endpoint are; near 0 means a timer.

    Endpoints with at least three connections are listed. Missing addresses
    and ports get a stand-in while rows are put in order, as they are keys.
    """
    keys = ("host", "daddr", "dport")
    made = connections(spark, root, with_time=True).select(
        "host", "seq", "ts_ns", F.coalesce("daddr", F.lit("")).alias("daddr"), F.coalesce("dport", F.lit(-1)).alias("dport"))
    interval = F.col("ts_ns") - F.col("prev.ts_ns")
    spread = with_neighbours(made, keys, ()).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_connections"), F.avg(interval).alias("mean_interval_ns"),
        F.stddev_pop(interval).alias("stddev_interval_ns")).filter("n_connections >= 3")
    return spread.select(
        "host", F.nullif("daddr", F.lit("")).alias("daddr"), F.nullif("dport", F.lit(-1)).alias("dport"),
        "n_connections", "mean_interval_ns", "stddev_interval_ns",
        F.when(F.col("mean_interval_ns") != 0, F.col("stddev_interval_ns") / F.col("mean_interval_ns")).alias("regularity"))
