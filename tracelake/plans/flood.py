"""Queries of the flood detector over the ``packets`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tracelake.catalog import GAP_NS, MAX_PACKETS
from tracelake.functions.text import alert_line, time_text
from tracelake.operators import bursts, reports
from tracelake.operators.levels import level_changes
from tracelake.schemas import ALERTS
from tracelake.session import fresh_dir
from tracelake.sinks.files import read_back, write_alert_report, write_table
from tracelake.sources.captures import read_table

# Detector settings swept by ``threshold_sweep``.
SWEEP_MAX_PACKETS = (100, 500, 1000, 5000)
SWEEP_GAP_NS = (100_000, 500_000, 1_000_000, 2_000_000)


def packets(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "packets")


def scan_captures(spark: SparkSession, root: str) -> DataFrame:
    """The packets table as the flood queries scan it.

    Fixed schema; rows lacking host, seq or ts_ns are dropped, repeated
    deliveries are kept (the ordered operators remove them in their
    shuffle).
    """
    return packets(spark, root)


def inter_arrival_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Every packet with the nanoseconds since its host's previous packet."""
    return bursts.inter_arrival_gaps(packets(spark, root))


def burst_counter(spark: SparkSession, root: str) -> DataFrame:
    """Every packet with its running burst count (gap 1 ms)."""
    return bursts.burst_counter(packets(spark, root), GAP_NS)


def burst_alerts(spark: SparkSession, root: str, max_packets: int = MAX_PACKETS, gap_ns: int = GAP_NS) -> DataFrame:
    """Packets above the alert threshold, nothing written."""
    return bursts.burst_alerts(packets(spark, root), max_packets, gap_ns)


def burst_runs(spark: SparkSession, root: str) -> DataFrame:
    """One row per run of closely spaced packets."""
    return bursts.burst_runs(packets(spark, root), GAP_NS, MAX_PACKETS)


def flood_episodes(spark: SparkSession, root: str, max_packets: int = MAX_PACKETS, gap_ns: int = GAP_NS) -> DataFrame:
    """One row per run that raised at least one alert."""
    return bursts.flood_episodes(packets(spark, root), gap_ns, max_packets)


def host_flood_stats(counted: DataFrame, max_packets: int = MAX_PACKETS) -> DataFrame:
    """Per-host totals from burst-counted packets, in one aggregation.

    Every run that reaches ``max_packets + 1`` passes that count exactly
    once, so counting those packets counts the episodes.
    """
    alert = F.col("n_packets") > max_packets
    return counted.groupBy("host").agg(
        F.count(F.lit(1)).alias("n_packets_total"),
        F.count(F.when(alert, True)).alias("n_alerts"),
        F.count(F.when(F.col("n_packets") == max_packets + 1, True)).alias("n_episodes"),
        F.max("n_packets").alias("max_n_packets"),
        F.min(F.when(alert, F.col("ts_ns"))).alias("first_alert_ts_ns"))


def flood_host_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per host: traffic received and how much of it the detector flagged."""
    counted = bursts.burst_counter(packets(spark, root), GAP_NS)
    return host_flood_stats(counted)


def top_flooded_hosts(spark: SparkSession, root: str, top: int = 10) -> DataFrame:
    """The hosts with the most alerts, ranked; ties by host name."""
    alerts = burst_alerts(spark, root)
    per_host = alerts.groupBy("host").agg(
        F.count(F.lit(1)).alias("n_alerts"), F.max("n_packets").alias("max_n_packets"))
    best = per_host.orderBy(F.desc("n_alerts"), F.asc("host")).limit(top)
    rank = F.row_number().over(Window.orderBy(F.desc("n_alerts"), F.asc("host")))
    return best.select(rank.cast("int").alias("rank"), "host", "n_alerts", "max_n_packets")


def packet_rate_per_second(spark: SparkSession, root: str) -> DataFrame:
    """Packets per host and whole second of uptime, with gap extremes."""
    gaps = bursts.inter_arrival_gaps(packets(spark, root))
    return (gaps.groupBy("host", F.expr("ts_ns div 1000000000").alias("second"))
            .agg(F.count(F.lit(1)).alias("n_packets"),
                 F.min("gap").alias("min_gap"), F.max("gap").alias("max_gap")))


def threshold_sweep(spark: SparkSession, root: str,
                    max_packets=SWEEP_MAX_PACKETS, gaps=SWEEP_GAP_NS) -> DataFrame:
    """Alert and episode counts per host for a grid of detector settings.

    All gap settings are counted in one pass over the packets and all
    thresholds in one aggregation; the grid is then unpivoted.
    """
    counted = bursts.burst_counter_grid(packets(spark, root), gaps)
    aggs, cells = [], []
    for g in gaps:
        n = F.col(f"n_{int(g)}")
        for m in max_packets:
            a, e = f"a_{int(g)}_{int(m)}", f"e_{int(g)}_{int(m)}"
            aggs += [F.count(F.when(n > m, True)).alias(a),
                     F.count(F.when(n == m + 1, True)).alias(e)]
            cells.append(F.struct(F.lit(int(m)).cast("long").alias("max_packets"),
                                  F.lit(int(g)).cast("long").alias("gap_ns"),
                                  F.col(a).alias("n_alerts"), F.col(e).alias("n_episodes")))
    per_host = counted.groupBy("host").agg(*aggs)
    return (per_host.select("host", F.explode(F.array(*cells)).alias("c"))
            .select("host", "c.max_packets", "c.gap_ns", "c.n_alerts", "c.n_episodes"))


def calibrate_alert_threshold(spark: SparkSession, root: str) -> DataFrame:
    """Per host, the highest burst count reached: the quiet threshold."""
    counted = bursts.burst_counter(packets(spark, root), GAP_NS, with_runs=True)
    return counted.groupBy("host").agg(
        F.max("n_packets").alias("max_n_packets"),
        F.max("n_packets").alias("quiet_threshold"),
        (F.count(F.when(F.col("gap") >= GAP_NS, True)) + 1).alias("n_runs"))


def gap_quantiles(spark: SparkSession, root: str, accuracy: int = 10000) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile gaps per host.

    ``percentile_approx`` keeps a mergeable sketch per host, so a hot host
    is summarized in parallel; its rank error is at most 1/accuracy.
    """
    gaps = bursts.inter_arrival_gaps(packets(spark, root)).filter(F.col("gap").isNotNull())
    q = F.percentile_approx("gap", [0.5, 0.9, 0.99], accuracy)
    return (gaps.groupBy("host").agg(F.count(F.lit(1)).alias("n_gaps"), q.alias("q"))
            .select("host", "n_gaps", F.col("q")[0].alias("p50"),
                    F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99")))


def gap_bucket(gap: str) -> F.Column:
    """-1 for a zero gap, else floor(log2(gap)) computed exactly."""
    return F.when(F.col(gap) == 0, F.lit(-1)).otherwise(
        F.length(F.bin(F.col(gap))) - 1).cast("int")


def gap_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Gaps per host in powers-of-two buckets."""
    gaps = bursts.inter_arrival_gaps(packets(spark, root)).filter(F.col("gap").isNotNull())
    return (gaps.groupBy("host", gap_bucket("gap").alias("bucket"))
            .agg(F.count(F.lit(1)).alias("n_gaps"))
            .withColumn("below_burst_gap", F.col("bucket") <= 18))


def alerts_per_minute(spark: SparkSession, root: str) -> DataFrame:
    """Alerts per host and minute of uptime."""
    return (burst_alerts(spark, root)
            .groupBy("host", F.expr("ts_ns div 60000000000").alias("minute"))
            .agg(F.count(F.lit(1)).alias("n_alerts"),
                 F.max("n_packets").alias("max_n_packets")))


def alert_report(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Alert report lines stamped with each alert's packet time.

    Also writes them, one report per host with its header, to ``<out_dir>/report``.
    """
    return reports.alert_report(flood_detection_job(spark, root, out_dir), "ts_ns")


def alert_report_live_time(spark: SparkSession, root: str) -> DataFrame:
    """Alert report lines stamped with the time they are reported."""
    stamped = burst_alerts(spark, root).withColumn("reported_at", F.current_timestamp())
    return stamped.select(
        "host", "seq", "ts_ns", "n_packets", "reported_at",
        alert_line(time_text(F.col("reported_at").cast("timestamp_ntz")),
                   F.col("n_packets")).alias("line"))


def flood_detection_job(spark: SparkSession, root: str, out_dir: str | None = None,
                        max_packets: int = MAX_PACKETS, gap_ns: int = GAP_NS) -> DataFrame:
    """Find every flood packet; write the alerts table and per-host reports.

    Writes ``<out_dir>/alerts`` (parquet) and ``<out_dir>/report``
    (one text folder per host) and returns the alerts table read back.
    """
    out_dir = out_dir or fresh_dir(spark, "flood_detection")
    alerts = bursts.burst_alerts(packets(spark, root), max_packets, gap_ns)
    write_table(alerts, f"{out_dir}/alerts")
    written = read_back(spark, f"{out_dir}/alerts", ALERTS)
    write_alert_report(written, f"{out_dir}/report")
    return written


def flood_detection_host_settings(spark: SparkSession, root: str) -> DataFrame:
    """Flood alerts by each host's own threshold and gap.

    Settings come from ``captures``; those that are missing or below 1 take
    the defaults. They are constant per host, so they join the host as keys
    of the counter.
    """
    keys = ("host", "max_packets", "gap_ns")
    own = read_table(spark, root, "captures").select(*keys).distinct()
    setting = lambda name, default: F.coalesce(F.when(F.col(name) >= 1, F.col(name)), F.lit(default).cast("long")).alias(name)
    rows = packets(spark, root).join(own, "host", "left").select(
        "host", "seq", "ts_ns", setting("max_packets", MAX_PACKETS), setting("gap_ns", GAP_NS))
    counted = bursts.burst_counter(rows, F.col("gap_ns"), keys)
    return counted.filter(F.col("n_packets") > F.col("max_packets")).select(
        "host", "seq", "ts_ns", "n_packets", "max_packets", "gap_ns")


def traffic_level_changes(spark: SparkSession, root: str) -> DataFrame:
    """Minutes in which a host's packet rate left its usual level, which the detector's settings should follow."""
    return level_changes(packets(spark, root))
