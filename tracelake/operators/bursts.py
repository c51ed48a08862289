"""Flood detection on packet arrivals.

Per host, packets are ordered by ``(ts_ns, seq)``. A running burst
counter starts at 1 on a host's first packet, grows by one for every
packet whose gap to the previous one is strictly below ``gap_ns`` (zero
gaps included), and drops to 0 at a gap of ``gap_ns`` or more. Every
packet whose counter is strictly above ``max_packets`` is an alert; an
alert does not reset the counter. In closed form the counter is
``i - r``, with ``i`` the packet's position and ``r`` the position of
the latest reset at or before it (0 if none).

A run starts at a host's first packet and at every reset. All operators
here go through ``tracelake.operators.ordered.running_bursts``, which
keeps a hot host spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracelake.catalog import GAP_NS, MAX_PACKETS
from tracelake.operators.ordered import AUTO, burst_count, run_start, running_bursts

# Packets of a host are split into time buckets sized per host (see ordered).
PACKET_BUCKET_NS = AUTO


def inter_arrival_gaps(packets: DataFrame, keys: Sequence[str] = ("host",),
                       bucket_ns=PACKET_BUCKET_NS) -> DataFrame:
    """One row per distinct packet with ``gap``, the nanoseconds since the
    previous packet of the same key (null for the first)."""
    rows = running_bursts(packets, keys, {}, bucket_ns)
    return rows.select(*keys, "seq", "ts_ns", "gap")


def burst_counter(packets: DataFrame, gap_ns: int = GAP_NS, keys: Sequence[str] = ("host",),
                  bucket_ns=PACKET_BUCKET_NS, with_runs: bool = False,
                  base_col: str | None = None) -> DataFrame:
    """One row per distinct packet with its running burst count ``n_packets``.

    With ``with_runs`` the rows also carry ``gap``, ``run_pos``, the
    position of the first packet of their run, which identifies the run
    within its key, and ``run_first``, true on that first packet. ``base_col`` names a column holding, on one row of a
    key, a count to continue from (see ``running_bursts``).
    """
    rows = running_bursts(packets, keys, {"g": gap_ns}, bucket_ns, base_col=base_col)
    cols = [*keys, "seq", "ts_ns", burst_count("g").alias("n_packets")]
    if with_runs:
        cols += ["gap", run_start("g").alias("run_pos"),
                 (F.col("_i") == run_start("g")).alias("run_first")]
    return rows.select(*cols)


def burst_counter_grid(packets: DataFrame, gaps: Sequence[int], keys: Sequence[str] = ("host",),
                       bucket_ns=PACKET_BUCKET_NS) -> DataFrame:
    """Burst counts for several gap settings in one pass: ``n_<gap>`` per gap."""
    named = {str(int(g)): int(g) for g in gaps}
    rows = running_bursts(packets, keys, named, bucket_ns)
    return rows.select(*keys, "seq", "ts_ns", "gap",
                       *[burst_count(n).alias(f"n_{n}") for n in named])


def burst_alerts(packets: DataFrame, max_packets: int = MAX_PACKETS, gap_ns: int = GAP_NS,
                 keys: Sequence[str] = ("host",),
                 bucket_ns=PACKET_BUCKET_NS) -> DataFrame:
    """Packets whose burst count is strictly above ``max_packets``."""
    if max_packets < 1:
        raise ValueError("max_packets must be at least 1")
    counted = burst_counter(packets, gap_ns, keys, bucket_ns)
    return counted.filter(F.col("n_packets") > max_packets)


def runs_of(counted: DataFrame, max_packets: int = MAX_PACKETS,
            keys: Sequence[str] = ("host",)) -> DataFrame:
    """Aggregate rows of ``burst_counter(..., with_runs=True)`` to one row per run.

    The count rises by one per packet of a run, so the run's first alert
    is its packet counting ``max_packets + 1``, or its first packet when
    the run starts above that (a carried count). Picking those rows by
    flag keeps every aggregate a plain hash aggregate.
    """
    alert = F.col("n_packets") > max_packets
    first = F.col("run_first")
    first_alert = alert & ((F.col("n_packets") == max_packets + 1) | first)
    return counted.groupBy(*keys, "run_pos").agg(
        F.max(F.when(first, F.col("seq"))).alias("first_seq"),
        F.max(F.when(first, F.col("ts_ns"))).alias("first_ts_ns"),
        F.max("ts_ns").alias("last_ts_ns"),
        F.count(F.lit(1)).alias("run_packets"),
        F.max("n_packets").alias("max_n_packets"),
        F.count(F.when(alert, True)).alias("n_alerts"),
        F.max(F.when(first_alert, F.col("seq"))).alias("first_alert_seq"),
        F.max(F.when(first_alert, F.col("ts_ns"))).alias("first_alert_ts_ns")
    ).drop("run_pos")


def burst_runs(packets: DataFrame, gap_ns: int = GAP_NS, max_packets: int = MAX_PACKETS,
               keys: Sequence[str] = ("host",),
               bucket_ns=PACKET_BUCKET_NS) -> DataFrame:
    """One row per run of closely spaced packets: span, size and alert count."""
    counted = burst_counter(packets, gap_ns, keys, bucket_ns, with_runs=True)
    return runs_of(counted, max_packets, keys).select(
        *keys, "first_seq", "first_ts_ns", "last_ts_ns", "run_packets",
        "max_n_packets", "n_alerts")


def flood_episodes(packets: DataFrame, gap_ns: int = GAP_NS, max_packets: int = MAX_PACKETS,
                   keys: Sequence[str] = ("host",),
                   bucket_ns=PACKET_BUCKET_NS) -> DataFrame:
    """One row per run that raised at least one alert."""
    counted = burst_counter(packets, gap_ns, keys, bucket_ns, with_runs=True)
    return episodes_of(runs_of(counted, max_packets, keys), keys)


def episodes_of(runs: DataFrame, keys: Sequence[str] = ("host",)) -> DataFrame:
    """Episodes from ``runs_of`` output: the runs with an alert."""
    return runs.filter(F.col("n_alerts") > 0).select(
        *keys, F.col("first_ts_ns").alias("run_start_ts_ns"), "first_alert_seq",
        "first_alert_ts_ns", F.col("last_ts_ns").alias("last_alert_ts_ns"),
        "n_alerts", "max_n_packets")
