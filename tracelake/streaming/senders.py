"""The main senders of a flood, named while it lasts.

A flood may come from millions of addresses, so a stream keeps only the heaviest
senders of each host's current run (a Misra-Gries summary). Spark counts the senders of
a micro-batch exactly; then all but the ``COUNTERS`` largest counts are dropped, and the
largest dropped one is taken off the others. Summaries made so can be added up: a
count is never too high, and too low by at most a ``COUNTERS``-th of the run's packets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tracelake.catalog import GAP_NS, MAX_PACKETS
from tracelake.functions.net import dotted_quad
from tracelake.session import fresh_dir
from tracelake.sinks.batches import KeyedTable
from tracelake.sinks.files import stored
from tracelake.sources.captures import table_path
from tracelake.streaming.bursts import follow_floods
from tracelake.streaming.carried import FloodStep
from tracelake.streaming.common import read_stream

#: Senders kept per run. Counts are off by at most 0.5% of the run's packets.
COUNTERS = 200
#: A main sender has at least this share of the packets, as counted: so all with 2% are named, and none with less than 1%.
MAIN_SHARE = 0.015

_COUNTS = T.ArrayType(T.StructType().add("saddr_raw", "long").add("n", "long"))
#: The current run of a host: its packets so far and its heaviest senders.
RUN = T.StructType().add("host", "string").add("run_packets", "long").add("senders", _COUNTS)
EPISODE = T.StructType().add("host", "string").add("first_alert_seq", "long").add("run_packets", "long").add("senders", _COUNTS)


def heaviest(counts: DataFrame, keys: Sequence[str], counters: int = COUNTERS, parts: int = 16) -> DataFrame:
    """The largest counts ``n`` of every group, less the largest one left out.

    A group is first cut into ``parts``, so that one with very many senders is spread over tasks.
    """
    part = F.pmod(F.xxhash64("saddr_raw"), F.lit(parts)).alias("_part")
    for by in ([*keys, part], [*keys]):
        group = Window.partitionBy(*by)
        ranked = counts.withColumn("_rank", F.row_number().over(group.orderBy(F.desc("n"), "saddr_raw")))
        ranked = ranked.where(F.col("_rank") <= counters + 1).withColumn("_left_out", F.max(F.when(F.col("_rank") > counters, F.col("n"))).over(group))
        counts = ranked.withColumn("n", F.col("n") - F.coalesce("_left_out", F.lit(0))).where(f"_rank <= {counters} and n > 0").drop("_rank", "_left_out")
    return counts


class TopSenders:
    """Main senders of all floods so far, and the heaviest ones of every host's current run; kept in ``out_dir``."""

    def __init__(self, out_dir: str, counters: int = COUNTERS):
        self.current = KeyedTable(f"{out_dir}/current_runs", RUN, ["host"])
        self.episodes = KeyedTable(f"{out_dir}/episodes", EPISODE, ["host", "first_alert_seq"])
        self.counters = counters

    def add(self, found: FloodStep, batch_id: int) -> None:
        """Count the senders of a micro-batch's packets."""
        before = self.current.read_for(found.packets, batch_id - 1).withColumn("run", F.lit(1).cast("long"))
        kept = before.select("host", "run", F.inline("senders"))
        _, new = stored(found.packets.groupBy("host", "run", "saddr_raw").agg(F.count(F.lit(1)).alias("n")), "run_senders")
        sums = new.unionByName(kept).groupBy("host", "run", "saddr_raw").agg(F.sum("n").alias("n"))
        senders = heaviest(sums, ["host", "run"], self.counters).groupBy("host", "run").agg(F.collect_list(F.struct("saddr_raw", "n")).alias("senders"))
        totals = new.select("host", "run", "n").unionByName(before.select("host", "run", F.col("run_packets").alias("n"))).groupBy("host", "run").agg(F.sum("n").alias("run_packets"))
        _, runs = stored(totals.join(senders, ["host", "run"], "left").withColumn("senders", F.coalesce("senders", F.array().cast(_COUNTS))), "runs")
        self.episodes.write(runs.join(found.alerting, ["host", "run"]), batch_id)
        self.current.write(runs.groupBy("host").agg(F.max_by(F.struct("run_packets", "senders"), "run").alias("last")).select("host", "last.*"), batch_id)

    def read(self, spark: SparkSession) -> DataFrame:
        """One row per flood and main sender; packets without a sender count as one."""
        rows = self.episodes.read(spark).select("host", "first_alert_seq", "run_packets", F.inline("senders"))
        return rows.where(F.col("n") >= MAIN_SHARE * F.col("run_packets")).select(
            "host", "first_alert_seq", dotted_quad(F.col("saddr_raw")).alias("saddr"), F.col("n").alias("n_packets"), "run_packets")


def stream_flood_top_senders(spark: SparkSession, root: str, out_dir: str | None = None, source: str | None = None,
                             trigger: dict | None = None, max_files_per_trigger: int | None = None,
                             max_packets: int = MAX_PACKETS, gap_ns: int = GAP_NS) -> DataFrame:
    """The main senders of every flood in ``ip_packets``, brought up to date with each micro-batch.

    Senders with 2% of a flood's packets are named, those with less than 1% are not;
    ``n_packets`` is at most 0.5% of the flood too low.
    """
    out_dir = out_dir or fresh_dir(spark, "stream_flood_top_senders")
    senders = TopSenders(out_dir)
    packets = read_stream(spark, source or table_path(root, "ip_packets"), "ip_packets", max_files_per_trigger)
    follow_floods(packets, out_dir, senders.add, max_packets, gap_ns, trigger, ["saddr_raw"])
    return senders.read(spark)
