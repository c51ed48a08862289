"""Flood detection over packets in any order of arrival.

A late packet takes its place in time, which can add alerts, change their counts or
withdraw them. Only packets near it are counted again. Each host's time is cut into
slices, of which the stream remembers the first and last packet. Slices whose edges are
at least the gap apart do not influence each other, so a micro-batch counts the slices
of its packets again, and those that a flood connects with them. The packets are kept,
sorted by slice; the batch operators do the counting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tracelake.catalog import GAP_NS, MAX_PACKETS
from tracelake.operators.ordered import burst_count, running_bursts
from tracelake.schemas import ALERTS, PACKETS
from tracelake.session import fresh_dir
from tracelake.sinks.batches import BATCH, BatchTable, KeyedTable
from tracelake.sinks.files import stored
from tracelake.sources.captures import table_path
from tracelake.streaming.common import read_stream, run

#: A slice is 2**36 nanoseconds, about a minute.
SLICE_BITS = 36
SLICE = T.StructField("slice", T.LongType())


class CorrectedAlerts:
    """The alerts of all packets so far, and what a later batch needs to correct them; all kept in ``out_dir``."""

    def __init__(self, out_dir: str, max_packets: int = MAX_PACKETS, gap_ns: int = GAP_NS):
        self.packets = KeyedTable(f"{out_dir}/packets", T.StructType([*PACKETS.fields, SLICE]), ["host", "seq"], order=["slice"])
        self.alerts = BatchTable(f"{out_dir}/alerts", T.StructType([*ALERTS.fields, SLICE]))
        #: First and last packet of each slice, and the batch that counted it last.
        self.slices = KeyedTable(f"{out_dir}/slices", T.StructType().add("host", "string").add(SLICE).add("first", "long").add("last", "long").add("counted", "long"), ["host", "slice"])
        self.max_packets, self.gap_ns = max_packets, gap_ns

    def add(self, batch: DataFrame, batch_id: int) -> None:
        """Take in the packets of a batch. A batch that is complete is skipped, others are done again."""
        spark = batch.sparkSession
        if self.slices.committed(spark, batch_id):
            return
        batch = batch.select("host", "seq", "ts_ns", F.shiftright("ts_ns", SLICE_BITS).alias("slice"))
        self.packets.write(batch.distinct(), batch_id)
        again = self._to_count(batch, batch_id)
        lo, hi = again.agg(F.min("slice"), F.max("slice")).first()
        rows = self.packets.read_for(again, batch_id, ["host", "slice"], F.col("slice").between(lo, hi) if lo is not None else F.lit(False))
        counted = running_bursts(rows, ["host"], {"g": self.gap_ns})
        # The host's very first packet counts 1. Any other that begins a run counts 0, also where the rows before it are not read.
        from_start = again.where("from_start").select("host", F.lit(1).alias("_whole")).distinct()
        n = burst_count("g") - F.when((F.col("_r_g") == 0) & F.col("_whole").isNull(), 1).otherwise(0)
        counted = counted.join(from_start, "host", "left").withColumn("n_packets", n)
        self.alerts.write(counted.where(F.col("n_packets") > self.max_packets), batch_id)
        self.slices.write(again.withColumn("counted", F.lit(batch_id)), batch_id)

    def _to_count(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """The slices that a batch makes count again, with their edges; ``from_start`` marks a host's first one."""
        added = batch.groupBy("host", "slice").agg(F.min("ts_ns").alias("first"), F.max("ts_ns").alias("last"), F.lit(True).alias("touched"))
        before = self.slices.read_for(batch, batch_id - 1, ["host"]).drop("counted")
        was_first = F.col("slice") == F.min("slice").over(Window.partitionBy("host"))
        slices = added.withColumn("was_first", F.lit(False)).unionByName(before.withColumns({"touched": F.lit(False), "was_first": was_first})).groupBy("host", "slice").agg(
            F.min("first").alias("first"), F.max("last").alias("last"), F.max("touched").alias("touched"), F.max("was_first").alias("was_first"))
        in_order = Window.partitionBy("host").orderBy("slice")
        apart = F.coalesce(F.col("first") - F.lag("last").over(in_order) >= self.gap_ns, F.lit(True))
        slices = slices.withColumns({"apart": apart.cast("int"), "from_start": F.row_number().over(in_order) == 1})
        slices = slices.withColumn("chain", F.sum("apart").over(in_order))
        # A host's first run loses its head start when an earlier packet appears.
        changed = F.col("touched") | (F.col("was_first") & ~F.col("from_start"))
        slices = slices.withColumn("changed", F.max(changed).over(Window.partitionBy("host", "chain"))).where("changed")
        return stored(slices.select("host", "slice", "first", "last", "from_start"), "slices_to_count")[1]

    def read(self, spark: SparkSession) -> DataFrame:
        """The alerts of all packets so far."""
        valid = self.slices.read(spark).select("host", "slice", F.col("counted").alias(BATCH))
        return self.alerts.read_all(spark).join(valid, ["host", "slice", BATCH], "left_semi").select(*ALERTS.fieldNames())


def stream_alerts_any_order(spark: SparkSession, root: str, out_dir: str | None = None, source: str | None = None,
                            trigger: dict | None = None, max_files_per_trigger: int | None = None,
                            max_packets: int = MAX_PACKETS, gap_ns: int = GAP_NS) -> DataFrame:
    """Flood alerts kept right while packets arrive in any order, however late; returns those of all packets so far.

    After every micro-batch the alerts are those that the batch job finds in the packets up to then.
    """
    out_dir = out_dir or fresh_dir(spark, "stream_alerts_any_order")
    alerts = CorrectedAlerts(out_dir, max_packets, gap_ns)
    packets = read_stream(spark, source or table_path(root, "packets"), "packets", max_files_per_trigger)
    run(packets.writeStream.foreachBatch(alerts.add), f"{out_dir}/checkpoint", trigger)
    return alerts.read(spark)
