"""Flood detection as a stream, continuing each host's burst count.

Every micro-batch goes through ``tracelake.streaming.carried.flood_step``;
its results and the hosts' last rows go to per-batch tables, so a restart
from the checkpoint neither loses nor repeats alerts.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tracelake.catalog import GAP_NS, MAX_PACKETS
from tracelake.schemas import ALERTS
from tracelake.session import fresh_dir
from tracelake.sinks.batches import BatchTable, KeyedTable
from tracelake.sources.captures import table_path
from tracelake.streaming.carried import EPISODES, HOST_STATE, FloodStep, continued, flood_step
from tracelake.streaming.common import LATE_ROWS, read_stream, run
from tracelake.streaming.numbered import each_once

PACKET_COUNTS = T.StructType([T.StructField("host", T.StringType()),
                              T.StructField("second", T.LongType()),
                              T.StructField("n_packets", T.LongType())])


def follow_floods(packets: DataFrame, out_dir: str, handle: Callable[[FloodStep, int], None],
                  max_packets: int = MAX_PACKETS, gap_ns: int = GAP_NS, trigger: dict | None = None, columns: Sequence[str] = ()):
    """Call ``handle`` with what each micro-batch of a packet stream adds.

    The hosts' last rows and the checkpoint are kept in ``out_dir``. A batch is
    handed over again if ``handle`` failed or the stream stopped before its end.
    """
    step = partial(flood_step, max_packets=max_packets, gap_ns=gap_ns, columns=columns)
    deliver = continued(KeyedTable(f"{out_dir}/state", HOST_STATE, ["host"]), step, handle)
    return run(packets.writeStream.foreachBatch(deliver), f"{out_dir}/checkpoint", trigger)


class AlertTables:
    """Output folders of the streaming flood detector."""

    def __init__(self, out_dir: str):
        self.alerts = BatchTable(f"{out_dir}/alerts", ALERTS)
        self.late = BatchTable(f"{out_dir}/late_rows", LATE_ROWS)


def stream_burst_alerts_to(spark: SparkSession, source: str, out_dir: str,
                           max_packets: int = MAX_PACKETS, gap_ns: int = GAP_NS,
                           trigger: dict | None = None,
                           max_files_per_trigger: int | None = None) -> AlertTables:
    """Run the streaming detector from ``source`` (packet files) into ``out_dir``."""
    tables = AlertTables(out_dir)

    def handle(found: FloodStep, batch_id: int) -> None:
        tables.alerts.write(found.alerts, batch_id)
        tables.late.write(found.late.select(F.lit("stream_burst_alerts").alias("job"), "host", F.lit(None).alias("tid"), "n_late"), batch_id)

    follow_floods(read_stream(spark, source, "packets", max_files_per_trigger), out_dir, handle, max_packets, gap_ns, trigger)
    return tables


def stream_burst_alerts(spark: SparkSession, root: str, out_dir: str | None = None,
                        max_packets: int = MAX_PACKETS, gap_ns: int = GAP_NS) -> DataFrame:
    """Continuous flood detection over ``packets``; returns the alerts delivered."""
    out_dir = out_dir or fresh_dir(spark, "stream_burst_alerts")
    tables = stream_burst_alerts_to(spark, table_path(root, "packets"), out_dir, max_packets, gap_ns)
    return tables.alerts.read(spark)


def deliver_alerts(spark: SparkSession, root: str, out_dir: str | None = None,
                   handler=None) -> DataFrame:
    """Deliver streaming alerts into a consumer table, each alert once.

    ``handler(batch_df, batch_id)``, if given, is called with the alerts of
    each batch. If it fails, the stream stops; after a restart it is called
    with the same alerts again.
    """
    out_dir = out_dir or fresh_dir(spark, "deliver_alerts")
    consumer = BatchTable(f"{out_dir}/consumer", ALERTS)

    def handle(found: FloodStep, batch_id: int) -> None:
        consumer.write(found.alerts, batch_id)
        if handler is not None:
            handler(consumer.read_batch(spark, batch_id), batch_id)

    follow_floods(read_stream(spark, table_path(root, "packets"), "packets"), out_dir, handle)
    return consumer.read_latest(spark, ["host", "seq"])


def stream_flood_episodes(spark: SparkSession, root: str, out_dir: str | None = None,
                          source: str | None = None, trigger: dict | None = None,
                          max_files_per_trigger: int | None = None,
                          max_packets: int = MAX_PACKETS, gap_ns: int = GAP_NS) -> DataFrame:
    """Flood episodes maintained from a packet stream, upserted as they grow.

    Every batch writes the new totals of the episodes it touched; earlier
    output is not read. Readers take the latest row per episode.
    """
    out_dir = out_dir or fresh_dir(spark, "stream_flood_episodes")
    episodes = BatchTable(f"{out_dir}/episodes", EPISODES)
    packets = read_stream(spark, source or table_path(root, "packets"), "packets", max_files_per_trigger)
    follow_floods(packets, out_dir, lambda found, batch_id: episodes.write(found.episodes, batch_id), max_packets, gap_ns, trigger)
    return episodes.read_latest(spark, ["host", "first_alert_seq"]).select(*EPISODES.fieldNames())


def stream_packet_counts(spark: SparkSession, root: str, out_dir: str | None = None,
                         source: str | None = None, trigger: dict | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Packets per host and second of uptime, kept up to date from a stream.

    A packet that is delivered again counts once (``tracelake.streaming.numbered``);
    a micro-batch adds to the seconds it has packets of.
    """
    out_dir = out_dir or fresh_dir(spark, "stream_packet_counts")
    counts = KeyedTable(f"{out_dir}/counts", PACKET_COUNTS, ["host", "second"])
    packets = read_stream(spark, source or table_path(root, "packets"), "packets", max_files_per_trigger)
    second = F.expr("ts_ns div 1000000000").alias("second")
    each_once(packets, out_dir, lambda fresh, batch_id: counts.add(fresh.groupBy("host", second).agg(F.count(F.lit(1)).alias("n_packets")), batch_id), trigger)
    return counts.read(spark)
