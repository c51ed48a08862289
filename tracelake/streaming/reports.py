"""The monitors' text reports, written line by line while data streams in.

Every micro-batch adds its lines to its hosts' report folders. A replayed
micro-batch overwrites its own part, so each line and each header stand once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tracelake.catalog import ALERT_REPORT_HEADER, CONNECTION_REPORT_HEADER
from tracelake.functions.text import connection_line
from tracelake.operators import reports
from tracelake.session import fresh_dir
from tracelake.sinks.batches import BatchTable
from tracelake.sinks.files import add_report_part
from tracelake.sources.captures import table_path
from tracelake.sources.messages import message_port, valid_connections
from tracelake.streaming.bursts import follow_floods, stream_burst_alerts_to
from tracelake.streaming.common import late_row_counts, read_stream, run
from tracelake.streaming.connections import stream_connections_to

ALERT_LINES = T.StructType().add("host", "string").add("seq", "long").add("line", "string")
CONNECTION_LINES = T.StructType().add("host", "string").add("ts", "double").add("line", "string")


class GrowingReport:
    """Report lines as a table and as a text report for each host."""

    def __init__(self, out_dir: str, schema: T.StructType, order: str, header: str):
        self.lines = BatchTable(f"{out_dir}/lines", schema)
        self.path, self.order, self.header = f"{out_dir}/report", order, header

    def add(self, lines: DataFrame, batch_id: int) -> None:
        """Add the lines of a batch, in place of those it had before."""
        self.lines.write(lines, batch_id)
        add_report_part(self.lines.read_batch(lines.sparkSession, batch_id), self.path, self.order, self.header, batch_id)


def stream_alert_report(spark: SparkSession, root: str, out_dir: str | None = None, source: str | None = None,
                        trigger: dict | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Flood alerts as report lines while packets arrive, stamped with the packet's time.

    Reports grow under ``<out_dir>/report/host=<name>``; returns all lines so far.
    """
    out_dir = out_dir or fresh_dir(spark, "stream_alert_report")
    report = GrowingReport(out_dir, ALERT_LINES, "seq", ALERT_REPORT_HEADER)
    packets = read_stream(spark, source or table_path(root, "packets"), "packets", max_files_per_trigger)
    follow_floods(packets, out_dir, lambda found, batch_id: report.add(reports.alert_report(found.alerts, "ts_ns"), batch_id), trigger=trigger)
    return report.lines.read(spark)


def stream_connection_report(spark: SparkSession, root: str, out_dir: str | None = None, source: str | None = None,
                             trigger: dict | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Connections as fixed-width report lines while trace-pipe messages arrive.

    The port is written as the message has it. Reports grow under
    ``<out_dir>/report/host=<name>``; returns all lines so far.
    """
    out_dir = out_dir or fresh_dir(spark, "stream_connection_report")
    report = GrowingReport(out_dir, CONNECTION_LINES, "ts", CONNECTION_REPORT_HEADER)
    messages = read_stream(spark, source or table_path(root, "trace_messages"), "trace_messages", max_files_per_trigger)

    def add(batch: DataFrame, batch_id: int) -> None:
        made = valid_connections(batch, message_port().alias("port"))
        line = connection_line(*(F.col(c) for c in ("pid", "comm", "saddr", "daddr", "port")))
        report.add(made.select("host", "ts", line.alias("line")), batch_id)

    run(messages.writeStream.foreachBatch(add), f"{out_dir}/checkpoint", trigger)
    return report.lines.read(spark)


def stream_late_rows(spark: SparkSession, root: str, out_dir: str | None = None, packets: str | None = None,
                     calls: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Rows that came too late for the flood and connection streams, per job and host or thread."""
    out_dir = out_dir or fresh_dir(spark, "stream_late_rows")
    floods = stream_burst_alerts_to(spark, packets or table_path(root, "packets"), f"{out_dir}/floods", max_files_per_trigger=max_files_per_trigger)
    pairs = stream_connections_to(spark, calls or table_path(root, "connect_calls"), f"{out_dir}/calls", max_files_per_trigger=max_files_per_trigger)
    return late_row_counts((floods.late, spark), (pairs.late, spark))
