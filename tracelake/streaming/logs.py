"""Parsing activity-trace text logs as they grow."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tracelake.schemas import LOG_EVENTS
from tracelake.session import fresh_dir
from tracelake.sinks.batches import BatchTable
from tracelake.sources import trace_log as tl
from tracelake.sources.growing import follow_logs
from tracelake.streaming.common import run

QUARANTINE = T.StructType([T.StructField("host", T.StringType()),
                           T.StructField("value", T.StringType())])


class LogTables:
    def __init__(self, out_dir: str):
        self.events = BatchTable(f"{out_dir}/events", LOG_EVENTS)
        self.quarantine = BatchTable(f"{out_dir}/quarantine", QUARANTINE)
        self.checkpoint = f"{out_dir}/checkpoint"


def stream_trace_log_to(spark: SparkSession, logs_dir: str, out_dir: str,
                        trigger: dict | None = None, stopped: bool = False) -> LogTables:
    """Parse new lines of the log folders ``<logs_dir>/host=<name>/`` as they arrive.

    Event lines go to ``<out_dir>/events``, all other lines with their
    host to ``<out_dir>/quarantine``; both are written per micro-batch,
    so a replayed batch replaces only its own output.

    Recorders may go on writing to a file that was read; its new lines are
    parsed once, also after a restart. A line waits for its newline, unless the
    recorders have ``stopped``: then a log's cut-off last line is taken too.
    """
    tables = LogTables(out_dir)

    def deliver(batch: DataFrame, batch_id: int):
        if tables.events.committed(batch.sparkSession, batch_id):
            return
        batch = tl.parsed_once(batch).persist()
        tables.quarantine.write(tl.non_event_lines(batch), batch_id)
        tables.events.write(tl.parse_trace_log(batch), batch_id)
        batch.unpersist()

    run(follow_logs(spark, logs_dir, stopped).writeStream.foreachBatch(deliver), tables.checkpoint, trigger)
    return tables


def stream_trace_log_ingest(spark: SparkSession, root: str, out_dir: str | None = None, stopped: bool = False) -> DataFrame:
    """Events of the log folders ``<root>/host=<name>/``, new lines parsed as they arrive; returns all so far."""
    out_dir = out_dir or fresh_dir(spark, "stream_trace_log_ingest")
    return stream_trace_log_to(spark, root, out_dir, stopped=stopped).events.read(spark)
