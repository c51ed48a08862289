"""The connection log as streams.

``stream_connections`` keeps each thread's last call between micro-batches and
restarts (``tracelake.streaming.carried.pair_step``), so a return in a later
batch still pairs with its entry. The same micro-batches also write every
pair, failures included (``stream_pair_calls``). ``stream_message_connections``
is stateless: each trace-pipe message is validated and decoded alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tracelake.operators.connections import THREAD, decode_endpoints, successful_connects
from tracelake.session import fresh_dir
from tracelake.sinks.batches import BatchTable, KeyedTable
from tracelake.sources.captures import table_path
from tracelake.sources.messages import parse_connect_messages
from tracelake.streaming.carried import THREAD_STATE, PairStep, continued, pair_step
from tracelake.streaming.common import LATE_ROWS, read_stream, run

CONNECTIONS = T.StructType([
    T.StructField("host", T.StringType()), T.StructField("seq", T.LongType()),
    T.StructField("pid", T.LongType()), T.StructField("comm", T.StringType()),
    T.StructField("saddr", T.StringType()), T.StructField("daddr", T.StringType()),
    T.StructField("dport", T.IntegerType()),
])

PAIRS = T.StructType([
    T.StructField("host", T.StringType()), T.StructField("seq", T.LongType()),
    T.StructField("ts_ns", T.LongType()), T.StructField("tid", T.LongType()),
    T.StructField("comm", T.StringType()), T.StructField("ret", T.IntegerType()),
    T.StructField("saddr_raw", T.LongType()), T.StructField("daddr_raw", T.LongType()),
    T.StructField("dport_raw", T.IntegerType()), T.StructField("sock_id", T.LongType()),
    T.StructField("entry_seq", T.LongType()),
])

MESSAGE_CONNECTIONS = T.StructType([
    T.StructField("host", T.StringType()), T.StructField("ts", T.DoubleType()),
    T.StructField("pid", T.LongType()), T.StructField("comm", T.StringType()),
    T.StructField("saddr", T.StringType()), T.StructField("daddr", T.StringType()),
    T.StructField("dport", T.IntegerType()),
])


class ConnectionTables:
    """Output folders of the streaming connection log."""

    def __init__(self, out_dir: str):
        self.connections = BatchTable(f"{out_dir}/connections", CONNECTIONS)
        self.pairs = BatchTable(f"{out_dir}/pairs", PAIRS)
        self.late = BatchTable(f"{out_dir}/late_rows", LATE_ROWS)


def stream_connections_to(spark: SparkSession, source: str, out_dir: str,
                          trigger: dict | None = None,
                          max_files_per_trigger: int | None = None) -> ConnectionTables:
    """Run the streaming connection log from ``source`` (call files) into ``out_dir``."""
    tables = ConnectionTables(out_dir)

    def handle(found: PairStep, batch_id: int) -> None:
        tables.pairs.write(found.pairs, batch_id)
        tables.connections.write(decode_endpoints(successful_connects(found.pairs)), batch_id)
        tables.late.write(found.late.select(F.lit("stream_connections").alias("job"), "host", "tid", "n_late"), batch_id)

    calls = read_stream(spark, source, "connect_calls", max_files_per_trigger)
    deliver = continued(KeyedTable(f"{out_dir}/state", THREAD_STATE, THREAD), pair_step, handle)
    run(calls.writeStream.foreachBatch(deliver), f"{out_dir}/checkpoint", trigger)
    return tables


def stream_connections(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Continuous connection log over ``connect_calls``; returns the connections."""
    out_dir = out_dir or fresh_dir(spark, "stream_connections")
    tables = stream_connections_to(spark, table_path(root, "connect_calls"), out_dir)
    return tables.connections.read(spark)


def stream_pair_calls(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Continuous call pairing over ``connect_calls``, failures included.

    Failed connects are paired as they happen, so they can be alerted on
    without waiting for a batch run; returns the pairs delivered.
    """
    out_dir = out_dir or fresh_dir(spark, "stream_pair_calls")
    tables = stream_connections_to(spark, table_path(root, "connect_calls"), out_dir)
    return tables.pairs.read(spark)


def stream_message_connections(spark: SparkSession, root: str, out_dir: str | None = None,
                               source: str | None = None, trigger: dict | None = None,
                               max_files_per_trigger: int | None = None) -> DataFrame:
    """Connections decoded from a trace-pipe message stream, appended to a table.

    The parquet file sink commits each micro-batch through its own log,
    so a restart neither loses nor repeats rows.
    """
    out_dir = out_dir or fresh_dir(spark, "stream_message_connections")
    source = source or table_path(root, "trace_messages")
    msgs = read_stream(spark, source, "trace_messages", max_files_per_trigger)
    out = parse_connect_messages(msgs.filter(F.col("msg").isNotNull()))
    run(out.writeStream.format("parquet").option("path", f"{out_dir}/connections"),
        f"{out_dir}/checkpoint", trigger)
    return spark.read.schema(MESSAGE_CONNECTIONS).parquet(f"{out_dir}/connections")
