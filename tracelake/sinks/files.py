"""Writing tables, per-host text logs and reports.

Text outputs are one folder per host (``host=<name>``), the layout that
``tracelake.sources.trace_log.read_trace_logs`` reads back. Lines are
range-partitioned by host and order, so a host with many lines is
written by several tasks; its part files, in name order, hold its lines
in order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tracelake.catalog import ALERT_REPORT_HEADER, CONNECTION_REPORT_HEADER
from tracelake.functions.text import alert_line, ns_time_text
from tracelake.operators.reports import connection_report, trace_log_lines
from tracelake.session import fresh_dir


def write_table(df: DataFrame, path: str) -> None:
    """Write a parquet table to a new folder; an existing one is an error."""
    df.write.parquet(path)


def stored_bytes(spark: SparkSession, path: str) -> int:
    """Bytes of the files under ``path``, from the file system's listing (no job)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return int(fs.getContentSummary(p).getLength())


def read_back(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """Read a parquet table written by ``write_table``."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def stored(df: DataFrame, purpose: str) -> tuple[str, DataFrame]:
    """``df`` written to a new folder under the shared root and read back, with the folder.

    Every later use sees the same rows, and a lost executor costs no recomputation of what came before.
    """
    path = fresh_dir(df.sparkSession, purpose)
    write_table(df, path)
    return path, read_back(df.sparkSession, path, df.schema)


def write_host_text(lines: DataFrame, path: str, order: list[Column | str],
                    header: str | None = None) -> None:
    """Write ``lines`` (host, line) as one text folder per host in a new folder.

    Lines are written in ``order`` within each host; with ``header`` each
    host's text starts with that line.
    """
    keyed = lines.select("host", "line", F.lit(1).alias("_part"),
                         *[F.col(c) if isinstance(c, str) else c for c in order])
    order_names = keyed.columns[3:]
    if header is not None:
        heads = (lines.select("host").distinct()
                 .select("host", F.lit(header).alias("line"), F.lit(0).alias("_part"),
                         *[F.lit(None).cast(keyed.schema[c].dataType).alias(c)
                           for c in order_names]))
        keyed = keyed.unionByName(heads)
    sort_cols = ["host", "_part", *order_names]
    (keyed.repartitionByRange(*sort_cols)
     .sortWithinPartitions(*sort_cols)
     .select("host", F.col("line").alias("value"))
     .write.option("lineSep", "\n").partitionBy("host").text(path))


def add_report_part(lines: DataFrame, path: str, order: str, header: str, number: int) -> None:
    """Add ``lines`` (host, line) to their hosts' reports as part ``number`` (from 0).

    A report is a folder ``host=<name>`` whose parts, in name order, start with
    the header. Writing a part again replaces it.
    """
    part = lambda n: F.lit(f"{n:012d}").alias("part")
    heads = lines.select("host").distinct().select("host", part(0), F.lit(header).alias("line"), F.lit(None).alias("_order"))
    rows = lines.select("host", part(number + 1), "line", F.col(order).alias("_order"))
    keys = ["host", "part", "_order"]
    (rows.unionByName(heads).repartitionByRange(*keys).sortWithinPartitions(*keys)
     .select("host", "part", F.col("line").alias("value"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").option("lineSep", "\n").partitionBy("host", "part").text(path))


def write_trace_log(events: DataFrame, path: str) -> None:
    """One text log per host, lines in (ts_ns, seq) order, no header."""
    write_host_text(trace_log_lines(events), path, order=["ts_ns", "seq"])


def write_connection_report(connections: DataFrame, path: str) -> None:
    """One report per host: the header line, then its connections by seq."""
    write_host_text(connection_report(connections), path, order=["seq"],
                    header=CONNECTION_REPORT_HEADER)


def write_alert_report(alerts: DataFrame, path: str) -> None:
    """One report per host: the header, then its alert lines in time order."""
    lines = alerts.select("host", "seq", "ts_ns",
                          alert_line(ns_time_text("ts_ns"), F.col("n_packets")).alias("line"))
    write_host_text(lines, path, order=["ts_ns", "seq"], header=ALERT_REPORT_HEADER)
