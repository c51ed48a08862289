"""The monitors' text outputs as DataFrames of lines.

* trace log: ``TS|PROBE|PID|COMM`` per event, a null name written empty;
* connection report: PID, COMM, SADDR, DADDR, DPORT in minimum widths
  6, 12, 16, 16 and 4, only the name cut (to 12 characters);
* alert report: the time in 26 characters, a fixed message, the count.

Formatting runs last, on the rows that are reported.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracelake.functions.text import alert_line, connection_line, ns_time_text, time_text


def trace_log_lines(events: DataFrame) -> DataFrame:
    """(host, ts_ns, seq, line) with line ``TS|PROBE|PID|COMM``."""
    line = F.concat_ws("|", F.col("ts_ns").cast("string"), F.col("probe"),
                       F.col("pid").cast("string"), F.coalesce(F.col("comm"), F.lit("")))
    return events.select("host", "ts_ns", "seq", line.alias("line"))


def connection_report(connections: DataFrame) -> DataFrame:
    """(host, seq, line): the fixed-width report line of each connection."""
    return connections.select("host", "seq", connection_line(
        F.col("pid"), F.col("comm"), F.col("saddr"), F.col("daddr"), F.col("dport")).alias("line"))


def alert_report(alerts: DataFrame, time_col: str | None = None) -> DataFrame:
    """(host, seq, line) for each alert.

    With ``time_col`` (a nanosecond column such as ``ts_ns``) the line
    shows that time; without it, the time at which the line is produced,
    as a live detector prints it.
    """
    if time_col is None:
        txt = time_text(F.current_timestamp().cast("timestamp_ntz"))
    else:
        txt = ns_time_text(time_col)
    return alerts.select("host", "seq", alert_line(txt, F.col("n_packets")).alias("line"))
