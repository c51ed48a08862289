"""Reading the activity tracer's stored text logs.

An event line is ``TS|PROBE|PID|COMM``: the time as decimal digits, the
full probe name, the process id (optionally negative) and the rest of
the line as the process name, which may itself contain ``|`` or be
empty. Logs also hold the tracer's start-up line, stderr text, blank
lines and a line cut off when the tracer stopped; those are set aside.
One trailing carriage return is removed from every line first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tracelake.schemas import TRACE_LOG

_DIGITS = r"\A[0-9]+\z"
_SIGNED = r"\A-?[0-9]+\z"
_BLANK = r"\A\s*\z"


def strip_cr(value: Column) -> Column:
    """The line without one trailing carriage return."""
    return F.regexp_replace(value, "\r\\z", "")


def _fields(line: Column) -> Column:
    return F.split(line, r"\|", 4)


def _parsed(lines: DataFrame) -> DataFrame:
    if "_is_event" in lines.columns:
        return lines
    line = strip_cr(F.col("value"))
    f = _fields(line)
    ts_txt, probe, pid_txt, comm = (F.get(f, i) for i in range(4))
    ts_ns = F.when(ts_txt.rlike(_DIGITS), ts_txt.try_cast("long"))
    pid = F.when(pid_txt.rlike(_SIGNED), pid_txt.try_cast("long"))
    is_event = F.coalesce(
        (F.size(f) == 4) & ts_ns.isNotNull() & pid.isNotNull() & (F.length(probe) > 0),
        F.lit(False))
    return lines.select("host", "value", line.alias("_line"), is_event.alias("_is_event"),
                        ts_ns.alias("ts_ns"), probe.alias("probe"), pid.alias("pid"),
                        comm.alias("comm"))


def parsed_once(lines: DataFrame) -> DataFrame:
    """Log lines (host, value) with their fields, to persist for both ``parse_trace_log`` and ``non_event_lines``.

    Spark takes a line apart again for every condition of a filter on its fields;
    a filter on persisted rows only reads them. Events are kept without their text.
    """
    text = F.when(~F.col("_is_event"), F.col("value")).alias("value")
    return _parsed(lines).select("host", text, "_is_event", "ts_ns", "probe", "pid", "comm")


def parse_trace_log(lines: DataFrame) -> DataFrame:
    """Typed events (host, ts_ns, probe, pid, comm) from log lines (host, value)."""
    return _parsed(lines).filter("_is_event").select("host", "ts_ns", "probe", "pid", "comm")


def classify_log_lines(lines: DataFrame) -> DataFrame:
    """Each line with ``kind``: event, blank (empty or white space) or other."""
    p = _parsed(lines)
    kind = (F.when(F.col("_is_event"), F.lit("event"))
            .when(F.col("_line").rlike(_BLANK), F.lit("blank"))
            .otherwise(F.lit("other")))
    return p.select("host", "value", kind.alias("kind"))


def non_event_lines(lines: DataFrame) -> DataFrame:
    """Lines that are not events (host, value), for quarantine."""
    return _parsed(lines).filter(~F.col("_is_event")).select("host", "value")


def read_trace_logs(spark: SparkSession, path: str, streaming: bool = False) -> DataFrame:
    """Read log folders ``<path>/host=<name>/`` as (host, value) lines.

    Lines end at ``\\n`` only, so a carriage return before it stays in the
    line and is removed by the parser.
    """
    reader = spark.readStream if streaming else spark.read
    df = reader.schema(TRACE_LOG).option("lineSep", "\n").text(path)
    return df.select("host", "value")
