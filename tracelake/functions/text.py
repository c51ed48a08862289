"""Fixed text formats of the monitors' output lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tracelake.catalog import ALERT_MESSAGE


def ns_time_text(ts_ns: str) -> Column:
    """The instant ``ts_ns`` nanoseconds after 1970-01-01 00:00:00, as text.

    Cut to microseconds and written ``yyyy-MM-dd HH:mm:ss.ffffff``, or
    ``yyyy-MM-dd HH:mm:ss`` when the microseconds are zero. The value is
    a timestamp without time zone, so the session time zone never applies.
    """
    micros = F.expr(f"`{ts_ns}` div 1000")
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return time_text(F.timestamp_add("MICROSECOND", micros, epoch))


def time_text(ts: Column) -> Column:
    """Text of a timestamp, with the six-digit fraction only when non-zero."""
    whole = F.date_format(ts, "yyyy-MM-dd HH:mm:ss")
    frac = F.date_format(ts, "yyyy-MM-dd HH:mm:ss.SSSSSS")
    return F.when(F.date_format(ts, "SSSSSS") == "000000", whole).otherwise(frac)


def alert_line(time_txt: Column, n_packets: Column) -> Column:
    """An alert line: the time left-aligned in 26, the message, the count."""
    return F.format_string("%-26s %s %d", time_txt, F.lit(ALERT_MESSAGE), n_packets)


def connection_line(pid: Column, comm: Column, saddr: Column, daddr: Column,
                    dport: Column) -> Column:
    """A connection report line with minimum widths 6, 12, 16, 16 and 4.

    Only the name is cut, to 12 characters; longer values of the other
    fields are written in full. Nulls are written as empty text.
    """
    name = F.rpad(F.substring(F.coalesce(comm, F.lit("")), 1, 12), 12, " ")
    return F.format_string(
        "%-6s %s %-16s %-16s %-4s",
        F.coalesce(pid.cast("string"), F.lit("")), name,
        F.coalesce(saddr, F.lit("")), F.coalesce(daddr, F.lit("")),
        F.coalesce(dport.cast("string"), F.lit("")))
