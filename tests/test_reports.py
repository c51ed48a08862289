"""Fixed-width text of the connection and alert reports."""

import os
import tempfile

from pyspark.sql import functions as F

from tracelake.catalog import ALERT_REPORT_HEADER, CONNECTION_REPORT_HEADER
from tracelake.functions.text import connection_line
from tracelake.operators.reports import alert_report
from tracelake.sinks.files import write_alert_report, write_connection_report
from tracelake.schemas import ALERTS

CONS = "host string, seq long, pid long, comm string, saddr string, daddr string, dport int"


def test_headers():
    assert CONNECTION_REPORT_HEADER == "PID    COMM         SADDR            DADDR            DPORT"
    assert ALERT_REPORT_HEADER == "TIME(s)                    MESSAGE   "


def test_connection_lines(spark):
    df = spark.createDataFrame([
        ("h", 1, 42, "nc", "127.0.0.1", "192.168.1.1", 80),
        ("h", 2, 1234567, "long-named-task", "10.0.0.0", "255.255.255.255", 65535),
        ("h", 3, 7, None, None, None, None)], CONS)
    line = connection_line(F.col("pid"), F.col("comm"), F.col("saddr"), F.col("daddr"),
                           F.col("dport"))
    got = [r["l"] for r in df.orderBy("seq").select(line.alias("l")).collect()]
    assert got == [
        "42     nc           127.0.0.1        192.168.1.1      80  ",
        "1234567 long-named-t 10.0.0.0         255.255.255.255  65535",
        "7                                                         ",
    ]


def test_alert_lines(spark):
    base = 1704067200 * 10**9
    df = spark.createDataFrame([("h", 1, base + 500_000_000, 1001),
                                ("h", 2, base + 10**9, 1002),
                                ("h", 3, 500_000_999, 7)], ALERTS)
    got = [r["line"] for r in alert_report(df, "ts_ns").orderBy("seq").collect()]
    assert got == [
        "2024-01-01 00:00:00.500000 DDOS Attack => nb of packets up to now :  1001",
        "2024-01-01 00:00:01        DDOS Attack => nb of packets up to now :  1002",
        "1970-01-01 00:00:00.500000 DDOS Attack => nb of packets up to now :  7",
    ]


def test_alert_lines_ignore_session_time_zone(spark):
    df = spark.createDataFrame([("h", 1, 500_000_000, 1001)], ALERTS)
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        line = alert_report(df, "ts_ns").first()["line"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert line.startswith("1970-01-01 00:00:00.500000 ")


def test_reports_start_with_header(spark):
    out = tempfile.mkdtemp(prefix="report-")
    cons = spark.createDataFrame([("h", 2, 42, "nc", "1.1.1.1", "2.2.2.2", 80),
                                  ("h", 1, 43, "nc", "1.1.1.1", "2.2.2.2", 443)], CONS)
    write_connection_report(cons, os.path.join(out, "c"))
    lines = [r["value"] for r in spark.read.text(os.path.join(out, "c", "host=h")).collect()]
    assert lines[0] == CONNECTION_REPORT_HEADER and lines[1].startswith("43 ")
    alerts = spark.createDataFrame([("g", 5, 10**9, 1001)], ALERTS)
    write_alert_report(alerts, os.path.join(out, "a"))
    lines = [r["value"] for r in spark.read.text(os.path.join(out, "a", "host=g")).collect()]
    assert lines == [ALERT_REPORT_HEADER,
                     "1970-01-01 00:00:01        DDOS Attack => nb of packets up to now :  1001"]
