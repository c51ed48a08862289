"""Activity trace: probe catalog, process exclusion, logs and coverage."""

import os
import tempfile

from pyspark.sql import functions as F

from tracelake.catalog import PROBE_CATALOG_ROWS, probe_catalog_df
from tracelake.operators import activity as act
from tracelake.sinks.files import write_trace_log
from tracelake.schemas import TRACE_EVENTS, TRACE_LOG
from tracelake.sources import trace_log as tl

LOG = [
    "some diagnostic on stderr",
    "100|tracepoint:syscalls:sys_enter_openat|41|touch",
    "100|tracepoint:syscalls:sys_enter_openat|41|touch",
    "110|tracepoint:syscalls:sys_enter_write|7|bpftrace",
    "120|tracepoint:syscalls:sys_enter_write|8|ddos.py",
    "130|tracepoint:sched:sched_process_exec|42|a|b",
    "140|tracepoint:syscalls:sys_enter_unlinkat|43|rm",
    "150|tracepoint:power:cpu_frequency|0|swapper/0",
    "160|tracepoint:syscalls:sys_enter_read|44|BPFTRACE",
    "170|tracepoint:syscalls:sys_en",
]


def test_catalog_has_27_probes_in_7_categories():
    assert len(PROBE_CATALOG_ROWS) == 27
    assert len({c for _, c in PROBE_CATALOG_ROWS}) == 7


def test_hand_log_parse_filter_and_coverage(spark):
    lines = spark.createDataFrame([("h0", v) for v in LOG], TRACE_LOG)
    parsed = tl.parse_trace_log(lines)
    assert parsed.count() == 8
    cat = act.ProbeCatalog(probe_catalog_df(spark))
    trace = act.activity_trace(parsed, cat)
    got = sorted((r["ts_ns"], r["comm"]) for r in trace.collect())
    assert got == [(100, "touch"), (100, "touch"), (120, "ddos.py"), (130, "a|b"),
                   (150, "swapper/0"), (160, "BPFTRACE")]
    cov = act.probe_coverage(parsed, cat).collect()
    assert len(cov) == 27
    assert len([r for r in cov if r["n_events"] > 0]) == 5


def test_log_line_rules(spark):
    # Made-up log lines for the test.
    cases = [
        ("5|p|-3|", "event"), ("5|p|3|x\r", "event"), ("5||3|x", "other"),
        ("-5|p|3|x", "other"), ("99999999999999999999|p|3|x", "other"), ("5|p|3", "other"),
        ("", "blank"), ("  \t", "blank"), ("\r", "blank"), ("5|p|x3|c", "other"),
    ]
    lines = spark.createDataFrame([("h", v) for v, _ in cases], TRACE_LOG)
    kinds = {r["value"]: r["kind"] for r in tl.classify_log_lines(lines).collect()}
    assert kinds == {v: k for v, k in cases}
    ev = {r["pid"]: r["comm"] for r in tl.parse_trace_log(lines).collect()}
    assert ev == {-3: "", 3: "x"}


def test_exclusion_is_exact(spark):
    names = ["bpftrace", "tracer.bt", "tcpconnect.py", "dddos.py", "BPFTRACE", "bpftrace ",
             "ddos.py", None, ""]
    rows = [("h", i, i, "tracepoint:power:cpu_frequency", 1, n) for i, n in enumerate(names)]
    kept = act.exclude_processes(spark.createDataFrame(rows, TRACE_EVENTS))
    assert sorted(r["seq"] for r in kept.collect()) == [4, 5, 6, 7, 8]


def test_select_probes_is_exact_and_by_category(spark):
    probes = ["tracepoint:syscalls:sys_enter_connect", "tracepoint:syscalls:sys_enter_mount",
              "tracepoint:syscalls:sys_enter_read", "TRACEPOINT:syscalls:sys_enter_connect",
              "tracepoint:syscalls:sys_enter_connect ", None]
    rows = [("h", i, i, p, 1, "x") for i, p in enumerate(probes)]
    ev = spark.createDataFrame(rows, TRACE_EVENTS)
    cat = act.ProbeCatalog(probe_catalog_df(spark))
    got = act.select_probes(ev, cat, ["network", "security"])
    assert sorted(r["seq"] for r in got.collect()) == [0, 1]
    labels = {r["seq"]: r["category"] for r in act.categorize_events(ev, cat).collect()}
    assert labels == {0: "network", 1: "security", 2: "file_system", 3: None, 4: None, 5: None}


def test_catalog_of_any_size_gives_the_same_columns(spark):
    rows = [("h", 1, 1, "tracepoint:syscalls:sys_enter_read", 1, "x"), ("h", 2, 2, "nope", 1, "x")]
    ev = spark.createDataFrame(rows, TRACE_EVENTS)
    more = spark.range(20_000).select(F.concat(F.lit("kprobe:f"), "id").alias("probe"), F.lit("other").alias("category"))
    cat = act.ProbeCatalog(probe_catalog_df(spark).select("probe", "category").union(more))
    assert act.select_probes(ev, cat).columns == ev.columns
    assert [r["seq"] for r in act.select_probes(ev, cat).collect()] == [1]
    labelled = act.categorize_events(ev, cat)
    assert labelled.columns == [*ev.columns, "category"]
    assert {r["seq"]: r["category"] for r in labelled.collect()} == {1: "file_system", 2: None}


def test_trace_log_round_trip(spark):
    rows = [("h-1", 1, 100, "tracepoint:syscalls:sys_enter_read", 5, "a|b|c"),
            ("h-1", 2, 90, "tracepoint:syscalls:sys_enter_write", -1, "x y"),
            ("h:2", 3, 7, "tracepoint:power:cpu_frequency", 0, "ünï"),
            ("h:2", 4, 8, "tracepoint:power:cpu_frequency", 0, None)]
    ev = spark.createDataFrame(rows, TRACE_EVENTS)
    path = os.path.join(tempfile.mkdtemp(prefix="log-"), "log")
    write_trace_log(ev, path)
    back = tl.parse_trace_log(tl.read_trace_logs(spark, path))
    got = sorted((r["host"], r["ts_ns"], r["probe"], r["pid"], r["comm"]) for r in back.collect())
    want = sorted((h, t, p, pid, c if c is not None else "") for h, _, t, p, pid, c in rows)
    assert got == want
    host_lines = [r["value"] for r in spark.read.text(f"{path}/host=h-1").collect()]
    assert host_lines == ["90|tracepoint:syscalls:sys_enter_write|-1|x y",
                          "100|tracepoint:syscalls:sys_enter_read|5|a|b|c"]


def test_merge_keeps_duplicates(spark):
    a = spark.createDataFrame([("h", 1, "p", 1, "c")], "host string, ts_ns long, probe string, pid long, comm string")
    assert act.merge_event_streams(a, a, a).count() == 3
    assert act.merge_event_streams(a, a).filter(F.col("pid") == 1).count() == 2
