"""Physical plans keep the properties the library relies on at scale.

Scans read only the columns a query uses with its filters pushed into the
parquet reader. When a key is split, the small table of bucket bounds is
broadcast rather than shuffled against the rows, raw rows are never
shuffled by key alone (which would put a hot key in one task), and the
recorded table is read twice in all. When no
key is split, the rows are scanned and shuffled once, with no join.
"""

import re

import pytest

from tracelake.plans import activity, connect, flood


@pytest.fixture
def split_keys(monkeypatch):
    """Buckets small enough that every host and busy thread is split; gives the plans of all tables stored on the way."""
    from tracelake.operators import ordered
    from tracelake.sinks import files
    monkeypatch.setattr(ordered, "ROWS_PER_BUCKET", 50)
    plans, write = [], files.write_table
    monkeypatch.setattr(files, "write_table", lambda df, path: (plans.append(plan_lines(df)), write(df, path)))
    return plans


def plan_lines(df):
    return df._jdf.queryExecution().executedPlan().toString().split("\n")


def depth(line):
    """Column where the node's name starts in the plan text."""
    m = re.search(r"[A-Za-z]", line)
    return m.start() if m else len(line)


def nearest_exchange_or_join(lines, i):
    """The closest ancestor of line ``i`` that moves or joins rows."""
    d = depth(lines[i])
    for j in range(i - 1, -1, -1):
        if depth(lines[j]) < d:
            if "Exchange" in lines[j] or "Join" in lines[j]:
                return lines[j]
            d = depth(lines[j])
    return ""


def scans_of(lines, table):
    return [ln for ln in lines if "FileScan parquet" in ln and f"/{table}.parquet" in ln]


def test_activity_filters_reach_the_scan(spark, sf001):
    scans = scans_of(plan_lines(activity.activity_trace(spark, sf001)), "trace_events")
    assert scans
    for ln in scans:
        assert "PushedFilters: [IsNotNull(host), IsNotNull(seq), IsNotNull(ts_ns), In(probe," in ln


def test_packet_scans_read_three_columns(spark, sf001):
    scans = scans_of(plan_lines(flood.burst_counter(spark, sf001)), "packets")
    assert scans
    for ln in scans:
        assert "ReadSchema: struct<host:string,seq:bigint,ts_ns:bigint>" in ln


def test_split_rows_stay_in_place_to_meet_their_summary(spark, sf001, split_keys):
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(threshold)
    spark.conf.set(threshold, "-1")  # as for rows of a large table
    try:
        lines = plan_lines(flood.burst_counter(spark, sf001))
    finally:
        spark.conf.set(threshold, before)
    rows = [i for i, ln in enumerate(lines) if "FileScan parquet" in ln and "bucketed_rows-" in ln]
    assert rows
    for i in rows:
        assert "BroadcastHashJoin" in nearest_exchange_or_join(lines, i)


def test_unsplit_rows_are_scanned_once_without_join(spark, sf001):
    for df, table in ((flood.burst_counter(spark, sf001), "packets"),
                      (connect.pair_calls(spark, sf001), "connect_calls")):
        lines = plan_lines(df)
        assert len(scans_of(lines, table)) == 1
        assert not any("Join" in ln for ln in lines)
