"""Every query that has reference SQL returns exactly what the SQL returns."""

import pytest
from pyspark.sql import functions as F

from frames import assert_same_rows, duckdb_result
from tracelake.plans import activity, attribution, connect, fleet, flood, logs
from tracelake.plans.sql import oracle_queries
from tracelake.streaming.bursts import stream_packet_counts
from tracelake.streaming.reports import stream_alert_report, stream_connection_report

QUERIES = {
    **{n: getattr(flood, n) for n in (
        "flood_detection_job", "scan_captures", "burst_counter", "inter_arrival_gaps", "burst_runs",
        "flood_episodes", "flood_host_summary", "top_flooded_hosts", "packet_rate_per_second",
        "threshold_sweep", "calibrate_alert_threshold", "gap_histogram", "alerts_per_minute",
        "alert_report", "flood_detection_host_settings")},
    **{n: getattr(attribution, n) for n in (
        "flood_attribution_job", "flood_sender_blocklist", "flood_episode_overlap", "flood_campaigns_job")},
    **{n: getattr(activity, n) for n in (
        "activity_trace_job", "write_trace_log", "select_probes", "exclude_processes", "categorize_events",
        "probe_coverage", "category_coverage", "events_per_category",
        "process_activity_profile", "monitor_noise", "uncatalogued_probes", "top_processes",
        "event_rate_per_minute", "distinct_processes", "process_first_seen", "process_prevalence",
        "process_runs", "unusual_process_behaviour")},
    **{n: getattr(logs, n) for n in (
        "trace_log_ingest", "trace_log_quality", "merge_event_streams", "log_reconciliation")},
    **{n: getattr(connect, n) for n in (
        "connection_log_job", "pair_calls", "successful_connects", "connect_latency", "connect_outcomes_per_host",
        "unmatched_returns", "pending_entries", "replaced_entries", "failed_connects_by_code",
        "connections_per_process", "destination_fanout", "first_seen_destinations",
        "top_destinations", "connection_report", "export_connect_messages",
        "connection_log_from_messages", "filter_messages", "message_rejects", "connect_failures_per_minute", "connect_failure_spikes",
        "message_call_reconciliation", "connection_regularity")},
    **{n: getattr(fleet, n) for n in (
        "host_risk_summary", "capture_quality_report", "connections_during_floods", "fleet_timeline_job")},
    "stream_packet_counts": stream_packet_counts,
    "stream_connection_report": stream_connection_report,
}

SQL = oracle_queries()

# Operators that return a job's table without writing it share the job's SQL.
UNWRITTEN = {
    "burst_alerts": (flood.burst_alerts, "flood_detection_job"),
    "activity_trace": (activity.activity_trace, "activity_trace_job"),
    "parse_trace_log": (logs.parse_trace_log, "trace_log_ingest"),
    "decode_endpoints": (connect.decode_endpoints, "connection_log_job"),
    "parse_connect_messages": (connect.parse_connect_messages, "connection_log_from_messages"),
}


def test_every_sql_file_has_a_query():
    assert set(SQL) <= set(QUERIES)


@pytest.mark.parametrize("name", sorted(SQL))
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_query_matches_sql(spark, data_dir, name, scale):
    root = f"{data_dir}/{scale}"
    got = QUERIES[name](spark, root)
    want = duckdb_result(SQL[name], root)
    assert_same_rows(got, want)


# Ordered queries with buckets forced tiny, so busy hosts and threads are
# cut into many buckets; the results must not change.
SPLIT_KEYS = ("burst_counter", "burst_runs", "threshold_sweep", "pair_calls",
              "connect_outcomes_per_host", "replaced_entries", "connections_during_floods",
              "flood_detection_host_settings", "flood_attribution_job", "connection_regularity", "process_runs")


def test_failure_spikes_match_sql_where_they_occur(spark, data_dir):
    # The smaller table sets have too few calls per minute for a spike.
    root = f"{data_dir}/sf0.1"
    want = duckdb_result(SQL["connect_failure_spikes"], root)
    assert len(want) > 0
    assert_same_rows(connect.connect_failure_spikes(spark, root), want)


FLOODS = ("flood_detection_job", "flood_episodes", "top_flooded_hosts", "alerts_per_minute", "alert_report",
          "flood_detection_host_settings", "flood_attribution_job", "flood_sender_blocklist", "flood_episode_overlap",
          "flood_campaigns_job", "fleet_timeline_job")


def test_streamed_alert_report_matches_sql(spark, data_dir, tmp_path):
    root = f"{data_dir}/sf0.1"
    want = duckdb_result(SQL["alert_report"], root)
    assert len(want) > 0
    for _ in range(2):  # the second run resumes and finds nothing new
        assert_same_rows(stream_alert_report(spark, root, str(tmp_path)), want)
    written = spark.read.text(f"{tmp_path}/report").groupBy("host", F.col("part") == 0).count().collect()
    assert sum(r["count"] for r in written if not r[1]) == len(want)
    assert {r["count"] for r in written if r[1]} == {1} and len(written) == 2 * want["host"].nunique()
