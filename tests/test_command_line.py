"""Queries run from the command line, with their settings."""

import pytest

from tracelake.__main__ import available, chosen_settings, main


def test_settings_take_the_type_of_their_default():
    queries = available()
    assert chosen_settings(queries["flood_detection_job"], ["max_packets=50", "gap_ns=7"]) == {"max_packets": 50, "gap_ns": 7}
    assert chosen_settings(queries["select_probes"], ["categories=file,network"]) == {"categories": ("file", "network")}
    with pytest.raises(ValueError, match="max_packets"):
        chosen_settings(queries["flood_detection_job"], ["threshold=5"])


def test_a_lower_threshold_finds_more(spark, sf001, tmp_path):
    for limit in (20, 200):
        main(["burst_alerts", sf001, str(tmp_path / str(limit)), "--set", f"max_packets={limit}"])
    few, many = (spark.read.parquet(str(tmp_path / n)).count() for n in ("200", "20"))
    assert many > few > 0


def test_results_are_never_overwritten(spark, sf001, tmp_path):
    (tmp_path / "kept").mkdir()
    with pytest.raises(SystemExit):
        main(["monitor_noise", sf001, str(tmp_path / "kept")])
    assert (tmp_path / "kept").exists()


def test_streams_over_growing_folders_are_listed():
    assert {"incremental_flood_detection", "stream_trace_log_ingest", "stream_late_rows"} <= set(available())
    assert not {"stream_burst_alerts_to", "stream_trace_log_to"} & set(available())
