"""Readers for recorded telemetry: tables, text logs and messages."""

from tracelake.sources.captures import (
    drop_null_keys, read_table, scan_captures, stream_path, table_path,
)
