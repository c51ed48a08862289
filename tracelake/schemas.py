"""Fixed schemas of the recorded telemetry tables.

Every reader applies these schemas explicitly, in batch and in
streaming, so nothing is inferred from the data.
"""

from pyspark.sql import types as T

PACKETS = T.StructType([
    T.StructField("host", T.StringType()),
    T.StructField("seq", T.LongType()),
    T.StructField("ts_ns", T.LongType()),
])

# Packets of the recorder that also stores the sender.
IP_PACKETS = T.StructType([*PACKETS.fields, T.StructField("saddr_raw", T.LongType())])

# One capture of one boot: its moment, and the host's own detector settings.
CAPTURES = T.StructType([
    T.StructField("host", T.StringType()),
    T.StructField("boot_unix_ns", T.LongType()),
    T.StructField("max_packets", T.LongType()),
    T.StructField("gap_ns", T.LongType()),
])

TRACE_EVENTS = T.StructType([
    T.StructField("host", T.StringType()),
    T.StructField("seq", T.LongType()),
    T.StructField("ts_ns", T.LongType()),
    T.StructField("probe", T.StringType()),
    T.StructField("pid", T.LongType()),
    T.StructField("comm", T.StringType()),
])

CONNECT_CALLS = T.StructType([
    T.StructField("host", T.StringType()),
    T.StructField("seq", T.LongType()),
    T.StructField("ts_ns", T.LongType()),
    T.StructField("tid", T.LongType()),
    T.StructField("comm", T.StringType()),
    T.StructField("phase", T.StringType()),
    T.StructField("sock_id", T.LongType()),
    T.StructField("ret", T.IntegerType()),
    T.StructField("saddr_raw", T.LongType()),
    T.StructField("daddr_raw", T.LongType()),
    T.StructField("dport_raw", T.IntegerType()),
])

TRACE_MESSAGES = T.StructType([
    T.StructField("host", T.StringType()),
    T.StructField("task", T.StringType()),
    T.StructField("pid", T.LongType()),
    T.StructField("cpu", T.IntegerType()),
    T.StructField("flags", T.StringType()),
    T.StructField("ts", T.DoubleType()),
    T.StructField("msg", T.StringType()),
])

TRACE_LOG = T.StructType([
    T.StructField("host", T.StringType()),
    T.StructField("value", T.StringType()),
])

PROBE_CATALOG = T.StructType([
    T.StructField("probe", T.StringType()),
    T.StructField("category", T.StringType()),
])

BY_KIND = {
    "packets": PACKETS,
    "trace_events": TRACE_EVENTS,
    "connect_calls": CONNECT_CALLS,
    "trace_messages": TRACE_MESSAGES,
    "trace_log": TRACE_LOG,
    "probe_catalog": PROBE_CATALOG,
    "ip_packets": IP_PACKETS,
    "captures": CAPTURES,
}

# Columns that identify and order a row; rows missing any are dropped.
KEY_COLUMNS = {
    "packets": ("host", "seq", "ts_ns"),
    "trace_events": ("host", "seq", "ts_ns"),
    "connect_calls": ("host", "seq", "ts_ns"),
    "trace_messages": ("host",),
    "trace_log": ("host",),
    "probe_catalog": ("probe",),
    "ip_packets": ("host", "seq", "ts_ns"),
    "captures": ("host",),
}

# Parsed trace-log events and decoded connections.
LOG_EVENTS = T.StructType([
    T.StructField("host", T.StringType()),
    T.StructField("ts_ns", T.LongType()),
    T.StructField("probe", T.StringType()),
    T.StructField("pid", T.LongType()),
    T.StructField("comm", T.StringType()),
])

ALERTS = T.StructType([
    T.StructField("host", T.StringType()),
    T.StructField("seq", T.LongType()),
    T.StructField("ts_ns", T.LongType()),
    T.StructField("n_packets", T.LongType()),
])
