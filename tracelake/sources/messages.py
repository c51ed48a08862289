"""Reading the connect tracer's messages out of a shared trace pipe.

Several tracers write to the same channel. A connect message is exactly
four tokens when split on single spaces (so doubled, leading or trailing
spaces fail), the first exactly ``trace_tcp4connect``, then source and
destination address as 1 to 8 hex digits and the port in decimal.
Tagged messages that fail validation are set aside with a reason instead
of being decoded to wrong values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracelake.catalog import CONNECT_MESSAGE_TAG
from tracelake.functions.net import dotted_quad, hex_value, is_hex_address, is_port_token

REASONS = ("other_tracer", "bad_address", "bad_port", "ok")


def _tokens() -> F.Column:
    return F.split(F.col("msg"), " ")


def is_connect_message(tag: str = CONNECT_MESSAGE_TAG) -> F.Column:
    """Four single-space tokens, the first exactly ``tag``; false for null."""
    t = _tokens()
    return F.coalesce((F.size(t) == 4) & (F.get(t, 0) == tag), F.lit(False))


def filter_messages(messages: DataFrame, tag: str = CONNECT_MESSAGE_TAG) -> DataFrame:
    """Keep the messages of one producer, picked by its tag."""
    return messages.filter(is_connect_message(tag))


def classify_messages(messages: DataFrame, tag: str = CONNECT_MESSAGE_TAG) -> DataFrame:
    """Add ``reason``: other_tracer, bad_address, bad_port or ok."""
    t = _tokens()
    reason = (F.when(~is_connect_message(tag), F.lit("other_tracer"))
              .when(~(is_hex_address(F.get(t, 1)) & is_hex_address(F.get(t, 2))),
                    F.lit("bad_address"))
              .when(~is_port_token(F.get(t, 3)), F.lit("bad_port"))
              .otherwise(F.lit("ok")))
    return messages.withColumn("reason", reason)


def message_port() -> F.Column:
    """The port of a connect message as it is written there."""
    return F.get(_tokens(), 3)


def valid_connections(messages: DataFrame, *extra: F.Column) -> DataFrame:
    """Connections of the messages that pass validation, with further columns computed from the message."""
    ok = classify_messages(messages).filter(F.col("reason") == "ok")
    return decode_messages(ok, *extra)


def decode_messages(valid: DataFrame, *extra: F.Column) -> DataFrame:
    """Connections from validated connect messages; cpu and flags dropped."""
    t = _tokens()
    return valid.select(
        "host", "ts", "pid", F.col("task").alias("comm"),
        dotted_quad(hex_value(F.get(t, 1))).alias("saddr"),
        dotted_quad(hex_value(F.get(t, 2))).alias("daddr"),
        F.get(t, 3).try_cast("int").alias("dport"), *extra)


def parse_connect_messages(messages: DataFrame, tag: str = CONNECT_MESSAGE_TAG) -> DataFrame:
    """Connections from the trace pipe: filter, validate and decode."""
    ok = classify_messages(messages, tag).filter(F.col("reason") == "ok")
    return decode_messages(ok)


def rejected_messages(messages: DataFrame, tag: str = CONNECT_MESSAGE_TAG) -> DataFrame:
    """Tagged messages that failed validation, with their reason."""
    return classify_messages(messages, tag).filter(
        F.col("reason").isin("bad_address", "bad_port"))
