"""Connect-call pairing and endpoint decoding.

Each thread has one slot: a connect entry fills it (replacing any earlier
entry), a return empties it. So a return is paired exactly when the
thread's immediately preceding row is an entry; a failed return still
consumes its entry. Rows are ordered per (host, tid) by ``(ts_ns, seq)``
through ``tracelake.operators.ordered.with_neighbours``, which keeps a
busy thread spread over tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracelake.catalog import CONNECT_MESSAGE_TAG
from tracelake.functions.net import dotted_quad, hex_text, host_order_port
from tracelake.operators.ordered import AUTO, with_neighbours

THREAD = ("host", "tid")
PHASES = ("entry", "return")
# Calls of a thread are split into time buckets sized per thread (see ordered).
CALL_BUCKET_NS = AUTO


def known_phases(calls: DataFrame) -> DataFrame:
    """Keep rows whose phase is exactly ``entry`` or ``return``."""
    return calls.filter(F.col("phase").isin(*PHASES))


def thread_sequence(calls: DataFrame, following: bool = False,
                    bucket_ns=CALL_BUCKET_NS) -> DataFrame:
    """Distinct calls with ``prev`` (and ``next``) rows of their thread.

    The neighbour structs carry ``ts_ns, seq, phase, sock_id``.
    """
    return with_neighbours(known_phases(calls), THREAD, ("phase", "sock_id"),
                           bucket_ns, previous=True, following=following)


def call_results(calls: DataFrame, following: bool = False) -> DataFrame:
    """``thread_sequence`` with only the columns that tell how calls ended, so no others are read or shuffled."""
    slim = known_phases(calls).select("host", "tid", "seq", "ts_ns", "phase", "ret")
    return with_neighbours(slim, THREAD, ("phase",), previous=True, following=following)


def _is_paired() -> F.Column:
    return (F.col("phase") == "return") & F.coalesce(F.col("prev.phase") == "entry",
                                                      F.lit(False))


def pair_calls(calls: DataFrame, bucket_ns=CALL_BUCKET_NS) -> DataFrame:
    """One row per return whose thread's preceding row is an entry, any ret."""
    seqd = thread_sequence(calls, bucket_ns=bucket_ns)
    return pairs_of(seqd)


def pairs_of(seqd: DataFrame) -> DataFrame:
    """Paired returns from ``thread_sequence`` output."""
    return seqd.filter(_is_paired()).select(
        "host", "seq", "ts_ns", "tid", "comm", "ret", "saddr_raw", "daddr_raw",
        "dport_raw", F.col("prev.sock_id").alias("sock_id"),
        F.col("prev.seq").alias("entry_seq"), F.col("prev.ts_ns").alias("entry_ts_ns"))


def successful_connects(pairs: DataFrame) -> DataFrame:
    """Pairs whose return code is 0: the SYN was sent."""
    return pairs.filter(F.col("ret") == 0)


def decode_endpoints(pairs: DataFrame) -> DataFrame:
    """Connections from paired calls: dotted addresses and host-order port."""
    return pairs.select(
        "host", "seq", F.col("tid").alias("pid"), "comm",
        dotted_quad(F.col("saddr_raw")).alias("saddr"),
        dotted_quad(F.col("daddr_raw")).alias("daddr"),
        host_order_port(F.col("dport_raw")).alias("dport"))


def connections(calls: DataFrame, bucket_ns=CALL_BUCKET_NS,
                with_time: bool = False) -> DataFrame:
    """Successful outbound connects decoded, one per paired return with ret 0.

    With ``with_time`` the return's ``ts_ns`` is kept as well.
    """
    ok = successful_connects(pair_calls(calls, bucket_ns))
    return decode_endpoints_timed(ok) if with_time else decode_endpoints(ok)


def decode_endpoints_timed(pairs: DataFrame) -> DataFrame:
    """``decode_endpoints`` keeping the return's ``ts_ns``."""
    return pairs.select(
        "host", "seq", "ts_ns", F.col("tid").alias("pid"), "comm",
        dotted_quad(F.col("saddr_raw")).alias("saddr"),
        dotted_quad(F.col("daddr_raw")).alias("daddr"),
        host_order_port(F.col("dport_raw")).alias("dport"))


def export_connect_messages(pairs: DataFrame) -> DataFrame:
    """Successful pairs as trace-pipe connection messages.

    Pairs with a null raw field are left out. ``cpu``, ``flags`` and
    ``ts`` are null: the pairs do not carry them.
    """
    ok = successful_connects(pairs).filter(
        F.col("saddr_raw").isNotNull() & F.col("daddr_raw").isNotNull()
        & F.col("dport_raw").isNotNull())
    msg = F.concat_ws(" ", F.lit(CONNECT_MESSAGE_TAG), hex_text(F.col("saddr_raw")),
                      hex_text(F.col("daddr_raw")),
                      host_order_port(F.col("dport_raw")).cast("string"))
    return ok.select("host", F.col("comm").alias("task"), F.col("tid").alias("pid"),
                     F.lit(None).cast("int").alias("cpu"),
                     F.lit(None).cast("string").alias("flags"),
                     F.lit(None).cast("double").alias("ts"), msg.alias("msg"))


def call_outcomes(seqd: DataFrame) -> DataFrame:
    """Flags per call row from ``thread_sequence(..., following=True)``."""
    entry = F.col("phase") == "entry"
    ret = F.col("phase") == "return"
    paired = _is_paired()
    ok = F.coalesce(F.col("ret") == 0, F.lit(False))
    return seqd.select(
        "*",
        entry.alias("is_entry"), ret.alias("is_return"),
        (paired & ok).alias("is_success"), (paired & ~ok).alias("is_failed"),
        (ret & ~paired).alias("is_unpaired"),
        (entry & F.coalesce(F.col("next.phase") == "entry", F.lit(False))).alias("is_replaced"),
        (entry & F.col("next").isNull()).alias("is_pending"))
