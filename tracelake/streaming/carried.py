"""Ordered sequences continued from one batch of rows to the next.

What a batch needs to know of all earlier ones is the last row of every key: a
host's last packet with its burst count, a thread's last call. These rows are put
in front of the new ones, and the batch operators do the rest, so a busy host is
spread over tasks here as it is there. A batch reads and writes the last rows of
its own keys only, so its cost does not grow with all hosts and threads ever seen.

Rows must come in nondecreasing ``(ts_ns, seq)`` order from batch to batch. A row
at or before its key's last row is late: it is left out and counted. Keys never
expire: a host's next packet after a long silence must count 0, not 1.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tracelake.catalog import GAP_NS, MAX_PACKETS
from tracelake.operators.bursts import PACKET_BUCKET_NS
from tracelake.operators.connections import THREAD, known_phases, pair_calls
from tracelake.operators.ordered import burst_count, run_start, running_bursts
from tracelake.sinks.batches import KeyedTable
from tracelake.sinks.files import stored


def _columns(strings: str, longs: str) -> T.StructType:
    return T.StructType([T.StructField(c, T.StringType()) for c in strings.split()]
                        + [T.StructField(c, T.LongType()) for c in longs.split()])


#: Last packet of each host, its burst count, and the start and first alert of its run.
HOST_STATE = _columns("host", "ts_ns seq n_packets run_start_ts_ns first_alert_seq first_alert_ts_ns")
#: Last call of each thread.
THREAD_STATE = _columns("host phase", "tid ts_ns seq sock_id")
EPISODES = _columns("host", "run_start_ts_ns first_alert_seq first_alert_ts_ns last_alert_ts_ns n_alerts max_n_packets")


def split_late(rows: DataFrame, last: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """(new rows, late rows per key as ``n_late``) of a batch, given the last rows of its keys."""
    seen = rows.join(last.select(*keys, F.struct("ts_ns", "seq").alias("_last")), list(keys), "left")
    late = F.coalesce(F.struct("ts_ns", "seq") <= F.col("_last"), F.lit(False))
    # A whole file can be late, so late rows are spread before they are counted.
    return (seen.filter(~late).drop("_last"),
            seen.filter(late).repartition("seq").groupBy(*keys).agg(F.count_distinct("seq").alias("n_late")))


@dataclass
class FloodStep:
    """What a batch of packets adds."""

    alerts: DataFrame
    #: Totals so far of the episodes that got alerts.
    episodes: DataFrame
    late: DataFrame
    #: Last rows of the hosts in the batch, for later ones.
    state: DataFrame
    #: The batch's packets with their host, ``run`` and other columns asked for. Run 1 goes on from an earlier batch if there was one.
    packets: DataFrame
    #: Runs (host, run) of the batch that have an alert so far, with ``first_alert_seq``.
    alerting: DataFrame


@contextmanager
def flood_step(packets: DataFrame, last: DataFrame, max_packets: int = MAX_PACKETS, gap_ns: int = GAP_NS,
               bucket_ns=PACKET_BUCKET_NS, columns: Sequence[str] = (), sizes: DataFrame | None = None) -> Iterator[FloodStep]:
    """Burst counts of new packets, continued from the ``last`` rows (``HOST_STATE``) of their hosts.

    ``columns`` are others of the packets to keep beside the counts. The counted
    packets are kept while the context is open, as all results come from them.
    ``sizes`` are the packets' ``key_sizes`` by host; without them they are counted here.
    """
    fresh, late = split_late(packets.select("host", "seq", "ts_ns", *columns), last, ["host"])
    rows = fresh.select("*", F.lit(None).cast("long").alias("_carry"), F.lit(False).alias("_saved")).unionByName(
        last.select("host", "seq", "ts_ns", (F.col("n_packets") - 1).alias("_carry"), F.lit(True).alias("_saved")), allowMissingColumns=True)
    counted = running_bursts(rows, ["host"], {"g": gap_ns}, bucket_ns, base_col="_carry", start_times=True, sizes=sizes).select(
        "host", "seq", "ts_ns", *columns, "_saved", burst_count("g").alias("n_packets"), run_start("g").alias("run"),
        F.col("_t_g").alias("run_start_ts_ns"), F.col("_i").alias("position")).persist()

    # In ordinary traffic nearly every packet is a run of its own. Only runs with an
    # alert and the last packet of each host are brought together, never all runs.
    alerts = counted.filter(~F.col("_saved") & (F.col("n_packets") > max_packets))
    first = alerts.filter(F.col("n_packets") == max_packets + 1).select(
        "host", "run", F.col("seq").alias("first_alert_seq"), F.col("ts_ns").alias("first_alert_ts_ns"))
    # A saved row comes first, so what it tells of its run holds for run 1.
    before = last.select("host", F.lit(1).cast("long").alias("run"), "run_start_ts_ns", "first_alert_seq", "first_alert_ts_ns")
    known = before.unionByName(first, allowMissingColumns=True).groupBy("host", "run").agg(
        F.max("run_start_ts_ns").alias("_start"), F.min_by("first_alert_seq", "first_alert_ts_ns").alias("first_alert_seq"),
        F.min("first_alert_ts_ns").alias("first_alert_ts_ns"))

    def with_known(runs: DataFrame) -> DataFrame:
        return runs.join(known, ["host", "run"], "left").withColumn("run_start_ts_ns", F.coalesce("_start", "run_start_ts_ns"))

    episodes = with_known(alerts.groupBy("host", "run").agg(
        F.max("run_start_ts_ns").alias("run_start_ts_ns"), F.max("ts_ns").alias("last_alert_ts_ns"), F.max("n_packets").alias("max_n_packets"))
    ).withColumn("n_alerts", F.col("max_n_packets") - max_packets)
    state = with_known(counted.groupBy("host").agg(
        F.max("ts_ns").alias("ts_ns"), F.max_by("seq", "position").alias("seq"), F.max_by("n_packets", "position").alias("n_packets"),
        F.max("run").alias("run"), F.max("run_start_ts_ns").alias("run_start_ts_ns")))
    try:
        yield FloodStep(alerts.select("host", "seq", "ts_ns", "n_packets"), episodes.select(*EPISODES.fieldNames()), late, state.select(*HOST_STATE.fieldNames()),
                        counted.filter(~F.col("_saved")).select("host", "run", *columns), episodes.select("host", "run", "first_alert_seq"))
    finally:
        counted.unpersist()


@dataclass
class PairStep:
    """What a batch of connect calls adds."""

    pairs: DataFrame
    late: DataFrame
    #: Last rows of the threads in the batch, for later ones.
    state: DataFrame


@contextmanager
def pair_step(calls: DataFrame, last: DataFrame) -> Iterator[PairStep]:
    """Pairs that the returns of a batch complete, given the ``last`` calls (``THREAD_STATE``) of their threads.

    A saved call has no call before it, so it is never paired a second time.
    """
    fresh, late = split_late(known_phases(calls), last, THREAD)
    rows = fresh.unionByName(last, allowMissingColumns=True)
    state = rows.groupBy(*THREAD).agg(F.max(F.struct("ts_ns", "seq", "phase", "sock_id")).alias("newest"))
    pairs = pair_calls(rows).persist()
    try:
        yield PairStep(pairs, late, state.select(*THREAD, "newest.*"))
    finally:
        pairs.unpersist()


def last_rows(states: KeyedTable, batch: DataFrame, batch_id: int) -> DataFrame:
    """What earlier batches stored for the keys of this one.

    A step needs it for each of its results, so it is looked up once and kept in a new folder.
    """
    last = states.read_for(batch, batch_id - 1)
    return stored(last, "last_rows")[1] if batch_id else last


def continued(states: KeyedTable, step: Callable, handle: Callable[[FloodStep | PairStep, int], None]) -> Callable[[DataFrame, int], None]:
    """A function for ``foreachBatch`` that hands each batch's ``step`` to ``handle``.

    Storing the new state completes a batch. One that stopped earlier is handled
    again from the same state, and one that is complete is skipped.
    """

    def deliver(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if not states.committed(spark, batch_id):
            with step(batch, last_rows(states, batch, batch_id)) as found:
                handle(found, batch_id)
                states.write(found.state, batch_id)

    return deliver
