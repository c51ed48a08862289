"""Flood detection run batch by batch over packet files appended over time.

Each run reads only the packet files not handled by an earlier run,
continues every host's burst count from the rows the run before saved,
and adds the new alerts to the alerts table. Runs are numbered; a run
writes its alerts, then the hosts' last rows, then the list of its files,
which completes it. A run that failed earlier is redone under the same
number, and a run without new files changes nothing.

Batches must keep each host's rows in nondecreasing (ts_ns, seq) order
from one batch to the next; a row at or before its host's saved last
row is late and dropped, so a packet delivered again is counted once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tracelake.catalog import GAP_NS, MAX_PACKETS
from tracelake.operators.bursts import PACKET_BUCKET_NS
from tracelake.operators.ordered import key_sizes
from tracelake.schemas import ALERTS, PACKETS
from tracelake.session import fresh_dir
from tracelake.sinks.batches import BatchTable, KeyedTable, path_exists
from tracelake.sources.captures import drop_null_keys
from tracelake.streaming.carried import HOST_STATE, flood_step, last_rows

FILES = T.StructType([T.StructField("path", T.StringType())])


def list_files(spark: SparkSession, folder: str, suffix: str = ".parquet") -> list[str]:
    """Data files under ``folder``, recursively.

    Names and folders starting with ``_`` or ``.`` (commit markers,
    in-progress output) are skipped.
    """
    if not path_exists(spark, folder):
        return []
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(folder)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    root = p.toUri().getPath().rstrip("/")
    out = []
    it = fs.listFiles(p, True)
    while it.hasNext():
        path = it.next().getPath()
        rel = path.toUri().getPath()[len(root):].strip("/").split("/")
        if path.getName().endswith(suffix) and not any(x.startswith(("_", ".")) for x in rel):
            out.append(path.toString())
    return sorted(out)


class IncrementalFloodDetector:
    """State, alerts and file list of an incremental detector in ``work_dir``."""

    def __init__(self, work_dir: str, max_packets: int = MAX_PACKETS, gap_ns: int = GAP_NS,
                 bucket_ns=PACKET_BUCKET_NS):
        self.state = KeyedTable(f"{work_dir}/state", HOST_STATE, ["host"])
        self.alerts = BatchTable(f"{work_dir}/alerts", ALERTS)
        self.files = BatchTable(f"{work_dir}/files", FILES)
        self.max_packets, self.gap_ns, self.bucket_ns = max_packets, gap_ns, bucket_ns

    def run(self, spark: SparkSession, landing_dir: str) -> int | None:
        """Handle the new files of ``landing_dir``; the run number, or None."""
        done = self.files.read_all(spark)
        there = spark.createDataFrame([(f,) for f in list_files(spark, landing_dir)], FILES)
        new = [r["path"] for r in there.join(done, "path", "left_anti").collect()]
        if not new:
            return None
        last = done.agg(F.max("batch_id")).first()[0]
        run_id = 0 if last is None else last + 1
        packets = drop_null_keys(spark.read.schema(PACKETS).parquet(*new), "packets")
        # One pass finds the hosts to look up and how many packets each has.
        hosts = key_sizes(packets, "host")
        with flood_step(packets, last_rows(self.state, hosts, run_id), self.max_packets, self.gap_ns, self.bucket_ns, sizes=hosts) as found:
            self.alerts.write(found.alerts, run_id)
            self.state.write(found.state, run_id)
        self.files.write(spark.createDataFrame([(f,) for f in new], FILES), run_id)
        return run_id

    def read_alerts(self, spark: SparkSession) -> DataFrame:
        """The alerts table: one row per (host, seq)."""
        return self.alerts.read_latest(spark, ["host", "seq"])


def incremental_flood_detection(spark: SparkSession, root: str, work_dir: str | None = None,
                                max_packets: int = MAX_PACKETS,
                                gap_ns: int = GAP_NS) -> DataFrame:
    """One run over the new packet files in ``root``; returns all alerts so far.

    ``work_dir`` keeps what the next run needs; without one, every file is new.
    """
    det = IncrementalFloodDetector(work_dir or fresh_dir(spark, "incremental_floods"), max_packets, gap_ns)
    det.run(spark, root)
    return det.read_alerts(spark)
