"""Session helpers: shared working folders and a local session for tests.

Jobs that write tables, checkpoints or state put them under the shared
folder that the cluster names in ``spark.checkpoint.dir``. Only a local
session without that setting gets a private folder; a cluster session
without it is an error, because executors cannot see a machine-local
folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared folder for this session's working data."""
    sc = spark.sparkContext
    base = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not base:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir must name a folder shared by all executors")
        base = tempfile.mkdtemp(prefix="tracelake-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(base)
    return base.rstrip("/")


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder path under the shared root, named for its purpose."""
    return f"{shared_root(spark)}/tracelake/{purpose}-{uuid.uuid4().hex[:12]}"


def local_session(cores: int = 8, shuffle_partitions: int | None = None,
                  app_name: str = "tracelake") -> SparkSession:
    """A local session configured the way the library expects.

    Adaptive execution re-plans joins and coalesces small shuffles at run
    time; the session time zone is UTC; the web UI is off; streaming state
    lives in RocksDB so large keyed state does not sit on the JVM heap.
    """
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions or cores))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.sql.streaming.stateStore.providerClass",
                "org.apache.spark.sql.execution.streaming.state."
                "RocksDBStateStoreProvider")
        .config("spark.driver.memory", "8g")
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark
