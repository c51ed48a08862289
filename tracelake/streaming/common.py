"""Shared pieces of the streaming jobs: sources, triggers and late counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tracelake.sources.captures import scan_captures

LATE_ROWS = T.StructType([
    T.StructField("job", T.StringType()),
    T.StructField("host", T.StringType()),
    T.StructField("tid", T.LongType()),
    T.StructField("n_late", T.LongType()),
])


def read_stream(spark: SparkSession, path: str, kind: str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """A file stream of one recorded table kind, fixed schema, null keys dropped."""
    opts = {"maxFilesPerTrigger": str(max_files_per_trigger)} if max_files_per_trigger else None
    return scan_captures(spark, path, kind, streaming=True, options=opts)


def start(writer, checkpoint: str, trigger: dict | None = None):
    """Start a query; by default it handles all available input, then stops."""
    trigger = trigger or {"availableNow": True}
    return writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()


def run(writer, checkpoint: str, trigger: dict | None = None):
    """Start a query and, for a run-to-completion trigger, wait for it."""
    q = start(writer, checkpoint, trigger)
    if trigger is None or trigger.get("availableNow") or trigger.get("once"):
        q.awaitTermination()
    return q


def late_row_counts(*tables) -> DataFrame:
    """Total late rows per job and key over the late-row tables of streaming jobs."""
    frames = [t.read(t_spark) for t, t_spark in tables]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out.groupBy("job", "host", "tid").agg(F.sum("n_late").alias("n_late"))
