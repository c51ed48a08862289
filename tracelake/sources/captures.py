"""Scanning recorded capture tables (in place of live probe subscriptions).

Each table kind has a fixed schema (``tracelake.schemas``). Readers apply
it explicitly, so the parquet scan reads only the columns a query uses
and filters on them reach the scan.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracelake.schemas import BY_KIND, KEY_COLUMNS


def table_path(root: str, name: str) -> str:
    """Path of table ``name`` in a folder of ``<name>.parquet`` tables."""
    return f"{root.rstrip('/')}/{name}.parquet"


def is_file(spark: SparkSession, path: str) -> bool:
    """True when ``path`` names a file on its (possibly distributed) file system."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(p) and fs.getFileStatus(p).isFile())


def stream_path(spark: SparkSession, path: str) -> str:
    """A path a file stream source accepts for ``path``.

    File stream sources need a folder or a glob. A single file is turned
    into a glob that matches exactly that file.
    """
    if not any(c in path for c in "*?[{") and is_file(spark, path):
        return path[:-1] + "[" + path[-1] + "]"
    return path


def scan_captures(spark: SparkSession, path: str, kind: str, format: str = "parquet",
                  streaming: bool = False, options: dict | None = None) -> DataFrame:
    """Read one recorded table of the given kind with its fixed schema.

    Rows with a null key or ordering column are dropped (see
    ``drop_null_keys``); duplicates are kept, since each operator removes
    them where it shuffles anyway.
    """
    reader = spark.readStream if streaming else spark.read
    reader = reader.schema(BY_KIND[kind]).format(format)
    if options:
        reader = reader.options(**options)
    df = reader.load(stream_path(spark, path) if streaming else path)
    return drop_null_keys(df, kind)


def drop_null_keys(df: DataFrame, kind: str) -> DataFrame:
    """Drop rows lacking any of the kind's key columns."""
    cond = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in KEY_COLUMNS[kind]])
    return df.filter(cond)


def read_table(spark: SparkSession, root: str, kind: str, streaming: bool = False) -> DataFrame:
    """Read table ``kind`` from a folder of ``<name>.parquet`` tables, null keys dropped."""
    return scan_captures(spark, table_path(root, kind), kind, streaming=streaming)


def boot_times(spark: SparkSession, root: str) -> DataFrame:
    """(host, boot_unix_ns) of every host whose moment of boot is known."""
    return read_table(spark, root, "captures").select("host", "boot_unix_ns").filter("boot_unix_ns is not null").distinct()
