"""Tables written one micro-batch at a time, safe to replay.

Each micro-batch (or incremental run) writes into a new folder
``<path>/batch_id=<id>/attempt=<n>``. Only the last complete attempt of a
batch (one with ``_SUCCESS``) counts, so a replayed batch leaves the table
as if it had run once, and nothing that was written is ever removed.
Readers see the union of all batches, or, for tables upserted by key, the
row of the latest batch per key. The cost of a batch is proportional to its
own output.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

BATCH = "batch_id"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


class BatchTable:
    """A parquet table made of per-batch folders."""

    def __init__(self, path: str, schema: T.StructType):
        self.path = path.rstrip("/")
        self.schema = schema

    def _attempts(self, spark: SparkSession, batch: int | str, file: str = "") -> dict[int, tuple[int, str]]:
        """Last attempt (number, folder) of each batch that has ``file``; ``batch`` is an id or ``*``."""
        fs, pattern = _fs(spark, f"{self.path}/{BATCH}={batch}/attempt=*{file}")
        found = {}
        for status in fs.globStatus(pattern) or ():
            folder = status.getPath().getParent() if file else status.getPath()
            number = lambda path: int(path.getName().partition("=")[2])
            key = number(folder.getParent())
            found[key] = max(found.get(key, (-1, "")), (number(folder), folder.toString()))
        return found

    def _complete(self, spark: SparkSession, batch: int | str = "*") -> list[str]:
        return [folder for _, folder in self._attempts(spark, batch, "/_SUCCESS").values()]

    def committed(self, spark: SparkSession, batch_id: int) -> bool:
        return bool(self._complete(spark, batch_id))

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Write the rows of one batch, in place of those it had before."""
        last, _ = self._attempts(df.sparkSession, batch_id).get(batch_id, (-1, ""))
        df.select(*[F.col(f.name).cast(f.dataType) for f in self.schema.fields]) \
            .write.parquet(f"{self.path}/{BATCH}={batch_id}/attempt={last + 1}")

    def _read(self, spark: SparkSession, folders: list[str]) -> DataFrame:
        full = T.StructType([*self.schema.fields, T.StructField(BATCH, T.LongType())])
        if not folders:
            return spark.createDataFrame([], full).limit(0)  # known to be empty, so joins with it cost nothing
        return spark.read.schema(full).option("basePath", self.path).parquet(*folders).select(*full.fieldNames())

    def read_all(self, spark: SparkSession) -> DataFrame:
        """All rows of all complete batches, with their ``batch_id``."""
        return self._read(spark, self._complete(spark))

    def read_batch(self, spark: SparkSession, batch_id: int) -> DataFrame:
        """The rows of one batch; none if it is not there."""
        return self._read(spark, self._complete(spark, batch_id)).drop(BATCH)

    def read(self, spark: SparkSession) -> DataFrame:
        """All rows, without the batch column."""
        return self.read_all(spark).drop(BATCH)

    def read_latest(self, spark: SparkSession, keys: Sequence[str]) -> DataFrame:
        """One row per key: the one written by the latest batch."""
        w = Window.partitionBy(*keys).orderBy(F.desc(BATCH))
        return (self.read_all(spark).withColumn("_rn", F.row_number().over(w))
                .filter("_rn = 1").drop("_rn", BATCH))


class KeyedTable(BatchTable):
    """The latest row of every key, stored as what each batch changed.

    A batch writes only the keys that it was given, whatever number of keys there
    is. Every ``fan``-th batch also takes over the rows of those since the last such
    one, every ``fan * fan``-th those of a longer stretch, and so on, so that few
    folders hold the table at any time. Batches are numbered from 0 without gaps.
    """

    def __init__(self, path: str, schema: T.StructType, keys: Sequence[str], fan: int = 8, order: Sequence[str] = ()):
        """``order``: columns that files are sorted by, so that reads of some of their values skip the rest."""
        super().__init__(path, schema)
        self.keys, self.fan, self.order = list(keys), fan, list(order)

    def _stretch(self, batch_id: int) -> int:
        """Number of batches, up to this one, whose rows its folder holds."""
        size = 1
        while (batch_id + 1) % (size * self.fan) == 0:
            size *= self.fan
        return size

    def _latest(self, spark: SparkSession, batch_id: int, before: int = -1,
                select: Callable[[DataFrame], DataFrame] = lambda rows: rows) -> DataFrame:
        """The latest rows, with their batch, of the batches after ``before`` and up to ``batch_id``."""
        folders = []
        while batch_id > before:
            folders += self._complete(spark, batch_id)
            batch_id -= self._stretch(batch_id)
        rows = select(self._read(spark, folders))
        if len(folders) < 2:
            return rows
        newest = F.max_by(F.struct(*(c for c in rows.columns if c not in self.keys)), BATCH).alias("newest")
        return rows.groupBy(*self.keys).agg(newest).select(*self.keys, "newest.*").select(*rows.columns)

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Write the rows of the keys that a batch changed."""
        stretch = self._stretch(batch_id)
        if stretch > 1:
            earlier = self._latest(df.sparkSession, batch_id - 1, batch_id - stretch).drop(BATCH)
            df = df.select(*self.schema.fieldNames())
            df = df.unionByName(earlier.join(df.select(*self.keys), self.keys, "left_anti"))
        super().write(df.sortWithinPartitions(*self.order) if self.order else df, batch_id)

    def add(self, counts: DataFrame, batch_id: int) -> None:
        """Add ``counts``, one row per key, to those that stood before the batch."""
        both = counts.unionByName(self.read_for(counts, batch_id - 1))
        self.write(both.groupBy(*self.keys).agg(*(F.sum(c).alias(c) for c in counts.columns if c not in self.keys)), batch_id)

    def read_for(self, touched: DataFrame, batch_id: int, on: Sequence[str] | None = None, where: Column | None = None) -> DataFrame:
        """The rows, as they were after a batch, whose keys (or some of them, ``on``) stand in ``touched``.

        ``where`` may say the same in simpler words, which lets the scan skip other rows.
        """
        on = list(on or self.keys)
        of_keys = lambda rows: (rows if where is None else rows.where(where)).join(touched.select(*on).distinct(), on, "left_semi")
        return self._latest(touched.sparkSession, batch_id, select=of_keys).drop(BATCH)

    def read(self, spark: SparkSession) -> DataFrame:
        """The latest row of every key."""
        last = max((int(folder.rpartition(f"{BATCH}=")[2].partition("/")[0]) for folder in self._complete(spark)), default=-1)
        return self._latest(spark, last).drop(BATCH)
