"""A stream of lines from text logs that are still being written.

Spark's own file streams read a file once. This source remembers a byte position for
every file, so lines that are added to a file later arrive later, each once, also after
a restart. Its offsets are a position per log file. A large addition is cut into slices
that are read in parallel, and one task reads many small ones: hosts often add a few
lines each, and a task for every file would cost more than its lines.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from io import BufferedReader
from urllib.parse import unquote

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

HOST_FOLDER = re.compile(r"(?:^|/)host=([^/]*)/")
# Opening a file takes about as long as reading this many bytes.
OPEN_BYTES = 4 << 20


@dataclass
class Slice:
    """Lines of ``path`` that begin at or after byte ``start`` and before ``end``. ``first``: one begins at ``start``."""

    path: str
    start: int
    end: int
    first: bool


@dataclass
class SliceGroup(InputPartition):
    """Slices that one task reads."""

    slices: list[Slice]


class GrowingLogReader(DataSourceStreamReader):
    """Reads the folders ``host=<name>/`` under ``path``. Options: ``sliceBytes``, and ``stopped``
    (true: nothing more is written, so a last line without its newline is whole)."""

    def __init__(self, options: dict):
        self.path = options["path"]
        self.slice_bytes = int(options.get("slicebytes", 64 << 20))
        self.stopped = options.get("stopped", "false").lower() == "true"

    def _files(self) -> tuple[FileSystem, str]:
        return FileSystem.from_uri(self.path)

    def initialOffset(self) -> dict:
        return {}

    def latestOffset(self) -> dict:
        fs, root = self._files()
        ends = {}
        for info in fs.get_file_info(FileSelector(root, recursive=True)):
            name = info.path[len(root):].lstrip("/")
            hidden = any(part.startswith((".", "_")) for part in name.split("/"))
            if info.is_file and not hidden and HOST_FOLDER.search(name):
                end = info.size if self.stopped else self._after_last_line(fs, info.path, info.size)
                if end:
                    ends[name] = end
        return ends

    def _after_last_line(self, fs: FileSystem, path: str, size: int, block: int = 1 << 16) -> int:
        with fs.open_input_file(path) as file:
            while size:
                start = max(0, size - block)
                found = file.read_at(size - start, start).rfind(b"\n")
                if found >= 0:
                    return start + found + 1
                size = start
        return 0

    def partitions(self, start: dict, end: dict) -> Sequence[SliceGroup]:
        groups, room = [], 0
        for name, stop in end.items():
            begin = start.get(name, 0)
            for at in range(begin, stop, self.slice_bytes):
                part = Slice(name, at, min(stop, at + self.slice_bytes), at == begin)
                cost = part.end - part.start + OPEN_BYTES
                if cost > room:
                    groups.append(SliceGroup([]))
                    room = self.slice_bytes
                groups[-1].slices.append(part)
                room -= cost
        return groups

    def read(self, partition: SliceGroup) -> Iterator[pa.RecordBatch]:
        fs, root = self._files()
        for part in partition.slices:
            yield from self._lines(fs, root, part)

    def _lines(self, fs: FileSystem, root: str, part: Slice) -> Iterator[pa.RecordBatch]:
        host = unquote(HOST_FOLDER.search(part.path).group(1))
        with BufferedReader(fs.open_input_file(f"{root.rstrip('/')}/{part.path}"), 1 << 20) as file:
            # The slice before takes the line that its end cuts, so look for a newline from one byte earlier.
            at = part.start if part.first else part.start - 1
            file.seek(at)
            if not part.first:
                at += len(file.readline())
            lines = []
            while at < part.end and (line := file.readline()):
                at += len(line)
                lines.append(line.removesuffix(b"\n").decode(errors="replace"))
                if len(lines) == 10_000:
                    yield self._batch(host, lines)
                    lines = []
            yield self._batch(host, lines)

    def _batch(self, host: str, lines: list[str]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([host] * len(lines), pa.string()), pa.array(lines, pa.string())], ["host", "value"])


class GrowingLogs(DataSource):
    @classmethod
    def name(cls) -> str:
        return "growing_logs"

    def schema(self) -> str:
        return "host string, value string"

    def streamReader(self, schema) -> GrowingLogReader:
        return GrowingLogReader({k.lower(): v for k, v in self.options.items()})


def follow_logs(spark: SparkSession, logs_dir: str, stopped: bool = False) -> DataFrame:
    """The lines (host, value) of ``<logs_dir>/host=<name>/``, as a stream that goes on when the files grow.

    A line counts once its newline is written, or at once if the recorders have ``stopped``.
    """
    spark.dataSource.register(GrowingLogs)
    return spark.readStream.format("growing_logs").option("stopped", str(stopped)).load(logs_dir)
