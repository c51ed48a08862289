"""When a host's packet rate leaves its usual level (sequential change detection).

A host's first minutes set its usual level. Then two sums run over the minutes: one
gathers what exceeds the level by more than half, the other what falls short of it by
more than half. A sum that grows beyond its limit reports a change, and the minutes
after it set a new level.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MINUTE_NS = 60_000_000_000
CHANGES = "host string, minute long, direction string, usual_level double, start_minute long, new_level double"


@dataclass
class _Sum:
    """A cumulative sum, with the minutes and packets since it was last 0."""

    value: float = 0.0
    start: int = 0
    packets: int = 0

    def add(self, step: float, minute: int, packets: int) -> None:
        if self.value == 0:
            self.start, self.packets = minute, 0
        self.value = max(0.0, self.value + step)
        self.packets += packets


@dataclass
class LevelDetector:
    """Follows one host. ``learn``: minutes that set the usual level."""

    learn: int = 32
    seen: int = 0
    packets: int = 0
    up: _Sum = field(default_factory=_Sum)
    down: _Sum = field(default_factory=_Sum)

    def add(self, minute: int, packets: int) -> tuple | None:
        """Take in the next minute; (minute, direction, usual level, start, new level) if it is a change."""
        if self.seen < self.learn:
            self.seen, self.packets = self.seen + 1, self.packets + packets
            return None
        usual = self.packets / self.learn
        self.up.add(packets - 1.5 * usual, minute, packets)
        self.down.add(0.5 * usual - packets, minute, packets)
        for direction, total in (("up", self.up), ("down", self.down)):
            if total.value > max(10.0, 5 * usual):
                self.seen, self.packets, self.up, self.down = 0, 0, _Sum(), _Sum()
                return minute, direction, usual, total.start, total.packets / (minute - total.start + 1)
        return None


def level_changes(packets: DataFrame, learn: int = 32) -> DataFrame:
    """One row per minute in which a host's packet rate has left its usual level.

    Spark counts the packets of each minute, repeated ones once. The minutes of a
    host are then read in order, empty ones included, without being held together.
    """

    def detect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        host, due, detector = None, 0, LevelDetector(learn)
        for batch in batches:
            changes = []
            for now, minute, count in zip(*(c.to_pylist() for c in batch.columns)):
                if now != host:
                    host, due, detector = now, minute, LevelDetector(learn)
                for k in range(due, minute + 1):
                    if change := detector.add(k, count if k == minute else 0):
                        changes.append((host, *change))
                due = minute + 1
            types = (pa.string(), pa.int64(), pa.string(), pa.float64(), pa.int64(), pa.float64())
            columns = zip(*changes) if changes else [()] * len(types)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], [c.split()[0] for c in CHANGES.split(", ")])

    minute = F.floor(F.expr(f"ts_ns div {MINUTE_NS} - int(ts_ns % {MINUTE_NS} < 0)")).alias("minute")
    counts = packets.select("host", "seq", "ts_ns").distinct().groupBy("host", minute).agg(F.count(F.lit(1)).alias("n"))
    return counts.repartition("host").sortWithinPartitions("host", "minute").mapInArrow(detect, CHANGES)
