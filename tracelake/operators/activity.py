"""Activity trace: catalogued probes only, the monitors' own events removed.

The probe catalog lists the traced kernel probes and their categories. A
kernel has a fixed set of probes, so the list is bounded whatever the amount
of recorded data. It is read once and turned into literal expressions: an
``IN`` filter that reaches the parquet scan and a literal map for the
category, so labelling events needs no join and no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracelake.catalog import CATEGORIES, MONITOR_PROCESS_NAMES


class ProbeCatalog:
    """Probe to category mapping."""

    def __init__(self, catalog: DataFrame):
        self.mapping = {r["probe"]: r["category"] for r in catalog.select("probe", "category").collect()}

    def probes(self, categories: Iterable[str] | None = None) -> list[str]:
        wanted = None if categories is None else set(categories)
        return [p for p, c in self.mapping.items() if wanted is None or c in wanted]

    def categories(self) -> list[str]:
        known = list(dict.fromkeys(self.mapping.values()))
        return [c for c in CATEGORIES if c in known] + [c for c in known if c not in CATEGORIES]

    def category_of(self, probe: Column) -> Column:
        """Category of the probe column; null when not catalogued."""
        pairs = [F.lit(x) for kv in self.mapping.items() for x in kv]
        return F.element_at(F.create_map(*pairs), probe) if pairs else F.lit(None).cast("string")


def as_catalog(catalog) -> ProbeCatalog:
    return catalog if isinstance(catalog, ProbeCatalog) else ProbeCatalog(catalog)


def select_probes(events: DataFrame, catalog, categories: Sequence[str] | None = None) -> DataFrame:
    """Keep events whose probe exactly equals a catalogued probe (of the categories)."""
    return events.filter(F.col("probe").isin(*as_catalog(catalog).probes(categories)))


def is_monitor(comm: Column, names: Sequence[str] = MONITOR_PROCESS_NAMES) -> Column:
    return F.coalesce(comm.isin(*names), F.lit(False))


def exclude_processes(events: DataFrame, names: Sequence[str] = MONITOR_PROCESS_NAMES) -> DataFrame:
    """Drop events whose process name is exactly one of ``names``; null names stay."""
    return events.filter(~is_monitor(F.col("comm"), names))


def activity_trace(events: DataFrame, catalog,
                   names: Sequence[str] = MONITOR_PROCESS_NAMES) -> DataFrame:
    """Catalogued probes only, monitors' own events removed."""
    return exclude_processes(select_probes(events, catalog), names)


def categorize_events(events: DataFrame, catalog) -> DataFrame:
    """Add ``category``: the catalog category of the exact probe, else null."""
    return events.withColumn("category", as_catalog(catalog).category_of(F.col("probe")))


def merge_event_streams(*feeds: DataFrame) -> DataFrame:
    """Union same-schema event feeds by column name, keeping duplicates."""
    return reduce(lambda a, b: a.unionByName(b), feeds)


def distinct_events(events: DataFrame) -> DataFrame:
    """One row per (host, seq).

    Rows repeating a (host, seq) are exact copies, so whole-row
    ``distinct`` gives the same rows with a buffer-free hash aggregate.
    """
    return events.distinct()


def probe_counts_per_host(events: DataFrame, catalog, activity: Column) -> DataFrame:
    """Per host, one count column per catalogued probe over rows where ``activity``.

    Every host of ``events`` gets a row, zeros included, from a single
    aggregation; ``explode_probe_counts`` turns it into one row per probe.
    """
    cat = as_catalog(catalog)
    probes = cat.probes()
    aggs = [F.count(F.when(activity & (F.col("probe") == p), True)).alias(f"_p{i}")
            for i, p in enumerate(probes)]
    return events.groupBy("host").agg(*aggs) if aggs else events.select("host").distinct()


def explode_probe_counts(counts: DataFrame, catalog) -> DataFrame:
    """(host, probe, category, n_events) rows from ``probe_counts_per_host``."""
    cat = as_catalog(catalog)
    cells = [F.struct(F.lit(p).alias("probe"), F.lit(cat.mapping[p]).alias("category"),
                      F.col(f"_p{i}").alias("n_events"))
             for i, p in enumerate(cat.probes())]
    if not cells:
        return counts.select("host", F.lit(None).cast("string").alias("probe"),
                             F.lit(None).cast("string").alias("category"),
                             F.lit(0).cast("long").alias("n_events")).limit(0)
    return (counts.select("host", F.explode(F.array(*cells)).alias("c"))
            .select("host", "c.probe", "c.category", "c.n_events"))


def probe_coverage(events: DataFrame, catalog,
                   names: Sequence[str] = MONITOR_PROCESS_NAMES) -> DataFrame:
    """Activity events per host for every catalogued probe, zeros included.

    ``events`` are distinct, null-key-free trace events; every host in it
    gets one row per catalogued probe.
    """
    cat = as_catalog(catalog)
    activity = ~is_monitor(F.col("comm"), names)
    return explode_probe_counts(probe_counts_per_host(events, cat, activity), cat)
