"""Run one query over a folder of recorded tables and save its result.

    spark-submit --py-files tracelake.zip -m tracelake QUERY TABLES_DIR OUT_DIR
    python -m tracelake flood_detection_job /data/captures /shared/results/floods

The result is written as parquet to OUT_DIR, which must not exist yet; jobs that also write logs or
reports put them in a work folder under the session's checkpoint folder.
``python -m tracelake --list`` prints the query names with their settings.
Settings are given by name, lists with commas:

    python -m tracelake flood_detection_job /data/captures /shared/floods --set max_packets=5000 --set gap_ns=500000
    python -m tracelake select_probes /data/captures /shared/probes --set categories=network,file

Streams and incremental runs go on where the last run stopped if they are given
the same folder for their own files:

    python -m tracelake incremental_flood_detection /data/landing /shared/floods-monday --set work_dir=/shared/detector
"""

from __future__ import annotations

import argparse
import inspect
import sys

from tracelake.plans import activity, attribution, connect, fleet, flood, logs
from tracelake.sinks.batches import path_exists
from tracelake.streaming import activity as stream_activity
from tracelake.streaming import bursts as stream_bursts
from tracelake.streaming import connections as stream_connections
from tracelake.streaming import corrected, incremental
from tracelake.streaming import logs as stream_logs
from tracelake.streaming import reports as stream_reports
from tracelake.streaming import senders

MODULES = (flood, attribution, activity, connect, logs, fleet, stream_activity, stream_bursts,
           stream_connections, stream_reports, stream_logs, corrected, senders, incremental)
# Settings without a default value.
PLACES = ("out_dir", "work_dir", "max_files_per_trigger")
NOT_QUERIES = {"packets", "events", "calls", "pairs", "messages", "log_lines", "catalog",
               "trace", "trace_with_category", "outcomes",
               "host_flood_stats", "gap_bucket", "flood_connections", "connections"}


def available() -> dict:
    out = {}
    for mod in MODULES:
        for name in dir(mod):
            fn = getattr(mod, name)
            if (inspect.isfunction(fn) and not name.startswith("_") and name not in NOT_QUERIES
                    and getattr(fn, "__module__", "") == mod.__name__
                    and fn.__code__.co_varnames[:2] == ("spark", "root")):
                out[name] = fn
    return out


def settings_of(query) -> dict:
    """Names and defaults of what can be set for a query."""
    return {p.name: p.default for p in inspect.signature(query).parameters.values()
            if isinstance(p.default, (int, str, tuple)) or p.name in PLACES}


def chosen_settings(query, given: list[str]) -> dict:
    """``NAME=VALUE`` settings as arguments of ``query``, typed like their defaults."""
    known, chosen = settings_of(query), {}
    for text in given:
        name, _, value = text.partition("=")
        if name not in known:
            raise ValueError(f"{name} is not one of {', '.join(sorted(known)) or 'no settings'}")
        default = known[name]
        if isinstance(default, tuple):
            chosen[name] = tuple(value.split(","))
        else:
            chosen[name] = int(value) if isinstance(default, int) else value
    return chosen


def main(argv=None) -> int:
    queries = available()
    ap = argparse.ArgumentParser(prog="tracelake", description=__doc__.splitlines()[0])
    ap.add_argument("query", nargs="?", choices=sorted(queries))
    ap.add_argument("tables_dir", nargs="?")
    ap.add_argument("out_dir", nargs="?")
    ap.add_argument("--set", action="append", default=[], metavar="NAME=VALUE", help="a setting of the query, such as max_packets=5000")
    ap.add_argument("--list", action="store_true", help="print the query names")
    args = ap.parse_args(argv)
    if args.list or not args.query:
        print("\n".join(" ".join([name, *settings_of(queries[name])]) for name in sorted(queries)))
        return 0
    if not (args.tables_dir and args.out_dir):
        ap.error("TABLES_DIR and OUT_DIR are required")
    try:
        settings = chosen_settings(queries[args.query], args.set)
    except ValueError as problem:
        ap.error(str(problem))
    from pyspark.sql import SparkSession
    spark = SparkSession.builder.appName(f"tracelake-{args.query}").getOrCreate()
    if path_exists(spark, args.out_dir):
        ap.error(f"{args.out_dir} exists already")
    queries[args.query](spark, args.tables_dir, **settings).write.parquet(args.out_dir)
    return 0


if __name__ == "__main__":
    sys.exit(main())
