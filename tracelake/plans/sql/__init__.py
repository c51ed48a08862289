"""Reference SQL for the queries, as DuckDB statements over the tables.

Each ``<query>.sql`` file states in plain SQL what the query of the same
name returns, over views named after the recorded tables. The tests run
them with DuckDB and compare with the Spark result.
"""

from __future__ import annotations

from importlib import resources


def oracle_queries() -> dict[str, str]:
    """Query name to SQL text, for every ``.sql`` file in this package."""
    out = {}
    for f in sorted(resources.files(__name__).iterdir(), key=lambda p: p.name):
        if f.name.endswith(".sql"):
            out[f.name[:-4]] = f.read_text()
    return out
