"""Helpers to compare query results as multisets of rows."""

import math

import pandas as pd

TABLES = ("packets", "trace_events", "connect_calls", "trace_messages", "trace_log",
          "probe_catalog", "ip_packets", "captures")


def duckdb_result(sql: str, root: str) -> pd.DataFrame:
    import duckdb
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    found = con.execute(sql)
    return pd.DataFrame(found.fetchall(), columns=[c[0] for c in found.description], dtype=object)


def collected(df) -> pd.DataFrame:
    """The rows of a Spark result with their exact values: large integers stay integers beside nulls."""
    return pd.DataFrame([tuple(r) for r in df.collect()], columns=df.columns, dtype=object)


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        if abs(v) > 1e6:  # sums of large numbers differ in their last digits
            v = float(f"{v:.12g}")
        if v == int(v) and abs(v) < 2**53:
            return int(v)
        return round(v, 6)
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def rows(df: pd.DataFrame, columns) -> list:
    out = [tuple(_norm(v) for v in r) for r in df[list(columns)].itertuples(index=False)]
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0)
                                           for x in r))


def assert_same_rows(got, want: pd.DataFrame):
    """``got`` is a Spark result or the table that ``collected`` made of one."""
    got = got if isinstance(got, pd.DataFrame) else collected(got)
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    g, w = rows(got, got.columns), rows(want, got.columns)
    assert len(g) == len(w), f"row count {len(g)} != {len(w)}"
    diff = [(a, b) for a, b in zip(g, w) if a != b]
    assert not diff, f"{len(diff)} rows differ, e.g. {diff[:3]}"
