"""Comparing a job's DataFrame with reference SQL run in DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import numpy as np
from pyspark.sql import DataFrame


def duckdb_result(sql: str, tables_dir: str):
    """Run ``sql`` in DuckDB with every Parquet table of the folder as a view."""
    import duckdb
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for f in sorted(os.listdir(tables_dir)):
        if f.endswith(".parquet"):
            name = f[: -len(".parquet")]
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{os.path.join(tables_dir, f)}')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, digits) + 0.0
    if isinstance(v, (np.floating,)):
        return _norm(float(v), digits)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, digits)) for k, x in v.items()))
    return v


def _close(x, y) -> bool:
    if isinstance(x, float) and isinstance(y, float):
        return math.isclose(x, y, rel_tol=1e-9, abs_tol=2e-6)
    if isinstance(x, tuple) and isinstance(y, tuple):
        return len(x) == len(y) and all(_close(a, b) for a, b in zip(x, y))
    return x == y


def normalise_rows(columns: list[str], rows, digits: int = 6) -> list[tuple]:
    out = [tuple(_norm(r[i], digits) for i in range(len(columns))) for r in rows]
    return sorted(out, key=lambda t: tuple((x is None, str(type(x)), str(x)) for x in t))


def compare_with_sql(df: DataFrame, sql: str, tables_dir: str, digits: int = 6) -> list[str]:
    """Differences between ``df`` and the SQL result (empty when they agree as
    multisets of rows, doubles rounded to ``digits`` places)."""
    cols = df.columns
    spark_rows = [tuple(r) for r in df.collect()]
    dcols, drows = duckdb_result(sql, tables_dir)
    problems = []
    if sorted(dcols) != sorted(cols):
        return [f"columns differ: {cols} vs {dcols}"]
    idx = [dcols.index(c) for c in cols]
    drows = [tuple(r[i] for i in idx) for r in drows]
    a, b = normalise_rows(cols, spark_rows, digits), normalise_rows(cols, drows, digits)
    if len(a) != len(b):
        problems.append(f"row counts differ: {len(a)} vs {len(b)}")
    mism = [(x, y) for x, y in zip(a, b) if not _close(x, y)]
    if mism:
        problems.append(f"{len(mism)} rows differ, first: {mism[0]}")
    return problems
