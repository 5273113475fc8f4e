"""Helpers to compare a Spark query with its DuckDB reference SQL."""

from __future__ import annotations

import glob
import math
import os

import duckdb
import pandas as pd


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.splitext(os.path.basename(path))[0]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def rows_of(df: pd.DataFrame) -> list[tuple]:
    out = [tuple(_norm(v) for v in row) for row in df.itertuples(index=False, name=None)]
    return sorted(out, key=lambda t: tuple((x is None, str(type(x)), x if x is not None else 0) for x in t))


PUBLISHED_DIGITS = 9


def one_unit_apart(a: float, b: float, digits: int = PUBLISHED_DIGITS) -> bool:
    """True when ``a`` and ``b`` differ by at most one unit in their last published digit.

    Published doubles are rounded to ``digits`` significant digits; two
    engines that add the same numbers in a different order can land on
    either side of a rounding boundary, one unit apart.
    """
    if a == b:
        return True
    m = max(abs(a), abs(b))
    if m == 0 or math.isinf(m) or math.isnan(m):
        return False
    unit = 10.0 ** (math.floor(math.log10(m)) - (digits - 1))
    return abs(a - b) <= unit * 1.001  # slack for the binary representation of decimal units


def close(a, b, rel=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            fa, fb = float(a), float(b)
            return math.isclose(fa, fb, rel_tol=rel, abs_tol=1e-12) or one_unit_apart(fa, fb)
        except (TypeError, ValueError):
            return False
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(close(x, y, rel) for x, y in zip(a, b))
    return a == b


def compare(spark_df, con, sql: str, rel: float = 1e-9) -> None:
    got = spark_df.toPandas()
    want = con.execute(sql).df()
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    g, w = rows_of(got), rows_of(want)
    assert len(g) == len(w), f"row counts differ: spark {len(g)} vs sql {len(w)}"
    bad = [(x, y) for x, y in zip(g, w) if not close(x, y, rel)]
    assert not bad, f"{len(bad)} rows differ, first: {bad[:3]}"
