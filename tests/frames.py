"""Comparing Spark results with DuckDB results as multisets of rows."""

from __future__ import annotations

import math
from collections import Counter
from datetime import date, datetime

import duckdb
import pandas as pd

from fleetlens.schemas import TABLES


def duckdb_over(root: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with each inventory table as a view of its name."""
    con = duckdb.connect()
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    return con


def _value(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        # Integer columns with NULLs arrive from Spark as floats.
        return int(v) if v.is_integer() else round(v, 6)
    if isinstance(v, pd.Timestamp):
        return None if pd.isna(v) else v.to_pydatetime().isoformat(sep=" ")
    if isinstance(v, datetime):
        return v.isoformat(sep=" ")
    if isinstance(v, date):
        # DuckDB hands dates to pandas as timestamps at midnight.
        return f"{v.isoformat()} 00:00:00"
    if hasattr(v, "item"):
        return _value(v.item())
    if isinstance(v, (list, tuple)):
        return tuple(_value(x) for x in v)
    return v


def rows_of(pdf: pd.DataFrame) -> Counter:
    out = Counter()
    for rec in pdf.astype(object).itertuples(index=False, name=None):
        out[tuple(_value(v) for v in rec)] += 1
    return out


def compare(spark_df, con: duckdb.DuckDBPyConnection, sql: str) -> tuple[bool, str]:
    """Run both sides; return (equal, message describing the difference)."""
    got = spark_df.toPandas()
    want = con.sql(sql).df()
    if list(got.columns) != list(want.columns):
        return False, f"columns differ: {list(got.columns)} vs {list(want.columns)}"
    g, w = rows_of(got), rows_of(want)
    if g == w:
        return True, f"{sum(g.values())} rows"
    extra = list((g - w).items())[:5]
    missing = list((w - g).items())[:5]
    return False, (
        f"spark {sum(g.values())} rows, duckdb {sum(w.values())} rows; "
        f"only in spark {extra}; only in duckdb {missing}"
    )
