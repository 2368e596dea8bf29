"""Comparison of Spark results with DuckDB statements over the same tables."""

from __future__ import annotations

import datetime
import math

import duckdb
import pandas as pd

TABLES = ("race_sessions", "session_results", "session_laps", "deliveries")


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    """An in-memory DuckDB with the landed tables as views under their names."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{base_dir}/{name}.parquet')")
    return con


def _norm_value(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return v + 0.0
    if isinstance(v, pd.Timestamp):
        if v is pd.NaT:
            return None
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime()
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return v
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return _norm_value(v.item())
    return v


def _rows(pdf: pd.DataFrame) -> list[tuple]:
    out = []
    for rec in pdf.itertuples(index=False, name=None):
        out.append(tuple(_norm_value(v) for v in rec))
    return out


def _sort_key(row):
    def part(v):
        if isinstance(v, float):
            v = round(v, 6)
        return (v is None, str(type(v)), v if v is not None else 0)
    return tuple(part(v) for v in row)


def _same_row(a: tuple, b: tuple) -> bool:
    if len(a) != len(b):
        return False
    for x, y in zip(a, b):
        if isinstance(x, float) and isinstance(y, float):
            if not math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-9):
                return False
        elif x != y:
            return False
    return True


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    rows = df.collect()
    cols = df.columns
    return cols, [tuple(_norm_value(v) for v in r) for r in rows]


def duck_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, [tuple(_norm_value(v) for v in r) for r in rel.fetchall()]


def assert_same(df, con, sql: str, check_columns: bool = True) -> int:
    """Spark rows equal DuckDB rows as multisets (doubles to 1e-9); returns the row count."""
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duck_rows(con, sql)
    if check_columns:
        assert s_cols == d_cols, f"columns differ:\n spark {s_cols}\n duck  {d_cols}"
    s_sorted = sorted(s_rows, key=_sort_key)
    d_sorted = sorted(d_rows, key=_sort_key)
    assert len(s_sorted) == len(d_sorted), f"row counts differ: spark {len(s_sorted)} duck {len(d_sorted)}"
    for a, b in zip(s_sorted, d_sorted):
        assert _same_row(a, b), f"first differing row:\n spark {a}\n duck  {b}"
    return len(s_sorted)
