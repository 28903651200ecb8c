"""Compare a Spark result with the same question answered by DuckDB over the same Parquet files."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd


def duck(tables_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for f in sorted(Path(tables_dir).glob("*.parquet")):
        con.execute(f"CREATE VIEW {f.stem} AS SELECT * FROM read_parquet('{f}')")
    return con.execute(sql).df()


def _norm(v) -> str:
    if v is None or v is pd.NaT or v is pd.NA:
        return "<null>"
    if isinstance(v, (list, tuple, np.ndarray)):
        return "[" + ",".join(_norm(x) for x in v) + "]"
    if isinstance(v, (bool, np.bool_)):
        return str(bool(v))
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, (int, np.integer)):
        return str(int(v))
    if isinstance(v, (float, np.floating)):
        v = float(v)
        if math.isnan(v):
            return "<null>"
        if v.is_integer() and abs(v) < 1e15:
            return str(int(v))
        return "%.9g" % v
    if isinstance(v, (dt.date, dt.datetime, pd.Timestamp, np.datetime64)):
        return pd.Timestamp(v).isoformat()
    return str(v)


def rows_of(pdf: pd.DataFrame) -> list[tuple[str, ...]]:
    return sorted(tuple(_norm(v) for v in row) for row in pdf.itertuples(index=False, name=None))


def assert_same_rows(got, expected: pd.DataFrame, columns: list[str] | None = None) -> None:
    """Multiset equality of rows, floats to 9 significant digits, NULL and NaN alike."""
    got_pdf = got.toPandas() if hasattr(got, "toPandas") else got
    if columns is not None:
        assert list(got_pdf.columns) == columns, f"columns {list(got_pdf.columns)} != {columns}"
    assert list(got_pdf.columns) == list(expected.columns), (
        f"columns {list(got_pdf.columns)} != {list(expected.columns)}"
    )
    a, b = rows_of(got_pdf), rows_of(expected)
    if a != b:
        sa, sb = set(a), set(b)
        only_got = [r for r in a if r not in sb][:5]
        only_exp = [r for r in b if r not in sa][:5]
        raise AssertionError(
            f"{len(a)} rows vs {len(b)} expected\nonly in result: {only_got}\nonly expected: {only_exp}"
        )
