"""Helpers that compare a Spark result with a DuckDB statement of it."""

from __future__ import annotations

import math
import os
from decimal import Decimal

import duckdb
import pandas as pd

TABLES = ("bill_lines", "legacy_bill_lines", "card_clusters")


def data_dir(scale: str) -> str:  # folder of one scale below TEST_DATA_DIR
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duckdb_result(sql: str, tables_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con.sql(sql).df()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if hasattr(v, "item") and not hasattr(v, "__len__"):
        v = v.item()
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        return _norm(v.tolist())
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def rows_of(df: pd.DataFrame, columns) -> list[tuple]:
    out = []
    for rec in df[list(columns)].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _close(a, b, rel=1e-9, abs_=1e-6) -> bool:
    if a is None or b is None:
        return a is None and b is None
    num = (int, float)
    if isinstance(a, num) and isinstance(b, num) and not isinstance(a, bool) and not isinstance(b, bool):
        if math.isinf(a) or math.isinf(b):
            return a == b
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    return a == b


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((1, 0, ""))
        elif isinstance(v, (int, float)) and not isinstance(v, bool):
            out.append((0, float(v), ""))
        else:
            out.append((0, 0, str(v)))
    return tuple(out)


def assert_same_rows(spark_pdf: pd.DataFrame, expected: pd.DataFrame, columns,
                     key=None, rel=1e-9, abs_=1e-6) -> None:
    """Assert two results hold the same rows (order-free, floats by tolerance)."""
    got = rows_of(spark_pdf, columns)
    want = rows_of(expected, columns)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    idx = [list(columns).index(k) for k in key] if key else range(len(columns))
    got.sort(key=lambda r: _sort_key([r[i] for i in idx]))
    want.sort(key=lambda r: _sort_key([r[i] for i in idx]))
    for g, w in zip(got, want):
        assert _close(g, w, rel, abs_), f"row differs:\n got  {g}\n want {w}"
