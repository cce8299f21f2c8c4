"""Compare a Spark DataFrame with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import math
import os
from datetime import date, datetime

import duckdb

TABLES = ["flight_rows", "flight_facts", "airport_dim"]


def data_root() -> str:
    """The folder holding sf0.001, sf0.01, sf0.1 and odd, from ``TEST_DATA_DIR``."""
    return os.environ["TEST_DATA_DIR"]


def duck_rows(sql: str, root: str, sources: dict[str, str] | None = None) -> tuple[list[str], list[tuple]]:
    """Run ``sql`` with the tables of ``root`` (or the given path patterns) as views."""
    con = duckdb.connect()
    paths = sources or {t: f"{root}/{t}.parquet" for t in TABLES}
    for t, path in paths.items():
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, [tuple(r) for r in cur.fetchall()]


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, date):
        return v
    return v


def _key(row):
    return tuple((v is None, "" if v is None else (round(v, 6) if isinstance(v, float) else str(v))) for v in row)


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(_norm(v) for v in r) for r in df.collect()]


def assert_same(df, sql: str, root: str, ignore: tuple[str, ...] = (), sources: dict[str, str] | None = None) -> int:
    """Assert equal column names and equal row multisets; return the row count."""
    s_names, s_rows = spark_rows(df)
    d_names, d_rows = duck_rows(sql, root, sources)
    assert s_names == d_names, f"columns differ: {s_names} vs {d_names}"
    keep = [i for i, n in enumerate(s_names) if n not in ignore]
    s_rows = sorted((tuple(r[i] for i in keep) for r in s_rows), key=_key)
    d_rows = sorted((tuple(_norm(r[i]) for i in keep) for r in d_rows), key=_key)
    assert len(s_rows) == len(d_rows), f"row counts differ: spark {len(s_rows)} vs sql {len(d_rows)}"
    for a, b in zip(s_rows, d_rows):
        assert all(_close(x, y) for x, y in zip(a, b)), f"rows differ:\n spark {a}\n sql   {b}"
    return len(s_rows)
