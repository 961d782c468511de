"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import decimal
import math
import os

import duckdb

from fleetledger.schemas import TABLES


def duck(folder: str, sql: str):
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return v.normalize() if v == v else v
    return v


def _key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def rows_of(df):
    return sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=_key)


def compare(df, folder: str, sql: str):
    """Return a list of problems (empty when the multisets of rows agree)."""
    cols, rows = duck(folder, sql)
    problems = []
    if [c.lower() for c in df.columns] != [c.lower() for c in cols]:
        problems.append(f"columns differ: spark={df.columns} sql={cols}")
        return problems
    got = rows_of(df)
    want = sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)
    if got != want:
        extra = [r for r in got if r not in want][:5]
        missing = [r for r in want if r not in got][:5]
        problems.append(f"rows differ: spark={len(got)} sql={len(want)} extra={extra} missing={missing}")
    return problems
