"""Compare a Spark result with DuckDB SQL over the same Parquet tables, as multisets of rows."""

from __future__ import annotations

import collections
import datetime
import math

import duckdb

from cuadrante.sources.landed import LANDED_TABLES


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, datetime.datetime):
        return v.replace(microsecond=0)
    if isinstance(v, (bytes, bytearray)):
        return bytes(v)
    return v


def rows_of(df) -> collections.Counter:
    return collections.Counter(tuple(_norm(x) for x in r) for r in df.collect())


def duckdb_rows(sql: str, root: str, columns) -> collections.Counter:
    con = duckdb.connect()
    for t in LANDED_TABLES:
        con.execute(f"create view {t} as select * from read_parquet('{root}/{t}.parquet')")
    cols = ", ".join(f'"{c}"' for c in columns)
    out = con.execute(f"select {cols} from ({sql})").fetchall()
    return collections.Counter(tuple(_norm(x) for x in r) for r in out)


def assert_same(df, sql: str, root: str) -> None:
    got = rows_of(df)
    want = duckdb_rows(sql, root, df.columns)
    missing, extra = want - got, got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, {sum(extra.values())} extra; "
        f"missing e.g. {list(missing)[:3]}, extra e.g. {list(extra)[:3]}"
    )
