"""Helpers that run reference SQL in DuckDB and compare its rows with a Spark result."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

VIEWS = ["destinations", "travelers", "visit_history", "reviews", "feedback_log", "trip_requests"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in VIEWS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    return con


def _norm(v, places):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, places)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, places) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def sql_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duck(data_dir)
    rel = con.sql(sql)
    return list(rel.columns), rel.fetchall()


def assert_same(df, data_dir: str, sql: str, places: int = 6, ignore: tuple[str, ...] = ()) -> None:
    """The Spark DataFrame and the SQL return the same columns and the same multiset of rows
    (floats compared after rounding to `places` decimals)."""
    cols, expected = sql_rows(data_dir, sql)
    assert [c for c in df.columns if c not in ignore] == [c for c in cols if c not in ignore], (df.columns, cols)
    keep = [i for i, c in enumerate(cols) if c not in ignore]
    got = [tuple(_norm(r[i], places) for i in keep) for r in df.collect()]
    exp = [tuple(_norm(r[i], places) for i in keep) for r in expected]
    got.sort(key=_key)
    exp.sort(key=_key)
    assert len(got) == len(exp), (len(got), len(exp))
    for g, e in zip(got, exp):
        assert g == e, (g, e)
