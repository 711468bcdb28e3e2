"""Run a check statement in DuckDB over the same parquet tables and compare rows."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import duckdb

from stakeflow.sources.schemas import LEDGER_TABLES


def duck_rows(location: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for name in (*LEDGER_TABLES, "instant_reward", "epoch_param"):
        con.execute(f"create view {name} as select * from read_parquet('{location}/{name}.parquet')")
    rel = con.sql(sql)
    return list(rel.columns), rel.fetchall()


def _norm(value):
    if isinstance(value, bytearray | memoryview):
        return bytes(value)
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 9)
    if isinstance(value, Decimal):
        return value.normalize() if value == value else value
    if isinstance(value, list | tuple):
        return tuple(_norm(v) for v in value)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    return value


def normalized(rows) -> list[tuple]:
    out = [tuple(_norm(v) for v in row) for row in rows]
    return sorted(out, key=lambda r: tuple((v is None, repr(v)) for v in r))


def assert_same(spark_df, location: str, sql: str) -> None:
    cols, expected = duck_rows(location, sql)
    assert spark_df.columns == cols, (spark_df.columns, cols)
    got = normalized([tuple(r) for r in spark_df.collect()])
    want = normalized(expected)
    assert len(got) == len(want), (len(got), len(want))
    for g, w in zip(got, want):
        assert g == w, (g, w)
