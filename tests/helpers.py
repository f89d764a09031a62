"""Comparison helpers: Spark results against DuckDB reference SQL or plain Python."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ("charge_station", "charge_pile", "app_user", "membership_product", "coupon", "charging_order",
          "raw_session", "device_event", "order_event", "wallet_event", "account_event", "prediction_doc")


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(root, t + '.parquet')}')")
    return con


def _norm(value):
    if isinstance(value, float):
        return None if math.isnan(value) else value
    if isinstance(value, dt.datetime) and value.tzinfo is not None:
        return value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if hasattr(value, "item") and not isinstance(value, (list, tuple, dict)):
        return _norm(value.item())
    if isinstance(value, dict):
        return tuple(_norm(v) for v in value.values())
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    return value


def _sort_key(row: tuple) -> str:
    return repr(tuple(round(v, 6) if isinstance(v, float) else v for v in row))


def rows_of(frame) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in row) for row in frame.collect()), key=_sort_key)


def sql_rows(root: str, sql: str) -> list[tuple]:
    con = duck(root)
    try:
        return sorted((tuple(_norm(v) for v in row) for row in con.execute(sql).fetchall()), key=_sort_key)
    finally:
        con.close()


def assert_same(actual: list[tuple], expected: list[tuple]) -> None:
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for a, e in zip(actual, expected):
        assert len(a) == len(e)
        for x, y in zip(a, e):
            if isinstance(x, float) and isinstance(y, float):
                assert math.isclose(x, y, rel_tol=1e-6, abs_tol=1e-6), (a, e)
            else:
                assert x == y, (a, e)
