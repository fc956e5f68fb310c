"""Helpers that compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import os
from pathlib import Path

import duckdb

TABLES = ("customer_scd2", "customer_scd3", "customer_scd4_current", "customer_scd4_history",
          "customer_updates", "batch_csv_lines", "customer_registrations")
SQL_DIR = Path(__file__).resolve().parent.parent / "dimtrail" / "plans"


def sql_file(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def duck_rows(folder: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    for t in TABLES:
        p = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return [tuple(r) for r in con.execute(sql).fetchall()]


def _norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def _key(row):
    return tuple((v is None, type(v).__name__, v if v is not None else 0) for v in row)


def normalise(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def assert_same_rows(actual, expected, what: str = "") -> None:
    a, e = normalise(actual), normalise(expected)
    if a != e:
        from collections import Counter
        ca, ce = Counter(a), Counter(e)
        extra = list((ca - ce).elements())[:5]
        lost = list((ce - ca).elements())[:5]
        raise AssertionError(f"{what}: {len(a)} rows vs {len(e)} expected; "
                             f"unexpected {extra}; missing {lost}")
