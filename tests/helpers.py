"""Comparison helpers for tests."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb


def normalise(value):
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 9)
    if isinstance(value, decimal.Decimal):
        return value.normalize()
    if isinstance(value, dt.datetime) and value.tzinfo is not None:
        return value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(value, list):
        return tuple(normalise(v) for v in value)
    return value


def rows_of(df, columns=None):
    columns = columns or df.columns
    return sorted(
        (tuple(normalise(r[c]) for c in columns) for r in df.select(*columns).collect()),
        key=repr,
    )


def duckdb_rows(folder: str, tables: list[str], sql: str, columns: list[str]):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    rel = con.sql(f"SELECT {', '.join(columns)} FROM ({sql})")
    return sorted((tuple(normalise(v) for v in row) for row in rel.fetchall()), key=repr)


def norm_rows(rows):
    """Python-built expected rows, normalised like ``rows_of`` output."""
    return sorted((tuple(normalise(v) for v in r) for r in rows), key=repr)
