"""Order-insensitive comparison of Spark results with DuckDB reference results."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from decimal import Decimal

import duckdb

TABLES = ["api_payloads", "book_a_offers", "book_b_offers", "market_aliases", "bookmakers", "events", "alias_entries"]


def canon(value, digits: int = 9):
    """A hashable, engine-neutral form of one value."""
    if value is None:
        return None
    if isinstance(value, bool):
        return value
    if isinstance(value, (float, Decimal)):
        f = float(value)
        if math.isnan(f):
            return "nan"
        return round(f, digits) + 0.0
    if isinstance(value, int):
        return value
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, dict):
        return tuple(canon(v, digits) for v in value.values())
    if isinstance(value, (list, tuple)):
        return tuple(canon(v, digits) for v in value)
    if hasattr(value, "asDict"):
        return tuple(canon(v, digits) for v in value)
    return value


def spark_rows(df, columns=None):
    cols = columns or df.columns
    return Counter(canon(tuple(r[c] for c in cols)) for r in df.select(*cols).collect())


def duck_connect(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    return con


def duck_rows(con, sql: str, columns=None):
    rel = con.sql(sql)
    names = rel.columns
    idx = [names.index(c) for c in columns] if columns else list(range(len(names)))
    return Counter(canon(tuple(r[i] for i in idx)) for r in rel.fetchall())


def diff(a: Counter, b: Counter, limit: int = 5) -> str:
    only_a = list((a - b).elements())[:limit]
    only_b = list((b - a).elements())[:limit]
    return f"spark-only {sum((a - b).values())}: {only_a}\nsql-only {sum((b - a).values())}: {only_b}"
