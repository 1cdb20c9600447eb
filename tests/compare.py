"""Compare a Spark result with a DuckDB result as multisets of canonical rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import duckdb

FEEDS = ["customer_feed", "order_feed", "line_feed", "master_feed", "delete_feed"]


def canonical(value):
    if value is None:
        return None
    if isinstance(value, bool):
        return value
    if isinstance(value, Decimal):
        return format(value.normalize(), "f") if value != 0 else "0"
    if isinstance(value, float):
        return round(value, 6)
    if isinstance(value, int):
        return value
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(value, dt.date):
        return value.isoformat()
    return value


def canonical_rows(rows) -> list[tuple]:
    out = [tuple(canonical(v) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def duckdb_rows(feeds_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in FEEDS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{feeds_dir}/{name}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def diff(spark_df, feeds_dir: str, sql: str, limit: int = 5) -> str | None:
    """None when equal, else a short description of the first differences."""
    s_cols, s_rows = spark_rows(spark_df)
    d_cols, d_rows = duckdb_rows(feeds_dir, sql)
    if s_cols != d_cols:
        return f"columns differ: spark={s_cols} duckdb={d_cols}"
    a, b = canonical_rows(s_rows), canonical_rows(d_rows)
    if a == b:
        return None
    from collections import Counter

    ca, cb = Counter(a), Counter(b)
    only_s = list((ca - cb).elements())[:limit]
    only_d = list((cb - ca).elements())[:limit]
    return f"rows spark={len(a)} duckdb={len(b)}; only spark: {only_s}; only duckdb: {only_d}"
