"""Helpers for comparing query results with plain SQL run by DuckDB over the same tables."""

from __future__ import annotations

import datetime
import decimal
import math
import os

import duckdb

INPUT_TABLES = ("order_lines", "customer_updates", "product_listings", "postal_areas")


def duck_views(tables_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with each input table of ``tables_dir`` registered as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in INPUT_TABLES:
        path = f"{tables_dir}/{name}.parquet"
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm_value(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    return v


def _sort_key(row):
    return tuple((x is None, str(x)) for x in row)


def normalized(rows) -> list[tuple]:
    """Rows as comparable tuples, in a canonical order (row order is checked separately)."""
    return sorted((tuple(norm_value(x) for x in r) for r in rows), key=_sort_key)
