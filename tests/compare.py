"""Compare a Spark result with a DuckDB reference query, as bags of rows."""

from __future__ import annotations

import math
from collections import Counter
from decimal import Decimal

import duckdb

TABLES = ("basket_lines", "product_catalog", "promo_calendar")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with the three tables of `folder` as views."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v, places: int):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (float, Decimal)):
        f = float(v)
        if math.isnan(f):
            return "nan"
        return round(f, places)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, places) for x in v)
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


def normalize(rows, places: int = 6) -> Counter:
    return Counter(tuple(_norm(v, places) for v in r) for r in rows)


def diff(spark_rows, duck_rows, places: int = 6) -> str:
    """Empty string when equal, else a short description of the difference."""
    a, b = normalize(spark_rows, places), normalize(duck_rows, places)
    if a == b:
        return ""
    only_a, only_b = a - b, b - a
    return (
        f"spark {sum(a.values())} rows, reference {sum(b.values())} rows; "
        f"only in spark: {list(only_a.items())[:5]}; only in reference: {list(only_b.items())[:5]}"
    )
