"""Shuffles whose tasks stay small, however large the tables are.

The number of shuffle partitions of a session is fixed, so what one task has to hold
grows with the tables. Rows that are dealt out in portions come in more tasks instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows that one task aggregates at a time.
PORTION_ROWS = 1 << 18


def in_portions(df: DataFrame, rows: int, *keys: str) -> DataFrame:
    """`df`, of at most about `rows` rows, dealt out by `keys`. Grouping it by these
    and further columns needs no other shuffle."""
    return df.repartition(max(1 + rows // PORTION_ROWS, df.sparkSession.sparkContext.defaultParallelism), *keys)


def frequent_values(df: DataFrame, rows: int, column: str) -> list:
    """All values of `column` that fill more than a portion of `df`, of at most about
    `rows` rows, and maybe some others. There are few, however large `df` is."""
    share = min(1.0, max(1e-4, PORTION_ROWS / max(1, rows)))
    found = df.select(column).freqItems([column], share).first()
    return list(found[0] or []) if found else []


def distinct_counts(df: DataFrame, rows: int, keys: list[str], counted: str, out: str) -> DataFrame:
    """For each combination of `keys`, the number of distinct non-NULL values of `counted`."""
    known = df.where(F.col(counted).isNotNull()).select(*keys, counted)
    return in_portions(known, rows, *keys, counted).distinct().groupBy(*keys).agg(F.count("*").alias(out))


def with_counts(totals: DataFrame, keys: list[str], *counts: DataFrame) -> DataFrame:
    """`totals` with the last column of each of `counts`, 0 where it has no row. NULL is a
    key like any other."""
    for count in counts:
        name, own = count.columns[-1], count.toDF(*[f"_{key}" for key in keys], count.columns[-1])
        same = [F.col(key).eqNullSafe(F.col(f"_{key}")) for key in keys]
        totals = totals.join(own, same, "left").drop(*own.columns[:-1]).withColumn(name, F.coalesce(name, F.lit(0).cast("bigint")))
    return totals
