"""Joins against dimension tables whose size is checked before broadcast."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest number of rows a dimension may have to be broadcast to every task.
# The product catalog (a few thousand rows) and the promotion calendar (a few
# hundred thousand keys) stay below it at any data size.
BROADCAST_ROW_LIMIT = 2_000_000


def join_dimension(fact: DataFrame, dim: DataFrame, on, how: str = "inner", limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Join `fact` to `dim`, broadcasting `dim` only if it has at most `limit` rows.

    Counting the dimension is a small job; beyond the limit the join is left
    to the planner (a shuffle join, re-planned by adaptive execution).
    """
    small = dim.limit(limit + 1).count() <= limit
    return fact.join(F.broadcast(dim) if small else dim, on, how)
