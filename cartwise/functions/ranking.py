"""Distributed global ranking.

A window with an ORDER BY but no PARTITION BY runs in a single task. For
tables with one row per household that does not scale, so positions are
computed from a range-partitioned sort instead: each partition numbers its
own rows and adds the row count of all partitions before it. The indexed
rows are checkpointed so that every later use sees the same numbering.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartwise.sources.sinks import checkpointed

_PART, _ROWID = "_rank_part", "_rank_rowid"


def with_global_index(df: DataFrame, order: list[Column], out: str = "row_index") -> DataFrame:
    """Add `out`, the 0-based position of each row under the total `order`."""
    indexed = checkpointed(
        df.orderBy(*order).withColumn(_PART, F.spark_partition_id()).withColumn(_ROWID, F.monotonically_increasing_id())
    )
    # One row per partition: a window over it is bounded by the partition count.
    counts = indexed.groupBy(_PART).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(_PART, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    local = F.col(_ROWID) - F.shiftleft(F.col(_PART).cast("bigint"), 33)
    return (
        indexed.join(F.broadcast(offsets), _PART)
        .withColumn(out, local + F.col("_offset"))
        .drop(_PART, _ROWID, "_offset")
    )


def tile_of(index: Column, total: Column, tiles: int) -> Column:
    """Tile number (1-based) of a 0-based position among `total` rows, with
    tiles as equal as possible and the earlier tiles one larger."""
    q = F.floor(total / tiles)
    r = total - q * tiles
    big = r * (q + 1)
    return F.when(index < big, F.floor(index / (q + 1)) + 1).otherwise(
        r + F.floor((index - big) / F.greatest(q, F.lit(1))) + 1
    ).cast("int")


def global_ntile(df: DataFrame, tiles: int, order: list[Column], out: str) -> DataFrame:
    """Add `out` = ntile(`tiles`) over the total `order`, computed in parallel."""
    indexed = with_global_index(df, order, "_pos")
    total = indexed.agg(F.count(F.lit(1))).scalar()
    return indexed.withColumn(out, tile_of(F.col("_pos"), total, tiles)).drop("_pos")
