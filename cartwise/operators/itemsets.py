"""Frequent sets of (category, brand) items bought together in baskets,
mined with MLlib's parallel FP-growth."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwise.operators.cleaning import drop_nonpositive_sales, with_products
from cartwise.sources.sinks import checkpointed


def basket_item_sets(lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """(basket, items): each basket's set of 'commodity|brand' items.

    NULL brands are left out; a NULL commodity is written as empty text. A
    basket's set is bounded by its own lines.
    """
    joined = with_products(drop_nonpositive_sales(lines).where(F.col("basket").isNotNull()), catalog)
    item = F.concat(F.coalesce(F.col("commodity"), F.lit("")), F.lit("|"), F.col("brand"))
    return (
        joined.where(F.col("brand").isNotNull())
        .groupBy("basket")
        .agg(F.array_sort(F.collect_set(item)).alias("items"))
    )


def frequent_brand_sets(lines: DataFrame, catalog: DataFrame, min_baskets: int = 20) -> DataFrame:
    """Item sets of size two or more contained in at least `min_baskets`
    baskets, with their sizes and basket counts."""
    baskets = checkpointed(basket_item_sets(lines, catalog))
    n = baskets.count()
    if n == 0:
        return lines.sparkSession.createDataFrame([], "items array<string>, size int, num_baskets bigint")
    # FP-growth keeps sets with count >= ceil(minSupport * n); half a basket
    # below the bound keeps that ceiling exactly at min_baskets.
    support = min(1.0, max(min_baskets - 0.5, 0.5) / n)
    model = FPGrowth(itemsCol="items", minSupport=support, minConfidence=1.0).fit(baskets)
    sets = model.freqItemsets.where(F.size("items") >= 2).where(F.col("freq") >= min_baskets)
    return sets.select(
        F.array_sort("items").alias("items"), F.size("items").alias("size"), F.col("freq").alias("num_baskets")
    )
