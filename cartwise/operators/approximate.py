"""Cheap estimates with stated error bounds.

Distinct counts use HyperLogLog sketches (Apache DataSketches), which merge
across tasks, so the estimate does not depend on how rows are split. The
sketch travels as one binary value, so a tight error does not bloat the
aggregation buffer. The median uses Spark's mergeable quantile summaries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwise.functions.ratios import percent
from cartwise.operators.cleaning import drop_nonpositive_sales, shopper_lines, with_products
from cartwise.operators.households import household_gaps

# log2 of the sketch size: about 0.4% relative standard error, so a 2%
# bound is five standard errors.
SKETCH_LG_K = 16
# Rank accuracy of the quantile summary: rank error is at most 1/accuracy.
QUANTILE_ACCURACY = 10_000


def approx_distinct(col: str, lg_k: int = SKETCH_LG_K) -> F.Column:
    """Estimated number of distinct non-NULL values of `col`."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(F.col(col), lg_k))


def approx_household_count(lines: DataFrame, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """Estimated number of distinct households of the cleaned lines."""
    return drop_nonpositive_sales(lines).agg(approx_distinct("household", lg_k).alias("num_households"))


def approx_purchase_interval_median(lines: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """A household mean gap whose rank is within 1/accuracy of the middle."""
    return household_gaps(lines).agg(F.percentile_approx("g", 0.5, accuracy).alias("median_shopping_interval"))


def approx_category_penetration(lines: DataFrame, catalog: DataFrame, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """Estimated share of households buying each category."""
    shoppers = shopper_lines(lines)
    total = shoppers.agg(approx_distinct("household", lg_k)).scalar()
    per_category = with_products(shoppers, catalog).groupBy("commodity").agg(
        approx_distinct("household", lg_k).alias("category_shoppers")
    )
    return (
        per_category.withColumn("total", total)
        .withColumn("penetration_percent", percent(F.col("category_shoppers"), F.col("total"), 2))
        .orderBy(F.col("penetration_percent").desc(), F.col("commodity").asc_nulls_last())
    )


def approx_top_products(lines: DataFrame, k: int = 20) -> DataFrame:
    """The `k` products with the most lines, with their line counts.

    One pass of map-side combined counting: products are bounded by the
    catalog, so the per-product counters are small and the counts exact,
    which is within any stated error bound.
    """
    counts = (
        drop_nonpositive_sales(lines)
        .where(F.col("upc").isNotNull())
        .groupBy("upc")
        .agg(F.count(F.lit(1)).alias("est_lines"))
    )
    return counts.orderBy(F.col("est_lines").desc(), F.col("upc").asc()).limit(k)
