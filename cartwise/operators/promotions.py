"""Promotion effects: sales in promoted store-weeks against the rest, and
units per line by in-store display type and by mailer placement, and
repurchase after a first purchase made on promotion.

The promotion calendar is bounded (a few hundred thousand rows whatever
the line volume), so it is broadcast once its size has been checked.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartwise.functions.joins import join_dimension
from cartwise.functions.ratios import cents, percent, round_ratio, rounded_parts
from cartwise.operators.brands import shopper_products, usage_by_shopper_type
from cartwise.operators.cleaning import distinct_promos, drop_nonpositive_sales, with_products

PROMO_KEY = ["upc", "store", "week"]
LAST_WEEK = 104
NO_PROMOTION = "none"


def keyed_promos(promos: DataFrame) -> DataFrame:
    """Distinct promotion rows with a upc, store and week."""
    return distinct_promos(promos).where(
        F.col("upc").isNotNull() & F.col("store").isNotNull() & F.col("week").isNotNull()
    )


def promo_sales_lift(lines: DataFrame, catalog: DataFrame, promos: DataFrame) -> DataFrame:
    """Per category: lines, units and sales in store-weeks where the product
    was promoted, against the others, and the promoted share of units."""
    keys = keyed_promos(promos).select(*PROMO_KEY).distinct().withColumn("_promoted", F.lit(True))
    joined = join_dimension(with_products(drop_nonpositive_sales(lines), catalog), keys, PROMO_KEY, "left")
    promoted = F.col("_promoted").isNotNull()
    zero_money = F.lit(0).cast("decimal(28,2)")
    out = joined.groupBy("commodity").agg(
        F.count_if(promoted).alias("promoted_lines"),
        F.count_if(~promoted).alias("other_lines"),
        F.coalesce(F.sum(F.when(promoted, F.col("units"))), F.lit(0)).cast("bigint").alias("promoted_units"),
        F.coalesce(F.sum(F.when(~promoted, F.col("units"))), F.lit(0)).cast("bigint").alias("other_units"),
        F.coalesce(F.sum(F.when(promoted, F.col("dollar_sales"))), zero_money).alias("promoted_sales"),
        F.coalesce(F.sum(F.when(~promoted, F.col("dollar_sales"))), zero_money).alias("other_sales"),
    )
    all_units = F.col("promoted_units") + F.col("other_units")
    return out.withColumn(
        "promoted_unit_share", F.when(all_units != 0, percent(F.col("promoted_units"), all_units, 2))
    )


def switcher_promo_usage(lines: DataFrame, catalog: DataFrame, promos: DataFrame) -> DataFrame:
    """Within each category, the mean percent of baskets with a promoted
    product of brand switchers against single-brand loyalists."""
    keys = keyed_promos(promos).select(*PROMO_KEY).distinct().withColumn("_promoted", F.lit(True))
    joined = join_dimension(shopper_products(lines, catalog), keys, PROMO_KEY, "left")
    return usage_by_shopper_type(joined, F.col("_promoted").isNotNull(), "avg_promo_usage_percent")


def _placement_effect(lines: DataFrame, catalog: DataFrame, promos: DataFrame, placement: str, out: str) -> DataFrame:
    """Per category and value of the promotion column `placement`: lines,
    units and units per line. A line counts under every distinct value its
    promotion rows name (NULL is a value of its own); a line with no
    promotion row counts under 'none'."""
    values = keyed_promos(promos).select(*PROMO_KEY, placement).distinct().withColumn("_matched", F.lit(True))
    joined = join_dimension(with_products(drop_nonpositive_sales(lines), catalog), values, PROMO_KEY, "left")
    value = F.when(F.col("_matched").isNull(), F.lit(NO_PROMOTION)).otherwise(F.col(placement))
    counts = joined.withColumn(out, value).groupBy("commodity", out).agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("units").cast("bigint").alias("units"),
        F.count("units").alias("_with_units"),
    )
    return counts.select(
        "commodity", out, "lines", "units", round_ratio(F.col("units"), F.col("_with_units"), 4).alias("units_per_line")
    )


def promo_display_effect(lines: DataFrame, catalog: DataFrame, promos: DataFrame) -> DataFrame:
    """Per category and in-store display type: lines, units and units per line."""
    return _placement_effect(lines, catalog, promos, "display_desc", "display")


def promo_feature_effect(lines: DataFrame, catalog: DataFrame, promos: DataFrame) -> DataFrame:
    """Per category and mailer placement: lines, units and units per line."""
    return _placement_effect(lines, catalog, promos, "feature_desc", "feature")


def _nulls_last(c: str):
    return [F.col(c).isNull(), F.col(c)]


def promo_trial_retention(lines: DataFrame, catalog: DataFrame, promos: DataFrame) -> DataFrame:
    """Per category: households whose first purchase of a brand was made in
    a store-week where that product was promoted, and how many bought the
    brand again in that category on a later day outside a promotion.

    The first line of a (household, brand) is the smallest by day, time of
    day, basket and upc (NULLs last), promoted lines first; it is found with
    a min over a struct, combined map-side, as for coupon trials.
    """
    keys = keyed_promos(promos).select(*PROMO_KEY).distinct().withColumn("_promoted", F.lit(1))
    joined = join_dimension(shopper_products(lines, catalog), keys, PROMO_KEY, "left").withColumn(
        "promoted", F.coalesce(F.col("_promoted"), F.lit(0))
    )
    order_key = F.struct(
        *_nulls_last("day"),
        *_nulls_last("time_of_transaction"),
        *_nulls_last("basket"),
        *_nulls_last("upc"),
        -F.col("promoted"),
        F.col("commodity"),
    )
    trials = (
        joined.groupBy("household", "brand")
        .agg(F.min(F.struct(order_key.alias("key"), F.col("promoted"), F.col("day"), F.col("commodity"))).alias("f"))
        .where(F.col("f.promoted") == 1)
        .select("household", "brand", F.col("f.day").alias("day"), F.col("f.commodity").alias("commodity"))
    )
    last_plain = (
        joined.where((F.col("promoted") == 0) & F.col("brand").isNotNull())
        .groupBy("household", "brand", "commodity")
        .agg(F.max("day").alias("last_plain_day"))
    )
    retained = trials.join(last_plain, ["household", "brand", "commodity"], "left").select(
        "commodity", "household", F.coalesce(F.col("last_plain_day") > F.col("day"), F.lit(False)).cast("int").alias("r")
    )
    per_household = retained.groupBy("commodity", "household").agg(F.max("r").alias("r"))
    counts = per_household.groupBy("commodity").agg(
        F.count(F.lit(1)).alias("total_promo_trial_households"),
        F.count_if(F.col("r") == 1).alias("retained_without_promotion"),
    )
    return counts.withColumn(
        "retention_rate_percent", percent(F.col("retained_without_promotion"), F.col("total_promo_trial_households"), 2)
    ).orderBy(F.col("commodity").asc_nulls_last())


def promo_discount_depth(lines: DataFrame, promos: DataFrame) -> DataFrame:
    """Per promoted product, store and week with sales: how far its price lies
    below the last price there without a promotion, however long ago.

    Prices are what was paid per unit without coupons, to 4 places. They are added
    up by product, store and week first, so looking back takes at most one row for
    each week. A price without an earlier regular one has NULL in its place.
    """
    sold = lines.where("dollar_sales > 0 AND units > 0 AND coupon = 0 AND upc IS NOT NULL AND store IS NOT NULL AND week IS NOT NULL")
    price = rounded_parts(cents(F.sum("dollar_sales")), F.sum("units") * 100, 4)
    prices = sold.groupBy(*PROMO_KEY).agg(price.alias("parts"))
    keys = keyed_promos(promos).select(*PROMO_KEY).distinct().withColumn("_promoted", F.lit(True))
    prices = join_dimension(prices, keys, PROMO_KEY, "left")
    before = Window.partitionBy("upc", "store").orderBy("week").rowsBetween(Window.unboundedPreceding, -1)
    regular = F.last(F.when(F.col("_promoted").isNull(), F.struct("week", "parts")), ignorenulls=True).over(before)
    prices = prices.withColumn("regular", regular).where("_promoted")

    def money(parts: str) -> Column:
        return (F.col(parts) / 10_000).cast("decimal(28,4)")

    return prices.select(
        *PROMO_KEY,
        money("parts").alias("promo_price"),
        F.col("regular.week").alias("regular_week"),
        money("regular.parts").alias("regular_price"),
        percent(F.col("regular.parts") - F.col("parts"), F.col("regular.parts"), 2).alias("discount_percent"),
    )


def promotion_runs(promos: DataFrame, span: int) -> DataFrame:
    """Unbroken series of promoted weeks per product and store: first_week, last_week,
    and before and after, the weeks without a promotion among the `span` weeks on
    either side."""
    in_study = F.col("week").between(1, LAST_WEEK)
    weeks = keyed_promos(promos).where(in_study).groupBy("upc", "store").agg(F.sort_array(F.collect_set("week")).alias("weeks"))

    def is_promoted(week: Column) -> Column:
        return F.array_contains("weeks", week)

    def quiet(first: Column, last: Column) -> Column:
        return F.filter(F.sequence(first, last), lambda week: week.between(1, LAST_WEEK) & ~is_promoted(week))

    starts = F.filter("weeks", lambda week: ~is_promoted(week - 1)).alias("first_week")
    ends = F.filter("weeks", lambda week: ~is_promoted(week + 1)).alias("last_week")
    runs = weeks.select("upc", "store", "weeks", starts, ends)
    runs = runs.select("upc", "store", "weeks", F.explode(F.arrays_zip("first_week", "last_week")).alias("run")).select("upc", "store", "weeks", "run.*")
    first, last = F.col("first_week"), F.col("last_week")
    return runs.select("upc", "store", "first_week", "last_week", quiet(first - span, first - 1).alias("before"), quiet(last + 1, last + span).alias("after"))


def promo_before_after(lines: DataFrame, promos: DataFrame, span: int = 4) -> DataFrame:
    """Per run of promoted weeks of a product in a store: units and sales in the
    `span` weeks before it, during it and in the `span` weeks after it.

    Promoted weeks and weeks outside the study don't count as before or after;
    weeks_before and weeks_after tell how many are left. Runs without sales have 0.
    """
    sold = drop_nonpositive_sales(lines).where("upc IS NOT NULL AND store IS NOT NULL AND week IS NOT NULL")
    sold = sold.groupBy(*PROMO_KEY).agg(F.sum("units").alias("units"), F.sum("dollar_sales").alias("sales"))
    phases = {"before": F.col("before"), "during": F.sequence("first_week", "last_week"), "after": F.col("after")}
    weeks = F.flatten(F.array(*(F.arrays_zip(own.alias("week"), F.array_repeat(F.lit(phase), F.size(own)).alias("phase")) for phase, own in phases.items())))
    run = ["upc", "store", "first_week", "last_week", "weeks_before", "weeks_after"]
    runs = promotion_runs(promos, span).withColumns({"weeks_before": F.size("before"), "weeks_after": F.size("after")})
    runs = runs.select(*run, F.explode(weeks).alias("at")).select(*run, "at.*")

    def total(column: str, kind: str) -> list[Column]:
        return [F.coalesce(F.sum(F.when(F.col("phase") == phase, F.col(column))), F.lit(0)).cast(kind).alias(f"{column}_{phase}") for phase in phases]

    return runs.join(sold, PROMO_KEY, "left").groupBy(*run).agg(*total("units", "bigint"), *total("sales", "decimal(28,2)"))
