"""Brand, category and coupon analytics over lines joined to the catalog.

Lines are cleaned, restricted to known households where the question is
about households, and inner-joined to the distinct catalog rows on upc, so
orphan products drop out. Category is the catalog's commodity; NULL
commodity and NULL brand are values of their own unless stated otherwise.
Brand text is compared exactly as stored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartwise.functions.joins import join_dimension
from cartwise.functions.portions import distinct_counts, in_portions, with_counts
from cartwise.functions.ratios import cents, percent, percent_units, round_ratio
from cartwise.operators.cleaning import drop_nonpositive_sales, product_dimension, shopper_lines, with_products
from cartwise.operators.pairs import item_pairs

SWITCHER, LOYALIST = "Switcher", "Loyalist"
_BILLION = 10**9


def shopper_products(lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """Cleaned lines of known households joined to the distinct catalog."""
    return with_products(shopper_lines(lines), catalog)


def brand_loyalty(lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per category: households, those with exactly one brand (loyal) and
    with several (switchers), and both percents. Households whose brands are
    all NULL count in the total only."""
    # A household has several brands if its alphabetically first and last differ.
    bought = shopper_products(lines, catalog).groupBy("household", "commodity").agg(F.min("brand").alias("first"), F.max("brand").alias("last"))
    per_category = bought.groupBy("commodity").agg(
        F.count(F.lit(1)).alias("total_households"),
        F.count_if(F.col("first") == F.col("last")).alias("brand_loyals"),
        F.count_if(F.col("first") < F.col("last")).alias("switchers"),
    )
    return per_category.select(
        F.col("commodity").alias("category"),
        "total_households",
        "brand_loyals",
        percent(F.col("brand_loyals"), F.col("total_households"), 2).alias("brand_loyalty_rate"),
        "switchers",
        percent(F.col("switchers"), F.col("total_households"), 2).alias("switch_rate"),
    ).orderBy(F.col("category").asc_nulls_last())


def _nulls_last(c: str):
    return [F.col(c).isNull(), F.col(c)]


def _first_lines(joined: DataFrame) -> DataFrame:
    """Per household and brand, its first line's coupon, day and commodity, and
    last_plain_day, the last day on which it bought the brand in that commodity
    without a coupon.

    The first line is the smallest by day, time of day, basket and upc (NULLs
    last), then coupon lines first. Both are found for each commodity and then
    taken from the commodity of the first line, in one pass. Lines are shuffled
    once, by household and brand, before they are widened by the order.
    """
    order_key = F.struct(
        *_nulls_last("day"),
        *_nulls_last("time_of_transaction"),
        *_nulls_last("basket"),
        *_nulls_last("upc"),
        F.col("coupon").isNull(),
        -F.col("coupon"),
        F.col("commodity"),
    ).alias("key")
    needed = joined.select("household", "brand", "commodity", "day", "time_of_transaction", "basket", "upc", "coupon")
    by_commodity = needed.repartition("household", "brand").groupBy("household", "brand", "commodity").agg(
        F.min(F.struct(order_key, "coupon", "day")).alias("first"),
        F.max(F.when(F.col("coupon") == 0, F.col("day"))).alias("last_plain_day"),
    )
    first = by_commodity.groupBy("household", "brand").agg(F.min(F.struct("first", "commodity", "last_plain_day")).alias("f"))
    return first.select("household", "brand", "f.commodity", "f.first.coupon", "f.first.day", "f.last_plain_day")


def coupon_trials(lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per (household, brand) whose first purchase used a coupon: the trial's
    commodity, day and whether it was retained, that is whether a plain
    (coupon = 0) line of the same brand and commodity falls on a later day.
    A trial without a brand or commodity is not retained.
    """
    is_named = F.col("brand").isNotNull() & F.col("commodity").isNotNull()
    retained = F.coalesce(is_named & (F.col("last_plain_day") > F.col("day")), F.lit(False))
    first = _first_lines(shopper_products(lines, catalog)).where("coupon = 1")
    return first.select("household", "brand", "commodity", "day", retained.alias("retained"))


def trial_repurchase_gaps(lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per coupon trial: the days until the first plain line of the same
    brand and commodity on a later day (`gap_days`), NULL if there is none.

    Plain lines are first reduced to distinct shopping days per household,
    brand and commodity, at most one row per day of the period, so the join
    with the trials is bounded however many lines a household has.
    """
    joined = shopper_products(lines, catalog)
    keys = ["household", "brand", "commodity"]
    first = _first_lines(joined).where("coupon = 1").select(*keys, "day")
    plain_days = joined.where("coupon = 0 AND brand IS NOT NULL AND day IS NOT NULL").select(*keys, F.col("day").alias("_plain_day")).distinct()
    t, p = first.alias("t"), plain_days.alias("p")
    on = [F.col(f"t.{k}") == F.col(f"p.{k}") for k in keys] + [F.col("p._plain_day") > F.col("t.day")]
    return (
        t.join(p, on, "left")
        .groupBy(*[F.col(f"t.{k}").alias(k) for k in keys], F.col("t.day").alias("day"))
        .agg(F.min(F.col("p._plain_day") - F.col("t.day")).alias("gap_days"))
    )


# Repurchase windows, in days after the trial, of the retention curve; the
# last one spans the whole two-year period.
RETENTION_WINDOWS = (7, 14, 28, 56, 91, 182, 364, 728)


def coupon_trial_retention_window(
    lines: DataFrame, catalog: DataFrame, windows: tuple[int, ...] = RETENTION_WINDOWS
) -> DataFrame:
    """Per commodity with a coupon trial and per window of `w` days: trial
    households, and those whose plain repurchase of the trial brand came at
    most `w` days after the trial. Comparing windows shows how fast trial
    buyers come back; the widest window equals coupon_trial_retention."""
    gaps = trial_repurchase_gaps(lines, catalog)
    # A household counts once per commodity, by its quickest repurchase.
    per_household = gaps.groupBy("commodity", "household").agg(F.min("gap_days").alias("gap"))
    # Households per commodity and quickest gap (NULL: never repurchased):
    # at most one row per day of the period, so copying it per window is cheap.
    by_gap = per_household.groupBy("commodity", "gap").agg(F.count(F.lit(1)).alias("n"))
    per_window = by_gap.withColumn("window_days", F.explode(F.array(*[F.lit(int(w)) for w in windows])))
    counts = per_window.groupBy("commodity", "window_days").agg(
        F.sum("n").alias("total_first_coupon_users"),
        F.coalesce(F.sum(F.when(F.col("gap") <= F.col("window_days"), F.col("n"))), F.lit(0)).alias("retained_within_window"),
    )
    return counts.select(
        "commodity",
        "window_days",
        F.col("total_first_coupon_users").cast("bigint").alias("total_first_coupon_users"),
        F.col("retained_within_window").cast("bigint").alias("retained_within_window"),
        percent(F.col("retained_within_window"), F.col("total_first_coupon_users"), 2).alias("retention_rate_percent"),
    ).orderBy(F.col("commodity").asc_nulls_last(), "window_days")


def _retention(trials: DataFrame, keys: list[str], users: str, kept: str) -> DataFrame:
    per_household = trials.groupBy(*keys, "household").agg(F.max(F.col("retained").cast("int")).alias("r"))
    return per_household.groupBy(*keys).agg(
        F.count(F.lit(1)).alias(users), F.count_if(F.col("r") == 1).alias(kept)
    )


def coupon_trial_retention(lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per commodity with a coupon trial: households whose first purchase of
    a brand used a coupon, and how many bought it later without one."""
    counts = _retention(coupon_trials(lines, catalog), ["commodity"], "total_first_coupon_users", "retained_without_coupon")
    return counts.withColumn(
        "retention_rate_percent", percent(F.col("retained_without_coupon"), F.col("total_first_coupon_users"), 2)
    ).orderBy(F.col("commodity").asc_nulls_last())


def coupon_trial_retention_by_brand(lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """Coupon trial retention per commodity and brand."""
    counts = _retention(coupon_trials(lines, catalog), ["commodity", "brand"], "trial_households", "retained_households")
    return counts.withColumn(
        "retention_rate_percent", percent(F.col("retained_households"), F.col("trial_households"), 2)
    ).orderBy(F.col("commodity").asc_nulls_last(), F.col("brand").asc_nulls_last())


def loyalty_retention_report(lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """Brand loyalty and coupon-trial retention side by side, per category.
    A category without trials gets 0, 0 and NULL for the retention columns."""
    loyalty = brand_loyalty(lines, catalog)
    retention = coupon_trial_retention(lines, catalog)
    joined = loyalty.join(retention, loyalty["category"].eqNullSafe(retention["commodity"]), "left")
    return joined.select(
        loyalty["category"],
        "total_households",
        "switchers",
        "switch_rate",
        F.col("brand_loyals").alias("loyal_households"),
        F.col("brand_loyalty_rate").alias("brand_loyalty"),
        F.coalesce("total_first_coupon_users", F.lit(0)).cast("bigint").alias("total_first_coupon_users"),
        F.coalesce("retained_without_coupon", F.lit(0)).cast("bigint").alias("retained_without_coupon"),
        "retention_rate_percent",
    ).orderBy(F.col("category").asc_nulls_last())


def catalog_items(catalog: DataFrame) -> DataFrame:
    """Distinct (commodity, brand) items of the catalog with a brand."""
    return product_dimension(catalog).where(F.col("brand").isNotNull()).select("commodity", "brand").distinct()


def brand_pairs(lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """Every two (category, brand) items with brand_1 < brand_2 bought by the
    same household at any time, with the number of such households."""
    joined = shopper_products(lines, catalog).where(F.col("brand").isNotNull())
    pairs = item_pairs(joined, catalog_items(catalog), ["household"], ["commodity", "brand"], ["brand", "commodity"], "brand")
    return pairs.select(
        F.col("commodity_1").alias("category_1"),
        "brand_1",
        F.col("commodity_2").alias("category_2"),
        "brand_2",
        F.col("n").alias("num_households"),
    )


def basket_brand_pairs(lines: DataFrame, catalog: DataFrame, min_baskets: int = 2) -> DataFrame:
    """Pairs of (category, brand) items bought in the same basket, found in
    at least `min_baskets` baskets."""
    joined = with_products(drop_nonpositive_sales(lines).where(F.col("basket").isNotNull()), catalog)
    joined = joined.where(F.col("brand").isNotNull())
    pairs = item_pairs(joined, catalog_items(catalog), ["basket"], ["commodity", "brand"], ["brand", "commodity"], "brand")
    return pairs.where(F.col("n") >= min_baskets).select(
        F.col("commodity_1").alias("category_1"),
        "brand_1",
        F.col("commodity_2").alias("category_2"),
        "brand_2",
        F.col("n").alias("num_baskets"),
    )


def category_cross_shopping(lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per pair of categories (commodity_1 before commodity_2, NULL first):
    households that bought both at any time, each category's shoppers, and
    the percent of each category's shoppers who also bought the other."""
    joined = shopper_products(lines, catalog)
    categories = product_dimension(catalog).select("commodity").distinct()
    pairs = item_pairs(joined, categories, ["household"], ["commodity"], ["commodity"])
    # One row per category: bounded by the catalog, broadcast after a check.
    shoppers = joined.groupBy("commodity").agg(F.count_distinct("household").alias("n"))
    first = shoppers.select(F.col("commodity").alias("_c1"), F.col("n").alias("shoppers_1"))
    second = shoppers.select(F.col("commodity").alias("_c2"), F.col("n").alias("shoppers_2"))
    out = join_dimension(pairs, first, F.col("commodity_1").eqNullSafe(F.col("_c1")))
    out = join_dimension(out, second, F.col("commodity_2").eqNullSafe(F.col("_c2")))
    return out.select(
        "commodity_1",
        "commodity_2",
        F.col("n").alias("both_households"),
        "shoppers_1",
        "shoppers_2",
        percent(F.col("n"), F.col("shoppers_1"), 2).alias("share_of_1"),
        percent(F.col("n"), F.col("shoppers_2"), 2).alias("share_of_2"),
    )


def coupon_influence(lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per day and category: households shopping, lines with and without a
    coupon, and both shares of all the group's lines."""
    per_day = (
        shopper_products(lines, catalog)
        .groupBy("day", "commodity")
        .agg(
            F.count_distinct("household").alias("total_households"),
            F.count_if(F.col("coupon") == 1).alias("total_couponed"),
            F.count_if(F.col("coupon") == 0).alias("total_non_couponed"),
            F.count(F.lit(1)).alias("n"),
        )
    )
    return per_day.select(
        "day",
        F.col("commodity").alias("category"),
        "total_households",
        "total_couponed",
        "total_non_couponed",
        percent(F.col("total_couponed"), F.col("n"), 2).alias("coupon_rate"),
        percent(F.col("total_non_couponed"), F.col("n"), 2).alias("without_coupon_rate"),
    )


def category_penetration(lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """Percent of all shopping households (counted before the product join)
    that bought each category."""
    shoppers = shopper_lines(lines)
    total = shoppers.agg(F.count_distinct("household")).scalar()
    per_category = with_products(shoppers, catalog).groupBy("commodity").agg(
        F.count_distinct("household").alias("category_shoppers")
    )
    return (
        per_category.withColumn("total", total)
        .withColumn("penetration_percent", percent(F.col("category_shoppers"), F.col("total"), 2))
        .orderBy(F.col("penetration_percent").desc(), F.col("commodity").asc_nulls_last())
    )


def usage_by_shopper_type(joined: DataFrame, used: Column, name: str) -> DataFrame:
    """Within each category, the mean percent (`name`) of baskets with a line
    for which `used` is true, of brand switchers against single-brand loyalists.

    Lines are summed up to baskets first, each with its alphabetically first and
    last brand; a household has several brands if these differ. Each household's
    percent is held as whole billionths, so the mean does not depend on the order
    rows are summed in.
    """
    ends = [F.min("first").alias("first"), F.max("last").alias("last")]
    brands = joined.withColumns({"first": F.col("brand"), "last": F.col("brand"), "used": used})
    baskets = brands.groupBy("household", "commodity", "basket").agg(*ends, F.max("used").alias("used"))
    per_household = baskets.groupBy("household", "commodity").agg(
        *ends, F.count("basket").alias("b"), F.count_if(F.col("used") & F.col("basket").isNotNull()).alias("ub")
    )
    typed = per_household.select(
        "commodity",
        F.when(F.col("first") < F.col("last"), F.lit(SWITCHER)).otherwise(F.lit(LOYALIST)).alias("shopper_type"),
        percent_units(F.col("ub"), F.col("b"), _BILLION).alias("r"),
    )
    return (
        typed.groupBy("commodity", "shopper_type")
        .agg(F.count(F.lit(1)).alias("num_households"), F.sum("r").alias("s"), F.count("r").alias("c"))
        .select("commodity", "shopper_type", "num_households", round_ratio(F.col("s"), F.col("c") * _BILLION, 2).alias(name))
        .orderBy(F.col("commodity").asc_nulls_last(), "shopper_type")
    )


def switcher_coupon_usage(lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """Within each category, the mean coupon basket percent of brand
    switchers against single-brand loyalists (using that category's lines)."""
    return usage_by_shopper_type(shopper_products(lines, catalog), F.col("coupon") == 1, "avg_coupon_usage_percent")


def household_brand_repertoire(lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per household and category: the number of brands, the top brand's share
    of spend, and on how many shopping days the set of brands differed from that
    of the shopping day before. Lines without a brand count for none of them.

    Lines are first summed by day and brand, so that what follows has at most one
    row per brand and day for a household's category.
    """
    keys = ["household", "commodity"]
    rows, sold = lines.count(), shopper_products(lines, catalog).select(*keys, "day", "brand", "dollar_sales")
    sold = in_portions(sold, rows, *keys, "day", "brand").groupBy(*keys, "day", "brand").agg(F.sum("dollar_sales").alias("spend"))
    sold = in_portions(sold, rows, *keys)
    branded = F.when(F.col("brand").isNotNull(), F.struct("brand", "spend"))
    days = sold.groupBy(*keys, "day").agg(F.sort_array(F.collect_list(branded)).alias("bought"))
    days = days.withColumn("counts", F.col("day").isNotNull() & (F.size("bought") > 0))
    before = F.lag("bought.brand").over(Window.partitionBy(*keys, "counts").orderBy("day"))
    days = days.withColumn("changed", F.col("counts") & F.coalesce(F.col("bought.brand") != before, F.lit(False)))
    per_brand = (
        days.select(*keys, "changed", F.posexplode_outer("bought").alias("position", "item"))
        .groupBy(*keys, F.col("item.brand").alias("brand"))
        .agg(F.sum("item.spend").alias("spend"), F.count_if(F.col("changed") & (F.col("position") == 0)).alias("changes"))
    )
    return per_brand.groupBy(*keys).agg(
        F.count("brand").alias("num_brands"),
        percent(cents(F.max("spend")), cents(F.sum("spend")), 2).alias("top_brand_share"),
        F.sum("changes").alias("brand_changes"),
    )


def household_category_spend(lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per household and category: spend, units, baskets and the category's
    share of the household's spend over all its joined lines."""
    per_pair = shopper_products(lines, catalog).groupBy("household", "commodity").agg(
        F.sum("dollar_sales").alias("spend"),
        F.sum("units").cast("bigint").alias("units"),
        F.count_distinct("basket").alias("baskets"),
    )
    # One row per category the household bought: a small window per household.
    total = F.sum("spend").over(Window.partitionBy("household"))
    return per_pair.withColumn("_total", total).select(
        "household",
        "commodity",
        "spend",
        "units",
        "baskets",
        F.when(F.col("_total") > 0, percent(cents(F.col("spend")), cents(F.col("_total")), 2)).alias("spend_share"),
    )


def household_category_trajectory(lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per household and category: the first and last week bought, the
    number of distinct weeks, the mean number of weeks between them and the
    weeks from the last purchase to the last week in the data, to see which
    categories a household takes up, keeps or drops.

    The mean gap telescopes to (last - first) / (weeks - 1), NULL for a
    single week, so no per-household sort is needed.
    """
    joined = shopper_products(lines, catalog).where(F.col("week").isNotNull())
    last_week = joined.agg(F.max("week")).scalar()
    weeks = in_portions(joined.select("household", "commodity", "week"), lines.count(), "household", "commodity", "week").distinct()
    per_pair = in_portions(weeks, lines.count(), "household", "commodity").groupBy("household", "commodity").agg(
        F.min("week").alias("first_week"),
        F.max("week").alias("last_week"),
        F.count("week").alias("weeks_bought"),
    )
    span = F.col("last_week") - F.col("first_week")
    return per_pair.select(
        "household",
        "commodity",
        "first_week",
        "last_week",
        "weeks_bought",
        F.when(F.col("weeks_bought") > 1, round_ratio(span, F.col("weeks_bought") - 1, 2)).alias("avg_weeks_between"),
        (last_week - F.col("last_week")).cast("int").alias("weeks_since_last"),
    )


def weekly_category_sales(lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per week and category: sales, units, lines, baskets and households."""
    sold, rows, keys = with_products(drop_nonpositive_sales(lines), catalog), lines.count(), ["week", "commodity"]
    totals = sold.groupBy(*keys).agg(
        F.sum("dollar_sales").alias("sales"),
        F.sum("units").cast("bigint").alias("units"),
        F.count(F.lit(1)).alias("lines"),
    )
    counts = [distinct_counts(sold, rows, keys, counted, f"{counted}s") for counted in ("basket", "household")]
    return with_counts(totals, keys, *counts)


def brand_share_by_category(lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """Each brand's share of its category's spend and households."""
    joined = shopper_products(lines, catalog)
    per_brand = joined.groupBy("commodity", "brand").agg(
        F.coalesce(F.sum("dollar_sales"), F.lit(0).cast("decimal(28,2)")).alias("spend"),
        F.count_distinct("household").alias("households"),
    )
    per_category = joined.groupBy("commodity").agg(F.count_distinct("household").alias("_cat_households"))
    # Brands per category are few: a small window per category.
    cat_spend = F.sum("spend").over(Window.partitionBy("commodity"))
    return (
        per_brand.withColumn("_cat_spend", cat_spend)
        .join(per_category, per_brand["commodity"].eqNullSafe(per_category["commodity"]))
        .select(
            per_brand["commodity"],
            "brand",
            "spend",
            "households",
            F.when(F.col("_cat_spend") > 0, percent(cents(F.col("spend")), cents(F.col("_cat_spend")), 2)).alias("spend_share"),
            percent(F.col("households"), F.col("_cat_households"), 2).alias("household_share"),
        )
    )


def store_category_penetration(lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per store and category: the share of the store's households (counted
    before the product join) that bought the category there."""
    shoppers = shopper_lines(lines).where(F.col("store").isNotNull())
    per_store = shoppers.groupBy("store").agg(F.count_distinct("household").alias("store_households"))
    per_pair = with_products(shoppers, catalog).groupBy("store", "commodity").agg(
        F.count_distinct("household").alias("category_shoppers")
    )
    return per_pair.join(per_store, "store").select(
        "store",
        "commodity",
        "category_shoppers",
        "store_households",
        percent(F.col("category_shoppers"), F.col("store_households"), 2).alias("penetration_percent"),
    )


def brand_switch_transitions(lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per category, moves from one brand to another between a household's
    consecutive shopping days in that category (same brand included).

    Each (household, commodity) has at most one row per day of the study
    period, so the window that finds the previous day is small.
    """
    joined = shopper_products(lines.where(F.col("day").isNotNull()), catalog).where(F.col("brand").isNotNull())
    day_brands = joined.select("household", "commodity", "day", "brand").distinct()
    days = day_brands.select("household", "commodity", "day").distinct()
    prev = F.lag("day").over(Window.partitionBy("household", "commodity").orderBy("day"))
    steps = days.withColumn("prev_day", prev).where(F.col("prev_day").isNotNull())
    keys = ["household", "commodity"]
    from_side = day_brands.select(*keys, F.col("day").alias("prev_day"), F.col("brand").alias("from_brand"))
    to_side = day_brands.select(*keys, "day", F.col("brand").alias("to_brand"))
    # NULL commodity is a value of its own, so it is matched NULL-safely.
    s = steps.alias("s")
    f = from_side.alias("f")
    t = to_side.alias("t")
    moves = (
        s.join(
            f,
            (F.col("s.household") == F.col("f.household"))
            & F.col("s.commodity").eqNullSafe(F.col("f.commodity"))
            & (F.col("s.prev_day") == F.col("f.prev_day")),
        )
        .join(
            t,
            (F.col("s.household") == F.col("t.household"))
            & F.col("s.commodity").eqNullSafe(F.col("t.commodity"))
            & (F.col("s.day") == F.col("t.day")),
        )
        .select(F.col("s.household").alias("household"), F.col("s.commodity").alias("commodity"), "from_brand", "to_brand")
    )
    return moves.groupBy("commodity", "from_brand", "to_brand").agg(
        F.count(F.lit(1)).alias("transitions"), F.count_distinct("household").alias("households")
    )
