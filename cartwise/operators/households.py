"""Household analytics: counts, totals, shopping rhythm, coupon use,
the clustering summary, recency-frequency-monetary tables, cohorts and
weekly activity.

All inputs are raw basket lines; each operator applies the cleaning it
needs. Per-household work aggregates first on (household, basket) and only
then on household, so a household holding a large share of all lines (a
shared store card) is combined map-side instead of landing whole in one
task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwise.functions.portions import frequent_values, in_portions
from cartwise.functions.ranking import global_ntile
from cartwise.functions.ratios import int_div, percent, percent_units, round_ratio
from cartwise.operators.cleaning import drop_nonpositive_sales, shopper_lines

# Last day of the two-year study period; the default "as of" day.
STUDY_DAYS = 728
# Mean days between trips below which a household counts as high-frequency.
FREQUENCY_THRESHOLD = 63.33

HIGH, LOW = "high-frequency", "low-frequency"


def _is_coupon():
    return F.col("coupon") == 1


def household_count(lines: DataFrame) -> DataFrame:
    """num_households: distinct non-NULL households of the cleaned lines."""
    return drop_nonpositive_sales(lines).agg(F.count_distinct("household").alias("num_households"))


def household_totals(lines: DataFrame) -> DataFrame:
    """Per household: total spend, distinct baskets and total units."""
    return (
        shopper_lines(lines)
        .groupBy("household")
        .agg(
            F.sum("dollar_sales").alias("total_spend"),
            F.count_distinct("basket").alias("total_transactions"),
            F.sum("units").cast("bigint").alias("total_units_purchased"),
        )
        .orderBy(
            F.col("total_spend").desc_nulls_last(),
            F.col("total_transactions").desc_nulls_last(),
            F.col("total_units_purchased").desc_nulls_last(),
            F.col("household").asc(),
        )
    )


def basket_count_distribution(lines: DataFrame) -> DataFrame:
    """Histogram of distinct baskets per household with each bar's share."""
    per_household = shopper_lines(lines).groupBy("household").agg(F.count_distinct("basket").alias("b"))
    hist = per_household.groupBy("b").agg(F.count(F.lit(1)).alias("num_households"))
    # The histogram has one row per basket count, so a whole-table window is small.
    total = F.sum("num_households").over(Window.partitionBy())
    return hist.select(
        F.col("b").cast("bigint").alias("transaction_per_house"),
        "num_households",
        percent(F.col("num_households"), total, 5).alias("percentage_of_households"),
    ).orderBy("transaction_per_house")


def shopping_days(lines: DataFrame) -> DataFrame:
    """Per household of the given lines: first_day, last_day and n_days,
    the number of distinct non-NULL days."""
    return (
        lines.where(F.col("day").isNotNull())
        .groupBy("household")
        .agg(F.min("day").alias("first_day"), F.max("day").alias("last_day"), F.count_distinct("day").alias("n_days"))
    )


def mean_gap_rounded() -> F.Column:
    """Mean days between consecutive distinct days, to 2 places; NULL for one day.

    The gaps telescope, so the mean is (last - first) / (days - 1).
    """
    return F.when(F.col("n_days") >= 2, round_ratio(F.col("last_day") - F.col("first_day"), F.col("n_days") - 1, 2))


def mean_gap_exact() -> F.Column:
    """Unrounded mean gap as a double; NULL for one day."""
    return F.when(
        F.col("n_days") >= 2,
        (F.col("last_day") - F.col("first_day")).cast("double") / (F.col("n_days") - 1).cast("double"),
    )


def purchase_interval(lines: DataFrame) -> DataFrame:
    """Per household with two or more shopping days: the mean gap, 2 places."""
    return (
        shopping_days(shopper_lines(lines))
        .where(F.col("n_days") >= 2)
        .select("household", mean_gap_rounded().alias("avg_days_between_purchases"))
        .orderBy("household")
    )


def household_gaps(lines: DataFrame) -> DataFrame:
    """(household, g): unrounded mean gap of each household with two or more days."""
    return shopping_days(shopper_lines(lines)).where(F.col("n_days") >= 2).select("household", mean_gap_exact().alias("g"))


def purchase_interval_stats(lines: DataFrame) -> DataFrame:
    """Mean and exact continuous median, over households, of the mean gap.

    The exact median keeps a count per distinct gap value; gaps are ratios of
    day counts, so the study period bounds how many distinct values exist,
    whatever the number of households.
    """
    return household_gaps(lines).agg(
        F.avg("g").alias("overall_average_shopping_interval"),
        F.percentile("g", 0.5).alias("median_shopping_interval"),
    )


def coupon_penetration(lines: DataFrame) -> DataFrame:
    """Percent of households with at least one coupon line, to 3 places."""
    per_household = shopper_lines(lines).groupBy("household").agg(F.bool_or(_is_coupon()).alias("used"))
    return per_household.agg(
        percent(F.count_if(F.col("used")), F.count(F.lit(1)), 3).alias("percent_households_used_coupons")
    )


def basket_flags(lines: DataFrame) -> DataFrame:
    """One row per (household, non-NULL basket) with `coupon_basket`:
    whether any of its lines redeemed a coupon."""
    return (
        lines.where(F.col("basket").isNotNull())
        .groupBy("household", "basket")
        .agg(F.max(_is_coupon().cast("int")).alias("coupon_basket"))
    )


def household_coupon_usage(lines: DataFrame, truncate: bool = True) -> DataFrame:
    """Per household: baskets, coupon baskets, and the coupon basket percent,
    truncated to a whole number (or to 2 places with `truncate=False`)."""
    per_household = (
        basket_flags(shopper_lines(lines))
        .groupBy("household")
        .agg(
            F.count(F.lit(1)).alias("totaltransactions"),
            F.count_if(F.col("coupon_basket") == 1).alias("coupon_transactions"),
        )
    )
    share = (
        int_div(F.col("coupon_transactions") * 100, F.col("totaltransactions"))
        if truncate
        else percent(F.col("coupon_transactions"), F.col("totaltransactions"), 2)
    )
    return per_household.withColumn("couponed_usage_per_transaction", share).orderBy(
        F.col("couponed_usage_per_transaction").desc(), F.col("totaltransactions").desc(), F.col("household").asc()
    )


def household_profile(lines: DataFrame) -> DataFrame:
    """What the reports on households need, from one pass over the cleaned lines.

    Per household: first_day, last_day and n_days (distinct days), baskets and
    coupon_baskets, and of its valid lines, those with positive sales and units,
    has_valid, spend, units, valid_baskets and valid_coupon_baskets. A line without a
    basket is in none.
    """
    valid = (F.col("dollar_sales") > 0) & (F.col("units") > 0)
    kept = shopper_lines(lines).select("household", "basket", F.col("day").cast("int").alias("day"), "dollar_sales", "units", "coupon")
    rows = lines.count()
    # The lines of a household meet in one task. Only of the few that would be too many for
    # one, baskets and days are dealt out on their own, so each line goes to both.
    large = frequent_values(kept, rows, "household")
    sides = F.when(F.col("household").isin(large), F.array(F.lit(False), F.lit(True))).otherwise(F.array(F.lit(None).cast("boolean")))
    dealt = kept.withColumn("side", F.explode(sides))
    dealt = dealt.withColumn("part", F.when(F.col("side"), F.xxhash64("day")).when(~F.col("side"), F.xxhash64("basket")).otherwise(0))
    dealt = in_portions(dealt, rows, "household", "part")
    # Each line once for its basket, with its figures, and once for its day.
    twice = dealt.withColumn("is_day", F.explode(F.when(F.col("side").isNull(), F.array(F.lit(False), F.lit(True))).otherwise(F.array("side"))))
    twice = twice.withColumn("day", F.when(F.col("is_day"), F.col("day")))
    twice = twice.withColumns({name: F.when(~F.col("is_day"), F.col(name)) for name in ("basket", "dollar_sales", "units", "coupon")})
    found = twice.groupBy("household", "part", "is_day", "basket", "day").agg(
        F.sum(F.when(valid, F.col("dollar_sales"))).alias("spend"),
        F.sum(F.when(valid, F.col("units"))).alias("units"),
        F.max(_is_coupon()).alias("coupon"),
        F.max(valid).alias("valid"),
        F.max(valid & _is_coupon()).alias("valid_coupon"),
    )
    is_basket = F.col("basket").isNotNull()
    return found.groupBy("household").agg(
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
        F.count("day").alias("n_days"),
        F.coalesce(F.max("valid"), F.lit(False)).alias("has_valid"),
        F.sum(F.when(~F.col("is_day"), F.col("spend"))).alias("spend"),
        F.sum(F.when(~F.col("is_day"), F.col("units"))).alias("units"),
        F.count("basket").alias("baskets"),
        *[F.count_if(is_basket & F.col(name)).alias(f"{name}_baskets") for name in ("coupon", "valid", "valid_coupon")],
    )


def household_summary(lines: DataFrame, fanout_compat: bool = False) -> DataFrame:
    """The five clustering features per household.

    Spend, units, baskets and coupon basket percent use lines with positive
    sales and units; the mean gap uses every cleaned line. Households with no
    such valid line are left out. With `fanout_compat`, spend and units are
    multiplied by the household's distinct shopping days, as the original
    analysis's join did.
    """
    spend, units = F.col("spend").cast("decimal(28,2)"), F.col("units").cast("bigint")
    if fanout_compat:
        spend = (spend * F.col("n_days")).cast("decimal(38,2)")
        units = units * F.col("n_days")
    return household_profile(lines).where("has_valid").select(
        "household",
        spend.alias("total_spend"),
        F.col("valid_baskets").alias("total_transactions"),
        units.alias("total_units"),
        mean_gap_rounded().alias("avg_days_between_purchases"),
        percent(F.col("valid_coupon_baskets"), F.col("valid_baskets"), 2).alias("couponed_usage_rate"),
    )


def household_rhythm(lines: DataFrame) -> DataFrame:
    """Per household of the cleaned lines: rounded mean gap and coupon basket
    percent held as whole hundredths (`rate_cents`, NULL with no basket)."""
    rate = percent_units(F.col("coupon_baskets"), F.col("baskets"), 100)
    return household_profile(lines).select("household", mean_gap_rounded().alias("gap"), rate.alias("rate_cents"))


def median_gap_threshold(lines: DataFrame) -> F.Column:
    """The median household mean gap, to 2 places, as a scalar subquery."""
    median = F.percentile("g", 0.5)
    return household_gaps(lines).agg(F.round(median, 2)).scalar()


def frequency_segments(lines: DataFrame, threshold: float | None = FREQUENCY_THRESHOLD) -> DataFrame:
    """High- and low-frequency households by rounded mean gap, with each
    group's size and mean of the rounded coupon basket percents.

    With `threshold=None` the cut is the data's own median mean gap.
    """
    cut = median_gap_threshold(lines) if threshold is None else F.lit(float(threshold))
    rhythm = household_rhythm(lines).withColumn(
        "frequency_segment", F.when(F.col("gap") < cut, F.lit(HIGH)).otherwise(F.lit(LOW))
    )
    return (
        rhythm.groupBy("frequency_segment")
        .agg(
            F.count(F.lit(1)).alias("num_households"),
            F.sum("rate_cents").alias("s"),
            F.count("rate_cents").alias("c"),
        )
        .select(
            "frequency_segment",
            "num_households",
            round_ratio(F.col("s"), F.col("c") * 100, 2).alias("avg_coupon_usage_percent"),
        )
        .orderBy("frequency_segment")
    )


def rfm(lines: DataFrame, as_of_day: int | None = STUDY_DAYS) -> DataFrame:
    """Per household: days since the last purchase as of `as_of_day`,
    distinct baskets and total spend. Raw measures, no scores.

    With `as_of_day=None` the day is the last day in the data.
    """
    kept = shopper_lines(lines)
    as_of = kept.agg(F.max("day")).scalar() if as_of_day is None else F.lit(as_of_day)
    return kept.groupBy("household").agg(
        (as_of - F.max("day")).cast("int").alias("recency_days"),
        F.count_distinct("basket").alias("total_transactions"),
        F.sum("dollar_sales").alias("total_spend"),
    )


def rfm_scores(rfm_table: DataFrame, tiles: int = 5) -> DataFrame:
    """Quintile scores 1-5 for recency, frequency and monetary value, and
    their three-digit code. Recent, frequent and high-spending is 5."""
    hh = F.col("household").asc()
    scored = global_ntile(rfm_table, tiles, [F.col("recency_days").desc_nulls_first(), hh], "r_score")
    scored = global_ntile(scored, tiles, [F.col("total_transactions").asc_nulls_first(), hh], "f_score")
    scored = global_ntile(scored, tiles, [F.col("total_spend").asc_nulls_first(), hh], "m_score")
    return scored.select(
        "household",
        "recency_days",
        "total_transactions",
        "total_spend",
        "r_score",
        "f_score",
        "m_score",
        F.concat(*[F.col(c).cast("string") for c in ("r_score", "f_score", "m_score")]).alias("rfm_code"),
    )


def household_weeks(lines: DataFrame) -> DataFrame:
    """Distinct (household, week) pairs of the cleaned lines with a week."""
    return shopper_lines(lines).where(F.col("week").isNotNull()).select("household", "week").distinct()


def first_purchase_cohorts(lines: DataFrame) -> DataFrame:
    """Households grouped by the week of their first purchase, and how many of
    each cohort shop in each later week."""
    hw = household_weeks(lines)
    # At most one row per week of the study period per household.
    cohort = F.min("week").over(Window.partitionBy("household"))
    active = (
        hw.withColumn("cohort_week", cohort)
        .withColumn("weeks_since", F.col("week") - F.col("cohort_week"))
        .groupBy("cohort_week", "weeks_since")
        .agg(F.count(F.lit(1)).alias("active_households"))
    )
    size = F.max(F.when(F.col("weeks_since") == 0, F.col("active_households"))).over(Window.partitionBy("cohort_week"))
    return active.withColumn("cohort_size", size).select(
        "cohort_week",
        "weeks_since",
        "cohort_size",
        "active_households",
        percent(F.col("active_households"), F.col("cohort_size"), 2).alias("retention_percent"),
    )


def coupon_usage_by_week(lines: DataFrame) -> DataFrame:
    """Per week: lines, baskets and households, with and without coupons."""
    coupon = _is_coupon()
    return (
        shopper_lines(lines)
        .groupBy("week")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count_if(coupon).alias("coupon_lines"),
            F.count_distinct("basket").alias("baskets"),
            F.count_distinct(F.when(coupon, F.col("basket"))).alias("coupon_baskets"),
            F.count_distinct("household").alias("households"),
            F.count_distinct(F.when(coupon, F.col("household"))).alias("coupon_households"),
        )
        .withColumn("coupon_basket_rate", percent(F.col("coupon_baskets"), F.col("baskets"), 2))
    )


def rolling_active_households(lines: DataFrame, span: int = 4) -> DataFrame:
    """Per week from the first to the last: households shopping that week,
    and households shopping in that week or the `span - 1` weeks before."""
    hw = household_weeks(lines)
    weekly = hw.groupBy("week").agg(F.count(F.lit(1)).alias("weekly_households"))
    reach = hw.select("household", F.explode(F.sequence(F.col("week"), F.col("week") + (span - 1))).alias("week"))
    active = reach.groupBy("week").agg(F.count_distinct("household").alias("active_households"))
    weeks = hw.agg(F.min("week").alias("lo"), F.max("week").alias("hi")).select(
        F.explode(F.sequence("lo", "hi")).alias("week")
    )
    return (
        weeks.join(weekly, "week", "left")
        .join(active, "week", "left")
        .select(
            "week",
            F.coalesce("weekly_households", F.lit(0)).cast("bigint").alias("weekly_households"),
            F.coalesce("active_households", F.lit(0)).cast("bigint").alias("active_households"),
        )
    )


def money_mean(total, count) -> F.Column:
    """Mean of money values from their non-negative sum and count, rounded
    half away from zero to cents, as decimal(28,2)."""
    cents = (total * 100).cast("decimal(38,0)")
    return (round_ratio(cents, count, 0).cast("decimal(38,0)") / 100).cast("decimal(28,2)")


def basket_size_distribution(lines: DataFrame) -> DataFrame:
    """Histogram of lines per basket: baskets, their share, mean basket spend."""
    baskets = (
        drop_nonpositive_sales(lines)
        .where(F.col("basket").isNotNull())
        .groupBy("basket")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("dollar_sales").alias("s"))
    )
    hist = baskets.groupBy("n").agg(
        F.count(F.lit(1)).alias("num_baskets"), F.sum("s").alias("total"), F.count("s").alias("with_spend")
    )
    all_baskets = F.sum("num_baskets").over(Window.partitionBy())
    return hist.select(
        F.col("n").cast("bigint").alias("lines_in_basket"),
        "num_baskets",
        percent(F.col("num_baskets"), all_baskets, 5).alias("percentage_of_baskets"),
        money_mean(F.col("total"), F.col("with_spend")).alias("avg_basket_spend"),
    ).orderBy("lines_in_basket")
