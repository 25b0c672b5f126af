"""Read-only reports over a folder holding the three shopper tables.

Each function takes a Spark session and the folder (with basket_lines,
product_catalog and promo_calendar as Parquet) and returns a lazy
DataFrame. Nothing is written, but for intermediate tables that several steps
need, which go to the session's checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartwise.operators import (
    approximate,
    brands,
    categories,
    cleaning,
    coupons,
    households,
    itemsets,
    promotions,
    quality,
    recommendations,
    sequences,
)
from cartwise.sources.readers import Tables
from cartwise.sources.sinks import checkpointed


def _t(spark: SparkSession, folder: str) -> Tables:
    return Tables(spark, folder)


# Audits


def null_audit_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Row count and NULL upc, household, sales and units of the line feed."""
    return quality.null_audit_lines(_t(spark, folder).lines)


def null_audit_products(spark: SparkSession, folder: str) -> DataFrame:
    """Row count and NULLs per column of the catalog."""
    return quality.null_audit_products(_t(spark, folder).catalog)


def null_audit_promos(spark: SparkSession, folder: str) -> DataFrame:
    """Row count and NULLs per column of the promotion calendar."""
    return quality.null_audit_promos(_t(spark, folder).promos)


def sample_nonpositive_sales(spark: SparkSession, folder: str) -> DataFrame:
    """First ten lines with zero or negative sales."""
    return quality.sample_nonpositive_sales(_t(spark, folder).lines)


def count_nonpositive_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Number of lines with zero or negative sales."""
    return quality.count_nonpositive_sales(_t(spark, folder).lines)


def sample_nonpositive_units(spark: SparkSession, folder: str) -> DataFrame:
    """First ten cleaned lines with zero or negative units."""
    return quality.sample_nonpositive_units(_t(spark, folder).lines)


def distinct_days(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct trip days, latest first."""
    return quality.distinct_days(_t(spark, folder).lines)


def distinct_weeks(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct weeks, latest first."""
    return quality.distinct_weeks(_t(spark, folder).lines)


def distinct_coupon_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct coupon flag values."""
    return quality.distinct_coupon_flags(_t(spark, folder).lines)


def duplicate_line_keys(spark: SparkSession, folder: str) -> DataFrame:
    """First ten (household, basket, upc) keys repeated on several lines."""
    return quality.duplicate_line_keys(_t(spark, folder).lines)


def orphan_upcs(spark: SparkSession, folder: str) -> DataFrame:
    """Product codes sold but missing from the catalog."""
    t = _t(spark, folder)
    return quality.orphan_upcs(t.lines, t.catalog)


def table_overview(spark: SparkSession, folder: str) -> DataFrame:
    """Shape and first six rows of the line feed."""
    return quality.table_overview(_t(spark, folder).lines)


def data_quality_audit(spark: SparkSession, folder: str) -> DataFrame:
    """All audit checks over the three raw tables, one row per check."""
    t = _t(spark, folder)
    return quality.data_quality_audit(t.lines, t.catalog, t.promos)


def brand_name_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Brands spelled several ways in the catalog."""
    return quality.brand_name_variants(_t(spark, folder).catalog)


def conflicting_promotions(spark: SparkSession, folder: str) -> DataFrame:
    """Product-store-weeks with more than one distinct promotion row."""
    return quality.conflicting_promotions(_t(spark, folder).promos)


def late_line_monitor(spark: SparkSession, folder: str) -> DataFrame:
    """Per trip day, on-time and late lines of the feed."""
    return quality.late_line_monitor(_t(spark, folder).lines)


# Households


def household_count(spark: SparkSession, folder: str) -> DataFrame:
    """Exact number of shopping households."""
    return households.household_count(_t(spark, folder).lines)


def household_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Spend, baskets and units per household."""
    return households.household_totals(_t(spark, folder).lines)


def basket_count_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Histogram of baskets per household."""
    return households.basket_count_distribution(_t(spark, folder).lines)


def purchase_interval(spark: SparkSession, folder: str) -> DataFrame:
    """Mean days between shopping days per household."""
    return households.purchase_interval(_t(spark, folder).lines)


def purchase_interval_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Mean and median of household mean gaps."""
    return households.purchase_interval_stats(_t(spark, folder).lines)


def coupon_penetration(spark: SparkSession, folder: str) -> DataFrame:
    """Percent of households that used a coupon."""
    return households.coupon_penetration(_t(spark, folder).lines)


def household_coupon_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Baskets, coupon baskets and truncated coupon percent per household."""
    return households.household_coupon_usage(_t(spark, folder).lines)


def household_summary(spark: SparkSession, folder: str) -> DataFrame:
    """The five clustering features per household."""
    return households.household_summary(_t(spark, folder).lines)


def household_summary_fanout(spark: SparkSession, folder: str) -> DataFrame:
    """The summary with spend and units multiplied by shopping days."""
    return households.household_summary(_t(spark, folder).lines, fanout_compat=True)


def frequency_segments(spark: SparkSession, folder: str) -> DataFrame:
    """High- and low-frequency households and their coupon use."""
    return households.frequency_segments(_t(spark, folder).lines)


def rfm(spark: SparkSession, folder: str) -> DataFrame:
    """Recency, baskets and spend per household as of day 728."""
    return households.rfm(_t(spark, folder).lines)


def rfm_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Recency, frequency and monetary quintile scores per household."""
    return households.rfm_scores(households.rfm(_t(spark, folder).lines))


def first_purchase_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly cohorts by first purchase and their later activity."""
    return households.first_purchase_cohorts(_t(spark, folder).lines)


def coupon_usage_by_week(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly coupon lines, baskets and households against all."""
    return households.coupon_usage_by_week(_t(spark, folder).lines)


def rolling_active_households(spark: SparkSession, folder: str) -> DataFrame:
    """Households active in each week or the three before."""
    return households.rolling_active_households(_t(spark, folder).lines)


def basket_size_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Histogram of lines per basket with mean basket spend."""
    return households.basket_size_distribution(_t(spark, folder).lines)


# Brands and categories


def brand_loyalty(spark: SparkSession, folder: str) -> DataFrame:
    """Loyal and switching households per category."""
    t = _t(spark, folder)
    return brands.brand_loyalty(t.lines, t.catalog)


def coupon_trial_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Coupon trials and plain repurchases per category."""
    t = _t(spark, folder)
    return brands.coupon_trial_retention(t.lines, t.catalog)


def coupon_trial_retention_by_brand(spark: SparkSession, folder: str) -> DataFrame:
    """Coupon trials and plain repurchases per category and brand."""
    t = _t(spark, folder)
    return brands.coupon_trial_retention_by_brand(t.lines, t.catalog)


def loyalty_retention_report(spark: SparkSession, folder: str) -> DataFrame:
    """Loyalty and retention side by side per category."""
    t = _t(spark, folder)
    return brands.loyalty_retention_report(t.lines, t.catalog)


def brand_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Households buying both items of each pair of (category, brand) items."""
    t = _t(spark, folder)
    return brands.brand_pairs(t.lines, t.catalog)


def basket_brand_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Baskets holding both items of each pair, at least two baskets."""
    t = _t(spark, folder)
    return brands.basket_brand_pairs(t.lines, t.catalog)


def frequent_brand_sets(spark: SparkSession, folder: str) -> DataFrame:
    """Item sets found together in at least 20 baskets."""
    t = _t(spark, folder)
    return itemsets.frequent_brand_sets(t.lines, t.catalog)


def drop_nonpositive_sales(spark: SparkSession, folder: str) -> DataFrame:
    """The analysis lines: every line whose sales are NULL or positive."""
    return cleaning.drop_nonpositive_sales(_t(spark, folder).lines)


def coupon_influence(spark: SparkSession, folder: str) -> DataFrame:
    """Daily per-category coupon and plain line counts and shares."""
    t = _t(spark, folder)
    return brands.coupon_influence(t.lines, t.catalog)


def category_penetration(spark: SparkSession, folder: str) -> DataFrame:
    """Percent of households buying each category."""
    t = _t(spark, folder)
    return brands.category_penetration(t.lines, t.catalog)


def switcher_coupon_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Coupon use of switchers against loyalists per category."""
    t = _t(spark, folder)
    return brands.switcher_coupon_usage(t.lines, t.catalog)


def switcher_promo_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Promotion use of switchers against loyalists per category."""
    t = _t(spark, folder)
    return promotions.switcher_promo_usage(t.lines, t.catalog, t.promos)


def household_brand_repertoire(spark: SparkSession, folder: str) -> DataFrame:
    """Brands, top brand's share and brand changes per household and category."""
    t = _t(spark, folder)
    return brands.household_brand_repertoire(t.lines, t.catalog)


def household_brand_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """The five new items that fit each household's purchases best."""
    t = _t(spark, folder)
    return recommendations.household_brand_recommendations(t.lines, t.catalog)


def household_category_spend(spark: SparkSession, folder: str) -> DataFrame:
    """Spend, units, baskets and spend share per household and category."""
    t = _t(spark, folder)
    return brands.household_category_spend(t.lines, t.catalog)


def weekly_category_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly sales, units, lines, baskets and households per category."""
    t = _t(spark, folder)
    return brands.weekly_category_sales(t.lines, t.catalog)


def brand_share_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Each brand's share of its category's spend and households."""
    t = _t(spark, folder)
    return brands.brand_share_by_category(t.lines, t.catalog)


def store_category_penetration(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each store's households buying each category there."""
    t = _t(spark, folder)
    return brands.store_category_penetration(t.lines, t.catalog)


def category_cross_shopping(spark: SparkSession, folder: str) -> DataFrame:
    """Households buying both categories of each category pair."""
    t = _t(spark, folder)
    return brands.category_cross_shopping(t.lines, t.catalog)


def household_category_trajectory(spark: SparkSession, folder: str) -> DataFrame:
    """First, last and repeat weeks of each household in each category."""
    t = _t(spark, folder)
    return brands.household_category_trajectory(t.lines, t.catalog)


def coupon_trial_retention_window(spark: SparkSession, folder: str) -> DataFrame:
    """Coupon trial retention per category within growing repurchase windows."""
    t = _t(spark, folder)
    return brands.coupon_trial_retention_window(t.lines, t.catalog)


def brand_switch_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Brand-to-brand moves between consecutive shopping days."""
    t = _t(spark, folder)
    return brands.brand_switch_transitions(t.lines, t.catalog)


def regional_sales_subtotals(spark: SparkSession, folder: str) -> DataFrame:
    """Sales, baskets and households by region, store and category, with subtotals."""
    t = _t(spark, folder)
    return categories.regional_sales_subtotals(t.lines, t.catalog)


def unusual_category_weeks(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly sales per category against the thirteen weeks before."""
    t = _t(spark, folder)
    return categories.unusual_category_weeks(t.lines, t.catalog)


def brand_purchase_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Orders in which at least 5 percent of the households buy brands."""
    t = _t(spark, folder)
    return sequences.brand_purchase_sequences(t.lines, t.catalog)


def time_to_repurchase(spark: SparkSession, folder: str) -> DataFrame:
    """Days until households buy a category a second time."""
    t = _t(spark, folder)
    return categories.time_to_repurchase(t.lines, t.catalog)


def coupon_spend_effect(spark: SparkSession, folder: str) -> DataFrame:
    """Later spend of coupon users against equally active households."""
    return coupons.coupon_spend_effect(_t(spark, folder).lines)


# Promotions


def promo_sales_lift(spark: SparkSession, folder: str) -> DataFrame:
    """Promoted against other sales per category."""
    t = _t(spark, folder)
    return promotions.promo_sales_lift(t.lines, t.catalog, t.promos)


def promo_display_effect(spark: SparkSession, folder: str) -> DataFrame:
    """Units per line by display type per category."""
    t = _t(spark, folder)
    return promotions.promo_display_effect(t.lines, t.catalog, t.promos)


def promo_trial_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Repurchase outside a promotion after a first purchase on promotion."""
    t = _t(spark, folder)
    return promotions.promo_trial_retention(t.lines, t.catalog, t.promos)


def promo_feature_effect(spark: SparkSession, folder: str) -> DataFrame:
    """Units per line by mailer placement per category."""
    t = _t(spark, folder)
    return promotions.promo_feature_effect(t.lines, t.catalog, t.promos)


def promo_discount_depth(spark: SparkSession, folder: str) -> DataFrame:
    """Promoted prices against the last price without a promotion."""
    t = _t(spark, folder)
    return promotions.promo_discount_depth(t.lines, t.promos)


def promo_before_after(spark: SparkSession, folder: str) -> DataFrame:
    """Sales before, during and after each run of promoted weeks."""
    t = _t(spark, folder)
    return promotions.promo_before_after(t.lines, t.promos)


# Estimates


def approx_household_count(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated number of shopping households."""
    return approximate.approx_household_count(_t(spark, folder).lines)


def approx_purchase_interval_median(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated median of household mean gaps."""
    return approximate.approx_purchase_interval_median(_t(spark, folder).lines)


def approx_category_penetration(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated category penetration."""
    t = _t(spark, folder)
    return approximate.approx_category_penetration(t.lines, t.catalog)


def approx_top_products(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty products with the most lines."""
    return approximate.approx_top_products(_t(spark, folder).lines)


# Segmentation steps
