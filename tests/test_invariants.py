"""Cross-report invariants: the reports agree with one another and do not
depend on how the input is partitioned."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cartwise.operators import brands, households
from cartwise.sources.readers import Tables
from tests.compare import diff
from tests.conftest import data


@pytest.fixture(scope="module")
def tables(spark):
    return Tables(spark, data("sf0.01"))


def test_category_counts_agree(tables):
    lines, catalog = tables.lines, tables.catalog
    loyalty = {r.category: r for r in brands.brand_loyalty(lines, catalog).collect()}
    reach = {r.commodity: r for r in brands.category_penetration(lines, catalog).collect()}
    groups = {}
    for r in brands.switcher_coupon_usage(lines, catalog).collect():
        groups.setdefault(r.commodity, {})[r.shopper_type] = r.num_households
    for cat, r in loyalty.items():
        assert r.total_households == reach[cat].category_shoppers
        assert groups[cat].get("Switcher", 0) == r.switchers
        assert groups[cat].get("Loyalist", 0) == r.total_households - r.switchers


def test_segments_cover_all_households(tables):
    total = households.household_count(tables.lines.where(F.col("household").isNotNull())).first()[0]
    segments = households.frequency_segments(tables.lines).collect()
    assert sum(r.num_households for r in segments) == total


def test_spend_agrees_on_valid_lines(tables):
    valid = tables.lines.where((F.col("dollar_sales") > 0) & (F.col("units") > 0))
    totals = {r.household: r.total_spend for r in households.household_totals(valid).collect()}
    summary = {r.household: r.total_spend for r in households.household_summary(valid).collect()}
    rfm = {r.household: r.total_spend for r in households.rfm(valid).collect()}
    assert totals == summary == rfm


def test_widest_retention_window_is_plain_retention(tables):
    lines, catalog = tables.lines, tables.catalog
    plain = {r.commodity: r for r in brands.coupon_trial_retention(lines, catalog).collect()}
    curve = brands.coupon_trial_retention_window(lines, catalog).collect()
    widest = {r.commodity: r for r in curve if r.window_days == max(brands.RETENTION_WINDOWS)}
    assert widest.keys() == plain.keys()
    for cat, r in plain.items():
        assert widest[cat].total_first_coupon_users == r.total_first_coupon_users
        assert widest[cat].retained_within_window == r.retained_without_coupon
    # Retention can only grow with the window.
    by_cat = {}
    for r in curve:
        by_cat.setdefault(r.commodity, []).append((r.window_days, r.retained_within_window))
    assert all([k for _, k in sorted(v)] == sorted(k for _, k in v) for v in by_cat.values())


def test_trajectory_weeks_agree_with_category_reach(tables):
    lines, catalog = tables.lines, tables.catalog
    trajectory = brands.household_category_trajectory(lines, catalog)
    per_cat = {r.commodity: r.n for r in trajectory.groupBy("commodity").agg(F.count("*").alias("n")).collect()}
    reach = {r.commodity: r.category_shoppers for r in brands.category_penetration(lines, catalog).collect()}
    assert per_cat == reach
    assert trajectory.where(
        (F.col("weeks_bought") > F.col("last_week") - F.col("first_week") + 1) | (F.col("weeks_since_last") < 0)
    ).count() == 0


@pytest.mark.parametrize(
    "report",
    [
        lambda t: households.household_summary(t.lines),
        lambda t: brands.brand_pairs(t.lines, t.catalog),
        lambda t: brands.coupon_trial_retention(t.lines, t.catalog),
        lambda t: brands.coupon_trial_retention_window(t.lines, t.catalog),
        lambda t: brands.switcher_coupon_usage(t.lines, t.catalog),
        lambda t: households.rfm_scores(households.rfm(t.lines)),
    ],
)
def test_repartitioning_changes_nothing(spark, tables, report):
    class Shuffled:
        lines = tables.lines.repartition(13, "basket")
        catalog = tables.catalog.repartition(3)

    assert diff(report(Shuffled).collect(), report(tables).collect()) == ""
