"""Operators on the hand-checked 16-line fixture, plus empty input."""

from __future__ import annotations

from decimal import Decimal

import pytest

from cartwise.operators import brands, cleaning, households, quality
from tests.fixture_data import frames


@pytest.fixture(scope="module")
def tables(spark):
    return frames(spark)


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def D(s):
    return Decimal(s)


def test_cleaning_keeps_null_sales(tables):
    lines, _, _ = tables
    assert cleaning.drop_nonpositive_sales(lines).count() == 14
    kept, bad = cleaning.split_nonpositive_sales(lines)
    assert kept.count() + bad.count() == lines.count()
    assert sorted(r.reason for r in bad.collect()) == ["negative_sales", "zero_sales"]


def test_audits(tables):
    lines, catalog, _ = tables
    assert rows(quality.null_audit_lines(lines)) == [(16, 0, 0, 1, 0)]
    assert rows(quality.null_audit_products(catalog)) == [(5, 0, 0, 0, 1, 1)]
    assert rows(quality.count_nonpositive_sales(lines)) == [(2,)]
    assert [r.household for r in quality.sample_nonpositive_sales(lines).collect()] == [5, 5]
    assert [r.basket for r in quality.sample_nonpositive_units(lines).collect()] == [602]
    assert rows(quality.duplicate_line_keys(lines)) == [(4, 401, 2, 2)]
    assert rows(quality.orphan_upcs(lines, catalog)) == [(99,)]
    assert sorted(r.coupon for r in quality.distinct_coupon_flags(lines).collect()) == [0, 1]
    assert quality.distinct_days(lines).count() == 9


def test_household_totals(tables):
    lines, _, _ = tables
    got = [tuple(r) for r in households.household_totals(lines).collect()]
    assert got == [(1, D("11.00"), 3, 5), (2, D("10.00"), 2, 2), (4, D("6.50"), 1, 4), (3, D("5.00"), 2, 2), (6, D("2.00"), 2, 1)]


def test_rhythm_and_coupons(tables):
    lines, _, _ = tables
    assert rows(households.basket_count_distribution(lines)) == [(1, 1, 20.0), (2, 3, 60.0), (3, 1, 20.0)]
    assert rows(households.purchase_interval(lines)) == [(1, 15.0), (3, 100.0), (6, 7.0)]
    (mean, median), = [tuple(r) for r in households.purchase_interval_stats(lines).collect()]
    assert mean == pytest.approx(40.666667, abs=1e-6) and median == 15.0
    assert rows(households.coupon_penetration(lines)) == [(60.0,)]
    usage = [tuple(r) for r in households.household_coupon_usage(lines).collect()]
    assert usage == [(1, 3, 2, 66), (2, 2, 1, 50), (3, 2, 1, 50), (6, 2, 0, 0), (4, 1, 0, 0)]


def test_household_summary_both_modes(tables):
    lines, _, _ = tables
    assert rows(households.household_summary(lines)) == [
        (1, D("11.00"), 3, 5, 15.0, 66.67),
        (2, D("10.00"), 2, 2, None, 50.0),
        (3, D("5.00"), 2, 2, 100.0, 50.0),
        (4, D("6.50"), 1, 4, None, 0.0),
    ]
    assert rows(households.household_summary(lines, fanout_compat=True)) == [
        (1, D("33.00"), 3, 15, 15.0, 66.67),
        (2, D("10.00"), 2, 2, None, 50.0),
        (3, D("10.00"), 2, 4, 100.0, 50.0),
        (4, D("6.50"), 1, 4, None, 0.0),
    ]


def test_frequency_segments_average_rounded_rates(tables):
    lines, _, _ = tables
    assert rows(households.frequency_segments(lines)) == [("high-frequency", 2, 33.34), ("low-frequency", 3, 33.33)]


def test_rfm(tables):
    lines, _, _ = tables
    assert rows(households.rfm(lines)) == sorted(
        [(4, 0, 1, D("6.50")), (2, 28, 2, D("10.00")), (3, 528, 2, D("5.00")), (6, 661, 2, D("2.00")), (1, 697, 3, D("11.00"))]
    )


def test_brand_loyalty_and_retention(tables):
    lines, catalog, _ = tables
    assert rows(brands.brand_loyalty(lines, catalog)) == [
        ("pancake mixes", 1, 0, 0.0, 0, 0.0),
        ("pasta", 4, 3, 75.0, 1, 25.0),
        ("pasta sauce", 2, 2, 100.0, 0, 0.0),
        ("syrups", 1, 1, 100.0, 0, 0.0),
    ]
    assert rows(brands.coupon_trial_retention(lines, catalog)) == [("pasta", 2, 1, 50.0), ("syrups", 1, 0, 0.0)]
    report = {r.category: r for r in brands.loyalty_retention_report(lines, catalog).collect()}
    assert report["pasta sauce"].total_first_coupon_users == 0 and report["pasta sauce"].retention_rate_percent is None


def test_pairs_and_penetration(tables):
    lines, catalog, _ = tables
    assert rows(brands.brand_pairs(lines, catalog)) == [("pasta", "Alba", "pasta", "Borgo", 1), ("pasta sauce", "Alba", "pasta", "Borgo", 1)]
    assert rows(brands.category_penetration(lines, catalog)) == sorted(
        [("pasta", 4, 5, 80.0), ("pasta sauce", 2, 5, 40.0), ("pancake mixes", 1, 5, 20.0), ("syrups", 1, 5, 20.0)]
    )
    assert rows(brands.switcher_coupon_usage(lines, catalog)) == [
        ("pancake mixes", "Loyalist", 1, 0.0),
        ("pasta", "Loyalist", 3, 33.33),
        ("pasta", "Switcher", 1, 66.67),
        ("pasta sauce", "Loyalist", 2, 0.0),
        ("syrups", "Loyalist", 1, 50.0),
    ]


def test_coupon_influence(tables):
    lines, catalog, _ = tables
    got = rows(brands.coupon_influence(lines, catalog))
    assert len(got) == 11
    assert (700, "syrups", 1, 1, 1, 50.0, 50.0) in got
    assert (728, "pasta", 1, 0, 2, 0.0, 100.0) in got


def test_empty_input(spark, tables):
    lines, catalog, promos = tables
    empty = lines.limit(0)
    assert households.household_count(empty).collect()[0][0] == 0
    assert households.household_summary(empty).count() == 0
    assert brands.brand_pairs(empty, catalog).count() == 0
    assert rows(households.purchase_interval_stats(empty)) == [(None, None)]
    assert rows(households.coupon_penetration(empty)) == [(None,)]
    audit = quality.data_quality_audit(empty, catalog, promos)
    assert {r.check: r.failing_rows for r in audit.collect() if r.table_name == "basket_lines"}["total_rows"] == 0


def test_constants_can_come_from_the_data(tables):
    lines, _, _ = tables
    # The median mean gap of households 1, 3 and 6 is 15: only 6 is below it.
    assert rows(households.frequency_segments(lines, threshold=None)) == [("high-frequency", 1, 0.0), ("low-frequency", 4, 41.67)]
    # The last day in the fixture is 728, so the derived day equals the default.
    assert rows(households.rfm(lines, as_of_day=None)) == rows(households.rfm(lines))
