"""Larger tables must give more tasks, not larger ones."""

from __future__ import annotations

import re

import pytest

from cartwise.functions import portions
from cartwise.operators import brands, categories, households
from cartwise.plans import upsert
from tests.fixture_data import frames

REPORTS = {
    "regional_sales_subtotals": categories.regional_sales_subtotals,
    "household_profile": lambda lines, _: households.household_profile(lines),
    "weekly_category_sales": brands.weekly_category_sales,
    "household_brand_repertoire": brands.household_brand_repertoire,
    "household_category_trajectory": brands.household_category_trajectory,
    "household_summary_upsert": lambda lines, _: upsert._basket_delta(lines),
}


@pytest.mark.parametrize("name", REPORTS)
def test_more_lines_give_more_tasks(spark, monkeypatch, name):
    monkeypatch.setattr(portions, "PORTION_ROWS", 1)
    lines, catalog, _ = frames(spark)

    def tasks(df):
        plan = df._jdf.queryExecution().optimizedPlan().toString()
        return max(map(int, re.findall(r"RepartitionByExpression \[.*\], (\d+)", plan)), default=0)

    once, twice = (tasks(REPORTS[name](df, catalog)) for df in (lines, lines.union(lines)))
    assert twice >= 2 * once - 1 > 0


def test_a_household_is_summed_up_in_one_task(spark, monkeypatch):
    """So that one row of it is shuffled on. Only of a household too large for that are
    baskets and days dealt out, with the same result."""
    lines, _, _ = frames(spark)
    profile = households.household_profile(lines)
    plan = profile._jdf.queryExecution().optimizedPlan().toString()
    assert re.search(r"RepartitionByExpression \[household#\d+L?, part#\d+L?\]", plan)
    whole = sorted(map(tuple, profile.collect()))
    monkeypatch.setattr(portions, "PORTION_ROWS", 1)
    assert set(portions.frequent_values(lines, lines.count(), "household")) >= {row[0] for row in whole}
    assert sorted(map(tuple, households.household_profile(lines).collect())) == whole and len(whole) > 2
