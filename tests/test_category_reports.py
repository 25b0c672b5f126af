"""Subtotals, unusual weeks and repurchase times, counted in plain Python."""

from __future__ import annotations

from collections import defaultdict
from decimal import Decimal
from itertools import product
from math import prod
from statistics import median

import pytest
from pyspark.sql import functions as F

from cartwise.operators import categories, reach
from cartwise.plans import jobs
from cartwise.sources.readers import Tables
from tests.compare import diff
from tests.conftest import data
from tests.fixture_data import frames


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, spark):
    return Tables(spark, data(request.param))


@pytest.fixture(scope="module")
def sold(tables):
    """(line, category) of each kept line and distinct catalog row."""
    by_upc = defaultdict(list)
    for p in tables.catalog.distinct().collect():
        by_upc[p.upc].append(p.commodity)
    kept = [line for line in tables.lines.collect() if not (line.dollar_sales is not None and line.dollar_sales <= 0)]
    return [(line, category) for line in kept if line.upc is not None for category in by_upc[line.upc]]


def total(values):
    known = [value for value in values if value is not None]
    return sum(known) if known else None


def test_regional_subtotals(tables, sold):
    expected = []
    for subset in product([True, False], repeat=3):
        groups = defaultdict(list)
        for line, category in sold:
            groups[tuple(v if own else None for own, v in zip(subset, (line.geography, line.store, category), strict=True))].append(line)
        for key, lines in groups.items():
            people = [len({getattr(line, column) for line in lines} - {None}) for column in ("basket", "household")]
            expected.append((*subset, *key, total(line.dollar_sales for line in lines), total(line.units for line in lines), len(lines), *people))
    assert diff(categories.regional_sales_subtotals(tables.lines, tables.catalog).collect(), expected) == ""


@pytest.mark.parametrize(("window", "factor"), [(13, 5), (2, 1)])
def test_unusual_weeks(tables, sold, window, factor):
    sales = defaultdict(lambda: [Decimal(0)] * 105)
    for line, category in sold:
        if line.week is not None and 1 <= line.week <= 104:
            sales[category][line.week] += line.dollar_sales or 0
    found = {(r.commodity, r.week): tuple(r)[2:] for r in categories.unusual_category_weeks(tables.lines, tables.catalog, window, factor).collect()}
    assert found.keys() == {(category, week) for category in sales for week in range(1, 105)}
    for (category, week), (own, typical, spread, unusual) in found.items():
        before = sales[category][max(week - window, 1) : week]
        assert own == sales[category][week]
        if week <= window:
            assert typical is spread is unusual is None
        else:
            assert abs(typical - median(before)) <= Decimal("0.005")
            assert abs(spread - median(abs(other - typical) for other in before)) <= Decimal("0.005")
            assert unusual == (abs(own - typical) > factor * spread)
    assert len({r[3] for r in found.values()}) == 3


@pytest.mark.parametrize("as_of", [728, 300])
def test_time_to_repurchase(tables, sold, as_of):
    days, waits = defaultdict(set), defaultdict(list)
    for line, category in sold:
        if line.household is not None and line.day is not None and line.day <= as_of:
            days[line.household, category].add(line.day)
    for (_, category), own in days.items():
        first, *later = sorted(own)
        waits[category].append((later[0] - first, True) if later else (as_of - first, False))
    expected = []
    for category, own in waits.items():
        rows = []
        for t in sorted({t for t, is_back in own if is_back}):
            rows.append((category, t, sum(other >= t for other, _ in own), own.count((t, True))))
            expected.append((*rows[-1], prod(1 - back / risk for *_, risk, back in rows)))
    assert diff(categories.time_to_repurchase(tables.lines, tables.catalog, as_of).collect(), expected, places=9) == "" and expected


def test_reach_from_stored_summaries(spark, scratch):
    lines = Tables(spark, data("sf0.01")).lines
    at_once = jobs.household_reach_by_range(spark, data("sf0.01"), f"{scratch}/at_once").collect()
    is_late = F.col("loaded_at") > F.expr("percentile_approx(loaded_at, 0.5) OVER ()")
    marked = lines.withColumn("late", is_late)
    for load in ("NOT late", "late", "late"):
        stored = jobs.extend_daily_reach(marked.where(load).drop("late"), f"{scratch}/daily")
    ranges = [*reach.consecutive_quarters(), (5, 5), (5, 5), (100, 103), (800, 900)]
    by_load = {(r.first_day, r.last_day): r.num_households for r in reach.reach_of(stored, ranges).collect()}
    days = defaultdict(set)
    for r in lines.where("(dollar_sales > 0 OR dollar_sales IS NULL) AND household IS NOT NULL").select("day", "household").distinct().collect():
        days[r.day].add(r.household)
    assert len(at_once) == 36 and len(by_load) == 39
    for (first, last), found in [*by_load.items(), *(((r.first_day, r.last_day), r.num_households) for r in at_once)]:
        exact = len(set().union(*(days[day] for day in range(first, last + 1))))
        assert abs(found - exact) <= max(0.03 * exact, 1)


def test_no_lines(spark):
    lines, catalog, _ = frames(spark)
    for report in (categories.regional_sales_subtotals, categories.unusual_category_weeks, categories.time_to_repurchase):
        assert report(lines.where("false"), catalog).count() == 0
    assert {r.num_households for r in reach.reach_of(reach.daily_reach(lines.where("false")), [(1, 9)]).collect()} == {0}
