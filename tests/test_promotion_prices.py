"""Promoted prices and sales around promotions, walked through week by week."""

from __future__ import annotations

from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pytest

from cartwise.operators import promotions
from cartwise.sources.readers import Tables
from tests.compare import diff
from tests.conftest import data
from tests.fixture_data import frames


@pytest.fixture(scope="module", params=["sf0.001", "sf0.01", "odd"])
def tables(request, spark):
    return Tables(spark, data(request.param))


def promoted_weeks(tables):
    found = defaultdict(set)
    for p in tables.promos.collect():
        if None not in (p.upc, p.store, p.week):
            found[p.upc, p.store].add(p.week)
    return found


def test_discount_depth(tables):
    paid = defaultdict(lambda: [0, 0])
    for line in tables.lines.collect():
        if None not in (line.upc, line.store, line.week, line.dollar_sales, line.units) and line.dollar_sales > 0 and line.units > 0 and line.coupon == 0:
            total = paid[line.upc, line.store, line.week]
            total[0] += line.dollar_sales
            total[1] += line.units
    prices = {key: (sales / units).quantize(Decimal("0.0001"), ROUND_HALF_UP) for key, (sales, units) in paid.items()}
    on_offer, expected = promoted_weeks(tables), []
    for (upc, store, week), price in prices.items():
        weeks = on_offer.get((upc, store), set())
        if week in weeks:
            earlier = [w for w in range(week) if w not in weeks and (upc, store, w) in prices]
            regular = prices[upc, store, earlier[-1]] if earlier else None
            percent = float((100 * (regular - price) / regular).quantize(Decimal("0.01"), ROUND_HALF_UP)) if regular else None
            expected.append((upc, store, week, price, earlier[-1] if earlier else None, regular, percent))
    found = promotions.promo_discount_depth(tables.lines, tables.promos)
    assert dict(found.dtypes)["promo_price"] == dict(found.dtypes)["regular_price"] == "decimal(28,4)"
    assert diff(found.collect(), expected) == "" and expected


@pytest.mark.parametrize("span", [1, 4, 30])
def test_before_and_after(tables, span):
    sold = defaultdict(lambda: [0, 0])
    for line in tables.lines.collect():
        if not (line.dollar_sales is not None and line.dollar_sales <= 0):
            total = sold[line.upc, line.store, line.week]
            total[0] += line.units or 0
            total[1] += line.dollar_sales or 0
    expected = []
    for (upc, store), weeks in promoted_weeks(tables).items():
        weeks = {week for week in weeks if 1 <= week <= 104}
        for first in (week for week in weeks if week - 1 not in weeks):
            last = next(week for week in range(first, 106) if week + 1 not in weeks)
            phases = [range(first - span, first), range(first, last + 1), range(last + 1, last + span + 1)]
            before, during, after = ([w for w in own if 1 <= w <= 104 and (w in weeks) == (own[0] == first)] for own in phases)
            totals = [[sum(sold[upc, store, w][k] for w in own) for own in (before, during, after)] for k in (0, 1)]
            expected.append((upc, store, first, last, len(before), len(after), *totals[0], *totals[1]))
    found = promotions.promo_before_after(tables.lines, tables.promos, span)
    assert diff(found.collect(), expected) == "" and expected


def test_nothing_on_offer(spark):
    lines, _, promos = frames(spark)
    none = promos.where("false")
    assert promotions.promo_discount_depth(lines, none).count() == promotions.promo_before_after(lines, none).count() == 0
    assert promotions.promo_discount_depth(lines.where("false"), promos).count() == 0
    assert {(r.units_during, r.sales_during) for r in promotions.promo_before_after(lines.where("false"), promos).collect()} == {(0, 0)}
