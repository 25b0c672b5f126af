"""Reports that follow each household through time, against plain Python that
walks its purchases one by one."""

from __future__ import annotations

from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction
from itertools import combinations
from statistics import median

import pytest

from cartwise.plans import queries
from cartwise.sources.readers import Tables
from tests.compare import diff
from tests.conftest import data

FOLDERS = ["sf0.001", "odd"]


def percent(part, whole):
    if not whole:
        return None
    exact = Fraction(100 * part) / whole
    return float((Decimal(exact.numerator) / exact.denominator).quantize(Decimal("0.01"), ROUND_HALF_UP))


def nulls_last(*values):
    return tuple((v is None, v if v is not None else 0) for v in values)


@pytest.fixture(scope="module", params=FOLDERS)
def shop(request, spark):
    """The folder, its kept lines and, per household, its known products in order."""
    folder = data(request.param)
    tables = Tables(spark, folder)
    lines = [r for r in tables.lines.collect() if r.household is not None and not (r.dollar_sales is not None and r.dollar_sales <= 0)]
    products = defaultdict(set)
    for p in tables.catalog.collect():
        products[p.upc].add(tuple(p))
    promoted = {(p.upc, p.store, p.week) for p in tables.promos.collect() if None not in (p.upc, p.store, p.week)}
    bought = defaultdict(list)
    for line in lines:
        for product in products[line.upc] if line.upc is not None else ():
            is_promoted = (line.upc, line.store, line.week) in promoted
            bought[line.household].append((line, product[2], product[3], is_promoted))
    return folder, lines, bought


def trials(bought, on_offer):
    """(household, category, brand, days until it was bought again without the
    offer) of every first purchase of a brand that was on offer."""
    found = []
    for household, history in bought.items():
        by_brand = defaultdict(list)
        for line, category, brand, promoted in history:
            offer = promoted if on_offer == "promotion" else line.coupon
            by_brand[brand].append((line, category, offer))
        for brand, purchases in by_brand.items():
            order = lambda p: (*nulls_last(p[0].day, p[0].time_of_transaction, p[0].basket, p[0].upc), *nulls_last(None if p[2] is None else -int(p[2])))
            line, category, offer = min(purchases, key=order)
            if offer != 1:
                continue
            later = [p[0].day - line.day for p in purchases if p[2] == 0 and p[1] == category and None not in (p[0].day, line.day) and p[0].day > line.day]
            known = brand is not None and category is not None
            found.append((household, category, brand, min(later, default=None) if known else None))
    return found


def retention(found, key):
    users, retained = defaultdict(set), defaultdict(set)
    for household, category, brand, gap in found:
        users[key(category, brand)].add(household)
        if gap is not None:
            retained[key(category, brand)].add(household)
    return {k: (len(users[k]), len(retained[k]), percent(len(retained[k]), len(users[k]))) for k in users}


def test_coupon_trials(spark, shop):
    folder, _, bought = shop
    found = trials(bought, "coupon")
    by_category = retention(found, lambda category, brand: category)
    assert found
    assert diff(queries.coupon_trial_retention(spark, folder).collect(), [(k, *v) for k, v in by_category.items()]) == ""
    by_brand = retention(found, lambda category, brand: (category, brand))
    assert diff(queries.coupon_trial_retention_by_brand(spark, folder).collect(), [(*k, *v) for k, v in by_brand.items()]) == ""
    windows = [
        (category, days, *counts)
        for days in (7, 14, 28, 56, 91, 182, 364, 728)
        for category, counts in retention([(*t[:3], t[3] if t[3] is not None and t[3] <= days else None) for t in found], lambda c, b: c).items()
    ]
    assert diff(queries.coupon_trial_retention_window(spark, folder).collect(), windows) == ""
    for row in queries.loyalty_retention_report(spark, folder).collect():
        assert tuple(row)[-3:] == by_category.get(row.category, (0, 0, None))


def test_promotion_trials(spark, shop):
    folder, _, bought = shop
    expected = retention(trials(bought, "promotion"), lambda category, brand: category)
    assert diff(queries.promo_trial_retention(spark, folder).collect(), [(k, *v) for k, v in expected.items()]) == ""


def test_brand_pairs(spark, shop):
    folder, _, bought = shop
    pairs = Counter()
    for history in bought.values():
        items = {(brand, category) for _, category, brand, _ in history if brand is not None}
        for a, b in combinations(items, 2):
            if a[0] != b[0]:
                (brand_1, category_1), (brand_2, category_2) = (a, b) if a[0] < b[0] else (b, a)
                pairs[category_1, brand_1, category_2, brand_2] += 1
    assert diff(queries.brand_pairs(spark, folder).collect(), [(*k, n) for k, n in pairs.items()]) == ""


def by_category(bought):
    found = defaultdict(list)
    for household, history in bought.items():
        for line, category, brand, promoted in history:
            found[household, category].append((line, brand, promoted))
    return found


def test_brand_repertoire(spark, shop):
    folder, _, bought = shop
    expected = []
    for key, purchases in by_category(bought).items():
        spend, days = defaultdict(int), defaultdict(set)
        for line, brand, _ in purchases:
            if brand is not None:
                spend[brand] += int(100 * (line.dollar_sales or 0))
                if line.day is not None:
                    days[line.day].add(brand)
        sets = [days[day] for day in sorted(days)]
        changes = sum(a != b for a, b in zip(sets, sets[1:], strict=False))
        expected.append((*key, len(spend), percent(max(spend.values(), default=0), sum(spend.values())), changes))
    assert any(row[-1] > 1 for row in expected)
    assert diff(queries.household_brand_repertoire(spark, folder).collect(), expected) == ""


def test_promotion_use_of_switchers(spark, shop):
    folder, _, bought = shop
    rates = defaultdict(list)
    for (_, category), purchases in by_category(bought).items():
        kind = "Switcher" if len({brand for _, brand, _ in purchases} - {None}) > 1 else "Loyalist"
        baskets = {line.basket for line, _, _ in purchases} - {None}
        on_offer = {line.basket for line, _, promoted in purchases if promoted} - {None}
        rates[category, kind].append(Fraction(len(on_offer), len(baskets)) if baskets else None)
    got = {(r[0], r[1]): (r[2], r[3]) for r in queries.switcher_promo_usage(spark, folder).collect()}
    assert {key: n for key, (n, _) in got.items()} == {key: len(own) for key, own in rates.items()}
    for key, own in rates.items():
        known = [rate for rate in own if rate is not None]
        assert got[key][1] == (percent(sum(known), len(known)) if known else None)


def test_frequency_segments(spark, shop):
    folder, lines, _ = shop
    days, baskets = defaultdict(set), defaultdict(lambda: defaultdict(bool))
    for line in lines:
        days[line.household] |= {line.day} - {None}
        if line.basket is not None:
            baskets[line.household][line.basket] |= line.coupon == 1
    rates = {"High Frequency": [], "Low Frequency": []}
    for household, own in days.items():
        gap = (max(own) - min(own)) / (len(own) - 1) if len(own) > 1 else None
        trips = baskets[household].values()
        rates["High Frequency" if gap is not None and round(gap, 2) < 63.33 else "Low Frequency"].append(percent(sum(trips), len(trips)))
    got = {r[0]: (r[1], r[2]) for r in queries.frequency_segments(spark, folder).collect()}
    assert sorted(n for n, _ in got.values()) == sorted(len(r) for r in rates.values() if r)
    means = sorted(sum(known) / len(known) for r in rates.values() if (known := [x for x in r if x is not None]))
    assert sorted(mean for _, mean in got.values()) == pytest.approx(means, abs=0.0051)


def rhythm(lines):
    """Per household: the exact mean gap between its shopping days, or None."""
    days = defaultdict(set)
    for line in lines:
        days[line.household] |= {line.day} - {None}
    return days, {h: Fraction(max(own) - min(own), len(own) - 1) if len(own) > 1 else None for h, own in days.items()}


def to_cents(value):
    return None if value is None else percent(value, 100)


def test_purchase_interval(spark, shop):
    folder, lines, _ = shop
    gaps = {h: gap for h, gap in rhythm(lines)[1].items() if gap is not None}
    assert [tuple(r) for r in queries.purchase_interval(spark, folder).collect()] == [(h, to_cents(gaps[h])) for h in sorted(gaps)]
    stats = queries.purchase_interval_stats(spark, folder).first()
    assert tuple(stats) == pytest.approx((float(sum(gaps.values()) / len(gaps)), float(median(gaps.values()))))


def test_coupon_use_of_switchers(spark, shop):
    folder, _, bought = shop
    rates = defaultdict(list)
    for (_, category), purchases in by_category(bought).items():
        kind = "Switcher" if len({brand for _, brand, _ in purchases} - {None}) > 1 else "Loyalist"
        baskets = {line.basket for line, _, _ in purchases} - {None}
        with_coupon = {line.basket for line, _, _ in purchases if line.coupon == 1} - {None}
        rates[category, kind].append(Fraction(len(with_coupon), len(baskets)) if baskets else None)
    expected = []
    for (category, kind), own in rates.items():
        known = [rate for rate in own if rate is not None]
        expected.append((category, kind, len(own), percent(sum(known), len(known)) if known else None))
    assert diff(queries.switcher_coupon_usage(spark, folder).collect(), expected) == ""
