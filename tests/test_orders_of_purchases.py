"""Purchase sequences and coupon effects, found household by household."""

from __future__ import annotations

from collections import defaultdict
from fractions import Fraction

import pytest

from cartwise.operators import coupons, sequences
from cartwise.sources.readers import Tables
from tests.compare import diff
from tests.conftest import data
from tests.fixture_data import frames


def kept_lines(tables):
    return [r for r in tables.lines.collect() if r.household is not None and r.day is not None and not (r.dollar_sales is not None and r.dollar_sales <= 0)]


def follows(days, items):
    """Whether a household bought the items in this order, each on a later day."""
    last = -1
    for item in items:
        later = [day for day in days.get(item, ()) if day > last]
        if not later:
            return False
        last = min(later)
    return True


@pytest.mark.parametrize(("folder", "min_percent"), [("sf0.01", 5), ("sf0.001", 12), ("odd", 12)])
def test_purchase_sequences(spark, folder, min_percent):
    tables = Tables(spark, data(folder))
    products, bought = defaultdict(set), defaultdict(lambda: defaultdict(set))
    for p in tables.catalog.collect():
        if p.brand is not None:
            products[p.upc].add(f"{p.commodity or ''}|{p.brand}")
    for line in kept_lines(tables):
        for item in products.get(line.upc, ()):
            bought[line.household][item].add(line.day)
    expected, grown = [], [()]
    items = sorted({item for days in bought.values() for item in days})
    while grown:
        counted = {(*start, item): sum(follows(days, (*start, item)) for days in bought.values()) for start in grown for item in items}
        counted = {order: n for order, n in counted.items() if 100 * n >= min_percent * len(bought)}
        expected += [(order, len(order), n, round(100 * n / len(bought) + 1e-9, 2)) for order, n in counted.items() if len(order) > 1]
        grown = list(counted)
        items = items if len(grown) == 0 or len(grown[0]) > 1 else [order[0] for order in grown]
    assert expected
    assert diff(sequences.brand_purchase_sequences(tables.lines, tables.catalog, min_percent).collect(), expected) == ""


def test_only_counts_are_kept_while_sequences_grow(spark, monkeypatch):
    """Purchases made up for the test: 300 households buy three brands one after the other."""
    upcs, households = [1, 2, 4], 300
    kind = ", ".join(f"{field.name} {field.dataType.simpleString()}" for field in frames(spark)[0].schema)
    rows = [(upc, None, 1, 900, 1, 1, household, 1, household, day, 0, None) for household in range(households) for day, upc in enumerate(upcs)]
    sizes = []

    def checkpointed(df):
        kept = df.localCheckpoint()
        sizes.append(kept.count())
        return kept

    monkeypatch.setattr(sequences, "checkpointed", checkpointed)
    found = sequences.brand_purchase_sequences(spark.createDataFrame(rows, kind), frames(spark)[1], 100).collect()
    assert sorted((row.length, row.households) for row in found) == [(2, households)] * 3 + [(3, households)]
    assert max(sizes) < households


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_coupon_spend_effect(spark, folder):
    tables = Tables(spark, data(folder))
    quarters = defaultdict(list)
    for line in kept_lines(tables):
        quarters[line.household, -(-line.day // 91)].append(line)
    expected = []
    for quarter in range(2, 8):
        strata = defaultdict(lambda: ([], []))
        for household in {h for h, q in quarters if q == quarter}:
            before, now, after = (quarters.get((household, quarter + step), []) for step in (-1, 0, 1))
            if not any(line.coupon == 1 for line in before):
                trips = tuple(len({line.basket for line in own} - {None}) for own in (before, now))
                strata[trips][any(line.coupon == 1 for line in now)].append(Fraction(sum(line.dollar_sales or 0 for line in after)))
        both = [(others, users) for others, users in strata.values() if others and users]
        if both:
            n = sum(len(users) for _, users in both)
            mean_users = sum(sum(users) for _, users in both) / n
            mean_others = sum(sum(others) / len(others) * len(users) for others, users in both) / n
            expected.append((quarter, n, sum(len(others) for others, _ in both), float(mean_users), float(mean_others), float(mean_users - mean_others)))
    assert diff(coupons.coupon_spend_effect(tables.lines).collect(), expected) == "" and expected


def test_no_lines(spark):
    lines, catalog, _ = frames(spark)
    assert sequences.brand_purchase_sequences(lines.where("false"), catalog).count() == coupons.coupon_spend_effect(lines.where("false")).count() == 0
