"""Operators without a plain SQL form, checked against brute force in Python
on small made-up inputs that include NULLs, repeats and odd rows."""

from __future__ import annotations

import itertools
import random
from collections import Counter

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from cartwise.functions.ranking import global_ntile, with_global_index
from cartwise.operators.itemsets import frequent_brand_sets
from cartwise.operators.pairs import cooccurrence_counts
from tests.fixture_data import frames


def _memberships(seed: int, groups: int, items: int):
    rng = random.Random(seed)
    rows = set()
    for g in range(groups):
        # One very large group alongside many small ones.
        k = items if g == 0 else rng.randint(1, 4)
        for i in rng.sample(range(items), k):
            rows.add((g, i))
    return sorted(rows)


def _brute_pairs(rows):
    by_group = {}
    for g, i in rows:
        by_group.setdefault(g, set()).add(i)
    out = Counter()
    for items in by_group.values():
        for a, b in itertools.combinations(sorted(items), 2):
            out[(a, b)] += 1
    return out


@pytest.mark.parametrize("tile_items", [12, 5, 1])
@pytest.mark.parametrize("batch_rows", [3, 10000])
def test_cooccurrence_matches_brute_force(spark, batch_rows, tile_items):
    rows = _memberships(7, 300, 12)
    df = spark.createDataFrame(rows, "grp long, item int")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(batch_rows))
    try:
        got = {(r.item_1, r.item_2): r.n for r in cooccurrence_counts(df, 12, tile_items).collect()}
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert got == dict(_brute_pairs(rows))


def _ntile(n_rows: int, tiles: int):
    q, r = divmod(n_rows, tiles)
    out = []
    for t in range(tiles):
        out += [t + 1] * (q + (1 if t < r else 0))
    return out


@pytest.mark.parametrize("n", [0, 3, 7, 101])
def test_global_ntile_matches_definition(spark, n):
    rng = random.Random(n)
    values = [(h, rng.choice([None, 1, 2, 2, 3])) for h in range(n)]
    df = spark.createDataFrame(values, "household long, v int").repartition(5)
    got = global_ntile(df, 5, [F.col("v").asc_nulls_first(), F.col("household")], "tile").collect()
    ordered = sorted(values, key=lambda t: (t[1] is not None, t[1] if t[1] is not None else 0, t[0]))
    want = dict(zip([h for h, _ in ordered], _ntile(n, 5)))
    assert {r.household: r.tile for r in got} == want


def test_global_index_is_a_permutation(spark):
    df = spark.range(0, 1000).withColumnRenamed("id", "k").repartition(7)
    idx = with_global_index(df, [F.col("k").desc()], "pos").collect()
    assert sorted(r.pos for r in idx) == list(range(1000))
    assert all(r.pos == 999 - r.k for r in idx)


def test_frequent_brand_sets_match_brute_force(spark):
    lines, catalog, _ = frames(spark)
    # Made up for the test: extra baskets so that sets repeat.
    extra = [
        Row(**{**r.asDict(), "basket": r.basket + 1000 * k, "household": r.household + 100 * k})
        for k in range(1, 4)
        for r in lines.collect()
    ]
    lines = lines.unionByName(spark.createDataFrame(extra, lines.schema))
    got = {tuple(r.items): (r.size, r.num_baskets) for r in frequent_brand_sets(lines, catalog, min_baskets=3).collect()}
    products = {p.upc: p for p in catalog.collect()}
    baskets = {}
    for r in lines.collect():
        p = products.get(r.upc)
        if r.basket is None or p is None or p.brand is None:
            continue
        if r.dollar_sales is not None and r.dollar_sales <= 0:
            continue
        baskets.setdefault(r.basket, set()).add(f"{p.commodity or ''}|{p.brand}")
    counts = Counter()
    for items in baskets.values():
        for size in range(2, len(items) + 1):
            for combo in itertools.combinations(sorted(items), size):
                counts[combo] += 1
    want = {k: (len(k), v) for k, v in counts.items() if v >= 3}
    assert got == want
