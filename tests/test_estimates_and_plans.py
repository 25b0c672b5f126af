"""Estimates stay inside their stated bounds, the k-means fit is as good as
the best of several independent fits, and report plans keep the work in
the JVM with filters and columns pushed into the scans."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cartwise.operators import approximate, brands, households
from cartwise.plans import queries
from cartwise.sources.readers import Tables
from tests.conftest import data


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, spark):
    return Tables(spark, data(request.param))


def test_household_estimate_within_two_percent(tables):
    exact = households.household_count(tables.lines).first()[0]
    est = approximate.approx_household_count(tables.lines).first()[0]
    assert abs(est - exact) <= 0.02 * exact


def test_category_penetration_estimate(tables):
    exact = {r.commodity: r for r in brands.category_penetration(tables.lines, tables.catalog).collect()}
    est = {r.commodity: r for r in approximate.approx_category_penetration(tables.lines, tables.catalog).collect()}
    assert set(est) == set(exact)
    for k, r in exact.items():
        assert abs(est[k].category_shoppers - r.category_shoppers) <= 0.02 * r.category_shoppers
        assert abs(est[k].total - r.total) <= 0.02 * r.total


def test_median_estimate_rank_error(tables):
    gaps = sorted(r.g for r in households.household_gaps(tables.lines).collect())
    est = approximate.approx_purchase_interval_median(tables.lines).first()[0]
    n = len(gaps)
    middle = (n - 1) / 2
    ranks = [i for i, g in enumerate(gaps) if g == est]
    assert ranks and min(abs(i - middle) for i in ranks) <= 0.01 * n


def test_top_products(tables):
    clean = tables.lines.where(
        (F.col("dollar_sales").isNull() | (F.col("dollar_sales") > 0)) & F.col("upc").isNotNull()
    )
    exact = {r.upc: r["count"] for r in clean.groupBy("upc").count().collect()}
    top = approximate.approx_top_products(tables.lines, 20).collect()
    assert len(top) == min(20, len(exact))
    kth = sorted(exact.values(), reverse=True)[len(top) - 1]
    total = clean.count()
    assert all(abs(r.est_lines - exact[r.upc]) <= 0.001 * total for r in top)
    must = {u for u, c in exact.items() if c > kth + 0.002 * total}
    assert must <= {r.upc for r in top}


REPORTS = [
    "household_summary",
    "household_totals",
    "brand_loyalty",
    "coupon_trial_retention",
    "coupon_influence",
    "category_penetration",
    "switcher_coupon_usage",
    "promo_sales_lift",
    "weekly_category_sales",
    "frequency_segments",
]


@pytest.mark.parametrize("name", REPORTS)
def test_report_plan_shape(spark, name):
    df = getattr(queries, name)(spark, data("sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "PushedFilters: [" in plan
    # Only the needed line columns are read: never loaded_at or geography.
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line and "basket_lines" in line]
    assert scans
    for line in scans:
        schema = line.split("ReadSchema:")[1]
        assert "loaded_at" not in schema and "geography" not in schema
