"""Recommendations and churn scores, against plain Python and later behaviour."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from cartwise.operators import churn, recommendations
from cartwise.plans import jobs
from cartwise.sources.readers import Tables
from tests.conftest import data
from tests.fixture_data import frames


def expected_recommendations(tables, k):
    products = defaultdict(set)
    for p in tables.catalog.distinct().collect():
        if p.commodity is not None and p.brand is not None:
            products[p.upc].add((p.commodity, p.brand.strip().lower()))
    owned, buyers = defaultdict(set), Counter()
    for line in tables.lines.collect():
        if line.household is not None and not (line.dollar_sales is not None and line.dollar_sales <= 0):
            owned[line.household] |= products.get(line.upc, set())
    both = Counter()
    for items in owned.values():
        buyers.update(items)
        both.update((a, b) for a in items for b in items)
    found = []
    for household, items in owned.items():
        scores = {j: round(sum(both[i, j] / math.sqrt(buyers[i] * buyers[j]) for i in items), 6) for j in buyers if j not in items}
        order = sorted((-score, [text.encode() for text in item], item) for item, score in scores.items() if score > 0)
        found += [(household, rank, *item, -score) for rank, (score, _, item) in enumerate(order[:k], 1)]
    return found


@pytest.mark.parametrize("cells", [4_000_000, 300])
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_recommendations(spark, folder, cells, monkeypatch):
    monkeypatch.setattr(recommendations, "LIKENESS_CELLS", cells)
    tables = Tables(spark, data(folder))
    found = sorted(tuple(r) for r in recommendations.household_brand_recommendations(tables.lines, tables.catalog, k=5).collect())
    expected = sorted(expected_recommendations(tables, 5))
    assert [r[:4] for r in found] == [r[:4] for r in expected]
    assert [r[4] for r in found] == pytest.approx([r[4] for r in expected], abs=1.1e-6)


def test_recommendations_without_lines_or_products(spark):
    lines, catalog, _ = frames(spark)
    for own in (lines.where("false"), catalog), (lines, catalog.where("false")):
        assert recommendations.household_brand_recommendations(*own).count() == 0


def test_churn_scores(spark, scratch):
    scores = jobs.household_churn_scores(spark, data("sf0.1"), scratch).cache()
    lines = Tables(spark, data("sf0.1")).lines.where("(dollar_sales > 0 OR dollar_sales IS NULL) AND household IS NOT NULL AND day IS NOT NULL")
    plain = lines.groupBy("household").agg(F.max(F.when(F.col("day") <= 637, F.col("day"))).alias("last"), F.count_if(F.col("day") > 637).alias("later")).where("last IS NOT NULL")
    checked = scores.join(plain, "household").agg(
        F.count("*"), F.count_if(F.expr("recency_days = 637 - last AND churned = (later = 0) AND churn_probability BETWEEN 0 AND 1"))
    )
    assert list(checked.first()) == [scores.count()] * 2 and scores.count() == plain.count() > 10_000

    def area(column):
        rows = scores.select(F.col("churned").cast("double").alias("label"), F.col(column).cast("double").alias("rawPrediction"))
        return BinaryClassificationEvaluator().evaluate(rows)

    assert area("churn_probability") > max(area("recency_days") - 0.01, 0.8)
    stored = PipelineModel.load(f"{scratch}/churn_model")
    again = churn.churn_scores(spark.read.parquet(f"{scratch}/behaviour").where("cut = 637"), stored)
    assert again.join(scores, ["household", "churn_probability"]).count() == scores.count()
    scores.unpersist()


def test_churn_scores_ignore_later_lines(spark, scratch):
    lines, _, _ = frames(spark)
    lines.where("day <= 300").union(lines.where("day <= 300")).write.parquet(f"{scratch}/known/basket_lines.parquet")
    lines.write.parquet(f"{scratch}/all/basket_lines.parquet")
    known, all_lines = (
        {r.household: r for r in jobs.household_churn_scores(spark, f"{scratch}/{name}", f"{scratch}/{name}_out", as_of=300).collect()}
        for name in ("known", "all")
    )
    assert {h: r.churn_probability for h, r in known.items()} == pytest.approx({h: r.churn_probability for h, r in all_lines.items()})
    assert {h for h, r in all_lines.items() if not r.churned} < set(known) and all(r.churned for r in known.values())


def test_churn_scores_without_history(spark, scratch):
    lines, _, _ = frames(spark)
    lines.write.parquet(f"{scratch}/basket_lines.parquet")
    first = jobs.household_churn_scores(spark, scratch, f"{scratch}/first", as_of=40).collect()
    assert first and all(0 < r.churn_probability < 1 for r in first)
    last = jobs.household_churn_scores(spark, scratch, f"{scratch}/last", as_of=700).collect()
    assert {r.churned for r in last} == {None}
    lines.where("false").write.parquet(f"{scratch}/none/basket_lines.parquet")
    assert jobs.household_churn_scores(spark, f"{scratch}/none", f"{scratch}/nothing").count() == 0
