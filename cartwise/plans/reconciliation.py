"""Check a night's stored tables against the raw ones.

Each check is a figure that follows from the raw tables in one plain step and from a
stored table in another. The report is stored whatever it says; after that, a figure
that differs is an error, so that whatever follows the refresh doesn't go on.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwise.operators.brands import shopper_products
from cartwise.operators.cleaning import distinct_catalog, drop_nonpositive_sales, split_promos
from cartwise.plans import jobs
from cartwise.sources.readers import Tables
from cartwise.sources.sinks import publish_table, run_folder

FIGURE = "decimal(38,2)"


class RefreshMismatch(RuntimeError):
    """Stored tables don't agree with the raw ones."""


def _figures(df: DataFrame, **figures: Column) -> DataFrame:
    """(check, figure) for every aggregate of `df`, 0 where there is nothing to add up."""
    rows = df.agg(*(F.coalesce(figure.cast(FIGURE), F.lit(0).cast(FIGURE)).alias(name) for name, figure in figures.items()))
    return rows.select(F.explode(F.array(*(F.struct(F.lit(name).alias("check"), F.col(name).alias("figure")) for name in figures))).alias("row")).select("row.*")


def raw_figures(lines: DataFrame, catalog: DataFrame, promos: DataFrame) -> DataFrame:
    """(check, figure) from the raw tables, each read once or twice."""
    is_valid = (F.col("dollar_sales") > 0) & (F.col("units") > 0)
    shoppers = drop_nonpositive_sales(lines).groupBy("household")
    shoppers = shoppers.agg(F.count("*").alias("n"), F.sum("dollar_sales").alias("spend"), F.bool_or(is_valid).alias("is_valid"))
    is_known = F.col("household").isNotNull()
    sold = shopper_products(lines, catalog).groupBy("household", "commodity").agg(F.count_if(F.col("coupon") == 1).alias("n"))
    found = [
        _figures(
            shoppers,
            line_rows=F.sum("n"),
            households=F.count("household"),
            spend=F.sum(F.when(is_known, F.col("spend"))),
            segmented_households=F.count_if(is_known & F.col("is_valid")),
        ),
        _figures(sold, category_shoppers=F.count("*"), coupon_lines=F.sum("n")),
        _figures(distinct_catalog(catalog), catalog_rows=F.count("*")),
        _figures(split_promos(promos)[0], promo_rows=F.count("*")),
    ]
    return reduce(DataFrame.unionByName, found)


def stored_figures(table: Callable[[str], DataFrame]) -> DataFrame:
    """(check, figure) from the stored tables; `table` reads one by its name."""
    found = [
        _figures(table("ingest_basket_lines"), line_rows=F.count("*")),
        _figures(table("ingest_product_catalog"), catalog_rows=F.count("*")),
        _figures(table("ingest_promo_calendar"), promo_rows=F.count("*")),
        _figures(table("rfm_table"), households=F.count("*"), spend=F.sum("total_spend")),
        _figures(table("household_segmentation"), segmented_households=F.count("*")),
        _figures(table("loyalty_retention_report"), category_shoppers=F.sum("total_households")),
        _figures(table("coupon_influence_table"), coupon_lines=F.sum("total_couponed")),
    ]
    return reduce(DataFrame.unionByName, found)


def reconcile(spark: SparkSession, folder: str, root: str) -> DataFrame:
    """Compare what the last complete refresh stored under `root` with the raw tables
    in `folder`: check, expected, actual and passed. The report is published as
    `refresh_reconciliation`; then a check that fails raises `RefreshMismatch`."""
    t, run = Tables(spark, folder), jobs.last_refresh(spark, root)
    expected = raw_figures(t.lines, t.catalog, t.promos).withColumnRenamed("figure", "expected")
    actual = stored_figures(lambda name: spark.read.parquet(f"{root.rstrip('/')}/{run['tables'][name]}")).withColumnRenamed("figure", "actual")
    report = expected.join(actual, "check").withColumn("passed", F.col("expected") == F.col("actual"))
    report = publish_table(report.coalesce(1), root, "refresh_reconciliation", version=run["run_id"])
    failed = report.where("NOT passed").collect()
    if failed:
        raise RefreshMismatch("; ".join(f"{r.check}: {r.expected} expected, {r.actual} stored" for r in failed))
    return report


def refresh_reconciliation(spark: SparkSession, folder: str, out_root: str | None = None) -> DataFrame:
    """Run the nightly refresh, then check what it stored."""
    root = (out_root or run_folder(spark, "refresh_reconciliation")).rstrip("/")
    jobs.nightly_refresh(spark, folder, root)
    return reconcile(spark, folder, root)
