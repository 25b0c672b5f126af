"""Keep the stored household summary current as lines keep arriving.

Each run takes the lines loaded after the previous run's cutoff and up to
its own, and updates only the households they touch. Two small history
tables make that exact without re-reading old lines:

* `baskets/run=N`: per (household, basket) of run N's lines, the spend and
  units of valid lines (positive sales and units) and whether the basket
  has a valid line and a valid coupon line;
* `days/run=N`: the (household, day) pairs of run N's lines.

A touched household is recomputed from its rows in those tables, and the
summary is republished with the other households unchanged. Each run's
cutoff is recorded under `cutoffs/`. The commit, written last, names the run,
its cutoff and the summary it left. A run stopped before that runs again from
the committed summary and overwrites its own slices of the history, so nothing
is counted twice.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwise.functions.portions import in_portions
from cartwise.functions.ratios import percent
from cartwise.operators.cleaning import shopper_lines
from cartwise.operators.households import mean_gap_rounded
from cartwise.sources.readers import Tables
from cartwise.sources.schemas import HOUSEHOLD_SUMMARY
from cartwise.sources.sinks import publish_table, published_folder, read_text_file, run_folder, write_text_file

COMMIT_FILE = "_COMMITTED"
SUMMARY = "household_summary"


def last_commit(spark: SparkSession, store: str) -> tuple[int, dt.datetime | None, str | None]:
    """(number of the last committed run, its loaded_at cutoff, its summary's folder)."""
    text = read_text_file(spark, f"{store}/{COMMIT_FILE}")
    if not text:
        return 0, None, None
    run, cutoff, summary = text.strip().split(",", 2)
    return int(run), dt.datetime.fromisoformat(cutoff), f"{store}/{SUMMARY}/{summary}"


def _basket_delta(lines: DataFrame) -> DataFrame:
    valid = (F.col("dollar_sales") > 0) & (F.col("units") > 0)
    needed = lines.select("household", "basket", "dollar_sales", "units", "coupon")
    return in_portions(needed, lines.count(), "household", "basket").groupBy("household", "basket").agg(
        F.sum(F.when(valid, F.col("dollar_sales"))).cast("decimal(28,2)").alias("spend"),
        F.sum(F.when(valid, F.col("units"))).cast("bigint").alias("units"),
        F.max(valid.cast("int")).alias("has_valid"),
        F.max((valid & (F.col("coupon") == 1)).cast("int")).alias("coupon_valid"),
    )


def _recompute(baskets: DataFrame, days: DataFrame) -> DataFrame:
    """Summary rows of the households present in the history slices."""
    per_basket = in_portions(baskets, baskets.count(), "household", "basket").groupBy("household", "basket").agg(
        F.sum("spend").alias("spend"),
        F.sum("units").alias("units"),
        F.max("has_valid").alias("has_valid"),
        F.max("coupon_valid").alias("coupon_valid"),
    )
    real = F.col("basket").isNotNull()
    per_household = per_basket.groupBy("household").agg(
        F.sum("spend").cast("decimal(28,2)").alias("total_spend"),
        F.sum("units").cast("bigint").alias("total_units"),
        F.count_if(real & (F.col("has_valid") == 1)).alias("total_transactions"),
        F.count_if(real & (F.col("coupon_valid") == 1)).alias("coupon_baskets"),
        F.max("has_valid").alias("any_valid"),
    )
    distinct_days = in_portions(days, days.count(), "household", "day").distinct()
    spans = distinct_days.groupBy("household").agg(F.min("day").alias("first_day"), F.max("day").alias("last_day"), F.count("day").alias("n_days"))
    return (
        per_household.where(F.col("any_valid") == 1)
        .join(spans, "household", "left")
        .select(
            "household",
            "total_spend",
            "total_transactions",
            "total_units",
            mean_gap_rounded().alias("avg_days_between_purchases"),
            percent(F.col("coupon_baskets"), F.col("total_transactions"), 2).alias("couponed_usage_rate"),
        )
    )


def upsert_run(spark: SparkSession, lines: DataFrame, store: str, cutoff: dt.datetime) -> DataFrame:
    """One run: merge lines loaded after the last committed cutoff and up to
    `cutoff` into the summary stored under `store`; return the summary."""
    prev_run, prev_cutoff, prev_summary = last_commit(spark, store)
    if prev_cutoff is not None and cutoff <= prev_cutoff:
        return spark.read.parquet(prev_summary)
    run = prev_run + 1
    window = F.col("loaded_at") <= F.lit(cutoff)
    if prev_cutoff is not None:
        window = window & (F.col("loaded_at") > F.lit(prev_cutoff))
    delta = shopper_lines(lines).where(window)
    _basket_delta(delta).write.mode("overwrite").parquet(f"{store}/baskets/run={run}")
    delta.where(F.col("day").isNotNull()).select("household", "day").distinct().write.mode("overwrite").parquet(
        f"{store}/days/run={run}"
    )
    history_b = spark.read.parquet(f"{store}/baskets").where(F.col("run") <= run).drop("run")
    history_d = spark.read.parquet(f"{store}/days").where(F.col("run") <= run).drop("run")
    touched = spark.read.parquet(f"{store}/days/run={run}").select("household").unionByName(
        spark.read.parquet(f"{store}/baskets/run={run}").select("household")
    ).distinct()
    fresh = _recompute(history_b.join(touched, "household", "left_semi"), history_d.join(touched, "household", "left_semi"))
    if prev_run:
        old = spark.read.parquet(prev_summary).join(touched, "household", "left_anti")
        merged = old.unionByName(fresh)
    else:
        merged = fresh
    merged = merged.select(*[F.col(f.name).cast(f.dataType) for f in HOUSEHOLD_SUMMARY.fields])
    summary = publish_table(merged, store, SUMMARY, version=f"run{run}")
    write_text_file(spark, f"{store}/cutoffs/run={run:06d}", cutoff.isoformat())
    version = published_folder(spark, store, SUMMARY).rpartition("/")[2]
    write_text_file(spark, f"{store}/{COMMIT_FILE}", f"{run},{cutoff.isoformat()},{version}")
    return summary


def load_cutoffs(lines: DataFrame, runs: int) -> list[dt.datetime]:
    """`runs` loaded_at cutoffs splitting the feed into parts of similar size,
    the last one the latest load time."""
    probs = [i / runs for i in range(1, runs)]
    row = lines.agg(F.percentile_approx("loaded_at", probs, 1000).alias("q"), F.max("loaded_at").alias("hi")).first()
    if row["hi"] is None:
        return []
    return sorted(set([*(row["q"] or []), row["hi"]]))


def household_summary_upsert(spark: SparkSession, folder: str, store: str | None = None, runs: int = 4) -> DataFrame:
    """Bring the stored summary up to date with every line loaded so far, in
    `runs` successive incremental runs, and return the stored table."""
    store = (store or run_folder(spark, "household_summary_upsert")).rstrip("/")
    lines = Tables(spark, folder).lines
    summary = None
    for cutoff in load_cutoffs(lines, runs):
        summary = upsert_run(spark, lines, store, cutoff)
    if summary is None:
        return spark.createDataFrame([], HOUSEHOLD_SUMMARY)
    return summary
