"""Structured Streaming jobs over the basket line feed.

Each job reads the feed as a stream, keeps its state in checkpointed state
stores and writes exactly-once outputs; `checkpoint_root` holds every
query's progress, so running a job again after a stop (or when new files
have landed) continues where it left off. With `available_now` the job
consumes what has landed and returns the current result, else it runs on.

Distinct counts are exact: each key to be counted once (a basket of a
household, a household of a day and category) is de-duplicated in state,
and only then counted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwise.functions.joins import join_dimension
from cartwise.functions.ratios import percent
from cartwise.operators.cleaning import drop_nonpositive_sales, product_dimension, shopper_lines
from cartwise.operators.quality import with_delay_hours
from cartwise.sources.schemas import LINE_COLUMNS, LINE_KEY_COLUMNS
from cartwise.streaming.feed import FILES_PER_BATCH, read_latest, read_line_feed, run_to_end, start_append, start_keyed


class FeedJob:
    """Paths of one streaming job: outputs and checkpoints under `root`."""

    def __init__(self, spark: SparkSession, feed_path: str, root: str, max_files: int = FILES_PER_BATCH):
        self.spark, self.feed_path, self.root, self.max_files = spark, feed_path, root.rstrip("/"), max_files

    def feed(self) -> DataFrame:
        return read_line_feed(self.spark, self.feed_path, self.max_files)

    def out(self, name: str) -> str:
        return f"{self.root}/{name}"

    def checkpoint(self, name: str) -> str:
        return f"{self.root}/_checkpoints/{name}"


def stream_line_ingest(spark: SparkSession, feed_path: str, root: str, max_files: int = FILES_PER_BATCH, available_now: bool = True) -> DataFrame:
    """Append lines with NULL or positive sales to `root/lines` and the
    others, with a reason, to `root/lines_quarantine`; nothing is dropped for
    lateness. Returns the analysis line table."""
    job = FeedJob(spark, feed_path, root, max_files)
    feed = job.feed()
    kept = drop_nonpositive_sales(feed)
    bad = feed.where(F.col("dollar_sales") <= 0).withColumn(
        "reason", F.when(F.col("dollar_sales") == 0, F.lit("zero_sales")).otherwise(F.lit("negative_sales"))
    )
    queries = [
        start_append(kept, job.out("lines"), job.checkpoint("lines"), available_now),
        start_append(bad, job.out("lines_quarantine"), job.checkpoint("lines_quarantine"), available_now),
    ]
    if not available_now:
        return queries
    run_to_end(*queries)
    return spark.read.parquet(job.out("lines")).select(*LINE_COLUMNS)


def stream_household_totals(spark: SparkSession, feed_path: str, root: str, max_files: int = FILES_PER_BATCH, available_now: bool = True) -> DataFrame:
    """Running spend, units and distinct baskets per household."""
    job = FeedJob(spark, feed_path, root, max_files)
    lines = shopper_lines(job.feed())
    sums = lines.groupBy("household").agg(
        F.sum("dollar_sales").alias("total_spend"), F.sum("units").cast("bigint").alias("total_units_purchased")
    )
    baskets = (
        lines.where(F.col("basket").isNotNull())
        .dropDuplicates(["household", "basket"])
        .groupBy("household")
        .agg(F.count(F.lit(1)).alias("total_transactions"))
    )
    queries = [
        start_keyed(sums, job.out("sums"), job.checkpoint("sums"), available_now),
        start_keyed(baskets, job.out("baskets"), job.checkpoint("baskets"), available_now),
    ]
    if not available_now:
        return queries
    run_to_end(*queries)
    return household_totals_table(spark, root)


def household_totals_table(spark: SparkSession, root: str) -> DataFrame:
    """Current per-household totals kept by `stream_household_totals`."""
    sums = read_latest(spark, f"{root}/sums", ["household"])
    baskets = read_latest(spark, f"{root}/baskets", ["household"], "household bigint, total_transactions bigint")
    return sums.join(baskets, "household", "left").select(
        "household",
        "total_spend",
        F.coalesce("total_transactions", F.lit(0)).cast("bigint").alias("total_transactions"),
        "total_units_purchased",
    )


def _with_products(feed: DataFrame, catalog: DataFrame) -> DataFrame:
    return join_dimension(feed, product_dimension(catalog), "upc")


def stream_daily_coupon_influence(
    spark: SparkSession, feed_path: str, catalog: DataFrame, root: str, max_files: int = FILES_PER_BATCH, available_now: bool = True
) -> DataFrame:
    """Per day and category: households, coupon and plain lines and shares.
    A late line updates the day it belongs to, however late it arrives."""
    job = FeedJob(spark, feed_path, root, max_files)
    joined = _with_products(shopper_lines(job.feed()), catalog)
    keys = ["day", "commodity"]
    counts = joined.groupBy(*keys).agg(
        F.count_if(F.col("coupon") == 1).alias("total_couponed"),
        F.count_if(F.col("coupon") == 0).alias("total_non_couponed"),
        F.count(F.lit(1)).alias("n"),
    )
    shoppers = joined.dropDuplicates([*keys, "household"]).groupBy(*keys).agg(F.count(F.lit(1)).alias("total_households"))
    queries = [
        start_keyed(counts, job.out("counts"), job.checkpoint("counts"), available_now),
        start_keyed(shoppers, job.out("households"), job.checkpoint("households"), available_now),
    ]
    if not available_now:
        return queries
    run_to_end(*queries)
    return daily_coupon_influence_table(spark, root)


def _null_safe_join(a: DataFrame, b: DataFrame, keys: list[str]) -> DataFrame:
    left, right = a.alias("a"), b.alias("b")
    on = [F.col(f"a.{k}").eqNullSafe(F.col(f"b.{k}")) for k in keys]
    rest = [c for c in b.columns if c not in keys]
    return left.join(right, on, "left").select(*[F.col(f"a.{c}") for c in a.columns], *[F.col(f"b.{c}") for c in rest])


def daily_coupon_influence_table(spark: SparkSession, root: str) -> DataFrame:
    """Current daily coupon influence kept by `stream_daily_coupon_influence`."""
    keys = ["day", "commodity"]
    counts = read_latest(spark, f"{root}/counts", keys)
    shoppers = read_latest(spark, f"{root}/households", keys)
    return _null_safe_join(counts, shoppers, keys).select(
        "day",
        F.col("commodity").alias("category"),
        "total_households",
        "total_couponed",
        "total_non_couponed",
        percent(F.col("total_couponed"), F.col("n"), 2).alias("coupon_rate"),
        percent(F.col("total_non_couponed"), F.col("n"), 2).alias("without_coupon_rate"),
    )


def stream_weekly_category_sales(
    spark: SparkSession, feed_path: str, catalog: DataFrame, root: str, max_files: int = FILES_PER_BATCH, available_now: bool = True
) -> DataFrame:
    """Weekly per-category sales, units, lines, baskets and households; a
    late line corrects its own week."""
    job = FeedJob(spark, feed_path, root, max_files)
    joined = _with_products(drop_nonpositive_sales(job.feed()), catalog)
    keys = ["week", "commodity"]
    sums = joined.groupBy(*keys).agg(
        F.sum("dollar_sales").alias("sales"), F.sum("units").cast("bigint").alias("units"), F.count(F.lit(1)).alias("lines")
    )
    # Baskets and households are both counted once per week and category:
    # one de-duplication over (kind, id) serves both counts.
    ids = joined.select(
        *keys,
        F.explode(
            F.array(
                F.struct(F.lit("b").alias("kind"), F.col("basket").alias("id")),
                F.struct(F.lit("h").alias("kind"), F.col("household").alias("id")),
            )
        ).alias("k"),
    ).select(*keys, "k.kind", "k.id").where(F.col("id").isNotNull())
    distinct = ids.dropDuplicates([*keys, "kind", "id"]).groupBy(*keys).agg(
        F.count_if(F.col("kind") == "b").alias("baskets"), F.count_if(F.col("kind") == "h").alias("households")
    )
    queries = [
        start_keyed(sums, job.out("sums"), job.checkpoint("sums"), available_now),
        start_keyed(distinct, job.out("distinct"), job.checkpoint("distinct"), available_now),
    ]
    if not available_now:
        return queries
    run_to_end(*queries)
    return weekly_category_sales_table(spark, root)


def weekly_category_sales_table(spark: SparkSession, root: str) -> DataFrame:
    """Current weekly category sales kept by `stream_weekly_category_sales`."""
    keys = ["week", "commodity"]
    sums = read_latest(spark, f"{root}/sums", keys)
    distinct = read_latest(spark, f"{root}/distinct", keys)
    return _null_safe_join(sums, distinct, keys).select(
        "week",
        "commodity",
        "sales",
        "units",
        "lines",
        F.coalesce("baskets", F.lit(0)).cast("bigint").alias("baskets"),
        F.coalesce("households", F.lit(0)).cast("bigint").alias("households"),
    )


def _first_arrivals(path: str):
    """foreachBatch writer keeping only lines first seen in this batch."""

    def write(batch: DataFrame, batch_id: int) -> None:
        new = batch.where(F.col("_first_batch") == F.col("_last_batch")).select(*LINE_COLUMNS)
        new.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")

    return write


def stream_resent_line_dedup(spark: SparkSession, feed_path: str, root: str, max_files: int = FILES_PER_BATCH, available_now: bool = True) -> DataFrame:
    """Append each line once, with the earliest loaded_at of its copies.

    Copies equal in every column but loaded_at are one line. The state keeps
    each line's earliest load time and the timestamps of the first and
    latest micro-batch that saw it; a batch emits only lines it saw first,
    so a copy arriving any time later is dropped.
    """
    job = FeedJob(spark, feed_path, root, max_files)
    state = (
        job.feed()
        .withColumn("_batch_ts", F.current_timestamp())
        .groupBy(*LINE_KEY_COLUMNS)
        .agg(
            F.min("loaded_at").alias("loaded_at"),
            F.min("_batch_ts").alias("_first_batch"),
            F.max("_batch_ts").alias("_last_batch"),
        )
    )
    writer = (
        state.writeStream.outputMode("update")
        .foreachBatch(_first_arrivals(job.out("lines")))
        .option("checkpointLocation", job.checkpoint("lines"))
    )
    query = (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")).start()
    if not available_now:
        return [query]
    run_to_end(query)
    return spark.read.parquet(job.out("lines")).select(*LINE_COLUMNS)


def stream_late_line_monitor(
    spark: SparkSession, feed_path: str, root: str, lateness_hours: float = 48.0, max_files: int = FILES_PER_BATCH, available_now: bool = True
) -> DataFrame:
    """Per trip day: lines, late lines and the largest delay, kept current."""
    job = FeedJob(spark, feed_path, root, max_files)
    per_day = (
        with_delay_hours(job.feed().where(F.col("day").isNotNull()))
        .groupBy("day")
        .agg(
            F.count(F.lit(1)).alias("total_lines"),
            F.count_if(F.col("delay_hours") > F.lit(float(lateness_hours))).alias("late_lines"),
            F.max("delay_hours").alias("max_delay_hours"),
        )
    )
    query = start_keyed(per_day, job.out("days"), job.checkpoint("days"), available_now)
    if not available_now:
        return [query]
    run_to_end(query)
    return read_latest(spark, job.out("days"), ["day"])
