"""Jobs that write: ingestion, stored result tables, exports, the
segmentation and the nightly refresh.

Each job takes the folder of input tables and an output root (by default a
fresh folder under the session's shared work root) and returns what it
stored, read back. Tables replaced by a rerun are published atomically
(see `cartwise.sources.sinks.publish_table`), so a stopped run can be
started again and readers never see a half-written table.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwise.operators import brands, churn, clustering, households, quality, reach
from cartwise.operators.cleaning import split_catalog, split_nonpositive_sales, split_promos
from cartwise.sources.readers import Tables, read_summary_csv
from cartwise.sources.sinks import (
    export_csv,
    materialize_table,
    publish_csv,
    publish_table,
    publish_version,
    read_text_file,
    run_folder,
    write_text_file,
)

# The household id under which stores ring up shoppers without a card of their own.
SHARED_CARD = 100000042


def _root(spark: SparkSession, out_root: str | None, job: str) -> str:
    return (out_root or run_folder(spark, job)).rstrip("/")


def ingest_basket_lines(spark: SparkSession, folder: str, out_root: str | None = None) -> DataFrame:
    """Load the line feed with its declared schema (failing on a mismatch),
    quarantine lines with zero or negative sales, publish the rest as the
    analysis line table `lines` and return it."""
    root = _root(spark, out_root, "ingest_basket_lines")
    kept, quarantine = split_nonpositive_sales(Tables(spark, folder).lines)
    publish_table(quarantine, root, "lines_quarantine")
    return publish_table(kept, root, "lines")


def ingest_product_catalog(spark: SparkSession, folder: str, out_root: str | None = None) -> DataFrame:
    """Load the catalog, drop exact repeats, quarantine rows without a upc and
    publish the product table `products`."""
    root = _root(spark, out_root, "ingest_product_catalog")
    clean, quarantine = split_catalog(Tables(spark, folder).catalog)
    publish_table(quarantine, root, "products_quarantine")
    return publish_table(clean, root, "products")


def ingest_promo_calendar(spark: SparkSession, folder: str, out_root: str | None = None) -> DataFrame:
    """Load the promotion calendar, drop exact repeats, quarantine rows
    missing upc, store or week and publish the table `promotions`."""
    root = _root(spark, out_root, "ingest_promo_calendar")
    clean, quarantine = split_promos(Tables(spark, folder).promos)
    publish_table(quarantine, root, "promotions_quarantine")
    return publish_table(clean, root, "promotions")


def data_quality_audit(spark: SparkSession, folder: str, out_root: str | None = None) -> DataFrame:
    """Write the audit report over the three raw tables and return it."""
    root = _root(spark, out_root, "data_quality_audit")
    t = Tables(spark, folder)
    return materialize_table(quality.data_quality_audit(t.lines, t.catalog, t.promos), f"{root}/data_quality_audit")


def household_summary_export(spark: SparkSession, folder: str, out_root: str | None = None) -> DataFrame:
    """Store the household summary (failing if it exists) and export it as
    CSV with a header under `household_summary_csv`."""
    root = _root(spark, out_root, "household_summary_export")
    stored = materialize_table(households.household_summary(Tables(spark, folder).lines), f"{root}/household_summary")
    export_csv(stored, f"{root}/household_summary_csv")
    return stored


def read_summary_export(spark: SparkSession, folder: str, out_root: str | None = None) -> DataFrame:
    """Export the household summary as CSV and read it back typed: the round
    trip the segmentation's input takes."""
    root = _root(spark, out_root, "read_summary_csv")
    household_summary_export(spark, folder, root)
    return read_summary_csv(spark, f"{root}/household_summary_csv")


def brand_pairs_table(spark: SparkSession, folder: str, out_root: str | None = None) -> DataFrame:
    """Store the household brand pair counts, failing if the table exists."""
    root = _root(spark, out_root, "brand_pairs_table")
    t = Tables(spark, folder)
    return materialize_table(brands.brand_pairs(t.lines, t.catalog), f"{root}/brand_pairs")


def coupon_influence_table(spark: SparkSession, folder: str, out_root: str | None = None) -> DataFrame:
    """Store the daily per-category coupon influence, failing if it exists."""
    root = _root(spark, out_root, "coupon_influence_table")
    t = Tables(spark, folder)
    return materialize_table(brands.coupon_influence(t.lines, t.catalog), f"{root}/coupon_influence")


def rfm_table(spark: SparkSession, folder: str, out_root: str | None = None) -> DataFrame:
    """Store recency, baskets and spend per household, failing if it exists."""
    root = _root(spark, out_root, "rfm_table")
    return materialize_table(households.rfm(Tables(spark, folder).lines), f"{root}/rfm")


def loyalty_retention_report(spark: SparkSession, folder: str, out_root: str | None = None) -> DataFrame:
    """Export loyalty and retention per category as CSV and return it."""
    root = _root(spark, out_root, "loyalty_retention_report")
    t = Tables(spark, folder)
    stored = materialize_table(brands.loyalty_retention_report(t.lines, t.catalog), f"{root}/loyalty_retention")
    export_csv(stored, f"{root}/loyalty_retention_csv")
    return stored


def segment_and_export(summary: DataFrame, root: str, k: int = 4, seed: int = 42) -> DataFrame:
    """Cluster households into named segments, export them as CSV, save the
    scaling and centroids as `segment_model.json`, return the segments."""
    spark = summary.sparkSession
    segments, model = clustering.segment_households(summary, k=k, seed=seed)
    stored = materialize_table(segments, f"{root}/household_segments", mode="overwrite")
    export_csv(stored, f"{root}/household_segments_csv", mode="overwrite")
    model.save(spark, f"{root}/segment_model.json")
    return stored


def fit_segment_model(spark: SparkSession, folder: str, out_root: str | None = None, k: int = 4, seed: int = 42) -> DataFrame:
    """Fit k-means to the standardized household features, store the
    feature means, deviations, centroids and cluster names as
    `segment_model.json`, and return the centroids."""
    root = _root(spark, out_root, "fit_kmeans")
    summary = households.household_summary(Tables(spark, folder).lines)
    _, model = clustering.segment_households(summary, k=k, seed=seed)
    model.save(spark, f"{root}/segment_model.json")
    return model.centroid_frame(spark)


def household_segmentation(spark: SparkSession, folder: str, out_root: str | None = None) -> DataFrame:
    """The segmentation job over the household summary of the lines."""
    root = _root(spark, out_root, "household_segmentation")
    summary = households.household_summary(Tables(spark, folder).lines)
    return segment_and_export(summary, root)


def household_segmentation_without_outliers(
    spark: SparkSession, folder: str, out_root: str | None = None, outliers: Sequence[int] = (SHARED_CARD,)
) -> DataFrame:
    """Segments that no outlier, such as a store's shared card, can take up
    alone: `outliers` have no part in the fit (in_fit is false) and get
    the nearest segment afterwards. The model is stored as `segment_model.json`."""
    root = _root(spark, out_root, "household_segmentation_without_outliers")
    summary = households.household_summary(Tables(spark, folder).lines)
    summary = materialize_table(summary, f"{root}/household_summary", mode="overwrite")
    in_fit = ~F.col("household").isin(*outliers)
    _, model = clustering.segment_households(summary.where(in_fit))
    model.save(spark, f"{root}/segment_model.json")
    return model.segment(summary).withColumn("in_fit", in_fit)


def score_new_households(spark: SparkSession, folder: str, out_root: str | None = None, split_day: int = 364) -> DataFrame:
    """Fit segments on the households of days up to `split_day`, store the
    model, then score the households of the later days with the stored
    model, without refitting."""
    root = _root(spark, out_root, "score_new_households")
    lines = Tables(spark, folder).lines
    earlier = households.household_summary(lines.where(F.col("day") <= split_day))
    later = households.household_summary(lines.where(F.col("day") > split_day))
    segment_and_export(earlier, root)
    model = clustering.SegmentModel.load(spark, f"{root}/segment_model.json")
    return model.score(later)


def household_churn_scores(
    spark: SparkSession, folder: str, out_root: str | None = None, as_of: int = 637, horizon: int = churn.HORIZON
) -> DataFrame:
    """How likely each household that shopped by day `as_of` is to stay away for the
    `horizon` days after it, learned from the days before. The fitted model is
    stored as `churn_model`, for scoring later days with `churn.churn_scores`."""
    root = _root(spark, out_root, "household_churn_scores")
    cuts = churn.training_cuts(as_of, horizon)
    history = churn.behaviour(Tables(spark, folder).lines, [as_of, *cuts], horizon)
    history = materialize_table(history, f"{root}/behaviour")
    model = churn.fit_churn_model(history.where(F.col("cut") < as_of))
    model.write().overwrite().save(f"{root}/churn_model")
    return churn.churn_scores(history.where(F.col("cut") == as_of), model, horizon)


def household_segment_migration(
    spark: SparkSession, folder: str, out_root: str | None = None, split_day: int = 364, outliers: Sequence[int] = (SHARED_CARD,)
) -> DataFrame:
    """Each household's segment, spend and baskets up to `split_day` and after it.

    Both periods are judged by one model, fitted on the first without `outliers`, so
    a household changes its segment only if its own behaviour changed. How many
    households moved between each two segments is stored as `segment_moves`."""
    root = _root(spark, out_root, "household_segment_migration")
    lines, day = Tables(spark, folder).lines, F.col("day")
    periods = {"before": lines.where(day <= split_day), "after": lines.where(day > split_day)}
    summaries = {name: materialize_table(households.household_summary(own), f"{root}/summary_{name}") for name, own in periods.items()}
    _, model = clustering.segment_households(summaries["before"].where(~F.col("household").isin(*outliers)))
    model.save(spark, f"{root}/segment_model.json")

    def judged(name: str) -> DataFrame:
        own = {"segment": "segment", "total_spend": "spend", "total_transactions": "baskets"}
        return model.segment(summaries[name]).select("household", *[F.col(c).alias(f"{short}_{name}") for c, short in own.items()])

    moves = judged("before").join(judged("after"), "household", "full")
    spend = [F.coalesce(f"spend_{name}", F.lit(0)).cast("decimal(28,2)").alias(f"spend_{name}") for name in periods]
    baskets = [F.coalesce(f"baskets_{name}", F.lit(0)).cast("bigint").alias(f"baskets_{name}") for name in periods]
    moves = materialize_table(moves.select("household", "segment_before", "segment_after", *spend, *baskets), f"{root}/household_segment_migration")
    counts = moves.groupBy("segment_before", "segment_after").agg(F.count("*").alias("num_households"))
    materialize_table(counts, f"{root}/segment_moves")
    return moves


def extend_daily_reach(lines: DataFrame, store: str) -> DataFrame:
    """Add the households of newly loaded lines to the summaries stored in `store`, and
    return all summaries. Adding a load again changes no answer, so a stopped load
    can be repeated."""
    reach.daily_reach(lines).write.mode("append").parquet(store)
    return lines.sparkSession.read.parquet(store)


def household_reach_by_range(
    spark: SparkSession, folder: str, out_root: str | None = None, ranges: Sequence[tuple[int, int]] | None = None
) -> DataFrame:
    """Store a summary of each day's households and estimate from these alone how
    many shopped in each of `ranges` (by default all series of quarters)."""
    root = _root(spark, out_root, "household_reach_by_range")
    summaries = extend_daily_reach(Tables(spark, folder).lines, f"{root}/daily_reach")
    return reach.reach_of(summaries, reach.consecutive_quarters() if ranges is None else ranges)


# The ten jobs of the nightly refresh, by the name of the table each writes.
NIGHTLY_JOBS = (
    "ingest_basket_lines",
    "ingest_product_catalog",
    "ingest_promo_calendar",
    "data_quality_audit",
    "household_summary_export",
    "brand_pairs_table",
    "coupon_influence_table",
    "rfm_table",
    "loyalty_retention_report",
    "household_segmentation",
)


# The file that names what the last complete refresh wrote.
REFRESHED = "refreshed.json"


def nightly_refresh(spark: SparkSession, folder: str, out_root: str | None = None, run_id: str | None = None) -> DataFrame:
    """Load, audit and clean the inputs, rebuild every stored result and
    export, and report (table_name, row_count) of each table written.

    Each result is published as a new version under `out_root`; readers
    switch to it only when it is complete. Rerunning with the same `run_id`
    after a stop gives the same tables. The latest CSV exports are published
    as `<table>_csv` (see `sinks.published_folder`), and `segment_model.json`
    under `out_root` is the latest model.

    Last of all, one file names the version of every table and the model that
    this run wrote. `read_refreshed` goes by it, so tables that are read
    together come from one run, also while the next one is under way.
    """
    root = _root(spark, out_root, "nightly_refresh")
    run_id = run_id or uuid.uuid4().hex
    t = Tables(spark, folder)
    lines, catalog, promos = t.lines, t.catalog, t.promos
    kept, line_q = split_nonpositive_sales(lines)
    products, product_q = split_catalog(catalog)
    promotions, promo_q = split_promos(promos)

    folders: dict[str, str] = {}

    def publish(name: str, df: DataFrame) -> DataFrame:
        folders[name] = publish_version(df, root, name, version=run_id)
        return spark.read.parquet(folders[name])

    def run_all(steps: dict) -> dict:
        # Independent writes are submitted side by side so one job's tail
        # stages do not leave the rest of the cluster idle.
        with ThreadPoolExecutor(max_workers=4) as pool:
            futures = {name: pool.submit(step) for name, step in steps.items()}
            return {name: f.result() for name, f in futures.items()}

    def summary_export() -> DataFrame:
        summary = publish("household_summary_export", households.household_summary(clean_lines))
        publish_csv(summary, root, "household_summary_export_csv", run_id)
        return summary

    def loyalty_export() -> DataFrame:
        report = publish("loyalty_retention_report", brands.loyalty_retention_report(clean_lines, products))
        publish_csv(report, root, "loyalty_retention_report_csv", run_id)
        return report

    # Later jobs read the published clean tables, so the heavy inputs are
    # scanned once and every result agrees with the stored inputs.
    written = run_all(
        {
            "lines_quarantine": lambda: publish("lines_quarantine", line_q),
            "products_quarantine": lambda: publish("products_quarantine", product_q),
            "promotions_quarantine": lambda: publish("promotions_quarantine", promo_q),
            "ingest_basket_lines": lambda: publish("ingest_basket_lines", kept),
            "ingest_product_catalog": lambda: publish("ingest_product_catalog", products),
            "ingest_promo_calendar": lambda: publish("ingest_promo_calendar", promotions),
            "data_quality_audit": lambda: publish("data_quality_audit", quality.data_quality_audit(lines, catalog, promos)),
        }
    )
    clean_lines = written["ingest_basket_lines"]
    written.update(
        run_all(
            {
                "household_summary_export": summary_export,
                "brand_pairs_table": lambda: publish("brand_pairs_table", brands.brand_pairs(clean_lines, products)),
                "coupon_influence_table": lambda: publish("coupon_influence_table", brands.coupon_influence(clean_lines, products)),
                "rfm_table": lambda: publish("rfm_table", households.rfm(clean_lines)),
                "loyalty_retention_report": loyalty_export,
            }
        )
    )
    segments, model = clustering.segment_households(written["household_summary_export"])
    written["household_segmentation"] = publish("household_segmentation", segments)
    publish_csv(written["household_segmentation"], root, "household_segmentation_csv", run_id)
    model.save(spark, f"{root}/segment_model.json")
    tables = {name: folder.removeprefix(f"{root}/") for name, folder in folders.items()}
    write_text_file(spark, f"{root}/{REFRESHED}", json.dumps({"run_id": run_id, "tables": tables, "segment_model": model.to_json()}))
    counts = [(name, written[name].count()) for name in NIGHTLY_JOBS]
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


def last_refresh(spark: SparkSession, root: str) -> dict:
    """What the last complete `nightly_refresh` wrote under `root`: run_id, tables
    (the folder of each, below `root`) and segment_model (as JSON text)."""
    found = read_text_file(spark, f"{root.rstrip('/')}/{REFRESHED}")
    if found is None:
        raise FileNotFoundError(f"no complete refresh under {root}")
    return json.loads(found)


def read_refreshed(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A table as the last complete `nightly_refresh` wrote it."""
    return spark.read.parquet(f"{root.rstrip('/')}/{last_refresh(spark, root)['tables'][name]}")
