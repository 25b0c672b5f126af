"""Readers, sinks and the writing jobs: schema checks, round trips,
fail-if-exists, atomic republishing and reruns."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cartwise.operators import households
from cartwise.plans import jobs, queries
from cartwise.sources import readers, sinks
from cartwise.sources.schemas import HOUSEHOLD_SUMMARY
from tests.compare import diff
from tests.conftest import data
from tests.fixture_data import frames


def test_schema_mismatch_fails(spark, scratch):
    lines, _, _ = frames(spark)
    lines.drop("coupon").write.parquet(f"{scratch}/missing")
    with pytest.raises(readers.SchemaMismatch):
        readers.load_basket_lines(spark, f"{scratch}/missing")
    lines.withColumn("units", F.col("units").cast("string")).write.parquet(f"{scratch}/retyped")
    with pytest.raises(readers.SchemaMismatch):
        readers.load_basket_lines(spark, f"{scratch}/retyped")


def test_summary_csv_round_trip_keeps_values_and_nulls(spark, scratch):
    lines, _, _ = frames(spark)
    summary = households.household_summary(lines)
    sinks.export_csv(summary.repartition(3), f"{scratch}/csv")
    back = readers.read_summary_csv(spark, f"{scratch}/csv")
    assert back.schema == HOUSEHOLD_SUMMARY
    assert diff(back.collect(), summary.collect()) == ""


def test_malformed_csv_fails(spark, scratch):
    path = f"{scratch}/bad.csv"
    with open(path, "w") as fh:
        fh.write("household,total_spend,total_transactions,total_units,avg_days_between_purchases,couponed_usage_rate\n")
        fh.write("1,2.00,not-a-number,3,4.0,5.0\n")
    with pytest.raises(Exception):
        readers.read_summary_csv(spark, path).collect()


def test_materialize_fails_if_exists(spark, scratch):
    df = spark.range(3)
    sinks.materialize_table(df, f"{scratch}/t")
    with pytest.raises(Exception):
        sinks.materialize_table(df, f"{scratch}/t")


def test_publish_switches_versions(spark, scratch):
    sinks.publish_table(spark.range(3), scratch, "t", version="a")
    assert sinks.read_published(spark, scratch, "t").count() == 3
    sinks.publish_table(spark.range(5), scratch, "t", version="b")
    assert sinks.read_published(spark, scratch, "t").count() == 5


def test_readers_keep_the_old_version_until_a_repeated_run_is_done(spark, scratch):
    sinks.publish_table(spark.range(3), scratch, "t", version="a")
    reader = sinks.read_published(spark, scratch, "t")
    stops = spark.range(9).selectExpr("CASE WHEN id = 8 THEN raise_error('stopped') ELSE id END AS id")
    with pytest.raises(Exception, match="stopped"):
        sinks.publish_table(stops, scratch, "t", version="a")
    assert reader.count() == sinks.read_published(spark, scratch, "t").count() == 3
    sinks.publish_table(spark.range(5), scratch, "t", version="a")
    assert reader.count() == 3
    assert sinks.read_published(spark, scratch, "t").count() == 5


def test_a_malformed_row_fails_whatever_is_read(spark, scratch):
    path = f"{scratch}/bad.csv"
    with open(path, "w") as file:
        file.write("household,total_spend,total_transactions,total_units,avg_days_between_purchases,couponed_usage_rate\n1,2.00,3,x,4.0,5.0\n")
    with pytest.raises(Exception):
        readers.read_summary_csv(spark, path).select("household").count()


def test_ingest_is_a_partition_and_reruns_the_same(spark, scratch):
    folder = data("odd")
    raw = readers.Tables(spark, folder).lines
    first = jobs.ingest_basket_lines(spark, folder, scratch).collect()
    quarantine = sinks.read_published(spark, scratch, "lines_quarantine")
    assert len(first) + quarantine.count() == raw.count()
    assert diff(first + [tuple(r)[:12] for r in quarantine.collect()], raw.collect()) == ""
    again = jobs.ingest_basket_lines(spark, folder, scratch).collect()
    assert diff(again, first) == ""


def test_catalog_and_promo_ingest(spark, scratch):
    folder = data("odd")
    products = jobs.ingest_product_catalog(spark, folder, f"{scratch}/p")
    assert products.count() == products.distinct().count()
    assert products.where(F.col("upc").isNull()).count() == 0
    promos = jobs.ingest_promo_calendar(spark, folder, f"{scratch}/q")
    assert promos.count() == promos.distinct().count()
