"""Typed readers for the shopper tables.

Each reader checks the stored schema against the declared one before any
work starts, so a missing or retyped column fails the job instead of
silently turning into NULLs further down.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartwise.sources import schemas


class SchemaMismatch(ValueError):
    """The stored table does not carry the declared columns and types."""


def _check_schema(found: T.StructType, declared: T.StructType, what: str) -> None:
    have = {f.name.lower(): f.dataType for f in found.fields}
    problems = []
    for field in declared.fields:
        got = have.get(field.name.lower())
        if got is None:
            problems.append(f"missing column {field.name}")
        elif got != field.dataType:
            problems.append(f"{field.name} is {got.simpleString()}, expected {field.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{what}: " + "; ".join(problems))


def load_table(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet", what: str = "table") -> DataFrame:
    """Read `path` in format `fmt` with the declared `schema`.

    Parquet and other self-describing formats are checked column by column;
    CSV must have a header naming every declared column and is parsed in
    FAILFAST mode, so a malformed row fails the job.
    """
    columns = [f.name for f in schema.fields]
    if fmt == "csv":
        header = spark.read.option("header", True).csv(path).columns
        missing = [c for c in columns if c not in header]
        if missing:
            raise SchemaMismatch(f"{what}: missing column(s) {', '.join(missing)}")
        typed = (
            spark.read.schema(_csv_schema(header, schema))
            .option("header", True)
            .option("mode", "FAILFAST")
            .option("enforceSchema", False)
            .csv(path)
        )
        return typed.select(*columns)
    stored = spark.read.format(fmt).load(path)
    _check_schema(stored.schema, schema, what)
    return stored.select(*columns)


def _csv_schema(header: list[str], schema: T.StructType) -> T.StructType:
    declared = {f.name: f for f in schema.fields}
    return T.StructType([declared.get(c, T.StructField(c, T.StringType())) for c in header])


def load_basket_lines(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """The line feed: one scanned product line in a basket, 12 typed columns."""
    return load_table(spark, path, schemas.BASKET_LINES, fmt, "basket_lines")


def load_product_catalog(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """The product catalog: upc, description, commodity, brand and size."""
    return load_table(spark, path, schemas.PRODUCT_CATALOG, fmt, "product_catalog")


def load_promo_calendar(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Weekly store promotions: upc, store, week, mailer and display."""
    return load_table(spark, path, schemas.PROMO_CALENDAR, fmt, "promo_calendar")


def read_summary_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read an exported household summary back with its six declared types.

    Empty fields become NULL; a malformed row fails the job. Spark parses only
    the columns a query needs, so all of them are read once to find such rows.
    """
    summary = load_table(spark, path, schemas.HOUSEHOLD_SUMMARY, "csv", "household_summary")
    summary.agg(F.bit_xor(F.xxhash64(*summary.columns))).first()
    return summary


class Tables:
    """The three input tables of a folder, loaded lazily by name."""

    def __init__(self, spark: SparkSession, folder: str, fmt: str = "parquet"):
        self.spark, self.folder, self.fmt = spark, folder.rstrip("/"), fmt

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.{self.fmt}"

    @property
    def lines(self) -> DataFrame:
        return load_basket_lines(self.spark, self.path("basket_lines"), self.fmt)

    @property
    def catalog(self) -> DataFrame:
        return load_product_catalog(self.spark, self.path("product_catalog"), self.fmt)

    @property
    def promos(self) -> DataFrame:
        return load_promo_calendar(self.spark, self.path("promo_calendar"), self.fmt)
