"""Cleaning steps shared by every analysis.

Lines with zero or negative sales are set aside (NULL sales stay: unknown,
not bad). Catalog and promotion rows are de-duplicated exactly as stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwise.functions.joins import join_dimension
from cartwise.sources.schemas import CATALOG_COLUMNS, PROMO_COLUMNS


def nonpositive_sales() -> F.Column:
    """Sales of 0 or below; NULL sales are not non-positive."""
    return F.col("dollar_sales") <= 0


def drop_nonpositive_sales(lines: DataFrame) -> DataFrame:
    """Remove lines with dollar_sales of 0 or below; NULL sales stay."""
    return lines.where(F.col("dollar_sales").isNull() | (F.col("dollar_sales") > 0))


def split_nonpositive_sales(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(kept lines, quarantined lines with a `reason` column).

    Together the two outputs hold every input row exactly once.
    """
    kept = drop_nonpositive_sales(lines)
    quarantine = lines.where(nonpositive_sales()).withColumn(
        "reason", F.when(F.col("dollar_sales") == 0, F.lit("zero_sales")).otherwise(F.lit("negative_sales"))
    )
    return kept, quarantine


def shopper_lines(lines: DataFrame) -> DataFrame:
    """Cleaned lines that belong to a known household."""
    return drop_nonpositive_sales(lines).where(F.col("household").isNotNull())


def distinct_catalog(catalog: DataFrame) -> DataFrame:
    """Catalog rows with exact repeats removed; text kept as stored."""
    return catalog.select(*CATALOG_COLUMNS).distinct()


def split_catalog(catalog: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(distinct rows with a upc, quarantined rows whose upc is NULL)."""
    clean = distinct_catalog(catalog).where(F.col("upc").isNotNull())
    quarantine = catalog.where(F.col("upc").isNull()).withColumn("reason", F.lit("null_upc"))
    return clean, quarantine


def distinct_promos(promos: DataFrame) -> DataFrame:
    """Promotion rows with exact repeats removed."""
    return promos.select(*PROMO_COLUMNS).distinct()


def split_promos(promos: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(distinct rows with upc, store and week, quarantined rows missing one)."""
    keyed = F.col("upc").isNotNull() & F.col("store").isNotNull() & F.col("week").isNotNull()
    clean = distinct_promos(promos).where(keyed)
    quarantine = promos.where(~keyed).withColumn("reason", F.lit("null_key"))
    return clean, quarantine


def product_dimension(catalog: DataFrame) -> DataFrame:
    """(upc, commodity, brand) of each distinct catalog row.

    A upc listed with several different rows keeps each of them, so its
    lines join once per row.
    """
    return distinct_catalog(catalog).where(F.col("upc").isNotNull()).select("upc", "commodity", "brand")


def with_products(lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """Lines joined to the distinct catalog on upc; unmatched lines drop."""
    return join_dimension(lines, product_dimension(catalog), "upc")
