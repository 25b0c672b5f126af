"""Data quality audits: null counts, bad values, repeated keys, orphans,
conflicting promotions, brand spelling variants and feed lateness.

None of these remove rows; they report what the cleaning steps and the
analyses will meet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwise.operators.cleaning import distinct_promos, drop_nonpositive_sales
from cartwise.sources.schemas import CATALOG_COLUMNS, LINE_COLUMNS, PROMO_COLUMNS

LINE_KEY = ["household", "basket", "upc"]
PROMO_KEY = ["upc", "store", "week"]


def null_counts(df: DataFrame, columns: list[str], aliases: dict[str, str] | None = None) -> DataFrame:
    """One row: total_rows and `<column>_nulls` for each column, in one pass."""
    aliases = aliases or {}
    aggs = [F.count(F.lit(1)).alias("total_rows")]
    aggs += [F.count_if(F.col(c).isNull()).alias(aliases.get(c, f"{c}_nulls")) for c in columns]
    return df.agg(*aggs)


def null_audit_lines(lines: DataFrame) -> DataFrame:
    """Row count and NULL upc, household, sales and units of the line table."""
    return null_counts(lines, ["upc", "household", "dollar_sales", "units"], {"dollar_sales": "dollar_nulls"})


def null_audit_products(catalog: DataFrame) -> DataFrame:
    """Row count and NULLs of each catalog column; blank text is not NULL."""
    return null_counts(catalog, CATALOG_COLUMNS)


def null_audit_promos(promos: DataFrame) -> DataFrame:
    """Row count and NULLs of each promotion column."""
    return null_counts(promos, PROMO_COLUMNS)


def _all_columns_order(df: DataFrame):
    return [F.col(c).asc_nulls_last() for c in df.columns]


def first_rows(df: DataFrame, n: int = 10, order=None) -> DataFrame:
    """The first `n` rows under a total order (all columns by default)."""
    return df.orderBy(*(order or _all_columns_order(df))).limit(n)


def sample_nonpositive_sales(lines: DataFrame, n: int = 10) -> DataFrame:
    """Up to `n` whole rows with dollar_sales <= 0, first by all columns."""
    return first_rows(lines.where(F.col("dollar_sales") <= 0), n)


def count_nonpositive_sales(lines: DataFrame) -> DataFrame:
    """num_rows: lines with dollar_sales <= 0 (NULL sales not counted)."""
    return lines.agg(F.count_if(F.col("dollar_sales") <= 0).alias("num_rows"))


def sample_nonpositive_units(lines: DataFrame, n: int = 10) -> DataFrame:
    """Up to `n` cleaned lines with units <= 0, first by all columns."""
    return first_rows(drop_nonpositive_sales(lines).where(F.col("units") <= 0), n)


def distinct_values(lines: DataFrame, column: str, descending: bool = True) -> DataFrame:
    """Distinct values of `column` over cleaned lines, NULL included once."""
    out = drop_nonpositive_sales(lines).select(column).distinct()
    return out.orderBy(F.col(column).desc_nulls_first()) if descending else out


def distinct_days(lines: DataFrame) -> DataFrame:
    """Distinct trip days, latest first, NULL first."""
    return distinct_values(lines, "day")


def distinct_weeks(lines: DataFrame) -> DataFrame:
    """Distinct week indexes, latest first, NULL first."""
    return distinct_values(lines, "week")


def distinct_coupon_flags(lines: DataFrame) -> DataFrame:
    """Distinct coupon flag values, in no particular order."""
    return distinct_values(lines, "coupon", descending=False)


def repeated_keys(df: DataFrame, keys: list[str]) -> DataFrame:
    """Key combinations (NULL equal to NULL) on more than one row, with counts."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("occurrences")).where(F.col("occurrences") > 1)


def duplicate_line_keys(lines: DataFrame, n: int | None = 10) -> DataFrame:
    """(household, basket, upc) keys on more than one cleaned line.

    Ordered by the key, NULLs last; `n=None` returns every such key.
    """
    dups = repeated_keys(drop_nonpositive_sales(lines), LINE_KEY)
    ordered = dups.orderBy(*[F.col(c).asc_nulls_last() for c in LINE_KEY])
    return ordered if n is None else ordered.limit(n)


def orphan_upcs(lines: DataFrame, catalog: DataFrame, clean: bool = True) -> DataFrame:
    """Distinct product codes sold but absent from the catalog.

    A NULL upc matches nothing and is reported once.
    """
    sold = (drop_nonpositive_sales(lines) if clean else lines).select("upc").distinct()
    known = catalog.select("upc").where(F.col("upc").isNotNull()).distinct()
    return sold.join(known, "upc", "left_anti")


def table_overview(df: DataFrame, order=None, n: int = 6) -> DataFrame:
    """The first `n` rows in `order`, each with num_rows and num_columns.

    num_rows comes from a scalar subquery over the whole table.
    """
    total = df.agg(F.count(F.lit(1))).scalar()
    return first_rows(df, n, order).select(
        *df.columns, total.alias("num_rows"), F.lit(len(df.columns)).alias("num_columns")
    )


def conflicting_promotions(promos: DataFrame) -> DataFrame:
    """(upc, store, week) with more than one distinct promotion row."""
    keyed = distinct_promos(promos).where(
        F.col("upc").isNotNull() & F.col("store").isNotNull() & F.col("week").isNotNull()
    )
    return (
        keyed.groupBy(*PROMO_KEY)
        .agg(
            F.count(F.lit(1)).alias("num_records"),
            F.array_sort(F.collect_set("feature_desc")).alias("feature_descs"),
            F.array_sort(F.collect_set("display_desc")).alias("display_descs"),
        )
        .where(F.col("num_records") > 1)
    )


def normalize_brand(col) -> F.Column:
    """Brand text without surrounding white space, lower-cased (Unicode)."""
    return F.lower(F.regexp_replace(col, r"(?U)^\s+|\s+$", ""))


def brand_name_variants(catalog: DataFrame) -> DataFrame:
    """Brands stored under several spellings that differ only by case or
    surrounding spaces, with the spellings and the products they cover."""
    return (
        catalog.where(F.col("brand").isNotNull())
        .withColumn("normalized_brand", normalize_brand(F.col("brand")))
        .groupBy("normalized_brand")
        .agg(
            F.count_distinct("brand").alias("num_variants"),
            F.array_sort(F.collect_set("brand")).alias("variants"),
            F.count_distinct("upc").alias("num_products"),
        )
        .where(F.col("num_variants") > 1)
    )


def _audit_rows(table: str, one_row: DataFrame) -> DataFrame:
    """Turn a one-row frame of counts into (table_name, check, failing_rows)."""
    cols = one_row.columns
    stacked = one_row.select(
        F.lit(table).alias("table_name"),
        F.explode(F.array(*[F.struct(F.lit(c).alias("check"), F.col(c).cast("bigint").alias("failing_rows")) for c in cols])).alias("r"),
    )
    return stacked.select("table_name", "r.check", "r.failing_rows")


def data_quality_audit(lines: DataFrame, catalog: DataFrame, promos: DataFrame) -> DataFrame:
    """One report over the raw tables: one row per (table_name, check).

    Every check appears, with 0 when nothing fails. Raw rows are counted,
    repeats included.
    """
    line_counts = lines.agg(
        F.count(F.lit(1)).alias("total_rows"),
        *[F.count_if(F.col(c).isNull()).alias(f"{c}_nulls") for c in LINE_COLUMNS],
        F.count_if(F.col("dollar_sales") <= 0).alias("nonpositive_sales"),
        F.count_if(F.col("units") <= 0).alias("nonpositive_units"),
        F.count_if(F.col("coupon").isNotNull() & ~F.col("coupon").isin(0, 1)).alias("bad_coupon_flag"),
    )
    repeated = repeated_keys(lines, LINE_KEY).agg(F.count(F.lit(1)).alias("repeated_line_keys"))
    orphans = (
        orphan_upcs(lines, catalog, clean=False).where(F.col("upc").isNotNull()).agg(F.count(F.lit(1)).alias("orphan_upcs"))
    )
    conflicts = (
        distinct_promos(promos)
        .groupBy(*PROMO_KEY)
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > 1)
        .agg(F.count(F.lit(1)).alias("conflicting_promotions"))
    )
    parts = [
        _audit_rows("basket_lines", line_counts),
        _audit_rows("basket_lines", repeated),
        _audit_rows("basket_lines", orphans),
        _audit_rows("product_catalog", null_audit_products(catalog)),
        _audit_rows("promo_calendar", null_audit_promos(promos)),
        _audit_rows("promo_calendar", conflicts),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Day 1 starts at 2024-01-01 00:00 UTC, given as seconds since the epoch so
# that the session time zone plays no part.
DAY_ONE_EPOCH_SECONDS = 1_704_067_200
_DAY_MICROS = 86_400_000_000


def day_end_micros(day_col) -> F.Column:
    """End of trip day d (start of day d + 1) in microseconds since the epoch."""
    return F.lit(DAY_ONE_EPOCH_SECONDS * 1_000_000).cast("bigint") + day_col.cast("bigint") * F.lit(_DAY_MICROS)


def with_delay_hours(lines: DataFrame) -> DataFrame:
    """Add delay_hours = (loaded_at - end of the line's day) in hours."""
    micros = F.unix_micros(F.col("loaded_at")) - day_end_micros(F.col("day"))
    return lines.withColumn("delay_hours", micros.cast("double") / F.lit(3_600_000_000.0))


def late_line_monitor(lines: DataFrame, lateness_hours: float = 48.0) -> DataFrame:
    """Per trip day: lines, lines that reached the feed more than
    `lateness_hours` after the day ended, and the largest delay in hours."""
    return (
        with_delay_hours(lines.where(F.col("day").isNotNull()))
        .groupBy("day")
        .agg(
            F.count(F.lit(1)).alias("total_lines"),
            F.count_if(F.col("delay_hours") > F.lit(float(lateness_hours))).alias("late_lines"),
            F.max("delay_hours").alias("max_delay_hours"),
        )
    )
