"""Category reports: subtotals by region and store, weeks out of the ordinary, and
the time until a household buys a category again.

Distinct households and baskets can't be added up from finer figures, so each
subtotal counts its own.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartwise.functions.portions import in_portions, with_counts
from cartwise.operators.brands import shopper_products
from cartwise.operators.cleaning import drop_nonpositive_sales, with_products
from cartwise.operators.households import STUDY_DAYS

LAST_WEEK = 104
MONEY = "decimal(28,2)"
PLACES = ["geography", "store", "commodity"]


def _with_subtotals(df: DataFrame) -> DataFrame:
    """Each row once for every subset of PLACES, with by_<place> telling whether a place
    is in it; one that is not is NULL."""
    subsets = [subset for n in range(len(PLACES) + 1) for subset in combinations(PLACES, n)]
    kinds = {place: df.schema[place].dataType for place in PLACES}

    def row(subset: tuple[str, ...]) -> Column:
        own = [(F.col(place) if place in subset else F.lit(None).cast(kinds[place])).alias(place) for place in PLACES]
        return F.struct(*[F.lit(place in subset).alias(f"by_{place}") for place in PLACES], *own)

    return df.withColumn("_subtotal", F.explode(F.array(*map(row, subsets)))).drop(*PLACES).select("*", "_subtotal.*").drop("_subtotal")


def regional_sales_subtotals(lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """Sales, units, lines, baskets and households by region, store and category,
    and for every subset of these three. by_<column> tells whether a column is in the
    row's subset, as NULL is also a value of its own."""
    sold, rows = with_products(drop_nonpositive_sales(lines), catalog), lines.count()
    keys = [*(f"by_{place}" for place in PLACES), *PLACES]
    sums = [F.sum(name).alias(name) for name in ("sales", "units", "lines")]
    totals = sold.groupBy(*PLACES).agg(F.sum("dollar_sales").alias("sales"), F.sum("units").alias("units"), F.count("*").alias("lines"))
    totals = _with_subtotals(totals).groupBy(*keys).agg(*sums)

    def distinct(counted: str, out: str) -> DataFrame:
        # The places of each are brought together, so it counts once in every subtotal.
        places = in_portions(sold.where(F.col(counted).isNotNull()).select(*PLACES, counted), rows, *PLACES, counted).distinct()
        return _with_subtotals(in_portions(places, rows, counted)).distinct().groupBy(*keys).agg(F.count("*").alias(out))

    found = with_counts(totals, keys, distinct("basket", "baskets"), distinct("household", "households"))
    return found.select(*keys, F.col("sales").cast(MONEY).alias("sales"), F.col("units").cast("bigint").alias("units"), "lines", "baskets", "households")


def _median(values: Column) -> Column:
    """The median of an array of money values; of two middle ones their mean."""
    ordered, size = F.sort_array(values), F.size(values)
    low, high = F.get(ordered, F.floor((size - 1) / 2).cast("int")), F.get(ordered, F.floor(size / 2).cast("int"))
    return ((low + high) / 2).cast(MONEY)


def unusual_category_weeks(lines: DataFrame, catalog: DataFrame, window: int = 13, factor: int = 5) -> DataFrame:
    """Per category and week of the study: sales, their median over the `window` weeks
    before, the median distance of those weeks from it (spread), and whether this
    week lies more than `factor` times the spread away. The first weeks have no
    full window before them and NULL in these three."""
    sold = with_products(drop_nonpositive_sales(lines).where(F.col("week").between(1, LAST_WEEK)), catalog)
    weekly = sold.groupBy("commodity", "week").agg(F.sum("dollar_sales").alias("sales"))
    # At most one row per category and week is left, so the grid over them is small.
    by_week = weekly.groupBy("commodity").agg(F.map_from_entries(F.collect_list(F.struct("week", "sales"))).alias("by_week"))
    grid = by_week.select("commodity", "by_week", F.explode(F.sequence(F.lit(1), F.lit(LAST_WEEK))).alias("week"))
    sales = F.coalesce(F.try_element_at("by_week", F.col("week")), F.lit(0)).cast(MONEY)
    before = F.collect_list("sales").over(Window.partitionBy("commodity").orderBy("week").rowsBetween(-window, -1))
    found = grid.select("commodity", "week", sales.alias("sales")).withColumn("before", F.when(F.col("week") > window, before))
    found = found.withColumn("typical_sales", _median(F.col("before")))
    distances = F.transform("before", lambda other: F.abs(other - F.col("typical_sales")))
    found = found.withColumn("spread", _median(distances))
    is_unusual = F.abs(F.col("sales") - F.col("typical_sales")) > factor * F.col("spread")
    return found.select("commodity", "week", "sales", "typical_sales", "spread", is_unusual.alias("unusual"))


def time_to_repurchase(lines: DataFrame, catalog: DataFrame, as_of: int = STUDY_DAYS) -> DataFrame:
    """Per category and number of days after which households bought it a second
    time: those not back before that day (at_risk), those back on it (returned), and
    the estimated share of all buyers still not back after it. Households whose second
    purchase may still come count for as long as they could be watched."""
    known = lines.where(F.col("day") <= as_of)
    days = shopper_products(known, catalog).select("household", "commodity", "day").distinct()
    days = days.groupBy("household", "commodity").agg(F.slice(F.sort_array(F.collect_list("day")), 1, 2).alias("first"))
    is_back = F.size("first") == 2
    waited = F.when(is_back, F.get("first", F.lit(1))).otherwise(F.lit(as_of)) - F.get("first", F.lit(0))
    # One row per category and number of days, so a category fits into one window.
    counts = days.groupBy("commodity", waited.alias("days")).agg(F.count("*").alias("n"), F.count_if(is_back).alias("returned"))
    order = Window.partitionBy("commodity").orderBy("days")
    counts = counts.withColumn("at_risk", F.sum("n").over(order.rowsBetween(0, Window.unboundedFollowing))).where("returned > 0")
    remaining = F.product(1 - F.col("returned") / F.col("at_risk")).over(order.rowsBetween(Window.unboundedPreceding, 0))
    return counts.select("commodity", "days", "at_risk", "returned", remaining.alias("not_returned_share"))
