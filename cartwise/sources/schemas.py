"""Declared schemas of the input and stored tables.

Every column is nullable; the readers enforce these types instead of
inferring them, so a changed upstream file fails loudly.
"""

from pyspark.sql import types as T

BASKET_LINES = T.StructType(
    [
        T.StructField("upc", T.LongType()),
        T.StructField("dollar_sales", T.DecimalType(18, 2)),
        T.StructField("units", T.IntegerType()),
        T.StructField("time_of_transaction", T.IntegerType()),
        T.StructField("geography", T.IntegerType()),
        T.StructField("week", T.IntegerType()),
        T.StructField("household", T.LongType()),
        T.StructField("store", T.LongType()),
        T.StructField("basket", T.LongType()),
        T.StructField("day", T.IntegerType()),
        T.StructField("coupon", T.IntegerType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)

PRODUCT_CATALOG = T.StructType(
    [
        T.StructField("upc", T.LongType()),
        T.StructField("product_description", T.StringType()),
        T.StructField("commodity", T.StringType()),
        T.StructField("brand", T.StringType()),
        T.StructField("product_size", T.StringType()),
    ]
)

PROMO_CALENDAR = T.StructType(
    [
        T.StructField("upc", T.LongType()),
        T.StructField("store", T.LongType()),
        T.StructField("week", T.IntegerType()),
        T.StructField("feature_desc", T.StringType()),
        T.StructField("display_desc", T.StringType()),
        T.StructField("geography", T.IntegerType()),
    ]
)

HOUSEHOLD_SUMMARY = T.StructType(
    [
        T.StructField("household", T.LongType()),
        T.StructField("total_spend", T.DecimalType(28, 2)),
        T.StructField("total_transactions", T.LongType()),
        T.StructField("total_units", T.LongType()),
        T.StructField("avg_days_between_purchases", T.DoubleType()),
        T.StructField("couponed_usage_rate", T.DoubleType()),
    ]
)

LINE_COLUMNS = [f.name for f in BASKET_LINES.fields]
LINE_KEY_COLUMNS = [c for c in LINE_COLUMNS if c != "loaded_at"]
CATALOG_COLUMNS = [f.name for f in PRODUCT_CATALOG.fields]
PROMO_COLUMNS = [f.name for f in PROMO_CALENDAR.fields]

# The five clustering features, in the order the segmentation uses them.
FEATURES = [
    "total_spend",
    "total_transactions",
    "total_units",
    "avg_days_between_purchases",
    "couponed_usage_rate",
]
