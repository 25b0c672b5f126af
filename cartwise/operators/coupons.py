"""Whether households that use a coupon spend more afterwards.

Households that use coupons may differ from others in the first place, so each is
compared with households that made as many trips in the same two quarters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwise.operators.cleaning import shopper_lines

QUARTER_DAYS, QUARTERS = 91, 8


def coupon_spend_effect(lines: DataFrame) -> DataFrame:
    """Per quarter: households that used a coupon (users) and comparable ones that
    didn't (others), none of which used one in the quarter before, and what both
    spent on average in the quarter after.

    Comparable are households with as many baskets in this quarter and the one
    before. Each stratum of them weighs as much as it has users; without users or
    without others it is left out.
    """
    quarter = F.ceil(F.col("day") / QUARTER_DAYS).cast("int")
    trips = shopper_lines(lines).where(F.col("day").between(1, QUARTERS * QUARTER_DAYS)).groupBy("household", quarter.alias("at"), "basket")
    trips = trips.agg(F.max(F.col("coupon") == 1).alias("coupon"), F.sum("dollar_sales").alias("spend"))
    by_quarter = trips.groupBy("household", "at").agg(
        F.count("basket").alias("baskets"), F.coalesce(F.max("coupon"), F.lit(False)).alias("coupon"), F.sum("spend").alias("spend")
    )
    # What a household did in a quarter matters for this one and those beside it.
    seen = by_quarter.withColumn("quarter", F.explode(F.sequence(F.col("at") - 1, F.col("at") + 1))).where(F.col("quarter").between(2, QUARTERS - 1))
    is_now, is_before, is_after = (F.col("at") - F.col("quarter") == step for step in (0, -1, 1))
    around = seen.groupBy("household", "quarter").agg(
        F.max(F.when(is_now, F.col("coupon"))).alias("is_user"),
        F.coalesce(F.max(F.when(is_before, F.col("coupon"))), F.lit(False)).alias("used_before"),
        F.coalesce(F.max(F.when(is_before, F.col("baskets"))), F.lit(0)).alias("baskets_before"),
        F.max(F.when(is_now, F.col("baskets"))).alias("baskets"),
        F.coalesce(F.max(F.when(is_after, F.col("spend"))), F.lit(0)).alias("spend"),
    )
    is_user = F.col("is_user")
    strata = around.where("is_user IS NOT NULL AND NOT used_before").groupBy("quarter", "baskets_before", "baskets")
    strata = strata.agg(
        F.count_if(is_user).alias("users"),
        F.count_if(~is_user).alias("others"),
        F.sum(F.when(is_user, F.col("spend"))).cast("double").alias("spend_users"),
        F.avg(F.when(~is_user, F.col("spend").cast("double"))).alias("mean_others"),
    ).where("users > 0 AND others > 0")
    found = strata.groupBy("quarter").agg(
        F.sum("users").alias("users"),
        F.sum("others").alias("others"),
        (F.sum("spend_users") / F.sum("users")).alias("mean_spend_users"),
        (F.sum(F.col("mean_others") * F.col("users")) / F.sum("users")).alias("mean_spend_others"),
    )
    return found.withColumn("extra_spend", F.col("mean_spend_users") - F.col("mean_spend_others"))
