"""The orders in which many households buy brands.

Sequences grow by one item at a time. A longer one is only tried if both what comes
before its last item and what comes after its first are followed by enough households,
as it can't have more followers than these. For every household that follows a
sequence, only the earliest day on which it completed it is kept: whatever can come
after a later day can also come after that one.

All that a household bought is kept in one row, so whatever it follows is found without
moving its purchases again; only the counts of each sequence are brought together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwise.functions.joins import join_dimension
from cartwise.functions.ranking import with_global_index
from cartwise.functions.ratios import percent
from cartwise.operators.brands import shopper_products
from cartwise.sources.sinks import checkpointed, materialize_table, run_folder


def brand_purchase_sequences(lines: DataFrame, catalog: DataFrame, min_percent: int = 5) -> DataFrame:
    """Sequences of two or more 'commodity|brand' items, each bought on a later day
    than the one before, that at least `min_percent` percent of the households with
    any item follow: items, length, households and support_percent. An item can recur,
    and other purchases may lie between."""
    name = F.concat(F.coalesce("commodity", F.lit("")), F.lit("|"), F.col("brand"))
    names = with_global_index(catalog.where("brand IS NOT NULL").select(name.alias("name")).distinct(), [F.col("name")], "item")
    bought = shopper_products(lines, catalog).where("day IS NOT NULL AND brand IS NOT NULL").select("household", name.alias("name"), "day")
    bought = join_dimension(bought, names, "name").select("household", "item", "day").distinct().repartition("household")
    # `since` is the day of the household's purchase of the same item before this one.
    before = F.lag("day").over(Window.partitionBy("household", "item").orderBy("day"))
    histories = bought.withColumn("since", before).groupBy("household").agg(F.collect_list(F.struct("item", "day", "since")).alias("bought"))
    histories = materialize_table(histories.select("bought"), run_folder(lines.sparkSession, "purchase_histories"))
    total, n_items = histories.count(), names.count()

    def extended(followed: DataFrame, sequences: DataFrame) -> DataFrame:
        """The households that go on from what they followed to one of `sequences`."""
        ahead = followed.select("bought", "number", F.col("day").alias("done"), F.explode("bought").alias("next"))
        # The first purchase of each item after the day on which the sequence was completed.
        ahead = ahead.where("next.day > done AND (next.since IS NULL OR next.since <= done)")
        ahead = ahead.select("bought", (F.col("number") * n_items + F.col("next.item")).alias("step"), "next.day")
        return join_dimension(ahead, sequences.select("step", "number"), "step").select("bought", "number", "day")

    def frequent(tried: DataFrame, followed: DataFrame) -> DataFrame:
        """Those of the sequences that enough households follow."""
        tried = with_global_index(tried.withColumn("step", F.col("start") * n_items + F.col("item")), [F.col("step")], "number")
        counts = extended(followed, tried).groupBy("number").agg(F.count("*").alias("households"))
        return checkpointed(tried.join(counts.where(F.col("households") * 100 >= min_percent * total), "number"))

    # Before its first purchase, every household has followed the empty sequence.
    followed = histories.select("bought", F.lit(0).cast("long").alias("number"), F.lit(-(2**31) - 1).alias("day"))
    known = frequent(names.select(F.lit(0).cast("long").alias("start"), "item", F.array("name").alias("items")), followed)
    found, length = known.where("false"), 1
    while not known.isEmpty():
        followed = extended(followed, known)
        # Sequences that overlap in all but the first item of one and the last of the other.
        start = known.select(F.col("number").alias("start"), "items", F.slice("items", 2, length - 1).alias("shared"))
        end = known.select("item", F.col("items")[length - 1].alias("name"), F.slice("items", 1, length - 1).alias("shared"))
        known = frequent(start.join(end, "shared").select("start", "item", F.concat("items", F.array("name")).alias("items")), followed)
        found, length = found.unionByName(known), length + 1
    return found.select("items", F.size("items").alias("length"), "households", percent(F.col("households"), F.lit(total), 2).alias("support_percent"))
