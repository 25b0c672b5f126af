"""Items that fit what a household buys and that it has not bought yet.

Two items are alike if many of the households that bought one also bought the
other. A household's score for an item is the sum of the item's likeness to all
that the household bought. Brand spellings that differ only in case or surrounding
white space are one item here, as an offer for them would be the same.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwise.functions.joins import join_dimension
from cartwise.operators.cleaning import product_dimension, shopper_lines
from cartwise.operators.pairs import cooccurrence_counts, index_items
from cartwise.sources.sinks import checkpointed

# Largest part of the item-by-item likeness that is sent to the tasks at once
# (32 MB), and of the household-by-item scores that a task holds.
LIKENESS_CELLS = SCORE_CELLS = 4_000_000
MILLION = 1_000_000


def plain_brand(brand: str = "brand") -> Column:
    """The brand in lower case without white space around it, by Unicode's rules."""
    return F.lower(F.regexp_replace(brand, r"(?U)^\s+|\s+$", ""))


def household_items(lines: DataFrame, catalog: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The numbered items of the catalog (item, commodity, brand), and each
    household's distinct items (household, item)."""
    products = product_dimension(catalog).withColumn("brand", plain_brand()).where("commodity IS NOT NULL AND brand IS NOT NULL")
    items = index_items(products.select("commodity", "brand"), ["commodity", "brand"])
    by_upc = products.join(items, ["commodity", "brand"]).select("upc", "item").distinct()
    return items, join_dimension(shopper_lines(lines), by_upc, "upc").select("household", "item").distinct()


def item_likeness(owned: DataFrame, n_items: int) -> DataFrame:
    """(item_1, item_2, likeness) in both orders for items that share a household:
    the households with both over the geometric mean of those with either."""
    buyers = owned.groupBy("item").agg(F.count(F.lit(1)).alias("n"))
    pairs = cooccurrence_counts(owned.withColumnRenamed("household", "grp"), n_items)
    for side in ("item_1", "item_2"):
        pairs = join_dimension(pairs, buyers.select(F.col("item").alias(side), F.col("n").alias(f"n_{side}")), side)
    likeness = F.col("n") / F.sqrt(F.col("n_item_1") * F.col("n_item_2"))
    both = F.array(F.struct("item_1", "item_2"), F.struct(F.col("item_2").alias("item_1"), F.col("item_1").alias("item_2")))
    return pairs.select(F.explode(both).alias("pair"), likeness.alias("likeness")).select("pair.*", "likeness")


def _best_of(shared: Broadcast, first: int, k: int):
    """mapInArrow body: each household's `k` best new items among those from number
    `first` on, whose likeness to every item the columns of the shared array hold."""

    def best(households: np.ndarray, owned: list[list[int]], likeness: np.ndarray) -> pa.RecordBatch:
        width = likeness.shape[1]
        sizes = np.array([len(items) for items in owned])
        items, rows = np.concatenate(owned), np.repeat(np.arange(len(owned)), sizes)
        starts, scores = np.cumsum(sizes) - sizes, np.zeros((len(owned), width))
        for nth in range(sizes.max()):
            having = np.flatnonzero(sizes > nth)
            scores[having] += likeness[items[starts[having] + nth]]
        # Ties are rounded up even where the sum falls short by a rounding error.
        millionths = np.floor(np.round(scores * MILLION, 4) + 0.5).astype(np.int64)
        here = (items >= first) & (items < first + width)
        millionths[rows[here], items[here] - first] = 0
        # One number that sorts by score, then by the lower item.
        order = millionths * width + np.arange(width - 1, -1, -1)
        top = np.argpartition(order, -k, axis=1)[:, -k:] if k < width else np.tile(np.arange(width), (len(owned), 1))
        row, column = np.repeat(np.arange(len(owned)), top.shape[1]), top.ravel()
        good = millionths[row, column] > 0
        row, column = row[good], column[good]
        found = [households[row], (column + first).astype(np.int32), millionths[row, column]]
        return pa.RecordBatch.from_arrays([pa.array(c) for c in found], ["household", "item", "millionths"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        likeness = shared.value
        at_once = max(1, SCORE_CELLS // max(likeness.shape))
        for batch in batches:
            for at in range(0, batch.num_rows, at_once):
                part = batch.slice(at, at_once)
                yield best(part["household"].to_numpy(), part["items"].to_pylist(), likeness)

    return run


def household_brand_recommendations(lines: DataFrame, catalog: DataFrame, k: int = 5) -> DataFrame:
    """Per household, up to `k` (commodity, brand) items that it has not bought, by
    their summed likeness to those that it bought: household, rank, commodity, brand
    and score. Equal scores go by commodity and brand; items without any likeness
    are left out, so a household can have fewer than `k` rows or none.

    The likeness is sent to the tasks in parts of bounded size, each with some of
    the items that may be recommended, and the best items of all parts are compared.
    """
    items, owned = household_items(lines, catalog)
    owned = checkpointed(owned)
    n_items = items.count()
    likeness = checkpointed(item_likeness(owned, max(n_items, 1)))
    baskets = owned.groupBy("household").agg(F.sort_array(F.collect_set("item")).alias("items"))
    width = max(1, LIKENESS_CELLS // max(n_items, 1))
    parts = []
    for first in range(0, max(n_items, 1), width):
        known: pd.DataFrame = likeness.where(F.col("item_2").between(first, first + width - 1)).toPandas()
        part = np.zeros((max(n_items, 1), max(1, min(width, n_items - first))))
        part[known["item_1"], known["item_2"] - first] = known["likeness"]
        shared = lines.sparkSession.sparkContext.broadcast(part)
        parts.append(baskets.mapInArrow(_best_of(shared, first, k), "household long, item int, millionths long"))
    found = parts[0]
    for part in parts[1:]:
        found = found.unionByName(part)
    best = F.slice(F.sort_array(F.collect_list(F.struct((-F.col("millionths")).alias("order"), "item"))), 1, k)
    ranked = found.groupBy("household").agg(best.alias("best")).select("household", F.posexplode("best").alias("at", "row"))
    ranked = ranked.select("household", (F.col("at") + 1).alias("rank"), F.col("row.item").alias("item"), (-F.col("row.order") / MILLION).alias("score"))
    return join_dimension(ranked, items, "item").select("household", "rank", "commodity", "brand", "score")
