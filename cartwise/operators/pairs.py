"""Co-occurrence counts of item pairs over groups (households or baskets).

Counting, for every pair of items, the groups that hold both is the product
X^T X of the group-by-item incidence matrix X. Each task multiplies the
incidence rows of its own groups into dense item-by-item count tiles and
emits only those, so the shuffle carries at most one count per item pair
per task, however many groups a task holds and however many items a group
has. The item dimension comes from the product catalog; a large catalog is
split into tiles of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwise.functions.joins import BROADCAST_ROW_LIMIT

# Largest number of incidence cells materialized at once in one task.
_CELLS_PER_BLOCK = 4_000_000
# Largest side of one dense item-by-item count tile (2000 x 2000 int64 is
# 32 MB). Catalogs with more items are counted tile by tile.
TILE_ITEMS = 2000


def index_items(items: DataFrame, order: list[str]) -> DataFrame:
    """Number distinct items 0..n-1 in `order` (binary string order).

    `items` is derived from the catalog, so this whole-table window is small.
    """
    return items.distinct().withColumn("item", (F.row_number().over(Window.orderBy(*order)) - 1).cast("int"))


def _pair_counter(n_blocks: int, size: int):
    """mapInPandas body: rows sorted by (tile, grp) in, tile pair counts out.

    Tile bi * n_blocks + bj (bi <= bj) counts pairs of an item of block bi
    with an item of block bj; a diagonal tile counts pairs within a block.
    """

    def tile_blocks(tile: int) -> tuple[int, int]:
        return divmod(int(tile), n_blocks)

    def add(totals: np.ndarray, tile: int, groups: np.ndarray, items: np.ndarray) -> None:
        bi, bj = tile_blocks(tile)
        if bi == bj:
            local, width = items - bi * size, size
        else:
            local, width = np.where(items // size == bi, items - bi * size, size + items - bj * size), 2 * size
        codes, _ = pd.factorize(groups, sort=False)
        n_groups = int(codes.max()) + 1 if len(codes) else 0
        block_rows = max(1, _CELLS_PER_BLOCK // width)
        for lo in range(0, n_groups, block_rows):
            sel = (codes >= lo) & (codes < lo + block_rows)
            x = np.zeros((min(block_rows, n_groups - lo), width), dtype=np.float32)
            x[codes[sel] - lo, local[sel]] = 1.0
            if bi == bj:
                totals += (x.T @ x).astype(np.int64)
            else:
                totals += (x[:, :size].T @ x[:, size:]).astype(np.int64)

    def pairs_of(tile: int, totals: np.ndarray) -> pd.DataFrame:
        bi, bj = tile_blocks(tile)
        i, j = np.nonzero(np.triu(totals, k=1) if bi == bj else totals)
        return pd.DataFrame(
            {"item_1": (i + bi * size).astype(np.int32), "item_2": (j + bj * size).astype(np.int32), "n": totals[i, j]}
        )

    def count_pairs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tile, totals, carry = None, None, None

        def feed(rows: pd.DataFrame):
            nonlocal tile, totals
            for tid, part in rows.groupby("tile", sort=False):
                if tid != tile:
                    if totals is not None:
                        yield pairs_of(tile, totals)
                    tile, totals = tid, np.zeros((size, size), dtype=np.int64)
                add(totals, tid, part["grp"].to_numpy(), part["item"].to_numpy())

        for pdf in batches:
            if carry is not None:
                pdf = pd.concat([carry, pdf], ignore_index=True)
            if pdf.empty:
                continue
            # Rows arrive sorted by (tile, group); the last group may continue
            # in the next batch, so it is held back until it is complete.
            t, g = pdf["tile"].to_numpy(), pdf["grp"].to_numpy()
            tail = (t == t[-1]) & (g == g[-1])
            carry = pdf[tail]
            yield from feed(pdf[~tail])
        if carry is not None and len(carry):
            yield from feed(carry)
        if totals is not None:
            yield pairs_of(tile, totals)

    return count_pairs


def cooccurrence_counts(memberships: DataFrame, n_items: int, tile_items: int = TILE_ITEMS) -> DataFrame:
    """(item_1, item_2, n) with item_1 < item_2: groups holding both items.

    `memberships` has distinct (grp, item) rows. Rows are hash-partitioned by
    group, so each group's items sit in one task; a group has at most
    `n_items` rows, so a very active household cannot unbalance a task. Each
    task multiplies its groups' incidence rows into dense count tiles and
    emits only those. Up to `tile_items` items fit one tile; beyond that the
    items are cut into blocks, each row is copied to the tiles of its block,
    and every tile (a pair of blocks) is counted on its own, so the result is
    exact at any catalog size while one task holds one tile at a time.
    """
    size = max(1, min(n_items, tile_items))
    n_blocks = -(-n_items // size)
    rows = memberships.select(F.col("grp").cast("bigint").alias("grp"), F.col("item").cast("int").alias("item"))
    if n_blocks == 1:
        tiled = rows.withColumn("tile", F.lit(0))
    else:
        block = F.floor(F.col("item") / F.lit(size)).cast("int")
        tiles = F.transform(
            F.sequence(F.lit(0), F.lit(n_blocks - 1)), lambda b: F.least(block, b) * n_blocks + F.greatest(block, b)
        )
        tiled = rows.withColumn("tile", F.explode(tiles))
    partials = (
        tiled.repartition("tile", "grp")
        .sortWithinPartitions("tile", "grp")
        .mapInPandas(_pair_counter(n_blocks, size), "item_1 int, item_2 int, n long")
    )
    return partials.groupBy("item_1", "item_2").agg(F.sum("n").alias("n"))


def group_key(cols: list[str]) -> F.Column:
    """A single 64-bit group id for one or more key columns."""
    return F.col(cols[0]).cast("bigint") if len(cols) == 1 else F.xxhash64(*cols)


def item_pairs(
    lines: DataFrame,
    items: DataFrame,
    group_cols: list[str],
    item_cols: list[str],
    order: list[str],
    distinct_on: str | None = None,
) -> DataFrame:
    """Pairs of distinct items held together by groups of `lines`.

    Returns item_1, item_2 (as the `item_cols` of each, suffixed _1 and _2)
    and n, the number of groups with both. Items are numbered in `order`, so
    item_1 sorts before item_2. With `distinct_on`, two items that agree on
    that column never pair.
    """
    indexed = index_items(items.select(*item_cols), order)
    n_items = indexed.count()
    if n_items < 2:
        schema = ", ".join([f"{c}_1 string" for c in item_cols] + [f"{c}_2 string" for c in item_cols] + ["n long"])
        return lines.sparkSession.createDataFrame([], schema)
    # NULL is an item value of its own, so items are matched NULL-safely.
    small = n_items <= BROADCAST_ROW_LIMIT
    left, right = lines.alias("l"), (F.broadcast(indexed) if small else indexed).alias("r")
    on = [F.col(f"l.{c}").eqNullSafe(F.col(f"r.{c}")) for c in item_cols]
    memberships = (
        left.join(right, on)
        .select(group_key([f"l.{c}" for c in group_cols]).alias("grp"), F.col("r.item").alias("item"))
        .distinct()
    )
    counts = cooccurrence_counts(memberships, n_items)
    first = indexed.select(F.col("item").alias("item_1"), *[F.col(c).alias(f"{c}_1") for c in item_cols])
    second = indexed.select(F.col("item").alias("item_2"), *[F.col(c).alias(f"{c}_2") for c in item_cols])
    if small:
        first, second = F.broadcast(first), F.broadcast(second)
    out = counts.join(first, "item_1").join(second, "item_2")
    if distinct_on:
        out = out.where(~F.col(f"{distinct_on}_1").eqNullSafe(F.col(f"{distinct_on}_2")))
    return out.select(*[f"{c}_1" for c in item_cols], *[f"{c}_2" for c in item_cols], "n")
