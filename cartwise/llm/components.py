"""Connected components of a link table: a distributed union-find.

Links are contracted round by round until every node points at the smallest
node it can reach. A round joins links only with the minimum neighbour of
each node, so no task ever holds the neighbours of one node together, and
the number of links never grows.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwise.sources.sinks import work_root


def connected_components(links: DataFrame) -> DataFrame:
    """Columns (node, root) for the two-column `links` between longs.

    `root` is the smallest node reachable; nodes that are their own root do
    not appear. Self links, repeated links, links with a null end and an
    empty table are allowed.
    """
    work_root(links.sparkSession)
    a, b = links.columns
    links = links.select(F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo"))
    links = links.where("hi > lo").distinct().checkpoint()
    state = None
    while state != (state := _summary(links)):
        links = _to_smaller(_to_larger(links)).checkpoint()
    return links.select(F.col("hi").alias("node"), F.col("lo").alias("root"))


def _summary(links: DataFrame) -> tuple:
    digest = F.xxhash64("hi", "lo").cast("decimal(38,0)")
    return tuple(links.agg(F.count("*"), F.sum(digest)).first())


def _to_larger(links: DataFrame) -> DataFrame:
    """Link the larger neighbours of each node to its smallest neighbour."""
    both = links.select(F.col("hi").alias("node"), F.col("lo").alias("other")).union(links.select("lo", "hi"))
    least = both.groupBy("node").agg(F.least(F.min("other"), "node").alias("least"))
    return both.where("other > node").join(least, "node").select(F.col("other").alias("hi"), F.col("least").alias("lo")).distinct()


def _to_smaller(links: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    least = links.groupBy("hi").agg(F.min("lo").alias("least"))
    moved = links.join(least, "hi").where("lo > least").select(F.col("lo").alias("hi"), F.col("least").alias("lo"))
    return moved.union(least).distinct()


def spanning_links(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """At most one link per node that connects what the links (a, b) connect.

    Tasks use it to send a star instead of every link they found."""
    nodes, index = np.unique(np.concatenate([a, b]), return_inverse=True)
    x, y = index[: len(a)], index[len(a) :]
    root = np.arange(len(nodes))
    while len(open_ := np.flatnonzero(root[x] != root[y])):
        x, y = x[open_], y[open_]
        low = np.minimum(root[x], root[y])
        np.minimum.at(root, root[x], low)
        np.minimum.at(root, root[y], low)
        while (root[root] != root).any():
            root = root[root]
    moved = root != np.arange(len(nodes))
    return nodes[moved], nodes[root[moved]]
