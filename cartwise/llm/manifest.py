"""A Merkle manifest of a dataset: one digest for all of it, and for every row a
short proof that the row belongs to it.

The rows of each part of the dataset, in order, are the leaves of a tree, in which
runs of FANOUT nodes are hashed into the next level; the roots of the parts are the
leaves of one last tree. Whoever has a row, its proof and the root can check the row
without the rest of the data.

A leaf's place in its tree is written in digits of base FANOUT. Grouping the last
digit away nests the nodes of a run in their parent, so a few groupings turn each
block of consecutive leaves into one nested row. Taking it apart again gives every
leaf the digests beside its path. Blocks have a fixed size however large a part is,
and their roots are treated in the same way.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwise.functions.joins import join_dimension
from cartwise.functions.ranking import with_global_index
from cartwise.sources.sinks import checkpointed

FANOUT = 8
# A block has FANOUT ** BLOCK_LEVELS leaves.
BLOCK_LEVELS = 4
DIGITS = 64
PROOF = "array<struct<left: string, right: string>>"


def row_digest(*values: Column | str) -> Column:
    """SHA-256 of a row's values: each as its size in bytes, a colon and its text,
    or a dash if it is null. Different rows never share the hashed text."""
    texts = [(F.col(value) if isinstance(value, str) else value).cast("string") for value in values]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def fold(digest: Column, proof: Column) -> Column:
    """The root that follows from a row's digest and its proof."""
    return F.aggregate(proof, digest, lambda node, run: F.sha2(F.concat(run.left, node, run.right), 256))


def beside(proof: Column) -> Column:
    """All digests of a proof in one text, from the leaf's run up to the root's."""
    return F.array_join(F.transform(proof, lambda run: F.concat(run.left, run.right)), "")


def _nested(nodes: DataFrame) -> DataFrame:
    """One row per block: tree, place (of the block among the tree's), size (blocks of
    the tree), leaves (nodes of the tree), digest, joined and below. `joined` has the
    digests of the nodes below, which are nested in the same way."""
    block = F.expr(f"place div {FANOUT**BLOCK_LEVELS}")
    digits = {f"d{k}": F.expr(f"place div {FANOUT**k} % {FANOUT}") for k in range(BLOCK_LEVELS)}
    found = nodes.withColumns(digits).withColumn("place", block).repartition("tree", "place")
    node = ["digest", "own"]
    for k in range(BLOCK_LEVELS):
        left = [f"d{n}" for n in range(k + 1, BLOCK_LEVELS)]
        run = F.sort_array(F.collect_list(F.struct(F.col(f"d{k}").alias("digit"), *node)))
        found = found.groupBy("tree", "place", "size", *left).agg(run.alias("below"))
        found = found.withColumn("joined", F.array_join("below.digest", ""))
        # A single node that is left over is the root as it is.
        found = found.withColumn("digest", F.when(F.col("size") > FANOUT**k, F.sha2("joined", 256)).otherwise(F.col("joined")))
        node = ["digest", "joined", "below"]
    return found.withColumn("blocks", F.ceil(F.col("size") / FANOUT**BLOCK_LEVELS))


def _unfolded(blocks: DataFrame) -> DataFrame:
    """One row per leaf of the blocks: tree, place, own, digest, subroot, root and
    proof, which begins with the digests beside the leaf."""

    def with_run(level: int) -> Column:
        joined = F.col("joined")

        def step(node: Column) -> Column:
            at = node.digit * DIGITS
            run = F.struct(F.substr(joined, F.lit(1), at).alias("left"), F.substr(joined, at + DIGITS + 1).alias("right"))
            proof = F.when(F.col("size") > FANOUT**level, F.concat(F.array(run), F.col("proof"))).otherwise(F.col("proof"))
            return F.struct(node.alias("node"), proof.alias("proof"))

        return F.explode(F.transform("below", step)).alias("_at")

    found = blocks
    for level in reversed(range(BLOCK_LEVELS)):
        place = (F.col("place") * FANOUT + F.col("_at.node.digit")).alias("place")
        below = ["_at.node.joined", "_at.node.below"] if level else ["_at.node.own", "_at.node.digest"]
        found = found.select("tree", "place", "size", "subroot", "root", with_run(level)).select("tree", place, "size", "subroot", "root", "_at.proof", *below)
    return found


def _proved(nodes: DataFrame) -> DataFrame:
    """Proofs for nodes given as tree, place, size (nodes of the tree), digest and own."""
    blocks = checkpointed(_nested(nodes))
    trees, most = blocks.agg(F.max("tree") + 1, F.max("blocks")).first()
    if (most or 0) > 1:
        above = blocks.select("tree", "place", F.col("blocks").alias("size"), "digest", F.lit(None).alias("own"))
        found = blocks.join(_proved(above).select("tree", "place", "subroot", "root", "proof"), ["tree", "place"])
    elif (trees or 0) > 1:
        above = blocks.select(F.lit(0).cast("long").alias("tree"), F.col("tree").alias("place"), F.lit(trees).alias("size"), "digest", F.lit(None).alias("own"))
        found = blocks.join(_proved(above).select(F.col("place").alias("tree"), "root", "proof"), "tree").withColumn("subroot", F.col("digest"))
    else:
        found = blocks.withColumns({"subroot": F.col("digest"), "root": F.col("digest"), "proof": F.array().cast(PROOF)})
    return _unfolded(found)


def prove(docs: DataFrame, columns: Sequence[str], part: str, order: str, extra: dict[str, Column] | None = None) -> DataFrame:
    """Build the tree of all rows and prove each of them.

    Leaves are the `row_digest` of `columns`. Rows with the same value of `part` make
    a tree, ordered by `order`; null is a value, and comes first in both. Rows that
    repeat both are leaves of their own. Returns, per row of `docs`, `order`, leaf,
    subroot (of its part), root and proof: for each level up to the root, the digests
    left and right of the row's path in its run. `extra` are more columns to compute
    from `docs` and return under their names. No rows give no rows.
    """
    own = {order: F.col(order)} | (extra or {})
    leaves = docs.select(F.col(part).alias("part"), F.struct(*(c.alias(name) for name, c in own.items())).alias("own"), row_digest(*columns).alias("digest"))
    placed = with_global_index(checkpointed(leaves), [F.asc("part"), F.asc(f"own.{order}"), F.asc("digest")], "at")
    parts = placed.groupBy("part").agg(F.min("at").alias("first"), F.count("*").alias("size"))
    parts = with_global_index(parts, [F.asc("first")], "tree").withColumnRenamed("part", "its_part")
    nodes = join_dimension(placed, parts, F.col("part").eqNullSafe(F.col("its_part")))
    nodes = nodes.select("tree", (F.col("at") - F.col("first")).alias("place"), "size", "digest", "own")
    return _proved(nodes).select("own.*", F.col("digest").alias("leaf"), "subroot", "root", "proof")
