"""Fixity audit of WARC archives: find what differs between two replicas.

Every record is hashed once, where it lies. Records are gathered in order into
ranges of offsets, ranges into wider ranges and so on up to one root for each
archive, every node being the hash of its children. Two replicas are compared at
the roots, and then only below nodes that differ, down to the damaged records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartwise.sources.sinks import materialize_table, run_folder

# Records end with two line ends, and the next one starts with its version. Reading
# cuts at both, so all records but an archive's first come without VERSION.
VERSION = "WARC/1."
BETWEEN_RECORDS = "\r\n\r\n" + VERSION
RANGE_BYTES = 1 << 16
FANOUT = 16
NODE = ["archive", "position"]


def record_digests(spark: SparkSession, folder: str, name: str = r"[^/]+$") -> DataFrame:
    """Columns archive, position (where it starts, in bytes, uncompressed), length
    (without the line ends after it) and hash of every record in the WARC files under
    `folder`. A task holds one record at a time.

    `name` is the part of a file's path that both replicas share. Large
    uncompressed files are read in blocks by many tasks. A payload that contains
    the start of another record counts as two records.
    """
    content = F.col("value").cast("binary")
    rows = spark.read.text(folder, lineSep=BETWEEN_RECORDS, recursiveFileLookup=True).select(
        F.regexp_extract("_metadata.file_path", name, 0).alias("archive"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("number"),
        F.octet_length(content).cast("long").alias("length"),
        F.sha2(content, 256).alias("hash"),
    )
    rows = materialize_table(rows, run_folder(spark, "record_digests"))
    rows = rows.withColumn("step", F.col("length") + len(BETWEEN_RECORDS))
    blocks = rows.groupBy("archive", "block").agg(F.sum("step").alias("step"))
    blocks = blocks.select("archive", "block", _before("step", ["archive"], "block").alias("start"))
    inside = rows.withColumn("position", _before("step", ["archive", "block"], "number"))
    placed = inside.join(blocks, ["archive", "block"]).withColumn("position", F.col("start") + F.col("position"))
    cut_off = F.when(F.col("position") > 0, len(VERSION)).otherwise(0)
    return placed.select("archive", (F.col("position") - cut_off).alias("position"), (F.col("length") + cut_off).alias("length"), "hash")


def _before(column: str, keys: list[str], order: str) -> Column:
    """The sum of `column` over the rows before this one."""
    rows = Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    return F.coalesce(F.sum(column).over(rows), F.lit(0))


def build_tree(records: DataFrame) -> list[DataFrame]:
    """The levels of the tree over `records`: first the records, last one root
    for each archive. Every level is a table of archive, position and hash."""
    levels, width = [records.select(*NODE, "hash")], RANGE_BYTES
    while len(levels) == 1 or not levels[-1].where("position > 0").isEmpty():
        children = F.array_sort(F.collect_list(F.struct("position", "hash")))
        parents = levels[-1].groupBy("archive", F.floor(F.col("position") / width).alias("position"))
        level = parents.agg(F.sha2(F.to_json(children.alias("children")), 256).alias("hash"))
        levels.append(materialize_table(level, run_folder(records.sparkSession, "fixity_tree")))
        width = FANOUT
    return levels


def _differing(left: DataFrame, right: DataFrame) -> DataFrame:
    both = left.withColumnRenamed("hash", "hash_a").join(right.withColumnRenamed("hash", "hash_b"), NODE, "full_outer")
    return both.where("NOT hash_a <=> hash_b")


def audit(left: DataFrame, right: DataFrame) -> DataFrame:
    """Where two replicas differ, as archive, position, hash_a and hash_b.

    Both have the columns archive, position (offset) and hash, one row for each
    record. A hash is null where that replica has no record at this offset. Equal
    replicas, empty ones included, give no rows.
    """
    trees = [build_tree(records) for records in (left, right)]
    height = max(map(len, trees))
    for tree in trees:
        tree += [tree[-1]] * (height - len(tree))
    found = _differing(trees[0][-1], trees[1][-1])
    for level in range(height - 2, -1, -1):
        width = RANGE_BYTES if level == 0 else FANOUT
        parents = found.select("archive", F.col("position").alias("parent"))
        below = [tree[level].withColumn("parent", F.floor(F.col("position") / width)).join(parents, ["archive", "parent"], "left_semi").drop("parent") for tree in trees]
        found = _differing(*below)
    return found
