"""Exact deduplication with streaming state.

Documents arrive as a stream of digests. Spark's state store, on disk in
RocksDB and without expiry, keeps for every digest the document that stays,
where its content lies and how many documents had it. A store can be fed for
as long as documents arrive; each run takes up what has landed since.

Equal digests are only a hit. The texts behind every hit are then compared in
full, and a group whose texts differ is divided by text.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwise.sources.sinks import run_folder
from cartwise.streaming.feed import FILES_PER_BATCH, prefer_rocksdb_state, read_latest, run_to_end, start_keyed

ARRIVAL = "doc_id long, digest string, locator string"


def normalised(text: str = "text") -> Column:
    """The text with A-Z in lower case and all else as it is; '' for null."""
    text = F.coalesce(text, F.lit(""))
    ascii_only = F.octet_length(text) == F.length(text)
    return F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def sha256(text: Column) -> Column:
    return F.sha2(text, 256)


def exact_duplicates(docs: DataFrame, store: str | None = None, digest=sha256) -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept, digest, locator.

    Texts are equal when they are the same after lower-casing A-Z; null counts
    as empty. Of equal texts the row with the largest doc_id stays, and
    `locator` is the file it was read from. A null doc_id stays only among
    null ones. Rows that repeat the doc_id that stays are all marked kept.

    `store` is a folder that holds the state. Given the folder of an earlier
    call, its documents count too and get rows as well. Without one the call
    starts afresh.
    """
    spark = docs.sparkSession
    store = (store or run_folder(spark, "exact_dedup")).rstrip("/")
    located = docs.select(F.col("doc_id").cast("long"), normalised().alias("text"), F.input_file_name().alias("locator"))
    located.select("doc_id", digest(F.col("text")).alias("digest"), "locator").write.mode("append").parquet(f"{store}/arrivals")

    prefer_rocksdb_state(spark)
    arrivals = spark.readStream.schema(ARRIVAL).option("maxFilesPerTrigger", FILES_PER_BATCH).parquet(f"{store}/arrivals")
    groups = arrivals.groupBy("digest").agg(F.max(F.struct("doc_id", "locator")).alias("stays"), F.count("*").alias("group_size"))
    run_to_end(start_keyed(groups, f"{store}/groups", f"{store}/_checkpoint"))

    state = read_latest(spark, f"{store}/groups", ["digest"], "digest string, stays struct<doc_id:long,locator:string>, group_size long")
    rows = spark.read.schema(ARRIVAL).parquet(f"{store}/arrivals").drop("locator").join(state, "digest")
    rows = rows.select("doc_id", "digest", F.col("stays.doc_id").alias("keep_id"), F.col("stays.locator").alias("locator"), "group_size")
    rows = _divided(rows, located.withColumn("digest", digest(F.col("text"))), state)
    return rows.select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "digest", "locator")


def _divided(rows: DataFrame, texts: DataFrame, state: DataFrame) -> DataFrame:
    """`rows`, with every group divided that holds more than one text.

    Copies are reduced to one text per task before they are sent to be
    compared, so a large group of copies is no burden."""
    hits = texts.join(state.where("group_size > 1").select("digest", F.col("stays.doc_id").alias("met")), "digest")
    distinct = hits.groupBy("met", "digest", "text").agg(F.max(F.struct("doc_id", "locator")).alias("own"), F.count("*").alias("own_size"))
    mixed = distinct.groupBy("digest").agg(F.count("*").alias("texts")).where("texts > 1").select("digest")
    if mixed.isEmpty():
        return rows
    parts = distinct.join(mixed, "digest").select("digest", "text", "own", "own_size")
    parts = texts.join(parts, ["digest", "text"]).select("doc_id", "digest", "own", "own_size").distinct()
    return (
        rows.join(parts.withColumnRenamed("doc_id", "_id"), (F.col("_id").eqNullSafe(F.col("doc_id"))) & (parts["digest"] == rows["digest"]), "left")
        .select(
            "doc_id",
            rows["digest"],
            F.when(F.col("own").isNull(), F.col("keep_id")).otherwise(F.col("own.doc_id")).alias("keep_id"),
            F.coalesce("own.locator", "locator").alias("locator"),
            F.coalesce("own_size", "group_size").alias("group_size"),
        )
    )
