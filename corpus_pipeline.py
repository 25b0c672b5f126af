"""From raw documents to packed training sequences.

Each stage takes (spark, docs, sf_dir), works on all documents that the one
before it kept, and returns a table that is written before the next one reads it.
sf_dir is the folder of the input tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwise.llm import exact, language, packing, passages, queries, simhash
from cartwise.sources.sinks import materialize_table, run_folder


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a language: those that are null or have no letter.
    A missing lang is filled in."""
    found = language.identify(docs, language.fit(docs)).where(F.col("lang_pred") != language.UNKNOWN)
    return found.withColumn("lang", F.coalesce("lang", "lang_pred")).select(docs.columns)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document, and one row, of each text, ignoring the case of A-Z."""
    gone = exact.exact_duplicates(docs).where("NOT kept").select(F.col("doc_id").alias("_doc_id"), F.col("digest").alias("_gone")).distinct()
    marked = docs.withColumn("_digest", exact.sha256(exact.normalised()))
    is_gone = F.col("doc_id").eqNullSafe(F.col("_doc_id")) & (F.col("_digest") == F.col("_gone"))
    return marked.join(gone, is_gone, "left_anti").dropDuplicates(["doc_id", "_digest"]).select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest doc_id of each group of near copies:
    fingerprints of 3-word shingles at most 3 bits apart."""
    found = simhash.near_duplicates(docs, shingle_words=3, max_distance=3)
    return docs.join(found.where("doc_id <> component_id").select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of 20 words or more that stand in an earlier document, and
    drop documents of which nothing is left. Texts without any stay as they are."""
    cut = passages.drop_repeated_spans(docs, window=20).where("n_removed < n_words")
    cut = cut.withColumn("text", F.when(F.col("n_removed") > 0, F.col("kept_text")).otherwise(F.col("text")))
    return cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids in sequences of at most 4,096."""
    return packing.pack(docs, queries.read_tokenizer(), end_id=2)


STAGES = [
    ("language_id", identify_language),
    ("exact_dedup", drop_exact_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("substring_dedup", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents under `sf_dir`."""
    docs, root = queries.documents(spark, sf_dir), run_folder(spark, "corpus_pipeline")
    for name, stage in STAGES:
        docs = materialize_table(stage(spark, docs, sf_dir), f"{root}/{name}")
    return docs
