"""Each operator over the whole tables of a folder, as a report of digests.

Every function takes the session and the folder that holds the Parquet tables
and returns a lazy DataFrame.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwise.llm import best_fit, exact, language, lines, manifest, multiset, packing, passages, pieces, quality, resampling, simhash


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")


def _remainder(n: int) -> Column:
    """A fixed way to hold out documents: the CRC-32 of the doc_id's digits modulo n."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % n, F.lit(-1))


def substring_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Words per document that repeat an earlier 20-word passage, and a digest
    of the text without them."""
    docs = documents(spark, folder).select("doc_id", "text")
    cut = passages.drop_repeated_spans(docs, window=20)
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def simhash_near_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint of 3-word shingles per document, and the smallest
    document reachable over fingerprints at most 3 bits apart."""
    found = simhash.near_duplicates(documents(spark, folder), shingle_words=3, max_distance=3)
    digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return found.select("doc_id", digits.alias("fingerprint"), "component_id")


def multiset_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Additive paragraph fingerprint of every document and of its text after
    an edit, with how alike they and the next document are."""
    found = multiset.compare_with_edits(documents(spark, folder).select("doc_id", "text"))
    return found.select(
        "doc_id",
        "n_chars",
        "edited_sha256",
        multiset.digits(F.col("lanes")).alias("fingerprint"),
        multiset.digits(F.col("edited_lanes")).alias("edited_fingerprint"),
        "near_edited",
        "near_next",
    )


def exact_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, the copy that stays and how many there are."""
    found = exact.exact_duplicates(documents(spark, folder))
    return found.select("doc_id", "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256"))


def piece_round_trip(spark: SparkSession, folder: str, model: str | None = None) -> DataFrame:
    """Token count and digests of the SentencePiece ids of every document and
    of the text they decode to. `model` is the model's file; by default
    piece_bpe_32k.model in the folder that TOKENIZER_DIR names."""
    vocabulary = pieces.read_model(model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return pieces.round_trip(documents(spark, folder).select("doc_id", "text"), vocabulary).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def packed_sequences(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """All documents in sequences of at most 4,096 tokens. `tokenizer` is the
    tokenizer's file; by default word_bpe_49k.json in TOKENIZER_DIR."""
    found = packing.pack(documents(spark, folder), read_tokenizer(tokenizer), end_id=2)
    return found.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def read_tokenizer(path: str | None = None) -> str:
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


def language_id(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document; a quarter is held out of training."""
    docs = documents(spark, folder).withColumn("held_out", _remainder(4) == 2)
    model = language.fit(docs.where("NOT held_out"))
    return language.identify(docs.select("doc_id", "held_out", "text"), model).drop("text")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Likelihood of every document to be a good one; labels of a fifth are
    held out of training."""
    docs = documents(spark, folder).select("doc_id", (_remainder(5) == 0).alias("held_out"), "text")
    labels = spark.read.parquet(f"{folder.rstrip('/')}/labels.parquet").where(_remainder(5) != 0)
    return quality.score_quality(docs, labels).withColumn("predicted", F.when(F.col("score") >= 0.3, 1).otherwise(0))


def line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Lines per document that are like an earlier line of the corpus, and a
    digest of the text without them."""
    cut = lines.drop_similar_lines(documents(spark, folder).select("doc_id", "text"))
    return cut.select("doc_id", "n_lines", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def importance_resampling(spark: SparkSession, folder: str) -> DataFrame:
    """A tenth of the documents, drawn for their likeness to the benchmark's texts:
    the weight, score and rank of every document."""
    target = spark.read.parquet(f"{folder.rstrip('/')}/benchmark.parquet")
    found = resampling.resample(documents(spark, folder), target, percent=10, min_words=20, longest=1, buckets=10_000, seed=2024)
    return found.select("doc_id", "n_features", "weight", "score", "rank")


def best_fit_sequences(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """All documents in sequences of at most 2,048 tokens, whole where they fit.
    `tokenizer` is the tokenizer's file; by default byte_bpe_50k.json in TOKENIZER_DIR."""
    definition = read_tokenizer(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    found = best_fit.pack_whole(documents(spark, folder), definition, end_id=0, capacity=2048)
    return found.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")


def merkle_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """A proof for every document against the digest of the whole table, tried on
    texts of which a third are claimed to be in lower case throughout."""
    columns = ["doc_id", "source", "lang", "n_chars", "text"]
    lower_case = F.when(F.col("text").isNotNull(), exact.normalised())
    claimed = F.when(_remainder(3) == 0, manifest.row_digest(*columns[:-1], lower_case))
    proved = manifest.prove(documents(spark, folder), columns, part="lang", order="doc_id", extra={"claimed": claimed})
    folded = manifest.fold(F.coalesce("claimed", "leaf"), F.col("proof"))
    found = proved.withColumns({"proof_sha256": F.sha2(manifest.beside(F.col("proof")), 256), "folded_root": folded})
    return found.select("doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))
