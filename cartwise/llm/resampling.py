"""Draw the documents that read most like a target collection.

Every run of one to a few words is a feature and falls into a bucket by its
CRC-32. How much more often the target uses a bucket than the corpus is the
bucket's gain; a document's weight is the mean gain of its features. Documents are
drawn without replacement with a chance that grows with their weight, by adding
random noise to each weight and keeping the highest sums.

The CRC-32 is linear in the bytes: what a byte adds depends on nothing but its value
and its distance from the end. Both are looked up for all words of a block at once
and combined by XOR.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwise.functions.ranking import with_global_index
from cartwise.llm.words import word_blocks
from cartwise.sources.sinks import checkpointed

BUCKETS = 10_000
# Longer features are hashed in blocks of this many bytes.
SPAN_BYTES = 32
# Features are hashed together until their texts are this long.
GROUP_BYTES = 1 << 18
# A-Z in lower case, and a space for every ASCII character that is no letter or digit.
PLAIN = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower())

_zeros = [bytes(n) for n in range(SPAN_BYTES + 1)]
# The CRC-32 of so many zero bytes.
LENGTHS = np.array([zlib.crc32(z) for z in _zeros], np.uint32)
# What a byte adds, by its distance from the end and its value.
PLACES = np.array([[zlib.crc32(bytes([b]) + z) for b in range(256)] for z in _zeros[:-1]], np.uint32) ^ LENGTHS[1:, None]
# What each byte of a CRC-32 turns into when another block follows.
FOLLOWED = np.array([[zlib.crc32(_zeros[-1], b << 8 * k) for b in range(256)] for k in range(4)], np.uint32) ^ LENGTHS[-1]


def crc32_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The CRC-32 of every data[start:end]. Spans may overlap; none is empty."""
    blocks = -(-(ends - starts) // SPAN_BYTES)
    first = np.cumsum(blocks) - blocks
    left = np.repeat(first + blocks - 1, blocks) - np.arange(blocks.sum())
    until = np.repeat(ends, blocks) - left * SPAN_BYTES
    since = np.maximum(np.repeat(starts, blocks), until - SPAN_BYTES)
    sizes = until - since
    at = np.cumsum(sizes) - sizes
    index = np.arange(sizes.sum()) + np.repeat(since - at, sizes)
    distance = np.repeat(until - 1, sizes) - index
    crcs = np.bitwise_xor.reduceat(PLACES.ravel()[distance * 256 + data[index]], at) ^ LENGTHS[sizes]
    whole, long, step = crcs[first], np.flatnonzero(blocks > 1), 1
    while len(long):
        joined = crcs[first[long] + step]
        for k in range(4):
            joined ^= FOLLOWED[k][whole[long] >> np.uint32(8 * k) & np.uint32(255)]
        whole[long] = joined
        step += 1
        long = long[blocks[long] > step]
    return whole


def _groups(texts: Sequence[bytes | None], longest: int) -> Iterator[tuple[list[bytes], list[tuple[int, int, int]]]]:
    """Words of many texts at once, and for each stretch of one text its number,
    how many words it repeats from the stretch before, and how many it has."""
    words: list[bytes] = []
    stretches, size = [], 0
    for number, text in enumerate(texts):
        before: list[bytes] = []
        for found in word_blocks((text or b"").translate(PLAIN), GROUP_BYTES):
            own = before + found
            words += own
            stretches.append((number, len(before), len(own)))
            before = own[len(own) - longest + 1 :] if longest > 1 else []
            size += sum(map(len, found))
            if size >= GROUP_BYTES:
                yield words, stretches
                words, stretches, size = [], [], 0
    if words:
        yield words, stretches


def features(texts: Sequence[bytes | None], longest: int = 1, buckets: int = BUCKETS) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """The features of UTF-8 texts as (number of the text, words in it, bucket)."""
    for words, stretches in _groups(texts, longest):
        data = np.frombuffer(b" ".join(words), np.uint8)
        ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
        starts = np.concatenate([[0], ends[:-1] + 1])
        numbers, repeated, sizes = np.array(stretches).T
        stretch = np.repeat(np.arange(len(stretches)), sizes)
        is_new = np.arange(len(words)) - np.repeat(np.cumsum(sizes) - sizes, sizes) >= repeated[stretch]
        for n in range(1, min(longest, len(words)) + 1):
            last = np.flatnonzero(is_new[n - 1 :] & (stretch[n - 1 :] == stretch[: len(words) - n + 1])) + n - 1
            if len(last):
                found = crc32_spans(data, starts[last - n + 1], ends[last]) % np.uint32(buckets)
                yield numbers[stretch[last]], np.full(len(last), n), found.astype(np.int64)


def bucket_counts(docs: DataFrame, longest: int = 1, buckets: int = BUCKETS) -> np.ndarray:
    """How many features of all texts fall into each bucket. Only one number per
    bucket reaches the driver."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(buckets, np.int64)
        for batch in batches:
            for _, _, found in features(batch["text"].to_pylist(), longest, buckets):
                counts += np.bincount(found, minlength=buckets)
        seen = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(counts[seen])], ["bucket", "n"])

    texts = docs.select(F.col("text").cast("binary").alias("text"))
    sums = texts.mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toPandas()
    return np.bincount(sums["bucket"].astype(int), sums["n"].astype(float), buckets).astype(np.int64)


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of a bucket's share in the target to its share
    in the corpus, each count raised by one."""
    whole, wanted = float(corpus.sum() + len(corpus)), float(target.sum() + len(target))
    pairs = zip(target.tolist(), corpus.tolist(), strict=True)
    return np.array([math.floor(1000 * math.log((t + 1.0) * whole / ((s + 1.0) * wanted))) for t, s in pairs], np.int64)


def weigh(docs: DataFrame, gain: np.ndarray, longest: int = 1) -> DataFrame:
    """Per row of `docs`: doc_id, n_words, n_features and weight, the mean gain of
    its features rounded down (0 without any)."""
    shared = docs.sparkSession.sparkContext.broadcast(gain)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size = batch.num_rows
            n_words, n_features, total = np.zeros(size, np.int64), np.zeros(size, np.int64), np.zeros(size)
            for numbers, lengths, found in features(batch["text"].to_pylist(), longest, len(shared.value)):
                n_words += np.bincount(numbers[lengths == 1], minlength=size)
                n_features += np.bincount(numbers, minlength=size)
                total += np.bincount(numbers, shared.value[found], size)
            columns = [batch["doc_id"], *map(pa.array, (n_words, n_features, total.astype(np.int64) // np.maximum(n_features, 1)))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "n_features", "weight"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    return rows.mapInArrow(run, "doc_id long, n_words long, n_features long, weight long")


def noise(seed: int) -> Column:
    """Random thousandths for each doc_id, distributed so that the highest sums of
    weight and noise are a draw without replacement. Null counts as no digits."""
    digits = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    uniform = (F.conv(F.substring(F.sha2(digits, 256), 1, 8), 16, 10).cast("double") + 0.5) / float(1 << 32)
    return F.floor(-1000 * F.log(-F.log(uniform)))


def resample(docs: DataFrame, target: DataFrame, percent: int = 10, min_words: int = 20, longest: int = 1, buckets: int = BUCKETS, seed: int = 2024) -> DataFrame:
    """Draw `percent` percent of the documents with at least `min_words` words.

    `docs` has doc_id and text, `target` has text; other columns are ignored. A word
    is a run of letters, digits and non-ASCII characters, without regard to the case
    of A-Z, and a feature a run of up to `longest` words of one text. One row per row
    of `docs`: doc_id, n_words, n_features, weight, score (weight and noise) and rank,
    from 1 for the highest score and null if not drawn. Ties go to the smaller
    doc_id; null comes last. Null and empty texts have no words. An empty target
    still gives a draw, mostly of documents with rare words.
    """
    gain = gains(bucket_counts(docs, longest, buckets), bucket_counts(target, longest, buckets))
    scored = checkpointed(weigh(docs, gain, longest).withColumn("score", F.col("weight") + noise(seed)))
    eligible = F.col("n_words") >= min_words
    drawn = scored.where(eligible).count() * percent // 100
    ranked = with_global_index(scored.where(eligible), [F.desc("score"), F.asc_nulls_last("doc_id")], "rank")
    ranked = ranked.withColumn("rank", F.when(F.col("rank") < drawn, F.col("rank") + 1))
    return ranked.unionByName(scored.where(~eligible).withColumn("rank", F.lit(None).cast("long")))
