"""Document quality from word vectors and a small neural network.

Random indexing gives every word a vector without a vocabulary or a matrix of
all words: each word has a few fixed random signs, and a word's vector is the
sum of the signs of its neighbours over the whole corpus. A document is the mean
of its words' vectors, and a network with one hidden layer tells from it how
likely the document is a good one. A temperature, set on rows that training did
not see, makes that likelihood honest.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from itertools import islice
from operator import itemgetter
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwise.sources.sinks import materialize_table, run_folder

WORD = re.compile(r"[^\W\d_]+|\d+|[^\w\s]+|_+")
BUCKETS = 1 << 15
DIMENSIONS = 32
SIGNS = 4
HIDDEN = 32
WORDS_AT_ONCE = 1 << 18
REMEMBERED = 1 << 18
# At most about so many labelled documents train the network.
FIT_ROWS = 50_000
VECTOR = [f"v{i}" for i in range(DIMENSIONS)]


class QualityModel(NamedTuple):
    """Scaling of the inputs, both layers and the temperature."""

    mean: np.ndarray
    scale: np.ndarray
    first: np.ndarray
    second: np.ndarray
    temperature: float


def _signs() -> tuple[np.ndarray, np.ndarray]:
    """For every bucket, SIGNS dimensions and +1 or -1 for each."""
    rng = np.random.Generator(np.random.PCG64(7))
    return rng.integers(0, DIMENSIONS, (BUCKETS, SIGNS)), rng.choice([-1.0, 1.0], (BUCKETS, SIGNS))


class _Buckets(dict):
    """The bucket of each word as it is written; a bounded number is remembered."""

    def __missing__(self, word: str) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        bucket = self[word] = crc32(word.encode("utf-8", "surrogatepass")) % BUCKETS
        return bucket


_bucket_of = _Buckets()


def _words(texts: Sequence[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(number of the text, bucket) of all words, in blocks of bounded size."""
    rows, buckets, size = [], [], 0
    for row, text in enumerate(texts):
        words = map(itemgetter(0), WORD.finditer(text or ""))
        while own := list(map(_bucket_of.__getitem__, islice(words, WORDS_AT_ONCE))):
            rows.append(np.full(len(own), row))
            buckets.append(np.array(own))
            size += len(own)
            if size >= WORDS_AT_ONCE:
                yield np.concatenate(rows), np.concatenate(buckets)
                rows, buckets, size = [], [], 0
    if rows:
        yield np.concatenate(rows), np.concatenate(buckets)


def word_vectors(docs: DataFrame) -> np.ndarray:
    """Unit vectors by bucket, from the neighbours of every word of `docs`.
    Spark adds up the tasks' sums; the driver gets one row per bucket."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (dimension, sign), sums = _signs(), np.zeros(BUCKETS * DIMENSIONS)
        for batch in batches:
            last = np.zeros((2, 0), np.int64)
            for block in _words(batch["text"].to_pylist()):
                # The word before a block is a neighbour of its first one.
                rows, buckets = np.concatenate([last, block], axis=1)
                last = np.array([rows[-1:], buckets[-1:]])
                near = rows[1:] == rows[:-1]
                left, right = buckets[:-1][near], buckets[1:][near]
                for word, other in ((left, right), (right, left)):
                    for k in range(SIGNS):
                        sums += np.bincount(word * DIMENSIONS + dimension[other, k], sign[other, k], len(sums))
        sums = sums.reshape(BUCKETS, DIMENSIONS).astype(np.int64)
        seen = np.flatnonzero(sums.any(axis=1))
        yield pa.RecordBatch.from_arrays([pa.array(seen), *map(pa.array, sums[seen].T)], ["bucket", *VECTOR])

    schema = ", ".join(f"{name} long" for name in ["bucket", *VECTOR])
    sums = docs.select("text").mapInArrow(run, schema).groupBy("bucket").agg(*(F.sum(v).alias(v) for v in VECTOR)).toPandas()
    vectors = np.zeros((BUCKETS, DIMENSIONS), np.float32)
    vectors[sums["bucket"]] = sums[VECTOR]
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


def pool(texts: Sequence[str | None], vectors: np.ndarray) -> np.ndarray:
    """The mean vector of each text's words; zeros without words."""
    total, n = np.zeros((len(texts), DIMENSIONS)), np.zeros(len(texts))
    for rows, buckets in _words(texts):
        texts_here, first = np.unique(rows, return_index=True)
        total[texts_here] += np.add.reduceat(vectors[buckets], first, axis=0)
        n += np.bincount(rows, minlength=len(texts))
    return total / np.maximum(n, 1)[:, None]


def pooled(docs: DataFrame, vectors: np.ndarray) -> DataFrame:
    """`docs` with the column pooled (array<float>) in place of its text."""
    shared = docs.sparkSession.sparkContext.broadcast(vectors)

    @F.pandas_udf("array<float>")
    def run(texts: pd.Series) -> pd.Series:
        found = [pool(texts.iloc[at : at + 256].tolist(), shared.value) for at in range(0, len(texts), 256)]
        return pd.Series([row.astype(np.float32) for part in found for row in part])

    return docs.withColumn("pooled", run(F.col("text").cast("string"))).drop("text")


def _forward(inputs: np.ndarray, model: QualityModel) -> tuple[np.ndarray, np.ndarray]:
    """Values of the hidden layer and the log odds."""
    hidden = np.tanh(_with_one((inputs - model.mean) / model.scale) @ model.first)
    return hidden, _with_one(hidden) @ model.second


def _with_one(values: np.ndarray) -> np.ndarray:
    return np.hstack([values, np.ones((len(values), 1))])


def probability(inputs: np.ndarray, model: QualityModel) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(_forward(inputs, model)[1] / model.temperature, -30, 30)))


def train(inputs: np.ndarray, good: np.ndarray, epochs: int = 60) -> QualityModel:
    """Fit the network with Adam on four fifths of the rows and the temperature
    on the rest. If all labels agree, or there are none, every input scores the same."""
    rng = np.random.Generator(np.random.PCG64(3))
    scale = np.maximum(inputs.std(axis=0), 1e-6) if len(inputs) else np.ones(DIMENSIONS)
    mean = inputs.mean(axis=0) if len(inputs) else np.zeros(DIMENSIONS)
    layers = [rng.normal(0, DIMENSIONS**-0.5, (DIMENSIONS + 1, HIDDEN)), np.zeros(HIDDEN + 1)]
    if len(inputs) < 10 or good.min() == good.max():
        share = good.mean() if len(good) else 0.5
        layers[1][-1] = np.log((share + 0.01) / (1.01 - share))
        return QualityModel(mean, scale, *layers, 1.0)
    order = rng.permutation(len(inputs))
    held, order = order[: len(order) // 5], order[len(order) // 5 :]
    moments, step = [[np.zeros_like(w), np.zeros_like(w)] for w in layers], 0
    for _ in range(epochs):
        rng.shuffle(order)
        for at in range(0, len(order), 128):
            batch, step = order[at : at + 128], step + 1
            model = QualityModel(mean, scale, *layers, 1.0)
            hidden, _ = _forward(inputs[batch], model)
            error = (probability(inputs[batch], model) - good[batch]) / len(batch)
            back = np.outer(error, layers[1][:-1]) * (1 - hidden**2)
            slopes = [_with_one((inputs[batch] - mean) / scale).T @ back, _with_one(hidden).T @ error]
            for w, slope, (m, v) in zip(layers, slopes, moments, strict=True):
                m += 0.1 * (slope + 1e-4 * w - m)
                v += 0.001 * (slope**2 - v)
                w -= 0.003 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    candidates = [QualityModel(mean, scale, *layers, t) for t in np.geomspace(0.25, 8, 41)]
    return min(candidates, key=lambda model: _loss(probability(inputs[held], model), good[held]))


def _loss(guess: np.ndarray, good: np.ndarray) -> float:
    return -np.log(np.where(good > 0, guess, 1 - guess) + 1e-12).mean()


def fit(features: DataFrame, labels: DataFrame, fit_rows: int = FIT_ROWS) -> QualityModel:
    """Train on the documents of `features` (doc_id, pooled) that `labels`
    (doc_id, quality) marks 0 or 1, or on about `fit_rows` random ones of them."""
    labels = labels.where("doc_id IS NOT NULL AND quality IN (0, 1)").groupBy("doc_id").agg(F.max("quality").alias("quality"))
    known = labels.count()
    if known > fit_rows:
        labels = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < int((1 << 30) * fit_rows / known))
    rows = features.join(labels, "doc_id").orderBy("doc_id").select("pooled", "quality").toPandas()
    inputs = np.stack(rows["pooled"].tolist()).astype(float) if len(rows) else np.zeros((0, DIMENSIONS))
    return train(inputs, rows["quality"].to_numpy(float))


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """`docs` without its text and with score, the likelihood (0 to 1) that a
    document is good by what `labels` teaches.

    Word vectors come from all of `docs`. Only the text is looked at; null and
    empty texts have no words and all get the same score. Columns named pooled
    or score are replaced.
    """
    spark = docs.sparkSession
    features = materialize_table(pooled(docs.drop("score"), word_vectors(docs)), run_folder(spark, "quality"))
    shared = spark.sparkContext.broadcast(fit(features, labels))

    @F.pandas_udf("double")
    def run(inputs: pd.Series) -> pd.Series:
        return pd.Series(probability(np.stack(inputs.tolist()), shared.value) if len(inputs) else [], dtype=float)

    return features.withColumn("score", run("pooled")).drop("pooled")
