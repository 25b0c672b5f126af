"""Language identification: multinomial naive Bayes over hashed n-grams.

A text is its letters in lower case, with one space for all that lies between
words. Every run of one to three of these characters is an n-gram and falls into
one of a fixed number of buckets, so the model is a small matrix whatever the
languages and alphabets are.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwise.llm.memory import give_back, tidy

LONGEST_GRAM = 3
BUCKET_BITS = 16
BUCKETS = 1 << BUCKET_BITS
BLOCK_CHARACTERS = 1 << 16
TEXTS_AT_ONCE = 256
# About so many labelled texts are used to fit a model; more don't make it better.
FIT_ROWS = 20_000
UNKNOWN = "und"
BETWEEN_WORDS = re.compile(r"[\W\d_]+")


class LanguageModel(NamedTuple):
    """Log probability of every bucket (rows) and prior, by language (columns)."""

    languages: list[str]
    grams: np.ndarray
    priors: np.ndarray


def _blocks(texts: Sequence[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The n-grams of the texts as (number of the text, bucket), in blocks that
    bound the memory. A later block of a text starts with the last characters of the
    one before, for the n-grams that cross the border."""
    held, size, before = [], 0, LONGEST_GRAM - 1
    for row, text in enumerate(texts):
        letters = BETWEEN_WORDS.sub(" ", (text or "").lower())
        # Signs such as ½ are numbers, but no digits.
        if not any(map(str.isalpha, letters)):
            continue
        for at in range(0, len(letters), BLOCK_CHARACTERS):
            repeated = min(at, before)
            held.append((row, letters[at - repeated : at + BLOCK_CHARACTERS], repeated))
            size += len(held[-1][1])
            if size >= BLOCK_CHARACTERS:
                yield _grams(held)
                held, size = [], 0
    if held:
        yield _grams(held)


def _grams(pieces: list[tuple[int, str, int]]) -> tuple[np.ndarray, np.ndarray]:
    """The n-grams of pieces (number of the text, characters, how many of these the
    piece before had) that end in new characters."""
    codes = np.frombuffer("".join(text for _, text, _ in pieces).encode("utf-32-le", "surrogatepass"), np.uint32)
    sizes = np.array([len(text) for _, text, _ in pieces])
    piece, is_new = np.repeat(np.arange(len(pieces)), sizes), np.ones(len(codes), bool)
    for start, (_, _, repeated) in zip(np.cumsum(sizes) - sizes, pieces, strict=True):
        is_new[start : start + repeated] = False
    rows, buckets, mixed = [], [], np.zeros(len(codes), np.uint32)
    for n in range(min(LONGEST_GRAM, len(codes))):
        last = len(codes) - n
        mixed = (mixed[:last] + codes[n:]) * np.uint32(0x9E3779B1)
        mixed ^= mixed >> np.uint32(15)
        inside = (piece[:last] == piece[n:]) & is_new[n:]
        rows.append(piece[:last][inside])
        buckets.append((mixed * np.uint32(0x85EBCA6B) >> np.uint32(32 - BUCKET_BITS))[inside])
    number = np.array([row for row, _, _ in pieces])
    return number[np.concatenate(rows)], np.concatenate(buckets).astype(np.int64)


def fit(labelled: DataFrame, fit_rows: int = FIT_ROWS) -> LanguageModel:
    """Learn from the columns text and lang of about `fit_rows` random rows with
    both (all rows if there are fewer). Only sums by language and bucket reach
    the driver. Without such rows the model knows no language."""
    labelled = labelled.select("text", F.col("lang").cast("string").alias("lang")).where("text IS NOT NULL AND lang IS NOT NULL")
    known = labelled.count()
    if known > fit_rows:
        labelled = labelled.sample(fit_rows / known, seed=1)

    @tidy
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        languages: dict[str, int] = {}
        counts = np.zeros(0, np.int64)
        for batch in (batch.slice(at, TEXTS_AT_ONCE) for batch in batches for at in range(0, batch.num_rows, TEXTS_AT_ONCE)):
            numbers = np.array([languages.setdefault(lang, len(languages)) for lang in batch["lang"].to_pylist()], np.int64)
            counts = np.pad(counts, (0, len(languages) * (BUCKETS + 1) - len(counts)))
            np.add.at(counts, numbers * (BUCKETS + 1) + BUCKETS, 1)
            for rows, buckets in _blocks(batch["text"].to_pylist()):
                counts += np.bincount(numbers[rows] * (BUCKETS + 1) + buckets, minlength=len(counts))
        seen = np.flatnonzero(counts)
        names = pa.array(list(languages), pa.string()).take(pa.array(seen // (BUCKETS + 1)))
        yield pa.RecordBatch.from_arrays([names, pa.array(seen % (BUCKETS + 1)), pa.array(counts[seen])], ["lang", "bucket", "n"])

    sums = labelled.mapInArrow(count, "lang string, bucket long, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(sums["lang"].unique())
    counts = np.zeros((BUCKETS + 1, len(languages)))
    counts[sums["bucket"], np.searchsorted(languages, sums["lang"])] = sums["n"]
    rows, grams = counts[BUCKETS], counts[:BUCKETS] + 0.5
    return LanguageModel(languages, np.log(grams / grams.sum(axis=0)).astype(np.float32), np.log(rows / max(rows.sum(), 1)))


def score(texts: Sequence[str | None], model: LanguageModel) -> tuple[list[str], np.ndarray]:
    """The likeliest language of each text and its posterior probability."""
    total, grams = np.zeros((len(texts), len(model.languages))), np.zeros(len(texts))
    for rows, buckets in _blocks(texts):
        grams += np.bincount(rows, minlength=len(texts))
        weights = model.grams[buckets]
        for k in range(len(model.languages)):
            total[:, k] += np.bincount(rows, weights[:, k], len(texts))
    if not model.languages:
        return [UNKNOWN] * len(texts), grams * 0
    total += model.priors
    likelihood = np.exp(total - total.max(axis=1, keepdims=True))
    best = [model.languages[k] if n else UNKNOWN for k, n in zip(total.argmax(axis=1), grams, strict=True)]
    return best, np.where(grams > 0, 1 / likelihood.sum(axis=1), 0.0)


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """`docs` with lang_pred and score (0 to 1), in place of columns of those
    names. Texts that are null or have no letter get 'und' and 0, as all texts do
    if the model knows no language. Only the text is looked at."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        found = [score(texts.iloc[at : at + TEXTS_AT_ONCE].tolist(), shared.value) for at in range(0, len(texts), TEXTS_AT_ONCE)]
        give_back()
        return pd.DataFrame({"lang_pred": [x for best, _ in found for x in best], "score": np.concatenate([[], *(s for _, s in found)])})

    # Else a filter on the new columns would predict every language a second time, in a worker of its own.
    once = predict.asNondeterministic()
    found = docs.withColumn("_language", once(F.col("text").cast("string")))
    return found.withColumns({name: F.col(f"_language.{name}") for name in ("lang_pred", "score")}).drop("_language")
