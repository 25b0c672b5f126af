"""Quality scores of held-out documents, and plain sums as check of the word vectors."""

import random

import numpy as np
import pytest

from cartwise.llm import quality
from tests.llm.samples import documents, odd_texts, prose


def made(i):
    """Made-up text: every third document is shouted."""
    words = prose(i, 20 + i % 30, 200)
    return " ".join(w.upper() + "!!" for w in words) if i % 3 == 0 else " ".join(words)


def test_held_out_documents(spark):
    texts = odd_texts() | {i: made(i) for i in range(600)}
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(400)] + [(None, 1), (5, None), (5, 7)], "doc_id long, quality int")
    docs = documents(spark, texts).selectExpr("*", "'x' AS score", "1 AS pooled")
    found = {r.doc_id: r.score for r in quality.score_quality(docs, labels).collect()}
    assert found.keys() == texts.keys()
    assert all(0 <= s <= 1 for s in found.values())
    assert found[900] == found[901] == found[902]
    right = [(found[i] > 0.5) == (i % 3 > 0) for i in range(400, 600)]
    assert sum(right) > 190
    likely = np.mean([found[i] for i in range(400, 600)])
    assert abs(likely - 2 / 3) < 0.06


def test_odd_labels_and_no_rows(spark):
    docs = documents(spark, {1: "a b", 2: None})
    labels = spark.createDataFrame([(1, 1)], "doc_id long, quality int")
    assert len({r.score for r in quality.score_quality(docs, labels).collect()}) == 1
    assert quality.score_quality(docs, labels.where("false")).first().score == 0.5
    assert quality.score_quality(docs.where("false"), labels).count() == 0


@pytest.mark.parametrize("at_once", [3, quality.WORDS_AT_ONCE])
def test_word_vectors_are_sums_over_neighbours(spark, monkeypatch, at_once):
    monkeypatch.setattr(quality, "WORDS_AT_ONCE", at_once)
    rng = random.Random(8)
    texts = {i: " ".join(rng.choices("abcde", k=12)) for i in range(30)}
    dimension, sign = quality._signs()
    signs = np.zeros((quality.BUCKETS, quality.DIMENSIONS))
    for k in range(quality.SIGNS):
        np.add.at(signs, (np.arange(quality.BUCKETS), dimension[:, k]), sign[:, k])
    plain = np.zeros_like(signs)
    for words in map(str.split, texts.values()):
        for a, b in zip(words, words[1:], strict=False):
            plain[quality._bucket_of[a]] += signs[quality._bucket_of[b]]
            plain[quality._bucket_of[b]] += signs[quality._bucket_of[a]]
    plain /= np.maximum(np.linalg.norm(plain, axis=1, keepdims=True), 1e-9)
    assert np.allclose(quality.word_vectors(documents(spark, texts)), plain, atol=1e-6)


def test_temperature_makes_likelihoods_honest():
    rng = np.random.default_rng(1)
    inputs = rng.normal(size=(4000, quality.DIMENSIONS))
    chance = 1 / (1 + np.exp(-2 * inputs[:, 0]))
    good = (rng.random(4000) < chance).astype(float)
    model = quality.train(inputs[:3000], good[:3000], epochs=15)
    guess = quality.probability(inputs[3000:], model)
    for low in (0.0, 0.25, 0.5, 0.75):
        part = (guess >= low) & (guess < low + 0.25)
        assert abs(guess[part].mean() - good[3000:][part].mean()) < 0.12
