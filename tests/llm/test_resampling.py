"""A plain walk over all words as check of the drawn documents."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from cartwise.llm import resampling
from cartwise.llm.resampling import crc32_spans, features, resample
from tests.llm.samples import documents, joined, odd_texts, prose

WORD = re.compile(rb"[0-9a-z\x80-\xff]+")


def test_checksums_of_spans():
    rng = np.random.default_rng(1)
    data = rng.integers(0, 256, 5000, np.uint8)
    starts = rng.integers(0, 4900, 400)
    ends = starts + np.append(rng.integers(1, 100, 398), [32, 64])
    starts, ends = np.append(starts, 0), np.append(ends, 5000)
    expected = [zlib.crc32(data[a:b].tobytes()) for a, b in zip(starts, ends, strict=True)]
    assert crc32_spans(data, starts, ends).tolist() == expected


def runs(text, longest):
    words = WORD.findall(re.sub(rb"[A-Z]", lambda m: m[0].lower(), (text or "").encode()))
    return [b" ".join(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]


@pytest.mark.parametrize("longest", [1, 2, 4])
@pytest.mark.parametrize("group_bytes", [50, 1 << 18])
def test_features_of_whole_texts(longest, group_bytes, monkeypatch):
    monkeypatch.setattr(resampling, "GROUP_BYTES", group_bytes)
    texts = [None, "", "..", "one", "x" * 300 + " É-é İ", *(joined(prose(i, 3 * i), i) for i in range(40))]
    found = [Counter() for _ in texts]
    for numbers, _, buckets in features([t and t.encode() for t in texts], longest, 1 << 30):
        for number, bucket in zip(numbers.tolist(), buckets.tolist(), strict=True):
            found[number][bucket] += 1
    assert found == [Counter(zlib.crc32(run) % (1 << 30) for run in runs(t, longest)) for t in texts]


@pytest.mark.parametrize(("longest", "buckets"), [(1, 10_000), (2, 97)])
def test_draw_equals_a_plain_one(spark, longest, buckets):
    texts = odd_texts() | {i: joined(prose(i, i), i) for i in range(120)}
    wanted = [joined(prose(i, 60, 30), i) for i in range(20)]
    own = {i: [zlib.crc32(run) % buckets for run in runs(t, longest)] for i, t in texts.items()}
    corpus, target = Counter(b for v in own.values() for b in v), Counter(zlib.crc32(run) % buckets for t in wanted for run in runs(t, longest))
    whole, goal = corpus.total() + buckets, target.total() + buckets
    expected = {}
    for i, found in own.items():
        gains = [math.floor(1000 * math.log((target[b] + 1) * whole / ((corpus[b] + 1) * goal))) for b in found]
        weight = sum(gains) // len(gains) if gains else 0
        uniform = (int(hashlib.sha256(f"7:{i}".encode()).hexdigest()[:8], 16) + 0.5) / 2**32
        expected[i] = [len(runs(texts[i], 1)), len(found), weight, weight + math.floor(-1000 * math.log(-math.log(uniform))), None]
    order = sorted((i for i, row in expected.items() if row[0] >= 20), key=lambda i: (-expected[i][3], i))
    for rank, i in enumerate(order[: len(order) * 30 // 100], 1):
        expected[i][4] = rank
    docs = documents(spark, texts).selectExpr("*", "'x' AS rank", "1 AS weight")
    found = resample(docs, documents(spark, dict(enumerate(wanted))), percent=30, longest=longest, buckets=buckets, seed=7)
    assert {r.doc_id: list(r)[1:] for r in found.collect()} == expected


def test_likely_documents_are_preferred(spark):
    rng = random.Random(3)
    texts = {i: " ".join(f"{'abc'[i % 3]}{rng.randrange(50)}" for _ in range(60)) for i in range(900)}
    docs = documents(spark, texts)
    found = resample(docs, docs.where("doc_id % 3 = 0"), percent=20)
    drawn = Counter(r.doc_id % 3 for r in found.where("rank IS NOT NULL").collect())
    assert drawn.total() == 180 and drawn[0] > 170


def test_odd_tables(spark):
    docs = documents(spark, {1: "a " * 30})
    assert resample(docs.where("false"), docs).count() == 0
    assert [r["rank"] for r in resample(docs, docs.where("false"), percent=100).collect()] == [1]
    repeated = docs.union(docs).union(docs.selectExpr("CAST(NULL AS long)", "text", "lang", "source", "n_chars"))
    rows = resample(repeated, docs, percent=100).collect()
    assert sorted(r["rank"] for r in rows) == [1, 2, 3] and {r.doc_id for r in rows} == {1, None}
