"""Additive fingerprints: exact edits, order independence, likeness."""

import hashlib
import random

from pyspark.sql import functions as F

from cartwise.llm.multiset import added, compare_with_edits, fingerprints, removed
from tests.llm.samples import documents, joined, odd_texts, prose


def lanes(spark, texts):
    return {r.doc_id: r.lanes for r in fingerprints(documents(spark, texts), ["doc_id"]).collect()}


def test_edited_text_and_sizes(spark):
    texts = odd_texts() | {i * 7: joined(prose(i, i)) for i in range(50)}
    got = {r.doc_id: r for r in compare_with_edits(documents(spark, texts)).collect()}
    ids = sorted(texts)
    assert sorted(got) == ids
    for i, after in zip(ids, ids[1:] + ids[:1], strict=True):
        own, other = texts[i] or "", texts[after] or ""
        edited = own[: len(own) - len(own) // 2] + other[: len(own) // 2]
        assert got[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert got[i].n_chars == len(own)
        assert got[i].lanes == got[after].lanes or own != other
        assert (got[i].near_edited == 1) == (got[i].lanes == got[i].edited_lanes)


def test_paragraphs_add_up_in_any_order(spark):
    paragraphs = [" ".join(prose(i, 9)) for i in range(60)] + ["", "twice", "twice"]
    shuffled = random.Random(1).sample(paragraphs, len(paragraphs))
    found = lanes(spark, {1: "\n".join(paragraphs), 2: "\n".join(shuffled), 3: "\n".join(paragraphs[:20]), 4: "\n".join(paragraphs[20:])})
    assert found[1] == found[2] != found[3]
    table = spark.createDataFrame([(found[1], found[3], found[4])], "whole array<int>, a array<int>, b array<int>")
    row = table.select(added(F.col("a"), F.col("b")), removed(F.col("whole"), F.col("b"))).first()
    assert list(row) == [found[1], found[3]]


def test_many_copies_of_a_line_count(spark):
    found = lanes(spark, {1: "a\nb", 2: "a\n" * 65_537 + "b", 3: "a\n" * 131_073 + "b"})
    assert len(set(map(tuple, found.values()))) == 3


def test_likeness_follows_shared_paragraphs(spark):
    texts = {i: "\n".join(" ".join(prose(1000 * i + k, 12)) for k in range(40)) for i in range(60)}
    rows = compare_with_edits(documents(spark, texts)).collect()
    assert 0.4 < sum(r.near_edited for r in rows) / 60 < 0.6
    assert sum(r.near_next for r in rows) / 60 < 0.1
    assert all(r.near_edited > r.near_next for r in rows)


def test_odd_tables(spark):
    docs = documents(spark, {1: "a\nb"}).selectExpr("*", "1 AS lanes", "2 AS next_id")
    alone = compare_with_edits(docs).collect()
    assert [(r.doc_id, r.near_next) for r in alone] == [(1, 1.0)]
    assert compare_with_edits(docs.union(docs)).count() == 1
    assert compare_with_edits(docs.where("false")).count() == 0
    assert compare_with_edits(docs.selectExpr("CAST(NULL AS long) AS doc_id", "text")).count() == 0
