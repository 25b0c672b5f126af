"""Exact duplicates against plain grouping by text."""

import re

from pyspark.sql import functions as F

from cartwise.llm.exact import exact_duplicates
from tests.llm.samples import documents, joined, odd_texts, prose


def sample():
    texts = odd_texts()
    for i in range(200):
        text = joined(prose(i % 40, 30))
        texts[i] = text.upper() if i % 3 == 0 else text
    return texts


def plain(texts):
    groups = {}
    for i, t in texts.items():
        groups.setdefault(re.sub("[A-Z]+", lambda m: m[0].lower(), t or ""), []).append(i)
    return {i: (max(g), len(g), i == max(g)) for g in groups.values() for i in g}


def test_matches_plain_grouping(spark):
    texts = sample()
    got = {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in exact_duplicates(documents(spark, texts)).collect()}
    assert got == plain(texts)


def test_texts_decide_when_digests_clash(spark):
    texts = sample()
    found = exact_duplicates(documents(spark, texts), digest=lambda text: F.length(text).cast("string"))
    assert {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in found.collect()} == plain(texts)


def test_state_outlives_a_run(spark, scratch):
    first, second = {1: "a", 2: "b", 3: "A"}, {4: "a", 5: "c"}
    exact_duplicates(documents(spark, first), scratch).collect()
    got = {r.doc_id: (r.keep_id, r.group_size) for r in exact_duplicates(documents(spark, second), scratch).collect()}
    assert got == {1: (4, 3), 2: (2, 1), 3: (4, 3), 4: (4, 3), 5: (5, 1)}


def test_null_ids_repeated_rows_clashing_columns_and_no_rows(spark):
    docs = documents(spark, {1: "a", 2: "b"}).union(documents(spark, {2: "b"})).selectExpr("*", "'x' AS digest", "1 AS keep_id")
    assert sorted(tuple(r)[:4] for r in exact_duplicates(docs).collect()) == [(1, 1, 1, True), (2, 2, 2, True), (2, 2, 2, True)]
    nameless = docs.selectExpr("CAST(NULL AS long) AS doc_id", "text")
    assert all(r.kept and r.keep_id is None for r in exact_duplicates(nameless).collect())
    assert exact_duplicates(docs.where("false")).count() == 0
