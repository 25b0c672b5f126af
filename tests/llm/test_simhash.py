"""Fingerprints and their components against a brute-force version."""

import random
import re

import xxhash

from cartwise.llm.simhash import near_duplicates
from tests.llm.samples import documents, joined, odd_texts, prose


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(marks):
    root = {i: i for i in marks}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in marks:
        for j in marks:
            if i < j and (marks[i] ^ marks[j]).bit_count() <= 3:
                a, b = sorted((find(i), find(j)))
                root[b] = a
    return {i: find(i) for i in marks}


def test_matches_brute_force(spark):
    rng, texts = random.Random(3), odd_texts()
    for group in range(12):
        words = prose(group, 300)
        for copy in range(12):
            changed = list(words)
            for _ in range(copy // 2):
                changed[rng.randrange(300)] = "changed"
            texts[group * 20 + copy] = joined(changed, copy)
    marks = {i: plain_fingerprint(t) for i, t in texts.items()}
    expected = plain_components(marks)
    assert len(set(expected.values())) < len(set(marks.values()))
    got = {r.doc_id: (r.fingerprint % 2**64, r.component_id) for r in near_duplicates(documents(spark, texts)).collect()}
    assert got == {i: (marks[i], expected[i]) for i in texts}


def test_links_chains_and_dense_balls(spark):
    from cartwise.llm.components import connected_components
    from cartwise.llm.simhash import near_links

    rng = random.Random(5)
    centres = [rng.getrandbits(64) for _ in range(6)]
    marks = {c ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)) for c in centres for _ in range(60)}
    signed = [m - 2**64 if m >> 63 else m for m in marks]
    expected = plain_components({m: m % 2**64 for m in sorted(signed)})
    table = spark.createDataFrame([(m,) for m in signed], "fingerprint long")
    found = {r.node: r.root for r in connected_components(near_links(table, 3)).collect()}
    assert {m: found.get(m, m) for m in signed} == expected


def test_empty_table_and_clashing_columns(spark):
    docs = documents(spark, {1: "a b c d", 2: "a b c d"}).selectExpr("*", "1 AS fingerprint", "2 AS component_id")
    assert {tuple(r)[::2] for r in near_duplicates(docs).collect()} == {(1, 1), (2, 1)}
    assert near_duplicates(docs.where("false")).count() == 0
