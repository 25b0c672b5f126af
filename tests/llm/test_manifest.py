"""Manifests against a tree that is built node by node."""

import hashlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from cartwise.llm import manifest
from tests.llm.samples import documents, odd_texts


def digest(*texts):
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def leaf(*values):
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def tree(nodes):
    """The root over some nodes, and for each node the digests left and right of its path."""
    proofs, below = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(a, min(a + manifest.FANOUT, len(nodes))) for a in range(0, len(nodes), manifest.FANOUT)]
        for run in runs:
            for k in run:
                for i in below[k]:
                    proofs[i].append(("".join(nodes[run[0] : k]), "".join(nodes[k + 1 : run[-1] + 1])))
        below = [[i for k in run for i in below[k]] for run in runs]
        nodes = [digest(*(nodes[k] for k in run)) for run in runs]
    return nodes[0], proofs


@pytest.mark.parametrize(("fanout", "levels"), [(8, 4), (2, 2), (3, 1)])
def test_equals_a_plain_tree(spark, monkeypatch, fanout, levels):
    monkeypatch.setattr(manifest, "FANOUT", fanout)
    monkeypatch.setattr(manifest, "BLOCK_LEVELS", levels)
    sizes = {None: 1, "": 2, "a": fanout, "b": fanout + 1, "z": 60, "é": fanout**2 * 2 + 1}
    rows = [(100 * k + i, f"text {i}", part) for k, (part, n) in enumerate(sizes.items()) for i in range(n)]
    parts = defaultdict(list)
    for row in rows:
        parts[row[2]].append(leaf(*row))
    built = [tree(leaves) for leaves in parts.values()]
    root, above = tree([subroot for subroot, _ in built])
    proofs = [own + last for (_, inner), last in zip(built, above, strict=True) for own in inner]
    subroots = [subroot for subroot, inner in built for _ in inner]
    docs = spark.createDataFrame(rows, "doc_id long, text string, part string").repartition(5)
    found = manifest.prove(docs, docs.columns, part="part", order="doc_id").orderBy("doc_id").collect()
    assert [(r.doc_id, r.leaf, r.subroot, r.root, [tuple(run) for run in r.proof]) for r in found] == [
        (row[0], leaf(*row), subroot, root, proof) for row, subroot, proof in zip(rows, subroots, proofs, strict=True)
    ]


def test_changed_rows_are_found(spark):
    docs = documents(spark, odd_texts() | {i: f"Text {i}" for i in range(50)})
    claimed = manifest.row_digest("doc_id", F.when(F.col("doc_id") % 5 == 0, F.lower("text")).otherwise(F.col("text")))
    proved = manifest.prove(docs, ["doc_id", "text"], part="lang", order="doc_id", extra={"claimed": claimed})
    rows = proved.withColumn("folded", manifest.fold(F.col("claimed"), F.col("proof"))).collect()
    assert {r.doc_id for r in rows if r.folded != r.root} == set(range(0, 50, 5))


def test_rows_are_told_apart(spark):
    rows = [("1", None), (None, "1"), ("-", ""), ("1:", "1"), ("", "-"), ("11", ""), ("é", "")]
    found = [r[0] for r in spark.createDataFrame(rows, "a string, b string").select(manifest.row_digest("a", "b")).collect()]
    assert found == [leaf(*row) for row in rows] and len(set(found)) == len(rows)


def test_odd_tables(spark):
    docs = documents(spark, {1: "one"}).selectExpr("*", "'x' AS digest", "1 AS place", "2 AS size")
    assert manifest.prove(docs.where("false"), ["text"], part="lang", order="doc_id").count() == 0
    alone = manifest.prove(docs, ["text", "digest"], part="lang", order="doc_id").first()
    assert alone.leaf == alone.subroot == alone.root == leaf("one", "x") and alone.proof == []
    repeated = docs.union(docs).union(docs.withColumn("doc_id", F.lit(None).cast("long")))
    found = manifest.prove(repeated, ["text"], part="lang", order="doc_id").withColumn("folded", manifest.fold(F.col("leaf"), F.col("proof"))).collect()
    assert [r.folded == r.root for r in found] == [True] * 3
