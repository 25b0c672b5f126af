"""Stages of the corpus pipeline on made-up documents."""

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline as pipeline
from cartwise.llm.queries import read_tokenizer
from tests.llm.samples import documents, joined, odd_texts, prose


def test_stages_keep_clean_documents_and_drop_the_rest(spark, tmp_path):
    clean = {i: "\n".join(" ".join(prose(100 * i + k, 12, 90_000)) for k in range(9)) for i in range(30)}
    near = prose(5, 400, 90_000)
    passage = " ".join(prose(6, 60, 90_000))
    planted = {40: clean[3].upper(), 41: clean[4], 50: " ".join(near), 51: " ".join([*near[:-1], "changed"]), 60: f"{clean[0]} {passage}", 61: f"{passage} {joined(prose(61, 40))}"}
    texts = odd_texts() | clean | planted
    docs = documents(spark, texts).selectExpr("doc_id", "text", "CASE WHEN doc_id % 2 = 0 THEN 'xx' END AS lang", "source", "n_chars")
    docs = docs.union(docs.where("doc_id = 7"))
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    kept = {}
    for name, stage in pipeline.STAGES[:-1]:
        after = stage(spark, docs, str(tmp_path))
        assert after.columns == docs.columns
        after.write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
        kept[name] = sorted(r.doc_id for r in docs.collect())
    assert set(texts) - set(kept["language_id"]) == {900, 901, 902, 908}
    assert set(kept["language_id"]) - set(kept["exact_dedup"]) == {3, 4, 903, 906}
    assert len(set(kept["exact_dedup"])) == len(kept["exact_dedup"])
    assert set(kept["exact_dedup"]) - set(kept["simhash_near_dedup"]) == {51}
    left = {r.doc_id: r for r in docs.collect()}
    assert all(left[i].text == clean[i] for i in clean if i in left)
    assert 60 in left and left[60].text == passage
    assert passage not in left[61].text and left[61].n_chars == len(left[61].text)

    library = Tokenizer.from_str(read_tokenizer())
    tokens = sum(len(library.encode(r.text, add_special_tokens=False).ids) + 1 for r in left.values())
    packed = pipeline.run(spark, str(tmp_path)).collect()
    assert sum(r.length for r in packed) == tokens
    assert all(len(np.frombuffer(r.ids, "<u4")) == r.length for r in packed)
