"""Repeated passages against a brute-force version."""

import random
import re
import tracemalloc

import numpy as np
import pyarrow as pa

from cartwise.llm import passages
from cartwise.llm.passages import drop_repeated_spans, repeated_spans
from tests.llm.samples import documents, joined, odd_texts, prose


def split(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def plain(texts, window=20):
    seen, kept = set(), {}
    for i in sorted(texts):
        words, gone = split(texts[i]), set()
        for at in range(len(words) - window + 1):
            key = tuple(words[at : at + window])
            if key in seen:
                gone.update(range(at, at + window))
            seen.add(key)
        kept[i] = (" ".join(w for k, w in enumerate(words) if k not in gone), len(words), len(gone))
    return kept


def sample():
    rng, texts = random.Random(1), odd_texts()
    shared = [prose(100 + k, rng.randrange(15, 80)) for k in range(6)]
    for i in range(80):
        words = prose(i, rng.randrange(0, 200))
        for _ in range(rng.randrange(4)):
            at = rng.randrange(len(words) + 1)
            words[at:at] = rng.choice(shared)
        texts[i] = joined(words, i)
    texts[300] = texts[5]
    return texts


def test_matches_brute_force(spark):
    texts = sample()
    expected = plain(texts)
    got = {r.doc_id: (r.kept_text, r.n_words, r.n_removed) for r in drop_repeated_spans(documents(spark, texts)).collect()}
    assert got == expected
    assert sum(n for _, _, n in expected.values()) > 1000


def test_edges_across_blocks(monkeypatch):
    """Small blocks, so that documents and windows cross their borders."""
    import numpy as np
    import pyarrow as pa

    monkeypatch.setattr(passages, "TEXT_BYTES_AT_ONCE", 300)
    words = prose(1, 900, 5000)
    batch = pa.record_batch({"doc_id": [4, 9], "text": [joined(words).encode(), b"a b"]})
    found = np.concatenate(list(passages._hashed_words(iter([batch]))), axis=1)
    assert found[2].tolist() == [*range(900), 0, 1]
    assert found[1].tolist() == [4] * 900 + [9, 9]
    assert len(set(found[0][:900].tolist())) == len(set(words))


def test_windows_meet_by_all_bits_of_their_hash(monkeypatch):
    """Windows of two tasks with the same anchor, whose hashes differ from bit 40 on."""

    def hashes(values, starts, ends):
        return values[starts] << np.uint64(40) if ends[0] - starts[0] == 20 else np.zeros(len(starts), np.uint64)

    monkeypatch.setattr(passages, "_slice_hashes", hashes)

    def met(*words):
        tasks = [np.stack([np.full(20, word), np.full(20, doc), np.arange(20)]) for doc, word in enumerate(words)]
        return passages._meet(pa.Table.from_batches([batch for task in tasks for batch in passages._edge_records(task, 20, 8, 1)]))

    assert met(1, 2).num_rows == 0
    assert met(2, 2).to_pylist() == [{"doc_id": 1, "start": 0, "edges": 1, "source_id": 0, "source_start": 0}]


def test_spans_name_their_source(spark):
    texts = sample()
    for r in repeated_spans(documents(spark, texts)).collect():
        own, source = split(texts[r.doc_id]), split(texts[r.source_id])
        assert own[r.start : r.start + r.n_words] == source[r.source_start : r.source_start + r.n_words]
        assert (r.source_id, r.source_start) < (r.doc_id, r.start)


def test_repeated_rows_null_ids_and_clashing_columns(spark):
    text = joined(prose(2, 60))
    docs = documents(spark, {1: text}).union(documents(spark, {1: text})).selectExpr("*", "'x' AS n_words", "3 AS start")
    assert [(r.n_words, r.n_removed, r.start) for r in drop_repeated_spans(docs).collect()] == [(60, 0, 3)] * 2
    nameless = docs.selectExpr("CAST(NULL AS long) AS doc_id", "text")
    assert [(r.doc_id, r.n_removed) for r in drop_repeated_spans(nameless).collect()] == [(None, 0)] * 2
    assert drop_repeated_spans(docs.where("false")).count() == 0


def test_comparing_a_block_of_words_takes_little_memory():
    words = np.stack([np.arange(passages.WORDS_AT_ONCE) * 7919, np.zeros(passages.WORDS_AT_ONCE, int), np.arange(passages.WORDS_AT_ONCE)])
    tracemalloc.start()
    try:
        assert sum(batch.num_rows for batch in passages._edge_records(words, 20, 8, 8)) == 8
        assert tracemalloc.get_traced_memory()[1] < 40 << 20
    finally:
        tracemalloc.stop()


def test_a_filter_on_the_counts_does_not_cut_texts_twice(spark, capsys):
    docs = documents(spark, {1: joined(prose(3, 40)), 2: joined(prose(3, 40))})
    cut = drop_repeated_spans(docs).where("n_removed < n_words")
    cut.explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1
    assert [r.doc_id for r in cut.collect()] == [1]
