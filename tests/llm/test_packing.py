"""Packed sequences against the tokenizer's own ids."""

import os
import random
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from cartwise.llm.packing import Packer, Piece, WordTokenizer, pack
from cartwise.llm.queries import read_tokenizer
from tests.llm.samples import documents, joined, odd_texts, prose


def is_full(size, capacity):
    return size == capacity or size & (size - 1) == 0


@pytest.mark.parametrize(("capacity", "most_open", "sizes"), [(64, 8, (1, 200)), (100, 1000, (1, 60)), (64, 5, (33, 34)), (64, 5, (64, 65))])
def test_packer_keeps_every_token_once(capacity, most_open, sizes):
    rng, packer, windows = random.Random(1), Packer(capacity, most_open), []
    given = {i: np.arange(rng.randrange(*sizes)) for i in range(700)}
    for i, ids in given.items():
        windows += packer.add(Piece(i, 0, ids, len(ids)))
        assert packer.levels.sum() <= most_open
    assert all(sum(len(p.ids) for p in w) == capacity for w in windows)
    windows += packer.finish()
    assert all(is_full(sum(len(p.ids) for p in w), capacity) for w in windows)
    found = defaultdict(list)
    for piece in (p for w in windows for p in w):
        found[piece.doc_id].append((piece.start, piece.ids.tolist()))
    assert {i: [n for _, ids in sorted(own) for n in ids] for i, own in found.items()} == {i: ids.tolist() for i, ids in given.items()}


def test_most_documents_stay_whole():
    rng, packer = random.Random(2), Packer(64, 1000)
    windows = [w for i in range(5000) for w in packer.add(Piece(i, 0, np.zeros(rng.randrange(1, 32)), 0))]
    assert all(p.start == 0 for w in windows for p in w)
    assert packer.levels.sum() < 60


def test_words_encode_as_whole_texts():
    definition, rng = read_tokenizer(), random.Random(3)
    library, words = Tokenizer.from_str(definition), WordTokenizer(definition)
    texts = ["".join(rng.choices(" \n\x1c\x85　\x00'sdABé́Σİ漢1<|endoftext|>!", k=rng.randrange(40))) for _ in range(3000)]
    letters = [c for c in map(chr, range(0x250)) if c.isalpha()]
    texts += ["".join(rng.choices([*letters, " ", ", ", "\u0301"], k=rng.randrange(60))) for _ in range(3000)]
    texts += [joined(prose(i, 100), i) for i in range(20)]
    assert words.by_word
    for text in texts:
        assert np.frombuffer(words.encode(text.encode()), "<u4").tolist() == library.encode(text, add_special_tokens=False).ids, text


def test_documents(spark):
    texts = odd_texts() | {i: joined(prose(i, 40 * i), i) for i in range(60)}
    library, found, sequences = Tokenizer.from_str(read_tokenizer()), defaultdict(list), defaultdict(list)
    docs = documents(spark, texts).selectExpr("*", "1 AS start", "'x' AS ids")
    for r in pack(docs, read_tokenizer(), end_id=2).collect():
        found[r.doc_id].append((r.start, np.frombuffer(r.ids, "<u4").tolist(), r.doc_tokens))
        sequences[r.sequence_id].append((r.offset, r.length))
    for i, text in texts.items():
        ids = [n for _, own, _ in sorted(found[i]) for n in own]
        assert ids == [*library.encode(text or "", add_special_tokens=False).ids, 2]
        assert {size for _, _, size in found[i]} == {len(ids)}
    for pieces in sequences.values():
        ends = [0, *np.cumsum([n for _, n in sorted(pieces)])]
        assert [offset for offset, _ in sorted(pieces)] == ends[:-1]
        assert is_full(int(ends[-1]), 4096)
    assert pack(docs.where("false"), read_tokenizer(), end_id=2).count() == 0
    assert pack(docs.selectExpr("CAST(NULL AS long) AS doc_id", "'a' AS text"), read_tokenizer(), end_id=2).count() >= len(texts)
