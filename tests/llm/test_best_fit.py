"""Whole documents in few sequences, with the tokenizer's own ids."""

import json
import math
import os
import random
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from cartwise.llm import best_fit
from cartwise.llm.best_fit import Piece, encoder, pack_whole, pieces_of
from cartwise.llm.queries import read_tokenizer
from tests.llm.samples import documents, joined, odd_texts, prose


@pytest.fixture(scope="module")
def definition():
    return read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def plain_best_fit(sizes, capacity):
    """How full the sequences are if each is found by looking at all of them."""
    filled = []
    for size in sorted(sizes, reverse=True):
        fitting = [i for i, used in enumerate(filled) if used + size <= capacity]
        if fitting:
            filled[max(fitting, key=filled.__getitem__)] += size
        else:
            filled.append(size)
    return sorted(filled)


@pytest.mark.parametrize(("capacity", "largest"), [(64, 64), (100, 40), (7, 7), (2048, 1500), (1, 1)])
def test_every_piece_takes_the_tightest_place(capacity, largest):
    rng = random.Random(capacity)
    pieces = [Piece(i, 0, 0, np.zeros(rng.randint(1, largest))) for i in range(600)]
    found = best_fit.best_fit(pieces, capacity)
    assert sorted(sum(len(p.ids) for p in sequence) for sequence in found) == plain_best_fit([len(p.ids) for p in pieces], capacity)
    assert sorted(p.doc_id for sequence in found for p in sequence) == list(range(600))


@pytest.mark.parametrize("size", [1, 9, 10, 11, 20, 39])
def test_only_the_first_piece_is_short(size):
    pieces = list(pieces_of(5, np.arange(size), 10))
    assert np.concatenate([p.ids for p in pieces]).tolist() == list(range(size))
    assert [p.start for p in pieces] == [p.ids[0] for p in pieces]
    assert len(pieces) == math.ceil(size / 10) and all(len(p.ids) == 10 for p in pieces[1:])


def test_ids_are_the_tokenizers(definition):
    rng, encode, library = random.Random(3), encoder(definition), Tokenizer.from_str(definition)
    texts = ["".join(rng.choices(" \n\r\x1c\x85　\x00'sdABé́Σİ漢1½‍\U0001f600!", k=rng.randrange(60))) for _ in range(3000)]
    for text in [*texts, "a<|endoftext|>b <|endoftext|>", "<|endof", " " * 5000 + "a", "ab" * 3000]:
        assert encode(text).tolist() == library.encode(text, add_special_tokens=False).ids, text


def test_other_tokenizers_encode_as_they_are(definition):
    changed = json.loads(definition)
    changed["pre_tokenizer"]["add_prefix_space"] = True
    for other in (json.dumps(changed), read_tokenizer()):
        assert encoder(other)("Ab cd").tolist() == Tokenizer.from_str(other).encode("Ab cd", add_special_tokens=False).ids


def test_documents(spark, definition):
    texts = odd_texts() | {i: joined(prose(i, 30 * i), i) for i in range(60)}
    library, found, sequences = Tokenizer.from_str(definition), defaultdict(list), defaultdict(list)
    docs = documents(spark, texts).selectExpr("*", "1 AS start", "'x' AS ids")
    for r in pack_whole(docs, definition, end_id=0).collect():
        found[r.doc_id].append((r.piece, r.start, r.length, np.frombuffer(r.ids, "<u4").tolist()))
        sequences[r.sequence_id].append((r.offset, r.length))
    for i, text in texts.items():
        own = sorted(found[i])
        ids = [n for *_, part in own for n in part]
        assert ids == [*library.encode(text or "", add_special_tokens=False).ids, 0]
        assert [(number, start) for number, start, *_ in own] == list(enumerate(np.cumsum([0, *(n for _, _, n, _ in own[:-1])]).tolist()))
        assert len(own) == math.ceil(len(ids) / 2048)
    for pieces in sequences.values():
        ends = [0, *np.cumsum([n for _, n in sorted(pieces)])]
        assert [offset for offset, _ in sorted(pieces)] == ends[:-1] and ends[-1] <= 2048
    assert pack_whole(docs.where("false"), definition, end_id=0).count() == 0
    assert pack_whole(docs.selectExpr("CAST(NULL AS long) AS doc_id", "'a' AS text"), definition, end_id=0).count() == len(texts)
