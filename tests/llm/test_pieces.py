"""Piece ids and decoded texts against the sentencepiece library."""

import os
import random

import numpy as np
import pytest
import sentencepiece

from cartwise.llm.pieces import PieceModel, decode, encode, read_model, round_trip
from tests.llm.samples import documents, joined, odd_texts, prose

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(model_file=PATH)


def test_equals_the_library(library):
    model, rng = PieceModel(read_model(PATH)), random.Random(4)
    pieces = list(model.score)
    texts = [" " * n + side for n in range(70) for side in ("", "a", "\n")]
    for _ in range(3000):
        texts.append("".join(rng.choices(pieces, k=rng.randrange(1, 7))).replace("▁", " "))
        texts.append("".join(rng.choices("aeinstrhoul ", k=rng.randrange(60))))
        texts.append("".join(rng.choices(" \n\t\r.;(){}abé漢\U0001f600\x00▁══──", k=rng.randrange(40))))
    for text in texts:
        ids = np.frombuffer(model.encode(text), np.int32)
        assert ids.tolist() == library.encode(text), text
        assert model.decode(ids) == library.decode(ids.tolist()), text


def test_any_ids_decode_as_in_the_library(library):
    model, rng = PieceModel(read_model(PATH)), random.Random(5)
    for _ in range(3000):
        ids = [rng.randrange(rng.choice([3, 260, 32000])) for _ in range(rng.randrange(9))]
        assert model.decode(np.array(ids, int)) == library.decode(ids), ids


def test_documents(spark, library):
    texts = odd_texts() | {i: joined(prose(i, 50 * i), i) for i in range(20)} | {50: "x" * 100_000}
    docs = documents(spark, texts).selectExpr("*", "'x' AS ids", "1 AS decoded")
    rows = decode(encode(docs, read_model(PATH)), read_model(PATH)).collect()
    assert {r.doc_id: r.ids for r in rows} == {i: library.encode(t or "", add_eos=True) for i, t in texts.items()}
    assert {r.doc_id: r.decoded for r in rows} == {i: library.decode(library.encode(t or "")) for i, t in texts.items()}
    assert sorted(round_trip(docs, read_model(PATH)).collect(), key=lambda r: r.doc_id) == sorted(rows, key=lambda r: r.doc_id)
    assert decode(docs.selectExpr("CAST(NULL AS array<int>) AS ids"), read_model(PATH)).where("decoded IS NOT NULL").isEmpty()
    assert encode(docs.where("false"), read_model(PATH)).count() == 0


def test_other_kinds_of_models_are_refused():
    from sentencepiece import sentencepiece_model_pb2 as proto

    spec = proto.ModelProto.FromString(read_model(PATH))
    spec.normalizer_spec.remove_extra_whitespaces = True
    with pytest.raises(ValueError, match="white space"):
        PieceModel(spec.SerializeToString())
