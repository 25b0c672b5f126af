"""What each query returns: its columns, one or more rows for every document, and
digests that follow from the texts."""

from __future__ import annotations

import hashlib
import re
import zlib
from collections import Counter

import pytest

from cartwise.llm import queries
from tests.conftest import data

FOLDER = data("sf0.001")
COLUMNS = {
    "substring_dedup": "doc_id long, n_words long, n_removed long, kept_sha256 string",
    "piece_round_trip": "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string",
    "multiset_fingerprints": "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double",
    "exact_dedup": "doc_id long, keep_id long, group_size long, kept boolean, text_sha256 string",
    "language_id": "doc_id long, held_out boolean, lang_pred string, score double",
    "quality_scores": "doc_id long, held_out boolean, score double, predicted int",
    "packed_sequences": "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long",
    "simhash_near_dedup": "doc_id long, fingerprint string, component_id long",
    "line_dedup": "doc_id long, n_lines long, n_removed long, kept_sha256 string",
    "importance_resampling": "doc_id long, n_features long, weight long, score long, rank long",
    "best_fit_sequences": "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long",
    "merkle_manifest": "doc_id long, leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean",
}


@pytest.fixture(scope="module")
def results(spark):
    found = {}

    def rows(name):
        if name not in found:
            df = getattr(queries, name)(spark, FOLDER)
            assert ", ".join(f"{column} {kind.replace('bigint', 'long')}" for column, kind in df.dtypes) == COLUMNS[name]
            found[name] = df.collect()
        return found[name]

    return rows


@pytest.fixture(scope="module")
def texts(spark):
    return {r.doc_id: r.text or "" for r in queries.documents(spark, FOLDER).collect()}


@pytest.mark.parametrize("name", COLUMNS)
def test_every_document_has_its_rows(results, texts, name):
    found = Counter(r.doc_id for r in results(name))
    assert found.keys() == texts.keys()
    assert name in ("packed_sequences", "best_fit_sequences") or set(found.values()) == {1}
    digests = [c for c in COLUMNS[name].split(", ") if "sha256" in c]
    assert all(re.fullmatch("[0-9a-f]{64}", r[c.split()[0]]) for r in results(name) for c in digests)


def test_held_out_documents(results):
    for name, parts, own in (("language_id", 4, 2), ("quality_scores", 5, 0)):
        for r in results(name):
            assert r.held_out == (zlib.crc32(str(r.doc_id).encode()) % parts == own) and 0 <= r.score <= 1
    assert all(r.predicted == (r.score >= 0.3) for r in results("quality_scores"))


def test_digests_of_texts(results, texts):
    for r in results("exact_dedup"):
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), texts[r.doc_id])
        assert r.text_sha256 == hashlib.sha256(lower.encode()).hexdigest() and r.kept == (r.keep_id == r.doc_id)
    for r in results("substring_dedup"):
        words = re.findall(r"[^\x20\x09-\x0D]+", texts[r.doc_id])
        assert r.n_words == len(words) and (r.n_removed > 0 or r.kept_sha256 == hashlib.sha256(" ".join(words).encode()).hexdigest())
    assert all(re.fullmatch("[0-9a-f]{16}", r.fingerprint) and r.component_id <= r.doc_id for r in results("simhash_near_dedup"))


def test_changed_documents_fail_their_proof(results, texts):
    for r in results("merkle_manifest"):
        is_changed = zlib.crc32(str(r.doc_id).encode()) % 3 == 0 and re.search("[A-Z]", texts[r.doc_id]) is not None
        assert r.verified == (r.folded_root == r.root) == (not is_changed)
