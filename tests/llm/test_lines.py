"""Similar lines against a brute-force version."""

import random

import numpy as np
import pyarrow as pa

from cartwise.llm import lines as similar
from cartwise.llm.lines import (
    BANDS,
    SIMILARITY,
    Line,
    _banded,
    _lines,
    _links_apart,
    _marked,
    _may_be_in,
    _met,
    _packed,
    bitmaps,
    drop_similar_lines,
    shingles,
    signatures,
    similar_lines,
)
from tests.llm.samples import documents, odd_texts


def alike(a, b):
    a, b = shingles(a), shingles(b)
    return len(a & b) >= SIMILARITY * len(a | b)


def plain(texts):
    """All pairs of distinct lines, joined step by step."""
    places = {}
    for i in sorted(texts):
        for n, line in enumerate((texts[i] or "").split("\n")):
            if line.strip():
                places.setdefault(line.strip().lower(), (i, n))
    root = {form: form for form in places}

    def find(form):
        while root[form] != form:
            form = root[form]
        return form

    forms = sorted(places, key=places.get)
    for k, form in enumerate(forms):
        for other in forms[:k]:
            if alike(form, other):
                early, late = sorted((find(form), find(other)), key=places.get)
                root[late] = early
    stays = {places[form] for form in forms if find(form) == form}
    return {
        i: "\n".join(line for n, line in enumerate((t or "").split("\n")) if (i, n) in stays or not line.strip())
        for i, t in texts.items()
    }


def sample():
    rng, texts = random.Random(2), {i: t for i, t in odd_texts().items() if not t or len(t) < 5000}
    lines = [" ".join(rng.choice(["of", "then", "Été", "漢字", "x", "lines"]) + str(rng.randrange(99)) for _ in range(rng.randrange(1, 60))) for _ in range(60)]
    for i in range(60):
        chosen = [list(rng.choice(lines)) for _ in range(rng.randrange(8))]
        for line in chosen:
            for _ in range(rng.randrange(3)):
                line[rng.randrange(len(line))] = rng.choice("qz ")
        texts[i] = "\n".join("  " + "".join(line) if rng.random() < 0.2 else "".join(line) for line in chosen) + "\n" * rng.randrange(3)
    return texts


def test_matches_brute_force(spark):
    texts = sample()
    rows = {r.doc_id: r for r in drop_similar_lines(documents(spark, texts)).collect()}
    expected = plain(texts)
    assert sum(r.n_removed for r in rows.values()) > 50
    wrong = [i for i in texts if rows[i].kept_text != expected[i]]
    assert wrong == []
    assert all(r.n_lines - r.n_removed == r.kept_text.count("\n") + 1 for r in rows.values() if r.kept_text)


def test_signatures_do_not_depend_on_neighbours():
    forms = ["a", "漢" * 8, "some longer line of text", "b" * 500, "x y"]
    together = signatures(forms).tolist()
    assert together == [signatures([form]).tolist()[0] for form in forms]


def test_bands_find_lines_at_the_threshold():
    rng, met = random.Random(9), 0
    for _ in range(400):
        line = [rng.choice("abcdefghij") for _ in range(300)]
        other = list(line)
        for at in rng.sample(range(20, 280), 4):
            other[at] = "z"
        met += bool((signatures(["".join(line)]) == signatures(["".join(other)])).any())
    assert met >= 398


def template_lines():
    """Lines of one template that share bands with each other but are mostly unlike."""
    rng, texts = random.Random(4), {}
    template = [rng.choice("abcdefghij") for _ in range(300)]
    for i in range(0, 400, 2):
        line = list(template)
        for at in rng.sample(range(300), 5):
            line[at] = rng.choice("uvwxyz")
        texts[i] = "".join(line)
        line[80] = line[150] = line[220] = "-"
        texts[i + 1] = "".join(line)
    return texts


def test_strangers_at_both_ends_of_a_band(spark):
    texts = template_lines()
    expected = plain(texts)
    assert 150 < sum(not text for text in expected.values()) < 399
    assert {r.doc_id: r.kept_text for r in drop_similar_lines(documents(spark, texts)).collect()} == expected


def test_bitmaps_never_rule_out_too_much():
    rng = random.Random(5)
    forms = ["".join(rng.choice("ab") for _ in range(rng.randrange(1, 400))) for _ in range(60)] + ["漢", "x" * 900]
    sizes, marks = bitmaps(forms)
    assert sizes.tolist() == [len(shingles(form)) for form in forms]
    for a, left in zip(forms, marks.tolist(), strict=True):
        for b, right in zip(forms, marks.tolist(), strict=True):
            assert sum(((x ^ y) & (1 << 64) - 1).bit_count() for x, y in zip(left, right, strict=True)) <= len(shingles(a) ^ shingles(b))


def test_odd_tables(spark):
    docs = documents(spark, {1: "one line\none line", 2: "One line\n\nother"}).selectExpr("*", "1 AS n_lines", "'x' AS line")
    assert {(r.doc_id, r.kept_text, r.line) for r in drop_similar_lines(docs.union(docs)).collect()} == {(1, "one line", "x"), (2, "\nother", "x")}
    nameless = docs.selectExpr("CAST(NULL AS long) AS doc_id", "text")
    assert {r.n_removed for r in drop_similar_lines(nameless).collect()} == {0}
    assert drop_similar_lines(docs.where("false")).count() == 0
    assert similar_lines(docs).count() == 2


def test_bands_are_shuffled_once(spark, capsys):
    """The bands of all lines are many times the rows of the input."""
    banded = spark.createDataFrame([(1, 7), (1, 8), (5, 7), (5, 9), (3, 7), (1, 7), (2, 8), (6, 4), (6, 4)], "id long, hash long")
    met = _met(banded)
    met.explain()
    assert capsys.readouterr().out.count("Exchange") == 1
    assert {tuple(r) for r in met.collect()} == {(7, 1, 1, 5), (7, 3, 1, 5), (7, 5, 1, 5), (8, 1, 1, 2), (8, 2, 1, 2)}


def test_bands_are_sent_in_packs():
    """A row for each band would cost more than the bands themselves."""
    rng = random.Random(7)
    forms = ["".join(rng.choices("abcdefghij", k=30)) for _ in range(2000)]
    lines = pa.RecordBatch.from_pydict({"id": list(range(2000)), "form": forms})
    (packs,) = _packed(_banded(iter([lines])), 16)
    assert packs["portion"].to_pylist() == list(range(16))
    ids, hashes = (np.frombuffer(b"".join(packs[name].to_pylist()), np.int64) for name in ("ids", "hashes"))
    assert sorted(zip(ids.tolist(), hashes.tolist(), strict=True)) == sorted((i, h) for i, row in enumerate(signatures(forms).view(np.int64).tolist()) for h in row)
    assert len(ids) == 2000 * BANDS


def test_forms_are_made_once(spark, capsys):
    _lines(documents(spark, {1: " One\n\n\t\nTWO "})).explain()
    assert capsys.readouterr().out.count("lower(") == 1


def test_exact_comparison_of_all_kinds_of_characters():
    rng, found = random.Random(8), []
    many = "".join(map(chr, range(0x4E00, 0x4E00 + 600)))
    for characters in ("ab", "\0a", "aé", "aб’", "a\U0001f600\ud800", many):
        for size in (1, 7, 8, 9, 40, 700):
            for _ in range(12):
                a = rng.choices(characters, k=size)
                b = a[: rng.choice([size, size - 1, size * 9 // 10])] + rng.choices("az’", k=rng.randrange(3))
                found.append(alike("".join(a), "".join(b)))
                assert Line("".join(a)).is_like(Line("".join(b))) == found[-1]
    assert 100 < sum(found) < len(found) - 100


def test_filter_of_ids_misses_none(spark):
    rng = random.Random(3)
    ids = [0, 1, -1, 2**63 - 1, -(2**63), *(rng.randrange(-(2**63), 2**63) for _ in range(500))]
    there = _may_be_in(spark.createDataFrame([(i,) for i in ids], "id long"))
    assert spark.createDataFrame([(i,) for i in ids], "id long").where(there("id")).count() == len(ids)
    assert spark.range(10_000, 60_000).where(there("id")).count() < 50


def test_large_bands_are_compared_in_parts(spark, monkeypatch):
    monkeypatch.setattr(similar, "GROUP_SHINGLES", 60_000)
    texts = template_lines()
    assert {r.doc_id: r.kept_text for r in drop_similar_lines(documents(spark, texts)).collect()} == plain(texts)


def test_lines_of_a_large_band_are_linked_without_a_row_for_each_pair(spark):
    line = "".join(random.Random(6).choices("abcdefghij", k=400))
    forms = spark.createDataFrame([(i, f"{line}{i}") for i in range(300)], "id long, form string")
    met = spark.range(300).selectExpr("7L AS hash", "id")
    nothing = spark.createDataFrame([], "node long, root long")
    links = _links_apart(met, nothing, _marked(forms), forms).collect()
    assert len(links) == 299
    assert {i for link in links for i in link} == set(range(300))
