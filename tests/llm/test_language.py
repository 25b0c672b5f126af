"""Languages of held-out texts, and a plain count as check of the model."""

import math
import random
from collections import Counter

import numpy as np

from cartwise.llm import language
from tests.llm.samples import documents, odd_texts

# Made-up languages: words from a few syllables each.
SYLLABLES = {"xa": ["ka", "to", "ri", "mé"], "xb": ["schu", "ter", "ge", "ka"], "xc": ["ция", "на", "пре", "ко"]}


def spoken(lang, seed, n):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randrange(1, 4))) for _ in range(n))


def labelled(spark, n=150):
    rows = [(i, spoken(lang, i, 1 + i % 40), lang) for i in range(n) for lang in SYLLABLES]
    return spark.createDataFrame([*rows, (1, None, "xa"), (2, "ka", None), (3, "", "xb")], "doc_id long, text string, lang string")


def test_held_out_texts(spark):
    model = language.fit(labelled(spark))
    texts = {(lang, i): spoken(lang, 1000 + i, 12).upper() + "!! 12" for lang in SYLLABLES for i in range(50)}
    found, score = language.score(list(texts.values()), model)
    assert [a == b for a, (b, _) in zip(found, texts, strict=True)].count(False) == 0
    assert score.min() > 0.9


def test_counts_and_scores_equal_plain_ones(spark, monkeypatch):
    model = language.fit(labelled(spark))
    grams = Counter(a for text in ["abc de"] for n in (1, 2, 3) for a in (text[i : i + n] for i in range(len(text) - n + 1)))
    buckets = {gram: int(language._grams([(0, gram, 0)])[1][-1]) for gram in grams}
    plain = model.priors + sum(n * model.grams[buckets[gram]].astype(float) for gram, n in grams.items())
    posterior = 1 / sum(math.exp(x - max(plain)) for x in plain)
    alone = language.score(["Abc, DE"], model)
    assert alone[0] == [model.languages[int(np.argmax(plain))]]
    assert math.isclose(alone[1][0], posterior, rel_tol=1e-6)
    among = language.score(["ka", None, "Abc, DE", "schu " * 99], model)
    assert math.isclose(among[1][2], posterior, rel_tol=1e-6)


def test_grams_across_blocks_and_signs_that_are_no_letters(monkeypatch):
    texts = [spoken("xc", i, i) for i in range(30)] + ["½ ² ① 三½", "½ ² ①", "12 _"]

    def counted():
        return Counter((row, bucket) for rows, buckets in language._blocks(texts) for row, bucket in zip(rows.tolist(), buckets.tolist(), strict=True))

    whole = counted()
    assert {row for row, _ in whole} == set(range(1, 31))
    for size in (2, 3, 7):
        monkeypatch.setattr(language, "BLOCK_CHARACTERS", size)
        assert counted() == whole


def test_odd_tables(spark):
    model = language.fit(labelled(spark))
    docs = documents(spark, odd_texts()).selectExpr("*", "1 AS score", "'x' AS lang_pred")
    rows = {r.doc_id: r for r in language.identify(docs, model).collect()}
    assert {i for i, r in rows.items() if r.lang_pred == "und"} == {900, 901, 902, 908}
    assert all(0 < r.score <= 1 for r in rows.values() if r.lang_pred != "und")
    nothing = language.fit(labelled(spark).where("false"))
    assert {(r.lang_pred, r.score) for r in language.identify(docs, nothing).collect()} == {("und", 0.0)}
    assert language.identify(docs.where("false"), model).count() == 0


def test_fitting_on_a_sample(spark):
    model = language.fit(labelled(spark), fit_rows=90)
    assert model.languages == sorted(SYLLABLES)
    assert language.score([spoken("xb", 5000, 20)], model)[0] == ["xb"]


def test_a_filter_on_the_language_does_not_predict_it_twice(spark, capsys):
    found = language.identify(documents(spark, odd_texts()), language.fit(labelled(spark))).where("lang_pred <> 'und'")
    found.explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1
    assert {r.doc_id for r in found.collect()} == {903, 904, 905, 906, 907}
