"""Language prediction on made-up languages, by accuracy on unseen texts."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from tracelens.llm.language import fit_languages, gram_hashes, in_known_language, language_limits, predict_languages

SYLLABLES = {"aa": "ka to mi ru sé", "bb": "blu stre gno fipp ard", "cc": "жи ло ску вет до"}


def sentence(rng, lang, n=60):
    return " ".join("".join(rng.choice(SYLLABLES[lang].split()) for _ in range(rng.randrange(1, 4))) for _ in range(n))


def test_unseen_texts_and_odd_rows(spark):
    rng = random.Random(7)
    known = [(sentence(rng, lang), lang) for lang in SYLLABLES for _ in range(40)] + [(None, "aa"), ("text", None)]
    model = fit_languages(spark.createDataFrame(known, "text string, lang string"), grams=300)
    assert model.languages == ("aa", "bb", "cc")
    new = [(i, sentence(rng, lang), lang, 1.0) for i, lang in enumerate(list(SYLLABLES) * 20)]
    odd = [(100, None, "und", None), (101, "", "und", None), (102, "12 !? 34", "und", None), (103, sentence(rng, "bb", 200_000), "bb", None)]
    docs = spark.createDataFrame(new + odd + odd[:1], "doc_id long, text string, want string, score double")
    got = predict_languages(docs, model).collect()
    assert len(got) == 65
    assert all(r.lang_pred == r.want and 0 <= r.score <= 1 for r in got)
    assert predict_languages(docs.limit(0), model).collect() == []


def test_single_letters_and_many_languages(spark):
    rng = random.Random(2)
    letters = [chr(c) for c in range(0x4E00, 0x4E00 + 70 * 12)]
    own = {f"l{i:02}": letters[12 * i : 12 * i + 12] for i in range(70)}
    speak = lambda lang, n: " ".join("".join(rng.choices(own[lang], k=3)) for _ in range(n))
    known = [(speak(lang, 200), lang) for lang in own for _ in range(3)] + [("12 34", f"no letters {i}") for i in range(10)]
    model = fit_languages(spark.createDataFrame(known, "text string, lang string"), grams=400)
    assert model.languages == tuple(own)
    new = [(lang, speak(lang, 50)) for lang in own] + [(None, "a"), (None, "5a"), (None, "I")]
    for r in predict_languages(spark.createDataFrame(new, "want string, text string"), model).collect():
        assert r.lang_pred == r.want if r.want else r.lang_pred in own


def grams(text):
    return [h for hashes in gram_hashes(text) for h in hashes.tolist()]


def test_filters_equal_plain_sets(spark):
    rng = random.Random(3)
    learnt = {lang: sentence(rng, lang, 500) for lang in SYLLABLES}
    model = fit_languages(spark.createDataFrame([(t, lang) for lang, t in learnt.items()], "text string, lang string"))
    text = sentence(rng, "aa", 300) + " " + sentence(rng, "bb", 100)
    share, total = model.shares(text)
    assert total == len(grams(text))
    for lang, found in zip(SYLLABLES, share):
        own = set(grams(learnt[lang]))
        assert abs(found - sum(g in own for g in grams(text)) / total) < 0.01


def test_filter_keeps_known_languages_and_columns(spark):
    rng = random.Random(8)
    rows = [(i, sentence(rng, lang), lang, 3) for i, lang in enumerate(list(SYLLABLES) * 10)]
    docs = spark.createDataFrame([*rows, (100, "12 34", None, 3), (101, None, None, 3)], "doc_id long, text string, lang string, lang_pred int")
    kept = in_known_language(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == list(range(30))
    assert in_known_language(docs.limit(0)).collect() == []


def test_filter_drops_unlabelled_languages(spark):
    rng = random.Random(9)
    rows = [(i, sentence(rng, lang, 20 if i % 2 else 200), lang) for i, lang in enumerate(["aa", "bb"] * 60)]
    # A made-up third language that shares some syllables with the first.
    other = "ka mi zon wex quil dorb hast"
    speak = lambda n: " ".join("".join(rng.choice(other.split()) for _ in range(rng.randrange(1, 4))) for _ in range(n))
    rows += [(1000 + i, speak(30 if i % 2 else 200), None) for i in range(20)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert sorted(r.doc_id for r in in_known_language(docs).collect()) == list(range(120))


def test_every_text_counts(spark):
    # Each text has a letter of its own, so a model of some texts misses others.
    texts = [chr(0x4E00 + i) for i in range(3500)]
    model = fit_languages(spark.createDataFrame([(t, "zh") for t in texts], "text string, lang string"))
    assert all(model.shares(t)[0][0] == 1 for t in texts)


def test_limits_come_from_all_texts(spark):
    # The texts hold more or less of other letters; the limit follows the worst
    # two hundredth of those judged.
    rows = [("abcdefgh " * 4 + chr(0x4E00 + i) * (i % 997), "aa") for i in range(12000)]
    docs = spark.createDataFrame(rows, "text string, lang string")
    apart = F.pmod(F.xxhash64("text", F.lit(1)), F.lit(4)) == 0
    model = fit_languages(docs.filter(~apart))
    reached = sorted(float(x[0]) + (4 / n) ** 0.5 for x, n in (model.shares(r.text) for r in docs.filter(apart).collect()))
    low = reached[-(-len(reached) * 5 // 1000) - 1]
    assert language_limits(docs) == {"aa": pytest.approx(low / 2, abs=1e-12)}
