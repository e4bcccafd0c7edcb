"""The whole pipeline on a few made-up documents."""

from __future__ import annotations

import os
import random

import corpus_pipeline


def test_stages_on_small_corpus(spark, scratch):
    rng = random.Random(4)
    prose = lambda n: " ".join(rng.choice("the of and to in cat dog sun tree house".split()) + rng.choice(["", "s", "ing"]) for _ in range(n))
    passage = prose(120)
    texts = {i: prose(150) for i in range(20)}
    texts |= {20: texts[0], 21: passage + prose(200), 22: prose(260) + passage, 23: "12 34 !!", 24: None, 25: ""}
    short = " ".join(prose(51).split()[:51])
    texts |= {27: prose(200) + " " + short, 28: short + " " + prose(180)}
    texts[26] = prose(150) + " password = 'madeupvalue1' " + prose(30)
    rows = [(i, t, "en", "web", len(t or "")) for i, t in texts.items()]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(os.path.join(scratch, "documents.parquet"))
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, scratch)
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        kept[name] = {r.doc_id: r.text for r in docs.collect()}
    assert set(kept["language"]) == set(texts) - {23, 24, 25}
    assert set(kept["near_duplicates"]) == set(texts) - {20, 23, 24, 25}
    assert set(kept["repeated_passages"]) == set(kept["near_duplicates"])
    assert all(passage[20:] not in kept["repeated_passages"][i] for i in (21, 22))
    assert all(short[20:-20] not in kept["repeated_passages"][i] for i in (27, 28))
    assert kept["repeated_passages"][5] == texts[5]
    assert "madeupvalue1" not in kept["secrets"][26] and "[secret]" in kept["secrets"][26]
    batches = corpus_pipeline.run(spark, scratch).collect()
    assert {r.doc_id for r in batches} == set(kept["secrets"])


def test_empty_corpus(spark, scratch):
    spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long").write.parquet(os.path.join(scratch, "documents.parquet"))
    assert corpus_pipeline.run(spark, scratch).collect() == []


def test_repeated_rows_leave_one(spark, scratch):
    rng = random.Random(6)
    first, second, third = (" ".join(rng.choice("the of and to in cat dog sun tree house".split()) for _ in range(150)) for _ in range(3))
    rows = [(1, first)] * 3 + [(None, second)] * 2 + [(2, third), (None, third)]
    docs = spark.createDataFrame([(i, t, "en", "web", len(t)) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, scratch)
    assert sorted((r.doc_id or 0, r.text) for r in docs.collect()) == [(0, second), (1, first), (2, third)]
