"""Ranked search against scoring every document for every query."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

from tracelens.llm import search as module
from tracelens.llm.search import rank_block, search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall("".join(c.lower() if c.isascii() else c for c in text or ""))


def plain_search(docs, items, k):
    counted = [(i, Counter(terms(t))) for i, t in docs]
    counted = [(i, c, c.total()) for i, c in counted if c]
    total, length = len(counted), sum(n for *_, n in counted)
    spread = Counter(t for _, c, _ in counted for t in c)
    out = []
    for key, text in items:
        scores = []
        for i, c, n in counted:
            m = 25 + 75 * n * total // length
            score = sum(
                math.floor(1000 * math.log((2 * total + 2) / (2 * spread[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t in terms(text) if t in c
            )
            if score > 0:
                scores.append((-score, math.inf if i is None else i))
        out += [(key, rank, None if i == math.inf else i, -s) for rank, (s, i) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out, key=repr)


def found(spark, docs, items, k=10):
    docs = spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, score int").repartition(3)
    got = search(docs, spark.createDataFrame([(*i, 1) for i in items], "item_id long, text string, rank int"), k)
    assert got.columns == ["item_id", "rank", "doc_id", "score"]
    return sorted(map(tuple, got.collect()), key=repr)


def test_equals_scoring_everything(spark, monkeypatch):
    rng = random.Random(1)
    words = [f"w{i}" for i in range(200)] + ["É𝄞", "é𝄞", "The", "the", "K", "k"]
    weights = [1 / (i + 1) for i in range(len(words))]
    text = lambda n: rng.choice([" ", "_", "\n--"]).join(rng.choices(words, weights, k=n))
    docs = [(i, text(rng.choice([1, 5, 30, 200]))) for i in range(600)]
    docs += [(600 + i, docs[i % 7][1]) for i in range(300)]
    docs += [(5, docs[5][1]), (5, docs[5][1]), (None, docs[5][1]), (990, None), (991, ""), (992, "?!"), (993, "the " * 50_000)]
    items = [(i, text(rng.choice([1, 3, 40]))) for i in range(30)] + [(30, None), (31, "absent"), (32, "the the the w3"), (None, "w1 w2")]
    want = plain_search(docs, items, 10)
    assert found(spark, docs, items) == want
    monkeypatch.setattr(module, "BLOCK_TERMS", 100)  # several blocks of queries
    assert found(spark, docs, items) == want


def test_empty_tables(spark):
    assert found(spark, [], [(1, "a")]) == []
    assert found(spark, [(1, "a")], []) == []
    # The only term is in every document, so its weight is not positive.
    assert found(spark, [(i, "a") for i in range(3000)], [(1, "a")]) == []


def test_no_accumulators_for_documents_out_of_reach():
    import numpy as np

    rare = np.arange(10), np.full(10, 100)
    common = np.arange(1000), np.full(1000, 5)
    docs, scores = rank_block([rare, common], np.array([1, 1]), 1000, 10, 0)
    assert docs.tolist() == list(range(10)) and set(scores.tolist()) == {105}
    docs, _ = rank_block([rare, common], np.array([1, 1]), 1000, 10, 106)
    assert docs.tolist() == []
