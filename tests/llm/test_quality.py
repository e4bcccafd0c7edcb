"""Quality counts against plain loops, and the line model on made-up pages."""

from __future__ import annotations

import random
import re
from itertools import product

import numpy as np
import pytest

from tracelens.llm.quality import LineModel, fit_line_model, judge_quality, learn_line_model, line_features, measure


def plain(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    seen, again = set(), 0
    for line in text.split("\n"):
        if re.search(r"[^\x20\x09-\x0D]", line):
            again += line in seen
            seen.add(line)
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    covered = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(8)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), again, len(covered)


def sample(rng, junk):
    line = lambda: " ".join(rng.choice("the of öne and très cat") + ("%%%" if junk else "") for _ in range(rng.randrange(4, 30)))
    return "\n".join(line() for _ in range(rng.randrange(2, 9)))


def test_counts_match_plain_loops():
    rng = random.Random(1)
    model = fit_line_model([], [])
    texts = ["", " \n ", "a", "a a a a a a a a a", "x y\nx y\n\nx y z # *", "a b c d e f g h i a b c d e f g h a b c d e f g h"]
    texts += [" ".join(rng.choice("ab") for _ in range(rng.randrange(60))) + "\n\x0bé|" for _ in range(60)]
    for t in texts:
        assert measure(t.encode(), model)[:5] == plain(t), t


def test_model_and_odd_rows(spark):
    rng = random.Random(2)
    pages = [(i, sample(rng, i % 3 == 0), i % 3 != 0) for i in range(150)]
    docs = spark.createDataFrame([(i, t, 1) for i, t, _ in pages], "doc_id long, text string, kept int")
    labels = spark.createDataFrame([(i, int(g)) for i, _, g in pages if i < 90] + [(1000, None)], "doc_id long, quality int")
    model = learn_line_model(docs, labels)
    shares = [model.content_share(line_features(t.encode().split(b"\n"))[0]) > 0.5 for _, t, _ in pages]
    assert shares == [g for *_, g in pages]
    odd = spark.createDataFrame([(1, None), (1, None), (2, ""), (3, "long clean words " * 100_000), (None, "x")], "doc_id long, text string")
    got = {r.doc_id: r for r in judge_quality(odd, model).collect()}
    assert got[1].n_words == 0 and got[1].base_failed and not got[1].kept
    assert got[3].n_words == 300_000 and got[3].n_repeat_words == 300_000 and got[3].base_failed
    assert judge_quality(odd.limit(0), model).collect() == []


def test_decoding_equals_the_best_of_all_labellings():
    rng = np.random.default_rng(4)
    for _ in range(200):
        lines = rng.integers(1, 9)
        model = LineModel(rng.normal(size=6), rng.normal(size=(2, 2)))
        features = np.hstack([rng.random((lines, 6)), rng.integers(1, 100, (lines, 1))])
        odds = features[:, :-1] @ model.weights

        def score(labels):
            return sum(x for x, one in zip(odds, labels) if one) + sum(model.steps[a, b] for a, b in zip(labels, labels[1:]))

        best = np.array(max(product((0, 1), repeat=int(lines)), key=score))
        assert model.content_share(features) == pytest.approx(features[best == 1, -1].sum() / features[:, -1].sum())
