"""Repeated strings against a dictionary of every string."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from tracelens.llm.passages import remove_repeats, suffix_array, without_repeats


def plain_removal(texts, length):
    seen = Counter(t[i : i + length] for t in texts for i in range(len(t) - length + 1))
    for t in texts:
        gone = [False] * len(t)
        for i in range(len(t) - length + 1):
            if seen[t[i : i + length]] > 1:
                gone[i : i + length] = [True] * length
        spans = sum(g and (i == 0 or not gone[i - 1]) for i, g in enumerate(gone))
        yield bytes(b for b, g in zip(t, gone) if not g), spans


def corpus(rng):
    word = lambda: "".join(rng.choice("abcdeé ") for _ in range(rng.randrange(2, 9)))
    prose = lambda n: " ".join(word() for _ in range(n))
    shared = [prose(40) for _ in range(3)]
    texts = [None, "", "short", "short", prose(50), "x" * 900, "ab" * 300 + prose(20)]
    texts += [prose(rng.randrange(60)) + rng.choice(shared) + prose(rng.randrange(60)) for _ in range(60)]
    texts += [texts[20], texts[20], shared[0][:90], shared[0] + shared[1]]
    base = prose(80)
    for _ in range(40):
        at = rng.randrange(len(base))
        texts.append(base[:at] + rng.choice("xyz") + base[at + 1 :])
    return texts


def test_suffix_order():
    rng = random.Random(1)
    for _ in range(50):
        text = bytes(rng.choice(b"\x00ab\xff") for _ in range(rng.randrange(80)))
        assert suffix_array(text, 100).tolist() == sorted(range(len(text)), key=lambda i: text[i:])


@pytest.mark.parametrize("cell_rows", [1000, 7])
def test_equals_dictionary(spark, cell_rows):
    """Small parts split the frequent cells, with the same result."""
    texts = corpus(random.Random(3))
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, key string").repartition(5)
    raw = [(t or "").encode() for t in texts]
    want = dict(enumerate(plain_removal(raw, 100)))
    got = remove_repeats(docs, length=100, cell_rows=cell_rows).collect()
    assert len(got) == len(texts)
    for r in got:
        assert (bytes(r.kept), r.n_spans) == want[r.doc_id], r.doc_id
        assert (r.n_bytes, r.n_removed) == (len(raw[r.doc_id]), len(raw[r.doc_id]) - len(r.kept))


def test_empty_table_and_repeated_rows(spark):
    docs = spark.createDataFrame([(None, "z" * 50 + "y" * 400), (None, "z" * 50 + "y" * 400), (1, "w" * 300_000)], "doc_id long, text string")
    assert sorted((r.n_bytes, r.n_removed) for r in remove_repeats(docs).collect()) == [(450, 450), (450, 450), (300_000, 300_000)]
    assert remove_repeats(docs.limit(0)).collect() == []


def test_documents_keep_their_columns(spark):
    shared = "".join(chr(200 + i * 7 % 300) for i in range(260))
    rows = [(1, "one é" + shared + "end", "a"), (2, "two ǩ" + shared, "b"), (3, None, "c"), (4, "alone", None), (5, "q" * 800, "d")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, kept string")
    left = without_repeats(docs)
    assert left.columns == docs.columns
    assert {r.doc_id: (r.text, r.kept) for r in left.collect()} == {1: ("one end", "a"), 2: ("two ", "b"), 3: (None, "c"), 4: ("alone", None)}
