"""Sketch differences against Python sets, and edits against plain slices."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from tracelens.llm.sketches import fingerprint_edits


def paragraphs(text):
    found = set()
    for line in text.split("\n"):
        while line:
            end = len(line) if len(line) < 150 else re.compile("[^.!?]*[.!?]*").match(line, 150).end()
            found.add(line[:end])
            line = line[end:]
    return found


def likeness(a, b):
    a, b = paragraphs(a), paragraphs(b)
    return len(a & b) / len(a | b) if a | b else 1.0


def fingerprints(spark, rows):
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, following string").repartition(5)
    return docs, fingerprint_edits(docs).collect()


def test_equals_sets_of_paragraphs(spark):
    rng = random.Random(4)
    lines = [f"Line {i} é𝄞." for i in range(400)]
    text = lambda n: rng.choice(["\n", " ", "\n\n"]).join(rng.choices(lines, k=n))
    rows = [(i * i, text(rng.choice([1, 3, 10, 40, 300]))) for i in range(200)]
    rows += [(50_000, None), (50_001, ""), (50_002, "x"), (50_003, "."), (-5, "\n".join(f"{i}." for i in range(20_000))), (-6, rows[3][1]), (-7, rows[3][1])]
    ordered = sorted(((i, t or "") for i, t in rows), reverse=True)
    following = {i: ordered[(at + 1) % len(ordered)][1] for at, (i, _) in enumerate(ordered)}
    text_of = dict(ordered)
    _, got = fingerprints(spark, rows)
    assert sorted(r.doc_id for r in got) == sorted(text_of)
    for r in got:
        own, half = text_of[r.doc_id], len(text_of[r.doc_id]) // 2
        edited = own[: len(own) - half] + following[r.doc_id][:half]
        assert (r.n_chars, r.edited_sha256) == (len(own), hashlib.sha256(edited.encode()).hexdigest())
        assert r.near_edited == pytest.approx(likeness(own, edited))
        assert r.near_next == pytest.approx(likeness(own, following[r.doc_id]))
    assert len({r.fingerprint for r in got if r.doc_id in (9, -6, -7)}) == 1
    assert len({r.fingerprint for r in got}) > 190


def test_repeated_rows_null_ids_and_few_rows(spark):
    _, got = fingerprints(spark, [(1, "a\nb"), (1, "a\nb"), (None, "c"), (None, None)])
    assert sorted((r.n_chars, r.near_next) for r in got) == [(0, 0.0), (1, 0.0), (3, 0.0), (3, 1.0)]
    _, got = fingerprints(spark, [(7, "a\nb\nc\nd")])
    assert [(r.near_next, r.near_edited) for r in got] == [(1.0, 0.5)]
    assert fingerprints(spark, [])[1] == []
