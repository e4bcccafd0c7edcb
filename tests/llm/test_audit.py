"""Filter audits against filters applied one after another in plain Python."""

from __future__ import annotations

import random
import re
from itertools import permutations

from tracelens.llm.audit import MEASURES, audit_filters

WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def fails(row, rows) -> set[str]:
    doc_id, text, _ = row
    text = text or ""
    words = WORDS.findall(text)
    return {
        name
        for name, failed in {
            "A": len(words) < 50,
            "B": 100 * len(set(words)) < 65 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
            "D": re.search(r"[#$%&*|]", text) is not None,
            "E": doc_id is not None and any(i is not None and i < doc_id and (t or "") == text for i, t, _ in rows),
        }.items()
        if failed
    }


def plain_audit(rows, good, toxic):
    out = {}
    failed = [fails(r, rows) for r in rows]
    for part in {r[2] or "" for r in rows}:
        mine = [(r[0], f) for r, f in zip(rows, failed) if (r[2] or "") == part]
        by_filter = dict.fromkeys("ABCDE", 0)
        for order in map("".join, permutations("ABCDE")):
            left = mine
            for step, name in enumerate(order, 1):
                gone = [(i, f) for i, f in left if name in f]
                left = [(i, f) for i, f in left if name not in f]
                by_filter[name] += len(gone)
                out[part, order, step] = [
                    len(left),
                    len(gone),
                    sum(name in f for _, f in mine) - len(gone),
                    sum(f == {name} for _, f in mine),
                    sum(i in good for i, _ in gone),
                    sum(i in toxic for i, _ in gone),
                ]
        for (p, order, step), row in out.items():
            if p == part:
                row.append(by_filter[order[step - 1]])
    return out


def test_equals_filters_applied_in_turn(spark):
    rng = random.Random(5)
    words = [f"w{i}" for i in range(70)] + ["É𝄞", "Big", "a b", "x y"]
    texts = [" ".join(rng.choices(words, k=rng.choice([5, 49, 50, 60, 120]))) for _ in range(40)]
    texts += [t.upper() for t in texts[:10]] + [t + " 5%" for t in texts[10:20]] + ["", None, "A" * 5 + "é" * 95, "A" * 6 + "b" * 94, "w " * 30_000]
    rows = [(i, rng.choice(texts), rng.choice(["x", "y", None, ""])) for i in range(300)]
    rows += [rows[7], rows[7], (None, texts[0], "x"), (None, texts[0], "x")]
    good, toxic = set(range(0, 300, 3)), set(range(0, 300, 7))
    labels = [(i, int(i in good), int(i in toxic)) for i in range(300)] + [(0, 0, None), (None, 1, 1)]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, source string, mask int")
    got = audit_filters(docs, spark.createDataFrame(labels, "doc_id long, quality int, toxic int")).collect()
    assert {(r.part, r.filter_order, r.step): [r[m] for m in MEASURES] for r in got} == plain_audit(rows, good, toxic)
    assert len(got) == 3 * 600


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    assert audit_filters(docs, spark.createDataFrame([], "doc_id long, quality int, toxic int")).collect() == []
