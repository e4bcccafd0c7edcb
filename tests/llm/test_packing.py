"""Bucket bounds against every possible choice, and batches that hold every
token once within the budget."""

from __future__ import annotations

import os
import random
from collections import defaultdict
from itertools import combinations

from tracelens.llm.packing import optimal_bounds, pack, pack_documents


def padding(histogram, bounds):
    return sum(n * (min(b for b in bounds if b >= length) - length) for length, n in histogram.items())


def test_bounds_are_optimal():
    rng = random.Random(3)
    for _ in range(40):
        histogram = {rng.randrange(40): rng.randrange(1, 30) for _ in range(rng.randrange(1, 9))}
        k, top = rng.randrange(1, 5), max(histogram)
        rest = [length for length in histogram if length != top]
        best = min(padding(histogram, [*c, top]) for r in range(min(k, len(histogram))) for c in combinations(rest, r))
        got = optimal_bounds(histogram, k)
        assert len(got) <= k and got == sorted(got) and padding(histogram, got) == best
    assert optimal_bounds({}, 4) == []


def test_batches_hold_every_token_once(spark):
    rng = random.Random(4)
    rows = [(i, int(rng.expovariate(0.02))) for i in range(500)] + [(900, 0), (901, None), (902, 64), (903, 65), (None, 7), (None, 7)]
    got = pack(spark.createDataFrame(rows, "id long, tokens long"), context=64, budget=256, buckets=5, slice_rows=50).collect()
    sums, batches = defaultdict(int), defaultdict(list)
    for r in got:
        sums[r.id] += r.n_tokens
        assert r.start == r.piece * 64 and r.n_tokens <= r.padded_tokens <= 64
        batches[r.padded_tokens, r.batch].append(r.slot)
    assert sums == {i: sum(n or 0 for j, n in rows if j == i) for i, _ in rows}
    assert len({b for b, _ in batches}) <= 5
    for (bound, batch), slots in batches.items():
        assert sorted(slots) == list(range(len(slots))) and len(slots) * bound <= 256
        last = max(b for p, b in batches if p == bound)
        assert batch == last or len(slots) == 256 // max(bound, 1)


def test_texts_and_empty_table(spark):
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    docs = spark.createDataFrame([(1, "one two", 5), (2, None, 6), (3, "", 7), (4, "long word " * 30_000, 8)], "doc_id long, text string, batch int")
    got = pack_documents(docs, ranks).collect()
    assert {r.doc_id: r.n_tokens for r in got if r.doc_id < 4} == {1: 2, 2: 0, 3: 0}
    assert sum(r.n_tokens for r in got if r.doc_id == 4) >= 60_000
    assert pack_documents(docs.limit(0), ranks).collect() == []
