"""The segmented peak sweep against a brute-force scan of every instant.
The intervals are made up for the test."""

from __future__ import annotations

import random

from tracelens.operators.intervals import peak_overlap


def _brute(rows):
    out = {}
    for k in {r[0] for r in rows}:
        mine = [r for r in rows if r[0] == k]
        instants = {s for _, s, _, _ in mine}
        best = 0.0
        for t in instants:
            best = max(best, sum(a for _, s, e, a in mine if s <= t < e))
        out[k] = best
    return out


def test_peaks_match_brute_force(spark):
    rng = random.Random(5)
    rows = []
    for k in range(1, 7):
        n = 400 if k == 1 else 30  # key 1 is busy and spans many buckets
        for _ in range(n):
            s = rng.randrange(0, 50) * 10
            e = s + rng.choice([0, 0, 10, 20, 35, 100])  # empty intervals and shared instants
            rows.append((k, s, e, rng.choice([0.0, 0.125, 0.25, 0.5])))
    rows.append((9, 5, 5, 1.0))  # a key with only an empty interval
    df = spark.createDataFrame(rows, "k long, s long, e long, a double")
    from pyspark.sql import functions as F

    got = {r.k: r.peak for r in peak_overlap(df, "k", F.col("s"), F.col("e"), F.col("a"), bucket=40).collect()}
    want = _brute(rows)
    assert got == want
