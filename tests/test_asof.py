"""The bucketed as-of lookup against a brute-force search of the history.
The attribute histories and lookups are made up for the test."""

from __future__ import annotations

import random

from tracelens.plans.constraints import attributes_as_of


def _brute(changes, m, name, at):
    rows = [c for c in changes if c[1] == m and c[2] == name and c[0] <= at]
    if not rows:
        return (False, None)
    key = lambda c: (c[0], c[4], (c[3] is not None, c[3] or ""))  # time, deletion after set, value NULL first
    t, _, _, value, deleted = max(rows, key=key)
    return (False, None) if deleted else (True, value)


def test_as_of_matches_brute_force(spark):
    rng = random.Random(3)
    changes = []
    for m in range(1, 5):
        for name in ("a", "b"):
            for _ in range(rng.randrange(0, 40)):
                t = rng.randrange(0, 30) * 7
                deleted = rng.random() < 0.2
                value = None if deleted or rng.random() < 0.1 else str(rng.randrange(5))
                changes.append((t, m, name, value, deleted))
    asks = [(i, rng.randrange(1, 6), rng.choice("abc"), rng.randrange(0, 30) * 7) for i in range(300)]
    ma = spark.createDataFrame(changes, "time long, machine_id long, attribute_name string, attribute_value string, attribute_deleted boolean")
    req = spark.createDataFrame(asks, "id long, machine_id long, attribute_name string, at long")
    got = {r.id: (r.present, r.value) for r in attributes_as_of(req, ma, bucket=25).collect()}
    want = {i: _brute(changes, m, name, at) for i, m, name, at in asks}
    assert got == want
