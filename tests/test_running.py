"""Running totals over ranges against a plain loop."""

from __future__ import annotations

import random

from tracelens.operators.running import totals_before


def test_totals_of_earlier_rows(spark):
    rng = random.Random(1)
    rows = [(g, at, rng.randrange(10)) for g, n in ((None, 500), (1, 3), (2, 1)) for at in rng.sample(range(10_000), n)]
    df = spark.createDataFrame(rows, "g int, at long, n int").repartition(7)
    got = totals_before(df, ["g"], "at", sums=["n"], maxima=["at"]).collect()
    assert len(got) == len(rows)
    for r in got:
        earlier = [row for row in rows if row[0] == r.g and row[1] < r["at"]]
        assert r.n_before == sum(n for *_, n in earlier)
        assert r.at_before == max((at for _, at, _ in earlier), default=None)
    assert totals_before(df.limit(0), [], "at", sums=["n"]).collect() == []
