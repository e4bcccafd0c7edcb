"""Vector links against the full matrix of cosines."""

from __future__ import annotations

import numpy as np
import pytest

from tracelens.llm.vectors import link_vectors


def plain(rows, least):
    good = {i: (k, np.array(v, float)) for i, k, v in rows if k is not None and v and None not in v and np.isfinite(v).all() and any(v)}
    cos = lambda a, b: a @ b / np.linalg.norm(a) / np.linalg.norm(b)
    near = {i: [j for j in good if j != i and good[i][0] == good[j][0] and len(good[i][1]) == len(good[j][1]) and cos(good[i][1], good[j][1]) >= least] if i in good else [] for i, *_ in rows}
    group = {i: i for i in near}
    for _ in near:
        group = {i: min([group[i], *(group[j] for j in near[i])]) for i in near}
    return {i: (len(near[i]), group[i], group[i] == i) for i in near}


@pytest.mark.parametrize("block_rows", [1000, 30])
def test_equals_full_matrix(spark, block_rows):
    """Small blocks make labels use pivots and split their cells."""
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(6, 5))
    rows = [(i, int(i % 3 > 0), (centres[i % 6] + rng.normal(size=5) * 0.5).tolist()) for i in range(300)]
    rows += [(300 + i, 1, (centres[1] + rng.normal(size=5) * 0.01).tolist()) for i in range(80)]
    rows += [(500, 1, None), (501, None, [1.0] * 5), (502, 1, [0.0] * 5), (503, 1, [float("nan")] * 5), (504, 1, []), (505, 1, [1.0, None]), (506, 1, [float("inf"), 1.0]), (507, 1, [1.0, 2.0]), (508, 1, [2e200, 4e200])]
    table = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, label int, embedding array<double>, cell string")
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in link_vectors(table, block_rows=block_rows).collect()}
    want = plain([r for r in rows if r[0] != 508], 0.93) | {507: (1, 507, True), 508: (1, 507, False)}
    assert got == want


def test_empty_table_and_repeated_rows(spark):
    table = spark.createDataFrame([(1, 1, [1.0, 0.0]), (1, 1, [1.0, 0.0]), (None, 1, [1.0, 0.0]), (2, 1, [1.0, 0.1])], "vec_id long, label int, embedding array<float>")
    got = sorted((r.vec_id or 0, r.n_links, r.component_id) for r in link_vectors(table).collect())
    assert got == [(0, 0, None), (1, 1, 1), (1, 1, 1), (2, 1, 1)]
    assert link_vectors(table.limit(0)).collect() == []
