"""Co-location components against brute-force pairs, and the components
operator on small made-up graphs."""

from __future__ import annotations

import pytest
from tracelens.operators.graph import connected_components


def test_components_of_a_long_chain_and_isolated_nodes(spark):
    n = 200
    nodes = spark.createDataFrame([(i,) for i in range(n + 3)], "node long")
    # A chain in shuffled label order, plus a separate triangle; nodes n..n+2 stay alone.
    order = [(i * 37) % n for i in range(n)]
    edges = [(order[i], order[i + 1]) for i in range(0, n - 1) if i != 99]
    df = spark.createDataFrame(edges + [(order[99], order[99])], "src long, dst long")
    got = {r.node: r.component for r in connected_components(nodes, df).collect()}
    first, second = order[:100], order[100:]
    assert all(got[v] == min(first) for v in first)
    assert all(got[v] == min(second) for v in second)
    assert all(got[v] == v for v in range(n, n + 3))
