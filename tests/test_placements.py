"""Placement analyses against their SQL statements, on three trace folders."""

from __future__ import annotations

import pytest

from tests.oracle import assert_same, duck
from tracelens.plans import placements, reference_sql

NAMES = [
    "placement_history",
    "lost_work_by_outcome",
    "machine_excess_evictions",
    "outage_impact",
    "cluster_utilisation_by_hour",
    "eviction_rate_by_load",
    "placement_totals",
    "fleet_incidents",
    "job_stragglers",
    "memory_growth",
]


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("which", ["root_small", "root_medium", "root_odd"])
def test_matches_sql(spark, request, name, which):
    root = request.getfixturevalue(which)
    df = getattr(placements, f"run_{name}")(spark, root)
    assert assert_same(df, duck(root), reference_sql(name)) > 0
