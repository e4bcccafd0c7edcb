"""Machine analyses against their SQL statements, on three trace folders."""

from __future__ import annotations

import pytest

from tests.oracle import assert_same, duck
from tracelens.plans import machines, reference_sql

NAMES = [
    "machine_return_capacity",
    "machine_failure_recurrence",
    "machine_capacity",
    "machine_downtime",
    "machine_removals",
    "cpu_capacity_summary",
    "cpu_capacity_histogram",
    "maintenance_power_loss",
    "maintenance_rate_by_cpu",
    "machine_commitment",
    "overcommitment_rate",
    "machine_evictions",
    "top_evicting_machines",
    "machine_availability",
    "cluster_capacity_by_hour",
    "machine_configurations",
    "concurrent_overcommitment",
]


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("which", ["root_small", "root_medium", "root_odd"])
def test_matches_sql(spark, request, name, which):
    root = request.getfixturevalue(which)
    df = getattr(machines, f"run_{name}")(spark, root)
    assert_same(df, duck(root), reference_sql(name))


def test_return_capacity_on_the_larger_trace(spark):
    import os

    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    got = machines.run_machine_return_capacity(spark, root)
    assert assert_same(got, duck(root), reference_sql("machine_return_capacity")) > 0
