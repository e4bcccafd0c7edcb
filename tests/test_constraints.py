"""Constraint analyses against brute-force SQL, on three trace folders."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same, duck
from tracelens.plans import constraints, reference_sql
from tracelens.schemas import MACHINE_ATTRIBUTES, MACHINE_EVENTS, TASK_CONSTRAINTS

NAMES = [
    "attribute_churn",
    "placement_constraint_violations",
    "machine_attribute_snapshot",
    "task_eligible_machines",
    "constraint_selectivity",
    "constrained_task_evictions",
]


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("which", ["root_small", "root_medium", "root_odd"])
def test_matches_sql(spark, request, name, which):
    root = request.getfixturevalue(which)
    df = getattr(constraints, f"run_{name}")(spark, root)
    assert_same(df, duck(root), reference_sql(name))


def test_thresholds_among_many_values(spark):
    machines = [(i, v) for i, v in enumerate(["5", "5", "-3", "7", "07", "x", None, "99999999999", "5"])]
    snap = spark.createDataFrame([(m, "a", v) for m, v in machines] + [(50, "b", "1")], "machine_id long, attribute_name string, attribute_value string")
    wanted = [("a", op, v) for op in range(4) for v in (None, "5", "6", "7", "x", "-4", "99999999999", "absent")] + [("c", op, v) for op in range(4) for v in (None, "1")]
    asked = spark.createDataFrame(wanted, "attribute_name string, comparison_operator int, attribute_value string")
    number = lambda v: int(v) if v is not None and v.lstrip("-").isdigit() else None

    def meets(op, want, has, value):
        if op < 2:
            return (has and want in (None, value)) == (op == 0)
        if not has or number(value) is None or number(want) is None:
            return False
        return number(value) < number(want) if op == 2 else number(value) > number(want)

    for r in constraints.machines_meeting(asked, snap, F.lit(20)).collect():
        fleet = [(r.attribute_name == "a", v) for _, v in machines] + [(False, None)] * 11
        assert r.num_machines == sum(meets(r.comparison_operator, r.attribute_value, *m) for m in fleet), r


def test_machines_are_matched_in_blocks(spark):
    values = [i // 2 for i in range(1, 6000)]  # most values on two machines
    attributes = spark.createDataFrame([(0, i, "a", str(v), False) for i, v in enumerate(values)], MACHINE_ATTRIBUTES)
    fleet = spark.createDataFrame([(0, i, 0, None, None, None) for i in range(6100)], MACHINE_EVENTS)
    asked = [(0, 1, 0, 3, "a", "10"), (0, 1, 0, 1, "a", "2000"), (0, 2, 0, 1, "a", "7"), (0, 3, 0, 2, "a", "5"), (0, 3, 0, 3, "a", "4")]
    asked = spark.createDataFrame(asked, TASK_CONSTRAINTS)
    got = {r.job_id: r.num_eligible_machines for r in constraints.task_eligible_machines(asked, attributes, fleet).collect()}
    assert got == {1: sum(v > 10 and v != 2000 for v in values), 2: 6098, 3: 0}

    # A constraint that nearly all machines meet has a row per block, not per machine.
    snap = constraints.machine_attribute_snapshot(attributes)
    placed = snap.join(constraints._in_blocks(constraints._alike(snap, asked)), "machine_id")
    masks = constraints._satisfying(asked.filter("job_id = 1"), placed)
    assert masks.count() < 150
