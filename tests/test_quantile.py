"""Exact weighted quantiles on small made-up rows, and how often they shuffle."""

from __future__ import annotations

import random
from collections import defaultdict

from tracelens.operators.quantile import weighted_quantile
from tracelens.plans import resources


def _shuffles(df) -> list[str]:
    """The keys of each shuffle in the plan that ran; reused ones count once."""
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    lines = (line.strip(" :+-*|") for line in plan.splitlines())
    return [line for line in lines if line.startswith("Exchange hashpartitioning")]


def _by_hand(rows, percent):
    groups = defaultdict(lambda: defaultdict(int))
    for a, b, value, weight in rows:
        if value is not None:
            groups[a, b][value] += weight
    found = {}
    for group, sums in groups.items():
        total, so_far = sum(sums.values()), 0
        for value in sorted(sums):
            so_far += sums[value]
            if so_far * 100 >= total * percent:
                found[group] = value
                break
    return found


def test_null_keys_and_values_repeats_and_numbers_up_to_zero(spark):
    draw = random.Random(3)
    values = [None, -2.0, 0.0, 0.25, 0.2501, 0.5, 3.0, *(draw.random() for _ in range(40))]
    rows = [(draw.choice([None, "a", "b"]), draw.choice([None, 1, 2]), draw.choice(values), draw.randint(1, 9)) for _ in range(900)]
    rows += rows[:50] + [("only null", 1, None, 5)]
    df = spark.createDataFrame(rows, "a string, b int, v double, w long")
    for percent in (1, 50, 99, 100):
        got = weighted_quantile(df, ["a", "b"], "v", "w", percent)
        assert got.columns == ["a", "b", "v"]
        assert {(r.a, r.b): r.v for r in got.collect()} == _by_hand(rows, percent)
    assert weighted_quantile(df.limit(0), ["a", "b"], "v", "w", 50).collect() == []


def test_rightsizing_shuffles_values_by_name_once(spark, root_small):
    found = _shuffles(resources.run_request_rightsizing(spark, root_small))
    by_name = [s for s in found if "needed" in s and ("_group" in s or "logical_job_name" in s)]
    # The values of the slice that holds the quantile carry the weight before it.
    by_name = [s for s in by_name if "_before" not in s]
    assert len(by_name) == 1, by_name


def test_all_values_are_neither_sorted_nor_broadcast_for_the_join(spark):
    df = spark.range(1000).selectExpr("id % 7 AS k", "id / 10 AS v", "id + 1 AS w")
    found = weighted_quantile(df, ["k"], "v", "w", 90)
    found.collect()
    plan = found._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert "ShuffledHashJoin" in plan
    assert "SortMergeJoin" not in plan and "BroadcastHashJoin" not in plan
