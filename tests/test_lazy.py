"""Building an analysis starts no Spark job; only the caller's action does."""

from __future__ import annotations

import inspect

import pytest

from tracelens.plans import constraints, machines, resources, workload

RUNNERS = [
    (module, name)
    for module in (machines, workload, resources, constraints)
    for name, fn in inspect.getmembers(module, inspect.isfunction)
    if name.startswith("run_") and fn.__module__ == module.__name__
]


@pytest.mark.parametrize("module,name", RUNNERS, ids=[n for _, n in RUNNERS])
def test_building_starts_no_job(spark, root_small, module, name):
    tracker = spark.sparkContext.statusTracker()
    before = set(tracker.getJobIdsForGroup(None))
    df = getattr(module, name)(spark, root_small)
    assert set(tracker.getJobIdsForGroup(None)) == before, name
    assert df.columns


@pytest.mark.parametrize("module,name", RUNNERS, ids=[n for _, n in RUNNERS])
def test_no_pairwise_operators(spark, root_small, module, name):
    df = getattr(module, name)(spark, root_small)
    plan = df._jdf.queryExecution().executedPlan().toString()
    for op in ("CartesianProduct", "BroadcastNestedLoopJoin", "PythonUDF", "BatchEvalPython", "ArrowEvalPython"):
        assert op not in plan, (name, op)
