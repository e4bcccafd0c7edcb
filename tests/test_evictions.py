"""Eviction analyses against SQL and brute force."""

from __future__ import annotations

import random

import numpy as np
import pytest

from tests.oracle import assert_same, duck
from tracelens.plans import evictions, reference_sql


@pytest.mark.parametrize("name", ["eviction_survival", "matched_evictions"])
@pytest.mark.parametrize("which", ["root_small", "root_medium", "root_odd"])
def test_matches_sql(spark, request, name, which):
    root = request.getfixturevalue(which)
    assert assert_same(getattr(evictions, f"run_{name}")(spark, root), duck(root), reference_sql(name)) > 0


@pytest.mark.parametrize("size", [0, 1, 2, 7, 64, 100])
def test_last_reaching(size):
    rng = np.random.default_rng(size)
    values = rng.integers(0, 20, size)
    ends, least = rng.integers(0, size + 1, 300), rng.integers(0, 22, 300)
    want = [max((i for i in range(e) if values[i] >= x), default=-1) for e, x in zip(ends, least)]
    assert evictions.last_reaching(values, ends, least).tolist() == want


def test_matches_across_many_ranges(spark):
    rng = random.Random(3)
    rows = [(1, 0.5 if i % 3 else None, rng.randrange(1, 300), i % 40, i // 40, i % 5, rng.randrange(1, 100), rng.choice([2, 4, None])) for i in range(1200)]
    names = ["priority", "cpu_request", "start_time", "job_id", "task_index", "machine_id", "duration", "outcome"]
    spans = spark.createDataFrame(rows, "priority int, cpu_request double, start_time long, job_id long, task_index int, machine_id long, duration long, outcome int")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # keeps the ranges small
    got = {(r.job_id, r.task_index): (r.match_start_time, r.match_job_id, r.match_task_index) for r in evictions.nearest_matches(spans).collect()}
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    rows = [dict(zip(names, r)) for r in rows]
    others = [r for r in rows if r["outcome"] != 2]
    want = {}
    for e in (r for r in rows if r["outcome"] == 2):
        alike = [(abs(o["start_time"] - e["start_time"]), o["start_time"], o["job_id"], o["task_index"]) for o in others if o["cpu_request"] == e["cpu_request"] and o["duration"] >= e["duration"]]
        if alike:
            want[e["job_id"], e["task_index"]] = min(alike)[1:]
    assert got == want
