"""Workload analyses against their SQL statements, on three trace folders."""

from __future__ import annotations

import pytest

from tests.oracle import assert_same, duck
from tracelens.plans import reference_sql, workload

NAMES = [
    "job_retry_storms",
    "recurring_runtime_estimates",
    "constraint_wait_penalty",
    "machine_preemptions",
    "job_queue_backlog",
    "jobs_per_class",
    "tasks_per_class",
    "distinct_tasks_per_class",
    "job_termination_rate",
    "task_termination_rate",
    "termination_breakdown",
    "eviction_probability_by_class",
    "eviction_rate_by_priority",
    "job_locality",
    "job_locality_summary",
    "job_locality_histogram",
    "job_spread",
    "task_placements",
    "rescheduling_after_eviction",
    "eviction_reschedules",
    "machine_reuse_after_eviction",
    "job_lifecycles",
    "task_attempts",
    "scheduling_delay_by_class",
    "hourly_event_counts",
    "recurring_job_outcomes",
]


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("which", ["root_small", "root_medium", "root_odd"])
def test_matches_sql(spark, request, name, which):
    root = request.getfixturevalue(which)
    df = getattr(workload, f"run_{name}")(spark, root)
    assert_same(df, duck(root), reference_sql(name))


def test_preemptions_with_short_buckets(spark):
    import os

    from tracelens.sources.tables import read_table

    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    te = read_table(spark, root, "task_events")
    # One-second buckets put most evictions and the placements after them in
    # different buckets.
    split = workload.machine_preemptions(te, bucket=1_000_000)
    assert assert_same(split, duck(root), reference_sql("machine_preemptions")) > 0
