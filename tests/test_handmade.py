"""A hand-sized trace with the awkward cases spelled out, and the answers
worked out by hand. The rows are made up for the test."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from tracelens.plans import machines, resources, workload
from tracelens.schemas import JOB_EVENTS, MACHINE_EVENTS, TASK_EVENTS, TASK_USAGE

# machine_events: time, machine_id, event_type, cpu_capacity
MACHINES = [
    (0, 1, 0, 0.5),
    (0, 2, 0, 0.5),
    (0, 3, 0, 1.0),
    (0, 4, 0, None),  # capacity never known
    (0, 5, 0, 0.25),  # never removed
    (10, 1, 1, 0.5),
    (20, 1, 2, 1.0),  # UPDATE during an outage
    (30, 1, 0, 0.5),
    (40, 3, 1, 1.0),
    (50, 3, 1, 1.0),  # repeated REMOVE
    (60, 3, 0, 0.25),  # returns with another capacity
    (70, 4, 1, None),
    (80, 4, 0, None),
    (100, 2, 1, 0.5),  # never returns
    (200, 1, 2, 1.0),  # UPDATE must not extend the span
]

# job_events: time, job_id, event_type, scheduling_class
JOBS = [
    (0, 10, 0, 0),
    (90, 10, 4, 0),
    (0, 20, 0, 1),
    (50, 20, 5, 1),
    (0, 30, 0, None),
    (60, 30, 3, None),
    (0, 40, 0, 1),
    (70, 40, 4, 1),
]

# task_events: time, job_id, task_index, machine_id, event_type, scheduling_class, cpu_request, memory_request
TASKS = [
    (0, 10, 0, None, 0, 0, 0.25, 0.125),
    (1, 10, 0, 1, 1, 0, 0.25, 0.125),
    (5, 10, 0, 1, 2, 0, 0.25, 0.125),
    (6, 10, 0, None, 0, 0, 0.25, 0.125),  # SUBMIT between EVICT and SCHEDULE
    (7, 10, 0, 1, 1, 0, 0.25, 0.125),  # back on the same machine
    (9, 10, 0, 1, 4, 0, 0.25, 0.125),
    (1, 10, 1, 2, 1, 0, 0.5, 0.25),  # request equals capacity
    (5, 10, 1, 2, 2, 0, 0.5, 0.25),
    (5, 10, 1, 3, 1, 0, 0.75, 0.25),  # tied time and a changed request
    (9, 10, 1, 3, 5, 0, 0.75, 0.25),
    (2, 20, 0, 1, 1, 1, 0.125, 0.5),
    (8, 20, 0, 1, 5, 1, 0.125, 0.5),
    (0, 20, 1, None, 0, 1, None, None),  # never scheduled
    (3, 50, 0, 4, 1, None, 0.25, None),
    (4, 50, 0, 4, 2, None, 0.25, None),  # evicted with a NULL class
    (1, 60, 0, 1, 2, 2, None, None),  # evicted with no SCHEDULE in the slice
]

# task_usage: job_id, task_index, machine_id, cpu_usage, canonical_memory_usage, maximum_cpu_usage
USAGE = [
    (10, 0, 1, 0.125, 0.125, 0.25),
    (10, 0, 1, 0.375, 0.125, 0.5),
    (10, 1, 2, 0.5, 0.25, 0.75),
    (10, 1, 3, 0.25, None, 0.5),
    (20, 0, 1, 0.125, 0.25, 0.25),
    (50, 0, 4, 0.25, None, None),  # NULL machine measures
]


def _frame(spark, schema, names, rows):
    df = spark.createDataFrame(rows, ", ".join(f"{n} {schema[n].dataType.simpleString()}" for n in names))
    return df.select(*[F.col(f.name) if f.name in names else F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields])


@pytest.fixture(scope="module")
def trace(spark):
    me = _frame(spark, MACHINE_EVENTS, ["time", "machine_id", "event_type", "cpu_capacity"], MACHINES)
    je = _frame(spark, JOB_EVENTS, ["time", "job_id", "event_type", "scheduling_class"], JOBS)
    te = _frame(
        spark,
        TASK_EVENTS,
        ["time", "job_id", "task_index", "machine_id", "event_type", "scheduling_class", "cpu_request", "memory_request"],
        TASKS,
    )
    te = te.withColumn("priority", F.lit(0))
    tu = _frame(
        spark,
        TASK_USAGE,
        ["job_id", "task_index", "machine_id", "cpu_usage", "canonical_memory_usage", "maximum_cpu_usage"],
        USAGE,
    ).withColumn("start_time", F.lit(600_000_001).cast("bigint")).withColumn("end_time", F.lit(900_000_001).cast("bigint"))
    return me, je, te, tu


def close(a, b, tol=1e-6):
    return a is not None and math.isclose(a, b, rel_tol=tol, abs_tol=tol)


def test_capacity_summary(trace):
    me = trace[0]
    r = machines.cpu_capacity_summary(me).first()
    assert r["count"] == 4 and close(r["mean"], 0.5625) and close(r["stddev"], 0.314576)
    assert r["min"] == 0.25 and r["max"] == 1.0


def test_outages_and_power(trace):
    me = trace[0]
    down = machines.machine_downtime(me).collect()
    assert len(down) == 3 and sum(r.downtime for r in down) == 40
    r = machines.maintenance_power_loss(me).first()
    assert close(r.total_available_power, 225) and close(r.total_lost_power, 20)
    assert close(r.percentage_lost, 8.888889)


def test_removals_per_capacity(trace):
    got = {r.cpu: (r.total_removals, r.num_machines) for r in machines.maintenance_rate_by_cpu(trace[0]).collect()}
    assert got == {0.25: (0, 1), 0.5: (2, 2), 1.0: (2, 1)}


def test_class_mix(trace):
    _, je, te, _ = trace
    assert {r[0]: r[1] for r in workload.jobs_per_class(je).collect()} == {0: 1, 1: 2}
    assert {r[0]: r[1] for r in workload.tasks_per_class(te).collect()} == {0: 10, 1: 3, 2: 1}


def test_termination_rates(trace):
    _, je, te, _ = trace
    r = workload.job_termination_rate(je).first()
    assert (r.killed_jobs, r.total_jobs) == (3, 4)
    r = workload.job_termination_rate(je, (2, 3, 5)).first()
    assert (r.killed_jobs, r.total_jobs) == (2, 4)
    r = workload.task_termination_rate(te).first()
    assert (r.killed_tasks, r.total_tasks) == (4, 6)
    r = workload.task_termination_rate(te, (2, 3, 5)).first()
    assert (r.killed_tasks, r.total_tasks) == (5, 6)


def test_eviction_probability_keeps_null_class(trace):
    got = {r.scheduling_class: (r.evicted_tasks, r.total_tasks) for r in workload.eviction_probability_by_class(trace[2]).collect()}
    assert got == {0: (2, 2), 1: (0, 2), 2: (1, 1), None: (1, 1)}


def test_locality(trace):
    r = workload.job_locality_summary(trace[2]).first()
    assert r["count"] == 3 and close(r["mean"], 0.916667) and close(r["stddev"], 0.144338)
    assert r["min"] == 0.75 and r["max"] == 1.0


def test_request_usage_correlations(trace):
    _, _, te, tu = trace
    assert resources.request_vs_usage(te, tu).count() == 3
    r = resources.request_usage_correlation(te, tu).first()
    assert close(r.cpu_corr, 0.981981) and close(r.memory_corr, 0.755929)
    r = resources.request_usage_correlation_raw(te, tu).first()
    assert close(r.cpu_corr, 0.709566) and close(r.memory_corr, 0.821995)


def test_usage_against_evictions(trace):
    _, _, te, tu = trace
    r = resources.usage_eviction_correlation(te, tu).first()
    assert close(r.avg_cpu_corr, -0.609994) and close(r.max_cpu_corr, 0.188982) and close(r.avg_memory_corr, 0.188982)


def test_overcommitment(trace):
    me, _, te, _ = trace
    r = machines.overcommitment_rate(me, te).first()
    assert (r.overcommitted_machines, r.total_machines) == (1, 3)


def test_rescheduling(trace):
    got = {r.was_evicted: (r.num_tasks, r.avg_machines_per_task) for r in workload.rescheduling_after_eviction(trace[2]).collect()}
    assert got[True][0] == 3 and close(got[True][1], 1.333333)
    assert got[False] == (1, 1.0)


def test_machine_reuse(trace):
    got = {r.same_machine: r["count"] for r in workload.machine_reuse_after_eviction(trace[2]).collect()}
    assert got == {True: 1, False: 1}


def test_results_do_not_depend_on_partitioning(trace):
    me, je, te, tu = trace
    for df_fn in (
        lambda t: workload.eviction_reschedules(t),
        lambda t: workload.task_attempts(t),
        lambda t: machines.concurrent_overcommitment(me, t),
    ):
        a = df_fn(te)
        b = df_fn(te.repartition(5, "time"))
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_no_python_udf_in_plans(trace):
    me, je, te, tu = trace
    plans = [
        machines.maintenance_power_loss(me),
        workload.task_attempts(te),
        resources.request_usage_correlation_raw(te, tu),
        machines.concurrent_overcommitment(me, te),
    ]
    for df in plans:
        text = df._jdf.queryExecution().executedPlan().toString()
        assert "PythonUDF" not in text and "BatchEvalPython" not in text and "ArrowEvalPython" not in text
