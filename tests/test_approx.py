"""Approximate queries stay within their error bounds of the exact answers."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tracelens.plans import resources, workload
from tracelens.sources.tables import read_table


@pytest.mark.parametrize("which", ["root_medium", "root_odd"])
def test_approx_jobs_per_class(spark, request, which):
    root = request.getfixturevalue(which)
    exact = {r[0]: r[1] for r in workload.run_jobs_per_class(spark, root).collect()}
    approx = {r[0]: r[1] for r in workload.run_approx_jobs_per_class(spark, root).collect()}
    assert set(exact) == set(approx)
    for k, v in exact.items():
        if v < 1000:
            assert approx[k] == v
        else:
            assert abs(approx[k] - v) <= 0.05 * v


@pytest.mark.parametrize("which", ["root_medium", "root_odd"])
def test_approx_job_spread(spark, request, which):
    root = request.getfixturevalue(which)
    exact = {r[0]: (r[1], r[2]) for r in workload.run_job_spread(spark, root).collect()}
    approx = {r[0]: (r[1], r[2]) for r in workload.run_approx_job_spread(spark, root).collect()}
    assert set(exact) == set(approx)
    for k, (t, m) in exact.items():
        for e, a in ((t, approx[k][0]), (m, approx[k][1])):
            assert a == e if e < 1000 else abs(a - e) <= 0.05 * e


def test_approx_job_spread_large_group(spark):
    # One job with 30,000 distinct tasks on 5,000 machines: beyond the exact
    # range of the sketch, within 5% of the truth.
    rows = spark.range(30_000).select(
        F.lit(7).cast("bigint").alias("job_id"),
        F.col("id").cast("int").alias("task_index"),
        (F.col("id") % 5000).alias("machine_id"),
        F.lit(1).alias("event_type"),
    )
    got = workload.approx_job_spread(rows).collect()[0]
    assert abs(got["num_tasks"] - 30_000) <= 1500
    assert abs(got["num_machines"] - 5000) <= 250


@pytest.mark.parametrize("which", ["root_medium", "root_odd"])
def test_approx_usage_quantiles(spark, request, which):
    root = request.getfixturevalue(which)
    tu = read_table(spark, root, "task_usage")
    got = resources.run_approx_usage_quantiles(spark, root).collect()
    assert len(got) == 6
    for measure, q, v in got:
        vals = sorted(r[0] for r in tu.select(F.col(measure).cast("double")).dropna().collect())
        n = len(vals)
        below = sum(1 for x in vals if x < v) / n
        at_or_below = sum(1 for x in vals if x <= v) / n
        assert below <= q + 0.01
        assert at_or_below >= q - 0.01
        assert v in vals
