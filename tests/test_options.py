"""Options of the public functions: distinct task counts, display rounding,
termination code sets and the sampled locality histogram."""

from __future__ import annotations

from pyspark.sql import functions as F

from tracelens.functions import rounded
from tracelens.plans import workload
from tracelens.schemas import KILLED_OR_EVICTED_CODES
from tracelens.sources.tables import read_table


def test_tasks_per_class_distinct(spark, root_medium):
    te = read_table(spark, root_medium, "task_events")
    a = workload.tasks_per_class(te, distinct=True)
    b = workload.distinct_tasks_per_class(te)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    assert workload.tasks_per_class(te).agg(F.sum("num_tasks")).first()[0] >= a.agg(F.sum("num_tasks")).first()[0]


def test_rounded_only_touches_doubles(spark, root_small):
    df = workload.run_job_locality(spark, root_small)
    out = rounded(df, 2)
    assert out.dtypes == df.dtypes
    assert all(r.locality_ratio == round(r.locality_ratio, 2) for r in out.collect())


def test_literal_kill_codes(spark, root_medium):
    je = read_table(spark, root_medium, "job_events")
    got = workload.job_termination_rate(je, KILLED_OR_EVICTED_CODES).first()
    want = je.filter(F.col("event_type").isin(2, 3, 5)).select("job_id").distinct().count()
    assert got.killed_jobs == want


def test_sampled_histogram_counts_a_subset(spark, root_medium):
    te = read_table(spark, root_medium, "task_events")
    full = workload.job_locality_histogram(te).agg(F.sum("count")).first()[0]
    part = workload.job_locality_histogram(te, fraction=0.3).agg(F.sum("count")).first()[0]
    assert 0 < part < full
