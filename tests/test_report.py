"""The report holds exactly the cells of the twelve analyses."""

from __future__ import annotations

import math

from tracelens.plans import machines, report, resources, workload
from tracelens.sources.tables import read_table


def _cells(df, analysis, group=None, prefix=""):
    out = {}
    for row in df.collect():
        d = row.asDict()
        key = "" if group is None else ("null" if d[group] is None else str(d[group]).lower())
        for c, v in d.items():
            if c != group:
                out[(analysis, key, prefix + c)] = None if v is None else float(v)
    return out


def test_report_cells(spark, root_small):
    me, je, te, tu = (read_table(spark, root_small, t) for t in ("machine_events", "job_events", "task_events", "task_usage"))
    saved = report.run_trace_report(spark, root_small)
    got = {(a, g, m): v for a, g, m, v in saved.collect()}
    want = {}
    want.update(_cells(machines.cpu_capacity_summary(me), "q1"))
    want.update(_cells(machines.maintenance_power_loss(me), "q2"))
    want.update(_cells(machines.maintenance_rate_by_cpu(me), "q3", "cpu"))
    want.update(_cells(workload.jobs_per_class(je), "q4", "scheduling_class", "jobs_"))
    want.update(_cells(workload.tasks_per_class(te), "q4", "scheduling_class", "tasks_"))
    want.update(_cells(workload.job_termination_rate(je), "q5", prefix="jobs_"))
    want.update(_cells(workload.task_termination_rate(te), "q5", prefix="tasks_"))
    want.update(_cells(workload.eviction_probability_by_class(te), "q6", "scheduling_class"))
    want.update(_cells(workload.job_locality_summary(te), "q7"))
    want.update(_cells(resources.request_usage_correlation(te, tu), "q8"))
    want.update(_cells(resources.usage_eviction_correlation(te, tu), "q9"))
    want.update(_cells(machines.overcommitment_rate(me, te), "q10"))
    want.update(_cells(workload.rescheduling_after_eviction(te), "q11", "was_evicted"))
    want.update(_cells(workload.machine_reuse_after_eviction(te), "q12", "same_machine"))
    assert set(got) == set(want)
    for k, v in want.items():
        if v is None:
            assert got[k] is None, k
        else:
            assert math.isclose(got[k], v, rel_tol=1e-12), k
    assert saved.filter("analysis = 'q1'").count() == 5


def test_write_modes(spark, root_odd, scratch):
    from pyspark.sql import functions as F

    from tracelens.sources.sinks import read_result_csv, write_result_csv

    je = read_table(spark, root_odd, "job_events").withColumn(
        "scheduling_class", F.when(F.col("job_id") % 3 == 0, F.lit(None)).otherwise(F.col("scheduling_class"))
    )
    result = workload.jobs_per_class(je.filter(F.col("scheduling_class").isNotNull())).unionByName(
        je.filter(F.col("scheduling_class").isNull()).groupBy("scheduling_class").agg(F.count_distinct("job_id").alias("num_jobs"))
    )
    path = scratch + "/out"
    write_result_csv(result, path, "overwrite")
    write_result_csv(result, path, "append")
    twice = read_result_csv(spark, path, result.schema)
    assert twice.dtypes == result.dtypes
    assert twice.exceptAll(result.unionByName(result)).count() == 0
    assert twice.count() == 2 * result.count()
    assert twice.filter(F.col("scheduling_class").isNull()).count() == 2
    write_result_csv(result, path, "overwrite")
    once = read_result_csv(spark, path, result.schema)
    assert once.exceptAll(result).count() == 0 and once.count() == result.count()


def test_report_matches_sql(spark, root_medium):
    from tests.oracle import assert_same, duck

    assert_same(report.run_trace_report(spark, root_medium), duck(root_medium), report.TRACE_REPORT_SQL)


def test_subset_matches_sql(spark, root_medium):
    from tests.oracle import assert_same, duck

    assert_same(report.run_subset_representativeness(spark, root_medium), duck(root_medium), report.SUBSET_SQL)


def test_a_slice_of_everything_equals_the_whole(spark, root_small):
    # Times before the span lie outside every slice.
    tables = [df if i == 0 else df.filter(df[("time", "time", "time", "start_time")[i]] > 0) for i, df in enumerate(report.report_tables(spark, root_small))]
    got = report.subset_representativeness(*tables, first=0, last=499).filter("ratio IS NOT NULL")
    assert got.count() > 20 and got.filter("abs(ratio - 1) > 1e-9").count() == 0
