"""The trace report: every printed figure of the twelve analyses as one long
table (analysis, group_key, metric, value), saved as CSV."""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from tracelens.functions import ratio
from tracelens.plans import machines, reference_sql, resources, workload
from tracelens.schemas import SPAN_LENGTH, SPAN_START
from tracelens.session import materialize, scratch_dir
from tracelens.sources.convert import convert_with_manifest
from tracelens.sources.sinks import read_result_csv, write_result_csv
from tracelens.sources.tables import read_table

REPORT_SCHEMA = StructType(
    [
        StructField("analysis", StringType()),
        StructField("group_key", StringType()),
        StructField("metric", StringType()),
        StructField("value", DoubleType()),
    ]
)


# The cells of the report: (analysis, result, grouping column, metric prefix,
# metric columns), in report order.
REPORT_PARTS = [
    ("q1", "cpu_capacity_summary", None, "", ["count", "mean", "stddev", "min", "max"]),
    ("q2", "maintenance_power_loss", None, "", ["total_available_power", "total_lost_power", "percentage_lost"]),
    ("q3", "maintenance_rate_by_cpu", "cpu", "", ["total_removals", "num_machines", "maintenance_rate"]),
    ("q4", "jobs_per_class", "scheduling_class", "jobs_", ["num_jobs"]),
    ("q4", "tasks_per_class", "scheduling_class", "tasks_", ["num_tasks"]),
    ("q5", "job_termination_rate", None, "jobs_", ["total_jobs", "killed_jobs", "percentage"]),
    ("q5", "task_termination_rate", None, "tasks_", ["total_tasks", "killed_tasks", "percentage"]),
    ("q6", "eviction_probability_by_class", "scheduling_class", "", ["total_tasks", "evicted_tasks", "eviction_probability"]),
    ("q7", "job_locality_summary", None, "", ["count", "mean", "stddev", "min", "max"]),
    ("q8", "request_usage_correlation", None, "", ["cpu_corr", "memory_corr"]),
    ("q9", "usage_eviction_correlation", None, "", ["avg_cpu_corr", "max_cpu_corr", "avg_memory_corr"]),
    ("q10", "overcommitment_rate", None, "", ["total_machines", "overcommitted_machines", "percentage"]),
    ("q11", "rescheduling_after_eviction", "was_evicted", "", ["num_tasks", "avg_machines_per_task"]),
    ("q12", "machine_reuse_after_eviction", "same_machine", "", ["count", "percentage"]),
]


def _report_sql() -> str:
    """The report in SQL: each analysis's own statement as a named subquery,
    one SELECT per output column, all stacked."""
    ctes, cells = [], []
    for i, (analysis, name, group, prefix, metrics) in enumerate(REPORT_PARTS):
        ctes.append(f"r{i} AS (\n{reference_sql(name).strip()}\n)")
        key = "''" if group is None else f"CASE WHEN {group} IS NULL THEN 'null' ELSE lower(CAST({group} AS VARCHAR)) END"
        for m in metrics:
            cells.append(f"SELECT '{analysis}' AS analysis, {key} AS group_key, '{prefix}{m}' AS metric, CAST({m} AS DOUBLE) AS value FROM r{i}")
    return "WITH " + ",\n".join(ctes) + "\n" + "\nUNION ALL\n".join(cells)


# SQL statement of the trace report, composed from the analyses' statements.
TRACE_REPORT_SQL = _report_sql()


def _long(result: DataFrame, analysis: str, group: str | None = None, prefix: str = "") -> DataFrame:
    """Unpivot one analysis result: one row per (group, metric) cell."""
    metrics = [c for c in result.columns if c != group]
    if group is None:
        key = F.lit("")
    else:
        key = F.coalesce(F.lower(F.col(group).cast("string")), F.lit("null"))
    cells = result.select(
        key.alias("group_key"), *[F.col(c).cast("double").alias(prefix + c) for c in metrics]
    )
    return cells.unpivot(["group_key"], [prefix + c for c in metrics], "metric", "value").select(
        F.lit(analysis).alias("analysis"), "group_key", "metric", "value"
    )


def trace_report(me: DataFrame, je: DataFrame, te: DataFrame, tu: DataFrame) -> DataFrame:
    """All twelve analyses in one plan. Sub-results that several analyses
    share, such as machine capacity, are the same plan fragments, so Spark can
    reuse their shuffles; persist the inputs first if they are read from a
    slow source."""
    parts = [
        _long(machines.cpu_capacity_summary(me), "q1"),
        _long(machines.maintenance_power_loss(me), "q2"),
        _long(machines.maintenance_rate_by_cpu(me), "q3", "cpu"),
        _long(workload.jobs_per_class(je), "q4", "scheduling_class", "jobs_"),
        _long(workload.tasks_per_class(te), "q4", "scheduling_class", "tasks_"),
        _long(workload.job_termination_rate(je), "q5", prefix="jobs_"),
        _long(workload.task_termination_rate(te), "q5", prefix="tasks_"),
        _long(workload.eviction_probability_by_class(te), "q6", "scheduling_class"),
        _long(workload.job_locality_summary(te), "q7"),
        _long(resources.request_usage_correlation(te, tu), "q8"),
        _long(resources.usage_eviction_correlation(te, tu), "q9"),
        _long(machines.overcommitment_rate(me, te), "q10"),
        _long(workload.rescheduling_after_eviction(te), "q11", "was_evicted"),
        _long(workload.machine_reuse_after_eviction(te), "q12", "same_machine"),
    ]
    return reduce(DataFrame.unionByName, parts)


def save_trace_report(report: DataFrame, path: str) -> DataFrame:
    """Write the report as CSV with a header to `path` (overwriting) and
    return the saved table, so the analyses run once."""
    write_result_csv(report.coalesce(1), path, "overwrite")
    return read_result_csv(report.sparkSession, path, REPORT_SCHEMA).select(
        "analysis", F.coalesce(F.col("group_key"), F.lit("")).alias("group_key"), "metric", "value"
    )


SOURCES = ("machine_events", "job_events", "task_events", "task_usage")


def report_tables(spark: SparkSession, root: str) -> list[DataFrame]:
    """The tables under `root` that the report reads, in its order."""
    return [read_table(spark, root, name) for name in SOURCES]


def run_trace_report(spark: SparkSession, root: str) -> DataFrame:
    return save_trace_report(trace_report(*report_tables(spark, root)), scratch_dir(spark, "report"))


def report_from_raw(spark: SparkSession, raw_root: str, manifest_path: str, out: str) -> DataFrame:
    """From raw shards and their manifest to the saved report: all six tables
    go to `out`/tables as Parquet, where every analysis can read them, and the
    report to `out`/report as CSV. A rerun replaces both."""
    tables = os.path.join(out, "tables")
    convert_with_manifest(spark, raw_root, manifest_path, tables)
    return save_trace_report(trace_report(*report_tables(spark, tables)), os.path.join(out, "report"))


def slice_bounds(first: int, last: int, shards: int) -> tuple[int, int]:
    """The part [start, end) of the span that shards `first` to `last` of
    `shards` equal ones cover."""
    return SPAN_START + SPAN_LENGTH * first // shards, SPAN_START + SPAN_LENGTH * (last + 1) // shards


def subset_representativeness(
    me: DataFrame, je: DataFrame, te: DataFrame, tu: DataFrame, first: int = 235, last: int = 239, shards: int = 500
) -> DataFrame:
    """Every figure of the report over the whole trace and over a slice of its
    span, to judge what a study of the slice says about the whole.

    Machine events belong to the slice altogether; other rows by their (start)
    time. A figure that one report lacks is NULL there.
    """
    start, end = slice_bounds(first, last, shards)

    def within(rows: DataFrame, time: str) -> DataFrame:
        return rows.filter((F.col(time) >= start) & (F.col(time) < end))

    cell = ["analysis", "group_key", "metric"]
    whole = materialize(trace_report(me, je, te, tu), "report-whole").withColumnRenamed("value", "full_value")
    part = materialize(trace_report(me, within(je, "time"), within(te, "time"), within(tu, "start_time")), "report-slice")
    return whole.join(part.withColumnRenamed("value", "slice_value"), cell, "full_outer").select(
        *cell, "full_value", "slice_value", ratio("slice_value", "full_value").alias("ratio")
    )


def _subset_sql() -> str:
    """The two reports in SQL; in the second, the tables' names stand for their
    slices."""
    start, end = slice_bounds(235, 239, 500)
    slices = ", ".join(
        f"{t} AS (SELECT * FROM main.{t} WHERE {c} >= {start} AND {c} < {end})"
        for t, c in (("job_events", "time"), ("task_events", "time"), ("task_usage", "start_time"))
    )
    return (
        f"SELECT analysis, group_key, metric, f.value AS full_value, s.value AS slice_value, s.value / nullif(f.value, 0) AS ratio\n"
        f"FROM ({TRACE_REPORT_SQL}) f FULL JOIN (WITH {slices} SELECT * FROM ({TRACE_REPORT_SQL})) s USING (analysis, group_key, metric)"
    )


# SQL statement of the comparison, composed from the report's.
SUBSET_SQL = _subset_sql()


def run_subset_representativeness(spark: SparkSession, root: str) -> DataFrame:
    return subset_representativeness(*report_tables(spark, root))
