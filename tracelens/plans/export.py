"""The trace as a job log in the Standard Workload Format, which cluster
schedulers and simulators replay."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tracelens.operators.running import totals_before
from tracelens.plans.resources import job_usage_totals
from tracelens.plans.workload import job_lifecycles
from tracelens.schemas import FAIL, FINISH, KILL, SCHEDULE, SPAN_START
from tracelens.session import materialize, scratch_dir
from tracelens.sources.tables import read_table

#: The format's fields in order, by our column names; None is not in the trace.
FIELDS = [
    "job_number", "submit_seconds", "wait_seconds", "run_seconds", "num_tasks", "cpu_seconds", None, None, None,
    None, "status", "user_number", None, "name_number", "queue", None, None, None,
]


def _numbered(df: DataFrame, order: str, name: str) -> DataFrame:
    """`df` with `name`, its rows' places from 1 by the unique column `order`."""
    one = df.withColumn("one", F.lit(1))
    return totals_before(one, [], order, sums=["one"]).withColumn(name, (F.col("one_before") + 1).cast("long")).drop("one", "one_before")


def workload_log(je: DataFrame, te: DataFrame, tu: DataFrame) -> DataFrame:
    """One row per job submitted within the trace, numbered by submission: times
    in whole seconds, tasks placed, CPU seconds per task, outcome, and numbers
    for user, recurring name and queue (scheduling class).

    Users and names are numbered by their first job. -1 stands for what is
    missing, negative or undefined. Runs Spark jobs.
    """
    more = je.groupBy("job_id").agg(F.min("logical_job_name").alias("name"), F.min("scheduling_class").alias("queue"))
    placed = te.filter((F.col("event_type") == SCHEDULE) & F.col("machine_id").isNotNull()).select("job_id", "task_index").distinct()
    tasks = placed.groupBy("job_id").agg(F.count(F.lit(1)).alias("num_tasks"))
    jobs = job_lifecycles(je).filter("submit_time > 0").withColumn("place", F.struct("submit_time", "job_id"))
    jobs = _numbered(jobs, "place", "job_number").join(more, "job_id").join(tasks, "job_id", "left")
    jobs = materialize(jobs.join(job_usage_totals(tu).select("job_id", "cpu_seconds"), "job_id", "left"), "workload-jobs")
    for column in ("user", "name"):
        first = jobs.dropna(subset=[column]).groupBy(column).agg(F.min("job_number").alias("first"))
        jobs = jobs.join(_numbered(first, "first", f"{column}_number").drop("first"), column, "left")

    def seconds(micros: Column) -> Column:
        return F.floor(micros / 1_000_000)

    status = F.when(F.col("final_status") == FINISH, 1).when(F.col("final_status") == FAIL, 0).when(F.col("final_status") == KILL, 5)
    columns = {
        "job_number": F.col("job_number"),
        "job_id": F.col("job_id"),
        "submit_seconds": seconds(F.col("submit_time") - SPAN_START),
        "wait_seconds": seconds(F.col("queue_delay")),
        "run_seconds": seconds(F.col("end_time") - F.col("schedule_time")),
        "num_tasks": F.coalesce("num_tasks", F.lit(0)),
        "cpu_seconds": F.try_divide("cpu_seconds", "num_tasks"),
        "status": status,
        "user_number": F.col("user_number"),
        "name_number": F.col("name_number"),
        "queue": F.col("queue"),
    }
    known = {c: v if c == "job_id" else F.when(v >= 0, v).otherwise(-1) for c, v in columns.items()}
    return jobs.select(*(v.alias(c) for c, v in known.items()))


def write_workload_log(log: DataFrame, path: str) -> None:
    """Write :func:`workload_log` rows as text to the new folder `path`: one
    line of the format's 18 fields per job, in the order of the jobs over all
    files."""
    fields = [F.lit("-1") if c is None else F.col(c).cast("string") for c in FIELDS]
    log.orderBy("job_number").select(F.concat_ws(" ", *fields)).write.text(path)


def run_export_workload(spark: SparkSession, root: str) -> DataFrame:
    """Write the log under the checkpoint folder and return its rows."""
    log = workload_log(*(read_table(spark, root, name) for name in ("job_events", "task_events", "task_usage")))
    log = materialize(log, "workload-log")
    write_workload_log(log, scratch_dir(spark, "workload-swf"))
    return log
