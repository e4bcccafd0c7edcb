"""The usage table that analyses start from: measured windows, each once, with
what was known of the task, the machine and the job at that time, stored by
task."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracelens.functions import as_double
from tracelens.operators.history import value_at, value_changes
from tracelens.schemas import MACHINE_ADD, MACHINE_UPDATE, TASK_KEY
from tracelens.sources.by_task import bucket_count, store_by_task
from tracelens.sources.tables import read_table

OF_TASK = ["priority", "scheduling_class", "cpu_request", "memory_request"]
OF_MACHINE = ["cpu_capacity", "memory_capacity"]


def enriched_usage(me: DataFrame, je: DataFrame, te: DataFrame, tu: DataFrame) -> DataFrame:
    """Every distinct usage row with the task's priority, class and requests,
    the machine's capacities and the job's name.

    Task and machine values are those in force when the window began, each
    column by itself; an event never changes earlier windows. A job's name is
    its smallest logical name. All are NULL where nothing is known.

    Usage moves once, to its task's partition: repeated rows meet there, and
    machines and job names are small enough to come to it.
    """
    doubles = lambda df, columns: df.withColumns({c: as_double(c) for c in columns})
    machines = me.filter(F.col("event_type").isin(MACHINE_ADD, MACHINE_UPDATE))
    machines = value_changes(doubles(machines, OF_MACHINE), ["machine_id"], OF_MACHINE)
    tasks = value_changes(doubles(te, OF_TASK[2:]), TASK_KEY, OF_TASK)
    names = je.groupBy("job_id").agg(F.min("logical_job_name").alias("logical_job_name"))

    def in_force(columns: list[str]) -> list:
        return [value_at(F.col(c), F.col("start_time")).alias(c) for c in columns]

    known = tu.join(machines, "machine_id", "left").select(*tu.columns, *in_force(OF_MACHINE)).join(names, "job_id", "left")
    by_task = known.repartition(bucket_count(tu.sparkSession), *TASK_KEY).distinct()
    return by_task.join(tasks, list(TASK_KEY), "left").select(*tu.columns, *in_force(OF_TASK), *OF_MACHINE, "logical_job_name")


def store_enriched_usage(me: DataFrame, je: DataFrame, te: DataFrame, tu: DataFrame, name: str = "enriched_usage") -> DataFrame:
    """Store :func:`enriched_usage` by task as table `name` and return it."""
    return store_by_task(enriched_usage(me, je, te, tu), name, arranged=True)


def run_enriched_usage(spark: SparkSession, root: str) -> DataFrame:
    return store_enriched_usage(*(read_table(spark, root, name) for name in ("machine_events", "job_events", "task_events", "task_usage")))
