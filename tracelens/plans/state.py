"""Current-state tables kept up to date by merging batches of events.

Each state row holds, per entity, the greatest event under a fixed order as a
struct. Merging a batch is then a `max` per entity over the old state and the
batch, which is associative and commutative: late batches never roll a state
back, repeated rows change nothing, and any split of the events into batches
ends in the same state as one pass over all of them.

A merge writes only the batch's own partial rows, as one `version` partition of
a Parquet table; reading takes the greatest per entity over all versions. So a
merge costs what its batch costs, however large the state is. Rerunning a merge
(after a failure, or by a restarted stream) rewrites its version. The compact
functions copy a state into a new folder with one row per entity, where merges
go on; the old folder is left to its owner.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructType

from tracelens.schemas import MACHINE_EVENTS, MACHINE_REMOVE, SCHEDULE, TASK_EVENTS
from tracelens.session import read_written

TASK = ["job_id", "task_index"]
# Version of a compacted state; batches come after it, repeated ones too.
COMPACTED = -1


def _next_version(spark: SparkSession, path: str) -> int:
    newest = read_written(spark, path, "version int").agg(F.max("version")).first()[0]
    return 0 if newest is None else newest + 1


def _write_version(df: DataFrame, path: str, version: int) -> None:
    (
        df.withColumn("version", F.lit(version))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("version")
        .parquet(path)
    )


def _stored(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The partial rows of all versions at `path`."""
    return read_written(spark, path, StructType([*schema.fields]).add("version", IntegerType())).drop("version")


# Machines -----------------------------------------------------------------


def _machine_order() -> F.Column:
    """Time, then code descending, then capacities and platform ascending with
    NULL first; as a struct its maximum is the latest event."""
    return F.struct(
        F.col("time"),
        (-F.col("event_type")).alias("neg"),
        F.col("cpu_capacity").cast("double").alias("cpu"),
        F.col("memory_capacity").cast("double").alias("mem"),
        F.col("platform_id").alias("platform"),
    )


def reduce_machine_events(events: DataFrame) -> DataFrame:
    """Machine events to partial state rows, one per machine."""
    order = _machine_order()
    return (
        events.filter(F.col("machine_id").isNotNull())
        .groupBy("machine_id")
        .agg(
            F.max(order).alias("last"),
            F.max(F.when(F.col("cpu_capacity").isNotNull(), order)).alias("last_cpu"),
            F.max(F.when(F.col("memory_capacity").isNotNull(), order)).alias("last_mem"),
        )
    )


def merge_machine_state(batch: DataFrame, state_dir: str, version: int | None = None) -> int:
    """Merge a batch of machine events into the state at `state_dir`; returns
    the version written."""
    v = _next_version(batch.sparkSession, state_dir) if version is None else version
    _write_version(reduce_machine_events(batch), state_dir, v)
    return v


def _machine_rows(spark: SparkSession, state_dir: str) -> DataFrame:
    parts = _stored(spark, state_dir, reduce_machine_events(spark.createDataFrame([], MACHINE_EVENTS)).schema)
    return parts.groupBy("machine_id").agg(*[F.max(c).alias(c) for c in ("last", "last_cpu", "last_mem")])


def compact_machine_state(spark: SparkSession, state_dir: str, target_dir: str) -> None:
    """Copy the state at `state_dir` to the new folder `target_dir`, one row
    per machine."""
    _write_version(_machine_rows(spark, state_dir), target_dir, COMPACTED)


def machine_state_view(state: DataFrame) -> DataFrame:
    """Public columns of machine state rows."""
    return state.select(
        "machine_id",
        F.col("last.time").alias("last_time"),
        (-F.col("last.neg")).cast("int").alias("last_event_type"),
        (F.col("last.neg") != -MACHINE_REMOVE).alias("is_up"),
        F.col("last_cpu.cpu").alias("cpu_capacity"),
        F.col("last_mem.mem").alias("memory_capacity"),
    )


def machine_state(events: DataFrame) -> DataFrame:
    """The state over all `events` in one pass."""
    return machine_state_view(reduce_machine_events(events))


def read_machine_state(spark: SparkSession, state_dir: str) -> DataFrame:
    """The stored machine state."""
    return machine_state_view(_machine_rows(spark, state_dir))


# Tasks --------------------------------------------------------------------


def _schedule_keys(events: DataFrame) -> DataFrame:
    return events.filter(F.col("event_type") == SCHEDULE).select(*TASK, "time", "machine_id").distinct()


def reduce_task_events(events: DataFrame) -> DataFrame:
    """Task events to partial state rows: the latest event and the latest
    SCHEDULE of each task."""
    last = F.struct(F.col("time"), (-F.col("event_type")).alias("neg"), F.col("machine_id"))
    sched = F.when(F.col("event_type") == SCHEDULE, F.struct(F.col("time"), F.col("machine_id")))
    return events.groupBy(*TASK).agg(F.max(last).alias("last"), F.max(sched).alias("last_schedule"))


def _with_counts(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """One state row per task from partial rows and distinct schedule keys."""
    counted = keys.select(*TASK, F.lit(1).alias("num_schedules"))
    parts = rows.withColumn("num_schedules", F.lit(0)).unionByName(counted, allowMissingColumns=True)
    return parts.groupBy(*TASK).agg(
        F.max("last").alias("last"), F.max("last_schedule").alias("last_schedule"), F.sum("num_schedules").alias("num_schedules")
    )


def merge_task_state(batch: DataFrame, state_dir: str, version: int | None = None) -> int:
    """Merge a batch of task events into the state at `state_dir`; returns the
    version written.

    `state_dir/rows` holds the latest events, `state_dir/keys` the schedule
    keys (task, time, machine). A key is counted once when the state is read,
    however far apart its copies arrived.
    """
    rows_dir = f"{state_dir}/rows"
    v = _next_version(batch.sparkSession, rows_dir) if version is None else version
    # Rows go last: they name the next version, so a merge that failed between
    # the two is written again in its place.
    _write_version(_schedule_keys(batch), f"{state_dir}/keys", v)
    _write_version(reduce_task_events(batch), rows_dir, v)
    return v


def _task_parts(spark: SparkSession, state_dir: str) -> tuple[DataFrame, DataFrame]:
    empty = spark.createDataFrame([], TASK_EVENTS)
    rows = _stored(spark, f"{state_dir}/rows", reduce_task_events(empty).schema)
    return rows, _stored(spark, f"{state_dir}/keys", _schedule_keys(empty).schema).distinct()


def compact_task_state(spark: SparkSession, state_dir: str, target_dir: str) -> None:
    """Copy the state at `state_dir` to the new folder `target_dir`, with one
    row per task and each schedule key once."""
    rows, keys = _task_parts(spark, state_dir)
    merged = rows.groupBy(*TASK).agg(F.max("last").alias("last"), F.max("last_schedule").alias("last_schedule"))
    _write_version(keys, f"{target_dir}/keys", COMPACTED)
    _write_version(merged, f"{target_dir}/rows", COMPACTED)


def task_state_view(state: DataFrame) -> DataFrame:
    """Public columns of task state rows."""
    return state.select(
        *TASK,
        F.col("last.time").alias("last_time"),
        (-F.col("last.neg")).cast("int").alias("last_event_type"),
        F.col("last_schedule.machine_id").alias("last_machine_id"),
        F.col("num_schedules").cast("bigint").alias("num_schedules"),
    )


def task_state(events: DataFrame) -> DataFrame:
    """The state over all `events` in one pass."""
    return task_state_view(_with_counts(reduce_task_events(events), _schedule_keys(events)))


def read_task_state(spark: SparkSession, state_dir: str) -> DataFrame:
    """The stored task state, one row per task."""
    return task_state_view(_with_counts(*_task_parts(spark, state_dir)))
