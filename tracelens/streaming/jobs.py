"""Structured Streaming jobs over trace tables arriving as files.

Every job reads a folder as a stream, keeps its state in Spark's state store
or in versioned tables, and records progress in a checkpoint folder, so a stop
at any point followed by a restart ends in the same result. None of them uses
a watermark: the trace has late rows, and the jobs must not drop them, so
their state grows with the number of keys (windows, tasks, machines), not with
the number of rows.

Results that change as rows arrive are written per micro-batch into a table
partitioned by `version` = batch id + 1, with dynamic partition overwrite: a
batch replayed after a restart rewrites its own version. Readers take, per key,
the row of the newest version. Versions pile up, so now and then stop a stream,
copy its result with the matching `compact_` function to a new folder, and start
the stream again with that folder and its old checkpoint.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tracelens.operators import with_next
from tracelens.plans.state import merge_task_state
from tracelens.schemas import (
    EVICT,
    HOUR,
    JOB_EVENTS,
    MACHINE_ADD,
    MACHINE_EVENTS,
    MACHINE_REMOVE,
    SPAN_START,
    TASK_EVENTS,
    TASK_USAGE,
)
from tracelens.session import read_written

# Keys and columns of the versioned results.
ROLLUP = ["job_id", "window_start"], "job_id long, window_start long, cpu_seconds double, memory_seconds double, num_rows long"
EVICTIONS = ["machine_id", "window_start"], "machine_id long, window_start long, num_evictions long"
MIX = ["scheduling_class"], "scheduling_class int, num long"
ALERTS = "machine_id long, down_time long, up_time long, _alert boolean, version int"

# Version of compacted rows; every batch comes after it.
COMPACTED = 0
# The stored machine history is split by machine, so a batch reads its part.
HISTORY_PARTS = 64
HISTORY = "machine_id long, time long, event_type int, part int, version int"

# State on the executors' disks. A batch saves its changes, not all files of the
# state again, and doesn't look every key up a second time to count them.
STORE = "spark.sql.streaming.stateStore."
DISK_STATE = {
    f"{STORE}providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{STORE}rocksdb.changelogCheckpointing.enabled": "true",
    f"{STORE}rocksdb.trackTotalNumberOfRows": "false",
}


def table_stream(spark: SparkSession, source_dir: str, schema: StructType, max_files: int | None = None) -> DataFrame:
    """Parquet files arriving in `source_dir` as a stream, oldest first."""
    reader = spark.readStream.schema(schema).option("maxFileAge", "3650d")
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    return reader.parquet(source_dir)


def _run(writer, once: bool) -> StreamingQuery:
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="0 seconds")
    query = writer.start()
    if once:
        query.awaitTermination()
    return query


def _write_version(rows: DataFrame, path: str, version: int, parts: Sequence[str] = ()) -> None:
    versioned = rows.withColumn("version", F.lit(version)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    versioned.partitionBy(*parts, "version").parquet(path)


def _versioned_upsert(path: str) -> Callable[[DataFrame, int], None]:
    return lambda batch, batch_id: _write_version(batch, path, batch_id + 1)


def read_latest(spark: SparkSession, path: str, keys: Sequence[str], schema: str) -> DataFrame:
    """Per key, the row of the newest version of a versioned result table with
    the columns `schema`; none if no batch had a row."""
    stored = read_written(spark, path, f"{schema}, version int")
    values = [c for c in stored.columns if c not in (*keys, "version")]
    newest = stored.groupBy(*keys).agg(F.max_by(F.struct(*values), "version").alias("_v"))
    return newest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])


def compact_latest(spark: SparkSession, path: str, target: str, keys: Sequence[str], schema: str) -> None:
    """Copy a versioned result to the new folder `target`, one row per key. A
    batch that is repeated there afterwards still wins over the copied rows."""
    _write_version(read_latest(spark, path, keys, schema), target, COMPACTED)


# Hourly usage per job --------------------------------------------------------


def usage_rollup(usage: DataFrame) -> DataFrame:
    """Hourly CPU- and memory-seconds and row counts per job (a streaming or
    batch aggregate)."""
    start = F.lit(SPAN_START)
    window_start = start + F.floor((F.col("start_time") - start) / F.lit(HOUR)) * F.lit(HOUR)
    seconds = (F.col("end_time") - F.col("start_time")).cast("double") / F.lit(1_000_000.0)
    return (
        usage.withColumn("window_start", window_start.cast("bigint"))
        .groupBy("job_id", "window_start")
        .agg(
            F.coalesce(F.sum(F.col("cpu_usage").cast("double") * seconds), F.lit(0.0)).alias("cpu_seconds"),
            F.coalesce(F.sum(F.col("canonical_memory_usage").cast("double") * seconds), F.lit(0.0)).alias("memory_seconds"),
            F.count(F.lit(1)).alias("num_rows"),
        )
    )


def start_usage_rollup(
    spark: SparkSession, source_dir: str, result_dir: str, checkpoint_dir: str, max_files: int | None = None, once: bool = True
) -> StreamingQuery:
    """Keep hourly per-job usage totals in `result_dir` up to date."""
    agg = usage_rollup(table_stream(spark, source_dir, TASK_USAGE, max_files))
    writer = (
        agg.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(_versioned_upsert(result_dir))
    )
    return _run(writer, once)


def read_usage_rollup(spark: SparkSession, result_dir: str) -> DataFrame:
    return read_latest(spark, result_dir, *ROLLUP)


def compact_usage_rollup(spark: SparkSession, result_dir: str, target_dir: str) -> None:
    compact_latest(spark, result_dir, target_dir, *ROLLUP)


# Repeated usage rows -------------------------------------------------------


def start_usage_dedup(
    spark: SparkSession, source_dir: str, target_dir: str, checkpoint_dir: str, max_files: int | None = None, once: bool = True
) -> StreamingQuery:
    """Store each distinct usage row once, however far apart its copies arrive.

    The state store remembers every row seen, so it is kept on the executors'
    disks, not in their heaps; the Parquet sink's commit log makes the stored
    rows exactly-once across restarts.
    """
    rows = table_stream(spark, source_dir, TASK_USAGE, max_files).dropDuplicates()
    writer = (
        rows.writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint_dir)
        .option("path", target_dir)
    )
    # A stream takes the settings over when it starts; others keep their own.
    before = {name: spark.conf.get(name, None) for name in DISK_STATE}
    for name, value in DISK_STATE.items():
        spark.conf.set(name, value)
    try:
        return _run(writer, once)
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def read_deduplicated(spark: SparkSession, target_dir: str) -> DataFrame:
    return read_written(spark, target_dir, TASK_USAGE)


# Eviction bursts -------------------------------------------------------------


def eviction_counts(task_events: DataFrame) -> DataFrame:
    """EVICT rows with a machine per (machine, hour)."""
    return (
        task_events.filter((F.col("event_type") == EVICT) & F.col("machine_id").isNotNull())
        .withColumn("window_start", (F.floor(F.col("time") / F.lit(HOUR)) * F.lit(HOUR)).cast("bigint"))
        .groupBy("machine_id", "window_start")
        .agg(F.count(F.lit(1)).alias("num_evictions"))
    )


def start_eviction_alerts(
    spark: SparkSession, source_dir: str, result_dir: str, checkpoint_dir: str, max_files: int | None = None, once: bool = True
) -> StreamingQuery:
    """Keep per machine-hour eviction totals; an alert is a total of 3 or
    more, updated in place as late rows arrive."""
    counts = eviction_counts(table_stream(spark, source_dir, TASK_EVENTS, max_files))
    writer = (
        counts.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(_versioned_upsert(result_dir))
    )
    return _run(writer, once)


def read_eviction_alerts(spark: SparkSession, result_dir: str, threshold: int = 3) -> DataFrame:
    return read_latest(spark, result_dir, *EVICTIONS).filter(F.col("num_evictions") >= threshold)


def compact_eviction_alerts(spark: SparkSession, result_dir: str, target_dir: str) -> None:
    compact_latest(spark, result_dir, target_dir, *EVICTIONS)


# Task state ----------------------------------------------------------------


def start_task_state(
    spark: SparkSession, source_dir: str, state_dir: str, checkpoint_dir: str, max_files: int | None = None, once: bool = True
) -> StreamingQuery:
    """Merge every micro-batch into the task state at `state_dir`, to be read
    with :func:`tracelens.plans.state.read_task_state`. A batch's work depends
    on the batch, not on the history."""
    events = table_stream(spark, source_dir, TASK_EVENTS, max_files)

    def merge(batch: DataFrame, batch_id: int) -> None:
        merge_task_state(batch, state_dir, version=batch_id)

    return _run(events.writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(merge), once)


# Outages -------------------------------------------------------------------


def outage_alerts(events: DataFrame, limit: int = HOUR) -> DataFrame:
    """REMOVEs not followed by an ADD within `limit`: per machine, ADD and
    REMOVE rows in time order (REMOVE first at one instant); each REMOVE whose
    next row is an ADD or nothing, alerting when the gap exceeds `limit` or
    the machine never returns."""
    rows = (
        events.filter(F.col("event_type").isin(MACHINE_ADD, MACHINE_REMOVE) & F.col("machine_id").isNotNull())
        .select("machine_id", "time", "event_type")
        .distinct()
    )
    nxt = with_next(
        rows, ["machine_id"], [F.col("time"), F.col("event_type").desc()], ["time", "event_type"], time_col="time"
    )
    last_before_add = (F.col("event_type") == MACHINE_REMOVE) & (
        ~F.col("has_next") | (F.col("next_event_type") == MACHINE_ADD)
    )
    late = ~F.col("has_next") | ((F.col("next_time") - F.col("time")) > F.lit(limit))
    return nxt.filter(last_before_add & late).select(
        "machine_id", F.col("time").alias("down_time"), F.col("next_time").alias("up_time")
    )


def _outage_batch(store_dir: str, alerts_dir: str) -> Callable[[DataFrame, int], None]:
    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        version = batch_id + 1
        part = F.pmod(F.xxhash64("machine_id"), F.lit(HISTORY_PARTS)).cast("int")
        rows = batch.filter(F.col("event_type").isin(MACHINE_ADD, MACHINE_REMOVE) & F.col("machine_id").isNotNull())
        rows = rows.select("machine_id", "time", "event_type", part.alias("part")).distinct()
        _write_version(rows, store_dir, version, ["part"])
        touched = rows.select("machine_id").distinct()
        parts = [r.part for r in rows.select("part").distinct().collect()]
        history = (
            read_written(spark, store_dir, HISTORY)
            .filter(F.col("part").isin(parts) & (F.col("version") <= version))
            .drop("part", "version")
            .join(touched, "machine_id", "left_semi")
        )
        # A marker row per touched machine records that its alerts were
        # recomputed in this version, even when it has none left.
        marked = outage_alerts(history).withColumn("_alert", F.lit(True)).unionByName(
            touched.withColumn("_alert", F.lit(False)), allowMissingColumns=True
        )
        _write_version(marked, alerts_dir, version)

    return run


def start_outage_alerts(
    spark: SparkSession, source_dir: str, result_dir: str, checkpoint_dir: str, max_files: int | None = None, once: bool = True
) -> StreamingQuery:
    """Recompute the outage alerts of every machine touched by a micro-batch
    from its full ADD/REMOVE history, so rows out of order are placed by time.
    Machine histories are small (the fleet does not grow with load)."""
    events = table_stream(spark, source_dir, MACHINE_EVENTS, max_files)
    writer = events.writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(
        _outage_batch(f"{result_dir}/events", f"{result_dir}/alerts")
    )
    return _run(writer, once)


def _newest_alerts(spark: SparkSession, result_dir: str) -> DataFrame:
    """The alert and marker rows of each machine's newest version."""
    stored = read_written(spark, f"{result_dir}/alerts", ALERTS)
    return stored.join(stored.groupBy("machine_id").agg(F.max("version").alias("version")), ["machine_id", "version"])


def read_outage_alerts(spark: SparkSession, result_dir: str) -> DataFrame:
    return _newest_alerts(spark, result_dir).filter("_alert").select("machine_id", "down_time", "up_time")


def compact_outage_alerts(spark: SparkSession, result_dir: str, target_dir: str) -> None:
    """Copy the alerts and the machine history to the new folder `target_dir`."""
    history = read_written(spark, f"{result_dir}/events", HISTORY).drop("version").distinct()
    _write_version(history.repartition("part"), f"{target_dir}/events", COMPACTED, ["part"])
    _write_version(_newest_alerts(spark, result_dir).drop("version"), f"{target_dir}/alerts", COMPACTED)


# Class mix -------------------------------------------------------------------


def start_class_mix(
    spark: SparkSession,
    job_dir: str,
    task_dir: str,
    result_dir: str,
    checkpoint_dir: str,
    max_files: int | None = None,
    once: bool = True,
) -> list[StreamingQuery]:
    """Two streaming aggregates: distinct jobs per class (deduplicated pairs,
    then counted) and task event rows per class."""
    jobs = (
        table_stream(spark, job_dir, JOB_EVENTS, max_files)
        .filter(F.col("scheduling_class").isNotNull())
        .select("scheduling_class", "job_id")
        .dropDuplicates()
        .groupBy("scheduling_class")
        .agg(F.count(F.lit(1)).alias("num"))
    )
    tasks = (
        table_stream(spark, task_dir, TASK_EVENTS, max_files)
        .filter(F.col("scheduling_class").isNotNull())
        .groupBy("scheduling_class")
        .agg(F.count(F.lit(1)).alias("num"))
    )
    out = []
    for name, agg in (("jobs", jobs), ("tasks", tasks)):
        writer = (
            agg.writeStream.outputMode("update")
            .option("checkpointLocation", f"{checkpoint_dir}/{name}")
            .foreachBatch(_versioned_upsert(f"{result_dir}/{name}"))
        )
        out.append(_run(writer, once))
    return out


def read_class_mix(spark: SparkSession, result_dir: str) -> DataFrame:
    jobs = read_latest(spark, f"{result_dir}/jobs", *MIX).withColumnRenamed("num", "num_jobs")
    tasks = read_latest(spark, f"{result_dir}/tasks", *MIX).withColumnRenamed("num", "num_task_events")
    return jobs.join(tasks, "scheduling_class", "full").select(
        "scheduling_class",
        F.coalesce(F.col("num_jobs"), F.lit(0)).cast("bigint").alias("num_jobs"),
        F.coalesce(F.col("num_task_events"), F.lit(0)).cast("bigint").alias("num_task_events"),
    )


def compact_class_mix(spark: SparkSession, result_dir: str, target_dir: str) -> None:
    for name in ("jobs", "tasks"):
        compact_latest(spark, f"{result_dir}/{name}", f"{target_dir}/{name}", *MIX)
