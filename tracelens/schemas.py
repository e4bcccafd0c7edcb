"""Schemas, event codes and time constants of the cluster trace.

The trace is six flat tables of timestamped observations. Times are bigint
microseconds; 0 means "before the recorded span". Resources are normalised to
the largest machine, so capacities and requests are fractions.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

# Machine event codes.
MACHINE_ADD = 0
MACHINE_REMOVE = 1
MACHINE_UPDATE = 2

# Job and task event codes.
SUBMIT = 0
SCHEDULE = 1
EVICT = 2
FAIL = 3
FINISH = 4
KILL = 5
LOST = 6
UPDATE_PENDING = 7
UPDATE_RUNNING = 8

TERMINAL_CODES = (EVICT, FAIL, FINISH, KILL, LOST)

# Default codes of the "killed or evicted" rate: EVICT, FAIL and code 4. Code 4
# is FINISH in the trace format, so this set counts finished entities and
# leaves out kills; KILLED_OR_EVICTED_CODES is the literal set.
TERMINATION_CODES = (EVICT, FAIL, FINISH)
KILLED_OR_EVICTED_CODES = (EVICT, FAIL, KILL)

# The recorded span: 600 s after the trace origin, 29 days long.
SPAN_START = 600_000_000
SPAN_LENGTH = 29 * 24 * 3600 * 1_000_000
SPAN_END = SPAN_START + SPAN_LENGTH
HOUR = 3_600_000_000
DAY = 86_400_000_000
USAGE_WINDOW = 300_000_000


def _struct(fields: list[tuple[str, object]]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


MACHINE_EVENTS = _struct(
    [
        ("time", LongType()),
        ("machine_id", LongType()),
        ("event_type", IntegerType()),
        ("platform_id", StringType()),
        ("cpu_capacity", FloatType()),
        ("memory_capacity", FloatType()),
    ]
)

MACHINE_ATTRIBUTES = _struct(
    [
        ("time", LongType()),
        ("machine_id", LongType()),
        ("attribute_name", StringType()),
        ("attribute_value", StringType()),
        ("attribute_deleted", BooleanType()),
    ]
)

JOB_EVENTS = _struct(
    [
        ("time", LongType()),
        ("missing_info", IntegerType()),
        ("job_id", LongType()),
        ("event_type", IntegerType()),
        ("user", StringType()),
        ("scheduling_class", IntegerType()),
        ("job_name", StringType()),
        ("logical_job_name", StringType()),
    ]
)

TASK_EVENTS = _struct(
    [
        ("time", LongType()),
        ("missing_info", IntegerType()),
        ("job_id", LongType()),
        ("task_index", IntegerType()),
        ("machine_id", LongType()),
        ("event_type", IntegerType()),
        ("user", StringType()),
        ("scheduling_class", IntegerType()),
        ("priority", IntegerType()),
        ("cpu_request", FloatType()),
        ("memory_request", FloatType()),
        ("disk_space_request", FloatType()),
        ("different_machines_constraint", BooleanType()),
    ]
)

TASK_USAGE = _struct(
    [
        ("start_time", LongType()),
        ("end_time", LongType()),
        ("job_id", LongType()),
        ("task_index", IntegerType()),
        ("machine_id", LongType()),
        ("cpu_usage", FloatType()),
        ("canonical_memory_usage", FloatType()),
        ("assigned_memory_usage", FloatType()),
        ("unmapped_page_cache", FloatType()),
        ("total_page_cache", FloatType()),
        ("maximum_memory_usage", FloatType()),
        ("disk_io_time", FloatType()),
        ("local_disk_space_usage", FloatType()),
        ("maximum_cpu_usage", FloatType()),
        ("maximum_disk_io_time", FloatType()),
        ("cycles_per_instruction", FloatType()),
        ("memory_accesses_per_instruction", FloatType()),
        ("sample_portion", FloatType()),
        ("aggregation_type", BooleanType()),
        ("sampled_cpu_usage", FloatType()),
    ]
)

TASK_CONSTRAINTS = _struct(
    [
        ("time", LongType()),
        ("job_id", LongType()),
        ("task_index", IntegerType()),
        ("comparison_operator", IntegerType()),
        ("attribute_name", StringType()),
        ("attribute_value", StringType()),
    ]
)

SCHEMAS: dict[str, StructType] = {
    "machine_events": MACHINE_EVENTS,
    "machine_attributes": MACHINE_ATTRIBUTES,
    "job_events": JOB_EVENTS,
    "task_events": TASK_EVENTS,
    "task_usage": TASK_USAGE,
    "task_constraints": TASK_CONSTRAINTS,
}

TABLES = tuple(SCHEMAS)

# Columns the trace format declares mandatory, per table.
MANDATORY: dict[str, tuple[str, ...]] = {
    "machine_events": ("time", "machine_id", "event_type"),
    "machine_attributes": ("time", "machine_id", "attribute_name", "attribute_deleted"),
    "job_events": ("time", "job_id", "event_type"),
    "task_events": ("time", "job_id", "task_index", "event_type", "priority"),
    "task_usage": ("start_time", "end_time", "job_id", "task_index", "machine_id"),
    "task_constraints": ("time", "job_id", "task_index", "comparison_operator", "attribute_name"),
}

# Time columns of each table.
TIME_COLUMNS: dict[str, tuple[str, ...]] = {
    "machine_events": ("time",),
    "machine_attributes": ("time",),
    "job_events": ("time",),
    "task_events": ("time",),
    "task_usage": ("start_time", "end_time"),
    "task_constraints": ("time",),
}

# Column used to place a row on the span's day axis.
EVENT_TIME_COLUMN: dict[str, str] = {
    "machine_events": "time",
    "machine_attributes": "time",
    "job_events": "time",
    "task_events": "time",
    "task_usage": "start_time",
    "task_constraints": "time",
}

TASK_KEY = ("job_id", "task_index")
