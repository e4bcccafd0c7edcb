"""Line-level parsing of raw event text, for traces that arrive as plain lines
rather than as typed tables.

Lines are split on commas with no quoting. A job line gives
(scheduling_class, job_key) from fields 6 and 3; a task line gives
(scheduling_class, NULL) from field 8. A line is dropped when it is too short
for the fields it needs or its class is empty or not a decimal integer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_INTEGER = r"^-?[0-9]+$"
_INTEGER_TYPES = ("int", "bigint", "smallint", "tinyint")


def extract_fields(lines: DataFrame, fields: dict[str, tuple[int, str]], column: str = "value") -> DataFrame:
    """Typed columns from comma-separated text lines, without quoting rules.

    `fields` maps an output name to (1-based position, Spark type name). A
    line is dropped when it has fewer fields than the highest position asked
    for, or when an integer field is empty or not a decimal integer; other
    types that do not parse become NULL.
    """
    parts = F.split(F.col(column), ",", -1)
    need = max(pos for pos, _ in fields.values())
    raw = lines.select(F.size(parts).alias("_n"), *[F.get(parts, pos - 1).alias(name) for name, (pos, _) in fields.items()])
    keep = F.col("_n") >= need
    for name, (_, kind) in fields.items():
        if kind in _INTEGER_TYPES:
            keep = keep & F.col(name).rlike(_INTEGER) & F.col(name).try_cast(kind).isNotNull()
    return raw.filter(keep).select(*[F.col(name).try_cast(kind).alias(name) for name, (_, kind) in fields.items()])


def _parse(lines: DataFrame, source: str, class_field: int, key_field: int | None) -> DataFrame:
    wanted = {"scheduling_class": (class_field, "int")}
    if key_field:
        wanted["job_key"] = (key_field, "string")
    parsed = extract_fields(lines, wanted)
    key = F.col("job_key") if key_field else F.lit(None).cast("string")
    return parsed.select(F.lit(source).alias("source"), "scheduling_class", key.alias("job_key"))


def parse_class_lines(job_lines: DataFrame, task_lines: DataFrame) -> DataFrame:
    """(source, scheduling_class, job_key) for every kept line; `job_lines`
    and `task_lines` hold one text line per row in column `value`, as
    `spark.read.text` returns them."""
    return _parse(job_lines, "job", 6, 3).unionByName(_parse(task_lines, "task", 8, None))


def class_counts_from_lines(parsed: DataFrame) -> DataFrame:
    """Per (source, class): distinct (class, job) pairs for job lines, kept
    lines for task lines."""
    jobs = (
        parsed.filter(F.col("source") == "job")
        .groupBy("source", "scheduling_class")
        .agg(F.count_distinct("job_key").alias("num"))
    )
    tasks = (
        parsed.filter(F.col("source") == "task")
        .groupBy("source", "scheduling_class")
        .agg(F.count(F.lit(1)).alias("num"))
    )
    return jobs.unionByName(tasks)
