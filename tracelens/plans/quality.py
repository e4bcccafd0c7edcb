"""Loading checks and data quality: row counts, previews, shard unions and a
rule-based validation that quarantines faulty rows."""

from __future__ import annotations

import os
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tracelens.schemas import MANDATORY, SPAN_END, SPAN_START, TABLES, TIME_COLUMNS
from tracelens.session import read_written
from tracelens.sources.tables import read_table


def table_row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """(table_name, num_rows) for each table, all rows counted; one Spark job
    scans every table once."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("num_rows")).select(F.lit(name).alias("table_name"), "num_rows")
        for name, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def table_preview(df: DataFrame, n: int = 3) -> DataFrame:
    """An unordered preview of `n` rows; Spark stops reading once it has them."""
    return df.limit(n)


def union_shards(shards: Sequence[DataFrame], columns: Sequence[str] | None = None) -> DataFrame:
    """Concatenate separately loaded shards of one table, matching columns by
    name and keeping duplicates; the result takes `columns` order (default:
    the first shard's)."""
    out = reduce(lambda a, b: a.unionByName(b), shards)
    cols = list(columns) if columns is not None else shards[0].columns
    return out.select(*cols)


# Valid event codes per table.
_CODE_RANGE = {"machine_events": (0, 2), "job_events": (0, 8), "task_events": (0, 8)}


def _row_checks(name: str, known_machines: DataFrame | None) -> dict[str, Column]:
    """Row-level fault tests of table `name`, each True on a faulty row."""
    checks: dict[str, Column] = {}
    checks["null_mandatory"] = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in MANDATORY[name]])
    if name in _CODE_RANGE:
        lo, hi = _CODE_RANGE[name]
        checks["unknown_code"] = F.col("event_type").isNotNull() & ~F.col("event_type").between(lo, hi)
    if name == "task_constraints":
        checks["unknown_code"] = F.col("comparison_operator").isNotNull() & ~F.col("comparison_operator").between(0, 3)
    outside = [
        F.col(c).isNotNull() & (F.col(c) != 0) & ~F.col(c).between(SPAN_START, SPAN_END) for c in TIME_COLUMNS[name]
    ]
    checks["out_of_span"] = reduce(lambda a, b: a | b, outside)
    if name == "task_usage":
        checks["bad_interval"] = F.col("end_time") <= F.col("start_time")
    if name in ("task_events", "task_usage") and known_machines is not None:
        checks["unknown_machine"] = F.col("machine_id").isNotNull() & F.col("_known").isNull()
    return {k: F.coalesce(v, F.lit(False)) for k, v in checks.items()}


def check_names(name: str) -> list[str]:
    """The checks that apply to table `name`, in report order."""
    names = ["rows", "null_mandatory", "repeated_row"]
    if name in _CODE_RANGE or name == "task_constraints":
        names.append("unknown_code")
    names.append("out_of_span")
    if name == "task_usage":
        names.append("bad_interval")
    if name in ("task_events", "task_usage"):
        names.append("unknown_machine")
    return names


def checked_rows(name: str, df: DataFrame, machine_events: DataFrame) -> DataFrame:
    """Distinct rows of table `name` with `copies` (how often each occurs) and
    `failed_checks` (names of the checks it fails; 'repeated_row' when it
    occurs more than once).

    Identical rows are grouped with a partial aggregate, so a row repeated
    millions of times is reduced map-side and never expanded again.
    """
    cols = df.columns
    grouped = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies"))
    known = None
    if name in ("task_events", "task_usage"):
        known = machine_events.select("machine_id").filter(F.col("machine_id").isNotNull()).distinct()
        known = known.withColumn("_known", F.lit(True))
        grouped = grouped.join(known, "machine_id", "left")
    checks = _row_checks(name, known)
    names = [F.when(test, F.lit(check)) for check, test in checks.items()]
    names.append(F.when(F.col("copies") > 1, F.lit("repeated_row")))
    failed = F.filter(F.array(*names), lambda x: x.isNotNull())
    return grouped.select(*cols, "copies", failed.alias("failed_checks"))


def _surplus_copies(rows: DataFrame) -> DataFrame:
    """Split each row of :func:`checked_rows` that only fails 'repeated_row'
    into one good copy and its surplus copies."""
    good = F.struct(F.lit(1).cast("long").alias("copies"), F.array().cast("array<string>").alias("failed_checks"))
    surplus = F.struct((F.col("copies") - 1).alias("copies"), F.col("failed_checks"))
    whole = F.struct("copies", "failed_checks")
    only_repeated = (F.size("failed_checks") == 1) & F.array_contains("failed_checks", "repeated_row")
    parts = F.when(only_repeated, F.array(good, surplus)).otherwise(F.array(whole))
    kept = [c for c in rows.columns if c not in ("copies", "failed_checks")]
    return rows.select(*kept, F.inline(parts))


def trace_quality_check(
    tables: Mapping[str, DataFrame],
    out_dir: str,
) -> DataFrame:
    """Validate the six trace tables, store every row by outcome and count
    faults per (table_name, check_name).

    Each table is written once to `out_dir/<table>`, partitioned by
    `status`: `status=clean` holds one copy of each row that passes every
    check, `status=quarantine` the faulty distinct rows with their
    `failed_checks` and `copies`. A good row that occurs k times is stored once
    as clean, and its other k - 1 copies are quarantined as 'repeated_row'. The counts are then read from what was
    written, so the tables are scanned once. Counts are of rows: a row that
    occurs k times adds k to each check it fails, and k - 1 to 'repeated_row'.
    """
    me = tables["machine_events"]
    parts = []
    for name in TABLES:
        rows = checked_rows(name, tables[name], me)
        status = F.when(F.size("failed_checks") == 0, F.lit("clean")).otherwise(F.lit("quarantine"))
        path = os.path.join(out_dir, name)
        rows = _surplus_copies(rows).withColumn("status", status)
        rows.write.mode("overwrite").partitionBy("status").parquet(path)
        stored = read_written(rows.sparkSession, path, rows.schema)
        has = {c: F.array_contains("failed_checks", c) for c in check_names(name)}
        aggs = [F.sum("copies").alias("rows")]
        for c in check_names(name)[1:]:
            if c == "repeated_row":
                # A stored row that fails nothing else holds surplus copies only.
                others = F.when(F.size("failed_checks") > 1, F.col("copies") - 1).otherwise(F.col("copies"))
                aggs.append(F.sum(F.when(has[c], others).otherwise(F.lit(0))).alias(c))
            else:
                aggs.append(F.sum(F.when(has[c], F.col("copies")).otherwise(F.lit(0))).alias(c))
        counts = stored.agg(*aggs)
        stack = ", ".join(f"'{c}', CAST(coalesce(`{c}`, 0) AS BIGINT)" for c in check_names(name))
        parts.append(
            counts.selectExpr(f"'{name}' AS table_name", f"stack({len(check_names(name))}, {stack}) AS (check_name, num_rows)")
        )
    return reduce(DataFrame.unionByName, parts)


def read_trace(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """All six trace tables under `root`, by name."""
    return {name: read_table(spark, root, name) for name in TABLES}


def run_table_row_counts(spark: SparkSession, root: str) -> DataFrame:
    return table_row_counts(read_trace(spark, root))


def run_table_preview(spark: SparkSession, root: str) -> DataFrame:
    return table_preview(read_table(spark, root, "task_events"))


def run_trace_quality_check(spark: SparkSession, root: str) -> DataFrame:
    from tracelens.session import scratch_dir

    return trace_quality_check(read_trace(spark, root), scratch_dir(spark, "quality"))

