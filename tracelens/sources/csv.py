"""Typed scans of the raw trace: headerless, comma-separated, gzip shards.

Columns are positional. Every line gives one row: an empty or unparsable field
is NULL, a short line is padded with NULLs and fields beyond the schema are
dropped. Mandatory columns are not enforced; the quality check counts them.
Boolean flags are written as 0 and 1, which Spark's CSV boolean parser does not
accept, so they are read as text and parsed with :func:`parse_flag`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StringType, StructField, StructType

from tracelens.functions import parse_flag
from tracelens.schemas import JOB_EVENTS, MACHINE_EVENTS, SCHEMAS, TASK_EVENTS, TASK_USAGE


def text_flag_schema(schema: StructType) -> StructType:
    return StructType(
        [
            StructField(f.name, StringType(), True) if isinstance(f.dataType, BooleanType) else f
            for f in schema.fields
        ]
    )


def read_positional_csv(
    spark: SparkSession,
    path: str,
    schema: StructType,
    pattern: str | None = None,
    recursive: bool = False,
) -> DataFrame:
    """Read headerless CSV at `path` with the positional `schema`.

    `pattern` keeps only files whose name matches the glob (Spark's
    `pathGlobFilter`, which works on any file system the cluster reads).
    `recursive` also reads files in nested folders. Names starting with `.` or
    `_` are ignored, as for every Spark file source. Gzip shards are not
    splittable, so scan parallelism is the number of shards.
    """
    reader = (
        spark.read.schema(text_flag_schema(schema))
        .option("header", "false")
        .option("mode", "PERMISSIVE")
        .option("enforceSchema", "true")
        .option("nullValue", "")
    )
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    df = reader.csv(path)
    return df.select(
        *[
            parse_flag(f.name).alias(f.name) if isinstance(f.dataType, BooleanType) else F.col(f.name)
            for f in schema.fields
        ]
    )


def read_machine_events(spark: SparkSession, path: str, pattern: str | None = None, recursive: bool = False) -> DataFrame:
    """Machine events: 6 positional columns."""
    return read_positional_csv(spark, path, MACHINE_EVENTS, pattern, recursive)


def read_job_events(spark: SparkSession, path: str, pattern: str | None = None, recursive: bool = False) -> DataFrame:
    """Job events: 8 positional columns. The `user` column always comes from
    the data; it is never resolved to the session user."""
    return read_positional_csv(spark, path, JOB_EVENTS, pattern, recursive)


def read_task_events(spark: SparkSession, path: str, pattern: str | None = None, recursive: bool = False) -> DataFrame:
    """Task events: 13 positional columns, the last a 0/1 flag."""
    return read_positional_csv(spark, path, TASK_EVENTS, pattern, recursive)


def read_task_usage(spark: SparkSession, path: str, pattern: str | None = None, recursive: bool = False) -> DataFrame:
    """Task usage: 20 positional columns, one a 0/1 flag."""
    return read_positional_csv(spark, path, TASK_USAGE, pattern, recursive)


def read_trace_csv(spark: SparkSession, path: str, table: str, pattern: str | None = None, recursive: bool = False) -> DataFrame:
    """Any of the six trace tables by name."""
    return read_positional_csv(spark, path, SCHEMAS[table], pattern, recursive)


def read_raw(spark: SparkSession, path: str) -> DataFrame:
    """Schemaless smoke scan: every field as text in columns _c0, _c1, ...;
    an empty field is NULL."""
    return spark.read.option("header", "false").option("inferSchema", "false").csv(path)


def write_positional_csv(df: DataFrame, path: str, mode: str = "overwrite", partition_by: str | None = None) -> None:
    """Write `df` as headerless gzip CSV in column order, NULL as an empty
    field and booleans as 0/1, the raw trace's own layout; `partition_by`
    names a column whose values become sub-folders."""
    out = df.select(
        *[
            F.when(F.col(f.name), F.lit("1")).when(~F.col(f.name), F.lit("0")).alias(f.name)
            if isinstance(f.dataType, BooleanType)
            else F.col(f.name)
            for f in df.schema.fields
        ]
    )
    writer = out.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(partition_by)
    (
        writer
        .option("header", "false")
        .option("compression", "gzip")
        .option("nullValue", "")
        .option("emptyValue", "")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(path)
    )
