"""Reading trace tables by the trace's own manifest.

The manifest is a CSV with the header
`file pattern,field number,content,format,mandatory`, one row per field of
every table, in any order. It is read with Spark, and only its handful of rows
for one table (the schema, not data) reach the driver.
"""

from __future__ import annotations

import os
import posixpath
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from tracelens.sources.csv import read_positional_csv


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """The manifest as (file_pattern, field_number, content, format, mandatory)."""
    raw = spark.read.option("header", "true").csv(path)
    cols = raw.columns
    return raw.select(
        F.col(cols[0]).alias("file_pattern"),
        F.col(cols[1]).try_cast("int").alias("field_number"),
        F.col(cols[2]).alias("content"),
        F.upper(F.trim(F.col(cols[3]))).alias("format"),
        (F.upper(F.trim(F.col(cols[4]))) == "YES").alias("mandatory"),
    )


def column_name(content: str) -> str:
    """Field description to column name: lower case, spaces to underscores
    ("job ID" becomes job_id)."""
    return re.sub(r"\s+", "_", content.strip().lower())


def column_type(name: str, fmt: str) -> DataType:
    """Manifest format to Spark type. INTEGER is bigint for times and ids and
    int otherwise; both hash formats are text; BOOLEAN is a 0/1 flag."""
    if fmt == "INTEGER":
        return LongType() if name == "time" or name.endswith("_time") or name.endswith("_id") else IntegerType()
    if fmt == "FLOAT":
        return FloatType()
    if fmt == "BOOLEAN":
        return BooleanType()
    return StringType()


def table_layout(manifest: DataFrame, table: str) -> tuple[str, StructType]:
    """The file pattern and schema of `table`, fields ordered by number."""
    rows = (
        manifest.filter(F.col("file_pattern").startswith(table + "/"))
        .select("file_pattern", "field_number", "content", "format")
        .collect()
    )
    if not rows:
        raise ValueError(f"table {table!r} is not in the manifest")
    patterns = {r.file_pattern for r in rows}
    if len(patterns) != 1:
        raise ValueError(f"table {table!r} has several file patterns: {sorted(patterns)}")
    fields = []
    for r in sorted(rows, key=lambda r: r.field_number):
        name = column_name(r.content)
        fields.append(StructField(name, column_type(name, r.format), True))
    return patterns.pop(), StructType(fields)


def read_with_manifest(spark: SparkSession, root: str, manifest_path: str, table: str) -> DataFrame:
    """Read `table` under `root` with the schema and file pattern the manifest
    gives; files in the folder that do not match the pattern are skipped."""
    pattern, schema = table_layout(read_manifest(spark, manifest_path), table)
    folder, glob = posixpath.split(pattern)
    return read_positional_csv(spark, os.path.join(root, folder), schema, pattern=glob)
