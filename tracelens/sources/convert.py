"""One-off conversion of the raw CSV trace into columnar tables partitioned
by day of the span, the layout every analysis reads fastest."""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pyspark.sql.types import IntegerType, StructField, StructType

from tracelens.schemas import DAY, EVENT_TIME_COLUMN, SCHEMAS
from tracelens.sources.csv import read_trace_csv
from tracelens.sources.manifest import read_with_manifest
from tracelens.sources.tables import table_path

# Parts that the rows of a table in a single file are dealt into before they are
# sorted; Spark joins small ones. Up to 200, the dealing task holds no rows.
SHARES = 128


def with_day(df: DataFrame, table: str) -> DataFrame:
    """Add `day` = floor(time / one day) of the table's event time (time 0 is
    day 0)."""
    return df.withColumn("day", F.floor(F.col(EVENT_TIME_COLUMN[table]) / F.lit(DAY)).cast("int"))


def convert_trace_tables(
    spark: SparkSession, raw_root: str, out_root: str, tables: Sequence[str] = tuple(SCHEMAS)
) -> None:
    """Read each table's CSV shards from `raw_root/<table>` with its schema and
    write it as Parquet, partitioned by day, where `read_table` finds it. A rerun
    overwrites, never appends. Reading one day afterwards touches only that
    day's folder (partition pruning)."""
    for table in tables:
        _store(read_trace_csv(spark, os.path.join(raw_root, table), table), out_root, table)


def convert_with_manifest(
    spark: SparkSession, raw_root: str, manifest_path: str, out_root: str, tables: Sequence[str] = tuple(SCHEMAS)
) -> None:
    """`convert_trace_tables` for a trace with its manifest, which names each
    table's files and fields. The manifest's names differ from those of the
    analyses ('CPUs' is cpu_capacity, 'CPU rate' cpu_usage), so fields are
    matched by their number."""
    for table in tables:
        named = read_with_manifest(spark, raw_root, manifest_path, table)
        fields = SCHEMAS[table].fields
        if len(named.columns) != len(fields):
            raise ValueError(f"the manifest gives {table} {len(named.columns)} fields, not {len(fields)}")
        rows = named.toDF(*SCHEMAS[table].names)
        _store(rows.select(*(F.col(f.name).cast(f.dataType) for f in fields)), out_root, table)


def _store(df: DataFrame, out_root: str, table: str) -> None:
    rows = with_day(df, table)
    if len(df.inputFiles()) == 1:
        # One task reads a gzip file; others share the sorting by day. Rows are
        # dealt by all columns, as one day can have most of them.
        rows = rows.hint("rebalance", SHARES, *(F.col(c) for c in df.columns))
    rows.write.mode("overwrite").partitionBy("day").parquet(table_path(out_root, table))


def read_converted(spark: SparkSession, out_root: str, table: str) -> DataFrame:
    """A converted table with its `day` column; a filter on `day` reads only
    that day's folders. The known schema spares the footer-reading job."""
    schema = StructType(SCHEMAS[table].fields + [StructField("day", IntegerType(), True)])
    return spark.read.schema(schema).parquet(table_path(out_root, table))
