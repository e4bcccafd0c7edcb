"""Incremental, exactly-once ingest of newly arrived raw shards.

Spark's file stream source records every file it has taken in its checkpoint,
and the Parquet file sink commits each batch in its own log, so a rerun takes
only new shards, a restart after an abrupt stop neither loses nor repeats a
shard, and readers of the target see committed batches only. A shard whose
name was already taken is not read again even if it is touched later.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import BooleanType

from tracelens.functions import parse_flag
from tracelens.schemas import SCHEMAS
from tracelens.session import read_written
from tracelens.sources.csv import text_flag_schema

# Files are remembered by name for ten years, so no old shard is ever taken as new.
_REMEMBER = "3650d"


def shard_stream(
    spark: SparkSession, source_dir: str, table: str, pattern: str = "*.csv.gz", max_files: int | None = None
) -> DataFrame:
    """The shards in `source_dir` as a typed stream of `table` rows."""
    schema = SCHEMAS[table]
    reader = (
        spark.readStream.schema(text_flag_schema(schema))
        .option("header", "false")
        .option("nullValue", "")
        .option("pathGlobFilter", pattern)
        .option("maxFileAge", _REMEMBER)
    )
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    raw = reader.csv(source_dir)
    return raw.select(
        *[parse_flag(f.name).alias(f.name) if isinstance(f.dataType, BooleanType) else F.col(f.name) for f in schema.fields]
    )


def start_ingest(
    spark: SparkSession,
    source_dir: str,
    target_dir: str,
    checkpoint_dir: str,
    table: str = "task_events",
    pattern: str = "*.csv.gz",
    max_files: int | None = None,
    continuous: bool = False,
) -> StreamingQuery:
    """Start appending new shards of `source_dir` to the Parquet table at
    `target_dir`. By default the query takes what is there and stops; with
    `continuous` it keeps watching the folder."""
    writer = (
        shard_stream(spark, source_dir, table, pattern, max_files)
        .writeStream.format("parquet")
        .option("checkpointLocation", checkpoint_dir)
        .outputMode("append")
    )
    writer = writer.trigger(processingTime="0 seconds") if continuous else writer.trigger(availableNow=True)
    return writer.start(target_dir)


def ingest_new_shards(
    spark: SparkSession,
    source_dir: str,
    target_dir: str,
    checkpoint_dir: str,
    table: str = "task_events",
    pattern: str = "*.csv.gz",
) -> None:
    """Append every shard not yet ingested and wait until it is committed."""
    start_ingest(spark, source_dir, target_dir, checkpoint_dir, table, pattern).awaitTermination()


def read_ingested(spark: SparkSession, target_dir: str, table: str = "task_events") -> DataFrame:
    """The target table: committed batches only, in the table's column order;
    empty while no shard has arrived."""
    return read_written(spark, target_dir, SCHEMAS[table])
