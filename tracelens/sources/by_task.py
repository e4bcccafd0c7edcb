"""Tables stored by task, so that later joins and groupings by task need no
shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tracelens.schemas import TASK_KEY
from tracelens.session import scratch_dir


def bucket_count(spark: SparkSession) -> int:
    """Buckets of tables stored by task: as many as a shuffle has partitions.
    Two tables join without a shuffle only if their numbers are equal."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def store_by_task(df: DataFrame, name: str, arranged: bool = False) -> DataFrame:
    """Store `df` as Parquet table `name` in the session's catalog, bucketed and
    sorted by (job_id, task_index), and return the stored table.

    A rerun writes a new folder under the checkpoint folder and points the name
    to it; the old folder stays, so running readers finish. A table that Spark
    itself manages under this name is an error, since replacing it would delete
    its data. Pass `arranged` for rows already repartitioned by task into
    `bucket_count` partitions; others are repartitioned here, which makes one
    file per bucket.
    """
    spark = df.sparkSession
    if spark.catalog.tableExists(name) and spark.catalog.getTable(name).tableType == "MANAGED":
        raise ValueError(f"{name} is a managed table")
    n = bucket_count(spark)
    rows = df if arranged else df.repartition(n, *TASK_KEY)
    writer = rows.write.format("parquet").mode("overwrite").option("path", scratch_dir(spark, name))
    writer.bucketBy(n, *TASK_KEY).sortBy(*TASK_KEY).saveAsTable(name)
    return spark.table(name)
