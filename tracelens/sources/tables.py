"""Loading the trace tables from a folder of columnar files."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tracelens.schemas import SCHEMAS


def table_path(root: str, name: str) -> str:
    """Path of table `name` under `root`: a `name.parquet` file or folder."""
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read trace table `name` from `root` with its declared schema.

    Giving the schema spares Spark the job that would read file footers to
    infer it, and fixes the column order; every column a plan does not use is
    pruned from the scan.
    """
    # A table converted by day also has that column; analyses don't see it.
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name)).select(*SCHEMAS[name].names)
