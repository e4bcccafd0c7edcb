"""Saving result tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def write_result_csv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Save `df` as CSV with a header line; `mode` is "overwrite" or "append".

    NULL is written as an empty field. Results are small, so they are written
    by as many tasks as `df` has partitions, with no extra shuffle.
    """
    if mode not in ("overwrite", "append"):
        raise ValueError(f"mode must be overwrite or append, not {mode!r}")
    # Blanks at the ends of a text belong to it.
    exact = {"ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
    df.write.mode(mode).options(header="true", nullValue="", **exact).csv(path)


def read_result_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a result folder written by :func:`write_result_csv` with its schema;
    every file's header line is skipped."""
    return spark.read.schema(schema).option("header", "true").option("nullValue", "").csv(path)
