"""Helpers shared by the corpus operators."""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def read_corpus(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Corpus table `name` under `root`, a `name.parquet` file or folder."""
    return spark.read.parquet(os.path.join(root, f"{name}.parquet"))


def dense_positions(rows: DataFrame, groups: Sequence[str], order: Sequence[str], name: str, slice_rows: int = 4000) -> DataFrame:
    """Add `name`: each row's position in its group, from 0 without gaps.

    A group may hold most rows, so it is never sorted in one task. Rows are
    dealt into slices by a hash of their `order` columns, numbered inside their
    slice, and shifted by the number of rows in the group's earlier slices,
    which comes from one count per slice. Slices number rows / `slice_rows`,
    so their size stays the same as the table grows. `rows` should be a stored
    table, since it is read three times. Rows equal in all `order` columns
    must be equal altogether for the result to be repeatable.
    """
    slices = max(1, -(-rows.count() // slice_rows))
    dealt = rows.withColumn("_slice", F.pmod(F.xxhash64(*order), F.lit(slices)))
    earlier = Window.partitionBy(*groups).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    before = (
        dealt.groupBy(*groups, "_slice")
        .agg(F.count(F.lit(1)).alias("_n"))
        .select(*groups, "_slice", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    )
    inside = Window.partitionBy(*groups, "_slice").orderBy(*order)
    return (
        dealt.withColumn("_row", F.row_number().over(inside))
        .join(before, [*groups, "_slice"])
        .withColumn(name, (F.col("_before") + F.col("_row") - 1).cast("long"))
        .drop("_slice", "_row", "_before")
    )


def in_blocks(rows: DataFrame, keys: Sequence[str], spread: Column, block_rows: int) -> DataFrame:
    """Copy rows so that a large bucket is compared in many small tasks.

    A bucket (rows equal in `keys`) of at most `block_rows` rows stays whole,
    with `_a` = `_b` = 0. A larger one is dealt into n blocks by the hash
    column `spread`, and a row of block c is copied to the block pairs
    (`_a` <= `_b`) that hold c, so any two rows of the bucket meet in the pair
    of their blocks. `_c` is the row's own block. `rows` should be a stored
    table, since it is read twice.
    """
    sizes = (
        rows.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("_n"))
        .filter(F.col("_n") > block_rows)
        .withColumn("_n", F.ceil(F.col("_n") * 2 / F.lit(block_rows)).cast("int"))
    )
    return (
        rows.join(sizes, list(keys), "left")
        .withColumn("_n", F.coalesce("_n", F.lit(1)))
        .withColumn("_c", F.pmod(spread, F.col("_n")).cast("int"))
        .withColumn("_o", F.explode(F.sequence(F.lit(0), F.col("_n") - 1)))
        .withColumn("_a", F.least("_c", "_o"))
        .withColumn("_b", F.greatest("_c", "_o"))
        .drop("_n", "_o")
    )
