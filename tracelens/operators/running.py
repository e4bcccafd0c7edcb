"""Running totals over one long sorted line, without sorting it in one task.

Rows are stored in ranges of the line, each range in one partition. A range is
summed up on its own and shifted by the totals of the ranges before it, which
are one row per range and group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tracelens.session import materialize


def totals_before(df: DataFrame, groups: Sequence[str], order: str, sums: Sequence[str] = (), maxima: Sequence[str] = ()) -> DataFrame:
    """Add to each row the sums and maxima over the rows of its group that sort
    before it, as `<column>_before`: 0 and NULL for the first row.

    `df` must have one row per group and `order` value, so the caller adds up
    ties first. That also keeps a value that most rows share from filling one
    range. NULLs are ordinary groups and sort first. Runs Spark jobs.
    """
    ranged = materialize(df.repartitionByRange(*groups, order).withColumn("_range", F.spark_partition_id()), "ranges")
    # A struct of NULLs equals another, unlike the NULLs themselves.
    ranged = ranged.withColumn("_group", F.struct(F.lit(0), *groups))
    inside = Window.partitionBy("_range", "_group").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    earlier = Window.partitionBy("_group").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    kinds = [(c, F.sum) for c in sums] + [(c, F.max) for c in maxima]
    per_range = ranged.groupBy("_range", "_group").agg(*(kind(c).alias(c) for c, kind in kinds))
    shifts = per_range.select("_range", "_group", *(kind(c).over(earlier).alias(f"_shift_{c}") for c, kind in kinds))
    scanned = ranged.select("*", *(kind(c).over(inside).alias(f"_inside_{c}") for c, kind in kinds)).join(shifts, ["_range", "_group"])
    added = [(F.coalesce(f"_inside_{c}", F.lit(0)) + F.coalesce(f"_shift_{c}", F.lit(0))).alias(f"{c}_before") for c in sums]
    highest = [F.greatest(f"_inside_{c}", f"_shift_{c}").alias(f"{c}_before") for c in maxima]
    return scanned.select(*df.columns, *added, *highest)
