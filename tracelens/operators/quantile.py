"""Exact weighted quantiles per group, without sorting a group in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def weighted_quantile(df: DataFrame, keys: Sequence[str], value: str, weight: str, percent: int) -> DataFrame:
    """(*keys, value): per group, the smallest value such that rows up to it
    hold at least `percent` per cent of the group's weight.

    Rows with a NULL value don't count; weights are positive whole numbers.
    Rows are dealt into slices a 256th of a factor of two wide, in the only
    shuffle of all rows. Sums per slice tell in which one the quantile lies, and
    only that slice is reduced to one row per distinct value and sorted. NULL
    keys form groups of their own.
    """
    narrow = F.coalesce(F.floor(F.log2(F.col(value).cast("double")) * 256), F.lit(-(1 << 40)))  # no logarithm up to 0
    # Structs with NULL in the same places are equal, so the join below can use
    # the same partitions as the sums. Both read the same columns of the shuffle,
    # as the slice follows from the value.
    dealt = (
        df.filter(F.col(value).isNotNull())
        .select(F.struct(*keys).alias("_group"), value, F.col(weight).alias("_w"))
        .repartition("_group", narrow)
        .withColumn("_slice", narrow)
    )
    total = F.sum(F.col("_w").cast("decimal(20,0)"))
    running = Window.partitionBy("_group").orderBy("_slice").rowsBetween(Window.unboundedPreceding, 0)
    whole = Window.partitionBy("_group")
    slices = dealt.groupBy("_group", "_slice").agg(total.alias("_in"))
    slices = slices.select("_group", "_slice", "_in", F.sum("_in").over(running).alias("_upto"), F.sum("_in").over(whole).alias("_all"))
    before, wanted = F.col("_upto") - F.col("_in"), F.col("_all") * percent
    crossing = slices.filter((F.col("_upto") * 100 >= wanted) & (before * 100 < wanted))
    crossing = crossing.select("_group", "_slice", before.alias("_before"), "_all")
    # One row per group is hashed, which spares sorting all values for the join.
    inner = dealt.join(crossing.hint("shuffle_hash"), ["_group", "_slice"])
    sums = inner.groupBy("_group", "_before", "_all", value).agg(total.alias("_w"))
    inside = Window.partitionBy("_group").orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    reached = sums.withColumn("_sofar", F.col("_before") + F.sum("_w").over(inside)).filter(F.col("_sofar") * 100 >= F.col("_all") * percent)
    return reached.groupBy("_group").agg(F.min(value).alias(value)).select("_group.*", value)
