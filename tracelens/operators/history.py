"""Values in force: what a changing attribute was at a given instant."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def value_changes(df: DataFrame, keys: Sequence[str], columns: Sequence[str], time: str = "time") -> DataFrame:
    """Per key, each column's changes over time as a sorted array of (time,
    value). NULLs change nothing, and of several values at one instant the
    largest counts. An entity's history should fit in memory."""
    seen = df.groupBy(*keys).agg(
        *(F.array_sort(F.collect_set(F.when(F.col(c).isNotNull(), F.struct(F.col(time).alias("time"), F.col(c).alias("value"))))).alias(c) for c in columns)
    )

    def changed(c: str) -> Column:
        return F.filter(c, lambda step, i: ~step["value"].eqNullSafe(F.get(F.col(c), i - 1)["value"]))

    return seen.select(*keys, *(changed(c).alias(c) for c in columns))


def value_at(changes: Column, time: Column) -> Column:
    """The value in force at `time` by an array of changes; NULL before the
    first."""
    return F.try_element_at(F.filter(changes, lambda step: step["time"] <= time), F.lit(-1))["value"]
