"""Interval sweeps: the peak of overlapping amounts per entity.

The sweep is a segmented scan. Start and end points are cut into time buckets
per entity; each (entity, bucket) is scanned on its own and the running level
at the bucket's start comes from a prefix sum over the per-bucket totals, which
hold one row per bucket. A busy entity is therefore spread over as many tasks
as it has active buckets instead of landing in one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tracelens.schemas import HOUR, SPAN_END, SPAN_LENGTH, SPAN_START


def peak_overlap(
    df: DataFrame,
    key: str,
    start: Column,
    end: Column,
    amount: Column,
    bucket: int = HOUR,
) -> DataFrame:
    """Per `key`, the largest total `amount` of intervals [start, end) open at
    one instant; every key with an interval gets a row.

    Amounts must not be negative. At an instant where one interval ends and
    another starts, the ending one is already closed, so an empty interval
    (start = end) is removed before it is added and never raises the peak; a
    key with only empty intervals has peak 0.
    """
    iv = df.select(F.col(key).alias("_k"), start.alias("_s"), end.alias("_e"), amount.cast("double").alias("_a"))
    iv = iv.filter(F.col("_e") >= F.col("_s"))
    # Both end points of an interval come from one pass over the intervals.
    ends = F.array(
        F.struct(F.col("_s").alias("_t"), F.lit(1).alias("_kind"), F.col("_a").alias("_d")),
        F.struct(F.col("_e").alias("_t"), F.lit(0).alias("_kind"), (-F.col("_a")).alias("_d")),
    )
    points = iv.select("_k", F.explode(ends).alias("_p")).select("_k", "_p.*")
    points = points.withColumn("_b", F.floor(F.col("_t") / F.lit(bucket)))

    # Level after every point inside its bucket; peers (same instant and kind)
    # share the level reached after all of them.
    inner = Window.partitionBy("_k", "_b").orderBy("_t", "_kind")
    scanned = points.withColumn("_lvl", F.sum("_d").over(inner))
    per_bucket = scanned.groupBy("_k", "_b").agg(F.max("_lvl").alias("_top"), F.sum("_d").alias("_net"))

    before = Window.partitionBy("_k").orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offset = F.coalesce(F.sum("_net").over(before), F.lit(0.0))
    return (
        per_bucket.withColumn("_peak", offset + F.col("_top"))
        .groupBy("_k")
        .agg(F.greatest(F.max("_peak"), F.lit(0.0)).alias("peak"))
        .withColumnRenamed("_k", key)
    )


def hourly_means(df: DataFrame, amounts: Sequence[str]) -> DataFrame:
    """(hour, hour_start, *amounts): per hour of the span, the time average of
    the total amount of the intervals [start, end) open in it; 0 where none is.

    A NULL `end` never comes; a NULL amount counts as 0. An interval costs two
    rows however many hours it lasts: each end point changes the average of its
    own hour by a part and the level of all later hours, a running sum over
    the hours, by the whole. Levels are summed as decimals, so that they
    return to exactly 0.
    """
    start = F.greatest("start", F.lit(SPAN_START))
    end = F.least(F.coalesce("end", F.lit(SPAN_END)), F.lit(SPAN_END))
    cut = df.select(start.alias("s"), end.alias("e"), *amounts).filter(F.col("e") > F.col("s"))
    # An end on the hour belongs to the hour before.
    ends = F.array(
        F.struct(F.floor((F.col("s") - SPAN_START) / HOUR).alias("h"), F.col("s").alias("t"), F.lit(1).alias("sign")),
        F.struct(F.floor((F.col("e") - SPAN_START - 1) / HOUR).alias("h"), F.col("e").alias("t"), F.lit(-1).alias("sign")),
    )
    points = cut.select(F.explode(ends).alias("p"), *amounts).select("p.*", *amounts)
    rest = F.col("sign") * ((F.col("h") + 1) * HOUR + SPAN_START - F.col("t")) / float(HOUR)
    sums = points.groupBy("h").agg(
        *(F.sum(F.col(a) * rest).alias(f"part_{a}") for a in amounts),
        *(F.sum((F.col(a) * F.col("sign")).cast("decimal(28,18)")).alias(f"step_{a}") for a in amounts),
    )
    hours = df.sparkSession.range(SPAN_LENGTH // HOUR).withColumnRenamed("id", "h").join(sums, "h", "left")
    before = Window.orderBy("h").rowsBetween(Window.unboundedPreceding, -1)

    def mean(a: str) -> Column:
        level = F.coalesce(F.sum(f"step_{a}").over(before).cast("double"), F.lit(0.0))
        return (level + F.coalesce(f"part_{a}", F.lit(0.0))).alias(a)

    return hours.select(F.col("h").cast("int").alias("hour"), (F.col("h") * HOUR + SPAN_START).alias("hour_start"), *map(mean, amounts))
