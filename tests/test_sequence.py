"""Sequences cut into time buckets give the same pairs as one window per key."""

from __future__ import annotations

from pyspark.sql import functions as F

from tracelens.operators.sequence import with_next


def test_hot_keys_split_into_buckets_match_plain_window(spark):
    # Made-up events: key 1 is hot (3,000 rows over many buckets, with tied
    # times and repeated rows), keys 2-40 are ordinary.
    base = spark.range(6000).select(
        F.when(F.col("id") < 3000, F.lit(1)).otherwise(F.col("id") % 39 + 2).cast("long").alias("k"),
        ((F.col("id") * 7919) % 5000 * 1000).cast("long").alias("time"),
        (F.col("id") % 3).cast("int").alias("code"),
        F.when(F.col("id") % 11 == 0, F.lit(None)).otherwise(F.col("id") % 5).cast("long").alias("v"),
    )
    rows = base.unionByName(base.limit(50))
    order = [F.col("time"), F.col("code").desc(), F.col("v")]
    plain = with_next(rows, ["k"], order, ["time", "code", "v"])
    split = with_next(rows, ["k"], order, ["time", "code", "v"], time_col="time", bucket=50_000)
    assert plain.count() == split.count() == rows.count()
    # Only ties in (time, code, v) may pair differently, and tied rows are equal.
    assert plain.exceptAll(split).count() == 0 and split.exceptAll(plain).count() == 0
    assert split.filter(~F.col("has_next")).groupBy("k").count().filter("count != 1").count() == 0
