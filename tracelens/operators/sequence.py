"""Event sequences: pair each event of an entity with the one that follows it.

An entity's events are normally few (a task's lifecycle, a machine's
maintenance history), and one window partitioned by the entity handles them
in a single shuffle; this is the default.

An entity may still be hot: a third of all rows under one key would be sorted
by one task (Spark spills it to disk; it does not fail, but it is slow). With
`bucket`, every entity's sequence is cut into time buckets, each ordered on its
own; the last row of a bucket takes the first row of the entity's next
non-empty bucket from a summary with one row per (entity, bucket).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

def with_next(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    cols: Sequence[str],
    prefix: str = "next_",
    time_col: str | None = None,
    bucket: int | None = None,
) -> DataFrame:
    """Add `prefix + c` for each c in `cols`, taken from the entity's next row.

    Rows are ordered within each key by `order`; the last row of an entity gets
    NULLs, and `has_next` tells a real NULL value from the end of the
    sequence. Keys must not be NULL. With `time_col` (the first column of
    `order`) and `bucket`, sequences are cut into buckets of `bucket` time units
    as described in the module.
    """
    payload = F.struct(*[F.col(c) for c in cols])
    if time_col is None or bucket is None:
        w = Window.partitionBy(*keys).orderBy(*order)
        out = df.withColumn("_next", F.lead(payload).over(w))
        return _finish(out, df.columns, cols, prefix)

    # Rows without a time come first in the order, so their bucket does too.
    slot = F.coalesce(F.floor(F.col(time_col) / F.lit(bucket)), F.lit(-(1 << 62)))
    w = Window.partitionBy(*keys, "_b").orderBy(*order)
    scanned = df.withColumn("_b", slot).select(
        "*", F.lead(payload).over(w).alias("_next"), F.row_number().over(w).alias("_rn")
    )
    heads = scanned.filter(F.col("_rn") == 1).select(*keys, "_b", payload.alias("_head"))
    follow = heads.select(
        *keys, "_b", F.lead("_head").over(Window.partitionBy(*keys).orderBy("_b")).alias("_follow")
    )
    stitched = scanned.join(follow, [*keys, "_b"], "left").withColumn(
        "_next", F.coalesce(F.col("_next"), F.col("_follow"))
    )
    return _finish(stitched, df.columns, cols, prefix)


def _finish(out: DataFrame, columns: Sequence[str], cols: Sequence[str], prefix: str) -> DataFrame:
    return out.select(
        *columns,
        F.col("_next").isNotNull().alias("has_next"),
        *[F.col(f"_next.{c}").alias(prefix + c) for c in cols],
    )


def transitions(
    df: DataFrame,
    keys: Sequence[str],
    code_col: str,
    from_code: int,
    to_code: int,
    order: Sequence[Column],
    cols: Sequence[str],
    time_col: str | None = "time",
    bucket: int | None = None,
) -> DataFrame:
    """Rows whose code is `from_code` and whose next row is a `to_code` row.

    The input must already hold only the codes that take part in the sequence
    (other codes are invisible to "next"). Of several `from_code` rows in a row
    only the last is paired, because the earlier ones are followed by another
    `from_code` row.
    """
    paired = with_next(df, keys, order, [code_col, *cols], time_col=time_col, bucket=bucket)
    return paired.filter(
        (F.col(code_col) == F.lit(from_code)) & (F.col("next_" + code_col) == F.lit(to_code))
    )
