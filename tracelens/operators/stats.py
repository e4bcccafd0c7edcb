"""Aggregate building blocks: summaries, correlations, shares, rates, histograms."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tracelens.functions import as_double, percent, ratio


def summarize(df: DataFrame, col: str) -> DataFrame:
    """One typed row: count, mean, sample standard deviation, min and max.

    NULLs are skipped; the standard deviation is NULL below two values and the
    statistics are NULL on empty input, where count is 0.
    """
    x = as_double(col)
    return df.agg(
        F.count(x).alias("count"),
        F.avg(x).alias("mean"),
        F.stddev_samp(x).alias("stddev"),
        F.min(x).alias("min"),
        F.max(x).alias("max"),
    )


def pearson(x: Column, y: Column) -> Column:
    """Pearson correlation with population moments over pairs where both sides
    are present; NULL for fewer than two pairs or a constant side.

    Both columns are masked by each other's NULLs so that the standard
    deviations are taken over the same points as the covariance. A zero
    standard deviation yields NULL through `try_divide` instead of an error.
    """
    xm = F.when(y.isNotNull(), x.cast("double"))
    ym = F.when(x.isNotNull(), y.cast("double"))
    return F.try_divide(F.covar_pop(xm, ym), F.stddev_pop(xm) * F.stddev_pop(ym))


def correlations(df: DataFrame, pairs: Mapping[str, tuple[str, str]]) -> DataFrame:
    """All requested correlations in one aggregate over one pass of `df`."""
    return df.agg(*[pearson(F.col(x), F.col(y)).alias(name) for name, (x, y) in pairs.items()])


def share_of_total(df: DataFrame, by: Sequence[str], count_name: str = "count") -> DataFrame:
    """Rows per group and each group's percentage of all rows.

    The window without partitioning runs over the grouped rows only, one per
    group, never over the input.
    """
    grouped = df.groupBy(*by).agg(F.count(F.lit(1)).alias(count_name))
    total = F.sum(count_name).over(Window.partitionBy())
    return grouped.withColumn("percentage", percent(F.col(count_name), total))


def entity_rate(
    df: DataFrame,
    entity: Sequence[str],
    condition: Column,
    total_name: str,
    matched_name: str,
    ratio_name: str = "percentage",
    by: Sequence[str] = (),
    as_percent: bool = True,
) -> DataFrame:
    """Distinct entities, those with at least one row meeting `condition`, and
    their share.

    One pass: first one row per (by, entity) with `bool_or(condition)`, then a
    count and a `count_if` per `by` group. Both steps aggregate partially before
    their shuffle, so a large entity or group is reduced map-side.
    """
    per_entity = df.groupBy(*by, *entity).agg(F.bool_or(F.coalesce(condition, F.lit(False))).alias("_hit"))
    share = percent if as_percent else ratio
    return (
        per_entity.groupBy(*by)
        .agg(F.count(F.lit(1)).alias(total_name), F.count_if(F.col("_hit")).alias(matched_name))
        .withColumn(ratio_name, share(F.col(matched_name), F.col(total_name)))
    )


def histogram(df: DataFrame, col: str, bins: int) -> DataFrame:
    """Equal-width histogram over [min, max] of `col`, NumPy style.

    The maximum falls in the last bin; when all values are equal the range is
    widened to value +/- 0.5. Every bin appears, empty ones with count 0, and
    there are no rows when there are no values. Bin edges are lower = lo + b*w
    and upper = lo + (b+1)*w; a value v belongs to bin b when
    lower <= v < upper, computed with the same arithmetic as the edges.

    The range is one scalar subquery, attached once as a column, so the values
    are scanned twice but never joined to anything; the bin labels are built
    for the per-bin counts, at most `bins` rows.
    """
    spark: SparkSession = df.sparkSession
    vals = df.select(as_double(col).alias("v")).filter(F.col("v").isNotNull())
    same = F.min("v") == F.max("v")
    lo = F.when(same, F.min("v") - F.lit(0.5)).otherwise(F.min("v"))
    hi = F.when(same, F.max("v") + F.lit(0.5)).otherwise(F.max("v"))
    bounds = vals.agg(F.struct(lo.alias("lo"), ((hi - lo) / F.lit(float(bins))).alias("w")).alias("r")).scalar()

    ranged = vals.select("v", bounds.alias("_r"))
    lo_c, w_c, v = F.col("_r.lo"), F.col("_r.w"), F.col("v")
    guess = F.floor((v - lo_c) / w_c).cast("int")
    # Correct the floor against the edges themselves, so that a value equal to
    # an edge lands where the edge arithmetic says it should.
    up = F.when(lo_c + (guess + 1) * w_c <= v, guess + 1).otherwise(guess)
    fixed = F.when(lo_c + up * w_c > v, up - 1).otherwise(up)
    b = F.least(F.greatest(fixed, F.lit(0)), F.lit(bins - 1))
    counts = ranged.select(b.alias("bin"), "_r").groupBy("bin").agg(
        F.count(F.lit(1)).alias("count"), F.first("_r").alias("_r")
    )
    labels = (
        spark.range(bins)
        .select(F.col("id").cast("int").alias("bin"))
        .join(counts, "bin", "left")
        .withColumn("_r", F.first("_r", ignorenulls=True).over(Window.partitionBy()))
    )
    return labels.filter(F.col("_r").isNotNull()).select(
        "bin",
        (F.col("_r.lo") + F.col("bin") * F.col("_r.w")).alias("lower"),
        (F.col("_r.lo") + (F.col("bin") + 1) * F.col("_r.w")).alias("upper"),
        F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
    )


def flag_exists(df: DataFrame, other: DataFrame, keys: Sequence[str], name: str) -> DataFrame:
    """`df` with boolean `name`: whether its key occurs in `other`.

    `other` is reduced to its distinct keys first, so the left join is
    many-to-one and never multiplies `df`.
    """
    marks = other.select(*keys).distinct().withColumn(name, F.lit(True))
    return df.join(marks, list(keys), "left").withColumn(name, F.coalesce(F.col(name), F.lit(False)))
