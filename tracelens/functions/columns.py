"""Column-level helpers. All are built-in Spark expressions, so they stay inside
whole-stage code generation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tracelens.schemas import HOUR, SPAN_START


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def as_double(c: Column | str) -> Column:
    """Float columns are read as float32; arithmetic is done in double."""
    return _col(c).cast("double")


def ratio(num: Column | str, den: Column | str) -> Column:
    """num / den as double; NULL when den is 0 or NULL instead of an error."""
    return F.try_divide(as_double(num), as_double(den))


def percent(num: Column | str, den: Column | str) -> Column:
    """Share of num in den, times 100; NULL when den is 0 or NULL."""
    return ratio(num, den) * F.lit(100.0)


def parse_flag(c: Column | str) -> Column:
    """Text flag to boolean: 1 or true is true, 0 or false is false, in any
    case; anything else, surrounding blanks included, is NULL."""
    s = F.lower(_col(c).cast("string"))
    return (
        F.when(s.isin("1", "true"), F.lit(True))
        .when(s.isin("0", "false"), F.lit(False))
        .otherwise(F.lit(None).cast("boolean"))
    )


def hash_fraction_below(seed: int, keys: list[Column | str], fraction: float) -> Column:
    """Repeatable keyed sampling predicate.

    Hashes the text 'seed:key1:key2...' with MD5, reads the first eight hex
    digits as an unsigned 32-bit number and keeps the row when it is below
    fraction * 2^32. Unlike a seeded Bernoulli sample, the outcome depends only
    on the key, never on partitioning or on the run.
    """
    parts = [F.lit(str(seed))] + [_col(k).cast("string") for k in keys]
    text = F.concat_ws(":", *parts)
    h = F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")
    return h.cast("double") < F.lit(float(fraction) * 4294967296.0)


def span_clock(t: Column | str) -> Column:
    """Time with 0 ("before the span") moved to the span start."""
    t = _col(t)
    return F.greatest(t, F.lit(SPAN_START))


def hour_of_span(t: Column | str) -> Column:
    """Hour index within the span; -1 for time 0 or any time before the span."""
    t = _col(t)
    return (
        F.when(t >= F.lit(SPAN_START), F.floor((t - F.lit(SPAN_START)) / F.lit(HOUR)))
        .otherwise(F.lit(-1))
        .cast("int")
    )


def rounded(df, places: int = 4):
    """`df` with every double column rounded to `places` decimals, for display
    only; analyses themselves never round."""
    from pyspark.sql.types import DoubleType

    return df.select(
        *[F.round(F.col(f.name), places).alias(f.name) if isinstance(f.dataType, DoubleType) else F.col(f.name) for f in df.schema.fields]
    )
