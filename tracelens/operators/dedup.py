"""One row per key without a window: the row that is smallest by an order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def first_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    values: Sequence[str],
) -> DataFrame:
    """Keep, for each key, the values of the row that sorts first by `order`.

    `order` holds ascending sort expressions (negate a numeric column to sort it
    descending); NULLs sort first, as in a struct comparison. Remaining ties are
    broken by the value columns themselves, so the answer is deterministic.

    This is `min(struct(order, values))` per key, an aggregate with a map-side
    partial step: a key holding a large share of the rows is reduced inside
    each input partition before the shuffle, unlike `row_number() over (...)`
    which sends the whole group to one task.
    """
    ordered = [o.alias(f"_o{i}") for i, o in enumerate(order)]
    packed = F.struct(*ordered, *[F.col(v) for v in values])
    return (
        df.groupBy(*keys)
        .agg(F.min(packed).alias("_first"))
        .select(*keys, *[F.col(f"_first.{v}").alias(v) for v in values])
    )


def last_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    values: Sequence[str],
) -> DataFrame:
    """Keep, for each key, the values of the row that sorts last by `order`.

    Same shape as :func:`first_per_key`, with `max` in place of `min`.
    """
    ordered = [o.alias(f"_o{i}") for i, o in enumerate(order)]
    packed = F.struct(*ordered, *[F.col(v) for v in values])
    return (
        df.groupBy(*keys)
        .agg(F.max(packed).alias("_last"))
        .select(*keys, *[F.col(f"_last.{v}").alias(v) for v in values])
    )

