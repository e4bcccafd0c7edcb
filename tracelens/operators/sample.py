"""Sampling rows, repeatably."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tracelens.functions import hash_fraction_below


def sample_rows(df: DataFrame, fraction: float, seed: int = 42, keys: Sequence[str] | None = None) -> DataFrame:
    """A sample of about `fraction` of the rows.

    With `keys`, a row is kept when the MD5 of 'seed:key1:key2...' falls below
    the fraction: the same keys are kept whatever the partitioning, on every
    run and in any engine that can compute MD5. Without `keys`, Spark's seeded
    Bernoulli sample is used, which is repeatable only for the same
    partitioning.
    """
    if keys:
        return df.filter(hash_fraction_below(seed, list(keys), fraction))
    return df.sample(withReplacement=False, fraction=fraction, seed=seed)
