"""Reusable DataFrame operators the analyses are built from."""

from tracelens.operators.dedup import first_per_key, last_per_key
from tracelens.operators.sequence import transitions, with_next
from tracelens.operators.sample import sample_rows
from tracelens.operators.stats import (
    correlations,
    entity_rate,
    flag_exists,
    histogram,
    pearson,
    share_of_total,
    summarize,
)

__all__ = [
    "correlations",
    "entity_rate",
    "first_per_key",
    "flag_exists",
    "histogram",
    "last_per_key",
    "pearson",
    "sample_rows",
    "share_of_total",
    "summarize",
    "transitions",
    "with_next",
]
