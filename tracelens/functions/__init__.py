"""Column expressions shared by the analyses: ratios, flags, hashes and time axes."""

from tracelens.functions.columns import (
    as_double,
    hash_fraction_below,
    hour_of_span,
    parse_flag,
    percent,
    ratio,
    rounded,
    span_clock,
)

__all__ = [
    "as_double",
    "hash_fraction_below",
    "hour_of_span",
    "parse_flag",
    "percent",
    "ratio",
    "rounded",
    "span_clock",
]
