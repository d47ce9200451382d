"""Column expressions shared by the operators."""

from tidemark.functions.columns import (
    is_weekend,
    leading_date,
    nan_to_null,
    ratio,
    slugify,
    stamp_to_timestamp,
    strict_date,
    utc_date,
    whole_number,
)

__all__ = [
    "is_weekend",
    "leading_date",
    "nan_to_null",
    "ratio",
    "slugify",
    "stamp_to_timestamp",
    "strict_date",
    "utc_date",
    "whole_number",
]
