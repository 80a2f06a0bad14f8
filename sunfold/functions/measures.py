"""Measure helpers: missing values, rounding and the primary condition."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def nan_to_null(value: Column) -> Column:
    """NaN becomes null so that comparisons on a missing measure are never true."""
    return F.when(~F.isnan(value), value)


def round_half_even(value: Column) -> Column:
    """Round to an integer, exact halves to even (62.5 -> 62, 63.5 -> 64); null stays null."""
    return F.bround(value, 0).cast("int")


def round_tenth(value: Column) -> Column:
    """Round to the multiple of 0.1 nearest the exact binary value, exact ties to even.

    ``bround`` works on the shortest decimal text of a double and so rounds
    0.15 up; formatting with a one-decimal pattern rounds the exact binary
    value instead (0.15 -> 0.1, 0.45 -> 0.5, 0.25 -> 0.2), as the feed expects.
    """
    return F.call_function("format_number", value, F.lit("0.0")).cast("double")


def primary_condition(conditions: Column) -> Column:
    """Text before the first comma of a condition list, untrimmed; null stays null."""
    return F.substring_index(conditions, ",", 1)
