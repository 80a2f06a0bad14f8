"""Approximate profiles for histories too large for exact quantiles or distinct counts.

Quantiles use ``percentile_approx`` (a mergeable sketch per group, returning
actual values whose rank is within 1/accuracy of the exact rank); distinct
counts use HyperLogLog++ (``approx_count_distinct``). Counts and means stay exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import parse_iso_day
from .profile import HISTORY_NUMERIC_COLUMNS, sketch_numeric

DEFAULT_ACCURACY = 10000
DEFAULT_RSD = 0.01


def approx_season_quartiles(history: DataFrame, accuracy: int = DEFAULT_ACCURACY) -> DataFrame:
    """Per (city, season): n and approximate q1, median, q3 of mean temperature (nulls ignored)."""
    values = history.where(F.col("avg_temp").isNotNull())
    q = F.percentile_approx("avg_temp", [0.25, 0.5, 0.75], accuracy)
    out = values.groupBy("city", "season").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    return out.select(
        "city", "season", "n",
        F.get("q", 0).alias("q1"), F.get("q", 1).alias("median"), F.get("q", 2).alias("q3"),
    )


def approx_describe_numeric(history: DataFrame, columns: list[str] = HISTORY_NUMERIC_COLUMNS,
                            accuracy: int = DEFAULT_ACCURACY) -> DataFrame:
    """``describe_numeric`` with sketch quartiles: exact n, mean, stddev, min, max."""
    return sketch_numeric(history, columns, accuracy)


def approx_distinct_city_days(exports: DataFrame, rsd: float = DEFAULT_RSD) -> DataFrame:
    """Per export city name: exact line count and an estimate of its distinct valid days."""
    day = parse_iso_day(F.col("datetime"))
    return exports.groupBy("name").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.approx_count_distinct(day, rsd).alias("approx_city_days"),
    )
