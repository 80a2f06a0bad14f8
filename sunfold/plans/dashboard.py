"""Dashboard indicators over the star schema: facts joined to city names and dates.

Each indicator is one grouped aggregation with conditional counts, so a city
with no qualifying day shows 0 rather than disappearing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .star import Star


def _named_facts(star: Star, with_dates: bool = False) -> DataFrame:
    facts = star.facts.join(star.dim_city.select("city_id", "city_name"), "city_id")
    if with_dates:
        dates = star.dim_date.select("date_id", F.col("year").alias("d_year"), F.col("month").alias("d_month"))
        facts = facts.join(dates, "date_id")
    return facts


def city_overview(star: Star) -> DataFrame:
    """Per city: facts (days covered), means of temperature, rain, wind, visibility and score."""
    facts = _named_facts(star, with_dates=True)
    return facts.groupBy("city_name").agg(
        F.count(F.lit(1)).alias("n_days"),
        F.avg("avg_temp").alias("mean_temp"),
        F.avg("precipitation").alias("mean_precipitation"),
        F.avg("wind_speed").alias("mean_wind"),
        F.avg("visibility").alias("mean_visibility"),
        F.avg("score").alias("mean_score"),
    )


def calm_dry_days(star: Star) -> DataFrame:
    """Per city: days with little rain, with little wind, with both, and all days."""
    return _named_facts(star).groupBy("city_name").agg(
        F.count_if(F.col("low_rain")).alias("dry_days"),
        F.count_if(F.col("low_wind")).alias("calm_days"),
        F.count_if(F.col("low_rain") & F.col("low_wind")).alias("calm_dry_days"),
        F.count(F.lit(1)).alias("n_days"),
    )


def ideal_temp_days(star: Star) -> DataFrame:
    """Per city: days with a mean temperature in the ideal range, and all days."""
    return _named_facts(star).groupBy("city_name").agg(
        F.count_if(F.col("ideal_temp")).alias("ideal_days"),
        F.count(F.lit(1)).alias("n_days"),
    )


def monthly_score(star: Star) -> DataFrame:
    """Mean comfort score and days per city and calendar month (month from the date dimension)."""
    facts = _named_facts(star, with_dates=True)
    return facts.groupBy("city_name", F.col("d_month").alias("month")).agg(
        F.avg("score").alias("mean_score"), F.count(F.lit(1)).alias("n_days")
    )


def compare_years(star: Star, year_a: int, year_b: int) -> DataFrame:
    """Per city and month with facts in either year: day counts and mean score of each year side by side.

    Counts are 0 and the mean score null for a year without facts in that month.
    """
    facts = _named_facts(star, with_dates=True).where(F.col("d_year").isin(year_a, year_b))

    def per_year(year: int, suffix: str) -> list:
        in_year = F.col("d_year") == year
        return [
            F.count_if(in_year).alias(f"n_days_{suffix}"),
            F.count_if(in_year & F.col("low_rain")).alias(f"dry_days_{suffix}"),
            F.count_if(in_year & F.col("low_wind")).alias(f"calm_days_{suffix}"),
            F.count_if(in_year & F.col("ideal_temp")).alias(f"ideal_days_{suffix}"),
            F.avg(F.when(in_year, F.col("score"))).alias(f"mean_score_{suffix}"),
        ]

    return facts.groupBy("city_name", F.col("d_month").alias("month")).agg(*per_year(year_a, "a"), *per_year(year_b, "b"))
