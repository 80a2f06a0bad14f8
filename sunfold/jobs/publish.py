"""Publish all reports on a stored history and star, one table each.

Every table is computed from the same two inputs, which the caller has stored, so
inputs that arrive meanwhile change nothing. The tables are kept in versions:
readers see the former reports until all new ones are written.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ..plans import dashboard, profile, reports
from ..plans.history import time_span
from ..plans.star import Star
from ..schemas import HISTORY_VIEW_COLUMNS
from ..sources.versions import Load, Version

HISTORY_REPORTS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "dataset_overview": profile.dataset_overview,
    "preview_rows": lambda history: profile.preview(history.select(*HISTORY_VIEW_COLUMNS), ["observed_at", "city"]),
    "null_counts": profile.null_counts,
    "describe_numeric": profile.describe_numeric,
    "describe_text": profile.describe_text,
    "value_ranges": profile.value_ranges,
    "history_time_span": time_span,
    "season_temperature_boxplot": reports.season_box_stats,
    "recommended_days_per_city": reports.recommended_days,
    "weather_correlations": reports.correlation_matrix,
    "monthly_precipitation": reports.monthly_precipitation,
    "top_conditions": reports.top_conditions,
    "wind_visibility_points": reports.wind_visibility_points,
    "best_time_to_visit": reports.best_time_to_visit,
    "monthly_climate": reports.monthly_climate,
}
STAR_REPORTS: dict[str, Callable[[Star], DataFrame]] = {
    "city_overview": dashboard.city_overview,
    "calm_dry_days": dashboard.calm_dry_days,
    "ideal_temp_days": dashboard.ideal_temp_days,
    "monthly_score": dashboard.monthly_score,
}


def publish_reports(spark: SparkSession, history: DataFrame, star: Star, root: str, compared_years: tuple[int, int]) -> Version:
    """Write all reports under ``root`` and put them in force together."""
    load = Load(spark, root)
    for name, report in HISTORY_REPORTS.items():
        load.replace(name, report(history))
    for name, report in STAR_REPORTS.items():
        load.replace(name, report(star))
    load.replace("compare_years", dashboard.compare_years(star, *compared_years))
    return load.commit("reports")


def read_report(spark: SparkSession, root: str, version: Version, name: str) -> DataFrame:
    """A published report."""
    return spark.read.parquet(f"{root}/{name}/load={version.parts[name]['']}")


def report_sizes(spark: SparkSession, root: str, version: Version) -> DataFrame:
    """One row per published report: its name and number of rows (counted from file footers)."""
    sizes = [(name, read_report(spark, root, version, name).count()) for name in sorted(version.parts)]
    return spark.createDataFrame(sizes, "report string, n_rows long")
