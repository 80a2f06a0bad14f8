"""Every catalog query against its DuckDB statement on the given tables.

Reports run on sf0.001 and on the odd tables (nulls, repeated rows and keys);
jobs that write tables run on sf0.001.
"""

from __future__ import annotations

import pytest

from helpers import assert_same_rows, tables_dir
from sunfold import catalog
from sunfold import duckdb_sql as S

REPORTS = {
    "normalize_history_exports": S.NORMALIZE_HISTORY_EXPORTS_SQL,
    "clean_history_backfill": S.CLEAN_HISTORY_BACKFILL_SQL,
    "dedupe_city_days": S.DEDUPE_CITY_DAYS_SQL,
    "consolidate_history_exports": S.CONSOLIDATE_HISTORY_EXPORTS_SQL,
    "check_required_columns": S.CHECK_REQUIRED_COLUMNS_SQL,
    "reject_bad_landed_files": S.REJECT_BAD_LANDED_FILES_SQL,
    "history_time_span": S.HISTORY_TIME_SPAN_SQL,
    "rows_since_mark": S.ROWS_SINCE_MARK_SQL,
    "preview_rows": S.PREVIEW_ROWS_SQL,
    "dataset_overview": S.DATASET_OVERVIEW_SQL,
    "null_counts": S.NULL_COUNTS_SQL,
    "describe_numeric": S.DESCRIBE_NUMERIC_SQL,
    "describe_text": S.DESCRIBE_TEXT_SQL,
    "value_ranges": S.VALUE_RANGES_SQL,
    "rows_per_city": S.ROWS_PER_CITY_SQL,
    "condition_shares": S.CONDITION_SHARES_SQL,
    "null_mask": S.NULL_MASK_SQL,
    "temperature_series": S.TEMPERATURE_SERIES_SQL,
    "best_time_to_visit": S.BEST_TIME_TO_VISIT_SQL,
    "best_month_per_city": S.BEST_MONTH_PER_CITY_SQL,
    "recommended_days_per_city": S.RECOMMENDED_DAYS_PER_CITY_SQL,
    "monthly_precipitation": S.MONTHLY_PRECIPITATION_SQL,
    "monthly_climate": S.MONTHLY_CLIMATE_SQL,
    "weather_correlations": S.WEATHER_CORRELATIONS_SQL,
    "season_temperature_boxplot": S.SEASON_TEMPERATURE_BOXPLOT_SQL,
    "top_conditions": S.TOP_CONDITIONS_SQL,
    "wind_visibility_points": S.WIND_VISIBILITY_POINTS_SQL,
    "reject_bad_forecast_payloads": S.REJECT_BAD_FORECAST_PAYLOADS_SQL,
    "parse_forecast_slots": S.PARSE_FORECAST_SLOTS_SQL,
    "rollup_forecast_days": S.ROLLUP_FORECAST_DAYS_SQL,
    "resolve_city_coordinates": S.RESOLVE_CITY_COORDINATES_SQL,
    "batch_precip_summary": S.BATCH_PRECIP_SUMMARY_SQL,
    "best_time_matrix": S.BEST_TIME_MATRIX_SQL,
    "unresolved_city_coordinates": S.UNRESOLVED_CITY_COORDINATES_SQL,
    "best_time_to_visit_labels": S.BEST_TIME_TO_VISIT_LABELS_SQL,
    "registry_coverage": S.REGISTRY_COVERAGE_SQL,
    "comfort_streaks": S.COMFORT_STREAKS_SQL,
    "temperature_anomalies": S.TEMPERATURE_ANOMALIES_SQL,
    "unify_city_spellings": S.UNIFY_CITY_SPELLINGS_SQL,
    "missing_city_days": S.MISSING_CITY_DAYS_SQL,
    "forecast_vs_observed": S.FORECAST_VS_OBSERVED_SQL,
    "forecast_day_outlook": S.FORECAST_DAY_OUTLOOK_SQL,
    "forecast_runs_to_retry": S.FORECAST_RUNS_TO_RETRY_SQL,
    "fill_daily_gaps": S.FILL_DAILY_GAPS_SQL,
    "forecast_skill_by_lead": S.FORECAST_SKILL_BY_LEAD_SQL,
    "nearest_better_city": S.NEAREST_BETTER_CITY_SQL,
}

# Means that lie halfway between two values of nine digits are compared with more.
DIGITS = {"forecast_skill_by_lead": 12}

ORDERED = {"preview_rows", "rows_per_city", "recommended_days_per_city", "temperature_series", "top_conditions"}

JOBS = {
    "run_backfill": S.CLEAN_HISTORY_BACKFILL_SQL,
    "clean_daily_landings": S.CLEAN_DAILY_LANDINGS_SQL,
    "bootstrap_history": S.BOOTSTRAP_HISTORY_SQL,
    "history_as_csv_export": S.HISTORY_AS_CSV_EXPORT_SQL,
    "extract_forecast_observations": S.EXTRACT_FORECAST_OBSERVATIONS_SQL,
    "load_star_schema": S.LOAD_STAR_SCHEMA_SQL,
    "star_csv_export": S.STAR_CSV_EXPORT_SQL,
    "rebuild_history_and_star": S.REBUILD_HISTORY_AND_STAR_SQL,
    "update_dim_city": S.UPDATE_DIM_CITY_SQL,
    "update_dim_conditions": S.UPDATE_DIM_CONDITIONS_SQL,
    "update_dim_date": S.UPDATE_DIM_DATE_SQL,
    "star_integrity_check": S.STAR_INTEGRITY_CHECK_SQL,
    "city_overview": S.CITY_OVERVIEW_SQL,
    "calm_dry_days": S.CALM_DRY_DAYS_SQL,
    "ideal_temp_days": S.IDEAL_TEMP_DAYS_SQL,
    "monthly_score": S.MONTHLY_SCORE_SQL,
    "compare_years": S.COMPARE_YEARS_SQL,
    "run_daily": S.RUN_DAILY_SQL,
}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(REPORTS))
def test_report_matches_statement(spark, name, scale):
    folder = tables_dir(scale)
    assert_same_rows(getattr(catalog, name)(spark, folder), REPORTS[name], folder, ordered=name in ORDERED, digits=DIGITS.get(name, 9))


@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_statement(spark, name):
    folder = tables_dir("sf0.001")
    assert_same_rows(getattr(catalog, name)(spark, folder), JOBS[name], folder)
