"""Physical plans: no Python in the hot path, map-side combining, pushed-down filters."""

from __future__ import annotations

from helpers import tables_dir
from sunfold import catalog
from sunfold.sources.landings import accepted_lines
from sunfold.sources.tables import read_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_reports_run_without_python_udfs(spark):
    folder = tables_dir("sf0.001")
    for name in ["best_time_to_visit", "describe_numeric", "weather_correlations", "rollup_forecast_days",
                 "reject_bad_forecast_payloads", "resolve_city_coordinates"]:
        plan = _plan(getattr(catalog, name)(spark, folder))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan, name


def test_history_dedupe_limits_each_key_before_the_shuffle(spark):
    plan = _plan(catalog.history(spark, tables_dir("sf0.001")))
    # Every map task keeps one row per (city, observed_at) before rows are exchanged.
    before_exchange = plan.split("Exchange hashpartitioning(city")[1]
    assert "WindowGroupLimit" in before_exchange and "Partial" in before_exchange


def test_landing_day_filter_reaches_the_scan(spark):
    landings = read_table(spark, tables_dir("sf0.001"), "raw_landings")
    df = accepted_lines(landings, "2025-07-03")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(file_path), StringStartsWith(file_path,raw/2025-07-03/)" in plan


def test_report_scan_reads_only_needed_columns(spark):
    df = catalog.rows_per_city(spark, tables_dir("sf0.001"))
    plan = _plan(df)
    assert "ReadSchema: struct<name:string>" in plan
