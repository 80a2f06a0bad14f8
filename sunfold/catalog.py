"""Every job and report of the library as a function of ``(spark, tables_dir)``.

``tables_dir`` is a folder holding the input tables as Parquet
(``history_exports.parquet``, ``raw_landings.parquet``, ...). Reports return
lazy DataFrames over those tables. Jobs write their tables under a fresh run
folder inside the shared folder named by ``spark.checkpoint.dir`` and return
the stored result read back, so what they return is what they wrote.

Defaults that a scheduled run would pass explicitly:

* ``BACKFILL_EXTRACTED_AT``: the extraction stamp of the history backfill;
* the daily day ``D``: the latest landed day folder, or the latest forecast
  run date, found with one small aggregate;
* ``COMPARED_YEARS``: the first full year and the current, partial one.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .jobs import daily as daily_jobs
from .jobs import history as history_jobs
from .jobs import publish, versions
from .jobs.exports import FACT_WEATHER_CSV, export_history_csv, export_star_csv, read_csv_export
from .jobs.forecasts import ForecastPaths, extract_forecasts, store_coordinates
from .jobs.rebuild import rebuild
from .operators.dedupe import keep_last
from .operators.normalize import missing_columns, normalize_history, require_columns
from .plans import approx, cities, dashboard, forecasts, profile, reports
from .plans.history import bootstrap_history as _bootstrap_history
from .plans.history import cleaned_backfill, cleaned_landings, rows_since, time_span
from .plans.star import (
    Star,
    extend_dim_city,
    extend_dim_conditions,
    extend_dim_date,
    integrity_checks,
    load_star,
    read_star,
    seed_dimensions,
)
from .schemas import (
    FACT_COLUMNS,
    FORECAST_REQUIRED_COLUMNS,
    HISTORY,
    HISTORY_COLUMNS,
    HISTORY_EXPORT_COLUMNS,
    HISTORY_VIEW_COLUMNS,
    LANDED_REQUIRED_COLUMNS,
    RAW_COLUMNS,
)
from .session import new_run_root
from .sources.csv_files import EXPORT_TYPES
from .sources.forecasts import forecast_rejects, forecast_slots, rollup_responses
from .sources.geocode import resolve_coordinates, unresolved_cities
from .sources.landings import landed_file_rejects, landing_day, missing_required, weather_files
from .sources.sinks import write_table
from .sources.tables import read_table

# Extraction stamp given to every backfilled history row.
BACKFILL_EXTRACTED_AT = _dt.datetime(2025, 6, 30, 0, 0, 0)
# Mark used by the "rows since mark" report: noon of the first day after the backfill.
EXAMPLE_MARK = _dt.datetime(2025, 6, 30, 12, 0, 0)
# Years compared side by side: the first year of the history and the current, partial one.
COMPARED_YEARS = (2020, 2025)

def _t(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, tables_dir, name)


def history(spark: SparkSession, tables_dir: str, extracted_at: _dt.datetime = BACKFILL_EXTRACTED_AT) -> DataFrame:
    """The merged history as a lazy plan: cleaned backfill plus every cleaned landed day."""
    return _bootstrap_history(_t(spark, tables_dir, "history_exports"), _t(spark, tables_dir, "raw_landings"), extracted_at)


# --- backfill and landed days -------------------------------------------------


def normalize_history_exports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store every history export line in the 12-column raw layout, with its arrival number ``seq``."""
    path = history_jobs.HistoryPaths(new_run_root(spark, "normalize_history_exports")).normalized
    write_table(normalize_history(_t(spark, tables_dir, "history_exports"), BACKFILL_EXTRACTED_AT), path)
    return spark.read.parquet(path)


def clean_history_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the normalized history, cleaned: undated lines dropped, calendar, season, flags, score, recommendation.

    The count, mean and quartiles of its precipitation are logged.
    """
    root = new_run_root(spark, "clean_history_backfill")
    exports = _t(spark, tables_dir, "history_exports")
    return history_jobs.run_backfill(spark, exports, root, BACKFILL_EXTRACTED_AT).select("seq", *HISTORY_COLUMNS)


def dedupe_city_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One cleaned backfill row per city and day: the line that arrived last (largest ``seq``)."""
    cleaned = cleaned_backfill(_t(spark, tables_dir, "history_exports"), BACKFILL_EXTRACTED_AT)
    latest = keep_last(cleaned, ["city", "observed_at"], ["seq"])
    return latest.select("seq", "city", "observed_at", "avg_temp", "precipitation", "wind_speed", "visibility",
                         "conditions", "score", "recommended")


def consolidate_history_exports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All export lines stacked by column name, every line and duplicate kept."""
    exports = _t(spark, tables_dir, "history_exports")
    wanted = ["seq", "export_file", *HISTORY_EXPORT_COLUMNS]
    return exports.select(*[F.col(c) if c in exports.columns else F.lit(None).cast(EXPORT_TYPES.get(c, "string")).alias(c) for c in wanted])


def complete_exports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stacked export lines; fails, naming them, when the table lacks columns the backfill needs."""
    require_columns(_t(spark, tables_dir, "history_exports"), HISTORY_EXPORT_COLUMNS, "history exports")
    return consolidate_history_exports(spark, tables_dir)


def check_required_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per (table, column) that a job needs and the table lacks; empty when all is there."""
    needs = {
        "history_exports": HISTORY_EXPORT_COLUMNS,
        "raw_landings": LANDED_REQUIRED_COLUMNS,
        "forecast_responses": FORECAST_REQUIRED_COLUMNS,
    }
    rows = [(t, c) for t, cols in needs.items() for c in missing_columns(_t(spark, tables_dir, t), cols)]
    return spark.createDataFrame(rows, "table_name string, column_name string")


def reject_bad_landed_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed weather files whose latest header lacks a required column, with the missing names."""
    return landed_file_rejects(_t(spark, tables_dir, "raw_landings"))


# --- merged history ------------------------------------------------------------


def history_time_span(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row count and first and last observation time of the merged history."""
    return time_span(history(spark, tables_dir))


def rows_since_mark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merged-history rows observed strictly after the example load mark."""
    return rows_since(history(spark, tables_dir), EXAMPLE_MARK).select(*HISTORY_VIEW_COLUMNS)


def preview_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first five merged-history rows in (observed_at, city) order."""
    return profile.preview(history(spark, tables_dir).select(*HISTORY_VIEW_COLUMNS), ["observed_at", "city"])


# --- profiles ------------------------------------------------------------------


def dataset_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Columns, types, row count and distinct cities of the merged history."""
    return profile.dataset_overview(history(spark, tables_dir))


def null_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing values per column of the merged history."""
    return profile.null_counts(history(spark, tables_dir))


def describe_numeric(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, mean, deviation, min, exact quartiles and max of each numeric history column."""
    return profile.describe_numeric(history(spark, tables_dir))


def describe_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, distinct count, most frequent value and its frequency per text history column."""
    return profile.describe_text(history(spark, tables_dir))


def value_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extremes of mean temperature, rain and score in the merged history."""
    return profile.value_ranges(history(spark, tables_dir))


def rows_per_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export lines per city name, largest first."""
    return profile.rows_per_city(_t(spark, tables_dir, "history_exports"))


def condition_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count and percentage of each full condition text of the exports."""
    return profile.condition_shares(_t(spark, tables_dir, "history_exports"))


def null_mask(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing-value flags of every export cell, one row per line."""
    return profile.null_mask(_t(spark, tables_dir, "history_exports"))


def temperature_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each city's dated mean-temperature series from the exports, in date order."""
    return profile.temperature_series(_t(spark, tables_dir, "history_exports"))


# --- reports -------------------------------------------------------------------


def best_time_to_visit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of recommended days per city and calendar month: when to visit each city."""
    return reports.best_time_to_visit(history(spark, tables_dir))


def best_month_per_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The calendar month with the largest share of recommended days, per city."""
    return reports.best_month_per_city(reports.best_time_to_visit(history(spark, tables_dir)))


def recommended_days_per_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recommended days per city, fewest first."""
    return reports.recommended_days(history(spark, tables_dir))


def monthly_precipitation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean daily rain per calendar month."""
    return reports.monthly_precipitation(history(spark, tables_dir))


def monthly_climate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean temperature and mean rain per calendar month."""
    return reports.monthly_climate(history(spark, tables_dir))


def weather_correlations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pearson correlations of mean temperature, rain, wind and score (16 ordered pairs)."""
    return reports.correlation_matrix(history(spark, tables_dir))


def season_temperature_boxplot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Box-plot statistics of mean temperature per season."""
    return reports.season_box_stats(history(spark, tables_dir))


def top_conditions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five most frequent primary conditions with their shares among the five."""
    return reports.top_conditions(history(spark, tables_dir))


def wind_visibility_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Wind and visibility of every history row having both, with its season."""
    return reports.wind_visibility_points(history(spark, tables_dir))


# --- approximate profiles --------------------------------------------------------


def approx_season_quartiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sketch quartiles of mean temperature per city and season."""
    return approx.approx_season_quartiles(history(spark, tables_dir))


def approx_describe_numeric(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Numeric profile of the history with sketch quartiles."""
    return approx.approx_describe_numeric(history(spark, tables_dir))


def approx_distinct_city_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines and estimated distinct valid days per export city name."""
    return approx.approx_distinct_city_days(_t(spark, tables_dir, "history_exports"))


# --- forecasts and geocoding ----------------------------------------------------


def reject_bad_forecast_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forecast responses that cannot yield an observation, with the first failing reason."""
    return forecast_rejects(_t(spark, tables_dir, "forecast_responses"))


def parse_forecast_slots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per slot of every usable forecast response, defaults applied."""
    return forecast_slots(_t(spark, tables_dir, "forecast_responses"))


def rollup_forecast_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One raw observation row per usable forecast response, reruns included."""
    rolled = rollup_responses(_t(spark, tables_dir, "forecast_responses"))
    return rolled.select("response_id", *[c for c in RAW_COLUMNS if c != "extracted_at"])


def extract_forecast_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the forecast extraction over every run date and return the stored raw rows.

    Writes the raw rows (partitioned by run date, clustered by city), the
    rejects, and the resolved coordinates under a fresh run folder.
    """
    root = new_run_root(spark, "extract_forecast_observations")
    stored = extract_forecasts(
        spark, _t(spark, tables_dir, "forecast_responses"), _t(spark, tables_dir, "geocode_responses"), root
    )
    return stored.select(*RAW_COLUMNS)


def resolve_city_coordinates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first geocoding candidate per queried city text, from the latest usable response.

    Stores the coordinates and, beside them, the cities that no response resolves.
    """
    paths = ForecastPaths(new_run_root(spark, "resolve_city_coordinates"))
    store_coordinates(_t(spark, tables_dir, "geocode_responses"), paths)
    return spark.read.parquet(paths.coordinates)


# --- jobs: backfill, landed days, merges ------------------------------------------


def latest_landed_day(landings: DataFrame) -> str:
    """The latest ``raw/D/`` folder holding an accepted weather file (one small aggregate)."""
    files = weather_files(landings).groupBy("file_path").agg(F.max(F.struct("landed_at", "header")).alias("l"))
    accepted = files.where(F.size(missing_required(F.col("l.header"))) == 0)
    day = accepted.agg(F.max(landing_day(F.col("file_path")))).first()[0]
    if not day:
        raise ValueError("no landed day holds an accepted weather file")
    return day


def latest_run_date(responses: DataFrame) -> _dt.date:
    """The latest forecast run date (one small aggregate)."""
    return responses.agg(F.max("run_date")).first()[0]


def run_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole backfill: stack exports by column name, normalize, clean, store; returns the stored cleaned rows."""
    root = new_run_root(spark, "run_backfill")
    stored = history_jobs.run_backfill(spark, complete_exports(spark, tables_dir), root, BACKFILL_EXTRACTED_AT)
    return stored.select("seq", *HISTORY_COLUMNS)


def clean_daily_landings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean the latest landed day: reject files lacking required columns, store and return the cleaned lines."""
    landings = _t(spark, tables_dir, "raw_landings")
    root = new_run_root(spark, "clean_daily_landings")
    stored = history_jobs.clean_landed_day(spark, landings, latest_landed_day(landings), root)
    return stored.select(*HISTORY_COLUMNS)


def batch_precip_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Precipitation statistics of the latest cleaned landed day."""
    landings = _t(spark, tables_dir, "raw_landings")
    day = latest_landed_day(landings)
    return profile.precipitation_summary(cleaned_landings(landings, day, distinct=True))


def _bootstrapped(spark: SparkSession, tables_dir: str, name: str) -> str:
    """A fresh run folder holding the bootstrapped history; returns the folder."""
    root = new_run_root(spark, name)
    history_jobs.bootstrap(
        spark,
        cleaned_backfill(_t(spark, tables_dir, "history_exports"), BACKFILL_EXTRACTED_AT),
        cleaned_landings(_t(spark, tables_dir, "raw_landings")),
        root,
    )
    return root


def bootstrap_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First merge of the cleaned backfill and every cleaned landed day; stores and returns the history."""
    return history_jobs.read_history(spark, _bootstrapped(spark, tables_dir, "bootstrap_history"))


def history_as_csv_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the merged history as CSV ordered by observation time; returns the files read back."""
    root = _bootstrapped(spark, tables_dir, "history_as_csv_export")
    path = f"{root}/export/history_csv"
    export_history_csv(history_jobs.read_history(spark, root), path)
    return read_csv_export(spark, path, HISTORY)


# --- star schema -------------------------------------------------------------------


def _loaded_star(spark: SparkSession, tables_dir: str, name: str) -> tuple[str, Star]:
    root = _bootstrapped(spark, tables_dir, name)
    load_star(
        spark, history_jobs.read_history(spark, root), root,
        _t(spark, tables_dir, "prior_dim_city"), _t(spark, tables_dir, "prior_dim_conditions"),
    )
    return root, read_star(spark, root)


def load_star_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the star from the merged history and the prior dimensions; returns the stored facts."""
    _, star = _loaded_star(spark, tables_dir, "load_star_schema")
    return star.facts.select(*FACT_COLUMNS)


def star_integrity_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Checks of a fresh load: unique ids, one fact per history row, no orphan keys."""
    root, star = _loaded_star(spark, tables_dir, "star_integrity_check")
    return integrity_checks(star, history_jobs.read_history(spark, root))


def star_csv_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the four star tables and the mark as CSV; returns the exported facts read back."""
    root, _ = _loaded_star(spark, tables_dir, "star_csv_export")
    export_star_csv(spark, root, f"{root}/export")
    return read_csv_export(spark, f"{root}/export/fact_weather", FACT_WEATHER_CSV)


def _dims_only(spark: SparkSession, tables_dir: str, name: str) -> tuple[str, DataFrame]:
    root = new_run_root(spark, name)
    seed_dimensions(spark, root, _t(spark, tables_dir, "prior_dim_city"), _t(spark, tables_dir, "prior_dim_conditions"))
    return root, history(spark, tables_dir)


def update_dim_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The city dimension extended insert-only with the cities of the merged history."""
    root, hist = _dims_only(spark, tables_dir, "update_dim_city")
    extend_dim_city(spark, root, hist)
    return read_star(spark, root).dim_city


def update_dim_conditions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The conditions dimension extended insert-only with the conditions of the merged history."""
    root, hist = _dims_only(spark, tables_dir, "update_dim_conditions")
    extend_dim_conditions(spark, root, hist)
    return read_star(spark, root).dim_conditions


def update_dim_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The date dimension built from the distinct observation times of the merged history."""
    root, hist = _dims_only(spark, tables_dir, "update_dim_date")
    extend_dim_date(spark, root, hist)
    return read_star(spark, root).dim_date


def city_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per city on the loaded star: days covered, mean measures and mean score."""
    return dashboard.city_overview(_loaded_star(spark, tables_dir, "city_overview")[1])


def calm_dry_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per city on the loaded star: dry days, calm days, both, and all days."""
    return dashboard.calm_dry_days(_loaded_star(spark, tables_dir, "calm_dry_days")[1])


def ideal_temp_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per city on the loaded star: days with an ideal mean temperature, and all days."""
    return dashboard.ideal_temp_days(_loaded_star(spark, tables_dir, "ideal_temp_days")[1])


def monthly_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean comfort score per city and calendar month on the loaded star."""
    return dashboard.monthly_score(_loaded_star(spark, tables_dir, "monthly_score")[1])


def compare_years(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly indicators of the two compared years side by side, per city."""
    return dashboard.compare_years(_loaded_star(spark, tables_dir, "compare_years")[1], *COMPARED_YEARS)


def rebuild_history_and_star(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recompute backfill, history, dimensions, facts and mark in a new location; returns the facts."""
    root = new_run_root(spark, "rebuild_history_and_star")
    rebuild(spark, complete_exports(spark, tables_dir), _t(spark, tables_dir, "raw_landings"), root,
            BACKFILL_EXTRACTED_AT)
    return read_star(spark, root).facts.select(*FACT_COLUMNS)


# --- daily runs ----------------------------------------------------------------------


def loaded_state(spark: SparkSession, tables_dir: str, name: str) -> str:
    """A fresh run folder holding the bootstrapped history and a full star load; returns the folder.

    This is the starting state of a daily run.
    """
    root, _ = _loaded_star(spark, tables_dir, name)
    return root


def run_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily job for the latest run date, from the bootstrapped history and loaded star; returns the history."""
    root = loaded_state(spark, tables_dir, "run_daily")
    responses = _t(spark, tables_dir, "forecast_responses")
    daily_jobs.run_daily(spark, responses, _t(spark, tables_dir, "geocode_responses"), latest_run_date(responses), root)
    return history_jobs.read_history(spark, root)


def replay_daily_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily job for every run date in ascending order; returns the final history."""
    root = loaded_state(spark, tables_dir, "replay_daily_runs")
    daily_jobs.replay_daily_runs(spark, _t(spark, tables_dir, "forecast_responses"),
                                 _t(spark, tables_dir, "geocode_responses"), root)
    return history_jobs.read_history(spark, root)


# --- further reports ------------------------------------------------------------------


def best_time_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The flagship shares as a city x month matrix: one row per city, columns ``1``..``12`` (null = no data)."""
    return reports.best_time_matrix(history(spark, tables_dir))


def unresolved_city_coordinates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Queried city texts that no stored geocoding response resolves, with request counts."""
    return unresolved_cities(_t(spark, tables_dir, "geocode_responses"))


def best_time_to_visit_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The flagship shares with chart labels: month abbreviation and percent text."""
    return reports.best_time_labels(reports.best_time_to_visit(history(spark, tables_dir)))


def registry_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per configured city: history days under its exact name and other spellings, span, coordinates."""
    return reports.registry_coverage(
        _t(spark, tables_dir, "city_registry"),
        history(spark, tables_dir),
        resolve_coordinates(_t(spark, tables_dir, "geocode_responses")),
    )


def comfort_streaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The longest run of recommended days per city and season: how long a stay in good weather can last."""
    return reports.comfort_streaks(history(spark, tables_dir))


def temperature_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """City-days far from what the city usually has in that month: wrong readings and extreme weather."""
    return reports.temperature_anomalies(history(spark, tables_dir))


# --- configured cities ------------------------------------------------------------------


def unify_city_spellings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store and return the history with one spelling per registered city.

    The delivered city texts that match no registered city are stored beside it.
    """
    root = new_run_root(spark, "unify_city_spellings")
    inputs = [_t(spark, tables_dir, name) for name in ("history_exports", "raw_landings", "city_registry")]
    history_jobs.write_history(cities.unified_history(*inputs, BACKFILL_EXTRACTED_AT), history_jobs.HistoryPaths(root).history)
    write_table(cities.unregistered_cities(*inputs), f"{root}/unregistered_cities")
    return history_jobs.read_history(spark, root)


def missing_city_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ranges of days without any observation per active registered city: which history to request again."""
    return cities.missing_city_days(unify_city_spellings(spark, tables_dir), _t(spark, tables_dir, "city_registry"))


def fill_daily_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily series per city without gaps: missing values are estimated from the days around them."""
    return cities.filled_days(unify_city_spellings(spark, tables_dir))


def nearest_better_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where to go instead: per city and month, the nearest city with a clearly higher share of recommended days."""
    shares = reports.best_time_to_visit(unify_city_spellings(spark, tables_dir))
    coordinates = resolve_coordinates(_t(spark, tables_dir, "geocode_responses"))
    path = f"{new_run_root(spark, 'nearest_better_city')}/placed_shares"
    write_table(cities.placed_shares(shares, _t(spark, tables_dir, "city_registry"), coordinates), path)
    return cities.nearest_better_city(spark.read.parquet(path))


# --- forecasts ahead ----------------------------------------------------------------------


def forecast_day_outlook(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Comfort outlook of each coming day in the latest usable forecast of every city and run date."""
    return forecasts.day_outlook(_t(spark, tables_dir, "forecast_responses"))


def forecast_vs_observed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forecast minus landed observation per city-day: how far forecasts can be trusted."""
    return forecasts.forecast_errors(_t(spark, tables_dir, "forecast_responses"), _t(spark, tables_dir, "raw_landings"))


def forecast_skill_by_lead(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many days ahead each city's forecasts can be trusted, beside the city's usual temperature."""
    return forecasts.skill_by_lead(_t(spark, tables_dir, "forecast_responses"), _t(spark, tables_dir, "raw_landings"),
                                   dedupe_city_days(spark, tables_dir))


def forecast_runs_to_retry(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Active registered cities and run dates without a usable response, so that these runs can be repeated."""
    return forecasts.runs_to_retry(_t(spark, tables_dir, "forecast_responses"), _t(spark, tables_dir, "city_registry"))


# --- history and star in versions ------------------------------------------------------------


def publish_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish all reports on a stored history and star; returns each report's number of rows."""
    root = new_run_root(spark, "publish_reports")
    stored = versions.start_versions(spark, history(spark, tables_dir), root,
                                     _t(spark, tables_dir, "prior_dim_city"), _t(spark, tables_dir, "prior_dim_conditions"))
    published = publish.publish_reports(spark, versions.history_of(spark, root, stored), versions.star_of(spark, root, stored),
                                        f"{root}/reports", COMPARED_YEARS)
    return publish.report_sizes(spark, f"{root}/reports", published)


def keep_history_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load landed files month by month, each load a version, and return what every version changed."""
    root = new_run_root(spark, "keep_history_versions")
    versions.load_landed_months(
        spark, _t(spark, tables_dir, "history_exports"), _t(spark, tables_dir, "raw_landings"), root, BACKFILL_EXTRACTED_AT,
        _t(spark, tables_dir, "prior_dim_city"), _t(spark, tables_dir, "prior_dim_conditions"),
    )
    row = F.coalesce("new", "old")
    return versions.history_changes(spark, root).select(
        "version", row["city"].alias("city"), row["observed_at"].alias("observed_at"), "change",
        *(row[c].alias(c) for c in ("avg_temp", "precipitation", "score", "recommended")),
    )
