"""Reports and profiles on small hand-built histories with known answers."""

from __future__ import annotations

import datetime as dt
import math
import random

from sunfold.operators import clean_observations
from sunfold.plans import profile, reports
from sunfold.schemas import RAW_OBSERVATION


def _history(spark, rows):
    """rows: (city, month, day, avg_temp, precipitation, wind, visibility, conditions)."""
    data = [(c, None, dt.datetime(2024, m, d, 12), t, None, None, 50, p, w, v, k, 24) for c, m, d, t, p, w, v, k in rows]
    return clean_observations(spark.createDataFrame(data, RAW_OBSERVATION))


def test_quartiles_interpolate(spark):
    h = _history(spark, [("A", 1, d, float(d), 0.0, 1.0, 10.0, "Clear") for d in (1, 2, 3, 4)])
    row = {r["column_name"]: r for r in profile.describe_numeric(h, ["avg_temp"]).collect()}["avg_temp"]
    assert (row["q1"], row["median"], row["q3"]) == (1.75, 2.5, 3.25)
    assert row["n"] == 4 and row["mean"] == 2.5 and abs(row["stddev"] - 1.2909944487358056) < 1e-12


def test_constant_column_has_null_correlation(spark):
    h = _history(spark, [("A", 1, d, 25.0, float(d), 1.0, 10.0, "Clear") for d in (1, 2, 3)])
    corr = {(r["var_x"], r["var_y"]): r["corr"] for r in reports.correlation_matrix(h).collect()}
    assert corr[("avg_temp", "precipitation")] is None and corr[("avg_temp", "avg_temp")] is None
    assert abs(corr[("precipitation", "precipitation")] - 1.0) < 1e-12
    assert len(corr) == 16


def test_city_without_recommended_day(spark):
    h = _history(spark, [("A", 7, 1, 25.0, 0.0, 1.0, 10.0, "Clear"), ("B", 7, 1, 10.0, 0.0, 1.0, 10.0, "Clear")])
    assert [r["city"] for r in reports.recommended_days(h).collect()] == ["A"]
    shares = {r["city"]: r["share"] for r in reports.best_time_to_visit(h).collect()}
    assert shares == {"A": 1.0, "B": 0.0}
    best = {r["city"]: (r["best_month"], r["share"]) for r in reports.best_month_per_city(reports.best_time_to_visit(h)).collect()}
    assert best == {"A": (7, 1.0), "B": (7, 0.0)}


def test_best_month_ties_to_smaller_month(spark):
    h = _history(spark, [("A", 3, 1, 25.0, 0.0, 1.0, 10.0, "Clear"), ("A", 9, 1, 25.0, 0.0, 1.0, 10.0, "Clear")])
    best = reports.best_month_per_city(reports.best_time_to_visit(h)).first()
    assert best["best_month"] == 3


def test_top_conditions_shares_of_the_five(spark):
    conds = ["a"] * 6 + ["b"] * 5 + ["c"] * 4 + ["d"] * 3 + ["e"] * 2 + ["f"] * 2 + [None] * 9
    h = _history(spark, [("A", 1, i + 1, 25.0, 0.0, 1.0, 10.0, c) for i, c in enumerate(conds)])
    top = reports.top_conditions(h).collect()
    assert [r["conditions"] for r in top] == ["a", "b", "c", "d", "e"]
    assert abs(sum(r["pct"] for r in top) - 100.0) < 1e-9 and [r["rank"] for r in top] == [1, 2, 3, 4, 5]


def test_box_plot_whiskers_and_outliers(spark):
    temps = [10.0, 11.0, 12.0, 13.0, 14.0, 40.0]
    h = _history(spark, [("A", 1, i + 1, t, 0.0, 1.0, 10.0, "Clear") for i, t in enumerate(temps)])
    row = reports.season_box_stats(h).first()
    assert row["season"] == "Hiver" and row["season_order"] == 1
    assert (row["q1"], row["median"], row["q3"]) == (11.25, 12.5, 13.75)
    assert row["whisker_low"] == 10.0 and row["whisker_high"] == 14.0 and row["n_outliers"] == 1


def test_describe_text_ties_to_smallest(spark):
    h = _history(spark, [("B", 1, 1, 25.0, 0.0, 1.0, 10.0, "x"), ("A", 1, 2, 25.0, 0.0, 1.0, 10.0, "y")])
    row = {r["column_name"]: r for r in profile.describe_text(h).collect()}["city"]
    assert (row["n"], row["n_distinct"], row["top"], row["freq"]) == (2, 2, "A", 1)
