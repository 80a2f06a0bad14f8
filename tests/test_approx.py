"""Approximate profiles checked against brute-force exact answers on the given tables."""

from __future__ import annotations

import bisect
import math
from collections import defaultdict

from helpers import tables_dir
from sunfold import catalog

FOLDER = "sf0.01"


def _rank_ok(sorted_values: list[float], value: float, p: float, tolerance: float = 0.01) -> bool:
    """Whether ``value`` occupies a rank within tolerance * n of the exact rank ceil(p * n)."""
    n = len(sorted_values)
    lo = bisect.bisect_left(sorted_values, value) + 1
    hi = bisect.bisect_right(sorted_values, value)
    if lo > hi:
        return False
    target = math.ceil(p * n)
    return hi >= target - tolerance * n and lo <= target + tolerance * n


def test_season_quartiles_within_one_percent_of_rank(spark):
    folder = tables_dir(FOLDER)
    groups = defaultdict(list)
    for r in catalog.history(spark, folder).where("avg_temp IS NOT NULL").select("city", "season", "avg_temp").collect():
        groups[(r["city"], r["season"])].append(r["avg_temp"])
    got = catalog.approx_season_quartiles(spark, folder).collect()
    assert len(got) == len(groups)
    for r in got:
        values = sorted(groups[(r["city"], r["season"])])
        assert r["n"] == len(values)
        for p, col in ((0.25, "q1"), (0.5, "median"), (0.75, "q3")):
            assert _rank_ok(values, r[col], p), (r["city"], r["season"], col)


def test_numeric_profile_exact_moments_and_near_quartiles(spark):
    folder = tables_dir(FOLDER)
    exact = {r["column_name"]: r for r in catalog.describe_numeric(spark, folder).collect()}
    history = catalog.history(spark, folder)
    for r in catalog.approx_describe_numeric(spark, folder).collect():
        e = exact[r["column_name"]]
        assert r["n"] == e["n"] and r["min"] == e["min"] and r["max"] == e["max"]
        assert math.isclose(r["mean"], e["mean"], rel_tol=1e-9) and math.isclose(r["stddev"], e["stddev"], rel_tol=1e-9)
        values = sorted(v[0] for v in history.select(r["column_name"]).collect() if v[0] is not None)
        for p, col in ((0.25, "q1"), (0.5, "median"), (0.75, "q3")):
            assert _rank_ok([float(v) for v in values], r[col], p), (r["column_name"], col)


def test_distinct_city_days_within_five_percent(spark):
    folder = tables_dir(FOLDER)
    exact = defaultdict(set)
    rows = defaultdict(int)
    for r in catalog.temperature_series(spark, folder).select("name", "day").collect():
        exact[r["name"]].add(r["day"])
    for r in catalog.rows_per_city(spark, folder).collect():
        rows[r["name"]] = r["n_rows"]
    got = catalog.approx_distinct_city_days(spark, folder).collect()
    within = 0
    for r in got:
        assert r["n_rows"] == rows[r["name"]]
        want = len(exact[r["name"]])
        within += abs(r["approx_city_days"] - want) <= 0.05 * max(want, 1)
    assert within >= 0.95 * len(got)
