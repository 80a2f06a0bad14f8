"""Versions of history and star: loads stopped between any two writes, resumed, compared; on rows made up here."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from sunfold.jobs import versions
from sunfold.jobs.versions import apply_inputs, changes_between, history_changes, history_of, load_landed_months, load_mark, star_of
from sunfold.plans.history import bootstrap_history
from sunfold.rules import ComfortRules
from sunfold.sources.versions import Load, current_version, version_log
from sunfold.streaming.landed_files import LANDING_LOG

STAMP = dt.datetime(2025, 6, 30)
FULL = "city,extracted_at,observed_at,avg_temp,min_temp,max_temp,humidity,precipitation,wind_speed,visibility,conditions,n_slots"
NO_WIND = FULL.replace("wind_speed,", "")
EXPORT = ("seq long, export_file string, name string, datetime string, temp double, tempmin double, tempmax double, "
          "humidity double, precip double, windspeed double, visibility double, conditions string")


def _export(seq, city, day, temp, file="a.csv"):
    return (seq, file, city, day, temp, None, None, 50.0, 0.0, 5.0, 10.0, "Clear")


def _line(path, landed, city, observed, temp, header=FULL):
    return (path, 1, header, landed, city, "2025-07-02 20:00:00", observed, temp, None, None, 50, 0.0, 10.0, 10.0, "clear sky", 24)


@pytest.fixture(scope="module")
def exports(spark):
    rows = [_export(1, "A", "2025-05-01", 21.0), _export(2, "A", "2025-06-01", 22.0), _export(3, None, "2025-05-01", 29.0),
            _export(4, "B", "2025-05-01", 10.0, "b.csv"), _export(5, "A", "2025-05-01", 31.0, "b.csv")]
    return spark.createDataFrame(rows, EXPORT)


@pytest.fixture(scope="module")
def landings(spark):
    july, august, october = dt.datetime(2025, 7, 2), dt.datetime(2025, 8, 2), dt.datetime(2025, 10, 2)
    rows = [
        _line("raw/2025-06-01/weather_A.csv", july, "A", "2025-06-01 12:00:00", 25.0),
        _line("raw/2025-07-01/weather_B.csv", july, "B", "2025-07-01 12:00:00", 26.0),
        # both files land again without a required column: one row falls back to its export, one goes
        _line("raw/2025-06-01/weather_A.csv", august, "A", "2025-06-01 12:00:00", 1.0, NO_WIND),
        _line("raw/2025-07-01/weather_B.csv", august, "B", "2025-07-01 12:00:00", 1.0, NO_WIND),
        _line("raw/2025-10-01/other.csv", october, "C", "2025-10-01 12:00:00", 1.0),
    ]
    return spark.createDataFrame(rows, LANDING_LOG)


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def _facts_by_name(star):
    facts = star.facts.join(star.dim_city, "city_id").join(star.dim_date.select("date_id", "full_date"), "date_id")
    return _rows(facts.select("city_name", "full_date", "avg_temp", "score"))


def _assert_whole(spark, root, version, history):
    assert _rows(history_of(spark, root, version)) == _rows(history)
    assert _facts_by_name(star_of(spark, root, version)) == _rows(history.select("city", "observed_at", "avg_temp", "score"))


def test_each_month_of_arrival_is_a_version(spark, workdir, exports, landings):
    found = load_landed_months(spark, exports, landings, workdir, STAMP)
    assert [(v.number, v.label) for v in found] == [(0, "backfill"), (1, "2025-07"), (2, "2025-08"), (3, "2025-10")]
    _assert_whole(spark, workdir, found[0], bootstrap_history(exports, None, STAMP))
    for version in found[1:]:
        so_far = landings.where(F.date_format("landed_at", "yyyy-MM") <= version.label)
        _assert_whole(spark, workdir, version, bootstrap_history(exports, so_far, STAMP))
    changes = [(r["version"], r["change"], (r["new"] or r["old"])["city"], r["new"] and r["new"]["avg_temp"])
               for r in history_changes(spark, workdir).collect()]
    assert sorted(changes) == [(1, "added", "B", 26.0), (1, "changed", "A", 25.0), (2, "changed", "A", 22.0), (2, "removed", "B", None)]
    ids = [{r["city_name"]: r["city_id"] for r in star_of(spark, workdir, v).dim_city.collect()} for v in found]
    assert all(earlier.items() <= later.items() for earlier, later in zip(ids, ids[1:], strict=False))
    assert load_mark(spark, workdir, found[1]) == dt.datetime(2025, 7, 1, 12)
    assert load_mark(spark, workdir, found[2]) == dt.datetime(2025, 6, 1, 12)


class Stopped(RuntimeError):
    """Raised in place of a write."""


def test_a_load_stopped_before_any_write_leaves_the_version_before(spark, workdir, exports, landings, monkeypatch):
    july = landings.where("landed_at < '2025-08-01'")
    load_landed_months(spark, exports, july.limit(0), workdir, STAMP)
    backfill = bootstrap_history(exports, None, STAMP)
    writes = {name: getattr(Load, name) for name in ("replace", "replace_months", "commit")}
    allowed = 0
    while True:
        left = [allowed]

        def guarded(write, left=left):
            def run(*args, **kwargs):
                if left[0] == 0:
                    raise Stopped
                left[0] -= 1
                return write(*args, **kwargs)
            return run

        with monkeypatch.context() as patched:
            for name, write in writes.items():
                patched.setattr(Load, name, guarded(write))
            try:
                load_landed_months(spark, exports, july, workdir, STAMP)
                break
            except Stopped:
                assert current_version(spark, workdir).number == 0
        allowed += 1
    assert allowed >= 5
    _assert_whole(spark, workdir, version_log(spark, workdir)[0], backfill)
    found = load_landed_months(spark, exports, july, workdir, STAMP)
    assert [v.label for v in found] == ["backfill", "2025-07"]
    _assert_whole(spark, workdir, found[1], bootstrap_history(exports, july, STAMP))


def test_rescoring_lists_each_change_once(spark, workdir, exports, landings):
    earlier = bootstrap_history(exports, landings, STAMP, ComfortRules(ideal_temp_max=28.0))
    first = versions.start_versions(spark, earlier, workdir)
    changed = versions.rescore(spark, workdir)
    assert _rows(changed) == [(None, dt.datetime(2025, 5, 1, 12), 29.0, 70, 100, False, True)]
    version = current_version(spark, workdir)
    _assert_whole(spark, workdir, version, bootstrap_history(exports, landings, STAMP))
    assert version.parts["dim_city"] == first.parts["dim_city"]
    assert versions.rescore(spark, workdir).count() == 0
    assert current_version(spark, workdir) == version
    assert _rows(versions.rescored(spark, workdir, version)) == _rows(changed)


def test_withdrawn_and_added_inputs(spark, workdir, exports, landings):
    july = landings.where("landed_at < '2025-08-01'")
    first = apply_inputs(spark, exports.where("export_file = 'b.csv'"), july, workdir, STAMP)
    remaining = exports.where("export_file = 'a.csv'")
    second = apply_inputs(spark, remaining, landings, workdir, STAMP)
    _assert_whole(spark, workdir, second, bootstrap_history(remaining, landings, STAMP))
    changes = {((r["new"] or r["old"])["city"], r["change"], r["new"] and r["new"]["avg_temp"])
               for r in changes_between(spark, workdir, first, second).collect()}
    assert changes == {("A", "changed", 21.0), ("A", "changed", 22.0), (None, "added", 29.0), ("B", "removed", None)}
    assert apply_inputs(spark, remaining, landings, workdir, STAMP) == second
    assert changes_between(spark, workdir, second, second).count() == 0
    emptied = apply_inputs(spark, exports.limit(0), landings.limit(0), workdir, STAMP)
    assert history_of(spark, workdir, emptied).count() == 0 and load_mark(spark, workdir, emptied) is None
