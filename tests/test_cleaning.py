"""The cleaning rule on hand-written rows: thresholds, missing values, score, undated rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from sunfold.operators import clean_observations, normalize_history
from sunfold.operators.normalize import MissingColumnsError
from sunfold.rules import ComfortRules
from sunfold.schemas import RAW_OBSERVATION

import pytest

NOON = dt.datetime(2025, 7, 3, 12)


def _raw(spark, rows):
    """Rows of (label, avg_temp, precipitation, wind_speed, visibility); others default."""
    data = [
        ("C" + label, NOON, NOON, t, None, None, 50, p, w, v, "Clear", 24)
        for label, t, p, w, v in rows
    ]
    return spark.createDataFrame(data, RAW_OBSERVATION)


def _scores(spark, rows, rules=ComfortRules()):
    out = clean_observations(_raw(spark, rows), rules).collect()
    return {r["city"][1:]: (r["score"], r["recommended"]) for r in out}


def test_thresholds_and_missing_measures(spark):
    nan = float("nan")
    got = _scores(spark, [
        ("base", 25.0, 0.0, 10.0, 10.0),
        ("t20", 20.0, 0.0, 10.0, 10.0),
        ("t30", 30.0, 0.0, 10.0, 10.0),
        ("t19.9", 19.9, 0.0, 10.0, 10.0),
        ("t30.1", 30.1, 0.0, 10.0, 10.0),
        ("tnull", None, 0.0, 10.0, 10.0),
        ("t28.2", 28.2, 0.0, 10.0, 10.0),
        ("rain5", 25.0, 5.0, 10.0, 10.0),
        ("wind20", 25.0, 0.0, 20.0, 10.0),
        ("vis5", 25.0, 0.0, 10.0, 5.0),
        ("visnan", 25.0, 0.0, 10.0, nan),
        ("allnull", None, None, None, None),
    ])
    assert got["base"] == (100, True)
    assert got["t20"] == (100, True) and got["t30"] == (100, True)
    assert got["t19.9"] == (70, False) and got["t30.1"] == (70, False) and got["tnull"] == (70, False)
    assert got["t28.2"] == (100, True)
    assert got["rain5"] == (70, False)
    assert got["wind20"] == (80, False) and got["vis5"] == (80, False) and got["visnan"] == (80, False)
    assert got["allnull"] == (0, False)


def test_nan_becomes_null_and_flags_never_null(spark):
    out = clean_observations(_raw(spark, [("x", float("nan"), float("nan"), None, 3.0)])).first()
    assert out["avg_temp"] is None and out["precipitation"] is None
    for flag in ["ideal_temp", "low_wind", "low_rain", "good_visibility", "recommended"]:
        assert out[flag] is False


def test_undated_rows_dropped_and_calendar_parts(spark):
    undated = _raw(spark, [("b", 25.0, 0.0, 10.0, 10.0)]).withColumn("observed_at", F.lit(None).cast("timestamp_ntz"))
    df = _raw(spark, [("a", 25.0, 0.0, 10.0, 10.0)]).unionByName(undated)
    out = clean_observations(df).collect()
    assert [r["city"] for r in out] == ["Ca"]
    assert (out[0]["year"], out[0]["month"], out[0]["day"], out[0]["season"]) == (2025, 7, 3, "Été")


def test_rules_are_parameters(spark):
    strict = ComfortRules(ideal_temp_max=28.0)
    assert _scores(spark, [("t29", 29.0, 0.0, 10.0, 10.0)], strict)["t29"] == (70, False)


def test_normalize_history_maps_export_columns(spark):
    exports = spark.createDataFrame(
        [
            (1, "Lyon ", "2023-02-30", 10.0, 5.0, 15.0, 62.5, 1.0, 12.0, 9.0, "Rain, Overcast"),
            (2, "lyon", "2023-03-01", float("nan"), 5.0, 15.0, 63.5, float("nan"), 12.0, 9.0, None),
        ],
        "seq long, name string, datetime string, temp double, tempmin double, tempmax double, humidity double, "
        "precip double, windspeed double, visibility double, conditions string",
    )
    out = {r["seq"]: r for r in normalize_history(exports, dt.datetime(2025, 6, 30)).collect()}
    assert out[1]["city"] == "Lyon " and out[1]["observed_at"] is None and out[1]["humidity"] == 62
    assert out[1]["conditions"] == "Rain" and out[1]["n_slots"] == 24
    assert out[2]["observed_at"] == dt.datetime(2023, 3, 1, 12) and out[2]["humidity"] == 64
    assert out[2]["avg_temp"] is None and out[2]["precipitation"] is None and out[2]["conditions"] is None
    assert out[2]["extracted_at"] == dt.datetime(2025, 6, 30)


def test_normalize_names_missing_columns(spark):
    exports = spark.createDataFrame([(1, "x")], "seq long, name string")
    with pytest.raises(MissingColumnsError) as err:
        normalize_history(exports, dt.datetime(2025, 6, 30))
    assert "datetime" in str(err.value) and "windspeed" in str(err.value)
