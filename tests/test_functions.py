"""Scalar helpers: parsing, rounding, seasons, primary condition, labels."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from sunfold.functions import (
    at_noon,
    day_text,
    epoch_seconds_to_wall_clock,
    month_label,
    parse_iso_day,
    parse_timestamp,
    percent_text,
    primary_condition,
    round_half_even,
    round_tenth,
    season,
)


def _one(spark, expr, value, dtype):
    return spark.createDataFrame([(value,)], f"v {dtype}").select(expr(F.col("v")).alias("r")).first()["r"]


def test_iso_day_accepts_only_valid_calendar_dates(spark):
    cases = {
        "2024-02-29": dt.date(2024, 2, 29),
        "2022-06-15T00:00:00": dt.date(2022, 6, 15),
        "2022-06-15 08:30": dt.date(2022, 6, 15),
        "2023-02-30": None,
        "2021-13-01": None,
        "n/a": None,
        "": None,
        "31/12/2022": None,
        None: None,
    }
    for text, want in cases.items():
        assert _one(spark, parse_iso_day, text, "string") == want, text


def test_at_noon(spark):
    got = _one(spark, lambda c: at_noon(parse_iso_day(c)), "2025-07-03", "string")
    assert got == dt.datetime(2025, 7, 3, 12, 0, 0)


def test_parse_timestamp_is_strict(spark):
    assert _one(spark, parse_timestamp, "2025-07-01 12:00:00", "string") == dt.datetime(2025, 7, 1, 12)
    for bad in ["bad", "2025-02-30 12:00:00", "2025-07-01", "2025-07-01T12:00:00", None]:
        assert _one(spark, parse_timestamp, bad, "string") is None, bad


def test_round_tenth_uses_exact_binary_value_and_ties_to_even(spark):
    # 0.15 and 0.45 are not exact in binary; 0.25 is an exact tie.
    cases = {0.15: 0.1, 0.25: 0.2, 0.45: 0.5, 0.35: 0.3, 2.675: 2.7, 10.05: 10.1, -0.04: 0.0, 12345678.25: 12345678.2}
    for value, want in cases.items():
        got = _one(spark, round_tenth, value, "double")
        assert got == want and got == round(value, 1), (value, got)


def test_round_half_even_to_integer(spark):
    assert _one(spark, round_half_even, 62.5, "double") == 62
    assert _one(spark, round_half_even, 63.5, "double") == 64
    assert _one(spark, round_half_even, 63.4, "double") == 63
    assert _one(spark, round_half_even, None, "double") is None


def test_seasons(spark):
    df = spark.createDataFrame([(m,) for m in range(1, 13)], "m int")
    got = [r[0] for r in df.orderBy("m").select(season(F.col("m"))).collect()]
    assert got == ["Hiver", "Hiver", "Printemps", "Printemps", "Printemps", "Été", "Été", "Été",
                   "Automne", "Automne", "Automne", "Hiver"]


def test_primary_condition(spark):
    assert _one(spark, primary_condition, "Rain, Overcast", "string") == "Rain"
    assert _one(spark, primary_condition, " Snow,Rain", "string") == " Snow"
    assert _one(spark, primary_condition, "Clear", "string") == "Clear"
    assert _one(spark, primary_condition, None, "string") is None


def test_epoch_seconds_without_zone_shift(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = _one(spark, epoch_seconds_to_wall_clock, 1751274000, "long")
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == dt.datetime(2025, 6, 30, 9, 0, 0)


def test_labels(spark):
    assert _one(spark, month_label, 2, "int") == "Fév"
    assert _one(spark, month_label, 13, "int") is None
    assert _one(spark, lambda c: percent_text(c, 1), 12.345, "double") == "12.3%"
    assert _one(spark, day_text, dt.datetime(2025, 7, 3, 12), "timestamp_ntz") == "2025-07-03"
