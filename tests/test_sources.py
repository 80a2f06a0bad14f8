"""Forecast, geocoding and landed-file handling on made-up inputs."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from sunfold.plans.history import cleaned_landings
from sunfold.sources.landings import accepted_file_count, accepted_lines, landed_file_rejects
from sunfold.jobs.history import clean_landed_day

RESPONSES = "response_id long, city string, run_date date, fetched_at timestamp_ntz, http_status int, body string"


def _slot(temp, hum, wind, rain=None, vis=None, desc="clear sky", dt_=1751274000):
    s = {"dt": dt_, "main": {"temp": temp, "humidity": hum, "pressure": 1000}, "wind": {"speed": wind, "deg": 10}}
    if desc is not None:
        s["weather"] = [{"description": desc}]
    if rain is not None:
        s["rain"] = {"3h": rain}
    if vis is not None:
        s["visibility"] = vis
    return s


def _body(slots):
    return json.dumps({"cod": "200", "cnt": len(slots), "list": slots, "city": {"name": "x"}})


def _responses(spark, rows):
    day = dt.date(2025, 7, 3)
    data = [(i, city, day, dt.datetime(2025, 7, 3, 6) + dt.timedelta(hours=i), status, body)
            for i, (city, status, body) in enumerate(rows, start=1)]
    return spark.createDataFrame(data, RESPONSES)


LANDINGS = ("file_path string, line_no int, header string, landed_at timestamp_ntz, city string, extracted_at string, "
            "observed_at string, avg_temp double, min_temp double, max_temp double, humidity int, precipitation double, "
            "wind_speed double, visibility double, conditions string, n_slots int")
FULL = "city,extracted_at,observed_at,avg_temp,min_temp,max_temp,humidity,precipitation,wind_speed,visibility,conditions,n_slots"
REORDERED = "city,extracted_at,observed_at,precipitation,wind_speed,avg_temp,min_temp,max_temp,humidity,visibility,conditions,n_slots"
NO_WIND = "city,extracted_at,observed_at,avg_temp,min_temp,max_temp,humidity,precipitation,visibility,conditions,n_slots"
NO_VIS = "city,extracted_at,observed_at,avg_temp,min_temp,max_temp,humidity,precipitation,wind_speed,conditions"


def _line(path, header, landed_h, city, observed="2025-07-03 12:00:00", temp=25.0, line_no=1, extracted="2025-07-03 20:00:00"):
    return (path, line_no, header, dt.datetime(2025, 7, 3, landed_h), city, extracted, observed, temp, 20.0, 30.0, 50,
            0.0, 10.0, 10.0, "clear sky", 24)


def _landings(spark):
    return spark.createDataFrame([
        _line("raw/2025-07-03/weather_A.csv", FULL, 20, "A", temp=21.0),
        _line("raw/2025-07-03/weather_A.csv", FULL, 22, "A", temp=23.0),
        _line("raw/2025-07-03/weather_A.csv", FULL, 22, "A", temp=23.0),
        _line("raw/2025-07-03/weather_B.csv", REORDERED, 20, "B"),
        _line("raw/2025-07-03/weather_C.csv", NO_WIND, 20, "C"),
        _line("raw/2025-07-03/weather_D.csv", NO_VIS, 20, "D"),
        _line("raw/2025-07-03/other.csv", FULL, 20, "E"),
        _line("raw/2025-07-03/weather_F.csv.tmp", FULL, 20, "F"),
        _line("raw/2025-07-03/weather_G.csv", FULL, 20, "G", observed="2025-02-30 12:00:00"),
        _line("raw/2025-07-03/weather_H.csv", FULL, 20, "H", extracted="bad"),
        _line("raw/2025-07-04/weather_A.csv", FULL, 20, "A", observed="2025-07-04 12:00:00"),
    ], LANDINGS)


def test_landed_day_selection_alignment_and_rejects(spark):
    df = _landings(spark)
    rejects = landed_file_rejects(df, "2025-07-03").collect()
    assert [(r["file_path"], r["missing"]) for r in rejects] == [("raw/2025-07-03/weather_C.csv", "wind_speed")]
    lines = {r["city"]: r for r in accepted_lines(df, "2025-07-03", distinct=True).collect()}
    assert set(lines) == {"A", "B", "D", "G", "H"}
    assert lines["A"]["avg_temp"] == 23.0  # the latest landing replaced the earlier one
    assert lines["D"]["visibility"] is None and lines["D"]["n_slots"] is None  # absent from the header
    assert lines["G"]["observed_at"] is None and lines["H"]["extracted_at"] is None
    cleaned = cleaned_landings(df, "2025-07-03", distinct=True).collect()
    assert sorted(r["city"] for r in cleaned) == ["A", "B", "D", "H"]


def test_day_without_valid_file_fails(spark, workdir):
    df = spark.createDataFrame([_line("raw/2025-07-05/weather_C.csv", NO_WIND, 20, "C"),
                                _line("raw/2025-07-05/other.csv", FULL, 20, "E")], LANDINGS)
    assert accepted_file_count(df, "2025-07-05") == 0
    with pytest.raises(ValueError):
        clean_landed_day(spark, df, "2025-07-05", workdir)
