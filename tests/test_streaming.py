"""Streams over made-up landing logs and responses, restarted on the same checkpoint."""

from __future__ import annotations

import datetime as dt
import glob
import json
import os

import pytest
from pyspark.errors import StreamingQueryException
from sunfold.jobs.history import bootstrap, read_history
from sunfold.operators import clean_observations
from sunfold.plans.history import bootstrap_history
from sunfold.plans.star import load_star, read_star
from sunfold.schemas import RAW_OBSERVATION
from sunfold.streaming import landed_files
from sunfold.streaming.landed_files import LANDING_LOG, ingest_landed_files

FULL = "city,extracted_at,observed_at,avg_temp,min_temp,max_temp,humidity,precipitation,wind_speed,visibility,conditions,n_slots"
NO_WIND = "city,extracted_at,observed_at,avg_temp,min_temp,max_temp,humidity,precipitation,visibility,conditions,n_slots"


def _arrive(spark, rows, schema, folder, stamp):
    """Write rows as one arriving file with the given file time."""
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(folder)
    for f in glob.glob(os.path.join(folder, "*.parquet")):
        os.utime(f, (stamp, stamp))


def _line(path, landed, city, observed, temp, header=FULL):
    return (path, 1, header, landed, city, "2025-07-02 20:00:00", observed, temp, None, None, 50, 0.0, 10.0, 10.0,
            "clear sky", 24)


def test_landed_stream_resumes_and_equals_bootstrap(spark, workdir):
    base = clean_observations(spark.createDataFrame(
        [("A", dt.datetime(2025, 6, 29), dt.datetime(2025, 6, 1, 12), 10.0, None, None, 50, 0.0, 10.0, 10.0, "Clear", 24)],
        RAW_OBSERVATION))
    bootstrap(spark, base, None, workdir)
    load_star(spark, read_history(spark, workdir), workdir)
    t = dt.datetime(2025, 7, 2, 21)
    first = [_line("raw/2025-07-02/weather_A.csv", t, "A", "2025-07-02 12:00:00", 21.0),
             _line("raw/2025-07-02/weather_B.csv", t, "B", "2025-07-02 12:00:00", 22.0, NO_WIND)]
    second = [_line("raw/2025-07-02/weather_A.csv", t + dt.timedelta(hours=3), "A", "2025-07-02 12:00:00", 25.0),
              _line("raw/2025-06-01/weather_A.csv", t + dt.timedelta(hours=4), "A", "2025-06-01 12:00:00", 26.0),
              _line("raw/2025-07-02/other.csv", t, "Z", "2025-07-02 12:00:00", 1.0)]
    log_dir, ckpt = f"{workdir}/log", f"{workdir}/ckpt"
    _arrive(spark, first, LANDING_LOG, f"{log_dir}/a", 1_000_000)
    ingest_landed_files(spark, f"{log_dir}/*", workdir, ckpt, max_files_per_trigger=1).awaitTermination()
    after_first = {(r["city"], r["observed_at"]): r["avg_temp"] for r in read_history(spark, workdir).collect()}
    assert after_first[("A", dt.datetime(2025, 7, 2, 12))] == 21.0 and ("B", dt.datetime(2025, 7, 2, 12)) not in after_first
    _arrive(spark, second, LANDING_LOG, f"{log_dir}/b", 2_000_000)
    ingest_landed_files(spark, f"{log_dir}/*", workdir, ckpt, max_files_per_trigger=1).awaitTermination()
    got = sorted(tuple(r) for r in read_history(spark, workdir).collect())
    want = sorted(tuple(r) for r in bootstrap_history(None, spark.createDataFrame(first + second, LANDING_LOG),
                                                       dt.datetime(2025, 6, 30)).collect())
    assert got == want
    star = read_star(spark, workdir)
    assert star.facts.count() == len(got)


@pytest.mark.parametrize("files_per_batch", [1, 100])
def test_a_later_landing_replaces_all_rows_of_its_path(spark, workdir, files_per_batch):
    base = clean_observations(spark.createDataFrame(
        [("A", dt.datetime(2025, 6, 29), dt.datetime(2025, 6, 1, 12), 10.0, None, None, 50, 0.0, 10.0, 10.0, "Clear", 24)],
        RAW_OBSERVATION))
    bootstrap(spark, base, None, workdir)
    load_star(spark, read_history(spark, workdir), workdir)
    t = dt.datetime(2025, 8, 2, 21)
    landings = [
        [_line("raw/2025-06-01/weather_A.csv", t, "A", "2025-06-01 12:00:00", 21.0),
         _line("raw/2025-07-02/weather_B.csv", t, "B", "2025-07-02 12:00:00", 22.0),
         _line("raw/2025-08-02/weather_C.csv", t, "C", "2025-08-02 12:00:00", 23.0)],
        # A and B land without a required column, C with another city
        [_line("raw/2025-06-01/weather_A.csv", t + dt.timedelta(hours=1), "A", "2025-06-01 12:00:00", 1.0, NO_WIND),
         _line("raw/2025-07-02/weather_B.csv", t + dt.timedelta(hours=1), "B", "2025-07-02 12:00:00", 2.0, NO_WIND),
         _line("raw/2025-08-02/weather_C.csv", t + dt.timedelta(hours=1), "D", "2025-08-02 12:00:00", 24.0)],
    ]
    for i, rows in enumerate(landings):
        _arrive(spark, rows, LANDING_LOG, f"{workdir}/log/{i}", 1_000_000 * (i + 1))
    ingest_landed_files(spark, f"{workdir}/log/*", workdir, f"{workdir}/ckpt", files_per_batch).awaitTermination()
    got = {(r["city"], r["avg_temp"]) for r in read_history(spark, workdir).collect()}
    assert got == {("A", 10.0), ("D", 24.0)}
    assert read_star(spark, workdir).facts.count() == 2


def test_a_stop_in_the_first_batch_leaves_no_replaced_row(spark, workdir, monkeypatch):
    base = clean_observations(spark.createDataFrame(
        [("A", dt.datetime(2025, 6, 29), dt.datetime(2025, 6, 1, 12), 10.0, None, None, 50, 0.0, 10.0, 10.0, "Clear", 24)],
        RAW_OBSERVATION))
    bootstrap(spark, base, None, workdir)
    load_star(spark, read_history(spark, workdir), workdir)
    t = dt.datetime(2025, 8, 2, 21)
    path = "raw/2025-06-01/weather_A.csv"
    _arrive(spark, [_line(path, t, "A", "2025-06-01 12:00:00", 21.0)], LANDING_LOG, f"{workdir}/log/0", 1_000_000)

    def stop(*_):
        raise RuntimeError("stopped after the history was rewritten")

    with monkeypatch.context() as patched:
        patched.setattr(landed_files, "refresh_star_months", stop)
        with pytest.raises(StreamingQueryException):
            ingest_landed_files(spark, f"{workdir}/log/*", workdir, f"{workdir}/ckpt").awaitTermination()
    assert read_history(spark, workdir).first()["avg_temp"] == 21.0
    # the file lands again without a required column, so the row before all landings counts again
    late = [_line(path, t + dt.timedelta(hours=1), "A", "2025-06-01 12:00:00", 1.0, NO_WIND)]
    _arrive(spark, late, LANDING_LOG, f"{workdir}/log/1", 2_000_000)
    ingest_landed_files(spark, f"{workdir}/log/*", workdir, f"{workdir}/ckpt").awaitTermination()
    assert [r["avg_temp"] for r in read_history(spark, workdir).collect()] == [10.0]
