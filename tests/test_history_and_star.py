"""History merges and star loads: delivery order, idempotence, insert-only ids, corrections."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from sunfold.jobs.corrections import apply_landed_files
from sunfold.jobs.history import bootstrap, merge_batch, read_history
from sunfold.operators import clean_observations
from sunfold.plans.history import merge_history, upsert
from sunfold.plans.star import StarPaths, integrity_checks, load_star, read_star
from sunfold.schemas import RAW_OBSERVATION
from sunfold.sources.sinks import load_state

EXTRACTED = dt.datetime(2025, 7, 10, 8)


def _cleaned(spark, rows, extra=None):
    """rows: (city, day, avg_temp, conditions[, extracted_at])."""
    data = []
    for r in rows:
        city, day, temp, cond = r[:4]
        extracted = r[4] if len(r) > 4 else EXTRACTED
        data.append((city, extracted, dt.datetime(2025, 7, day, 12), temp, None, None, 50, 0.0, 10.0, 10.0, cond, 24))
    return clean_observations(spark.createDataFrame(data, RAW_OBSERVATION))


def test_bootstrap_priorities(spark):
    backfill = _cleaned(spark, [("A", 1, 10.0, "Clear"), ("A", 1, 11.0, "Clear"), ("B", 1, 12.0, "Fog")])
    backfill = backfill.withColumn("seq", F.when(F.col("avg_temp") == 10.0, 5).otherwise(F.when(F.col("avg_temp") == 11.0, 3).otherwise(1)).cast("long"))
    landed = _cleaned(spark, [("B", 1, 30.0, "Rain"), ("B", 1, 31.0, "Rain")])
    landed = landed.select(
        F.when(F.col("avg_temp") == 30.0, dt.datetime(2025, 7, 2)).otherwise(dt.datetime(2025, 7, 1)).cast("timestamp_ntz").alias("landed_at"),
        F.lit("raw/2025-07-01/weather_B.csv").alias("file_path"), F.lit(1).alias("line_no"), "*")
    got = {(r["city"]): r["avg_temp"] for r in merge_history(backfill, landed).collect()}
    assert got == {"A": 10.0, "B": 30.0}


def test_batch_wins_even_if_extracted_earlier(spark):
    history = _cleaned(spark, [("A", 1, 10.0, "Clear", dt.datetime(2025, 7, 20))])
    batch = _cleaned(spark, [("A", 1, 20.0, "Rain", dt.datetime(2025, 7, 2)), ("A", 2, 21.0, "Rain")])
    got = {r["day"]: r["avg_temp"] for r in upsert(history, batch).collect()}
    assert got == {1: 20.0, 2: 21.0}


def test_merge_touches_only_its_months_and_reruns_cleanly(spark, workdir):
    june = clean_observations(spark.createDataFrame(
        [("A", EXTRACTED, dt.datetime(2025, 6, 1, 12), 10.0, None, None, 50, 0.0, 10.0, 10.0, "Clear", 24)], RAW_OBSERVATION))
    bootstrap(spark, june.unionByName(_cleaned(spark, [("A", 1, 10.0, "Clear")])), None, workdir)
    batch = _cleaned(spark, [("A", 1, 25.0, "Rain"), ("B", 2, 26.0, "Rain")])
    _, months = merge_batch(spark, batch, workdir)
    first = sorted(tuple(r) for r in read_history(spark, workdir).collect())
    merge_batch(spark, batch, workdir)
    again = sorted(tuple(r) for r in read_history(spark, workdir).collect())
    assert months == [(2025, 7)] and first == again and len(first) == 3


def _prior(spark):
    city = spark.createDataFrame([(1, "B"), (2, "A")], "city_id long, city_name string")
    cond = spark.createDataFrame([(1, "Clear"), (2, "clear sky")], "condition_id long, condition_name string")
    return city, cond


def test_star_ids_idempotence_and_null_conditions(spark, workdir):
    city, cond = _prior(spark)
    hist = _cleaned(spark, [("A", 1, 25.0, "Clear"), ("C", 1, 25.0, None), ("B", 2, 10.0, "Rain"), ("Aa", 2, 12.0, "Fog")])
    first = load_star(spark, hist, workdir, city, cond)
    star = read_star(spark, workdir)
    cities = {r["city_name"]: r["city_id"] for r in star.dim_city.collect()}
    assert cities == {"B": 1, "A": 2, "Aa": 3, "C": 4}
    conds = {r["condition_name"]: r["condition_id"] for r in star.dim_conditions.collect()}
    assert conds == {"Clear": 1, "clear sky": 2, "Fog": 3, "Rain": 4, None: 5}
    dates = [r["date_id"] for r in star.dim_date.orderBy("full_date").collect()]
    assert dates == [1, 2]
    assert first.facts_written == 4 and star.facts.count() == 4
    assert load_state(spark, StarPaths(workdir).state)[1] == dt.datetime(2025, 7, 2, 12)
    second = load_star(spark, hist, workdir, city, cond)
    assert second.skipped and read_star(spark, workdir).facts.count() == 4
    # A second batch with a city that sorts first gets the next id; old ids never change.
    more = hist.unionByName(_cleaned(spark, [("0city", 3, 25.0, "Clear")]))
    load_star(spark, more, workdir, city, cond)
    cities2 = {r["city_name"]: r["city_id"] for r in read_star(spark, workdir).dim_city.collect()}
    assert cities2 == {**cities, "0city": 5}
    checks = {r["check_name"]: r["passed"] for r in integrity_checks(read_star(spark, workdir), more).collect()}
    assert all(checks.values()) and len(checks) == 6


def test_correction_before_mark_reaches_facts(spark, workdir):
    city, cond = _prior(spark)
    hist = _cleaned(spark, [("A", 1, 25.0, "Clear"), ("A", 5, 25.0, "Clear")])
    bootstrap(spark, hist, None, workdir)
    load_star(spark, read_history(spark, workdir), workdir, city, cond)
    mark = load_state(spark, StarPaths(workdir).state)[1]
    line = ("raw/2025-07-06/weather_A.csv", 1,
            "city,extracted_at,observed_at,avg_temp,min_temp,max_temp,humidity,precipitation,wind_speed,visibility,conditions,n_slots",
            dt.datetime(2025, 7, 6, 9), "A", "2025-07-06 08:00:00", "2025-07-01 12:00:00", 35.0, None, None, 40, 0.0, 5.0, 9.0,
            "clear sky", 24)
    landings = spark.createDataFrame([line], (
        "file_path string, line_no int, header string, landed_at timestamp_ntz, city string, extracted_at string, "
        "observed_at string, avg_temp double, min_temp double, max_temp double, humidity int, precipitation double, "
        "wind_speed double, visibility double, conditions string, n_slots int"))
    report = apply_landed_files(spark, landings, workdir)
    star = read_star(spark, workdir)
    facts = star.facts.join(star.dim_date, "date_id").where(F.col("full_date") == dt.datetime(2025, 7, 1, 12)).collect()
    assert len(facts) == 1 and facts[0]["avg_temp"] == 35.0 and facts[0]["score"] == 70
    assert report.star.mark == mark and star.facts.count() == 2


def test_incremental_span_matches_a_full_scan(spark, workdir):
    from sunfold.jobs.history import report_span

    bootstrap(spark, _cleaned(spark, [("A", 1, 10.0, "Clear"), ("B", 3, 11.0, "Fog")]), None, workdir)
    report, _ = merge_batch(spark, _cleaned(spark, [("A", 1, 20.0, "Rain"), ("C", 9, 21.0, "Rain")]), workdir)
    full = report_span(read_history(spark, workdir))
    assert (report.n_rows, report.first_observed, report.last_observed) == (full.n_rows, full.first_observed, full.last_observed)
    assert report.n_rows == 3 and report.batch_rows == 2


def test_rerun_after_a_stop_before_the_mark_gives_the_same_tables(spark, workdir):
    from sunfold.plans.star import FACT_PARTITIONS, extend_dimensions, fact_rows, seed_dimensions
    from sunfold.sources.sinks import append_table

    city, cond = _prior(spark)
    hist = _cleaned(spark, [("A", 1, 25.0, "Clear"), ("C", 1, 25.0, None), ("B", 2, 10.0, "Rain")])
    clean_root, stopped_root = f"{workdir}/clean", f"{workdir}/stopped"
    load_star(spark, hist, clean_root, city, cond)
    # The stopped load wrote dimensions and facts but not the mark.
    seed_dimensions(spark, stopped_root, city, cond)
    extend_dimensions(spark, stopped_root, hist)
    append_table(fact_rows(hist, read_star(spark, stopped_root)), StarPaths(stopped_root).facts, FACT_PARTITIONS)
    load_star(spark, hist, stopped_root, city, cond)

    def tables(root):
        star = read_star(spark, root)
        return [sorted(repr(tuple(r)) for r in df.collect()) for df in (star.dim_city, star.dim_date, star.dim_conditions, star.facts)]

    assert tables(clean_root) == tables(stopped_root)
    assert load_state(spark, StarPaths(stopped_root).state) == load_state(spark, StarPaths(clean_root).state)
