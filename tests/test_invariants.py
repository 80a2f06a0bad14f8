"""Results do not depend on the shuffle partition count or the session time zone."""

from __future__ import annotations

from helpers import tables_dir
from sunfold import catalog


def _rows(df):
    return sorted(repr(tuple(r)) for r in df.collect())


def _with_conf(spark, key, value, fn):
    old = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        return fn()
    finally:
        spark.conf.set(key, old)


def test_partition_count_does_not_change_results(spark):
    folder = tables_dir("odd")
    for name in ["history", "best_time_to_visit", "describe_text", "rollup_forecast_days"]:
        query = getattr(catalog, name)
        one = _with_conf(spark, "spark.sql.shuffle.partitions", "1", lambda: _rows(query(spark, folder)))
        many = _with_conf(spark, "spark.sql.shuffle.partitions", "13", lambda: _rows(query(spark, folder)))
        assert one == many, name


def test_session_time_zone_does_not_change_results(spark):
    folder = tables_dir("sf0.001")
    for name in ["history", "parse_forecast_slots", "extract_forecast_observations"]:
        query = getattr(catalog, name)
        utc = _rows(query(spark, folder))
        elsewhere = _with_conf(spark, "spark.sql.session.timeZone", "Pacific/Auckland", lambda: _rows(query(spark, folder)))
        assert utc == elsewhere, name
