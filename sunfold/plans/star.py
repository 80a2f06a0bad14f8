"""The star schema: insert-only dimensions, facts partitioned by (year, month), a load mark.

Layout under ``root``: ``dim_city``, ``dim_date``, ``dim_conditions``,
``fact_weather`` (partitioned by ``year``/``month``) and ``state`` (one JSON
row: schema version and the full-timestamp mark).

Every step can be rerun after a stop: dimensions only gain members they do
not have, facts are appended only for (city_id, date_id) pairs not stored yet
or rewritten month by month, and the mark is saved last.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import season
from ..operators.keys import assign_ids, max_id, new_members
from ..rules import DEFAULT_RULES, ComfortRules
from ..schemas import DIM_CITY, DIM_CONDITIONS, DIM_DATE, FACT_COLUMNS, FACT_WEATHER, SCHEMA_VERSION
from ..session import ensure_checkpoint_dir
from ..sources.sinks import append_table, load_state, overwrite_partitions, save_state, write_table
from ..sources.tables import path_exists, read_or_empty
from .history import rows_since

FACT_PARTITIONS = ["year", "month"]


@dataclass(frozen=True)
class StarPaths:
    root: str

    @property
    def dim_city(self) -> str:
        return f"{self.root}/dim_city"

    @property
    def dim_date(self) -> str:
        return f"{self.root}/dim_date"

    @property
    def dim_conditions(self) -> str:
        return f"{self.root}/dim_conditions"

    @property
    def facts(self) -> str:
        return f"{self.root}/fact_weather"

    @property
    def state(self) -> str:
        return f"{self.root}/state"


@dataclass
class Star:
    dim_city: DataFrame
    dim_date: DataFrame
    dim_conditions: DataFrame
    facts: DataFrame


@dataclass
class StarLoad:
    """What a load did: rows considered, members added, facts written, the marks."""

    skipped: bool
    batch_rows: int = 0
    new_cities: int = 0
    new_dates: int = 0
    new_conditions: int = 0
    facts_written: int = 0
    previous_mark: _dt.datetime | None = None
    mark: _dt.datetime | None = None


def read_star(spark: SparkSession, root: str) -> Star:
    """The stored star tables (empty tables before the first load)."""
    p = StarPaths(root)
    return Star(
        read_or_empty(spark, p.dim_city, DIM_CITY),
        read_or_empty(spark, p.dim_date, DIM_DATE),
        read_or_empty(spark, p.dim_conditions, DIM_CONDITIONS),
        read_or_empty(spark, p.facts, FACT_WEATHER),
    )


def seed_dimensions(spark: SparkSession, root: str, prior_city: DataFrame | None = None,
                    prior_conditions: DataFrame | None = None) -> None:
    """Start the city and conditions dimensions from the ones left by earlier loads, once."""
    p = StarPaths(root)
    if prior_city is not None and not path_exists(spark, p.dim_city):
        write_table(prior_city.select(F.col("city_id").cast("long"), F.col("city_name").cast("string")), p.dim_city)
    if prior_conditions is not None and not path_exists(spark, p.dim_conditions):
        write_table(
            prior_conditions.select(F.col("condition_id").cast("long"), F.col("condition_name").cast("string")),
            p.dim_conditions,
        )


def _extend(spark: SparkSession, path: str, schema, members: DataFrame, id_col: str, name_col: str) -> int:
    existing = read_or_empty(spark, path, schema)
    numbered = assign_ids(members, [F.col(name_col).asc_nulls_last()], id_col, max_id(existing, id_col))
    numbered = numbered.persist()
    try:
        count = numbered.count()
        append_table(numbered.select(*schema.fieldNames()), path)
    finally:
        numbered.unpersist()
    return count


def _new_members(spark: SparkSession, path: str, schema, values: DataFrame, name_col: str) -> DataFrame:
    return new_members(values, read_or_empty(spark, path, schema), name_col)


def _stored(members: DataFrame) -> DataFrame:
    """Members written to the checkpoint folder, so that testing and numbering them reads no rows again."""
    ensure_checkpoint_dir(members.sparkSession)
    return members.checkpoint()


def extend_dim_city(spark: SparkSession, root: str, rows: DataFrame) -> int:
    """Add the cities of ``rows`` the dimension lacks (exact text), numbered after its maximum id
    in ascending code-point order. Returns the number of new members."""
    path = StarPaths(root).dim_city
    members = _stored(_new_members(spark, path, DIM_CITY, rows.select("city"), "city_name"))
    return 0 if members.isEmpty() else _extend(spark, path, DIM_CITY, members, "city_id", "city_name")


def extend_dim_conditions(spark: SparkSession, root: str, rows: DataFrame) -> int:
    """Add the conditions of ``rows`` the dimension lacks; a null condition is one member, numbered last."""
    path = StarPaths(root).dim_conditions
    members = _stored(_new_members(spark, path, DIM_CONDITIONS, rows.select("conditions"), "condition_name"))
    if members.isEmpty():
        return 0
    return _extend(spark, path, DIM_CONDITIONS, members, "condition_id", "condition_name")


def dated_members(numbered: DataFrame, rules: ComfortRules = DEFAULT_RULES, keep: list[str] | None = None) -> DataFrame:
    """Numbered observation times (``date_id``, ``full_date``) with their calendar columns, and the columns to ``keep``."""
    ts = F.col("full_date")
    return numbered.select(
        "date_id", "full_date",
        F.year(ts).cast("int").alias("year"), F.month(ts).cast("int").alias("month"),
        F.dayofmonth(ts).cast("int").alias("day"), season(F.month(ts), rules).alias("season"),
        *(keep or []),
    )


def _extend_dates(spark: SparkSession, path: str, members: DataFrame, rules: ComfortRules) -> int:
    existing = read_or_empty(spark, path, DIM_DATE)
    numbered = assign_ids(members, [F.col("full_date").asc_nulls_last()], "date_id", max_id(existing, "date_id"))
    dated = dated_members(numbered, rules).persist()
    try:
        count = dated.count()
        append_table(dated, path)
    finally:
        dated.unpersist()
    return count


def extend_dim_date(spark: SparkSession, root: str, rows: DataFrame, rules: ComfortRules = DEFAULT_RULES) -> int:
    """Add the observation times of ``rows`` the dimension lacks, ids in ascending time; gaps are not filled."""
    path = StarPaths(root).dim_date
    members = _stored(_new_members(spark, path, DIM_DATE, rows.select("observed_at"), "full_date"))
    return 0 if members.isEmpty() else _extend_dates(spark, path, members, rules)


def fact_rows(rows: DataFrame, star: Star, keep: list[str] | None = None) -> DataFrame:
    """History rows with names swapped for ids: the 16 fact columns plus (year, month) and the columns to ``keep``.

    The dimension joins are left to the planner: a dimension below the
    broadcast threshold is broadcast, a larger one is joined by shuffle. The
    city and conditions joins are null-safe so that a null member keeps its fact.
    """
    city = star.dim_city.select("city_id", "city_name")
    date = star.dim_date.select("date_id", "full_date")
    cond = star.dim_conditions.select("condition_id", "condition_name")
    joined = (
        rows.join(city, rows["city"].eqNullSafe(city["city_name"]), "inner")
        .join(date, rows["observed_at"] == date["full_date"], "inner")
        .join(cond, rows["conditions"].eqNullSafe(cond["condition_name"]), "inner")
    )
    return joined.select(*FACT_COLUMNS, *FACT_PARTITIONS, *(keep or []))


def clustered_for_write(df: DataFrame, key: str = "city_id") -> DataFrame:
    """Cluster rows by (year, month, key) for a partitioned write.

    Hashing by (year, month) alone would send a whole month to one task;
    adding the key spreads a month over many tasks, and adaptive execution
    coalesces the small partitions of an incremental month rewrite.
    """
    order = [*FACT_PARTITIONS, key]
    return df.repartition(*order).sortWithinPartitions(*order)


def _months(rows: DataFrame) -> list[tuple[int, int]]:
    """Distinct (year, month) of a batch: bounded by the time span, not by the data volume."""
    return [(r["year"], r["month"]) for r in rows.select("year", "month").distinct().collect()]


def _in_months(df: DataFrame, months: list[tuple[int, int]]):
    cond = F.lit(False)
    for y, m in months:
        cond = cond | ((F.col("year") == y) & (F.col("month") == m))
    return df.where(cond)


def extend_dimensions(spark: SparkSession, root: str, rows: DataFrame, rules: ComfortRules = DEFAULT_RULES) -> tuple[int, int, int]:
    """Extend all three dimensions with the members of ``rows``.

    The new members of all dimensions are found once and stored; only dimensions
    that gain some are numbered and appended to.
    """
    p = StarPaths(root)
    cities = _new_members(spark, p.dim_city, DIM_CITY, rows.select("city"), "city_name")
    dates = _new_members(spark, p.dim_date, DIM_DATE, rows.select("observed_at"), "full_date")
    conds = _new_members(spark, p.dim_conditions, DIM_CONDITIONS, rows.select("conditions"), "condition_name")
    found = _stored(
        cities.withColumn("dim", F.lit("city"))
        .unionByName(dates.withColumn("dim", F.lit("date")), allowMissingColumns=True)
        .unionByName(conds.withColumn("dim", F.lit("conditions")), allowMissingColumns=True)
    )
    gaining = {r["dim"] for r in found.select("dim").distinct().collect()}

    def members(dim: str, name_col: str) -> DataFrame:
        return found.where(F.col("dim") == dim).select(name_col)

    new_c = new_d = new_k = 0
    if "city" in gaining:
        new_c = _extend(spark, p.dim_city, DIM_CITY, members("city", "city_name"), "city_id", "city_name")
    if "date" in gaining:
        new_d = _extend_dates(spark, p.dim_date, members("date", "full_date"), rules)
    if "conditions" in gaining:
        new_k = _extend(spark, p.dim_conditions, DIM_CONDITIONS, members("conditions", "condition_name"),
                        "condition_id", "condition_name")
    return new_c, new_d, new_k


def number_ahead(spark: SparkSession, root: str, seen: DataFrame, path: str,
                 rules: ComfortRules = DEFAULT_RULES) -> tuple[dict[str, dict[_dt.date, int]], Star]:
    """Number the members that the dimensions lack for a series of loads, before the first one runs.

    ``seen`` has a row per load (``since``, its date), ``city``, ``observed_at`` and
    ``conditions``. Ids are those that the loads would give one after the other.
    The members are stored under ``path`` by the load that brings them, for
    :func:`add_numbered`. Returns their number per dimension and load, and the
    star with the dimensions as they will be after the last load.
    """
    star = read_star(spark, root)
    gains, complete = {}, []
    for name, existing, value, (id_col, name_col) in (
        ("city", star.dim_city, "city", ("city_id", "city_name")),
        ("date", star.dim_date, "observed_at", ("date_id", "full_date")),
        ("conditions", star.dim_conditions, "conditions", ("condition_id", "condition_name")),
    ):
        known = existing.select(F.col(name_col).alias("known"))
        firsts = seen.groupBy(F.col(value).alias(name_col)).agg(F.min("since").alias("since"))
        lacking = firsts.join(known, F.col(name_col).eqNullSafe(F.col("known")), "left_anti")
        numbered = assign_ids(lacking, [F.col("since").asc(), F.col(name_col).asc_nulls_last()], id_col, max_id(existing, id_col))
        members = dated_members(numbered, rules, ["since"]) if name == "date" else numbered
        write_table(members.repartition("since"), f"{path}/{name}", ["since"])
        gains[name] = {r["since"]: r["count"] for r in numbered.groupBy("since").count().collect()}
        complete.append(existing.unionByName(members.select(*existing.columns)))
    return gains, Star(*complete, star.facts)


def add_numbered(spark: SparkSession, root: str, path: str, gains: dict[str, dict[_dt.date, int]], since: _dt.date) -> tuple[int, int, int]:
    """Append the members that :func:`number_ahead` stored for the load ``since`` to the dimensions."""
    p = StarPaths(root)
    for name, stored, schema in (("city", p.dim_city, DIM_CITY), ("date", p.dim_date, DIM_DATE), ("conditions", p.dim_conditions, DIM_CONDITIONS)):
        if since in gains[name]:
            append_table(spark.read.schema(schema).parquet(f"{path}/{name}/since={since.isoformat()}"), stored)
    return tuple(gains[name].get(since, 0) for name in ("city", "date", "conditions"))


def load_star(spark: SparkSession, history: DataFrame, root: str, prior_city: DataFrame | None = None,
              prior_conditions: DataFrame | None = None, rules: ComfortRules = DEFAULT_RULES) -> StarLoad:
    """Load the rows of ``history`` newer than the stored mark into the star under ``root``.

    With no row newer than the mark nothing is written. Otherwise the
    dimensions are extended, facts for (city_id, date_id) pairs not stored yet
    are appended to their (year, month) partitions, and the mark (latest
    observation time, full timestamp) is saved last. ``history`` should be a
    stored table: each step reads the few columns it needs from it, and
    nothing is cached.
    """
    paths = StarPaths(root)
    _, mark = load_state(spark, paths.state)
    seed_dimensions(spark, root, prior_city, prior_conditions)
    batch = rows_since(history, mark)
    span = batch.agg(F.count(F.lit(1)).alias("n"), F.max("observed_at").alias("last")).first()
    if span["n"] == 0:
        return StarLoad(skipped=True, previous_mark=mark, mark=mark)
    new_c, new_d, new_k = extend_dimensions(spark, root, batch, rules)
    star = read_star(spark, root)
    facts = fact_rows(batch, star)
    before = 0
    if path_exists(spark, paths.facts):
        before = star.facts.count()
        stored = _in_months(star.facts, _months(batch)).select("city_id", "date_id")
        facts = facts.join(stored, ["city_id", "date_id"], "left_anti")
    append_table(clustered_for_write(facts), paths.facts, FACT_PARTITIONS)
    # counting stored Parquet rows reads file footers only
    written = read_star(spark, root).facts.count() - before
    new_mark = span["last"] if mark is None or span["last"] > mark else mark
    save_state(spark, paths.state, new_mark, SCHEMA_VERSION)
    return StarLoad(False, span["n"], new_c, new_d, new_k, written, mark, new_mark)


def refresh_star_months(spark: SparkSession, history: DataFrame, root: str, months: list[tuple[int, int]],
                        rules: ComfortRules = DEFAULT_RULES) -> StarLoad:
    """Rewrite the fact partitions of ``months`` from ``history`` and move the mark forward if needed.

    Used after corrections and daily upserts: the touched months are rebuilt
    from the history (dimensions extended first), so a corrected city-day
    keeps exactly one fact and a rerun gives the same facts. The mark never
    moves back.
    """
    paths = StarPaths(root)
    _, mark = load_state(spark, paths.state)
    if not months:
        return StarLoad(skipped=True, previous_mark=mark, mark=mark)
    rows = _in_months(history, months).persist()
    try:
        new_c, new_d, new_k = extend_dimensions(spark, root, rows, rules)
        star = read_star(spark, root)
        facts = clustered_for_write(fact_rows(rows, star))
        overwrite_partitions(facts, paths.facts, FACT_PARTITIONS)
        span = rows.agg(F.count(F.lit(1)).alias("n"), F.max("observed_at").alias("last")).first()
        last = span["last"]
        new_mark = last if mark is None or (last is not None and last > mark) else mark
        save_state(spark, paths.state, new_mark, SCHEMA_VERSION)
        return StarLoad(False, span["n"], new_c, new_d, new_k, -1, mark, new_mark)
    finally:
        rows.unpersist()


def integrity_checks(star: Star, history: DataFrame) -> DataFrame:
    """One row per check: check_name, offending rows, passed (offending = 0).

    Checks: ids occurring twice in each dimension, fact ids absent from a
    dimension, repeated (city_id, date_id) facts, and the absolute difference
    between the fact and history row counts.
    """
    def dup_ids(dim: DataFrame, id_col: str) -> DataFrame:
        return dim.groupBy(id_col).count().where(F.col("count") > 1).agg(
            F.coalesce(F.sum("count"), F.lit(0)).alias("offending"))

    facts = star.facts
    orphans = (
        facts.join(star.dim_city, "city_id", "left_anti").select("city_id", "date_id")
        .unionByName(facts.join(star.dim_date, "date_id", "left_anti").select("city_id", "date_id"))
        .unionByName(facts.join(star.dim_conditions, "condition_id", "left_anti").select("city_id", "date_id"))
    ).agg(F.count(F.lit(1)).alias("offending"))
    dup_facts = facts.groupBy("city_id", "date_id").count().where(F.col("count") > 1).agg(
        F.coalesce(F.sum("count"), F.lit(0)).alias("offending"))
    n_facts = facts.count()
    n_history = history.count()
    parts = [
        ("dup_city_id", dup_ids(star.dim_city, "city_id")),
        ("dup_date_id", dup_ids(star.dim_date, "date_id")),
        ("dup_condition_id", dup_ids(star.dim_conditions, "condition_id")),
        ("fact_orphans", orphans),
        ("dup_fact_key", dup_facts),
    ]
    frames = [df.select(F.lit(name).alias("check_name"), F.col("offending").cast("long")) for name, df in parts]
    spark = facts.sparkSession
    frames.append(spark.createDataFrame([("fact_vs_history", abs(n_facts - n_history))], "check_name string, offending long"))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out.withColumn("passed", F.col("offending") == 0)
