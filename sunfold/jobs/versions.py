"""History and star kept in versions, loaded month by month, rescored and compared.

Each load writes the months it changes, history and facts alike, and puts both
in force together (see ``sources.versions``). A load that is stopped leaves the
version before in force; run again, it starts over from there.
"""

from __future__ import annotations

import datetime as _dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..functions import parse_timestamp
from ..operators.clean import comfort_flags, comfort_score, recommended
from ..operators.keys import assign_ids, max_id, new_members
from ..plans.history import cleaned_backfill, cleaned_landings, merge_history
from ..plans.star import Star, dated_members, fact_rows
from ..rules import DEFAULT_RULES, ComfortRules
from ..schemas import DIM_CITY, DIM_CONDITIONS, DIM_DATE, FACT_WEATHER, HISTORY, HISTORY_COLUMNS, SCHEMA_VERSION, STAR_STATE
from ..sources.landings import weather_files
from ..sources.versions import Load, Version, current_version, read_version, version_log

# The version without any landed file.
FIRST_LABEL = "backfill"

SCORE_COLUMNS = ["ideal_temp", "low_wind", "low_rain", "good_visibility", "score", "recommended"]
RESCORED = (
    "city string, observed_at timestamp_ntz, avg_temp double, old_score int, new_score int, "
    "old_recommended boolean, new_recommended boolean"
)


def history_of(spark: SparkSession, root: str, version: Version, months: list[tuple[int, int]] | None = None) -> DataFrame:
    """The history of a version, columns in history order."""
    return read_version(spark, root, version, "history", HISTORY, months).select(*HISTORY_COLUMNS)


def star_of(spark: SparkSession, root: str, version: Version) -> Star:
    """The star of a version."""
    tables = {"dim_city": DIM_CITY, "dim_date": DIM_DATE, "dim_conditions": DIM_CONDITIONS, "fact_weather": FACT_WEATHER}
    return Star(*(read_version(spark, root, version, table, schema) for table, schema in tables.items()))


def _months(rows: DataFrame) -> list[tuple[int, int]]:
    return [(r["year"], r["month"]) for r in rows.select("year", "month").distinct().collect()]


def _extend_dimensions(load: Load, rows: DataFrame, rules: ComfortRules) -> None:
    """Add the members of ``rows`` that the dimensions lack; members and ids of earlier versions stay."""
    dimensions = [
        ("dim_city", DIM_CITY, "city", "city_id", "city_name"),
        ("dim_date", DIM_DATE, "observed_at", "date_id", "full_date"),
        ("dim_conditions", DIM_CONDITIONS, "conditions", "condition_id", "condition_name"),
    ]
    for table, schema, column, id_column, name_column in dimensions:
        known = load.read(table, schema)
        members = new_members(rows.select(column), known, name_column)
        numbered = assign_ids(members, [F.col(name_column).asc_nulls_last()], id_column, max_id(known, id_column))
        if table not in load.parts or not numbered.isEmpty():
            added = dated_members(numbered, rules) if table == "dim_date" else numbered
            load.replace(table, known.unionByName(added))


def store_months(load: Load, rows: DataFrame, months: list[tuple[int, int]], rules: ComfortRules = DEFAULT_RULES) -> None:
    """Store the history rows ``rows`` and their facts, with the dimensions they need.

    ``months`` names months to replace even if no row is left in them.
    """
    filled = load.replace_months("history", rows, months, near="city")
    stored = load.read("history", HISTORY, filled)
    _extend_dimensions(load, stored, rules)
    star = Star(*(load.read(t, s) for t, s in (("dim_city", DIM_CITY), ("dim_date", DIM_DATE), ("dim_conditions", DIM_CONDITIONS))),
                load.spark.createDataFrame([], FACT_WEATHER))
    load.replace_months("fact_weather", fact_rows(stored, star), months, near="city_id")
    latest = max((tuple(int(v.split("=")[1]) for v in part.split("/")) for part in load.parts["history"]), default=None)
    last = load.read("history", HISTORY, [latest] if latest else []).agg(F.max("observed_at").alias("last_processed"))
    load.replace("state", last.select(F.lit(SCHEMA_VERSION).alias("schema_version"), "last_processed"))


def start_versions(spark: SparkSession, history: DataFrame, root: str, prior_city: DataFrame | None = None,
                   prior_conditions: DataFrame | None = None, label: str = FIRST_LABEL,
                   rules: ComfortRules = DEFAULT_RULES) -> Version:
    """Store a history and its star as the first version; ids of earlier dimensions are kept.

    Does nothing when there is a version already.
    """
    version = current_version(spark, root)
    if version is not None:
        return version
    load = Load(spark, root)
    if prior_city is not None:
        load.replace("dim_city", prior_city.select("city_id", "city_name"))
    if prior_conditions is not None:
        load.replace("dim_conditions", prior_conditions.select("condition_id", "condition_name"))
    store_months(load, history, [], rules)
    return load.commit(label)


def load_landed_months(spark: SparkSession, exports: DataFrame, landings: DataFrame, root: str, extracted_at: _dt.datetime,
                       prior_city: DataFrame | None = None, prior_conditions: DataFrame | None = None,
                       rules: ComfortRules = DEFAULT_RULES) -> list[Version]:
    """Load landed files one calendar month of arrival after the other, each as a version of its own.

    The first version holds the exports alone. A later one merges all files
    landed so far anew, for the months observed in any landing of the files that
    arrived: a city-day that no file holds any more gets its exported row back, or
    goes. Months of arrival that are loaded already are skipped, so a stopped run
    resumes where it was. Returns all versions.
    """
    first = start_versions(spark, merge_history(cleaned_backfill(exports, extracted_at, rules), None), root,
                           prior_city, prior_conditions, rules=rules)
    done = current_version(spark, root).label
    arrival = F.date_format("landed_at", "yyyy-MM")
    arrivals = [r[0] for r in landings.select(arrival).distinct().orderBy(arrival).collect() if r[0] is not None]
    for label in arrivals:
        if done != FIRST_LABEL and label <= done:
            continue
        so_far = landings.where(arrival <= label)
        files = weather_files(so_far)
        arrived = files.where(arrival == label).select("file_path").distinct()
        observed = parse_timestamp(F.col("observed_at"))
        lines = files.join(arrived, "file_path", "left_semi").select(F.year(observed).alias("year"), F.month(observed).alias("month"))
        months = _months(lines.where("year IS NOT NULL"))
        load = Load(spark, root)
        if months:
            landed = cleaned_landings(so_far, None, rules).where(_any_month(months))
            store_months(load, merge_history(history_of(spark, root, first, months), landed), months, rules)
        load.commit(label)
    return version_log(spark, root)


def _any_month(months: list[tuple[int, int]]):
    return (F.col("year") * 100 + F.col("month")).isin([year * 100 + month for year, month in months])


def load_mark(spark: SparkSession, root: str, version: Version) -> _dt.datetime | None:
    """The latest observation time of a version."""
    row = read_version(spark, root, version, "state", STAR_STATE).first()
    return row and row["last_processed"]


def changes_between(spark: SparkSession, root: str, before: Version, after: Version) -> DataFrame:
    """City-days whose history row one version ``added``, ``changed`` or ``removed`` against another.

    Columns: change, ``old`` and ``new`` (whole history rows, null where there is
    none). A row that differs in its extraction time alone is unchanged. Only
    months that are stored anew are compared.
    """
    old, new = before.parts.get("history", {}), after.parts.get("history", {})
    stored = sorted(part for part in {*old, *new} if old.get(part) != new.get(part))
    months = [tuple(int(value.split("=")[1]) for value in part.split("/")) for part in stored]
    row = F.struct(*HISTORY_COLUMNS)
    sides = [history_of(spark, root, version, months).select("city", "observed_at", F.when(F.lit(version is before), row).alias("old"),
                                                             F.when(F.lit(version is after), row).alias("new"))
             for version in (before, after)]
    both = sides[0].unionByName(sides[1]).groupBy("city", "observed_at").agg(
        *(F.any_value(side, ignoreNulls=True).alias(side) for side in ("old", "new"))
    )
    compared = [c for c in HISTORY_COLUMNS if c != "extracted_at"]
    same = reduce(lambda a, b: a & b, [F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")) for c in compared])
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").when(~same, "changed")
    return both.select(change.alias("change"), "old", "new").where("change IS NOT NULL")


def history_changes(spark: SparkSession, root: str) -> DataFrame:
    """``changes_between`` each version and the one before it, with the later one's number as ``version``."""
    versions = version_log(spark, root)
    first = versions[0] if versions else Version(0, "")
    steps = [(first, first), *zip(versions, versions[1:], strict=False)]  # the first one keeps the columns without later versions
    changes = [changes_between(spark, root, a, b).select(F.lit(b.number).alias("version"), "*") for a, b in steps]
    return reduce(DataFrame.unionByName, changes)


def _fingerprints(delivered: DataFrame) -> DataFrame:
    """Count and checksum of the delivered rows of each month observed."""
    checksum = F.sum(F.xxhash64(*delivered.columns).cast("decimal(20, 0)"))
    return delivered.groupBy("year", "month").agg(F.count(F.lit(1)).alias("n"), checksum.alias("checksum"))


def apply_inputs(spark: SparkSession, exports: DataFrame, landings: DataFrame, root: str, extracted_at: _dt.datetime,
                 prior_city: DataFrame | None = None, prior_conditions: DataFrame | None = None,
                 rules: ComfortRules = DEFAULT_RULES) -> Version:
    """Bring the stored history and star up to date with the inputs as they are now.

    Files may have been added or withdrawn. Each version keeps a checksum of the
    rows delivered per month; only months whose checksum differs are merged anew,
    from all inputs left. Dimension ids stay. Returns the version in force, which
    is the one before if no month differs.
    """
    backfill, landed = cleaned_backfill(exports, extracted_at, rules), cleaned_landings(landings, None, rules)
    prints = _fingerprints(backfill.unionByName(landed, allowMissingColumns=True))
    load = Load(spark, root)
    schema = StructType.fromDDL("year int, month int, n long, checksum decimal(30, 0)")
    load_before = load.read("inputs", schema)
    load.replace("inputs", prints)
    now = load.read("inputs", schema)
    months = _months(now.exceptAll(load_before).unionByName(load_before.exceptAll(now)))
    if load.before and not months:
        return load.before
    if not load.before:
        for table, prior in (("dim_city", prior_city), ("dim_conditions", prior_conditions)):
            if prior is not None:
                load.replace(table, prior)
    merged = merge_history(backfill.where(_any_month(months)), landed.where(_any_month(months)))
    store_months(load, merged, months, rules)
    return load.commit("inputs")


def rescore(spark: SparkSession, root: str, rules: ComfortRules = DEFAULT_RULES) -> DataFrame:
    """Bring flags, scores and recommendations of the stored history and facts up to date with ``rules``.

    Returns the changed city-days with their old and new values. The list is
    part of the new version (table ``rescored``), so it is there if and only if
    the scores are. Without a changed value there is no new version and no row.
    """
    version = current_version(spark, root)
    if version is None:
        return spark.createDataFrame([], RESCORED)
    stored = history_of(spark, root, version)
    kept = stored.withColumns({f"old_{c}": F.col(c) for c in SCORE_COLUMNS}).withColumns(comfort_flags(rules))
    scored = kept.withColumn("score", comfort_score(rules)).withColumn("recommended", recommended())
    differs = F.lit(False)
    for column in SCORE_COLUMNS:
        differs = differs | (F.col(column) != F.col(f"old_{column}"))
    months = _months(scored.where(differs))
    if not months:
        return spark.createDataFrame([], RESCORED)
    load = Load(spark, root)
    changed = scored.where(_any_month(months))
    load.replace("rescored", changed.where(differs).select(
        "city", "observed_at", "avg_temp", "old_score", F.col("score").alias("new_score"),
        "old_recommended", F.col("recommended").alias("new_recommended"),
    ))
    store_months(load, changed.select(*HISTORY_COLUMNS), months, rules)
    return rescored(spark, root, load.commit(f"{version.label}, rescored"))


def rescored(spark: SparkSession, root: str, version: Version) -> DataFrame:
    """The city-days that the latest rescoring up to a version changed."""
    return read_version(spark, root, version, "rescored", StructType.fromDDL(RESCORED))
