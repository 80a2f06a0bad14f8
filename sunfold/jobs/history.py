"""Batch jobs that build and maintain the stored history.

The history table is Parquet partitioned by (year, month) of the observation.
An upsert reads only the months its batch touches (partition pruning),
merges them with the batch and rewrites just those months with dynamic
partition overwrite. The new files are staged and swapped in only when every
task has finished, so the job may read the partitions it replaces, and a
retried task reads the same old files.
"""

from __future__ import annotations

import datetime as _dt
import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.clean import clean_observations
from ..operators.normalize import normalize_history
from ..plans.history import cleaned_landings, merge_history, time_span, upsert
from ..plans.profile import sketch_numeric
from ..rules import DEFAULT_RULES, ComfortRules
from ..schemas import HISTORY, HISTORY_COLUMNS
from ..sources.landings import LANDED_ORDER, accepted_file_count, landed_file_rejects
from ..sources.sinks import overwrite_partitions, write_table
from ..sources.tables import path_exists, read_months, read_or_empty

log = logging.getLogger(__name__)

HISTORY_PARTITIONS = ["year", "month"]


@dataclass(frozen=True)
class HistoryPaths:
    root: str

    @property
    def normalized(self) -> str:
        return f"{self.root}/normalized_backfill"

    @property
    def backfill(self) -> str:
        return f"{self.root}/cleaned_backfill"

    @property
    def history(self) -> str:
        return f"{self.root}/history"

    def cleaned_day(self, day: str) -> str:
        return f"{self.root}/cleaned_days/day={day}"

    def landed_rejects(self, day: str) -> str:
        return f"{self.root}/landed_rejects/day={day}"


@dataclass
class HistoryReport:
    n_rows: int | None
    first_observed: _dt.datetime | None
    last_observed: _dt.datetime | None
    batch_rows: int = 0


SPAN_SCHEMA = "n_rows long, first_observed timestamp_ntz, last_observed timestamp_ntz"


def report_span(history: DataFrame) -> HistoryReport:
    """Row count and time span of a history, by one scan of its observation times."""
    row = time_span(history).first()
    report = HistoryReport(row["n_rows"], row["first_observed"], row["last_observed"])
    log.info("history: %s rows from %s to %s", report.n_rows, report.first_observed, report.last_observed)
    return report


def _span_path(root: str) -> str:
    return f"{HistoryPaths(root).root}/history_span"


def save_span(spark: SparkSession, root: str, report: HistoryReport) -> None:
    """Store the history's row count and time span next to it (one JSON row)."""
    row = [(report.n_rows, report.first_observed, report.last_observed)]
    spark.createDataFrame(row, SPAN_SCHEMA).coalesce(1).write.mode("overwrite").json(_span_path(root))


def load_span(spark: SparkSession, root: str) -> HistoryReport:
    """The stored span, or one computed by a scan when none was stored yet or it was marked stale."""
    if path_exists(spark, _span_path(root)):
        row = spark.read.schema(SPAN_SCHEMA).json(_span_path(root)).first()
        if row is not None and row["n_rows"] is not None:
            return HistoryReport(row["n_rows"], row["first_observed"], row["last_observed"])
    report = report_span(read_history(spark, root))
    save_span(spark, root, report)
    return report


def mark_span_stale(spark: SparkSession, root: str) -> None:
    """Before a run of many upserts that skip span tracking: the span is recomputed when next read."""
    save_span(spark, root, HistoryReport(None, None, None))


def in_months(df: DataFrame, months: list[tuple[int, int]]) -> DataFrame:
    cond = F.lit(False)
    for y, m in months:
        cond = cond | ((F.col("year") == y) & (F.col("month") == m))
    return df.where(cond)


def _months_span(df: DataFrame) -> tuple[int, _dt.datetime | None, _dt.datetime | None]:
    row = time_span(df).first()
    return row["n_rows"], row["first_observed"], row["last_observed"]


def read_history(spark: SparkSession, root: str) -> DataFrame:
    """The stored history (empty before the first merge), columns in history order."""
    return read_or_empty(spark, HistoryPaths(root).history, HISTORY).select(*HISTORY_COLUMNS)


def read_history_months(spark: SparkSession, root: str, months: list[tuple[int, int]]) -> DataFrame:
    """The stored history of some months."""
    return read_months(spark, HistoryPaths(root).history, HISTORY, months).select(*HISTORY_COLUMNS)


def upsert_months(spark: SparkSession, batch: DataFrame, root: str, months: list[tuple[int, int]],
                  batch_order: list[str] | None = None) -> None:
    """Rewrite ``months`` of the stored history, all that ``batch`` touches, with the batch's rows winning."""
    merged = upsert(read_history_months(spark, root, months), batch, batch_order).select(*HISTORY_COLUMNS)
    order = [*HISTORY_PARTITIONS, "city"]
    merged = merged.repartition(*order).sortWithinPartitions(*order)
    overwrite_partitions(merged, HistoryPaths(root).history, HISTORY_PARTITIONS)


def write_history(history: DataFrame, path: str) -> None:
    """Replace the whole history table, clustered by (year, month, city) for even writer tasks."""
    order = [*HISTORY_PARTITIONS, "city"]
    write_table(history.repartition(*order).sortWithinPartitions(*order), path, HISTORY_PARTITIONS)


def run_backfill(spark: SparkSession, exports: DataFrame, root: str, extracted_at: _dt.datetime,
                 rules: ComfortRules = DEFAULT_RULES) -> DataFrame:
    """Normalize and clean the stacked history exports; store both tables and return the cleaned one.

    Fails (naming them) when export columns the normalization reads are
    missing. Rerunning with the same stamp replaces both tables.
    """
    paths = HistoryPaths(root)
    write_table(normalize_history(exports, extracted_at), paths.normalized)
    cleaned = clean_observations(spark.read.parquet(paths.normalized), rules)
    write_table(cleaned, paths.backfill)
    stored = spark.read.parquet(paths.backfill)
    summary = sketch_numeric(stored, ["precipitation"]).first()
    log.info("cleaned backfill precipitation: %s", summary.asDict() if summary else None)
    return stored


def clean_landed_day(spark: SparkSession, landings: DataFrame, day: str, root: str,
                     rules: ComfortRules = DEFAULT_RULES) -> DataFrame:
    """Clean one day's landed files: list rejected files, fail when none is valid, store the cleaned day.

    Returns the stored cleaned rows with their delivery columns
    (``landed_at``, ``file_path``, ``line_no``) in front.
    """
    paths = HistoryPaths(root)
    write_table(landed_file_rejects(landings, day), paths.landed_rejects(day))
    if accepted_file_count(landings, day) == 0:
        raise ValueError(f"no valid landed file for {day}")
    cleaned = cleaned_landings(landings, day, rules, distinct=True)
    write_table(cleaned, paths.cleaned_day(day))
    stored = spark.read.parquet(paths.cleaned_day(day))
    summary = sketch_numeric(stored, ["precipitation"]).first()
    log.info("landed day %s precipitation: %s", day, summary.asDict() if summary else None)
    return stored


def bootstrap(spark: SparkSession, backfill: DataFrame | None, landed: DataFrame | None, root: str) -> HistoryReport:
    """First merge: store the history built from a cleaned backfill and cleaned landed rows.

    Either input may be missing; both missing (or both empty) is an error.
    """
    have_backfill = backfill is not None and not backfill.isEmpty()
    have_landed = landed is not None and not landed.isEmpty()
    if not have_backfill and not have_landed:
        raise ValueError("no cleaned backfill and no cleaned landed day: nothing to merge")
    merged = merge_history(backfill if have_backfill else None, landed if have_landed else None)
    path = HistoryPaths(root).history
    write_history(merged, path)
    report = report_span(read_history(spark, root))
    save_span(spark, root, report)
    return report


def merge_batch(spark: SparkSession, batch: DataFrame, root: str, batch_order: list[str] | None = None) -> tuple[HistoryReport, list[tuple[int, int]]]:
    """Upsert a cleaned batch into the stored history; the batch wins on (city, observed_at).

    Only the (year, month) partitions the batch touches are read and
    rewritten. Rerunning the same batch leaves the history as it is. Returns
    the history span and the touched months. The span is kept up to date
    from the touched months alone: an upsert never removes a key, so the row
    count changes by the touched months' growth and the span only widens.
    """
    batch = batch.persist()
    try:
        touched = batch.groupBy("year", "month").agg(F.count(F.lit(1)).alias("n")).collect()
        months = [(r["year"], r["month"]) for r in touched]
        n_batch = sum(r["n"] for r in touched)
        if not months:
            return load_span(spark, root), []
        previous = load_span(spark, root)
        n_before = _months_span(read_history_months(spark, root, months))[0]
        upsert_months(spark, batch, root, months, batch_order)
    finally:
        batch.unpersist()
    n_after, first, last = _months_span(read_history_months(spark, root, months))
    firsts = [t for t in (previous.first_observed, first) if t is not None]
    lasts = [t for t in (previous.last_observed, last) if t is not None]
    report = HistoryReport(previous.n_rows - n_before + n_after, min(firsts, default=None), max(lasts, default=None),
                           batch_rows=n_batch)
    save_span(spark, root, report)
    log.info("history: %s rows from %s to %s", report.n_rows, report.first_observed, report.last_observed)
    return report, months


def merge_landed_day(spark: SparkSession, landings: DataFrame, day: str, root: str,
                     rules: ComfortRules = DEFAULT_RULES) -> tuple[HistoryReport, list[tuple[int, int]]]:
    """Clean one landed day and upsert it into the stored history (landing order decides within the day)."""
    cleaned = clean_landed_day(spark, landings, day, root, rules)
    return merge_batch(spark, cleaned, root, LANDED_ORDER)
