"""Ingest landed observation files as a stream: clean, upsert the history, refresh the star.

The stream reads a landing log: a folder where every landing of a raw file
arrives as a new Parquet file holding that landing's lines (the columns of the
``raw_landings`` table: path, line number, header, landing time and fields).
The file source takes new files in arrival order and the checkpoint records
which ones were processed, so a restart resumes after the last committed
micro-batch.

Each micro-batch goes through ``foreachBatch``:

1. files outside ``raw/D/weather_*.csv`` are ignored, files lacking a
   required column are written to ``landed_rejects`` (one partition per
   micro-batch, replaced if the batch is replayed);
2. the latest landing of every path is kept in ``landed_lines``, so a later
   landing replaces all rows of an earlier one, whichever micro-batches hold them;
3. the months observed in the old and new lines of the batch's files are merged
   anew from the history as it was before the stream and all latest landings;
4. the fact months of those are rewritten and the mark advanced;
5. ``landed_lines`` is updated last.

A batch replayed after a failure at any step gives the same tables: no file is
lost or counted twice. How many files share a micro-batch changes no result.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DoubleType, IntegerType, StringType, StructField, StructType, TimestampNTZType

from ..functions import parse_timestamp
from ..jobs.history import HISTORY_PARTITIONS, HistoryPaths, in_months, mark_span_stale, read_history
from ..plans.history import cleaned_landings, merge_history
from ..plans.star import StarPaths, refresh_star_months
from ..rules import DEFAULT_RULES, ComfortRules
from ..schemas import HISTORY, HISTORY_COLUMNS
from ..sources.landings import landed_file_rejects, landing_day, latest_landings, weather_files
from ..sources.sinks import clear_partitions, overwrite_partitions, write_table
from ..sources.tables import path_exists, read_or_empty

log = logging.getLogger(__name__)

# Columns of a landing-log file: one row per line of a landed raw file.
LANDING_LOG = StructType(
    [
        StructField("file_path", StringType()),
        StructField("line_no", IntegerType()),
        StructField("header", StringType()),
        StructField("landed_at", TimestampNTZType()),
        StructField("city", StringType()),
        StructField("extracted_at", StringType()),
        StructField("observed_at", StringType()),
        StructField("avg_temp", DoubleType()),
        StructField("min_temp", DoubleType()),
        StructField("max_temp", DoubleType()),
        StructField("humidity", IntegerType()),
        StructField("precipitation", DoubleType()),
        StructField("wind_speed", DoubleType()),
        StructField("visibility", DoubleType()),
        StructField("conditions", StringType()),
        StructField("n_slots", IntegerType()),
    ]
)


# The latest landing of every path, partitioned by the month of the day in the path. The month
# observed (year * 100 + month) is stored too, so that reading one month skips files without it.
LANDED_LINES = StructType([
    *LANDING_LOG.fields, StructField("observed_month", IntegerType()), StructField("path_month", StringType())
])


def landing_stream(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A streaming DataFrame of landing-log rows, oldest files first."""
    reader = spark.readStream.schema(LANDING_LOG).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(landing_dir)


def _observed_month() -> Column:
    observed = parse_timestamp(F.col("observed_at"))
    return (F.year(observed) * 100 + F.month(observed)).cast("int")


def _history_before(spark: SparkSession, root: str) -> DataFrame:
    """The history as it was before the first landing, stored once.

    A mark is written after the table: without it, no landing has changed the
    history yet, and the table is written again.
    """
    path = f"{root}/history_before_landings"
    mark = f"{path}_is_stored"
    if not path_exists(spark, mark):
        write_table(read_history(spark, root), path, HISTORY_PARTITIONS)
        write_table(spark.createDataFrame([(path,)], "stored string").coalesce(1), mark, fmt="json")
    return read_or_empty(spark, path, HISTORY).select(*HISTORY_COLUMNS)


def replace_landed_files(spark: SparkSession, batch: DataFrame, root: str,
                         rules: ComfortRules = DEFAULT_RULES) -> list[tuple[int, int]]:
    """Replace the files of ``batch`` in the history and star under ``root``; returns the rewritten months.

    The history found before the first batch is kept as ``history_before_landings``:
    a city-day that no landed file holds any more gets its row from there, or goes.
    """
    lines_path = f"{root}/landed_lines"
    path_month = F.substring(landing_day(F.col("file_path")), 1, 7)
    arrived = weather_files(batch).select(
        *LANDING_LOG.names, _observed_month().alias("observed_month"), path_month.alias("path_month")
    )
    path_months = [r["path_month"] for r in arrived.select("path_month").distinct().collect()]
    if not path_months:
        return []
    before = _history_before(spark, root)
    stored = read_or_empty(spark, lines_path, LANDED_LINES)
    beside = stored.where(F.col("path_month").isin(path_months))
    current = latest_landings(beside.unionByName(arrived)).select(*LANDED_LINES.names).distinct()

    replaced = beside.join(arrived.select("file_path").distinct(), "file_path", "left_semi")
    observed = replaced.unionByName(arrived).select("observed_month").distinct().where("observed_month IS NOT NULL")
    changed = [r["observed_month"] for r in observed.collect()]
    months = [divmod(month, 100) for month in changed]
    if months:
        lines = stored.where(~F.col("path_month").isin(path_months)).unionByName(current)
        lines = lines.where(F.col("observed_month").isin(changed)).select(*LANDING_LOG.names)
        merged = merge_history(in_months(before, months), cleaned_landings(lines, None, rules)).persist()
        try:
            left = {(r["year"], r["month"]) for r in merged.select("year", "month").distinct().collect()}
            order = [*HISTORY_PARTITIONS, "city"]
            mark_span_stale(spark, root)
            overwrite_partitions(merged.repartition(*order).sortWithinPartitions(*order), HistoryPaths(root).history, HISTORY_PARTITIONS)
        finally:
            merged.unpersist()
        emptied = [{"year": y, "month": m} for y, m in months if (y, m) not in left]
        clear_partitions(spark, HistoryPaths(root).history, emptied)
        refresh_star_months(spark, read_history(spark, root), root, months, rules)
        clear_partitions(spark, StarPaths(root).facts, emptied)
    overwrite_partitions(current, lines_path, ["path_month"])
    return months


def process_landing_batch(spark: SparkSession, batch: DataFrame, batch_id: int, root: str,
                          rules: ComfortRules = DEFAULT_RULES) -> None:
    """Apply one micro-batch of landings to the history and star under ``root``."""
    batch = batch.persist()
    try:
        rejects = landed_file_rejects(batch).withColumn("batch_id", F.lit(batch_id).cast("long"))
        overwrite_partitions(rejects, f"{root}/landed_rejects", ["batch_id"])
        months = replace_landed_files(spark, batch, root, rules)
        log.info("landing batch %s: months %s", batch_id, months)
    finally:
        batch.unpersist()


def ingest_landed_files(spark: SparkSession, landing_dir: str, root: str, checkpoint: str,
                        max_files_per_trigger: int | None = None, available_now: bool = True,
                        rules: ComfortRules = DEFAULT_RULES) -> StreamingQuery:
    """Start the ingestion; with ``available_now`` it processes what has landed and then stops."""
    stream = landing_stream(spark, landing_dir, max_files_per_trigger)
    writer = (
        stream.writeStream.foreachBatch(lambda df, bid: process_landing_batch(spark, df, bid, root, rules))
        .option("checkpointLocation", checkpoint)
        .queryName("sunfold_landed_files")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
