"""Landed raw observation files, from the landing log (one row per file line).

A delivery lands as ``raw/<yyyy-MM-dd>/weather_<city>.csv``. Only such paths
count; anything else in the folder (``other.csv``, ``*.csv.tmp``) is ignored.
A path may land several times: its content is the latest landing, and
identical repeated lines count once. Each line carries its file's header, so
fields are aligned by column name and a column the header lacks is null. A
file whose header lacks a required column is rejected as a whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import parse_timestamp
from ..schemas import LANDED_REQUIRED_COLUMNS, RAW_COLUMNS

# raw/<yyyy-MM-dd>/weather_<anything>.csv
LANDED_FILE_PATTERN = r"^raw/([0-9]{4}-[0-9]{2}-[0-9]{2})/weather_[^/]*\.csv$"

# Delivery order of landed lines: later landing, then larger path, then larger line number.
LANDED_ORDER = ["landed_at", "file_path", "line_no"]


def landing_day(path: Column) -> Column:
    """The ``yyyy-MM-dd`` folder of a landed file path (empty text when the path does not qualify)."""
    return F.regexp_extract(path, LANDED_FILE_PATTERN, 1)


def weather_files(landings: DataFrame, day: str | None = None) -> DataFrame:
    """Lines of qualifying ``raw/D/weather_*.csv`` files, optionally of one day's folder only."""
    qualifying = landings.where(F.col("file_path").rlike(LANDED_FILE_PATTERN))
    if day is not None:
        qualifying = qualifying.where(F.col("file_path").startswith(f"raw/{day}/"))
    return qualifying


def latest_landings(lines: DataFrame) -> DataFrame:
    """Only the lines of each path's latest landing (an earlier landing was overwritten).

    The latest landing time per path is a partial aggregate; the semi join
    back is split by adaptive execution when one path holds many lines.
    """
    latest = lines.groupBy("file_path").agg(F.max("landed_at").alias("landed_at"))
    return lines.join(latest, ["file_path", "landed_at"], "left_semi")


def header_columns(header: Column) -> Column:
    """A file header as an array of column names."""
    return F.split(header, ",")


def missing_required(header: Column, required: list[str] = LANDED_REQUIRED_COLUMNS) -> Column:
    """Required names absent from a header, in the order of ``required``."""
    names = header_columns(header)
    return F.filter(F.array(*[F.lit(c) for c in required]), lambda c: ~F.array_contains(names, c))


def align_to_header(lines: DataFrame) -> DataFrame:
    """Null every field whose column is absent from the line's own header."""
    names = header_columns(F.col("header"))
    fields = [c for c in RAW_COLUMNS if c in lines.columns]
    aligned = {c: F.when(F.array_contains(names, c), F.col(c)) for c in fields}
    return lines.select(*[aligned.get(c, F.col(c)).alias(c) for c in lines.columns])


def landed_file_rejects(landings: DataFrame, day: str | None = None) -> DataFrame:
    """One row per qualifying file whose latest header lacks a required column.

    Columns: file_path, landed_at (latest landing), missing (absent names joined by ',').
    """
    files = weather_files(landings, day).groupBy("file_path").agg(
        F.max(F.struct("landed_at", "header")).alias("latest")
    )
    missing = missing_required(F.col("latest.header"))
    return files.select(
        "file_path",
        F.col("latest.landed_at").alias("landed_at"),
        F.array_join(missing, ",").alias("missing"),
    ).where(F.size(missing) > 0)


def accepted_lines(landings: DataFrame, day: str | None = None, distinct: bool = False) -> DataFrame:
    """Raw observation rows of the latest landing of every accepted file.

    Timestamps are parsed as ``yyyy-MM-dd HH:mm:ss`` (bad text becomes null);
    the delivery columns ``landed_at``, ``file_path`` and ``line_no`` are kept
    to order deliveries. ``distinct`` removes identical repeated lines.
    """
    lines = latest_landings(weather_files(landings, day))
    lines = lines.where(F.size(missing_required(F.col("header"))) == 0)
    lines = align_to_header(lines)
    parsed = lines.select(
        *LANDED_ORDER,
        F.col("city"),
        parse_timestamp(F.col("extracted_at")).alias("extracted_at"),
        parse_timestamp(F.col("observed_at")).alias("observed_at"),
        *[F.col(c) for c in RAW_COLUMNS[3:]],
    )
    return parsed.distinct() if distinct else parsed


def accepted_file_count(landings: DataFrame, day: str | None = None) -> int:
    """Number of accepted files (one small aggregate)."""
    files = weather_files(landings, day).groupBy("file_path").agg(F.max(F.struct("landed_at", "header")).alias("l"))
    return files.where(F.size(missing_required(F.col("l.header"))) == 0).count()
