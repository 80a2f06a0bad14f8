"""Map history export lines to the 12-column raw observation layout."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import at_noon, nan_to_null, ntz_literal, parse_iso_day, primary_condition, round_half_even
from ..schemas import HISTORY_EXPORT_COLUMNS, RAW_COLUMNS


class MissingColumnsError(ValueError):
    """Raised when an input lacks columns that a job needs; names them all."""

    def __init__(self, what: str, missing: list[str]):
        self.missing = list(missing)
        super().__init__(f"{what} lacks required columns: {', '.join(self.missing)}")


def missing_columns(df: DataFrame, required: list[str]) -> list[str]:
    """Required column names absent from ``df``, in the order given."""
    present = set(df.columns)
    return [c for c in required if c not in present]


def require_columns(df: DataFrame, required: list[str], what: str = "input") -> DataFrame:
    """Fail, naming every absent column, unless ``df`` carries all of ``required``."""
    missing = missing_columns(df, required)
    if missing:
        raise MissingColumnsError(what, missing)
    return df


def normalize_history(exports: DataFrame, extracted_at: _dt.datetime) -> DataFrame:
    """One raw observation row per export line; nothing is dropped.

    * ``observed_at`` is the export day at noon, or null when ``datetime`` is
      not an ISO calendar date (a trailing clock time is ignored);
    * NaN measures become null, humidity is rounded half to even;
    * ``conditions`` keeps only the primary (first) condition;
    * the slot count is the constant 24 of a whole-day export;
    * ``seq`` (arrival order) is carried through when present.
    """
    require_columns(exports, HISTORY_EXPORT_COLUMNS, "history export")
    mapped = {
        "city": F.col("name"),
        "extracted_at": ntz_literal(extracted_at),
        "observed_at": at_noon(parse_iso_day(F.col("datetime"))),
        "avg_temp": nan_to_null(F.col("temp").cast("double")),
        "min_temp": nan_to_null(F.col("tempmin").cast("double")),
        "max_temp": nan_to_null(F.col("tempmax").cast("double")),
        "humidity": round_half_even(nan_to_null(F.col("humidity").cast("double"))),
        "precipitation": nan_to_null(F.col("precip").cast("double")),
        "wind_speed": nan_to_null(F.col("windspeed").cast("double")),
        "visibility": nan_to_null(F.col("visibility").cast("double")),
        "conditions": primary_condition(F.col("conditions")),
        "n_slots": F.lit(24),
    }
    lead = [F.col("seq").cast("long").alias("seq")] if "seq" in exports.columns else []
    return exports.select(*lead, *[mapped[c].alias(c) for c in RAW_COLUMNS])
