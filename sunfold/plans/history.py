"""The merged city-day history: backfill, landed days, bootstrap and upserts.

The history holds one row per (city, observed_at), city compared exactly.
Winners are picked by ``keep_last`` on an explicit delivery order, never on
file listing order:

* a landed row beats a backfill row;
* among backfill rows the larger arrival number (``seq``) wins;
* among landed rows the later landing wins, then the larger path, then the
  larger line number;
* in an upsert, the batch beats the existing history, and the batch's own
  delivery order decides within it.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import ntz_literal
from ..operators.clean import clean_observations
from ..operators.dedupe import keep_last
from ..operators.normalize import normalize_history, require_columns
from ..rules import DEFAULT_RULES, ComfortRules
from ..schemas import HISTORY_COLUMNS
from ..sources.landings import LANDED_ORDER, accepted_lines

KEYS = ["city", "observed_at"]
# Columns a merged history cannot do without.
HISTORY_REQUIRED_COLUMNS = ["city", "observed_at", "avg_temp", "precipitation"]

_SOURCE = "_source"
_BACKFILL, _LANDED = 0, 1


def cleaned_backfill(exports: DataFrame, extracted_at: _dt.datetime, rules: ComfortRules = DEFAULT_RULES) -> DataFrame:
    """Normalized and cleaned history export lines, with ``seq``; repeats kept."""
    return clean_observations(normalize_history(exports, extracted_at), rules)


def cleaned_landings(landings: DataFrame, day: str | None = None, rules: ComfortRules = DEFAULT_RULES,
                     distinct: bool = False) -> DataFrame:
    """Cleaned lines of accepted landed files (all days, or one day), with delivery columns in front."""
    return clean_observations(accepted_lines(landings, day, distinct=distinct), rules, keep=LANDED_ORDER)


def _delivery_order() -> list[Column]:
    return [F.col(_SOURCE), F.col("seq"), *[F.col(c) for c in LANDED_ORDER]]


def _tagged(df: DataFrame, source: int) -> DataFrame:
    require_columns(df, HISTORY_REQUIRED_COLUMNS, "cleaned backfill" if source == _BACKFILL else "cleaned landed rows")
    out = df.withColumn(_SOURCE, F.lit(source))
    for name, dtype in (("seq", "long"), ("landed_at", "timestamp_ntz"), ("file_path", "string"), ("line_no", "int")):
        if name not in out.columns:
            out = out.withColumn(name, F.lit(None).cast(dtype))
    return out.select(_SOURCE, "seq", *LANDED_ORDER, *HISTORY_COLUMNS)


def merge_history(backfill: DataFrame | None, landed: DataFrame | None) -> DataFrame:
    """One row per city and observation time from a cleaned backfill and cleaned landed rows."""
    parts = []
    if backfill is not None:
        parts.append(_tagged(backfill, _BACKFILL))
    if landed is not None:
        parts.append(_tagged(landed, _LANDED))
    if not parts:
        raise ValueError("merging a history needs a backfill, landed rows, or both")
    union = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    # The delivery order is total: seq is unique, and a landed line is identified by its
    # landing, path and line number, so only identical copies tie.
    merged = keep_last(union, KEYS, _delivery_order(), drop=[_SOURCE, "seq", *LANDED_ORDER], tie_break=False)
    return merged.select(*HISTORY_COLUMNS)


def bootstrap_history(exports: DataFrame | None, landings: DataFrame | None, extracted_at: _dt.datetime,
                      rules: ComfortRules = DEFAULT_RULES) -> DataFrame:
    """First merge: the cleaned backfill plus every cleaned landed day, newest delivery winning.

    Either input may be absent (None); a landed day with no accepted file
    simply contributes nothing.
    """
    backfill = cleaned_backfill(exports, extracted_at, rules) if exports is not None else None
    landed = cleaned_landings(landings, None, rules) if landings is not None else None
    return merge_history(backfill, landed)


def upsert(history: DataFrame, batch: DataFrame, batch_order: list[str] | None = None) -> DataFrame:
    """The history with ``batch`` merged in: a batch row replaces the history row of its key.

    ``batch_order`` names batch columns that decide between batch rows of one
    key (for landed rows: landing time, path, line); they are not kept.
    """
    order = list(batch_order or [])
    hist = history.select(F.lit(0).alias(_SOURCE), *[F.lit(None).alias(c) for c in order], *HISTORY_COLUMNS)
    new = batch.select(F.lit(1).alias(_SOURCE), *order, *HISTORY_COLUMNS)
    union = hist.unionByName(new)
    return keep_last(union, KEYS, [_SOURCE, *order], drop=[_SOURCE, *order])


def time_span(history: DataFrame) -> DataFrame:
    """One row: n_rows, first_observed, last_observed."""
    return history.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.min("observed_at").alias("first_observed"),
        F.max("observed_at").alias("last_observed"),
    )


def rows_since(history: DataFrame, mark: _dt.datetime | None) -> DataFrame:
    """Rows observed strictly after the mark; every row when there is no mark."""
    if mark is None:
        return history
    return history.where(F.col("observed_at") > ntz_literal(mark))
