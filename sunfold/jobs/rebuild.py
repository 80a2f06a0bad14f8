"""Rebuild: recompute the history and the star from all inputs into a new location.

Nothing is read from an earlier location: the dimensions start empty, so ids
are 1.. in ascending order of city, condition (null last) and observation
time, and there is no mark. The old location is left untouched.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from ..plans.history import cleaned_landings
from ..plans.star import StarLoad, load_star
from ..rules import DEFAULT_RULES, ComfortRules
from .history import HistoryReport, bootstrap, read_history, run_backfill


@dataclass
class RebuildReport:
    history: HistoryReport
    star: StarLoad


def rebuild(spark: SparkSession, exports: DataFrame | None, landings: DataFrame | None, new_root: str,
            extracted_at: _dt.datetime, rules: ComfortRules = DEFAULT_RULES) -> RebuildReport:
    """Backfill, bootstrap and a full star load into ``new_root``."""
    backfill = run_backfill(spark, exports, new_root, extracted_at, rules) if exports is not None else None
    landed = cleaned_landings(landings, None, rules) if landings is not None else None
    history_report = bootstrap(spark, backfill, landed, new_root)
    star = load_star(spark, read_history(spark, new_root), new_root, rules=rules)
    return RebuildReport(history_report, star)
