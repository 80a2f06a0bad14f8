"""Apply newly landed files, including late corrections dated before the load mark.

A landed batch is cleaned (latest landing of each path, accepted files only),
upserted into the history, and the fact months it touches are rewritten from
the history. The mark never moves back, so corrections dated before it reach
the facts without a rebuild, and a corrected city-day keeps exactly one fact.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from ..plans.history import cleaned_landings
from ..plans.star import StarLoad, refresh_star_months
from ..rules import DEFAULT_RULES, ComfortRules
from ..sources.landings import LANDED_ORDER, landed_file_rejects
from ..sources.sinks import write_table
from .history import HistoryReport, merge_batch, read_history


@dataclass
class LandedBatchReport:
    history: HistoryReport
    months: list[tuple[int, int]]
    star: StarLoad


def apply_landed_files(spark: SparkSession, landings: DataFrame, root: str, rules: ComfortRules = DEFAULT_RULES,
                       rejects_path: str | None = None) -> LandedBatchReport:
    """Upsert a batch of landed files into the history and star stored under ``root``."""
    if rejects_path:
        write_table(landed_file_rejects(landings), rejects_path)
    cleaned = cleaned_landings(landings, None, rules)
    history_report, months = merge_batch(spark, cleaned, root, LANDED_ORDER)
    star = refresh_star_months(spark, read_history(spark, root), root, months, rules)
    return LandedBatchReport(history_report, months, star)
