"""Column -> Column helpers. All are built-in Spark expressions (no Python UDFs)."""

from .dates import (
    at_noon,
    calendar_parts,
    epoch_seconds_to_wall_clock,
    ntz_literal,
    parse_iso_day,
    parse_timestamp,
    season,
    season_rank,
)
from .labels import day_text, month_label, percent_text
from .measures import nan_to_null, primary_condition, round_half_even, round_tenth

__all__ = [
    "at_noon",
    "calendar_parts",
    "day_text",
    "epoch_seconds_to_wall_clock",
    "month_label",
    "nan_to_null",
    "ntz_literal",
    "parse_iso_day",
    "parse_timestamp",
    "percent_text",
    "primary_condition",
    "round_half_even",
    "round_tenth",
    "season",
    "season_rank",
]
