"""Date and time helpers. All timestamps are wall-clock ``TIMESTAMP_NTZ``.

Parsing never raises under ANSI mode: text that is not a valid calendar value
becomes null (``try_cast``), and accepted text is pinned to ISO layouts by a
pattern check first, so nothing is guessed from the data.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..rules import DEFAULT_RULES, ComfortRules

# yyyy-MM-dd, optionally followed by 'T' or a blank and a clock time that is ignored.
ISO_DAY_PATTERN = r"^([0-9]{4}-[0-9]{2}-[0-9]{2})([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?)?$"
# yyyy-MM-dd HH:mm:ss exactly.
ISO_SECONDS_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"

_EPOCH = _dt.datetime(1970, 1, 1)


def ntz_literal(value: _dt.datetime | str) -> Column:
    """A ``TIMESTAMP_NTZ`` literal from a datetime or ISO text."""
    if isinstance(value, _dt.datetime):
        value = value.strftime("%Y-%m-%d %H:%M:%S")
    return F.lit(value).try_cast("timestamp_ntz")


def parse_iso_day(text: Column) -> Column:
    """The calendar date of ISO day text, or null for anything else (``2023-02-30``, ``n/a``, empty)."""
    day = F.regexp_extract(text, ISO_DAY_PATTERN, 1)
    return F.when(text.rlike(ISO_DAY_PATTERN), day.try_cast("date"))


def at_noon(day: Column) -> Column:
    """A date at 12:00:00, as a zone-free timestamp."""
    return day.cast("timestamp_ntz") + F.expr("INTERVAL 12 HOURS")


def parse_timestamp(text: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` text as ``TIMESTAMP_NTZ``; bad or impossible values become null."""
    return F.when(text.rlike(ISO_SECONDS_PATTERN), text.try_cast("timestamp_ntz"))


def epoch_seconds_to_wall_clock(seconds: Column) -> Column:
    """Seconds since 1970-01-01 as a wall-clock timestamp, with no time zone shift."""
    return F.timestamp_add("SECOND", seconds, ntz_literal(_EPOCH))


def calendar_parts(ts: Column) -> dict[str, Column]:
    """Year, month and day of month of a timestamp, as ints."""
    return {
        "year": F.year(ts).cast("int"),
        "month": F.month(ts).cast("int"),
        "day": F.dayofmonth(ts).cast("int"),
    }


def season(month: Column, rules: ComfortRules = DEFAULT_RULES) -> Column:
    """Season label of a calendar month: Dec-Feb winter, Mar-May spring, Jun-Aug summer, else autumn."""
    return (
        F.when(month.isin(12, 1, 2), F.lit(rules.season_winter))
        .when(month.isin(3, 4, 5), F.lit(rules.season_spring))
        .when(month.isin(6, 7, 8), F.lit(rules.season_summer))
        .otherwise(F.lit(rules.season_autumn))
    )


def season_rank(season_col: Column, rules: ComfortRules = DEFAULT_RULES) -> Column:
    """Report order of a season label, winter first (1..4)."""
    expr = None
    for rank, label in enumerate(rules.season_order(), start=1):
        expr = (F.when if expr is None else expr.when)(season_col == F.lit(label), F.lit(rank))
    return expr.cast("int")
