"""Labels for reports: percent text, month abbreviations and day text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# French month abbreviations used on report axes, January to December.
MONTH_ABBREVIATIONS = ["Jan", "Fév", "Mar", "Avr", "Mai", "Juin", "Juil", "Août", "Sep", "Oct", "Nov", "Déc"]


def percent_text(share: Column, decimals: int = 1) -> Column:
    """A 0..100 percentage as text with a fixed number of decimals and a percent sign."""
    pattern = "0" if decimals == 0 else "0." + "0" * decimals
    return F.concat(F.call_function("format_number", share, F.lit(pattern)), F.lit("%"))


def month_label(month: Column) -> Column:
    """Abbreviated month name of a month number 1..12; null outside that range."""
    return F.get(F.array(*[F.lit(m) for m in MONTH_ABBREVIATIONS]), month - 1)


def day_text(ts: Column) -> Column:
    """``yyyy-MM-dd`` text of a date or timestamp."""
    return F.date_format(ts, "yyyy-MM-dd")
