"""The cleaning rule: drop undated rows, add calendar parts, season, flags, score and recommendation.

Every job that speaks of "cleaned" rows means this chain. A missing (null or
NaN) measure makes its flag false, so flags and score are never null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import calendar_parts, nan_to_null, season
from ..rules import DEFAULT_RULES, ComfortRules
from ..schemas import CLEANED_COLUMNS, LANDED_REQUIRED_COLUMNS, MEASURE_COLUMNS
from .normalize import require_columns


def drop_undated(df: DataFrame) -> DataFrame:
    """Rows whose observation time is null (missing or unparseable) are dropped; no other filter."""
    return df.where(F.col("observed_at").isNotNull())


def _false_if_missing(condition: Column) -> Column:
    return F.coalesce(condition, F.lit(False))


def comfort_flags(rules: ComfortRules = DEFAULT_RULES) -> dict[str, Column]:
    """The four comfort flags over the measure columns; never null."""
    return {
        "ideal_temp": _false_if_missing(F.col("avg_temp").between(rules.ideal_temp_min, rules.ideal_temp_max)),
        "low_wind": _false_if_missing(F.col("wind_speed") < rules.wind_below),
        "low_rain": _false_if_missing(F.col("precipitation") < rules.rain_below),
        "good_visibility": _false_if_missing(F.col("visibility") > rules.visibility_above),
    }


def at_thresholds(rules: ComfortRules = DEFAULT_RULES, tolerance: float = 1e-9) -> dict[str, Column]:
    """The measure columns, with a computed value that misses a comfort threshold only by rounding set to it."""
    thresholds = {
        "avg_temp": [rules.ideal_temp_min, rules.ideal_temp_max],
        "wind_speed": [rules.wind_below],
        "precipitation": [rules.rain_below],
        "visibility": [rules.visibility_above],
    }

    def snapped(measure: str) -> Column:
        value = F.col(measure)
        return F.coalesce(*(F.when(F.abs(value - t) <= tolerance, F.lit(t)) for t in thresholds[measure]), value)

    return {measure: snapped(measure) for measure in thresholds}


def comfort_score(rules: ComfortRules = DEFAULT_RULES) -> Column:
    """Weighted sum of the flags: 0..100 with the default weights."""
    return (
        F.col("ideal_temp").cast("int") * rules.weight_temp
        + F.col("low_rain").cast("int") * rules.weight_rain
        + F.col("low_wind").cast("int") * rules.weight_wind
        + F.col("good_visibility").cast("int") * rules.weight_visibility
    ).cast("int")


def recommended() -> Column:
    """A day is recommended when all four flags hold."""
    return F.col("ideal_temp") & F.col("low_wind") & F.col("low_rain") & F.col("good_visibility")


def clean_observations(raw: DataFrame, rules: ComfortRules = DEFAULT_RULES, keep: list[str] | None = None) -> DataFrame:
    """Clean raw observations into the 21 cleaned columns.

    ``keep`` names extra columns to carry in front (for example ``seq`` or
    delivery order columns used later to pick a winner); ``seq`` is carried
    automatically when present.
    """
    require_columns(raw, LANDED_REQUIRED_COLUMNS, "raw observations")
    extra = list(keep or [])
    if "seq" in raw.columns and "seq" not in extra:
        extra = ["seq", *extra]
    staged = drop_undated(raw)
    optional = {"extracted_at": "timestamp_ntz", "min_temp": "double", "max_temp": "double",
                "humidity": "int", "visibility": "double", "conditions": "string"}
    base = {c: (F.col(c) if c in raw.columns else F.lit(None).cast(t)) for c, t in optional.items()}
    base["city"] = F.col("city")
    base["observed_at"] = F.col("observed_at")
    for m in MEASURE_COLUMNS:
        base[m] = nan_to_null(base.get(m, F.col(m)).cast("double"))
    staged = staged.select(*extra, *[base[c].alias(c) for c in CLEANED_COLUMNS[:11]])
    parts = calendar_parts(F.col("observed_at"))
    staged = staged.select(
        "*",
        *[parts[k].alias(k) for k in ("year", "month", "day")],
        season(F.month("observed_at"), rules).alias("season"),
        *[v.alias(k) for k, v in comfort_flags(rules).items()],
    )
    staged = staged.withColumn("score", comfort_score(rules)).withColumn("recommended", recommended())
    return staged.select(*extra, *CLEANED_COLUMNS)
