"""Questions to the stored forecasts: coming days, their accuracy, and runs to repeat."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import epoch_seconds_to_wall_clock, nan_to_null, round_tenth
from ..operators.clean import at_thresholds, clean_observations, comfort_flags, comfort_score, recommended
from ..operators.dedupe import keep_last
from ..rules import DEFAULT_RULES, ComfortRules
from ..sources.forecasts import (
    DEFAULT_VISIBILITY_M,
    RESPONSE_ORDER,
    add_up,
    classify_responses,
    extract_observations,
    usable_responses,
)
from .cities import normalized_name
from .history import cleaned_landings, merge_history

# Three-hour slots of a whole forecast day.
SLOTS_PER_DAY = 8


def day_outlook(responses: DataFrame, rules: ComfortRules = DEFAULT_RULES, rounded: bool = True) -> DataFrame:
    """Comfort per city, run date and forecast day, from the slots that the latest usable response has for that day.

    Slots are grouped by day inside their response, and rows are exploded only
    after the latest response is chosen. Slots without a time are left out.
    Measures are rounded to 0.1 unless ``rounded`` is false.
    """
    shown = round_tenth if rounded else (lambda measure: measure)
    usable = usable_responses(responses).withColumn("slots", F.filter("_body.list", lambda s: s["dt"].isNotNull()))

    def day_of(slot: Column) -> Column:
        return F.to_date(epoch_seconds_to_wall_clock(slot["dt"]))

    def summed_up(day: Column) -> Column:
        slots = F.filter("slots", lambda s: day_of(s) == day)
        n = F.size(slots)
        return F.struct(
            day.alias("forecast_day"),
            n.cast("long").alias("n_slots"),
            shown(add_up(F.transform(slots, lambda s: s["main"]["temp"])) / n).alias("avg_temp"),
            shown(add_up(F.transform(slots, lambda s: F.coalesce(s["rain"]["3h"], F.lit(0.0))))).alias("precipitation"),
            shown(add_up(F.transform(slots, lambda s: s["wind"]["speed"])) / n * rules.wind_factor).alias("wind_speed"),
            shown(
                add_up(F.transform(slots, lambda s: F.coalesce(s["visibility"], F.lit(DEFAULT_VISIBILITY_M)))) / n / 1000.0
            ).alias("visibility"),
        )

    days = F.transform(F.array_distinct(F.transform("slots", day_of)), summed_up)
    latest = keep_last(usable.select("city", "run_date", *RESPONSE_ORDER, days.alias("days")), ["city", "run_date"],
                       RESPONSE_ORDER, drop=RESPONSE_ORDER)
    outlook = latest.select("city", "run_date", F.inline("days"))
    if not rounded:
        outlook = outlook.withColumns(at_thresholds(rules))
    outlook = outlook.withColumns(comfort_flags(rules))
    return outlook.withColumn("score", comfort_score(rules)).withColumn("recommended", recommended()).select(
        "city", "run_date", "forecast_day", "n_slots", "avg_temp", "precipitation", "wind_speed", "visibility", "score", "recommended"
    )


def forecast_errors(responses: DataFrame, landings: DataFrame, rules: ComfortRules = DEFAULT_RULES) -> DataFrame:
    """Forecast minus landed observation per city-day that has both: temperature, rain and score."""
    measures = {"temp": "avg_temp", "precipitation": "precipitation", "score": "score"}

    def side(rows: DataFrame, name: str) -> DataFrame:
        return rows.select("city", "observed_at", *(nan_to_null(F.col(c)).alias(f"{name}_{short}") if short != "score"
                                                    else F.col(c).alias(f"{name}_{short}") for short, c in measures.items()))

    forecast = side(clean_observations(extract_observations(responses, rules), rules), "forecast")
    observed = side(merge_history(None, cleaned_landings(landings, None, rules)), "observed")
    both = forecast.join(observed, ["city", "observed_at"])
    columns = [
        column
        for short in measures
        for column in (F.col(f"forecast_{short}"), F.col(f"observed_{short}"),
                       (F.col(f"forecast_{short}") - F.col(f"observed_{short}")).alias(f"{short}_diff"))
    ]
    return both.select("city", "observed_at", *columns)


def runs_to_retry(responses: DataFrame, registry: DataFrame) -> DataFrame:
    """Active registered cities and run dates without a usable response, with the attempts and the last failure.

    A response counts for a city whatever the case and surrounding blanks of its
    text. The run dates, of which there is one a day, are those of the responses.
    """
    dates = [r[0] for r in responses.select("run_date").distinct().collect() if r[0] is not None]
    attempts = (
        classify_responses(responses)
        .groupBy(normalized_name(F.col("city")).alias("same_name"), "run_date")
        .agg(
            F.count(F.lit(1)).alias("n_attempts"),
            F.bool_or(F.col("reason").isNull()).alias("usable"),
            F.max(F.struct(*RESPONSE_ORDER, "reason")).alias("last"),
        )
    )
    cities = registry.where("active AND city_name IS NOT NULL").select("city_name").distinct()
    due = cities.select(
        "city_name", normalized_name(F.col("city_name")).alias("same_name"),
        F.explode(F.array(*(F.lit(d) for d in sorted(dates))).cast("array<date>")).alias("run_date"),
    )
    found = due.join(attempts, ["same_name", "run_date"], "left").where("NOT coalesce(usable, false)")
    return found.select(
        "city_name", "run_date", F.coalesce("n_attempts", F.lit(0)).alias("n_attempts"),
        F.col("last.fetched_at").alias("last_fetched_at"), F.col("last.reason").alias("last_reason"),
    )


def skill_by_lead(responses: DataFrame, landings: DataFrame, city_days: DataFrame, rules: ComfortRules = DEFAULT_RULES) -> DataFrame:
    """Temperature error per city and days ahead, beside that of the city's usual temperature in the month.

    Only forecast days with all their slots count. ``city_days`` holds the past
    days whose mean temperature is the usual one. ``n_promised`` counts forecast days that
    were recommended and ``n_kept`` those of them that were also good as observed.
    """
    forecast = day_outlook(responses, rules, rounded=False).where(F.col("n_slots") == SLOTS_PER_DAY)
    landed = merge_history(None, cleaned_landings(landings, None, rules))
    observed = landed.groupBy("city", F.to_date("observed_at").alias("forecast_day")).agg(
        F.max_by(F.struct(nan_to_null(F.col("avg_temp")).alias("temp"), "recommended"), "observed_at").alias("observed")
    )
    usual = city_days.groupBy("city", F.month("observed_at").alias("month")).agg(F.avg(nan_to_null(F.col("avg_temp"))).alias("usual"))
    pairs = (
        forecast.join(observed, ["city", "forecast_day"])
        .where(F.col("avg_temp").isNotNull() & F.col("observed.temp").isNotNull())
        .withColumn("month", F.month("forecast_day"))
        .join(usual, ["city", "month"], "left")
    )
    error = F.col("avg_temp") - F.col("observed.temp")
    return pairs.groupBy("city", F.date_diff("forecast_day", "run_date").alias("lead_days")).agg(
        F.count(F.lit(1)).alias("n_pairs"), F.avg(error).alias("mean_error"), F.avg(F.abs(error)).alias("abs_error"),
        F.avg(F.abs(F.col("usual") - F.col("observed.temp"))).alias("usual_abs_error"),
        F.count_if("recommended").alias("n_promised"),
        F.count_if(F.col("recommended") & F.col("observed.recommended")).alias("n_kept"),
    )
