"""Reports over the cleaned history: when to visit, seasons, correlations, conditions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import month_label, percent_text, season_rank
from ..operators.quantiles import exact_quantiles, value_counts
from ..rules import DEFAULT_RULES, ComfortRules
from .cities import normalized_name

CORRELATION_COLUMNS = ["avg_temp", "precipitation", "wind_speed", "score"]


def best_time_to_visit(history: DataFrame) -> DataFrame:
    """Share of recommended days per city and calendar month, pooled over years.

    Columns: city, month, n_days, n_recommended, share (0..1). Only (city,
    month) cells with data appear; a city with no recommended day still
    appears, with share 0.
    """
    cells = history.groupBy("city", "month").agg(
        F.count(F.lit(1)).alias("n_days"),
        F.count_if(F.col("recommended")).alias("n_recommended"),
    )
    return cells.withColumn("share", F.col("n_recommended") / F.col("n_days"))


def best_time_labels(shares: DataFrame) -> DataFrame:
    """Chart labels for the shares: month abbreviation and percent text at one decimal."""
    return shares.select(
        "city", "month", month_label(F.col("month")).alias("month_label"), "n_days",
        percent_text(F.col("share") * 100, 1).alias("share_text"),
    )


def best_time_matrix(history: DataFrame) -> DataFrame:
    """The same shares as a city x month matrix (columns ``1``..``12``); a cell with no data is null."""
    return (
        history.groupBy("city")
        .pivot("month", list(range(1, 13)))
        .agg(F.avg(F.col("recommended").cast("double")))
    )


def best_month_per_city(shares: DataFrame) -> DataFrame:
    """Per city, the month with the largest share of recommended days (ties to the smaller month).

    Columns: city, best_month, share, n_days.
    """
    best = F.max(F.struct(F.col("share"), (-F.col("month")).alias("neg_month"), F.col("n_days")))
    out = shares.groupBy("city").agg(best.alias("b"))
    return out.select(
        "city",
        (-F.col("b.neg_month")).cast("int").alias("best_month"),
        F.col("b.share").alias("share"),
        F.col("b.n_days").alias("n_days"),
    )


def recommended_days(history: DataFrame) -> DataFrame:
    """Recommended days per city, ascending (then by city); cities with none are absent."""
    counted = history.where(F.col("recommended")).groupBy("city").agg(F.count(F.lit(1)).alias("n_days"))
    return counted.orderBy("n_days", "city")


def monthly_precipitation(history: DataFrame) -> DataFrame:
    """Mean daily rain per calendar month, pooling cities and years."""
    return history.groupBy("month").agg(F.avg("precipitation").alias("mean_precipitation"))


def monthly_climate(history: DataFrame) -> DataFrame:
    """Mean temperature and mean rain per calendar month, in one pass."""
    return history.groupBy("month").agg(
        F.avg("avg_temp").alias("mean_temp"), F.avg("precipitation").alias("mean_precipitation")
    )


def correlation_matrix(history: DataFrame, columns: list[str] = CORRELATION_COLUMNS) -> DataFrame:
    """Pearson correlation of every ordered pair of ``columns`` (pairwise deletion of nulls).

    One aggregation computes the co-moments of all unordered pairs. A pair with fewer
    than two complete rows or a constant side has a null correlation.
    """
    cells = []
    for i, x in enumerate(columns):
        for y in columns[i:]:
            xv, yv = F.col(x).cast("double"), F.col(y).cast("double")
            cells.append(
                F.struct(
                    F.regr_count(yv, xv).alias("n"),
                    F.regr_sxy(yv, xv).alias("sxy"),
                    F.regr_sxx(yv, xv).alias("sxx"),
                    F.regr_syy(yv, xv).alias("syy"),
                ).alias(f"{x}__{y}")
            )
    moments = history.agg(*cells)

    def cell(x: str, y: str) -> Column:
        first, second = sorted((x, y), key=columns.index)
        return F.struct(F.lit(x).alias("var_x"), F.lit(y).alias("var_y"), F.col(f"{first}__{second}.*"))

    rows = moments.select(F.explode(F.array(*[cell(x, y) for x in columns for y in columns])).alias("c"))
    defined = (F.col("c.n") >= 2) & (F.col("c.sxx") > 0) & (F.col("c.syy") > 0)
    corr = F.when(defined, F.try_divide(F.col("c.sxy"), F.sqrt(F.col("c.sxx") * F.col("c.syy"))))
    return rows.select(F.col("c.var_x").alias("var_x"), F.col("c.var_y").alias("var_y"), corr.alias("corr"))


def season_box_stats(history: DataFrame, rules: ComfortRules = DEFAULT_RULES) -> DataFrame:
    """Box-plot statistics of mean temperature per season, winter first.

    Quartiles are exact (interpolated at (n-1)p); whiskers are the furthest
    values within 1.5 IQR of the box; outliers lie beyond the fences. All of it
    is taken from one stored count of distinct temperatures per season.
    """
    counts = value_counts(history, ["season"], F.col("avg_temp"))
    quartiles = exact_quantiles(counts, ["season"], [0.25, 0.5, 0.75])
    fences = quartiles.select(
        "season",
        F.get("quantiles", F.lit(0)).alias("q1"),
        F.get("quantiles", F.lit(1)).alias("median"),
        F.get("quantiles", F.lit(2)).alias("q3"),
    ).withColumn("iqr", F.col("q3") - F.col("q1"))
    fences = fences.withColumn("lo", F.col("q1") - 1.5 * F.col("iqr")).withColumn("hi", F.col("q3") + 1.5 * F.col("iqr"))
    v = F.col("value")
    out = counts.join(fences, "season").groupBy("season", "q1", "median", "q3").agg(
        F.min(F.when(v >= F.col("lo"), v)).alias("whisker_low"),
        F.max(F.when(v <= F.col("hi"), v)).alias("whisker_high"),
        F.coalesce(F.sum(F.when((v < F.col("lo")) | (v > F.col("hi")), F.col("n"))), F.lit(0)).alias("n_outliers"),
    )
    return out.select(
        "season", season_rank(F.col("season"), rules).alias("season_order"),
        "q1", "median", "q3", "whisker_low", "whisker_high", "n_outliers",
    ).orderBy("season_order")


def temperature_anomalies(history: DataFrame) -> DataFrame:
    """City-days whose mean temperature lies beyond the fences of their city and calendar month, years pooled.

    The fences are 1.5 IQR from the exact quartiles, which count the anomalies
    too. A city has one row per observation time, so its months are small however
    much data was delivered for it, and one pass over them is enough.
    """
    group = Window.partitionBy("city", "month")
    dated = history.where(F.col("avg_temp").isNotNull()).select("city", "month", "observed_at", "avg_temp")
    quartiles = dated.withColumn("q", F.percentile("avg_temp", F.lit([0.25, 0.75])).over(group))
    low, high = F.get("q", F.lit(0)), F.get("q", F.lit(1))
    fenced = quartiles.select(
        "city", "observed_at", "avg_temp",
        (low - 1.5 * (high - low)).alias("low_fence"), (high + 1.5 * (high - low)).alias("high_fence"),
    )
    return fenced.where((F.col("avg_temp") < F.col("low_fence")) | (F.col("avg_temp") > F.col("high_fence")))


def comfort_streaks(history: DataFrame) -> DataFrame:
    """The longest run of consecutive recommended days per city and season, the earliest if several are as long.

    A day counts when all rows of its date are recommended. A date that does not
    count or has no row ends a run, and so does the season's end; a winter run goes
    on over New Year. A city and season without such a day has length 0.
    """
    days = history.groupBy("city", "season", F.to_date("observed_at").alias("day")).agg(F.bool_and("recommended").alias("good"))
    # within consecutive days, a day and its place among the good days grow alike
    place = F.row_number().over(Window.partitionBy("city", "season", "good").orderBy("day"))
    runs = days.withColumn("start", F.date_sub("day", place)).groupBy("city", "season", "good", "start").agg(
        F.count(F.lit(1)).alias("n"), F.min("day").alias("first"), F.max("day").alias("last")
    )
    longest = F.min(F.when(F.col("good"), F.struct((-F.col("n")).alias("shorter"), "first", "last"))).alias("run")
    return runs.groupBy("city", "season").agg(longest).select(
        "city", "season", F.coalesce(-F.col("run.shorter"), F.lit(0)).cast("long").alias("longest_days"),
        F.col("run.first").alias("first_day"), F.col("run.last").alias("last_day"),
    )


def top_conditions(history: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` most frequent conditions (ties by text); pct is the share among those ``k``.

    Only the ``k`` winners are ranked, so the final window covers at most ``k`` rows.
    """
    counted = history.where(F.col("conditions").isNotNull()).groupBy("conditions").agg(
        F.count(F.lit(1)).alias("n_rows")
    )
    top = counted.orderBy(F.col("n_rows").desc(), F.col("conditions").asc()).limit(k)
    ranked = Window.orderBy(F.col("n_rows").desc(), F.col("conditions").asc())
    return top.select(
        F.row_number().over(ranked).cast("int").alias("rank"),
        "conditions",
        "n_rows",
        (F.lit(100.0) * F.col("n_rows") / F.sum("n_rows").over(Window.partitionBy())).alias("pct"),
    ).orderBy("rank")


def wind_visibility_points(history: DataFrame) -> DataFrame:
    """One (wind, visibility, season) point per row having both measures."""
    return history.where(F.col("wind_speed").isNotNull() & F.col("visibility").isNotNull()).select(
        "city", "observed_at", "wind_speed", "visibility", "season"
    )


def registry_coverage(registry: DataFrame, history: DataFrame, coordinates: DataFrame) -> DataFrame:
    """Per configured city: history days under its exact name and under spelling variants, its span,
    and whether the stored geocoding resolves the exact name.

    Variants (other case, surrounding blanks) are counted apart so that a feed writing a city
    differently shows up instead of silently splitting its history. Every history and geocoding
    table is reduced to one row per city text before the (exact and normalized) joins.
    """
    per_name = history.groupBy("city").agg(
        F.count(F.lit(1)).alias("n_days"),
        F.min("observed_at").alias("first_observed"),
        F.max("observed_at").alias("last_observed"),
    )
    exact = per_name.select(F.col("city").alias("city_name"), "n_days", "first_observed", "last_observed")
    variants = (
        per_name.select(normalized_name(F.col("city")).alias("norm"), F.col("city"), "n_days")
        .groupBy("norm")
        .agg(F.sum("n_days").alias("n_days_any_spelling"), F.count(F.lit(1)).alias("n_spellings"))
    )
    located = coordinates.select(F.col("city").alias("city_name"), F.lit(True).alias("has_coordinates"))
    base = registry.select("city_id", "city_name", "active", normalized_name(F.col("city_name")).alias("norm"))
    out = (
        base.join(exact, "city_name", "left")
        .join(variants, "norm", "left")
        .join(located, "city_name", "left")
    )
    return out.select(
        "city_id", "city_name", "active",
        F.coalesce("n_days", F.lit(0)).cast("long").alias("n_days"),
        (F.coalesce("n_days_any_spelling", F.lit(0)) - F.coalesce("n_days", F.lit(0))).cast("long").alias("n_days_other_spellings"),
        F.coalesce("n_spellings", F.lit(0)).cast("long").alias("n_spellings"),
        "first_observed", "last_observed",
        F.coalesce("has_coordinates", F.lit(False)).alias("has_coordinates"),
    )
