"""Data profiles of the history and of the raw exports, returned as DataFrames.

Profiles that cover many columns are computed in one aggregation pass with one
struct per column, then exploded into one row per column, so the table is
scanned once however many columns are profiled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from ..functions import nan_to_null, parse_iso_day
from ..operators.quantiles import exact_quantiles, moments, value_counts

QUARTILES = [0.25, 0.5, 0.75]

# Numeric columns of the cleaned history that numeric profiles describe.
HISTORY_NUMERIC_COLUMNS = [
    "avg_temp", "min_temp", "max_temp", "humidity", "precipitation", "wind_speed", "visibility",
    "year", "month", "day", "score",
]
HISTORY_TEXT_COLUMNS = ["city", "conditions", "season"]
EXPORT_MASK_COLUMNS = [
    "name", "datetime", "temp", "tempmin", "tempmax", "humidity", "precip", "windspeed", "visibility", "conditions",
]


def _explode_structs(frame: DataFrame, structs: list[Column]) -> DataFrame:
    return frame.select(F.explode(F.array(*structs)).alias("_r")).select("_r.*")


def dataset_overview(history: DataFrame, city_col: str = "city") -> DataFrame:
    """One row per column in schema order: position, column_name, data_type, n_rows, n_columns, n_cities."""
    fields = history.schema.fields
    totals = history.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct(F.col(city_col)).alias("n_cities"),
    )
    rows = [
        F.struct(
            F.lit(i).cast("int").alias("position"),
            F.lit(f.name).alias("column_name"),
            F.lit(f.dataType.simpleString()).alias("data_type"),
            F.col("n_rows"),
            F.lit(len(fields)).cast("int").alias("n_columns"),
            F.col("n_cities"),
        )
        for i, f in enumerate(fields, start=1)
    ]
    return totals.select(F.explode(F.array(*rows)).alias("_r")).select("_r.*")


def null_counts(df: DataFrame) -> DataFrame:
    """Missing values per column: column_name, n_null (NaN counts as missing)."""
    def missing(c: str) -> Column:
        col = F.col(c)
        if isinstance(df.schema[c].dataType, NumericType):
            return col.isNull() | F.isnan(col)
        return col.isNull()

    counts = df.agg(*[F.count_if(missing(c)).alias(c) for c in df.columns])
    return _explode_structs(counts, [F.struct(F.lit(c).alias("column_name"), F.col(c).alias("n_null")) for c in df.columns])


def describe_numeric(df: DataFrame, columns: list[str] = HISTORY_NUMERIC_COLUMNS) -> DataFrame:
    """Count, mean, sample deviation, min, quartiles and max of each numeric column, over non-null values.

    Quartiles are exact and linearly interpolated at position (n-1)p. All
    statistics come from one stored count of distinct values per column.
    """
    values = F.array(*[F.struct(F.lit(c).alias("column_name"), nan_to_null(F.col(c).cast("double")).alias("v")) for c in columns])
    counts = value_counts(df.select(F.inline(values)), ["column_name"], F.col("v"))
    stats = moments(counts, ["column_name"]).join(exact_quantiles(counts, ["column_name"], QUARTILES), "column_name")
    every = df.sparkSession.createDataFrame([(c,) for c in columns], "column_name string")
    return _with_quartiles(every.join(stats, "column_name", "left").withColumnRenamed("quantiles", "q"))


def _with_quartiles(stats: DataFrame) -> DataFrame:
    return stats.select(
        "column_name", F.coalesce("n", F.lit(0)).alias("n"), "mean", "stddev", "min",
        F.get("q", F.lit(0)).alias("q1"), F.get("q", F.lit(1)).alias("median"), F.get("q", F.lit(2)).alias("q3"), "max",
    )


def sketch_numeric(df: DataFrame, columns: list[str] = HISTORY_NUMERIC_COLUMNS, accuracy: int = 10000) -> DataFrame:
    """``describe_numeric`` in one pass: quartiles are values whose rank is within 1/accuracy of the exact one."""
    aggs = []
    for c in columns:
        v = nan_to_null(F.col(c).cast("double"))
        aggs.append(
            F.struct(
                F.lit(c).alias("column_name"),
                F.count(v).alias("n"),
                F.avg(v).alias("mean"),
                F.stddev_samp(v).alias("stddev"),
                F.min(v).alias("min"),
                F.percentile_approx(v, QUARTILES, accuracy).cast("array<double>").alias("q"),
                F.max(v).alias("max"),
            ).alias(c)
        )
    rows = _explode_structs(df.agg(*aggs), [F.col(c) for c in columns])
    return _with_quartiles(rows.withColumn("stddev", F.when(F.col("n") >= 2, F.col("stddev"))))


def describe_text(df: DataFrame, columns: list[str] = HISTORY_TEXT_COLUMNS) -> DataFrame:
    """Per text column: n (non-null), n_distinct, top (most frequent, ties to the smallest text), freq."""
    long = df.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("v")) for c in columns])).alias("_r")
    ).select("_r.*").where(F.col("v").isNotNull())
    counted = long.groupBy("column_name", "v").agg(F.count(F.lit(1)).alias("freq"))
    best = F.min(F.struct((-F.col("freq")).alias("neg"), F.col("v").alias("v")))
    out = counted.groupBy("column_name").agg(
        F.sum("freq").alias("n"),
        F.count(F.lit(1)).alias("n_distinct"),
        best.alias("best"),
    )
    return out.select(
        "column_name", "n", "n_distinct", F.col("best.v").alias("top"), (-F.col("best.neg")).alias("freq")
    )


def value_ranges(history: DataFrame) -> DataFrame:
    """One row: min/max mean temperature, max rain, min/max score (nulls ignored)."""
    return history.agg(
        F.min("avg_temp").alias("min_temp"),
        F.max("avg_temp").alias("max_temp"),
        F.max("precipitation").alias("max_precipitation"),
        F.min("score").alias("min_score"),
        F.max("score").alias("max_score"),
    )


def precipitation_summary(df: DataFrame, column: str = "precipitation") -> DataFrame:
    """One row describing a measure: n, mean, stddev (null if n < 2), min, exact q1/median/q3, max."""
    return describe_numeric(df, [column]).drop("column_name")


def rows_per_city(exports: DataFrame, name_col: str = "name") -> DataFrame:
    """Lines per city name (exact text), largest first, then by name; null names excluded."""
    counted = exports.where(F.col(name_col).isNotNull()).groupBy(name_col).agg(F.count(F.lit(1)).alias("n_rows"))
    return counted.orderBy(F.col("n_rows").desc(), F.col(name_col).asc())


def condition_shares(exports: DataFrame, column: str = "conditions") -> DataFrame:
    """Count and percentage of each full condition text; nulls excluded, percentages sum to 100.

    The total is one scalar aggregate, so the per-value table is never
    gathered into one task to compute it.
    """
    present = exports.where(F.col(column).isNotNull())
    total = present.count()
    counted = present.groupBy(column).agg(F.count(F.lit(1)).alias("n_rows"))
    return counted.select(
        F.col(column).alias("conditions"),
        "n_rows",
        (F.lit(100.0) * F.col("n_rows") / F.lit(total).cast("double")).alias("pct"),
    )


def null_mask(exports: DataFrame, key: str = "seq", columns: list[str] = EXPORT_MASK_COLUMNS) -> DataFrame:
    """One row per line: the key and, per column, whether the value is missing (null or NaN)."""
    def missing(c: str) -> Column:
        col = F.col(c)
        if isinstance(exports.schema[c].dataType, NumericType):
            return col.isNull() | F.isnan(col)
        return col.isNull()

    return exports.select(key, *[missing(c).alias(c) for c in columns])


def preview(df: DataFrame, order: list[str], n: int = 5) -> DataFrame:
    """The first ``n`` rows in ``order`` (a top-n, computed without a full sort)."""
    return df.orderBy(*order).limit(n)


def temperature_series(exports: DataFrame) -> DataFrame:
    """Each city's dated mean temperatures: name, day, temp, seq; lines with a valid date, repeats kept."""
    day = parse_iso_day(F.col("datetime"))
    series = exports.select(
        "name", day.alias("day"), nan_to_null(F.col("temp")).alias("temp"), "seq"
    ).where(F.col("day").isNotNull())
    return series.orderBy("name", "day", "seq")
