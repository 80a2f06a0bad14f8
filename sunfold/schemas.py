"""Declared schemas of every table the library reads or writes.

Types are pinned here rather than inferred: timestamps have no time zone
(``TIMESTAMP_NTZ``), measures are doubles, humidity and calendar parts are
ints, surrogate keys are longs.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _struct(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


# Columns of a history export that the normalization reads.
HISTORY_EXPORT_COLUMNS = [
    "name", "datetime", "temp", "tempmin", "tempmax", "humidity",
    "precip", "windspeed", "visibility", "conditions",
]

# Columns of a landed observation file that cleaning cannot do without.
LANDED_REQUIRED_COLUMNS = ["city", "observed_at", "avg_temp", "precipitation", "wind_speed"]

# Columns of a stored forecast response that extraction reads.
FORECAST_REQUIRED_COLUMNS = ["city", "run_date", "body"]

# The 12-column raw observation layout shared by every feed.
RAW_OBSERVATION = _struct(
    ("city", StringType()),
    ("extracted_at", TimestampNTZType()),
    ("observed_at", TimestampNTZType()),
    ("avg_temp", DoubleType()),
    ("min_temp", DoubleType()),
    ("max_temp", DoubleType()),
    ("humidity", IntegerType()),
    ("precipitation", DoubleType()),
    ("wind_speed", DoubleType()),
    ("visibility", DoubleType()),
    ("conditions", StringType()),
    ("n_slots", IntegerType()),
)
RAW_COLUMNS = RAW_OBSERVATION.fieldNames()

# Cleaned observations and the merged history: raw layout without the slot
# count, plus calendar parts, season, four comfort flags, score and recommendation.
CLEANED = _struct(
    *[(f.name, f.dataType) for f in RAW_OBSERVATION.fields if f.name != "n_slots"],
    ("year", IntegerType()),
    ("month", IntegerType()),
    ("day", IntegerType()),
    ("season", StringType()),
    ("ideal_temp", BooleanType()),
    ("low_wind", BooleanType()),
    ("low_rain", BooleanType()),
    ("good_visibility", BooleanType()),
    ("score", IntegerType()),
    ("recommended", BooleanType()),
)
CLEANED_COLUMNS = CLEANED.fieldNames()
HISTORY = CLEANED
HISTORY_COLUMNS = CLEANED_COLUMNS

# Columns of history rows that lists of single city-days show.
HISTORY_VIEW_COLUMNS = [
    "city", "observed_at", "avg_temp", "precipitation", "wind_speed", "visibility", "conditions", "score", "recommended",
]

MEASURE_COLUMNS = ["avg_temp", "min_temp", "max_temp", "precipitation", "wind_speed", "visibility"]
FLAG_COLUMNS = ["ideal_temp", "low_wind", "low_rain", "good_visibility"]

DIM_CITY = _struct(("city_id", LongType()), ("city_name", StringType()))
DIM_CONDITIONS = _struct(("condition_id", LongType()), ("condition_name", StringType()))
DIM_DATE = _struct(
    ("date_id", LongType()),
    ("full_date", TimestampNTZType()),
    ("year", IntegerType()),
    ("month", IntegerType()),
    ("day", IntegerType()),
    ("season", StringType()),
)

# Fact columns in stored order; the table is partitioned by (year, month) of
# the observation, which are kept as the last two columns.
FACT_COLUMNS = [
    "city_id", "date_id", "condition_id",
    "avg_temp", "min_temp", "max_temp", "humidity", "precipitation", "wind_speed", "visibility",
    "ideal_temp", "low_wind", "low_rain", "good_visibility", "score", "recommended",
]
FACT_WEATHER = _struct(
    ("city_id", LongType()),
    ("date_id", LongType()),
    ("condition_id", LongType()),
    ("avg_temp", DoubleType()),
    ("min_temp", DoubleType()),
    ("max_temp", DoubleType()),
    ("humidity", IntegerType()),
    ("precipitation", DoubleType()),
    ("wind_speed", DoubleType()),
    ("visibility", DoubleType()),
    ("ideal_temp", BooleanType()),
    ("low_wind", BooleanType()),
    ("low_rain", BooleanType()),
    ("good_visibility", BooleanType()),
    ("score", IntegerType()),
    ("recommended", BooleanType()),
    ("year", IntegerType()),
    ("month", IntegerType()),
)

# One-row load state: the high-water mark and the schema version.
STAR_STATE = _struct(
    ("schema_version", StringType()),
    ("last_processed", TimestampNTZType()),
)
SCHEMA_VERSION = "1.1"

# JSON layout of a stored forecast response body (only the slot list is read).
FORECAST_BODY = _struct(
    (
        "list",
        ArrayType(
            _struct(
                ("dt", LongType()),
                ("main", _struct(("temp", DoubleType()), ("humidity", DoubleType()), ("pressure", DoubleType()))),
                ("weather", ArrayType(_struct(("description", StringType())))),
                ("wind", _struct(("speed", DoubleType()), ("deg", DoubleType()))),
                ("visibility", DoubleType()),
                ("rain", _struct(("3h", DoubleType()))),
            )
        ),
    ),
)

# JSON layout of a stored geocoding response body: candidates, best first.
GEOCODE_BODY = ArrayType(
    _struct(
        ("name", StringType()),
        ("lat", DoubleType()),
        ("lon", DoubleType()),
        ("country", StringType()),
        ("state", StringType()),
    )
)

FORECAST_SLOT = _struct(
    ("response_id", LongType()),
    ("city", StringType()),
    ("run_date", DateType()),
    ("pos", IntegerType()),
    ("slot_time", TimestampNTZType()),
    ("temp", DoubleType()),
    ("humidity", DoubleType()),
    ("wind", DoubleType()),
    ("rain", DoubleType()),
    ("visibility_km", DoubleType()),
    ("description", StringType()),
)
