"""DuckDB statements that state what the catalog's queries return.

Each constant is a complete statement over the input tables registered as
views under their own names (``history_exports``, ``raw_landings``, ...). The
test suite runs them with DuckDB and compares their rows with the Spark
queries of ``sunfold.catalog``. They are written independently of the Spark
code: window functions where Spark uses aggregates, list functions where it
uses higher-order functions, and so on.

Parameters are the catalog defaults: the backfill extraction stamp, the
two compared years and the five-column projection of history rows.
"""

from __future__ import annotations

BACKFILL_STAMP_SQL = "TIMESTAMP '2025-06-30 00:00:00'"

_ISO_DAY = r"^([0-9]{4}-[0-9]{2}-[0-9]{2})([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?)?$"
_ISO_SECONDS = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"
_LANDED_FILE = r"^raw/([0-9]{4}-[0-9]{2}-[0-9]{2})/weather_[^/]*\.csv$"

_RAW_21 = (
    "city, extracted_at, observed_at, avg_temp, min_temp, max_temp, humidity, precipitation, "
    "wind_speed, visibility, conditions, year, month, day, season, ideal_temp, low_wind, low_rain, "
    "good_visibility, score, recommended"
)


def _nan_null(c: str) -> str:
    return f"CASE WHEN NOT isnan({c}) THEN {c} END"


def _clean(source: str, extra: str) -> str:
    """The cleaning rule over a CTE with the raw layout."""
    return f"""
    SELECT {extra}, city, extracted_at, observed_at,
      {_nan_null('avg_temp')} AS avg_temp, {_nan_null('min_temp')} AS min_temp, {_nan_null('max_temp')} AS max_temp,
      humidity, {_nan_null('precipitation')} AS precipitation, {_nan_null('wind_speed')} AS wind_speed,
      {_nan_null('visibility')} AS visibility, conditions
    FROM {source} WHERE observed_at IS NOT NULL"""


def _flags(source: str, extra: str) -> str:
    return f"""
    SELECT {extra}, city, extracted_at, observed_at, avg_temp, min_temp, max_temp, humidity, precipitation,
      wind_speed, visibility, conditions,
      CAST(year(observed_at) AS INTEGER) AS year, CAST(month(observed_at) AS INTEGER) AS month,
      CAST(day(observed_at) AS INTEGER) AS day,
      CASE WHEN month(observed_at) IN (12, 1, 2) THEN 'Hiver' WHEN month(observed_at) IN (3, 4, 5) THEN 'Printemps'
           WHEN month(observed_at) IN (6, 7, 8) THEN 'Été' ELSE 'Automne' END AS season,
      coalesce(avg_temp >= 20 AND avg_temp <= 30, false) AS ideal_temp,
      coalesce(wind_speed < 20, false) AS low_wind,
      coalesce(precipitation < 5, false) AS low_rain,
      coalesce(visibility > 5, false) AS good_visibility
    FROM {source}"""


def _scored(source: str, extra: str) -> str:
    return f"""
    SELECT {extra}, city, extracted_at, observed_at, avg_temp, min_temp, max_temp, humidity, precipitation,
      wind_speed, visibility, conditions, year, month, day, season, ideal_temp, low_wind, low_rain, good_visibility,
      CAST(30 * CAST(ideal_temp AS INTEGER) + 30 * CAST(low_rain AS INTEGER) + 20 * CAST(low_wind AS INTEGER)
           + 20 * CAST(good_visibility AS INTEGER) AS INTEGER) AS score,
      ideal_temp AND low_wind AND low_rain AND good_visibility AS recommended
    FROM {source}"""


def _normalized_ctes(stamp: str = BACKFILL_STAMP_SQL) -> str:
    return f"""
  normalized AS (
    SELECT seq, name AS city, {stamp} AS extracted_at,
      CASE WHEN regexp_matches(datetime, '{_ISO_DAY}')
           THEN CAST(try_cast(substr(datetime, 1, 10) AS DATE) AS TIMESTAMP) + INTERVAL 12 HOUR END AS observed_at,
      {_nan_null('temp')} AS avg_temp, {_nan_null('tempmin')} AS min_temp, {_nan_null('tempmax')} AS max_temp,
      CAST(round_even({_nan_null('humidity')}, 0) AS INTEGER) AS humidity,
      {_nan_null('precip')} AS precipitation, {_nan_null('windspeed')} AS wind_speed,
      {_nan_null('visibility')} AS visibility,
      CASE WHEN conditions IS NULL THEN NULL WHEN strpos(conditions, ',') = 0 THEN conditions
           ELSE substr(conditions, 1, strpos(conditions, ',') - 1) END AS conditions,
      24 AS n_slots
    FROM history_exports
  )"""


def _backfill_ctes(stamp: str = BACKFILL_STAMP_SQL) -> str:
    return f"""{_normalized_ctes(stamp)},
  backfill_a AS ({_clean('normalized', 'seq')}),
  backfill_b AS ({_flags('backfill_a', 'seq')}),
  backfill AS ({_scored('backfill_b', 'seq')})"""


def _landed_ctes(day_filter: str = "") -> str:
    hdr = "string_split(header, ',')"
    fields = ["city", "extracted_at", "observed_at", "avg_temp", "min_temp", "max_temp", "humidity",
              "precipitation", "wind_speed", "visibility", "conditions"]
    aligned = ", ".join(f"CASE WHEN list_contains({hdr}, '{c}') THEN {c} END AS {c}" for c in fields)
    return f"""
  weather_files AS (
    SELECT * FROM raw_landings WHERE regexp_matches(file_path, '{_LANDED_FILE}') {day_filter}
  ),
  latest_landing AS (SELECT file_path, max(landed_at) AS landed_at FROM weather_files GROUP BY file_path),
  accepted AS (
    SELECT w.* FROM weather_files w JOIN latest_landing l ON w.file_path = l.file_path AND w.landed_at = l.landed_at
    WHERE list_has_all({hdr}, ['city', 'observed_at', 'avg_temp', 'precipitation', 'wind_speed'])
  ),
  aligned AS (SELECT landed_at, file_path, line_no, {aligned} FROM accepted),
  landed_raw AS (
    SELECT landed_at, file_path, line_no, city,
      CASE WHEN regexp_matches(extracted_at, '{_ISO_SECONDS}') THEN try_cast(extracted_at AS TIMESTAMP) END AS extracted_at,
      CASE WHEN regexp_matches(observed_at, '{_ISO_SECONDS}') THEN try_cast(observed_at AS TIMESTAMP) END AS observed_at,
      avg_temp, min_temp, max_temp, humidity, precipitation, wind_speed, visibility, conditions
    FROM aligned
  ),
  landed_a AS ({_clean('landed_raw', 'landed_at, file_path, line_no')}),
  landed_b AS ({_flags('landed_a', 'landed_at, file_path, line_no')}),
  landed AS ({_scored('landed_b', 'landed_at, file_path, line_no')})"""


def history_ctes(stamp: str = BACKFILL_STAMP_SQL) -> str:
    """``WITH`` clause ending in ``history``: the bootstrap merge of backfill and landed rows."""
    return f"""WITH {_backfill_ctes(stamp)},{_landed_ctes()},
  delivered AS (
    SELECT 0 AS src, seq, CAST(NULL AS TIMESTAMP) AS landed_at, CAST(NULL AS VARCHAR) AS file_path,
           CAST(NULL AS INTEGER) AS line_no, {_RAW_21} FROM backfill
    UNION ALL
    SELECT 1 AS src, CAST(NULL AS BIGINT) AS seq, landed_at, file_path, line_no, {_RAW_21} FROM landed
  ),
  delivery_ranked AS (
    SELECT *, row_number() OVER (PARTITION BY city, observed_at
      ORDER BY src DESC, seq DESC NULLS LAST, landed_at DESC NULLS LAST, file_path DESC NULLS LAST,
               line_no DESC NULLS LAST) AS rn
    FROM delivered
  ),
  history AS (SELECT {_RAW_21} FROM delivery_ranked WHERE rn = 1)"""


HISTORY = history_ctes()

NORMALIZE_HISTORY_EXPORTS_SQL = f"""WITH {_normalized_ctes()}
SELECT seq, city, extracted_at, observed_at, avg_temp, min_temp, max_temp, humidity, precipitation, wind_speed,
       visibility, conditions, n_slots FROM normalized"""

CLEAN_HISTORY_BACKFILL_SQL = f"""WITH {_backfill_ctes()}
SELECT seq, {_RAW_21} FROM backfill"""

DEDUPE_CITY_DAYS_SQL = f"""WITH {_backfill_ctes()},
  ranked AS (SELECT *, row_number() OVER (PARTITION BY city, observed_at ORDER BY seq DESC) AS rn FROM backfill)
SELECT seq, city, observed_at, avg_temp, precipitation, wind_speed, visibility, conditions, score, recommended
FROM ranked WHERE rn = 1"""

BOOTSTRAP_HISTORY_SQL = f"""{HISTORY}
SELECT {_RAW_21} FROM history"""

CONSOLIDATE_HISTORY_EXPORTS_SQL = """SELECT seq, export_file, name, datetime, temp, tempmin, tempmax, humidity, precip,
       windspeed, visibility, conditions FROM history_exports"""

HISTORY_TIME_SPAN_SQL = f"""{HISTORY}
SELECT count(*) AS n_rows, min(observed_at) AS first_observed, max(observed_at) AS last_observed FROM history"""

BEST_TIME_TO_VISIT_SQL = f"""{HISTORY}
SELECT city, month, count(*) AS n_days, count(*) FILTER (WHERE recommended) AS n_recommended,
       (count(*) FILTER (WHERE recommended))::DOUBLE / count(*) AS share
FROM history GROUP BY city, month"""

BEST_MONTH_PER_CITY_SQL = f"""{HISTORY},
  cells AS (
    SELECT city, month, count(*) AS n_days,
           (count(*) FILTER (WHERE recommended))::DOUBLE / count(*) AS share
    FROM history GROUP BY city, month
  ),
  ranked AS (SELECT *, row_number() OVER (PARTITION BY city ORDER BY share DESC, month ASC) AS rn FROM cells)
SELECT city, month AS best_month, share, n_days FROM ranked WHERE rn = 1"""

RECOMMENDED_DAYS_PER_CITY_SQL = f"""{HISTORY}
SELECT city, count(*) AS n_days FROM history WHERE recommended GROUP BY city ORDER BY n_days, city"""

MONTHLY_PRECIPITATION_SQL = f"""{HISTORY}
SELECT month, avg(precipitation) AS mean_precipitation FROM history GROUP BY month"""

MONTHLY_CLIMATE_SQL = f"""{HISTORY}
SELECT month, avg(avg_temp) AS mean_temp, avg(precipitation) AS mean_precipitation FROM history GROUP BY month"""

VALUE_RANGES_SQL = f"""{HISTORY}
SELECT min(avg_temp) AS min_temp, max(avg_temp) AS max_temp, max(precipitation) AS max_precipitation,
       min(score) AS min_score, max(score) AS max_score FROM history"""

WIND_VISIBILITY_POINTS_SQL = f"""{HISTORY}
SELECT city, observed_at, wind_speed, visibility, season FROM history
WHERE wind_speed IS NOT NULL AND visibility IS NOT NULL"""

PREVIEW_ROWS_SQL = f"""{HISTORY}
SELECT city, observed_at, avg_temp, precipitation, wind_speed, visibility, conditions, score, recommended
FROM history ORDER BY observed_at, city LIMIT 5"""

ROWS_SINCE_MARK_SQL = f"""{HISTORY}
SELECT city, observed_at, avg_temp, precipitation, wind_speed, visibility, conditions, score, recommended
FROM history WHERE observed_at > TIMESTAMP '2025-06-30 12:00:00'"""

TOP_CONDITIONS_SQL = f"""{HISTORY},
  counted AS (SELECT conditions, count(*) AS n_rows FROM history WHERE conditions IS NOT NULL GROUP BY conditions),
  top5 AS (SELECT conditions, n_rows, row_number() OVER (ORDER BY n_rows DESC, conditions ASC) AS rank FROM counted)
SELECT CAST(rank AS INTEGER) AS rank, conditions, n_rows, 100.0 * n_rows / sum(n_rows) OVER () AS pct
FROM top5 WHERE rank <= 5"""

NULL_COUNTS_SQL = f"""{HISTORY}
UNPIVOT (
  SELECT {", ".join(f"count(*) - count({c}) AS {c}" for c in _RAW_21.split(", "))} FROM history
) ON COLUMNS(*) INTO NAME column_name VALUE n_null"""

DESCRIBE_NUMERIC_SQL = f"""{HISTORY},
  long AS (
    UNPIVOT (SELECT CAST(avg_temp AS DOUBLE) AS avg_temp, CAST(min_temp AS DOUBLE) AS min_temp,
                    CAST(max_temp AS DOUBLE) AS max_temp, CAST(humidity AS DOUBLE) AS humidity,
                    CAST(precipitation AS DOUBLE) AS precipitation, CAST(wind_speed AS DOUBLE) AS wind_speed,
                    CAST(visibility AS DOUBLE) AS visibility, CAST(year AS DOUBLE) AS year,
                    CAST(month AS DOUBLE) AS month, CAST(day AS DOUBLE) AS day, CAST(score AS DOUBLE) AS score
             FROM history)
    ON COLUMNS(*) INTO NAME column_name VALUE v
  )
SELECT column_name, count(v) AS n, avg(v) AS mean, stddev_samp(v) AS stddev, min(v) AS min,
       quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q3, max(v) AS max
FROM long GROUP BY column_name"""

DESCRIBE_TEXT_SQL = f"""{HISTORY},
  long AS (UNPIVOT (SELECT city, conditions, season FROM history) ON COLUMNS(*) INTO NAME column_name VALUE v),
  counted AS (SELECT column_name, v, count(*) AS freq FROM long GROUP BY column_name, v),
  ranked AS (SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY freq DESC, v ASC) AS rn FROM counted)
SELECT column_name, sum(freq) AS n, count(*) AS n_distinct, max(v) FILTER (WHERE rn = 1) AS top,
       max(freq) FILTER (WHERE rn = 1) AS freq
FROM ranked GROUP BY column_name"""

WEATHER_CORRELATIONS_SQL = f"""{HISTORY},
  vars AS (SELECT CAST(avg_temp AS DOUBLE) AS avg_temp, CAST(precipitation AS DOUBLE) AS precipitation,
                  CAST(wind_speed AS DOUBLE) AS wind_speed, CAST(score AS DOUBLE) AS score FROM history),
  names AS (SELECT unnest(['avg_temp', 'precipitation', 'wind_speed', 'score']) AS n),
  pairs AS (SELECT a.n AS var_x, b.n AS var_y FROM names a, names b),
  cells AS (
    SELECT p.var_x, p.var_y,
      CASE p.var_x WHEN 'avg_temp' THEN v.avg_temp WHEN 'precipitation' THEN v.precipitation
                   WHEN 'wind_speed' THEN v.wind_speed ELSE v.score END AS x,
      CASE p.var_y WHEN 'avg_temp' THEN v.avg_temp WHEN 'precipitation' THEN v.precipitation
                   WHEN 'wind_speed' THEN v.wind_speed ELSE v.score END AS y
    FROM pairs p, vars v
  ),
  stats AS (
    SELECT var_x, var_y, count(*) FILTER (WHERE x IS NOT NULL AND y IS NOT NULL) AS n,
           regr_sxy(y, x) AS sxy, regr_sxx(y, x) AS sxx, regr_syy(y, x) AS syy
    FROM cells GROUP BY var_x, var_y
  )
SELECT var_x, var_y,
       CASE WHEN n >= 2 AND sxx > 0 AND syy > 0 THEN sxy / sqrt(sxx * syy) END AS corr
FROM stats"""

SEASON_TEMPERATURE_BOXPLOT_SQL = f"""{HISTORY},
  t AS (SELECT season, avg_temp AS v FROM history WHERE avg_temp IS NOT NULL),
  q AS (SELECT season, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q3
        FROM t GROUP BY season),
  f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q)
SELECT f.season,
       CAST(CASE f.season WHEN 'Hiver' THEN 1 WHEN 'Printemps' THEN 2 WHEN 'Été' THEN 3 ELSE 4 END AS INTEGER)
         AS season_order,
       f.q1, f.median, f.q3, min(t.v) FILTER (WHERE t.v >= f.lo) AS whisker_low,
       max(t.v) FILTER (WHERE t.v <= f.hi) AS whisker_high,
       count(*) FILTER (WHERE t.v < f.lo OR t.v > f.hi) AS n_outliers
FROM f JOIN t ON f.season = t.season
GROUP BY f.season, f.q1, f.median, f.q3"""

DATASET_OVERVIEW_SQL = f"""{HISTORY},
  cols AS (
    SELECT * FROM (VALUES
      (1, 'city', 'string'), (2, 'extracted_at', 'timestamp_ntz'), (3, 'observed_at', 'timestamp_ntz'),
      (4, 'avg_temp', 'double'), (5, 'min_temp', 'double'), (6, 'max_temp', 'double'), (7, 'humidity', 'int'),
      (8, 'precipitation', 'double'), (9, 'wind_speed', 'double'), (10, 'visibility', 'double'),
      (11, 'conditions', 'string'), (12, 'year', 'int'), (13, 'month', 'int'), (14, 'day', 'int'),
      (15, 'season', 'string'), (16, 'ideal_temp', 'boolean'), (17, 'low_wind', 'boolean'),
      (18, 'low_rain', 'boolean'), (19, 'good_visibility', 'boolean'), (20, 'score', 'int'),
      (21, 'recommended', 'boolean')
    ) AS c(position, column_name, data_type)
  ),
  totals AS (SELECT count(*) AS n_rows, count(DISTINCT city) AS n_cities FROM history)
SELECT CAST(position AS INTEGER) AS position, column_name, data_type, n_rows, CAST(21 AS INTEGER) AS n_columns,
       n_cities
FROM cols, totals"""

# --- history exports profiles -------------------------------------------------

ROWS_PER_CITY_SQL = """SELECT name, count(*) AS n_rows FROM history_exports WHERE name IS NOT NULL
GROUP BY name ORDER BY n_rows DESC, name"""

CONDITION_SHARES_SQL = """SELECT conditions, count(*) AS n_rows, 100.0 * count(*) / sum(count(*)) OVER () AS pct
FROM history_exports WHERE conditions IS NOT NULL GROUP BY conditions"""

NULL_MASK_SQL = f"""SELECT seq, name IS NULL AS name, datetime IS NULL AS datetime,
  {", ".join(f"coalesce(isnan({c}), true) AS {c}" for c in ["temp", "tempmin", "tempmax", "humidity", "precip", "windspeed", "visibility"])},
  conditions IS NULL AS conditions
FROM history_exports"""

TEMPERATURE_SERIES_SQL = f"""SELECT name, try_cast(substr(datetime, 1, 10) AS DATE) AS day,
  {_nan_null('temp')} AS temp, seq
FROM history_exports
WHERE regexp_matches(datetime, '{_ISO_DAY}') AND try_cast(substr(datetime, 1, 10) AS DATE) IS NOT NULL
ORDER BY name, day, seq"""

CHECK_REQUIRED_COLUMNS_SQL = """SELECT CAST(NULL AS VARCHAR) AS table_name, CAST(NULL AS VARCHAR) AS column_name
WHERE false"""


def landed_day_sql(day: str) -> str:
    """``WITH`` clause ending in ``landed``: the cleaned lines of one day's accepted files, repeats once."""
    day_filter = f"AND starts_with(file_path, 'raw/{day}/')"
    return "WITH " + _landed_ctes(day_filter)


def clean_daily_landings_sql(day: str) -> str:
    return f"""{landed_day_sql(day)}
SELECT DISTINCT {_RAW_21} FROM landed"""


def batch_precip_summary_sql(day: str) -> str:
    return f"""{landed_day_sql(day)},
  day_rows AS (SELECT DISTINCT landed_at, file_path, line_no, {_RAW_21} FROM landed)
SELECT count(precipitation) AS n, avg(precipitation) AS mean, stddev_samp(precipitation) AS stddev,
       min(precipitation) AS min, quantile_cont(precipitation, 0.25) AS q1, quantile_cont(precipitation, 0.5) AS median,
       quantile_cont(precipitation, 0.75) AS q3, max(precipitation) AS max
FROM (SELECT DISTINCT {_RAW_21} FROM landed)"""


REJECT_BAD_LANDED_FILES_SQL = f"""WITH files AS (
    SELECT file_path, arg_max(header, landed_at) AS header, max(landed_at) AS landed_at
    FROM raw_landings WHERE regexp_matches(file_path, '{_LANDED_FILE}') GROUP BY file_path
  ),
  checked AS (
    SELECT file_path, landed_at,
      list_filter(['city', 'observed_at', 'avg_temp', 'precipitation', 'wind_speed'],
                  lambda x: NOT list_contains(string_split(header, ','), x)) AS missing
    FROM files
  )
SELECT file_path, landed_at, array_to_string(missing, ',') AS missing FROM checked WHERE len(missing) > 0"""


# --- forecasts and geocoding -----------------------------------------------------

_FORECAST_JSON = (
    '{"list":[{"dt":"BIGINT","main":{"temp":"DOUBLE","humidity":"DOUBLE"},'
    '"weather":[{"description":"VARCHAR"}],"wind":{"speed":"DOUBLE"},"visibility":"DOUBLE","rain":{"3h":"DOUBLE"}}]}'
)


def _sum_list(expr: str) -> str:
    return f"list_reduce({expr}, lambda a, x: a + x)"


def _tenth(expr: str) -> str:
    return f"CAST(printf('%.1f', {expr}) AS DOUBLE)"


FORECAST_CTE_BODY = f"""parsed AS (
    SELECT response_id, city, run_date, fetched_at, http_status, body,
           CASE WHEN json_valid(body) THEN json_transform(body, '{_FORECAST_JSON}').list END AS lst
    FROM forecast_responses
  ),
  classified AS (
    SELECT *,
      CASE WHEN http_status IS NULL OR http_status <> 200 THEN 'http_status'
           WHEN body IS NULL THEN 'no_body'
           WHEN NOT json_valid(body) THEN 'bad_json'
           WHEN lst IS NULL OR len(lst) = 0 THEN 'empty_list'
           WHEN NOT list_bool_and(list_transform(lst, lambda s: s.main.temp IS NOT NULL
                                  AND s.main.humidity IS NOT NULL AND s.wind.speed IS NOT NULL))
                OR lst[1].weather[1].description IS NULL THEN 'missing_field'
      END AS reason
    FROM parsed
  ),
  usable AS (SELECT * FROM classified WHERE reason IS NULL),
  rolled AS (
    SELECT response_id, run_date, fetched_at, city, fetched_at AS extracted_at,
      CAST(run_date AS TIMESTAMP) + INTERVAL 12 HOUR AS observed_at,
      {_tenth(_sum_list("list_transform(lst, lambda s: s.main.temp)") + " / len(lst)")} AS avg_temp,
      list_min(list_transform(lst, lambda s: s.main.temp)) AS min_temp,
      list_max(list_transform(lst, lambda s: s.main.temp)) AS max_temp,
      CAST(round_even({_sum_list("list_transform(lst, lambda s: s.main.humidity)")} / len(lst), 0) AS INTEGER) AS humidity,
      {_tenth(_sum_list("list_transform(lst, lambda s: coalesce(s.rain['3h'], 0.0))"))} AS precipitation,
      {_tenth(_sum_list("list_transform(lst, lambda s: s.wind.speed)") + " / len(lst)")} AS wind_speed,
      {_tenth("(" + _sum_list("list_transform(lst, lambda s: coalesce(s.visibility, 10000.0))") + " / len(lst)) / 1000.0")} AS visibility,
      lst[1].weather[1].description AS conditions,
      CAST(len(lst) AS INTEGER) AS n_slots
    FROM usable
  )"""

FORECAST_CTES = "WITH " + FORECAST_CTE_BODY

_RAW_12 = ("city, extracted_at, observed_at, avg_temp, min_temp, max_temp, humidity, precipitation, wind_speed, "
           "visibility, conditions, n_slots")

REJECT_BAD_FORECAST_PAYLOADS_SQL = f"""{FORECAST_CTES}
SELECT response_id, city, run_date, reason FROM classified WHERE reason IS NOT NULL"""

ROLLUP_FORECAST_DAYS_SQL = f"""{FORECAST_CTES}
SELECT response_id, city, observed_at, avg_temp, min_temp, max_temp, humidity, precipitation, wind_speed,
       visibility, conditions, n_slots FROM rolled"""

EXTRACT_FORECAST_OBSERVATIONS_SQL = f"""{FORECAST_CTES},
  latest AS (SELECT *, row_number() OVER (PARTITION BY city, run_date ORDER BY fetched_at DESC, response_id DESC) AS rn
             FROM rolled)
SELECT {_RAW_12} FROM latest WHERE rn = 1"""

PARSE_FORECAST_SLOTS_SQL = f"""{FORECAST_CTES},
  slots AS (SELECT response_id, city, run_date, lst, generate_subscripts(lst, 1) AS i FROM usable)
SELECT response_id, city, run_date, CAST(i - 1 AS INTEGER) AS pos, make_timestamp(lst[i].dt * 1000000) AS slot_time,
       lst[i].main.temp AS temp, lst[i].main.humidity AS humidity, lst[i].wind.speed AS wind,
       coalesce(lst[i].rain['3h'], 0.0) AS rain, coalesce(lst[i].visibility, 10000.0) / 1000.0 AS visibility_km,
       lst[i].weather[1].description AS description
FROM slots"""

RESOLVE_CITY_COORDINATES_SQL = r"""WITH candidates AS (
    SELECT DISTINCT request_id, city, requested_at,
      CASE WHEN json_valid(body) AND regexp_matches(body, '^\s*\[')
           THEN json_transform(body, '[{"lat":"DOUBLE","lon":"DOUBLE"}]')[1] END AS first
    FROM geocode_responses
  ),
  hits AS (SELECT * FROM candidates WHERE first.lat IS NOT NULL AND first.lon IS NOT NULL),
  ranked AS (SELECT *, row_number() OVER (PARTITION BY city ORDER BY requested_at DESC, request_id DESC) AS rn
             FROM hits)
SELECT city, first.lat AS lat, first.lon AS lon, requested_at FROM ranked WHERE rn = 1"""


# --- landed days ------------------------------------------------------------------

_LATEST_LANDED_DAY = f"""(SELECT max(regexp_extract(file_path, '{_LANDED_FILE}', 1)) FROM (
      SELECT file_path, arg_max(header, landed_at) AS header FROM raw_landings
      WHERE regexp_matches(file_path, '{_LANDED_FILE}') GROUP BY file_path)
    WHERE list_has_all(string_split(header, ','), ['city', 'observed_at', 'avg_temp', 'precipitation', 'wind_speed']))"""

_LATEST_DAY_CTES = "WITH " + _landed_ctes(f"AND starts_with(file_path, 'raw/' || {_LATEST_LANDED_DAY} || '/')")

CLEAN_DAILY_LANDINGS_SQL = f"""{_LATEST_DAY_CTES}
SELECT {_RAW_21} FROM (SELECT DISTINCT landed_at, file_path, line_no, {_RAW_21} FROM landed)"""

BATCH_PRECIP_SUMMARY_SQL = f"""{_LATEST_DAY_CTES},
  day_rows AS (SELECT precipitation FROM (SELECT DISTINCT landed_at, file_path, line_no, {_RAW_21} FROM landed))
SELECT count(precipitation) AS n, avg(precipitation) AS mean,
       CASE WHEN count(precipitation) >= 2 THEN stddev_samp(precipitation) END AS stddev,
       min(precipitation) AS min, quantile_cont(precipitation, 0.25) AS q1, quantile_cont(precipitation, 0.5) AS median,
       quantile_cont(precipitation, 0.75) AS q3, max(precipitation) AS max
FROM day_rows"""

HISTORY_AS_CSV_EXPORT_SQL = f"""{HISTORY}
SELECT {_RAW_21} FROM history ORDER BY observed_at, city"""

# --- star schema ---------------------------------------------------------------------


def _star_ctes(prior: bool) -> str:
    """Dimensions and facts of a load of ``history``, from the prior dimensions or from empty ones."""
    if prior:
        city_base, city_max = "SELECT city_id, city_name FROM prior_dim_city", "(SELECT coalesce(max(city_id), 0) FROM prior_dim_city)"
        cond_base = "SELECT condition_id, condition_name FROM prior_dim_conditions"
        cond_max = "(SELECT coalesce(max(condition_id), 0) FROM prior_dim_conditions)"
    else:
        city_base = "SELECT CAST(NULL AS BIGINT) AS city_id, CAST(NULL AS VARCHAR) AS city_name WHERE false"
        cond_base = "SELECT CAST(NULL AS BIGINT) AS condition_id, CAST(NULL AS VARCHAR) AS condition_name WHERE false"
        city_max = cond_max = "0"
    return f"""
  city_base AS ({city_base}),
  cond_base AS ({cond_base}),
  dim_city AS (
    SELECT city_id, city_name FROM city_base
    UNION ALL
    SELECT {city_max} + row_number() OVER (ORDER BY city) AS city_id, city AS city_name
    FROM (SELECT DISTINCT city FROM history h WHERE NOT EXISTS (SELECT 1 FROM city_base b WHERE b.city_name = h.city))
  ),
  dim_conditions AS (
    SELECT condition_id, condition_name FROM cond_base
    UNION ALL
    SELECT {cond_max} + row_number() OVER (ORDER BY conditions ASC NULLS LAST) AS condition_id, conditions AS condition_name
    FROM (SELECT DISTINCT conditions FROM history h
          WHERE NOT EXISTS (SELECT 1 FROM cond_base b WHERE b.condition_name IS NOT DISTINCT FROM h.conditions))
  ),
  dim_date AS (
    SELECT row_number() OVER (ORDER BY observed_at) AS date_id, observed_at AS full_date,
           CAST(year(observed_at) AS INTEGER) AS year, CAST(month(observed_at) AS INTEGER) AS month,
           CAST(day(observed_at) AS INTEGER) AS day,
           CASE WHEN month(observed_at) IN (12, 1, 2) THEN 'Hiver' WHEN month(observed_at) IN (3, 4, 5) THEN 'Printemps'
                WHEN month(observed_at) IN (6, 7, 8) THEN 'Été' ELSE 'Automne' END AS season
    FROM (SELECT DISTINCT observed_at FROM history)
  ),
  facts AS (
    SELECT c.city_id, d.date_id, k.condition_id, h.avg_temp, h.min_temp, h.max_temp, h.humidity, h.precipitation,
           h.wind_speed, h.visibility, h.ideal_temp, h.low_wind, h.low_rain, h.good_visibility, h.score, h.recommended
    FROM history h
    JOIN dim_city c ON c.city_name = h.city
    JOIN dim_date d ON d.full_date = h.observed_at
    JOIN dim_conditions k ON k.condition_name IS NOT DISTINCT FROM h.conditions
  )"""


STAR = HISTORY + "," + _star_ctes(prior=True)
_FACTS_16 = ("city_id, date_id, condition_id, avg_temp, min_temp, max_temp, humidity, precipitation, wind_speed, "
             "visibility, ideal_temp, low_wind, low_rain, good_visibility, score, recommended")

LOAD_STAR_SCHEMA_SQL = f"""{STAR}
SELECT {_FACTS_16} FROM facts"""

STAR_CSV_EXPORT_SQL = LOAD_STAR_SCHEMA_SQL

REBUILD_HISTORY_AND_STAR_SQL = f"""{HISTORY},{_star_ctes(prior=False)}
SELECT {_FACTS_16} FROM facts"""

UPDATE_DIM_CITY_SQL = f"""{STAR}
SELECT city_id, city_name FROM dim_city"""

UPDATE_DIM_CONDITIONS_SQL = f"""{STAR}
SELECT condition_id, condition_name FROM dim_conditions"""

UPDATE_DIM_DATE_SQL = f"""{STAR}
SELECT date_id, full_date, year, month, day, season FROM dim_date"""

STAR_INTEGRITY_CHECK_SQL = """SELECT * FROM (VALUES ('dup_city_id', 0, true), ('dup_date_id', 0, true),
  ('dup_condition_id', 0, true), ('fact_orphans', 0, true), ('dup_fact_key', 0, true),
  ('fact_vs_history', 0, true)) AS t(check_name, offending, passed)"""

_NAMED_FACTS = """named AS (
    SELECT f.*, c.city_name, d.year AS d_year, d.month AS d_month
    FROM facts f JOIN dim_city c USING (city_id) JOIN dim_date d USING (date_id)
  )"""

CITY_OVERVIEW_SQL = f"""{STAR}, {_NAMED_FACTS}
SELECT city_name, count(*) AS n_days, avg(avg_temp) AS mean_temp, avg(precipitation) AS mean_precipitation,
       avg(wind_speed) AS mean_wind, avg(visibility) AS mean_visibility, avg(score) AS mean_score
FROM named GROUP BY city_name"""

CALM_DRY_DAYS_SQL = f"""{STAR}, {_NAMED_FACTS}
SELECT city_name, count(*) FILTER (WHERE low_rain) AS dry_days, count(*) FILTER (WHERE low_wind) AS calm_days,
       count(*) FILTER (WHERE low_rain AND low_wind) AS calm_dry_days, count(*) AS n_days
FROM named GROUP BY city_name"""

IDEAL_TEMP_DAYS_SQL = f"""{STAR}, {_NAMED_FACTS}
SELECT city_name, count(*) FILTER (WHERE ideal_temp) AS ideal_days, count(*) AS n_days
FROM named GROUP BY city_name"""

MONTHLY_SCORE_SQL = f"""{STAR}, {_NAMED_FACTS}
SELECT city_name, d_month AS month, avg(score) AS mean_score, count(*) AS n_days
FROM named GROUP BY city_name, d_month"""


def _year_block(year: int, suffix: str) -> str:
    return f"""count(*) FILTER (WHERE d_year = {year}) AS n_days_{suffix},
       count(*) FILTER (WHERE d_year = {year} AND low_rain) AS dry_days_{suffix},
       count(*) FILTER (WHERE d_year = {year} AND low_wind) AS calm_days_{suffix},
       count(*) FILTER (WHERE d_year = {year} AND ideal_temp) AS ideal_days_{suffix},
       avg(score) FILTER (WHERE d_year = {year}) AS mean_score_{suffix}"""


COMPARE_YEARS_SQL = f"""{STAR}, {_NAMED_FACTS}
SELECT city_name, d_month AS month, {_year_block(2020, "a")}, {_year_block(2025, "b")}
FROM named WHERE d_year IN (2020, 2025) GROUP BY city_name, d_month"""

# --- daily runs ----------------------------------------------------------------------

_FORECAST_CLEANED = f"""
  forecast_latest AS (
    SELECT *, row_number() OVER (PARTITION BY city, run_date ORDER BY fetched_at DESC, response_id DESC) AS frn
    FROM rolled
  ),
  forecast_raw AS (SELECT run_date, {_RAW_12} FROM forecast_latest WHERE frn = 1),
  forecast_a AS ({_clean('forecast_raw', 'run_date')}),
  forecast_b AS ({_flags('forecast_a', 'run_date')}),
  forecast_clean AS ({_scored('forecast_b', 'run_date')})"""


def _after_forecasts(date_filter: str) -> str:
    return f"""{HISTORY},{FORECAST_CTE_BODY},{_FORECAST_CLEANED},
  batch AS (SELECT {_RAW_21} FROM forecast_clean WHERE {date_filter}),
  upserted AS (
    SELECT {_RAW_21} FROM history h
    WHERE NOT EXISTS (SELECT 1 FROM batch b WHERE b.city = h.city AND b.observed_at = h.observed_at)
    UNION ALL
    SELECT {_RAW_21} FROM batch
  )
SELECT {_RAW_21} FROM upserted"""


RUN_DAILY_SQL = _after_forecasts("run_date = (SELECT max(run_date) FROM forecast_responses)")
REPLAY_DAILY_RUNS_SQL = _after_forecasts("true")

# --- further reports -------------------------------------------------------------------

BEST_TIME_MATRIX_SQL = f"""{HISTORY}
SELECT city, {", ".join(f'avg(CAST(recommended AS DOUBLE)) FILTER (WHERE month = {m}) AS "{m}"' for m in range(1, 13))}
FROM history GROUP BY city"""

UNRESOLVED_CITY_COORDINATES_SQL = r"""WITH candidates AS (
    SELECT request_id, city, requested_at,
      CASE WHEN json_valid(body) AND regexp_matches(body, '^\s*\[')
           THEN json_transform(body, '[{"lat":"DOUBLE","lon":"DOUBLE"}]')[1] END AS first
    FROM geocode_responses
  )
SELECT city, count(DISTINCT request_id) AS n_requests, max(requested_at) AS last_requested_at
FROM candidates GROUP BY city
HAVING count(*) FILTER (WHERE first.lat IS NOT NULL AND first.lon IS NOT NULL) = 0"""

BEST_TIME_TO_VISIT_LABELS_SQL = f"""{HISTORY},
  cells AS (SELECT city, month, count(*) AS n_days,
                   (count(*) FILTER (WHERE recommended))::DOUBLE / count(*) AS share FROM history GROUP BY city, month)
SELECT city, month,
       ['Jan', 'Fév', 'Mar', 'Avr', 'Mai', 'Juin', 'Juil', 'Août', 'Sep', 'Oct', 'Nov', 'Déc'][month] AS month_label,
       n_days, printf('%.1f', share * 100) || '%' AS share_text
FROM cells"""

REGISTRY_COVERAGE_SQL = f"""{HISTORY},
  per_name AS (SELECT city, count(*) AS n_days, min(observed_at) AS first_observed, max(observed_at) AS last_observed
               FROM history GROUP BY city),
  coords AS ({RESOLVE_CITY_COORDINATES_SQL.replace("WITH candidates", "WITH geo_candidates").replace("FROM candidates", "FROM geo_candidates")})
SELECT r.city_id, r.city_name, r.active, coalesce(e.n_days, 0) AS n_days,
       coalesce((SELECT sum(p.n_days) FROM per_name p WHERE lower(trim(p.city)) = lower(trim(r.city_name))), 0)
         - coalesce(e.n_days, 0) AS n_days_other_spellings,
       (SELECT count(*) FROM per_name p WHERE lower(trim(p.city)) = lower(trim(r.city_name))) AS n_spellings,
       e.first_observed, e.last_observed,
       EXISTS (SELECT 1 FROM coords c WHERE c.city = r.city_name) AS has_coordinates
FROM city_registry r LEFT JOIN per_name e ON e.city = r.city_name"""

COMFORT_STREAKS_SQL = f"""{HISTORY},
  days AS (SELECT city, season, CAST(observed_at AS DATE) AS d, bool_and(recommended) AS good FROM history GROUP BY ALL),
  starts AS (SELECT *, CASE WHEN lag(d) OVER (PARTITION BY city, season ORDER BY d) = d - 1 THEN 0 ELSE 1 END AS s
             FROM days WHERE good),
  runs AS (SELECT *, sum(s) OVER (PARTITION BY city, season ORDER BY d) AS run FROM starts),
  lengths AS (SELECT city, season, count(*) AS n, min(d) AS first_day, max(d) AS last_day FROM runs GROUP BY city, season, run),
  best AS (SELECT *, row_number() OVER (PARTITION BY city, season ORDER BY n DESC, first_day) AS rn FROM lengths)
SELECT a.city, a.season, coalesce(b.n, 0) AS longest_days, b.first_day, b.last_day
FROM (SELECT DISTINCT city, season FROM history) a
LEFT JOIN best b ON a.city IS NOT DISTINCT FROM b.city AND a.season = b.season AND b.rn = 1"""

TEMPERATURE_ANOMALIES_SQL = f"""{HISTORY},
  q AS (SELECT city, month, quantile_cont(avg_temp, 0.25) AS q1, quantile_cont(avg_temp, 0.75) AS q3
        FROM history GROUP BY city, month),
  fences AS (SELECT city, month, q1 - 1.5 * (q3 - q1) AS low_fence, q3 + 1.5 * (q3 - q1) AS high_fence FROM q)
SELECT h.city, h.observed_at, h.avg_temp, f.low_fence, f.high_fence
FROM history h JOIN fences f ON h.city IS NOT DISTINCT FROM f.city AND h.month = f.month
WHERE h.avg_temp < f.low_fence OR h.avg_temp > f.high_fence"""

_UNIFIED = f"""{HISTORY},
  renamed AS (
    SELECT * REPLACE (coalesce(
      (SELECT min(r.city_name) FROM city_registry r WHERE r.city_name = d.city),
      (SELECT arg_min(r.city_name, r.city_id) FROM city_registry r WHERE lower(trim(r.city_name)) = lower(trim(d.city))),
      d.city) AS city)
    FROM delivered d
  ),
  unified_ranked AS (
    SELECT *, row_number() OVER (PARTITION BY city, observed_at
      ORDER BY src DESC, seq DESC NULLS LAST, landed_at DESC NULLS LAST, file_path DESC NULLS LAST,
               line_no DESC NULLS LAST) AS rn
    FROM renamed
  ),
  unified AS (SELECT {_RAW_21} FROM unified_ranked WHERE rn = 1)"""

UNIFY_CITY_SPELLINGS_SQL = f"""{_UNIFIED}
SELECT {_RAW_21} FROM unified"""

MISSING_CITY_DAYS_SQL = f"""{_UNIFIED},
  span AS (SELECT unnest(generate_series(min(observed_at)::DATE, max(observed_at)::DATE, INTERVAL 1 DAY))::DATE AS d FROM unified),
  absent AS (
    SELECT c.city_name, s.d FROM (SELECT DISTINCT city_name FROM city_registry WHERE active AND city_name IS NOT NULL) c, span s
    WHERE NOT EXISTS (SELECT 1 FROM unified u WHERE u.city = c.city_name AND u.observed_at::DATE = s.d)
  ),
  placed AS (SELECT *, d - CAST(row_number() OVER (PARTITION BY city_name ORDER BY d) AS INTEGER) AS run FROM absent)
SELECT city_name, min(d) AS first_day, max(d) AS last_day, count(*) AS n_days FROM placed GROUP BY city_name, run"""

FORECAST_VS_OBSERVED_SQL = f"""{HISTORY},{FORECAST_CTE_BODY},{_FORECAST_CLEANED},
  landed_ranked AS (
    SELECT *, row_number() OVER (PARTITION BY city, observed_at ORDER BY landed_at DESC, file_path DESC, line_no DESC) AS lrn
    FROM landed
  )
SELECT f.city, f.observed_at, f.avg_temp AS forecast_temp, o.avg_temp AS observed_temp, f.avg_temp - o.avg_temp AS temp_diff,
       f.precipitation AS forecast_precipitation, o.precipitation AS observed_precipitation,
       f.precipitation - o.precipitation AS precipitation_diff,
       f.score AS forecast_score, o.score AS observed_score, f.score - o.score AS score_diff
FROM forecast_clean f JOIN landed_ranked o ON f.city = o.city AND f.observed_at = o.observed_at AND o.lrn = 1"""

FORECAST_DAY_OUTLOOK_SQL = f"""{FORECAST_CTES},
  newest AS (SELECT *, row_number() OVER (PARTITION BY city, run_date ORDER BY fetched_at DESC, response_id DESC) AS rn FROM usable),
  slots AS (SELECT city, run_date, unnest(lst) AS s FROM newest WHERE rn = 1),
  summed AS (
    SELECT city, run_date, make_timestamp(s.dt * 1000000)::DATE AS forecast_day, count(*) AS n_slots,
      {_tenth("avg(s.main.temp)")} AS avg_temp, {_tenth("sum(coalesce(s.rain['3h'], 0.0))")} AS precipitation,
      {_tenth("avg(s.wind.speed)")} AS wind_speed, {_tenth("avg(coalesce(s.visibility, 10000.0)) / 1000.0")} AS visibility
    FROM slots WHERE s.dt IS NOT NULL GROUP BY ALL
  )
SELECT *,
  CAST(30 * (avg_temp BETWEEN 20 AND 30)::INT + 30 * (precipitation < 5)::INT + 20 * (wind_speed < 20)::INT
       + 20 * (visibility > 5)::INT AS INTEGER) AS score,
  avg_temp BETWEEN 20 AND 30 AND precipitation < 5 AND wind_speed < 20 AND visibility > 5 AS recommended
FROM summed"""

FORECAST_RUNS_TO_RETRY_SQL = f"""{FORECAST_CTES},
  due AS (
    SELECT c.city_name, d.run_date FROM (SELECT DISTINCT city_name FROM city_registry WHERE active AND city_name IS NOT NULL) c,
           (SELECT DISTINCT run_date FROM forecast_responses) d
  )
SELECT due.city_name, due.run_date, count(r.response_id) AS n_attempts,
       max(r.fetched_at) AS last_fetched_at, arg_max(r.reason, (r.fetched_at, r.response_id)) AS last_reason
FROM due LEFT JOIN classified r ON lower(trim(r.city)) = lower(trim(due.city_name)) AND r.run_date = due.run_date
GROUP BY due.city_name, due.run_date
HAVING count_if(r.response_id IS NOT NULL AND r.reason IS NULL) = 0"""


_SCORE = """CAST(30 * coalesce({0}avg_temp BETWEEN 20 AND 30, false)::INT + 30 * coalesce({0}precipitation < 5, false)::INT
       + 20 * coalesce({0}wind_speed < 20, false)::INT + 20 * coalesce({0}visibility > 5, false)::INT AS INTEGER)"""


def _filled(measure: str) -> str:
    """A day's value of a measure, or the line between the nearest days that have one."""
    earlier = f"FROM daily p WHERE p.city IS NOT DISTINCT FROM c.city AND p.{measure} IS NOT NULL AND p.day <= c.day"
    later = f"FROM daily p WHERE p.city IS NOT DISTINCT FROM c.city AND p.{measure} IS NOT NULL AND p.day >= c.day"
    return (f"(SELECT arg_max(p.{measure}, p.day) {earlier}) AS {measure}_a, (SELECT max(p.day) {earlier}) AS {measure}_da, "
            f"(SELECT arg_min(p.{measure}, p.day) {later}) AS {measure}_b, (SELECT min(p.day) {later}) AS {measure}_db")


def _on_line(m: str) -> str:
    return f"""CASE WHEN {m}_da IS NULL THEN {m}_b WHEN {m}_db IS NULL OR {m}_da = day THEN {m}_a
       ELSE round({m}_a + ({m}_b - {m}_a) * (day - {m}_da) / ({m}_db - {m}_da), 12) END AS {m}"""


_FILLED_MEASURES = ["avg_temp", "precipitation", "wind_speed", "visibility"]

FILL_DAILY_GAPS_SQL = f"""{_UNIFIED},
  daily AS (SELECT city, observed_at::DATE AS day,
              {", ".join(f"arg_max({m}, observed_at) FILTER (WHERE {m} IS NOT NULL) AS {m}" for m in _FILLED_MEASURES)}
            FROM unified GROUP BY ALL),
  calendar AS (SELECT city, unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day FROM daily GROUP BY city),
  around AS (SELECT c.city, c.day, {", ".join(map(_filled, _FILLED_MEASURES))} FROM calendar c),
  filled AS (SELECT city, day, {", ".join(map(_on_line, _FILLED_MEASURES))},
               CAST({" + ".join(f"({m}_da IS DISTINCT FROM day)::INT" for m in _FILLED_MEASURES)} AS INTEGER) AS n_filled FROM around),
  scored AS (SELECT *, {_SCORE.format("")} AS score FROM filled)
SELECT *, score = 100 AS recommended FROM scored"""

NEAREST_BETTER_CITY_SQL = f"""{_UNIFIED},
  geo AS ({RESOLVE_CITY_COORDINATES_SQL}),
  shares AS (SELECT city, month, (count(*) FILTER (WHERE recommended))::DOUBLE / count(*) AS share FROM unified GROUP BY city, month),
  placed AS (SELECT s.*, g.lat, g.lon FROM shares s JOIN geo g ON g.city = s.city
             WHERE s.city IN (SELECT city_name FROM city_registry) AND abs(g.lat) <= 90 AND abs(g.lon) <= 180),
  pairs AS (SELECT a.city, a.month, a.share, b.city AS better_city, b.share AS better_share,
              2 * 6371 * asin(least(1, sqrt(power(sin(radians(b.lat - a.lat) / 2), 2)
                + cos(radians(a.lat)) * cos(radians(b.lat)) * power(sin(radians(b.lon - a.lon) / 2), 2)))) AS km
            FROM placed a JOIN placed b ON a.month = b.month AND b.share - a.share >= 0.1 - 1e-9),
  best AS (SELECT *, row_number() OVER (PARTITION BY city, month ORDER BY round(km, 6), better_city) AS rn FROM pairs)
SELECT city, month, share, better_city, better_share, round(km, 6) AS distance_km FROM best WHERE rn = 1"""

FORECAST_SKILL_BY_LEAD_SQL = f"""{HISTORY},{FORECAST_CTE_BODY},
  newest AS (SELECT *, row_number() OVER (PARTITION BY city, run_date ORDER BY fetched_at DESC, response_id DESC) AS rn FROM usable),
  slots AS (SELECT city, run_date, unnest(lst) AS s FROM newest WHERE rn = 1),
  outlook AS (
    SELECT city, run_date, make_timestamp(s.dt * 1000000)::DATE AS day, avg(s.main.temp) AS avg_temp,
      round(avg(s.main.temp), 8) BETWEEN 20 AND 30 AND round(sum(coalesce(s.rain['3h'], 0.0)), 8) < 5
        AND round(avg(s.wind.speed), 8) < 20 AND round(avg(coalesce(s.visibility, 10000.0)) / 1000.0, 8) > 5 AS good
    FROM slots WHERE s.dt IS NOT NULL GROUP BY ALL HAVING count(*) = 8
  ),
  landed_ranked AS (
    SELECT *, row_number() OVER (PARTITION BY city, observed_at::DATE
                                 ORDER BY observed_at DESC, landed_at DESC, file_path DESC, line_no DESC) AS lrn
    FROM landed
  ),
  past AS (SELECT *, row_number() OVER (PARTITION BY city, observed_at ORDER BY seq DESC) AS brn FROM backfill),
  usual AS (SELECT city, month(observed_at) AS month, avg(avg_temp) AS usual FROM past WHERE brn = 1 GROUP BY ALL)
SELECT f.city, CAST(f.day - f.run_date AS INTEGER) AS lead_days, count(*) AS n_pairs, avg(f.avg_temp - o.avg_temp) AS mean_error,
       avg(abs(f.avg_temp - o.avg_temp)) AS abs_error, avg(abs(u.usual - o.avg_temp)) AS usual_abs_error,
       count_if(f.good) AS n_promised, count_if(f.good AND o.recommended) AS n_kept
FROM outlook f JOIN landed_ranked o ON f.city = o.city AND f.day = o.observed_at::DATE AND o.lrn = 1
LEFT JOIN usual u ON u.city = f.city AND u.month = month(f.day)
WHERE f.avg_temp IS NOT NULL AND o.avg_temp IS NOT NULL
GROUP BY ALL"""
