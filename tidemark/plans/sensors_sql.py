r"""Reference SQL (DuckDB dialect) stating what the sensor queries return.

Views are named after the input tables (``device_cells``).  ``READINGS`` builds
the newest info cells, the valid-Time readings and the numeric rule; each query
starts from it.  Text that is not valid UTF-8 decodes to NULL here; it can never
be numeric or a valid time, so these statements agree with the replacement
decoding used by the queries.
"""

from tidemark.plans.sensors import METRIC_QUALIFIERS, NUMERIC_COLUMNS, STATE_COLUMNS

_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _numeric(expr: str) -> str:
    return (
        f"CASE WHEN regexp_matches(trim({expr}), '{_NUMBER}') "
        f"AND isfinite(TRY_CAST(trim({expr}) AS DOUBLE)) THEN TRY_CAST(trim({expr}) AS DOUBLE) END"
    )


_PIVOT = ",\n         ".join(
    f"max(CASE WHEN qualifier = '{q}' THEN TRY(decode(value)) END) AS {c}" for q, c in METRIC_QUALIFIERS
)
_NUMERIC_COLS = ",\n         ".join(f"{_numeric(c)} AS {c}" for c in NUMERIC_COLUMNS)

READINGS = f"""
newest AS (
  SELECT row_key, qualifier, arg_max(value, version) AS value
  FROM device_cells WHERE family = 'info' GROUP BY row_key, qualifier),
keyed AS (
  SELECT row_key,
         max(CASE WHEN qualifier = 'Time' THEN TRY(decode(value)) END) AS time_text,
         {_PIVOT}
  FROM newest GROUP BY row_key),
readings AS (
  SELECT *, TRY_CAST(time_text AS BIGINT) AS time FROM keyed
  WHERE regexp_matches(time_text, '^-?[0-9]+$') AND TRY_CAST(time_text AS BIGINT) IS NOT NULL),
numeric_readings AS (
  SELECT row_key, time,
         {_NUMERIC_COLS}
  FROM readings)"""

SENSOR_CELLS_LATEST_SQL = """
SELECT row_key, qualifier, arg_max(value, version) AS value, max(version) AS version
FROM device_cells WHERE family = 'info'
GROUP BY row_key, qualifier
"""

SENSOR_MEAN_TEMPERATURE_SQL = f"""
WITH {READINGS}
SELECT avg(temperature)::DOUBLE AS mean_temperature, count(temperature)::BIGINT AS n_values
FROM numeric_readings WHERE time > 1576080000000 AND time < 1576771200000
"""

SENSOR_READING_COUNT_SQL = f"""
WITH {READINGS}
SELECT (SELECT count(*) FROM readings)::BIGINT AS readings,
       (SELECT count(DISTINCT row_key) FROM device_cells WHERE family = 'info')::BIGINT
         - (SELECT count(*) FROM readings)::BIGINT AS quarantined
"""

# Local midnight of 2020-01-01 at +08:00, and 7 days, 1 and 3 calendar months earlier.
SENSOR_TRAILING_MEANS_SQL = f"""
WITH {READINGS},
bounds AS (
  SELECT period, epoch_ms(start_ts - INTERVAL 8 HOUR) AS start_ms,
         epoch_ms(TIMESTAMP '2020-01-01 00:00:00' - INTERVAL 8 HOUR) AS end_ms
  FROM (VALUES ('7d', TIMESTAMP '2020-01-01 00:00:00' - INTERVAL 7 DAY),
               ('1m', TIMESTAMP '2020-01-01 00:00:00' - INTERVAL 1 MONTH),
               ('3m', TIMESTAMP '2020-01-01 00:00:00' - INTERVAL 3 MONTH)) AS t(period, start_ts))
SELECT b.period, b.start_ms::BIGINT AS start_ms, b.end_ms::BIGINT AS end_ms,
       count(r.temperature)::BIGINT AS n_values, avg(r.temperature)::DOUBLE AS mean_temperature
FROM bounds b LEFT JOIN numeric_readings r ON r.time > b.start_ms AND r.time < b.end_ms
GROUP BY b.period, b.start_ms, b.end_ms
"""

SENSOR_METRIC_SUMMARY_SQL = f"WITH {READINGS}\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS metric, count({c})::BIGINT AS n_values, avg({c})::DOUBLE AS mean_value, "
    f"min({c})::DOUBLE AS min_value, max({c})::DOUBLE AS max_value FROM numeric_readings"
    for c in NUMERIC_COLUMNS
)

SENSOR_DAILY_TEMPERATURE_SQL = f"""
WITH {READINGS}
SELECT CAST(make_timestamp((time + 8 * 3600000) * 1000) AS DATE) AS day,
       count(*)::BIGINT AS readings, count(temperature)::BIGINT AS n_values,
       avg(temperature)::DOUBLE AS mean_temperature, min(temperature)::DOUBLE AS min_temperature,
       max(temperature)::DOUBLE AS max_temperature
FROM numeric_readings GROUP BY day
"""

SENSOR_TEMPERATURE_OUTLIERS_SQL = f"""
WITH {READINGS},
temps AS (SELECT row_key, time, temperature FROM numeric_readings WHERE temperature IS NOT NULL),
stats AS (SELECT avg(temperature) AS mu, stddev_pop(temperature) AS sigma FROM temps)
SELECT t.row_key, t.time, t.temperature, (t.temperature - s.mu) / s.sigma AS z
FROM temps t, stats s
WHERE s.sigma > 0 AND abs(t.temperature - s.mu) > 3 * s.sigma
"""

SENSOR_CELL_VERSIONS_SQL = """
WITH per_cell AS (
  SELECT row_key, qualifier, count(DISTINCT version) AS versions
  FROM device_cells WHERE family = 'info' GROUP BY row_key, qualifier)
SELECT qualifier, count(*)::BIGINT AS cells, count(*) FILTER (WHERE versions > 1)::BIGINT AS multi_version_cells,
       sum(versions)::BIGINT AS versions, (sum(versions) - count(*))::BIGINT AS superseded
FROM per_cell GROUP BY qualifier
"""

_STATE_QUALIFIERS = {c: q for q, c in METRIC_QUALIFIERS if c in STATE_COLUMNS}

# A state cell that exists but is not valid UTF-8 counts as "other" text, so
# "missing" is decided by the cell's presence, not by its decoded value.
SENSOR_STATE_SHARES_SQL = f"WITH {READINGS}\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS metric, "
    f"count(*) FILTER (WHERE lower(trim(r.{c})) = 'true')::BIGINT AS true_readings, "
    f"count(*) FILTER (WHERE lower(trim(r.{c})) = 'false')::BIGINT AS false_readings, "
    f"count(*) FILTER (WHERE p.row_key IS NOT NULL AND (r.{c} IS NULL OR lower(trim(r.{c})) NOT IN ('true', 'false')))::BIGINT"
    f" AS other_readings, "
    f"count(*) FILTER (WHERE p.row_key IS NULL)::BIGINT AS missing_readings "
    f"FROM readings r LEFT JOIN newest p ON p.row_key = r.row_key AND p.qualifier = '{_STATE_QUALIFIERS[c]}'"
    for c in STATE_COLUMNS
)

SENSOR_STORE_LOAD_SQL = f"""
WITH {READINGS}
SELECT row_key, qualifier, arg_max(value, version) AS value, max(version) AS version
FROM device_cells WHERE family = 'info' AND row_key NOT IN (SELECT row_key FROM readings)
GROUP BY row_key, qualifier
"""

SENSOR_DEVICE_ACTIVITY_SQL = f"""
WITH {READINGS},
counts AS (
  SELECT substr(row_key, 1, 7) AS device,
         (DATE '1970-01-01' + floor((time + 28800000) / 86400000)::INTEGER)::DATE AS day, count(*)::BIGINT AS readings
  FROM readings GROUP BY ALL)
SELECT device, day, readings, readings / avg(readings) OVER (PARTITION BY day) AS times_day_mean FROM counts
"""

TEMPERATURE_WITH_DOOR_STATE_SQL = f"""
WITH {READINGS},
keyed_readings AS (SELECT *, substr(row_key, 1, 7) AS device FROM readings),
states AS (
  SELECT device, time, arg_min(lower(trim(door_state)) = 'true', row_key) AS door_state FROM keyed_readings
  WHERE lower(trim(door_state)) IN ('true', 'false') GROUP BY device, time)
SELECT k.row_key, k.device, k.time, n.temperature, s.door_state, s.time AS door_time
FROM keyed_readings k JOIN numeric_readings n USING (row_key)
ASOF LEFT JOIN states s ON s.device = k.device AND s.time <= k.time
WHERE n.temperature IS NOT NULL
"""
