"""Sensor analytics over a wide-column cell store.

Input ``device_cells`` has one row per cell version: (row_key, family,
qualifier, value BINARY, version).  A reading is a row key; its fields are the
newest version of each qualifier in family ``info``.

``readings`` pivots cells into one typed row per reading in a single
aggregation keyed by ``row_key``: each output column is
``max_by(value, version)`` restricted to its qualifier, so choosing the newest
version and pivoting cost one shuffle together.  Queries that need only a few
metrics ask for just those, and the qualifier filter reaches the parquet scan.

A reading needs a valid ``Time`` cell (digits, optional leading '-', epoch ms);
readings without one are quarantined.  Numeric metrics are decoded with one
rule everywhere: trimmed text that is a finite decimal number, else skipped.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.numeric import numeric_value, signed_digits
from tidemark.functions.text import utf8_text
from tidemark.functions.timeparts import MS_PER_DAY, local_date, parse_offset, trailing_bounds
from tidemark.operators.quarantine import check_on_error, fail_on, kept
from tidemark.session import checkpoint_root, scratch_path
from tidemark.sources.tables import Tables

SENSOR_FAMILY = "info"
TIME_QUALIFIER = "Time"

# Qualifier -> output column, in output column order (the Time cell becomes `time`).
METRIC_QUALIFIERS = [
    ("AndroidBoard::availableStorage", "board_available_storage"),
    ("AndroidBoard::cpu_usage", "board_cpu_usage"),
    ("AndroidBoard::current", "board_current"),
    ("AndroidBoard::storage", "board_storage"),
    ("AndroidBoard::voltage", "board_voltage"),
    ("AxialFanSpeed", "axial_fan_speed"),
    ("BackLight::state", "back_light_state"),
    ("BlEnable::state", "bl_enable_state"),
    ("CrossFlowFanSpeed::value", "cross_flow_fan_speed"),
    ("Decibel::value", "decibel"),
    ("DoorState::state", "door_state"),
    ("GPS::latitude", "gps_latitude"),
    ("GPS::longitude", "gps_longitude"),
    ("Humidity::value", "humidity"),
    ("Level::value", "level"),
    ("PowerState::state", "power_state"),
    ("PowerState::value", "power_value"),
    ("Temperature", "temperature"),
    ("TotalPower::value", "total_power"),
]
METRIC_COLUMNS = [column for _, column in METRIC_QUALIFIERS]
STATE_COLUMNS = ["back_light_state", "bl_enable_state", "door_state", "power_state"]
NUMERIC_COLUMNS = [c for c in METRIC_COLUMNS if c not in STATE_COLUMNS]
READING_COLUMNS = ["row_key", *METRIC_COLUMNS, "time"]

# Readings are stored partitioned by their calendar date at this offset.
STORAGE_OFFSET = "+08:00"


def latest_cells(cells: DataFrame, family: str = SENSOR_FAMILY) -> DataFrame:
    """The newest version of every (row_key, qualifier) cell of ``family``."""
    return (
        cells.where(F.col("family") == F.lit(family))
        .groupBy("row_key", "qualifier")
        .agg(F.max_by("value", "version").alias("value"), F.max("version").alias("version"))
    )


def _newest(qualifier: str) -> Column:
    return F.max_by("value", F.when(F.col("qualifier") == F.lit(qualifier), F.col("version")))


def _cells_by_reading(
    cells: DataFrame, metrics: list[str], family: str, every_key: bool = False
) -> DataFrame:
    """One row per row key with an info cell: time text and the requested metrics' bytes.

    Unless ``every_key`` is set, only the Time cell and the requested metrics are
    read; row keys lacking a Time cell then vanish, which is fine wherever only
    valid readings matter, and lets the qualifier filter reach the scan.
    """
    wanted = [(q, c) for q, c in METRIC_QUALIFIERS if c in metrics]
    scoped = cells.where(F.col("family") == F.lit(family))
    if not every_key and len(wanted) < len(METRIC_QUALIFIERS):
        scoped = scoped.where(F.col("qualifier").isin([TIME_QUALIFIER, *[q for q, _ in wanted]]))
    aggs = [_newest(TIME_QUALIFIER).alias("_time_bytes")]
    aggs += [_newest(q).alias(c) for q, c in wanted]
    grouped = scoped.groupBy("row_key").agg(*aggs)
    return grouped.select(
        "row_key",
        *[utf8_text(F.col(c)).alias(c) for _, c in wanted],
        utf8_text(F.col("_time_bytes")).alias("_time_text"),
    ).withColumn("time", signed_digits(F.col("_time_text")))


def readings(
    cells: DataFrame,
    metrics: list[str] | None = None,
    family: str = SENSOR_FAMILY,
    on_error: str = "reject",
) -> DataFrame:
    """One typed row per reading with a valid time (the twenty named columns by
    default; ``metrics`` narrows the metric columns for queries needing fewer).

    Readings without a valid ``Time`` are left out (``on_error="reject"``; see
    ``quarantined_readings``) or fail the job (``on_error="fail"``).
    """
    check_on_error(on_error)
    metrics = METRIC_COLUMNS if metrics is None else metrics
    per_key = _cells_by_reading(cells, metrics, family, every_key=on_error == "fail")
    if on_error == "fail":
        per_key = fail_on(
            per_key,
            F.col("time").isNull(),
            F.concat(F.lit("sensor reading without a valid Time: "), F.col("row_key")),
        )
    valid = per_key.where(F.col("time").isNotNull())
    return valid.select("row_key", *[c for c in METRIC_COLUMNS if c in metrics], "time")


def quarantined_readings(cells: DataFrame, family: str = SENSOR_FAMILY) -> DataFrame:
    """Row keys with an info cell but a missing or malformed Time, with the time text."""
    per_key = _cells_by_reading(cells, [], family, every_key=True)
    return per_key.where(F.col("time").isNull()).select("row_key", F.col("_time_text").alias("time_text"))


def _by_day(rows: DataFrame, offset: str) -> DataFrame:
    """Readings with their calendar date, brought together by it, so that a date gets few large files."""
    return rows.withColumn("day", local_date(F.col("time"), parse_offset(offset))).hint("rebalance", "day")


def write_readings(
    spark: SparkSession,
    cells: DataFrame,
    path: str,
    view_name: str | None = "sensors",
    offset: str = STORAGE_OFFSET,
) -> DataFrame:
    """Store readings partitioned by calendar date at ``offset`` and register them
    as a SQL view.  Time-range queries over the stored table then prune whole
    date partitions (see ``in_time_range``)."""
    _by_day(readings(cells), offset).write.mode("errorifexists").partitionBy("day").parquet(path)
    stored = spark.read.parquet(path)
    if view_name:
        stored.createOrReplaceTempView(view_name)
    return stored


def load_readings(
    cells: DataFrame,
    readings_path: str,
    quarantine_path: str,
    view_name: str | None = "sensors",
    offset: str = STORAGE_OFFSET,
    family: str = SENSOR_FAMILY,
) -> tuple[DataFrame, DataFrame]:
    """Fill the readings table and the quarantine from one pass over the cells.

    Readings are stored as by ``write_readings``.  The quarantine holds every
    newest cell (row_key, qualifier, value, version) of the row keys whose Time is
    missing or bad, so that they can be repaired and loaded again.  Returns both
    stored tables.
    """
    spark = cells.sparkSession
    newest = F.collect_list(F.struct("qualifier", "value", "version"))
    # Cells move once: both aggregations work on readings that are already together.  The first keeps one version of a cell in memory.
    gathered = latest_cells(cells.repartition("row_key"), family).groupBy("row_key").agg(newest.alias("_cells"))
    named = F.map_from_entries(F.transform(F.filter("_cells", lambda c: c["qualifier"].isNotNull()), lambda c: F.struct(c["qualifier"], c["value"])))
    pick = lambda qualifier: utf8_text(F.try_element_at("_named", F.lit(qualifier)))
    per_key = gathered.withColumn("_named", named).select(
        "row_key",
        *[pick(q).alias(c) for q, c in METRIC_QUALIFIERS],
        signed_digits(pick(TIME_QUALIFIER)).alias("time"),
        "_cells",
    )
    with kept(per_key.withColumn("_cells", F.when(F.col("time").isNull(), F.col("_cells")))) as rows:
        dated = _by_day(rows.where(F.col("time").isNotNull()).select(*READING_COLUMNS), offset)
        dated.write.mode("errorifexists").partitionBy("day").parquet(readings_path)
        bad = rows.where(F.col("time").isNull()).select("row_key", F.inline("_cells"))
        bad.write.mode("errorifexists").parquet(quarantine_path)
    stored = spark.read.schema(dated.schema).parquet(readings_path)
    if view_name:
        stored.createOrReplaceTempView(view_name)
    return stored, spark.read.schema(bad.schema).parquet(quarantine_path)


def in_time_range(rows: DataFrame, start_ms: int, end_ms: int, offset: str = STORAGE_OFFSET) -> DataFrame:
    """Rows with ``start_ms < time < end_ms``; on a stored, date-partitioned table
    the matching ``day`` bound prunes partitions before any file is opened."""
    selected = rows.where((F.col("time") > F.lit(start_ms)) & (F.col("time") < F.lit(end_ms)))
    if "day" in rows.columns:
        minutes = parse_offset(offset)
        first = local_date(F.lit(start_ms), minutes)
        last = local_date(F.lit(end_ms), minutes)
        selected = selected.where(F.col("day").between(first, last))
    return selected


def _temperature(rows: DataFrame) -> Column:
    return numeric_value(F.col("temperature"))


def sensor_cell_versions(cells: DataFrame, family: str = SENSOR_FAMILY) -> DataFrame:
    """Storage report per qualifier: cells, cells holding several versions, versions
    and superseded versions.  Copies of one version count once."""
    per_cell = (
        cells.where(F.col("family") == F.lit(family))
        .groupBy("row_key", "qualifier")
        .agg(F.countDistinct("version").alias("versions"))
    )
    return per_cell.groupBy("qualifier").agg(
        F.count("*").alias("cells"),
        F.count(F.when(F.col("versions") > 1, 1)).alias("multi_version_cells"),
        F.sum("versions").alias("versions"),
        (F.sum("versions") - F.count("*")).alias("superseded"),
    )


# ----------------------------------------------------------------------- statistics


def sensor_mean_temperature(
    rows: DataFrame, start_ms: int = 1576080000000, end_ms: int = 1576771200000
) -> DataFrame:
    """Mean of numeric temperatures with ``start_ms < time < end_ms`` (both ends
    excluded) and how many values it averages.  Defaults are midnight of 12 and
    20 December 2019 at UTC+8."""
    temps = in_time_range(rows, start_ms, end_ms).select(_temperature(rows).alias("t"))
    return temps.agg(F.avg("t").alias("mean_temperature"), F.count("t").alias("n_values"))


def sensor_reading_count(cells: DataFrame, family: str = SENSOR_FAMILY) -> DataFrame:
    """Readings held (valid Time) and row keys quarantined, from one aggregation."""
    per_key = _cells_by_reading(cells, [], family, every_key=True)
    return per_key.agg(
        F.count(F.col("time")).alias("readings"),
        F.count(F.when(F.col("time").isNull(), 1)).alias("quarantined"),
    )


def sensor_trailing_means(
    rows: DataFrame, as_of: _dt.date = _dt.date(2020, 1, 1), offset: str = "+08:00"
) -> DataFrame:
    """Mean temperature over the 7 days, 1 month and 3 months before local midnight
    of ``as_of``; all three periods come from one pass over the readings."""
    bounds = trailing_bounds(as_of, offset)
    temp = _temperature(rows)
    aggs = []
    for name, start, end in bounds:
        inside = (F.col("time") > F.lit(start)) & (F.col("time") < F.lit(end))
        value = F.when(inside, temp)
        aggs += [F.count(value).alias(f"n_{name}"), F.avg(value).alias(f"mean_{name}")]
    oldest = min(start for _, start, _ in bounds)
    newest = max(end for _, _, end in bounds)
    totals = in_time_range(rows, oldest, newest).agg(*aggs)
    periods = F.array(
        *[
            F.struct(
                F.lit(name).alias("period"),
                F.lit(start).cast("bigint").alias("start_ms"),
                F.lit(end).cast("bigint").alias("end_ms"),
                F.col(f"n_{name}").alias("n_values"),
                F.col(f"mean_{name}").alias("mean_temperature"),
            )
            for name, start, end in bounds
        ]
    )
    return totals.select(F.inline(periods))


def sensor_metric_summary(rows: DataFrame) -> DataFrame:
    """Count, mean, min and max of each numeric metric, all from one pass."""
    aggs = []
    for c in NUMERIC_COLUMNS:
        v = numeric_value(F.col(c))
        aggs += [
            F.count(v).alias(f"{c}__n"),
            F.avg(v).alias(f"{c}__mean"),
            F.min(v).alias(f"{c}__min"),
            F.max(v).alias(f"{c}__max"),
        ]
    totals = rows.agg(*aggs)
    metrics = F.array(
        *[
            F.struct(
                F.lit(c).alias("metric"),
                F.col(f"{c}__n").alias("n_values"),
                F.col(f"{c}__mean").alias("mean_value"),
                F.col(f"{c}__min").alias("min_value"),
                F.col(f"{c}__max").alias("max_value"),
            )
            for c in NUMERIC_COLUMNS
        ]
    )
    return totals.select(F.inline(metrics))


def sensor_state_shares(rows: DataFrame) -> DataFrame:
    """Per state metric: readings whose state reads true, false (trimmed, any
    case), other text, or is missing, all from one pass."""
    aggs = []
    for c in STATE_COLUMNS:
        state = F.lower(F.trim(F.col(c)))
        aggs += [
            F.count(F.when(state == F.lit("true"), 1)).alias(f"{c}__true"),
            F.count(F.when(state == F.lit("false"), 1)).alias(f"{c}__false"),
            F.count(F.when(~state.isin("true", "false"), 1)).alias(f"{c}__other"),
            F.count(F.when(F.col(c).isNull(), 1)).alias(f"{c}__missing"),
        ]
    totals = rows.agg(*aggs)
    metrics = F.array(
        *[
            F.struct(
                F.lit(c).alias("metric"),
                F.col(f"{c}__true").alias("true_readings"),
                F.col(f"{c}__false").alias("false_readings"),
                F.col(f"{c}__other").alias("other_readings"),
                F.col(f"{c}__missing").alias("missing_readings"),
            )
            for c in STATE_COLUMNS
        ]
    )
    return totals.select(F.inline(metrics))


def sensor_daily_temperature(rows: DataFrame, offset: str = "+08:00") -> DataFrame:
    """Readings and temperature mean/min/max per calendar day at ``offset``."""
    temp = _temperature(rows)
    return (
        rows.withColumn("day", local_date(F.col("time"), parse_offset(offset)))
        .withColumn("_t", temp)
        .groupBy("day")
        .agg(
            F.count("*").alias("readings"),
            F.count("_t").alias("n_values"),
            F.avg("_t").alias("mean_temperature"),
            F.min("_t").alias("min_temperature"),
            F.max("_t").alias("max_temperature"),
        )
    )


def sensor_temperature_quantiles(rows: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Exact count and approximate 5th, 50th and 95th percentiles of temperature
    (rank error at most n / accuracy; answers are input values)."""
    temps = rows.select(_temperature(rows).alias("t"))
    q = F.percentile_approx("t", [0.05, 0.5, 0.95], accuracy)
    return temps.agg(F.count("t").alias("n_values"), q.alias("q")).select(
        "n_values", F.col("q")[0].alias("p05"), F.col("q")[1].alias("p50"), F.col("q")[2].alias("p95")
    )


def sensor_temperature_outliers(rows: DataFrame, sigmas: float = 3.0) -> DataFrame:
    """Readings whose temperature is more than ``sigmas`` population standard
    deviations from the mean of all readings, with their z-score.

    The mean and deviation come from a scalar subquery: Spark computes them once
    and hands them to the filter as values, with no join or single-partition window.
    """
    temps = rows.select("row_key", "time", _temperature(rows).alias("temperature")).where(
        F.col("temperature").isNotNull()
    )
    mu = temps.select(F.avg("temperature")).scalar()
    sigma = temps.select(F.stddev_pop("temperature")).scalar()
    far = F.abs(F.col("temperature") - mu) > F.lit(sigmas) * sigma
    return temps.where((sigma > 0) & far).select(
        "row_key", "time", "temperature", ((F.col("temperature") - mu) / sigma).alias("z")
    )


# -------------------------------------------------------------------------- devices


def device_of(row_key: Column, prefix_length: int) -> Column:
    """The device that a row key begins with, as text."""
    return F.substring(row_key, 1, prefix_length)


def sensor_device_activity(rows: DataFrame, prefix_length: int = 7, offset: str = STORAGE_OFFSET) -> DataFrame:
    """Readings per device and day, and how many times the mean device of that day they are."""
    day = local_date(F.col("time"), parse_offset(offset))
    counts = rows.groupBy(device_of(F.col("row_key"), prefix_length).alias("device"), day.alias("day")).agg(
        F.count("*").alias("readings")
    )
    means = counts.groupBy(F.col("day").alias("_day")).agg(F.avg("readings").alias("_mean"))
    return counts.join(means, F.col("day").eqNullSafe(F.col("_day"))).select(
        "device", "day", "readings", (F.col("readings") / F.col("_mean")).alias("times_day_mean")
    )


def sensor_device_status(rows: DataFrame, prefix_length: int = 7) -> DataFrame:
    """Per device, the time of its last reading and the last known text of each metric.

    The newest reading that has the metric counts; of readings at the same time,
    the one with the smallest row key."""
    # Inverted bits order times from newest to oldest, the smallest BIGINT included.
    order = F.struct(F.bitwise_not(F.col("time")), F.col("row_key"))
    newest = [F.min_by(c, F.when(F.col(c).isNotNull(), order)).alias(c) for c in METRIC_COLUMNS]
    return rows.groupBy(device_of(F.col("row_key"), prefix_length).alias("device")).agg(
        F.max("time").alias("last_time"), *newest
    )


def known_state(text: Column) -> Column:
    """True or false if the text says so (trimmed, any case), else null."""
    state = F.lower(F.trim(text))
    return F.when(state.isin("true", "false"), state == "true")


def temperature_with_door_state(rows: DataFrame, prefix_length: int = 7) -> DataFrame:
    """Each numeric temperature with the device's last known door state, however old, and when it was read.

    States are carried over the readings of a device day by day, and then from
    day to day, so a device with most of the readings is spread over its days.
    Of several states at the same time, that of the smallest row key counts.
    """
    checkpoint_root(rows.sparkSession)
    day = F.floor(F.col("time") / MS_PER_DAY)
    known = rows.select("row_key", device_of(F.col("row_key"), prefix_length).alias("device"), "time", _temperature(rows).alias("temperature"), known_state(F.col("door_state")).alias("door"), day.alias("day")).checkpoint()
    same_time = Window.partitionBy("device", "day", "time").orderBy("row_key").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    here = F.first("door", ignorenulls=True).over(same_time)
    stated = known.withColumn("here", here).withColumn("here", F.when(F.col("here").isNotNull(), F.struct(F.col("here").alias("door_state"), F.col("time").alias("door_time"))))
    within_day = Window.partitionBy("device", "day").orderBy("time").rowsBetween(Window.unboundedPreceding, 0)
    carried = stated.withColumn("here", F.last("here", ignorenulls=True).over(within_day)).where("temperature is not null")
    earlier_days = Window.partitionBy("device").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    first_key = F.min_by("door", F.when(F.col("door").isNotNull(), F.struct(F.bitwise_not("time"), "row_key")))
    last_of_day = known.groupBy("device", "day").agg(first_key.alias("door_state"), F.max(F.when(F.col("door").isNotNull(), F.col("time"))).alias("door_time"))
    last_of_day = last_of_day.withColumn("last", F.when(F.col("door_state").isNotNull(), F.struct("door_state", "door_time")))
    before = last_of_day.select("device", "day", F.last("last", ignorenulls=True).over(earlier_days).alias("before"))
    state = F.coalesce("here", "before")
    return carried.join(before, ["device", "day"]).select("row_key", "device", "time", "temperature", state["door_state"].alias("door_state"), state["door_time"].alias("door_time"))


# ------------------------------------------------------------------ table-level jobs


def _cells(spark: SparkSession, folder: str) -> DataFrame:
    return Tables(spark, folder).device_cells


def sensor_cells_latest_job(spark: SparkSession, folder: str) -> DataFrame:
    return latest_cells(_cells(spark, folder))


def sensor_cell_versions_job(spark: SparkSession, folder: str) -> DataFrame:
    return sensor_cell_versions(_cells(spark, folder))


def _loaded(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    store = scratch_path(spark, "sensor-store")
    return load_readings(_cells(spark, folder), f"{store}/readings", f"{store}/quarantine")


def sensor_readings_pivot_job(spark: SparkSession, folder: str) -> DataFrame:
    """The readings table, after loading it and the quarantine."""
    return _loaded(spark, folder)[0].select(*READING_COLUMNS)


def sensor_store_load_job(spark: SparkSession, folder: str) -> DataFrame:
    """The quarantine, after loading it and the readings table."""
    return _loaded(spark, folder)[1]


def sensor_device_activity_job(spark: SparkSession, folder: str) -> DataFrame:
    return sensor_device_activity(readings(_cells(spark, folder), []))


def sensor_device_status_job(spark: SparkSession, folder: str) -> DataFrame:
    return sensor_device_status(readings(_cells(spark, folder)))


def temperature_with_door_state_job(spark: SparkSession, folder: str) -> DataFrame:
    return temperature_with_door_state(readings(_cells(spark, folder), ["temperature", "door_state"]))


def sensor_mean_temperature_job(spark: SparkSession, folder: str) -> DataFrame:
    return sensor_mean_temperature(readings(_cells(spark, folder), ["temperature"]))


def sensor_reading_count_job(spark: SparkSession, folder: str) -> DataFrame:
    return sensor_reading_count(_cells(spark, folder))


def sensor_trailing_means_job(spark: SparkSession, folder: str) -> DataFrame:
    return sensor_trailing_means(readings(_cells(spark, folder), ["temperature"]))


def sensor_metric_summary_job(spark: SparkSession, folder: str) -> DataFrame:
    return sensor_metric_summary(readings(_cells(spark, folder), NUMERIC_COLUMNS))


def sensor_state_shares_job(spark: SparkSession, folder: str) -> DataFrame:
    return sensor_state_shares(readings(_cells(spark, folder), STATE_COLUMNS))


def sensor_daily_temperature_job(spark: SparkSession, folder: str) -> DataFrame:
    return sensor_daily_temperature(readings(_cells(spark, folder), ["temperature"]))


def sensor_temperature_quantiles_job(spark: SparkSession, folder: str) -> DataFrame:
    return sensor_temperature_quantiles(readings(_cells(spark, folder), ["temperature"]))


def sensor_temperature_outliers_job(spark: SparkSession, folder: str) -> DataFrame:
    return sensor_temperature_outliers(readings(_cells(spark, folder), ["temperature"]))
