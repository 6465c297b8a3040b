"""Sensor cell scans, the reading pivot and temperature statistics."""

from __future__ import annotations

import re

import pytest

from tests.oracle import assert_same_rows, table_folder
from tidemark.plans import sensors, sensors_sql

CASES = [
    ("sensor_cells_latest", sensors.sensor_cells_latest_job, sensors_sql.SENSOR_CELLS_LATEST_SQL),
    ("sensor_mean_temperature", sensors.sensor_mean_temperature_job, sensors_sql.SENSOR_MEAN_TEMPERATURE_SQL),
    ("sensor_reading_count", sensors.sensor_reading_count_job, sensors_sql.SENSOR_READING_COUNT_SQL),
    ("sensor_trailing_means", sensors.sensor_trailing_means_job, sensors_sql.SENSOR_TRAILING_MEANS_SQL),
    ("sensor_metric_summary", sensors.sensor_metric_summary_job, sensors_sql.SENSOR_METRIC_SUMMARY_SQL),
    ("sensor_daily_temperature", sensors.sensor_daily_temperature_job, sensors_sql.SENSOR_DAILY_TEMPERATURE_SQL),
    ("sensor_temperature_outliers", sensors.sensor_temperature_outliers_job, sensors_sql.SENSOR_TEMPERATURE_OUTLIERS_SQL),
    ("sensor_cell_versions", sensors.sensor_cell_versions_job, sensors_sql.SENSOR_CELL_VERSIONS_SQL),
    ("sensor_state_shares", sensors.sensor_state_shares_job, sensors_sql.SENSOR_STATE_SHARES_SQL),
    ("temperature_with_door_state", sensors.temperature_with_door_state_job, sensors_sql.TEMPERATURE_WITH_DOOR_STATE_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_matches_reference_sql(spark, name, job, sql, scale):
    folder = table_folder(scale)
    assert_same_rows(job(spark, folder), folder, sql)


def _brute_readings(rows):
    """Independent pivot: newest info cell per (row_key, qualifier), then one dict per reading."""
    newest = {}
    for r in rows:
        if r.family != "info":
            continue
        key = (r.row_key, r.qualifier)
        if key not in newest or r.version > newest[key][0]:
            newest[key] = (r.version, bytes(r.value))
    by_key = {}
    for (row_key, qualifier), (_, value) in newest.items():
        by_key.setdefault(row_key, {})[qualifier] = value.decode("utf-8", errors="replace")
    out = {}
    for row_key, cells in by_key.items():
        t = cells.get("Time")
        if t is None or not re.fullmatch(r"-?[0-9]+", t):
            continue
        values = [cells.get(q) for q, _ in sensors.METRIC_QUALIFIERS]
        out[row_key] = tuple(values) + (int(t),)
    return out


def test_pivot_equals_brute_force(spark):
    cells = spark.read.parquet(f"{table_folder('odd')}/device_cells.parquet")
    expected = _brute_readings(cells.collect())
    got = {r.row_key: tuple(r)[1:] for r in sensors.readings(cells).collect()}
    assert got.keys() == expected.keys()
    # Compare cells that decode without replacement exactly; invalid bytes only need U+FFFD.
    for key, row in expected.items():
        for a, b in zip(got[key], row):
            if isinstance(b, str) and "�" in b:
                assert "�" in a
            else:
                assert a == b
    assert list(sensors.readings(cells).columns) == sensors.READING_COLUMNS


def _cells(spark, readings, extra=()):
    """Made-up sensor cells: one reading per (time, temperature) pair plus a humidity cell."""
    rows = []
    for i, (time, temp) in enumerate(readings):
        key = f"k{i:03d}"
        if time is not None:
            rows.append((key, "info", "Time", str(time).encode(), 2))
        if temp is not None:
            rows.append((key, "info", "Temperature", temp.encode(), 2))
        rows.append((key, "info", "Humidity::value", b"50", 2))
    rows.extend(extra)
    return spark.createDataFrame(rows, "row_key string, family string, qualifier string, value binary, version bigint")


def test_mean_temperature_edge_case(spark):
    cells = _cells(spark, [(1000, "90"), (1001, "20.5"), (1500, None), (1600, "n/a"), (1999, "21.5"), (2000, "90")])
    row = sensors.sensor_mean_temperature(sensors.readings(cells), 1000, 2000).first()
    assert (row.mean_temperature, row.n_values) == (21.0, 2)
    empty = sensors.sensor_mean_temperature(sensors.readings(cells), 5000, 6000).first()
    assert (empty.mean_temperature, empty.n_values) == (None, 0)


def test_newer_version_and_family_rules(spark):
    extra = [
        ("k000", "info", "Temperature", b"999.0", 1),
        ("k000", "meta", "Temperature", b"-50", 9),
        ("k000", "info", "Temperature", b" 21.5", 3),
    ]
    cells = _cells(spark, [(1000, "20.0")], extra)
    row = sensors.readings(cells).first()
    assert row.temperature == " 21.5"
    assert sensors.sensor_mean_temperature(sensors.readings(cells), 0, 5000).first().mean_temperature == 21.5


def test_missing_time_is_quarantined_or_fails(spark):
    cells = _cells(spark, [(1000, "20.0"), (None, "21.0"), ("12x", "22.0")])
    assert sensors.readings(cells).count() == 1
    assert sorted(r.row_key for r in sensors.quarantined_readings(cells).collect()) == ["k001", "k002"]
    assert tuple(sensors.sensor_reading_count(cells).first()) == (1, 2)
    with pytest.raises(Exception, match="without a valid Time"):
        sensors.readings(cells, on_error="fail").collect()


def test_numeric_rule(spark):
    texts = ["21.5", " 21.5", "-3", "+4.", ".5", "1e3", "NaN", "n/a", "", "ERR", "TRUE", "1e999", "�"]
    cells = _cells(spark, [(1000 + i, t) for i, t in enumerate(texts)])
    got = {r.time: r.n for r in sensors.sensor_daily_temperature(sensors.readings(cells)).collect()} if False else None
    summary = {r.metric: r for r in sensors.sensor_metric_summary(sensors.readings(cells)).collect()}
    t = summary["temperature"]
    assert t.n_values == 6
    assert t.min_value == -3.0 and t.max_value == 1000.0
    assert len(summary) == 15


def test_quantiles_within_rank_bound(spark):
    folder = table_folder("sf0.01")
    rows = sensors.readings(spark.read.parquet(f"{folder}/device_cells.parquet"), ["temperature"])
    from tidemark.functions.numeric import numeric_value
    from pyspark.sql import functions as F
    temps = sorted(r.t for r in rows.select(numeric_value(F.col("temperature")).alias("t")).collect() if r.t is not None)
    n = len(temps)
    got = sensors.sensor_temperature_quantiles(rows).first()
    assert got.n_values == n
    for q, value in zip((0.05, 0.5, 0.95), (got.p05, got.p50, got.p95)):
        positions = [i for i, v in enumerate(temps) if v == value]
        assert positions
        assert min(abs(p - q * n) for p in positions) <= 0.01 * n


def test_stored_readings_prune_date_partitions(spark, scratch_dir):
    folder = table_folder("sf0.001")
    cells = spark.read.parquet(f"{folder}/device_cells.parquet")
    stored = sensors.write_readings(spark, cells, f"{scratch_dir}/readings")
    assert stored.count() == sensors.readings(cells).count()
    assert spark.sql("SELECT count(*) FROM sensors").first()[0] == stored.count()
    direct = sensors.sensor_mean_temperature(sensors.readings(cells)).first()
    query = sensors.sensor_mean_temperature(stored)
    plan = query._jdf.queryExecution().executedPlan().toString()
    partition_filters = [line.split("PartitionFilters: ")[1] for line in plan.split("\n") if "PartitionFilters: [" in line]
    assert any("day" in f and f != "[]" for f in partition_filters), plan
    got = query.first()
    assert got.n_values == direct.n_values
    assert got.mean_temperature == pytest.approx(direct.mean_temperature)


def test_quantiles_and_outliers_on_no_values(spark):
    cells = _cells(spark, [(1000, "n/a"), (1001, None)])
    rows = sensors.readings(cells, ["temperature"])
    assert tuple(sensors.sensor_temperature_quantiles(rows).first()) == (0, None, None, None)
    assert sensors.sensor_temperature_outliers(rows).count() == 0
    same = sensors.readings(_cells(spark, [(1000, "20.0"), (1001, "20.0")]), ["temperature"])
    assert sensors.sensor_temperature_outliers(same).count() == 0
