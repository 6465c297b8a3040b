"""One-pass loads and the reports on devices, visits and lost clicks, on small made-up rows."""

from __future__ import annotations

import datetime as dt

import pytest

from tests.oracle import assert_same_rows, table_folder
from tidemark.plans import clicks, offsets, offsets_sql, sensors, sensors_sql, weblogs, weblogs_sql

CELLS = "row_key string, family string, qualifier string, value binary, version bigint"


def cell(key, qualifier, value, version=1):
    return key, "info", qualifier, value, version


@pytest.mark.parametrize(
    "job, sql",
    [
        (sensors.sensor_store_load_job, sensors_sql.SENSOR_STORE_LOAD_SQL),
        (sensors.sensor_device_activity_job, sensors_sql.SENSOR_DEVICE_ACTIVITY_SQL),
        (offsets.lost_click_audit_job, offsets_sql.LOST_CLICK_AUDIT_SQL),
        (weblogs.client_visits_job, weblogs_sql.CLIENT_VISITS_SQL),
    ],
)
@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_reports_match_reference_sql(spark, job, sql, scale):
    folder = table_folder(scale)
    assert_same_rows(job(spark, folder), folder, sql)


def test_sensor_load_splits_good_and_bad_readings(spark, scratch_dir):
    rows = [
        cell("0000001a", "Time", b"10"), cell("0000001a", "Temperature", b"20"), cell("0000001a", "Temperature", b"21", 2),
        cell("0000001b", "Time", b"10\n"), cell("0000001b", "Other", None), cell("0000001c", "Temperature", b"x"),
        cell("0000002a", "Time", b"-9223372036854775808"),
    ]
    good, bad = sensors.load_readings(spark.createDataFrame(rows, CELLS), f"{scratch_dir}/r", f"{scratch_dir}/q")
    assert {(r.row_key, r.temperature, r.day) for r in good.collect()} == {("0000001a", "21", dt.date(1970, 1, 1)), ("0000002a", None, None)}
    assert {(r.row_key, r.qualifier) for r in bad.collect()} == {("0000001b", "Time"), ("0000001b", "Other"), ("0000001c", "Temperature")}
    assert spark.table("sensors").count() == 2
    activity = {r.device: (r.day, r.readings, r.times_day_mean) for r in sensors.sensor_device_activity(good).collect()}
    assert activity == {"0000001": (dt.date(1970, 1, 1), 1, 1.0), "0000002": (None, 1, 1.0)}


def test_load_of_empty_tables(spark, scratch_dir):
    good, bad = sensors.load_readings(spark.createDataFrame([], CELLS), f"{scratch_dir}/r", f"{scratch_dir}/q")
    assert good.count() == bad.count() == 0


def test_device_status_takes_last_known_values(spark):
    blank = dict.fromkeys(sensors.METRIC_COLUMNS)
    rows = [
        {**blank, "row_key": "0000001b", "time": 5, "temperature": "old", "level": "1"},
        {**blank, "row_key": "0000001c", "time": 9, "temperature": "late key"},
        {**blank, "row_key": "0000001a", "time": 9, "temperature": ""},
        {**blank, "row_key": "01", "time": -(2**63), "level": "n/a"},
    ]
    schema = ", ".join(["row_key string", *[f"{c} string" for c in sensors.METRIC_COLUMNS], "time bigint"])
    found = {r.device: r for r in sensors.sensor_device_status(spark.createDataFrame(rows, schema)).collect()}
    assert (found["0000001"].last_time, found["0000001"].temperature, found["0000001"].level) == (9, "", "1")
    assert (found["01"].last_time, found["01"].level, found["01"].humidity) == (-(2**63), "n/a", None)


def test_click_load_keeps_every_message_once(spark, scratch_dir):
    good = b'{"uid": "u", "event_time": "1", "os_type": "a", "click_count": 2}'
    rows = [("t", 0, 0, good), ("t", 0, 0, good), ("t", 0, 1, b"broken"), ("t", 0, 2, None)]
    messages = spark.createDataFrame([(*r, dt.datetime(2020, 1, 1)) for r in rows], "topic string, partition int, offset bigint, value binary, timestamp timestamp")
    events, rejects = clicks.load_click_messages(messages, f"{scratch_dir}/e", f"{scratch_dir}/r")
    assert [(r.uid, r.click_count, r.offset) for r in events.collect()] == [("u", 2, 0)]
    assert {(r.offset, r.value and bytes(r.value), r.reason) for r in rejects.collect()} == {(1, b"broken", "not a JSON object"), (2, None, "null value")}


def test_visits_end_after_the_gap(spark):
    times = ["01/Jan/2020:23:50:00", "02/Jan/2020:00:20:00", "02/Jan/2020:00:50:01"]
    logs = spark.createDataFrame([("a", f"{t} +0000", f"/{i}", 1) for i, t in enumerate(times)] + [("a", f"{times[0]} +0000", "/!", 5), ("a", "31/Feb/2020:00:00:00 +0000", "/", 1)], "ip_address string, date_time string, endpoint string, content_size bigint")
    visits = sorted((r.visit_start, r.visit_end, r.requests, r.bytes, r.landing_endpoint, r.exit_endpoint) for r in weblogs.client_visits(logs).collect())
    first, second, third = (dt.datetime.strptime(t, "%d/%b/%Y:%H:%M:%S") for t in times)
    assert visits == [(first, second, 3, 7, "/!", "/1"), (third, third, 1, 1, "/2", "/2")]
