"""Calendar helpers used for query bounds."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tidemark.functions.timeparts import add_months, local_date, parse_offset, seconds_to_month, trailing_bounds


def test_add_months_clamps_to_month_end():
    assert add_months(dt.date(2020, 3, 31), -1) == dt.date(2020, 2, 29)
    assert add_months(dt.date(2019, 12, 31), 2) == dt.date(2020, 2, 29)
    assert add_months(dt.date(2020, 1, 1), -3) == dt.date(2019, 10, 1)


def test_offsets_and_trailing_bounds():
    assert parse_offset("+08:00") == 480 and parse_offset("-0800") == -480
    bounds = {name: (start, end) for name, start, end in trailing_bounds(dt.date(2020, 1, 1), "+08:00")}
    end = 1577808000000  # 2020-01-01 00:00 at +08:00
    assert bounds["7d"] == (end - 7 * 86_400_000, end)
    assert bounds["1m"] == (1575129600000, end)  # 2019-12-01 00:00 at +08:00
    assert bounds["3m"] == (1569859200000, end)  # 2019-10-01 00:00 at +08:00


def test_dates_do_not_depend_on_session_zone(spark):
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        row = spark.range(1).select(
            local_date(F.lit(1577808000000 - 1), 480).alias("before"),
            local_date(F.lit(1577808000000), 480).alias("at"),
            seconds_to_month(F.lit(1580515199)).alias("month"),
        ).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert row.before == dt.date(2019, 12, 31) and row.at == dt.date(2020, 1, 1)
    assert row.month == "2020-01"


def test_reports_do_not_depend_on_session_zone(spark, tiny):
    from pyspark.sql.types import TimestampType

    from tidemark.plans import clicks, ratings, sensors, weblogs

    jobs = [
        weblogs.requests_per_hour_job, clicks.click_batch_sums_job, clicks.platform_minute_totals_job,
        sensors.sensor_daily_temperature_job, ratings.ratings_per_month_job, clicks.platform_sliding_windows_job,
    ]

    def snapshot():
        out = []
        for job in jobs:
            df = job(spark, tiny)
            cols = [F.unix_micros(c.name).alias(c.name) if isinstance(c.dataType, TimestampType) else F.col(c.name)
                    for c in df.schema.fields]
            out.append(sorted(tuple(r) for r in df.select(*cols).collect()))
        return out

    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        expected = snapshot()
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        assert snapshot() == expected
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
