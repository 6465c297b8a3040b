"""Click decoding, totals, windows and reports."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same_rows, table_folder
from tidemark.plans import clicks, clicks_sql

CASES = [
    ("click_message_decode", clicks.click_message_decode_job, clicks_sql.CLICK_MESSAGE_DECODE_SQL),
    ("click_batch_sums", clicks.click_batch_sums_job, clicks_sql.CLICK_BATCH_SUMS_SQL),
    ("user_running_totals", clicks.user_running_totals_job, clicks_sql.USER_RUNNING_TOTALS_SQL),
    ("platform_sliding_windows", clicks.platform_sliding_windows_job, clicks_sql.PLATFORM_SLIDING_WINDOWS_SQL),
    ("platform_windows_zero_filled", clicks.platform_windows_zero_filled_job, clicks_sql.PLATFORM_WINDOWS_ZERO_FILLED_SQL),
    ("platform_window_double_totals", clicks.platform_window_double_totals_job, clicks_sql.PLATFORM_WINDOW_DOUBLE_TOTALS_SQL),
    ("top_clickers", clicks.top_clickers_job, clicks_sql.TOP_CLICKERS_SQL),
    ("user_platform_totals", clicks.user_platform_totals_job, clicks_sql.USER_PLATFORM_TOTALS_SQL),
    ("platform_minute_totals", clicks.platform_minute_totals_job, clicks_sql.PLATFORM_MINUTE_TOTALS_SQL),
    ("click_late_arrivals", clicks.click_late_arrivals_job, clicks_sql.CLICK_LATE_ARRIVALS_SQL),
    ("click_reject_reasons", clicks.click_reject_reasons_job, clicks_sql.CLICK_REJECT_REASONS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_matches_reference_sql(spark, name, job, sql, scale):
    folder = table_folder(scale)
    assert_same_rows(job(spark, folder), folder, sql)


MESSAGE_SCHEMA = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp"
T0 = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)


def _messages(spark, values):
    rows = [(None, None if v is None else v.encode("utf-8"), "t", 0, i, T0) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, MESSAGE_SCHEMA)


def test_decode_rules(spark):
    # Made-up message values, valid and deliberately broken.
    good = [
        '{"uid":"a","event_time":"1000","os_type":"PC","click_count":7}',
        '{"uid":"a","event_time":1000,"os_type":"PC","click_count":7.0}',
        '{"uid":"a","event_time":"1000","os_type":"PC","click_count":"7"}',
        '{"uid":"ä b","event_time":"1000","os_type":"","click_count":0,"extra":[1]}',
    ]
    bad = [
        None,
        '{"uid":"a","event_t',
        '[1,2]',
        '{"event_time":"1000","os_type":"PC","click_count":7}',
        '{"uid":"","event_time":"1000","os_type":"PC","click_count":7}',
        '{"uid":5,"event_time":"1000","os_type":"PC","click_count":7}',
        '{"uid":"a","event_time":"1000","os_type":"PC","click_count":7.5}',
        '{"uid":"a","event_time":"1000","os_type":"PC","click_count":"x"}',
        '{"uid":"a","event_time":"1000","os_type":"PC","click_count":true}',
        '{"uid":"a","event_time":"10.5","os_type":"PC","click_count":1}',
        '{"uid":"a","event_time":"1000","click_count":1}',
        '{"uid":"a","event_time":"1000","os_type":3,"click_count":1}',
    ]
    msgs = _messages(spark, good + bad)
    got = clicks.decode_clicks(msgs).orderBy("offset").collect()
    assert [r.click_count for r in got] == [7, 7, 7, 0]
    assert [r.event_time for r in got] == [1000] * 4
    assert got[3].uid == "ä b" and got[3].os_type == ""
    rejected = clicks.rejected_messages(msgs).collect()
    assert sorted(r.offset for r in rejected) == list(range(len(good), len(good) + len(bad)))
    reasons = [r.reason for r in sorted(rejected, key=lambda r: r.offset)]
    assert reasons == [
        "null value", "not a JSON object", "not a JSON object", "bad uid", "bad uid", "bad uid",
        "bad click_count", "bad click_count", "bad click_count", "bad event_time", "bad os_type", "bad os_type",
    ]
    with pytest.raises(Exception, match="bad click message"):
        clicks.decode_clicks(msgs, on_error="fail").collect()


def test_redelivered_copies_count_once(spark):
    v = '{"uid":"a","event_time":"1000","os_type":"PC","click_count":2}'
    rows = [(None, v.encode(), "t", 0, 5, T0)] * 3 + [(None, v.encode(), "t", 1, 5, T0)]
    msgs = spark.createDataFrame(rows, MESSAGE_SCHEMA)
    totals = clicks.user_running_totals(clicks.valid_messages(msgs)).collect()
    assert [(r.uid, r.click_count, r.messages) for r in totals] == [("a", 4, 2)]


def _events(spark, triples):
    rows = [(uid, sec * 1000, os, n, "t", 0, i, T0) for i, (sec, uid, os, n) in enumerate(triples)]
    return spark.createDataFrame(
        rows, "uid string, event_time bigint, os_type string, click_count bigint, topic string, partition int, offset bigint, timestamp timestamp"
    )


WINDOW_EVENTS = [(1, "a", "PC", 3), (6, "b", "IOS", 2), (21, "a", "IOS", 1)]


def test_sliding_windows_edge_case(spark):
    events = _events(spark, WINDOW_EVENTS)
    sparse = {(r.window_end.second, r.os_type): r.click_count for r in clicks.platform_sliding_windows(events).collect()}
    assert sparse == {(5, "PC"): 3, (10, "PC"): 3, (10, "IOS"): 2, (15, "IOS"): 2, (25, "IOS"): 1, (30, "IOS"): 1}
    filled = {(r.window_end.second, r.os_type): r.click_count for r in clicks.platform_windows_zero_filled(events).collect()}
    assert filled == {**sparse, (15, "PC"): 0, (20, "PC"): 0, (25, "PC"): 0, (30, "PC"): 0, (20, "IOS"): 0}
    doubled = {r.os_type: r.click_count for r in clicks.platform_window_double_totals(events).collect()}
    assert doubled == {"PC": 6, "IOS": 6}
    totals = {r.uid: r.click_count for r in clicks.user_running_totals(events).collect()}
    assert totals == {"a": 4, "b": 2}


def test_windows_with_uneven_length_match_brute_force(spark):
    triples = [(s, "u", ["PC", "IOS"][s % 2], s % 4) for s in range(0, 60, 3)]
    events = _events(spark, triples)
    length, slide = 7_000, 3_000
    got = {(r.window_end, r.os_type): r.click_count
           for r in clicks.platform_sliding_windows(events, length, slide).collect()}
    expected = {}
    for sec, _, os, n in triples:
        t = sec * 1000
        for end in range(0, 80_000, slide):
            if end - length <= t < end:
                key = (dt.datetime.fromtimestamp(end / 1000, dt.timezone.utc).replace(tzinfo=None), os)
                expected[key] = expected.get(key, 0) + n
    assert got == expected


def test_publish_round_trip(spark):
    folder = table_folder("sf0.001")
    events = clicks.click_message_decode_job(spark, folder)
    published = clicks.publish_clicks(events)
    assert published.where(F.col("key").isNotNull()).count() == 0
    as_messages = published.select(
        "key", "value", F.lit("t").alias("topic"), F.lit(0).alias("partition"),
        F.monotonically_increasing_id().alias("offset"), F.current_timestamp().alias("timestamp"))
    back = clicks.decode_clicks(as_messages).select("uid", "event_time", "os_type", "click_count")
    original = events.select("uid", "event_time", "os_type", "click_count")
    assert back.exceptAll(original).count() == 0 and original.exceptAll(back).count() == 0


def test_approx_users_within_five_percent(spark):
    folder = table_folder("sf0.01")
    events = clicks.click_message_decode_job(spark, folder)
    hour = F.timestamp_millis(F.floor(F.col("event_time") / 3600000).cast("bigint") * 3600000)
    exact = {(r.hour, r.os_type): (r.m, r.u) for r in events.groupBy(hour.alias("hour"), "os_type").agg(
        F.count("*").alias("m"), F.countDistinct("uid").alias("u")).collect()}
    got = clicks.approx_distinct_users_per_platform(events).collect()
    assert len(got) == len(exact)
    for r in got:
        m, u = exact[(r.hour, r.os_type)]
        assert r.messages == m and abs(r.approx_users - u) <= 0.05 * u


def test_only_one_json_object_with_a_usable_time_is_accepted(spark):
    """Made-up messages: text after the object, numbers as strings, and times no timestamp can hold."""
    from tidemark.functions.clickjson import with_decoded_click

    good = '{"uid":"u","event_time":"1709251200123","os_type":"PC","click_count":%s}'
    cases = {
        good % 3: 3,
        good % '"1e3"': 1000,
        good % "1e3": 1000,
        good % '"7\\n"': None,
        good % 3 + " garbage": None,
        good % 3 + "}": None,
        good % 3 + '{"a":1}': None,
        good % 3 + ',"end"': None,
        good % 3 + ',"end"]': None,
        good % 3 + ',"end"] garbage': None,
        (good % 3).replace("1709251200123", "1709251200123000000"): None,
    }
    rows = spark.createDataFrame([(bytearray(text.encode()),) for text in cases], "value binary")
    got = {bytes(r.value).decode(): r["_click"] for r in with_decoded_click(rows).collect()}
    assert {text: click.click_count if click.ok else None for text, click in got.items()} == cases
