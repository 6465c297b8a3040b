"""Streaming jobs: stream equals batch, and crashes and restarts neither lose nor repeat work."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from tests.streaming_support import land_in_pieces
from tidemark.plans import clicks, weblogs
from tidemark.streaming import clickjobs, logjobs
from tidemark.streaming.parts import FINISHED, BatchTables

MESSAGE_SCHEMA = "seq bigint, key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp"
T0 = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)


def _made_up_messages(spark, n=600, shuffle=False, seed=7):
    """Invented click messages: 4 partitions, some redelivered copies and bad values."""
    rng = random.Random(seed)
    rows = []
    uids = ["u1", "u2", "u3", "u4", "u5"]
    for i in range(n):
        part = i % 4
        offset = 100 * (part + 1) + i // 4
        event_ms = 1_709_251_200_000 + i * 700
        if i % 97 == 5:
            value = b'{"uid":"u1","event_t'
        else:
            count = rng.choice(["3", "3.0", '"3"', "0", "7"])
            value = (
                '{"uid":"%s","event_time":"%d","os_type":"%s","click_count":%s}'
                % (rng.choice(uids), event_ms, rng.choice(["PC", "IOS", "Android"]), count)
            ).encode()
        rows.append([None, value, "user_events", part, offset, T0 + dt.timedelta(milliseconds=event_ms - 1_709_251_200_000 + rng.randint(0, 9000))])
    copies = [list(rows[j]) for j in range(0, n, 13)]
    rows.extend(copies)
    if shuffle:
        rng.shuffle(rows)
    return spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], MESSAGE_SCHEMA)


def _batch_events(messages):
    return clicks.valid_messages(messages.drop("seq"))


def _as_dict(df, key, value):
    return {tuple(r[k] for k in key) if isinstance(key, list) else r[key]: r[value] for r in df.collect()}


@pytest.mark.parametrize("shuffle", [False, True])
def test_user_totals_stream_equals_batch(spark, scratch_dir, shuffle):
    messages = _made_up_messages(spark, shuffle=shuffle)
    source = land_in_pieces(messages, f"{scratch_dir}/in", 5)
    store = BatchTables(spark, f"{scratch_dir}/store")
    clickjobs.run_available(spark, clickjobs.UserTotalsSink(store), source, f"{scratch_dir}/ckpt")
    got = _as_dict(clickjobs.read_user_totals(store), "uid", "click_count")
    expected = _as_dict(clicks.user_running_totals(_batch_events(messages)), "uid", "click_count")
    assert got == expected
    assert spark.read.parquet(f"{scratch_dir}/store/{FINISHED}").count() == 5
    assert clickjobs.read_rejects(store).count() == clicks.rejected_messages(clicks.distinct_messages(messages.drop("seq"))).count()


class _Breaks(BatchTables):
    """Fails once in its third batch, before or after the batch's rows count."""

    def __init__(self, spark, folder, after):
        super().__init__(spark, folder)
        self.after, self.broken = after, False

    def finish(self, part):
        breaks = part.startswith(f"{2:012d}") and not self.broken
        self.broken |= breaks
        if not breaks or self.after:
            super().finish(part)
        if breaks:
            raise RuntimeError("injected crash")


def _lists(events):
    by_key = {}
    for r in clicks.platform_windows_zero_filled(events).collect():
        by_key.setdefault(r.os_type, []).append((r.window_end, r.click_count))
    return {(key, position, str(count)) for key, items in by_key.items() for position, (_, count) in enumerate(sorted(items, reverse=True))}


def _rows(frame):
    return set(map(tuple, frame.collect()))


# Each sink, what its reader gives, and the same from all messages at once.
SINKS = {
    "totals": (clickjobs.UserTotalsSink, lambda t: _rows(clickjobs.read_user_totals(t)), lambda e: _rows(clicks.user_running_totals(e).select("uid", "click_count"))),
    "counters": (clickjobs.HashCountersSink, lambda t: _rows(clickjobs.read_hash_counters(t).select("field", "value")), lambda e: _rows(clicks.user_running_totals(e).select("uid", "click_count"))),
    "platform totals": (clickjobs.PlatformWindowsSink, lambda t: _rows(clickjobs.read_platform_totals(t)), lambda e: _rows(clicks.platform_window_double_totals(e))),
    "platform lists": (clickjobs.PlatformWindowsSink, lambda t: _rows(clickjobs.read_history_lists(t)), _lists),
    "archive": (clickjobs.ClickArchiveSink, lambda t: _rows(clickjobs.read_archive(t).drop("event_hour")), _rows),
    "silent users": (lambda t: clickjobs.SilentUsersSink(t, 9000), lambda t: _rows(clickjobs.read_silent_users(t, 9000)), lambda e: _rows(clicks.silent_users(clicks.user_activity(e, 9000), 9000))),
    "switches": (lambda t: clickjobs.PlatformSwitchesSink(t, 2000), lambda t: _rows(clickjobs.read_platform_switches(t)), lambda e: _rows(clicks.platform_switches(e, 2000))),
}


@pytest.mark.parametrize("name", SINKS)
@pytest.mark.parametrize("after", [False, True], ids=["before rows count", "after rows count"])
def test_crashes_and_new_checkpoints_change_nothing(spark, scratch_dir, name, after):
    sink, read, at_once = SINKS[name]
    messages = _made_up_messages(spark, n=400, shuffle=after)
    source = land_in_pieces(messages, f"{scratch_dir}/in", 4)
    tables = BatchTables(spark, f"{scratch_dir}/tables")
    breaking = _Breaks(spark, tables.folder, after)
    with pytest.raises(Exception, match="injected crash"):
        clickjobs.run_available(spark, sink(breaking), source, f"{scratch_dir}/ckpt")
    assert breaking.broken
    expected = at_once(_batch_events(messages))
    clickjobs.run_available(spark, sink(tables), source, f"{scratch_dir}/ckpt")
    assert read(tables) == expected and expected
    # A new checkpoint reads every file again; the offsets already counted keep the result as it is.
    clickjobs.run_available(spark, sink(tables), source, f"{scratch_dir}/ckpt-new")
    assert read(tables) == expected


def test_hash_counters(spark, scratch_dir):
    messages = _made_up_messages(spark, n=300)
    source = land_in_pieces(messages, f"{scratch_dir}/in", 3)
    store = BatchTables(spark, f"{scratch_dir}/store")
    clickjobs.run_available(spark, clickjobs.HashCountersSink(store), source, f"{scratch_dir}/ckpt")
    rows = clickjobs.read_hash_counters(store).collect()
    assert {r.hash_key for r in rows} == {"app::user:click"}
    expected = _as_dict(clicks.user_running_totals(_batch_events(messages)), "uid", "click_count")
    assert {r.field: r.value for r in rows} == expected


def test_resumable_totals_start_from_ledger(spark, scratch_dir):
    messages = _made_up_messages(spark)
    source = land_in_pieces(messages, f"{scratch_dir}/in", 4)
    ledger = spark.createDataFrame(
        [("click-totals", "user_events", 0, 150), ("click-totals", "user_events", 1, 230), ("other", "user_events", 2, 999)],
        "group_id string, topic string, partition int, until_offset bigint",
    )
    prior = spark.createDataFrame([("u1", "10"), ("u1", "12"), ("u9", "5"), (None, "4")], "uid string, click_count string")
    store = BatchTables(spark, f"{scratch_dir}/store")
    sink = clickjobs.ResumableTotalsSink(store)
    sink.initialize(ledger, prior)
    clickjobs.run_available(spark, sink, source, f"{scratch_dir}/ckpt")
    plain = messages.drop("seq")
    starts = {0: 150, 1: 230}
    readable = plain.where(
        ((F.col("partition") == 0) & (F.col("offset") >= 150))
        | ((F.col("partition") == 1) & (F.col("offset") >= 230))
        | (F.col("partition") >= 2)
    )
    deltas = _as_dict(clicks.user_running_totals(clicks.valid_messages(readable)), "uid", "click_count")
    expected = {"u1": 12, "u9": 5}
    for uid, d in deltas.items():
        expected[uid] = expected.get(uid, 0) + d
    assert _as_dict(clickjobs.read_user_totals(store), "uid", "click_count") == expected
    ledger_after = {(r.group_id, r.partition): r.until_offset for r in clickjobs.read_ledger(store).collect()}
    maxes = {r.partition: r.m + 1 for r in plain.groupBy("partition").agg(F.max("offset").alias("m")).collect()}
    assert ledger_after[("click-totals", 0)] == max(starts[0], maxes[0])
    assert ledger_after[("click-totals", 3)] == maxes[3]
    assert ledger_after[("other", 2)] == 999
    # Restarting with a new checkpoint resumes from the store and adds nothing.
    sink2 = clickjobs.ResumableTotalsSink(store)
    sink2.initialize(ledger, prior)
    clickjobs.run_available(spark, sink2, source, f"{scratch_dir}/ckpt-new")
    assert _as_dict(clickjobs.read_user_totals(store), "uid", "click_count") == expected


def test_archive_has_each_message_once(spark, scratch_dir):
    messages = _made_up_messages(spark, shuffle=True)
    source = land_in_pieces(messages, f"{scratch_dir}/in", 4)
    store = BatchTables(spark, f"{scratch_dir}/store")
    clickjobs.run_available(spark, clickjobs.ClickArchiveSink(store), source, f"{scratch_dir}/ckpt")
    clickjobs.run_available(spark, clickjobs.ClickArchiveSink(store), source, f"{scratch_dir}/ckpt-new")
    archived = clickjobs.read_archive(store)
    events = _batch_events(messages)
    assert archived.drop("event_hour").exceptAll(events).count() == 0
    assert events.exceptAll(archived.drop("event_hour")).count() == 0
    hours = archived.select(
        (F.col("event_hour") == F.timestamp_millis(F.floor(F.col("event_time") / 3600000).cast("bigint") * 3600000)).alias("ok")
    )
    assert hours.where(~F.col("ok")).count() == 0


def test_endpoint_counts_stream_equals_batch(spark, scratch_dir, tiny):
    lines = spark.read.parquet(f"{tiny}/access_lines.parquet").select(
        "value", F.col("_metadata.row_index").alias("seq"))
    source = land_in_pieces(lines, f"{scratch_dir}/logs", 4, fmt="text")
    store = BatchTables(spark, f"{scratch_dir}/store")
    logjobs.run_available_logs(spark, logjobs.EndpointCountsSink(store), source, f"{scratch_dir}/ckpt")
    logjobs.run_available_logs(spark, logjobs.EndpointCountsSink(store), source, f"{scratch_dir}/ckpt-new")
    got = _as_dict(logjobs.read_endpoint_counts(store), "endpoint", "total")
    batch = weblogs.parse_access_log(lines.select("value")).groupBy("endpoint").count()
    assert got == _as_dict(batch, "endpoint", "count")
    assert logjobs.read_line_rejects(store).count() == weblogs.rejected_lines(lines.select("value")).count()


def test_kafka_starting_offsets_from_ledger(spark, scratch_dir):
    import json

    store = BatchTables(spark, f"{scratch_dir}/store")
    ledger = spark.createDataFrame(
        [("click-totals", "user_events", 0, 150), ("click-totals", "user_events", 2, 40), ("other", "user_events", 1, 9)],
        "group_id string, topic string, partition int, until_offset bigint",
    )
    sink = clickjobs.ResumableTotalsSink(store)
    sink.initialize(ledger, spark.createDataFrame([], "uid string, click_count string"))
    got = json.loads(clickjobs.kafka_starting_offsets(store, "user_events", 4))
    assert got == {"user_events": {"0": 150, "1": -2, "2": 40, "3": -2}}


def test_stateful_windows_emit_closed_windows_once(spark, scratch_dir):
    from tidemark.sources.messages import read_message_stream
    from tidemark.streaming import stateful

    messages = _made_up_messages(spark, n=400)
    source = land_in_pieces(messages, f"{scratch_dir}/in", 3)
    # Two made-up messages an hour later, each in its own later file: the first
    # moves the watermark past every real window, the second runs the batch that
    # emits them.
    for i, offset in enumerate((0, 1)):
        flush_ms = 1_709_251_200_000 + 3_600_000 + offset
        value = ('{"uid":"flush","event_time":"%d","os_type":"FLUSH","click_count":0}' % flush_ms).encode()
        flush = spark.createDataFrame([(None, value, "user_events", 9, offset, T0)], MESSAGE_SCHEMA.replace("seq bigint, ", ""))
        flush.coalesce(1).write.parquet(f"{scratch_dir}/in/piece-{100 + i:04d}")
    store = BatchTables(spark, f"{scratch_dir}/store")
    query = stateful.start_stateful_windows(
        read_message_stream(spark, source, 1), store, f"{scratch_dir}/ckpt", "10 minutes", {"availableNow": True}
    )
    query.awaitTermination()
    assert stateful.late_rows(query) == 0
    got = {(r.window_end, r.os_type): r.click_count for r in stateful.read_closed_windows(store).collect()}
    expected = {(r.window_end, r.os_type): r.click_count
                for r in clicks.platform_sliding_windows(_batch_events(messages)).collect()}
    assert {k: v for k, v in got.items() if k[1] != "FLUSH"} == expected


def test_closed_windows_survive_a_new_checkpoint(spark, scratch_dir):
    """Batch numbers start again with a new checkpoint; new windows must still be kept, and old ones not repeated."""
    from tidemark.streaming import stateful

    store = BatchTables(spark, f"{scratch_dir}/windows")
    rows = [f"(timestamp'2024-03-01 00:00:{i:02d}', timestamp'2024-03-01 00:00:{i + 10:02d}', 'PC', {i}L)" for i in (0, 5, 10)]
    batch = lambda *values: spark.sql("select * from values " + ", ".join(values) + " as t(window_start, window_end, os_type, click_count)")
    stateful.ClosedWindowsSink(store)(batch(*rows[:2]), 5)
    stateful.ClosedWindowsSink(store)(batch(*rows[1:]), 0)
    assert sorted(r.click_count for r in stateful.read_closed_windows(store).collect()) == [0, 5, 10]


def test_late_events_are_counted(spark, scratch_dir):
    from tidemark.sources.messages import read_message_stream
    from tidemark.streaming import stateful

    # Made-up messages, one per file: the last is an hour behind the watermark.
    for i, event_ms in enumerate((7_200_000, 7_260_000, 3_600_000)):
        value = ('{"uid":"u","event_time":"%d","os_type":"PC","click_count":1}' % event_ms).encode()
        row = spark.createDataFrame([(None, value, "user_events", 0, i, T0)], MESSAGE_SCHEMA.replace("seq bigint, ", ""))
        row.coalesce(1).write.parquet(f"{scratch_dir}/in/piece-{i:04d}")
    store = BatchTables(spark, f"{scratch_dir}/store")
    source = read_message_stream(spark, f"{scratch_dir}/in/piece-*", 1)
    query = stateful.start_stateful_windows(source, store, f"{scratch_dir}/ckpt", "1 minute", {"availableNow": True})
    query.awaitTermination()
    assert stateful.late_rows(query) == 1


def _events(spark, rows):
    """Invented events (uid, os_type, event_time, click_count)."""
    schema = "uid string, os_type string, event_time long, click_count long, topic string, partition int, offset long"
    return spark.createDataFrame([(*row, "t", 0, i) for i, row in enumerate(rows)], schema)


def _random_rows(seed, n=700):
    rng = random.Random(seed)
    return [(rng.choice("aaab"), rng.choice(["PC", "PC", "PC", "IOS", "Android"]), rng.choice([rng.randrange(40), rng.randrange(3000)]) * 500, rng.randrange(4)) for _ in range(n)]


@pytest.mark.parametrize("within", [500, 2000, 60_000])
def test_platform_switches_equal_a_search_of_all_pairs(spark, within):
    rows = _random_rows(within)
    expected = set()
    for i, (uid, os_type, time, _) in enumerate(rows):
        others = [(-t, o) for u, o, t, _ in rows if u == uid and o != os_type and 0 <= time - t <= within]
        if others:
            newest, other = min(others)
            expected.add(("t", 0, i, uid, os_type, time, other, -newest))
    assert _rows(clicks.platform_switches(_events(spark, rows), within)) == expected


def test_silent_users_equal_a_walk_over_each_user(spark):
    silence, rows = 5000, [(u, o, t + 86_390_000, n) for u, o, t, n in _random_rows(5, 300)]
    newest, expected = max(t for _, _, t, _ in rows), set()
    for uid in "ab":
        stretch = []
        for time, count in sorted((t, n) for u, _, t, n in rows if u == uid) + [(10**12, 0)]:
            if stretch and time - stretch[-1][0] > silence:
                if stretch[-1][0] + silence < newest:
                    expected.add((uid, stretch[-1][0], stretch[0][0], len(stretch), sum(n for _, n in stretch)))
                stretch = []
            stretch.append((time, count))
    assert _rows(clicks.silent_users(clicks.user_activity(_events(spark, rows), silence), silence)) == expected
    # Activity kept by separate batches overlaps.
    halves = [clicks.user_activity(_events(spark, rows[i::3]), silence) for i in range(3)]
    assert _rows(clicks.silent_users(halves[0].unionAll(halves[1]).unionAll(halves[2]), silence)) == expected


def test_open_windows_can_be_left_out(spark, scratch_dir):
    tables = BatchTables(spark, f"{scratch_dir}/tables")
    buckets = spark.createDataFrame([(0, "PC", 1), (20_000, "PC", 2)], clickjobs.BUCKETS_SCHEMA)
    tables.add({"buckets": buckets}, None)
    assert _rows(clickjobs.read_platform_totals(tables)) == {("PC", 6)}
    assert _rows(clickjobs.read_platform_totals(tables, lateness_ms=5000)) == {("PC", 2)}


def test_rows_stay_spread_when_compared_with_tables_not_yet_written(spark, scratch_dir):
    tables = BatchTables(spark, f"{scratch_dir}/tables")
    batch = spark.range(0, 1000, 1, 4).withColumn("file", F.lit("day.log"))
    for seen in (tables.read("files", "file string"), tables.read_part("files", "file string", None)):
        fresh = batch.join(seen, "file", "left_anti")
        held = fresh.groupBy(F.spark_partition_id().alias("task")).agg(F.count("*").alias("n")).collect()
        assert [row.n for row in held] == [250] * 4
