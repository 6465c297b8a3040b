"""Streaming click jobs whose results survive crashes, replays and restarts.

Every job reads the click topic as a stream and handles each micro-batch in
``foreachBatch`` with a *sink* object:

1. drop messages already counted: the offsets of every topic partition are kept
   as ranges (``tidemark.operators.offset_ranges``), so a replayed batch, a
   redelivered copy or a restart from a new checkpoint contributes nothing twice;
2. decode the fresh messages and compute the batch's own sums with the same
   DataFrame functions as the batch reports (``tidemark.plans.clicks``);
3. append them, the rejects and the advanced ranges as one part of a
   ``BatchTables`` folder.

Readers sum the parts by key.  Nothing is kept in Spark's state store, so the
streaming checkpoint only records source progress and may even be lost.
"""

from __future__ import annotations

import json
from math import gcd

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemark.functions.timeparts import MS_PER_DAY, MS_PER_HOUR, local_date, truncate_ms
from tidemark.operators.offset_ranges import RANGE_SCHEMA, ranges_before, ranges_of, unseen_messages
from tidemark.plans import clicks
from tidemark.plans.clicks import decode_clicks, rejected_messages, tag_messages
from tidemark.plans.offsets import DEFAULT_GROUP, LEDGER_COLUMNS, prior_totals, saved_positions, update_ledger
from tidemark.sources.messages import read_message_stream
from tidemark.streaming.parts import BatchTables

TOTALS_SCHEMA = "uid string, click_count bigint"
COUNTERS_SCHEMA = "hash_key string, field string, value bigint"
BUCKETS_SCHEMA = "bucket bigint, os_type string, clicks bigint"
ACTIVITY_SCHEMA = "uid string, day bigint, first bigint, last bigint, messages bigint, click_count bigint"
SWITCHES_SCHEMA = "topic string, partition int, offset bigint, uid string, os_type string, event_time bigint, from_os_type string, from_time bigint"
REJECTS_SCHEMA = "topic string, partition int, offset bigint, value binary, reason string"
LEDGER_SCHEMA = "group_id string, topic string, partition int, until_offset bigint"
ARCHIVE_SCHEMA = (
    "uid string, event_time bigint, os_type string, click_count bigint, topic string, "
    "partition int, offset bigint, timestamp timestamp, event_hour timestamp, "
    "event_date string, hour_of_day int"
)
ARCHIVE_COLUMNS = [
    "uid", "event_time", "os_type", "click_count", "topic", "partition", "offset", "timestamp", "event_hour",
]

HASH_KEY = "app::user:click"

# Production trigger intervals; tests drive the same sinks with availableNow.
EVERY_SECOND = {"processingTime": "1 second"}
EVERY_FIVE_SECONDS = {"processingTime": "5 seconds"}


class ClickSink:
    """foreachBatch handler: replay guard, the batch's rows, one more part.

    Subclasses implement ``outputs(events, fresh)``, which returns the rows to
    append to each table.  One sink writes to a folder at a time; start a new
    sink for every run.
    """

    partition_by: dict[str, list[str]] = {}

    def __init__(self, tables: BatchTables):
        self.tables = tables
        self.last_part: str | None = None

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        self.last_part = self.last_part or self.tables.last_part()
        done = self.tables.read_part("done", RANGE_SCHEMA, self.last_part)
        # count() fills the cache completely, so that no later write repeats the guard or the decoding.
        fresh = tag_messages(unseen_messages(batch, done)).persist()
        try:
            if fresh.count():
                ranges = ranges_of(fresh, existing=done, distinct=True).coalesce(1)
                rows = {**self.outputs(decode_clicks(fresh), fresh), "rejects": rejected_messages(fresh), "done": ranges}
                self.last_part = self.tables.add(rows, self.last_part, self.partition_by)
        finally:
            fresh.unpersist()

    def outputs(self, events: DataFrame, fresh: DataFrame) -> dict[str, DataFrame]:
        raise NotImplementedError


def fold_sum(df: DataFrame, keys: list[str]) -> DataFrame:
    """Fold additive rows: sum every non-key column per key."""
    values = [c for c in df.columns if c not in keys]
    return df.groupBy(*keys).agg(*[F.sum(c).cast("bigint").alias(c) for c in values])


# ----------------------------------------------------------------- user totals


class UserTotalsSink(ClickSink):
    """Adds each batch's clicks per uid into a totals table (uid, click_count)."""

    def outputs(self, events: DataFrame, fresh: DataFrame) -> dict[str, DataFrame]:
        return {"totals": events.groupBy("uid").agg(F.sum("click_count").alias("click_count"))}


class HashCountersSink(ClickSink):
    """Increments one counter per uid per batch, laid out as fields of one hash key."""

    def __init__(self, tables: BatchTables, hash_key: str = HASH_KEY):
        super().__init__(tables)
        self.hash_key = hash_key

    def outputs(self, events: DataFrame, fresh: DataFrame) -> dict[str, DataFrame]:
        sums = events.groupBy("uid").agg(F.sum("click_count").alias("value"))
        return {"counters": sums.select(F.lit(self.hash_key).alias("hash_key"), F.col("uid").alias("field"), "value")}


class ResumableTotalsSink(UserTotalsSink):
    """User totals that start from a saved offset ledger and prior totals and
    advance the ledger in the same part as the totals."""

    def __init__(self, tables: BatchTables, group: str = DEFAULT_GROUP):
        super().__init__(tables)
        self.group = group

    def initialize(self, ledger: DataFrame, totals: DataFrame) -> None:
        """Seed an empty folder with the ledger, the group's read positions and the
        prior totals (largest whole-number count per uid).  A folder that already
        holds parts is resuming and is left as it is."""
        if self.tables.last_part() is None:
            positions = saved_positions(ledger, self.group).withColumnRenamed("start", "until_offset")
            self.tables.add({"ledger": ledger.select(*LEDGER_COLUMNS), "done": ranges_before(positions), "totals": prior_totals(totals)}, None)

    def outputs(self, events: DataFrame, fresh: DataFrame) -> dict[str, DataFrame]:
        ledger = self.tables.read_part("ledger", LEDGER_SCHEMA, self.last_part)
        return {**super().outputs(events, fresh), "ledger": update_ledger(ledger, fresh, self.group).coalesce(1)}


# ---------------------------------------------------------------- sliding windows


class PlatformWindowsSink(ClickSink):
    """Adds each batch's clicks per os_type and short stretch of event time.

    Every sliding window is a sum of whole stretches, so late messages need no
    care: ``read_platform_totals`` and ``read_history_lists`` make the windows of
    whatever has arrived.
    """

    def __init__(self, tables: BatchTables, length_ms: int = 10_000, slide_ms: int = 5_000):
        super().__init__(tables)
        self.bucket_ms = gcd(length_ms, slide_ms)

    def outputs(self, events: DataFrame, fresh: DataFrame) -> dict[str, DataFrame]:
        return {"buckets": clicks.bucket_sums(events, "os_type", self.bucket_ms)}


def _window_sums(tables: BatchTables, length_ms: int, slide_ms: int, lateness_ms: int | None) -> DataFrame:
    buckets = fold_sum(tables.read("buckets", BUCKETS_SCHEMA), ["bucket", "os_type"])
    sums = clicks.windows_from_buckets(buckets, "os_type", length_ms, slide_ms, gcd(length_ms, slide_ms))
    if lateness_ms is None:
        return sums
    return sums.where(F.col("end_ms") + lateness_ms <= buckets.select(F.max("bucket")).scalar())


def read_platform_totals(tables: BatchTables, length_ms: int = 10_000, slide_ms: int = 5_000, lateness_ms: int | None = None) -> DataFrame:
    """(os_type, click_count): the sum of all window sums.

    While a stream runs, ``lateness_ms`` leaves out windows that a message so late
    could still change; without it the stream is taken to have ended.
    """
    return fold_sum(_window_sums(tables, length_ms, slide_ms, lateness_ms).select("os_type", "click_count"), ["os_type"])


def read_history_lists(tables: BatchTables, length_ms: int = 10_000, slide_ms: int = 5_000, lateness_ms: int | None = None) -> DataFrame:
    """(list_key, position, value): the windows of each os_type, zero windows included; position 0 is the newest.

    ``lateness_ms`` is that of ``read_platform_totals``.  Windows are numbered
    within each day, and those of later days are added, so no task sorts a
    platform's whole history.
    """
    rows = clicks.zero_filled(_window_sums(tables, length_ms, slide_ms, lateness_ms), "os_type", slide_ms)
    dated = rows.withColumn("day", F.floor(F.col("end_ms") / MS_PER_DAY))
    later_days = Window.partitionBy("os_type").orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, -1)
    later = dated.groupBy("os_type", "day").agg(F.count("*").alias("n")).select("os_type", "day", F.coalesce(F.sum("n").over(later_days), F.lit(0)).alias("later"))
    newest_first = Window.partitionBy("os_type", "day").orderBy(F.desc("end_ms"))
    numbered = dated.withColumn("in_day", F.row_number().over(newest_first) - 1).join(later, ["os_type", "day"])
    return numbered.select(
        F.col("os_type").alias("list_key"),
        (F.col("in_day") + F.col("later")).cast("int").alias("position"),
        F.col("click_count").cast("string").alias("value"),
    )


# ---------------------------------------------------------------------- archive


class ClickArchiveSink(ClickSink):
    """Appends decoded events to a table partitioned by UTC date and hour of event time."""

    partition_by = {"archive": ["event_date", "hour_of_day"]}

    def outputs(self, events: DataFrame, fresh: DataFrame) -> dict[str, DataFrame]:
        hour_ms = truncate_ms(F.col("event_time"), MS_PER_HOUR)
        archived = events.select(
            "*",
            F.timestamp_millis(hour_ms).alias("event_hour"),
            F.date_format(local_date(F.col("event_time"), 0), "yyyy-MM-dd").alias("event_date"),
            (F.floor((hour_ms % F.lit(MS_PER_DAY)) / F.lit(MS_PER_HOUR))).cast("int").alias("hour_of_day"),
        )
        return {"archive": archived}


# --------------------------------------------------------------------- user behaviour


class SilentUsersSink(ClickSink):
    """Keeps stretches of activity per uid, from which ``read_silent_users`` tells who fell silent."""

    def __init__(self, tables: BatchTables, silence_ms: int = 600_000):
        super().__init__(tables)
        self.silence_ms = silence_ms

    def outputs(self, events: DataFrame, fresh: DataFrame) -> dict[str, DataFrame]:
        return {"activity": clicks.user_activity(events, self.silence_ms)}


class PlatformSwitchesSink(ClickArchiveSink):
    """Archives the events and finds clicks that follow on one by the same user on another platform.

    Each batch looks at the users and times that its messages can affect, those
    of earlier batches included, so a late message also finds what follows it.
    """

    def __init__(self, tables: BatchTables, within_ms: int = 60_000):
        super().__init__(tables)
        self.within_ms = within_ms

    def outputs(self, events: DataFrame, fresh: DataFrame) -> dict[str, DataFrame]:
        columns = ["uid", "event_time", "os_type", *clicks.MESSAGE_ID]
        time, stretch = F.col("event_time"), F.floor(F.col("event_time") / self.within_ms)
        low, high = events.agg(F.min(time) - self.within_ms, F.max(time) + self.within_ms).first()
        new = events.select(*columns)
        if low is None:
            return {**super().outputs(events, fresh), "switches": clicks.platform_switches(new, self.within_ms)}
        dates = F.col("event_date").between(*[F.date_format(local_date(F.lit(t), 0), "yyyy-MM-dd") for t in (low, high)])
        old = self.tables.read("archive", ARCHIVE_SCHEMA).where(dates & time.between(low, high)).select(*columns)
        near = new.select("uid", F.explode(F.sequence(stretch - 1, stretch + 1)).alias("_stretch")).distinct()
        related = old.withColumn("_stretch", stretch).join(near, ["uid", "_stretch"], "left_semi").select(*columns)
        return {**super().outputs(events, fresh), "switches": clicks.platform_switches(related.unionByName(new), self.within_ms)}


# ------------------------------------------------------------------ readers


def read_user_totals(tables: BatchTables) -> DataFrame:
    return fold_sum(tables.read("totals", TOTALS_SCHEMA), ["uid"])


def read_hash_counters(tables: BatchTables) -> DataFrame:
    return fold_sum(tables.read("counters", COUNTERS_SCHEMA), ["hash_key", "field"])


def read_ledger(tables: BatchTables) -> DataFrame:
    return tables.read_part("ledger", LEDGER_SCHEMA, tables.last_part())


def read_rejects(tables: BatchTables) -> DataFrame:
    return tables.read("rejects", REJECTS_SCHEMA)


def read_archive(tables: BatchTables) -> DataFrame:
    return tables.read("archive", ARCHIVE_SCHEMA).select(*ARCHIVE_COLUMNS)


def read_silent_users(tables: BatchTables, silence_ms: int = 600_000) -> DataFrame:
    """One alert for each silence, see ``silent_users``."""
    return clicks.silent_users(tables.read("activity", ACTIVITY_SCHEMA), silence_ms)


def read_platform_switches(tables: BatchTables) -> DataFrame:
    """Each click that follows on another platform once, with the latest click there."""
    found = tables.read("switches", SWITCHES_SCHEMA)
    latest = F.min(F.struct((-F.col("from_time")).alias("_newest"), "from_os_type")).alias("_from")
    best = found.groupBy(*clicks.MESSAGE_ID, "uid", "os_type", "event_time").agg(latest)
    return best.select(*clicks.MESSAGE_ID, "uid", "os_type", "event_time", F.col("_from.from_os_type").alias("from_os_type"), (-F.col("_from._newest")).alias("from_time"))


# ------------------------------------------------------------------- running


def start_sink(source: DataFrame, sink: ClickSink, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Start a click job over any streaming message source with Kafka's columns,
    e.g. ``tidemark.sources.messages.read_kafka_stream``."""
    writer = source.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or EVERY_FIVE_SECONDS)).start()


def start_click_job(
    spark: SparkSession,
    sink: ClickSink,
    messages_path: str,
    checkpoint: str,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start a click job over message files landing in ``messages_path``."""
    source = read_message_stream(spark, messages_path, max_files_per_trigger)
    return start_sink(source, sink, checkpoint, trigger)


def kafka_starting_offsets(
    tables: BatchTables, topic: str, partition_count: int, group: str = DEFAULT_GROUP
) -> str:
    """Kafka ``startingOffsets`` JSON for a resumable job: every partition of
    ``topic`` starts at the group's committed position, or at the earliest offset
    (-2) when the ledger has none.  The ledger holds one row per partition, so
    reading it on the driver is bounded by the topic's partition count."""
    positions = {
        row.partition: int(row.start)
        for row in saved_positions(read_ledger(tables), group).where(F.col("topic") == topic).collect()
    }
    return json.dumps({topic: {str(p): positions.get(p, -2) for p in range(partition_count)}})


def run_available(
    spark: SparkSession,
    sink: ClickSink,
    messages_path: str,
    checkpoint: str,
    max_files_per_trigger: int | None = 1,
) -> None:
    """Process every message file present now, one micro-batch per file group, then stop."""
    query = start_click_job(
        spark, sink, messages_path, checkpoint, {"availableNow": True}, max_files_per_trigger
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
