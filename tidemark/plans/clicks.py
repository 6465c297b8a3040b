"""Click-stream analytics over a message topic.

Input ``click_messages`` is a topic as read from the broker: (key, value,
topic, partition, offset, timestamp).  A message is identified by (topic,
partition, offset); a redelivered copy repeats that triple and counts once.

``valid_messages`` removes copies and decodes the JSON values; every report
starts from its rows.  The plan shape is the same throughout:

* one uniform shuffle on the message identity removes copies (identities are
  nearly unique, so no key is hot);
* reports then aggregate with partial (map-side) aggregation, so a user that
  sends a large share of the traffic is collapsed before its shuffle;
* window reports first sum per small time bucket and only then expand each
  bucket into the windows that contain it, so the expansion touches buckets,
  not messages.

The same functions serve micro-batches of the streaming jobs in
``tidemark.streaming``.
"""

from __future__ import annotations

from math import gcd

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.clickjson import CLICK_FIELDS, encoded_click, with_decoded_click
from tidemark.functions.timeparts import MS_PER_DAY, MS_PER_HOUR, MS_PER_MINUTE, truncate_ms
from tidemark.operators.quarantine import check_on_error, fail_on, kept
from tidemark.operators.ranking import top_k
from tidemark.session import scratch_path
from tidemark.sources.tables import Tables

MESSAGE_ID = ["topic", "partition", "offset"]


def distinct_messages(messages: DataFrame) -> DataFrame:
    """One row per (topic, partition, offset); redelivered copies collapse."""
    return messages.dropDuplicates(MESSAGE_ID)


def tag_messages(messages: DataFrame) -> DataFrame:
    """Messages with their decoded fields in a struct column ``_click``; tagged ones stay as they are."""
    return messages if "_click" in messages.columns else with_decoded_click(messages)


def decode_clicks(messages: DataFrame, on_error: str = "reject") -> DataFrame:
    """Typed events of the valid messages (no de-duplication; see ``valid_messages``).

    Each message yields zero or one event through ``inline`` of a zero- or
    one-element array rather than through a filter: Catalyst would push a filter
    on the decoded flag below the decoding projections and evaluate the JSON
    parsing twice per message.
    """
    check_on_error(on_error)
    tagged = tag_messages(messages)
    if on_error == "fail":
        message = F.format_string(
            "bad click message at %s/%s/%s", F.col("topic"), F.col("partition"), F.col("offset")
        )
        tagged = fail_on(tagged, ~F.col("_click.ok"), message)
    event = F.struct(
        F.col("_click.uid").alias("uid"),
        F.col("_click.event_time").alias("event_time"),
        F.col("_click.os_type").alias("os_type"),
        F.col("_click.click_count").alias("click_count"),
        F.col("topic").alias("topic"),
        F.col("partition").alias("partition"),
        F.col("offset").alias("offset"),
        F.col("timestamp").alias("timestamp"),
    )
    return tagged.select(F.inline(F.when(F.col("_click.ok"), F.array(event))))


def rejected_messages(messages: DataFrame) -> DataFrame:
    """Messages that fail decoding, with their position, raw value and the reason."""
    tagged = tag_messages(messages)
    bad = F.struct("topic", "partition", "offset", "value", F.col("_click.reason").alias("reason"))
    return tagged.select(F.inline(F.when(~F.col("_click.ok"), F.array(bad))))


def click_reject_reasons(messages: DataFrame) -> DataFrame:
    """Data-quality report: distinct rejected messages per topic partition and
    reason (the first decoding rule each breaks)."""
    return (
        rejected_messages(distinct_messages(messages))
        .groupBy("topic", "partition", "reason")
        .agg(F.count("*").alias("messages"))
    )


def valid_messages(messages: DataFrame, on_error: str = "reject") -> DataFrame:
    """Each distinct message once, decoded; bad messages are set aside or fail the job."""
    return decode_clicks(distinct_messages(messages), on_error)


def load_click_messages(messages: DataFrame, events_path: str, rejects_path: str) -> tuple[DataFrame, DataFrame]:
    """Fill the events table and the rejects table from one pass over the messages.

    Every distinct message lands in one of them: decoded as by ``decode_clicks``, or
    as (topic, partition, offset, value, timestamp, reason).  Returns both tables.
    """
    spark = messages.sparkSession
    with kept(tag_messages(distinct_messages(messages))) as tagged:
        fields = [F.col(f"_click.{name}").alias(name) for name in CLICK_FIELDS]
        events = tagged.where("_click.ok").select(*fields, *MESSAGE_ID, "timestamp")
        events.write.mode("errorifexists").parquet(events_path)
        rejects = tagged.where("not _click.ok").select(*MESSAGE_ID, "value", "timestamp", F.col("_click.reason").alias("reason"))
        rejects.write.mode("errorifexists").parquet(rejects_path)
    return spark.read.schema(events.schema).parquet(events_path), spark.read.schema(rejects.schema).parquet(rejects_path)


def publish_clicks(events: DataFrame) -> DataFrame:
    """Keyless JSON messages (key, value) for a topic or a folder, one per event."""
    value = encoded_click(F.col("uid"), F.col("event_time"), F.col("os_type"), F.col("click_count"))
    return events.select(F.lit(None).cast("binary").alias("key"), value.alias("value"))


def write_published(events: DataFrame, path: str) -> None:
    """Land published messages as parquet files in a folder."""
    publish_clicks(events).write.mode("append").parquet(path)


def send_published(events: DataFrame, bootstrap_servers: str, topic: str) -> None:
    """Send published messages to a Kafka topic (needs the Kafka connector on the classpath)."""
    (
        publish_clicks(events)
        .write.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("topic", topic)
        .save()
    )


# -------------------------------------------------------------------------- totals


def user_running_totals(events: DataFrame) -> DataFrame:
    """Clicks and messages per uid."""
    return events.groupBy("uid").agg(
        F.sum("click_count").alias("click_count"), F.count("*").alias("messages")
    )


def user_platform_totals(events: DataFrame) -> DataFrame:
    """Clicks and messages per (uid, os_type)."""
    return events.groupBy("uid", "os_type").agg(
        F.sum("click_count").alias("click_count"), F.count("*").alias("messages")
    )


def top_clickers(events: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` uids with the most clicks, ties by uid."""
    return top_k(user_running_totals(events), [F.desc("click_count"), F.asc("uid")], k)


# ------------------------------------------------------------------------- windows


def click_batch_sums(events: DataFrame, interval_ms: int = 5_000) -> DataFrame:
    """Clicks and messages per uid in tumbling windows of event time."""
    start = truncate_ms(F.col("event_time"), interval_ms)
    return (
        events.withColumn("_start", start)
        .groupBy("_start", "uid")
        .agg(F.sum("click_count").alias("click_count"), F.count("*").alias("messages"))
        .select(
            F.timestamp_millis(F.col("_start")).alias("window_start"),
            F.timestamp_millis(F.col("_start") + F.lit(interval_ms)).alias("window_end"),
            "uid",
            "click_count",
            "messages",
        )
    )


def bucket_sums(events: DataFrame, key: str, bucket_ms: int) -> DataFrame:
    """(bucket, key, clicks): clicks per key and event-time bucket, the unit that
    sliding windows are assembled from."""
    return (
        events.withColumn("bucket", truncate_ms(F.col("event_time"), bucket_ms))
        .groupBy("bucket", key)
        .agg(F.sum("click_count").alias("clicks"))
    )


def windows_from_buckets(
    buckets: DataFrame, key: str, length_ms: int, slide_ms: int, bucket_ms: int
) -> DataFrame:
    """Sum bucket sums into every sliding window [end - length, end) containing them.

    A bucket [b, b + g) with g dividing both length and slide lies inside exactly
    the windows whose end is a multiple of the slide in [b + g, b + length].
    """
    first_end = F.ceil((F.col("bucket") + F.lit(bucket_ms)) / F.lit(slide_ms)).cast("bigint") * F.lit(slide_ms)
    last_end = F.col("bucket") + F.lit(length_ms)
    ends = F.sequence(first_end, last_end, F.lit(slide_ms).cast("bigint"))
    return (
        buckets.select(key, "clicks", F.explode(ends).alias("end_ms"))
        .groupBy("end_ms", key)
        .agg(F.sum("clicks").alias("click_count"))
    )


def window_rows(sums: DataFrame, key: str, length_ms: int) -> DataFrame:
    """(window_start, window_end, key, click_count) from (end_ms, key, click_count)."""
    return sums.select(
        F.timestamp_millis(F.col("end_ms") - F.lit(length_ms)).alias("window_start"),
        F.timestamp_millis(F.col("end_ms")).alias("window_end"),
        key,
        "click_count",
    )


def sliding_window_sums(
    events: DataFrame, key: str = "os_type", length_ms: int = 10_000, slide_ms: int = 5_000
) -> DataFrame:
    """(end_ms, key, click_count) for every window holding at least one message."""
    g = gcd(length_ms, slide_ms)
    return windows_from_buckets(bucket_sums(events, key, g), key, length_ms, slide_ms, g)


def platform_sliding_windows(
    events: DataFrame, length_ms: int = 10_000, slide_ms: int = 5_000
) -> DataFrame:
    """Clicks per os_type in windows of ``length_ms`` sliding every ``slide_ms``."""
    return window_rows(sliding_window_sums(events, "os_type", length_ms, slide_ms), "os_type", length_ms)


def zero_filled(sums: DataFrame, key: str, slide_ms: int) -> DataFrame:
    """Add a 0 row for every idle window of a key, from its own first window end
    through the last window end of any key.  Input and output: (end_ms, key, click_count).

    The ends are listed day by day, so no row holds those of a key's whole history."""
    last_any = sums.select(F.max("end_ms")).scalar()
    firsts = sums.groupBy(key).agg(F.min("end_ms").alias("first_end"))
    of_day = lambda end: F.floor(end / F.lit(MS_PER_DAY))
    days = firsts.select(key, "first_end", F.explode(F.sequence(of_day(F.col("first_end")), of_day(last_any))).alias("day"))
    low = F.greatest("first_end", F.ceil(F.col("day") * MS_PER_DAY / slide_ms) * slide_ms)
    high = F.least((F.col("day") + 1) * MS_PER_DAY - 1, last_any)
    ends = F.when(low <= high, F.sequence(low, high, F.lit(slide_ms).cast("bigint")))
    grid = days.repartition(key, "day").select(key, F.explode(ends).alias("end_ms"))
    filled = grid.join(sums, ["end_ms", key], "left")
    return filled.select("end_ms", key, F.coalesce("click_count", F.lit(0)).cast("bigint").alias("click_count"))


def platform_windows_zero_filled(
    events: DataFrame, length_ms: int = 10_000, slide_ms: int = 5_000
) -> DataFrame:
    """Sliding platform sums with explicit zero rows for idle windows."""
    sums = sliding_window_sums(events, "os_type", length_ms, slide_ms)
    return window_rows(zero_filled(sums, "os_type", slide_ms), "os_type", length_ms)


def platform_window_double_totals(
    events: DataFrame, length_ms: int = 10_000, slide_ms: int = 5_000
) -> DataFrame:
    """Per os_type, the sum of all its sliding-window sums (each click counted
    length / slide times, twice with the defaults)."""
    sums = sliding_window_sums(events, "os_type", length_ms, slide_ms)
    return sums.groupBy("os_type").agg(F.sum("click_count").alias("click_count"))


# --------------------------------------------------------------------- user behaviour


def platform_switches(events: DataFrame, within_ms: int = 60_000) -> DataFrame:
    """Clicks that follow within ``within_ms`` on one by the same user on another platform, with the latest such.

    A user's clicks are looked at in stretches of time, each with the end of the
    one before, so a busy user is spread over many tasks.  No pairs are formed:
    while a user stays on one platform, the last click elsewhere is carried on.
    """
    stretch = lambda time: F.floor(time / F.lit(10 * within_ms))
    instants = events.groupBy("uid", "event_time").agg(F.array_sort(F.collect_set("os_type")).alias("here"))
    near = instants.withColumn("stretch", F.explode(F.array_distinct(F.array(stretch(F.col("event_time")), stretch(F.col("event_time") + within_ms)))))
    order = Window.partitionBy("uid", "stretch").orderBy("event_time")
    before, alone = F.lag("here").over(order), F.size("here") == 1
    elsewhere = F.struct(F.array_min(F.array_except(before, "here")).alias("from_os_type"), F.lag("event_time").over(order).alias("from_time"))
    moved = near.withColumn("last", F.when(alone & (before != F.col("here")), elsewhere))
    carried = moved.withColumn("last", F.last("last", ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, 0)))
    known = carried.where(F.col("stretch") == stretch(F.col("event_time"))).select("uid", "event_time", "here", "last")
    other = F.array_min(F.array_except("here", F.array("os_type")))
    from_os = F.when(F.size("here") > 1, other).otherwise(F.col("last.from_os_type"))
    from_time = F.when(F.size("here") > 1, F.col("event_time")).otherwise(F.col("last.from_time"))
    found = events.join(known, ["uid", "event_time"]).select(*MESSAGE_ID, "uid", "os_type", "event_time", from_os.alias("from_os_type"), from_time.alias("from_time"))
    return found.where(F.col("event_time") - F.col("from_time") <= within_ms)


def _joined_activity(parts: DataFrame, keys: list[str], silence_ms: int) -> DataFrame:
    """Join stretches of activity within ``keys`` unless more than ``silence_ms`` lies between them."""
    order = Window.partitionBy(*keys).orderBy("first", "last")
    reach = F.max("last").over(order.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.coalesce(F.col("first") - reach > silence_ms, F.lit(True)).cast("int")
    numbered = parts.withColumn("_opens", opens).withColumn("_stretch", F.sum("_opens").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    sums = [F.sum(c).alias(c) for c in ("messages", "click_count")]
    return numbered.groupBy(*keys, "_stretch").agg(F.min("first").alias("first"), F.max("last").alias("last"), *sums).drop("_stretch")


def user_activity(events: DataFrame, silence_ms: int = 600_000) -> DataFrame:
    """(uid, day, first, last, messages, click_count): stretches of a user's clicks without a longer silence, day by day."""
    times = events.groupBy("uid", F.col("event_time").alias("first")).agg(F.count("*").alias("messages"), F.sum("click_count").alias("click_count"))
    dated = times.withColumns({"last": F.col("first"), "day": F.floor(F.col("first") / MS_PER_DAY)})
    return _joined_activity(dated, ["uid", "day"], silence_ms)


def silent_users(activity: DataFrame, silence_ms: int = 600_000) -> DataFrame:
    """One row for each time a user fell silent for more than ``silence_ms``, with the activity before.

    ``activity`` may hold several overlapping stretches for a user and day, as
    separate batches give them.  A silence counts once some user's click lies
    beyond it.
    """
    of_day = _joined_activity(activity, ["uid", "day"], silence_ms)
    whole = _joined_activity(of_day, ["uid"], silence_ms)
    newest = activity.select(F.max("last")).scalar()
    ended = whole.where(F.col("last") + silence_ms < newest)
    return ended.select("uid", F.col("last").alias("silent_since"), F.col("first").alias("active_since"), "messages", "click_count")


# ------------------------------------------------------------------------- reports


def platform_minute_totals(events: DataFrame) -> DataFrame:
    """Messages, clicks and distinct users per (UTC minute of event time, os_type)."""
    minute = F.timestamp_millis(truncate_ms(F.col("event_time"), MS_PER_MINUTE))
    return (
        events.withColumn("minute", minute)
        .groupBy("minute", "os_type")
        .agg(
            F.count("*").alias("messages"),
            F.sum("click_count").alias("click_count"),
            F.countDistinct("uid").alias("users"),
        )
    )


def approx_distinct_users_per_platform(events: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Exact messages and an HLL-sketch estimate of distinct uids per (hour, os_type)."""
    hour = F.timestamp_millis(truncate_ms(F.col("event_time"), MS_PER_HOUR))
    return (
        events.withColumn("hour", hour)
        .groupBy("hour", "os_type")
        .agg(
            F.count("*").alias("messages"),
            F.hll_sketch_estimate(F.hll_sketch_agg("uid", lg_config_k)).alias("approx_users"),
        )
    )


def click_late_arrivals(events: DataFrame, max_delay_ms: int = 10_000) -> DataFrame:
    """Per os_type: messages, how many reached the broker more than ``max_delay_ms``
    after their event time, the largest delay seen and the late share."""
    delay = F.unix_millis(F.col("timestamp")) - F.col("event_time")
    return (
        events.withColumn("_delay", delay)
        .groupBy("os_type")
        .agg(
            F.count("*").alias("messages"),
            F.count(F.when(F.col("_delay") > F.lit(max_delay_ms), 1)).alias("late"),
            F.max("_delay").alias("max_delay_ms_seen"),
        )
        .withColumn("late_share", F.col("late").cast("double") / F.col("messages"))
    )


# ------------------------------------------------------------------ table-level jobs


def _events(spark: SparkSession, folder: str) -> DataFrame:
    return valid_messages(Tables(spark, folder).click_messages)


def _loaded(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    tables = scratch_path(spark, "click-messages")
    return load_click_messages(Tables(spark, folder).click_messages, f"{tables}/events", f"{tables}/rejects")


def click_message_decode_job(spark: SparkSession, folder: str) -> DataFrame:
    """The events table, after loading it and the rejects."""
    return _loaded(spark, folder)[0]


def click_messages_load_job(spark: SparkSession, folder: str) -> DataFrame:
    """The rejects table, after loading it and the events."""
    return _loaded(spark, folder)[1]


def click_publish_job(spark: SparkSession, folder: str) -> DataFrame:
    """The messages as they landed in a folder."""
    path = scratch_path(spark, "published-clicks")
    write_published(_events(spark, folder), path)
    return spark.read.parquet(path)


def click_batch_sums_job(spark: SparkSession, folder: str) -> DataFrame:
    return click_batch_sums(_events(spark, folder))


def user_running_totals_job(spark: SparkSession, folder: str) -> DataFrame:
    return user_running_totals(_events(spark, folder))


def platform_sliding_windows_job(spark: SparkSession, folder: str) -> DataFrame:
    return platform_sliding_windows(_events(spark, folder))


def platform_windows_zero_filled_job(spark: SparkSession, folder: str) -> DataFrame:
    return platform_windows_zero_filled(_events(spark, folder))


def platform_window_double_totals_job(spark: SparkSession, folder: str) -> DataFrame:
    return platform_window_double_totals(_events(spark, folder))


def top_clickers_job(spark: SparkSession, folder: str) -> DataFrame:
    return top_clickers(_events(spark, folder))


def user_platform_totals_job(spark: SparkSession, folder: str) -> DataFrame:
    return user_platform_totals(_events(spark, folder))


def platform_minute_totals_job(spark: SparkSession, folder: str) -> DataFrame:
    return platform_minute_totals(_events(spark, folder))


def approx_distinct_users_per_platform_job(spark: SparkSession, folder: str) -> DataFrame:
    return approx_distinct_users_per_platform(_events(spark, folder))


def click_late_arrivals_job(spark: SparkSession, folder: str) -> DataFrame:
    return click_late_arrivals(_events(spark, folder))


def click_reject_reasons_job(spark: SparkSession, folder: str) -> DataFrame:
    return click_reject_reasons(Tables(spark, folder).click_messages)
