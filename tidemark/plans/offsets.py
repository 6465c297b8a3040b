"""Consumer positions and keyed totals for the click topic.

* The offset ledger (group_id, topic, partition, until_offset) stores, per
  consumer group and topic partition, the next offset to read.
* ``resume_from_ledger`` selects what a restarted group must still read.
* ``update_ledger`` advances the ledger after processing, never moving a
  position backwards.
* ``merge_totals`` adds per-user click sums into a totals table.

Ledgers hold one row per group and topic partition, so they are tiny next to
the message table.  Joins against them are left to Spark's size estimate,
which broadcasts a small parquet-backed ledger and falls back to a shuffle
join beyond ``spark.sql.autoBroadcastJoinThreshold``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.numeric import whole_number
from tidemark.plans.clicks import (
    MESSAGE_ID,
    distinct_messages,
    tag_messages,
    user_running_totals,
    valid_messages,
)
from tidemark.session import scratch_path
from tidemark.sources.tables import Tables

LEDGER_KEY = ["group_id", "topic", "partition"]
LEDGER_COLUMNS = [*LEDGER_KEY, "until_offset"]
DEFAULT_GROUP = "click-totals"


def saved_positions(ledger: DataFrame, group: str) -> DataFrame:
    """(topic, partition, start): the group's saved next offsets."""
    return (
        ledger.where(F.col("group_id") == F.lit(group))
        .groupBy("topic", "partition")
        .agg(F.max("until_offset").alias("start"))
    )


def next_offsets(processed: DataFrame) -> DataFrame:
    """(topic, partition, next_offset): one past the largest processed offset."""
    return processed.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("next_offset"))


def update_ledger(ledger: DataFrame, processed: DataFrame, group: str = DEFAULT_GROUP) -> DataFrame:
    """The whole ledger after processing ``processed`` messages (valid or not) for
    ``group``: its positions become the larger of saved and next; partitions new
    to the group are added; other groups' rows are unchanged."""
    saved = ledger.groupBy(*LEDGER_KEY).agg(F.max("until_offset").alias("until_offset"))
    advanced = next_offsets(processed).withColumn("group_id", F.lit(group))
    merged = saved.join(advanced, LEDGER_KEY, "full_outer")
    return merged.select(
        *LEDGER_KEY,
        F.greatest("until_offset", "next_offset").cast("bigint").alias("until_offset"),
    )


def write_ledger(ledger: DataFrame, path: str) -> None:
    """Write a ledger table; one small file, since it holds one row per group and partition."""
    ledger.coalesce(1).write.mode("errorifexists").parquet(path)


def resume_from_ledger(messages: DataFrame, ledger: DataFrame, group: str = DEFAULT_GROUP) -> DataFrame:
    """Distinct messages at or after the group's saved position in their partition.

    A partition without a ledger row is read from its beginning, never from the
    latest offset.  Invalid messages are kept: positions concern delivery, not
    content.
    """
    starts = saved_positions(ledger, group)
    keep = F.col("start").isNull() | (F.col("offset") >= F.col("start"))
    # Copies share their position, so what is already read can go before they are sought.
    pending = messages.join(starts, ["topic", "partition"], "left").where(keep)
    return distinct_messages(pending).select("topic", "partition", "offset", "value", "timestamp")


def partition_offset_summary(messages: DataFrame) -> DataFrame:
    """Per topic partition: rows, distinct messages, redeliveries, offset range,
    missing offsets, invalid messages and the broker-time range.

    Messages are decoded per row (copies carry the same bytes), so the per-offset
    aggregation keeps only fixed-width buffers and stays a hash aggregation.
    """
    tagged = tag_messages(messages.select(*MESSAGE_ID, "value", "timestamp"))
    per_offset = tagged.groupBy(*MESSAGE_ID).agg(
        F.count("*").alias("copies"),
        F.min(F.col("_click.ok").cast("int")).alias("ok"),
        F.min("timestamp").alias("first_time"),
        F.max("timestamp").alias("last_time"),
    )
    summary = per_offset.groupBy("topic", "partition").agg(
        F.sum("copies").alias("rows"),
        F.count("*").alias("messages"),
        F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"),
        F.count(F.when(F.col("ok") == 0, 1)).alias("invalid"),
        F.min("first_time").alias("first_time"),
        F.max("last_time").alias("last_time"),
    )
    return summary.select(
        "topic",
        "partition",
        F.col("rows").cast("bigint").alias("rows"),
        "messages",
        (F.col("rows") - F.col("messages")).cast("bigint").alias("redelivered"),
        "first_offset",
        "last_offset",
        (F.col("last_offset") - F.col("first_offset") + 1 - F.col("messages")).alias("missing"),
        "invalid",
        "first_time",
        "last_time",
    )


# ------------------------------------------------------------------------- totals


def prior_totals(totals: DataFrame) -> DataFrame:
    """(uid, click_count) from a text totals table that may repeat a uid: the largest
    count whose text is a whole number, 0 when none is; null uids are ignored."""
    return (
        totals.where(F.col("uid").isNotNull())
        .groupBy("uid")
        .agg(F.max(whole_number(F.col("click_count"))).alias("click_count"))
        .select("uid", F.coalesce("click_count", F.lit(0)).cast("bigint").alias("click_count"))
    )


def merge_totals(prior: DataFrame, deltas: DataFrame) -> DataFrame:
    """Add (uid, click_count) deltas into (uid, click_count) totals, inserting new uids."""
    merged = prior.withColumnRenamed("click_count", "_prior").join(
        deltas.withColumnRenamed("click_count", "_delta"), "uid", "full_outer"
    )
    total = F.coalesce("_prior", F.lit(0)) + F.coalesce("_delta", F.lit(0))
    return merged.select("uid", total.cast("bigint").alias("click_count"))


def additive_upsert_totals(messages: DataFrame, totals: DataFrame) -> DataFrame:
    """The totals table after adding every user's clicks from ``messages``."""
    deltas = user_running_totals(valid_messages(messages)).select("uid", "click_count")
    return merge_totals(prior_totals(totals), deltas)


def lost_click_audit(messages: DataFrame, ledger: DataFrame, totals: DataFrame, group: str = DEFAULT_GROUP) -> DataFrame:
    """Users whose stored total is below their clicks in what ``group`` has read, a
    sign of lost updates.  Higher totals are fine: a topic drops old messages."""
    read = messages.join(saved_positions(ledger, group), ["topic", "partition"]).where(F.col("offset") < F.col("start"))
    processed = user_running_totals(valid_messages(read.select(*messages.columns))).select(
        "uid", F.col("click_count").alias("processed")
    )
    stored = prior_totals(totals).withColumnRenamed("click_count", "stored")
    both = processed.join(stored, "uid", "left").select("uid", F.coalesce("stored", F.lit(0)).cast("bigint").alias("stored"), "processed")
    return both.where(F.col("processed") > F.col("stored")).withColumn("lost", F.col("processed") - F.col("stored"))


def write_merged_totals(messages: DataFrame, totals: DataFrame, path: str) -> None:
    """Write the totals with the clicks of ``messages`` added to a new table; Spark commits it as a whole."""
    additive_upsert_totals(messages, totals).write.mode("errorifexists").parquet(path)


# ------------------------------------------------------------------ table-level jobs


def offset_ledger_update_job(spark: SparkSession, folder: str) -> DataFrame:
    """The advanced ledger, after writing it."""
    t = Tables(spark, folder)
    path = scratch_path(spark, "offset-ledger")
    write_ledger(update_ledger(t.offset_ledger, t.click_messages), path)
    return spark.read.parquet(path)


def resume_from_ledger_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return resume_from_ledger(t.click_messages, t.offset_ledger)


def partition_offset_summary_job(spark: SparkSession, folder: str) -> DataFrame:
    return partition_offset_summary(Tables(spark, folder).click_messages)


def additive_upsert_totals_job(spark: SparkSession, folder: str) -> DataFrame:
    """The merged totals, after writing them."""
    t = Tables(spark, folder)
    path = scratch_path(spark, "click-totals")
    write_merged_totals(t.click_messages, t.click_totals, path)
    return spark.read.parquet(path)


def lost_click_audit_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return lost_click_audit(t.click_messages, t.offset_ledger, t.click_totals)
