"""Sliding platform windows kept in Spark's own streaming state.

This is the Structured Streaming form of the window job: decode, watermark
on event time, drop redelivered copies within the watermark, and aggregate
10-second windows sliding every 5 seconds in append mode, so each window is
emitted once, when the watermark passes its end.  Spark's checkpoint holds the
window and de-duplication state and the source positions; the sink below
makes its writes idempotent per micro-batch, so a replayed batch is skipped.

Compared with ``PlatformWindowsSink`` (sums in a folder, exact for any
lateness), this form keeps bounded state and writes finished windows, but drops events that arrive behind the watermark and emits the last
windows only once later events move the watermark past them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemark.plans.clicks import MESSAGE_ID, decode_clicks
from tidemark.streaming.parts import BatchTables

CLOSED_WINDOWS_SCHEMA = "window_start timestamp, window_end timestamp, os_type string, click_count bigint"


def stateful_window_sums(
    messages: DataFrame,
    lateness: str,
    length: str = "10 seconds",
    slide: str = "5 seconds",
) -> DataFrame:
    """Streaming (window_start, window_end, os_type, click_count), one row per
    window once the watermark (largest event time less ``lateness``) passes it.

    Events later than ``lateness`` are dropped, so choose it by how late they come;
    ``late_rows`` tells how many were."""
    events = decode_clicks(messages).withColumn("event_ts", F.timestamp_millis("event_time"))
    deduped = events.withWatermark("event_ts", lateness).dropDuplicatesWithinWatermark(MESSAGE_ID)
    sums = deduped.groupBy(F.window("event_ts", length, slide), "os_type").agg(
        F.sum("click_count").alias("click_count")
    )
    return sums.select(
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        "os_type",
        "click_count",
    )


class ClosedWindowsSink:
    """Appends each micro-batch's closed windows to a folder, each (os_type, window) once.

    Windows are told apart by what they are, not by batch number, since batch
    numbers start again with every new checkpoint."""

    def __init__(self, tables: BatchTables):
        self.tables = tables

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        key = ["os_type", "window_start", "window_end"]
        fresh = batch.join(read_closed_windows(self.tables).select(*key), key, "left_anti").select(*batch.columns)
        self.tables.add({"windows": fresh}, self.tables.last_part())


def read_closed_windows(tables: BatchTables) -> DataFrame:
    return tables.read("windows", CLOSED_WINDOWS_SCHEMA)


def late_rows(query: StreamingQuery) -> int:
    """Rows that arrived behind the watermark and were dropped, over the batches whose
    progress Spark still holds (``spark.sql.streaming.numRecentProgressUpdates``)."""
    return sum(state["numRowsDroppedByWatermark"] for batch in query.recentProgress for state in batch["stateOperators"])


def start_stateful_windows(
    messages: DataFrame,
    tables: BatchTables,
    checkpoint: str,
    lateness: str,
    trigger: dict | None = None,
    **window_options: str,
) -> StreamingQuery:
    """Run ``stateful_window_sums`` over a message stream into ``tables``."""
    sums = stateful_window_sums(messages, lateness, **window_options)
    writer = (
        sums.writeStream.outputMode("append")
        .foreachBatch(ClosedWindowsSink(tables))
        .option("checkpointLocation", checkpoint)
    )
    return writer.trigger(**(trigger or {"processingTime": "5 seconds"})).start()
