"""Sets of message offsets kept as ranges.

A consumer that must count each (topic, partition, offset) once remembers
what it has already committed as inclusive ranges [lo, hi] per topic
partition.  A partition read in order collapses to one range, so the set stays
as small as the number of partitions; redelivered copies, replays after a
crash and out-of-order files are all recognised exactly, because membership
is decided per offset, not by a single high-water mark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RANGE_SCHEMA = "topic string, partition int, lo bigint, hi bigint"
MESSAGE_ID = ["topic", "partition", "offset"]
_PARTITION = ["topic", "partition"]

# Offsets are grouped into buckets of this many consecutive offsets wherever work
# is keyed by topic partition, so one very busy partition spreads over many tasks.
BUCKET_OFFSETS = 1 << 20


def _bucket(offset) -> F.Column:
    return F.floor(offset / F.lit(BUCKET_OFFSETS)).cast("bigint")


def ranges_of(messages: DataFrame, existing: DataFrame | None = None, distinct: bool = False) -> DataFrame:
    """The offsets present in ``messages`` as maximal runs of consecutive offsets,
    merged with the ``existing`` ranges when given.

    Runs are first found inside each offset bucket (a window per topic partition
    and bucket, so no task sorts a whole partition); one ``merge_ranges`` then
    joins runs that touch across bucket edges together with ``existing``.  Pass
    ``distinct=True`` when each offset occurs once, to skip de-duplication.
    """
    offsets = messages.select(*MESSAGE_ID)
    if not distinct:
        offsets = offsets.distinct()
    offsets = offsets.withColumn("_bucket", _bucket(F.col("offset")))
    order = Window.partitionBy(*_PARTITION, "_bucket").orderBy("offset")
    run = F.col("offset") - F.row_number().over(order)
    runs = (
        offsets.withColumn("_run", run)
        .groupBy(*_PARTITION, "_bucket", "_run")
        .agg(F.min("offset").alias("lo"), F.max("offset").alias("hi"))
        .select(*_PARTITION, "lo", "hi")
    )
    return merge_ranges(runs) if existing is None else merge_ranges(existing, runs)


def merge_ranges(*tables: DataFrame) -> DataFrame:
    """Union range tables and coalesce overlapping or adjacent ranges."""
    union = tables[0]
    for t in tables[1:]:
        union = union.unionByName(t)
    order = Window.partitionBy(*_PARTITION).orderBy("lo", "hi")
    reach = F.max("hi").over(order.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.when(reach.isNull() | (F.col("lo") > reach + 1), 1).otherwise(0)
    group = F.sum("_opens").over(order.rowsBetween(Window.unboundedPreceding, 0))
    return (
        union.withColumn("_opens", opens)
        .withColumn("_group", group)
        .groupBy(*_PARTITION, "_group")
        .agg(F.min("lo").alias("lo"), F.max("hi").alias("hi"))
        .select(*_PARTITION, "lo", "hi")
    )


def unseen_messages(messages: DataFrame, done: DataFrame) -> DataFrame:
    """Distinct messages whose offset lies in no range of ``done``.

    A range is listed under the offset buckets of its two ends, and messages meet
    the ranges of their own bucket.  Buckets that a range covers whole are tested by
    their bounds.  So the range table never grows with the length of a range; Spark
    broadcasts it while its size estimate allows.
    """
    distinct = messages.dropDuplicates(MESSAGE_ID).withColumn("_bucket", _bucket(F.col("offset")))
    ends = done.select(*_PARTITION, "lo", "hi", _bucket(F.col("lo")).alias("_first"), _bucket(F.col("hi")).alias("_last"))
    edges = ends.withColumn("_bucket", F.explode(F.array_distinct(F.array("_first", "_last")))).alias("_done")
    whole = ends.where(F.col("_last") - F.col("_first") > 1).alias("_done")
    same_partition = (F.col("_m.topic") == F.col("_done.topic")) & (F.col("_m.partition") == F.col("_done.partition"))
    inside = F.col("_m.offset").between(F.col("_done.lo"), F.col("_done.hi"))
    within = (F.col("_m._bucket") > F.col("_done._first")) & (F.col("_m._bucket") < F.col("_done._last"))
    at_edge = same_partition & (F.col("_m._bucket") == F.col("_done._bucket")) & inside
    fresh = distinct.alias("_m").join(edges, at_edge, "left_anti")
    return fresh.alias("_m").join(whole, same_partition & within, "left_anti").select("_m.*").drop("_bucket")


def ranges_before(positions: DataFrame) -> DataFrame:
    """Ranges covering every offset below a saved next position:
    (topic, partition, until_offset) -> [0, until_offset - 1] (offsets are never negative)."""
    return positions.where(F.col("until_offset") > 0).select(
        "topic",
        "partition",
        F.lit(0).cast("bigint").alias("lo"),
        (F.col("until_offset") - 1).cast("bigint").alias("hi"),
    )
