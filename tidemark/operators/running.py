"""Running totals over a whole table, without a window that gathers it in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.session import checkpoint_root

#: Key ranges for each shuffle partition; several even out the work of the tasks.
RANGES = 3


def with_running_totals(rows: DataFrame, order: Sequence[Column | str], totals: dict[str, str]) -> DataFrame:
    """``rows`` with new columns: ``totals`` gives for each the column whose sum over all rows before it holds.

    ``order`` should name a unique key: rows that tie stay in one task, in no
    fixed order.  The table is sorted in ranges of about equal size; each range
    is summed on its own, and only the ranges' totals are added up in one place.
    """
    spark = rows.sparkSession
    checkpoint_root(spark)
    ranges = RANGES * int(spark.conf.get("spark.sql.shuffle.partitions"))
    dealt = rows.repartitionByRange(ranges, *order).withColumn("__range", F.spark_partition_id()).checkpoint()
    earlier = Window.orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
    inside = Window.partitionBy("__range").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    before = lambda value, window: F.coalesce(F.sum(value).over(window), F.lit(0))
    of_ranges = dealt.groupBy("__range").agg(*[F.sum(value).alias(f"__sum_{name}") for name, value in totals.items()])
    starts = of_ranges.select("__range", *[before(f"__sum_{name}", earlier).alias(f"__start_{name}") for name in totals])
    summed = dealt.withColumns({name: before(value, inside) for name, value in totals.items()})
    placed = summed.join(F.broadcast(starts), "__range").withColumns({name: F.col(name) + F.col(f"__start_{name}") for name in totals})
    return placed.drop("__range", *[f"__start_{name}" for name in totals])


def with_running_total(rows: DataFrame, order: Sequence[Column | str], value: str, into: str) -> DataFrame:
    """``rows`` with the sum of ``value`` over all rows before each one as ``into``."""
    return with_running_totals(rows, order, {into: value})
