"""Compare two tables by how often each row occurs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def multiset_difference(first: DataFrame, second: DataFrame, names: tuple[str, str] = ("n_first", "n_second")) -> DataFrame:
    """Each distinct row whose number differs, with its number in both tables.

    The tables have the same columns, matched by name; null equals null.  Rows of
    both are counted in one aggregation, so neither is joined and a row that
    repeats often is counted before it is shuffled.
    """
    if set(first.columns) != set(second.columns):
        raise ValueError(f"columns differ: {first.columns} and {second.columns}")
    columns = [first[f"`{c}`"] for c in first.columns]
    marked = first.select(*columns, F.lit(True).alias("__first")).unionByName(second.withColumn("__first", F.lit(False)))
    counts = marked.groupBy(*[f"`{c}`" for c in first.columns]).agg(F.count_if("__first").alias(names[0]), F.count_if(~F.col("__first")).alias(names[1]))
    return counts.where(F.col(names[0]) != F.col(names[1]))
