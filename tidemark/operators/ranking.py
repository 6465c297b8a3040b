"""Top-k selections.

A global ``orderBy(...).limit(k)`` compiles to ``TakeOrderedAndProject``: every
task keeps its own k best rows and only those reach the final merge, so no
global sort or range shuffle happens.  Per-group top k uses a ranking window
with a ``rank <= k`` filter, which Spark turns into a per-partition group limit
before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The first ``k`` rows under a total order; the order also breaks ties at the cut."""
    return df.orderBy(*order).limit(k)


def top_k_per_group(
    df: DataFrame,
    groups: Sequence[str],
    order: Sequence[Column],
    k: int,
    rank_name: str = "rank",
) -> DataFrame:
    """The first ``k`` rows of each group, with their 1-based position as ``rank_name``."""
    window = Window.partitionBy(*groups).orderBy(*order)
    ranked = df.withColumn(rank_name, F.row_number().over(window))
    return ranked.where(F.col(rank_name) <= k)
