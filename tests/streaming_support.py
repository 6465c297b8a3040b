"""Helpers that lay test rows out as files for the streaming jobs to read."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def land_in_pieces(df: DataFrame, folder: str, pieces: int, order: str = "seq", fmt: str = "parquet") -> str:
    """Write ``df`` ordered by ``order`` as ``pieces`` consecutive files, one sub-folder
    each, and return a glob that a file stream reads them through."""
    n = df.count()
    chunked = df.withColumn("_piece", F.floor(F.col(order) * pieces / F.lit(max(n, 1)))).persist()
    for i in range(pieces):
        part = chunked.where(F.col("_piece") == i).coalesce(1).sortWithinPartitions(order).drop("_piece", order)
        if fmt == "text":
            part.write.text(f"{folder}/piece-{i:04d}")
        else:
            part.write.parquet(f"{folder}/piece-{i:04d}")
    chunked.unpersist()
    return f"{folder}/piece-*"
