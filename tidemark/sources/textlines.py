"""Text-line sources: one row per line, column ``value``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of the text files at ``path`` (a file, folder or glob)."""
    return spark.read.text(path)
