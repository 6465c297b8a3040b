"""Parquet tables that grow by one folder for each micro-batch.

A batch writes its rows under ``<folder>/<table>/part=<name>``, and at last one
row under ``<folder>/finished/part=<name>``.  Readers join both, so the rows of a
batch that broke off are never seen, and the batch can simply run again.  Rows
are additive: readers sum them by key.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

FINISHED = "finished"


class BatchTables:
    """Tables under ``folder``, written by one job at a time and read by any number."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def _stored(self, table: str, schema: str) -> DataFrame:
        try:
            return self.spark.read.schema(schema).parquet(f"{self.folder}/{table}")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return self._empty(schema)

    def _empty(self, schema: str) -> DataFrame:
        """No rows, by ``limit(0)`` known to Spark when it plans: a first batch, often the largest,
        is not shuffled by topic partition or by file only to be compared with nothing."""
        return self.spark.createDataFrame([], schema).limit(0)

    def last_part(self) -> str | None:
        """Name of the newest finished part; names rise with every batch."""
        return self._stored(FINISHED, "part string").agg(F.max("part")).first()[0]

    def read(self, table: str, schema: str) -> DataFrame:
        """The rows of all finished batches."""
        return self._stored(table, f"{schema}, part string").join(self._stored(FINISHED, "part string"), "part", "left_semi").drop("part")

    def read_part(self, table: str, schema: str, part: str | None) -> DataFrame:
        """The rows of one part; none if there is no part yet."""
        return self._empty(schema) if part is None else self._stored(f"{table}/part={part}", schema)

    def add(self, tables: dict[str, DataFrame], after: str | None, partition_by: dict[str, list[str]] | None = None) -> str:
        """Write the tables of one batch as the part that follows ``after``; returns its name."""
        part = f"{int(after.split('-')[0]) + 1 if after else 0:012d}-{uuid.uuid4().hex[:8]}"
        for table, rows in tables.items():
            rows.write.partitionBy(*(partition_by or {}).get(table, [])).parquet(f"{self.folder}/{table}/part={part}")
        self.finish(part)
        return part

    def finish(self, part: str) -> None:
        """From here on the rows of ``part`` count."""
        self.spark.range(1).coalesce(1).write.parquet(f"{self.folder}/{FINISHED}/part={part}")
