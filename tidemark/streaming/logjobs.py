"""Streaming access-log counts over a folder of text files.

Lines are parsed with the same grammar as the batch ingest
(``tidemark.plans.weblogs``).  Each micro-batch adds its per-endpoint counts,
its rejected lines and the names of the files it consumed as one part of a
``BatchTables`` folder.  Spark's file source never splits a file
across micro-batches, so the committed file names are an exact replay guard:
a batch replayed after a crash, or the whole folder re-read under a new
checkpoint, adds nothing twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemark.plans.weblogs import parse_access_log, rejected_lines
from tidemark.streaming.clickjobs import fold_sum
from tidemark.streaming.parts import BatchTables

COUNTS_SCHEMA = "endpoint string, total bigint"
FILES_SCHEMA = "file string"
LINE_REJECTS_SCHEMA = "value string"


class EndpointCountsSink:
    """foreachBatch handler adding per-endpoint request counts."""

    def __init__(self, tables: BatchTables, grammar: str = "strict"):
        self.tables = tables
        self.grammar = grammar

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        fresh = batch.join(self.tables.read("files", FILES_SCHEMA), "file", "left_anti").persist()
        try:
            if fresh.count():
                lines = fresh.select("value")
                counts = parse_access_log(lines, self.grammar).groupBy("endpoint").agg(F.count("*").alias("total"))
                rows = {"counts": counts, "rejects": rejected_lines(lines, self.grammar), "files": fresh.select("file").distinct()}
                self.tables.add(rows, self.tables.last_part())
        finally:
            fresh.unpersist()


def read_endpoint_counts(tables: BatchTables) -> DataFrame:
    return fold_sum(tables.read("counts", COUNTS_SCHEMA), ["endpoint"])


def read_line_rejects(tables: BatchTables) -> DataFrame:
    return tables.read("rejects", LINE_REJECTS_SCHEMA)


def log_line_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """(value, file): lines of text files arriving in ``folder`` with their file path."""
    reader = spark.readStream.format("text")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(folder).select("value", F.col("_metadata.file_path").alias("file"))


def start_endpoint_counts(
    spark: SparkSession,
    sink: EndpointCountsSink,
    folder: str,
    checkpoint: str,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    source = log_line_stream(spark, folder, max_files_per_trigger)
    writer = source.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"processingTime": "10 seconds"})).start()


def run_available_logs(
    spark: SparkSession, sink: EndpointCountsSink, folder: str, checkpoint: str, max_files_per_trigger: int | None = 1
) -> None:
    query = start_endpoint_counts(spark, sink, folder, checkpoint, {"availableNow": True}, max_files_per_trigger)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
