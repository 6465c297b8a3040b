"""Message-topic sources: batches or streams of (key, value, topic, partition,
offset, timestamp), the columns Spark's Kafka source produces."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

MESSAGE_SCHEMA = (
    "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp"
)


def read_message_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Messages landed as parquet files under ``path`` (a folder or glob), read as a
    stream; each micro-batch takes up to ``max_files_per_trigger`` new files."""
    reader = spark.readStream.schema(MESSAGE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def read_kafka_stream(
    spark: SparkSession,
    bootstrap_servers: str,
    topic: str,
    starting_offsets: str = "latest",
    max_offsets_per_trigger: int | None = None,
) -> DataFrame:
    """Messages of a Kafka topic as a stream (needs the Kafka connector on the
    classpath).  ``starting_offsets`` takes "earliest", "latest" or Spark's JSON
    form, e.g. one built from an offset ledger by
    ``tidemark.streaming.clickjobs.kafka_starting_offsets``."""
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
    )
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    return reader.load().select("key", "value", "topic", "partition", "offset", "timestamp")
