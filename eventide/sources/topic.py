"""Message-topic records (key, value, topic, partition, offset, timestamp).

In production the frame comes from ``spark.readStream.format("kafka")``,
whose checkpoint tracks the committed offset of every partition; stored
topic dumps in the same layout are read as tables. Either way the record
layout is the same and the functions here apply unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from eventide.functions.text import utf8_text

RECORD_ID = ["topic", "partition", "offset"]


def subscribe(spark: SparkSession, servers: str, topic: str,
              starting_offsets: str = "earliest", min_partitions: int | None = None) -> DataFrame:
    """A streaming frame over a Kafka topic (needs the Kafka connector package)."""
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", servers)
              .option("subscribe", topic)
              .option("startingOffsets", starting_offsets))
    if min_partitions:
        reader = reader.option("minPartitions", min_partitions)
    return reader.load()


def distinct_records(records: DataFrame) -> DataFrame:
    """One row per (topic, partition, offset): redelivered copies appear once."""
    return records.dropDuplicates(RECORD_ID)


def decode_records(records: DataFrame) -> DataFrame:
    """Decode key and value bytes as UTF-8 text (invalid bytes become U+FFFD)."""
    return records.select(
        "topic", "partition", "offset", "timestamp",
        F.when(F.col("key").isNotNull(), utf8_text(F.col("key"))).alias("key_text"),
        utf8_text(F.col("value")).alias("line"))
