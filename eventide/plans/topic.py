"""Word counts over free-text records read from a message topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from eventide.functions.text import space_tokens
from eventide.sources.tables import read_table
from eventide.sources.topic import decode_records, distinct_records

RECORD_COLUMNS = ["key", "value", "topic", "partition", "offset", "timestamp"]


def tokens(decoded: DataFrame) -> DataFrame:
    """One row per space-separated token of each record, with its position."""
    return decoded.select("partition", "offset",
                          F.posexplode(space_tokens(F.col("line"))).alias("pos", "token"))


def word_counts(decoded: DataFrame) -> DataFrame:
    """Occurrences of each exact token (case and accents matter)."""
    words = decoded.select(F.explode(space_tokens(F.col("line"))).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("cnt"))


def _decoded(spark: SparkSession, data_dir: str) -> DataFrame:
    records = read_table(spark, data_dir, "topic_records", RECORD_COLUMNS)
    return decode_records(distinct_records(records))


def topic_value_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct topic record with its key and value decoded as text."""
    return _decoded(spark, data_dir)


def topic_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of each distinct topic record, with their positions."""
    return tokens(_decoded(spark, data_dir))


def topic_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final count per token over the distinct topic records."""
    return word_counts(_decoded(spark, data_dir))
