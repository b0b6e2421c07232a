"""Word tallies and codes: batch SQL counts and the word-code join."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from eventide.sources.tables import read_table

WORD_ROWS_QUERY = "SELECT word, count(1) AS n_rows FROM word_tally GROUP BY word"
WORD_SUM_QUERY = "SELECT word, sum(`count`) AS total FROM word_tally GROUP BY word"


def _sql(tally: DataFrame, query: str) -> DataFrame:
    tally.createOrReplaceTempView("word_tally")
    return tally.sparkSession.sql(query)


def word_join(tally: DataFrame, codes: DataFrame, spread: int = 1) -> DataFrame:
    """Inner equi-join of tallies and codes on the exact word; nulls never match.

    Works for two batch or two streaming inputs. On streams, Spark keeps both
    sides in state so rows arriving in different micro-batches still match.
    With ``spread``, a word's tallies are dealt over so many keys at random, and
    its codes are copied to each.
    """
    matches = F.col("word") == F.col("words")
    if spread > 1:
        tally = tally.withColumn("_deal", F.floor(F.rand(1) * spread).cast("int"))
        codes = codes.withColumn("_copy", F.explode(F.sequence(F.lit(0), F.lit(spread - 1))))
        matches &= F.col("_deal") == F.col("_copy")
    return tally.join(codes, matches, "inner").select("word", "count", "name")


def as_changelog(df: DataFrame) -> DataFrame:
    """Mark rows of an insert-only result as additions (``is_add`` true)."""
    return df.withColumn("is_add", F.lit(True))


def word_rows_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per word, with Spark SQL over the registered table."""
    return _sql(read_table(spark, data_dir, "word_tally", ["word", "count"]), WORD_ROWS_QUERY)


def word_sum_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum of count per word, with Spark SQL over the registered table."""
    return _sql(read_table(spark, data_dir, "word_tally", ["word", "count"]), WORD_SUM_QUERY)


WORD_ROWS_SQL = "SELECT word, count(*) AS n_rows FROM word_tally GROUP BY word"
WORD_SUM_SQL = "SELECT word, sum(count)::BIGINT AS total FROM word_tally GROUP BY word"
WORD_JOIN_SQL = """
SELECT t.word, t.count, c.name, true AS is_add
FROM word_tally t JOIN word_codes c ON t.word = c.words
"""
WORD_JOIN_APPEND_SQL = """
SELECT t.word, t.count, c.name FROM word_tally t JOIN word_codes c ON t.word = c.words
"""
TABLE_AS_STREAM_SQL = "SELECT word, count FROM word_tally"
