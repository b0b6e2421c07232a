"""State of the streaming preference job: the counts of every user's latest arrival window.

A micro-batch writes the counts of its own users only, to a folder named by its
id. A user whose lines bring a newer window starts over from it, lines of the
same window add to it, and lines of older windows change nothing. All of it is
grouping and joining by Spark, so a user costs no call of their own.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from eventide.plans import purchases
from eventide.streaming.additions import Additions

PROVIDER = "spark.sql.streaming.stateStore.providerClass"
PARTITIONS = "spark.sql.shuffle.partitions"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


@contextmanager
def rocksdb_state(spark: SparkSession, partitions: int | None = None) -> Iterator[None]:
    """Queries started inside keep their state in RocksDB, which keyed processors need, in so many partitions."""
    before = {name: spark.conf.get(name) for name in (PROVIDER, PARTITIONS)}
    spark.conf.set(PROVIDER, ROCKSDB)
    spark.conf.set(PARTITIONS, str(partitions or before[PARTITIONS]))
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


class LatestWindows(Additions):
    """Counts by user, window and combination of attribute values, of which only each user's latest window is kept."""

    def __init__(self, folder: str):
        super().__init__(folder, "cnt")

    def _summed(self, counts: DataFrame) -> DataFrame:
        """A batch stores one window of a user, so a user's rows are few and meet in one task, by one shuffle."""
        last = F.max("window_start").over(Window.partitionBy("user_id"))
        return super()._summed(counts.withColumn("_last", last).where("window_start = _last").drop("_last"))

    def update(self, lines: DataFrame, dimension: DataFrame, batch_id: int) -> DataFrame:
        """Count a batch of purchase lines; return the new counts of the users whose latest window it changes.

        Rows have the form of :func:`eventide.plans.purchases.combination_counts`.
        """
        spark = lines.sparkSession
        counts = purchases.combination_counts(purchases.enrich(purchases.good_purchases(lines), dimension, as_text=False))
        self.add(purchases.latest_counts(counts), batch_id)
        added = spark.read.parquet(f"{self.folder}/batch/{batch_id}")
        before = self.total_before(spark, batch_id)
        if before is None:
            return added
        both = before.withColumn("_new", F.lit(False)).unionByName(added.withColumn("_new", F.lit(True)))
        # The latest window of a user, and whether this batch has lines in it.
        last = F.max(F.struct("window_start", "_new")).over(Window.partitionBy("user_id"))
        changed = both.withColumn("_last", last).where("_last._new and window_start = _last.window_start")
        return Additions._summed(self, changed.drop("_last", "_new"))
