"""A keyed store written by streaming jobs: one current value per key.

Each micro-batch's changed keys are written to their own folder named by
batch id, replacing any earlier write of the same batch, so replaying a
batch after a failure leaves the store unchanged. Reading takes, for every
key, the value from the highest batch. The folder is a plain Parquet table
in the shared folder; a job can publish the same rows to an external
key-value service with :meth:`KeyedStore.publish`.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, functions as F

BATCH = "store_batch"


class KeyedStore:
    def __init__(self, path: str, keys: list[str]):
        self.path = path.rstrip("/")
        self.keys = list(keys)

    def upsert(self, df: DataFrame, batch_id: int) -> None:
        """Write this batch's values; rewriting the same batch id replaces them."""
        df.write.mode("overwrite").parquet(f"{self.path}/{BATCH}={int(batch_id)}")

    def read(self, spark: SparkSession) -> DataFrame:
        """Current value per key: the one written by the latest batch."""
        stored = spark.read.parquet(self.path)
        values = [c for c in stored.columns if c not in self.keys and c != BATCH]
        latest = F.max_by(F.struct(*values), BATCH).alias("_v")
        return stored.groupBy(*self.keys).agg(latest).select(
            *self.keys, *[F.col(f"_v.{c}").alias(c) for c in values])

    def compact(self, spark: SparkSession, path: str, batch_id: int) -> "KeyedStore":
        """Write the current values once into a new store at ``path``.

        Reading the new store touches one folder instead of one per batch.
        Point the stream's sink at the returned store; ``batch_id`` should be
        the last batch already applied, so later batches sort after it. The
        old folders are left for the caller's retention policy.
        """
        compacted = KeyedStore(path, self.keys)
        compacted.upsert(self.read(spark), batch_id)
        return compacted

    @staticmethod
    def publish(df: DataFrame, open_client: Callable, write_row: Callable) -> None:
        """Send rows to an external store from the executors, one client per task.

        ``open_client()`` returns a connection and ``write_row(client, row)``
        writes one keyed value (for example an ``HSET``). Values are whole
        replacements, so retried tasks are harmless.
        """
        def send(rows):
            client = open_client()
            try:
                for row in rows:
                    write_row(client, row)
            finally:
                close = getattr(client, "close", None)
                if close:
                    close()
        df.foreachPartition(send)
