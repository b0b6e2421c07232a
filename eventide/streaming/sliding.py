"""Sliding event-time counts on a stream, with a report of what came too late.

The watermark is the largest event time of all earlier micro-batches minus
the delay. A line that comes after some of its windows were closed is dropped
from those alone, and counted as dropped there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from eventide.plans import timed
from eventide.streaming.tumbling import WatermarkedTumbling


class WatermarkedSliding(WatermarkedTumbling):
    """Windows of ``size_ms`` that start every ``slide_ms``; each is emitted once, when it closes."""

    def __init__(self, folder: str, checkpoint: str, size_ms: int = timed.WINDOW_MS, slide_ms: int = 1_000,
                 delay_ms: int = timed.WATERMARK_DELAY_MS):
        super().__init__(folder, checkpoint, size_ms, delay_ms)
        self.slide = slide_ms

    def process(self, batch: DataFrame, batch_id: int) -> None:
        carried, open_windows = self._state(batch.sparkSession, batch_id)
        step = (F.floor(F.col("event_ms") / self.slide) * self.slide).cast("long")
        # Lines are counted per step first, so only counts are copied into the windows.
        steps = (timed.good_timed(batch).groupBy("key", step.alias("step"))
                 .agg(F.count(F.lit(1)).alias("n"), F.max("event_ms").alias("max_ms"))).persist()
        starts = F.sequence(F.col("step") - (self.size - self.slide), F.col("step"), F.lit(self.slide).cast("long"))
        counts = (steps.select("key", F.explode(starts).alias("start_ms"), "n")
                  .groupBy("key", "start_ms").agg(F.sum("n").alias("n")))
        closed = F.lit(False) if carried is None else F.col("start_ms") + self.size <= carried - self.delay
        counts.where(closed).write.mode("overwrite").parquet(f"{self.folder}/dropped/batch={batch_id}")
        merged = (open_windows.select("key", "start_ms", "n").unionByName(counts.where(~closed))
                  .groupBy("key", "start_ms").agg(F.sum("n").alias("n")))
        self._close(merged, carried, steps.agg(F.max("max_ms")).first()[0], batch_id)
        steps.unpersist()

    def report(self, spark: SparkSession) -> DataFrame:
        """Per key and window, how many of its lines were kept and how many dropped."""
        dropped = spark.read.parquet(f"{self.folder}/dropped").groupBy("key", "start_ms").agg(F.sum("n").alias("n"))
        return self.windows(spark).select("key", "window_start", "window_end", F.lit(False).alias("dropped"), "n").unionByName(
            dropped.select("key", F.timestamp_millis("start_ms").alias("window_start"),
                           F.timestamp_millis(F.col("start_ms") + self.size).alias("window_end"),
                           F.lit(True).alias("dropped"), "n"))
