"""Tumbling event-time counts on a stream with a per-line watermark.

The watermark at a line is the largest event time of all earlier good lines
minus the delay; a line is late when its window ends at or before it. This
does not depend on how the input is cut into micro-batches, unlike Spark's
per-batch watermark (:func:`eventide.operators.windows.stream_tumbling`).

Between batches the job carries the largest event time and the counts of
still-open windows as versioned state. A window whose end is at or before
the watermark after a batch can receive no further line (any such line
would be late), so it is emitted then, once. Late lines go to a side folder
with the watermark they missed, so drops are reported, not silent.
:meth:`WatermarkedTumbling.flush` emits the open windows at end of input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery

from eventide.operators.ordered import max_before
from eventide.plans import timed
from eventide.streaming.versioned import latest_version, write_version

_STATE_SCHEMA = "kind string, key string, start_ms long, n long, max_ms long"


class WatermarkedTumbling:
    def __init__(self, folder: str, checkpoint: str, size_ms: int = timed.WINDOW_MS,
                 delay_ms: int = timed.WATERMARK_DELAY_MS):
        self.folder = folder.rstrip("/")
        self.checkpoint = checkpoint
        self.size = size_ms
        self.delay = delay_ms

    def _state(self, spark: SparkSession, before: int | None):
        rows = latest_version(spark, f"{self.folder}/state", _STATE_SCHEMA, before)
        if rows is None:
            return None, spark.createDataFrame([], _STATE_SCHEMA)
        carried = rows.where(F.col("kind") == "max").agg(F.max("max_ms")).first()[0]
        return carried, rows.where(F.col("kind") == "open")

    def _emit(self, windows: DataFrame, tag: str) -> None:
        out = windows.select("key", F.timestamp_millis("start_ms").alias("window_start"),
                             F.timestamp_millis(F.col("start_ms") + self.size).alias("window_end"), "n")
        out.write.mode("overwrite").parquet(f"{self.folder}/windows/emitted={tag}")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        carried, open_windows = self._state(spark, batch_id)
        good = timed.good_timed(batch).select("line_no", "event_ms", "event_time", "key").persist()
        batch_max = good.agg(F.max("event_ms")).first()[0]
        marked = max_before(good, ["line_no"], "line_no", "event_ms", "_prior")
        watermark = F.greatest(F.col("_prior"), F.lit(carried).cast("long")) - self.delay
        start = F.floor(F.col("event_ms") / self.size) * self.size
        marked = marked.withColumn("_wm", watermark).withColumn("_start", start.cast("long"))
        late = F.coalesce(F.col("_start") + self.size <= F.col("_wm"), F.lit(False))
        marked = marked.withColumn("_late", late).persist()
        (marked.where("_late").select("line_no", "key", "event_time",
                                      F.timestamp_millis("_wm").alias("watermark"))
         .write.mode("overwrite").parquet(f"{self.folder}/late/batch={batch_id}"))
        counts = (marked.where(~F.col("_late")).groupBy("key", F.col("_start").alias("start_ms"))
                  .agg(F.count(F.lit(1)).alias("n")))
        merged = (open_windows.select("key", "start_ms", "n").unionByName(counts)
                  .groupBy("key", "start_ms").agg(F.sum("n").alias("n")))
        self._close(merged, carried, batch_max, batch_id)
        marked.unpersist()
        good.unpersist()

    def _close(self, merged: DataFrame, carried: int | None, batch_max: int | None, batch_id: int) -> None:
        """Emit the windows that the watermark has reached after this batch; carry the others."""
        spark = merged.sparkSession
        maxima = [v for v in (carried, batch_max) if v is not None]
        new_max = max(maxima) if maxima else None
        if new_max is None:
            final, still_open = merged.where(F.lit(False)), merged
        else:
            closed = F.col("start_ms") + self.size <= F.lit(new_max - self.delay)
            final, still_open = merged.where(closed), merged.where(~closed)
        self._emit(final, str(batch_id))
        state = still_open.select(F.lit("open").alias("kind"), "key", "start_ms", "n",
                                  F.lit(None).cast("long").alias("max_ms"))
        marker = spark.createDataFrame([("max", None, None, None, new_max)], _STATE_SCHEMA)
        write_version(state.unionByName(marker), f"{self.folder}/state", batch_id)

    def start(self, lines: DataFrame) -> StreamingQuery:
        """Start over a stream of timed lines delivered in line order."""
        return (lines.writeStream.option("checkpointLocation", self.checkpoint)
                .foreachBatch(self.process).trigger(availableNow=True).start())

    def flush(self, spark: SparkSession) -> None:
        """At end of input, emit every window still open."""
        _, open_windows = self._state(spark, None)
        self._emit(open_windows, "end")

    def windows(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(f"{self.folder}/windows").select(
            "key", "window_start", "window_end", "n")

    def late_lines(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(f"{self.folder}/late").select("line_no", "key", "event_time", "watermark")
