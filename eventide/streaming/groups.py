"""Consecutive groups of lines on a stream: per key (count windows) or global.

Lines must arrive in line order (a later micro-batch holds later lines).
Between batches a job carries counts as versioned state: per key its last window,
or over all keys the number of groups and the fewer than ``size`` lines that are
not yet in one. Inside a batch, positions come from the range-bucketed ordinal,
so a key holding a third of the lines is still spread over many tasks, and no
Python runs per key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery

from eventide.operators.ordered import ordinal
from eventide.plans import timed
from eventide.streaming.versioned import latest_version, write_version

_LAST_WINDOW = "key string, window_no long, first_line_no long, last_line_no long, n long"
_LEFTOVER = "line_no long, key string, groups long"


class ConsecutiveGroups:
    """Groups of ``size`` consecutive good timed lines; subclasses say which lines are counted together."""

    columns: list[str]
    state: str

    def __init__(self, folder: str, checkpoint: str, size: int):
        self.folder = folder.rstrip("/")
        self.checkpoint = checkpoint
        self.size = size

    def process(self, batch: DataFrame, batch_id: int) -> None:
        before = latest_version(batch.sparkSession, f"{self.folder}/state", self.state, batch_id)
        if before is None:
            before = batch.sparkSession.createDataFrame([], self.state)
        self._add(before, timed.good_timed(batch).select("line_no", "key"), batch_id)

    def _add(self, before: DataFrame, lines: DataFrame, batch_id: int) -> None:
        """Write the groups that ``lines`` complete, and the state after them."""
        raise NotImplementedError

    def _write(self, full: DataFrame, after: DataFrame, batch_id: int) -> None:
        full.select(*self.columns).write.mode("overwrite").parquet(f"{self.folder}/groups/batch={batch_id}")
        write_version(after, f"{self.folder}/state", batch_id)

    def start(self, lines: DataFrame) -> StreamingQuery:
        return (lines.writeStream.option("checkpointLocation", self.checkpoint)
                .foreachBatch(self.process).trigger(availableNow=True).start())

    def groups(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(f"{self.folder}/groups").select(*self.columns)


class GlobalGroups(ConsecutiveGroups):
    """Every ``size`` consecutive good lines, whatever their key."""

    columns = ["group_no", "first_line_no", "last_line_no", "keys"]
    state = _LEFTOVER

    def __init__(self, folder: str, checkpoint: str, size: int = timed.TRIPLE):
        super().__init__(folder, checkpoint, size)

    def _add(self, before: DataFrame, lines: DataFrame, batch_id: int) -> None:
        done = before.agg(F.max("groups")).first()[0] or 0
        lines = before.where("line_no is not null").select("line_no", "key").unionByName(lines).persist()
        new = lines.count() // self.size
        ranked = ordinal(lines, ["line_no"], "line_no", name="_pos").persist()
        told = F.sort_array(F.collect_list(F.struct("line_no", "key")))
        full = (ranked.where(F.col("_pos") <= new * self.size)
                .groupBy((F.floor((F.col("_pos") - 1) / self.size) + done).cast("long").alias("group_no"))
                .agg(F.min("line_no").alias("first_line_no"), F.max("line_no").alias("last_line_no"), told["key"].alias("keys")))
        count = before.sparkSession.createDataFrame([(None, None, done + new)], _LEFTOVER)
        left = ranked.where(F.col("_pos") > new * self.size).select("line_no", "key", F.lit(None).cast("long").alias("groups"))
        self._write(full, left.unionByName(count), batch_id)
        ranked.unpersist()
        lines.unpersist()


class CountWindows(ConsecutiveGroups):
    """Per key, every ``size`` consecutive good lines of that key.

    Of each key only the last window is carried, with its first and last line and
    how many lines it has; a later batch goes on from there.
    """

    columns = ["key", "window_no", "first_line_no", "last_line_no", "n"]
    state = _LAST_WINDOW

    def __init__(self, folder: str, checkpoint: str, size: int = timed.COUNT_WINDOW):
        super().__init__(folder, checkpoint, size)

    def _add(self, before: DataFrame, lines: DataFrame, batch_id: int) -> None:
        counted = before.select("key", (F.col("window_no") * self.size + F.col("n")).alias("_before"))
        place = F.coalesce("_before", F.lit(0)) + F.col("_pos") - 1
        parts = (ordinal(lines, ["line_no"], "line_no", by=["key"], name="_pos").join(counted, "key", "left")
                 .groupBy("key", F.floor(place / self.size).alias("window_no"))
                 .agg(F.min("line_no").alias("first_line_no"), F.max("line_no").alias("last_line_no"), F.count(F.lit(1)).alias("n")))
        windows = (before.withColumn("_new", F.lit(False)).unionByName(parts.withColumn("_new", F.lit(True))).groupBy("key", "window_no")
                   .agg(F.min("first_line_no").alias("first_line_no"), F.max("last_line_no").alias("last_line_no"),
                        F.sum("n").alias("n"), F.max("_new").alias("_new"))).persist()
        last = F.max(F.struct("window_no", "first_line_no", "last_line_no", "n")).alias("w")
        self._write(windows.where(F.col("_new") & (F.col("n") == self.size)), windows.groupBy("key").agg(last).select("key", "w.*"), batch_id)
        windows.unpersist()
