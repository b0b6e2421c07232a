"""Event-time sessions on a stream with a per-line watermark.

Spark's own watermark moves once per micro-batch, so which lines it drops
depends on how the input is cut into batches. This job keeps the stricter
per-line rule at any batch size: the watermark at a line is the largest
event time of all earlier good lines minus the delay, and a line is late
when its own session span ``[t, t + gap)`` has closed under it.

Between batches the job carries, as versioned state in the shared folder,
the largest event time seen and the still-open sessions of every key. A
session is emitted once no later kept line can reach it: later kept lines
have ``t > watermark - gap``, so a session ending at ``last`` is final when
``last + 2 * gap <= watermark``. :meth:`EventTimeSessions.flush` emits the
rest at end of input. Each batch's output and state are written under its
batch id, replacing earlier attempts, so a replayed batch changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery
from eventide.operators.ordered import max_before, merge_spans
from eventide.plans import timed
from eventide.streaming.versioned import latest_version, write_version

_STATE_SCHEMA = "kind string, key string, first_ms long, last_ms long, n long, max_ms long"
_OUT_COLUMNS = ["key", "session_start", "session_end", "n"]


class EventTimeSessions:
    def __init__(self, out_folder: str, state_folder: str, checkpoint: str,
                 gap_ms: int = timed.SESSION_GAP_MS, delay_ms: int = timed.WATERMARK_DELAY_MS):
        self.out = out_folder.rstrip("/")
        self.state = state_folder.rstrip("/")
        self.checkpoint = checkpoint
        self.gap = gap_ms
        self.delay = delay_ms

    # ------------------------------------------------------------ state
    def _latest_state(self, spark: SparkSession, before: int | None) -> tuple[int | None, DataFrame]:
        rows = latest_version(spark, self.state, _STATE_SCHEMA, before)
        if rows is None:
            return None, spark.createDataFrame([], _STATE_SCHEMA)
        carried = rows.where(F.col("kind") == "max").agg(F.max("max_ms")).first()[0]
        return carried, rows.where(F.col("kind") == "open")

    def _write(self, df: DataFrame, folder: str) -> None:
        df.write.mode("overwrite").parquet(folder)

    def _emit(self, sessions: DataFrame, tag: str) -> None:
        out = sessions.select(
            "key", F.timestamp_millis("first_ms").alias("session_start"),
            F.timestamp_millis(F.col("last_ms") + self.gap).alias("session_end"), "n")
        self._write(out, f"{self.out}/emitted={tag}")

    # ------------------------------------------------------------ one batch
    def _merge(self, items: DataFrame) -> DataFrame:
        """Merge open sessions and new lines of each key into sessions.

        Items are spans ``[first_ms, last_ms]``; runs are found over time
        ranges, so a busy key is spread over many tasks.
        """
        return merge_spans(items, ["key"], "first_ms", "last_ms", self.gap, ["n"])

    def process(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        carried, open_sessions = self._latest_state(spark, batch_id)
        good = timed.good_timed(batch).select("line_no", "event_ms", "key").persist()
        batch_max = good.agg(F.max("event_ms")).first()[0]
        marked = max_before(good, ["line_no"], "line_no", "event_ms", "_prior")
        prior = F.greatest(F.col("_prior"), F.lit(carried).cast("long"))
        late = F.coalesce(F.col("event_ms") + self.gap <= prior - self.delay, F.lit(False))
        kept = marked.where(~late).select(
            "key", F.col("event_ms").alias("first_ms"), F.col("event_ms").alias("last_ms"),
            F.lit(1).cast("long").alias("n"))
        items = open_sessions.select("key", "first_ms", "last_ms", "n").unionByName(kept)
        sessions = self._merge(items).persist()
        maxima = [v for v in (carried, batch_max) if v is not None]
        new_max = max(maxima) if maxima else None
        if new_max is None:
            final = sessions.where(F.lit(False))
            still_open = sessions
        else:
            closed = F.col("last_ms") + 2 * self.gap <= F.lit(new_max - self.delay)
            final, still_open = sessions.where(closed), sessions.where(~closed)
        self._emit(final, str(batch_id))
        state = still_open.select(F.lit("open").alias("kind"), "key", "first_ms", "last_ms", "n",
                                  F.lit(None).cast("long").alias("max_ms"))
        marker = spark.createDataFrame([("max", None, None, None, None, new_max)], _STATE_SCHEMA)
        write_version(state.unionByName(marker), self.state, batch_id)
        sessions.unpersist()
        good.unpersist()

    # ------------------------------------------------------------ driving
    def start(self, lines: DataFrame) -> StreamingQuery:
        """Start over a stream of timed lines delivered in line order."""
        return (lines.writeStream.option("checkpointLocation", self.checkpoint)
                .foreachBatch(self.process).trigger(availableNow=True).start())

    def flush(self, spark: SparkSession) -> None:
        """At end of input, emit every session still open."""
        _, open_sessions = self._latest_state(spark, None)
        self._emit(open_sessions.select("key", "first_ms", "last_ms", "n"), "end")

    def emitted(self, spark: SparkSession) -> DataFrame:
        """All sessions emitted so far."""
        return spark.read.parquet(self.out).select(*_OUT_COLUMNS)
