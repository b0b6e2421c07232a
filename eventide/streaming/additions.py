"""Totals of a stream, kept as what each micro-batch added to them.

A batch writes only its own counts, to a folder named by its id, so its work
does not grow with the keys seen before, and a replayed batch replaces what it
had written. No line is late: whatever comes later adds to the same totals.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window, functions as F
from pyspark.sql.streaming import StreamingQuery

from eventide.operators import windows as W
from eventide.operators.ordered import merge_spans, ordinal
from eventide.plans import purchases, ticks, timed

TREND_WINDOW, TREND_STEP = "1 hour", "5 minutes"


class Additions:
    """Counts by key in the column ``value``, summed over micro-batches.

    Every ``fold`` batches the sum so far is written once, so reading the
    totals before a batch touches at most that many folders and one sum.
    """

    def __init__(self, folder: str, value: str = "n", fold: int = 20):
        self.folder, self.value, self.fold = folder.rstrip("/"), value, fold

    def add(self, counts: DataFrame, batch_id: int) -> None:
        counts.write.mode("overwrite").parquet(f"{self.folder}/batch/{batch_id}")

    def total(self, spark: SparkSession) -> DataFrame:
        """The totals over all batches."""
        return self._summed(self.parts(spark))

    def parts(self, spark: SparkSession) -> DataFrame:
        """What each batch added, for steps that add up by themselves."""
        return spark.read.option("recursiveFileLookup", True).parquet(f"{self.folder}/batch")

    def total_before(self, spark: SparkSession, batch_id: int) -> DataFrame | None:
        """The totals over the batches before ``batch_id``; None before the first."""
        if batch_id == 0:
            return None
        folded = batch_id - batch_id % self.fold
        if folded == batch_id:
            self._range(spark, folded - self.fold, folded).write.mode("overwrite").parquet(f"{self.folder}/sum/{folded}")
        return self._range(spark, folded, batch_id)

    def _range(self, spark: SparkSession, folded: int, end: int) -> DataFrame:
        sums = [f"{self.folder}/sum/{folded}"] if folded else []
        return self._summed(spark.read.parquet(*sums, *[f"{self.folder}/batch/{i}" for i in range(folded, end)]))

    def _summed(self, counts: DataFrame) -> DataFrame:
        keys = [c for c in counts.columns if c != self.value]
        return counts.groupBy(*keys).agg(F.sum(self.value).alias(self.value))


def _each_batch(stream: DataFrame, work: Callable[[DataFrame, int], None], checkpoint: str) -> StreamingQuery:
    return (stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(work)
            .trigger(availableNow=True).start())


def window_feature_stream(lines: DataFrame, dimension: DataFrame, folder: str, checkpoint: str) -> StreamingQuery:
    """Count purchase lines per user, window and combination of attribute values; see :func:`window_features`."""
    sums = Additions(folder, "cnt")
    return _each_batch(lines, lambda batch, i: sums.add(purchases.combination_counts(
        purchases.enrich(purchases.good_purchases(batch), dimension, as_text=False)), i), checkpoint)


def window_features(spark: SparkSession, folder: str) -> DataFrame:
    """The features of every user and window, over all lines so far."""
    return purchases.encode_counts(Additions(folder, "cnt").parts(spark))


def horizon_stream(lines: DataFrame, folder: str, checkpoint: str) -> StreamingQuery:
    """Count timed lines per key and second of arrival; see :func:`horizons`."""
    sums = Additions(folder)
    return _each_batch(lines, lambda batch, i: sums.add(
        W.step_counts(timed.good_timed(batch), ["key"], "arrived_at"), i), checkpoint)


def horizons(spark: SparkSession, folder: str) -> DataFrame:
    """Counts over the last 1, 5 and 10 s, for every second with a line, over all lines so far."""
    return W.horizon_sums(Additions(folder).total(spark), ["key"], timed.HORIZON_COLUMNS).where("n_1s > 0")


def running_count_stream(lines: DataFrame, folder: str, checkpoint: str) -> StreamingQuery:
    """For every line, how often its text has come so far, written below ``folder``/lines.

    ``lines`` (line_no, value) arrive in the order of line_no.
    """
    sums = Additions(f"{folder}/counts")

    def work(batch: DataFrame, batch_id: int) -> None:
        batch = batch.select("line_no", "value")
        found = ordinal(batch, ["line_no"], "line_no", by=["value"], name="running_count")
        before = sums.total_before(batch.sparkSession, batch_id)
        if before is not None:
            before = before.select(F.col("value").alias("_value"), F.col("n").alias("_before"))
            found = (found.join(before, F.col("value").eqNullSafe(F.col("_value")), "left")
                     .withColumn("running_count", F.col("running_count") + F.coalesce("_before", F.lit(0))))
        (found.select("line_no", "value", F.col("running_count").cast("long"))
         .write.mode("overwrite").parquet(f"{folder}/lines/batch={batch_id}"))
        sums.add(batch.groupBy("value").agg(F.count(F.lit(1)).alias("n")), batch_id)

    return _each_batch(lines, work, checkpoint)


def tick_session_stream(records: DataFrame, folder: str, checkpoint: str,
                        gap_ms: int = ticks.TICK_GAP_MS) -> StreamingQuery:
    """Reduce each batch of device records to its sessions; see :func:`tick_sessions`."""
    def work(batch: DataFrame, batch_id: int) -> None:
        spans = W.sessions(batch, ["key"], "ts_ms", gap_ms, {"v_sum": F.col("v"), "n": F.lit(1)})
        spans.write.mode("overwrite").parquet(f"{folder}/batch={batch_id}")

    return _each_batch(records, work, checkpoint)


def tick_sessions(spark: SparkSession, folder: str, gap_ms: int = ticks.TICK_GAP_MS) -> DataFrame:
    """All sessions so far: those of different batches are joined where they touch."""
    spans = merge_spans(spark.read.parquet(folder), ["key"], "session_first_ms", "session_last_ms", gap_ms, ["v_sum", "n"])
    return spans.select("key", F.col("session_first_ms").alias("first_ts_ms"),
                        (F.col("session_last_ms") + gap_ms).alias("session_end_ms"), "v_sum", "n")


def trend_stream(lines: DataFrame, dimension: DataFrame, folder: str, checkpoint: str) -> StreamingQuery:
    """Count purchases per product and five minutes of arrival; see :func:`hot_lists`."""
    sums = Additions(folder)
    return _each_batch(lines, lambda batch, i: sums.add(W.step_counts(
        purchases.enrich(purchases.good_purchases(batch), dimension), ["product_id"], "arrived_at", TREND_STEP), i), checkpoint)


def hot_lists(spark: SparkSession, folder: str, dimension: DataFrame, most: int = 10) -> DataFrame:
    """The most bought products of every hour that starts on a multiple of five minutes, over all lines so far.

    A product has one row per clock hour, with the totals of the twelve windows
    that start in it, so a count is copied twice, not twelve times. Products that
    cannot be listed are left out before any are ranked: the products are dealt into
    parts, and whatever sells less than the best of ``most`` parts is beaten by as many.
    """
    step = purchases._seconds(TREND_STEP)
    starts = range(purchases._seconds(TREND_WINDOW) // step)
    hour, seconds = F.window("step_start", TREND_WINDOW).start, F.unix_seconds
    place = F.floor((seconds("step_start") - seconds(hour)) / step)
    # Windows that start in the hour before reach into this one.
    hours = F.array(F.struct(seconds(hour).alias("hour"), place.alias("place")),
                    F.struct((seconds(hour) - len(starts) * step).alias("hour"), (place + len(starts)).alias("place")))
    totals = (Additions(folder).parts(spark).select("product_id", "n", F.inline(hours)).groupBy("product_id", "hour")
              .agg(*[F.sum(F.when(F.col("place").between(i, i + len(starts) - 1), F.col("n"))).alias(f"n{i}") for i in starts]))
    best = (totals.groupBy("hour", (F.crc32("product_id") % (8 * most)).alias("part"))
            .agg(*[F.max(f"n{i}").alias(f"n{i}") for i in starts]))
    least = best.groupBy("hour").agg(*[F.get(F.sort_array(F.collect_list(f"n{i}"), False), F.lit(most - 1)).alias(f"least{i}") for i in starts])
    windows = F.array(*[F.struct(F.timestamp_seconds(F.col("hour") + i * step).alias("window_start"), F.col(f"n{i}").alias("n_purchases"),
                                 F.coalesce(f"least{i}", F.lit(1)).alias("least")) for i in starts])
    counts = (totals.join(F.broadcast(least), "hour").select("product_id", F.inline(windows))
              .where("n_purchases >= least").drop("least"))
    order = Window.partitionBy("window_start").orderBy(F.desc("n_purchases"), F.col("product_id").cast("long"))
    names = dimension.select(F.col("product_id").cast("string").alias("product_id"), "product_name")
    listed = counts.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
    return listed.join(names, "product_id", "left").select(
        "window_start", (F.col("window_start") + F.expr(f"INTERVAL {TREND_WINDOW}")).alias("window_end"),
        "rank", "product_id", "product_name", "n_purchases")


HOT_LISTS_SQL = purchases.ENRICHED_CTE + """
, counts AS (
  SELECT make_timestamp((epoch_us(arrived_at) // 300000000 - k) * 300000000) AS window_start, product_id, count(*) AS n_purchases
  FROM enriched, range(0, 12) t(k) GROUP BY ALL
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY window_start ORDER BY n_purchases DESC, CAST(product_id AS BIGINT))::INT AS rank FROM counts
)
SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end, rank, r.product_id, d.product_name, n_purchases
FROM ranked r JOIN dim d ON r.product_id = CAST(d.product_id AS VARCHAR) WHERE rank <= 10
"""
