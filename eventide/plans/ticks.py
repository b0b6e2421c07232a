"""Device ticks: event time from epoch milliseconds, tumbling sums, ms sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from eventide.operators import windows as W
from eventide.sources.tables import read_table

TICK_WINDOW = "3 seconds"
TICK_GAP_MS = 3


def with_event_time(ticks: DataFrame, ms_col: str = "ts_ms", name: str = "ts") -> DataFrame:
    """Add a timestamp column holding the epoch-millisecond instant exactly."""
    return ticks.withColumn(name, F.timestamp_millis(ms_col))


def _ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "session_ticks", ["key", "ts_ms", "v"])


def tick_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each device record with its event time."""
    return with_event_time(_ticks(spark, data_dir))


def tick_tumbling_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum of v per key in 3-second event-time windows."""
    return W.tumbling(with_event_time(_ticks(spark, data_dir)), ["key"], "ts", TICK_WINDOW,
                      [F.sum("v").cast("long").alias("v_sum")])


def ms_session_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per key and 3 ms-gap session: first time, end, sum of v and record count."""
    out = W.sessions(_ticks(spark, data_dir), ["key"], "ts_ms", TICK_GAP_MS, {"v_sum": F.col("v"), "n": F.lit(1)})
    return out.select("key", F.col("session_first_ms").alias("first_ts_ms"),
                      (F.col("session_last_ms") + TICK_GAP_MS).alias("session_end_ms"),
                      "v_sum", "n")


TICK_EVENT_TIME_SQL = "SELECT key, ts_ms, v, make_timestamp(ts_ms * 1000) AS ts FROM session_ticks"

TICK_TUMBLING_SUM_SQL = """
SELECT key, make_timestamp(ts_ms // 3000 * 3000 * 1000) AS window_start,
       make_timestamp((ts_ms // 3000 * 3000 + 3000) * 1000) AS window_end, sum(v)::BIGINT AS v_sum
FROM session_ticks GROUP BY ALL
"""

MS_SESSION_SUMS_SQL = """
SELECT key, min(ts_ms) AS first_ts_ms, max(ts_ms) + 3 AS session_end_ms, sum(v)::BIGINT AS v_sum,
       count(*) AS n
FROM (
  SELECT key, ts_ms, v, sum(new) OVER (PARTITION BY key ORDER BY ts_ms
                                       RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid
  FROM (SELECT key, ts_ms, v,
               CASE WHEN ts_ms - lag(ts_ms) OVER (PARTITION BY key ORDER BY ts_ms) <= 3 THEN 0 ELSE 1 END
                 AS new
        FROM session_ticks)
) GROUP BY key, sid
"""
