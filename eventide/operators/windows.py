"""Keyed time windows: tumbling, sliding, multi-horizon, sessions and count windows.

Time windows are half-open ``[start, end)`` and aligned to the epoch; empty
windows produce no row. Every function accepts batch and streaming input
except where noted, and takes any aggregate columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from eventide.operators.ordered import merge_spans, ordinal


def _flat(grouped: DataFrame, keys: list[str]) -> DataFrame:
    rest = [c for c in grouped.columns if c not in keys and c != "window"]
    return grouped.select(*keys, F.col("window.start").alias("window_start"),
                          F.col("window.end").alias("window_end"), *rest)


def tumbling(df: DataFrame, keys: list[str], time_col: str, size: str,
             aggs: list[Column]) -> DataFrame:
    """Aggregate per key in fixed windows of ``size`` (e.g. ``"3 seconds"``)."""
    grouped = df.groupBy(*keys, F.window(time_col, size)).agg(*aggs)
    return _flat(grouped, keys)


def sliding(df: DataFrame, keys: list[str], time_col: str, size: str, slide: str,
            aggs: list[Column]) -> DataFrame:
    """Aggregate per key in windows of ``size`` starting every ``slide``.

    Each row is copied into the size/slide windows that hold it before the
    partial aggregation, so only one shuffle of partial results follows.
    """
    grouped = df.groupBy(*keys, F.window(time_col, size, slide)).agg(*aggs)
    return _flat(grouped, keys)


def step_counts(df: DataFrame, keys: list[str], time_col: str, slide: str = "1 second") -> DataFrame:
    """Rows per key and ``slide`` long step, as ``(keys..., step_start, n)``."""
    counted = df.groupBy(*keys, F.window(time_col, slide)).agg(F.count(F.lit(1)).alias("n"))
    return counted.select(*keys, F.col("window.start").alias("step_start"), "n")


def horizon_sums(steps: DataFrame, keys: list[str], horizons: dict[str, int],
                 slide: str = "1 second") -> DataFrame:
    """Counts over several trailing horizons at every window end, from :func:`step_counts`.

    ``horizons`` maps an output column to a horizon in seconds, a multiple of
    ``slide``. For each key and window end ``e`` (a multiple of ``slide``), the
    column counts rows with time in ``[e - h, e)``. One sliding window of the
    longest horizon carries all counts. Rows exist for every end with at least
    one row in the longest horizon.
    """
    longest = max(horizons.values())
    end, t = F.col("window.end"), F.col("step_start")
    aggs = [F.sum(F.when(t >= end - F.make_dt_interval(secs=F.lit(h)), F.col("n")).otherwise(0))
            .cast("long").alias(name) for name, h in horizons.items()]
    grouped = steps.groupBy(*keys, F.window("step_start", f"{longest} seconds", slide)).agg(*aggs)
    return grouped.select(*keys, F.col("window.end").alias("window_end"), *horizons.keys())


def horizon_counts(df: DataFrame, keys: list[str], time_col: str,
                   horizons: dict[str, int], slide: str = "1 second") -> DataFrame:
    """:func:`horizon_sums` of the rows of ``df``: counted per step first, so only counts are copied."""
    return horizon_sums(step_counts(df, keys, time_col, slide), keys, horizons, slide)


def stream_tumbling(df: DataFrame, keys: list[str], time_col: str, size: str, delay: str,
                    aggs: list[Column]) -> DataFrame:
    """Tumbling windows under Spark's watermark, for append output on streams.

    The watermark is the largest event time seen in earlier micro-batches
    minus ``delay``; a window is emitted once, when the watermark passes its
    end, and rows for windows already closed are dropped (Spark reports them
    as ``numRowsDroppedByWatermark``). Use the per-line rule in
    ``eventide.plans.timed`` where the result must not depend on batching.
    """
    grouped = df.withWatermark(time_col, delay).groupBy(*keys, F.window(time_col, size)).agg(*aggs)
    return _flat(grouped, keys)


def stream_sliding(df: DataFrame, keys: list[str], time_col: str, size: str, slide: str,
                   delay: str, aggs: list[Column]) -> DataFrame:
    """Sliding windows under Spark's watermark, for append output on streams.

    Each window is emitted once, after the watermark passes its end; rows
    for closed windows are dropped and counted by Spark.
    """
    grouped = (df.withWatermark(time_col, delay)
               .groupBy(*keys, F.window(time_col, size, slide)).agg(*aggs))
    return _flat(grouped, keys)


def sessions(df: DataFrame, keys: list[str], time_ms: str, gap_ms: int, sums: dict[str, Column]) -> DataFrame:
    """Sums per key and gap session over an epoch-millisecond column.

    A key's rows sorted by time form a session until the gap to the previous
    row exceeds ``gap_ms``; rows exactly ``gap_ms`` apart share a session.
    Output has ``session_first_ms`` and ``session_last_ms`` (first and last
    time) and, for each entry of ``sums``, the sum of its value over the rows.
    Batch input. Single rows are never shuffled, only their sums per key and
    ``gap_ms`` long slot (see :func:`eventide.operators.ordered.merge_spans`).
    """
    points = df.select(*keys, F.col(time_ms).alias("session_first_ms"), F.col(time_ms).alias("session_last_ms"),
                       *[value.cast("long").alias(name) for name, value in sums.items()])
    return merge_spans(points, keys, "session_first_ms", "session_last_ms", gap_ms, list(sums))


def stream_sessions(df: DataFrame, keys: list[str], time_col: str, gap: str,
                    delay: str, aggs: list[Column]) -> DataFrame:
    """Streaming session windows under a watermark (append output).

    Spark advances the watermark once per micro-batch and closes a session
    when the watermark passes its end.
    """
    grouped = (df.withWatermark(time_col, delay)
               .groupBy(*keys, F.session_window(time_col, gap)).agg(*aggs))
    rest = [c for c in grouped.columns if c not in keys and c != "session_window"]
    return grouped.select(*keys, F.col("session_window.start").alias("session_start"),
                          F.col("session_window.end").alias("session_end"), *rest)


def count_windows(df: DataFrame, keys: list[str], order_col: str, size: int,
                  aggs: list[Column]) -> DataFrame:
    """Per key, consecutive groups of ``size`` rows in ``order_col`` order.

    Only full groups produce a row; the last one to size-1 rows of a key do
    not. ``window_no`` counts from 0. Batch input.
    """
    ranked = ordinal(df, [order_col], order_col, by=keys, name="_pos", total="_total")
    full = ranked.where(F.col("_pos") <= F.floor(F.col("_total") / size) * size)
    grouped = full.groupBy(*keys, F.floor((F.col("_pos") - 1) / size).alias("window_no"))
    return grouped.agg(*aggs)


def global_count_windows(df: DataFrame, order_by: list, bucket_on, size: int,
                         aggs: list[Column]) -> DataFrame:
    """Consecutive groups of ``size`` rows over the whole input, any key.

    ``group_no`` counts from 0; a final group of fewer rows is not emitted.
    Batch input.
    """
    ranked = ordinal(df, order_by, bucket_on, name="_pos", total="_total")
    full = ranked.where(F.col("_pos") <= F.floor(F.col("_total") / size) * size)
    return full.groupBy(F.floor((F.col("_pos") - 1) / size).alias("group_no")).agg(*aggs)
