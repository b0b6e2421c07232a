"""Windows, sessions, watermarks and horizons over timed socket lines.

A timed line is ``<epoch ms> <key> <local time text>``. Lines are parsed
without trimming; bad lines are kept aside. Event time comes from the line,
arrival time from the recorded receipt column.

Lateness follows a per-line watermark: the watermark at a line is the
largest event time of all earlier good lines (in receipt order) minus the
delay. A line whose window has closed under that watermark is late. The
running maximum is computed over receipt-order ranges in parallel (see
``eventide.operators.ordered``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from eventide.functions.lines import timed_fields
from eventide.functions.timefmt import local_time_text
from eventide.operators import windows as W
from eventide.operators.ordered import max_before, ordinal
from eventide.sources.tables import read_table

WATERMARK_DELAY_MS = 5_000
WINDOW_MS = 3_000
SESSION_GAP_MS = 3_000
COUNT_WINDOW = 5
TRIPLE = 3
# Horizon tags and their lengths in seconds, slid every second.
HORIZONS = {"1": 1, "5": 5, "10": 10}
HORIZON_COLUMNS = {f"n_{tag}s": secs for tag, secs in HORIZONS.items()}


# ---------------------------------------------------------------- building blocks

def parse_timed(lines: DataFrame) -> DataFrame:
    event_ms, key, ok = timed_fields(F.col("value"))
    return lines.select("line_no", "arrived_at", "value", event_ms.alias("event_ms"),
                        key.alias("key"), ok.alias("ok"))


def good_timed(lines: DataFrame, on_bad: str = "drop") -> DataFrame:
    """Parsed timed lines; ``on_bad="error"`` stops at the first bad line."""
    parsed = parse_timed(lines)
    if on_bad == "error":
        parsed = parsed.where(F.when(~F.col("ok"), F.raise_error(
            F.concat(F.lit("bad timed line "), F.col("line_no").cast("string"))))
            .otherwise(F.lit(True)))
    elif on_bad != "drop":
        raise ValueError("on_bad must be 'drop' or 'error'")
    return parsed.where("ok").select(
        "line_no", "arrived_at", "event_ms",
        F.timestamp_millis("event_ms").alias("event_time"), "key")


def with_watermark_ms(good: DataFrame, delay_ms: int = WATERMARK_DELAY_MS) -> DataFrame:
    """Add ``watermark_ms``: largest earlier event time minus the delay (null first)."""
    prior = max_before(good, ["line_no"], "line_no", "event_ms", "_prior_max")
    return prior.withColumn("watermark_ms", F.col("_prior_max") - F.lit(delay_ms)).drop("_prior_max")


def _window_end_ms(size_ms: int):
    return F.floor(F.col("event_ms") / size_ms) * size_ms + size_ms


def window_lateness(good: DataFrame, size_ms: int = WINDOW_MS,
                    delay_ms: int = WATERMARK_DELAY_MS) -> DataFrame:
    """Add ``late``: the line's tumbling window ends at or before its watermark."""
    marked = with_watermark_ms(good, delay_ms)
    late = F.coalesce(_window_end_ms(size_ms) <= F.col("watermark_ms"), F.lit(False))
    return marked.withColumn("late", late)


def session_lateness(good: DataFrame, gap_ms: int = SESSION_GAP_MS,
                     delay_ms: int = WATERMARK_DELAY_MS) -> DataFrame:
    """Add ``late``: the line's own session span [t, t + gap) has closed."""
    marked = with_watermark_ms(good, delay_ms)
    late = F.coalesce(F.col("event_ms") + gap_ms <= F.col("watermark_ms"), F.lit(False))
    return marked.withColumn("late", late)


def session_counts(good: DataFrame, gap_ms: int = SESSION_GAP_MS) -> DataFrame:
    out = W.sessions(good, ["key"], "event_ms", gap_ms, {"n": F.lit(1)})
    return out.select("key", F.timestamp_millis("session_first_ms").alias("session_start"),
                      F.timestamp_millis(F.col("session_last_ms") + gap_ms).alias("session_end"),
                      "n")


def tumbling_counts(good: DataFrame, size: str = "3 seconds") -> DataFrame:
    return W.tumbling(good, ["key"], "event_time", size, [F.count(F.lit(1)).alias("n")])


def horizon_table(good: DataFrame) -> DataFrame:
    """Per key and whole-second end: arrival counts over the 1, 5 and 10 s horizons."""
    return W.horizon_counts(good, ["key"], "arrived_at", HORIZON_COLUMNS)


def union_streams(*tagged: DataFrame) -> DataFrame:
    """Bag union of streams or tables with the same columns; repeats are kept."""
    out = tagged[0]
    for df in tagged[1:]:
        out = out.unionByName(df)
    return out


def tagged_union(horizons: DataFrame) -> DataFrame:
    """The horizon streams as one bag of ``(key, window_end, tag, n)`` with n > 0."""
    tagged = F.array(*[F.struct(F.lit(tag).alias("tag"), F.col(f"n_{tag}s").alias("n"))
                       for tag in HORIZONS])
    return (horizons.select("key", "window_end", F.inline(tagged))
            .where(F.col("n") > 0).select("key", "window_end", "tag", "n"))


def complete_rows(union: DataFrame) -> DataFrame:
    """Regroup tagged counts per key and end; keep rows holding every tag."""
    aggs = [F.max(F.when(F.col("tag") == tag, F.col("n"))).cast("long").alias(f"n_{tag}s")
            for tag in HORIZONS]
    # A tag occurs at most once per key and window end, so counting rows
    # counts tags.
    grouped = union.groupBy("key", "window_end").agg(
        F.count(F.lit(1)).alias("_tags"), *aggs)
    return grouped.where(F.col("_tags") == len(HORIZONS)).drop("_tags")


def tag_bundles(union: DataFrame, size: int = TRIPLE) -> DataFrame:
    """Consecutive groups of ``size`` tagged records; per tag the last one wins.

    Records are ordered by (window_end, tag as text, key). A trailing group
    of fewer records is dropped. One row per group and tag.
    """
    ranked = ordinal(union, ["window_end", "tag", "key"],
                     F.unix_seconds(F.col("window_end")), name="_pos", total="_total",
                     materialize=True)
    full = ranked.where(F.col("_pos") <= F.floor(F.col("_total") / size) * size)
    grouped = full.groupBy(F.floor((F.col("_pos") - 1) / size).alias("group_no"), "tag")
    return grouped.agg(F.max_by(F.struct("key", "n"), "_pos").alias("_w")).select(
        "group_no", "tag", "_w.key", "_w.n")


# ---------------------------------------------------------------- jobs

def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "timed_lines", ["line_no", "arrived_at", "value"])


def _good(spark: SparkSession, data_dir: str) -> DataFrame:
    return good_timed(_lines(spark, data_dir))


def parse_timed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Timed lines parsed into event time and key."""
    return _good(spark, data_dir)


def bad_timed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Timed lines without a valid epoch-millisecond time and key."""
    return parse_timed(_lines(spark, data_dir)).where(~F.col("ok")).select("line_no", "value")


def timed_local_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event time of each good line as UTC+8 wall-clock text."""
    return _good(spark, data_dir).select(
        "line_no", "event_ms", local_time_text(F.col("event_ms")).alias("local_time"))


def timed_tumbling_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines per key in 3-second event-time windows, nothing dropped."""
    return tumbling_counts(_good(spark, data_dir))


def timed_sliding_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines per key in 3-second event-time windows sliding every second."""
    return W.sliding(_good(spark, data_dir), ["key"], "event_time", "3 seconds", "1 second",
                     [F.count(F.lit(1)).alias("n")])


def arrival_sliding_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines per key in 5-second arrival-time windows sliding every second."""
    return W.sliding(_good(spark, data_dir), ["key"], "arrived_at", "5 seconds", "1 second",
                     [F.count(F.lit(1)).alias("n")])


def timed_session_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines per key and 3-second-gap event-time session, nothing dropped."""
    return session_counts(_good(spark, data_dir))


def timed_late_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines dropped as late from 3-second windows under the 5-second watermark."""
    marked = window_lateness(_good(spark, data_dir))
    return marked.where("late").select(
        "line_no", "key", "event_time", F.timestamp_millis("watermark_ms").alias("watermark"))


def timed_late_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per key: late lines and the largest lag behind the watermark (ms)."""
    marked = window_lateness(_good(spark, data_dir))
    return marked.where("late").groupBy("key").agg(
        F.count(F.lit(1)).alias("n_late"),
        F.max(F.col("watermark_ms") - F.col("event_ms")).alias("max_lag_ms"))


def timed_tumbling_watermark(spark: SparkSession, data_dir: str) -> DataFrame:
    """3-second tumbling counts per key of the lines the watermark keeps."""
    kept = window_lateness(_good(spark, data_dir)).where(~F.col("late"))
    return tumbling_counts(kept)


def event_time_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions per key (3 s gap) of the lines the 5 s watermark keeps."""
    kept = session_lateness(_good(spark, data_dir)).where(~F.col("late"))
    return session_counts(kept)


def timed_count_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per key, full groups of five lines in receipt order."""
    out = W.count_windows(_good(spark, data_dir), ["key"], "line_no", COUNT_WINDOW, [
        F.min("line_no").alias("first_line_no"), F.max("line_no").alias("last_line_no"),
        F.count(F.lit(1)).alias("n")])
    return out.select("key", F.col("window_no").cast("long"), "first_line_no", "last_line_no", "n")


def timed_global_triples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every three consecutive good lines, any key, with their keys in order."""
    out = W.global_count_windows(_good(spark, data_dir), ["line_no"], "line_no", TRIPLE, [
        F.min("line_no").alias("first_line_no"), F.max("line_no").alias("last_line_no"),
        F.sort_array(F.collect_list(F.struct("line_no", "key"))).alias("_keys")])
    return out.select(F.col("group_no").cast("long"), "first_line_no", "last_line_no",
                      F.col("_keys.key").alias("keys"))


def multi_horizon_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per key and second: counts over the last 1, 5 and 10 s when the 1 s count > 0."""
    return horizon_table(_good(spark, data_dir)).where(F.col("n_1s") > 0)


def union_window_streams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bag union of the 1, 5 and 10 s horizon counts, tagged by horizon."""
    return tagged_union(horizon_table(_good(spark, data_dir)))


def complete_horizon_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Horizon results regrouped from the tagged union, kept when all tags exist."""
    return complete_rows(union_window_streams(spark, data_dir))


def collect_by_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tagged counts bundled three at a time; the last record per tag wins."""
    return tag_bundles(union_window_streams(spark, data_dir)).select(
        F.col("group_no").cast("long"), "tag", "key", "n")


def horizon_bundle_literal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bundles of three consecutive tagged counts that hold all three horizons.

    One row per kept bundle, with the key and count of each horizon.
    """
    bundles = tag_bundles(union_window_streams(spark, data_dir))
    cols = []
    for tag in HORIZONS:
        cols += [F.max(F.when(F.col("tag") == tag, F.col("key"))).alias(f"key_{tag}s"),
                 F.max(F.when(F.col("tag") == tag, F.col("n"))).alias(f"n_{tag}s")]
    grouped = bundles.groupBy("group_no").agg(F.count(F.lit(1)).alias("_tags"), *cols)
    return grouped.where(F.col("_tags") == len(HORIZONS)).select(
        F.col("group_no").cast("long"), *[c for c in grouped.columns
                                          if c not in ("group_no", "_tags")])


def running_line_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running count per whole line text, one output per line in receipt order."""
    lines = _lines(spark, data_dir).select("line_no", "value")
    ranked = ordinal(lines, ["line_no"], "line_no", by=["value"], name="running_count")
    return ranked.select("line_no", "value", F.col("running_count").cast("long"))


def line_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final count per whole line text."""
    return _lines(spark, data_dir).groupBy("value").agg(F.count(F.lit(1)).alias("total"))


# ---------------------------------------------------------------- the same results in SQL

_GOOD_CTE = """
WITH parsed AS (
  SELECT line_no, arrived_at, value, string_split(value, ' ') AS f FROM timed_lines
), good AS (
  SELECT line_no, make_timestamp(epoch_us(arrived_at)) AS arrived_at,
         CAST(f[1] AS BIGINT) AS event_ms, make_timestamp(CAST(f[1] AS BIGINT) * 1000) AS event_time,
         f[2] AS key
  FROM parsed
  WHERE regexp_full_match(f[1], '[0-9]+') AND TRY_CAST(f[1] AS BIGINT) IS NOT NULL
    AND len(f) >= 2 AND f[2] <> ''
), marked AS (
  SELECT *, max(event_ms) OVER (ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
            - 5000 AS watermark_ms
  FROM good
)
"""

PARSE_TIMED_SQL = _GOOD_CTE + "SELECT line_no, arrived_at, event_ms, event_time, key FROM good"

BAD_TIMED_SQL = _GOOD_CTE + """
SELECT line_no, value FROM timed_lines WHERE line_no NOT IN (SELECT line_no FROM good)
"""

TIMED_LOCAL_TIME_SQL = _GOOD_CTE + """
SELECT line_no, event_ms, strftime(event_time + INTERVAL 8 HOUR, '%Y-%m-%d %H:%M:%S') AS local_time
FROM good
"""

TUMBLING_COUNTS_SQL = _GOOD_CTE + """
SELECT key, make_timestamp(event_ms // 3000 * 3000 * 1000) AS window_start,
       make_timestamp((event_ms // 3000 * 3000 + 3000) * 1000) AS window_end, count(*) AS n
FROM good GROUP BY ALL
"""

SLIDING_COUNTS_SQL = _GOOD_CTE + """
SELECT key, make_timestamp((e - 3000) * 1000) AS window_start, make_timestamp(e * 1000) AS window_end,
       count(*) AS n
FROM (SELECT key, event_ms // 1000 * 1000 + k * 1000 AS e FROM good, range(1, 4) t(k))
GROUP BY ALL
"""

ARRIVAL_SLIDING_SQL = _GOOD_CTE + """
SELECT key, make_timestamp(e - 5000000) AS window_start, make_timestamp(e) AS window_end, count(*) AS n
FROM (SELECT key, epoch_us(arrived_at) // 1000000 * 1000000 + k * 1000000 AS e
      FROM good, range(1, 6) t(k))
GROUP BY ALL
"""

_SESSIONS = """
SELECT key, make_timestamp(min(event_ms) * 1000) AS session_start,
       make_timestamp((max(event_ms) + 3000) * 1000) AS session_end, count(*) AS n
FROM (
  SELECT key, event_ms, sum(new) OVER (PARTITION BY key ORDER BY event_ms
                                       RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid
  FROM (SELECT key, event_ms,
               CASE WHEN event_ms - lag(event_ms) OVER (PARTITION BY key ORDER BY event_ms) <= 3000
                    THEN 0 ELSE 1 END AS new
        FROM {source})
) GROUP BY key, sid
"""

SESSION_COUNTS_SQL = _GOOD_CTE + _SESSIONS.format(source="good")

EVENT_TIME_SESSIONS_SQL = _GOOD_CTE + _SESSIONS.format(
    source="(SELECT * FROM marked WHERE watermark_ms IS NULL OR event_ms + 3000 > watermark_ms)")

_LATE = "(event_ms // 3000 * 3000 + 3000) <= watermark_ms"

LATE_LINES_SQL = _GOOD_CTE + f"""
SELECT line_no, key, event_time, make_timestamp(watermark_ms * 1000) AS watermark
FROM marked WHERE {_LATE}
"""

LATE_COUNTS_SQL = _GOOD_CTE + f"""
SELECT key, count(*) AS n_late, max(watermark_ms - event_ms) AS max_lag_ms
FROM marked WHERE {_LATE} GROUP BY key
"""

TUMBLING_WATERMARK_SQL = _GOOD_CTE + f"""
SELECT key, make_timestamp(event_ms // 3000 * 3000 * 1000) AS window_start,
       make_timestamp((event_ms // 3000 * 3000 + 3000) * 1000) AS window_end, count(*) AS n
FROM marked WHERE watermark_ms IS NULL OR NOT {_LATE} GROUP BY ALL
"""

COUNT_WINDOWS_SQL = _GOOD_CTE + """
SELECT key, (rn - 1) // 5 AS window_no, min(line_no) AS first_line_no, max(line_no) AS last_line_no,
       count(*) AS n
FROM (SELECT key, line_no, row_number() OVER (PARTITION BY key ORDER BY line_no) AS rn,
             count(*) OVER (PARTITION BY key) AS total FROM good)
WHERE rn <= total // 5 * 5 GROUP BY ALL
"""

GLOBAL_TRIPLES_SQL = _GOOD_CTE + """
SELECT (rn - 1) // 3 AS group_no, min(line_no) AS first_line_no, max(line_no) AS last_line_no,
       list(key ORDER BY line_no) AS keys
FROM (SELECT key, line_no, row_number() OVER (ORDER BY line_no) AS rn,
             count(*) OVER () AS total FROM good)
WHERE rn <= total // 3 * 3 GROUP BY ALL
"""

_HORIZONS_CTE = _GOOD_CTE + """
, ends AS (
  SELECT key, epoch_us(arrived_at) AS t, epoch_us(arrived_at) // 1000000 * 1000000 + k * 1000000 AS e
  FROM good, range(1, 11) r(k)
), horizons AS (
  SELECT key, make_timestamp(e) AS window_end,
         count(*) FILTER (WHERE e - t <= 1000000) AS n_1s,
         count(*) FILTER (WHERE e - t <= 5000000) AS n_5s,
         count(*) AS n_10s
  FROM ends GROUP BY key, e
), tagged AS (
  SELECT key, window_end, '1' AS tag, n_1s AS n FROM horizons WHERE n_1s > 0
  UNION ALL SELECT key, window_end, '5', n_5s FROM horizons WHERE n_5s > 0
  UNION ALL SELECT key, window_end, '10', n_10s FROM horizons WHERE n_10s > 0
)
"""

MULTI_HORIZON_SQL = _HORIZONS_CTE + "SELECT * FROM horizons WHERE n_1s > 0"

UNION_WINDOW_STREAMS_SQL = _HORIZONS_CTE + "SELECT * FROM tagged"

COLLECT_BY_TAG_SQL = _HORIZONS_CTE + """
SELECT (rn - 1) // 3 AS group_no, tag, arg_max(key, rn) AS key, arg_max(n, rn) AS n
FROM (SELECT *, row_number() OVER (ORDER BY window_end, tag, key) AS rn,
             count(*) OVER () AS total FROM tagged)
WHERE rn <= total // 3 * 3 GROUP BY ALL
"""

RUNNING_LINE_COUNT_SQL = """
SELECT line_no, value, row_number() OVER (PARTITION BY value ORDER BY line_no) AS running_count
FROM timed_lines
"""

LINE_TOTALS_SQL = "SELECT value, count(*) AS total FROM timed_lines GROUP BY value"

HORIZON_BUNDLE_LITERAL_SQL = _HORIZONS_CTE + """
, ranked AS (
  SELECT *, row_number() OVER (ORDER BY window_end, tag, key) AS rn, count(*) OVER () AS total
  FROM tagged
), bundles AS (
  SELECT (rn - 1) // 3 AS group_no, tag, arg_max(key, rn) AS key, arg_max(n, rn) AS n
  FROM ranked WHERE rn <= total // 3 * 3 GROUP BY ALL
)
SELECT group_no,
       max(key) FILTER (WHERE tag = '1') AS key_1s, max(n) FILTER (WHERE tag = '1') AS n_1s,
       max(key) FILTER (WHERE tag = '5') AS key_5s, max(n) FILTER (WHERE tag = '5') AS n_5s,
       max(key) FILTER (WHERE tag = '10') AS key_10s, max(n) FILTER (WHERE tag = '10') AS n_10s
FROM bundles GROUP BY group_no HAVING count(*) = 3
"""
