"""Jobs that read stored tables as streams and drain them.

Each job starts a streaming query with ``availableNow``, waits until the
input is consumed and returns what its sink holds, read back as a batch
DataFrame. Outputs and checkpoints go to a new folder below the shared
folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventide.session import fresh_dir
from eventide.sources.tables import stream_table
from eventide.streaming import jobs
from eventide.streaming.intake import IntakeReport
from eventide.streaming.runs import run_available
from eventide.streaming.store import KeyedStore


def table_as_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The word table read as a stream and drained: every row once."""
    base = fresh_dir(spark, "table-as-stream")
    run_available(jobs.drain_table(stream_table(spark, data_dir, "word_tally"),
                                   f"{base}/out", f"{base}/checkpoint"))
    return spark.read.parquet(f"{base}/out").select("word", "count")


def _word_join(spark: SparkSession, data_dir: str, changelog: bool) -> DataFrame:
    base = fresh_dir(spark, "word-join")
    tally = stream_table(spark, data_dir, "word_tally")
    codes = stream_table(spark, data_dir, "word_codes")
    run_available(jobs.word_join_stream(tally, codes, f"{base}/out", f"{base}/checkpoint",
                                        changelog=changelog))
    cols = ["word", "count", "name"] + (["is_add"] if changelog else [])
    return spark.read.parquet(f"{base}/out").select(*cols)


def stream_word_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words joined to codes as two streams, as a changelog of additions."""
    return _word_join(spark, data_dir, changelog=True)


def word_join_append_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """The word-code join appended to a folder of files, read back."""
    return _word_join(spark, data_dir, changelog=False)


def word_rows_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streaming rows per word; the keyed sink's final contents."""
    base = fresh_dir(spark, "word-rows")
    store = KeyedStore(f"{base}/store", ["word"])
    run_available(jobs.word_rows_stream(stream_table(spark, data_dir, "word_tally"), store,
                                        f"{base}/checkpoint"))
    return store.read(spark).select("word", "n_rows")


def stream_intake_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records and unusable records per minute of the three text streams, silent streams included."""
    base = fresh_dir(spark, "intake-report")
    job = IntakeReport(f"{base}/job", f"{base}/checkpoint")
    run_available(job.start(*[stream_table(spark, data_dir, source) for source in job.SOURCES]))
    return job.report(spark)


INTAKE_REPORT_SQL = """
WITH came AS (
  SELECT 'purchase_lines' AS source, arrived_at AS came_at,
         NOT (len(f) >= 2 AND f[1] <> '' AND regexp_full_match(f[2], '[0-9]+')) AS bad
  FROM (SELECT arrived_at, string_split(value, ',') AS f FROM purchase_lines)
  UNION ALL
  SELECT 'timed_lines', arrived_at,
         NOT (regexp_full_match(f[1], '[0-9]+') AND TRY_CAST(f[1] AS BIGINT) IS NOT NULL AND len(f) >= 2 AND f[2] <> '')
  FROM (SELECT arrived_at, string_split(value, ' ') AS f FROM timed_lines)
  UNION ALL
  SELECT 'topic_records', "timestamp", TRY(decode(value)) IS NULL
  FROM (SELECT DISTINCT ON (topic, "partition", "offset") * FROM topic_records)
), counted AS (
  SELECT source, make_timestamp(epoch_us(came_at) // 60000000 * 60000000) AS window_start, count(*) AS n,
         count(*) FILTER (bad) AS n_bad
  FROM came GROUP BY ALL
)
SELECT s.source, w.window_start, w.window_start + INTERVAL 1 MINUTE AS window_end,
       coalesce(c.n, 0) AS n_records, coalesce(c.n_bad, 0) AS n_bad
FROM (SELECT DISTINCT window_start FROM counted) w
CROSS JOIN (VALUES ('purchase_lines'), ('timed_lines'), ('topic_records')) s(source)
LEFT JOIN counted c ON c.source = s.source AND c.window_start = w.window_start
"""
