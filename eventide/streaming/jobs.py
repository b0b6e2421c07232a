"""Streaming jobs: draining tables, joins, keyed counts, preferences, count windows.

Every job takes a streaming DataFrame plus output and checkpoint locations,
starts a query with ``trigger(availableNow=True)`` and returns it; start it
again with the same checkpoint to resume where it stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F
from pyspark.sql.streaming import StreamingQuery

from eventide.plans import purchases, timed, topic, words
from eventide.sources.topic import RECORD_ID, decode_records
from eventide.streaming.runs import to_folder
from eventide.streaming.store import KeyedStore


def drain_table(stream: DataFrame, folder: str, checkpoint: str) -> StreamingQuery:
    """Copy every row of a stream to a folder once: a stored table as a stream."""
    return to_folder(stream, folder, checkpoint)


def word_join_stream(tally: DataFrame, codes: DataFrame, folder: str, checkpoint: str,
                     changelog: bool = True, spread: int = 1) -> StreamingQuery:
    """Stream-stream inner join of words and codes, appended to a folder.

    Both sides stay in state, so rows arriving in different micro-batches
    match. With ``changelog`` each row carries ``is_add`` (always true: the
    inputs only insert). With ``spread`` the rows of each word are dealt over so
    many keys, and its codes copied to each, so a word that makes up much of
    the stream is joined by several tasks.
    """
    joined = words.word_join(tally, codes, spread)
    if changelog:
        joined = words.as_changelog(joined)
    return to_folder(joined, folder, checkpoint)


def keyed_counts(counts: DataFrame, store: KeyedStore, checkpoint: str) -> StreamingQuery:
    """Run an updating aggregation and upsert each batch's changed keys."""
    return (counts.writeStream.outputMode("update")
            .option("checkpointLocation", checkpoint)
            .foreachBatch(lambda batch, batch_id: store.upsert(batch, batch_id))
            .trigger(availableNow=True).start())


def word_rows_stream(tally: DataFrame, store: KeyedStore, checkpoint: str) -> StreamingQuery:
    """Rows per word, updated as records arrive, kept in a keyed store."""
    tally.createOrReplaceTempView("word_tally_stream")
    counts = tally.sparkSession.sql(
        "SELECT word, count(1) AS n_rows FROM word_tally_stream GROUP BY word")
    return keyed_counts(counts, store, checkpoint)


def running_counts_stream(lines: DataFrame, store: KeyedStore, checkpoint: str,
                          key: str = "value") -> StreamingQuery:
    """Running count per whole line: each batch upserts the changed totals.

    Spark's update mode emits a key's new total once per micro-batch, not
    once per line; the totals after each batch equal the per-line running
    counts at that point.
    """
    counts = lines.groupBy(key).agg(F.count(F.lit(1)).alias("total"))
    return keyed_counts(counts, store, checkpoint)


def topic_word_counts_stream(records: DataFrame, store: KeyedStore, checkpoint: str,
                             redelivery_window: str | None = None) -> StreamingQuery:
    """Running word counts over topic records; redelivered records count once.

    Record ids (topic, partition, offset) are de-duplicated in checkpointed
    state, then tokens are counted; each batch upserts changed counts. By
    default every id seen stays in state, which is exact for any redelivery
    delay. When copies are known to arrive within ``redelivery_window`` of
    the record's timestamp (e.g. ``"10 minutes"``), ids are kept only that
    long, so the state stays bounded.
    """
    if redelivery_window:
        unique = (records.withWatermark("timestamp", redelivery_window)
                  .dropDuplicatesWithinWatermark(RECORD_ID))
    else:
        unique = records.dropDuplicates(RECORD_ID)
    decoded = decode_records(unique)
    return keyed_counts(topic.word_counts(decoded), store, checkpoint)


def line_ingest(lines: DataFrame, folder: str, checkpoint: str) -> StreamingQuery:
    """Take in text lines with the time each was received."""
    stamped = lines.select("value", F.current_timestamp().alias("received_at"))
    return to_folder(stamped, folder, checkpoint)


# ---------------------------------------------------------------- preferences

def preference_stream(lines: DataFrame, dimension: DataFrame, store: KeyedStore,
                      checkpoint: str, side_target: str | None = "log",
                      quarantine: str | None = None) -> list[StreamingQuery]:
    """The user preference job on a stream of purchase lines.

    Lines are parsed, enriched from a dimension snapshot taken once at start
    (checkpointed, then broadcast after a size check) and counted per user, 2-second arrival window and
    combination of attribute values. The counts of every user's latest window lie below ``checkpoint`` (see
    :mod:`eventide.streaming.preferences`); a micro-batch writes those of its own users
    only, and their feature strings are upserted into ``store``. With ``side_target`` a second query sends the enriched
    rows to a console or log sink; with ``quarantine`` (a folder) unparsable
    lines and lines naming an unknown product are appended there, with the reason.
    Restarting from ``checkpoint`` resumes after the last committed batch;
    replaying a batch rewrites the same state and store values.
    """
    from eventide.session import shared_dir
    from eventide.streaming.preferences import LatestWindows
    # Snapshot the dimension once: every micro-batch (and the side and
    # quarantine queries) reads the same checkpointed copy.
    shared_dir(lines.sparkSession)
    dimension = dimension.checkpoint(eager=True)

    state = LatestWindows(f"{checkpoint}/windows")

    def upsert(batch: DataFrame, batch_id: int) -> None:
        changed = state.update(batch, dimension, batch_id)
        store.upsert(purchases.encode_counts(changed).drop("window_end"), batch_id)

    queries = [lines.writeStream.option("checkpointLocation", f"{checkpoint}/store")
               .foreachBatch(upsert).trigger(availableNow=True).start()]
    if side_target:
        from eventide.sinks.rows import stream_rows
        enriched = purchases.enrich(purchases.good_purchases(lines), dimension)
        queries.append(stream_rows(enriched, side_target, f"{checkpoint}/side",
                                   trigger={"availableNow": True}))
    if quarantine:
        queries.append(to_folder(purchases.set_aside(lines, dimension), quarantine, f"{checkpoint}/quarantine"))
    return queries


# ---------------------------------------------------------------- count windows

def count_window_stream(lines: DataFrame, folder: str, checkpoint: str,
                        size: int = timed.COUNT_WINDOW) -> StreamingQuery:
    """Per-key count windows on a stream of timed lines, written below ``folder``.

    Each key's completed-window count and its fewer than ``size`` pending
    lines are carried between micro-batches (see
    :class:`eventide.streaming.groups.CountWindows`); read the result with
    ``CountWindows(folder, checkpoint).groups(spark)``.
    """
    from eventide.streaming.groups import CountWindows
    return CountWindows(folder, checkpoint, size).start(lines)
