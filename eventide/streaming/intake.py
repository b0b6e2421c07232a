"""What live inputs deliver: topic records by offset range, and a report over several streams.

A topic may deliver a record again at any time. Which records have come is kept
as ranges of offsets, so what a job remembers grows with the gaps between
them, not with the records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery

from eventide.functions.lines import purchase_fields, timed_fields
from eventide.functions.text import space_tokens
from eventide.operators.ordered import max_before, merge_spans
from eventide.plans import topic
from eventide.plans.timed import union_streams
from eventide.sources.topic import RECORD_ID, decode_records
from eventide.streaming.additions import Additions
from eventide.streaming.versioned import latest_version, write_version

_PARTITION = ["topic", "partition"]
_RANGES = "topic string, partition int, first_offset long, last_offset long, n_redelivered long, amount long"


class OffsetRanges:
    """The offsets received so far, as unbroken ranges with sums over their records."""

    def __init__(self, folder: str):
        self.folder = folder.rstrip("/")

    def take(self, records: DataFrame, batch_id: int, amount: Column) -> DataFrame:
        """Add a batch; return its records, one row each, with ``is_new``: it hadn't come before.

        ``amount`` is summed over the new records in the range that they fall into.
        Replaying the batch gives the same result. The rows returned are persisted.
        """
        spark = records.sparkSession
        known = latest_version(spark, self.folder, _RANGES, batch_id)
        if known is None:
            known = spark.createDataFrame([], _RANGES)
        rest = [c for c in records.columns if c not in RECORD_ID]
        came = (records.groupBy(*RECORD_ID).agg(F.count(F.lit(1)).alias("_copies"), F.first(F.struct(*rest)).alias("_rest"))
                .select(*RECORD_ID, "_copies", "_rest.*").persist())
        # A record has come before if a range that starts at or before its offset reaches it.
        places = (came.select(*RECORD_ID, F.lit(1).alias("_is_record"), F.lit(None).cast("long").alias("_last"))
                  .unionByName(known.select(*_PARTITION, F.col("first_offset").alias("offset"), F.lit(0).alias("_is_record"),
                                            F.col("last_offset").alias("_last"))))
        reached = max_before(places, ["offset", "_is_record"], "offset", "_last", "_reach", by=_PARTITION).where("_is_record = 1")
        fresh = F.coalesce(F.col("_reach") < F.col("offset"), F.lit(True))
        marked = came.join(reached.select(*RECORD_ID, fresh.alias("is_new")), RECORD_ID).persist()
        spans = marked.select(*_PARTITION, F.col("offset").alias("first_offset"), F.col("offset").alias("last_offset"),
                              (F.col("_copies") - F.col("is_new").cast("long")).alias("n_redelivered"),
                              F.when(F.col("is_new"), amount).otherwise(0).cast("long").alias("amount"))
        joined = merge_spans(known.unionByName(spans), _PARTITION, "first_offset", "last_offset", 1, ["n_redelivered", "amount"])
        write_version(joined, self.folder, batch_id)
        came.unpersist()
        return marked.drop("_copies")

    def ranges(self, spark: SparkSession) -> DataFrame:
        """The ranges after the last batch."""
        found = latest_version(spark, self.folder, _RANGES)
        return spark.createDataFrame([], _RANGES) if found is None else found


class TopicIntake:
    """Word counts of a topic's records, each counted once, with a report of the offsets received."""

    def __init__(self, folder: str, checkpoint: str):
        self.seen = OffsetRanges(f"{folder.rstrip('/')}/ranges")
        self.counts = Additions(f"{folder.rstrip('/')}/words", "cnt")
        self.checkpoint = checkpoint

    def process(self, batch: DataFrame, batch_id: int) -> None:
        decoded = decode_records(batch).select(*RECORD_ID, "line")
        records = self.seen.take(decoded, batch_id, F.size(space_tokens(F.col("line"))))
        self.counts.add(topic.word_counts(records.where("is_new")), batch_id)
        records.unpersist()

    def start(self, records: DataFrame) -> StreamingQuery:
        """Start over a stream of topic records, in any order."""
        return (records.writeStream.option("checkpointLocation", self.checkpoint)
                .foreachBatch(self.process).trigger(availableNow=True).start())

    def word_counts(self, spark: SparkSession) -> DataFrame:
        """Occurrences of each token in all records so far."""
        return self.counts.total(spark)

    def ranges(self, spark: SparkSession) -> DataFrame:
        """Per unbroken range of offsets: its ends, records received again, and tokens."""
        return self.seen.ranges(spark).withColumnRenamed("amount", "n_tokens")


class IntakeReport:
    """Per minute, how many records each text stream delivers and how many can't be used."""

    SOURCES = ("purchase_lines", "timed_lines", "topic_records")

    def __init__(self, folder: str, checkpoint: str, window: str = "1 minute"):
        self.seen = OffsetRanges(f"{folder.rstrip('/')}/ranges")
        self.counts = Additions(f"{folder.rstrip('/')}/counts")
        self.checkpoint = checkpoint
        self.window = window

    @staticmethod
    def united(purchases: DataFrame, timed: DataFrame, records: DataFrame) -> DataFrame:
        """The three streams as one, with each record's time and whether it is unusable."""
        no_id = [F.lit(None).cast(kind).alias(name) for name, kind in zip(RECORD_ID, ("string", "int", "long"))]

        def lines(source: str, df: DataFrame, ok: Column) -> DataFrame:
            return df.select(F.lit(source).alias("source"), F.col("arrived_at").alias("at"), (~ok).alias("bad"), *no_id)

        readable = F.coalesce(F.is_valid_utf8(F.col("value").cast("string")), F.lit(True))
        return union_streams(
            lines("purchase_lines", purchases, purchase_fields(F.col("value"))[2]),
            lines("timed_lines", timed, timed_fields(F.col("value"))[2]),
            records.select(F.lit("topic_records").alias("source"), F.col("timestamp").alias("at"), (~readable).alias("bad"), *RECORD_ID))

    def process(self, batch: DataFrame, batch_id: int) -> None:
        records = self.seen.take(batch.where("offset is not null").select(*RECORD_ID, "source", "at", "bad"), batch_id, F.lit(1))
        once = batch.where("offset is null").select("source", "at", "bad").unionByName(records.where("is_new").select("source", "at", "bad"))
        counted = once.groupBy("source", F.window("at", self.window).alias("w"), "bad").agg(F.count(F.lit(1)).alias("n"))
        self.counts.add(counted.select("source", "w.*", "bad", "n"), batch_id)
        records.unpersist()

    def start(self, purchases: DataFrame, timed: DataFrame, records: DataFrame) -> StreamingQuery:
        return (self.united(purchases, timed, records).writeStream.option("checkpointLocation", self.checkpoint)
                .foreachBatch(self.process).trigger(availableNow=True).start())

    def report(self, spark: SparkSession) -> DataFrame:
        """One row per source and window in which any source delivered something; silent sources have 0."""
        counts = self.counts.total(spark)
        per = [F.struct(F.lit(s).alias("source"), F.coalesce(F.sum(F.when(F.col("source") == s, F.col("n"))), F.lit(0)).alias("n_records"),
                        F.coalesce(F.sum(F.when((F.col("source") == s) & F.col("bad"), F.col("n"))), F.lit(0)).alias("n_bad"))
               for s in self.SOURCES]
        windows = counts.groupBy("start", "end").agg(F.array(*per).alias("s"))
        return windows.select(F.col("start").alias("window_start"), F.col("end").alias("window_end"), F.inline("s")).select(
            "source", "window_start", "window_end", "n_records", "n_bad")
