"""Topic intake by offset ranges, the intake report, joins that forget, and old state versions. Rows are made up."""

import datetime as dt
import os
import random

from pyspark.sql import functions as F

from eventide.plans import words
from eventide.plans.backfill import ReplayedPreferences
from eventide.sources.tables import read_table
from eventide.sources.topic import distinct_records
from eventide.streaming.intake import IntakeReport, TopicIntake
from tests.helpers import spark_rows

T0 = dt.datetime(2026, 3, 2, 10, 0, 0)
RECORD = "key binary, value binary, topic string, partition int, offset long, timestamp timestamp"


def _records(spark, ids):
    return spark.createDataFrame([(None, f"w{o} x".encode(), "t", p, o, T0 + dt.timedelta(seconds=o)) for p, o in ids], RECORD)


def test_ranges_against_a_set_of_offsets(spark, scratch):
    pick = random.Random(3)
    job, seen = TopicIntake(scratch, f"{scratch}/checkpoint"), {}
    for batch_id in range(5):
        ids = [(pick.randint(0, 1), pick.randint(0, 60)) for _ in range(40)]
        batch = _records(spark, ids)
        for again in range(1 + batch_id % 2):  # a replayed batch changes nothing
            job.process(batch, batch_id)
        for i in ids:
            seen[i] = seen.get(i, 0) + 1
        want, run = [], None
        for p, o in sorted(seen):
            if run is None or (p, o) != (run[0], run[2] + 1):
                run = [p, o, o, 0, 0]
                want.append(run)
            run[2], run[3], run[4] = o, run[3] + seen[p, o] - 1, run[4] + 2
        rows = job.ranges(spark).select("partition", "first_offset", "last_offset", "n_redelivered", "n_tokens").collect()
        assert sorted(map(tuple, rows)) == sorted(map(tuple, want))
    counts = {r.word: r.cnt for r in job.word_counts(spark).collect()}
    assert counts.pop("x") == len(seen) and sum(counts.values()) == len(seen)
    # State versions that no replay can need are gone.
    assert sorted(f for f in os.listdir(f"{scratch.removeprefix('file:')}/ranges") if f.startswith("version")) == ["version=3", "version=4"]


def test_ranges_of_stored_records(spark, odd_dir, scratch):
    records = read_table(spark, odd_dir, "topic_records")
    job = TopicIntake(scratch, f"{scratch}/checkpoint")
    job.process(records, 0)
    found = job.ranges(spark).agg(F.sum(F.expr("last_offset - first_offset + 1")), F.sum("n_redelivered")).first()
    distinct = distinct_records(records).count()
    assert tuple(found) == (distinct, records.count() - distinct)


def test_silent_streams_are_reported(spark, scratch):
    lines = spark.createDataFrame([(1, T0, "u,1"), (2, T0, ""), (3, T0 + dt.timedelta(minutes=5), "u,2")], "seq long, arrived_at timestamp, value string")
    timed = spark.createDataFrame([(1, T0, "17 k x")], "line_no long, arrived_at timestamp, value string")
    records = spark.createDataFrame([(None, b"\xff", "t", 0, 7, T0)] * 2, RECORD)
    job = IntakeReport(scratch, f"{scratch}/checkpoint")
    job.process(job.united(lines, timed, records), 0)
    job.process(job.united(lines.limit(0), timed, records), 1)
    found = {(r.source, r.window_start.minute): (r.n_records, r.n_bad) for r in job.report(spark).collect()}
    assert found == {("purchase_lines", 0): (2, 1), ("timed_lines", 0): (2, 0), ("topic_records", 0): (1, 1),
                     ("purchase_lines", 5): (1, 0), ("timed_lines", 5): (0, 0), ("topic_records", 5): (0, 0)}


def test_a_busy_word_is_joined_by_several_tasks(spark):
    tally = spark.createDataFrame([("busy", i) for i in range(900)] + [("calm", 1), (None, 2)], "word string, count long")
    codes = spark.createDataFrame([("busy", "a"), ("busy", "b"), (None, "c"), ("calm", "d")], "words string, name string")
    assert spark_rows(words.word_join(tally, codes, spread=8)) == spark_rows(words.word_join(tally, codes))
    dealt = tally.where("word = 'busy'").groupBy(F.floor(F.rand(1) * 8)).count().agg(F.max("count")).first()[0]
    assert dealt < 300


def test_replayed_purchases_complete_or_open_windows(spark, scratch):
    product = "product_id int, product_name string, aisle_id int, department_id int"
    known, more = [(1, "a", 5, 2)], [(2, "b", 6, None), (3, "c", 5, 2)]
    at = {"u,1": 4, "u,2": 5, "v,1": 9, "v,3": 1, "w,2": 0, "w,9": 0, "broken": 0, "x,1": 2, "x,3": 8}
    lines = spark.createDataFrame([(i, T0 + dt.timedelta(seconds=s), v) for i, (v, s) in enumerate(at.items())], "seq long, arrived_at timestamp, value string")
    job = ReplayedPreferences(scratch)
    job.run(lines, spark.createDataFrame(known, product))
    assert {r.user_id for r in job.store.read(spark).collect()} == {"u", "v", "x"}
    for _ in range(2):  # a repeated replay changes nothing
        job.replay(spark, spark.createDataFrame(known + more, product))
        found = {r.user_id: (r.window_start.second, r.n_purchases, r.n_replayed) for r in job.store.read(spark).collect()}
        assert found == {"u": (4, 2, 1), "v": (8, 1, 0), "w": (0, 1, 1), "x": (8, 1, 1)}
    assert {(r.value, r.reason) for r in spark.read.parquet(f"{scratch}/still_aside").collect()} == {("w,9", "unknown_product"), ("broken", "bad")}
