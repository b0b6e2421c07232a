"""Streaming jobs: results equal the batch jobs for any batch split and after a restart."""

import pandas as pd
from pyspark.sql import functions as F

from eventide.plans import purchases, timed, topic
from eventide.sources.tables import read_table, stream_folder
from eventide.streaming import additions, jobs
from eventide.streaming.runs import run_available
from eventide.streaming.sessions import EventTimeSessions
from eventide.streaming.sliding import WatermarkedSliding
from eventide.streaming.store import KeyedStore
from tests.helpers import spark_rows


def _land(df, order_col, folder, first, last, chunks=6):
    lo, hi = df.agg(F.min(order_col), F.max(order_col)).first()
    width = -(-(hi - lo + 1) // chunks)
    for i in range(first, last):
        part = df.where(F.floor((F.col(order_col) - lo) / width) == i).orderBy(order_col)
        part.coalesce(1).write.parquet(f"{folder}/chunk-{i:03d}")


def _restart_twice(spark, df, order_col, base, start, chunks=6):
    _land(df, order_col, f"{base}/landing", 0, chunks // 2, chunks)
    for q in start():
        run_available(q)
    _land(df, order_col, f"{base}/landing", chunks // 2, chunks, chunks)
    for q in start():
        run_available(q)


def test_preference_stream_restart(spark, small_dir, scratch):
    lines = read_table(spark, small_dir, "purchase_lines", ["seq", "arrived_at", "value"])
    dim = purchases.product_dimension(read_table(spark, small_dir, "product_rows")).persist()
    store = KeyedStore(f"{scratch}/store", ["user_id"])

    def start():
        stream = stream_folder(spark, f"{scratch}/landing/chunk-*", lines.schema, max_files_per_trigger=1)
        return jobs.preference_stream(stream, dim, store, f"{scratch}/ckpt", side_target="discard")

    _restart_twice(spark, lines, "seq", scratch, start)
    got = store.read(spark).select("user_id", "window_start", "features")
    assert spark_rows(got) == spark_rows(purchases.user_preference_store(spark, small_dir))


def test_count_window_stream_restart(spark, small_dir, scratch):
    lines = read_table(spark, small_dir, "timed_lines", ["line_no", "arrived_at", "value"])

    def start():
        stream = stream_folder(spark, f"{scratch}/landing/chunk-*", lines.schema, max_files_per_trigger=1)
        return [jobs.count_window_stream(stream, f"{scratch}/out", f"{scratch}/ckpt")]

    _restart_twice(spark, lines, "line_no", scratch, start, chunks=7)
    from eventide.streaming.groups import CountWindows
    got = CountWindows(f"{scratch}/out", f"{scratch}/ckpt").groups(spark)
    assert spark_rows(got) == spark_rows(timed.timed_count_windows(spark, small_dir))


def test_event_time_sessions_restart(spark, small_dir, scratch):
    lines = read_table(spark, small_dir, "timed_lines", ["line_no", "arrived_at", "value"])
    job = EventTimeSessions(f"{scratch}/out", f"{scratch}/state", f"{scratch}/ckpt")

    def start():
        stream = stream_folder(spark, f"{scratch}/landing/chunk-*", lines.schema, max_files_per_trigger=2)
        return [job.start(stream)]

    _restart_twice(spark, lines, "line_no", scratch, start, chunks=8)
    job.flush(spark)
    assert spark_rows(job.emitted(spark)) == spark_rows(timed.event_time_sessions(spark, small_dir))


def test_topic_counts_restart(spark, small_dir, scratch):
    records = read_table(spark, small_dir, "topic_records")
    schema = records.schema
    ordered = records.withColumn("o", F.col("partition").cast("long") * (1 << 40) + F.col("offset"))
    store = KeyedStore(f"{scratch}/store", ["word"])

    def start():
        stream = stream_folder(spark, f"{scratch}/landing/chunk-*", schema, max_files_per_trigger=1)
        return [jobs.topic_word_counts_stream(stream.drop("o"), store, f"{scratch}/ckpt")]

    _restart_twice(spark, ordered, "o", scratch, start)
    got = store.read(spark).select("word", "cnt")
    assert spark_rows(got) == spark_rows(topic.topic_word_count(spark, small_dir))


def _expected_tokens(pdf: pd.DataFrame) -> pd.DataFrame:
    """Brute force over distinct records, with Python's own UTF-8 decoding."""
    distinct = pdf.drop_duplicates(["topic", "partition", "offset"])
    rows = []
    for r in distinct.itertuples(index=False):
        text = bytes(r.value).decode("utf-8", "replace")
        trimmed = text.rstrip(" ")
        toks = [] if (text and not trimmed) else trimmed.split(" ")
        rows += [(r.partition, r.offset, i, t) for i, t in enumerate(toks)]
    return pd.DataFrame(rows, columns=["partition", "offset", "pos", "token"])


def test_topic_tokens_brute_force(spark, odd_dir):
    pdf = pd.read_parquet(f"{odd_dir}/topic_records.parquet")
    want = _expected_tokens(pdf)
    got = topic.topic_tokens(spark, odd_dir).toPandas()
    key = ["partition", "offset", "pos"]
    assert len(got) == len(want)
    merged = got.sort_values(key).reset_index(drop=True)
    expected = want.sort_values(key).reset_index(drop=True)
    assert (merged["token"] == expected["token"]).all()
    counts = topic.topic_word_count(spark, odd_dir).toPandas().set_index("word")["cnt"].to_dict()
    assert counts == expected["token"].value_counts().to_dict()


def test_topic_decode_brute_force(spark, odd_dir):
    pdf = pd.read_parquet(f"{odd_dir}/topic_records.parquet").drop_duplicates(
        ["topic", "partition", "offset"])
    got = topic.topic_value_decode(spark, odd_dir).toPandas()
    assert len(got) == len(pdf)
    want = {(r.partition, r.offset): (bytes(r.value).decode("utf-8", "replace"),
                                      None if r.key is None else bytes(r.key).decode("utf-8", "replace"))
            for r in pdf.itertuples(index=False)}
    for r in got.itertuples(index=False):
        assert want[(r.partition, r.offset)] == (r.line, r.key_text)


def test_native_watermark_stream(spark, scratch):
    import datetime as dt
    from eventide.operators.windows import stream_tumbling
    schema = "line_no long, arrived_at timestamp, value string"
    now = dt.datetime(2026, 3, 2)
    batches = [["1000 k", "2000 k", "9000 k"], ["4000 k"], ["1500 k"], ["30000 k"]]
    n = 0
    for i, lines in enumerate(batches):
        rows = [(n + j, now, v) for j, v in enumerate(lines)]
        n += len(lines)
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{scratch}/in/b{i}")
    stream = stream_folder(spark, f"{scratch}/in/b*", spark.createDataFrame([], schema).schema,
                           max_files_per_trigger=1)
    counts = stream_tumbling(timed.good_timed(stream), ["key"], "event_time", "3 seconds", "5 seconds",
                             [F.count(F.lit(1)).alias("n")])
    q = (counts.writeStream.outputMode("append").format("parquet").option("path", f"{scratch}/out")
         .option("checkpointLocation", f"{scratch}/ckpt").trigger(availableNow=True).start())
    totals = run_available(q)
    got = sorted((r.window_start.second, r.n) for r in spark.read.parquet(f"{scratch}/out").collect())
    # After the first batch the watermark is 4 s. Spark filters late rows with
    # the watermark of one batch earlier, so the 1.5 s line, arriving two
    # batches later, finds [0,3) closed and is dropped. The 30 s line lifts the
    # watermark to 25 s, closing the other windows; [30,33) stays open.
    assert got == [(0, 2), (3, 1), (9, 1)]
    assert totals["rows_dropped_by_watermark"] == 1


def test_running_totals_stream(spark, small_dir, scratch):
    lines = read_table(spark, small_dir, "timed_lines", ["line_no", "arrived_at", "value"])
    store = KeyedStore(f"{scratch}/store", ["value"])

    def start():
        stream = stream_folder(spark, f"{scratch}/landing/chunk-*", lines.schema, max_files_per_trigger=1)
        return [jobs.running_counts_stream(stream, store, f"{scratch}/ckpt")]

    _restart_twice(spark, lines, "line_no", scratch, start)
    assert spark_rows(store.read(spark).select("value", "total")) == spark_rows(
        timed.line_totals(spark, small_dir))


def test_watermarked_tumbling_restart(spark, small_dir, scratch):
    from eventide.streaming.tumbling import WatermarkedTumbling
    lines = read_table(spark, small_dir, "timed_lines", ["line_no", "arrived_at", "value"])
    job = WatermarkedTumbling(f"{scratch}/job", f"{scratch}/ckpt")

    def start():
        stream = stream_folder(spark, f"{scratch}/landing/chunk-*", lines.schema, max_files_per_trigger=1)
        return [job.start(stream)]

    _restart_twice(spark, lines, "line_no", scratch, start, chunks=8)
    job.flush(spark)
    assert spark_rows(job.windows(spark)) == spark_rows(timed.timed_tumbling_watermark(spark, small_dir))
    assert spark_rows(job.late_lines(spark)) == spark_rows(timed.timed_late_lines(spark, small_dir))


def test_global_groups_restart(spark, small_dir, scratch):
    from eventide.streaming.groups import GlobalGroups
    lines = read_table(spark, small_dir, "timed_lines", ["line_no", "arrived_at", "value"])
    job = GlobalGroups(f"{scratch}/job", f"{scratch}/ckpt")

    def start():
        stream = stream_folder(spark, f"{scratch}/landing/chunk-*", lines.schema, max_files_per_trigger=1)
        return [job.start(stream)]

    _restart_twice(spark, lines, "line_no", scratch, start, chunks=7)
    assert spark_rows(job.groups(spark)) == spark_rows(timed.timed_global_triples(spark, small_dir))


def test_preference_quarantine(spark, small_dir, scratch):
    lines = read_table(spark, small_dir, "purchase_lines", ["seq", "arrived_at", "value"])
    dim = purchases.product_dimension(read_table(spark, small_dir, "product_rows")).persist()
    store = KeyedStore(f"{scratch}/store", ["user_id"])
    lines.write.parquet(f"{scratch}/landing/chunk-000")
    stream = stream_folder(spark, f"{scratch}/landing/chunk-*", lines.schema)
    for q in jobs.preference_stream(stream, dim, store, f"{scratch}/ckpt", side_target=None,
                                    quarantine=f"{scratch}/q"):
        run_available(q)
    aside = spark.read.parquet(f"{scratch}/q")
    bad, unknown = aside.where("reason = 'bad'"), aside.where("reason = 'unknown_product'")
    assert spark_rows(bad.drop("reason")) == spark_rows(purchases.bad_purchase_lines(spark, small_dir))
    assert spark_rows(unknown.select("seq")) == spark_rows(purchases.unknown_product_lines(spark, small_dir).select("seq"))


def test_word_join_folder_restart(spark, small_dir, scratch):
    from eventide.plans import words
    tally = read_table(spark, small_dir, "word_tally")
    codes = read_table(spark, small_dir, "word_codes")
    tally.write.parquet(f"{scratch}/t/a")
    early = F.col("words") < "m"
    codes.where(early).write.parquet(f"{scratch}/c/a")

    def run():
        t = stream_folder(spark, f"{scratch}/t/*", tally.schema)
        c = stream_folder(spark, f"{scratch}/c/*", codes.schema)
        run_available(jobs.word_join_stream(t, c, f"{scratch}/out", f"{scratch}/ckpt", changelog=False))

    run()
    # A restart with the rest of the codes: earlier matches are not written again.
    codes.where(~early | F.col("words").isNull()).write.parquet(f"{scratch}/c/b")
    run()
    got = spark.read.parquet(f"{scratch}/out")
    assert spark_rows(got) == spark_rows(words.word_join(tally, codes))


def test_native_sliding_stream(spark, small_dir, scratch):
    from eventide.operators.windows import stream_sliding
    lines = read_table(spark, small_dir, "timed_lines", ["line_no", "arrived_at", "value"])
    lines.write.parquet(f"{scratch}/in/a")
    stream = stream_folder(spark, f"{scratch}/in/*", lines.schema)
    counts = stream_sliding(timed.good_timed(stream), ["key"], "event_time", "3 seconds", "1 second",
                            "5 seconds", [F.count(F.lit(1)).alias("n")])
    q = (counts.writeStream.outputMode("append").format("parquet").option("path", f"{scratch}/out")
         .option("checkpointLocation", f"{scratch}/ckpt").trigger(availableNow=True).start())
    run_available(q)
    got = spark.read.parquet(f"{scratch}/out")
    # One micro-batch drops nothing; windows ending after the final watermark
    # stay open, every emitted window equals the batch count.
    batch = timed.timed_sliding_counts(spark, small_dir)
    assert got.count() > 0
    assert got.exceptAll(batch).count() == 0


def test_line_ingest_restart(spark, small_dir, scratch):
    from eventide.sources.text import stream_lines
    lines = read_table(spark, small_dir, "purchase_lines", ["seq", "value"])
    lo, hi = lines.agg(F.min("seq"), F.max("seq")).first()
    mid = (lo + hi) // 2

    def land(name, part):
        part.orderBy("seq").select("value").coalesce(1).write.option("lineSep", "\n").text(
            f"{scratch}/landing/{name}")

    def run():
        stream = stream_lines(spark, f"{scratch}/landing/*", max_files_per_trigger=1)
        run_available(jobs.line_ingest(stream, f"{scratch}/out", f"{scratch}/ckpt"))

    land("a", lines.where(F.col("seq") <= mid))
    run()
    land("b", lines.where(F.col("seq") > mid))
    run()
    got = spark.read.parquet(f"{scratch}/out")
    assert got.where("received_at IS NULL").count() == 0
    assert spark_rows(got.select("value")) == spark_rows(lines.select("value"))


def test_streams_of_additions_restart(spark, small_dir, scratch):
    lines = read_table(spark, small_dir, "timed_lines", ["line_no", "arrived_at", "value"])
    job = WatermarkedSliding(f"{scratch}/sliding", f"{scratch}/ckpt-s")

    def start():
        stream = stream_folder(spark, f"{scratch}/landing/chunk-*", lines.schema, max_files_per_trigger=1)
        return [additions.horizon_stream(stream, f"{scratch}/h", f"{scratch}/ckpt-h"),
                additions.running_count_stream(stream, f"{scratch}/r", f"{scratch}/ckpt-r"), job.start(stream)]

    _restart_twice(spark, lines, "line_no", scratch, start)
    assert spark_rows(additions.horizons(spark, f"{scratch}/h")) == spark_rows(timed.multi_horizon_counts(spark, small_dir))
    counted = spark.read.parquet(f"{scratch}/r/lines").select("line_no", "value", "running_count")
    assert spark_rows(counted) == spark_rows(timed.running_line_count(spark, small_dir))
    job.flush(spark)
    report = job.report(spark)
    assert report.count() == report.select("key", "window_start", "dropped").distinct().count()
    both = report.groupBy("key", "window_start", "window_end").agg(F.sum("n").alias("n"))
    assert spark_rows(both) == spark_rows(timed.timed_sliding_counts(spark, small_dir))


def test_totals_before_a_batch_cover_folded_ones(spark, scratch):
    sums = additions.Additions(scratch, fold=2)
    for i in range(5):
        before = sums.total_before(spark, i)
        assert (before.first()["n"] if i else before) == (i or None)
        sums.add(spark.createDataFrame([("a", 1)], "k string, n long"), i)
    assert sums.total(spark).first()["n"] == 5


def test_sessions_join_across_batches(spark, scratch):
    # Times are made up: the second batch closes the gap between two sessions of the first.
    for i, rows in enumerate([[("a", 1, 1), ("a", 7, 1), ("a", 20, 1)], [("a", 4, 5), ("b", 4, 0)]]):
        spark.createDataFrame(rows, "key string, ts_ms long, v int").coalesce(1).write.parquet(f"{scratch}/in/{i}")
        stream = stream_folder(spark, f"{scratch}/in/*", "key string, ts_ms long, v int", max_files_per_trigger=1)
        run_available(additions.tick_session_stream(stream, f"{scratch}/out", f"{scratch}/ckpt"))
    assert spark_rows(additions.tick_sessions(spark, f"{scratch}/out")) == [
        ("a", 1, 10, 7, 3), ("a", 20, 23, 1, 1), ("b", 4, 7, 0, 1)]


def test_sliding_windows_drop_only_where_closed(spark, scratch):
    # Made-up lines: after 10 s the watermark stands at 5 s, so 3.5 s still counts in the window that ends at 6 s.
    job = WatermarkedSliding(f"{scratch}/job", f"{scratch}/ckpt")
    for i, values in enumerate([["3200 a x", "10000 b x"], ["3500 a x", "bad"]]):
        rows = spark.createDataFrame([(10 * i + k, v) for k, v in enumerate(values)], "line_no long, value string")
        job.process(rows.withColumn("arrived_at", F.current_timestamp()), i)
    job.flush(spark)
    found = {(r.window_start.second, r.dropped): r.n for r in job.report(spark).where("key = 'a'").collect()}
    assert found == {(1, False): 1, (2, False): 1, (3, False): 2, (1, True): 1, (2, True): 1}


def test_a_batch_touches_only_the_state_of_its_users(spark, scratch):
    # Made-up purchases: the second batch adds to one user's latest window, the third comes too late for it.
    dim = spark.createDataFrame([(1, "rice", 5, None), (2, "salt", 6, 7)], "product_id int, product_name string, aisle_id int, department_id int")
    store = KeyedStore(f"{scratch}/store", ["user_id"])
    updated = []
    for i, rows in enumerate([[(f"{u},1", 10) for u in range(30)], [("3,2", 11), ("3,2", 10), ("3,2", 4)], [("3,1", 2)]]):
        lines = (spark.createDataFrame([(k, s, v) for k, (v, s) in enumerate(rows)], "seq long, second long, value string")
                 .select("seq", F.timestamp_seconds("second").alias("arrived_at"), "value"))
        lines.coalesce(1).write.parquet(f"{scratch}/in/{i}")
        query, = jobs.preference_stream(stream_folder(spark, f"{scratch}/in/*", lines.schema), dim, store, f"{scratch}/ckpt", side_target=None)
        run_available(query)
        updated.append(spark.read.parquet(f"{scratch}/store/store_batch={i}").count())
    assert updated == [30, 1, 0]
    found = {r.user_id: r for r in store.read(spark).collect()}
    assert len(found) == 30 and {r.n_purchases for u, r in found.items() if u != "3"} == {1}
    assert found["3"].n_purchases == 3 and found["3"].window_start.second == 10
    every = spark.read.parquet(*[f"{scratch}/in/{i}" for i in range(3)])
    latest = purchases.window_features(purchases.enrich(purchases.good_purchases(every), dim, as_text=False)).where("user_id = '3'")
    assert latest.orderBy(F.desc("window_start")).first().features == found["3"].features


def test_hot_lists_rank_every_product_without_twelve_copies(spark, scratch):
    # Made-up purchases of 200 products over three hours, with many ties.
    rows = [(str(p), 36_000 + 300 * s, 1 + (p * 7 + s * 3) % 5) for p in range(200) for s in range(36) if (p + s) % 3]
    counts = spark.createDataFrame(rows, "product_id string, second long, n long")
    additions.Additions(scratch).add(counts.select("product_id", F.timestamp_seconds("second").alias("step_start"), "n"), 0)
    dim = spark.createDataFrame([(1, "rice")], "product_id int, product_name string")
    lists = additions.hot_lists(spark, scratch, dim)
    assert "Expand" not in lists._jdf.queryExecution().executedPlan().toString()
    totals = {}
    for p, second, n in rows:
        for start in range(second - 3300, second + 1, 300):
            of = totals.setdefault(start, {})
            of[int(p)] = of.get(int(p), 0) + n
    expected = {(start, i + 1): (str(p), n) for start, of in totals.items()
                for i, (p, n) in enumerate(sorted(of.items(), key=lambda x: (-x[1], x[0]))[:10])}
    found = lists.select(F.unix_seconds("window_start").alias("start"), "rank", "product_id", "n_purchases").collect()
    assert len(found) == len(expected) and {(r.start, r["rank"]): (r.product_id, r.n_purchases) for r in found} == expected
