"""Order-dependent operators against brute force on generated rows with a hot key."""

import random

from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F

from eventide.operators.ordered import gap_runs, max_before, ordinal


def _rows(seed, n=400):
    rnd = random.Random(seed)
    # One key holds about a third of the rows; times repeat and jump.
    keys = ["hot"] * 3 + ["a", "b", "c", "d", "e", "f"]
    return [(i, rnd.choice(keys), rnd.choice([rnd.randint(0, 60), rnd.randint(0, 4000)]))
            for i in range(n)]


@settings(max_examples=4, deadline=None)
@given(st.integers(0, 10_000), st.integers(1, 12))
def test_ordinal_and_max_before(spark, seed, buckets):
    rows = _rows(seed)
    df = spark.createDataFrame(rows, "pos long, key string, t long")
    got = {r.pos: (r.rk, r.total) for r in ordinal(df, ["pos"], "pos", by=["key"], name="rk",
                                                   total="total", buckets=buckets).collect()}
    seen, totals = {}, {}
    for _, k, _ in rows:
        totals[k] = totals.get(k, 0) + 1
    for pos, k, _ in rows:
        seen[k] = seen.get(k, 0) + 1
        assert got[pos] == (seen[k], totals[k])
    prior = {r.pos: r.m for r in max_before(df, ["pos"], "pos", "t", "m", buckets=buckets).collect()}
    best = None
    for pos, _, t in rows:
        assert prior[pos] == best
        best = t if best is None else max(best, t)


@settings(max_examples=4, deadline=None)
@given(st.integers(0, 10_000), st.integers(1, 12), st.sampled_from([0, 3, 50]))
def test_gap_runs(spark, seed, buckets, gap):
    rows = _rows(seed)
    df = spark.createDataFrame(rows, "pos long, key string, t long")
    got = gap_runs(df, ["key"], "t", gap, buckets=buckets)
    sessions = sorted((r.key, r.lo, r.hi, r.n) for r in got.groupBy("key", "run_no").agg(
        F.min("t").alias("lo"), F.max("t").alias("hi"), F.count(F.lit(1)).alias("n")).collect())
    want = []
    for k in sorted({k for _, k, _ in rows}):
        ts = sorted(t for _, kk, t in rows if kk == k)
        start = prev = ts[0]
        n = 1
        for t in ts[1:]:
            if t - prev > gap:
                want.append((k, start, prev, n))
                start, n = t, 0
            prev = t
            n += 1
        want.append((k, start, prev, n))
    assert sessions == sorted(want)


@settings(max_examples=4, deadline=None)
@given(st.integers(0, 10_000), st.integers(1, 8))
def test_gap_runs_over_spans(spark, seed, buckets):
    rnd = random.Random(seed)
    spans = []
    for i in range(150):
        lo = rnd.randint(0, 3000)
        spans.append((i, rnd.choice(["hot", "hot", "a", "b"]), lo, lo + rnd.choice([0, 0, 5, 400])))
    df = spark.createDataFrame(spans, "i long, key string, lo long, hi long")
    got = gap_runs(df, ["key"], "lo", 3, buckets=buckets, end_col="hi")
    runs = sorted((r.key, r.a, r.b) for r in got.groupBy("key", "run_no").agg(
        F.min("lo").alias("a"), F.max("hi").alias("b")).collect())
    want = []
    for k in sorted({s[1] for s in spans}):
        items = sorted((lo, hi) for _, kk, lo, hi in spans if kk == k)
        cur_lo, cur_hi = items[0]
        for lo, hi in items[1:]:
            if lo - cur_hi > 3:
                want.append((k, cur_lo, cur_hi))
                cur_lo, cur_hi = lo, hi
            else:
                cur_hi = max(cur_hi, hi)
        want.append((k, cur_lo, cur_hi))
    assert runs == sorted(want)


def test_hot_key_is_spread_over_buckets(spark):
    # A third of the rows belong to one key; the ranking works on (key, bucket)
    # groups, and none of them may hold more than a small share of the rows.
    from eventide.operators.ordered import BUCKET, bucket_column
    n = 30_000
    df = spark.range(n).select(F.col("id").alias("pos"),
                               F.when(F.col("id") % 3 == 0, F.lit("hot"))
                               .otherwise(F.concat(F.lit("k"), (F.col("id") % 97).cast("string"))).alias("key"))
    groups = df.withColumn(BUCKET, bucket_column(df, "pos", buckets=32)).groupBy("key", BUCKET).count()
    hot = groups.where("key = 'hot'")
    assert hot.count() >= 30
    assert groups.agg(F.max("count")).first()[0] <= n // 32
    ranked = ordinal(df, ["pos"], "pos", by=["key"], name="r", buckets=32)
    assert ranked.where("key = 'hot'").agg(F.max("r")).first()[0] == n // 3
