"""Counts of purchases by user, window and attribute value. All purchases here are made up for the tests."""

from pyspark.sql import functions as F

from eventide.operators.histograms import attribute_histogram
from eventide.plans import purchases
from eventide.streaming.preferences import LatestWindows
from tests.helpers import spark_rows

ATTRS = purchases.PRODUCT_ATTRS


def _bought(spark):
    rows = [("a", 1, 5, 7), ("a", 1, 5, 7), ("a", 1, 6, 7), ("a", 3, None, 7), ("b", 1, None, None)]
    return (spark.createDataFrame(rows, "user_id string, second long, aisle_id int, department_id int")
            .withColumn("arrived_at", F.timestamp_seconds("second")))


def _splits_after_a_shuffle(df, step):
    """Plans are printed from the last step to the first."""
    plan = df._jdf.queryExecution().sparkPlan().toString() + df._jdf.queryExecution().executedPlan().toString()
    return plan.rindex(step) < plan.rindex("Exchange")


def test_windows_count_alike_purchases_before_splitting_them(spark):
    counts = purchases.window_counts(_bought(spark))
    assert _splits_after_a_shuffle(counts, "Generate")
    found = [(u, a, v, n) for u, w, a, v, n in spark_rows(counts.where("user_id = 'a' and window_start < timestamp_seconds(2)"))]
    assert sorted(found, key=repr) == [("a", 0, None, 3), ("a", 1, 5, 2), ("a", 1, 6, 1), ("a", 2, 7, 3)]


def test_histograms_count_alike_rows_before_splitting_them(spark):
    counts = attribute_histogram(_bought(spark), ["user_id"], ATTRS)
    assert _splits_after_a_shuffle(counts, "Expand")
    assert spark_rows(counts) == [("a", "aisle_id", "5", 2), ("a", "aisle_id", "6", 1), ("a", "department_id", "7", 4)]


def test_latest_windows_over_batches(spark, scratch):
    dim = spark.createDataFrame([(1, "rice", 5, None), (2, "salt", 6, 7)], "product_id int, product_name string, aisle_id int, department_id int")
    state, seen, latest = LatestWindows(scratch), None, {}
    state.fold = 2
    for i, rows in enumerate([[("a,1", 10), ("b,2", 4), ("b,2", 8)], [("a,2", 11), ("a,2", 4), ("b,1", 5)],
                              [("a,1", 2)], [("a,1", 10), ("b,1", 20), ("c,1", 1)], [("b,2", 21), ("a,9", 30)]]):
        lines = (spark.createDataFrame([(k, s, v) for k, (v, s) in enumerate(rows)], "seq long, second long, value string")
                 .select("seq", F.timestamp_seconds("second").alias("arrived_at"), "value"))
        seen = lines if seen is None else seen.union(lines)
        changed = purchases.encode_counts(state.update(lines, dim, i)).drop("window_end", "n_purchases")
        latest.update((r[0], r) for r in spark_rows(changed))
    every = purchases.window_features(purchases.enrich(purchases.good_purchases(seen), dim, as_text=False))
    assert sorted(latest.values()) == spark_rows(purchases.latest_per_user(every))


def test_features_need_no_row_per_attribute_value(spark):
    features = purchases.window_features(_bought(spark))
    plan = features._jdf.queryExecution().executedPlan().toString()
    assert "Generate" not in plan and plan.count("Exchange") == 2
    assert [(r[0], *r[3:]) for r in spark_rows(features)] == [
        ("a", 3, "aisle_id|5_2,6_1\x01department_id|7_3"), ("a", 1, "department_id|7_1"), ("b", 1, "")]


def test_counts_of_several_batches_are_added_when_encoded(spark):
    counts = purchases.combination_counts(_bought(spark))
    once, twice = (purchases.encode_counts(c).where("user_id = 'a' and n_purchases > 2") for c in (counts, counts.union(counts)))
    assert [r.features for r in once.collect()] == ["aisle_id|5_2,6_1\x01department_id|7_3"]
    assert [(r.n_purchases, r.features) for r in twice.collect()] == [(6, "aisle_id|5_4,6_2\x01department_id|7_6")]
