"""Laws the jobs obey, checked on the small tables and on generated rows."""


from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F

from eventide.operators.histograms import merge_histograms
from eventide.plans import purchases, timed
from tests.helpers import spark_rows


def test_sliding_counts_sum_to_window_over_slide(spark, small_dir):
    lines = timed.good_timed(timed._lines(spark, small_dir)).groupBy("key").count()
    for job, factor in [(timed.timed_sliding_counts, 3), (timed.arrival_sliding_counts, 5)]:
        sums = job(spark, small_dir).groupBy("key").agg(F.sum("n").alias("s"))
        bad = sums.join(lines, "key", "full_outer").where(F.col("s") != factor * F.col("count"))
        assert bad.count() == 0


def test_attribute_counts_bounded_by_purchases(spark, small_dir):
    hist = purchases.user_attribute_histogram(spark, small_dir)
    per_attr = hist.groupBy("user_id", "attr").agg(F.sum("cnt").alias("c"))
    enriched = purchases.enriched_purchases(spark, small_dir).groupBy("user_id").count()
    bad = per_attr.join(enriched, "user_id").where(F.col("c") > F.col("count"))
    assert bad.count() == 0


def test_horizons_are_nested(spark, small_dir):
    rows = timed.multi_horizon_counts(spark, small_dir)
    assert rows.where("NOT (n_1s > 0 AND n_1s <= n_5s AND n_5s <= n_10s)").count() == 0


def test_results_ignore_partitioning(spark, small_dir):
    lines = purchases._lines(spark, small_dir)
    dim = purchases._dimension(spark, small_dir)
    one = purchases.window_features(purchases.enrich(purchases.good_purchases(lines.coalesce(1)), dim))
    many = purchases.window_features(purchases.enrich(
        purchases.good_purchases(lines.repartition(13, "value")), dim))
    assert spark_rows(one) == spark_rows(many)


_entries = st.lists(st.tuples(st.sampled_from(["u", "v"]), st.sampled_from(["aisle_id", "department_id"]),
                              st.sampled_from(["1", "2", "10"]), st.one_of(st.none(), st.integers(0, 9))),
                    max_size=8)


@settings(max_examples=5, deadline=None)
@given(_entries, _entries, _entries)
def test_merge_is_associative_and_commutative(spark, a, b, c):
    schema = "user_id string, attr string, value string, cnt long"
    da, db, dc = (spark.createDataFrame(x, schema) for x in (a, b, c))
    keys = ["user_id"]
    left = merge_histograms(merge_histograms(da, db, keys=keys), dc, keys=keys)
    right = merge_histograms(da, merge_histograms(dc, db, keys=keys), keys=keys)
    assert spark_rows(left) == spark_rows(right)
    want = {}
    for u, attr, v, n in a + b + c:
        if n is not None:
            want[(u, attr, v)] = want.get((u, attr, v), 0) + n
    assert sorted(spark_rows(left)) == sorted((u, attr, v, n) for (u, attr, v), n in want.items())


_names = st.text(alphabet=st.sampled_from(list('ab ,"xé-') + ["ü", "9"]), min_size=0, max_size=12)


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 10_000), _names, st.integers(1, 134), st.integers(1, 21)),
                min_size=1, max_size=20))
def test_catalog_parse_round_trips_python_csv(spark, rows):
    import csv
    import io
    from eventide.functions.catalog import catalog_parse
    lines = []
    for pid, name, aisle, dept in rows:
        buf = io.StringIO()
        csv.writer(buf, lineterminator="").writerow([pid, name, aisle, dept])
        lines.append(buf.getvalue())
    df = spark.createDataFrame(list(enumerate(lines)), "line_no long, value string")
    parsed = df.select("line_no", *[c.alias(n) for n, c in catalog_parse(F.col("value")).items()])
    got = {r.line_no: (r.product_id, r.product_name, r.aisle_id, r.department_id)
           for r in parsed.where("reason IS NULL AND NOT skip").collect()}
    assert got == {i: row for i, row in enumerate(rows)}
