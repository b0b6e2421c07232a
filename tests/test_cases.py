"""Hand-written cases with small rows built in the tests, including odd rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from eventide.functions.catalog import catalog_parse
from eventide.functions.features import encode_histogram
from eventide.functions.text import space_tokens
from eventide.functions.timefmt import local_time_text
from eventide.operators import windows as W
from eventide.operators.histograms import merge_histograms
from eventide.plans import catalog, orders, purchases, timed
from eventide.sinks.rows import send_rows
from eventide.sources.text import read_orders_csv

T0 = dt.datetime(2026, 3, 2, 10, 0, 0)
SOH = "\u0001"


def _purchases(spark, rows):
    data = [(i, T0 + dt.timedelta(milliseconds=10 * i), v) for i, v in enumerate(rows)]
    return spark.createDataFrame(data, "seq long, arrived_at timestamp, value string")


# Made up for the test: per user, (product, aisle, department) of each purchase.
BASKETS = {
    "ann": [(1, 10, 3), (2, 10, 3), (3, 11, 4)],
    "ben": [(4, 12, 4), (5, 10, 3), (6, 13, 5), (7, 13, 5)],
}


def test_known_preferences(spark):
    lines, products = [], []
    for user, items in BASKETS.items():
        for pid, aisle, dept in items:
            lines.append(f"{user},{pid}")
            products.append((pid, f"p{pid}", aisle, dept))
    dim = purchases.product_dimension(spark.createDataFrame(
        products, "product_id int, product_name string, aisle_id int, department_id int"))
    enriched = purchases.enrich(purchases.good_purchases(_purchases(spark, lines)), dim)
    got = {r.user_id: (r.n_purchases, r.features)
           for r in purchases.window_features(enriched).collect()}
    assert got == {
        "ann": (3, f"aisle_id|10_2,11_1{SOH}department_id|3_2,4_1"),
        "ben": (4, f"aisle_id|10_1,12_1,13_2{SOH}department_id|3_1,4_1,5_2"),
    }


def test_preference_edge_rows(spark):
    # Made-up lines: a duplicate product id, a null attribute, an unknown product,
    # spaces around fields, a third field and a header.
    products = spark.createDataFrame(
        [(1, "a", 5, 2), (1, "b", 7, None), (2, "c", None, 3)],
        "product_id int, product_name string, aisle_id int, department_id int")
    lines = _purchases(spark, ["u,1", "u,2", "u,9", " u ,1 ", "u,1,extra", "user_id,product_id", "u,01"])
    dim = purchases.product_dimension(products)
    good = purchases.good_purchases(lines)
    assert sorted(r.seq for r in good.collect()) == [0, 1, 2, 4, 6]
    assert sorted(r.seq for r in purchases.unknown_products(good, dim).collect()) == [2, 6]
    row = purchases.window_features(purchases.enrich(good, dim)).collect()
    assert len(row) == 1
    # Product 1 resolves to aisle 7 (greatest aisle wins), department null.
    assert row[0].n_purchases == 3
    assert row[0].features == f"aisle_id|7_2{SOH}department_id|3_1"


def test_latest_window_replaces(spark):
    df = spark.createDataFrame(
        [("u", T0, "x"), ("u", T0 + dt.timedelta(seconds=4), "y")],
        "user_id string, window_start timestamp, features string")
    got = purchases.latest_per_user(df).collect()
    assert [(r.user_id, r.features) for r in got] == [("u", "y")]


def test_bad_line_policy(spark):
    lines = _purchases(spark, ["u,1", "broken"])
    with pytest.raises(Exception):
        purchases.good_purchases(lines, on_bad="error").collect()


@pytest.mark.parametrize("line,expected", [
    ("1,Plain,3,4", "Plain"),
    ('2,"A, B",3,4', "A, B"),
    ('3,"Pan 9\\"" Round",3,4', "Pan 9 Round"),
    ('4,"Say ""hi"", ok",3,4', 'Say "hi", ok'),
    ("6,Plain,3,4\r", "Plain"),
])
def test_catalog_names(spark, line, expected):
    row = spark.createDataFrame([(line,)], "value string").select(
        *[c.alias(n) for n, c in catalog_parse(F.col("value")).items()]).first()
    assert row.reason is None and not row.skip
    assert row.product_name == expected


@pytest.mark.parametrize("line", ["5,short", "6,a,b,3,4", "7,x,8x,1", "8," + "n" * 201 + ",1,2",
                                  '9,"open,1,2'])
def test_catalog_rejects(spark, line):
    row = spark.createDataFrame([(line,)], "value string").select(
        *[c.alias(n) for n, c in catalog_parse(F.col("value")).items()]).first()
    assert not row.skip and row.reason


def test_catalog_headers_and_blanks_are_skipped(spark):
    lines = spark.createDataFrame(
        [(1, "product_id,product_name,aisle_id,department_id"), (2, ""), (3, "1,a,2,3"),
         (4, "product_id,x"), (5, "oops")], "line_no long, value string")
    checked = catalog.checked_lines(lines)
    assert [r.line_no for r in catalog.valid_rows(checked).collect()] == [3]
    assert [r.line_no for r in catalog.rejected_rows(checked).collect()] == [5]


@pytest.mark.parametrize("text,tokens", [
    (" a  b  ", ["", "a", "", "b"]), ("", [""]), ("   ", []), ("a\tb c", ["a\tb", "c"])])
def test_tokens(spark, text, tokens):
    got = spark.createDataFrame([(text,)], "t string").select(space_tokens(F.col("t"))).first()[0]
    assert got == tokens


def test_local_time(spark):
    got = spark.range(1).select(local_time_text(F.lit(1583209245999))).first()[0]
    assert got == "2020-03-03 12:20:45"


def test_feature_encoding_skips_nulls(spark):
    df = spark.createDataFrame(
        [([("b", "2", 1), ("a", "10", 2), ("a", "9", None), ("a", "1", 3)],)],
        "e array<struct<attr:string,value:string,cnt:long>>")
    assert df.select(encode_histogram(F.col("e"))).first()[0] == f"a|1_3,10_2{SOH}b|2_1"
    empty = spark.createDataFrame([([("a", "1", None)],)], "e array<struct<attr:string,value:string,cnt:long>>")
    assert empty.select(encode_histogram(F.col("e"))).first()[0] == ""


def test_histogram_merge(spark):
    schema = "user_id string, attr string, value string, cnt long"
    a = spark.createDataFrame([("u", "aisle_id", "15", 1), ("u", "department_id", "23", 1)], schema)
    b = spark.createDataFrame([("u", "aisle_id", "14", 1), ("u", "department_id", "23", 1),
                               ("u", "aisle_id", "14", None)], schema)
    got = {(r.attr, r.value): r.cnt for r in merge_histograms(a, b, keys=["user_id"]).collect()}
    assert got == {("aisle_id", "14"): 1, ("aisle_id", "15"): 1, ("department_id", "23"): 2}
    again = {(r.attr, r.value): r.cnt for r in merge_histograms(b, a, keys=["user_id"]).collect()}
    assert again == got


def test_ms_sessions(spark):
    ticks = spark.createDataFrame([("A", t, 1) for t in (1, 3, 5, 9, 10)] +
                                  [("B", t, 1) for t in (0, 3, 7)], "key string, ts_ms long, v int")
    got = sorted((r.key, r.session_first_ms, r.session_last_ms + 3, r.n) for r in W.sessions(
        ticks, ["key"], "ts_ms", 3, {"n": F.lit(1)}).collect())
    assert got == [("A", 1, 8, 3), ("A", 9, 13, 2), ("B", 0, 6, 2), ("B", 7, 10, 1)]


def _timed(spark, lines):
    data = [(i, T0 + dt.timedelta(seconds=i), v) for i, v in enumerate(lines)]
    return spark.createDataFrame(data, "line_no long, arrived_at timestamp, value string")


def test_timed_parsing_rejects(spark):
    lines = _timed(spark, ["1000 a x", "", " 1000 a", "1000  a", "1000.0 a", "1000", "1000 ", "-5 a", "7 b"])
    good = timed.good_timed(lines)
    assert sorted((r.line_no, r.key) for r in good.collect()) == [(0, "a"), (8, "b")]


def test_per_line_watermark(spark):
    # Times in ms: the line at 1000 comes after 9000 was seen: watermark 4000,
    # its 3 s window [0, 3000) has closed, so it is late; 3500 is behind the
    # watermark but its window [3000, 6000) is open, so it counts.
    lines = _timed(spark, ["9000 k", "1000 k", "3500 k", "9500 j"])
    marked = timed.window_lateness(timed.good_timed(lines))
    got = sorted((r.line_no, r.watermark_ms, r.late) for r in marked.collect())
    assert got == [(0, None, False), (1, 4000, True), (2, 4000, False), (3, 4000, False)]


def test_count_windows_and_triples(spark):
    lines = _timed(spark, [f"{1000 + i} {'h' if i % 3 else 'c'}" for i in range(40)])
    good = timed.good_timed(lines)
    cw = W.count_windows(good, ["key"], "line_no", 5, [F.min("line_no").alias("lo"),
                                                      F.count(F.lit(1)).alias("n")])
    got = sorted((r.key, r.window_no, r.lo, r.n) for r in cw.collect())
    h = [i for i in range(40) if i % 3]
    c = [i for i in range(40) if not i % 3]
    want = sorted([("h", k, h[5 * k], 5) for k in range(len(h) // 5)] +
                  [("c", k, c[5 * k], 5) for k in range(len(c) // 5)])
    assert got == want
    tr = W.global_count_windows(good, ["line_no"], "line_no", 3, [F.min("line_no").alias("lo")])
    assert sorted((r.group_no, r.lo) for r in tr.collect()) == [(g, 3 * g) for g in range(13)]


def test_horizons(spark):
    rows = [(0, dt.datetime(2026, 3, 2, 0, 1, 40), "100000 a"), (1, dt.datetime(2026, 3, 2, 0, 1, 41), "101000 a")]
    good = timed.good_timed(spark.createDataFrame(rows, "line_no long, arrived_at timestamp, value string"))
    got = {r.window_end.second + 60 * r.window_end.minute: (r.n_1s, r.n_5s, r.n_10s)
           for r in timed.horizon_table(good).where("n_1s > 0").collect()}
    assert got == {101: (1, 1, 1), 102: (1, 2, 2)}


def test_collect_by_tag(spark):
    union = spark.createDataFrame(
        [("a", T0, "1", 1), ("b", T0, "1", 2), ("a", T0 + dt.timedelta(seconds=1), "5", 3)],
        "key string, window_end timestamp, tag string, n long")
    got = sorted((r.group_no, r.tag, r.key, r.n) for r in timed.tag_bundles(union).collect())
    assert got == [(0, "1", "b", 2), (0, "5", "a", 3)]


def test_orders_csv_fails_fast(spark, scratch):
    path = f"{scratch}/orders"
    spark.createDataFrame([("1,2,prior,1,2,08,1.0",), ("1,2,short",)], "value string") \
        .coalesce(1).write.text(path)
    with pytest.raises(Exception):
        read_orders_csv(spark, path).collect()
    with pytest.raises(Exception):
        read_orders_csv(spark, path).groupBy("user_id").count().collect()


def test_orders_csv_keeps_text(spark, scratch):
    path = f"{scratch}/orders"
    spark.createDataFrame([("17,1,prior,1,2,08,1.0",), ("2,1,prior,2,3,07,",)], "value string") \
        .coalesce(1).write.text(path)
    rows = read_orders_csv(spark, path).collect()
    assert rows[0].order_hour_of_day == "08" and rows[0].days_since_prior_order == "1.0"
    assert rows[1].days_since_prior_order is None
    assert {r.user_id: r.n_orders for r in orders.orders_per_user_of(read_orders_csv(spark, path)).collect()} == {"1": 2}


def test_row_sinks(spark):
    df = spark.range(17)
    assert send_rows(df, "discard") == 17
    assert send_rows(df, "log") == 17
    assert send_rows(df, "console") == 17
    with pytest.raises(ValueError):
        send_rows(df, "nowhere")


def test_missing_product_policies(spark):
    products = spark.createDataFrame([(1, "a", 5, 2)],
                                      "product_id int, product_name string, aisle_id int, department_id int")
    good = purchases.good_purchases(_purchases(spark, ["u,1", "u,2"]))
    dim = purchases.product_dimension(products)
    assert purchases.enrich(good, dim).count() == 1
    kept = sorted((r.seq, r.aisle_id) for r in purchases.enrich(good, dim, on_missing="keep").collect())
    assert kept == [(0, "5"), (1, None)]
    with pytest.raises(Exception):
        purchases.enrich(good, dim, on_missing="error").collect()
    with pytest.raises(ValueError):
        purchases.enrich(good, dim, on_missing="ignore")


def test_publish_profiles(spark, scratch):
    from eventide.plans.profiles import profile_entries, publish_profiles
    from eventide.streaming.store import KeyedStore
    merged = spark.createDataFrame([("u", "aisle_id", "3", 2), ("u", "department_id", "9", 1),
                                    ("v", "aisle_id", "4", 5)], "user_id string, attr string, value string, cnt long")
    store = KeyedStore(f"{scratch}/store", ["user_id"])
    publish_profiles(merged, "2026-03-03", f"{scratch}/profiles", store, batch_id=1)
    publish_profiles(merged, "2026-03-03", f"{scratch}/profiles", store, batch_id=1)
    got = {r.user_id: r.features for r in store.read(spark).collect()}
    assert got == {"u": f"aisle_id|3_2{SOH}department_id|9_1", "v": "aisle_id|4_5"}
    back = profile_entries(spark.read.parquet(f"{scratch}/profiles").drop("batch"))
    assert sorted(tuple(r) for r in back.collect()) == sorted(tuple(r) for r in merged.collect())


def test_keyed_store_replay_and_compaction(spark, scratch):
    from eventide.streaming.store import KeyedStore
    schema = "user_id string, features string"
    store = KeyedStore(f"{scratch}/store", ["user_id"])
    store.upsert(spark.createDataFrame([("u", "a"), ("v", "b")], schema), 0)
    store.upsert(spark.createDataFrame([("u", "c")], schema), 1)
    store.upsert(spark.createDataFrame([("u", "c")], schema), 1)
    want = {("u", "c"), ("v", "b")}
    assert {tuple(r) for r in store.read(spark).collect()} == want
    compacted = store.compact(spark, f"{scratch}/compacted", 1)
    compacted.upsert(spark.createDataFrame([("v", "d")], schema), 2)
    assert {tuple(r) for r in compacted.read(spark).collect()} == {("u", "c"), ("v", "d")}


class _FileClient:
    """A made-up key-value client for the test: appends ``key<TAB>value`` lines to a file."""

    def __init__(self, folder):
        import uuid
        self.handle = open(f"{folder}/part-{uuid.uuid4().hex}", "w")

    def set(self, key, value):
        self.handle.write(f"{key}\t{value}\n")

    def close(self):
        self.handle.close()


def test_keyed_store_publish(spark, tmp_path):
    from eventide.streaming.store import KeyedStore
    folder = str(tmp_path)
    df = spark.createDataFrame([(f"u{i}", f"f{i}") for i in range(50)], "user_id string, features string")
    KeyedStore.publish(df.repartition(4), lambda: _FileClient(folder),
                       lambda client, row: client.set(row.user_id, row.features))
    got = set()
    for path in tmp_path.iterdir():
        got |= {tuple(line.rstrip("\n").split("\t")) for line in path.open()}
    assert got == {(f"u{i}", f"f{i}") for i in range(50)}


def test_dimension_version_column(spark):
    products = spark.createDataFrame(
        [(1, "old", 9, 9, 1), (1, "new", 2, 3, 2), (2, "only", None, 4, 1)],
        "product_id int, product_name string, aisle_id int, department_id int, updated long")
    by_version = {r.product_id: r.product_name
                  for r in purchases.product_dimension(products, version="updated").collect()}
    by_attrs = {r.product_id: r.product_name for r in purchases.product_dimension(products).collect()}
    assert by_version == {1: "new", 2: "only"}
    assert by_attrs == {1: "old", 2: "only"}
