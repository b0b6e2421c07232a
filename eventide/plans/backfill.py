"""Filling the feature store from stored tables: past orders, or a raw catalog and purchase lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from eventide.functions.features import encode_histogram
from eventide.plans import catalog, purchases
from eventide.session import fresh_dir
from eventide.sources.tables import read_table
from eventide.streaming.additions import Additions
from eventide.streaming.store import KeyedStore

PART_ATTRS = ["p_brand", "p_type"]


def order_features(orders: DataFrame, items: DataFrame, parts: DataFrame) -> DataFrame:
    """Per customer, the number of bought items and the feature string of their brands and types.

    Items without a stored order or part, or whose order names no customer, don't count.
    """
    bought = (items.join(parts, F.col("l_partkey") == F.col("p_partkey"))
              .join(orders.where(F.col("o_custkey").isNotNull()), F.col("l_orderkey") == F.col("o_orderkey")))
    # The entry without an attribute counts the items themselves.
    entries = F.array(*[F.struct(F.lit(a).alias("attr"), (F.col(a) if a else F.lit(None)).cast("string").alias("value"))
                        for a in [None, *PART_ATTRS]])
    counts = (bought.select(F.col("o_custkey").alias("user_id"), F.inline(entries))
              .groupBy("user_id", "attr", "value").agg(F.count(F.lit(1)).alias("cnt")))
    return counts.groupBy("user_id").agg(
        F.sum(F.when(F.col("attr").isNull(), F.col("cnt"))).alias("n_purchases"),
        encode_histogram(F.collect_list(F.struct("attr", "value", "cnt"))).alias("features"))


def order_history_preferences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feature store filled from past orders: what each customer has bought so far."""
    features = order_features(read_table(spark, data_dir, "orders", ["o_orderkey", "o_custkey"]),
                              read_table(spark, data_dir, "lineitem", ["l_orderkey", "l_partkey"]),
                              read_table(spark, data_dir, "part", ["p_partkey", *PART_ATTRS]))
    store = KeyedStore(f"{fresh_dir(spark, 'order-history')}/features", ["user_id"])
    store.upsert(features, 0)
    return store.read(spark)


def catalog_to_preferences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feature store after loading the raw catalog and running the preference job on it."""
    base = fresh_dir(spark, "catalog-preferences")
    catalog.load_catalog(read_table(spark, data_dir, "product_csv", ["line_no", "value"]), f"{base}/products",
                         f"{base}/rejects", ["line_no", *catalog.PRODUCT_COLUMNS])
    dimension = purchases.product_dimension(spark.read.parquet(f"{base}/products"), version="line_no")
    lines = read_table(spark, data_dir, "purchase_lines", ["seq", "arrived_at", "value"])
    purchases.set_aside(lines, dimension).write.parquet(f"{base}/set_aside")
    enriched = purchases.enrich(purchases.good_purchases(lines), dimension, as_text=False)
    store = KeyedStore(f"{base}/features", ["user_id"])
    store.upsert(purchases.latest_per_user(purchases.window_features(enriched)), 0)
    return store.read(spark)


class ReplayedPreferences:
    """A feature store that can be repaired: lines of unknown products are set aside and replayed later.

    Each run leaves the counts of each user's latest window. The store shows the
    latest window over both runs with the counts of both, so a replayed line can
    complete a window or open a later one, and an older window never replaces a
    newer one. Replaying again writes the same counts again.
    """

    def __init__(self, folder: str):
        self.folder = folder.rstrip("/")
        self.counts = Additions(f"{self.folder}/counts", "cnt")
        self.store = KeyedStore(f"{self.folder}/features", ["user_id"])

    def _count(self, lines: DataFrame, dimension: DataFrame, replayed: bool) -> None:
        counts = purchases.combination_counts(purchases.enrich(purchases.good_purchases(lines), dimension, as_text=False))
        self.counts.add(purchases.latest_counts(counts).withColumn("replayed", F.lit(replayed)), int(replayed))
        latest = purchases.latest_counts(self.counts.total(lines.sparkSession))
        again = latest.groupBy("user_id").agg(F.sum(F.when(F.col("replayed"), F.col("cnt")).otherwise(0)).alias("n_replayed"))
        self.store.upsert(purchases.encode_counts(latest).join(again, "user_id")
                          .select("user_id", "window_start", "n_purchases", "n_replayed", "features"), int(replayed))

    def run(self, lines: DataFrame, dimension: DataFrame) -> None:
        """Count the lines of known products; set the others aside."""
        purchases.set_aside(lines, dimension).write.mode("overwrite").parquet(f"{self.folder}/set_aside")
        self._count(lines, dimension, False)

    def replay(self, spark: SparkSession, dimension: DataFrame) -> None:
        """Count the lines set aside whose product has turned up; the others stay set aside in ``still_aside``."""
        aside = spark.read.parquet(f"{self.folder}/set_aside").select("seq", "arrived_at", "value")
        purchases.set_aside(aside, dimension).write.mode("overwrite").parquet(f"{self.folder}/still_aside")
        self._count(aside, dimension, True)


def preference_replay_unknown(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feature store after products missing from the catalog turned up and their purchases were replayed."""
    base = fresh_dir(spark, "preference-replay")
    catalog.load_catalog(read_table(spark, data_dir, "product_csv", ["line_no", "value"]), f"{base}/products",
                         f"{base}/rejects", ["line_no", *catalog.PRODUCT_COLUMNS])
    loaded = purchases.product_dimension(spark.read.parquet(f"{base}/products"), version="line_no")
    job = ReplayedPreferences(f"{base}/job")
    job.run(read_table(spark, data_dir, "purchase_lines", ["seq", "arrived_at", "value"]), loaded)
    stored = purchases.product_dimension(read_table(spark, data_dir, "product_rows"))
    job.replay(spark, loaded.unionByName(stored.join(loaded, "product_id", "left_anti")))
    return job.store.read(spark)


ORDER_HISTORY_SQL = """
WITH bought AS (
  SELECT o_custkey AS user_id, p_brand, p_type FROM lineitem
  JOIN orders ON l_orderkey = o_orderkey JOIN part ON l_partkey = p_partkey
  WHERE o_custkey IS NOT NULL
), counts AS (
  SELECT user_id, 'p_brand' AS attr, p_brand AS value, count(*) AS cnt FROM bought WHERE p_brand IS NOT NULL GROUP BY ALL
  UNION ALL
  SELECT user_id, 'p_type', p_type, count(*) FROM bought WHERE p_type IS NOT NULL GROUP BY ALL
), parts AS (
  SELECT user_id, attr, attr || '|' || string_agg(value || '_' || cnt, ',' ORDER BY value) AS part
  FROM counts GROUP BY user_id, attr
), features AS (
  SELECT user_id, string_agg(part, chr(1) ORDER BY attr) AS features FROM parts GROUP BY user_id
)
SELECT user_id, n_purchases, coalesce(features, '') AS features
FROM (SELECT user_id, count(*) AS n_purchases FROM bought GROUP BY user_id) LEFT JOIN features USING (user_id)
"""

# The loaded catalog stands in for the stored products.
CATALOG_TO_PREFERENCES_SQL = "WITH product_rows AS (" + catalog.CATALOG_LATEST_SQL + ")" + \
    purchases.USER_PREFERENCE_STORE_SQL.replace("WITH", ",", 1)

# Products that only the stored table has are added to the loaded catalog.
PREFERENCE_REPLAY_SQL = "WITH loaded AS (" + catalog.CATALOG_LATEST_SQL + """), product_rows AS (
  SELECT product_id, product_name, aisle_id, department_id FROM loaded UNION ALL
  SELECT product_id, product_name, aisle_id, department_id FROM main.product_rows
  WHERE product_id NOT IN (SELECT product_id FROM loaded)
)""" + purchases.FEATURES_CTE.replace("WITH", ",", 1) + """
, latest AS (SELECT DISTINCT ON (user_id) * FROM features ORDER BY user_id, window_start DESC)
SELECT l.user_id, l.window_start, l.n_purchases,
       count(*) FILTER (e.product_id NOT IN (SELECT CAST(product_id AS VARCHAR) FROM loaded)) AS n_replayed, l.features
FROM latest l JOIN enriched e
  ON e.user_id = l.user_id AND make_timestamp(epoch_us(e.arrived_at) // 2000000 * 2000000) = l.window_start
GROUP BY l.user_id, l.window_start, l.n_purchases, l.features
"""
