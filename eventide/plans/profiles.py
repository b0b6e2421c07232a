"""Stored user profiles: merging snapshots, refreshing with new purchases, encoding."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from eventide.functions.features import encode_histogram
from eventide.operators.histograms import merge_histograms
from eventide.plans import purchases
from eventide.session import fresh_dir
from eventide.sources.tables import read_table
from eventide.streaming.store import KeyedStore


def profile_entries(profiles: DataFrame) -> DataFrame:
    """Long form ``(user_id, attr, value, cnt)`` of stored profiles; null cnt dropped."""
    return (profiles.select("user_id", F.inline("prefs"))
            .where(F.col("cnt").isNotNull()).select("user_id", "attr", "value", "cnt"))


def latest_snapshot_rows(profiles: DataFrame) -> DataFrame:
    """All rows of each user's greatest snapshot (as text), repeats included.

    The latest snapshot per user is a small aggregate joined back on
    (user_id, snapshot); a user with many stored rows is split by adaptive
    skew-join handling rather than gathered into one window.
    """
    latest = profiles.groupBy("user_id").agg(F.max("snapshot").alias("snapshot"))
    return profiles.join(latest, ["user_id", "snapshot"], "left_semi")


def nest_profiles(long: DataFrame, snapshot: str) -> DataFrame:
    """Long-form histograms back in the stored layout, as one new snapshot."""
    return long.groupBy("user_id").agg(
        F.array_sort(F.collect_list(F.struct("attr", "value", "cnt"))).alias("prefs")).select(
        "user_id", F.lit(snapshot).alias("snapshot"), "prefs",
        F.current_timestamp().alias("updated_at"))


def publish_profiles(merged: DataFrame, snapshot: str, table_path: str, store, batch_id: int) -> None:
    """Write merged profiles as a new snapshot and publish one feature string per user.

    The snapshot replaces what the same ``batch_id`` wrote to the profile
    table's folder before, if anything; the features go to
    a keyed store (``eventide.streaming.store.KeyedStore``), replacing each
    user's previous value. ``batch_id`` identifies this publication, so
    repeating it rewrites the same values.
    """
    nested = nest_profiles(merged, snapshot)
    written = f"{table_path}/batch={int(batch_id)}"
    nested.write.mode("overwrite").parquet(written)
    stored = merged.sparkSession.read.schema(nested.schema).parquet(written)  # so profiles are merged once
    features = stored.select("user_id", F.lit(snapshot).alias("snapshot"),
                             encode_histogram(F.col("prefs")).alias("features"))
    store.upsert(features, batch_id)


def refresh_and_publish(bought: DataFrame, table_path: str, snapshot: str, store, batch_id: int) -> None:
    """Add new purchases to each user's latest stored profile; store and publish the result.

    ``bought`` is the long-form histogram of the new purchases. Only what
    earlier batches wrote to the profile table counts as stored, so a
    repeated batch adds its purchases to the same profiles as before.
    """
    earlier = bought.sparkSession.read.parquet(table_path).where(F.col("batch") < batch_id)
    old = profile_entries(latest_snapshot_rows(earlier))
    publish_profiles(merge_histograms(old, bought, keys=["user_id"]), snapshot, table_path, store, batch_id)


def _profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "profile_store", ["user_id", "snapshot", "prefs", "updated_at"])


def merge_profile_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stored snapshots added value by value into one histogram per user."""
    return merge_histograms(profile_entries(_profiles(spark, data_dir)), keys=["user_id"])


def encode_profile_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feature string of each stored profile row with a non-empty histogram."""
    profiles = _profiles(spark, data_dir).where(F.size("prefs") > 0)
    return profiles.select("user_id", "snapshot", "updated_at",
                           encode_histogram(F.col("prefs")).alias("features"))


def profile_refresh_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's latest stored snapshot plus the histogram of new purchases."""
    old = profile_entries(latest_snapshot_rows(_profiles(spark, data_dir)))
    new = purchases.user_attribute_histogram(spark, data_dir)
    return merge_histograms(old, new, keys=["user_id"])


def profile_refresh_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feature store after refreshing and publishing all profiles, the batch run twice."""
    base = fresh_dir(spark, "profile-refresh")
    _profiles(spark, data_dir).write.parquet(f"{base}/profiles/batch=0")
    store = KeyedStore(f"{base}/features", ["user_id"])
    purchases.user_attribute_histogram(spark, data_dir).write.parquet(f"{base}/bought")
    bought = spark.read.parquet(f"{base}/bought")
    for _ in range(2):  # as after a failure
        refresh_and_publish(bought, f"{base}/profiles", "refreshed", store, batch_id=1)
    return store.read(spark).select("user_id", "features")


MERGE_SNAPSHOTS_SQL = """
SELECT user_id, e.attr AS attr, e.value AS value, sum(e.cnt)::BIGINT AS cnt
FROM (SELECT user_id, unnest(prefs) AS e FROM profile_store)
WHERE e.cnt IS NOT NULL GROUP BY ALL
"""

ENCODE_FEATURES_SQL = """
WITH rows AS (
  SELECT row_number() OVER () AS rid, user_id, snapshot, updated_at, prefs FROM profile_store
  WHERE prefs IS NOT NULL AND len(prefs) > 0
), e AS (
  SELECT rid, x.attr AS attr, x.value AS value, x.cnt AS cnt
  FROM (SELECT rid, unnest(prefs) AS x FROM rows)
  WHERE x.cnt IS NOT NULL AND x.attr IS NOT NULL AND x.value IS NOT NULL
), parts AS (
  SELECT rid, attr, attr || '|' || string_agg(value || '_' || cnt, ',' ORDER BY value, cnt) AS part
  FROM e GROUP BY rid, attr
), f AS (
  SELECT rid, string_agg(part, chr(1) ORDER BY attr) AS features FROM parts GROUP BY rid
)
SELECT user_id, snapshot, make_timestamp(epoch_us(updated_at)) AS updated_at,
       coalesce(f.features, '') AS features
FROM rows LEFT JOIN f USING (rid)
"""

PROFILE_REFRESH_SQL_TAIL = """
, latest AS (
  SELECT p.* FROM profile_store p
  JOIN (SELECT user_id, max(snapshot) AS snapshot FROM profile_store GROUP BY user_id) m
  USING (user_id, snapshot)
), old AS (
  SELECT user_id, e.attr AS attr, e.value AS value, e.cnt AS cnt
  FROM (SELECT user_id, unnest(prefs) AS e FROM latest) WHERE e.cnt IS NOT NULL
), new AS (
  SELECT user_id, 'aisle_id' AS attr, aisle_id AS value, 1 AS cnt FROM enriched WHERE aisle_id IS NOT NULL
  UNION ALL
  SELECT user_id, 'department_id', department_id, 1 FROM enriched WHERE department_id IS NOT NULL
)
SELECT user_id, attr, value, sum(cnt)::BIGINT AS cnt
FROM (SELECT * FROM old UNION ALL SELECT * FROM new) GROUP BY ALL
"""

PROFILE_REFRESH_SQL = purchases.ENRICHED_CTE + PROFILE_REFRESH_SQL_TAIL

PROFILE_PUBLISH_SQL = "WITH merged AS (" + PROFILE_REFRESH_SQL + """), parts AS (
  SELECT user_id, attr, attr || '|' || string_agg(value || '_' || cnt, ',' ORDER BY value) AS part
  FROM merged WHERE attr IS NOT NULL AND value IS NOT NULL GROUP BY user_id, attr
), features AS (
  SELECT user_id, string_agg(part, chr(1) ORDER BY attr) AS features FROM parts GROUP BY user_id
)
SELECT user_id, coalesce(features, '') AS features
FROM (SELECT DISTINCT user_id FROM merged) LEFT JOIN features USING (user_id)
"""
