"""Segments of users with similar tastes, by the shares of the departments they buy from."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession, functions as F

from eventide.plans import purchases
from eventide.session import fresh_dir


def attribute_shares(histogram: DataFrame, attr: str = "department_id") -> DataFrame:
    """Per user, the share of each value of ``attr`` in all that the user bought, as the map ``shares``."""
    counts = histogram.where(F.col("attr") == attr).select("user_id", "value", "cnt")
    pairs = F.sort_array(F.collect_list(F.struct("value", "cnt")))
    return counts.groupBy("user_id").agg(F.sum("cnt").alias("n"), F.map_from_entries(pairs).alias("shares")).select(
        "user_id", F.transform_values("shares", lambda _, cnt: cnt / F.col("n")).alias("shares"))


def segment_users(shares: DataFrame, segments: int = 8, attempts: int = 5) -> DataFrame:
    """Divide users into ``segments`` by k-means: (user_id, segment, shares), with equal users together.

    The values that occur come to the driver; they are as few as the store's
    departments. Means are moved until they settle. If a start leaves a segment
    empty although there are enough different users, another one is tried.
    """
    values = sorted(r[0] for r in shares.select(F.explode(F.map_keys("shares"))).distinct().collect())
    row = F.array(*[F.coalesce(F.element_at("shares", F.lit(v)), F.lit(0.0)) for v in values]) if values else F.array().cast("array<double>")
    users = shares.withColumn("v", row)
    enough = users.select("v").distinct().limit(segments).count()
    if enough < 2:
        return users.select("user_id", F.lit(0).alias("segment"), "shares")
    users = users.withColumn("features", array_to_vector("v")).persist()
    for seed in range(1, attempts + 1):
        model = KMeans(k=enough, maxIter=200, tol=1e-7, seed=seed, predictionCol="segment").fit(users)
        if model.summary.k == enough and min(model.summary.clusterSizes) > 0:
            break
    found = model.transform(users).select("user_id", F.col("segment").cast("int").alias("segment"), "shares")
    users.unpersist()
    return found


def describe_segments(segmented: DataFrame) -> DataFrame:
    """Each segment's size and mean shares, one row per segment and value bought there."""
    sizes = segmented.groupBy("segment").agg(F.count(F.lit(1)).alias("n_users"))
    sums = segmented.select("segment", F.explode("shares").alias("value", "share")).groupBy("segment", "value").agg(F.sum("share").alias("total"))
    return sums.join(F.broadcast(sizes), "segment").select("segment", "n_users", "value", (F.col("total") / F.col("n_users")).alias("mean_share"))


def shopper_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight segments of users by department shares; their description is written beside them."""
    base = fresh_dir(spark, "segments")
    # Segmenting reads the shares many times; they are counted once.
    shares = attribute_shares(purchases.user_attribute_histogram(spark, data_dir)).persist()
    segment_users(shares).write.parquet(f"{base}/users")
    shares.unpersist()
    found = spark.read.parquet(f"{base}/users")
    describe_segments(found).write.parquet(f"{base}/description")
    return found.select("user_id", "segment")
