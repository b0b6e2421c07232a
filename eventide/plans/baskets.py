"""What to offer next: best-sellers that a user lacks, and brands that are bought together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from eventide.plans import purchases
from eventide.sources.tables import read_table


def recommend(enriched: DataFrame, most: int = 5) -> DataFrame:
    """The best-selling products of each user's favourite aisle that the user hasn't bought yet.

    Of an aisle where a user bought ``b`` products, the ``most`` to recommend are
    among the first ``most + b`` best-sellers. Only those are looked up, by their
    rank, so no user meets a whole aisle.
    """
    counts = enriched.where("aisle_id is not null").groupBy("user_id", "aisle_id", "product_id").agg(F.count(F.lit(1)).alias("n"))
    sales = counts.groupBy("aisle_id", "product_id").agg(F.sum("n").alias("n_purchases"))
    best_first = Window.partitionBy("aisle_id").orderBy(F.desc("n_purchases"), F.col("product_id").cast("long"))
    sellers = sales.withColumn("place", F.row_number().over(best_first))
    aisles = counts.groupBy("user_id", "aisle_id").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("bought"))
    favourite = aisles.groupBy("user_id").agg(F.max(F.struct("n", -F.col("aisle_id").cast("long"), "aisle_id", "bought")).alias("f"))
    looked_up = favourite.select("user_id", "f.aisle_id", F.explode(F.sequence(F.lit(1), F.col("f.bought").cast("int") + most)).alias("place"))
    lacking = (looked_up.join(sellers, ["aisle_id", "place"])
               .join(counts.select("user_id", "product_id"), ["user_id", "product_id"], "left_anti"))
    rank = F.row_number().over(Window.partitionBy("user_id").orderBy("place"))
    return (lacking.withColumn("rank", rank).where(F.col("rank") <= most)
            .select("user_id", "rank", "aisle_id", "product_id", "n_purchases"))


def bought_together(lines: DataFrame, parts: DataFrame) -> DataFrame:
    """How many orders hold both of two brands, and how much more than by chance (``lift``).

    ``lines`` has l_orderkey and l_partkey, ``parts`` p_partkey and p_brand. A brand
    counts once per order; an order's brands are bounded by the brands there are.
    """
    held = (lines.join(parts.where("p_brand is not null"), F.col("l_partkey") == F.col("p_partkey"))
            .groupBy("l_orderkey").agg(F.sort_array(F.collect_set("p_brand")).alias("brands")))
    orders = held.select(F.explode("brands").alias("brand")).groupBy("brand").agg(F.count(F.lit(1)).alias("n"))
    later = F.expr("flatten(transform(brands, (a, i) -> transform(slice(brands, i + 2, size(brands)), b -> struct(a as brand_a, b as brand_b))))")
    pairs = held.select(F.inline(later)).groupBy("brand_a", "brand_b").agg(F.count(F.lit(1)).alias("n_orders"))
    every = held.agg(F.count(F.lit(1))).scalar()
    sides = [orders.select(F.col("brand").alias(f"brand_{s}"), F.col("n").alias(f"n_{s}")) for s in "ab"]
    lift = F.col("n_orders").cast("double") * every / F.col("n_a") / F.col("n_b")
    return (pairs.join(sides[0], "brand_a").join(sides[1], "brand_b")
            .select("brand_a", "brand_b", "n_orders", lift.alias("lift")))


def aisle_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five products of each user's favourite aisle that the user hasn't bought yet."""
    return recommend(purchases.enriched_purchases(spark, data_dir))


def brands_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of brands that past orders hold together, with their lift."""
    return bought_together(read_table(spark, data_dir, "lineitem", ["l_orderkey", "l_partkey"]),
                           read_table(spark, data_dir, "part", ["p_partkey", "p_brand"]))


AISLE_RECOMMENDATIONS_SQL = purchases.ENRICHED_CTE + """
, bought AS (
  SELECT user_id, CAST(aisle_id AS INT) AS aisle, CAST(product_id AS BIGINT) AS product, count(*) AS n
  FROM enriched WHERE aisle_id IS NOT NULL GROUP BY ALL
), favourite AS (
  SELECT DISTINCT ON (user_id) user_id, aisle FROM (SELECT user_id, aisle, sum(n) AS n FROM bought GROUP BY ALL)
  ORDER BY user_id, n DESC, aisle
), sales AS (
  SELECT aisle, product, sum(n)::BIGINT AS n_purchases FROM bought GROUP BY ALL
), ranked AS (
  SELECT f.user_id, row_number() OVER (PARTITION BY f.user_id ORDER BY n_purchases DESC, s.product)::INT AS rank,
         f.aisle, s.product, n_purchases
  FROM favourite f JOIN sales s ON s.aisle = f.aisle
  ANTI JOIN bought b ON b.user_id = f.user_id AND b.product = s.product
)
SELECT user_id, rank, CAST(aisle AS VARCHAR) AS aisle_id, CAST(product AS VARCHAR) AS product_id, n_purchases
FROM ranked WHERE rank <= 5
"""

BRANDS_TOGETHER_SQL = """
WITH held AS (
  SELECT DISTINCT l_orderkey, p_brand FROM lineitem JOIN part ON l_partkey = p_partkey WHERE p_brand IS NOT NULL
), n AS (SELECT p_brand, count(*) AS n FROM held GROUP BY ALL)
SELECT a.p_brand AS brand_a, b.p_brand AS brand_b, count(*) AS n_orders,
       count(*)::DOUBLE * (SELECT count(DISTINCT l_orderkey) FROM held) / any_value(na.n) / any_value(nb.n) AS lift
FROM held a JOIN held b ON a.l_orderkey = b.l_orderkey AND a.p_brand < b.p_brand
JOIN n na ON na.p_brand = a.p_brand JOIN n nb ON nb.p_brand = b.p_brand
GROUP BY a.p_brand, b.p_brand
"""
