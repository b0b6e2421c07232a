"""Appending rows to a products table: a Parquet folder or a relational table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

PRODUCTS_SCHEMA = "product_id int, product_name string, aisle_id int, department_id int"
# Column types of the relational products table.
PRODUCTS_DDL_TYPES = ("product_id INT, product_name VARCHAR(200), aisle_id INT, "
                      "department_id INT")


def append_table(df: DataFrame, path: str) -> None:
    """Append rows to a Parquet table folder; each task writes its own files."""
    df.write.mode("append").parquet(path)


def read_products_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(PRODUCTS_SCHEMA).parquet(path)


def append_jdbc(df: DataFrame, url: str, table: str, properties: dict[str, str],
                batch_size: int = 1000, num_partitions: int | None = None) -> None:
    """Append rows to a relational table in parallel batched inserts.

    Rows should be validated first (see ``eventide.plans.catalog``) so that
    the database refuses none; each task opens one connection and sends
    ``batch_size`` rows per round trip.
    """
    out = df.repartition(num_partitions) if num_partitions else df
    (out.write.mode("append")
     .option("batchsize", batch_size)
     .option("createTableColumnTypes", PRODUCTS_DDL_TYPES)
     .jdbc(url, table, properties=properties))


def read_jdbc_products(spark: SparkSession, url: str, table: str, properties: dict[str, str],
                       lower: int, upper: int, num_partitions: int) -> DataFrame:
    """Read the products table in parallel ranges of ``product_id``."""
    df = spark.read.jdbc(url, table, column="product_id", lowerBound=lower,
                         upperBound=upper, numPartitions=num_partitions,
                         properties=properties)
    return df.select(F.col("product_id").cast("int"), F.col("product_name").cast("string"),
                     F.col("aisle_id").cast("int"), F.col("department_id").cast("int"))
