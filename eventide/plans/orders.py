"""Order counts over the order file, in SQL and by raw field."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from eventide.sinks.rows import send_rows
from eventide.sources.text import ORDER_FIELDS, ORDER_SCHEMA

ORDERS_PER_USER_QUERY = """
SELECT user_id, count(1) AS n_orders FROM order_log GROUP BY user_id
"""


def orders_per_user_of(orders: DataFrame, view: str = "order_log") -> DataFrame:
    """Register ``orders`` as a view and count its rows per user in SQL."""
    orders.createOrReplaceTempView(view)
    return orders.sparkSession.sql(ORDERS_PER_USER_QUERY.replace("order_log", view))


def field_count(lines: DataFrame, index: int = 1) -> DataFrame:
    """Count raw comma-separated lines by one field, compared as exact text."""
    field = F.get(F.split(F.col("value"), ",", -1), index)
    return lines.groupBy(field.alias("field")).agg(F.count(F.lit(1)).alias("n"))


def _orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """The order table read with the fixed seven-text-field schema."""
    return spark.read.schema(ORDER_SCHEMA).parquet(f"{data_dir.rstrip('/')}/order_log.parquet")


def orders_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders per user, counted with Spark SQL over the registered table."""
    return orders_per_user_of(_orders(spark, data_dir))


def discard_sink_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Send orders per user to the discarding sink; report the rows it received."""
    sent = send_rows(orders_per_user(spark, data_dir), "discard")
    return spark.createDataFrame([(sent,)], "rows_sent bigint")


ORDERS_PER_USER_SQL = "SELECT user_id, count(*) AS n_orders FROM order_log GROUP BY user_id"
DISCARD_SINK_COUNT_SQL = "SELECT count(DISTINCT user_id) AS rows_sent FROM order_log"
ORDER_FIELD_COUNT_SQL = "SELECT user_id AS field, count(*) AS n FROM order_log GROUP BY user_id"
ORDERS_CSV_SCAN_SQL = "SELECT " + ", ".join(ORDER_FIELDS) + " FROM order_log"
