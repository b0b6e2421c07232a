"""Product catalog: cleaning and loading CSV lines, snapshots and JSON lookups.

Catalog lines are validated as a whole table in parallel: each line is
cleaned, parsed and checked on its own, then valid rows go to the products
table and every other non-header, non-empty line goes to the rejects with a
reason. Nothing is dropped silently.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from eventide.functions.catalog import catalog_parse
from eventide.functions.jsonattrs import PRODUCT_JSON_KEYS, attributes_json, json_string_map, without_key
from eventide.operators.lookup import one_row_per_key
from eventide.plans.purchases import product_dimension
from eventide.session import fresh_dir
from eventide.sinks.tables import append_table, read_products_table
from eventide.sources.tables import read_table

PRODUCT_COLUMNS = ["product_id", "product_name", "aisle_id", "department_id"]


def checked_lines(csv_lines: DataFrame) -> DataFrame:
    """Each catalog line with its parsed fields, a skip flag and a reject reason."""
    parsed = catalog_parse(F.col("value"))
    return csv_lines.select("line_no", "value", *[c.alias(n) for n, c in parsed.items()])


def valid_rows(checked: DataFrame) -> DataFrame:
    return checked.where(~F.col("skip") & F.col("reason").isNull()).select("line_no", *PRODUCT_COLUMNS)


def rejected_rows(checked: DataFrame) -> DataFrame:
    return checked.where(~F.col("skip") & F.col("reason").isNotNull()).select("line_no", "value", "reason")


def load_catalog(csv_lines: DataFrame, table_path: str, rejects_path: str,
                 columns: list[str] = PRODUCT_COLUMNS) -> tuple[DataFrame, DataFrame]:
    """Append valid catalog rows to a products table and write the rejects.

    With ``line_no`` among ``columns`` the table also tells which row came last.

    The checked lines are computed once per write; both outputs are Parquet
    folders, so the work is split over tasks and a failed task is retried
    without duplicates.
    """
    checked = checked_lines(csv_lines)
    append_table(valid_rows(checked).select(*columns), table_path)
    rejected_rows(checked).write.mode("append").parquet(rejects_path)
    return valid_rows(checked), rejected_rows(checked)


def product_snapshot_of(products: DataFrame) -> DataFrame:
    """One row per product id with every column as text."""
    dim = product_dimension(products)
    return dim.select(*[F.col(c).cast("string").alias(c) for c in PRODUCT_COLUMNS])


def dimension_json(products: DataFrame) -> DataFrame:
    """One compact JSON object of string attributes per product id."""
    dim = product_dimension(products)
    return dim.select(F.col("product_id").cast("string").alias("product_id"),
                      attributes_json(*PRODUCT_JSON_KEYS).alias("json"))


def json_attributes(dimension: DataFrame, dropped: str = "product_name") -> DataFrame:
    """Parse each JSON lookup value into (attr, value) pairs without one key."""
    attrs = without_key(json_string_map(F.col("json")), dropped)
    return (dimension.select("product_id", F.explode(attrs).alias("attr", "value"))
            .where(F.col("value").isNotNull()))


def _csv(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "product_csv", ["line_no", "value"])


def _products(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "product_rows", PRODUCT_COLUMNS)


def catalog_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """The catalog lines that load, cleaned and typed."""
    return valid_rows(checked_lines(_csv(spark, data_dir)))


def catalog_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """The catalog lines the load refuses, with the first failed check."""
    return rejected_rows(checked_lines(_csv(spark, data_dir)))


def catalog_to_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the catalog into a fresh products table, then snapshot it per product id."""
    table = catalog_append_db(spark, data_dir)
    return one_row_per_key(table, "product_id", ["aisle_id", "department_id", "product_name"]).select(
        *PRODUCT_COLUMNS)


def catalog_append_db(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill a fresh products table with the stored rows, append the catalog, read it back.

    The table is a Parquet folder below the shared folder; the same load
    goes to a relational table through :func:`eventide.sinks.tables.append_jdbc`.
    """
    base = fresh_dir(spark, "products-table")
    append_table(_products(spark, data_dir), f"{base}/products")
    load_catalog(_csv(spark, data_dir), f"{base}/products", f"{base}/rejects")
    return read_products_table(spark, f"{base}/products")


def product_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored products, one row per id, every column as text."""
    return product_snapshot_of(_products(spark, data_dir))


def product_dimension_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """The product lookup: one JSON object per product id."""
    return dimension_json(_products(spark, data_dir))


def product_json_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The product lookup parsed back into attribute pairs, name left out."""
    return json_attributes(dimension_json(_products(spark, data_dir)))


_DIM_CTE = """
WITH dim AS (
  SELECT DISTINCT ON (product_id) product_id, product_name, aisle_id, department_id
  FROM product_rows
  ORDER BY product_id, aisle_id DESC NULLS LAST, department_id DESC NULLS LAST,
           product_name DESC NULLS LAST
)
"""

PRODUCT_SNAPSHOT_SQL = _DIM_CTE + """
SELECT CAST(product_id AS VARCHAR) AS product_id, product_name,
       CAST(aisle_id AS VARCHAR) AS aisle_id, CAST(department_id AS VARCHAR) AS department_id
FROM dim
"""

PRODUCT_JSON_ATTRIBUTES_SQL = _DIM_CTE + """
SELECT CAST(product_id AS VARCHAR) AS product_id, 'aisle_id' AS attr, CAST(aisle_id AS VARCHAR) AS value
FROM dim WHERE aisle_id IS NOT NULL
UNION ALL
SELECT CAST(product_id AS VARCHAR), 'department_id', CAST(department_id AS VARCHAR)
FROM dim WHERE department_id IS NOT NULL
"""

_CHECKED_CTE = r"""
WITH l AS (
  SELECT line_no, value, regexp_replace(value, '\r$', '') AS line FROM product_csv
), c AS (
  SELECT line_no, value, replace(line, '\""', '') AS cl FROM l
  WHERE NOT starts_with(line, 'product_id') AND line <> ''
), f AS (
  SELECT line_no, value,
         CASE WHEN regexp_full_match(cl, '(?:"(?:[^"]|"")*"|[^,"]*)(?:,(?:"(?:[^"]|"")*"|[^,"]*))*')
              THEN list_transform(regexp_extract_all(cl, '(?:^|,)("(?:[^"]|"")*"|[^,"]*)', 1),
                                  lambda x: CASE WHEN starts_with(x, '"')
                                            THEN replace(x[2:length(x) - 1], '""', '"') ELSE x END)
         END AS fs
  FROM c
), checked AS (
  SELECT line_no, value, fs,
         fs IS NOT NULL AND len(fs) = 4
         AND regexp_full_match(fs[1], '[+-]?[0-9]+') AND TRY_CAST(fs[1] AS INTEGER) IS NOT NULL
         AND regexp_full_match(fs[3], '[+-]?[0-9]+') AND TRY_CAST(fs[3] AS INTEGER) IS NOT NULL
         AND regexp_full_match(fs[4], '[+-]?[0-9]+') AND TRY_CAST(fs[4] AS INTEGER) IS NOT NULL
         AND length(fs[2]) <= 200 AS ok
  FROM f
), loaded AS (
  SELECT line_no, CAST(fs[1] AS INTEGER) AS product_id, fs[2] AS product_name,
         CAST(fs[3] AS INTEGER) AS aisle_id, CAST(fs[4] AS INTEGER) AS department_id
  FROM checked WHERE ok
)
"""

CATALOG_LOAD_SQL = _CHECKED_CTE + "SELECT * FROM loaded"

CATALOG_LATEST_SQL = _CHECKED_CTE + """
SELECT DISTINCT ON (product_id) product_id, product_name, aisle_id, department_id FROM loaded
ORDER BY product_id, line_no DESC
"""

CATALOG_REJECTED_LINES_SQL = _CHECKED_CTE + "SELECT line_no, value FROM checked WHERE NOT ok"

CATALOG_APPEND_DB_SQL = _CHECKED_CTE + """
SELECT product_id, product_name, aisle_id, department_id FROM product_rows
UNION ALL
SELECT product_id, product_name, aisle_id, department_id FROM loaded
"""

CATALOG_TO_DIMENSION_SQL = _CHECKED_CTE + """
SELECT DISTINCT ON (product_id) product_id, product_name, aisle_id, department_id
FROM (SELECT product_id, product_name, aisle_id, department_id FROM product_rows
      UNION ALL SELECT product_id, product_name, aisle_id, department_id FROM loaded)
ORDER BY product_id, aisle_id DESC NULLS LAST, department_id DESC NULLS LAST, product_name DESC NULLS LAST
"""

PRODUCT_DIMENSION_JSON_SQL = _DIM_CTE + """
SELECT CAST(product_id AS VARCHAR) AS product_id,
       CAST(json_object('product_name', product_name, 'aisle_id', CAST(aisle_id AS VARCHAR),
                        'department_id', CAST(department_id AS VARCHAR)) AS VARCHAR) AS json
FROM dim
"""

CATALOG_REJECTS_SQL = _CHECKED_CTE + """
SELECT line_no, value,
       CASE WHEN fs IS NULL THEN 'malformed quoting'
            WHEN len(fs) <> 4 THEN 'expected 4 fields, found ' || len(fs)
            WHEN NOT (regexp_full_match(fs[1], '[+-]?[0-9]+') AND TRY_CAST(fs[1] AS INTEGER) IS NOT NULL)
              THEN 'product_id is not an integer'
            WHEN NOT (regexp_full_match(fs[3], '[+-]?[0-9]+') AND TRY_CAST(fs[3] AS INTEGER) IS NOT NULL)
              THEN 'aisle_id is not an integer'
            WHEN NOT (regexp_full_match(fs[4], '[+-]?[0-9]+') AND TRY_CAST(fs[4] AS INTEGER) IS NOT NULL)
              THEN 'department_id is not an integer'
            ELSE 'product_name longer than 200 characters' END AS reason
FROM checked WHERE NOT ok
"""
