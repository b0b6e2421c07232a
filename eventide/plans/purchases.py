"""User preference features from purchase lines and the product dimension.

Purchase lines ``user_id,product_id`` arrive from a socket with their receipt
time. Each valid line is enriched with its product's aisle and department,
counted per user in 2-second arrival windows, and encoded as one feature
string per user and window. The key-value store keeps each user's latest
window. Lines that cannot be parsed, and lines naming an unknown product, are
kept aside rather than dropped silently.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from eventide.functions.features import encode_combinations
from eventide.functions.lines import decimal_int, purchase_fields
from eventide.operators.histograms import attribute_histogram
from eventide.operators.lookup import one_row_per_key
from eventide.sources.tables import read_table

PRODUCT_ATTRS = ["aisle_id", "department_id"]
PREFERENCE_WINDOW = "2 seconds"


# ---------------------------------------------------------------- building blocks

def product_dimension(products: DataFrame, version: str | None = None) -> DataFrame:
    """One row per product id.

    Without a ``version`` column the row with the greatest (aisle_id,
    department_id, product_name), nulls lowest, is kept, which does not
    depend on storage order. With one, the row with the greatest version
    wins (ties fall back to the attributes).
    """
    cols = ["product_id", "product_name", "aisle_id", "department_id"]
    prefer = ["aisle_id", "department_id", "product_name"]
    if version:
        chosen = one_row_per_key(products.select(*cols, version), "product_id", [version, *prefer])
        return chosen.select(*cols)
    return one_row_per_key(products.select(*cols), "product_id", prefer)


def parse_purchases(lines: DataFrame) -> DataFrame:
    """Purchase lines with ``user_id``, ``product_id`` and an ``ok`` flag."""
    user, product, ok = purchase_fields(F.col("value"))
    return lines.select("seq", "arrived_at", "value", user.alias("user_id"),
                        product.alias("product_id"), ok.alias("ok"))


def good_purchases(lines: DataFrame, on_bad: str = "drop") -> DataFrame:
    """Parsed purchase lines; ``on_bad="error"`` stops at the first bad line."""
    parsed = parse_purchases(lines)
    if on_bad == "error":
        parsed = parsed.where(F.when(~F.col("ok"), F.raise_error(
            F.concat(F.lit("unparsable purchase line at seq "),
                     F.col("seq").cast("string")))).otherwise(F.lit(True)))
    elif on_bad != "drop":
        raise ValueError("on_bad must be 'drop' or 'error'")
    return parsed.where("ok").select("seq", "arrived_at", "user_id", "product_id")


def bad_purchases(lines: DataFrame) -> DataFrame:
    return parse_purchases(lines).where(~F.col("ok")).select("seq", "arrived_at", "value")


def _dimension_side(dim: DataFrame, as_text: bool) -> DataFrame:
    attrs = [F.col(a).cast("string").alias(a) if as_text else F.col(a) for a in PRODUCT_ATTRS]
    return dim.select(F.col("product_id").alias("_pid"), *attrs)


MISSING_POLICIES = ("drop", "keep", "error")


def enrich(purchases: DataFrame, dim: DataFrame, as_text: bool = True,
           on_missing: str = "drop") -> DataFrame:
    """Join parsed purchases to the dimension.

    The product field is matched as canonical decimal text of the id, turned
    into an int on the fact side so the join hashes integers. Spark
    broadcasts the dimension if its size allows. With ``as_text`` the
    attributes come back as text, otherwise in their stored type.

    ``on_missing`` decides what happens to a purchase of an unknown product:
    ``"drop"`` leaves it out (see :func:`unknown_products` for the
    quarantine), ``"keep"`` keeps it with null attributes, and ``"error"``
    stops the job.
    """
    if on_missing not in MISSING_POLICIES:
        raise ValueError(f"on_missing must be one of {MISSING_POLICIES}")
    side = _dimension_side(dim, as_text).withColumn("_known", F.lit(True))
    facts = purchases.withColumn("_pid", decimal_int(F.col("product_id")))
    joined = facts.join(side, "_pid", "inner" if on_missing == "drop" else "left")
    if on_missing == "error":
        joined = joined.where(F.when(F.col("_known").isNull(), F.raise_error(
            F.concat(F.lit("unknown product "), F.col("product_id")))).otherwise(F.lit(True)))
    return joined.select("seq", "arrived_at", "user_id", "product_id", *PRODUCT_ATTRS)


def unknown_products(purchases: DataFrame, dim: DataFrame) -> DataFrame:
    """Parsed purchases whose product id is not in the dimension.

    The id list is broadcast after a size check, so a product that a third
    of all lines name causes no skewed shuffle partition.
    """
    ids = dim.select(F.col("product_id").alias("_pid"))
    facts = purchases.withColumn("_pid", decimal_int(F.col("product_id")))
    return facts.join(ids, "_pid", "left_anti").select("seq", "user_id", "product_id")


def set_aside(lines: DataFrame, dim: DataFrame) -> DataFrame:
    """Lines the preference job cannot use, unchanged, with the reason.

    The reason is ``bad`` for lines that cannot be parsed and
    ``unknown_product`` for those whose product is not in the dimension.
    """
    ids = dim.select(F.col("product_id").alias("_pid"), F.lit(True).alias("_known"))
    parsed = parse_purchases(lines).withColumn("_pid", F.when(F.col("ok"), decimal_int(F.col("product_id"))))
    return (parsed.join(ids, "_pid", "left").where(~F.col("ok") | F.col("_known").isNull())
            .select("seq", "arrived_at", "value",
                    F.when(F.col("ok"), "unknown_product").otherwise("bad").alias("reason")))


def combination_counts(enriched: DataFrame, keys: list[str] | None = None,
                       window: str = PREFERENCE_WINDOW, attrs: list[str] | None = None) -> DataFrame:
    """Purchases per (keys, window_start, attrs): one row per combination of attribute values.

    A task that reads lines holds at most one row per line, and a busy user
    costs one row per window and combination.
    """
    return (enriched.groupBy(*(keys or ["user_id"]), F.window("arrived_at", window).start.alias("window_start"),
                             *(attrs or PRODUCT_ATTRS))
            .agg(F.count(F.lit(1)).alias("cnt")))


def window_counts(enriched: DataFrame, keys: list[str] | None = None,
                  window: str = PREFERENCE_WINDOW, attrs: list[str] | None = None) -> DataFrame:
    """Long-form counts per (keys, window_start, a, v).

    ``a`` is 0 for the purchase count marker and the 1-based position of the
    attribute otherwise; ``v`` is the attribute value in its stored type.
    Null attribute values are skipped. Only the counts of
    :func:`combination_counts` are split into entries, not purchases.
    """
    keys = keys or ["user_id"]
    attrs = attrs or PRODUCT_ATTRS
    value_type = enriched.schema[attrs[0]].dataType
    marker = F.struct(F.lit(0).alias("a"), F.lit(None).cast(value_type).alias("v"))
    entries = F.array(marker, *[F.struct(F.lit(i + 1).alias("a"), F.col(c).cast(value_type).alias("v"))
                                for i, c in enumerate(attrs)])
    long = (combination_counts(enriched, keys, window, attrs).select(*keys, "window_start", "cnt", F.inline(entries))
            .where((F.col("a") == 0) | F.col("v").isNotNull()))
    return long.groupBy(*keys, "window_start", "a", "v").agg(F.sum("cnt").alias("cnt"))


def latest_counts(counts: DataFrame) -> DataFrame:
    """Of counts by user and window, those of each user's latest window."""
    last = counts.groupBy("user_id").agg(F.max("window_start").alias("window_start"))
    return counts.join(last, ["user_id", "window_start"], "left_semi")


def encode_counts(counted: DataFrame, keys: list[str] | None = None,
                  window: str = PREFERENCE_WINDOW, attrs: list[str] | None = None) -> DataFrame:
    """Purchase count and feature string per (keys, window) from :func:`combination_counts`.

    A combination may have several rows, such as one per micro-batch; they are
    added up. The list handed to the encoder holds these rows of one window, so
    its size is bounded by the combinations, not by the purchases. The rows are
    brought together once, before they are gathered into lists.
    """
    keys = keys or ["user_id"]
    attrs = attrs or PRODUCT_ATTRS
    size = F.make_dt_interval(secs=F.lit(_seconds(window)))
    gathered = counted.repartition(*keys, "window_start").groupBy(*keys, "window_start").agg(
        F.sum("cnt").cast("long").alias("n_purchases"), F.collect_list(F.struct(*attrs, "cnt")).alias("_rows"))
    return gathered.select(*keys, "window_start", (F.col("window_start") + size).alias("window_end"), "n_purchases",
                           encode_combinations(F.col("_rows"), attrs).alias("features"))


def window_features(enriched: DataFrame, keys: list[str] | None = None,
                    window: str = PREFERENCE_WINDOW,
                    attrs: list[str] | None = None) -> DataFrame:
    """Per user and arrival window: purchase count and feature string.

    Purchases that agree in all attributes are counted first; see
    :func:`combination_counts` and :func:`encode_counts`.
    """
    return encode_counts(combination_counts(enriched, keys, window, attrs), keys, window, attrs)


def _seconds(duration: str) -> int:
    amount, unit = duration.split()
    scale = {"second": 1, "seconds": 1, "minute": 60, "minutes": 60, "hour": 3600, "hours": 3600}
    return int(amount) * scale[unit]


def latest_per_user(features: DataFrame) -> DataFrame:
    """Each user's row with the latest window: what the key-value store holds."""
    latest = F.max_by(F.struct("window_start", "features"), "window_start")
    return features.groupBy("user_id").agg(latest.alias("_l")).select(
        "user_id", "_l.window_start", "_l.features")


# ---------------------------------------------------------------- jobs

def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "purchase_lines", ["seq", "arrived_at", "value"])


def _dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    return product_dimension(read_table(spark, data_dir, "product_rows"))


def _enriched(spark: SparkSession, data_dir: str, as_text: bool = True) -> DataFrame:
    return enrich(good_purchases(_lines(spark, data_dir)), _dimension(spark, data_dir), as_text)


def parse_purchase_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchase lines turned into (seq, arrived_at, user_id, product_id)."""
    return good_purchases(_lines(spark, data_dir))


def bad_purchase_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchase lines that cannot be parsed, with their raw text."""
    return bad_purchases(_lines(spark, data_dir))


def unknown_product_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed purchase lines whose product is missing from the dimension."""
    return unknown_products(good_purchases(_lines(spark, data_dir)), _dimension(spark, data_dir))


def enriched_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid purchases with their product's aisle and department as text."""
    return _enriched(spark, data_dir)


def user_attribute_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user, how often each aisle and department value was bought."""
    return attribute_histogram(_enriched(spark, data_dir, as_text=False), ["user_id"], PRODUCT_ATTRS)


def arrival_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid purchase lines per user in 2-second arrival windows."""
    win = F.window("arrived_at", PREFERENCE_WINDOW)
    return (_enriched(spark, data_dir).groupBy("user_id", win.alias("w"))
            .agg(F.count(F.lit(1)).alias("n"))
            .select("user_id", F.col("w.start").alias("window_start"),
                    F.col("w.end").alias("window_end"), "n"))


def user_preference_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user and 2-second window: purchase count and feature string."""
    return window_features(_enriched(spark, data_dir, as_text=False)).select(
        "user_id", "window_start", "window_end", "n_purchases", "features")


def anonymous_window_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """The per-user window feature strings without the user, as a bag."""
    return window_features(_enriched(spark, data_dir, as_text=False)).select(
        "window_start", "window_end", "features")


def user_preference_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final store contents: each user's features from their latest window."""
    return latest_per_user(window_features(_enriched(spark, data_dir, as_text=False)))


# ---------------------------------------------------------------- the same results in SQL

ENRICHED_CTE = """
WITH parsed AS (
  SELECT seq, arrived_at, string_split(value, ',') AS f FROM purchase_lines
), good AS (
  SELECT seq, arrived_at, f[1] AS user_id, f[2] AS product_id FROM parsed
  WHERE len(f) >= 2 AND f[1] <> '' AND regexp_full_match(f[2], '[0-9]+')
), dim AS (
  SELECT DISTINCT ON (product_id) product_id, product_name, aisle_id, department_id
  FROM product_rows
  ORDER BY product_id, aisle_id DESC NULLS LAST, department_id DESC NULLS LAST,
           product_name DESC NULLS LAST
), enriched AS (
  SELECT g.seq, make_timestamp(epoch_us(g.arrived_at)) AS arrived_at, g.user_id, g.product_id,
         CAST(d.aisle_id AS VARCHAR) AS aisle_id, CAST(d.department_id AS VARCHAR) AS department_id
  FROM good g JOIN dim d ON g.product_id = CAST(d.product_id AS VARCHAR)
)
"""

FEATURES_CTE = ENRICHED_CTE + """
, win AS (
  SELECT user_id, make_timestamp(epoch_us(arrived_at) // 2000000 * 2000000) AS window_start,
         aisle_id, department_id FROM enriched
), n AS (
  SELECT user_id, window_start, count(*) AS n_purchases FROM win GROUP BY ALL
), long AS (
  SELECT user_id, window_start, 'aisle_id' AS attr, aisle_id AS value FROM win WHERE aisle_id IS NOT NULL
  UNION ALL
  SELECT user_id, window_start, 'department_id', department_id FROM win WHERE department_id IS NOT NULL
), h AS (
  SELECT user_id, window_start, attr, value, count(*) AS cnt FROM long GROUP BY ALL
), parts AS (
  SELECT user_id, window_start, attr,
         attr || '|' || string_agg(value || '_' || cnt, ',' ORDER BY value) AS part
  FROM h GROUP BY user_id, window_start, attr
), f AS (
  SELECT user_id, window_start, string_agg(part, chr(1) ORDER BY attr) AS features
  FROM parts GROUP BY user_id, window_start
), features AS (
  SELECT n.user_id, n.window_start, n.window_start + INTERVAL 2 SECOND AS window_end,
         n.n_purchases, coalesce(f.features, '') AS features
  FROM n LEFT JOIN f USING (user_id, window_start)
)
"""

PARSED_PURCHASES_SQL = """
WITH parsed AS (SELECT seq, arrived_at, string_split(value, ',') AS f FROM purchase_lines)
SELECT seq, make_timestamp(epoch_us(arrived_at)) AS arrived_at, f[1] AS user_id, f[2] AS product_id
FROM parsed WHERE len(f) >= 2 AND f[1] <> '' AND regexp_full_match(f[2], '[0-9]+')
"""

BAD_PURCHASES_SQL = """
WITH parsed AS (SELECT seq, arrived_at, value, string_split(value, ',') AS f FROM purchase_lines)
SELECT seq, make_timestamp(epoch_us(arrived_at)) AS arrived_at, value FROM parsed
WHERE NOT (len(f) >= 2 AND f[1] <> '' AND regexp_full_match(f[2], '[0-9]+'))
"""

UNKNOWN_PRODUCTS_SQL = ENRICHED_CTE + """
SELECT seq, user_id, product_id FROM good
WHERE product_id NOT IN (SELECT CAST(product_id AS VARCHAR) FROM product_rows)
"""

ENRICHED_PURCHASES_SQL = ENRICHED_CTE + "SELECT * FROM enriched"

USER_ATTRIBUTE_HISTOGRAM_SQL = ENRICHED_CTE + """
SELECT user_id, attr, value, count(*) AS cnt FROM (
  SELECT user_id, 'aisle_id' AS attr, aisle_id AS value FROM enriched WHERE aisle_id IS NOT NULL
  UNION ALL
  SELECT user_id, 'department_id', department_id FROM enriched WHERE department_id IS NOT NULL
) GROUP BY ALL
"""

ARRIVAL_WINDOW_COUNTS_SQL = ENRICHED_CTE + """
SELECT user_id, make_timestamp(epoch_us(arrived_at) // 2000000 * 2000000) AS window_start,
       make_timestamp(epoch_us(arrived_at) // 2000000 * 2000000 + 2000000) AS window_end,
       count(*) AS n
FROM enriched GROUP BY ALL
"""

USER_PREFERENCE_FEATURES_SQL = FEATURES_CTE + "SELECT * FROM features"

ANONYMOUS_WINDOW_HISTOGRAMS_SQL = FEATURES_CTE + \
    "SELECT window_start, window_end, features FROM features"

USER_PREFERENCE_STORE_SQL = FEATURES_CTE + """
SELECT user_id, max(window_start) AS window_start, arg_max(features, window_start) AS features
FROM features GROUP BY user_id
"""
