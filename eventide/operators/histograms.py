"""Attribute histograms in long form ``(keys..., attr, value, cnt)``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from eventide.functions.features import encode_histogram


def attribute_entries(df: DataFrame, keys: list[str], attrs: list[str]) -> DataFrame:
    """One row per input row and attribute: ``(keys..., attr, value)``.

    Values are text; null values are dropped, since a histogram has no null
    bucket.
    """
    typed = df.select(*keys, *[F.col(a).cast("string").alias(a) for a in attrs])
    long = typed.unpivot(keys, attrs, "attr", "value")
    return long.where(F.col("value").isNotNull())


def attribute_histogram(df: DataFrame, keys: list[str], attrs: list[str]) -> DataFrame:
    """Count each attribute value per key; repeat rows count again.

    Rows that agree in all attributes are counted before they are split into
    entries, so a task that reads rows holds at most one count for each.
    """
    alike = df.groupBy(*keys, *attrs).agg(F.count(F.lit(1)).alias("_n"))
    return (attribute_entries(alike, [*keys, "_n"], attrs)
            .groupBy(*keys, "attr", "value").agg(F.sum("_n").alias("cnt")))


def merge_histograms(*histograms: DataFrame, keys: list[str]) -> DataFrame:
    """Add long-form histograms value by value; a missing value counts as 0.

    Entries with a null count are ignored. The merge is a sum, so it is
    associative and commutative and partial sums are taken before the shuffle.
    """
    cols = [*keys, "attr", "value", "cnt"]
    union = histograms[0].select(*cols)
    for h in histograms[1:]:
        union = union.unionByName(h.select(*cols))
    return (union.where(F.col("cnt").isNotNull())
            .groupBy(*keys, "attr", "value").agg(F.sum("cnt").cast("long").alias("cnt")))


def entries_struct() -> Column:
    return F.struct(F.col("attr"), F.col("value"), F.col("cnt"))


def encoded_features(histogram: DataFrame, keys: list[str]) -> DataFrame:
    """One feature string per key from a long-form histogram.

    Each key's list holds at most one entry per distinct attribute value, so
    its size is bounded by the attribute domains, not by the data.
    """
    return histogram.groupBy(*keys).agg(
        encode_histogram(F.collect_list(entries_struct())).alias("features"))
