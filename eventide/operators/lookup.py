"""Dimension snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F


def one_row_per_key(df: DataFrame, key: str, prefer: list[str]) -> DataFrame:
    """Keep one row per ``key``: the greatest by ``prefer``, nulls lowest.

    The choice is an aggregate (``max`` of a struct), so it is computed with a
    partial aggregation before the shuffle and does not depend on scan order.
    """
    rest = [c for c in df.columns if c != key and c not in prefer]
    best = F.max(F.struct(*prefer, *rest)).alias("_best")
    return df.groupBy(key).agg(best).select(
        key, *[F.col(f"_best.{c}").alias(c) for c in df.columns if c != key])
