"""Intermediate tables that cut lineage and survive the loss of executors."""

from __future__ import annotations

from pyspark.sql import DataFrame

from eventide.session import fresh_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder of the shared directory and read it back.

    Later steps then start from files that every executor reaches, instead of
    computing the rows again for each use.
    """
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
