"""Stored Parquet tables, read as batches or as streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` in a folder of one Parquet file per table."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str,
               columns: list[str] | None = None) -> DataFrame:
    """Read one stored table; ``columns`` prunes the scan to what a job needs."""
    df = spark.read.parquet(table_path(data_dir, name))
    return df.select(*columns) if columns else df


def stream_table(spark: SparkSession, data_dir: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Present a stored table as a stream.

    A table stored as a folder of part files is streamed as that folder, a
    single file by its name within the folder that holds it. With
    ``trigger(availableNow=True)`` the stream processes everything present and
    stops, which lets batch and streaming jobs share one source.
    """
    path = table_path(data_dir, name)
    stored = spark.read.parquet(path)
    reader = spark.readStream.schema(stored.schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if any(file.endswith(f"/{name}.parquet") for file in stored.inputFiles()):
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(data_dir)
    return reader.parquet(path)


def stream_folder(spark: SparkSession, folder: str, schema,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream a folder of Parquet files that grows as data lands in it."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)
