"""Line-oriented files: plain text and headerless CSV with a fixed schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# The seven text fields of an order file line, in file order.
ORDER_FIELDS = ("order_id", "user_id", "eval_set", "order_number", "order_dow",
                "order_hour_of_day", "days_since_prior_order")
ORDER_SCHEMA = ", ".join(f"{name} string" for name in ORDER_FIELDS)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per ``\\n``-terminated line, column ``value``, text unchanged.

    Only ``\\n`` ends a line, so a carriage return inside a line is kept.
    Files are split across tasks.
    """
    return spark.read.option("lineSep", "\n").text(path)


def stream_lines(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream text files landing in a folder, one row per line."""
    reader = spark.readStream.option("lineSep", "\n")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.text(path)


def socket_lines(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Lines from a TCP socket (column ``value``); not replayable, for trials only.

    Production jobs read a replayable source instead (a landing folder with
    :func:`stream_lines`, or a topic), so a restart can resume.
    """
    return spark.readStream.format("socket").option("host", host).option("port", port).load()


def read_csv(spark: SparkSession, path: str, schema: str, mode: str = "FAILFAST") -> DataFrame:
    """Headerless comma-separated files with a fixed schema, nothing inferred.

    Values are kept as written ("08" keeps its zero); an empty field is
    null. With ``FAILFAST`` a line with the wrong number of fields stops the
    job with an error.
    """
    return (spark.read.schema(schema)
            .option("header", "false").option("mode", mode)
            .option("enforceSchema", "true")
            .option("columnPruning", "false")  # else short lines pass when few columns are read
            .csv(path))


def read_orders_csv(spark: SparkSession, path: str) -> DataFrame:
    """Order files with the seven text fields of :data:`ORDER_FIELDS`."""
    return read_csv(spark, path, ORDER_SCHEMA)


def write_csv_lines(df: DataFrame, path: str) -> None:
    """Write rows as headerless CSV text files; a null becomes an empty field."""
    (df.write.mode("errorifexists").option("header", "false").option("lineSep", "\n")
     .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
     .csv(path))
