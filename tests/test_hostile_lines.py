"""Single lines and files that must not break a job, or slip through it. All made up for the tests."""

import pytest

from eventide.functions.catalog import catalog_parse
from eventide.functions.lines import purchase_fields, timed_fields
from eventide.operators.ordered import bucket_column
from eventide.plans import timed
from eventide.sources.tables import stream_table
from eventide.sources.text import read_csv, write_csv_lines
from eventide.streaming.runs import run_available, to_folder
from eventide.streaming.versioned import latest_version, write_version
from pyspark.sql import functions as F


def _ok(spark, lines, fields):
    df = spark.createDataFrame([(x,) for x in lines], "value string")
    return [r.ok for r in df.select(fields(F.col("value"))[2].alias("ok")).collect()]


def test_line_breaks_are_not_digits(spark):
    assert _ok(spark, ["u,13", "u,13\r", "u,13\n"], purchase_fields) == [True, False, False]


def test_times_beyond_timestamps_are_bad_lines(spark):
    lines = ["99999999999999999 k", "9223372036854775 k", "1 k"]
    assert _ok(spark, lines, timed_fields) == [False, True, True]
    df = spark.createDataFrame([(i, None, x) for i, x in enumerate(lines)], "line_no long, arrived_at timestamp, value string")
    assert timed.good_timed(df).select(F.count("event_time")).first()[0] == 2


def test_long_quoted_names_and_signs(spark):
    long = '1,"' + 'a, ""b""' * 15_000 + '",3,4'
    df = spark.createDataFrame([(long,), ("+2,x,3,4",), ("-2,x,3,4",)], "value string")
    parsed = catalog_parse(F.col("value"))
    reasons = [r.reason for r in df.select(parsed["reason"].alias("reason")).collect()]
    assert reasons[0].startswith("product_name longer") and reasons[1] == "product_id is not an integer" and reasons[2] is None


def test_csv_keeps_spaces(spark, scratch):
    df = spark.createDataFrame([(" 7 ", "x")], "a string, b string")
    write_csv_lines(df, f"{scratch}/spaces")
    assert read_csv(spark, f"{scratch}/spaces", "a string, b string").first().a == " 7 "


@pytest.mark.parametrize("parts", [1, 3])
def test_tables_stream_as_file_or_folder(spark, scratch, parts):
    spark.range(90).repartition(parts).write.parquet(f"{scratch}/t.parquet")
    query = to_folder(stream_table(spark, scratch, "t", 1), f"{scratch}/out", f"{scratch}/checkpoint")
    assert run_available(query)["input_rows"] == 90
    assert spark.read.parquet(f"{scratch}/out").count() == 90


def test_one_far_value_leaves_the_buckets_even(spark):
    df = spark.range(1_000_000, 1_010_000).unionByName(spark.createDataFrame([(5,)], "id long"))
    largest = df.groupBy(bucket_column(df, "id", 20).alias("b")).count().agg(F.max("count")).first()[0]
    assert largest < 1_000


def test_missing_state_stops_the_job(spark, scratch):
    assert latest_version(spark, f"{scratch}/state", "n long", 0) is None
    write_version(spark.range(3).select(F.col("id").alias("n")), f"{scratch}/state", 0)
    assert latest_version(spark, f"{scratch}/state", "n long", 1).count() == 3
    with pytest.raises(RuntimeError):
        latest_version(spark, f"{scratch}/state", "n long", 7)
