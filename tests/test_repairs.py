"""Edge cases of parsing, weekly runs, stored tables and stream progress."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from caretally.functions import casts
from caretally.operators.series import run_id
from caretally.sources.extracts import field_count, parse_report_lines
from caretally.sources.store import TableStore
from caretally.streaming.feeds import StreamHome, table_feed


def test_a_very_long_quoted_field_is_one_field(spark):
    line = 'a,"' + "x," * 50_000 + '""y",b'
    assert spark.createDataFrame([(line,)], "line string").select(
        field_count(F.col("line"))).first()[0] == 3


def test_text_metrics_take_numbers_only(spark):
    df = spark.createDataFrame([("12.5",), ("12D",), ("0x1p3",), ("NaN",)], "v string")
    got = [r[0] for r in df.select(casts.metric_float("v", T.StringType())).collect()]
    assert got == [12.5, None, None, None]


def test_dates_off_the_weekly_grid_do_not_join_a_run(spark):
    days = [dt.date(2021, 1, d) for d in (1, 4, 8, 15)]
    rows = spark.createDataFrame([("h", d) for d in days], "k string, d date")
    runs = rows.withColumn("run", run_id(["k"], "d")).groupBy("run").count().collect()
    assert sorted(r["count"] for r in runs) == [1, 3]


def test_an_unreadable_commit_log_is_an_error_and_not_an_empty_table(spark, scratch_dir):
    table = TableStore(spark, scratch_dir).table("t")
    assert table.history() == []
    table.commit(spark.range(3).toDF("id"))
    with open(os.path.join(table.log_path, "part-broken.parquet"), "w") as file:
        file.write("made-up damage")
    with pytest.raises(Exception, match="(?i)parquet|corrupt|read"):
        TableStore(spark, scratch_dir).table("t").append(spark.range(1).toDF("id"))


def test_a_failed_append_leaves_the_table_unchanged(spark, scratch_dir):
    store = TableStore(spark, scratch_dir)
    store.table("t").commit(spark.range(3).toDF("id"))
    failing = spark.range(10).select(F.when(F.col("id") < 9, F.col("id")).otherwise(
        F.raise_error(F.lit("stop"))).alias("id"))
    with pytest.raises(Exception, match="stop"):
        store.table("t").append(failing)
    assert store.table("t").read().count() == 3
    store.table("t").append(spark.range(2).toDF("id"))
    assert store.table("t").read().count() == 5


def test_stream_progress_lies_beside_the_stream_tables(spark, scratch_dir):
    home = StreamHome.for_job(spark, "job", "feed", TableStore(spark, scratch_dir))
    assert home.checkpoint.startswith(scratch_dir)
    assert home == StreamHome.for_job(spark, "job", "feed", TableStore(spark, scratch_dir))


def test_a_feed_reads_its_own_table_only(spark, scratch_dir):
    spark.range(3).write.parquet(f"{scratch_dir}/t.parquet")
    spark.range(5).write.parquet(f"{scratch_dir}/t.parquet.bak")
    feed, _ = table_feed(spark, scratch_dir, "t")
    feed.writeStream.format("memory").queryName("feed_rows").trigger(
        availableNow=True).start().awaitTermination()
    assert spark.table("feed_rows").count() == 3


def test_an_extract_line_is_parsed_once_for_all_columns(spark):
    """Made-up lines; the second file has its columns in another order."""
    lines = spark.createDataFrame(
        [("a", 1, "hospital_pk,state,zip"), ("a", 2, 'h1,"C,A",NA'), ("b", 1, "state,hospital_pk"),
         ("b", 2, "NY,h2"), ("b", 3, "TX")], "file_name string, line_no long, line string")
    rows = parse_report_lines(spark, lines, ["hospital_pk", "state", "zip"])
    plan = rows._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_csv") == 2 and plan.count("array_position") == 1
    assert sorted(map(tuple, rows.collect()), key=str) == [
        ("h1", "C,A", None), ("h2", "NY", None), (None, "TX", None)]
