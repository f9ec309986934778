"""Streaming jobs: any batching and restarts give the whole-table batch result."""

import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from caretally import schema as S
from caretally.plans import common
from caretally.plans import resubmissions as RS
from caretally.plans import summaries as Q
from caretally.sources import tables
from caretally.sources.store import TableStore
from caretally.streaming import jobs as J
from caretally.streaming.feeds import StreamHome, parquet_feed

from support import assert_same_rows, spark_rows, sql_rows


def _split(df, folder, files):
    """Store ``df``'s rows as several Parquet files, to be streamed one file per batch."""
    df = df.repartition(files)
    df.write.mode("overwrite").parquet(folder)
    return folder


def _home(spark, scratch, name):
    return StreamHome(TableStore(spark, os.path.join(scratch, "tables")),
                      os.path.join(scratch, "checkpoints", name))


@pytest.fixture()
def resub_feed(spark, sf001, scratch_dir):
    resub = tables.report_resubmissions(spark, sf001)
    folder = _split(resub, os.path.join(scratch_dir, "feed"), 5)
    return parquet_feed(spark, folder, resub.schema, max_files_per_trigger=1), resub


def test_reports_by_state_over_batches_and_restart(spark, sf001, scratch_dir):
    raw = common.raw_reports(spark, sf001)
    lookup = common.lookup(spark, sf001)
    folder = os.path.join(scratch_dir, "reports")
    first, second = raw.randomSplit([0.5, 0.5], seed=7)
    _split(first, folder, 3)
    home = _home(spark, scratch_dir, "rbs")
    partial = J.reports_by_state_stream(parquet_feed(spark, folder, raw.schema, max_files_per_trigger=1),
                                        lookup, home)
    assert sum(r["count"] for r in partial.collect()) == first.count()
    second.repartition(2).write.mode("append").parquet(folder)
    out = J.reports_by_state_stream(parquet_feed(spark, folder, raw.schema, max_files_per_trigger=1),
                                    lookup, home)
    assert_same_rows(spark_rows(out), spark_rows(Q.reports_by_state(raw, lookup)), "counts")


def test_dedupe_replays(spark, resub_feed, scratch_dir):
    feed, resub = resub_feed
    out = J.dedupe_replays_stream(feed, _home(spark, scratch_dir, "dd"))
    assert_same_rows(spark_rows(out), spark_rows(resub.dropDuplicates(["submission_id"])), "dedupe")


def test_latest_report_per_key(spark, resub_feed, scratch_dir):
    feed, resub = resub_feed
    out = J.latest_report_stream(feed, _home(spark, scratch_dir, "lk"))
    expected = RS.winning_reports(resub, S.REPORT_KEY + J.LATEST_COLUMNS)
    assert_same_rows(spark_rows(out), spark_rows(expected.select(out.columns)), "latest")


def test_upsert_raw_table(spark, sf001, resub_feed, scratch_dir):
    feed, resub = resub_feed
    raw = common.raw_reports(spark, sf001)
    out = J.upsert_raw_table_stream(raw, feed, _home(spark, scratch_dir, "up"))
    assert_same_rows(spark_rows(out), spark_rows(RS.upsert_resubmissions(raw, resub)), "upsert")


ON_TIME_SQL = """
WITH d AS (SELECT DISTINCT * FROM report_resubmissions),
t AS (SELECT *, CAST(try_strptime(collection_week, '%Y/%m/%d') AS DATE) AS week FROM d
      WHERE regexp_full_match(collection_week, '[0-9]{4}/[0-9]{2}/[0-9]{2}')),
o AS (SELECT * FROM t WHERE week IS NOT NULL
        AND epoch(received_at) <= epoch(week) + 21 * 86400),
w AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY hospital_pk, collection_week
                     ORDER BY received_at DESC, submission_id DESC) AS rn FROM o) WHERE rn = 1)
SELECT state, week, sum(CASE WHEN adult_covid_patients_7_day_avg <> -999999
                             THEN adult_covid_patients_7_day_avg END) AS adult_covid,
       count(*) AS reports
FROM w WHERE state IN (SELECT state_abbreviation FROM state_lookup)
GROUP BY 1, 2
"""


def test_on_time_totals_in_any_order(spark, sf001, resub_feed, scratch_dir):
    feed, resub = resub_feed
    out = J.on_time_covid_by_state_week(feed, common.lookup(spark, sf001),
                                        _home(spark, scratch_dir, "ot"))
    assert_same_rows(spark_rows(out), sql_rows(sf001, ON_TIME_SQL), "on time")


def test_on_time_totals_keep_old_weeks_after_a_far_future_week(spark, sf001, scratch_dir):
    import datetime
    import time

    # Made up for the test: a delivery for a week in 2030 lands before a backfill of 2021.
    one = tables.report_resubmissions(spark, sf001).limit(1)
    folder = os.path.join(scratch_dir, "future_first")
    for number, year in enumerate((2030, 2021, 2020)):
        (one.withColumns({"submission_id": F.lit(number).cast("long"), "state": F.lit("AL"),
                          "collection_week": F.lit(f"{year}/01/01"),
                          "received_at": F.lit(f"{year}-01-05 00:00:00").cast("timestamp")})
         .select(one.columns).coalesce(1).write.mode("append").parquet(folder))
        time.sleep(0.05)
    out = J.on_time_covid_by_state_week(
        parquet_feed(spark, folder, one.schema, max_files_per_trigger=1),
        common.lookup(spark, sf001), _home(spark, scratch_dir, "ff"))
    assert {r["week"]: r["reports"] for r in out.collect()} == {
        datetime.date(year, 1, 1): 1 for year in (2020, 2021, 2030)}


def test_on_time_totals_and_late_deliveries_in_arrival_order(spark, sf001, scratch_dir):
    import time

    resub = tables.report_resubmissions(spark, sf001)
    folder = os.path.join(scratch_dir, "ordered")
    # Files land in arrival order: the file source takes older files first.
    sliced = resub.withColumn("__s", F.ntile(6).over(Window.orderBy("received_at", "submission_id")))
    for i in range(1, 7):
        sliced.where(F.col("__s") == i).drop("__s").coalesce(1).write.mode("append").parquet(folder)
        time.sleep(0.05)
    home = _home(spark, scratch_dir, "otb")
    out = J.on_time_covid_by_state_week(parquet_feed(spark, folder, resub.schema,
                                                     max_files_per_trigger=1),
                                        common.lookup(spark, sf001), home)
    assert_same_rows(spark_rows(out), sql_rows(sf001, ON_TIME_SQL), "on time, ordered")
    late = sql_rows(sf001, """
        SELECT count(DISTINCT submission_id) FROM report_resubmissions
        WHERE NOT coalesce(epoch(received_at) <= epoch(CAST(try_strptime(collection_week, '%Y/%m/%d') AS DATE))
                           + 21 * 86400 AND regexp_full_match(collection_week, '[0-9]{4}/[0-9]{2}/[0-9]{2}'), false)""")
    assert J.late_delivery_count(home) == late[0][0]


def test_hourly_arrivals(spark, sf001, resub_feed, scratch_dir):
    feed, _ = resub_feed
    out = J.hourly_arrivals_stream(feed, _home(spark, scratch_dir, "ha"))
    expected = sql_rows(sf001, """
        SELECT time_bucket(INTERVAL 1 HOUR, received_at) AS s,
               time_bucket(INTERVAL 1 HOUR, received_at) + INTERVAL 1 HOUR,
               count(DISTINCT submission_id), count(DISTINCT hospital_pk)
        FROM report_resubmissions GROUP BY 1""")
    assert_same_rows(spark_rows(out), expected, "hourly")


def test_resubmissions_by_state_day(spark, sf001, resub_feed, scratch_dir):
    feed, _ = resub_feed
    out = J.resubmissions_by_state_day_stream(feed, _home(spark, scratch_dir, "sd"))
    expected = sql_rows(sf001, """
        WITH d AS (SELECT DISTINCT submission_id, state, received_at, collection_week
                   FROM report_resubmissions)
        SELECT state, CAST(received_at AS DATE) AS day, count(*),
               count(*) FILTER (WHERE regexp_full_match(collection_week, '[0-9]{4}/[0-9]{2}/[0-9]{2}')
                 AND date_diff('day', CAST(try_strptime(collection_week, '%Y/%m/%d') AS DATE),
                               CAST(received_at AS DATE)) > 30)
        FROM d GROUP BY 1, 2""")
    assert_same_rows(spark_rows(out), expected, "by state day")


def test_a_batch_of_day_counts_is_computed_once(spark, sf0001, scratch_dir, monkeypatch):
    import glob

    from caretally.sources.store import PartitionedTable

    # Made up for the test: some deliveries have no state or no arrival time.
    resub = tables.report_resubmissions(spark, sf0001).withColumns({
        "state": F.expr("if(submission_id % 7 = 0, NULL, state)"),
        "received_at": F.expr("if(submission_id % 11 = 0, NULL, received_at)")})
    folder = _split(resub, os.path.join(scratch_dir, "feed"), 2)
    commit, plans = PartitionedTable.commit, []

    def planned(table, rows, **kwargs):
        plans.append(rows._jdf.queryExecution().withCachedData().toString())
        return commit(table, rows, **kwargs)

    monkeypatch.setattr(PartitionedTable, "commit", planned)
    out = J.resubmissions_by_state_day_stream(
        parquet_feed(spark, folder, resub.schema, max_files_per_trigger=1),
        _home(spark, scratch_dir, "once"))
    # The first batch meets an empty table; later ones read stored files and the kept batch only.
    assert len(plans) == 2 and "InMemoryRelation" in plans[1] and "LogicalRDD" not in plans[1]
    months = glob.glob(f"{scratch_dir}/tables/by_state_day/v*/__part=*")
    assert months and all(len(glob.glob(f"{m}/*.parquet")) <= 2 for m in months)
    expected = resub.groupBy("state", F.to_date("received_at").alias("day")).agg(
        F.countDistinct("submission_id"))
    assert_same_rows(spark_rows(out.drop("late")), spark_rows(expected), "counts")


def test_landed_files_are_ingested_once(spark, odd, scratch_dir):
    from caretally.plans.flows import ingest_extract_to_lake

    lines = tables.extract_csv_lines(spark, odd)
    landing = os.path.join(scratch_dir, "landing")
    # Land each extract as a text file, in line order (test input built from the lines table).
    (lines.repartition("file_name").sortWithinPartitions("file_name", "line_no")
     .select("file_name", "line").write.partitionBy("file_name").text(landing))
    home = _home(spark, scratch_dir, "landed")
    out = J.ingest_landed_files(spark, landing, home, max_files_per_trigger=2)
    again = J.ingest_landed_files(spark, landing, home)
    expected = ingest_extract_to_lake(spark, lines, TableStore(spark, os.path.join(scratch_dir, "lake")))
    assert_same_rows(spark_rows(out), spark_rows(expected), "landed")
    assert again.count() == out.count()


def test_upsert_raw_table_with_week_and_bucket_layout(spark, sf0001, scratch_dir):
    raw = common.raw_reports(spark, sf0001)
    resub = tables.report_resubmissions(spark, sf0001)
    folder = _split(resub, os.path.join(scratch_dir, "feed_small"), 3)
    feed = parquet_feed(spark, folder, resub.schema, max_files_per_trigger=1)
    out = J.upsert_raw_table_stream(raw, feed, _home(spark, scratch_dir, "upb"),
                                    partition_sql=J.WEEK_AND_BUCKET)
    assert_same_rows(spark_rows(out), spark_rows(RS.upsert_resubmissions(raw, resub)), "bucketed")


def test_partition_commit_can_empty_a_partition(spark, scratch_dir):
    from pyspark.sql import types as T

    from caretally.sources.store import PartitionedTable

    schema = T.StructType([T.StructField("m", T.StringType()), T.StructField("v", T.LongType())])
    table = PartitionedTable(TableStore(spark, scratch_dir), "t", "m")
    table.commit(spark.createDataFrame([("a", 1), ("b", 2)], schema))
    table.commit(spark.createDataFrame([("b", 3)], schema), parts=["a", "b"])
    assert sorted(tuple(r) for r in table.read(schema).collect()) == [("b", 3)]


@pytest.mark.parametrize("months, beside", [(5, True), (130, False)])
def test_a_commit_sorts_rows_of_many_partitions_only(spark, scratch_dir, monkeypatch, months,
                                                     beside):
    from pyspark.sql import DataFrameWriter

    from caretally.sources.store import OPEN_FILES, PartitionedTable

    before, write, seen = spark.conf.get(OPEN_FILES), DataFrameWriter.parquet, []

    def parquet(writer, *args, **kwargs):
        seen.append(int(spark.conf.get(OPEN_FILES)))
        write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet)
    # Made-up rows; one partition holds the rows without a month.
    rows = spark.range(1000).selectExpr(f"nullif(id % {months}, 3) AS m", "id AS v")
    table = PartitionedTable(TableStore(spark, scratch_dir), "t", "m")
    table.commit(rows)
    assert (seen[0] > months) == beside and spark.conf.get(OPEN_FILES) == before
    assert_same_rows(spark_rows(table.read(rows.schema)), spark_rows(rows), "partitions")
    assert table.row_count() == 1000 and len(table.current()) == months


def test_one_landed_file_is_read_in_blocks(spark, sf0001, scratch_dir):
    from caretally.plans.flows import ingest_extract_to_lake

    lines = tables.extract_csv_lines(spark, sf0001)
    name = lines.groupBy("file_name").count().orderBy(F.desc("count"), "file_name").first()[0]
    lines = lines.where(F.col("file_name") == name)
    # The file's name, made up for the test, has signs that readers take for patterns.
    landing = os.path.join(scratch_dir, "landing")
    os.makedirs(landing)
    with open(os.path.join(landing, "week [1] {a}+b *.csv"), "w", encoding="utf-8") as file:
        file.writelines(r["line"] + "\n" for r in lines.orderBy("line_no").collect())
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "5000")
    try:
        out = spark_rows(J.ingest_landed_files(spark, landing, _home(spark, scratch_dir, "blocks")))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    expected = ingest_extract_to_lake(spark, lines, TableStore(spark, os.path.join(scratch_dir, "lake")))
    assert_same_rows(out, spark_rows(expected), "blocks")


def test_an_older_delivery_never_replaces_a_merged_one(spark, sf0001, scratch_dir):
    import time

    raw = common.raw_reports(spark, sf0001)
    resub = tables.report_resubmissions(spark, sf0001)
    folder = os.path.join(scratch_dir, "newest_first")
    latest = resub.withColumn("newest", F.max("received_at").over(
        Window.partitionBy(*S.REPORT_KEY)) == F.col("received_at"))
    for newest in (True, False):
        latest.where(F.col("newest") == newest).drop("newest").coalesce(1).write.mode(
            "append").parquet(folder)
        time.sleep(0.05)
    out = J.upsert_raw_table_stream(raw, parquet_feed(spark, folder, resub.schema,
                                                      max_files_per_trigger=1),
                                    _home(spark, scratch_dir, "older"))
    assert_same_rows(spark_rows(out), spark_rows(RS.upsert_resubmissions(raw, resub)), "older")


def test_a_batch_moves_only_stored_rows_that_it_may_replace(spark):
    """Made-up rows; a NULL key replaces a NULL key."""
    class Table:
        def parts_of(self, rows):
            return []

        def read(self, schema, parts):
            return spark.range(50).selectExpr("nullif(id, 7) AS k", "0L AS v")

        def commit(self, rows, tag):
            self.plan = rows._jdf.queryExecution().optimizedPlan().toString()
            self.rows = sorted(rows.collect(), key=str)

    table, new = Table(), spark.createDataFrame([(None, 1), (3, 1)], "k long, v long")
    J._replace_keys(table, new.schema, new, ["k"], "tag")
    assert "getbit" in table.plan.split("LeftAnti")[1].split("Range")[0]
    assert len(table.rows) == 50 and sorted(str(r["k"]) for r in table.rows if r["v"]) == [
        "3", "None"]
