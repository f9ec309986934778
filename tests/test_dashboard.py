"""The dashboard's SQL finds stored summaries by name and shows their current version."""

from pyspark.sql import functions as F

from caretally import schema as S
from caretally.plans import common, dashboard, flows
from caretally.sources.store import TableStore

from support import assert_same_rows, spark_rows, sql_rows


def test_dashboard_equals_reference_sql(spark, sf001):
    got = dashboard.run_dashboard_by_state_year(spark, sf001)
    assert [f.dataType.simpleString() for f in got.schema] == [
        "int", "string", "string", "double", "double", "double", "double", "bigint"]
    assert_same_rows(spark_rows(got), sql_rows(sf001, dashboard.DASHBOARD_BY_STATE_YEAR_SQL))


def test_names_show_the_current_version(spark, sf0001, scratch_dir):
    store = TableStore(spark, scratch_dir, "dashboard_case")
    raw, lookup = common.raw_reports(spark, sf0001), common.lookup(spark, sf0001)
    flows.refresh(spark, raw, lookup, store, summaries=dashboard.SOURCES)
    before = dashboard.dashboard_by_state_year(spark, "dashboard_case")
    reports = before.agg(F.sum("reports")).first()[0]
    known = spark.sql("SELECT count(*) FROM dashboard_case.clean_reports").first()[0]
    flows.refresh(spark, raw.unionByName(raw), lookup, store, summaries=dashboard.SOURCES)
    after = dashboard.dashboard_by_state_year(spark, "dashboard_case")
    assert after.agg(F.sum("reports")).first()[0] == 2 * reports
    assert spark.sql("SELECT count(*) FROM dashboard_case.clean_reports").first()[0] == 2 * known
    # Another catalog learns the names from the store.
    spark.sql("DROP VIEW dashboard_case.bed_utilization")
    store.name_tables(["bed_utilization"])
    assert after.count() == dashboard.dashboard_by_state_year(spark, "dashboard_case").count()


def test_an_appended_table_is_named_as_a_whole(spark, scratch_dir):
    table = TableStore(spark, scratch_dir, "append_case").table("t")
    one = spark.createDataFrame([(1, "a")], f"n int, {S.STATE} string")
    table.append(one)
    table.append(one)
    assert spark.sql("SELECT * FROM append_case.t").count() == 2
