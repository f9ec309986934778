"""Resubmission merge and its measures against reference SQL, plus merge laws."""

import pytest

from caretally.operators import versions
from caretally.plans import common
from caretally.plans import resubmissions as RS
from caretally.sources import tables

from support import assert_same_rows, spark_rows, sql_rows

CASES = [
    (RS.run_upsert_resubmissions, RS.UPSERT_RESUBMISSIONS_SQL),
    (RS.run_latest_resubmission_per_key, RS.LATEST_RESUBMISSION_PER_KEY_SQL),
    (RS.run_late_resubmissions, RS.LATE_RESUBMISSIONS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_resubmission_job_matches_reference_sql(spark, request, folder, job, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(spark_rows(job(spark, data_dir)), sql_rows(data_dir, sql), job.__name__)


def test_upsert_is_idempotent_and_order_free(spark, sf001):
    raw = common.raw_reports(spark, sf001)
    resub = tables.report_resubmissions(spark, sf001)
    once = RS.upsert_resubmissions(raw, resub)
    twice = RS.upsert_resubmissions(once, resub)
    shuffled = RS.upsert_resubmissions(raw, resub.orderBy("hospital_pk").repartition(7))
    base = spark_rows(once)
    assert_same_rows(spark_rows(twice), base, "twice")
    assert_same_rows(spark_rows(shuffled), base, "shuffled")


def test_revised_trend_and_impact_match_reference(spark, odd):
    assert_same_rows(spark_rows(RS.run_revised_covid_trend(spark, odd)),
                     sql_rows(odd, RS.REVISED_COVID_TREND_SQL), "revised trend")
    assert_same_rows(spark_rows(RS.run_revision_impact_by_state(spark, odd)),
                     sql_rows(odd, RS.REVISION_IMPACT_BY_STATE_SQL), "impact")


def test_a_small_change_of_a_large_total_is_reported(spark):
    """Made-up reports: one total of 1e13 grows by 0.1, one only changes its rows' order."""
    columns = "hospital_pk string, collection_week string, state string, " \
              "adult_covid_patients_7_day_avg double"
    raw = spark.createDataFrame(
        [("a", "w", "CA", 1e13), ("b", "w", "CA", 0.1), ("c", "w", "NY", 0.1),
         ("d", "w", "NY", 0.2), ("e", "w", "NY", 0.3), ("f", "w", "TX", None)], columns)
    again = spark.createDataFrame(
        [("b", "w", "CA", 0.2, 1, "s1"), ("c", "w", "NY", 0.3, 1, "s2"),
         ("e", "w", "NY", 0.1, 1, "s3"), ("f", "w", "TX", 0.0, 1, "s4")],
        columns + ", received_at long, submission_id string")
    lookup = spark.createDataFrame([("California", "CA"), ("New York", "NY"), ("Texas", "TX")],
                                   "full_name string, state_abbreviation string")
    found = {r["state"]: (r["before"], r["after"])
             for r in RS.revision_impact_by_state(raw, again, lookup).collect()}
    assert found == {"CA": (1e13 + 0.1, 1e13 + 0.2), "TX": (None, 0.0)}


@pytest.mark.parametrize("marks", [versions.KEY_MARKS, 4])
def test_a_merge_moves_only_rows_that_it_may_replace(spark, monkeypatch, marks):
    """Made-up rows; with 16 marks for all keys, most rows have the mark of another's key."""
    monkeypatch.setattr(versions, "KEY_MARKS", marks)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        base = spark.range(400).selectExpr("nullif(id % 100, 7) AS k", "string(id) AS w", "0 AS v")
        new = spark.createDataFrame([(3, "103", 1), (99, "99", 1), (500, "x", 1)],
                                    "k long, w string, v int")
        merged = versions.upsert(base, new, ["k", "w"])
        plan = merged._jdf.queryExecution().optimizedPlan().toString()
        rows = merged.collect()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "getbit" in plan.split("LeftAnti")[1].split("Range")[0]
    assert len(rows) == 401 and sum(r["k"] is None for r in rows) == 4
    assert {r["w"] for r in rows if r["v"]} == {"103", "99", "x"}
    assert [r["v"] for r in rows if r["w"] in ("103", "99")] == [1, 1]
