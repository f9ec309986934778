"""Reporting-behaviour jobs against reference SQL; the HyperLogLog estimate by its error bound."""

import pytest

from caretally.operators.graph import connected_components
from caretally.plans import reporting as R

from support import assert_same_rows, spark_rows, sql_rows

CASES = [
    (R.run_reporting_coverage_by_week, R.REPORTING_COVERAGE_BY_WEEK_SQL),
    (R.run_missing_weekly_reports, R.MISSING_WEEKLY_REPORTS_SQL),
    (R.run_reporting_streaks, R.REPORTING_STREAKS_SQL),
    (R.run_hospital_identity_groups, R.HOSPITAL_IDENTITY_GROUPS_SQL),
    (R.run_anomalous_reports, R.ANOMALOUS_REPORTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_reporting_matches_reference_sql(spark, request, folder, job, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(spark_rows(job(spark, data_dir)), sql_rows(data_dir, sql), job.__name__)


def test_approx_distinct_hospitals_within_error_bound(spark, sf001):
    got = {(r[0], r[1]): r[2] for r in spark_rows(R.run_approx_distinct_hospitals_by_state_week(spark, sf001))}
    exact = {(r[0], r[1]): r[2] for r in sql_rows(sf001, """
        SELECT state, CAST(try_strptime(collection_week, '%Y/%m/%d') AS DATE) AS week,
               count(DISTINCT hospital_pk)
        FROM hospital_reports
        WHERE hospital_pk IS NOT NULL AND regexp_full_match(collection_week, '[0-9]{4}/[0-9]{2}/[0-9]{2}')
          AND try_strptime(collection_week, '%Y/%m/%d') IS NOT NULL
          AND state IN (SELECT state_abbreviation FROM state_lookup)
        GROUP BY 1, 2""")}
    assert set(got) == set(exact)
    errors = [abs(got[k] - exact[k]) / exact[k] for k in exact]
    assert max(errors) <= 0.15
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


def test_components_of_a_long_chain_and_a_hot_attribute(spark):
    # Made-up ids: a chain a0-a1-...-a39 and a star of 500 ids sharing one value.
    chain = [(f"a{i:02d}", f"a{i + 1:02d}") for i in range(39)]
    star = [(f"s{i:03d}", "s000") for i in range(1, 500)]
    links = spark.createDataFrame(chain + star, "src string, dst string")
    nodes = spark.createDataFrame([(f"a{i:02d}",) for i in range(40)]
                                  + [(f"s{i:03d}",) for i in range(500)] + [("z",)], "node string")
    labels = dict(spark_rows(connected_components(nodes, [links])))
    assert {labels[f"a{i:02d}"] for i in range(40)} == {"a00"}
    assert {labels[f"s{i:03d}"] for i in range(500)} == {"s000"}
    assert labels["z"] == "z"
