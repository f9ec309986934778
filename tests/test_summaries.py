"""The nine summaries and the influenza preview against their reference SQL."""

import pytest

from caretally.plans import common
from caretally.plans import summaries as Q

from support import assert_same_rows, spark_rows, sql_rows

CASES = [
    (Q.run_monthly_covid_trend, Q.MONTHLY_COVID_TREND_SQL),
    (Q.run_hospital_subtypes, Q.HOSPITAL_SUBTYPES_SQL),
    (Q.run_bed_utilization, Q.BED_UTILIZATION_SQL),
    (Q.run_metro_split, Q.METRO_SPLIT_SQL),
    (Q.run_vaccination_timeline, Q.VACCINATION_TIMELINE_SQL),
    (Q.run_pediatric_admissions, Q.PEDIATRIC_ADMISSIONS_SQL),
    (Q.run_influenza_vs_covid, Q.INFLUENZA_VS_COVID_SQL),
    (Q.run_reports_by_state, Q.REPORTS_BY_STATE_SQL),
    (Q.run_reports_by_hospital, Q.REPORTS_BY_HOSPITAL_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_summary_matches_reference_sql(spark, request, folder, job, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(spark_rows(job(spark, data_dir)), sql_rows(data_dir, sql), job.__name__)


def test_influenza_vs_covid_keeps_sort_order(spark, sf001):
    rows = spark_rows(Q.run_influenza_vs_covid(spark, sf001))
    keys = [tuple((v is not None, v) for v in r[:3]) for r in rows]
    assert keys == sorted(keys)


def test_influenza_preview_is_a_sub_multiset_of_qualifying_values(spark, sf001):
    from collections import Counter

    got = Counter(r[0] for r in spark_rows(Q.run_influenza_value_preview(spark, sf001)))
    qualifying = Counter(r[0] for r in sql_rows(sf001, Q.CLEANED_REPORTS_EXACT_CTE + """
        SELECT flu_patients_7_day_sum FROM cleaned
        WHERE flu_patients_7_day_sum <> 0 AND adult_covid_patients_7_day_sum <> 0"""))
    assert sum(got.values()) == min(Q.PREVIEW_ROWS, sum(qualifying.values()))
    assert all(qualifying[v] >= n for v, n in got.items())


def test_report_counts_total_the_raw_row_count(spark, sf001):
    total = common.raw_reports(spark, sf001).count()
    for job in (Q.run_reports_by_state, Q.run_reports_by_hospital):
        assert sum(r["count"] for r in job(spark, sf001).collect()) == total


def test_running_total_matches_plain_window_under_any_partitioning(spark, sf001):
    from caretally.operators.running import running_total_window

    raw = common.raw_reports(spark, sf001)
    rows = (raw.where("adult_covid_admits_7_day_sum <> -999999 AND staff_vacc_doses_all_7_day <> -999999")
            .selectExpr("CASE WHEN collection_week RLIKE '^[0-9]{4}/[0-9]{2}/[0-9]{2}$' "
                        "THEN try_to_date(collection_week, 'yyyy/MM/dd') END AS date",
                        "hospital_pk", "staff_vacc_doses_all_7_day")
            .selectExpr("*", "year(date) AS year", "month(date) AS month"))
    plain = running_total_window(rows, ["year"], Q.VACCINATION_ORDER,
                                 "staff_vacc_doses_all_7_day", "c")
    expected = spark_rows(plain.select("year", "month", "c"))
    for slices in (1, 3, 16):
        got = spark_rows(Q.vaccination_timeline(raw.repartition(slices), slices=slices))
        assert_same_rows(got, expected, f"slices={slices}")
    # The last value of each year equals that year's filtered sum.
    last = {}
    for y, _, v in expected:
        last[y] = max(last.get(y, float("-inf")), v)
    sums = dict(sql_rows(sf001, """
        SELECT CASE WHEN regexp_full_match(collection_week, '[0-9]{4}/[0-9]{2}/[0-9]{2}')
                    THEN year(CAST(try_strptime(collection_week, '%Y/%m/%d') AS DATE)) END,
               sum(staff_vacc_doses_all_7_day)
        FROM hospital_reports
        WHERE adult_covid_admits_7_day_sum <> -999999 AND staff_vacc_doses_all_7_day <> -999999
        GROUP BY 1"""))
    for y, s in sums.items():
        assert abs(last[y] - s) < 1e-6


def test_summary_fails_naming_a_dropped_column(spark):
    from pyspark.sql import functions as F

    from caretally.operators.cleaning import MissingColumnError, clean_reports

    rows = [("1", "2021/01/01", "AA", None)] * 3 + [("2", "2021/01/08", "AA", 1.0)]
    df = spark.createDataFrame(rows, "hospital_pk string, collection_week string, state string, m double")
    for i in range(8):
        df = df.withColumn(f"d{i}", F.lit("x"))
    cols = ["hospital_pk", "collection_week", "state"] + [f"d{i}" for i in range(8)] + ["m"]
    df = df.select(*cols)
    with pytest.raises(MissingColumnError, match="'m'"):
        clean_reports(df, columns=["collection_week", "m"])
    cleaned, _ = clean_reports(df, columns=["collection_week", "m"], keep=("m",))
    assert cleaned.count() == 4


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_null_profile_matches_reference_sql(spark, request, folder):
    from caretally.plans import cleaning as CL

    data_dir = request.getfixturevalue(folder)
    assert_same_rows(spark_rows(CL.run_null_profile(spark, data_dir)),
                     sql_rows(data_dir, CL.NULL_PROFILE_SQL), "null_profile")


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_profiles_and_medians_match_reference_sql(spark, request, folder):
    from caretally.plans import cleaning as CL

    data_dir = request.getfixturevalue(folder)
    assert_same_rows(spark_rows(CL.run_sentinel_profile(spark, data_dir)),
                     sql_rows(data_dir, CL.SENTINEL_PROFILE_SQL), "sentinel_profile")
    assert_same_rows(spark_rows(CL.run_exact_metric_medians(spark, data_dir)),
                     sql_rows(data_dir, CL.EXACT_METRIC_MEDIANS_SQL), "exact medians")
