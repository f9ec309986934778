"""Eight made-up reports with hand-derived results for cleaning and the nine summaries."""

import datetime as dt

import pytest

from caretally import schema as S
from caretally.operators import cleaning as C
from caretally.plans import summaries as Q

from support import assert_same_rows, spark_rows

X = S.SENTINEL
# Metric roles of the fixture, in order: M1..M12, then a half-NULL and a sparse metric.
ROLES = [S.TOTAL_BEDS, S.INPATIENT_BEDS_USED, S.TOTAL_ICU_BEDS, S.ICU_BEDS_USED,
         S.ADULT_COVID_AVG, S.ADULT_COVID_SUM, S.FLU_PATIENTS, S.ADULT_COVID_ADMITS,
         S.STAFF_VACC_DOSES, S.CHILD_ADMITS_0_4, S.CHILD_ADMITS_5_11, S.CHILD_ADMITS_12_17,
         "icu_flu_patients_7_day_sum", "child_covid_patients_7_day_avg"]
N = None
# Made-up reports: pk, week, state, name, subtype, flag, then the 14 metric roles.
ROWS = [
    ("010001", "2020/12/25", "CA", "Alder", "General", "true", 100, 80, 10, 8, 5, 35, 2, 3, N, N, N, N, 1, 1),
    ("010001", "2021/01/01", "CA", "Alder", "General", "true", 100, 90, 10, X, 7, 49, 0, 4, 10, 1, 2, 3, 2, 2),
    ("010002", "2021/01/08", "CA", "Alder", "General", "true", 50, X, 6, 4, X, X, 4, X, 20, 0, X, 1, -3, 3),
    ("ab12", "2021/01/08", "CA", "Birch", "General", "false", 20, 10, N, N, 1, 7, 1, 0, 5, 2, 0, N, 4, N),
    ("450001", "2021/02/05", "TX", N, "Rural", N, X, 12, N, N, N, N, 3, 2, 7, 4, 1, N, N, N),
    ("090001", "2021/10/01", "DC", "Cedar", "General", "true", 200, 150, 30, 20, 9, 63, 5, N, 40, 1, 1, 1, N, N),
    ("400001", "2021/10/01", "PR", "Dune", "Specialty", "true", 60, 30, 8, 2, 3, 0, 6, 1, X, 0, 3, 2, N, N),
    ("450002", "2022/01/07", "TX", "Elm", "General", "false", 40, 25.5, 4, 1, 2.5, 14, X, 6, 9, 3, 4, 5, N, N),
]


@pytest.fixture(scope="module")
def raw(spark):
    out = []
    for pk, week, state, name, subtype, flag, *metrics in ROWS:
        r = {c: None for c in S.REPORT_COLUMNS}
        r.update({S.HOSPITAL_PK: pk, S.COLLECTION_WEEK: week, S.STATE: state, S.HOSPITAL_NAME: name,
                  S.HOSPITAL_SUBTYPE: subtype, S.IS_METRO_MICRO: flag, S.ZIP: "00501",
                  S.FIPS_CODE: 1001.0, S.CCN: "a", S.ADDRESS: "b", S.CITY: "c"})
        for role, v in zip(ROLES, metrics):
            r[role] = None if v is None else float(v)
        out.append(tuple(r[c] for c in S.REPORT_COLUMNS))
    return spark.createDataFrame(out, S.RAW_REPORT_SCHEMA)


@pytest.fixture(scope="module")
def lookup(spark):
    return spark.createDataFrame([("CA", "California"), ("TX", "Texas")],
                                 "state_abbreviation string, full_name string")


@pytest.fixture(scope="module")
def cleaned(raw):
    return C.clean_reports(raw, median=C.EXACT)


def test_cleaning(raw, cleaned):
    table, stats = cleaned
    assert table.count() == 8
    assert "child_covid_patients_7_day_avg" in stats.dropped
    assert "icu_flu_patients_7_day_sum" not in stats.dropped
    assert sorted(r[0] for r in table.select("icu_flu_patients_7_day_sum").collect()
                  if r[0] is not None) == [-3.0, 1.0, 2.0, 4.0]
    pks = [r[0] for r in table.select(S.HOSPITAL_PK).collect()]
    assert pks[0] == 10001 and pks[3] is None
    want = {S.TOTAL_BEDS: 50, S.INPATIENT_BEDS_USED: 25.5, S.ICU_BEDS_USED: 2,
            S.ADULT_COVID_AVG: 3, S.ADULT_COVID_SUM: 14, S.FLU_PATIENTS: 2,
            S.ADULT_COVID_ADMITS: 2, S.STAFF_VACC_DOSES: 9, S.CHILD_ADMITS_5_11: 1}
    assert {k: stats.medians[k] for k in want} == want
    _, excluded = C.clean_reports(raw, median=C.EXACT, exclude_sentinel=True)
    want_excluded = {S.TOTAL_BEDS: 60, S.INPATIENT_BEDS_USED: 30, S.ICU_BEDS_USED: 4,
                     S.ADULT_COVID_AVG: 3, S.ADULT_COVID_SUM: 14, S.FLU_PATIENTS: 3,
                     S.ADULT_COVID_ADMITS: 2, S.STAFF_VACC_DOSES: 9, S.CHILD_ADMITS_5_11: 1}
    assert {k: excluded.medians[k] for k in want_excluded} == want_excluded


def test_cleaned_summaries(cleaned, lookup):
    table, _ = cleaned
    assert_same_rows(spark_rows(Q.monthly_covid_trend(table, lookup).drop("full_name", "state_abbreviation")),
                     [(2020, 12, "CA", 5), (2021, 1, "CA", 11), (2022, 1, "TX", 2.5)], "trend")
    assert_same_rows(spark_rows(Q.bed_utilization(table, lookup).drop("full_name", "state_abbreviation")),
                     [(2020, "CA", 100, 80, 10, 8), (2021, "CA", 170, 125.5, 16, 6),
                      (2021, "TX", 50, 12, None, None), (2022, "TX", 40, 25.5, 4, 1)], "beds")
    assert_same_rows(spark_rows(Q.metro_split(table, lookup).drop("full_name", "state_abbreviation")),
                     [("CA", True, 15), ("CA", False, 1), ("TX", None, None), ("TX", False, 2.5)],
                     "metro")
    assert_same_rows(spark_rows(Q.pediatric_admissions(table)),
                     [("2021-01", 3, 3, 4), ("2021-10", 1, 4, 3), ("2022-01", 3, 4, 5)], "pediatric")
    assert_same_rows(spark_rows(Q.influenza_vs_covid(table)),
                     [(2020, 12, "CA", 2, 35), (2021, 1, "CA", 5, 21), (2021, 10, "DC", 5, 63),
                      (2022, 1, "TX", 2, 14)], "influenza")


def test_raw_summaries(raw, lookup):
    assert_same_rows(spark_rows(Q.hospital_subtypes(raw)),
                     [("2020", "CA", "General", 1), ("2021", "CA", "General", 2),
                      ("2021", "TX", "Rural", 0), ("2021", "DC", "General", 1),
                      ("2021", "PR", "Specialty", 1), ("2022", "TX", "General", 1)], "subtypes")
    assert_same_rows(spark_rows(Q.vaccination_timeline(raw)),
                     [(2021, 1, 10), (2021, 1, 15), (2021, 2, 22), (2022, 1, 9)], "vaccination")
    assert_same_rows(spark_rows(Q.reports_by_state(raw, lookup)),
                     [("2020", "California", 1), ("2021", "California", 3), ("2021", "Texas", 1),
                      ("2021", None, 1), ("2021", None, 1), ("2022", "Texas", 1)], "by state")
    assert_same_rows(spark_rows(Q.reports_by_hospital(raw, lookup)),
                     [("2020", "California", "Alder", 1), ("2021", "California", "Alder", 2),
                      ("2021", "California", "Birch", 1), ("2021", "Texas", None, 1),
                      ("2021", None, "Cedar", 1), ("2021", None, "Dune", 1),
                      ("2022", "Texas", "Elm", 1)], "by hospital")


def test_week_dates_are_parsed(cleaned):
    table, _ = cleaned
    assert table.select(S.COLLECTION_WEEK).first()[0] == dt.date(2020, 12, 25)
