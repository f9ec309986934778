"""Capacity and COVID trend jobs against reference SQL; sketches by rank error."""

import math

import pytest

from caretally.plans import capacity as CAP
from caretally.plans import covid_trends as T

from support import assert_same_rows, spark_rows, sql_rows

CASES = [
    (CAP.run_weekly_bed_occupancy_by_state, CAP.WEEKLY_BED_OCCUPANCY_BY_STATE_SQL),
    (CAP.run_icu_occupancy_by_state_month, CAP.ICU_OCCUPANCY_BY_STATE_MONTH_SQL),
    (CAP.run_state_icu_rank_by_month, CAP.STATE_ICU_RANK_BY_MONTH_SQL),
    (CAP.run_icu_strain_weeks, CAP.ICU_STRAIN_WEEKS_SQL),
    (CAP.run_subtype_capacity_by_state, CAP.SUBTYPE_CAPACITY_BY_STATE_SQL),
    (CAP.run_current_capacity_by_hospital, CAP.CURRENT_CAPACITY_BY_HOSPITAL_SQL),
    (T.run_national_weekly_covid_inpatients, T.NATIONAL_WEEKLY_COVID_INPATIENTS_SQL),
    (T.run_covid_week_over_week_change, T.COVID_WEEK_OVER_WEEK_CHANGE_SQL),
    (T.run_rolling_four_week_covid_by_state, T.ROLLING_FOUR_WEEK_COVID_BY_STATE_SQL),
    (T.run_peak_covid_week_by_state, T.PEAK_COVID_WEEK_BY_STATE_SQL),
    (T.run_exponential_smoothing_by_state, T.EXPONENTIAL_SMOOTHING_BY_STATE_SQL),
    (T.run_top_hospitals_by_covid_load, T.TOP_HOSPITALS_BY_COVID_LOAD_SQL),
    (T.run_influenza_covid_ratio_by_month, T.INFLUENZA_COVID_RATIO_BY_MONTH_SQL),
    (T.run_pediatric_share_by_month, T.PEDIATRIC_SHARE_BY_MONTH_SQL),
    (T.run_metro_split_by_year, T.METRO_SPLIT_BY_YEAR_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_trend_matches_reference_sql(spark, request, folder, job, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(spark_rows(job(spark, data_dir)), sql_rows(data_dir, sql), job.__name__)


def test_occupancy_quantiles_within_rank_error(spark, sf001):
    got = {r["state"]: r for r in CAP.run_approx_occupancy_quantiles_by_state(spark, sf001).collect()}
    values = {}
    for state, occ in sql_rows(sf001, CAP.CLEANED_REPORTS_EXACT_CTE + """
            SELECT state, inpatient_beds_used_7_day_avg / total_beds_7_day_avg FROM cleaned
            WHERE state IN (SELECT state_abbreviation FROM state_lookup)
              AND inpatient_beds_used_7_day_avg <> -999999 AND total_beds_7_day_avg <> -999999
              AND total_beds_7_day_avg > 0"""):
        values.setdefault(state, []).append(occ)
    assert set(got) == set(values)
    for state, vals in values.items():
        vals.sort()
        n = len(vals)
        assert got[state]["n"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            target = math.ceil(q * n)
            lo = max(1, math.floor(target - 0.01 * n))
            hi = min(n, math.ceil(target + 0.01 * n))
            allowed = set(vals[lo - 1:hi])
            assert any(abs(got[state][col] - v) < 1e-12 for v in allowed), (state, col)


def test_forecast_covers_four_weeks_per_state(spark, sf001):
    rows = T.run_covid_inpatient_forecast(spark, sf001).collect()
    weekly = T._weekly(spark, sf001)
    states = {r[0] for r in weekly.select("state").distinct().collect()}
    assert {r["state"] for r in rows} == states
    assert sorted({r["horizon"] for r in rows}) == [1, 2, 3, 4]
    assert all(r["forecast"] >= 0 for r in rows)
    assert all((r["forecast_week"] - r["last_week"]).days == 7 * r["horizon"] for r in rows)


def test_forecast_follows_a_linear_trend(spark):
    import datetime as dt

    # Made-up series: a state whose weekly total rises by exactly 10 a week.
    start = dt.date(2021, 1, 1)
    rows = [("AA", start + dt.timedelta(days=7 * i), 100.0 + 10 * i) for i in range(30)]
    weekly = spark.createDataFrame(rows, "state string, collection_week date, weekly double")
    out = sorted(T.covid_inpatient_forecast(weekly).collect(), key=lambda r: r["horizon"])
    for r in out:
        assert abs(r["forecast"] - (390.0 + 10 * r["horizon"])) < 1e-6


def test_util_rates_and_vaccination_tables(spark, sf001):
    rates = CAP.run_util_rates_adult_pediatric(spark, sf001).collect()
    assert rates and all(r["adult_utilization"] is None or r["adult_utilization"] >= 0 for r in rates)
    vacc = T.run_yearly_monthly_vaccination(spark, sf001).orderBy("year", "month").collect()
    running = 0.0
    for r in vacc:
        running += r["vaccinated_doses"]
        assert abs(r["cumulative_doses"] - running) < 1e-6


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_declared_tables_match_reference_sql(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(spark_rows(T.run_yearly_monthly_vaccination(spark, data_dir)),
                     sql_rows(data_dir, T.YEARLY_MONTHLY_VACCINATION_SQL), "vaccination")
    assert_same_rows(spark_rows(CAP.run_util_rates_adult_pediatric(spark, data_dir)),
                     sql_rows(data_dir, CAP.UTIL_RATES_ADULT_PEDIATRIC_SQL), "util rates")
