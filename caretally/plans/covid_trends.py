"""Adult COVID inpatient trends and respiratory comparisons.

Most jobs start from the same weekly series: per (state, week), the sum of
adult confirmed COVID inpatient averages over reports that carry a value
(present and not suppressed), from the cleaned reports of real weeks and
known states.  The series has one row per state-week, so the windows that
follow (shifts, rolling means, smoothing, peaks) run over a few thousand
rows however large the report table is.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from caretally import schema as S
from caretally.functions import periods
from caretally.operators import states
from caretally.operators.filters import reported, reported_value
from caretally.operators.series import exponential_smoothing, value_days_before
from caretally.plans import common
from caretally.plans.cleaning import CLEANED_REPORTS_EXACT_CTE
from caretally.sources.store import checkpoint_root

SMOOTHING_ALPHA = 0.3
TOP_HOSPITALS = 10
FORECAST_WEEKS = 4
MAX_LAG_WEEKS = 8
MIN_LAG_PAIRS = 52


def weekly_covid(cleaned: DataFrame) -> DataFrame:
    """(state, collection_week, weekly) for state-weeks with a reported value."""
    return (cleaned.where(reported(S.ADULT_COVID_AVG))
            .groupBy(S.STATE, S.COLLECTION_WEEK)
            .agg(F.sum(S.ADULT_COVID_AVG).alias("weekly")))


def national_weekly_covid_inpatients(cleaned: DataFrame) -> DataFrame:
    """National weekly adult COVID inpatients, COVID beds used and reporting hospitals."""
    return (cleaned.groupBy(S.COLLECTION_WEEK)
            .agg(F.sum(reported_value(S.ADULT_COVID_AVG)).alias("adult_covid"),
                 F.sum(reported_value(S.INPATIENT_BEDS_COVID)).alias("covid_beds"),
                 F.count_distinct(S.HOSPITAL_PK).alias("hospitals")))


def covid_week_over_week_change(weekly: DataFrame) -> DataFrame:
    """Each state-week with the same state's value exactly 7 days earlier."""
    shifted = value_days_before(weekly, [S.STATE], S.COLLECTION_WEEK, "weekly", 7, "previous")
    change = F.col("weekly") - F.col("previous")
    return shifted.select(S.STATE, S.COLLECTION_WEEK, "weekly", "previous",
                          change.alias("change"),
                          F.when(F.col("previous") != 0, change / F.col("previous"))
                          .alias("pct_change"))


def rolling_four_week_covid_by_state(weekly: DataFrame) -> DataFrame:
    """Mean of a state's weekly values over the 28 days ending at each week."""
    day = F.unix_date(F.col(S.COLLECTION_WEEK))
    w = Window.partitionBy(S.STATE).orderBy(day).rangeBetween(-27, 0)
    return weekly.select(S.STATE, S.COLLECTION_WEEK, "weekly",
                         F.avg("weekly").over(w).alias("rolling_avg"),
                         F.count("weekly").over(w).cast("int").alias("weeks_present"))


def peak_covid_week_by_state(weekly: DataFrame, lookup: DataFrame) -> DataFrame:
    """Each state's week with the highest total (earliest on ties), with its name."""
    peak = (weekly.groupBy(S.STATE)
            .agg(F.min_by(F.struct(F.col(S.COLLECTION_WEEK), F.col("weekly")),
                          F.struct(-F.col("weekly"), F.col(S.COLLECTION_WEEK))).alias("p")))
    named = states.state_join(peak, lookup)
    return named.select(S.STATE, states.NAME, F.col(f"p.{S.COLLECTION_WEEK}").alias("peak_week"),
                        F.col("p.weekly").alias("peak_value"))


def top_hospitals_by_covid_load(cleaned: DataFrame, k: int = TOP_HOSPITALS) -> DataFrame:
    """The ``k`` hospitals with the largest yearly adult COVID load, per year.

    The rank filter is planned as a window group limit, so each task keeps
    only its local top ``k`` per year before the shuffle.
    """
    load = (cleaned.where(reported(S.ADULT_COVID_AVG) & F.col(S.HOSPITAL_PK).isNotNull())
            .groupBy(periods.year_number(S.COLLECTION_WEEK).alias("year"), S.HOSPITAL_PK)
            .agg(F.sum(S.ADULT_COVID_AVG).alias("load")))
    w = Window.partitionBy("year").orderBy(F.col("load").desc(), F.col(S.HOSPITAL_PK).asc())
    return (load.withColumn("rank", F.row_number().over(w).cast("int"))
            .where(F.col("rank") <= k)
            .select("year", "rank", S.HOSPITAL_PK, "load"))


def influenza_covid_ratio_by_month(cleaned: DataFrame) -> DataFrame:
    """National monthly influenza and adult COVID sums and their ratio."""
    week = F.col(S.COLLECTION_WEEK)
    agg = (cleaned.where(reported(S.FLU_PATIENTS) & reported(S.ADULT_COVID_SUM))
           .groupBy(periods.year_number(week).alias("year"),
                    periods.month_number(week).alias("month"))
           .agg(F.sum(S.FLU_PATIENTS).alias("influenza"),
                F.sum(S.ADULT_COVID_SUM).alias("covid")))
    return agg.withColumn("flu_to_covid",
                          F.when(F.col("covid") != 0, F.col("influenza") / F.col("covid")))


PEDIATRIC_BANDS = [S.CHILD_ADMITS_0_4, S.CHILD_ADMITS_5_11, S.CHILD_ADMITS_12_17]


def pediatric_share_by_month(cleaned: DataFrame) -> DataFrame:
    """Pediatric share of COVID admissions per month, over fully reported rows."""
    week = F.col(S.COLLECTION_WEEK)
    ok = reported(S.ADULT_COVID_ADMITS)
    for b in PEDIATRIC_BANDS:
        ok = ok & reported(b)
    child = F.col(PEDIATRIC_BANDS[0]) + F.col(PEDIATRIC_BANDS[1]) + F.col(PEDIATRIC_BANDS[2])
    agg = (cleaned.where(ok)
           .groupBy(periods.year_number(week).alias("year"),
                    periods.month_number(week).alias("month"))
           .agg(F.sum(child).alias("pediatric"), F.sum(S.ADULT_COVID_ADMITS).alias("adult")))
    total = F.col("pediatric") + F.col("adult")
    return agg.withColumn("pediatric_share", F.when(total != 0, F.col("pediatric") / total))


def metro_split_by_year(cleaned: DataFrame, lookup: DataFrame) -> DataFrame:
    """Adult COVID inpatient totals per year, known state and metro flag."""
    agg = (cleaned.groupBy(periods.year_number(S.COLLECTION_WEEK).alias("year"), S.STATE,
                           S.IS_METRO_MICRO)
           .agg(F.sum(S.ADULT_COVID_AVG).alias("total_confirmed_adult_patients")))
    return states.state_join(agg, lookup).select(
        "year", S.STATE, S.IS_METRO_MICRO, "total_confirmed_adult_patients", states.NAME)


def exponential_smoothing_by_state(weekly: DataFrame, alpha: float = SMOOTHING_ALPHA) -> DataFrame:
    """Smoothed weekly series per state: s = a*weekly + (1-a)*previous s."""
    return exponential_smoothing(weekly, [S.STATE], S.COLLECTION_WEEK, "weekly", alpha,
                                 "smoothed").select(S.STATE, S.COLLECTION_WEEK, "weekly",
                                                    "smoothed")


def state_wave_lags(weekly: DataFrame, reach: int = MAX_LAG_WEEKS,
                    least_weeks: int = MIN_LAG_PAIRS) -> DataFrame:
    """By how many weeks one state's series runs ahead of another's, for each pair of states.

    Every lag of at most ``reach`` weeks pairs the totals of both states; the lag with
    the highest Pearson correlation wins, of equals the one nearest 0, then the negative
    one.  A positive lag means that ``state_b`` follows ``state_a``.  Lags with fewer
    than ``least_weeks`` pairs or a constant side don't count.

    The correlation comes from sums that tasks add up.  Totals are first set against
    their state's mean and spread, so the sums stay exact enough at any scale.
    """
    state = Window.partitionBy(S.STATE)
    mean, spread = F.avg("weekly").over(state), F.stddev_pop("weekly").over(state)
    level = F.when(spread > 0, (F.col("weekly") - mean) / spread).otherwise(0.0)
    series = weekly.select(S.STATE, F.col(S.COLLECTION_WEEK).alias("week"), level.alias("level"),
                           "weekly").checkpoint()
    lags = F.explode(F.sequence(F.lit(-reach), F.lit(reach)))
    a = (series.select(F.col(S.STATE).alias("state_a"), "week", F.col("level").alias("x"),
                       F.col("weekly").alias("raw_x"), lags.alias("lag_weeks"))
         .withColumn("week", F.date_add("week", F.col("lag_weeks") * 7)))
    b = series.select(F.col(S.STATE).alias("state_b"), "week", F.col("level").alias("y"),
                      F.col("weekly").alias("raw_y"))
    x, y, n = F.col("x"), F.col("y"), F.count(F.lit(1))
    sums = (a.join(b, "week").where("state_a < state_b").groupBy("state_a", "state_b", "lag_weeks")
            .agg(n.alias("weeks"), (F.sum(x * y) - F.sum(x) * F.sum(y) / n).alias("xy"),
                 (F.sum(x * x) - F.sum(x) * F.sum(x) / n).alias("xx"),
                 (F.sum(y * y) - F.sum(y) * F.sum(y) / n).alias("yy"),
                 ((F.min("raw_x") < F.max("raw_x")) & (F.min("raw_y") < F.max("raw_y")))
                 .alias("varies")))
    found = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), F.col("xy") / F.sqrt(
        F.col("xx") * F.col("yy"))))
    counted = (sums.where((F.col("weeks") >= least_weeks) & F.col("varies"))
               .withColumn("correlation", found))
    # Equal correlations differ in their last digits; they are compared without those.
    order = F.struct(F.round("correlation", 12), -F.abs("lag_weeks"), -F.col("lag_weeks"))
    return (counted.groupBy("state_a", "state_b")
            .agg(F.max_by(F.struct("lag_weeks", "correlation", "weeks"), order).alias("best"))
            .select("state_a", "state_b", "best.*"))


FORECAST_SCHEMA = T.StructType([
    T.StructField("state", T.StringType()),
    T.StructField("last_week", T.DateType()),
    T.StructField("forecast_week", T.DateType()),
    T.StructField("horizon", T.IntegerType()),
    T.StructField("forecast", T.DoubleType()),
])


def _holt_forecast(alpha: float, beta: float, horizon: int):
    # Plain values captured here travel with the function to the Python
    # workers, which then need nothing from this package.
    week_col, state_col = S.COLLECTION_WEEK, S.STATE
    names = [f.name for f in FORECAST_SCHEMA.fields]

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(week_col)
        values = pdf["weekly"].astype(float).tolist()
        level, trend = values[0], 0.0
        if len(values) > 1:
            trend = values[1] - values[0]
        for v in values[1:]:
            prev_level = level
            level = alpha * v + (1 - alpha) * (level + trend)
            trend = beta * (level - prev_level) + (1 - beta) * trend
        last = pd.Timestamp(pdf[week_col].iloc[-1])
        rows = [{"state": pdf[state_col].iloc[0], "last_week": last.date(),
                 "forecast_week": (last + pd.Timedelta(days=7 * h)).date(),
                 "horizon": h, "forecast": max(0.0, level + h * trend)}
                for h in range(1, horizon + 1)]
        return pd.DataFrame(rows, columns=names)
    return fit


def covid_inpatient_forecast(weekly: DataFrame, alpha: float = 0.5, beta: float = 0.3,
                             horizon: int = FORECAST_WEEKS) -> DataFrame:
    """Next ``horizon`` weekly adult COVID totals per state by Holt's linear trend.

    The input is the weekly series (one row per state-week), so each state's
    group holds at most one row per week of history; the recursion runs in
    pandas inside the grouped task.  Forecasts are floored at zero.
    """
    return weekly.groupBy(S.STATE).applyInPandas(_holt_forecast(alpha, beta, horizon),
                                                 FORECAST_SCHEMA)


def yearly_monthly_vaccination(cleaned: DataFrame) -> DataFrame:
    """Staff vaccination doses per year and month, with reporting hospitals.

    Sums the weekly staff dose counts over reports that carry one (present,
    not suppressed) and adds a running total across all months.
    """
    week = F.col(S.COLLECTION_WEEK)
    agg = (cleaned.where(reported(S.STAFF_VACC_DOSES))
           .groupBy(periods.year_number(week).alias("year"),
                    periods.month_number(week).alias("month"))
           .agg(F.sum(S.STAFF_VACC_DOSES).alias("vaccinated_doses"),
                F.count(F.lit(1)).alias("reports"),
                F.count_distinct(S.HOSPITAL_PK).alias("hospitals")))
    w = Window.orderBy("year", "month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return agg.select("year", "month", "vaccinated_doses", "reports", "hospitals",
                      F.when(F.col("hospitals") > 0, F.col("vaccinated_doses") / F.col("hospitals"))
                      .alias("doses_per_hospital"),
                      F.sum("vaccinated_doses").over(w).alias("cumulative_doses"))


# --------------------------------------------------------------------------
# Jobs
# --------------------------------------------------------------------------

def _weekly(spark, data_dir):
    return weekly_covid(common.cleaned_dated(spark, data_dir, [S.ADULT_COVID_AVG],
                                             known_state=True))


def run_state_wave_lags(spark: SparkSession, data_dir: str) -> DataFrame:
    checkpoint_root(spark)
    return state_wave_lags(_weekly(spark, data_dir))


def run_national_weekly_covid_inpatients(spark: SparkSession, data_dir: str) -> DataFrame:
    cleaned = common.cleaned_dated(spark, data_dir,
                                   [S.HOSPITAL_PK, S.ADULT_COVID_AVG, S.INPATIENT_BEDS_COVID])
    return national_weekly_covid_inpatients(cleaned)


def run_covid_week_over_week_change(spark: SparkSession, data_dir: str) -> DataFrame:
    return covid_week_over_week_change(_weekly(spark, data_dir))


def run_rolling_four_week_covid_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return rolling_four_week_covid_by_state(_weekly(spark, data_dir))


def run_peak_covid_week_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return peak_covid_week_by_state(_weekly(spark, data_dir), common.lookup(spark, data_dir))


def run_exponential_smoothing_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return exponential_smoothing_by_state(_weekly(spark, data_dir))


def run_covid_inpatient_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return covid_inpatient_forecast(_weekly(spark, data_dir))


def run_top_hospitals_by_covid_load(spark: SparkSession, data_dir: str) -> DataFrame:
    cleaned = common.cleaned_dated(spark, data_dir, [S.HOSPITAL_PK, S.ADULT_COVID_AVG])
    return top_hospitals_by_covid_load(cleaned)


def run_influenza_covid_ratio_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    cleaned = common.cleaned_dated(spark, data_dir, [S.FLU_PATIENTS, S.ADULT_COVID_SUM])
    return influenza_covid_ratio_by_month(cleaned)


def run_pediatric_share_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    cleaned = common.cleaned_dated(spark, data_dir, [S.ADULT_COVID_ADMITS] + PEDIATRIC_BANDS)
    return pediatric_share_by_month(cleaned)


def run_metro_split_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    cleaned = common.cleaned_exact(spark, data_dir, [S.COLLECTION_WEEK, S.STATE,
                                                     S.IS_METRO_MICRO, S.ADULT_COVID_AVG])
    return metro_split_by_year(cleaned, common.lookup(spark, data_dir))


def run_yearly_monthly_vaccination(spark: SparkSession, data_dir: str) -> DataFrame:
    cleaned = common.cleaned_dated(spark, data_dir, [S.HOSPITAL_PK, S.STAFF_VACC_DOSES])
    return yearly_monthly_vaccination(cleaned)


# --------------------------------------------------------------------------
# Reference SQL (DuckDB dialect); ``weekly`` is the per state-week series.
# --------------------------------------------------------------------------

_KNOWN_SQL = ("collection_week IS NOT NULL"
              " AND state IN (SELECT state_abbreviation FROM state_lookup)")

WEEKLY_COVID_CTE = CLEANED_REPORTS_EXACT_CTE + f"""
, weekly AS (
  SELECT state, collection_week, sum(adult_covid_patients_7_day_avg) AS weekly
  FROM cleaned
  WHERE {_KNOWN_SQL} AND adult_covid_patients_7_day_avg <> -999999
  GROUP BY 1, 2
)
"""

NATIONAL_WEEKLY_COVID_INPATIENTS_SQL = CLEANED_REPORTS_EXACT_CTE + """
SELECT collection_week,
       sum(CASE WHEN adult_covid_patients_7_day_avg <> -999999
                THEN adult_covid_patients_7_day_avg END) AS adult_covid,
       sum(CASE WHEN inpatient_beds_covid_7_day_avg <> -999999
                THEN inpatient_beds_covid_7_day_avg END) AS covid_beds,
       count(DISTINCT hospital_pk) AS hospitals
FROM cleaned WHERE collection_week IS NOT NULL
GROUP BY 1
"""

COVID_WEEK_OVER_WEEK_CHANGE_SQL = WEEKLY_COVID_CTE + """
SELECT w.state, w.collection_week, w.weekly, p.weekly AS previous,
       w.weekly - p.weekly AS change,
       (w.weekly - p.weekly) / NULLIF(p.weekly, 0) AS pct_change
FROM weekly w LEFT JOIN weekly p
  ON p.state = w.state AND p.collection_week = w.collection_week - INTERVAL 7 DAY
"""

ROLLING_FOUR_WEEK_COVID_BY_STATE_SQL = WEEKLY_COVID_CTE + """
SELECT state, collection_week, weekly,
       avg(weekly) OVER r AS rolling_avg, count(weekly) OVER r AS weeks_present
FROM weekly
WINDOW r AS (PARTITION BY state ORDER BY collection_week
             RANGE BETWEEN INTERVAL 27 DAY PRECEDING AND CURRENT ROW)
"""

PEAK_COVID_WEEK_BY_STATE_SQL = WEEKLY_COVID_CTE + """
SELECT p.state, l.full_name, p.collection_week AS peak_week, p.weekly AS peak_value
FROM (SELECT *, row_number() OVER (PARTITION BY state ORDER BY weekly DESC, collection_week)
                AS rn FROM weekly) p
JOIN state_lookup l ON l.state_abbreviation = p.state
WHERE p.rn = 1
"""

EXPONENTIAL_SMOOTHING_BY_STATE_SQL = WEEKLY_COVID_CTE.replace("WITH ", "WITH RECURSIVE ", 1) + """
, numbered AS (
  SELECT *, row_number() OVER (PARTITION BY state ORDER BY collection_week) AS t FROM weekly
), smoothed AS (
  SELECT state, collection_week, weekly, t, weekly AS smoothed FROM numbered WHERE t = 1
  UNION ALL
  SELECT n.state, n.collection_week, n.weekly, n.t, 0.3 * n.weekly + 0.7 * s.smoothed
  FROM numbered n JOIN smoothed s ON n.state = s.state AND n.t = s.t + 1
)
SELECT state, collection_week, weekly, smoothed FROM smoothed
"""

TOP_HOSPITALS_BY_COVID_LOAD_SQL = CLEANED_REPORTS_EXACT_CTE + """
SELECT year, rank, hospital_pk, load FROM (
  SELECT year, hospital_pk, load,
         row_number() OVER (PARTITION BY year ORDER BY load DESC, hospital_pk) AS rank
  FROM (SELECT year(collection_week) AS year, hospital_pk,
               sum(adult_covid_patients_7_day_avg) AS load
        FROM cleaned
        WHERE collection_week IS NOT NULL AND hospital_pk IS NOT NULL
          AND adult_covid_patients_7_day_avg <> -999999
        GROUP BY 1, 2))
WHERE rank <= 10
"""

INFLUENZA_COVID_RATIO_BY_MONTH_SQL = CLEANED_REPORTS_EXACT_CTE + """
SELECT year(collection_week) AS year, month(collection_week) AS month,
       sum(flu_patients_7_day_sum) AS influenza, sum(adult_covid_patients_7_day_sum) AS covid,
       sum(flu_patients_7_day_sum) / NULLIF(sum(adult_covid_patients_7_day_sum), 0)
         AS flu_to_covid
FROM cleaned
WHERE collection_week IS NOT NULL
  AND flu_patients_7_day_sum <> -999999 AND adult_covid_patients_7_day_sum <> -999999
GROUP BY 1, 2
"""

PEDIATRIC_SHARE_BY_MONTH_SQL = CLEANED_REPORTS_EXACT_CTE + """
SELECT year(collection_week) AS year, month(collection_week) AS month,
       sum(child_admits_0_4_7_day_sum + child_admits_5_11_7_day_sum
           + child_admits_12_17_7_day_sum) AS pediatric,
       sum(adult_covid_admits_7_day_sum) AS adult,
       sum(child_admits_0_4_7_day_sum + child_admits_5_11_7_day_sum
           + child_admits_12_17_7_day_sum)
       / NULLIF(sum(child_admits_0_4_7_day_sum + child_admits_5_11_7_day_sum
                    + child_admits_12_17_7_day_sum) + sum(adult_covid_admits_7_day_sum), 0)
         AS pediatric_share
FROM cleaned
WHERE collection_week IS NOT NULL
  AND adult_covid_admits_7_day_sum <> -999999 AND child_admits_0_4_7_day_sum <> -999999
  AND child_admits_5_11_7_day_sum <> -999999 AND child_admits_12_17_7_day_sum <> -999999
GROUP BY 1, 2
"""

METRO_SPLIT_BY_YEAR_SQL = CLEANED_REPORTS_EXACT_CTE + """
SELECT year(c.collection_week) AS year, c.state, c.is_metro_micro,
       sum(c.adult_covid_patients_7_day_avg) AS total_confirmed_adult_patients, l.full_name
FROM cleaned c JOIN state_lookup l ON c.state = l.state_abbreviation
GROUP BY 1, 2, 3, l.full_name
"""

YEARLY_MONTHLY_VACCINATION_SQL = CLEANED_REPORTS_EXACT_CTE + """
, m AS (
  SELECT year(collection_week) AS year, month(collection_week) AS month,
         sum(staff_vacc_doses_all_7_day) AS vaccinated_doses, count(*) AS reports,
         count(DISTINCT hospital_pk) AS hospitals
  FROM cleaned
  WHERE collection_week IS NOT NULL AND staff_vacc_doses_all_7_day <> -999999
  GROUP BY 1, 2
)
SELECT year, month, vaccinated_doses, reports, hospitals,
       CASE WHEN hospitals > 0 THEN vaccinated_doses / hospitals END AS doses_per_hospital,
       sum(vaccinated_doses) OVER (ORDER BY year, month
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
         AS cumulative_doses
FROM m
"""

STATE_WAVE_LAGS_SQL = WEEKLY_COVID_CTE + """
, lagged AS (
  SELECT a.state AS state_a, b.state AS state_b, CAST(g.lag AS INTEGER) AS lag_weeks,
         corr(a.weekly, b.weekly) AS correlation, count(*) AS weeks
  FROM weekly a, range(-8, 9) g(lag), weekly b
  WHERE a.state < b.state AND b.collection_week = a.collection_week + CAST(7 * g.lag AS INTEGER)
  GROUP BY 1, 2, 3
  HAVING count(*) >= 52 AND min(a.weekly) < max(a.weekly) AND min(b.weekly) < max(b.weekly)
)
SELECT state_a, state_b, lag_weeks, correlation, weeks
FROM (SELECT *, row_number() OVER (PARTITION BY state_a, state_b ORDER BY
               round(correlation, 12) DESC, abs(lag_weeks), lag_weeks) AS place FROM lagged)
WHERE place = 1
"""
