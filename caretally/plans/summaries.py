"""The nine dashboard summary tables.

Four read the raw reports (hospital subtypes, vaccination timeline, reports by
state, reports by hospital) and five read the cleaned reports (monthly COVID
trend, bed utilisation, metro split, pediatric admissions, influenza versus
COVID).  Which table a summary reads changes its result: the raw year is the
text before the first ``/`` of the week, the cleaned year comes from the
parsed date; raw metrics still hold sentinels, cleaned ones hold medians.

State codes meet three fates: the named summaries inner-join the lookup (so
unknown codes vanish), the report counts replace the code by its name after
counting (unknown codes become NULL rows), and the rest keep the raw code.

Every summary aggregates first and joins the 50-row lookup afterwards, so the
join sees a handful of rows; aggregations combine map-side before the
shuffle, so a state holding a third of all reports costs no more than others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caretally import schema as S
from caretally.functions import casts, periods
from caretally.operators import filters, states
from caretally.operators.running import running_total
from caretally.plans import common
from caretally.plans.cleaning import CLEANED_REPORTS_EXACT_CTE

PREVIEW_ROWS = 6000


# --------------------------------------------------------------------------
# Transformations
# --------------------------------------------------------------------------

def monthly_covid_trend(cleaned: DataFrame, lookup: DataFrame) -> DataFrame:
    """Sum of weekly adult COVID inpatient averages per year, month and known state."""
    week = F.col(S.COLLECTION_WEEK)
    agg = (filters.filter_reported(cleaned, [S.ADULT_COVID_AVG])
           .groupBy(periods.year_number(week).alias("year"),
                    periods.month_number(week).alias("month"), F.col(S.STATE))
           .agg(F.sum(S.ADULT_COVID_AVG).alias("count")))
    return states.state_join(agg, lookup).select(
        "year", "month", "state", "count", states.NAME, states.CODE)


def hospital_subtypes(raw: DataFrame) -> DataFrame:
    """Distinct hospital names per raw year text, state code and subtype."""
    return (raw.groupBy(periods.year_text(S.COLLECTION_WEEK).alias("year"),
                        F.col(S.STATE), F.col(S.HOSPITAL_SUBTYPE))
            .agg(F.count_distinct(S.HOSPITAL_NAME).alias("count")))


def bed_utilization(cleaned: DataFrame, lookup: DataFrame) -> DataFrame:
    """Yearly bed and ICU capacity and use per known state."""
    agg = (cleaned.groupBy(periods.year_number(S.COLLECTION_WEEK).alias("year"), F.col(S.STATE))
           .agg(F.sum(S.TOTAL_BEDS).alias("total_beds_utilized"),
                F.sum(S.INPATIENT_BEDS_USED).alias("inpatient_beds_utilized"),
                F.sum(S.TOTAL_ICU_BEDS).alias("total_icu_beds_utilized"),
                F.sum(S.ICU_BEDS_USED).alias("icu_beds_utilized")))
    return states.state_join(agg, lookup).select(
        "year", "state", "total_beds_utilized", "inpatient_beds_utilized",
        "total_icu_beds_utilized", "icu_beds_utilized", states.NAME, states.CODE)


def metro_split(cleaned: DataFrame, lookup: DataFrame) -> DataFrame:
    """All-time adult COVID inpatient averages per known state and metro flag."""
    agg = (cleaned.groupBy(S.STATE, S.IS_METRO_MICRO)
           .agg(F.sum(S.ADULT_COVID_AVG).alias("total_confirmed_adult_patients")))
    return states.state_join(agg, lookup).select(
        "state", "is_metro_micro", "total_confirmed_adult_patients", states.NAME, states.CODE)


VACCINATION_ORDER = ["month", "date", S.HOSPITAL_PK, S.STAFF_VACC_DOSES]


def vaccination_timeline(raw: DataFrame, slices: int | None = None) -> DataFrame:
    """Year-to-date running total of staff vaccinations, one value per qualifying report.

    Qualifying reports have both adult admissions and staff vaccinations
    present and not suppressed.  Within a year, reports are ordered by month,
    week, hospital id and value (NULLs first); ties are interchangeable.
    """
    t = raw.schema[S.COLLECTION_WEEK].dataType
    rows = (filters.filter_reported(raw, [S.ADULT_COVID_ADMITS, S.STAFF_VACC_DOSES])
            .select(casts.week_date(S.COLLECTION_WEEK, t).alias("date"),
                    S.HOSPITAL_PK, S.STAFF_VACC_DOSES)
            .withColumns({"year": periods.year_number("date"),
                          "month": periods.month_number("date")}))
    out = running_total(rows, ["year"], VACCINATION_ORDER, S.STAFF_VACC_DOSES,
                        "cumulative_vaccinated_doses", slices=slices)
    return out.select("year", "month",
                      F.col("cumulative_vaccinated_doses").cast("double"))


def pediatric_admissions(cleaned: DataFrame) -> DataFrame:
    """Monthly national pediatric admissions in three age bands, complete months only."""
    bands = {"age_0_4": S.CHILD_ADMITS_0_4, "age_5_11": S.CHILD_ADMITS_5_11,
             "age_12_17": S.CHILD_ADMITS_12_17}
    agg = (cleaned.groupBy(periods.month_key(S.COLLECTION_WEEK).alias("month_year"))
           .agg(*[F.sum(c).alias(a) for a, c in bands.items()]))
    return filters.having_complete(agg, list(bands))


def influenza_vs_covid(cleaned: DataFrame) -> DataFrame:
    """Monthly influenza and adult COVID 7-day sums per raw state, both non-zero."""
    week = F.col(S.COLLECTION_WEEK)
    return (filters.filter_nonzero(cleaned, [S.FLU_PATIENTS, S.ADULT_COVID_SUM])
            .groupBy(periods.year_number(week).alias("year"),
                     periods.month_number(week).alias("month"), F.col(S.STATE))
            .agg(F.sum(S.FLU_PATIENTS).alias("influenza_patients"),
                 F.sum(S.ADULT_COVID_SUM).alias("covid_patients"))
            .orderBy(*common.asc("year", "month", "state")))


def reports_by_state(raw: DataFrame, lookup: DataFrame) -> DataFrame:
    """Reports per raw year text and state code, the code then named."""
    counts = (raw.groupBy(periods.year_text(S.COLLECTION_WEEK).alias("year"), F.col(S.STATE))
              .agg(F.count(F.lit(1)).alias("count")))
    return states.state_name(counts, lookup)


def reports_by_hospital(raw: DataFrame, lookup: DataFrame) -> DataFrame:
    """Reports per raw year text, state code and hospital name, the code then named."""
    counts = (raw.groupBy(periods.year_text(S.COLLECTION_WEEK).alias("year"), F.col(S.STATE),
                          F.col(S.HOSPITAL_NAME))
              .agg(F.count(F.lit(1)).alias("count")))
    return states.state_name(counts, lookup)


def influenza_value_preview(cleaned: DataFrame, rows: int = PREVIEW_ROWS) -> DataFrame:
    """Up to ``rows`` influenza sums from reports with influenza and COVID both non-zero."""
    return (filters.filter_nonzero(cleaned, [S.FLU_PATIENTS, S.ADULT_COVID_SUM])
            .select(S.FLU_PATIENTS).limit(rows))


# Columns each cleaned-table summary needs.
MONTHLY_COVID_TREND_COLUMNS = [S.COLLECTION_WEEK, S.STATE, S.ADULT_COVID_AVG]
BED_UTILIZATION_COLUMNS = [S.COLLECTION_WEEK, S.STATE, S.TOTAL_BEDS, S.INPATIENT_BEDS_USED,
                           S.TOTAL_ICU_BEDS, S.ICU_BEDS_USED]
METRO_SPLIT_COLUMNS = [S.STATE, S.IS_METRO_MICRO, S.ADULT_COVID_AVG]
PEDIATRIC_COLUMNS = [S.COLLECTION_WEEK, S.CHILD_ADMITS_0_4, S.CHILD_ADMITS_5_11,
                     S.CHILD_ADMITS_12_17]
INFLUENZA_COLUMNS = [S.COLLECTION_WEEK, S.STATE, S.FLU_PATIENTS, S.ADULT_COVID_SUM]


# Summaries over the stored cleaned table, in refresh order; each builds from
# (raw, cleaned, lookup).
def build_summaries(raw: DataFrame, cleaned: DataFrame, lookup: DataFrame) -> dict:
    """The nine summary tables by name, as lazy DataFrames."""
    return {
        "monthly_covid_trend": lambda: monthly_covid_trend(cleaned, lookup),
        "hospital_subtypes": lambda: hospital_subtypes(raw),
        "bed_utilization": lambda: bed_utilization(cleaned, lookup),
        "metro_split": lambda: metro_split(cleaned, lookup),
        "vaccination_timeline": lambda: vaccination_timeline(raw),
        "pediatric_admissions": lambda: pediatric_admissions(cleaned),
        "influenza_vs_covid": lambda: influenza_vs_covid(cleaned),
        "reports_by_state": lambda: reports_by_state(raw, lookup),
        "reports_by_hospital": lambda: reports_by_hospital(raw, lookup),
    }


SUMMARY_NAMES = ["monthly_covid_trend", "hospital_subtypes", "bed_utilization", "metro_split",
                 "vaccination_timeline", "pediatric_admissions", "influenza_vs_covid",
                 "reports_by_state", "reports_by_hospital"]
RAW_READERS = {"hospital_subtypes", "vaccination_timeline", "reports_by_state",
               "reports_by_hospital"}


# --------------------------------------------------------------------------
# Jobs over a data folder: compute, store under the summary's name, return
# --------------------------------------------------------------------------

def run_monthly_covid_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    cleaned = common.cleaned_exact(spark, data_dir, MONTHLY_COVID_TREND_COLUMNS)
    df = monthly_covid_trend(cleaned, common.lookup(spark, data_dir))
    return common.store_and_read(spark, df, "monthly_covid_trend")


def run_hospital_subtypes(spark: SparkSession, data_dir: str) -> DataFrame:
    df = hospital_subtypes(common.raw_reports(spark, data_dir))
    return common.store_and_read(spark, df, "hospital_subtypes")


def run_bed_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    cleaned = common.cleaned_exact(spark, data_dir, BED_UTILIZATION_COLUMNS)
    df = bed_utilization(cleaned, common.lookup(spark, data_dir))
    return common.store_and_read(spark, df, "bed_utilization")


def run_metro_split(spark: SparkSession, data_dir: str) -> DataFrame:
    cleaned = common.cleaned_exact(spark, data_dir, METRO_SPLIT_COLUMNS)
    df = metro_split(cleaned, common.lookup(spark, data_dir))
    return common.store_and_read(spark, df, "metro_split")


def run_vaccination_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    df = vaccination_timeline(common.raw_reports(spark, data_dir))
    return common.store_and_read(spark, df, "vaccination_timeline")


def run_pediatric_admissions(spark: SparkSession, data_dir: str) -> DataFrame:
    cleaned = common.cleaned_exact(spark, data_dir, PEDIATRIC_COLUMNS)
    return common.store_and_read(spark, pediatric_admissions(cleaned), "pediatric_admissions")


def run_influenza_vs_covid(spark: SparkSession, data_dir: str) -> DataFrame:
    cleaned = common.cleaned_exact(spark, data_dir, INFLUENZA_COLUMNS)
    return common.store_and_read(spark, influenza_vs_covid(cleaned), "influenza_vs_covid",
                                 order_by=common.asc("year", "month", "state"))


def run_reports_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    df = reports_by_state(common.raw_reports(spark, data_dir), common.lookup(spark, data_dir))
    return common.store_and_read(spark, df, "reports_by_state")


def run_reports_by_hospital(spark: SparkSession, data_dir: str) -> DataFrame:
    df = reports_by_hospital(common.raw_reports(spark, data_dir), common.lookup(spark, data_dir))
    return common.store_and_read(spark, df, "reports_by_hospital")


def run_influenza_value_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    cleaned = common.cleaned_exact(spark, data_dir, INFLUENZA_COLUMNS)
    return influenza_value_preview(cleaned)


# --------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) over hospital_reports and state_lookup.
# --------------------------------------------------------------------------

MONTHLY_COVID_TREND_SQL = CLEANED_REPORTS_EXACT_CTE + """
SELECT year(c.collection_week) AS year, month(c.collection_week) AS month, c.state,
       sum(c.adult_covid_patients_7_day_avg) AS count, l.full_name, l.state_abbreviation
FROM cleaned c JOIN state_lookup l ON c.state = l.state_abbreviation
WHERE c.adult_covid_patients_7_day_avg IS NOT NULL AND c.adult_covid_patients_7_day_avg <> -999999
GROUP BY 1, 2, c.state, l.full_name, l.state_abbreviation
"""

HOSPITAL_SUBTYPES_SQL = """
SELECT split_part(collection_week, '/', 1) AS year, state, hospital_subtype,
       count(DISTINCT hospital_name) AS count
FROM hospital_reports
GROUP BY 1, 2, 3
"""

BED_UTILIZATION_SQL = CLEANED_REPORTS_EXACT_CTE + """
SELECT year(c.collection_week) AS year, c.state,
       sum(c.total_beds_7_day_avg) AS total_beds_utilized,
       sum(c.inpatient_beds_used_7_day_avg) AS inpatient_beds_utilized,
       sum(c.total_icu_beds_7_day_avg) AS total_icu_beds_utilized,
       sum(c.icu_beds_used_7_day_avg) AS icu_beds_utilized,
       l.full_name, l.state_abbreviation
FROM cleaned c JOIN state_lookup l ON c.state = l.state_abbreviation
GROUP BY 1, c.state, l.full_name, l.state_abbreviation
"""

METRO_SPLIT_SQL = CLEANED_REPORTS_EXACT_CTE + """
SELECT c.state, c.is_metro_micro,
       sum(c.adult_covid_patients_7_day_avg) AS total_confirmed_adult_patients,
       l.full_name, l.state_abbreviation
FROM cleaned c JOIN state_lookup l ON c.state = l.state_abbreviation
GROUP BY c.state, c.is_metro_micro, l.full_name, l.state_abbreviation
"""

VACCINATION_TIMELINE_SQL = """
WITH kept AS (
  SELECT CASE WHEN regexp_full_match(collection_week, '[0-9]{4}/[0-9]{2}/[0-9]{2}')
              THEN CAST(try_strptime(collection_week, '%Y/%m/%d') AS DATE) END AS date,
         hospital_pk, staff_vacc_doses_all_7_day AS v
  FROM hospital_reports
  WHERE adult_covid_admits_7_day_sum IS NOT NULL AND adult_covid_admits_7_day_sum <> -999999
    AND staff_vacc_doses_all_7_day IS NOT NULL AND staff_vacc_doses_all_7_day <> -999999
)
SELECT year(date) AS year, month(date) AS month,
       sum(v) OVER (PARTITION BY year(date)
                    ORDER BY month(date) NULLS FIRST, date NULLS FIRST,
                             hospital_pk NULLS FIRST, v NULLS FIRST
                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
         AS cumulative_vaccinated_doses
FROM kept
"""

PEDIATRIC_ADMISSIONS_SQL = CLEANED_REPORTS_EXACT_CTE + """
SELECT strftime(collection_week, '%Y-%m') AS month_year,
       sum(child_admits_0_4_7_day_sum) AS age_0_4,
       sum(child_admits_5_11_7_day_sum) AS age_5_11,
       sum(child_admits_12_17_7_day_sum) AS age_12_17
FROM cleaned
GROUP BY 1
HAVING sum(child_admits_0_4_7_day_sum) IS NOT NULL
   AND sum(child_admits_5_11_7_day_sum) IS NOT NULL
   AND sum(child_admits_12_17_7_day_sum) IS NOT NULL
"""

INFLUENZA_VS_COVID_SQL = CLEANED_REPORTS_EXACT_CTE + """
SELECT year(collection_week) AS year, month(collection_week) AS month, state,
       sum(flu_patients_7_day_sum) AS influenza_patients,
       sum(adult_covid_patients_7_day_sum) AS covid_patients
FROM cleaned
WHERE flu_patients_7_day_sum IS NOT NULL AND flu_patients_7_day_sum <> 0
  AND adult_covid_patients_7_day_sum IS NOT NULL AND adult_covid_patients_7_day_sum <> 0
GROUP BY 1, 2, 3
ORDER BY 1 NULLS FIRST, 2 NULLS FIRST, 3 NULLS FIRST
"""

REPORTS_BY_STATE_SQL = """
SELECT c.year, l.full_name AS state, c.count
FROM (SELECT split_part(collection_week, '/', 1) AS year, state, count(*) AS count
      FROM hospital_reports GROUP BY 1, 2) c
LEFT JOIN state_lookup l ON c.state = l.state_abbreviation
"""

REPORTS_BY_HOSPITAL_SQL = """
SELECT c.year, l.full_name AS state, c.hospital_name, c.count
FROM (SELECT split_part(collection_week, '/', 1) AS year, state, hospital_name,
             count(*) AS count
      FROM hospital_reports GROUP BY 1, 2, 3) c
LEFT JOIN state_lookup l ON c.state = l.state_abbreviation
"""
