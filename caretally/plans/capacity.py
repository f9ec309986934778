"""Bed and ICU capacity: occupancy series, strain, rankings and current capacity.

Occupancy always pairs a "used" metric with its capacity metric from the same
report, counting only reports where both are present and not suppressed, and
divides sums (not averages of ratios).  All jobs read the cleaned reports
with exact medians, restricted to real weeks and known state codes, except
the current-capacity snapshot, which reads raw values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from caretally import schema as S
from caretally.functions import casts, periods
from caretally.operators import states
from caretally.operators.filters import reported, reported_value
from caretally.operators.series import run_id
from caretally.plans import common
from caretally.plans.cleaning import CLEANED_REPORTS_EXACT_CTE

STRAIN_THRESHOLD = 0.85
QUANTILE_ACCURACY = 10_000


def _ratio(num: str, den: str):
    return F.when(F.col(den) != 0, F.col(num) / F.col(den))


def weekly_bed_occupancy_by_state(cleaned: DataFrame) -> DataFrame:
    """Share of inpatient beds in use per state and week, over reporting pairs."""
    pairs = cleaned.where(reported(S.INPATIENT_BEDS_USED) & reported(S.TOTAL_BEDS))
    agg = (pairs.groupBy(S.STATE, S.COLLECTION_WEEK)
           .agg(F.sum(S.INPATIENT_BEDS_USED).alias("beds_used"),
                F.sum(S.TOTAL_BEDS).alias("beds_total"),
                F.count(F.lit(1)).alias("reports")))
    return agg.select(S.STATE, S.COLLECTION_WEEK, "beds_used", "beds_total",
                      _ratio("beds_used", "beds_total").alias("occupancy"), "reports")


def icu_occupancy_by_state_month(cleaned: DataFrame) -> DataFrame:
    """Share of ICU beds in use per state and calendar month, over reporting pairs."""
    pairs = cleaned.where(reported(S.ICU_BEDS_USED) & reported(S.TOTAL_ICU_BEDS))
    week = F.col(S.COLLECTION_WEEK)
    agg = (pairs.groupBy(S.STATE, periods.year_number(week).alias("year"),
                         periods.month_number(week).alias("month"))
           .agg(F.sum(S.ICU_BEDS_USED).alias("icu_used"),
                F.sum(S.TOTAL_ICU_BEDS).alias("icu_total")))
    return agg.withColumn("icu_occupancy", _ratio("icu_used", "icu_total"))


def state_icu_rank_by_month(icu_monthly: DataFrame) -> DataFrame:
    """Dense rank of states by ICU occupancy within each month, highest first."""
    ranked = icu_monthly.where(F.col("icu_occupancy").isNotNull())
    month = Window.partitionBy("year", "month")
    return ranked.select(
        "year", "month", S.STATE, "icu_occupancy",
        F.dense_rank().over(month.orderBy(F.col("icu_occupancy").desc())).cast("int").alias("rank"),
        F.count(F.lit(1)).over(month).cast("int").alias("states_ranked"))


def icu_strain_weeks(cleaned: DataFrame, threshold: float = STRAIN_THRESHOLD) -> DataFrame:
    """State-weeks at or above the ICU occupancy threshold, with the run length so far."""
    pairs = cleaned.where(reported(S.ICU_BEDS_USED) & reported(S.TOTAL_ICU_BEDS))
    weekly = (pairs.groupBy(S.STATE, S.COLLECTION_WEEK)
              .agg(F.sum(S.ICU_BEDS_USED).alias("u"), F.sum(S.TOTAL_ICU_BEDS).alias("t"))
              .select(S.STATE, S.COLLECTION_WEEK, _ratio("u", "t").alias("icu_occupancy")))
    strained = weekly.where(F.col("icu_occupancy") >= threshold)
    runs = strained.withColumn("__run", run_id([S.STATE], S.COLLECTION_WEEK))
    w = Window.partitionBy(S.STATE, "__run").orderBy(S.COLLECTION_WEEK)
    return runs.select(S.STATE, S.COLLECTION_WEEK, "icu_occupancy",
                       F.row_number().over(w).cast("int").alias("run_weeks"))


def subtype_capacity_by_state(cleaned: DataFrame) -> DataFrame:
    """Yearly bed and ICU capacity and distinct hospitals per state and subtype."""
    return (cleaned.groupBy(periods.year_number(S.COLLECTION_WEEK).alias("year"), S.STATE,
                            S.HOSPITAL_SUBTYPE)
            .agg(F.count_distinct(S.HOSPITAL_PK).alias("hospitals"),
                 F.sum(reported_value(S.TOTAL_BEDS)).alias("beds"),
                 F.sum(reported_value(S.TOTAL_ICU_BEDS)).alias("icu_beds")))


def current_capacity_by_hospital(raw: DataFrame) -> DataFrame:
    """Each hospital's latest valid week with its bed and ICU capacity then.

    One aggregation: the maximum of (week, value) pairs picks the latest week
    and, within it, the largest reported value, so every hospital is reduced
    map-side however many rows it has.
    """
    week = casts.week_date(S.COLLECTION_WEEK)
    rows = (raw.where(F.col(S.HOSPITAL_PK).isNotNull())
            .select(S.HOSPITAL_PK, week.alias("w"), S.STATE,
                    reported_value(S.TOTAL_BEDS).alias("b"),
                    reported_value(S.TOTAL_ICU_BEDS).alias("i"))
            .where(F.col("w").isNotNull()))
    agg = rows.groupBy(S.HOSPITAL_PK).agg(
        F.max("w").alias("last_week"),
        F.max(F.struct("w", S.STATE)).alias("s"),
        F.max(F.struct("w", "b")).alias("tb"),
        F.max(F.struct("w", "i")).alias("ib"))
    return agg.select(S.HOSPITAL_PK, "last_week", F.col(f"s.{S.STATE}").alias(S.STATE),
                      F.col("tb.b").alias("total_beds"), F.col("ib.i").alias("icu_beds"))


def approx_occupancy_quantiles_by_state(cleaned: DataFrame,
                                        accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Median, 90th and 99th percentile of per-report bed occupancy per state (sketch)."""
    occ = (cleaned.where(reported(S.INPATIENT_BEDS_USED) & reported(S.TOTAL_BEDS)
                         & (F.col(S.TOTAL_BEDS) > 0))
           .select(S.STATE, (F.col(S.INPATIENT_BEDS_USED) / F.col(S.TOTAL_BEDS)).alias("occ")))
    agg = occ.groupBy(S.STATE).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("occ", [0.5, 0.9, 0.99], accuracy).alias("q"))
    return agg.select(S.STATE, "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                      F.col("q")[2].alias("p99"))


def util_rates_adult_pediatric(cleaned: DataFrame, lookup: DataFrame) -> DataFrame:
    """Monthly adult and pediatric inpatient bed utilisation per known state.

    Adult rate = adult inpatient beds used / adult inpatient beds; pediatric
    beds and use are the inpatient totals minus the adult ones.  Only reports
    with all four values present and not suppressed count; a rate is NULL
    when its bed total is not positive.
    """
    cols = [S.TOTAL_BEDS, "adult_inpatient_beds_7_day_avg", S.INPATIENT_BEDS_USED,
            "adult_inpatient_used_7_day_avg"]
    rows = cleaned.where(F.expr(" AND ".join(f"({c} IS NOT NULL AND {c} <> -999999)" for c in cols)))
    week = F.col(S.COLLECTION_WEEK)
    agg = (rows.groupBy(periods.year_number(week).alias("year"),
                        periods.month_number(week).alias("month"), S.STATE)
           .agg(F.sum("adult_inpatient_beds_7_day_avg").alias("adult_beds"),
                F.sum("adult_inpatient_used_7_day_avg").alias("adult_used"),
                F.sum(F.col(S.TOTAL_BEDS) - F.col("adult_inpatient_beds_7_day_avg"))
                .alias("pediatric_beds"),
                F.sum(F.col(S.INPATIENT_BEDS_USED) - F.col("adult_inpatient_used_7_day_avg"))
                .alias("pediatric_used"),
                F.count(F.lit(1)).alias("reports")))
    rates = agg.select(
        "year", "month", S.STATE, "adult_beds", "adult_used",
        F.when(F.col("adult_beds") > 0, F.col("adult_used") / F.col("adult_beds"))
        .alias("adult_utilization"),
        "pediatric_beds", "pediatric_used",
        F.when(F.col("pediatric_beds") > 0, F.col("pediatric_used") / F.col("pediatric_beds"))
        .alias("pediatric_utilization"),
        "reports")
    return states.state_join(rates, lookup).drop(states.CODE)


# --------------------------------------------------------------------------
# Jobs
# --------------------------------------------------------------------------

def run_weekly_bed_occupancy_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    cleaned = common.cleaned_dated(spark, data_dir, [S.INPATIENT_BEDS_USED, S.TOTAL_BEDS],
                                   known_state=True)
    return weekly_bed_occupancy_by_state(cleaned)


def _icu_monthly(spark, data_dir):
    cleaned = common.cleaned_dated(spark, data_dir, [S.ICU_BEDS_USED, S.TOTAL_ICU_BEDS],
                                   known_state=True)
    return icu_occupancy_by_state_month(cleaned)


def run_icu_occupancy_by_state_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return _icu_monthly(spark, data_dir)


def run_state_icu_rank_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return state_icu_rank_by_month(_icu_monthly(spark, data_dir))


def run_icu_strain_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    cleaned = common.cleaned_dated(spark, data_dir, [S.ICU_BEDS_USED, S.TOTAL_ICU_BEDS],
                                   known_state=True)
    return icu_strain_weeks(cleaned)


def run_subtype_capacity_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    cleaned = common.cleaned_dated(
        spark, data_dir, [S.HOSPITAL_PK, S.HOSPITAL_SUBTYPE, S.TOTAL_BEDS, S.TOTAL_ICU_BEDS],
        known_state=True)
    return subtype_capacity_by_state(cleaned)


def run_current_capacity_by_hospital(spark: SparkSession, data_dir: str) -> DataFrame:
    return current_capacity_by_hospital(common.raw_reports(spark, data_dir))


def run_approx_occupancy_quantiles_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    cleaned = common.cleaned_exact(spark, data_dir,
                                   [S.STATE, S.INPATIENT_BEDS_USED, S.TOTAL_BEDS])
    known = states.known_states(cleaned, common.lookup(spark, data_dir))
    return approx_occupancy_quantiles_by_state(known)


def run_util_rates_adult_pediatric(spark: SparkSession, data_dir: str) -> DataFrame:
    cleaned = common.cleaned_dated(
        spark, data_dir, [S.TOTAL_BEDS, "adult_inpatient_beds_7_day_avg", S.INPATIENT_BEDS_USED,
                          "adult_inpatient_used_7_day_avg"], known_state=True)
    return util_rates_adult_pediatric(cleaned, common.lookup(spark, data_dir))


# --------------------------------------------------------------------------
# Reference SQL (DuckDB dialect); ``cleaned`` is the exact-median cleaned table.
# --------------------------------------------------------------------------

_KNOWN_SQL = ("collection_week IS NOT NULL"
              " AND state IN (SELECT state_abbreviation FROM state_lookup)")

WEEKLY_BED_OCCUPANCY_BY_STATE_SQL = CLEANED_REPORTS_EXACT_CTE + f"""
SELECT state, collection_week, sum(inpatient_beds_used_7_day_avg) AS beds_used,
       sum(total_beds_7_day_avg) AS beds_total,
       sum(inpatient_beds_used_7_day_avg) / NULLIF(sum(total_beds_7_day_avg), 0) AS occupancy,
       count(*) AS reports
FROM cleaned
WHERE {_KNOWN_SQL}
  AND inpatient_beds_used_7_day_avg <> -999999 AND total_beds_7_day_avg <> -999999
GROUP BY 1, 2
"""

ICU_OCCUPANCY_BY_STATE_MONTH_SQL = CLEANED_REPORTS_EXACT_CTE + f"""
SELECT state, year(collection_week) AS year, month(collection_week) AS month,
       sum(icu_beds_used_7_day_avg) AS icu_used, sum(total_icu_beds_7_day_avg) AS icu_total,
       sum(icu_beds_used_7_day_avg) / NULLIF(sum(total_icu_beds_7_day_avg), 0) AS icu_occupancy
FROM cleaned
WHERE {_KNOWN_SQL}
  AND icu_beds_used_7_day_avg <> -999999 AND total_icu_beds_7_day_avg <> -999999
GROUP BY 1, 2, 3
"""

STATE_ICU_RANK_BY_MONTH_SQL = f"""
WITH m AS ({ICU_OCCUPANCY_BY_STATE_MONTH_SQL})
SELECT year, month, state, icu_occupancy,
       dense_rank() OVER (PARTITION BY year, month ORDER BY icu_occupancy DESC) AS rank,
       count(*) OVER (PARTITION BY year, month) AS states_ranked
FROM m WHERE icu_occupancy IS NOT NULL
"""

ICU_STRAIN_WEEKS_SQL = CLEANED_REPORTS_EXACT_CTE + f"""
, weekly AS (
  SELECT state, collection_week,
         sum(icu_beds_used_7_day_avg) / NULLIF(sum(total_icu_beds_7_day_avg), 0) AS icu_occupancy
  FROM cleaned
  WHERE {_KNOWN_SQL}
    AND icu_beds_used_7_day_avg <> -999999 AND total_icu_beds_7_day_avg <> -999999
  GROUP BY 1, 2
), strained AS (
  SELECT *, date_diff('day', DATE '1970-01-01', collection_week)
            - 7 * row_number() OVER (
              PARTITION BY state, date_diff('day', DATE '1970-01-01', collection_week) % 7
              ORDER BY collection_week) AS grp
  FROM weekly WHERE icu_occupancy >= 0.85
)
SELECT state, collection_week, icu_occupancy,
       row_number() OVER (PARTITION BY state, grp ORDER BY collection_week) AS run_weeks
FROM strained
"""

SUBTYPE_CAPACITY_BY_STATE_SQL = CLEANED_REPORTS_EXACT_CTE + f"""
SELECT year(collection_week) AS year, state, hospital_subtype,
       count(DISTINCT hospital_pk) AS hospitals,
       sum(CASE WHEN total_beds_7_day_avg <> -999999 THEN total_beds_7_day_avg END) AS beds,
       sum(CASE WHEN total_icu_beds_7_day_avg <> -999999 THEN total_icu_beds_7_day_avg END)
         AS icu_beds
FROM cleaned WHERE {_KNOWN_SQL}
GROUP BY 1, 2, 3
"""

CURRENT_CAPACITY_BY_HOSPITAL_SQL = """
WITH r AS (
  SELECT hospital_pk, state, total_beds_7_day_avg AS b, total_icu_beds_7_day_avg AS i,
         CAST(try_strptime(collection_week, '%Y/%m/%d') AS DATE) AS w
  FROM hospital_reports
  WHERE hospital_pk IS NOT NULL
    AND regexp_full_match(collection_week, '[0-9]{4}/[0-9]{2}/[0-9]{2}')
), v AS (SELECT * FROM r WHERE w IS NOT NULL),
last AS (SELECT hospital_pk, max(w) AS last_week FROM v GROUP BY 1)
SELECT l.hospital_pk, l.last_week, max(v.state) AS state,
       max(CASE WHEN v.b <> -999999 THEN v.b END) AS total_beds,
       max(CASE WHEN v.i <> -999999 THEN v.i END) AS icu_beds
FROM last l JOIN v ON v.hospital_pk = l.hospital_pk AND v.w = l.last_week
GROUP BY 1, 2
"""

UTIL_RATES_ADULT_PEDIATRIC_SQL = CLEANED_REPORTS_EXACT_CTE + f"""
, m AS (
  SELECT year(collection_week) AS year, month(collection_week) AS month, state,
         sum(adult_inpatient_beds_7_day_avg) AS adult_beds,
         sum(adult_inpatient_used_7_day_avg) AS adult_used,
         sum(total_beds_7_day_avg - adult_inpatient_beds_7_day_avg) AS pediatric_beds,
         sum(inpatient_beds_used_7_day_avg - adult_inpatient_used_7_day_avg) AS pediatric_used,
         count(*) AS reports
  FROM cleaned
  WHERE {_KNOWN_SQL}
    AND total_beds_7_day_avg <> -999999 AND adult_inpatient_beds_7_day_avg <> -999999
    AND inpatient_beds_used_7_day_avg <> -999999 AND adult_inpatient_used_7_day_avg <> -999999
  GROUP BY 1, 2, 3
)
SELECT m.year, m.month, m.state, m.adult_beds, m.adult_used,
       CASE WHEN m.adult_beds > 0 THEN m.adult_used / m.adult_beds END AS adult_utilization,
       m.pediatric_beds, m.pediatric_used,
       CASE WHEN m.pediatric_beds > 0 THEN m.pediatric_used / m.pediatric_beds END
         AS pediatric_utilization,
       m.reports, l.full_name
FROM m JOIN state_lookup l ON l.state_abbreviation = m.state
"""
