"""Reporting behaviour of hospitals: coverage, gaps, streaks, identities, outliers.

These jobs read raw reports and use only rows with a hospital id and a real
``yyyy/MM/dd`` week, compared as raw text.  Per-hospital work first reduces
each hospital to its distinct weeks (map-side), so a hospital whose rows were
loaded many times over costs no more than one loaded once; per-week work is
over the calendar, whose size does not grow with the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from caretally import schema as S
from caretally.functions import casts
from caretally.functions.text import name_key
from caretally.operators import states
from caretally.operators.filters import reported
from caretally.operators.graph import connected_components, star_links
from caretally.operators.medians import grouped_lower_median
from caretally.operators.series import run_id
from caretally.operators.sizing import broadcast_if_bounded
from caretally.plans import common
from caretally.sources.store import checkpoint_root

APPROX_DISTINCT_RSD = 0.01
ANOMALY_MADS = 5.0


def hospital_weeks(raw: DataFrame) -> DataFrame:
    """Distinct (hospital_pk, week) pairs of rows with an id and a valid week."""
    return (raw.where(F.col(S.HOSPITAL_PK).isNotNull())
            .select(S.HOSPITAL_PK, casts.week_date(S.COLLECTION_WEEK).alias("week"))
            .where(F.col("week").isNotNull())
            .distinct())


def reporting_coverage_by_week(raw: DataFrame) -> DataFrame:
    """Per week: hospitals reporting, hospitals active (between first and last week), share.

    Active counts come from start and end events: a hospital adds one from
    its first week and drops out the day after its last, so a running sum of
    events over the calendar gives the active count without pairing every
    hospital with every week.
    """
    hw = hospital_weeks(raw)
    reporting = hw.groupBy("week").agg(F.count(F.lit(1)).alias("reporting"))
    spans = hw.groupBy(S.HOSPITAL_PK).agg(F.min("week").alias("first"),
                                           F.max("week").alias("last"))
    events = (spans.select(F.col("first").alias("day"), F.lit(1).alias("delta"))
              .unionByName(spans.select(F.date_add("last", 1).alias("day"),
                                        F.lit(-1).alias("delta")))
              .groupBy("day").agg(F.sum("delta").alias("delta")))
    calendar = (events.select("day", "delta")
                .unionByName(reporting.select(F.col("week").alias("day"),
                                              F.lit(0).cast("long").alias("delta")))
                .groupBy("day").agg(F.sum("delta").alias("delta")))
    w = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    active = calendar.select(F.col("day").alias("week"),
                             F.sum("delta").over(w).alias("active"))
    out = reporting.join(active, "week")
    return out.select("week", F.col("reporting").cast("long"), F.col("active").cast("long"),
                      (F.col("reporting") / F.col("active")).alias("coverage"))


def missing_weekly_reports(raw: DataFrame) -> DataFrame:
    """Each week on a hospital's 7-day grid, between its first and last week, with no row."""
    hw = hospital_weeks(raw)
    spans = hw.groupBy(S.HOSPITAL_PK).agg(F.min("week").alias("first"),
                                           F.max("week").alias("last"))
    expected = spans.select(
        S.HOSPITAL_PK,
        F.explode(F.sequence("first", "last", F.expr("INTERVAL 7 DAYS"))).alias("week"))
    return (expected.join(hw, [S.HOSPITAL_PK, "week"], "left_anti")
            .select(S.HOSPITAL_PK, F.col("week").alias("missing_week")))


def reporting_streaks(raw: DataFrame) -> DataFrame:
    """Per hospital: number of runs of weekly reports, and its longest (earliest on ties)."""
    hw = hospital_weeks(raw).withColumn("__run", run_id([S.HOSPITAL_PK], "week"))
    runs = hw.groupBy(S.HOSPITAL_PK, "__run").agg(
        F.count(F.lit(1)).alias("len"), F.min("week").alias("start"), F.max("week").alias("end"))
    best = runs.groupBy(S.HOSPITAL_PK).agg(
        F.count(F.lit(1)).cast("int").alias("runs"),
        F.min_by(F.struct("len", "start", "end"), F.struct(-F.col("len"), F.col("start")))
        .alias("b"))
    return best.select(S.HOSPITAL_PK, "runs", F.col("b.len").cast("int").alias("longest_weeks"),
                       F.col("b.start").alias("streak_start"), F.col("b.end").alias("streak_end"))


def approx_distinct_hospitals_by_state_week(raw: DataFrame, lookup: DataFrame,
                                            rsd: float = APPROX_DISTINCT_RSD) -> DataFrame:
    """HyperLogLog estimate of distinct hospital ids per known state and week."""
    rows = (raw.where(F.col(S.HOSPITAL_PK).isNotNull())
            .select(S.STATE, casts.week_date(S.COLLECTION_WEEK).alias("week"), S.HOSPITAL_PK)
            .where(F.col("week").isNotNull()))
    return (states.known_states(rows, lookup)
            .groupBy(S.STATE, "week")
            .agg(F.approx_count_distinct(S.HOSPITAL_PK, rsd).alias("hospitals")))


def hospital_identity_groups(raw: DataFrame) -> DataFrame:
    """Hospital ids grouped transitively through shared CCN or same name at the same ZIP."""
    rows = raw.where(F.col(S.HOSPITAL_PK).isNotNull()).select(
        S.HOSPITAL_PK, S.CCN, S.ZIP, name_key(S.HOSPITAL_NAME).alias("name_key"))
    nodes = rows.select(F.col(S.HOSPITAL_PK).alias("node")).distinct()
    by_ccn = star_links(rows, S.HOSPITAL_PK, F.col(S.CCN))
    by_site = star_links(rows, S.HOSPITAL_PK,
                         F.when(F.col(S.ZIP).isNotNull() & F.col("name_key").isNotNull(),
                                F.struct(F.col(S.ZIP), F.col("name_key"))))
    labels = connected_components(nodes, [by_ccn, by_site])
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("group_size"))
    return (labels.join(sizes, "label")
            .select(F.col("node").alias(S.HOSPITAL_PK), F.col("label").alias("group_pk"),
                    F.col("group_size").cast("long")))


def anomalous_reports(raw: DataFrame, mads: float = ANOMALY_MADS) -> DataFrame:
    """Reports whose adult COVID value is more than ``mads`` MADs from the hospital median.

    Median and MAD are exact lower medians per hospital.  The per-hospital
    statistics join back to the rows with a size-checked broadcast, else a
    shuffle join that adaptive execution splits when one hospital is hot.
    """
    x = (raw.where(F.col(S.HOSPITAL_PK).isNotNull() & reported(S.ADULT_COVID_AVG))
         .select(S.HOSPITAL_PK, S.COLLECTION_WEEK, F.col(S.ADULT_COVID_AVG).alias("value")))
    checkpoint_root(raw.sparkSession)
    # One row per hospital; checkpointed so later steps read it, not recompute it.
    med = grouped_lower_median(x, [S.HOSPITAL_PK], "value", "med").checkpoint()
    dev = x.join(broadcast_if_bounded(med), S.HOSPITAL_PK).select(
        S.HOSPITAL_PK, F.abs(F.col("value") - F.col("med")).alias("dev"))
    mad = grouped_lower_median(dev, [S.HOSPITAL_PK], "dev", "mad")
    stats = med.join(mad, S.HOSPITAL_PK).where(F.col("mad") > 0).checkpoint()
    stats = broadcast_if_bounded(stats)
    scored = x.join(stats, S.HOSPITAL_PK)
    return (scored.where(F.abs(F.col("value") - F.col("med")) > mads * F.col("mad"))
            .select(S.HOSPITAL_PK, S.COLLECTION_WEEK, "value", "med", "mad",
                    ((F.col("value") - F.col("med")) / F.col("mad")).alias("score")))


# --------------------------------------------------------------------------
# Jobs
# --------------------------------------------------------------------------

def run_reporting_coverage_by_week(spark: SparkSession, data_dir: str) -> DataFrame:
    return reporting_coverage_by_week(common.raw_reports(spark, data_dir))


def run_missing_weekly_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return missing_weekly_reports(common.raw_reports(spark, data_dir))


def run_reporting_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    return reporting_streaks(common.raw_reports(spark, data_dir))


def run_approx_distinct_hospitals_by_state_week(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_distinct_hospitals_by_state_week(common.raw_reports(spark, data_dir),
                                                   common.lookup(spark, data_dir))


def run_hospital_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    return hospital_identity_groups(common.raw_reports(spark, data_dir))


def run_anomalous_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return anomalous_reports(common.raw_reports(spark, data_dir))


# --------------------------------------------------------------------------
# Reference SQL (DuckDB dialect)
# --------------------------------------------------------------------------

_HOSPITAL_WEEKS_SQL = """
WITH hw AS (
  SELECT DISTINCT hospital_pk, CAST(try_strptime(collection_week, '%Y/%m/%d') AS DATE) AS week
  FROM hospital_reports
  WHERE hospital_pk IS NOT NULL
    AND regexp_full_match(collection_week, '[0-9]{4}/[0-9]{2}/[0-9]{2}')
    AND try_strptime(collection_week, '%Y/%m/%d') IS NOT NULL
), spans AS (
  SELECT hospital_pk, min(week) AS first, max(week) AS last FROM hw GROUP BY 1
)
"""

REPORTING_COVERAGE_BY_WEEK_SQL = _HOSPITAL_WEEKS_SQL + """
SELECT w.week, w.reporting,
       (SELECT count(*) FROM spans s WHERE s.first <= w.week AND s.last >= w.week) AS active,
       w.reporting / (SELECT count(*) FROM spans s WHERE s.first <= w.week AND s.last >= w.week)
         AS coverage
FROM (SELECT week, count(*) AS reporting FROM hw GROUP BY 1) w
"""

MISSING_WEEKLY_REPORTS_SQL = _HOSPITAL_WEEKS_SQL + """
SELECT s.hospital_pk, CAST(e.week AS DATE) AS missing_week
FROM spans s, LATERAL (SELECT unnest(generate_series(s.first, s.last, INTERVAL 7 DAY)) AS week) e
WHERE NOT EXISTS (SELECT 1 FROM hw WHERE hw.hospital_pk = s.hospital_pk
                                     AND hw.week = CAST(e.week AS DATE))
"""

REPORTING_STREAKS_SQL = _HOSPITAL_WEEKS_SQL + """
, runs AS (
  SELECT hospital_pk, count(*) AS len, min(week) AS start, max(week) AS "end"
  FROM (SELECT *, date_diff('day', DATE '1970-01-01', week)
                  - 7 * row_number() OVER (
                    PARTITION BY hospital_pk, date_diff('day', DATE '1970-01-01', week) % 7
                    ORDER BY week) AS grp FROM hw)
  GROUP BY hospital_pk, grp
)
SELECT hospital_pk, count(*) OVER (PARTITION BY hospital_pk) AS runs, len AS longest_weeks,
       start AS streak_start, "end" AS streak_end
FROM runs
QUALIFY row_number() OVER (PARTITION BY hospital_pk ORDER BY len DESC, start) = 1
"""

HOSPITAL_IDENTITY_GROUPS_SQL = """
WITH RECURSIVE r AS (
  SELECT hospital_pk, ccn, zip,
         lower(regexp_replace(regexp_replace(hospital_name, '^\\s+|\\s+$', '', 'g'), '\\s+', ' ', 'g'))
           AS name_key
  FROM hospital_reports WHERE hospital_pk IS NOT NULL
), links AS (
  SELECT DISTINCT a.hospital_pk AS src, b.hospital_pk AS dst
  FROM r a JOIN r b ON a.ccn = b.ccn
  UNION
  SELECT DISTINCT a.hospital_pk, b.hospital_pk
  FROM r a JOIN r b ON a.zip = b.zip AND a.name_key = b.name_key
), reach AS (
  SELECT DISTINCT hospital_pk AS node, hospital_pk AS other FROM r
  UNION
  SELECT reach.node, links.dst FROM reach JOIN links ON links.src = reach.other
), groups AS (
  SELECT node, min(other) AS group_pk FROM reach GROUP BY node
)
SELECT node AS hospital_pk, group_pk, count(*) OVER (PARTITION BY group_pk) AS group_size
FROM groups
"""

ANOMALOUS_REPORTS_SQL = """
WITH x AS (
  SELECT hospital_pk, collection_week, adult_covid_patients_7_day_avg AS value
  FROM hospital_reports
  WHERE hospital_pk IS NOT NULL AND adult_covid_patients_7_day_avg <> -999999
), med AS (
  SELECT hospital_pk, quantile_disc(value, 0.5) AS med FROM x GROUP BY 1
), mad AS (
  SELECT x.hospital_pk, quantile_disc(abs(x.value - med.med), 0.5) AS mad
  FROM x JOIN med USING (hospital_pk) GROUP BY 1
)
SELECT x.hospital_pk, x.collection_week, x.value, med.med, mad.mad,
       (x.value - med.med) / mad.mad AS score
FROM x JOIN med USING (hospital_pk) JOIN mad USING (hospital_pk)
WHERE mad.mad > 0 AND abs(x.value - med.med) > 5 * mad.mad
"""
