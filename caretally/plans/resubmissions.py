"""Revised and late reports: merging them, and measuring what they change.

A resubmission is a full report (all raw columns) plus a delivery id and an
arrival time.  Deliveries are sometimes replayed (same id, identical row).
For each (hospital_pk, collection_week), compared as raw text, the latest
arrival wins, ties going to the larger delivery id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from caretally import schema as S
from caretally.functions import casts
from caretally.operators import states
from caretally.operators.cleaning import EXACT, clean_reports
from caretally.operators.filters import reported, reported_value
from caretally.operators.versions import latest_per_key, upsert
from caretally.plans import common
from caretally.plans.cleaning import CLEANED_REPORTS_EXACT_CTE
from caretally.plans.summaries import (MONTHLY_COVID_TREND_COLUMNS, MONTHLY_COVID_TREND_SQL,
                                       monthly_covid_trend)
from caretally.sources import tables
from caretally.sources.store import TableStore, VersionedTable

DELIVERY_ORDER = ["received_at", "submission_id"]
ON_TIME_DAYS = 14
LATE_DAYS = 90


def winning_reports(resubmissions: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Each resubmitted key's winning delivery, with the report columns."""
    columns = columns or S.REPORT_COLUMNS
    payload = [c for c in columns if c not in S.REPORT_KEY]
    return latest_per_key(resubmissions, S.REPORT_KEY, DELIVERY_ORDER, payload)


def upsert_resubmissions(raw: DataFrame, resubmissions: DataFrame) -> DataFrame:
    """The raw table with every resubmitted key replaced by (or given) its winner."""
    return upsert(raw, winning_reports(resubmissions, raw.columns), S.REPORT_KEY)


def latest_resubmission_per_key(resubmissions: DataFrame) -> DataFrame:
    """Per resubmitted key: the winning delivery, distinct deliveries, first arrival."""
    return (resubmissions.groupBy(*S.REPORT_KEY)
            .agg(F.max_by(F.struct(*[F.col(c) for c in DELIVERY_ORDER]),
                          F.struct(*[F.col(c) for c in DELIVERY_ORDER])).alias("w"),
                 F.count_distinct("submission_id").alias("versions"),
                 F.min("received_at").alias("first_received_at"))
            .select(*S.REPORT_KEY, F.col("w.submission_id").alias("submission_id"),
                    F.col("w.received_at").alias("received_at"), "versions",
                    "first_received_at"))


def utc_date(ts: Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))


def lateness_days(week_text: Column, received_at: Column) -> Column:
    """Whole days from midnight UTC of the week to arrival, rounded down; NULL for a bad week."""
    week = casts.week_date(week_text)
    return F.floor((F.unix_seconds(received_at) - F.unix_date(week).cast("long") * 86400) / 86400)


def late_resubmissions(resubmissions: DataFrame) -> DataFrame:
    """Distinct deliveries per arrival month and lateness band, with distinct hospitals."""
    d = resubmissions.dropDuplicates(["submission_id"]).select(
        "submission_id", S.HOSPITAL_PK,
        lateness_days(F.col(S.COLLECTION_WEEK), F.col("received_at")).alias("late"),
        F.date_format(utc_date(F.col("received_at")), "yyyy-MM").alias("arrival_month"))
    band = (F.when(F.col("late").isNull(), F.lit("unknown"))
            .when(F.col("late") <= ON_TIME_DAYS, F.lit("on_time"))
            .when(F.col("late") <= LATE_DAYS, F.lit("late"))
            .otherwise(F.lit("very_late")))
    return (d.withColumn("band", band).groupBy("arrival_month", "band")
            .agg(F.count(F.lit(1)).alias("submissions"),
                 F.count_distinct(S.HOSPITAL_PK).alias("hospitals")))


def revised_covid_trend(raw: DataFrame, resubmissions: DataFrame, lookup: DataFrame) -> DataFrame:
    """The monthly COVID trend recomputed on the merged, then cleaned, report table."""
    merged = upsert_resubmissions(raw, resubmissions)
    cleaned, _ = clean_reports(merged, median=EXACT, columns=MONTHLY_COVID_TREND_COLUMNS)
    return monthly_covid_trend(cleaned, lookup)


# Holds reported values digit by digit: 20 digits before the point, 18 after it.
EXACT_NUMBER = "decimal(38,18)"


def revision_impact_by_state(raw: DataFrame, resubmissions: DataFrame,
                             lookup: DataFrame) -> DataFrame:
    """Known state-weeks whose adult COVID total (raw values) changes with the merge.

    Totals are sums of decimal numbers, so neither the order of rows nor the size
    of a total hides or invents a change.  Both come from one aggregation: a
    replaced report counts before the merge only, a winner after it only.
    """
    group = [S.STATE, S.COLLECTION_WEEK]
    value = reported_value(S.ADULT_COVID_AVG).cast(EXACT_NUMBER)
    winners = winning_reports(resubmissions, raw.columns)
    replaced = winners.select(*S.REPORT_KEY, F.lit(True).alias("replaced"))
    old = raw.join(replaced, S.REPORT_KEY, "left").select(
        *group, value.alias("before"), F.when(F.col("replaced").isNull(), value).alias("after"))
    new = winners.select(*group, F.lit(None).cast(EXACT_NUMBER).alias("before"),
                         value.alias("after"))
    totals = (old.unionByName(new).groupBy(*group)
              .agg(F.sum("before").alias("before"), F.sum("after").alias("after"))
              .where(~F.col("before").eqNullSafe(F.col("after"))))
    return states.known_states(totals, lookup).select(
        *group, F.col("before").cast("double"), F.col("after").cast("double"))


def covid_totals_as_known(raw: DataFrame, resubmissions: DataFrame,
                          lookup: DataFrame) -> DataFrame:
    """Weekly COVID totals of known states as they stood at the start of each month.

    Months begin after the first delivery and end with the first one after the last.
    Every version of a report counts from the first month after its arrival (a raw
    report: after its week) until a later version of the same report has arrived.
    Only these two changes are added up per state and week, in decimal numbers, so no
    past table is rebuilt and no change leaves a remainder.
    """
    def month(day: Column) -> Column:
        """Number of the first month that begins after the day."""
        return F.year(day) * 12 + F.month(day)

    columns = [*S.REPORT_KEY, S.STATE, S.ADULT_COVID_AVG]
    arrivals = resubmissions.select("submission_id", "received_at", *columns).dropDuplicates(
        ["submission_id"])
    later = Window.partitionBy(*S.REPORT_KEY).orderBy(*DELIVERY_ORDER)
    known = month(utc_date(F.col("received_at")))
    delivered = arrivals.select(*columns, known.alias("begins"), F.lead(known).over(later)
                                .alias("ends"))
    first = arrivals.groupBy(*S.REPORT_KEY).agg(F.min(known).alias("ends"))
    versions = (raw.select(*columns).join(first, S.REPORT_KEY, "left")
                .select(*columns, F.lit(0).alias("begins"), "ends").unionByName(delivered))
    week = casts.week_date(S.COLLECTION_WEEK)
    span = resubmissions.agg(F.min(known).alias("low"), F.max(known).alias("high")).first()
    low, high = [F.lit(span[name]).cast("int") for name in ("low", "high")]
    value = F.col(S.ADULT_COVID_AVG).cast(EXACT_NUMBER)
    counted = (states.known_states(versions.where(reported(S.ADULT_COVID_AVG)), lookup)
               .select(S.STATE, week.alias("week"), value.alias("value"), "begins", "ends")
               .where("week is not null")
               .withColumn("begins", F.greatest("begins", month(F.col("week")), low))
               .where((F.col("begins") <= high) & F.expr("ends is null or begins < ends")))
    change = F.explode(F.array(
        F.struct(F.col("begins").alias("at"), F.col("value").alias("value"), F.lit(1).alias("n")),
        F.struct(F.col("ends").alias("at"), (-F.col("value")).alias("value"),
                 F.lit(-1).alias("n"))))
    changes = (counted.select(S.STATE, "week", change.alias("c"))
               .where(F.col("c.at") <= high).groupBy(S.STATE, "week", "c.at")
               .agg(F.sum("c.value").alias("value"), F.sum("c.n").alias("n")))
    upto = Window.partitionBy(S.STATE, "week").orderBy("at")
    levels = changes.select(
        S.STATE, "week", F.sum("value").over(upto).alias("value"), F.sum("n").over(upto).alias("n"),
        "at", F.coalesce(F.lead("at").over(upto) - 1, high).alias("last")).where("n > 0")
    months = levels.withColumn("at", F.explode(F.sequence("at", "last")))
    return months.select(
        F.make_date((F.col("at") / 12).cast("int"), F.col("at") % 12 + 1, F.lit(1)).alias("as_of"),
        S.STATE, "week", F.col("value").cast("double").alias("adult_covid"))


# --------------------------------------------------------------------------
# Jobs
# --------------------------------------------------------------------------

def run_covid_totals_as_known(spark: SparkSession, data_dir: str) -> DataFrame:
    return covid_totals_as_known(common.raw_reports(spark, data_dir),
                                 tables.report_resubmissions(spark, data_dir),
                                 common.lookup(spark, data_dir))


def run_upsert_resubmissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge resubmissions into the stored raw table and return the stored result.

    The raw table starts as ``hospital_reports``, left where it is; the merge writes
    a new version, which readers see only once complete.  Running the
    merge again with the same deliveries leaves the same rows.
    """
    store = TableStore.default(spark, "resubmissions")
    raw_table = VersionedTable(store, "raw_reports")
    raw_table.adopt(tables.table_path(data_dir, tables.HOSPITAL_REPORTS), tag="seed")
    resub = tables.report_resubmissions(spark, data_dir)
    raw_table.commit(upsert_resubmissions(raw_table.read(), resub))
    return raw_table.read()


def run_latest_resubmission_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    return latest_resubmission_per_key(tables.report_resubmissions(spark, data_dir))


def run_late_resubmissions(spark: SparkSession, data_dir: str) -> DataFrame:
    return late_resubmissions(tables.report_resubmissions(spark, data_dir))


def run_revised_covid_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return revised_covid_trend(common.raw_reports(spark, data_dir),
                               tables.report_resubmissions(spark, data_dir),
                               common.lookup(spark, data_dir))


def run_revision_impact_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return revision_impact_by_state(common.raw_reports(spark, data_dir),
                                    tables.report_resubmissions(spark, data_dir),
                                    common.lookup(spark, data_dir))


# --------------------------------------------------------------------------
# Reference SQL (DuckDB dialect)
# --------------------------------------------------------------------------

WINNERS_CTE = """
WITH d AS (SELECT DISTINCT * FROM report_resubmissions),
w AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY hospital_pk, collection_week
                                 ORDER BY received_at DESC, submission_id DESC) AS rn
    FROM d) WHERE rn = 1
),
merged AS (
  SELECT * FROM hospital_reports h
  WHERE NOT EXISTS (SELECT 1 FROM w WHERE w.hospital_pk = h.hospital_pk
                                      AND w.collection_week = h.collection_week)
  UNION ALL
  SELECT * EXCLUDE (submission_id, received_at) FROM w
)
"""

UPSERT_RESUBMISSIONS_SQL = WINNERS_CTE + "SELECT * FROM merged\n"

LATEST_RESUBMISSION_PER_KEY_SQL = """
SELECT hospital_pk, collection_week,
       arg_max(submission_id, (received_at, submission_id)) AS submission_id,
       max(received_at) AS received_at,
       count(DISTINCT submission_id) AS versions, min(received_at) AS first_received_at
FROM report_resubmissions
GROUP BY 1, 2
"""

LATE_RESUBMISSIONS_SQL = """
WITH d AS (SELECT DISTINCT submission_id, hospital_pk, collection_week, received_at
           FROM report_resubmissions),
l AS (
  SELECT *, strftime(received_at, '%Y-%m') AS arrival_month,
         CASE WHEN regexp_full_match(collection_week, '[0-9]{4}/[0-9]{2}/[0-9]{2}')
                   AND try_strptime(collection_week, '%Y/%m/%d') IS NOT NULL
              THEN floor((epoch(received_at)
                          - epoch(CAST(try_strptime(collection_week, '%Y/%m/%d') AS DATE)))
                         / 86400) END AS late
  FROM d
)
SELECT arrival_month,
       CASE WHEN late IS NULL THEN 'unknown' WHEN late <= 14 THEN 'on_time'
            WHEN late <= 90 THEN 'late' ELSE 'very_late' END AS band,
       count(*) AS submissions, count(DISTINCT hospital_pk) AS hospitals
FROM l GROUP BY 1, 2
"""

REVISED_COVID_TREND_SQL = (
    WINNERS_CTE.rstrip() + ",\n"
    + CLEANED_REPORTS_EXACT_CTE.replace("WITH ", "", 1).replace("FROM hospital_reports", "FROM merged")
    + MONTHLY_COVID_TREND_SQL[len(CLEANED_REPORTS_EXACT_CTE):]
)

REVISION_IMPACT_BY_STATE_SQL = WINNERS_CTE + """
, b AS (SELECT state, collection_week,
               sum(CASE WHEN adult_covid_patients_7_day_avg <> -999999
                        THEN adult_covid_patients_7_day_avg::VARCHAR::DECIMAL(38, 18) END) AS v
        FROM hospital_reports GROUP BY 1, 2),
  a AS (SELECT state, collection_week,
               sum(CASE WHEN adult_covid_patients_7_day_avg <> -999999
                        THEN adult_covid_patients_7_day_avg::VARCHAR::DECIMAL(38, 18) END) AS v
        FROM merged GROUP BY 1, 2)
SELECT coalesce(b.state, a.state) AS state,
       coalesce(b.collection_week, a.collection_week) AS collection_week,
       b.v::DOUBLE AS before, a.v::DOUBLE AS after
FROM b FULL JOIN a ON a.state IS NOT DISTINCT FROM b.state
               AND a.collection_week IS NOT DISTINCT FROM b.collection_week
WHERE coalesce(b.state, a.state) IN (SELECT state_abbreviation FROM state_lookup)
  AND a.v IS DISTINCT FROM b.v
"""

COVID_TOTALS_AS_KNOWN_SQL = """
WITH d AS (SELECT DISTINCT * FROM report_resubmissions),
months AS (
  SELECT CAST(unnest(generate_series(
           date_trunc('month', min(received_at)) + INTERVAL 1 MONTH,
           date_trunc('month', max(received_at)) + INTERVAL 1 MONTH, INTERVAL 1 MONTH)) AS DATE)
         AS as_of FROM d
),
winners AS (
  SELECT * FROM (
    SELECT m.as_of, d.*, row_number() OVER (PARTITION BY m.as_of, hospital_pk, collection_week
                                            ORDER BY received_at DESC, submission_id DESC) AS place
    FROM months m JOIN d ON d.received_at < m.as_of)
  WHERE place = 1
),
known AS (
  SELECT m.as_of, h.state, h.collection_week, h.adult_covid_patients_7_day_avg AS v
  FROM months m CROSS JOIN hospital_reports h
  WHERE NOT EXISTS (SELECT 1 FROM winners w WHERE w.as_of = m.as_of
                    AND w.hospital_pk = h.hospital_pk AND w.collection_week = h.collection_week)
  UNION ALL
  SELECT as_of, state, collection_week, adult_covid_patients_7_day_avg FROM winners
),
dated AS (
  SELECT *, CASE WHEN regexp_full_match(collection_week, '[0-9]{4}/[0-9]{2}/[0-9]{2}')
                 THEN CAST(try_strptime(collection_week, '%Y/%m/%d') AS DATE) END AS week
  FROM known
)
SELECT as_of, state, week, sum(v) AS adult_covid FROM dated
WHERE week < as_of AND v IS NOT NULL AND v <> -999999
  AND state IN (SELECT state_abbreviation FROM state_lookup)
GROUP BY 1, 2, 3
"""
