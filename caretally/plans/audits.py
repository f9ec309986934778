"""Data-quality audits of the raw report table.

These jobs explain what cleaning and the summaries do to dirty input: which
weeks and identifiers fail typing, which state codes the lookup does not
know, which hospital-weeks were loaded more than once, which hospitals
disagree with themselves, and which reports are implausible.  All of them
read raw text and compare it exactly (case and white space count).

Each audit is one scan followed by map-side-combined aggregations; multi-
column checks (identifiers, capacity kinds, metric cells) are unpivoted
in-row rather than scanned once per column.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caretally import schema as S
from caretally.functions import casts
from caretally.functions.text import name_key
from caretally.operators import states
from caretally.operators.filters import reported
from caretally.plans import common
from caretally.plans.cleaning import integer_sql
from caretally.sources.store import TableStore

BAD_WEEK = "bad_week"
UNKNOWN_STATE = "unknown_state"


def week_parse_failures(raw: DataFrame) -> DataFrame:
    """Distinct week texts that are not real ``yyyy/MM/dd`` dates, with usage."""
    return (raw.where(~casts.is_valid_week(S.COLLECTION_WEEK))
            .groupBy(S.COLLECTION_WEEK)
            .agg(F.count(F.lit(1)).alias("row_count"),
                 F.count_distinct(S.HOSPITAL_PK).alias("hospital_count")))


def identifier_cast_failures(raw: DataFrame, columns=(S.HOSPITAL_PK, S.ZIP)) -> DataFrame:
    """Identifier texts that typing as 32-bit ints turns into NULL."""
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"),
                               F.col(c).cast("string").alias("raw_value")) for c in columns])
    return (raw.select(F.explode(cells).alias("cell")).select("cell.*")
            .where(casts.identifier_fails("raw_value"))
            .groupBy("column_name", "raw_value")
            .agg(F.count(F.lit(1)).alias("row_count")))


def unknown_state_codes(raw: DataFrame, lookup: DataFrame) -> DataFrame:
    """Raw state values not in the lookup (exact match), NULL included."""
    return (states.unknown_states(raw.select(S.STATE, S.HOSPITAL_PK), lookup)
            .groupBy(S.STATE)
            .agg(F.count(F.lit(1)).alias("row_count"),
                 F.count_distinct(S.HOSPITAL_PK).alias("hospital_count")))


def duplicate_report_audit(raw: DataFrame) -> DataFrame:
    """Hospital-weeks with more than one row, with their distinct versions.

    Exact copies collapse in a first aggregation over the whole row (NULLs
    compare equal there), so the second aggregation per hospital-week sees
    one row per version.
    """
    versions = raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("__copies"))
    return (versions.groupBy(*S.REPORT_KEY)
            .agg(F.sum("__copies").alias("row_count"),
                 F.count(F.lit(1)).alias("distinct_versions"))
            .where(F.col("row_count") > 1)
            .select(*S.REPORT_KEY, F.col("row_count").cast("long"),
                    F.col("distinct_versions").cast("long"),
                    (F.col("row_count") - F.col("distinct_versions")).cast("long")
                    .alias("exact_copies")))


def dedupe_reports(raw: DataFrame) -> DataFrame:
    """One row per distinct row; rows differing in any column, even in case, stay."""
    return raw.dropDuplicates()


def screen_reports(raw: DataFrame, lookup: DataFrame) -> DataFrame:
    """Raw rows with a ``reason``: bad_week, unknown_state, or NULL when usable."""
    dim = states.state_dimension(lookup).select(F.col(states.CODE).alias("__code"))
    joined = raw.join(dim, raw[S.STATE] == dim["__code"], "left")
    reason = (F.when(~casts.is_valid_week(S.COLLECTION_WEEK), F.lit(BAD_WEEK))
              .when(F.col("__code").isNull(), F.lit(UNKNOWN_STATE)))
    return joined.select(*[raw[c] for c in raw.columns], reason.alias("reason"))


def quarantine_invalid_reports(raw: DataFrame, lookup: DataFrame,
                               store: TableStore | None = None) -> DataFrame:
    """Rejected rows (hospital, week, state, reason); stores both halves when given a store.

    Accepted rows go unchanged to ``valid_reports`` and rejected rows, with
    every column plus the reason, to ``quarantined_reports``.
    """
    screened = screen_reports(raw, lookup)
    if store is not None:
        store.table("valid_reports").commit(screened.where(F.col("reason").isNull()).drop("reason"))
        store.table("quarantined_reports").commit(screened.where(F.col("reason").isNotNull()))
        screened = store.table("quarantined_reports").read()
    return (screened.where(F.col("reason").isNotNull())
            .select(S.HOSPITAL_PK, S.COLLECTION_WEEK, S.STATE, "reason"))


def hospital_first_last_report(raw: DataFrame) -> DataFrame:
    """Per hospital id: first and last valid week, weeks and rows filed, names used."""
    week = casts.week_date(S.COLLECTION_WEEK)
    return (raw.where(F.col(S.HOSPITAL_PK).isNotNull())
            .select(S.HOSPITAL_PK, S.HOSPITAL_NAME, week.alias("week"))
            .groupBy(S.HOSPITAL_PK)
            .agg(F.min("week").alias("first_week"), F.max("week").alias("last_week"),
                 F.count_distinct("week").alias("weeks_reported"),
                 F.count(F.lit(1)).alias("rows"),
                 F.count_distinct(S.HOSPITAL_NAME).alias("names")))


def hospital_identity_conflicts(raw: DataFrame) -> DataFrame:
    """Hospital ids whose rows disagree on name, state or subtype."""
    return (raw.where(F.col(S.HOSPITAL_PK).isNotNull())
            .groupBy(S.HOSPITAL_PK)
            .agg(F.count_distinct(S.HOSPITAL_NAME).alias("names"),
                 F.count_distinct(S.STATE).alias("states"),
                 F.count_distinct(S.HOSPITAL_SUBTYPE).alias("subtypes"))
            .where((F.col("names") > 1) | (F.col("states") > 1) | (F.col("subtypes") > 1)))


def namesake_hospitals(raw: DataFrame) -> DataFrame:
    """Loose name keys used by more than one hospital id."""
    return (raw.where(F.col(S.HOSPITAL_PK).isNotNull() & F.col(S.HOSPITAL_NAME).isNotNull())
            .select(name_key(S.HOSPITAL_NAME).alias("name_key"), S.HOSPITAL_PK, S.STATE)
            .groupBy("name_key")
            .agg(F.count_distinct(S.HOSPITAL_PK).alias("hospitals"),
                 F.count_distinct(S.STATE).alias("states"))
            .where(F.col("hospitals") > 1))


CAPACITY_KINDS = {"beds": (S.INPATIENT_BEDS_USED, S.TOTAL_BEDS),
                  "icu": (S.ICU_BEDS_USED, S.TOTAL_ICU_BEDS)}


def over_capacity_reports(raw: DataFrame) -> DataFrame:
    """Reports claiming more beds (or ICU beds) in use than available."""
    cells = F.array(*[F.struct(F.lit(k).alias("kind"), F.col(u).alias("used"),
                               F.col(t).alias("total"))
                      for k, (u, t) in CAPACITY_KINDS.items()])
    return (raw.select(S.HOSPITAL_PK, S.COLLECTION_WEEK, S.STATE, F.explode(cells).alias("c"))
            .where(reported("c.used") & reported("c.total") & (F.col("c.used") > F.col("c.total")))
            .select(S.HOSPITAL_PK, S.COLLECTION_WEEK, S.STATE, "c.kind", "c.used", "c.total"))


def sentinel_rate_by_hospital(raw: DataFrame) -> DataFrame:
    """Share of each hospital's non-NULL numeric metric cells that are the sentinel."""
    metrics = S.numeric_metric_columns(raw)
    cells = reduce(lambda a, b: a + b,
                   [F.col(m).isNotNull().cast("long") for m in metrics])
    sentinels = reduce(lambda a, b: a + b,
                       [F.coalesce((F.col(m) == F.lit(S.SENTINEL)).cast("long"), F.lit(0))
                        for m in metrics])
    out = (raw.where(F.col(S.HOSPITAL_PK).isNotNull())
           .groupBy(S.HOSPITAL_PK)
           .agg(F.count(F.lit(1)).alias("rows"), F.sum(cells).alias("cells"),
                F.sum(sentinels).alias("sentinel_cells")))
    return out.withColumn("sentinel_rate",
                          F.when(F.col("cells") > 0, F.col("sentinel_cells") / F.col("cells")))


# --------------------------------------------------------------------------
# Jobs
# --------------------------------------------------------------------------

def run_week_parse_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    return week_parse_failures(common.raw_reports(spark, data_dir))


def run_identifier_cast_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    return identifier_cast_failures(common.raw_reports(spark, data_dir))


def run_unknown_state_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    return unknown_state_codes(common.raw_reports(spark, data_dir), common.lookup(spark, data_dir))


def run_duplicate_report_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return duplicate_report_audit(common.raw_reports(spark, data_dir))


def run_dedupe_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return dedupe_reports(common.raw_reports(spark, data_dir))


def run_quarantine_invalid_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return quarantine_invalid_reports(common.raw_reports(spark, data_dir),
                                      common.lookup(spark, data_dir),
                                      store=TableStore.default(spark))


def run_hospital_first_last_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return hospital_first_last_report(common.raw_reports(spark, data_dir))


def run_hospital_identity_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return hospital_identity_conflicts(common.raw_reports(spark, data_dir))


def run_namesake_hospitals(spark: SparkSession, data_dir: str) -> DataFrame:
    return namesake_hospitals(common.raw_reports(spark, data_dir))


def run_over_capacity_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return over_capacity_reports(common.raw_reports(spark, data_dir))


def run_sentinel_rate_by_hospital(spark: SparkSession, data_dir: str) -> DataFrame:
    return sentinel_rate_by_hospital(common.raw_reports(spark, data_dir))


# --------------------------------------------------------------------------
# Reference SQL (DuckDB dialect)
# --------------------------------------------------------------------------

_VALID_WEEK_SQL = ("coalesce(regexp_full_match(collection_week, '[0-9]{4}/[0-9]{2}/[0-9]{2}')"
                   " AND try_strptime(collection_week, '%Y/%m/%d') IS NOT NULL, false)")

WEEK_PARSE_FAILURES_SQL = f"""
SELECT collection_week, count(*) AS row_count, count(DISTINCT hospital_pk) AS hospital_count
FROM hospital_reports
WHERE NOT {_VALID_WEEK_SQL}
GROUP BY collection_week
"""

IDENTIFIER_CAST_FAILURES_SQL = """
WITH cells AS (
  SELECT 'hospital_pk' AS column_name, hospital_pk AS raw_value FROM hospital_reports
  UNION ALL
  SELECT 'zip', zip FROM hospital_reports
)
SELECT column_name, raw_value, count(*) AS row_count
FROM cells
WHERE raw_value IS NOT NULL
  AND """ + integer_sql("raw_value") + """ IS NULL
GROUP BY 1, 2
"""

UNKNOWN_STATE_CODES_SQL = """
SELECT state, count(*) AS row_count, count(DISTINCT hospital_pk) AS hospital_count
FROM hospital_reports
WHERE state IS NULL OR state NOT IN (SELECT state_abbreviation FROM state_lookup)
GROUP BY state
"""

DUPLICATE_REPORT_AUDIT_SQL = """
WITH v AS (SELECT *, count(*) AS copies FROM hospital_reports GROUP BY ALL)
SELECT hospital_pk, collection_week, sum(copies) AS row_count, count(*) AS distinct_versions,
       sum(copies) - count(*) AS exact_copies
FROM v
GROUP BY hospital_pk, collection_week
HAVING sum(copies) > 1
"""

DEDUPE_REPORTS_SQL = "SELECT DISTINCT * FROM hospital_reports"

QUARANTINE_INVALID_REPORTS_SQL = f"""
SELECT hospital_pk, collection_week, state,
       CASE WHEN NOT {_VALID_WEEK_SQL} THEN 'bad_week' ELSE 'unknown_state' END AS reason
FROM hospital_reports
WHERE NOT {_VALID_WEEK_SQL}
   OR state IS NULL OR state NOT IN (SELECT state_abbreviation FROM state_lookup)
"""

HOSPITAL_FIRST_LAST_REPORT_SQL = f"""
WITH r AS (
  SELECT hospital_pk, hospital_name,
         CASE WHEN {_VALID_WEEK_SQL}
              THEN CAST(try_strptime(collection_week, '%Y/%m/%d') AS DATE) END AS week
  FROM hospital_reports WHERE hospital_pk IS NOT NULL
)
SELECT hospital_pk, min(week) AS first_week, max(week) AS last_week,
       count(DISTINCT week) AS weeks_reported, count(*) AS rows,
       count(DISTINCT hospital_name) AS names
FROM r GROUP BY hospital_pk
"""

HOSPITAL_IDENTITY_CONFLICTS_SQL = """
SELECT hospital_pk, count(DISTINCT hospital_name) AS names, count(DISTINCT state) AS states,
       count(DISTINCT hospital_subtype) AS subtypes
FROM hospital_reports WHERE hospital_pk IS NOT NULL
GROUP BY hospital_pk
HAVING count(DISTINCT hospital_name) > 1 OR count(DISTINCT state) > 1
    OR count(DISTINCT hospital_subtype) > 1
"""

NAMESAKE_HOSPITALS_SQL = """
SELECT lower(regexp_replace(regexp_replace(hospital_name, '^\\s+|\\s+$', '', 'g'), '\\s+', ' ', 'g'))
         AS name_key,
       count(DISTINCT hospital_pk) AS hospitals, count(DISTINCT state) AS states
FROM hospital_reports
WHERE hospital_pk IS NOT NULL AND hospital_name IS NOT NULL
GROUP BY 1
HAVING count(DISTINCT hospital_pk) > 1
"""

OVER_CAPACITY_REPORTS_SQL = """
SELECT hospital_pk, collection_week, state, 'beds' AS kind,
       inpatient_beds_used_7_day_avg AS used, total_beds_7_day_avg AS total
FROM hospital_reports
WHERE inpatient_beds_used_7_day_avg <> -999999 AND total_beds_7_day_avg <> -999999
  AND inpatient_beds_used_7_day_avg > total_beds_7_day_avg
UNION ALL
SELECT hospital_pk, collection_week, state, 'icu',
       icu_beds_used_7_day_avg, total_icu_beds_7_day_avg
FROM hospital_reports
WHERE icu_beds_used_7_day_avg <> -999999 AND total_icu_beds_7_day_avg <> -999999
  AND icu_beds_used_7_day_avg > total_icu_beds_7_day_avg
"""

_CELLS_SQL = " + ".join(f"CAST({m} IS NOT NULL AS BIGINT)" for m in S.NUMERIC_METRICS)
_SENTINELS_SQL = " + ".join(f"CAST(coalesce({m} = -999999, false) AS BIGINT)"
                            for m in S.NUMERIC_METRICS)

SENTINEL_RATE_BY_HOSPITAL_SQL = f"""
SELECT hospital_pk, count(*) AS rows, sum({_CELLS_SQL}) AS cells,
       sum({_SENTINELS_SQL}) AS sentinel_cells,
       sum({_SENTINELS_SQL}) / NULLIF(sum({_CELLS_SQL}), 0) AS sentinel_rate
FROM hospital_reports WHERE hospital_pk IS NOT NULL
GROUP BY hospital_pk
"""
