"""Dashboard tables, asked in SQL from the stored summaries by name.

The refresh stores each summary in a :class:`~caretally.sources.store.TableStore`
with a database, so SQL finds its current version as ``database.summary``.  A
dashboard query therefore needs no path, and shows new figures after each refresh.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from caretally.plans import common, flows
from caretally.plans import summaries as Q
from caretally.sources.store import TableStore

DATABASE = "caretally_dashboard"

# The summaries that the dashboard reads.
SOURCES = ["monthly_covid_trend", "bed_utilization", "influenza_vs_covid", "reports_by_state"]

# One row per state and year.  Reports are counted per year text and full state name.
BY_STATE_YEAR = """
SELECT b.year, b.state, b.full_name, c.covid_patients, f.influenza_patients,
       b.inpatient_beds_utilized / nullif(b.total_beds_utilized, 0) AS bed_occupancy,
       b.icu_beds_utilized / nullif(b.total_icu_beds_utilized, 0) AS icu_occupancy,
       CAST(r.reports AS BIGINT) AS reports
FROM bed_utilization b
LEFT JOIN (SELECT year, state, sum(count) AS covid_patients
           FROM monthly_covid_trend GROUP BY year, state) c
       ON c.year = b.year AND c.state = b.state
LEFT JOIN (SELECT year, state, sum(influenza_patients) AS influenza_patients
           FROM influenza_vs_covid GROUP BY year, state) f
       ON f.year = b.year AND f.state = b.state
LEFT JOIN (SELECT year, state, sum(count) AS reports
           FROM reports_by_state GROUP BY year, state) r
       ON r.year = lpad(CAST(b.year AS VARCHAR(4)), 4, '0') AND r.state = b.full_name
WHERE b.year IS NOT NULL
"""


def dashboard_by_state_year(spark: SparkSession, database: str = DATABASE) -> DataFrame:
    """COVID, influenza, occupancy and reporting figures per state and year.

    Reads the summaries named in ``database``.  A figure without a matching row is
    NULL; the state and year stay.
    """
    query = BY_STATE_YEAR
    for name in SOURCES:
        query = query.replace(f"FROM {name} ", f"FROM `{database}`.{name} ")
    return spark.sql(query)


def run_dashboard_by_state_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the dashboard's summaries, then query them by name."""
    store = TableStore.default(spark, "dashboard", DATABASE)
    flows.refresh(spark, common.raw_reports(spark, data_dir), common.lookup(spark, data_dir),
                  store, summaries=SOURCES)
    return dashboard_by_state_year(spark)


DASHBOARD_BY_STATE_YEAR_SQL = f"""
WITH monthly_covid_trend AS ({Q.MONTHLY_COVID_TREND_SQL}),
bed_utilization AS ({Q.BED_UTILIZATION_SQL}),
influenza_vs_covid AS ({Q.INFLUENZA_VS_COVID_SQL}),
reports_by_state AS ({Q.REPORTS_BY_STATE_SQL})
{BY_STATE_YEAR}
"""
