"""Readers for the input tables of a data folder.

A data folder holds one Parquet dataset per table, named ``<table>.parquet``:

* ``hospital_reports``      the raw weekly reports (largest table)
* ``report_resubmissions``  revised and late reports, with delivery id and time
* ``extract_csv_lines``     landed CSV extracts, one row per text line
* ``state_lookup``          the 50 state codes and names

Reads are lazy; Catalyst prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

HOSPITAL_REPORTS = "hospital_reports"
REPORT_RESUBMISSIONS = "report_resubmissions"
EXTRACT_CSV_LINES = "extract_csv_lines"
STATE_LOOKUP = "state_lookup"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan one table of a data folder."""
    return spark.read.parquet(table_path(data_dir, name))


def hospital_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, HOSPITAL_REPORTS)


def report_resubmissions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, REPORT_RESUBMISSIONS)


def extract_csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, EXTRACT_CSV_LINES)


def state_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, STATE_LOOKUP)
