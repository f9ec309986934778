"""End-to-end flows: landed extract -> lake copy -> raw table -> cleaned table -> summaries.

* :func:`ingest_extract_to_lake` parses landed CSV lines into typed report
  rows and stores them as the lake copy (replacing the previous copy), and
  records the over-long lines it rejected.
* :func:`load_csv_folder` does the same for a folder of CSV files, splitting
  large files among tasks.
* :func:`load_raw_reports` appends the lake copy to the raw report table.
  Appending adds files to the table's current version; existing rows are
  never rewritten.
* :func:`refresh` rebuilds the cleaned table and then the nine summaries, in
  dependency order, stopping at the first failure.  Every table is replaced
  atomically (see :class:`~caretally.sources.store.VersionedTable`), so a
  reader never sees a partly written table.  With ``resume=True`` it skips
  tables a previous run over the same inputs already completed, and rebuilds
  any summary whose cleaned table was rewritten since.
* :func:`store_year_partitioned` stores the summaries with a year column
  partitioned by year, so a reader of one year scans only that year.

All tables of one flow live in one :class:`~caretally.sources.store.TableStore`.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caretally import schema as S
from caretally.operators.cleaning import EXACT, clean_reports
from caretally.plans import common
from caretally.plans import summaries as Q
from caretally.sources import extracts, tables
from caretally.sources.store import TableStore, VersionedTable, checkpoint_root

LAKE_EXTRACT = "lake_extract"
REJECTED_LINES = "rejected_extract_lines"
RAW_REPORTS = "raw_reports"
CLEAN_REPORTS = "clean_reports"

TABLE_LIST_SCHEMA = "table_name string, row_count bigint"


# --------------------------------------------------------------------------
# Extract -> lake -> raw table
# --------------------------------------------------------------------------

def ingest_extract_to_lake(spark: SparkSession, lines: DataFrame, store: TableStore) -> DataFrame:
    """Parse extract lines, store the lake copy and the rejected lines; return the lake copy."""
    parsed = extracts.parse_report_lines(spark, lines)
    store.table(REJECTED_LINES).commit(extracts.rejected_long_lines(lines))
    store.table(LAKE_EXTRACT).commit(parsed)
    return store.table(LAKE_EXTRACT).read(schema=parsed.schema)


def load_csv_folder(spark: SparkSession, path: str, store: TableStore) -> DataFrame:
    """Store the lake copy of a folder of CSV extracts; return it with each row's ``source_file``.

    The copy replaces the previous one.  Lines with more fields than their file's
    header are left out and stored by file and line number.
    """
    checkpoint_root(spark)
    folder = extracts.ExtractFolder(spark, path)
    headers = folder.headers()
    store.table(REJECTED_LINES).commit(folder.long_lines(headers))
    reports = folder.reports(headers)
    store.table(LAKE_EXTRACT).commit(reports)
    return store.table(LAKE_EXTRACT).read(schema=reports.schema)


def load_raw_reports(store: TableStore, lake: DataFrame) -> DataFrame:
    """Append the lake copy to the raw table (no de-duplication); return the raw table."""
    store.table(RAW_REPORTS).append(lake.select(*S.REPORT_COLUMNS))
    return store.table(RAW_REPORTS).read(schema=S.RAW_REPORT_SCHEMA)


def seed_raw_table(store: TableStore, path: str) -> None:
    """Start a new version of the stored raw table with the data in ``path``, left in place."""
    store.table(RAW_REPORTS).adopt(path, tag="seed")


# --------------------------------------------------------------------------
# Refresh of the cleaned table and the nine summaries
# --------------------------------------------------------------------------

def input_fingerprint(*frames: DataFrame, rule: str = "") -> str:
    """Identity of a run: its rule, and the path, size and age of each file it scans."""
    files = sorted({f for df in frames for f in df.inputFiles()})
    if files:
        scanned = frames[0].sparkSession.read.format("binaryFile").load(files)
        total = scanned.agg(F.sum(F.xxhash64("path", "length", "modificationTime")
                                  .cast("decimal(38,0)"))).first()[0]
        rule = f"{rule}|{total}"
    return hashlib.sha256(rule.encode()).hexdigest()[:16]


def refresh(spark: SparkSession, raw: DataFrame, lookup: DataFrame, store: TableStore,
            resume: bool = False, median: str = EXACT, summaries: list[str] | None = None,
            on_table: Callable[[str], None] | None = None) -> DataFrame:
    """Rebuild the cleaned table and the nine summaries; one (table_name, row_count) per table.

    ``summaries`` limits the run to those named.  Any failing step raises and stops the run.  ``on_table`` is called after
    each table is committed (progress reporting).  With ``resume``, tables
    already committed by a run over the same inputs are kept, as long as the
    cleaned table they were built from is still current.
    """
    run = input_fingerprint(raw, lookup, rule=median)
    counts: dict[str, int] = {}

    cleaned_table = VersionedTable(store, CLEAN_REPORTS)
    last = cleaned_table.latest()
    if resume and last is not None and last["tag"] == run:
        counts[CLEAN_REPORTS] = last["rows"]
    else:
        cleaned, _ = clean_reports(raw, median=median)
        counts[CLEAN_REPORTS] = cleaned_table.commit(cleaned, tag=run)
        last = cleaned_table.latest()
        if on_table:
            on_table(CLEAN_REPORTS)
    cleaned_version = f"{run}:{last['version']}"

    stored_cleaned = cleaned_table.read()
    builders = Q.build_summaries(raw, stored_cleaned, lookup)
    for name in summaries or Q.SUMMARY_NAMES:
        table = VersionedTable(store, name)
        tag = run if name in Q.RAW_READERS else cleaned_version
        done = table.latest() if resume else None
        if done is not None and done["tag"] == tag:
            counts[name] = done["rows"]
            continue
        counts[name] = table.commit(builders[name](), tag=tag)
        if on_table:
            on_table(name)
    return spark.createDataFrame([(n, int(c)) for n, c in counts.items()], TABLE_LIST_SCHEMA)


def read_refreshed(store: TableStore, name: str) -> DataFrame:
    """The current contents of a table written by :func:`refresh`."""
    return VersionedTable(store, name).read()


# --------------------------------------------------------------------------
# Year-partitioned storage of the summaries
# --------------------------------------------------------------------------

PARTITIONED = ["monthly_covid_trend", "hospital_subtypes", "bed_utilization",
               "vaccination_timeline", "influenza_vs_covid", "reports_by_state",
               "reports_by_hospital"]
UNPARTITIONED = ["metro_split", "pediatric_admissions"]


def store_year_partitioned(store: TableStore, summaries: dict[str, DataFrame]) -> DataFrame:
    """Store summaries, those with a year partitioned by it; one row per (table, year).

    Tables are read back with their own schema, so ``year`` keeps its type
    (text or int) and its column position.
    """
    parts = []
    for name, df in summaries.items():
        table = store.table(name)
        if name in PARTITIONED:
            table.commit(df, partition_by=["year"])
            back = table.read(schema=df.schema)
            parts.append(back.groupBy("year").agg(F.count(F.lit(1)).alias("row_count"))
                         .select(F.lit(name).alias("table_name"),
                                 F.col("year").cast("string").alias("year"), "row_count"))
        else:
            table.commit(df)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# --------------------------------------------------------------------------
# Jobs over a data folder
# --------------------------------------------------------------------------

def run_ingest_extract_to_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    store = TableStore.default(spark, "ingest")
    return ingest_extract_to_lake(spark, tables.extract_csv_lines(spark, data_dir), store)


def run_extract_line_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    return extracts.line_errors(tables.extract_csv_lines(spark, data_dir))


def run_load_raw_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the landed extract into a working copy of the raw table seeded from hospital_reports."""
    store = TableStore.default(spark, "load")
    lake = ingest_extract_to_lake(spark, tables.extract_csv_lines(spark, data_dir), store)
    seed_raw_table(store, tables.table_path(data_dir, tables.HOSPITAL_REPORTS))
    return load_raw_reports(store, lake)


def run_refresh_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    store = TableStore.default(spark, "refresh")
    return refresh(spark, common.raw_reports(spark, data_dir), common.lookup(spark, data_dir),
                   store)


def run_resume_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    store = TableStore.default(spark, "resumable_refresh")
    return refresh(spark, common.raw_reports(spark, data_dir), common.lookup(spark, data_dir),
                   store, resume=True)


def run_refresh_from_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract -> lake copy -> raw table (seeded from hospital_reports) -> refresh."""
    store = TableStore.default(spark, "refresh_from_extract")
    lake = ingest_extract_to_lake(spark, tables.extract_csv_lines(spark, data_dir), store)
    lake_rows = lake.count()
    seed_raw_table(store, tables.table_path(data_dir, tables.HOSPITAL_REPORTS))
    raw = load_raw_reports(store, lake)
    raw_rows = raw.count()
    refreshed = refresh(spark, raw, common.lookup(spark, data_dir), store.child("tables"))
    head = spark.createDataFrame([(LAKE_EXTRACT, lake_rows), (RAW_REPORTS, raw_rows)],
                                 TABLE_LIST_SCHEMA)
    return head.unionByName(refreshed)


def run_year_partitioned_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = common.raw_reports(spark, data_dir)
    lookup = common.lookup(spark, data_dir)
    # One cleaning for all five cleaned-table summaries: a column's cleaned
    # values depend only on its own statistics.
    needed = list(dict.fromkeys(Q.MONTHLY_COVID_TREND_COLUMNS + Q.BED_UTILIZATION_COLUMNS
                                + Q.INFLUENZA_COLUMNS + Q.METRO_SPLIT_COLUMNS
                                + Q.PEDIATRIC_COLUMNS))
    cleaned = common.cleaned_exact(spark, data_dir, needed)
    summaries = {
        "monthly_covid_trend": Q.monthly_covid_trend(cleaned, lookup),
        "hospital_subtypes": Q.hospital_subtypes(raw),
        "bed_utilization": Q.bed_utilization(cleaned, lookup),
        "vaccination_timeline": Q.vaccination_timeline(raw),
        "influenza_vs_covid": Q.influenza_vs_covid(cleaned),
        "reports_by_state": Q.reports_by_state(raw, lookup),
        "reports_by_hospital": Q.reports_by_hospital(raw, lookup),
        "metro_split": Q.metro_split(cleaned, lookup),
        "pediatric_admissions": Q.pediatric_admissions(cleaned),
    }
    return store_year_partitioned(TableStore.default(spark, "by_year"), summaries)
