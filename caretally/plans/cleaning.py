"""Jobs that build and explain the cleaned report table.

``clean_reports`` is the project's rule (approximate median, sentinels
included).  ``clean_reports_exact`` uses the exact lower median and is the
form every cleaned-table summary is defined on; ``clean_reports_excluding_
sentinels`` takes the median over the values that are not sentinels.  The
profile jobs expose the statistics behind the rule: NULL fractions (which
columns are dropped), sentinel rates, and the medians themselves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from caretally import schema as S
from caretally.operators import cleaning as C
from caretally.operators import medians as M
from caretally.plans import common


def run_clean_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the raw reports with the approximate median and store the table."""
    cleaned, _ = C.clean_reports(common.raw_reports(spark, data_dir), median=C.APPROX)
    return common.store_and_read(spark, cleaned, "clean_reports")


def run_clean_reports_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    cleaned, _ = C.clean_reports(common.raw_reports(spark, data_dir), median=C.EXACT)
    return cleaned


def run_clean_reports_excluding_sentinels(spark: SparkSession, data_dir: str) -> DataFrame:
    cleaned, _ = C.clean_reports(common.raw_reports(spark, data_dir), median=C.EXACT,
                                 exclude_sentinel=True)
    return cleaned


def run_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL count and fraction of every column after typing."""
    return C.null_profile(C.type_reports(common.raw_reports(spark, data_dir)))


def run_sentinel_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sentinel rate of every metric-position column after typing."""
    raw = common.raw_reports(spark, data_dir)
    return C.sentinel_profile(C.type_reports(raw), S.metric_columns(raw))


def _kept_metrics(stats: C.CleaningStats) -> list[str]:
    return [m for m in stats.metrics if m not in stats.dropped]


def metric_medians(raw: DataFrame) -> DataFrame:
    """Approximate median (sentinels included) of each metric cleaning keeps."""
    spark = raw.sparkSession
    typed = C.type_reports(raw)
    stats = C.cleaning_statistics(typed, S.metric_columns(raw), median=C.APPROX)
    rows = [(m, None if stats.medians[m] is None else float(stats.medians[m]))
            for m in _kept_metrics(stats)]
    return spark.createDataFrame(rows, "column_name string, median double")


def exact_metric_medians(raw: DataFrame) -> DataFrame:
    """Exact lower median of each kept metric, with and without the sentinels.

    One pass counts the NULLs, another finds both medians of every kept column.
    """
    spark = raw.sparkSession
    typed = C.type_reports(raw)
    metrics = S.metric_columns(raw)
    row = typed.agg(F.count(F.lit(1)).alias("rows"),
                    *[F.count(F.col(m)).alias(f"nn{i}") for i, m in enumerate(metrics)]).first()
    kept = [i for i, m in enumerate(metrics) if row["rows"] == 0
            or (row["rows"] - row[f"nn{i}"]) / row["rows"] <= C.DEFAULT_THRESHOLD]
    values = {}
    for i in kept:
        values[f"w{i}"] = F.col(metrics[i])
        values[f"x{i}"] = F.when(F.col(metrics[i]) != F.lit(S.SENTINEL), F.col(metrics[i]))
    medians = M.lower_medians(typed, values)
    rows = [(metrics[i], medians[f"w{i}"], medians[f"x{i}"]) for i in kept]
    schema = T.StructType([T.StructField("column_name", T.StringType()),
                           T.StructField("median_with_sentinels", T.DoubleType()),
                           T.StructField("median_without_sentinels", T.DoubleType())])
    return spark.createDataFrame(
        [(c, None if a is None else float(a), None if b is None else float(b)) for c, a, b in rows],
        schema)


def run_metric_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    return metric_medians(common.raw_reports(spark, data_dir))


def run_exact_metric_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    return exact_metric_medians(common.raw_reports(spark, data_dir))


# --------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) over the raw table, used to check the jobs.
# CLEANED_REPORTS_EXACT_CTE defines ``cleaned``: the typed columns the
# summaries use, each sentinel replaced by the exact lower median of its
# column (sentinels included).  Summaries append their SELECT to it.
# --------------------------------------------------------------------------

def integer_sql(text: str) -> str:
    """The integer part of a text that is a decimal number, else NULL."""
    return (f"CASE WHEN regexp_full_match({text}, '\\s*[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)\\s*')"
            f" THEN TRY_CAST(trunc(TRY_CAST(trim({text}) AS DOUBLE)) AS INTEGER) END")


_CLEANED_METRICS_SQL = [
    "total_beds_7_day_avg", "inpatient_beds_used_7_day_avg", "inpatient_beds_covid_7_day_avg",
    "adult_covid_patients_7_day_avg", "adult_covid_patients_7_day_sum",
    "total_icu_beds_7_day_avg", "icu_beds_used_7_day_avg", "adult_covid_admits_7_day_sum",
    "child_admits_0_4_7_day_sum", "child_admits_5_11_7_day_sum",
    "child_admits_12_17_7_day_sum", "flu_patients_7_day_sum", "staff_vacc_doses_all_7_day",
    "adult_inpatient_beds_7_day_avg", "adult_inpatient_used_7_day_avg",
]

CLEANED_REPORTS_EXACT_CTE = (
    "WITH typed AS (\n  SELECT\n"
    f"    {integer_sql('hospital_pk')} AS hospital_pk,\n"
    "    CASE WHEN regexp_full_match(collection_week, '[0-9]{4}/[0-9]{2}/[0-9]{2}')\n"
    "         THEN CAST(try_strptime(collection_week, '%Y/%m/%d') AS DATE) END AS collection_week,\n"
    "    state, hospital_name, hospital_subtype,\n"
    "    CASE lower(is_metro_micro) WHEN 'true' THEN true WHEN 'false' THEN false END AS is_metro_micro,\n"
    + ",\n".join(f"    CAST(CAST({m} AS FLOAT) AS DOUBLE) AS {m}" for m in _CLEANED_METRICS_SQL)
    + "\n  FROM hospital_reports\n),\nmed AS (\n  SELECT\n"
    + ",\n".join(f"    quantile_disc({m}, 0.5) AS {m}" for m in _CLEANED_METRICS_SQL)
    + "\n  FROM typed\n),\ncleaned AS (\n  SELECT t.hospital_pk, t.collection_week, t.state,"
      " t.hospital_name, t.hospital_subtype, t.is_metro_micro,\n"
    + ",\n".join(f"    CASE WHEN t.{m} = -999999 THEN m.{m} ELSE t.{m} END AS {m}"
                 for m in _CLEANED_METRICS_SQL)
    + "\n  FROM typed t CROSS JOIN med m\n)\n"
)

_TYPED_REPORTS_SQL = (
    "SELECT\n"
    f"    {integer_sql('hospital_pk')} AS hospital_pk,\n"
    "    CASE WHEN regexp_full_match(collection_week, '[0-9]{4}/[0-9]{2}/[0-9]{2}')\n"
    "         THEN CAST(try_strptime(collection_week, '%Y/%m/%d') AS DATE) END AS collection_week,\n"
    "    state, ccn, hospital_name, address, city,\n"
    f"    {integer_sql('zip')} AS zip,\n"
    "    hospital_subtype,\n"
    "    CASE WHEN fips_code >= -2147483648 AND fips_code < 2147483648\n"
    "         THEN CAST(trunc(fips_code) AS INTEGER) END AS fips_code,\n"
    "    CASE lower(is_metro_micro) WHEN 'true' THEN true WHEN 'false' THEN false END\n"
    "      AS is_metro_micro,\n"
    + ",\n".join(f"    CAST(CAST({m} AS FLOAT) AS DOUBLE) AS {m}" for m in S.NUMERIC_METRICS)
    + ",\n    TRY_CAST(geocoded_hospital_address AS FLOAT) AS geocoded_hospital_address\n"
    "  FROM hospital_reports"
)

NULL_PROFILE_SQL = (
    "WITH typed AS (\n" + _TYPED_REPORTS_SQL + "\n),\n"
    "counts AS (\n  SELECT count(*) AS row_count,\n"
    + ",\n".join(f"    count({c}) AS {c}" for c in S.REPORT_COLUMNS)
    + "\n  FROM typed\n),\ncols(column_name, position) AS (VALUES "
    + ", ".join(f"('{c}', {i + 1})" for i, c in enumerate(S.REPORT_COLUMNS))
    + ")\nSELECT c.column_name, CAST(c.position AS INTEGER) AS position,\n"
    "       n.row_count - n.non_null AS null_count, n.row_count,\n"
    "       (n.row_count - n.non_null) / NULLIF(n.row_count, 0) AS null_fraction,\n"
    "       coalesce((n.row_count - n.non_null) / NULLIF(n.row_count, 0) > 0.5, false) AS dropped\n"
    "FROM cols c JOIN (\n  SELECT row_count, column_name, non_null FROM counts\n"
    "  UNPIVOT (non_null FOR column_name IN ("
    + ", ".join(S.REPORT_COLUMNS) + "))\n) n USING (column_name)\n"
)

_METRIC_POSITIONS = S.NUMERIC_METRICS + [S.GEOCODED_ADDRESS]

SENTINEL_PROFILE_SQL = (
    "WITH typed AS (\n" + _TYPED_REPORTS_SQL + "\n)\n"
    + "\nUNION ALL\n".join(
        f"SELECT '{m}' AS column_name, count({m}) AS non_null_count,\n"
        f"       count(*) FILTER (WHERE {m} = -999999) AS sentinel_count,\n"
        f"       count(*) FILTER (WHERE {m} = -999999) / NULLIF(count({m}), 0) AS sentinel_fraction,\n"
        f"       count({m}) > 0 AND 2 * count(*) FILTER (WHERE {m} = -999999) >= count({m})"
        f" AS median_is_sentinel\nFROM typed"
        for m in _METRIC_POSITIONS)
    + "\n"
)

EXACT_METRIC_MEDIANS_SQL = (
    "WITH typed AS (\n" + _TYPED_REPORTS_SQL + "\n)\n"
    + "\nUNION ALL\n".join(
        f"SELECT '{m}' AS column_name, quantile_disc({m}, 0.5) AS median_with_sentinels,\n"
        f"       quantile_disc(CASE WHEN {m} <> -999999 THEN {m} END, 0.5)"
        f" AS median_without_sentinels\nFROM typed\n"
        f"HAVING count(*) = 0 OR (count(*) - count({m})) / count(*) <= 0.5"
        for m in _METRIC_POSITIONS)
    + "\n"
)
