"""Column names and roles of the weekly hospital report table.

The report table is wide and positional: the first eleven columns describe the
hospital and the week, every later column is a metric.  The roles are fixed
from the column order of the table *before* any column is dropped, so dropping
a sparse descriptor never turns a metric into a descriptor.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import types as T

DESCRIPTOR_COUNT = 11
SENTINEL = -999999.0

# Descriptor columns, in table order.
HOSPITAL_PK = "hospital_pk"
COLLECTION_WEEK = "collection_week"
STATE = "state"
CCN = "ccn"
HOSPITAL_NAME = "hospital_name"
ADDRESS = "address"
CITY = "city"
ZIP = "zip"
HOSPITAL_SUBTYPE = "hospital_subtype"
FIPS_CODE = "fips_code"
IS_METRO_MICRO = "is_metro_micro"

DESCRIPTORS = [
    HOSPITAL_PK, COLLECTION_WEEK, STATE, CCN, HOSPITAL_NAME, ADDRESS, CITY, ZIP,
    HOSPITAL_SUBTYPE, FIPS_CODE, IS_METRO_MICRO,
]

# Metric columns the summaries use.
TOTAL_BEDS = "total_beds_7_day_avg"
INPATIENT_BEDS_USED = "inpatient_beds_used_7_day_avg"
INPATIENT_BEDS_COVID = "inpatient_beds_covid_7_day_avg"
ADULT_COVID_AVG = "adult_covid_patients_7_day_avg"
ADULT_COVID_SUM = "adult_covid_patients_7_day_sum"
TOTAL_ICU_BEDS = "total_icu_beds_7_day_avg"
ICU_BEDS_USED = "icu_beds_used_7_day_avg"
ADULT_COVID_ADMITS = "adult_covid_admits_7_day_sum"
CHILD_ADMITS_0_4 = "child_admits_0_4_7_day_sum"
CHILD_ADMITS_5_11 = "child_admits_5_11_7_day_sum"
CHILD_ADMITS_12_17 = "child_admits_12_17_7_day_sum"
FLU_PATIENTS = "flu_patients_7_day_sum"
STAFF_VACC_DOSES = "staff_vacc_doses_all_7_day"

# The full raw layout: 11 descriptors, 22 numeric metrics and the geocoded
# address, which sits in a metric position although it is text.
NUMERIC_METRICS = [
    "total_beds_7_day_avg", "adult_inpatient_beds_7_day_avg",
    "inpatient_beds_used_7_day_avg", "adult_inpatient_used_7_day_avg",
    "inpatient_beds_covid_7_day_avg", "adult_covid_patients_7_day_avg",
    "adult_covid_patients_7_day_sum", "child_covid_patients_7_day_avg",
    "total_icu_beds_7_day_avg", "adult_icu_beds_7_day_avg",
    "icu_beds_used_7_day_avg", "adult_icu_beds_used_7_day_avg",
    "adult_covid_admits_7_day_sum", "adult_covid_admits_coverage",
    "child_admits_0_4_7_day_sum", "child_admits_5_11_7_day_sum",
    "child_admits_12_17_7_day_sum", "flu_patients_7_day_sum",
    "icu_flu_patients_7_day_sum", "staff_vacc_doses_all_7_day",
    "staff_vacc_doses_last_week", "total_beds_7_day_coverage",
]
GEOCODED_ADDRESS = "geocoded_hospital_address"
REPORT_COLUMNS = DESCRIPTORS + NUMERIC_METRICS + [GEOCODED_ADDRESS]

_TEXT = {HOSPITAL_PK, COLLECTION_WEEK, STATE, CCN, HOSPITAL_NAME, ADDRESS, CITY, ZIP,
         HOSPITAL_SUBTYPE, IS_METRO_MICRO, GEOCODED_ADDRESS}

RAW_REPORT_SCHEMA = T.StructType([
    T.StructField(c, T.StringType() if c in _TEXT else T.DoubleType(), True)
    for c in REPORT_COLUMNS
])

# Report key: one hospital in one week, compared as raw text.
REPORT_KEY = [HOSPITAL_PK, COLLECTION_WEEK]


def descriptor_columns(df: DataFrame) -> list[str]:
    """The first eleven columns of ``df`` (positional rule)."""
    return df.columns[:DESCRIPTOR_COUNT]


def metric_columns(df: DataFrame) -> list[str]:
    """Columns from the twelfth on (positional rule), fixed before any drop."""
    return df.columns[DESCRIPTOR_COUNT:]


def numeric_metric_columns(df: DataFrame) -> list[str]:
    """Metric-position columns whose stored type is numeric."""
    numeric = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType,
               T.DoubleType, T.DecimalType)
    return [f.name for f in df.schema.fields[DESCRIPTOR_COUNT:]
            if isinstance(f.dataType, numeric)]
