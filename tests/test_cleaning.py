"""Cleaning rule on small made-up reports, and median accuracy on real ones."""

import math

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from caretally import schema as S
from caretally.operators import cleaning as C
from caretally.operators import medians as M
from caretally.plans import cleaning as CL
from caretally.plans import common
from caretally.plans import summaries as Q

from support import sql_rows

SENT = S.SENTINEL


def _reports(spark, rows):
    """Made-up reports in the raw layout; ``rows`` give (pk, week, state, flag, zip, fips, m1, m2)."""
    full = []
    for pk, week, state, flag, zipc, fips, m1, m2 in rows:
        r = {c: None for c in S.REPORT_COLUMNS}
        r.update({S.HOSPITAL_PK: pk, S.COLLECTION_WEEK: week, S.STATE: state,
                  S.IS_METRO_MICRO: flag, S.ZIP: zipc, S.FIPS_CODE: fips,
                  S.HOSPITAL_NAME: "Alder", S.CCN: "c", S.ADDRESS: "a", S.CITY: "x",
                  S.HOSPITAL_SUBTYPE: "Short Term", S.TOTAL_BEDS: m1, S.ADULT_COVID_AVG: m2})
        for m in S.NUMERIC_METRICS:
            if m not in (S.TOTAL_BEDS, S.ADULT_COVID_AVG):
                r[m] = 1.0
        r[S.GEOCODED_ADDRESS] = "POINT (1 2)"
        full.append(tuple(r[c] for c in S.REPORT_COLUMNS))
    return spark.createDataFrame(full, S.RAW_REPORT_SCHEMA)


def test_typing_rules(spark):
    raw = _reports(spark, [
        ("010001", "2021/01/01", "AA", "TRUE", "00501", 1001.9, 10.1, 1.0),
        ("123.7", "2021/02/30", "AA", "maybe", "12345-6789", None, 1.0, 1.0),
        ("12345F", "2021-03-05", "AA", "false", "+42", 3e10, 1.0, 1.0),
        ("-7", "2021/2/05", "AA", None, "9999999999", -5.5, 1.0, 1.0),
    ])
    rows = C.type_reports(raw).select(S.HOSPITAL_PK, S.COLLECTION_WEEK, S.IS_METRO_MICRO, S.ZIP,
                                      S.FIPS_CODE, S.TOTAL_BEDS, S.GEOCODED_ADDRESS).collect()
    import datetime as dt

    assert [tuple(r) for r in rows] == [
        (10001, dt.date(2021, 1, 1), True, 501, 1001, 10.100000381469727, None),
        (123, None, None, None, None, 1.0, None),
        (None, None, False, 42, None, 1.0, None),
        (-7, None, None, None, -5, 1.0, None),
    ]


def test_sentinel_majority_keeps_sentinels_unless_excluded(spark):
    raw = _reports(spark, [("1", "2021/01/01", "AA", "true", "1", 1.0, m, 1.0)
                           for m in (SENT, SENT, 5.0, 7.0)])
    for median in (C.APPROX, C.EXACT):
        cleaned, stats = C.clean_reports(raw, median=median)
        assert stats.medians[S.TOTAL_BEDS] == SENT
        assert sorted(r[0] for r in cleaned.select(S.TOTAL_BEDS).collect()) == [SENT, SENT, 5.0, 7.0]
    cleaned, _ = C.clean_reports(raw, median=C.EXACT, exclude_sentinel=True)
    assert sorted(r[0] for r in cleaned.select(S.TOTAL_BEDS).collect()) == [5.0, 5.0, 5.0, 7.0]


def test_sparse_columns_drop_and_null_is_not_sentinel(spark):
    raw = _reports(spark, [("1", "2021/01/01", "AA", "true", "1", 1.0, m, None)
                           for m in (SENT, 2.0, 3.0, None)])
    cleaned, stats = C.clean_reports(raw, median=C.EXACT)
    assert S.ADULT_COVID_AVG in stats.dropped and S.GEOCODED_ADDRESS in stats.dropped
    assert S.ADULT_COVID_AVG not in cleaned.columns
    assert S.TOTAL_BEDS in cleaned.columns       # exactly half NULL is kept
    assert sorted((r[0] for r in cleaned.select(S.TOTAL_BEDS).collect()),
                  key=lambda v: (v is not None, v)) == [None, 2.0, 2.0, 3.0]


def test_empty_table_keeps_every_column(spark):
    raw = spark.createDataFrame([], S.RAW_REPORT_SCHEMA)
    cleaned, stats = C.clean_reports(raw, median=C.EXACT)
    assert cleaned.columns == S.REPORT_COLUMNS and stats.dropped == []
    assert Q.monthly_covid_trend(cleaned, spark.createDataFrame(
        [("AA", "Aland")], "state_abbreviation string, full_name string")).count() == 0


def test_nan_is_a_value_not_null(spark):
    raw = _reports(spark, [("1", "2021/01/01", "AA", "true", "1", 1.0, m, 1.0)
                           for m in (1.0, float("nan"), float("nan"), float("nan"))])
    cleaned, stats = C.clean_reports(raw, median=C.APPROX)
    assert S.TOTAL_BEDS in cleaned.columns


def test_exact_medians_match_duckdb(spark, sf001):
    got = {r["column_name"]: r for r in CL.run_exact_metric_medians(spark, sf001).collect()}
    for c, r in got.items():
        want = sql_rows(sf001, f"""
            SELECT quantile_disc(CAST(CAST({c} AS FLOAT) AS DOUBLE), 0.5),
                   quantile_disc(CASE WHEN {c} <> -999999 THEN CAST(CAST({c} AS FLOAT) AS DOUBLE) END, 0.5)
            FROM hospital_reports""")[0]
        assert (r["median_with_sentinels"], r["median_without_sentinels"]) == want, c


def test_approx_medians_within_rank_error(spark, sf001):
    got = dict((r[0], r[1]) for r in CL.run_metric_medians(spark, sf001).collect())
    for c, med in got.items():
        vals = sorted(v for (v,) in sql_rows(
            sf001, f"SELECT CAST(CAST({c} AS FLOAT) AS DOUBLE) FROM hospital_reports WHERE {c} IS NOT NULL"))
        n = len(vals)
        r = math.ceil(n / 2)
        lo, hi = max(1, math.floor(r - 0.001 * n)), min(n, math.ceil(r + 0.001 * n))
        assert med in set(vals[lo - 1:hi]), c


def test_cleaned_table_matches_exact_reference(spark, sf001):
    cleaned = CL.run_clean_reports_exact(spark, sf001)
    assert cleaned.count() == common.raw_reports(spark, sf001).count()
    cols = [S.TOTAL_BEDS, S.ADULT_COVID_AVG, S.FLU_PATIENTS]
    got = sorted(tuple(r) for r in cleaned.select(*[F.sum(c).alias(c) for c in cols]).collect())
    want = sql_rows(sf001, Q.CLEANED_REPORTS_EXACT_CTE + "SELECT " + ", ".join(
        f"sum({c})" for c in cols) + " FROM cleaned")
    assert all(abs(a - b) < 1e-6 * max(1, abs(b)) for a, b in zip(got[0], want[0]))
    assert isinstance(cleaned.schema[S.HOSPITAL_PK].dataType, T.IntegerType)


@pytest.mark.parametrize("exclude", [False, True])
def test_cleaned_keeps_row_count_and_order_of_columns(spark, odd, exclude):
    raw = common.raw_reports(spark, odd)
    cleaned, stats = C.clean_reports(raw, median=C.EXACT, exclude_sentinel=exclude)
    assert cleaned.count() == raw.count()
    assert cleaned.columns == [c for c in raw.columns if c not in stats.dropped]


def _jobs(spark, work) -> int:
    """How many Spark jobs ``work`` starts."""
    group = f"count-{work}"
    spark.sparkContext.setJobGroup(group, group)
    work()
    jobs = len(spark.sparkContext.statusTracker().getJobIdsForGroup(group))
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    return jobs


def test_exact_medians_take_the_same_steps_for_any_distribution(spark):
    # Made-up columns: all values distinct, one value dominating, few values, none.
    df = spark.range(0, 20_001).select(
        ((F.col("id") * 7919) % 20_001).cast("double").alias("distinct"),
        F.when(F.col("id") % 10 < 9, -999999.0).otherwise(F.col("id")).alias("dominated"),
        F.when(F.col("id") % 2 == 0, F.col("id") % 3).cast("double").alias("few"),
        F.lit(None).cast("double").alias("none"))
    found = {}
    jobs = {c: _jobs(spark, lambda c=c: found.update(M.lower_medians(df, {c: F.col(c)})))
            for c in df.columns}
    assert found == {"distinct": 10_000.0, "dominated": -999999.0, "few": 1.0, "none": None}
    assert jobs["distinct"] == jobs["dominated"] == jobs["few"]


def test_grouped_median_with_a_hot_group(spark):
    # Made-up groups: one hot group of 30,000 values, many small ones with ties, a NULL group.
    hot = spark.range(0, 30_000).select(F.lit("hot").alias("g"),
                                        ((F.col("id") * 37) % 29_989).cast("double").alias("x"))
    small = spark.range(0, 3_000).select(
        F.when(F.col("id") % 300 > 0, (F.col("id") % 300).cast("string")).alias("g"),
        (F.col("id") % 7).cast("double").alias("x"))
    df = hot.unionByName(small)
    values = {}
    for g, x in df.collect():
        values.setdefault(g, []).append(x)
    want = {g: sorted(v)[(len(v) + 1) // 2 - 1] for g, v in values.items()}
    assert dict(M.grouped_lower_median(df, ["g"], "x", "m").collect()) == want
