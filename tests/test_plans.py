"""Physical-plan properties the jobs rely on for scale."""

from pyspark.sql import functions as F

from caretally import schema as S
from caretally.operators import cleaning as C
from caretally.plans import common, flows
from caretally.plans import covid_trends as T
from caretally.plans import summaries as Q
from caretally.sources.store import TableStore


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_summaries_broadcast_the_lookup_and_run_no_python(spark, sf001):
    lookup = common.lookup(spark, sf001)
    cleaned = common.cleaned_exact(spark, sf001, Q.MONTHLY_COVID_TREND_COLUMNS)
    for df in (Q.monthly_covid_trend(cleaned, lookup),
               Q.reports_by_state(common.raw_reports(spark, sf001), lookup)):
        plan = _plan(df)
        assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan
        assert "EvalPython" not in plan


def test_summary_scan_reads_only_needed_columns(spark, sf001):
    cleaned = common.cleaned_exact(spark, sf001, Q.MONTHLY_COVID_TREND_COLUMNS)
    plan = _plan(Q.monthly_covid_trend(cleaned, common.lookup(spark, sf001)))
    read = plan[plan.index("ReadSchema: struct<"):].split(">")[0]
    assert "adult_covid_patients_7_day_avg" in read and "total_beds_7_day_avg" not in read


def test_top_k_is_limited_before_the_shuffle(spark, sf001):
    cleaned = common.cleaned_dated(spark, sf001, [S.HOSPITAL_PK, S.ADULT_COVID_AVG])
    assert "WindowGroupLimit" in _plan(T.top_hospitals_by_covid_load(cleaned))


def test_year_filter_prunes_partitions(spark, sf001):
    store = TableStore.default(spark, "plan_case")
    subtypes = Q.hospital_subtypes(common.raw_reports(spark, sf001))
    flows.store_year_partitioned(store, {"hospital_subtypes": subtypes})
    one = store.table("hospital_subtypes").read(schema=subtypes.schema).where(F.col("year") == "2021")
    plan = _plan(one)
    assert "2021" in plan.split("PartitionFilters: [")[1].split("]")[0]
    assert one.count() == subtypes.where(F.col("year") == "2021").count()


def _jobs_for(spark, fn) -> int:
    sc = spark.sparkContext
    group = f"g{id(fn)}"
    sc.setJobGroup(group, "count jobs")
    try:
        fn()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    return len(sc.statusTracker().getJobIdsForGroup(group))


def test_cleaning_jobs_do_not_grow_with_columns(spark, sf001):
    raw = common.raw_reports(spark, sf001)
    wide = raw.select(*raw.columns, *[F.col(m).alias(f"{m}_copy") for m in S.NUMERIC_METRICS])
    counts = []
    for table in (raw, wide):
        typed = C.type_reports(table)
        metrics = S.metric_columns(table)
        counts.append(_jobs_for(spark, lambda: C.cleaning_statistics(typed, metrics, median=C.EXACT)))
    assert counts[0] == counts[1] <= 12
