"""Transfer options, the hospital dimension and wave lags, against SQL and brute force."""

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from caretally import schema as S
from caretally.operators.nearest import nearest
from caretally.plans import common, covid_trends, hospitals, resubmissions

from support import assert_same_rows, spark_rows, sql_rows


@pytest.mark.parametrize("job, sql", [
    (hospitals.run_icu_transfer_options, hospitals.ICU_TRANSFER_OPTIONS_SQL),
    (hospitals.run_hospital_dimension_history, hospitals.HOSPITAL_DIMENSION_HISTORY_SQL),
    (hospitals.run_gap_filled_hospital_weeks, hospitals.GAP_FILLED_HOSPITAL_WEEKS_SQL),
    (hospitals.run_hospital_peer_benchmark, hospitals.HOSPITAL_PEER_BENCHMARK_SQL),
    (resubmissions.run_covid_totals_as_known, resubmissions.COVID_TOTALS_AS_KNOWN_SQL),
    (covid_trends.run_state_wave_lags, covid_trends.STATE_WAVE_LAGS_SQL)])
@pytest.mark.parametrize("folder", ["odd", "sf001"])
def test_jobs_equal_reference_sql(spark, request, job, sql, folder):
    data_dir = request.getfixturevalue(folder)
    got = job(spark, data_dir)
    assert_same_rows(spark_rows(got), sql_rows(data_dir, sql), job.__name__)


def _km(a, b):
    (lon1, lat1), (lon2, lat2) = a, b
    p, q = math.radians(lat1), math.radians(lat2)
    h = (math.sin((q - p) / 2) ** 2
         + math.cos(p) * math.cos(q) * math.sin(math.radians(lon2 - lon1) / 2) ** 2)
    return 2 * 6371 * math.asin(math.sqrt(min(1, h)))


def test_nearest_equals_brute_force(spark):
    # Made-up places: a dense town, the poles, both sides of the date line, equal places, and
    # a week with too few of them.
    draw = random.Random(4)
    spots = [(180.0, 10.0), (-179.9, 10.0), (0.0, 90.0), (77.0, -90.0), (5.0, 5.0), (5.0, 5.0),
             (5.0, 5.0), (5.0, 5.0)]
    spots += [(draw.uniform(-180, 180), math.degrees(math.asin(draw.uniform(-1, 1))))
              for _ in range(60)]
    spots += [(7 + draw.random() / 10, 50 + draw.random() / 10) for _ in range(60)]
    places = [(w, f"h{i:03d}", *p, i) for w in (1, 2) for i, p in enumerate(spots)
              if w == 1 or i < 2]
    seekers = [(w, f"s{i:03d}", *p) for w in (1, 2, 3) for i, p in enumerate(spots)]
    got = nearest(spark.createDataFrame(seekers, "week int, pk string, lon double, lat double"),
                  spark.createDataFrame(places, "week int, pk string, lon double, lat double, "
                                                "beds int"), ["week"], "pk", 3)
    expected = []
    for week, pk, *spot in seekers:
        near = sorted((_km(spot, p[2:4]), p[1], p[4]) for p in places if p[0] == week)[:3]
        expected += [(week, pk, rank, to, km, beds)
                     for rank, (km, to, beds) in enumerate(near, 1)]
    assert_same_rows(spark_rows(got), expected, "nearest")


def test_periods_neither_overlap_nor_leave_gaps(spark, sf001):
    rows = spark_rows(hospitals.hospital_dimension_history(common.raw_reports(spark, sf001))
                      .orderBy(S.HOSPITAL_PK, "valid_from"))
    for one, other in zip(rows[:-1], rows[1:]):
        if one[0] == other[0]:
            assert one[2] + dt.timedelta(days=1) == other[1] and one[3:] != other[3:]
        else:
            assert one[2] is None


def test_returning_values_start_a_new_period(spark):
    # Made-up reports of one hospital: renamed, unnamed, and back to the first name.
    weeks = [("2021/01/01", None), ("2021/01/08", " A "), ("2021/01/08", "A"), ("2021/01/29", None),
             ("2021/02/05", "B"), ("2021/02/12", "A"), ("2021/02/30", "C")]
    raw = spark.createDataFrame([("1", w, n, "ny ", None) for w, n in weeks],
                                f"{S.HOSPITAL_PK} string, {S.COLLECTION_WEEK} string, "
                                f"{S.HOSPITAL_NAME} string, state string, "
                                f"{S.HOSPITAL_SUBTYPE} string")
    day = dt.date
    assert sorted(spark_rows(hospitals.hospital_dimension_history(raw))) == [
        ("1", day(2021, 1, 1), day(2021, 2, 4), "A", "NY", None),
        ("1", day(2021, 2, 5), day(2021, 2, 11), "B", "NY", None),
        ("1", day(2021, 2, 12), None, "A", "NY", None)]


def test_lags_find_shifted_waves_at_any_scale(spark):
    start = dt.date(2021, 1, 1)
    wave = [100 + 50 * math.sin(i / 5) + (i * 7919 % 13) for i in range(80)]
    # Made-up series: B follows A by three weeks, C leads it by two, D never changes.
    rows = [(s, start + dt.timedelta(weeks=i), v) for s, series in {
        "A": wave, "B": wave[:3] + wave[:-3], "C": wave[2:], "D": [5.0] * 80}.items()
        for i, v in enumerate(series) if i != 40]
    weekly = spark.createDataFrame(rows, f"state string, {S.COLLECTION_WEEK} date, weekly double")
    found = {r[:2]: r[2:] for r in spark_rows(covid_trends.state_wave_lags(weekly))}
    assert {k: v[0] for k, v in found.items()} == {("A", "B"): 3, ("A", "C"): -2, ("B", "C"): -5}
    assert all(v[1] > 0.999 for v in found.values())
    scaled = weekly.withColumn("weekly", F.when(F.col("state") == "A", F.col("weekly") * 1e9)
                               .otherwise(F.col("weekly")))
    assert_same_rows(spark_rows(covid_trends.state_wave_lags(scaled)),
                     [(*k, *v) for k, v in found.items()], "scaled")


def test_peers_across_blocks(spark, sf001):
    raw = common.raw_reports(spark, sf001)
    assert_same_rows(spark_rows(hospitals.hospital_peer_benchmark(raw, peers=3, block=7)),
                     spark_rows(hospitals.hospital_peer_benchmark(raw, peers=3)), "blocks")


def test_peers_are_ranked_from_stored_sizes(spark, monkeypatch):
    rank, plans = hospitals.running_total, []

    def ranked(rows, *args, **kwargs):
        plans.append(rows._jdf.queryExecution().optimizedPlan().toString())
        return rank(rows, *args, **kwargs)

    monkeypatch.setattr(hospitals, "running_total", ranked)
    # Made-up reports: a repeated week, a suppressed value, a missing id and an impossible week.
    raw = spark.createDataFrame(
        [("a", "2021/01/01", 10.0, 5.0), ("a", "2021/01/01", 10.0, 5.0), ("a", "2021/01/08", 30.0, 3.0),
         ("b", "2021/01/01", 20.0, None), ("b", "2021/01/01", -999999.0, 15.0),
         ("b", "2021/02/30", 90.0, 90.0), (None, "2021/01/01", 10.0, 9.0), ("c", "2021/01/01", 0.0, 1.0)],
        f"{S.HOSPITAL_PK} string, {S.COLLECTION_WEEK} string, {S.TOTAL_BEDS} double, "
        f"{S.INPATIENT_BEDS_USED} double").withColumns({
            S.HOSPITAL_NAME: F.lit("A"), S.STATE: F.lit("NY"), S.HOSPITAL_SUBTYPE: F.lit("Short Term")})
    assert_same_rows(spark_rows(hospitals.hospital_peer_benchmark(raw)),
                     [("a", "Short Term", 10.0, 0.2, 1, 0.75), ("b", "Short Term", 20.0, 0.75, 1, 0.2)],
                     "peers")
    assert len(plans) == 1 and "Join" not in plans[0] and "Aggregate" not in plans[0]


def test_history_looks_ahead_once_per_hospital(spark):
    # Made-up reports of one hospital, whose name is known from the third week on.
    raw = spark.createDataFrame(
        [("1", f"2021/01/{7 * i + 1:02d}", name) for i, name in enumerate([None, None, "A", None, "B"])],
        f"{S.HOSPITAL_PK} string, {S.COLLECTION_WEEK} string, {S.HOSPITAL_NAME} string").withColumns({
            S.STATE: F.lit("NY"), S.HOSPITAL_SUBTYPE: F.lit(None).cast("string")})
    history = hospitals.hospital_dimension_history(raw)
    day = dt.date
    assert sorted(spark_rows(history)) == [("1", day(2021, 1, 1), day(2021, 1, 28), "A", "NY", None),
                                           ("1", day(2021, 1, 29), None, "B", "NY", None)]
    # A frame from each row to the end is read anew for each row.
    plan = history._jdf.queryExecution().optimizedPlan().toString()
    assert "currentrow$(), unboundedfollowing$()" not in plan and "unboundedfollowing$()" in plan
