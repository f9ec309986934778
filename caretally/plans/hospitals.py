"""Hospitals over time and beside each other.

A dimension table with history, complete weekly series, occupancy beside that of similar
hospitals, and where to transfer intensive care patients.

Reports repeat and disagree: a hospital-week may be filed several times.  All jobs first
reduce the reports to one row per hospital and week, so repeated reports change nothing
and later steps see at most one row per hospital and week of history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from caretally import schema as S
from caretally.functions.casts import week_date
from caretally.operators.filters import reported_value
from caretally.operators.nearest import nearest
from caretally.operators.running import running_total
from caretally.plans import common
from caretally.sources.store import stored

TRANSFER_OPTIONS = 3
ATTRIBUTES = [S.HOSPITAL_NAME, S.STATE, S.HOSPITAL_SUBTYPE]

_NUMBER = r"([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)"
POINT_TEXT = rf"^\s*POINT\s*\(\s*{_NUMBER}\s+{_NUMBER}\s*\)\s*$"


def icu_transfer_options(raw: DataFrame, options: int = TRANSFER_OPTIONS) -> DataFrame:
    """The nearest hospitals with a free ICU bed, for each hospital-week without one.

    A hospital is full when all its ICU beds are in use, and has room with at least
    one bed free.  Hospital-weeks without both figures or a readable place are left out.
    """
    place = F.min(S.GEOCODED_ADDRESS)
    weeks = (raw.select(S.HOSPITAL_PK, week_date(S.COLLECTION_WEEK).alias(S.COLLECTION_WEEK),
                        S.TOTAL_ICU_BEDS, S.ICU_BEDS_USED, S.GEOCODED_ADDRESS)
             .where(F.col(S.COLLECTION_WEEK).isNotNull())
             .groupBy(S.HOSPITAL_PK, S.COLLECTION_WEEK)
             .agg(F.max(reported_value(S.TOTAL_ICU_BEDS)).alias("total"),
                  F.max(reported_value(S.ICU_BEDS_USED)).alias("used"), place.alias("place")))
    placed = weeks.select(
        S.HOSPITAL_PK, S.COLLECTION_WEEK, "total", "used",
        F.regexp_extract("place", POINT_TEXT, 1).try_cast("double").alias("lon"),
        F.regexp_extract("place", POINT_TEXT, 2).try_cast("double").alias("lat")).where(
            "total is not null and used is not null and lon is not null and lat is not null")
    full = placed.where((F.col("total") > 0) & (F.col("used") >= F.col("total")))
    room = (placed.where(F.col("total") - F.col("used") >= 1)
            .select(S.HOSPITAL_PK, S.COLLECTION_WEEK, "lon", "lat",
                    (F.col("total") - F.col("used")).alias("free_beds")))
    return nearest(full, room, [S.COLLECTION_WEEK], S.HOSPITAL_PK, options).select(
        S.HOSPITAL_PK, S.COLLECTION_WEEK, "rank", f"to_{S.HOSPITAL_PK}", "distance_km",
        "free_beds")


def hospital_dimension_history(raw: DataFrame) -> DataFrame:
    """Each hospital's name, state and subtype with the period in which they held.

    A week that lacks an attribute takes it from the nearest earlier week that has it,
    else from the nearest later one.  A period ends the day before the next begins; the
    last has no end.
    """
    def trimmed(name: str):
        text = F.trim(name)
        return F.translate(text, "abcdefghijklmnopqrstuvwxyz",
                           "ABCDEFGHIJKLMNOPQRSTUVWXYZ") if name == S.STATE else text

    weeks = (raw.select(S.HOSPITAL_PK, week_date(S.COLLECTION_WEEK).alias("week"),
                        *[trimmed(a).alias(a) for a in ATTRIBUTES])
             .where(F.col(S.HOSPITAL_PK).isNotNull() & F.col("week").isNotNull())
             .groupBy(S.HOSPITAL_PK, "week").agg(*[F.max(a).alias(a) for a in ATTRIBUTES]))
    ordered = Window.partitionBy(S.HOSPITAL_PK).orderBy("week")
    earlier = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # Where no earlier week has a value, the nearest later one is the first of all weeks.
    always = ordered.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    filled = weeks.select(S.HOSPITAL_PK, "week", *[
        F.coalesce(F.last(a, ignorenulls=True).over(earlier),
                   F.first(a, ignorenulls=True).over(always)).alias(a) for a in ATTRIBUTES])
    values = F.struct(*ATTRIBUTES)
    starts = (filled.withColumn("_before", F.lag(values).over(ordered))
              .withColumn("_first", F.row_number().over(ordered) == 1)
              .where(F.col("_first") | ~values.eqNullSafe(F.col("_before"))))
    return starts.select(
        S.HOSPITAL_PK, F.col("week").alias("valid_from"),
        F.date_sub(F.lead("week").over(ordered), 1).alias("valid_to"), *ATTRIBUTES)


SERIES_METRICS = [S.TOTAL_BEDS, S.INPATIENT_BEDS_USED, S.TOTAL_ICU_BEDS, S.ICU_BEDS_USED,
                  S.ADULT_COVID_AVG]


def gap_filled_hospital_weeks(raw: DataFrame, metrics: list[str] | None = None) -> DataFrame:
    """A row for every week from a hospital's first report to its last, without gaps.

    A missing value lies on the line between its neighbours in time; before the first
    and after the last known value, it is the nearest one.  ``reported`` tells the weeks
    that the hospital has a report of.
    """
    metrics = metrics or SERIES_METRICS
    weeks = (raw.select(S.HOSPITAL_PK, week_date(S.COLLECTION_WEEK).alias("week"),
                        *[reported_value(m).alias(m) for m in metrics]).where("week is not null")
             .groupBy(S.HOSPITAL_PK, "week").agg(*[F.max(m).alias(m) for m in metrics],
                                                 F.lit(True).alias("reported")))
    grid = (weeks.groupBy(S.HOSPITAL_PK).agg(F.explode(F.sequence(
        F.min("week"), F.max("week"), F.expr("interval 7 days"))).alias("week"))
        .withColumn("on_grid", F.lit(True)))
    # Reports between the steps of seven days have no row, but their values count.
    rows = weeks.join(grid, [S.HOSPITAL_PK, "week"], "full")
    ordered = Window.partitionBy(S.HOSPITAL_PK).orderBy("week")
    earlier = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    later = ordered.rowsBetween(Window.currentRow, Window.unboundedFollowing)

    def known(m: str):
        return F.when(F.col(m).isNotNull(), F.struct("week", F.col(m).alias("v")))

    def filled(m: str):
        a, b = F.col(f"_a_{m}"), F.col(f"_b_{m}")
        share = F.datediff("week", a["week"]) / F.datediff(b["week"], a["week"])
        return F.coalesce(F.col(m), a["v"] + (b["v"] - a["v"]) * share, a["v"], b["v"]).alias(m)

    around = rows.select("*", *[F.last(known(m), True).over(earlier).alias(f"_a_{m}")
                                for m in metrics],
                         *[F.first(known(m), True).over(later).alias(f"_b_{m}") for m in metrics])
    return around.where("on_grid").select(
        S.HOSPITAL_PK, "week", F.coalesce("reported", F.lit(False)).alias("reported"),
        *map(filled, metrics))


PEERS = 25
# Hospitals of a subtype that one task compares.
PEER_BLOCK = 5000


def _lower_median(values):
    """Lower median of an array that holds no NULL; NULL if it is empty."""
    return F.get(F.array_sort(values), F.floor((F.size(values) - 1) / 2).cast("int"))


def hospital_peer_benchmark(raw: DataFrame, peers: int = PEERS, block: int = PEER_BLOCK) -> DataFrame:
    """Each hospital's bed occupancy beside that of the hospitals closest to it in size.

    Peers are the ``peers`` hospitals before and after it in its subtype, by beds.
    Subtypes are few and grow with the data, so each is cut into blocks of that order;
    hospitals near a border stand in both blocks.
    """
    weeks = (raw.withColumn("week", week_date(S.COLLECTION_WEEK)).where("week is not null")
             .groupBy(S.HOSPITAL_PK, "week")
             .agg(F.max(reported_value(S.TOTAL_BEDS)).alias("total"),
                  F.max(reported_value(S.INPATIENT_BEDS_USED)).alias("used"))
             .where("total > 0 and used is not null"))
    sizes = weeks.groupBy(S.HOSPITAL_PK).agg(
        _lower_median(F.collect_list("total")).alias("beds"),
        (F.sum("used") / F.sum("total")).alias("occupancy"))
    current = hospital_dimension_history(raw).where(
        F.col("valid_to").isNull() & F.col(S.HOSPITAL_SUBTYPE).isNotNull())
    # Ranking reads its rows twice; stored, one row per hospital, they are computed once.
    sized = stored(sizes.join(current.select(S.HOSPITAL_PK, S.HOSPITAL_SUBTYPE), S.HOSPITAL_PK))
    ranked = running_total(sized.withColumn("one", F.lit(1)), [S.HOSPITAL_SUBTYPE],
                           ["beds", S.HOSPITAL_PK], "one", "place")
    home = F.floor(F.col("place") / block)
    blocks = F.explode(F.array_distinct(F.array(
        home, F.floor((F.col("place") - peers) / block), F.floor((F.col("place") + peers) / block))))
    order = Window.partitionBy(S.HOSPITAL_SUBTYPE, "block").orderBy("place")
    near = F.concat(F.collect_list("occupancy").over(order.rowsBetween(-peers, -1)),
                    F.collect_list("occupancy").over(order.rowsBetween(1, peers)))
    return (ranked.withColumn("home", home).withColumn("block", blocks).withColumn("near", near)
            .where("block = home")
            .select(S.HOSPITAL_PK, S.HOSPITAL_SUBTYPE, "beds", "occupancy",
                    F.size("near").alias("peers"), _lower_median(F.col("near"))
                    .alias("peer_occupancy")))


def run_gap_filled_hospital_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    return gap_filled_hospital_weeks(common.raw_reports(spark, data_dir))


def run_hospital_peer_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    return hospital_peer_benchmark(common.raw_reports(spark, data_dir))


def run_icu_transfer_options(spark: SparkSession, data_dir: str) -> DataFrame:
    return icu_transfer_options(common.raw_reports(spark, data_dir))


def run_hospital_dimension_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the hospital dimension and store it as a table."""
    return common.store_and_read(spark, hospital_dimension_history(
        common.raw_reports(spark, data_dir)), "hospital_dimension")


# --------------------------------------------------------------------------
# Reference SQL (DuckDB dialect)
# --------------------------------------------------------------------------

_DATED = """
  SELECT *, CASE WHEN regexp_full_match(collection_week, '[0-9]{4}/[0-9]{2}/[0-9]{2}')
                 THEN CAST(try_strptime(collection_week, '%Y/%m/%d') AS DATE) END AS week
  FROM hospital_reports
"""

ICU_TRANSFER_OPTIONS_SQL = f"""
WITH dated AS ({_DATED}),
beds AS (
  SELECT hospital_pk, week,
         max(total_icu_beds_7_day_avg) FILTER (total_icu_beds_7_day_avg <> -999999) AS total,
         max(icu_beds_used_7_day_avg) FILTER (icu_beds_used_7_day_avg <> -999999) AS used,
         min(geocoded_hospital_address) AS place
  FROM dated WHERE week IS NOT NULL GROUP BY 1, 2
),
placed AS (
  SELECT *, TRY_CAST(regexp_extract(place, 'POINT \\(([^ ]+) ([^ ]+)\\)', 1) AS DOUBLE) AS lon,
            TRY_CAST(regexp_extract(place, 'POINT \\(([^ ]+) ([^ ]+)\\)', 2) AS DOUBLE) AS lat
  FROM beds WHERE total IS NOT NULL AND used IS NOT NULL
),
pairs AS (
  SELECT f.hospital_pk, f.week AS collection_week, r.hospital_pk AS to_hospital_pk,
         2 * 6371 * asin(sqrt(least(1, pow(sin(radians(r.lat - f.lat) / 2), 2)
           + cos(radians(f.lat)) * cos(radians(r.lat))
             * pow(sin(radians(r.lon - f.lon) / 2), 2)))) AS distance_km,
         r.total - r.used AS free_beds
  FROM placed f JOIN placed r ON f.week = r.week
  WHERE f.total > 0 AND f.used >= f.total AND r.total - r.used >= 1
    AND f.lon IS NOT NULL AND f.lat IS NOT NULL AND r.lon IS NOT NULL AND r.lat IS NOT NULL
)
SELECT hospital_pk, collection_week, rank, to_hospital_pk, distance_km, free_beds
FROM (SELECT *, CAST(row_number() OVER (PARTITION BY hospital_pk, collection_week
                                        ORDER BY distance_km, to_hospital_pk) AS INTEGER) AS rank
      FROM pairs)
WHERE rank <= 3
"""

HOSPITAL_DIMENSION_HISTORY_SQL = f"""
WITH dated AS ({_DATED}),
weeks AS (
  SELECT hospital_pk, week, max(trim(hospital_name, ' ')) AS n,
         max(translate(trim(state, ' '), 'abcdefghijklmnopqrstuvwxyz',
                       'ABCDEFGHIJKLMNOPQRSTUVWXYZ')) AS s,
         max(trim(hospital_subtype, ' ')) AS t
  FROM dated WHERE week IS NOT NULL AND hospital_pk IS NOT NULL GROUP BY 1, 2
),
filled AS (
  SELECT hospital_pk, week,
         coalesce(last_value(n IGNORE NULLS) OVER past, first_value(n IGNORE NULLS) OVER rest) AS n,
         coalesce(last_value(s IGNORE NULLS) OVER past, first_value(s IGNORE NULLS) OVER rest) AS s,
         coalesce(last_value(t IGNORE NULLS) OVER past, first_value(t IGNORE NULLS) OVER rest) AS t
  FROM weeks
  WINDOW past AS (PARTITION BY hospital_pk ORDER BY week
                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
         rest AS (PARTITION BY hospital_pk ORDER BY week
                  ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
),
marked AS (
  SELECT *, row_number() OVER w = 1 OR n IS DISTINCT FROM lag(n) OVER w
            OR s IS DISTINCT FROM lag(s) OVER w OR t IS DISTINCT FROM lag(t) OVER w AS begins
  FROM filled WINDOW w AS (PARTITION BY hospital_pk ORDER BY week)
)
SELECT hospital_pk, week AS valid_from,
       CAST(lead(week) OVER (PARTITION BY hospital_pk ORDER BY week) - 1 AS DATE) AS valid_to,
       n AS hospital_name, s AS state, t AS hospital_subtype
FROM marked WHERE begins
"""

_SERIES_SQL = ",\n       ".join(f"""(
  SELECT CASE WHEN a.week IS NULL THEN b.v WHEN b.week IS NULL OR a.week = b.week THEN a.v
              ELSE a.v + (b.v - a.v) * (g.week - a.week) / (b.week - a.week) END
  FROM (SELECT max(week) AS week, arg_max({m}, week) AS v FROM known k
        WHERE k.hospital_pk = g.hospital_pk AND k.week <= g.week AND {m} IS NOT NULL) a,
       (SELECT min(week) AS week, arg_min({m}, week) AS v FROM known k
        WHERE k.hospital_pk = g.hospital_pk AND k.week >= g.week AND {m} IS NOT NULL) b
) AS {m}""" for m in SERIES_METRICS)

GAP_FILLED_HOSPITAL_WEEKS_SQL = f"""
WITH dated AS ({_DATED}),
known AS (
  SELECT hospital_pk, week, {", ".join(f"max({m}) FILTER ({m} <> -999999) AS {m}"
                                       for m in SERIES_METRICS)}
  FROM dated WHERE week IS NOT NULL GROUP BY 1, 2
),
g AS (
  SELECT hospital_pk, CAST(unnest(generate_series(min(week), max(week), INTERVAL 7 DAY)) AS DATE)
         AS week
  FROM known GROUP BY 1
)
SELECT hospital_pk, week,
       EXISTS (SELECT 1 FROM known k WHERE k.hospital_pk = g.hospital_pk AND k.week = g.week)
         AS reported,
       {_SERIES_SQL}
FROM g
"""

HOSPITAL_PEER_BENCHMARK_SQL = f"""
WITH dated AS ({_DATED}),
weeks AS (
  SELECT hospital_pk, week,
         max(total_beds_7_day_avg) FILTER (total_beds_7_day_avg <> -999999) AS total,
         max(inpatient_beds_used_7_day_avg) FILTER (inpatient_beds_used_7_day_avg <> -999999)
           AS used
  FROM dated WHERE week IS NOT NULL GROUP BY 1, 2
),
sizes AS (
  SELECT hospital_pk, quantile_disc(total, 0.5) AS beds, sum(used) / sum(total) AS occupancy
  FROM weeks WHERE total > 0 AND used IS NOT NULL GROUP BY 1
),
history AS ({HOSPITAL_DIMENSION_HISTORY_SQL}),
ranked AS (
  SELECT s.*, h.hospital_subtype, row_number() OVER (PARTITION BY h.hospital_subtype
                                                     ORDER BY beds, s.hospital_pk) AS place
  FROM sizes s JOIN history h ON s.hospital_pk = h.hospital_pk
  WHERE h.valid_to IS NULL AND h.hospital_subtype IS NOT NULL
)
SELECT r.hospital_pk, r.hospital_subtype, r.beds, r.occupancy,
       CAST(count(p.hospital_pk) AS INTEGER) AS peers,
       quantile_disc(p.occupancy, 0.5) AS peer_occupancy
FROM ranked r LEFT JOIN ranked p ON p.hospital_subtype = r.hospital_subtype
  AND p.place <> r.place AND abs(p.place - r.place) <= 25
GROUP BY 1, 2, 3, 4
"""
