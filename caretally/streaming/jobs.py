"""Streaming jobs: tables kept current while reports and resubmissions arrive.

Pattern used throughout: Spark's own stateful operators (deduplication,
aggregation) hold what must be remembered across micro-batches, in the
checkpoint; each micro-batch then *replaces* the affected rows of a stored
table with values taken from that state.  Replacing, never adding, makes a
batch that is re-run after a restart rewrite the same rows, so restarts
neither lose nor double-count.  Stored tables are partitioned by week or
day and only the partitions a batch touches are rewritten.

All results are independent of how the input is split into batches and of
the order in which files arrive.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from caretally import schema as S
from caretally.functions import casts, periods
from caretally.operators import states
from caretally.operators.filters import reported_value
from caretally.operators.versions import without_keys
from caretally.plans.resubmissions import DELIVERY_ORDER, utc_date
from caretally.sources import extracts, tables
from caretally.sources.store import PartitionedTable, VersionedTable, checkpoint_root
from caretally.streaming.feeds import StreamHome, run_available, table_feed

ON_TIME_WINDOW_DAYS = 21
# Stored tables keyed by a week's text are partitioned by its yyyy/MM prefix.
WEEK_MONTH = "substring(collection_week, 1, 7)"
# Finer layout for very large raw tables: the week and a hash bucket of the
# hospital id, so a batch rewrites only the slices its keys fall in.
WEEK_AND_BUCKET = "concat(collection_week, '#', pmod(xxhash64(hospital_pk), 64))"
LATE_AFTER_DAYS = 30


def _winner_struct(columns: list[str]) -> Column:
    return F.max_by(F.struct(*[F.col(c) for c in columns]),
                    F.struct(*[F.col(c) for c in DELIVERY_ORDER])).alias("w")


def _flatten(df: DataFrame, keys: list[str], columns: list[str]) -> DataFrame:
    return df.select(*keys, *[F.col(f"w.{c}").alias(c) for c in columns])


def _replace_keys(table: PartitionedTable, schema: T.StructType, updates: DataFrame,
                  keys: list[str], tag: str) -> None:
    """Replace the rows of ``updates``' keys in the partitions they fall in.

    The micro-batch is persisted while it is used, so the stateful plan
    behind it runs once per batch.
    """
    updates = updates.select(*schema.fieldNames()).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        current = table.read(schema, parts=table.parts_of(updates))
        kept = without_keys(current, updates, keys, null_safe=True)
        table.commit(kept.unionByName(updates), tag=tag)
    finally:
        updates.unpersist()


# --------------------------------------------------------------------------
# Reports by year and state, kept current while raw reports are appended
# --------------------------------------------------------------------------

def reports_by_state_stream(reports: DataFrame, lookup: DataFrame, home: StreamHome) -> DataFrame:
    """Maintain the reports-per-(year, state) table; returns the stored table.

    The counts live in the streaming aggregation's state; each batch stores
    the complete, named count table as a new version.
    """
    table = VersionedTable(home.store, "reports_by_state")
    counts = (reports.groupBy(periods.year_text(S.COLLECTION_WEEK).alias("year"), F.col(S.STATE))
              .agg(F.count(F.lit(1)).alias("count")))

    def store(batch: DataFrame, epoch: int) -> None:
        table.commit(states.state_name(batch, lookup), tag=f"epoch={epoch}")

    run_available(counts.writeStream.outputMode("complete").foreachBatch(store), home.checkpoint)
    return table.read()


# --------------------------------------------------------------------------
# Replayed deliveries dropped
# --------------------------------------------------------------------------

DEDUPED_COLUMNS = ["submission_id", "received_at", S.HOSPITAL_PK, S.COLLECTION_WEEK, S.STATE,
                   S.ADULT_COVID_AVG, S.TOTAL_BEDS, S.INPATIENT_BEDS_USED]


def dedupe_replays_stream(deliveries: DataFrame, home: StreamHome) -> DataFrame:
    """Pass each submission on exactly once into an append-only Parquet sink.

    Seen ids are kept in the deduplication state; the file sink's own commit
    log makes its output exactly-once across restarts.  Returns the sink.
    """
    path = home.store.path("deliveries")
    writer = deliveries.dropDuplicates(["submission_id"]).writeStream.format("parquet") \
        .option("path", path).outputMode("append")
    run_available(writer, home.checkpoint)
    return home.store.spark.read.schema(deliveries.schema).parquet(path)


# --------------------------------------------------------------------------
# Latest delivery per key, and the raw table with resubmissions merged
# --------------------------------------------------------------------------

LATEST_COLUMNS = ["submission_id", "received_at", S.ADULT_COVID_AVG, S.TOTAL_BEDS]


def latest_report_stream(deliveries: DataFrame, home: StreamHome,
                         columns: list[str] = LATEST_COLUMNS) -> DataFrame:
    """Maintain the winning delivery of every resubmitted key; returns the stored table.

    The winner of each key is the maximum (arrival, delivery id) in the
    aggregation state, so an older delivery arriving late never wins.  Only
    keys updated by a batch are rewritten, in their week's partition.
    """
    schema = T.StructType([deliveries.schema[c] for c in S.REPORT_KEY + columns])
    table = PartitionedTable(home.store, "latest_per_key", WEEK_MONTH)
    winners = deliveries.groupBy(*S.REPORT_KEY).agg(_winner_struct(columns))

    def merge(batch: DataFrame, epoch: int) -> None:
        _replace_keys(table, schema, _flatten(batch, S.REPORT_KEY, columns), S.REPORT_KEY,
                      f"epoch={epoch}")

    run_available(winners.writeStream.outputMode("update").foreachBatch(merge), home.checkpoint)
    return table.read(schema)


def upsert_raw_table_stream(raw: DataFrame, deliveries: DataFrame, home: StreamHome,
                            partition_sql: str = WEEK_MONTH) -> DataFrame:
    """Merge streamed resubmissions into the stored raw table; returns the stored table.

    The stored table starts as ``raw`` (once, when the job's home is new).
    Each batch replaces, in the partitions it touches, every row of an
    updated key by that key's current winner (all report columns).
    ``partition_sql`` lays the table out; the default (month of the week)
    suits tables up to a few terabytes a month, :data:`WEEK_AND_BUCKET`
    keeps each rewritten slice small for much larger ones.  It must be a
    function of the key columns.

    Each merged row keeps the arrival and id of its delivery, so a batch is
    compared with the stored winners and the stream itself remembers no rows.
    """
    schema = raw.schema
    order = [deliveries.schema[c] for c in DELIVERY_ORDER]
    delivered = T.StructField("_delivered", T.BooleanType())
    stored = T.StructType([*schema.fields, *order, delivered])
    table = PartitionedTable(home.store, "raw_reports", partition_sql)
    if not table.current():
        table.commit(raw.withColumns({f.name: F.lit(None).cast(f.dataType) for f in order}
                                     | {delivered.name: F.lit(False)}), tag="seed")
    payload = [c for c in raw.columns if c not in S.REPORT_KEY] + DELIVERY_ORDER

    def merge(batch: DataFrame, epoch: int) -> None:
        latest = batch.groupBy(*S.REPORT_KEY).agg(_winner_struct(payload))
        latest = _flatten(latest, S.REPORT_KEY, payload).withColumn(
            delivered.name, F.lit(True)).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            winners = table.read(stored, parts=table.parts_of(latest)).where(delivered.name).select(
                *[F.col(c).alias(f"__{c}") for c in S.REPORT_KEY + DELIVERY_ORDER])
            beaten = [F.col(k).eqNullSafe(F.col(f"__{k}")) for k in S.REPORT_KEY] + [
                F.struct(*[F.col(f"__{c}").alias(c) for c in DELIVERY_ORDER])
                > F.struct(*DELIVERY_ORDER)]
            _replace_keys(table, stored, latest.join(winners, beaten, "left_anti"), S.REPORT_KEY,
                          f"epoch={epoch}")
        finally:
            latest.unpersist()

    run_available(deliveries.writeStream.foreachBatch(merge), home.checkpoint)
    return table.read(schema)


# --------------------------------------------------------------------------
# On-time weekly COVID totals per state
# --------------------------------------------------------------------------

ON_TIME_SCHEMA = T.StructType([
    T.StructField(S.HOSPITAL_PK, T.StringType()), T.StructField(S.COLLECTION_WEEK, T.StringType()),
    T.StructField(S.STATE, T.StringType()), T.StructField("week", T.DateType()),
    T.StructField(S.ADULT_COVID_AVG, T.DoubleType()),
])
BY_WEEK_SCHEMA = T.StructType([
    T.StructField(S.STATE, T.StringType()), T.StructField("week", T.DateType()),
    T.StructField("adult_covid", T.DoubleType()), T.StructField("reports", T.LongType()),
])
LATE_SCHEMA = T.StructType([T.StructField("submission_id", T.LongType()),
                            T.StructField("arrival_date", T.DateType())])


def on_time_covid_by_state_week(deliveries: DataFrame, lookup: DataFrame, home: StreamHome
                                ) -> DataFrame:
    """Weekly adult COVID totals per known state from deliveries within 21 days of the week.

    Late deliveries are dropped and recorded (once per delivery id) in
    ``late_deliveries``.  The winner of every key stays in the state, so totals
    are exact in whatever order deliveries come.
    """
    week = casts.week_date(S.COLLECTION_WEEK)
    deadline = F.timestamp_seconds((F.unix_date(week).cast("long") + ON_TIME_WINDOW_DAYS) * 86400)
    d = deliveries.withColumns({"week": week, "deadline": deadline})
    on_time = F.coalesce(F.col("received_at") <= F.col("deadline"), F.lit(False))
    kept = d.where(on_time)
    keys = S.REPORT_KEY + ["deadline"]
    payload = [S.STATE, "week", S.ADULT_COVID_AVG]
    winners = kept.groupBy(*keys).agg(_winner_struct(payload + DELIVERY_ORDER))
    late_seen = PartitionedTable(home.store, "late_deliveries", "date_format(arrival_date, 'yyyy-MM')")
    win_table = PartitionedTable(home.store, "on_time_winners", "date_format(week, 'yyyy-MM')")
    out_table = PartitionedTable(home.store, "on_time_by_state_week", "date_format(week, 'yyyy-MM')")
    batch_late = d.where(~on_time).select("submission_id",
                                           utc_date(F.col("received_at")).alias("arrival_date"))

    def merge(batch: DataFrame, epoch: int) -> None:
        w = _flatten(batch, S.REPORT_KEY, payload).persist(StorageLevel.MEMORY_AND_DISK)
        months = win_table.parts_of(w)
        _replace_keys(win_table, ON_TIME_SCHEMA, w, S.REPORT_KEY, f"epoch={epoch}")
        w.unpersist()
        if months:
            # Totals of every week in the touched months, from all winners so far.
            current = win_table.read(ON_TIME_SCHEMA, parts=months)
            totals = (states.known_states(current, lookup).groupBy(S.STATE, "week")
                      .agg(F.sum(reported_value(S.ADULT_COVID_AVG)).alias("adult_covid"),
                           F.count(F.lit(1)).alias("reports")))
            # Months whose known-state winners all moved away become empty.
            out_table.commit(totals, tag=f"epoch={epoch}", parts=months)

    def record_late(batch: DataFrame, epoch: int) -> None:
        fresh = batch.distinct().persist(StorageLevel.MEMORY_AND_DISK)
        months = late_seen.parts_of(fresh)
        if months:
            old = late_seen.read(LATE_SCHEMA, parts=months)
            late_seen.commit(old.unionByName(fresh).distinct(), tag=f"epoch={epoch}")
        fresh.unpersist()

    run_available(winners.writeStream.outputMode("update").foreachBatch(merge),
                  home.checkpoint + "/on_time")
    run_available(batch_late.writeStream.foreachBatch(record_late), home.checkpoint + "/late")
    return out_table.read(BY_WEEK_SCHEMA)


def late_delivery_count(home: StreamHome) -> int:
    """Distinct deliveries dropped as later than the on-time window."""
    return PartitionedTable(home.store, "late_deliveries", "date_format(arrival_date, 'yyyy-MM')").row_count()


# --------------------------------------------------------------------------
# Deliveries per hour, and per state and arrival day
# --------------------------------------------------------------------------

HOURLY_SCHEMA = T.StructType([
    T.StructField("window_start", T.TimestampType()), T.StructField("day", T.DateType()),
    T.StructField(S.HOSPITAL_PK, T.StringType()), T.StructField("submissions", T.LongType()),
])


def hourly_arrivals_stream(deliveries: DataFrame, home: StreamHome) -> DataFrame:
    """Distinct deliveries and hospitals per UTC hour of arrival; returns the table.

    The state holds seen delivery ids and the count per (hour, hospital);
    the stored table keeps those counts by arrival day, from which hours are
    totalled.
    """
    table = PartitionedTable(home.store, "hourly_by_hospital", "date_format(day, 'yyyy-MM')")
    per_hospital = (deliveries.dropDuplicates(["submission_id"])
                    .groupBy(F.window("received_at", "1 hour").alias("win"), S.HOSPITAL_PK)
                    .agg(F.count(F.lit(1)).alias("submissions")))

    def merge(batch: DataFrame, epoch: int) -> None:
        rows = batch.select(F.col("win.start").alias("window_start"),
                            utc_date(F.col("win.start")).alias("day"), S.HOSPITAL_PK,
                            "submissions")
        _replace_keys(table, HOURLY_SCHEMA, rows, ["window_start", S.HOSPITAL_PK],
                      f"epoch={epoch}")

    run_available(per_hospital.writeStream.outputMode("update").foreachBatch(merge),
                  home.checkpoint)
    counts = table.read(HOURLY_SCHEMA)
    return (counts.groupBy("window_start")
            .agg(F.sum("submissions").alias("submissions"),
                 F.count(F.lit(1)).alias("hospitals"))
            .select("window_start",
                    (F.col("window_start") + F.expr("INTERVAL 1 HOUR")).alias("window_end"),
                    "submissions", "hospitals"))


BY_DAY_SCHEMA = T.StructType([
    T.StructField(S.STATE, T.StringType()), T.StructField("arrival_date", T.DateType()),
    T.StructField("submissions", T.LongType()), T.StructField("late", T.LongType()),
])


def resubmissions_by_state_day_stream(deliveries: DataFrame, home: StreamHome) -> DataFrame:
    """Distinct deliveries per raw state and UTC arrival day, and how many were late.

    Late means a valid week more than 30 days before the arrival day.
    """
    table = PartitionedTable(home.store, "by_state_day", "date_format(arrival_date, 'yyyy-MM')")
    arrival = utc_date(F.col("received_at"))
    week = casts.week_date(S.COLLECTION_WEEK)
    late = F.coalesce(F.datediff(arrival, week) > LATE_AFTER_DAYS, F.lit(False))
    counts = (deliveries.dropDuplicates(["submission_id"])
              .groupBy(F.col(S.STATE), arrival.alias("arrival_date"))
              .agg(F.count(F.lit(1)).alias("submissions"),
                   F.count_if(late).alias("late")))

    def merge(batch: DataFrame, epoch: int) -> None:
        # Counts are few: with each month's rows in one place, a month gets one file.
        rows = batch.select("row.*").repartition(table.key())
        _replace_keys(table, BY_DAY_SCHEMA, rows, [S.STATE, "arrival_date"], f"epoch={epoch}")

    # A batch that is known to be partitioned by its keys is found in the cache only once per
    # plan; every further use would update the state again.  Inside one column, keys are not seen.
    changed = counts.select(F.struct(*BY_DAY_SCHEMA.fieldNames()).alias("row"))
    run_available(changed.writeStream.outputMode("update").foreachBatch(merge), home.checkpoint)
    return table.read(BY_DAY_SCHEMA)


# --------------------------------------------------------------------------
# Landed CSV files, each ingested exactly once
# --------------------------------------------------------------------------

def ingest_landed_files(spark: SparkSession, landing: str, home: StreamHome,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Append the parsed rows of every CSV file landing in ``landing``; returns the rows.

    The file stream source remembers in its checkpoint which files it has
    taken, so each file is parsed once across restarts.  It passes on the
    files' names alone; a batch then reads its files in blocks, a large one by
    many tasks.  Each batch's rows go to the batch's own folder of the raw
    table, replaced if the batch is re-run, so a retried batch never appends
    twice.
    """
    reader = spark.readStream.format("binaryFile").schema(
        "path string, modificationTime timestamp, length long, content binary")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    table = PartitionedTable(home.store, "raw_reports", "batch")
    checkpoint_root(spark)

    def parse(batch: DataFrame, epoch: int) -> None:
        # As many names as a batch may have files; the source lists them in one place, too.
        names = [r["path"] for r in batch.collect()]
        if names:
            files = extracts.ExtractFolder(spark, [extracts.exact_path(n) for n in names])
            rows = files.reports(files.headers(), S.RAW_REPORT_SCHEMA.fieldNames())
            table.commit(rows.drop("source_file").withColumn("batch", F.lit(epoch)),
                         tag=f"epoch={epoch}")

    run_available(reader.load(landing).select("path").writeStream.foreachBatch(parse),
                  home.checkpoint)
    schema = T.StructType(list(S.RAW_REPORT_SCHEMA.fields) + [T.StructField("batch", T.IntegerType())])
    return table.read(schema).drop("batch")


# --------------------------------------------------------------------------
# Jobs over a data folder (one batch per stored file of the feed)
# --------------------------------------------------------------------------

def run_stream_reports_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    feed, source = table_feed(spark, data_dir, tables.HOSPITAL_REPORTS)
    home = StreamHome.for_job(spark, "reports_by_state", source)
    return reports_by_state_stream(feed, tables.state_lookup(spark, data_dir), home)


def run_stream_dedupe_replays(spark: SparkSession, data_dir: str) -> DataFrame:
    feed, source = table_feed(spark, data_dir, tables.REPORT_RESUBMISSIONS)
    home = StreamHome.for_job(spark, "dedupe_replays", source)
    return dedupe_replays_stream(feed, home).select(*DEDUPED_COLUMNS)


def run_stream_latest_report_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    feed, source = table_feed(spark, data_dir, tables.REPORT_RESUBMISSIONS)
    home = StreamHome.for_job(spark, "latest_report_per_key", source)
    return latest_report_stream(feed, home)


def run_stream_upsert_raw_table(spark: SparkSession, data_dir: str) -> DataFrame:
    feed, source = table_feed(spark, data_dir, tables.REPORT_RESUBMISSIONS)
    home = StreamHome.for_job(spark, "merged_raw_table", source)
    out = upsert_raw_table_stream(tables.hospital_reports(spark, data_dir), feed, home)
    return out.select(S.HOSPITAL_PK, S.COLLECTION_WEEK, S.STATE, S.HOSPITAL_NAME,
                      S.ADULT_COVID_AVG, S.TOTAL_BEDS)


def run_stream_on_time_covid_by_state_week(spark: SparkSession, data_dir: str) -> DataFrame:
    feed, source = table_feed(spark, data_dir, tables.REPORT_RESUBMISSIONS)
    home = StreamHome.for_job(spark, "on_time_covid_by_state_week", source)
    return on_time_covid_by_state_week(feed, tables.state_lookup(spark, data_dir), home)


def run_stream_hourly_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    feed, source = table_feed(spark, data_dir, tables.REPORT_RESUBMISSIONS)
    home = StreamHome.for_job(spark, "hourly_arrivals", source)
    return hourly_arrivals_stream(feed, home)


def run_stream_resubmissions_by_state_day(spark: SparkSession, data_dir: str) -> DataFrame:
    feed, source = table_feed(spark, data_dir, tables.REPORT_RESUBMISSIONS)
    home = StreamHome.for_job(spark, "resubmissions_by_state_day", source)
    return resubmissions_by_state_day_stream(feed, home)
