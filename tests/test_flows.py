"""Extract ingestion, raw loads, refreshes and year-partitioned storage."""

import csv
import re

import pytest
from pyspark.sql import functions as F

from caretally import schema as S
from caretally.plans import common, flows
from caretally.plans import summaries as Q
from caretally.sources import tables
from caretally.sources.store import TableStore, VersionedTable

from support import assert_same_rows, spark_rows

NUMBER = re.compile(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$")
NUMERIC = set(S.NUMERIC_METRICS) | {S.FIPS_CODE}


def _brute_force_parse(lines):
    """Parse extract lines with Python's csv module: the expected rows and errors."""
    files = {}
    for f, n, line in lines:
        files.setdefault(f, {})[n] = line
    rows, errors = [], []
    for f, by_no in files.items():
        header_line = by_no[1]
        header = next(csv.reader([header_line]))
        for n in sorted(k for k in by_no if k > 1):
            line = by_no[n]
            fields = next(csv.reader([line])) if line else [""]
            if line == "":
                errors.append((f, n, "empty"))
                continue
            if line == header_line:
                errors.append((f, n, "repeated_header"))
                continue
            if len(fields) > len(header):
                errors.append((f, n, "too_many_fields"))
                continue
            if len(fields) < len(header):
                errors.append((f, n, "too_few_fields"))
            values = dict(zip(header, fields))
            out = []
            for c in S.REPORT_COLUMNS:
                v = values.get(c)
                if v in (None, "", "NA", "N/A"):
                    v = None
                elif c in NUMERIC:
                    v = float(v) if NUMBER.match(v) else None
                out.append(v)
            rows.append(tuple(out))
    return rows, errors


@pytest.fixture(scope="module")
def expected_extract(spark, odd):
    lines = spark_rows(tables.extract_csv_lines(spark, odd))
    return _brute_force_parse(lines)


def test_ingest_matches_a_brute_force_parser(spark, odd, expected_extract):
    rows, _ = expected_extract
    lake = flows.run_ingest_extract_to_lake(spark, odd)
    assert lake.columns == S.REPORT_COLUMNS
    assert_same_rows(spark_rows(lake), rows, "ingest")
    rejected = spark_rows(TableStore.default(spark, "ingest").table(flows.REJECTED_LINES).read())
    assert len(rejected) == sum(1 for e in expected_extract[1] if e[2] == "too_many_fields")


def test_line_errors_match_a_brute_force_parser(spark, odd, expected_extract):
    _, errors = expected_extract
    assert_same_rows(spark_rows(flows.run_extract_line_errors(spark, odd)), errors, "errors")


def test_quoted_fields_and_null_tokens(spark):
    from caretally.sources.extracts import parse_report_lines

    header = ",".join(S.REPORT_COLUMNS)
    # Made-up extract lines: a quoted comma, a doubled quote, NA and N/A tokens.
    body = ['0000001,2021/01/01,AA,"123",NA,"1 Main St, Unit ""B""",City,N/A,Short Term,'
            '1001,true,' + ",".join(["5"] * 22) + ',"POINT (1 2)"',
            "0000002,2021/01/08,AA"]
    lines = spark.createDataFrame([("f.csv", 1, header)] + [("f.csv", i + 2, b) for i, b in enumerate(body)],
                                  "file_name string, line_no long, line string")
    out = {r[S.HOSPITAL_PK]: r for r in parse_report_lines(spark, lines).collect()}
    first = out["0000001"]
    assert first[S.ADDRESS] == '1 Main St, Unit "B"'
    assert first[S.HOSPITAL_NAME] is None and first[S.ZIP] is None
    assert first[S.TOTAL_BEDS] == 5.0 and first[S.GEOCODED_ADDRESS] == "POINT (1 2)"
    assert out["0000002"][S.CITY] is None


def test_load_appends_without_deduplication(spark, odd):
    raw = common.raw_reports(spark, odd)
    loaded = flows.run_load_raw_reports(spark, odd)
    lake = TableStore.default(spark, "load").table(flows.LAKE_EXTRACT).read()
    assert loaded.count() == raw.count() + lake.count()
    assert loaded.schema == raw.schema
    assert loaded.exceptAll(raw.unionByName(lake)).count() == 0


def _query_counts(spark, data_dir):
    jobs = {"monthly_covid_trend": Q.run_monthly_covid_trend,
            "hospital_subtypes": Q.run_hospital_subtypes,
            "bed_utilization": Q.run_bed_utilization, "metro_split": Q.run_metro_split,
            "vaccination_timeline": Q.run_vaccination_timeline,
            "pediatric_admissions": Q.run_pediatric_admissions,
            "influenza_vs_covid": Q.run_influenza_vs_covid,
            "reports_by_state": Q.run_reports_by_state,
            "reports_by_hospital": Q.run_reports_by_hospital}
    counts = {n: j(spark, data_dir).count() for n, j in jobs.items()}
    counts["clean_reports"] = common.raw_reports(spark, data_dir).count()
    return counts


def test_refresh_tables_stores_all_ten(spark, sf001):
    got = dict(spark_rows(flows.run_refresh_tables(spark, sf001)))
    assert got == _query_counts(spark, sf001)
    store = TableStore.default(spark, "refresh")
    for name, n in got.items():
        assert flows.read_refreshed(store, name).count() == n


def test_refresh_stops_at_first_failure(spark, sf001, scratch_dir):
    store = TableStore(spark, scratch_dir + "/fail")
    raw = common.raw_reports(spark, sf001).drop(S.STAFF_VACC_DOSES)
    with pytest.raises(Exception):
        flows.refresh(spark, raw, common.lookup(spark, sf001), store)
    assert VersionedTable(store, "pediatric_admissions").latest() is None


def test_resume_after_interruptions_equals_one_run(spark, sf0001, scratch_dir):
    raw = common.raw_reports(spark, sf0001)
    lookup = common.lookup(spark, sf0001)
    once = TableStore(spark, scratch_dir + "/once")
    flows.refresh(spark, raw, lookup, once)

    resumed = TableStore(spark, scratch_dir + "/resumed")
    for stop_after in (1, 3, 2):
        done = []

        def stop(name):
            done.append(name)
            if len(done) == stop_after:
                raise KeyboardInterrupt(name)

        with pytest.raises(KeyboardInterrupt):
            flows.refresh(spark, raw, lookup, resumed, resume=True, on_table=stop)
    final = dict(spark_rows(flows.refresh(spark, raw, lookup, resumed, resume=True)))
    assert len(final) == 10
    for name in final:
        a = flows.read_refreshed(once, name)
        b = flows.read_refreshed(resumed, name)
        assert_same_rows(spark_rows(b), spark_rows(a), name)
        assert final[name] == a.count()
    # A rewritten cleaned table makes every cleaned-table summary stale.
    VersionedTable(resumed, "clean_reports").commit(flows.read_refreshed(resumed, "clean_reports"),
                                                   tag="other")
    rebuilt = []
    flows.refresh(spark, raw, lookup, resumed, resume=True, on_table=rebuilt.append)
    assert "clean_reports" in rebuilt and "monthly_covid_trend" in rebuilt


def test_refresh_from_extract_lists_twelve_tables(spark, sf001):
    got = dict(spark_rows(flows.run_refresh_from_extract(spark, sf001)))
    lake = TableStore.default(spark, "refresh_from_extract").table(flows.LAKE_EXTRACT).read().count()
    raw = common.raw_reports(spark, sf001).count()
    assert len(got) == 12
    assert got["lake_extract"] == lake and got["raw_reports"] == raw + lake
    assert got["clean_reports"] == raw + lake


def test_year_partitions_keep_year_type_and_position(spark, sf001):
    parts = spark_rows(flows.run_year_partitioned_tables(spark, sf001))
    store = TableStore.default(spark, "by_year")
    tables_seen = {t for t, _, _ in parts}
    assert tables_seen == set(flows.PARTITIONED)
    subtypes = Q.hospital_subtypes(common.raw_reports(spark, sf001))
    back = store.table("hospital_subtypes").read(schema=subtypes.schema)
    assert back.schema == subtypes.schema or [f.dataType for f in back.schema] == \
        [f.dataType for f in subtypes.schema]
    assert back.columns == subtypes.columns
    expected = spark_rows(subtypes.groupBy("year").count()
                          .select(F.lit("hospital_subtypes"), "year", "count"))
    assert_same_rows([p for p in parts if p[0] == "hospital_subtypes"], expected, "partitions")
    one_year = store.table("hospital_subtypes").read(schema=subtypes.schema).where("year = '2021'")
    plan = one_year._jdf.queryExecution().executedPlan().toString()
    assert "year" in plan.split("PartitionFilters: [")[1].split("]")[0]


def test_an_empty_year_and_a_missing_one_come_back_as_stored(spark, scratch_dir):
    # Made-up years, some of them empty or missing.
    df = spark.createDataFrame([("", 1), (None, 2), ("2021", 3), ("=a/b", 4), ("2021", 5)],
                               "year string, n int").select("n", "year")
    parts = flows.store_year_partitioned(TableStore(spark, scratch_dir, "years_case"),
                                         {"reports_by_state": df})
    assert_same_rows(spark_rows(parts), [("reports_by_state", y, n) for y, n in
                                         [("", 1), (None, 1), ("2021", 2), ("=a/b", 1)]], "parts")
    table = TableStore(spark, scratch_dir).table("reports_by_state")
    assert_same_rows(spark_rows(table.read(df.schema)), spark_rows(df), "read back")
    assert_same_rows(spark_rows(spark.sql("SELECT n, year FROM years_case.reports_by_state")),
                     spark_rows(df), "in SQL")


def test_landed_files_read_back_as_numbered_lines(spark, odd, scratch_dir):
    import os

    from caretally.sources.extracts import read_extract_files

    lines = tables.extract_csv_lines(spark, odd)
    landing = os.path.join(scratch_dir, "landed")
    # Land each extract as one text file (test input built from the lines table).
    (lines.repartition("file_name").sortWithinPartitions("file_name", "line_no")
     .select("file_name", "line").write.partitionBy("file_name").text(landing))
    back = (read_extract_files(spark, landing + "/*/*.txt")
            .withColumn("file_name", F.regexp_extract("file_name", r"file_name=([^/]+)/", 1)))
    assert_same_rows(spark_rows(back), spark_rows(lines), "landed lines")


def test_loading_an_extract_twice_doubles_counts_not_distinct_names(spark, sf0001, scratch_dir):
    store = TableStore(spark, scratch_dir + "/twice")
    lines = tables.extract_csv_lines(spark, sf0001)
    lake = flows.ingest_extract_to_lake(spark, lines, store)
    raw = common.raw_reports(spark, sf0001)
    lookup = common.lookup(spark, sf0001)
    raw.write.parquet(store.path("reports"))
    flows.seed_raw_table(store, store.path("reports"))
    once = flows.load_raw_reports(store, lake)
    once_subtypes = spark_rows(Q.hospital_subtypes(once))
    twice = flows.load_raw_reports(store, lake)
    assert twice.count() == raw.count() + 2 * lake.count()
    assert sum(r["count"] for r in Q.reports_by_state(twice, lookup).collect()) == twice.count()
    assert_same_rows(spark_rows(Q.hospital_subtypes(twice)), once_subtypes, "distinct names")
