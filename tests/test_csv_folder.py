"""Batch loading of CSV files: split files, headers, line numbers."""

import os

import pytest
from pyspark.sql import functions as F

from caretally import schema as S
from caretally.plans import flows
from caretally.sources import extracts, tables
from caretally.sources.store import TableStore

from support import assert_same_rows, spark_rows


def land(folder: str, files: dict[str, list[str]], end: str = "\n") -> str:
    os.makedirs(folder)
    for name, lines in files.items():
        with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as out:
            out.write(end.join(lines) + (end if len(lines) % 2 else ""))
    return folder


@pytest.fixture()
def small_blocks(spark):
    """Splits of 4 KB, so that a small file is read by several tasks."""
    names = ["spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes"]
    before = {n: spark.conf.get(n) for n in names}
    for n in names:
        spark.conf.set(n, "4096")
    yield
    for n, value in before.items():
        spark.conf.set(n, value)


@pytest.mark.parametrize("end", ["\n", "\r\n"])
def test_folder_equals_numbered_lines(spark, odd, scratch_dir, small_blocks, end):
    lines = spark_rows(tables.extract_csv_lines(spark, odd).orderBy("file_name", "line_no"))
    files = {}
    for name, _, line in lines:
        files.setdefault(name, []).append(line)
    folder = land(scratch_dir + "/landed files", files, end)
    assert spark.read.text(folder).rdd.getNumPartitions() > len(files)
    store = TableStore(spark, scratch_dir + "/store")
    got = flows.load_csv_folder(spark, folder, store)
    numbered = tables.extract_csv_lines(spark, odd)
    assert got.columns == ["source_file", *S.REPORT_COLUMNS]
    assert_same_rows(spark_rows(got.drop("source_file")),
                     spark_rows(extracts.parse_report_lines(spark, numbered)), "rows")
    assert {r[0] for r in got.select("source_file").distinct().collect()} <= set(files)
    assert_same_rows(spark_rows(store.table(flows.REJECTED_LINES).read()),
                     spark_rows(extracts.rejected_long_lines(numbered)), "long lines")


def test_separate_folders_add_up_and_odd_files(spark, scratch_dir, small_blocks):
    # Made-up files: other column orders, a long field, a header alone, nothing at all.
    files = {"a 1.csv": ["state,hospital_pk,zip", "AA,1,", "", "AA,2,NA,9", "state,hospital_pk,zip",
                         'BB,"' + "x" * 20_000 + '",7', "CC"] + ["DD,3,5", "D,4,5,6"] * 900,
             "b=ü+%.csv": ["hospital_pk,state", "5,EE"], "header.csv": ["hospital_pk,state"],
             "empty.csv": []}
    whole = flows.load_csv_folder(spark, land(scratch_dir + "/all", files),
                                  TableStore(spark, scratch_dir + "/one"))
    rows = [(r["source_file"], r["state"], r["hospital_pk"], r["zip"]) for r in whole.collect()]
    assert len(rows) == 3 + 900 + 1
    assert ("b=ü+%.csv", "EE", "5", None) in rows and ("a 1.csv", "CC", None, None) in rows
    assert ("a 1.csv", "BB", "x" * 20_000, "7") in rows
    long = TableStore(spark, scratch_dir + "/one").table(flows.REJECTED_LINES).read()
    assert sorted(r["line_no"] for r in long.collect()) == [4, *range(9, 1809, 2)]
    parts = [flows.load_csv_folder(spark, land(f"{scratch_dir}/{i}", {name: lines}),
                                   TableStore(spark, f"{scratch_dir}/s{i}"))
             for i, (name, lines) in enumerate(files.items())]
    added = parts[0]
    for part in parts[1:]:
        added = added.unionByName(part)
    assert_same_rows(spark_rows(added), spark_rows(whole), "parts")
    assert whole.where(F.col("source_file") == "empty.csv").count() == 0
