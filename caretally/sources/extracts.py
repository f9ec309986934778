"""Landed CSV extracts: validation and parsing into typed report rows.

Extracts arrive as text files whose first line is a header.  Here a file is
given as rows ``(file_name, line_no, line)``, which is what a distributed line
reader produces and what the landing table stores.  Parsing stays on the JVM:
:func:`pyspark.sql.functions.from_csv` splits fields with Spark's CSV parser
(commas inside double quotes do not separate, ``""`` is one quote), and each
output column is taken from the field whose header name matches, so files may
order their columns differently.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from caretally import schema as S
from caretally.functions.casts import number_field
from caretally.operators.sizing import broadcast_if_bounded

# Field texts that mean "missing" in extracts, besides the empty field.
NULL_TOKENS = ["", "NA", "N/A"]

EMPTY = "empty"
REPEATED_HEADER = "repeated_header"
TOO_FEW_FIELDS = "too_few_fields"
TOO_MANY_FIELDS = "too_many_fields"

_QUOTED = r'"[^"]*"'


def field_count(line: Column) -> Column:
    """Number of CSV fields in a line; commas inside double quotes do not count."""
    return F.size(F.split(F.regexp_replace(line, _QUOTED, "q"), ",", -1))


def _fields(line: Column, width: int) -> Column:
    """The first ``width`` fields of a line as an array of text.

    The parsed line is the variable of a lambda; named once per field, it would be
    parsed again for each.
    """
    ddl = ", ".join(f"f{i} string" for i in range(width))
    parsed = F.from_csv(line, ddl, {"quote": '"', "escape": '"', "mode": "PERMISSIVE"})
    return F.get(F.transform(F.array(parsed), lambda row: F.array(
        *[row[f"f{i}"] for i in range(width)])), 0)


def file_headers(lines: DataFrame) -> DataFrame:
    """One row per file: its header line and the header's field count.

    Parsed once per file here, not once per data line.
    """
    return (lines.where(F.col("line_no") == 1)
            .select("file_name", F.col("line").alias("header"),
                    field_count(F.col("line")).alias("header_fields")))


def _reason(line: Column, header: Column, fields: Column, header_fields: Column) -> Column:
    """Why a line after the header is no proper report row; NULL if it is one."""
    return (F.when(line == "", F.lit(EMPTY))
            .when(line == header, F.lit(REPEATED_HEADER))
            .when(fields < header_fields, F.lit(TOO_FEW_FIELDS))
            .when(fields > header_fields, F.lit(TOO_MANY_FIELDS)))


def classify_lines(lines: DataFrame) -> DataFrame:
    """Attach each file's header and a rejection reason to every later line.

    Returns ``file_name, line_no, line, header, fields, header_fields, reason``
    for lines after line 1; ``reason`` is NULL for a proper report row.
    """
    body = (lines.where(F.col("line_no") > 1)
            .join(broadcast_if_bounded(file_headers(lines)), "file_name", "inner"))
    fields = field_count(F.col("line"))
    header_fields = F.col("header_fields")
    reason = _reason(F.col("line"), F.col("header"), fields, header_fields)
    return body.select("file_name", "line_no", "line", "header",
                       fields.alias("fields"), "header_fields", reason.alias("reason"))


def line_errors(lines: DataFrame) -> DataFrame:
    """Lines after the header that are not proper report rows, with the reason."""
    return (classify_lines(lines).where(F.col("reason").isNotNull())
            .select("file_name", "line_no", "reason"))


def _field_value(fields: Column, place: Column) -> Column:
    raw = F.get(fields, place)
    return F.when(~raw.isin(*NULL_TOKENS), raw)


def parse_report_lines(spark: SparkSession, lines: DataFrame,
                       columns: list[str] | None = None) -> DataFrame:
    """Typed report rows from extract lines.

    Kept: every line after line 1 that is not empty, not a copy of the header
    and has no more fields than the header; a short line gets NULL in its
    missing trailing columns.  Empty, ``NA`` and ``N/A`` fields are NULL; the
    county code and the metrics become doubles (text that is no number is
    NULL); ``collection_week`` and the other descriptors stay text.
    """
    return _typed_rows(classify_lines(lines), file_headers(lines), columns or S.REPORT_COLUMNS)


def _typed_rows(classified: DataFrame, headers: DataFrame, columns: list[str],
                file: str | None = None) -> DataFrame:
    """Report rows of the proper and the short lines, after the file's name as ``file``."""
    # Header width decides how many fields to parse; headers are one row per file.
    widest = headers.agg(F.max("header_fields")).first()[0] or len(columns)
    width = max(int(widest), len(columns))
    # Where a file has each column is looked up once per file, not once per line.
    names = _fields(F.col("header"), width)
    places = broadcast_if_bounded(headers.select("file_name", F.transform(
        F.array(*map(F.lit, columns)), lambda c: F.array_position(names, c).cast("int") - 1)
        .alias("_places")))
    kept = classified.where(F.col("reason").isNull() | (F.col("reason") == TOO_FEW_FIELDS))
    parsed = (kept.join(places, "file_name")
              .select("file_name", _fields(F.col("line"), width).alias("_fields"), "_places"))
    numeric = {f.name for f in S.RAW_REPORT_SCHEMA.fields
               if isinstance(f.dataType, T.DoubleType)}
    out = [F.col("file_name").alias(file)] if file else []
    for i, c in enumerate(columns):
        v = _field_value(F.col("_fields"), F.get("_places", F.lit(i)))
        out.append((number_field(v) if c in numeric else v).alias(c))
    return parsed.select(*out)


def rejected_long_lines(lines: DataFrame) -> DataFrame:
    """Over-long lines that parsing leaves out, by file and line number."""
    return (classify_lines(lines).where(F.col("reason") == TOO_MANY_FIELDS)
            .select("file_name", "line_no"))


def read_extract_files(spark: SparkSession, path: str) -> DataFrame:
    """Read landed CSV files from storage as extract lines.

    Each file becomes ``(file_name, line_no, line)`` rows, numbered from 1,
    ready for :func:`parse_report_lines`.  Files are read whole per task
    (line numbers need each file in one piece), so many files parallelise
    across tasks.
    """
    files = spark.read.text(path, wholetext=True)
    return (files.select(F.input_file_name().alias("file_name"),
                         F.posexplode(F.split(F.regexp_replace("value", r"\r?\n\z", ""),
                                              r"\r?\n")).alias("pos", "line"))
            .select("file_name", (F.col("pos") + 1).cast("long").alias("line_no"), "line"))


def exact_path(path: str) -> str:
    """A path for Spark's readers that names this file alone, whatever signs are in its name."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


class ExtractFolder:
    """Landed CSV files, given as a folder or as their paths, read in batch by as many tasks as their bytes ask for.

    Spark splits a large file into blocks, whose readers know neither the header nor
    their line numbers.  The header is the first line of the block at byte 0.  A data
    line needs no more than that, since line 1 itself equals the header and is left out
    as a copy of it.  Only the lines that are reported get numbers, from the number of
    lines in the blocks before theirs.

    Lines end at a line feed, with or without a carriage return before it.
    """

    def __init__(self, spark: SparkSession, path: str | list[str]):
        self.spark = spark
        self.lines = spark.read.option("lineSep", "\n").text(path).select(
            F.col("_metadata.file_path").alias("path"),
            # The name as it is, not as part of a URL, where a plus sign stands for itself.
            F.url_decode(F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B")))
            .alias("file_name"),
            F.col("_metadata.file_block_start").alias("block"),
            # Ids rise by one from line to line of a block.
            F.monotonically_increasing_id().alias("id"),
            F.regexp_replace("value", r"\r\z", "").alias("line"))

    def headers(self) -> DataFrame:
        """One row per file with lines: its name, header line and number of header fields."""
        first = (self.lines.where("block = 0").groupBy("path", "file_name")
                 .agg(F.min_by("line", "id").alias("header")))
        return first.withColumn("header_fields", field_count(F.col("header"))).checkpoint()

    def classified(self, headers: DataFrame) -> DataFrame:
        """Every line with its file's header and, unless it is a proper row, the reason."""
        fields = field_count(F.col("line"))
        return (self.lines.join(broadcast_if_bounded(headers.drop("file_name")), "path")
                .withColumn("reason", _reason(F.col("line"), F.col("header"), fields,
                                              F.col("header_fields"))))

    def reports(self, headers: DataFrame, columns: list[str] | None = None) -> DataFrame:
        """``source_file`` and the typed report columns of every data line."""
        by_path = headers.drop("file_name").withColumnRenamed("path", "file_name")
        lines = self.classified(headers).drop("file_name").withColumnRenamed("path", "file_name")
        rows = _typed_rows(lines, by_path, columns or S.REPORT_COLUMNS, "path")
        names = broadcast_if_bounded(headers.select("path", F.col("file_name").alias("source_file")))
        return rows.join(names, "path").select("source_file", *(columns or S.REPORT_COLUMNS))

    def long_lines(self, headers: DataFrame) -> DataFrame:
        """``file_name`` and ``line_no`` of the lines with more fields than the header.

        One job counts each block's lines and lists its long ones, so both see the same
        blocks; the lines before a block are a running sum over its file's blocks.
        """
        long = F.when(F.col("reason") == TOO_MANY_FIELDS, F.col("id"))
        blocks = (self.classified(headers).groupBy("path", "file_name", "block")
                  .agg(F.count(F.lit(1)).alias("lines"), F.min("id").alias("first"),
                       F.collect_list(long).alias("long")))
        before = (Window.partitionBy("path").orderBy("block")
                  .rowsBetween(Window.unboundedPreceding, -1))
        return (blocks.withColumn("before", F.coalesce(F.sum("lines").over(before), F.lit(0)))
                .select("file_name", "before", "first", F.explode("long").alias("id"))
                .select("file_name", (F.col("before") + F.col("id") - F.col("first") + 1)
                        .alias("line_no")))
