"""Stream sources, locations and the run loop shared by the streaming jobs.

A feed is a folder (or glob) of Parquet files read with Spark's file stream
source, which records in its checkpoint which files each micro-batch took:
after a restart, no file is read twice and none is skipped.  Each job keeps
its checkpoint and its stored tables side by side, under names derived from
the input, so a restart resumes exactly where the stopped run was and a new
input starts fresh.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from caretally.sources import tables
from caretally.sources.store import TableStore


def parquet_feed(spark: SparkSession, path: str, schema, base_path: str | None = None,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream over the Parquet files of ``path`` (a folder or glob)."""
    reader = spark.readStream.schema(schema)
    if base_path:
        reader = reader.option("basePath", base_path)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def table_feed(spark: SparkSession, data_dir: str, table: str,
               max_files_per_trigger: int | None = None) -> tuple[DataFrame, str]:
    """A stream over one table of a data folder, and the path it reads."""
    path = tables.table_path(data_dir, table)
    schema = spark.read.parquet(path).schema
    # The file source takes folders and globs; this glob matches the path alone.
    glob = f"{path[:-1]}[{path[-1]}]"
    return parquet_feed(spark, glob, schema, base_path=data_dir.rstrip("/"),
                        max_files_per_trigger=max_files_per_trigger), glob


@dataclass
class StreamHome:
    """Where one streaming job keeps its tables and its checkpoint."""

    store: TableStore
    checkpoint: str

    @classmethod
    def for_job(cls, spark: SparkSession, job: str, source: str,
                store: TableStore | None = None) -> "StreamHome":
        store = store or TableStore.default(spark, "streams")
        key = hashlib.sha256(f"{source}|{store.root}".encode()).hexdigest()[:16]
        home = store.child(f"{job}/{key}")
        return cls(home, home.path("_progress"))


def run_available(writer: DataStreamWriter, checkpoint: str, name: str | None = None) -> None:
    """Process everything available now, in as many micro-batches as the source allows."""
    w = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True)
    if name:
        w = w.queryName(name)
    w.start().awaitTermination()
