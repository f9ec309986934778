"""Where jobs store their tables.

A :class:`TableStore` is a folder of Parquet tables on shared storage.  Tables
are written with Spark's file commit protocol, so a failed task or lost
executor never leaves a half-written file behind, and every write reports the
rows it stored through an :class:`~pyspark.sql.Observation` collected during
the write itself (no second scan).  Nothing is ever overwritten or deleted:
a table that changes gets a new version folder and a commit record
(:class:`VersionedTable`, :class:`PartitionedTable`).

A store with a ``database`` also gives each versioned table a name in SQL: every
commit points the view ``database.table`` at the version just committed.

The default store lives under the session's warehouse folder
(``spark.sql.warehouse.dir``) unless ``spark.caretally.warehouse`` names
another shared folder.  Checkpoints go to the folder the cluster names in
``spark.checkpoint.dir``.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

WAREHOUSE_CONF = "spark.caretally.warehouse"


def warehouse_root(spark: SparkSession) -> str:
    """Shared folder for stored tables, from the session configuration."""
    root = spark.conf.get(WAREHOUSE_CONF, None)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/caretally"
    return root.rstrip("/")


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder.

    Read from the session (``spark.checkpoint.dir``).  When the session names
    none, a folder inside the warehouse root is registered, which is shared
    storage as well.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    conf = spark.conf.get("spark.checkpoint.dir", None)
    root = (conf or warehouse_root(spark) + "/_checkpoints").rstrip("/")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir().rstrip("/")


def stored(df: DataFrame) -> DataFrame:
    """``df`` written to the checkpoint folder and read back.

    Unlike a checkpoint, a file has a size that the planner knows.  A checkpoint keeps
    the estimate of the plan behind it, which explodes when a loop joins its own results.
    """
    spark = df.sparkSession
    path = f"{checkpoint_root(spark)}/step-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@dataclass
class TableStore:
    """A folder of named Parquet tables."""

    spark: SparkSession
    root: str
    database: str | None = None

    @classmethod
    def default(cls, spark: SparkSession, namespace: str | None = None,
                database: str | None = None) -> "TableStore":
        root = warehouse_root(spark)
        return cls(spark, f"{root}/{namespace}" if namespace else root, database)

    def child(self, namespace: str) -> "TableStore":
        return TableStore(self.spark, f"{self.root}/{namespace}", self.database)

    def name_tables(self, names: list[str]) -> None:
        """Name stored tables in SQL again, for a session whose catalog does not know them."""
        for name in names:
            self.table(name).name_in_sql()

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def write(self, df: DataFrame, name: str, mode: str = "errorifexists",
              partition_by: list[str] | None = None) -> int:
        """Store ``df`` as new table ``name`` (or add to it with ``mode="append"``).

        Returns the number of rows written.  Existing files are never
        replaced or removed; tables that change are :class:`VersionedTable`s.
        """
        obs = Observation(f"rows_{name}_{uuid.uuid4().hex[:8]}")
        writer = df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode(mode)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(self.path(name))
        return int(obs.get.get("rows", 0) or 0)

    def append(self, df: DataFrame, name: str) -> int:
        """Add ``df``'s rows to table ``name`` without touching existing rows."""
        return self.write(df, name, mode="append")

    def table(self, name: str) -> "VersionedTable":
        """The versioned table ``name`` of this store."""
        return VersionedTable(self, name)

    def read(self, name: str, schema: T.StructType | None = None) -> DataFrame:
        """Read table ``name``; with ``schema``, columns keep its types and order.

        Partition columns come back with the schema's type (a text year stays
        text) and in the schema's position instead of last.
        """
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        df = reader.parquet(self.path(name))
        if schema is not None:
            df = df.select(*[F.col(f.name) for f in schema.fields])
        return df


COMMIT_LOG_SCHEMA = T.StructType([
    T.StructField("version", T.LongType()),
    T.StructField("path", T.StringType()),
    T.StructField("rows", T.LongType()),
    T.StructField("tag", T.StringType()),
    T.StructField("text_keys", T.StringType()),
    T.StructField("committed_at", T.TimestampType()),
])

# A folder name cannot tell an empty text from NULL.  Tables partitioned by a text column
# keep it under this prefix, with a mark in front of every value that is not NULL.
_TEXT_KEY = "text_"
_MARK = "="


def _read_log(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame | None:
    """A commit log, or None before the first commit; any other failure to read it is raised."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as problem:
        if problem.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


@dataclass
class VersionedTable:
    """A table replaced atomically: each write is a new folder, made current by a commit record.

    Data of a version is written completely (through Spark's commit protocol)
    into a fresh folder before one small commit record is appended to the
    table's commit log.  Readers follow the log's latest record, so they see
    either the previous or the new contents, never a partly written table; a
    writer that dies mid-way leaves an unreferenced folder and no record.
    The ``tag`` of a record lets a job tell which run produced a version.
    """

    store: TableStore
    name: str

    def __post_init__(self) -> None:
        # The record this object last committed, so reading back what it just
        # wrote needs no second look at the commit log.
        self._committed = None

    @property
    def log_path(self) -> str:
        return f"{self.store.path(self.name)}/_commits"

    def history(self) -> list:
        spark = self.store.spark
        log = _read_log(spark, self.log_path, COMMIT_LOG_SCHEMA)
        return sorted(log.collect(), key=lambda r: r["version"]) if log is not None else []

    def latest(self):
        hist = self.history()
        return hist[-1] if hist else None

    def commit(self, df: DataFrame, tag: str | None = None,
               partition_by: list[str] | None = None) -> int:
        """Write ``df`` as the next version and make it current; returns rows written.

        Versions are numbered by commit time (nanoseconds), so committing
        needs no look at earlier commits; one writer per table is assumed.
        """
        version = time.time_ns()
        folder = f"{self.name}/v{version}-{uuid.uuid4().hex[:8]}"
        keys = [c for c in partition_by or [] if isinstance(df.schema[c].dataType, T.StringType)]
        for c in keys:
            df = df.withColumn(c, F.concat(F.lit(_MARK), c)).withColumnRenamed(c, _TEXT_KEY + c)
        rows = self.store.write(df, folder, partition_by=[
            _TEXT_KEY + c if c in keys else c for c in partition_by or []])
        self._record(version, self.store.path(folder), rows, tag, keys)
        return rows

    def adopt(self, path: str, tag: str | None = None) -> int:
        """Make existing Parquet data the next version, without copying it; returns its rows."""
        rows = self.store.spark.read.parquet(path).count()
        self._record(time.time_ns(), path, rows, tag)
        return rows

    def _record(self, version: int, path: str, rows: int, tag: str | None,
                text_keys: list[str] | None = None) -> None:
        """Make the data in ``path`` (one folder to a line) the current version."""
        spark = self.store.spark
        keys = ",".join(text_keys or []) or None
        record = spark.createDataFrame(
            [(version, path, rows, tag, keys)],
            "version long, path string, rows long, tag string, text_keys string"
        ).withColumn("committed_at", F.current_timestamp())
        record.coalesce(1).write.mode("append").parquet(self.log_path)
        self._committed = {"version": version, "path": path, "rows": rows, "tag": tag,
                           "text_keys": keys}
        if self.store.database:
            self.name_in_sql()

    def name_in_sql(self) -> None:
        """Point the view ``database.name`` at the current version, in one step."""
        spark, last = self.store.spark, self._current()
        keys = last["text_keys"].split(",") if last["text_keys"] else []
        columns = [c.removeprefix(_TEXT_KEY) if c.removeprefix(_TEXT_KEY) in keys else c
                   for c in spark.read.parquet(*last["path"].split("\n")).columns]
        listed = ", ".join(f"substring(`{_TEXT_KEY}{c}`, {len(_MARK) + 1}) AS `{c}`"
                           if c in keys else f"`{c}`" for c in columns)
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.store.database}`")
        spark.sql(f"CREATE OR REPLACE VIEW `{self.store.database}`.`{self.name}` AS "
                  + " UNION ALL ".join(f"SELECT {listed} FROM parquet.`{path}`"
                                       for path in last["path"].split("\n")))

    def append(self, df: DataFrame) -> int:
        """Commit a version that adds ``df``'s rows in a folder of its own; returns rows added.

        The earlier folders are named again, not copied.  An append that fails
        leaves the table as it was.
        """
        last = self._committed or self.latest()
        if last is None:
            return self.commit(df, tag="append")
        if last["text_keys"]:
            raise ValueError(f"table {self.name} is partitioned; commit it as a whole")
        version = time.time_ns()
        folder = f"{self.name}/v{version}-{uuid.uuid4().hex[:8]}"
        rows = self.store.write(df, folder)
        self._record(version, f"{last['path']}\n{self.store.path(folder)}", last["rows"] + rows,
                     "append")
        return rows

    def _current(self):
        last = self._committed or self.latest()
        if last is None:
            raise FileNotFoundError(f"table {self.name} has no committed version")
        return last

    def read(self, schema: T.StructType | None = None) -> DataFrame:
        """The current version; with ``schema``, its columns in that order."""
        last = self._current()
        keys = last["text_keys"].split(",") if last["text_keys"] else []
        reader = self.store.spark.read
        if schema is not None:
            reader = reader.schema(T.StructType([
                T.StructField(_TEXT_KEY + f.name, f.dataType) if f.name in keys else f
                for f in schema.fields]))
        df = reader.parquet(*last["path"].split("\n"))
        # An expression of the partition column alone, so a filter on it still picks folders.
        df = df.withColumns({_TEXT_KEY + c: F.substring(_TEXT_KEY + c, len(_MARK) + 1, 1 << 30)
                             for c in keys}).withColumnsRenamed({_TEXT_KEY + c: c for c in keys})
        if schema is not None:
            df = df.select(*[F.col(f.name) for f in schema.fields])
        return df


PARTITION_LOG_SCHEMA = T.StructType([
    T.StructField("version", T.LongType()),
    T.StructField("part", T.StringType()),
    T.StructField("path", T.StringType()),
    T.StructField("rows", T.LongType()),
    T.StructField("tag", T.StringType()),
    T.StructField("committed_at", T.TimestampType()),
])


OPEN_FILES = "spark.sql.maxConcurrentOutputFileWriters"
# Partitions that a task writes side by side: ten years of months.
MAX_OPEN_PARTITIONS = 120


@contextmanager
def _file_per_partition(spark: SparkSession, partitions: int) -> Iterator[None]:
    """Lets the tasks of a write keep one file open for each of a few partitions.

    Otherwise a task first sorts its rows by partition and holds, or spills, all of them.
    An open file holds encoded columns.  Rows of many partitions are still sorted.
    """
    before = spark.conf.get(OPEN_FILES)
    if partitions <= MAX_OPEN_PARTITIONS:
        # Spark starts to sort as soon as this number is reached.
        spark.conf.set(OPEN_FILES, partitions + 1)
    try:
        yield
    finally:
        spark.conf.set(OPEN_FILES, before)


@dataclass
class PartitionedTable:
    """A table whose partitions are replaced atomically and independently.

    Rows are partitioned on the text of a key expression (for example the
    month of a week or of an arrival day), given as SQL.  A commit
    writes new folders for the partitions present in the given rows and then
    appends one commit file naming them; partitions not in the commit keep
    their current folders.  Readers take, per partition, the folder of its
    latest commit, so a partly written commit is never visible and a batch
    touching three weeks rewrites three weeks, not the table.
    """

    store: TableStore
    name: str
    key_sql: str

    @property
    def log_path(self) -> str:
        return f"{self.store.path(self.name)}/_commits"

    def key(self) -> Column:
        """The partition text of a row."""
        return F.coalesce(F.expr(self.key_sql).cast("string"), F.lit("\u0000null"))

    def parts_of(self, df: DataFrame) -> list[str]:
        """Partition texts present in ``df`` (one per touched partition)."""
        return [r[0] for r in df.select(self.key().alias("k")).distinct().collect()]

    def _log(self) -> DataFrame | None:
        return _read_log(self.store.spark, self.log_path, PARTITION_LOG_SCHEMA)

    def current(self) -> dict[str, tuple[str, int]]:
        """Partition text -> (folder, rows) of its latest commit."""
        log = self._log()
        if log is None:
            return {}
        latest = (log.groupBy("part")
                  .agg(F.max_by(F.struct("path", "rows"), "version").alias("p")).collect())
        return {r["part"]: (r["p"]["path"], r["p"]["rows"]) for r in latest}

    def read(self, schema: T.StructType, parts: list[str] | None = None) -> DataFrame:
        cur = self.current()
        paths = [cur[p][0] for p in (cur if parts is None else parts) if p in cur]
        spark = self.store.spark
        if not paths:
            return spark.createDataFrame([], schema)
        return spark.read.schema(schema).parquet(*paths).select(*[f.name for f in schema.fields])

    def commit(self, df: DataFrame, tag: str | None = None,
               parts: list[str] | None = None) -> list[str]:
        """Replace the partitions present in ``df`` with its rows; returns their texts.

        ``parts`` names partitions the commit replaces even when ``df`` has
        no rows for them (they become empty).
        """
        key = self.key()
        tagged = df.withColumn("__part", F.abs(F.xxhash64(key)) % F.lit(1 << 40))
        present = {r[0]: r[1] for r in tagged.select(key.alias("k"), "__part").distinct().collect()}
        emptied = [p for p in (parts or []) if p not in present]
        if not present and not emptied:
            return []
        version = time.time_ns()
        folder = self.store.path(f"{self.name}/v{version}-{uuid.uuid4().hex[:8]}")
        spark = self.store.spark
        records = []
        if present:
            with _file_per_partition(tagged.sparkSession, len(present)):
                tagged.write.mode("errorifexists").partitionBy("__part").parquet(folder)
            per_part = {r[0]: r[1] for r in spark.read.parquet(folder)
                        .groupBy("__part").count().collect()}
            records += [(version, k, f"{folder}/__part={h}", int(per_part.get(h, 0)), tag)
                        for k, h in present.items()]
        if emptied:
            spark.createDataFrame([], df.schema).write.parquet(f"{folder}-empty")
            records += [(version, k, f"{folder}-empty", 0, tag) for k in emptied]
        (spark.createDataFrame(records, "version long, part string, path string, rows long, tag string")
         .withColumn("committed_at", F.current_timestamp())
         .coalesce(1).write.mode("append").parquet(self.log_path))
        return list(present) + emptied

    def row_count(self) -> int:
        return sum(rows for _, rows in self.current().values())
