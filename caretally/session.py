"""A SparkSession configured for the report jobs.

On a cluster, ``spark-submit`` supplies master and resources; these settings
only pin what the jobs rely on: UTC session time (week and arrival dates are
UTC), adaptive execution (coalesces small shuffles, splits skewed join
partitions at run time), a shuffle width that suits the cluster, and a
RocksDB state store for the streaming jobs.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def build_session(app_name: str = "caretally", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.ui.enabled": "false",
        # Streaming state (seen delivery ids, winning versions) can outgrow the
        # heap; RocksDB keeps it on local disk with changelog checkpoints.
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark
