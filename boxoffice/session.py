"""A SparkSession configured for the warehouse jobs.

Settings that matter at scale:

- adaptive execution re-plans joins and aggregations from runtime sizes,
  coalesces small shuffle partitions and splits skewed ones;
- skew-join handling splits a partition that is several times the median
  (a hot showing or the walk-in customer) across tasks;
- streaming state is kept in RocksDB on local disk, not in executor memory;
- checkpointed copies, such as those that fix row numbers, are deleted once
  no DataFrame needs them;
- timestamps are read and written in UTC;
- ``shuffle_partitions`` should be sized so that a shuffle partition is
  roughly 128-256 MB at the target data size; adaptive execution only
  coalesces downwards.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def build_session(
    app_name: str = "boxoffice",
    master: str | None = None,
    shuffle_partitions: int = 2000,
    checkpoint_dir: str | None = None,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or get) a session with the warehouse's recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.shuffle.partitions": str(shuffle_partitions),
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.files.maxPartitionBytes": str(256 * 1024 * 1024),
        "spark.sql.parquet.filterPushdown": "true",
        "spark.sql.sources.partitionOverwriteMode": "dynamic",
        "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
        "spark.ui.enabled": "false",
    }
    if checkpoint_dir:
        conf["spark.checkpoint.dir"] = checkpoint_dir
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()
