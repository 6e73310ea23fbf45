"""Session settings the jobs are designed around.

Nothing here is required: every query runs on any session.  These are the
settings that keep the plans healthy from a laptop to a large cluster:

* AQE re-plans at run time: it coalesces small shuffle partitions, turns a
  join into a broadcast join only after measuring the smaller side, and
  splits skewed join partitions (a hot customer or file).
* Many shuffle partitions are declared up front and coalesced by AQE to the
  advisory size, so the same job suits 1 GB and 100 TB.
* ``spark.checkpoint.dir`` names the shared folder where jobs store the
  tables they write when no folder is passed to them.
* Streaming state (one row per customer and complaint for the running
  complaint counts) lives in RocksDB, off the JVM heap.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def scale_settings(total_cores: int, partition_bytes: str = "256m") -> dict[str, str]:
    """Configuration for a cluster with ``total_cores`` executor cores."""
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": partition_bytes,
        "spark.sql.shuffle.partitions": str(max(200, 4 * total_cores)),
        "spark.sql.files.maxPartitionBytes": partition_bytes,
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.parquet.filterPushdown": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.sql.streaming.stateStore.providerClass": (
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
        ),
    }


def build_session(
    app_name: str = "churnkit",
    master: str | None = None,
    total_cores: int = 8,
    checkpoint_dir: str | None = None,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """A session with ``scale_settings``; ``checkpoint_dir`` must be a folder all
    executors can reach (a distributed file system on a cluster)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**scale_settings(total_cores), **(extra or {})}.items():
        builder = builder.config(key, value)
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    return builder.getOrCreate()
