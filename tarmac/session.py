"""Session settings for running the jobs on a cluster.

The jobs rely on adaptive query execution to size shuffles from measured data: it
coalesces small shuffle partitions, splits skewed ones (a hub airport or a very
large delivered file), and turns joins with a small measured side into broadcasts.
These settings make that explicit instead of relying on defaults.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

CLUSTER_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    # Target size of a shuffle partition after coalescing and of a split skewed partition.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    # Upper bound of a scan split; Parquet row groups are read in parallel within it.
    "spark.sql.files.maxPartitionBytes": "256m",
    # Broadcast only a side measured below this size; larger sides are shuffled.
    "spark.sql.autoBroadcastJoinThreshold": "64m",
    "spark.sql.parquet.compression.codec": "zstd",
    "spark.sql.session.timeZone": "UTC",
    # Stream state on the executors' disks instead of in their memory.
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def cluster_session(app_name: str = "tarmac", extra: dict[str, str] | None = None) -> SparkSession:
    """A session with the settings above; ``spark.checkpoint.dir`` should name a shared folder."""
    builder = SparkSession.builder.appName(app_name)
    for key, value in {**CLUSTER_SETTINGS, **(extra or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()
