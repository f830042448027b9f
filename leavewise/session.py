"""Session settings the jobs are designed around.

Adaptive execution re-plans joins from measured sizes (broadcasting only a
side under the threshold), coalesces small shuffle partitions and splits
skewed ones; the RocksDB state store keeps streaming state off the JVM heap.
Deployment-specific sizes (executors, memory, shuffle width) stay with the
caller.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.session.timeZone": "UTC",
    # Checkpoints cut lineage in iterative jobs; remove them once unreferenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(app_name: str = "leavewise", master: str | None = None,
                  checkpoint_dir: str | None = None, extra: dict | None = None) -> SparkSession:
    """A session with the recommended settings. ``checkpoint_dir`` must name a
    shared folder on a cluster; jobs store their outputs and cut lineage there."""
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
    for k, v in {**RECOMMENDED_CONF, **(extra or {})}.items():
        b = b.config(k, v)
    if checkpoint_dir:
        b = b.config("spark.checkpoint.dir", checkpoint_dir)
    spark = b.getOrCreate()
    if checkpoint_dir:
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark
