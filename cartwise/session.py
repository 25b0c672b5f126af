"""Session settings suited to the shopper jobs on a large cluster.

Adaptive execution re-plans joins and partition counts from real shuffle
sizes and splits skewed join partitions; streaming state lives in RocksDB
so large de-duplication state spills to local disk instead of the heap.
The checkpoint folder must be shared by the whole cluster.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

RECOMMENDED = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    app: str = "cartwise", master: str | None = None, checkpoint_dir: str | None = None, conf: dict[str, str] | None = None
) -> SparkSession:
    """A session with the recommended settings, overridden by `conf`."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED, **(conf or {})}.items():
        builder = builder.config(key, value)
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    return builder.getOrCreate()
