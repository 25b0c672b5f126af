"""Reading the line feed as a stream and keeping keyed results current.

The feed is a folder (or glob) of Parquet files landed in load order; the
file source takes the oldest files first, `max_files` (FILES_PER_BATCH unless
given) per micro-batch.

Keyed results (per household, per day and category, ...) are aggregated in
Spark's state store in update mode. Each micro-batch writes the rows it
changed to `<path>/batch_id=<n>`, replacing that folder if the batch is
replayed after a failure, so the log is exactly-once; readers take the row
of each key from its latest batch.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cartwise.sources.schemas import BASKET_LINES

BATCH = "batch_id"

# Landed files taken per micro-batch: enough to keep a large cluster busy on
# a backlog, small enough that one batch never swallows the whole backlog.
FILES_PER_BATCH = 64


_STATE_PROVIDER = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
# For many small stores: no disk before there is something to write, and one
# limit on the memory that all stores of an executor take outside its heap.
_SMALL_STORES = {
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.maxMemoryUsageMB": "200",
}
_DEFAULT_PROVIDER = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"


def prefer_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB unless the session chose a provider.

    Exact distinct counts keep one state key per basket or household; the
    default provider holds all of it on the executor heap. There is a store for
    each shuffle partition, so each has to be small; settings of the session stay.
    """
    if spark.conf.get(_STATE_PROVIDER, _DEFAULT_PROVIDER) == _DEFAULT_PROVIDER:
        spark.conf.set(_STATE_PROVIDER, _ROCKSDB)
    for name, value in _SMALL_STORES.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)


def read_line_feed(spark: SparkSession, feed_path: str, max_files: int = FILES_PER_BATCH) -> DataFrame:
    """The basket line feed as a stream with the declared 12-column schema."""
    prefer_rocksdb_state(spark)
    return spark.readStream.schema(BASKET_LINES).option("maxFilesPerTrigger", max_files).parquet(feed_path)


def write_changes(path: str):
    """foreachBatch writer: the batch's changed rows to `path/batch_id=<n>`."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/{BATCH}={batch_id}")

    return write


def start_keyed(df: DataFrame, path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Start an update-mode query that logs changed rows under `path`."""
    writer = df.writeStream.outputMode("update").foreachBatch(write_changes(path)).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def start_append(df: DataFrame, path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Start an append-mode query into a Parquet file sink (exactly-once)."""
    writer = df.writeStream.outputMode("append").format("parquet").option("path", path).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def run_to_end(*queries: StreamingQuery) -> None:
    """Wait until every available-now query has consumed all input."""
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()


def read_latest(spark: SparkSession, path: str, keys: list[str], schema: str | None = None) -> DataFrame:
    """Current value of each key in a change log written by `write_changes`.

    Keys are grouped NULL-safely (a NULL key is a value of its own). The
    latest row per key is a max_by aggregate, combined map-side, so a key
    changed by every batch does not gather its history in one task.
    """
    try:
        log = spark.read.parquet(path)
    except AnalysisException as error:
        if schema is None or error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return spark.createDataFrame([], schema)
    values = [c for c in log.columns if c not in keys and c != BATCH]
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col(BATCH)).alias("_latest"))
    return latest.select(*keys, *[F.col(f"_latest.{c}").alias(c) for c in values])
