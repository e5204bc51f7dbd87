"""Build a Spark session with defaults tuned for these jobs. Any other session works too."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    # Let adaptive query execution size the partitions of cached results as well.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # Jobs and streams reuse more generated classes than the default 100-entry cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # With one application per session, a class loader per session only slows code generation.
    "spark.sql.artifact.isolation.enabled": "false",
    # Streams keep state for every key, so store it on disk rather than on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Recording a Python call site for every column costs more than running a small job.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. If ``master`` is omitted, the spark-submit setting applies."""
    builder = SparkSession.builder.appName("tallymill").config(
        map={**DEFAULTS, **(conf or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit the size of Arrow batches sent to Python, unless a limit is already configured.

    A task holds several off-heap copies of each batch, and Spark's default is 64 MB.
    """
    if spark.conf.get(_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_KEY, "2m")
