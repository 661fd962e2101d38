"""Create a Spark session and run independent jobs on it concurrently."""

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

CONCURRENT_JOBS = 8

# Python holds several copies of each batch of long strings, so Spark's 64 MB default is too large.
PYTHON_SETTINGS = {"spark.sql.execution.arrow.maxBytesPerBatch": "8m"}

SETTINGS = PYTHON_SETTINGS | {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    # No warehouse join has a broadcast hint. Spark broadcasts a side only if it is under the
    # threshold, and otherwise shuffles it and splits skewed partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Keeps all cores busy when a small load writes to many partition directories.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # Listing a few hundred partition directories on the driver is faster than launching a job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "256",
    # Streaming state has one row per generator, which is too large to keep on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # A load generates the same several hundred classes for every batch. Caching them all across
    # the application's sessions avoids recompilation.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording the Python call site of every column expression slows down building plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Adaptive execution regenerates the full plan description for the event log after every stage.
    "spark.sql.ui.explainMode": "simple",
    # Batch jobs need throughput rather than short GC pauses, and metaspace for generated classes.
    # These options apply only when Python launches the JVM, so not under spark-submit.
    "spark.driver.extraJavaOptions": (
        "-XX:+IgnoreUnrecognizedVMOptions -XX:+UseParallelGC -XX:+UseTransparentHugePages "
        "-XX:MetaspaceSize=512m"
    ),
}

# For jobs that read responses. A body can be several megabytes, and a scan buffers a whole batch.
LOAD_SETTINGS = {"spark.sql.parquet.columnarReaderBatchSize": "128"}


def start_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. The library does not require them."""
    builder = SparkSession.builder.appName("gridledger").config(
        map=SETTINGS | dict(settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def apply_settings(spark: SparkSession) -> SparkSession:
    """Apply the recommended settings that are modifiable at runtime to an existing session."""
    for key in filter(spark.conf.isModifiable, SETTINGS):
        spark.conf.set(key, SETTINGS[key])
    return spark


def apply_defaults(spark: SparkSession, settings: Mapping[str, str]) -> None:
    """Apply ``settings`` to a running session without overriding values that are already set."""
    for key, value in settings.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Any]) -> list:
    """Run independent jobs concurrently, so that small ones don't leave the cluster idle."""
    if len(jobs) < 2:
        return [job() for job in jobs]
    with ThreadPoolExecutor(CONCURRENT_JOBS) as pool:
        # Each job needs its own copy of the local properties, where Spark tracks the running query.
        thread_targets = [inheritable_thread_target(spark)(job) for job in jobs]
        futures = [pool.submit(copy_context().run, job) for job in thread_targets]
        return [future.result() for future in futures]
