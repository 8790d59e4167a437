"""SparkSession setup, configuration helpers and concurrent execution of actions."""

import os
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# These settings affect performance only, never results.
RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Popular domains and URLs always skew partitions; splitting them is worth an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Compressed JSON is CPU-intensive for its size, so even small inputs should use every core.
    "spark.sql.files.openCostInBytes": "256k",
    # Iterations and micro-batches repeat the same plans, so let them reuse generated code.
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Streaming state retains every key seen and would outgrow the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# In local mode, directory listing is fast and checksum files only double the write overhead.
LOCAL_SETTINGS = {
    "spark.sql.shuffle.partitions": str(os.cpu_count()),
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "10000",
    "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
}


def build_session(
    app_name: str = "linkmill",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session. ``master`` defaults to the one passed to spark-submit."""
    builder = SparkSession.builder.appName(app_name).config(map=RECOMMENDED_SETTINGS)
    if master:
        builder = builder.master(master).config(
            map=LOCAL_SETTINGS if is_local(master) else {}
        )
    return builder.config(map=dict(settings or {})).getOrCreate()


def is_local(master: str) -> bool:
    """Return whether the master URL specifies local mode (a single JVM)."""
    return master.partition("[")[0] == "local"


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the shuffle partition count, used for stages that are costly for their input size."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def temporary_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override a setting. Other threads see it too, so it must not affect results."""
    previous_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if previous_value != value:
            spark.conf.set(name, previous_value)


def run_concurrently(
    spark: SparkSession, actions: Sequence[Callable[[], object]]
) -> list:
    """Run independent Spark actions concurrently and return their results.

    Waits for all actions to finish. If any failed, re-raises the first error in submission order.
    """
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
