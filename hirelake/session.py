"""SparkSession builders with configuration tuned for this project's jobs.

The library itself never modifies the configuration and returns the same results on any session.
"""

import sys
from collections.abc import Mapping

from pyspark.sql import SparkSession

_STREAMING_PACKAGE = "org.apache.spark.sql.execution.streaming"
_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"

SETTINGS = {
    "spark.ui.enabled": "false",
    # Spark regenerates the explain output on every AQE plan update, even with the UI disabled.
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.session.timeZone": "UTC",
    # Above 2,000 shuffle partitions Spark averages block sizes, which would hide data skew from
    # AQE. Record accurate sizes for skewed blocks.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # Use a shuffled hash join to avoid sorting when one side's partitions are within this size.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Without a threshold, a sort-merge join buffers all matches for a join key and never spills.
    "spark.sql.sortMergeJoinExec.buffer.in.memory.threshold": "1000000",
    # Merges and streams run the same plans for every batch. These settings let them reuse the
    # codegen cache; otherwise Spark recompiles the generated code each time a stream starts.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Streaming queries hold state for every distinct event. Keep it on disk in RocksDB and
    # checkpoint only each micro-batch's changes.
    _STATE_STORE_PROVIDER_KEY: f"{_STREAMING_PACKAGE}.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Capturing the Python call site costs ten JVM calls per column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Tune the JVM for batch throughput rather than short GC pauses.
_LOCAL_JVM_OPTIONS = (
    "-XX:+UseParallelGC -XX:MetaspaceSize=512m -XX:ReservedCodeCacheSize=512m"
)
if sys.platform == "linux":
    # Without its native library, Hadoop forks a process for each local file it creates.
    _LOCAL_JVM_OPTIONS += (
        " -Djdk.lang.Process.launchMechanism=VFORK -XX:+UseTransparentHugePages"
    )


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session on the cluster passed to spark-submit.

    ``SETTINGS`` overrides the spark-submit configuration, and ``settings`` overrides both.
    """
    builder = SparkSession.builder.appName("hirelake")
    return builder.config(map={**SETTINGS, **(settings or {})}).getOrCreate()


def local_session(
    cores: int, driver_memory: str = "4g", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a local-mode session with parallelism matched to the number of cores."""
    local_settings = {
        "spark.master": f"local[{cores}]",
        "spark.driver.memory": driver_memory,
        "spark.driver.extraJavaOptions": f"-Xms{driver_memory} {_LOCAL_JVM_OPTIONS}",
        "spark.sql.shuffle.partitions": str(cores),
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(cores),
        "spark.sql.sources.parallelPartitionDiscovery.threshold": "2000",
        "spark.ui.showConsoleProgress": "false",
        # Local mode is faster with an in-memory state store and no checksum or _SUCCESS files.
        _STATE_STORE_PROVIDER_KEY: f"{_STREAMING_PACKAGE}.state.HDFSBackedStateStoreProvider",
        "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
        "spark.hadoop.mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
        "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
        "spark.sql.streaming.checkpointFileManagerClass": (
            f"{_STREAMING_PACKAGE}.checkpointing.FileSystemBasedCheckpointFileManager"
        ),
    }
    return build_session({**local_settings, **(settings or {})})
