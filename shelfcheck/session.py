"""Session-level settings the jobs rely on."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

# Recommended settings for the jobs; cluster-wide values (shuffle partitions,
# memory) belong to the deployment, not to the library.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
    # The price stream keeps one winner per observation id for as long as corrections may
    # arrive (no watermark can bound that); RocksDB keeps such state off the JVM heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def shared_dir(spark: SparkSession) -> str:
    """Shared folder for written intermediate tables and streaming progress.

    This is the session's checkpoint directory (``spark.checkpoint.dir``),
    which on a cluster names storage every executor can reach. Only a
    local-mode session without one gets a fresh temporary folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if not current:
        current = spark.conf.get("spark.checkpoint.dir", None)
        if current:
            sc.setCheckpointDir(current)
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    folder = tempfile.mkdtemp(prefix="shelfcheck-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir().rstrip("/")
