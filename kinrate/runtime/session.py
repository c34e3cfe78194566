"""SparkSession builders and default configuration for the library's jobs."""

from __future__ import annotations

import os
import tempfile
from collections.abc import Mapping

from pyspark.sql import SparkSession

CHECKPOINT_DIR = "spark.checkpoint.dir"

STARTUP_CONFIG = {
    # Iterative and streaming jobs rerun the same stages, so cache more generated code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

DEFAULT_CONFIG = {
    # Shuffled hash joins avoid a sort. AQE picks one only if every build-side partition is within this size.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
}

# Streaming state grows with the feed, so it must be stored on disk rather than on the heap.
STREAMING_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}

# Matches Hadoop config keys for YARN, MapReduce daemons and tasks, and high-availability failover.
CLUSTER_SERVICE_KEY_PATTERN = (
    r"^(yarn|ha|mapreduce\.(am|client|job|jobhistory|map|reduce|shuffle|task))\."
)


def set_defaults(spark: SparkSession, settings: Mapping[str, str]) -> None:
    """Apply each setting that is not already set on the session."""
    for key, value in settings.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def create_local_checkpoint_dir(master: str) -> str:
    """Create a temporary checkpoint directory. Requires local mode, where all tasks run in the driver JVM."""
    if master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_DIR} to a folder that every executor can reach"
        )
    return tempfile.mkdtemp(prefix="kinrate-")


def build_session(
    app_name: str = "kinrate", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Master, memory and partition counts are left to the deployment."""
    spark = (
        SparkSession.builder.appName(app_name)
        .config(map={**STARTUP_CONFIG, **(settings or {})})
        .getOrCreate()
    )
    set_defaults(spark, DEFAULT_CONFIG)
    return spark


def local_session(
    cores: int | str, memory: str = "4g", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a local session with minimal logging for development and tests."""
    local_config = {
        "spark.master": f"local[{cores}]",
        "spark.driver.memory": memory,
        "spark.driver.defaultJavaOptions": "-XX:+UseParallelGC -XX:+UseTransparentHugePages",
        "spark.sql.shuffle.partitions": str(os.cpu_count() if cores == "*" else cores),
        "spark.buffer.pageSize": "2m",
        "spark.sql.ui.explainMode": "simple",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    spark = build_session(settings={**local_config, **(settings or {})})
    spark.sparkContext.setLogLevel("ERROR")
    _drop_cluster_defaults(spark)
    return spark


def _drop_cluster_defaults(spark: SparkSession) -> None:
    """Unset Hadoop's cluster service settings. Every task deserializes the full config, which dominates short tasks."""
    hadoop_conf = spark._jsc.hadoopConfiguration()
    # Creating the first Job loads more defaults, which would restore any keys unset before then.
    spark._jvm.org.apache.hadoop.mapreduce.Job.getInstance(hadoop_conf)
    for key in list(hadoop_conf.getValByRegex(CLUSTER_SERVICE_KEY_PATTERN)):
        hadoop_conf.unset(key)
