"""SparkSession setup and accessors for the library's session settings."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

MAX_GROUP_ROWS = "spark.tickloom.maxGroupRows"
MAX_BROADCAST_BYTES = "spark.tickloom.maxBroadcastBytes"
REPLAY_BATCH_BYTES = "spark.tickloom.replayBatchBytes"

_DEFAULTS = {
    "spark.ui.enabled": "false",
    # Delete a DataFrame's checkpoint files once it is no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Capturing the Python call site of every column operation doubles the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Streaming jobs rerun their plans every batch; the default codegen cache fits only 100 classes.
    "spark.sql.codegen.cache.maxEntries": "1000",
}


def build_session(
    name: str = "tickloom",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session. If ``master`` is omitted, use the one set by ``spark-submit``."""
    builder = SparkSession.builder.appName(name)
    if master:
        builder = builder.master(master)
    return builder.config(map=_DEFAULTS | dict(settings or {})).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local (single-process) mode."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def max_group_rows(spark: SparkSession) -> int:
    """Return the maximum rows per group in a single task; larger groups are split."""
    return int(spark.conf.get(MAX_GROUP_ROWS, "2000000"))


def max_broadcast_bytes(spark: SparkSession) -> int:
    """Return the broadcast threshold for a lookup table's measured size, in bytes."""
    return int(spark.conf.get(MAX_BROADCAST_BYTES, str(64 * 2**20)))


def replay_batch_bytes(spark: SparkSession) -> int:
    """Return the maximum input file bytes per replay micro-batch (default: 128 MB per core)."""
    default = 128 * 2**20 * spark.sparkContext.defaultParallelism
    return int(spark.conf.get(REPLAY_BATCH_BYTES, str(default)))


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def using_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
