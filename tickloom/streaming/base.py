"""Base class and shared lifecycle for streaming jobs."""

import logging
import threading
from abc import ABC, abstractmethod
from collections.abc import Iterable
from typing import ClassVar, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tickloom.session import is_local, shuffle_partitions, using_settings
from tickloom.sinks.batch_log import BatchLog
from tickloom.sources.tables import table_path
from tickloom.storage import new_run_folder
from tickloom.streaming.feeds import Feed
from tickloom.streaming.replay import Replay

BATCH_INTERVAL = "1 minute"
# Number of runs to split a replay into for jobs that depend on state from earlier batches.
REPLAY_RUNS = 3

_STATE_STORE = "spark.sql.streaming.stateStore"
# Keep state on disk in RocksDB instead of on the executor heap, unless the session overrides it.
_DEFAULT_SETTINGS = {
    f"{_STATE_STORE}.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    f"{_STATE_STORE}.rocksdb.changelogCheckpointing.enabled": "true",
    f"{_STATE_STORE}.rocksdb.trackTotalNumberOfRows": "false",
}
_POLL_SECONDS = 10

_log = logging.getLogger(__name__)
_start_lock = threading.Lock()


class LateInputError(Exception):
    """Raised when the watermark drops late rows from a bounded feed."""


class StreamJob(ABC):
    """A single streaming query that stores its checkpoint and all output under ``folder``.

    A job recreated with the same folder resumes from the checkpoint. Subclasses define the query
    (:meth:`plan`) and how each micro-batch is written (:meth:`write`).
    """

    # The source table whose schema the input feed must match.
    table: ClassVar[str] = "ticks"
    output_mode: ClassVar[str] = "append"

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = str(folder).rstrip("/")

    @classmethod
    def in_new_folder(cls, spark: SparkSession, **options) -> Self:
        """Create a job with no prior state in a new run folder on shared storage."""
        return cls(spark, new_run_folder(spark, cls.__name__), **options)

    @abstractmethod
    def plan(self, feed: Feed) -> DataFrame:
        """Build the streaming DataFrame whose micro-batches are passed to :meth:`write`."""

    @abstractmethod
    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch. Implementations must be idempotent."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's output so far, across all runs."""

    def start(
        self, feed: Feed, batch_interval: str = BATCH_INTERVAL, name: str | None = None
    ) -> StreamingQuery:
        """Start the query. Bounded feeds use ``availableNow``, so batches run back to back."""
        trigger = (
            {"availableNow": True}
            if feed.bounded
            else {"processingTime": batch_interval}
        )
        writer = self.plan(feed).writeStream.foreachBatch(self.write).trigger(**trigger)
        # A query snapshots the session configuration when it starts.
        with _start_lock, using_settings(self.spark, self._settings()):
            return writer.start(
                outputMode=self.output_mode,
                queryName=name,
                checkpointLocation=f"{self.folder}/checkpoint",
            )

    def run(
        self,
        feeds: Iterable[Feed],
        batch_interval: str = BATCH_INTERVAL,
        name: str | None = None,
    ) -> DataFrame:
        """Run the query to termination on each feed in sequence, then return the result."""
        for feed in feeds:
            query = self.start(feed, batch_interval, name)
            try:
                late_batches = _monitor_query(query)
            finally:
                query.stop()
            if late_batches and feed.bounded:
                raise LateInputError(
                    f"Batches {sorted(late_batches)} came too late to be counted."
                )
        return self.result()

    def replay_of(self, path: str) -> Replay:
        """Create a replay of the table at ``path``, whose feeds can be passed to :meth:`run`."""
        return Replay(self.spark, path, self.table, f"{self.folder}/replay")

    def replay(self, data_dir: str, runs: int = 1) -> DataFrame:
        """Replay unprocessed data from the job's table in ``data_dir`` and flush the final windows.

        With multiple ``runs``, the job is stopped and restarted mid-stream.
        """
        return self.run(self.replay_of(table_path(data_dir, self.table)).feeds(runs))

    def log(self, name: str, schema: str) -> BatchLog:
        """Return a table in the job's folder that is written one micro-batch at a time."""
        return BatchLog(self.spark, f"{self.folder}/{name}", schema)

    def _settings(self) -> dict[str, str]:
        conf = self.spark.conf
        settings = {
            key: conf.get(key, value) for key, value in _DEFAULT_SETTINGS.items()
        }
        if is_local(self.spark):
            # Each state partition commits files per batch, so more than one per core is overhead.
            cores = self.spark.sparkContext.defaultParallelism
            num_partitions = min(shuffle_partitions(self.spark), cores)
            settings["spark.sql.shuffle.partitions"] = str(num_partitions)
        return settings


def _monitor_query(query: StreamingQuery) -> set[int]:
    """Await termination, logging and returning the IDs of batches that dropped late rows."""
    late_batches: set[int] = set()
    terminated = False
    while not terminated:
        terminated = query.awaitTermination(_POLL_SECONDS)
        for progress in query.recentProgress:
            dropped = sum(
                state.numRowsDroppedByWatermark for state in progress.stateOperators
            )
            if dropped and progress.batchId not in late_batches:
                late_batches.add(progress.batchId)
                _log.warning(
                    "Batch %d had input for %d closed windows.",
                    progress.batchId,
                    dropped,
                )
    return late_batches
