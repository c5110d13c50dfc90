"""Replay of a stored table as input to a streaming job.

Spark's file source reads the files in place, in size-limited batches, and tracks processed files
in its checkpoint. A restarted replay therefore resumes where it stopped and picks up any newly
added files. Results do not depend on row or file order.
"""

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, timestamp_millis, when

from tickloom.functions.clock import epoch_millis, epoch_minute, from_instant
from tickloom.session import replay_batch_bytes
from tickloom.sinks.batch_log import MetadataLog
from tickloom.sources.tables import SCHEMAS, file_key, stream_table, exclude_files
from tickloom.streaming.feeds import Feed

# Matches no data files, because Spark ignores file names that start with an underscore.
_NO_FILE = "_none"


class _WarmupFile(NamedTuple):
    """A file split into separate runs at the arrival-time cutoffs ``cuts`` (epoch milliseconds)."""

    key: int = 0
    name: str = ""
    cuts: tuple[int, ...] = ()

    def run(self) -> Column:
        """Return the index of the run that a row belongs to, or null for the final run."""
        run_indices = (
            when(
                (file_key() == self.key)
                & (col("arrived_at") < _millis_to_timestamp(cutoff)),
                index,
            )
            for index, cutoff in enumerate(self.cuts)
        )
        return coalesce(*run_indices, lit(None).cast("bigint"))

    def origin(self) -> Column:
        return coalesce(self.run(), file_key()).alias("origin")


@dataclass(frozen=True)
class Replay:
    """A replay of the stored ``table`` at ``path`` for a single job.

    Attributes:
        folder: Location of the replay metadata, which must be kept with the job's checkpoint.
        played: For jobs that close windows by the clock, returns the origins (split IDs) read so far.
    """

    spark: SparkSession
    path: str
    table: str
    folder: str
    played: Callable[[], set[int]] | None = None

    def feeds(self, runs: int = 1) -> Iterator[Feed]:
        """Yield one bounded feed per run. The job finishes each feed before starting the next.

        All runs but the last read the early arrivals of one warm-up file, so even a single-file
        table produces multiple batches. The number of runs is fixed when a job first starts.
        """
        metadata_log = MetadataLog(self.spark, self.folder)
        started_runs = metadata_log.read_all()
        warmup_file = (
            _WarmupFile(*started_runs[0]) if started_runs else self._lead_in(runs)
        )
        backlog = self._unplayed(warmup_file)
        for run_index in range(max(started_runs, default=0), len(warmup_file.cuts) + 1):
            if run_index not in started_runs:
                metadata_log.write(warmup_file, run_index)
            stream_df = reduce(
                DataFrame.unionByName, self._sources(warmup_file, run_index)
            )
            processed = self.played() if backlog else set()
            backlog = {
                origin: minute
                for origin, minute in backlog.items()
                if origin not in processed
            }
            yield Feed(stream_df, bounded=True, backlog=backlog)

    def _lead_in(self, runs: int) -> _WarmupFile:
        first_file = (
            runs > 1
            and self._stored().select(file_key(), "_metadata.file_name").first()
        )
        if not first_file:
            return _WarmupFile()
        bounds = (epoch_millis(agg_func("arrived_at")) for agg_func in (F.min, F.max))
        min_ms, max_ms = (
            self._stored().where(file_key() == first_file[0]).agg(*bounds).first()
        )
        cutoffs = (
            min_ms + 1 + (max_ms - min_ms) * index // runs for index in range(1, runs)
        )
        return _WarmupFile(*first_file, tuple(cutoffs))

    def _sources(
        self, warmup_file: _WarmupFile, current_run: int
    ) -> Iterator[DataFrame]:
        """Yield a source per run, as checkpoints fix the source count. Future runs match no files."""
        warmup_glob = re.sub(r"[\\*?\[\]{},]", r"\\\g<0>", unquote(warmup_file.name))
        for run_index in range(len(warmup_file.cuts) + 1):
            is_last = run_index == len(warmup_file.cuts)
            source_df = stream_table(
                self.spark,
                self.path,
                self.table,
                pathGlobFilter=(
                    _NO_FILE
                    if run_index > current_run
                    else "*" if is_last else warmup_glob
                ),
                maxBytesPerTrigger=replay_batch_bytes(self.spark),
            )
            is_in_run = warmup_file.run().eqNullSafe(None if is_last else run_index)
            yield source_df.where(is_in_run).select("*", warmup_file.origin())

    def _unplayed(self, warmup_file: _WarmupFile) -> dict[int, int]:
        """Return the earliest arrival minute per split for files that are not yet fully read."""
        if self.played is None:
            return {}
        by_origin = exclude_files(self._stored(), self.played()).groupBy(
            warmup_file.origin()
        )
        return dict(by_origin.agg(epoch_minute(F.min("arrived_at"))).collect())

    def _stored(self) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[self.table]).parquet(self.path)


def _millis_to_timestamp(millis: int) -> Column:
    return from_instant(timestamp_millis(lit(millis)))
