"""Test harness for driving streaming jobs one input file at a time."""

from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tests.rows import at_minute, write_file
from tickloom.sources.tables import stream_table
from tickloom.streaming.base import StreamJob
from tickloom.streaming.feeds import Feed


def make_heartbeat_tick(minute: float) -> dict:
    """Build a row that advances arrival time without being counted in any result."""
    return {"arrived_at": at_minute(minute)}


class FileStreamHarness:
    """Run a job on a file source, recreating the job on every run to simulate a restart."""

    def __init__(
        self, spark: SparkSession, folder: Path, job: type[StreamJob], **options
    ) -> None:
        self.spark = spark
        self.folder = folder
        self.files = folder / "inbox"
        self.files.mkdir(parents=True)
        self._make_job = lambda: job(spark, str(folder / "job"), **options)

    @property
    def job(self) -> StreamJob:
        return self._make_job()

    def feed(self, max_disorder: int = 1, bounded: bool = True) -> Feed:
        """Return a feed that streams existing and future files in the input directory."""
        stream_df = stream_table(self.spark, str(self.files), self.job.table)
        return Feed(stream_df, max_disorder, bounded)

    def add(self, rows: list[dict]) -> None:
        """Atomically add a file containing ``rows`` to the input directory."""
        staging_path = self.folder / "draft.parquet"
        write_file(staging_path, self.job.table, rows)
        staging_path.rename(self.files / f"{len(list(self.files.iterdir()))}.parquet")

    def deliver(self, rows: list[dict]) -> DataFrame:
        """Add ``rows``, run the job until they are processed, and return the cumulative result."""
        self.add(rows)
        return self.run()

    def run(self) -> DataFrame:
        """Run the job on all unprocessed files."""
        return self.job.run([self.feed()])
