"""Exactly-once output from ``foreachBatch``."""

import json
from collections.abc import Container
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit

from tickloom import storage


@dataclass(frozen=True)
class BatchLog:
    """A Parquet table with one partition per micro-batch that produced output.

    After a failure, Spark retries the last batch with the same ID and rows. The retry overwrites
    the first attempt, so each row is stored exactly once.
    """

    spark: SparkSession
    path: str
    schema: str

    def write(self, df: DataFrame, batch_id: int, skip_empty: bool = False) -> None:
        """Write ``df`` as the output of one batch.

        With ``skip_empty``, an empty batch creates no partition, so callers need not count first.
        """
        if skip_empty:
            writer = df.withColumn("batch_id", lit(batch_id)).write.partitionBy(
                "batch_id"
            )
            writer.mode("overwrite").option(
                "partitionOverwriteMode", "dynamic"
            ).parquet(self.path)
        else:
            df.write.mode("overwrite").parquet(self._folder(batch_id))

    def read(self) -> DataFrame:
        """Read all batches, including the ``batch_id`` column."""
        paths = [self.path] if storage.exists(self.spark, self.path) else []
        return self.spark.read.schema(f"{self.schema}, batch_id bigint").parquet(*paths)

    def read_batch(self, batch_id: int | None) -> DataFrame:
        """Read one existing batch, or return an empty DataFrame if ``batch_id`` is None."""
        paths = [] if batch_id is None else [self._folder(batch_id)]
        return self.spark.read.schema(self.schema).parquet(*paths)

    def read_last(self) -> DataFrame:
        """Read the latest written batch."""
        batch_ids = storage.list_partition_values(self.spark, self.path, "batch_id")
        return self.read_batch(max(map(int, batch_ids), default=None))

    def read_last_before(self, batch_id: int) -> DataFrame:
        """Read the latest batch written before ``batch_id``, to carry state between batches.

        A retried batch reads the same state as its first attempt. The search runs backwards from
        ``batch_id``, so lookup time does not grow with the total number of batches.
        """
        for previous_id in reversed(range(batch_id)):
            if storage.exists(self.spark, self._folder(previous_id)):
                return self.read_batch(previous_id)
        return self.read_batch(None)

    def _folder(self, batch_id: int) -> str:
        return f"{self.path}/batch_id={batch_id}"


@dataclass(frozen=True)
class DailyBatchLog:
    """Like :class:`BatchLog`, but partitioned by day first so reads can prune by day."""

    spark: SparkSession
    path: str
    schema: str

    def write(self, df: DataFrame, day: Column, batch_id: int) -> None:
        """Write ``df`` as the output of one batch, partitioned by the ``day`` number."""
        rebalanced = df.withColumns({"day": day, "batch_id": lit(batch_id)}).hint(
            "rebalance", "day"
        )
        writer = rebalanced.write.partitionBy("day", "batch_id").mode("overwrite")
        writer.option("partitionOverwriteMode", "dynamic").parquet(self.path)

    def read(self, days: Container[int]) -> DataFrame:
        """Read the partitions for ``days``, including the ``batch_id`` column."""
        existing_days = storage.list_partition_values(self.spark, self.path, "day")
        paths = [
            f"{self.path}/day={day}"
            for day in sorted(existing_days)
            if int(day) in days
        ]
        reader = self.spark.read.schema(f"{self.schema}, day bigint, batch_id bigint")
        if paths:
            reader = reader.option("basePath", self.path)
        return reader.parquet(*paths).drop("day")


@dataclass(frozen=True)
class MetadataLog:
    """A log of small JSON entries keyed by integer ID, such as metadata passed between batches."""

    spark: SparkSession
    path: str

    def write(self, entry: Any, entry_id: int) -> None:
        """Write ``entry``, overwriting any existing entry with the same ID."""
        storage.write_text(
            self.spark, f"{self.path}/{entry_id}", json.dumps(entry) + "\n"
        )

    def read(self, entry_id: int) -> Any:
        """Return an entry, or None if missing or partially written by a step awaiting retry."""
        text = storage.read_text(self.spark, f"{self.path}/{entry_id}") or ""
        return json.loads(text) if text.endswith("\n") else None

    def read_all(self) -> dict[int, Any]:
        """Return all complete entries, keyed by ID."""
        entry_ids = map(
            int, filter(str.isdigit, storage.list_child_names(self.spark, self.path))
        )
        return {
            entry_id: entry
            for entry_id in entry_ids
            if (entry := self.read(entry_id)) is not None
        }
