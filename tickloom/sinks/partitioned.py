"""A Parquet table with incremental, partition-level updates."""

from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from tickloom import storage

MergeFn = Callable[[DataFrame, DataFrame], DataFrame]


@dataclass(frozen=True)
class PartitionedTable:
    """The table at ``path``, partitioned by the non-null date or integer column ``partition``.

    Updates read and write only the affected partitions. Concurrent writers are not supported.
    """

    spark: SparkSession
    path: str
    schema: str
    partition: str

    def read(self, partitions: Iterable[str] | None = None) -> DataFrame:
        """Read the whole table, or only the partitions with the given values."""
        existing = self._present()
        selected = existing if partitions is None else existing.intersection(partitions)
        paths = [self._folder(value) for value in sorted(selected)]
        reader = self.spark.read.schema(self.schema)
        if paths:
            reader = reader.option("basePath", self.path)
        return reader.parquet(*paths).select(*self._columns())

    def partitions_of(self, rows: DataFrame) -> list[str]:
        """Return the distinct partition values in ``rows``."""
        values = rows.select(col(self.partition).cast("string")).distinct()
        return [value for (value,) in values.collect()]

    def append(self, rows: DataFrame) -> None:
        """Append ``rows`` to the table."""
        self._writer(rows).mode("append").parquet(self.path)

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the partitions present in ``rows``, leaving all others unchanged."""
        writer = self._writer(rows).option("partitionOverwriteMode", "dynamic")
        writer.mode("overwrite").parquet(self.path)

    def replace_one(self, partition_value: str, rows: DataFrame) -> None:
        """Overwrite a single partition with ``rows``, even if ``rows`` is empty."""
        partition_rows = rows.select(*self._columns()).drop(self.partition)
        partition_rows.write.mode("overwrite").parquet(self._folder(partition_value))

    def upsert(self, changes: DataFrame, merge_fn: MergeFn) -> None:
        """Overwrite the affected partitions with ``merge_fn(existing_rows, changes)``.

        ``changes`` is read twice, and the merge must be idempotent. Partition overwrites are not
        atomic, so the merged rows are staged first. If the application fails during the overwrite,
        the next upsert completes it from the staged copy.
        """
        self._finish_pending()
        affected_partitions = self.partitions_of(changes)
        merged = merge_fn(self.read(affected_partitions), changes)
        if self._present().intersection(affected_partitions):
            self._stage(merged)
            self._finish_pending()
        elif affected_partitions:
            self.replace(merged)

    def read_tail(self, start_partition: int) -> DataFrame:
        """Read the partitions whose integer value is at least ``start_partition``."""
        return self.read(self._tail(start_partition))

    def replace_tail(
        self, start_partition: int, replace_where: Column, rows: DataFrame
    ) -> None:
        """Replace rows matching ``replace_where`` with ``rows``, from ``start_partition`` onward.

        Like an upsert, this is safe to retry after a failure at any point.
        """
        self._finish_pending()
        tail_partitions = self._tail(start_partition)
        if not tail_partitions:
            self.replace(rows)
            return
        staged = self._stage(
            self.read(tail_partitions).where(~replace_where).unionByName(rows)
        )
        for empty_partition in tail_partitions.difference(self.partitions_of(staged)):
            self.replace_one(empty_partition, staged.limit(0))
        self._finish_pending()

    def _tail(self, start_partition: int) -> set[str]:
        return {value for value in self._present() if int(value) >= start_partition}

    def _stage(self, rows: DataFrame) -> DataFrame:
        rows.select(*self._columns()).write.mode("overwrite").parquet(self._pending)
        storage.make_folder(self.spark, f"{self._pending}/_ready")
        return self.spark.read.schema(self.schema).parquet(self._pending)

    @property
    def _pending(self) -> str:
        return f"{self.path}/_pending/rows"

    def _finish_pending(self) -> None:
        if storage.exists(self.spark, f"{self._pending}/_ready"):
            self.replace(self.spark.read.schema(self.schema).parquet(self._pending))
            storage.move(
                self.spark, f"{self._pending}/_ready", f"{self._pending}/_applied"
            )

    def _writer(self, rows: DataFrame) -> DataFrameWriter:
        # Rebalance to avoid small files while still splitting large partitions across tasks.
        rebalanced = rows.select(*self._columns()).hint("rebalance", self.partition)
        return rebalanced.write.partitionBy(self.partition)

    def _columns(self) -> list[str]:
        return StructType.fromDDL(self.schema).names

    def _folder(self, partition_value: str) -> str:
        return f"{self.path}/{self.partition}={partition_value}"

    def _present(self) -> set[str]:
        return storage.list_partition_values(self.spark, self.path, self.partition)
