"""Archiving of the live feed to a typed table so that analyses can be replayed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, struct, to_date, when

from tickloom.catalog import job
from tickloom.functions.clock import epoch_millis
from tickloom.sinks.partitioned import PartitionedTable
from tickloom.sources.messages import (
    LIVE_TOPIC,
    QUARANTINE_SCHEMA,
    RECORD_COLUMNS,
    RECORD_SCHEMA,
    decode,
    rejection_reason,
)
from tickloom.sources.tables import (
    FLAT_PRICE_NAMES,
    FLAT_PRICE_SCHEMA,
    PRICE_FIELDS,
    flat_price_columns,
)
from tickloom.storage import cached
from tickloom.streaming.base import StreamJob
from tickloom.streaming.feeds import Feed

# Spark can prune Parquet row groups on the numeric arrival_millis, but not on a timestamp_ntz.
_SCHEMA = (
    f"{RECORD_SCHEMA}, symbol string, tick_time string, {FLAT_PRICE_SCHEMA}, "
    "arrival_millis bigint, trade_date date"
)


class TickArchive(StreamJob):
    """Writes valid, deduplicated broker records to a table partitioned by arrival date.

    Records are deduplicated against the table itself. A redelivered record keeps its original
    arrival time, so only stored records in the batch's arrival time range need to be checked,
    however old they are. The same lookup makes batch retries idempotent.
    """

    table = "tick_messages"

    def __init__(
        self, spark: SparkSession, folder: str, topic: str = LIVE_TOPIC
    ) -> None:
        super().__init__(spark, folder)
        self.topic = topic
        self._ticks = PartitionedTable(
            spark, f"{self.folder}/ticks", _SCHEMA, "trade_date"
        )
        self._quarantine = self.log("quarantine", QUARANTINE_SCHEMA)

    def plan(self, feed: Feed) -> DataFrame:
        decoded_df = decode(feed.rows.where(col("topic") == self.topic))
        return decoded_df.withColumn("reason", rejection_reason()).select(
            *RECORD_COLUMNS,
            "symbol",
            "tick_time",
            *flat_price_columns(),
            epoch_millis(col("arrived_at")).alias("arrival_millis"),
            to_date("arrived_at").alias("trade_date"),
            when(col("reason").isNotNull(), col("payload")).alias("payload"),
            "reason",
        )

    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            self._store(
                batch_df.where(col("reason").isNull()).drop("payload", "reason")
            )
            rejected_df = batch_df.where(col("reason").isNotNull())
            if not rejected_df.isEmpty():
                rejected_df = rejected_df.select(*RECORD_COLUMNS, "payload", "reason")
                self._quarantine.write(rejected_df, batch_id)

    def result(self) -> DataFrame:
        return self._ticks.read()

    def quarantined(self) -> DataFrame:
        """Return the rejected records, each with its ``reason``."""
        return self._quarantine.read().drop("batch_id")

    def _store(self, df: DataFrame) -> None:
        arrival = col("arrival_millis")
        day = col("trade_date").cast("string")
        days, min_ms, max_ms = df.agg(
            collect_set(day), F.min(arrival), F.max(arrival)
        ).first()
        if not days:
            return
        existing_df = self._ticks.read(days).where(arrival.between(min_ms, max_ms))
        self._ticks.append(
            df.distinct().join(existing_df, list(RECORD_COLUMNS), "left_anti")
        )


def as_tick_records(archive_df: DataFrame) -> DataFrame:
    """Convert an archive to the ``ticks`` schema for use in any historical analysis.

    ``tick_id`` sorts by offset, then by broker partition. Offsets are scaled so that IDs from
    different archived partitions cannot collide.
    """
    (max_partition_id,) = archive_df.agg(F.max("partition_id")).first()
    tick_id = col("record_offset") * ((max_partition_id or 0) + 1) + col("partition_id")
    prices = struct(
        *(col(FLAT_PRICE_NAMES[field]).alias(field) for field in PRICE_FIELDS)
    )
    return archive_df.select(
        tick_id.alias("tick_id"),
        "arrived_at",
        "symbol",
        "tick_time",
        prices.alias("price_data"),
    )


def archive_summary(archive_df: DataFrame) -> DataFrame:
    """Summarize tick count, volume and arrival time range per day and symbol."""
    return archive_df.groupBy("trade_date", "symbol").agg(
        count("*").alias("tick_count"),
        F.sum("volume").alias("volume"),
        F.min("arrived_at").alias("first_arrival"),
        F.max("arrived_at").alias("last_arrival"),
    )


@job
def stream_archive_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the deduplicated feed to a date-partitioned table and summarize its contents."""
    return archive_summary(TickArchive.in_new_folder(spark).replay(data_dir))
