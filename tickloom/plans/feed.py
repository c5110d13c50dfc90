"""Broker feed health metrics, independent of payload content."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    least,
    lit,
    octet_length,
    shiftright,
    struct,
    try_subtract,
)

from tickloom.catalog import job
from tickloom.functions.clock import MINUTE_WINDOWS, Windows, minutes
from tickloom.functions.measures import alias_aggregates
from tickloom.operators.sequences import with_preceding_max
from tickloom.operators.windows import aggregate_windows, repeat_steps
from tickloom.session import max_group_rows, shuffle_partitions
from tickloom.sources.tables import read_messages
from tickloom.storage import materialize

PARTITION_KEYS = ("topic", "partition_id")

_BATCHES_PER_CHUNK = 1440


def with_offset_block(records: DataFrame) -> DataFrame:
    """Split each broker partition into offset blocks that fit the per-task row limit."""
    block_bits = max_group_rows(records.sparkSession).bit_length() - 1
    return records.withColumn("block", shiftright("record_offset", block_bits))


def batch_throughput(
    records: DataFrame, batch_windows: Windows = MINUTE_WINDOWS
) -> DataFrame:
    """Report messages, bytes and partition skew per topic and batch, including empty batches."""
    payload_size = coalesce(octet_length("payload"), lit(0))
    partition_stats = aggregate_windows(
        records,
        batch_windows,
        {"rows": count("*"), "bytes": F.sum(payload_size)},
        PARTITION_KEYS,
    )
    metrics = {
        "message_count": F.sum("rows"),
        "payload_bytes": F.sum("bytes"),
        "partition_count": count("*"),
        "busiest_partition_rows": F.max("rows"),
    }
    batch_stats = materialize(
        partition_stats.groupBy("topic", "window_start").agg(*alias_aggregates(metrics))
    )
    # Generate the batch grid in chunks so each topic's history is distributed across many tasks.
    start = col("window_start")
    last_start = col("last_start")
    chunk_minutes = _BATCHES_PER_CHUNK * batch_windows.slide
    topic_ranges = batch_stats.groupBy("topic").agg(
        F.min(start).alias("window_start"), F.max(start).alias("last_start")
    )
    chunks = repeat_steps(
        topic_ranges, "window_start", last_start, chunk_minutes
    ).repartition(shuffle_partitions(records.sparkSession), "topic", start)
    chunk_end = least(last_start, start + minutes(chunk_minutes - batch_windows.slide))
    grid = repeat_steps(chunks, "window_start", chunk_end, batch_windows.slide)
    return grid.join(batch_stats, ["topic", "window_start"], "left").select(
        "topic",
        start.alias("batch_start"),
        *(coalesce(name, lit(0)).alias(name) for name in metrics),
    )


def find_offset_gaps(records: DataFrame) -> DataFrame:
    """Find missing offset ranges between consecutive records in each partition."""
    offsets = records.select(*PARTITION_KEYS, "record_offset", "arrived_at")
    deduplicated = with_offset_block(offsets.distinct())
    record = struct("record_offset", "arrived_at")
    with_previous = with_preceding_max(
        deduplicated, "before", record, PARTITION_KEYS, ["record_offset"]
    )
    gap_start = col("before.record_offset") + 1
    gap_end = try_subtract("record_offset", lit(1))
    return with_previous.where(gap_start <= gap_end).select(
        *PARTITION_KEYS,
        gap_start.alias("first_missing"),
        gap_end.alias("last_missing"),
        (gap_end - gap_start + 1).alias("missing_count"),
        col("before.arrived_at").alias("arrived_before"),
        col("arrived_at").alias("arrived_after"),
    )


@job
def minute_batch_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report throughput per one-minute batch to detect bursts, stalls and partition skew."""
    return batch_throughput(read_messages(spark, data_dir))


@job
def offset_gap_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report offset ranges that never reached the consumer and must be refetched."""
    return find_offset_gaps(read_messages(spark, data_dir))
