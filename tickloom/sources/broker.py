"""Kafka streaming source. Requires Spark's ``spark-sql-kafka-0-10`` package."""

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, current_timestamp, least, when

from tickloom.functions.clock import from_instant

# Kafka timestampType value for a timestamp set by the broker when it appends the record.
LOG_APPEND_TIME = 1

_log = logging.getLogger(__name__)


def stream_topic(
    spark: SparkSession,
    bootstrap_servers: str,
    topic: str,
    consumer_group: str,
    options: Mapping[str, str] | None = None,
    producer_time: bool = False,
) -> DataFrame:
    """Read a Kafka topic as a stream with the ``tick_messages`` schema.

    Without a checkpoint, reading starts at the latest offsets. ``options`` are passed to Spark's
    Kafka source, for example ``startingOffsets`` or the ``kafka.`` settings of a secured cluster.
    Rate limits such as ``maxOffsetsPerTrigger`` are supported. See :func:`kafka_to_messages` for
    timestamp handling.
    """
    if not producer_time:
        _log.warning(
            "Unless the broker stamps the records of %s, a backlog counts as arriving when it is "
            "read. Ask for the producer's time to keep its windows.",
            topic,
        )
    defaults = {
        "kafka.bootstrap.servers": bootstrap_servers,
        "subscribe": topic,
        "kafka.group.id": consumer_group,
        "startingOffsets": "latest",
        # Records are often partitioned by symbol, so split skewed Kafka partitions across tasks.
        "minPartitions": str(spark.sparkContext.defaultParallelism),
    }
    records = spark.readStream.load(format="kafka", **(defaults | dict(options or {})))
    return kafka_to_messages(records, producer_time)


def kafka_to_messages(
    kafka_records: DataFrame, producer_time: bool = False
) -> DataFrame:
    """Convert rows from Spark's Kafka source to the ``tick_messages`` schema.

    ``arrived_at`` is the broker timestamp if the topic uses ``LogAppendTime``. Kafka defaults to
    the producer timestamp, which may be inaccurate, so those records use the batch's processing
    time. With ``producer_time``, they use the producer timestamp, capped at the current time.
    """
    kafka_timestamp = col("timestamp")
    now = current_timestamp()
    fallback_time = least(kafka_timestamp, now) if producer_time else now
    arrival_time = when(
        col("timestampType") == LOG_APPEND_TIME, kafka_timestamp
    ).otherwise(fallback_time)
    return kafka_records.select(
        col("offset").alias("record_offset"),
        "topic",
        col("partition").cast("bigint").alias("partition_id"),
        from_instant(arrival_time).alias("arrived_at"),
        col("key").cast("string").alias("record_key"),
        col("value").cast("string").alias("payload"),
    )
