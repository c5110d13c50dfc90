"""Parse broker records into ticks, and quarantine or report invalid records."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, inline, size, when

from tickloom.catalog import job
from tickloom.functions.measures import sum_if
from tickloom.operators.sequences import preceding_blocks_window
from tickloom.plans.feed import PARTITION_KEYS, with_offset_block
from tickloom.sinks.files import save_table
from tickloom.sources.messages import RECORD_COLUMNS, decode, rejection_reason
from tickloom.sources.tables import flat_price_columns, read_messages
from tickloom.storage import materialize, new_run_folder


class RejectedRecordError(Exception):
    """Raised when a record fails strict validation."""


@dataclass(frozen=True)
class Quarantine:
    """Quarantined records, with counts of the records that failed and passed validation."""

    rows: DataFrame
    quarantined_count: int
    passed_count: int


def parse_ticks(records: DataFrame) -> DataFrame:
    """Parse each record with a symbol and a finite open, close and volume into a flat tick."""
    valid_records = decode(records).where(rejection_reason().isNull())
    return valid_records.select(
        *RECORD_COLUMNS, "symbol", "tick_time", *flat_price_columns()
    )


def quarantine(records: DataFrame, path: str) -> Quarantine:
    """Write every record rejected by :func:`parse_ticks` to ``path``, with the rejection reason."""
    counts = Observation()
    checked = decode(records).select(
        *RECORD_COLUMNS, "payload", rejection_reason().alias("reason")
    )
    checked = checked.observe(
        counts, count("*").alias("all"), count("reason").alias("failed")
    )
    quarantined = save_table(checked.where(col("reason").isNotNull()), path)
    return Quarantine(
        quarantined, counts.get["failed"], counts.get["all"] - counts.get["failed"]
    )


def validate_feed(records: DataFrame, strict: bool = False) -> DataFrame:
    """Report where a consumer rejecting invalid records and unknown fields stops in each partition.

    Redelivered records are counted once. With ``strict``, any rejection raises a
    :class:`RejectedRecordError` identifying the record.
    """
    is_rejected = rejection_reason().isNotNull() | (size("unknown_fields") > 0)
    validation_results = decode(records, unknown_fields=True).select(
        *PARTITION_KEYS, "record_offset", is_rejected.alias("refused")
    )
    offset = col("record_offset")
    first_rejected = col("first_refused_offset")

    # Validate each offset block independently, then combine the results per partition.
    block_spec = Window.partitionBy(*PARTITION_KEYS, "block")
    first_rejected_in_block = F.min(when(col("refused"), offset)).over(block_spec)
    block_stats = (
        with_offset_block(validation_results.distinct())
        .withColumn("first_refused_offset", first_rejected_in_block)
        .groupBy(*PARTITION_KEYS, "block", "first_refused_offset")
        .agg(
            count("*").alias("record_count"),
            count_if("refused").alias("refused_count"),
            count_if(first_rejected.isNull() | (offset < first_rejected)).alias(
                "accepted_before"
            ),
        )
    )
    no_prior_rejection = (
        F.min(first_rejected).over(preceding_blocks_window(PARTITION_KEYS)).isNull()
    )
    report = (
        block_stats.withColumn("reached", no_prior_rejection)
        .groupBy(*PARTITION_KEYS)
        .agg(
            F.sum("record_count").alias("record_count"),
            F.sum("refused_count").alias("refused_count"),
            F.min(first_rejected).alias("first_refused_offset"),
            sum_if(col("reached"), col("accepted_before")).alias("accepted_before"),
        )
    )
    return _raise_on_first_rejection(materialize(report)) if strict else report


def _raise_on_first_rejection(report: DataFrame) -> DataFrame:
    first_failure = (
        report.where(col("refused_count") > 0).orderBy(*PARTITION_KEYS).first()
    )
    if first_failure:
        raise RejectedRecordError(
            f"Refused the record at offset {first_failure.first_refused_offset} of topic "
            f"{first_failure.topic!r}, partition {first_failure.partition_id}."
        )
    return report


def detect_schema_drift(records: DataFrame) -> DataFrame:
    """Report the message count and first and last arrival time per topic and undeclared field."""
    return (
        decode(records, unknown_fields=True)
        .select("topic", "arrived_at", inline("unknown_fields"))
        .groupBy("topic", "in_price_data", "field_name")
        .agg(
            count("*").alias("message_count"),
            F.min("arrived_at").alias("first_seen"),
            F.max("arrived_at").alias("last_seen"),
        )
    )


@job
def decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode broker records into typed, flat ticks with absolute volume."""
    return parse_ticks(read_messages(spark, data_dir))


@job
def quarantine_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine messages that would fail or corrupt an analysis, with reason and raw payload."""
    return quarantine(
        read_messages(spark, data_dir), new_run_folder(spark, "quarantine")
    ).rows


@job
def strict_feed_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report where an invalid or unknown field would stop a strict consumer in each partition."""
    return validate_feed(read_messages(spark, data_dir))


@job
def unknown_field_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report fields sent by the producer that are not in the declared schema."""
    return detect_schema_drift(read_messages(spark, data_dir))
