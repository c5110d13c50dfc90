"""Data cleaning and quality metrics for stored ticks."""

from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    inline,
    least,
    lit,
    struct,
    to_date,
    when,
)

from tickloom.catalog import job
from tickloom.functions.amounts import is_finite
from tickloom.functions.clock import parse_tick_time
from tickloom.functions.symbols import normalise_symbol
from tickloom.operators.cleaning import (
    normalized_price_columns,
    flatten,
    stored,
    with_event_time,
)
from tickloom.operators.ranking import with_rank
from tickloom.sinks.files import save_table
from tickloom.sources.tables import PRICE_FIELDS, flat_price_columns, read_ticks
from tickloom.storage import new_run_folder


def flat_ticks(records: DataFrame) -> DataFrame:
    """Flatten all records, replacing unparseable or non-finite values with null."""
    event_time = parse_tick_time(col("tick_time")).alias("event_time")
    return flatten(records).select(
        "tick_id", "arrived_at", "symbol", event_time, *flat_price_columns()
    )


def count_daily_check_failures(records: DataFrame) -> DataFrame:
    """Count total and failing ticks per arrival date and quality check."""
    failure_counts = (
        struct(lit(name).alias("check_name"), count_if(condition).alias("failed_count"))
        for name, condition in _quality_checks().items()
    )
    return (
        with_event_time(flatten(records))
        .groupBy(to_date("arrived_at").alias("trade_date"))
        .agg(count("*").alias("tick_count"), array(*failure_counts).alias("failures"))
        .select("trade_date", "tick_count", inline("failures"))
        .select("trade_date", "check_name", "tick_count", "failed_count")
    )


def _quality_checks() -> dict[str, Column]:
    """Map each quality check name to its failure condition."""
    raw_values = [stored(field) for field in PRICE_FIELDS]
    prices = open_, high, low, close = [
        col(name) for name in ("open", "high", "low", "close")
    ]
    has_all_prices = reduce(and_, (price.isNotNull() for price in prices))
    is_out_of_range = (greatest(open_, close) > high) | (least(open_, close) < low)
    return {
        "no_symbol": coalesce("symbol", lit("")) == "",
        "bad_time": col("event_time").isNull(),
        "future_time": col("event_time") > col("arrived_at"),
        "missing_number": reduce(or_, (value.isNull() for value in raw_values)),
        "nan_or_infinite": reduce(or_, (~is_finite(value) for value in raw_values)),
        "price_not_positive": least(*prices) <= 0,
        "outside_range": has_all_prices & is_out_of_range,
    }


def find_spelling_variants(records: DataFrame) -> DataFrame:
    """List the variants of each symbol with multiple spellings and flag the most frequent one."""
    spellings = (
        flatten(records.where(col("symbol").isNotNull()))
        .groupBy("symbol")
        .agg(
            count("*").alias("tick_count"),
            coalesce(F.sum("volume"), lit(0.0)).alias("volume"),
        )
        .withColumn("canonical", normalise_symbol(col("symbol")))
    )
    is_main = (col("spelling_rank") == 1).alias("is_main")
    return (
        with_rank(spellings, "spelling_rank", col("tick_count"), ["canonical"])
        .withColumn("spelling_count", count("*").over(Window.partitionBy("canonical")))
        .where(col("spelling_count") > 1)
        .select("symbol", "canonical", "tick_count", "volume", is_main)
    )


def deduplicate_resends(records: DataFrame) -> DataFrame:
    """Deduplicate resent records, keeping the earliest arrival and adding a ``copy_count``.

    Duplicates share the symbol, raw timestamp string and all price fields. Records with a null
    symbol or timestamp cannot be matched and are always kept. Partial aggregation combines
    duplicates before the shuffle, regardless of their number.
    """
    has_null_key = col("symbol").isNull() | col("tick_time").isNull()
    dedup_keys = {
        "own_id": when(has_null_key, col("tick_id")),
        **normalized_price_columns(),
    }
    return (
        records.withColumns(dedup_keys)
        .groupBy("symbol", "tick_time", *dedup_keys)
        .agg(
            F.min(struct("arrived_at", "tick_id", "price_data")).alias("first"),
            count("*").alias("copy_count"),
        )
        .select("symbol", "tick_time", "copy_count", "first.*")
        .select(
            "tick_id", "arrived_at", "symbol", "tick_time", "price_data", "copy_count"
        )
    )


@job
def flatten_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored ticks with flattened columns, a parsed event time and absolute volume."""
    return flat_ticks(read_ticks(spark, data_dir))


@job
def tick_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count invalid ticks per day and quality check to assess the reliability of the analyses."""
    return count_daily_check_failures(read_ticks(spark, data_dir))


@job
def symbol_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find coins with multiple spellings, which the analyses treat as separate symbols."""
    return find_spelling_variants(read_ticks(spark, data_dir))


@job
def drop_resent_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a deduplicated tick table and return its rows without ``price_data``."""
    deduplicated = deduplicate_resends(read_ticks(spark, data_dir))
    return save_table(deduplicated, new_run_folder(spark, "unique-ticks")).drop(
        "price_data"
    )
