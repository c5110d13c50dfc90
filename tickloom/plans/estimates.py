"""Approximate aggregates using mergeable sketches, whose size is independent of the tick count."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    to_date,
    when,
    xxhash64,
)

from tickloom.catalog import job
from tickloom.functions.clock import HOUR_WINDOWS
from tickloom.functions.measures import approximate_percentiles, alias_aggregates
from tickloom.operators.cleaning import filter_valid_ticks
from tickloom.operators.windows import aggregate_windows
from tickloom.sources.tables import read_ticks

# 2^15 registers give a standard error of 0.6%, so a 5% error exceeds eight standard errors.
_DISTINCT_SKETCH_BITS = 15


def volume_percentiles(records: DataFrame) -> DataFrame:
    """Estimate the 50th, 90th and 99th percentiles of tick volume per symbol and arrival date."""
    percentiles = approximate_percentiles(
        "volume", {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    )
    return (
        filter_valid_ticks(records, "volume")
        .groupBy("symbol", to_date("arrived_at").alias("trade_date"))
        .agg(count("*").alias("tick_count"), *alias_aggregates(percentiles))
    )


def estimate_distinct_counts(records: DataFrame) -> DataFrame:
    """Estimate distinct symbol and tick counts per hour, per day and overall.

    Ticks are scanned once into hourly HyperLogLog sketches, which are merged for coarser grains.
    """
    key_hashes = {
        "distinct_symbols": xxhash64("symbol"),
        "distinct_ticks": xxhash64("symbol", "tick_time"),
    }
    sketches = {
        name: hll_sketch_agg(key_hash, _DISTINCT_SKETCH_BITS)
        for name, key_hash in key_hashes.items()
    }
    ticks = records.dropna(subset=["symbol", "tick_time"])
    hourly = aggregate_windows(
        ticks, HOUR_WINDOWS, {"tick_count": count("*"), **sketches}, keys=()
    )
    day_start = to_date("window_start").cast("timestamp_ntz")
    hour, day = col("hour"), col("day")
    grain = (
        when(hour.isNotNull(), "hour").when(day.isNotNull(), "day").otherwise("total")
    )
    return (
        hourly.withColumns({"day": day_start, "hour": col("window_start")})
        .rollup(day, hour)
        .agg(
            F.min(day_start).alias("first_day"),
            F.sum("tick_count").alias("tick_count"),
            *(
                hll_sketch_estimate(hll_union_agg(name)).alias(name)
                for name in sketches
            ),
        )
        .withColumns({"grain": grain, "period_start": coalesce(hour, "first_day")})
        .select("grain", "period_start", "tick_count", *sketches)
    )


@job
def approx_volume_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of tick volume per symbol and day."""
    return volume_percentiles(read_ticks(spark, data_dir))


@job
def approx_distinct_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct symbols and ticks per period to measure coverage and duplicates."""
    return estimate_distinct_counts(read_ticks(spark, data_dir))
