"""Results that are updated incrementally instead of being recomputed on every run."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, hour, struct, to_date

from tickloom.catalog import job
from tickloom.functions.amounts import is_finite, rounded
from tickloom.functions.clock import HOUR_WINDOWS, time_literal
from tickloom.functions.exact import Exact
from tickloom.functions.measures import (
    amount,
    average,
    two_phase_aggregates,
    first_tick_aggregates,
    last_tick_aggregates,
    profit,
    totals,
    units,
)
from tickloom.operators.cleaning import filter_valid_ticks
from tickloom.operators.joins import lookup_join
from tickloom.operators.ranking import with_global_rank
from tickloom.sinks.files import save_table
from tickloom.sinks.partitioned import PartitionedTable
from tickloom.sources.messages import CORE_FIELDS
from tickloom.sources.tables import file_key, read_table, read_ticks, exclude_files
from tickloom.storage import materialize, new_run_folder


def update_running_volume(
    records: DataFrame, snapshots: DataFrame, next_snapshot_path: str
) -> DataFrame:
    """Add newly arrived volume to each symbol's latest snapshot total and rank the results.

    The new totals are written to ``next_snapshot_path``, timestamped just after the last tick they
    include, so rerunning from that snapshot over the same ticks is idempotent.
    """
    valid_snapshots = snapshots.where(
        col("symbol").isNotNull() & is_finite(col("total_volume"))
    )
    latest = F.max(struct("saved_at", "total_volume")).alias("latest")
    opening_totals = materialize(
        valid_snapshots.groupBy("symbol").agg(latest).select("symbol", "latest.*")
    )

    ticks = filter_valid_ticks(records, "volume")
    saved_at = col("saved_at")
    new_ticks = lookup_join(
        ticks, opening_totals.drop("total_volume"), ["symbol"], "tick_id", "left"
    )
    new_ticks = new_ticks.where(saved_at.isNull() | (col("arrived_at") >= saved_at))
    aggs = totals("volume", **two_phase_aggregates(F.max, last_arrival="arrived_at"))
    hourly_partials = aggs.parts(new_ticks, ["symbol", HOUR_WINDOWS.of("arrived_at")])
    increments = aggs.merged(hourly_partials, ["symbol"], "symbol")

    volume_cols = ("opening_volume", "added_volume", "running_volume")
    running_totals = materialize(
        opening_totals.join(increments, "symbol", "full")
        .withColumnRenamed("volume_units", "added_volume_units")
        .withColumn("opening_volume_units", Exact.of_double("total_volume").column())
        .withColumn(
            "running_volume_units",
            (units(volume_cols[0]) + units(volume_cols[1])).column(),
        )
        .withColumn("score", units("running_volume").key())
    )
    high_watermark = col("last_arrival") + expr("INTERVAL '0.000001' SECOND")
    next_snapshot = running_totals.select(
        "symbol",
        coalesce(high_watermark, saved_at).alias("saved_at"),
        units("running_volume").mean().alias("total_volume"),
    )
    save_table(next_snapshot, next_snapshot_path)
    ranked = with_global_rank(running_totals, "volume_rank", col("score"))
    return ranked.select("symbol", saved_at, *map(amount, volume_cols), "volume_rank")


def daily_summary(records: DataFrame) -> DataFrame:
    """Aggregate ticks by arrival date and symbol.

    Returns the tick count, first open, last close, mean close, profit and volume.
    """
    open_close_aggs = first_tick_aggregates(first_open="open") | last_tick_aggregates(
        last_close="close"
    )
    aggs = totals(*CORE_FIELDS, **open_close_aggs)
    group_keys = ["trade_date", "symbol"]
    ticks = filter_valid_ticks(records, *CORE_FIELDS).withColumn(
        "trade_date", to_date("arrived_at")
    )
    return aggs.merged(
        aggs.parts(ticks, [*group_keys, hour("arrived_at")]), group_keys, "symbol"
    ).select(
        *group_keys,
        "tick_count",
        *(rounded(col(name)).alias(name) for name in ("first_open", "last_close")),
        average("close"),
        profit(),
        amount("volume"),
    )


def summary_table(spark: SparkSession, path: str) -> PartitionedTable:
    """Return the date-partitioned table that stores :func:`daily_summary` results."""
    schema = (
        "trade_date date, symbol string, tick_count bigint, first_open double, last_close double, "
        "avg_close double, profit double, volume double"
    )
    return PartitionedTable(spark, path, schema, "trade_date")


def load_days_before(records: DataFrame, summary: PartitionedTable, day: date) -> None:
    """Backfill all days before ``day`` in one pass."""
    summary.replace(daily_summary(records.where(col("arrived_at") < time_literal(day))))


def load_day(records: DataFrame, summary: PartitionedTable, day: date) -> None:
    """Overwrite the partition for ``day``, leaving all other partitions unchanged."""
    arrival = col("arrived_at")
    day_filter = (arrival >= time_literal(day)) & (
        arrival < time_literal(day + timedelta(days=1))
    )
    summary.replace_one(day.isoformat(), daily_summary(records.where(day_filter)))


@job
def running_volume_from_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update running volume incrementally from a previous run's snapshot."""
    return update_running_volume(
        read_ticks(spark, data_dir),
        read_table(spark, data_dir, "volume_snapshots"),
        new_run_folder(spark, "volume-snapshot"),
    )


@job
def daily_summary_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the daily summary per symbol, then load and refresh the latest day."""
    records = read_ticks(spark, data_dir)
    summary = summary_table(spark, new_run_folder(spark, "daily-summary"))
    arrival_date = to_date("arrived_at")
    file_ranges = (
        records.groupBy(file_key())
        .agg(F.min(arrival_date), F.max(arrival_date))
        .collect()
    )
    if file_ranges:
        latest_date = max(max_date for _, _, max_date in file_ranges)
        historical_files = [
            key for key, _, max_date in file_ranges if max_date < latest_date
        ]
        latest_files = [
            key for key, min_date, _ in file_ranges if min_date == latest_date
        ]
        load_days_before(exclude_files(records, latest_files), summary, latest_date)
        load_day(exclude_files(records, historical_files), summary, latest_date)
        # The latest day is still receiving data, so reload it from a fresh file listing.
        load_day(
            exclude_files(read_ticks(spark, data_dir), historical_files),
            summary,
            latest_date,
        )
    return summary.read()
