"""Stale price detection, price spike detection and outlier-resistant averages."""

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    lag,
    lead,
    min_by,
    row_number,
    struct,
    when,
)

from tickloom.catalog import job
from tickloom.functions.amounts import rounded
from tickloom.functions.clock import HOUR_WINDOWS, Windows, minutes
from tickloom.functions.exact import Exact
from tickloom.functions.measures import units
from tickloom.operators.cleaning import filter_valid_ticks
from tickloom.operators.clipping import clipped_means
from tickloom.operators.joins import lookup_join
from tickloom.operators.medians import middle_values
from tickloom.operators.projection import with_columns_evaluated_once
from tickloom.operators.sequences import assign_time_blocks, block_window
from tickloom.operators.windows import with_window
from tickloom.sources.tables import read_ticks
from tickloom.storage import materialize

_GROUP_KEYS = ("symbol", "window_start")


def find_stale_price_runs(
    records: DataFrame, min_ticks: int = 5, min_minutes: int = 10
) -> DataFrame:
    """Find runs of consecutive ticks per symbol in which neither open nor close changes.

    Runs are first detected within each time block. Only those that already meet the thresholds,
    or that touch a block boundary and may continue across it, are merged per symbol.
    """
    ticks = filter_valid_ticks(records, "open", "close").select(
        "symbol", "arrived_at", "tick_id", "open", "close"
    )
    meets_thresholds = (col("tick_count") >= min_ticks) & (
        col("run_end") >= col("run_start") + minutes(min_minutes)
    )
    block_runs = _runs_within_blocks(assign_time_blocks(ticks, ["symbol"]))
    block_runs = block_runs.where(
        col("opens_block") | col("closes_block") | meets_thresholds
    )

    order_cols = ("run_start", "first_tick_id")
    symbol_window = Window.partitionBy("symbol").orderBy(*order_cols)
    is_continuation = col("opens_block") & _prices_unchanged(symbol_window)
    return (
        block_runs.withColumn("continues", is_continuation)
        .withColumn("run", count_if(~col("continues")).over(symbol_window))
        .groupBy("symbol", "run", "open", "close")
        .agg(
            min_by("first_tick_id", struct(*order_cols)).alias("first_tick_id"),
            F.min("run_start").alias("run_start"),
            F.max("run_end").alias("run_end"),
            F.sum("tick_count").alias("tick_count"),
        )
        .where(meets_thresholds)
        .select(
            "first_tick_id",
            "symbol",
            "run_start",
            "run_end",
            "tick_count",
            "open",
            "close",
        )
        .withColumnsRenamed({"open": "open_price", "close": "close_price"})
    )


def _prices_unchanged(window_spec: WindowSpec, offset: int = 1) -> Column:
    same_open, same_close = (
        lag(price, offset).over(window_spec).eqNullSafe(col(price))
        for price in ("open", "close")
    )
    return same_open & same_close


def _runs_within_blocks(ticks: DataFrame) -> DataFrame:
    """Return one row per run of equal prices within a block, built from its first and last tick."""
    window_spec = block_window(["symbol"])
    run_boundaries = ticks.withColumns(
        {
            "position": row_number().over(window_spec),
            "closes_block": lead("tick_id").over(window_spec).isNull(),
            "starts_run": ~_prices_unchanged(window_spec),
            "ends_run": ~_prices_unchanged(window_spec, offset=-1),
        }
    ).where(col("starts_run") | col("ends_run"))

    def value_at_run_end(column: str) -> Column:
        return when(col("ends_run"), col(column)).otherwise(
            lead(column).over(window_spec)
        )

    return run_boundaries.withColumns(
        {
            "first_tick_id": col("tick_id"),
            "run_start": col("arrived_at"),
            "run_end": value_at_run_end("arrived_at"),
            "tick_count": value_at_run_end("position") - col("position") + 1,
            "opens_block": col("position") == 1,
            "closes_block": value_at_run_end("closes_block"),
        }
    ).where("starts_run")


def find_price_spikes(
    records: DataFrame,
    windows: Windows = HOUR_WINDOWS,
    percent: int = 20,
    min_ticks: int = 3,
) -> DataFrame:
    """Find ticks whose close deviates over ``percent`` from the symbol's exact window median."""
    ticks = with_window(
        filter_valid_ticks(records, positive=["close"], exact=True), windows
    )
    ticks = ticks.select(*_GROUP_KEYS, "tick_id", "arrived_at", "close")
    lower = rounded(col("lower_middle"))
    upper = rounded(col("upper_middle"))
    medians = materialize(
        middle_values(ticks, _GROUP_KEYS, "close")
        .where(col("value_count") >= min_ticks)
        .withColumn("median_close", lower / 2 + upper / 2)
        .drop("value_count")
    )
    close = rounded(col("close"))
    ratio = close / col("median_close")
    # A cheap floating-point prefilter drops nearly all ticks; the rest are checked in exact units.
    candidates = lookup_join(ticks, medians, _GROUP_KEYS, "tick_id")
    candidates = candidates.where(F.abs(ratio - 1) > percent / 100 - 1e-9)
    price_cols = ("close", "lower_middle", "upper_middle")
    exact_cols = {
        f"{price}_units": Exact.of_double(price).column() for price in price_cols
    }
    # Twice the median is a whole number of units, so these comparisons are exact.
    twice_median = units("lower_middle") + units("upper_middle")
    above, below = (
        units("close") * 200 - twice_median * (100 + pct) for pct in (percent, -percent)
    )
    margins = {"above_units": above.column(), "below_units": below.column()}
    return (
        with_columns_evaluated_once(
            with_columns_evaluated_once(candidates, exact_cols), margins
        )
        .where((units("above").sign() > 0) | (units("below").sign() < 0))
        .withColumns({"close_price": close, "price_ratio": ratio})
        .select(
            "tick_id",
            "symbol",
            "arrived_at",
            "close_price",
            "median_close",
            "price_ratio",
        )
    )


def sigma_clip_closes(records: DataFrame, num_stddevs: float = 3.0) -> DataFrame:
    """Compute each symbol's hourly mean close, iteratively dropping outliers until none remain."""
    ticks = with_window(filter_valid_ticks(records, "close"), HOUR_WINDOWS)
    return clipped_means(ticks, _GROUP_KEYS, "close", num_stddevs).withColumnsRenamed(
        {"window_start": "hour_start", "value_count": "tick_count", "mean": "avg_close"}
    )


@job
def frozen_price_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs in which a symbol keeps receiving ticks with unchanged prices."""
    return find_stale_price_runs(read_ticks(spark, data_dir))


@job
def price_spike_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find price outliers that would distort a moving average or top the profit ranking."""
    return find_price_spikes(read_ticks(spark, data_dir))


@job
def clipped_avg_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a sigma-clipped hourly mean close that is robust to outliers."""
    return sigma_clip_closes(read_ticks(spark, data_dir))
