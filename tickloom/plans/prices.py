"""Average and resampled prices."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    desc,
    greatest,
    inline,
    lead,
    least,
    lit,
    struct,
    when,
)

from tickloom.catalog import job
from tickloom.functions.amounts import rounded
from tickloom.functions.clock import MINUTE_WINDOWS, SLIDING_WINDOWS, Windows, minutes
from tickloom.functions.measures import (
    ExactTotals,
    amount,
    average,
    two_phase_aggregates,
    last_by_arrival,
    totals,
    units,
)
from tickloom.operators.cleaning import filter_valid_ticks
from tickloom.operators.picks import average_closes
from tickloom.operators.sequences import with_preceding_max_by_time
from tickloom.operators.windows import (
    WINDOW,
    aggregate_windows,
    repeat_steps,
    symbol_time_window,
    sum_windows,
    trailing_totals,
)
from tickloom.sources.tables import read_ticks


def moving_average_close(
    records: DataFrame, windows: Windows = SLIDING_WINDOWS
) -> DataFrame:
    """Compute each symbol's mean close per arrival-time window, omitting windows with no ticks."""
    ticks = filter_valid_ticks(records, "open", "close")
    return average_closes(sum_windows(ticks, windows, totals("close")))


def moving_averages_by_length(
    records: DataFrame, lengths: Sequence[int] = (10, 60, 1440), slide: int = 5
) -> DataFrame:
    """Compute each symbol's mean close over several window lengths, every ``slide`` minutes."""

    def build_totals_struct(length: int) -> Column:
        return struct(
            lit(length).alias("length_minutes"),
            col(f"tick_count_{length}").alias("tick_count"),
            col(f"close_{length}_units").alias("close_units"),
        )

    ticks = filter_valid_ticks(records, "open", "close")
    return (
        trailing_totals(ticks, lengths, slide, "close")
        .select(
            "window_end", "symbol", inline(array(*map(build_totals_struct, lengths)))
        )
        .where(col("tick_count") > 0)
        .select(
            "length_minutes", "window_end", "symbol", "tick_count", average("close")
        )
    )


def volume_weighted_close(
    records: DataFrame, windows: Windows = SLIDING_WINDOWS
) -> DataFrame:
    """Compute each symbol's simple and volume-weighted (VWAP) mean close per window.

    The VWAP is null when volume is zero, and is clamped to the window's minimum and maximum close.
    """
    ticks = filter_valid_ticks(records, "open", "close", "volume")
    bounds = two_phase_aggregates(F.min, lowest="close") | two_phase_aggregates(
        F.max, highest="close"
    )
    aggs = ExactTotals(("close", "volume"), {"turnover": ("close", "volume")}, bounds)
    raw_vwap = col("quotient")
    clamped = greatest(least(raw_vwap, rounded(col("highest"))), rounded(col("lowest")))
    vwap = when(raw_vwap.isNotNull(), clamped)
    window_totals = sum_windows(ticks, windows, aggs).withColumn(
        "quotient", units("turnover").ratio(units("volume"), decimals=8)
    )
    return window_totals.select(
        *WINDOW,
        "symbol",
        amount("volume"),
        average("close"),
        vwap.alias("weighted_close"),
    )


def forward_fill_minute_prices(records: DataFrame) -> DataFrame:
    """Resample closes per minute from each symbol's first to last tick, forward-filling gaps."""
    minute_bars = aggregate_windows(
        filter_valid_ticks(records, "close"),
        MINUTE_WINDOWS,
        {"tick_count": count("*"), "close_price": last_by_arrival("close")},
    )
    fill_end = lead("window_start").over(symbol_time_window()) - minutes(1)
    fill_ranges = minute_bars.withColumn("through", coalesce(fill_end, "window_start"))
    return repeat_steps(fill_ranges, "window_start", col("through"), 1).select(
        "symbol",
        col("window_start").alias("minute_start"),
        when(col("steps") == 0, col("tick_count")).otherwise(0).alias("tick_count"),
        "close_price",
        col("steps").alias("stale_minutes"),
    )


def prices_in_most_active_symbol(records: DataFrame, max_age: int = 10) -> DataFrame:
    """Convert each tick's close to units of the symbol with the most ticks, as of its arrival.

    The rate is null if the latest base tick is more than ``max_age`` minutes old. The as-of lookup
    avoids a range join by ordering all ticks in one sequence and taking the latest preceding base
    tick for each row.
    """
    ticks = filter_valid_ticks(records, positive=["close"]).select(
        "tick_id", "symbol", "arrived_at", "close"
    )
    most_active = (
        ticks.groupBy("symbol").count().orderBy(desc("count"), "symbol").first()
    )
    base_symbol = lit(most_active["symbol"] if most_active else None).cast("string")

    # Sort base ticks first on ties so that ticks with the same arrival time can match them.
    order_cols = ("arrived_at", "is_quoted", "tick_id")
    flagged_ticks = ticks.withColumn("is_quoted", col("symbol") != base_symbol)
    base_tick = when(~col("is_quoted"), struct("arrived_at", "tick_id", "close"))
    ticks_with_base = with_preceding_max_by_time(
        flagged_ticks, "base", base_tick, [], order_cols
    )
    is_fresh = col("base.arrived_at") >= col("arrived_at") - minutes(max_age)
    return ticks_with_base.where("is_quoted").select(
        "tick_id",
        "symbol",
        "arrived_at",
        base_symbol.alias("base_symbol"),
        when(is_fresh, col("base.tick_id")).alias("base_tick_id"),
        when(is_fresh, col("close") / col("base.close")).alias("cross_rate"),
    )


@job
def sliding_avg_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run Analysis 1 on historical data: each symbol's 10-minute mean close, every 5 minutes."""
    return moving_average_close(read_ticks(spark, data_dir))


@job
def multi_length_moving_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 10-minute, one-hour and one-day mean closes to compare short and long trends."""
    return moving_averages_by_length(read_ticks(spark, data_dir))


@job
def sliding_volume_weighted_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the volume-weighted moving average, which reflects the price buyers actually paid."""
    return volume_weighted_close(read_ticks(spark, data_dir))


@job
def minute_price_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample to one price per symbol and minute, with the age of each price."""
    return forward_fill_minute_prices(read_ticks(spark, data_dir))


@job
def cross_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each tick's cross rate against the latest close of the most active symbol."""
    return prices_in_most_active_symbol(read_ticks(spark, data_dir))
