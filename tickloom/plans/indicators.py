"""Trading signals derived from moving averages.

Indicators are computed over each symbol's aggregated intervals, skipping those without a price.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    greatest,
    lag,
    least,
    lit,
    row_number,
    stddev_pop,
    try_divide,
    when,
)

from tickloom.catalog import job
from tickloom.functions.measures import units
from tickloom.operators.cleaning import filter_valid_ticks
from tickloom.operators.projection import with_columns_evaluated_once
from tickloom.operators.returns import interval_prices
from tickloom.operators.smoothing import with_decayed_sums
from tickloom.operators.windows import symbol_time_window, trailing_totals
from tickloom.sources.tables import read_ticks


def find_crossovers(
    records: DataFrame, fast: int = 10, slow: int = 60, slide: int = 5
) -> DataFrame:
    """Find when each symbol's ``fast``-minute mean close crosses its ``slow``-minute mean."""
    ticks = filter_valid_ticks(records, "open", "close")
    fast_sum = units(f"close_{fast}")
    fast_count = f"tick_count_{fast}"
    slow_sum = units(f"close_{slow}")
    slow_count = f"tick_count_{slow}"
    sums = trailing_totals(ticks, [fast, slow], slide, "close").where(
        col(fast_count) > 0
    )
    # Cross-multiply instead of dividing so that equal means compare exactly.
    sums = sums.withColumn(
        "lead_units", (fast_sum * slow_count - slow_sum * fast_count).column()
    )
    return (
        with_columns_evaluated_once(sums, {"lead": units("lead").sign()})
        .where(col("lead") != 0)
        .withColumn("advice", when(col("lead") > 0, "buy").otherwise("sell"))
        .withColumn("earlier_advice", lag("advice").over(symbol_time_window()))
        .where(col("advice") != col("earlier_advice"))
        .select(
            "symbol",
            "window_end",
            "advice",
            fast_sum.mean(fast_count).alias("fast_avg"),
            slow_sum.mean(slow_count).alias("slow_avg"),
        )
    )


def bollinger_bands(
    prices: DataFrame, period: int = 20, num_stddevs: float = 2.0
) -> DataFrame:
    """Compute Bollinger Bands around the mean of each symbol's last ``period`` prices."""
    rolling_window = symbol_time_window().rowsBetween(1 - period, 0)
    band_offset = col("spread") * num_stddevs
    middle_band = when(col("spread") == 0, col("last_close")).otherwise(col("mean"))
    return (
        prices.withColumns(
            {
                "price_number": row_number().over(symbol_time_window()),
                "mean": avg("last_close").over(rolling_window),
                "spread": stddev_pop("last_close").over(rolling_window),
            }
        )
        .where(col("price_number") >= period)
        .select(
            "symbol",
            "window_end",
            "last_close",
            middle_band.alias("middle_band"),
            (middle_band - band_offset).alias("lower_band"),
            (middle_band + band_offset).alias("upper_band"),
        )
    )


def exponential_moving_averages(
    prices: DataFrame, fast: int = 12, slow: int = 26
) -> DataFrame:
    """Compute fast and slow exponential moving averages, seeded with each symbol's first price.

    Each uses a smoothing factor of ``2 / (period + 1)``.
    """

    def build_ema_terms(period: int) -> tuple[Column, float]:
        alpha = 2 / (period + 1)
        return (
            col("last_close") * when(col("is_first"), 1.0).otherwise(alpha),
            1 - alpha,
        )

    series = prices.withColumn("is_first", row_number().over(symbol_time_window()) == 1)
    ema_terms = {"fast_ema": build_ema_terms(fast), "slow_ema": build_ema_terms(slow)}
    return with_decayed_sums(series, ema_terms).select(
        "symbol", "window_end", "last_close", *ema_terms
    )


def relative_strength(prices: DataFrame, period: int = 14) -> DataFrame:
    """Compute the RSI: smoothed gains as a percentage of smoothed gains plus losses.

    Uses Wilder's smoothing: both averages are seeded with the simple mean of the first ``period``
    changes, then weight each new change by ``1 / period``. The RSI is 50 until the price moves.
    """
    symbol_window = symbol_time_window()
    decay = 1 - 1 / period
    changes = prices.withColumns(
        {
            "step": row_number().over(symbol_window) - 1,
            "change": col("last_close") - lag("last_close").over(symbol_window),
        }
    ).where(col("step") > 0)
    # Scale up early changes to offset their decay, so they are equally weighted in the seed mean.
    weight = F.pow(lit(decay), least(col("step") - period, lit(0))) / period
    gain_loss_terms = {
        name: (greatest(col("change") * sign, lit(0.0)) * weight, decay)
        for name, sign in (("gain", 1), ("loss", -1))
    }
    gain_ratio = coalesce(try_divide("gain", col("gain") + col("loss")), lit(0.5))
    return (
        with_decayed_sums(changes, gain_loss_terms)
        .where(col("step") >= period)
        .select("symbol", "window_end", (gain_ratio * 100).alias("strength"))
    )


@job
def moving_avg_crossovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit buy and sell signals when a symbol's 10-minute mean close crosses its one-hour mean."""
    return find_crossovers(read_ticks(spark, data_dir))


@job
def price_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Bollinger Bands at two standard deviations to identify unusual prices."""
    return bollinger_bands(interval_prices(read_ticks(spark, data_dir)))


@job
def exponential_moving_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute fast and slow exponential moving averages over each symbol's full history."""
    return exponential_moving_averages(interval_prices(read_ticks(spark, data_dir)))


@job
def relative_strength_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the relative strength index (RSI) to identify overbought and oversold symbols."""
    return relative_strength(interval_prices(read_ticks(spark, data_dir)))
