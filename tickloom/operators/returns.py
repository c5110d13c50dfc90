"""Closing prices per symbol and interval, and returns between consecutive intervals."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lag, log, when

from tickloom.functions.clock import INTERVAL_WINDOWS, Windows
from tickloom.functions.measures import last_by_arrival
from tickloom.operators.cleaning import filter_valid_ticks
from tickloom.operators.windows import aggregate_windows, symbol_time_window


def interval_prices(
    records: DataFrame, intervals: Windows = INTERVAL_WINDOWS
) -> DataFrame:
    """Return ``last_close``, the last positive close by arrival, per symbol and interval."""
    ticks = filter_valid_ticks(records, positive=["close"])
    return aggregate_windows(ticks, intervals, {"last_close": last_by_arrival("close")})


def previous_interval_value(value: Column | str) -> Column:
    """Return the symbol's ``value`` in the immediately preceding interval, or null after a gap."""
    symbol_window = symbol_time_window()
    is_adjacent = lag("window_end").over(symbol_window) == col("window_start")
    return when(is_adjacent, lag(value).over(symbol_window))


def with_log_return(prices: DataFrame) -> DataFrame:
    """Add ``log_return`` relative to the preceding interval, or null if that has no price."""
    ratio = col("last_close") / previous_interval_value("last_close")
    return prices.withColumn("log_return", log(ratio))


def interval_returns(prices: DataFrame) -> DataFrame:
    """Add ``log_return`` to the output of :func:`interval_prices` and drop rows where it is null."""
    return with_log_return(prices).where(col("log_return").isNotNull())
