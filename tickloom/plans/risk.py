"""Per-symbol risk metrics and return correlations between symbols."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    covar_pop,
    greatest,
    least,
    lit,
    median,
    regr_slope,
    sqrt,
    stddev_pop,
    to_date,
    try_divide,
    when,
)

from tickloom.catalog import job
from tickloom.functions.clock import INTERVAL_WINDOWS, Windows
from tickloom.operators.cleaning import filter_valid_ticks
from tickloom.operators.components import find_connected_components
from tickloom.operators.correlation import (
    find_correlation_edges,
    find_correlated_pairs,
    tile_returns,
)
from tickloom.operators.joins import lookup_join
from tickloom.operators.returns import interval_prices, interval_returns
from tickloom.operators.sequences import (
    preceding_blocks_window,
    assign_time_blocks,
    block_window,
)
from tickloom.sources.tables import read_ticks
from tickloom.storage import materialize

# Minimum correlation and number of overlapping returns for two symbols to count as correlated.
MIN_CORRELATION = 0.6
MIN_RETURNS = 24


def daily_volatility(
    records: DataFrame, intervals: Windows = INTERVAL_WINDOWS
) -> DataFrame:
    """Compute realized volatility and the largest absolute log return per symbol and day."""
    log_return = col("log_return")
    return (
        interval_returns(interval_prices(records, intervals))
        .groupBy("symbol", to_date("window_start").alias("trade_date"))
        .agg(
            count("*").alias("return_count"),
            sqrt(F.sum(log_return * log_return)).alias("volatility"),
            F.max(F.abs(log_return)).alias("largest_move"),
        )
    )


def max_drawdown_and_runup(records: DataFrame) -> DataFrame:
    """Compute each symbol's maximum drawdown and run-up from any tick to a later one.

    Ticks are split into time blocks. Each maximum either falls within one block or runs from the
    high or low of all preceding blocks to the opposite extreme of the current block.
    """
    ticks = filter_valid_ticks(records, positive=["close"]).select(
        "symbol", "arrived_at", "tick_id", "close"
    )
    close = col("close")
    running_window = block_window(["symbol"]).rowsBetween(Window.unboundedPreceding, 0)
    block_stats = (
        assign_time_blocks(ticks, ["symbol"])
        .withColumns(
            {
                "peak": F.max(close).over(running_window),
                "trough": F.min(close).over(running_window),
            }
        )
        .groupBy("symbol", "block")
        .agg(
            count("*").alias("tick_count"),
            F.min(close).alias("lowest"),
            F.max(close).alias("highest"),
            F.min(close / col("peak")).alias("worst"),
            F.max(close / col("trough")).alias("best"),
        )
    )
    preceding_window = preceding_blocks_window(["symbol"])
    cross_block_ratios = {
        "worst": least(
            "worst", col("lowest") / F.max("highest").over(preceding_window)
        ),
        "best": greatest(
            "best", col("highest") / F.min("lowest").over(preceding_window)
        ),
    }
    return (
        block_stats.withColumns(cross_block_ratios)
        .groupBy("symbol")
        .agg(
            F.sum("tick_count").alias("tick_count"),
            (1 - F.min("worst")).alias("max_drawdown"),
            (F.max("best") - 1).alias("max_runup"),
        )
    )


def betas(
    records: DataFrame,
    intervals: Windows = INTERVAL_WINDOWS,
    min_returns: int = MIN_RETURNS,
) -> DataFrame:
    """Compute each symbol's beta and correlation against the median market return.

    Both are null if the market return is constant. If only the symbol's return is constant, its
    beta is 0.
    """
    symbol_return = col("log_return")
    market_return = col("market_return")

    def has_variance(series: Column) -> Column:
        return F.min(series) < F.max(series)

    slope = when(
        has_variance(symbol_return), regr_slope(symbol_return, market_return)
    ).otherwise(0.0)
    correlation = try_divide(
        covar_pop(symbol_return, market_return),
        stddev_pop(symbol_return) * stddev_pop(market_return),
    )
    return (
        interval_returns(interval_prices(records, intervals))
        .withColumn(
            "market_return",
            median(symbol_return).over(Window.partitionBy("window_end")),
        )
        .groupBy("symbol")
        .agg(
            count("*").alias("return_count"),
            when(has_variance(market_return), slope).alias("beta"),
            when(
                has_variance(market_return) & has_variance(symbol_return), correlation
            ).alias("correlation"),
        )
        .where(col("return_count") >= min_returns)
    )


def correlated_symbol_pairs(
    records: DataFrame,
    intervals: Windows = INTERVAL_WINDOWS,
    min_returns: int = MIN_RETURNS,
    min_correlation: float = MIN_CORRELATION,
) -> DataFrame:
    """Find all symbol pairs whose returns are strongly correlated over their shared intervals."""
    returns = interval_returns(interval_prices(records, intervals))
    tiles = tile_returns(returns, intervals.length, min_returns)
    return find_correlated_pairs(tiles, min_returns, min_correlation)


def correlated_symbol_groups(
    records: DataFrame,
    intervals: Windows = INTERVAL_WINDOWS,
    min_returns: int = MIN_RETURNS,
    min_correlation: float = MIN_CORRELATION,
) -> DataFrame:
    """Group symbols by connected component of the correlation graph.

    Each group is identified by its smallest symbol. An uncorrelated symbol forms its own group.
    """
    prices = materialize(interval_prices(records, intervals))
    tiles = tile_returns(interval_returns(prices), intervals.length, min_returns)
    components = find_connected_components(
        find_correlation_edges(tiles, min_returns, min_correlation)
    )
    components = components.toDF("symbol", "group_symbol")
    group_sizes = components.groupBy("group_symbol").agg(
        (count("*") + 1).alias("group_size")
    )
    members = (
        prices.select("symbol")
        .distinct()
        .join(components, "symbol", "left")
        .withColumn("group_symbol", coalesce("group_symbol", "symbol"))
    )
    return lookup_join(members, group_sizes, ["group_symbol"], "symbol", "left").select(
        "symbol", "group_symbol", coalesce("group_size", lit(1)).alias("group_size")
    )


@job
def realized_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's daily realized volatility from its 10-minute returns."""
    return daily_volatility(read_ticks(spark, data_dir))


@job
def drawdown_and_runup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the maximum loss and gain from buying each symbol once and selling it later."""
    return max_drawdown_and_runup(read_ticks(spark, data_dir))


@job
def market_beta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's beta relative to the overall market."""
    return betas(read_ticks(spark, data_dir))


@job
def correlated_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find strongly correlated symbol pairs, which offer little diversification."""
    return correlated_symbol_pairs(read_ticks(spark, data_dir))


@job
def comovement_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group correlated symbols to help avoid concentrated risk exposure."""
    return correlated_symbol_groups(read_ticks(spark, data_dir))
