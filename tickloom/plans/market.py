"""Market-wide indicators and backtests of the buying rules."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    count_if,
    exp,
    explode,
    expr,
    first,
    inline,
    last,
    lit,
    struct,
    try_divide,
    when,
)

from tickloom.catalog import job
from tickloom.functions.amounts import rounded
from tickloom.functions.clock import INTERVAL_WINDOWS, Windows, time_bucket_index
from tickloom.functions.measures import (
    amount,
    gain_units,
    last_by_arrival,
    first_tick_aggregates,
    last_tick_aggregates,
    profit_sort_key,
    totals,
    units,
)
from tickloom.operators.cleaning import filter_valid_ticks
from tickloom.operators.ranking import with_rank
from tickloom.operators.returns import previous_interval_value, with_log_return
from tickloom.operators.sequences import with_cumulative_total
from tickloom.operators.windows import WINDOW, aggregate_windows, sum_windows
from tickloom.sources.messages import CORE_FIELDS
from tickloom.sources.tables import read_ticks


def breadth(records: DataFrame, intervals: Windows = INTERVAL_WINDOWS) -> DataFrame:
    """Count rising, falling and flat symbols per interval and compute the advance-decline line."""
    ticks = filter_valid_ticks(records, *CORE_FIELDS)
    directions = {
        "rising": "direction > 0",
        "falling": "direction < 0",
        "flat": "direction = 0",
    }
    volumes = {
        f"{name}_volume": units("volume").where(directions[name])
        for name in list(directions)[:2]
    }
    counts = (
        sum_windows(ticks, intervals, totals(*CORE_FIELDS))
        .withColumn("direction", gain_units().sign())
        .groupBy(*WINDOW)
        .agg(
            *(
                count_if(expr(predicate)).alias(f"{name}_count")
                for name, predicate in directions.items()
            ),
            *(
                volume.total().alias(f"{name}_units")
                for name, volume in volumes.items()
            ),
        )
        .select(
            *WINDOW, *(f"{name}_count" for name in directions), *map(amount, volumes)
        )
    )
    net_advances = col("rising_count") - col("falling_count")
    return with_cumulative_total(counts, "breadth_line", net_advances)


def chained_index(
    records: DataFrame,
    intervals: Windows = INTERVAL_WINDOWS,
    start_level: float = 100.0,
) -> DataFrame:
    """Compute a chain-linked price index from the geometric mean of constituent price ratios.

    Constituents have a price in both the current and previous interval, and are weighted by their
    volume in the previous interval.
    """
    ticks = filter_valid_ticks(records, "volume", positive=["close"])
    prices = aggregate_windows(
        ticks,
        intervals,
        {"last_close": last_by_arrival("close"), "volume": F.sum("volume")},
    )
    weighted_return = try_divide(
        F.sum(col("weight") * col("log_return")), F.sum("weight")
    )
    index_returns = (
        with_log_return(prices)
        .withColumn("weight", previous_interval_value("volume"))
        .groupBy(*WINDOW)
        .agg(
            count("weight").alias("member_count"),
            coalesce(weighted_return, lit(0.0)).alias("move"),
        )
    )
    level = (start_level * exp("moved")).alias("index_level")
    return with_cumulative_total(index_returns, "moved", col("move")).select(
        *WINDOW, "member_count", level
    )


def forward_returns(
    records: DataFrame,
    holding_periods: Sequence[int] = (10, 60),
    intervals: Windows = INTERVAL_WINDOWS,
) -> DataFrame:
    """Compute forward returns for each interval's top symbol by profit and by volume.

    ``holding_periods`` are in minutes. A position is entered at the symbol's first close after the
    interval and exited at its last close within the holding period. Prices and return are null if
    the symbol did not trade in that period.
    """
    if any(period <= 0 or period % intervals.length for period in holding_periods):
        raise ValueError(
            f"Holding times must be whole intervals, got {holding_periods}."
        )
    ticks = filter_valid_ticks(
        records, "open", "volume", positive=["close"], exact=True
    )
    close_aggs = first_tick_aggregates(first_close="close") | last_tick_aggregates(
        last_close="close"
    )
    bars = sum_windows(
        ticks, intervals, totals(*CORE_FIELDS, **close_aggs), together="symbol"
    )
    bars = bars.withColumn(
        "slot", time_bucket_index(col("window_end"), intervals.length)
    )

    def build_position_struct(hold_minutes: int) -> Column:
        num_intervals = hold_minutes // intervals.length
        holding_window = (
            Window.partitionBy("symbol").orderBy("slot").rangeBetween(1, num_intervals)
        )
        return struct(
            lit(hold_minutes).alias("hold_minutes"),
            first("first_close").over(holding_window).alias("entry"),
            last("last_close").over(holding_window).alias("exit"),
        )

    bars = bars.withColumn(
        "positions", array(*map(build_position_struct, holding_periods))
    )
    scores = {"profit": profit_sort_key(), "volume": units("volume").key()}
    for rule, score in scores.items():
        bars = with_rank(bars, f"{rule}_rank", score, ["window_end"])
    matched_rules = array(*(when(col(f"{rule}_rank") == 1, rule) for rule in scores))
    entry_price = rounded(col("entry"))
    exit_price = rounded(col("exit"))
    return (
        bars.withColumn("pick_rule", explode(array_compact(matched_rules)))
        .select("window_end", "pick_rule", "symbol", inline("positions"))
        .select(
            "window_end",
            "pick_rule",
            "hold_minutes",
            "symbol",
            entry_price.alias("entry_price"),
            exit_price.alias("exit_price"),
            (exit_price / entry_price - 1).alias("forward_return"),
        )
    )


@job
def market_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure market breadth by counting rising and falling symbols per 10-minute interval."""
    return breadth(read_ticks(spark, data_dir))


@job
def volume_weighted_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a volume-weighted market price index as a benchmark for the picks."""
    return chained_index(read_ticks(spark, data_dir))


@job
def pick_forward_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest both buying rules using each pick's 10- and 60-minute forward returns."""
    return forward_returns(read_ticks(spark, data_dir))
