"""Symbol profit rankings. A symbol's profit in a window is its mean close minus its mean open."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    inline,
    lit,
    row_number,
    struct,
    when,
)

from tickloom.catalog import job
from tickloom.functions.clock import SLIDING_WINDOWS, Windows, minutes
from tickloom.functions.measures import (
    average,
    gain_units,
    profit,
    profit_sort_key,
    totals,
    units,
)
from tickloom.operators.cleaning import filter_valid_event_time, filter_valid_ticks
from tickloom.operators.picks import TOP, select_profit_leaders
from tickloom.operators.ranking import select_top_quotients, select_top_n, with_rank
from tickloom.operators.windows import WINDOW, symbol_time_window, sum_windows
from tickloom.sources.tables import read_ticks


def price_totals(records: DataFrame, windows: Windows = SLIDING_WINDOWS) -> DataFrame:
    """Compute the tick count and exact open and close sums per arrival-time window and symbol."""
    ticks = filter_valid_ticks(records, "open", "close")
    return sum_windows(ticks, windows, totals("open", "close"))


def top_profit(records: DataFrame, windows: Windows = SLIDING_WINDOWS) -> DataFrame:
    """Return the symbol to buy in each window: the one with the highest profit or smallest loss."""
    return select_profit_leaders(price_totals(records, windows))


def rank_by_profit(records: DataFrame, windows: Windows = SLIDING_WINDOWS) -> DataFrame:
    """Compute the mean open, mean close, profit and profit rank per window and symbol."""
    ranked = with_rank(
        price_totals(records, windows), "profit_rank", profit_sort_key(), ["window_end"]
    )
    return ranked.select(
        *WINDOW,
        "symbol",
        "tick_count",
        average("open"),
        average("close"),
        profit(),
        "profit_rank",
    )


def compare_arrival_and_event_time(
    records: DataFrame, windows: Windows = SLIDING_WINDOWS
) -> DataFrame:
    """Compare each window's most profitable symbol by arrival time and by event time.

    Each tick is exploded into one row per time column, so both are aggregated in a single scan.
    """
    time_columns = {"arrival": "arrived_at", "event": "event_time"}
    time_structs = (
        struct(lit(clock).alias("clock"), col(time_col).alias("time"))
        for clock, time_col in time_columns.items()
    )
    ticks = filter_valid_event_time(filter_valid_ticks(records, "open", "close"))
    exploded = ticks.select("symbol", "open", "close", inline(array(*time_structs)))
    sums = sum_windows(
        exploded, windows, totals("open", "close"), ["clock", "symbol"], "time"
    )
    leaders = select_top_n(
        sums, "profit_rank", profit_sort_key(), ["window_end", "clock"], 1
    )
    pivot_exprs = (
        F.max(when(col("clock") == clock, col(column))).alias(f"{clock}_{column}")
        for clock in time_columns
        for column in ("symbol", "profit")
    )
    return (
        leaders.withColumn("profit", profit())
        .groupBy(*WINDOW)
        .agg(*pivot_exprs)
        .withColumn("same_pick", col("arrival_symbol").eqNullSafe(col("event_symbol")))
    )


def top_movers(
    records: DataFrame, windows: Windows = SLIDING_WINDOWS, top: int = TOP
) -> DataFrame:
    """Return each window's ``top`` gainers and losers by profit as a percentage of mean open."""
    ticks = filter_valid_ticks(records, positive=["open", "close"], exact=True)
    sums = sum_windows(ticks, windows, totals("open", "close"))
    movers = select_top_quotients(
        sums, "side_rank", gain_units(), units("open"), ["window_end"], top
    )
    side = when(col("sign") > 0, "gainer").otherwise("loser").alias("side")
    gain_percent = (col("quotient") * 100).alias("gain_percent")
    return movers.select(*WINDOW, side, "side_rank", "symbol", gain_percent)


def leader_streaks(records: DataFrame, windows: Windows = SLIDING_WINDOWS) -> DataFrame:
    """Find maximal runs of consecutive windows led by one symbol. An empty window ends a run."""
    # Gaps and islands: window_end minus (win number * slide) is constant only within a streak.
    win_number = row_number().over(symbol_time_window())
    return (
        top_profit(records, windows)
        .withColumn("streak", col("window_end") - minutes(win_number * windows.slide))
        .groupBy("symbol", "streak")
        .agg(
            F.min("window_end").alias("first_window_end"),
            F.max("window_end").alias("last_window_end"),
            count("*").alias("window_count"),
            F.max("profit").alias("best_profit"),
        )
        .select(
            "first_window_end",
            "last_window_end",
            "symbol",
            "window_count",
            "best_profit",
        )
    )


@job
def sliding_top_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top symbol by profit per 10-minute window, every 5 minutes (batch analysis 2)."""
    return top_profit(read_ticks(spark, data_dir))


@job
def sliding_profit_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute every symbol's mean prices, profit and rank per window (analyses 1 and 2)."""
    return rank_by_profit(read_ticks(spark, data_dir))


@job
def top_profit_by_clock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run analysis 2 by arrival time and event time to show where delays change the result."""
    return compare_arrival_and_event_time(read_ticks(spark, data_dir))


@job
def percent_gainers_losers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each window's top four gainers and losers, in percent to normalize for price."""
    return top_movers(read_ticks(spark, data_dir))


@job
def profit_leader_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how long each analysis 2 recommendation lasts before the top symbol changes."""
    return leader_streaks(read_ticks(spark, data_dir))
