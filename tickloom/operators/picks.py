"""Final transformations for the three analyses, based on totals per window and symbol.

The batch and streaming jobs share these transformations to keep their results consistent.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lead

from tickloom.functions.clock import minutes
from tickloom.functions.measures import amount, average, profit, profit_sort_key, units
from tickloom.operators.ranking import select_top_n, with_rank
from tickloom.operators.windows import (
    SYMBOL_CUMULATIVE_WINDOW,
    WINDOW,
    repeat_steps,
    symbol_time_window,
)

# Number of symbols shown in a volume ranking.
TOP = 4


def average_closes(totals: DataFrame) -> DataFrame:
    """Return each symbol's tick count and mean close per window."""
    return totals.select(*WINDOW, "symbol", "tick_count", average("close"))


def select_profit_leaders(totals: DataFrame) -> DataFrame:
    """Return the symbol with the highest profit in each window, even if it is negative."""
    leaders = select_top_n(totals, "profit_rank", profit_sort_key(), ["window_end"], 1)
    return leaders.select(*WINDOW, "symbol", profit())


def select_purchase_picks(totals: DataFrame, top_n: int = TOP) -> DataFrame:
    """Return the top symbols by volume in each interval, with ``buy`` set for rank 1."""
    leaders = select_top_n(
        totals, "volume_rank", units("volume").key(), ["window_end"], top_n
    )
    buy = (col("volume_rank") == 1).alias("buy")
    return leaders.select(*WINDOW, "volume_rank", "symbol", amount("volume"), buy)


def with_running_volume(totals: DataFrame) -> DataFrame:
    """Add ``running_volume_units``, the symbol's cumulative volume before ``window_end``."""
    return totals.withColumn(
        "running_volume_units", units("volume").total(SYMBOL_CUMULATIVE_WINDOW)
    )


def build_standings(running_totals: DataFrame, step: int) -> DataFrame:
    """Return each running volume with its sort key ``score`` and its validity period.

    ``stands_through`` is the last ``window_end`` before the symbol's next change, if there is one.
    """
    next_change = lead("window_end").over(symbol_time_window())
    return running_totals.select(
        "symbol",
        "window_end",
        "volume_units",
        "running_volume_units",
        units("running_volume").key().alias("score"),
        (next_change - minutes(step)).alias("stands_through"),
    )


def select_top_candidates(
    running_totals: DataFrame, step: int, top_n: int = TOP
) -> DataFrame:
    """Return the ``top_n`` rows of :func:`build_standings` among those updated in each interval.

    Totals never decrease, so the other rows cannot reach the top later. Forward-filling only these
    candidates through empty intervals avoids building the full grid of symbols and intervals.
    """
    return select_top_n(
        build_standings(running_totals, step),
        "volume_rank",
        col("score"),
        ["window_end"],
        top_n,
    )


def rank_standings(standings: DataFrame, last_end: Column, step: int) -> DataFrame:
    """Forward-fill standings through ``last_end`` and rank every interval, including empty ones."""
    filled = repeat_steps(
        standings, "window_end", coalesce("stands_through", last_end), step
    )
    return with_rank(filled, "volume_rank", col("score"), ["window_end"])


def select_running_leaders(
    standings: DataFrame, last_end: Column, step: int, top_n: int = TOP
) -> DataFrame:
    """Return the ``top_n`` rows of :func:`rank_standings` in each interval."""
    leaders = rank_standings(standings, last_end, step).where(
        col("volume_rank") <= top_n
    )
    return leaders.select(
        "window_end", "volume_rank", "symbol", amount("running_volume")
    )
