"""Aggregation over time windows.

Ticks are pre-aggregated map-side to one row per window and key. Downstream shuffles, sorts and
rankings scale with symbol count and elapsed time rather than tick count, so hot symbols and
traffic bursts do not cause skew.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lag, lead, least

from tickloom.functions.clock import Windows, minutes
from tickloom.functions.measures import Aggregates, ExactTotals, alias_aggregates, units
from tickloom.operators.projection import repeat_rows

WINDOW = ("window_start", "window_end")
WINDOW_SCHEMA = "window_start timestamp_ntz, window_end timestamp_ntz"
# SQL window spec for a running total over symbol_time_window.
SYMBOL_CUMULATIVE_WINDOW = (
    "partition by symbol order by window_end rows unbounded preceding"
)


def symbol_time_window() -> WindowSpec:
    """Return a per-symbol window spec ordered by time. Use on aggregated rows, never raw ticks."""
    return Window.partitionBy("symbol").orderBy("window_end")


def with_window(df: DataFrame, windows: Windows, time: str = "arrived_at") -> DataFrame:
    """Set ``window_start`` and ``window_end``, repeating a row for each window that contains it."""
    bounds = {"window_start": col("bounds.start"), "window_end": col("bounds.end")}
    return df.withColumn("bounds", windows.of(time)).withColumns(bounds).drop("bounds")


def aggregate_windows(
    df: DataFrame,
    windows: Windows,
    aggregates: Aggregates,
    keys: Sequence[str] = ("symbol",),
    time: str = "arrived_at",
) -> DataFrame:
    """Compute ``aggregates`` per window and key, omitting empty windows."""
    return (
        with_window(df, windows, time)
        .groupBy(*WINDOW, *keys)
        .agg(*alias_aggregates(aggregates))
    )


def sum_windows(
    df: DataFrame,
    windows: Windows,
    totals: ExactTotals,
    keys: Sequence[str] = ("symbol",),
    time: str = "arrived_at",
    together: str = "window_end",
) -> DataFrame:
    """Compute exact ``totals`` per window and key, omitting empty windows.

    Rows are pre-aggregated into panes, the longest intervals that cross no window boundary.
    Overlapping windows reuse the pane totals, so each row is summed only once. The result is
    partitioned by ``together``, so window functions partitioned by that column need no shuffle.
    """
    partial_sums = totals.parts(
        with_window(df, get_panes(windows), time), [*WINDOW, *keys]
    )
    if windows.overlap:
        partial_sums = with_window(partial_sums, windows, "window_start")
    return totals.merged(partial_sums, [*WINDOW, *keys], together)


def get_panes(windows: Windows) -> Windows:
    """Return the longest tumbling windows that evenly divide all of ``windows``."""
    length = math.gcd(windows.length, windows.slide)
    return Windows.tumbling(length, windows.offset % length)


def repeat_steps(df: DataFrame, time: str, end_time: Column, step: int) -> DataFrame:
    """Repeat each row every ``step`` minutes, advancing ``time`` up to ``end_time`` inclusive.

    Adds a ``steps`` column with the number of steps advanced, which is 0 for the original row.
    """
    seconds = (end_time - col(time)).cast("long")
    repeated = repeat_rows(df, floor(seconds / (60 * step)) + 1)
    return repeated.withColumn(time, col(time) + minutes(col("steps") * step))


def trailing_totals(
    ticks: DataFrame, lengths: Sequence[int], slide: int, field: str
) -> DataFrame:
    """Compute each symbol's exact totals over trailing windows of several lengths.

    Returns one row per symbol and ``window_end`` for which the longest window contains a tick, with
    ``tick_count_<length>`` and ``<field>_<length>_units`` for each length. Each total is the
    difference of two cumulative sums, so its cost is independent of the window length.
    """
    if any(length <= 0 or length % slide for length in lengths):
        raise ValueError(
            f"Lengths must be positive multiples of {slide} minutes, got {lengths}."
        )
    symbol_window = symbol_time_window()
    expiry = col("window_end") + minutes(max(lengths))
    valid_until = least(lead("window_end").over(symbol_window), expiry)
    panes = sum_windows(
        ticks, Windows.tumbling(slide), ExactTotals([field]), together="symbol"
    )
    cumulative = panes.select(
        "symbol",
        "window_end",
        (valid_until - minutes(slide)).alias("through"),
        F.sum("tick_count").over(symbol_window).alias("tick_count"),
        units(field).total(SYMBOL_CUMULATIVE_WINDOW).alias("total_units"),
    )
    counts, lagged_totals, sums = {}, {}, {}
    for length in lengths:
        lagged_count = lag("tick_count", length // slide, 0).over(symbol_window)
        counts[f"tick_count_{length}"] = col("tick_count") - lagged_count
        lagged_totals[f"before_{length}_units"] = lag(
            "total_units", length // slide
        ).over(symbol_window)
        sums[f"{field}_{length}_units"] = (
            units("total") - units(f"before_{length}")
        ).column()
    return (
        repeat_steps(cumulative, "window_end", col("through"), slide)
        .withColumns(counts | lagged_totals)
        .select("symbol", "window_end", *counts, *alias_aggregates(sums))
    )
