"""Exponential smoothing of each symbol's time series using only window functions."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    first,
    floor,
    lit,
    row_number,
    when,
)

from tickloom.operators.windows import symbol_time_window

# Weights reset after this many steps. At the minimum decay factor they reach 4^256, about 1e154.
_BLOCK_STEPS = 256
_MIN_DECAY = 0.25


def with_decayed_sums(
    series: DataFrame, sums: Mapping[str, tuple[Column, float]]
) -> DataFrame:
    """Add a column computing ``s[t] = decay * s[t - 1] + term`` for each ``name: (term, decay)``.

    ``series`` must have one row per symbol and ``window_end``. Within a block, the recurrence is a
    running sum of terms weighted by ``decay ** -position``. Earlier blocks each contribute their
    final value, which preserves the full history without overflowing the weights.
    """
    if any(not _MIN_DECAY <= decay < 1 for _, decay in sums.values()):
        raise ValueError(f"A decay must be at least {_MIN_DECAY} and below 1.")
    row_index = row_number().over(symbol_time_window()) - 1
    blocked = series.withColumns(
        {
            "block": floor(row_index / _BLOCK_STEPS),
            "position": row_index % _BLOCK_STEPS + 1,
        }
    )
    running_window = Window.partitionBy("symbol", "block").orderBy("position")
    local_sums = {}
    initial_values = {}
    total_sums = {}
    for name, (term, decay) in sums.items():
        weight = F.pow(lit(decay), "position")
        local_sums[name] = F.sum(term / weight).over(running_window) * weight
        initial_values[f"{name}_opening"] = _block_initial_value(name, decay)
        total_sums[name] = (
            col(name) + first(f"{name}_opening").over(running_window) * weight
        )
    smoothed = (
        blocked.withColumns(local_sums)
        .withColumns(initial_values)
        .withColumns(total_sums)
    )
    return smoothed.drop("block", "position", *initial_values)


def _block_initial_value(local_sum_col: str, decay: float) -> Column:
    """Return the decayed sum of all preceding blocks on a block's first row, and null elsewhere."""
    preceding_window = Window.partitionBy("symbol").orderBy("block")
    preceding_window = preceding_window.rangeBetween(Window.unboundedPreceding, -1)
    block_sums = collect_list(when(col("position") == _BLOCK_STEPS, col(local_sum_col)))
    initial_value = aggregate(
        block_sums.over(preceding_window),
        lit(0.0),
        lambda acc, block_sum: acc * decay**_BLOCK_STEPS + block_sum,
    )
    return when(col("position") == 1, initial_value)
