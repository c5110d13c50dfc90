"""Running aggregates over sequences that are too long for one task.

A window partitioned only by symbol would sort all ticks for a hot symbol in one task. Instead, each
sequence is split into blocks of consecutive rows, identified by a monotonically increasing
``block`` column. Blocks are processed in parallel, and only one summary row per block is propagated
to subsequent blocks.
"""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, GroupedData, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    lit,
    spark_partition_id,
    to_date,
)

from tickloom.functions.clock import HOUR_WINDOWS, MINUTE_WINDOWS, Windows
from tickloom.session import max_group_rows, shuffle_partitions
from tickloom.storage import materialize

ARRIVAL_ORDER = ("arrived_at", "tick_id")


def group_sizes(df: DataFrame, keys: Sequence[str]) -> tuple[int, int]:
    """Return the row count of the largest group and the total row count."""
    max_size, total_rows = (
        df.groupBy(*keys).count().agg(F.max("count"), F.sum("count")).first()
    )
    return max_size or 0, total_rows or 0


def repartition_groups(df: DataFrame, keys: Sequence[str], row_count: int) -> DataFrame:
    """Repartition by ``keys``, targeting about ``max_group_rows`` rows per partition.

    This is a no-op if the session already has enough shuffle partitions for ``row_count`` rows.
    """
    num_partitions = math.ceil(row_count / max_group_rows(df.sparkSession))
    return (
        df.repartition(num_partitions, *keys)
        if num_partitions > shuffle_partitions(df.sparkSession)
        else df
    )


def range_blocks(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    row_count: int = 0,
) -> DataFrame:
    """Range-partition sequences into blocks of roughly equal size, regardless of skew.

    Range boundaries are sampled, so the result is materialized to give all consumers the same
    blocks. Pass ``row_count``, if known, to keep blocks within the per-task row limit.
    """
    spark = df.sparkSession
    num_partitions = max(
        shuffle_partitions(spark), math.ceil(row_count / max_group_rows(spark))
    )
    partitioned = df.repartitionByRange(num_partitions, *keys, *order)
    return materialize(partitioned.withColumn("block", spark_partition_id()))


def assign_time_blocks(
    df: DataFrame, keys: Sequence[str], order: Sequence[str] = ARRIVAL_ORDER
) -> DataFrame:
    """Assign rows to fixed time blocks on the first ``order`` column without shuffling them.

    Uses hourly blocks, or one-minute blocks if any hour exceeds the per-task row limit. Falls back
    to :func:`range_blocks` if a single minute also exceeds the limit.
    """
    windows, total_rows = _choose_block_windows(
        _group_by_minute(df, keys, order[0]).count(), keys
    )
    if windows is None:
        return range_blocks(df, keys, order, total_rows)
    return df.withColumn("block", windows.of(order[0])["start"])


def _group_by_minute(df: DataFrame, keys: Sequence[str], time: str) -> GroupedData:
    return df.withColumn("minute", MINUTE_WINDOWS.of(time)["start"]).groupBy(
        *keys, "minute"
    )


def _choose_block_windows(
    minute_counts: DataFrame, keys: Sequence[str]
) -> tuple[Windows | None, int]:
    """Return the longest windows within the per-task row limit, if any, and the total row count."""
    hourly_counts = minute_counts.groupBy(*keys, HOUR_WINDOWS.of("minute")).agg(
        F.sum("count").alias("in_hour"), F.max("count").alias("in_minute")
    )
    size_stats = hourly_counts.agg(
        F.max("in_hour"), F.max("in_minute"), F.sum("in_hour")
    ).first()
    max_per_hour, max_per_minute, total_rows = (size or 0 for size in size_stats)
    limit = max_group_rows(minute_counts.sparkSession)
    return (
        HOUR_WINDOWS
        if max_per_hour <= limit
        else MINUTE_WINDOWS if max_per_minute <= limit else None
    ), total_rows


def block_window(
    keys: Sequence[str], order: Sequence[Column | str] = ARRIVAL_ORDER
) -> WindowSpec:
    """Return a window spec over the rows of each block, in sequence order."""
    return Window.partitionBy(*keys, "block").orderBy(*order)


def preceding_blocks_window(keys: Sequence[str]) -> WindowSpec:
    """Return a window spec over all preceding blocks. Expects one summary row per block."""
    return (
        Window.partitionBy(*keys)
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def with_running_sum(
    blocked: DataFrame,
    name: str,
    value: Column,
    keys: Sequence[str],
    order: Sequence[Column | str],
) -> DataFrame:
    """Add the running sum of ``value`` per sequence as ``name``, including the current row."""
    running_window = block_window(keys, order).rowsBetween(Window.unboundedPreceding, 0)
    total = coalesce(col(name), lit(0)) + F.sum(value).over(running_window)
    return _with_preceding_blocks_agg(
        blocked, blocked, name, F.sum, value, keys
    ).withColumn(name, total)


def with_preceding_max(
    blocked: DataFrame,
    name: str,
    value: Column,
    keys: Sequence[str],
    order: Sequence[Column | str],
) -> DataFrame:
    """Add the maximum ``value`` over all preceding rows as ``name``, or null if there is none."""
    with_prefix = _with_preceding_blocks_agg(blocked, blocked, name, F.max, value, keys)
    return with_prefix.withColumn(name, _preceding_max(name, value, keys, order))


def with_preceding_max_by_time(
    df: DataFrame, name: str, value: Column, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Compute :func:`with_preceding_max` over the blocks of :func:`assign_time_blocks`.

    Block sizes and summaries are computed in a single scan.
    """
    summaries = materialize(
        _group_by_minute(df, keys, order[0]).agg(
            count("*").alias("count"), F.max(value).alias(name)
        )
    )
    windows, total_rows = _choose_block_windows(summaries, keys)
    if windows is None:
        return with_preceding_max(
            range_blocks(df, keys, order, total_rows), name, value, keys, order
        )
    blocked = df.withColumn("block", windows.of(order[0])["start"])
    summaries = summaries.withColumn("block", windows.of("minute")["start"])
    with_prefix = _with_preceding_blocks_agg(
        blocked, summaries, name, F.max, col(name), keys
    )
    return with_prefix.withColumn(name, _preceding_max(name, value, keys, order))


def _preceding_max(
    prefix_max_col: str,
    value: Column,
    keys: Sequence[str],
    order: Sequence[Column | str],
) -> Column:
    preceding_window = block_window(keys, order).rowsBetween(
        Window.unboundedPreceding, -1
    )
    return greatest(col(prefix_max_col), F.max(value).over(preceding_window))


def with_cumulative_total(intervals: DataFrame, name: str, value: Column) -> DataFrame:
    """Add the cumulative sum of ``value`` as ``name``. Expects one row per ``window_start``."""
    daily_blocks = materialize(intervals).withColumn("block", to_date("window_start"))
    return with_running_sum(daily_blocks, name, value, [], ["window_start"]).drop(
        "block"
    )


def _with_preceding_blocks_agg(
    blocked: DataFrame,
    source: DataFrame,
    name: str,
    agg_func: Callable[[Column], Column],
    value: Column,
    keys: Sequence[str],
) -> DataFrame:
    """Aggregate ``value`` from ``source`` over the sequence's preceding blocks into ``name``."""
    summaries = source.groupBy("block", *keys).agg(agg_func(value).alias(name))
    prefix_aggs = summaries.withColumn(
        name, agg_func(col(name)).over(preceding_blocks_window(keys))
    )
    # The downstream window needs the same partitioning by block, so this join adds no extra shuffle.
    return blocked.join(prefix_aggs.hint("shuffle_hash"), [*keys, "block"])
