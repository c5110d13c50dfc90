"""Exact medians for groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    element_at,
    shiftright,
    sort_array,
    when,
)

from tickloom.operators.joins import lookup_join
from tickloom.operators.sequences import (
    range_blocks,
    repartition_groups,
    with_running_sum,
)
from tickloom.session import max_group_rows
from tickloom.storage import materialize


def middle_values(rows: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Return ``value_count``, ``lower_middle`` and ``upper_middle`` of a non-null column per group.

    The median is the mean of the two middle values, which are equal when the count is odd. Groups
    within the row limit are sorted in memory. Only oversized groups use a distributed sort.
    """
    limit = max_group_rows(rows.sparkSession)
    sizes = materialize(rows.groupBy(*keys).agg(F.count("*").alias("group_size")))
    size_stats = sizes.agg(F.max("group_size"), F.sum("group_size")).first()
    max_size, total_rows = (size or 0 for size in size_stats)
    if max_size <= limit:
        return _middle_values_in_memory(
            repartition_groups(rows, keys, total_rows), keys, value
        )
    oversized_groups = sizes.where(col("group_size") > limit)
    flagged = lookup_join(
        rows.select(*keys, value), oversized_groups, keys, value, "left"
    )
    fits_in_memory = col("group_size").isNull()
    oversized_result = _sorted_across_tasks(flagged.where(~fits_in_memory), keys, value)
    small_groups = repartition_groups(flagged.where(fits_in_memory), keys, total_rows)
    return _middle_values_in_memory(small_groups, keys, value).unionByName(
        oversized_result
    )


def _middle_positions() -> dict[str, Column]:
    count = col("value_count")
    return {
        "lower_middle": shiftright(count + 1, 1),
        "upper_middle": shiftright(count, 1) + 1,
    }


def _middle_values_in_memory(
    rows: DataFrame, keys: Sequence[str], value: str
) -> DataFrame:
    groups = rows.groupBy(*keys).agg(
        F.count("*").alias("value_count"),
        sort_array(collect_list(value)).alias("sorted"),
    )
    middle_cols = (
        element_at("sorted", position.cast("int")).alias(name)
        for name, position in _middle_positions().items()
    )
    return groups.select(*keys, "value_count", *middle_cols)


def _sorted_across_tasks(rows: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Find each group's middle values from the cumulative counts of its sorted distinct values."""
    counts = materialize(rows.groupBy(*keys, value).count())
    sizes = materialize(counts.groupBy(*keys).agg(F.sum("count").alias("value_count")))
    blocked = range_blocks(counts, keys, [value], counts.count())
    cumulative = with_running_sum(blocked, "position", col("count"), keys, [value])
    middle_cols = (
        F.min(when(col("position") >= position, col(value))).alias(name)
        for name, position in _middle_positions().items()
    )
    return (
        lookup_join(cumulative, sizes, keys, value)
        .groupBy(*keys, "value_count")
        .agg(*middle_cols)
    )
