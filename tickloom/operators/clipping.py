"""Outlier-robust means computed by iterative sigma clipping."""

import itertools
import sys
from collections.abc import Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    col,
    collect_list,
    count,
    greatest,
    least,
    lit,
    stddev_pop,
    struct,
    when,
)

from tickloom.operators.joins import lookup_join
from tickloom.operators.sequences import group_sizes, repartition_groups
from tickloom.session import max_group_rows
from tickloom.storage import materialize, make_checkpointer

# Pickle this module by value so executors can run the NumPy UDF without installing the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Keep values within this relative tolerance of the threshold so rounding cannot affect the result.
_LIMIT_TOLERANCE = 1e-9
_RESULT_SCHEMA = "value_count bigint, kept_count bigint, round_count int, mean double"


def clipped_means(
    rows: DataFrame, keys: Sequence[str], value: str, num_stddevs: float = 3.0
) -> DataFrame:
    """Return ``value_count``, ``kept_count``, ``round_count`` and the clipped ``mean`` per group.

    Each iteration drops values more than ``num_stddevs`` population standard deviations from the
    mean of the remaining values. ``round_count`` counts the iterations that dropped any values.

    Groups whose distinct values fit in one task are clipped in memory. Higher-cardinality groups
    use one distributed aggregation per iteration.
    """
    if num_stddevs < 1:
        raise ValueError(
            "With a limit below one standard deviation a group could lose all values."
        )
    max_stddevs = num_stddevs * (1 + _LIMIT_TOLERANCE)
    row_limit = max_group_rows(rows.sparkSession)
    values = rows.select(*keys, col(value).alias("value"))
    max_group_size, total_rows = group_sizes(values, keys)
    if max_group_size <= row_limit:
        unit_counts = repartition_groups(values, keys, total_rows).withColumn(
            "count", lit(1)
        )
        return _clip_in_memory(unit_counts, keys, max_stddevs)

    counts = materialize(values.groupBy(*keys, "value").count())
    cardinalities = counts.groupBy(*keys).agg(count("*").alias("width"))
    large_groups = materialize(cardinalities.where(col("width") > row_limit))
    small_group_counts = lookup_join(counts, large_groups, keys, "value", "left").where(
        col("width").isNull()
    )
    clipped = _clip_in_memory(
        repartition_groups(small_group_counts, keys, counts.count()), keys, max_stddevs
    )
    if large_groups.isEmpty():
        return clipped
    large_group_values = materialize(
        lookup_join(values, large_groups.drop("width"), keys, "value")
    )
    return clipped.unionByName(_clip_distributed(large_group_values, keys, max_stddevs))


def _clip_in_memory(
    counts: DataFrame, keys: Sequence[str], max_stddevs: float
) -> DataFrame:
    @arrow_udf(_RESULT_SCHEMA)
    def clip(values: pa.Array, weights: pa.Array) -> pa.Array:
        return _clip_arrow_batch(values, weights, max_stddevs)

    groups = counts.groupBy(*keys).agg(
        collect_list(struct("value", "count")).alias("items")
    )
    clipped = groups.select(*keys, clip("items.value", "items.count").alias("clipped"))
    return clipped.select(*keys, "clipped.*")


def _clip_arrow_batch(
    values: pa.ListArray, weights: pa.ListArray, max_stddevs: float
) -> pa.StructArray:
    """Apply vectorized sigma clipping to all groups in an Arrow batch."""
    num_groups = len(values)
    group = np.repeat(np.arange(num_groups), values.value_lengths().to_numpy())
    value = values.flatten().to_numpy()
    weight = weights.flatten().to_numpy()
    value_count = np.bincount(group, weight, num_groups)
    kept_count = np.ones(num_groups)
    mean = np.zeros(num_groups)
    round_count = np.zeros(num_groups, np.int32)
    active = np.ones(num_groups, bool)
    while active.any():
        kept_count[active] = np.bincount(group, weight, num_groups)[active]
        # Scaling by a power of two near the group's max magnitude is exact and keeps squares finite.
        max_abs = np.zeros(num_groups)
        np.maximum.at(max_abs, group, np.abs(value))
        exponent = np.frexp(max_abs)[1]
        scaled = np.ldexp(value, -exponent[group])
        scaled_mean = np.bincount(group, weight * scaled, num_groups) / kept_count
        mean[active] = np.ldexp(scaled_mean, exponent)[active]
        deviation = np.abs(scaled - scaled_mean[group])
        stddev = np.sqrt(
            np.bincount(group, weight * deviation**2, num_groups) / kept_count
        )[group]
        is_outlier = (stddev > 0) & (deviation > max_stddevs * stddev)
        active = np.bincount(group, is_outlier, num_groups) > 0
        round_count += active
        remaining = active[group] & ~is_outlier
        group = group[remaining]
        value = value[remaining]
        weight = weight[remaining]
    return pa.StructArray.from_arrays(
        [value_count.astype(np.int64), kept_count.astype(np.int64), round_count, mean],
        ["value_count", "kept_count", "round_count", "mean"],
    )


def _mean_plus_stddevs(num_stddevs: float) -> Column:
    """Aggregate ``mean + num_stddevs * stddev``, rescaling to avoid overflow and underflow."""

    def aggregate_at_scale(scale: float) -> Column:
        scaled = col("value") / scale
        return (avg(scaled) + num_stddevs * stddev_pop(scaled)) * scale

    max_abs = F.max(F.abs("value"))
    rescaled = when(max_abs > 2.0**300, aggregate_at_scale(2.0**600)).when(
        max_abs < 2.0**-300, aggregate_at_scale(2.0**-600)
    )
    return rescaled.otherwise(aggregate_at_scale(1.0))


def _clip_distributed(
    values: DataFrame, keys: Sequence[str], max_stddevs: float
) -> DataFrame:
    """Apply sigma clipping with one distributed aggregation per iteration.

    A group's retained values always form a range, so only its bounds are needed between iterations.
    """
    min_value = F.min("value")
    max_value = F.max("value")
    mean = _mean_plus_stddevs(0)
    low = greatest(min_value, _mean_plus_stddevs(-max_stddevs))
    high = least(max_value, _mean_plus_stddevs(max_stddevs))
    aggregations = [
        count("*").alias("kept_count"),
        mean.alias("mean"),
        low.alias("low"),
        high.alias("high"),
        ((min_value < max_value) & ((min_value < low) | (high < max_value))).alias(
            "has_outlier"
        ),
    ]
    group_stats = values.groupBy(*keys).agg(
        count("*").alias("value_count"), *aggregations
    )
    checkpoint = make_checkpointer(values.sparkSession, "clipping")
    results = []
    for round_count in itertools.count():
        group_stats = checkpoint(group_stats)
        converged = group_stats.where(~col("has_outlier"))
        results.append(converged.withColumn("round_count", lit(round_count)))
        bounds = group_stats.where("has_outlier").select(
            *keys, "value_count", "low", "high"
        )
        if bounds.isEmpty():
            return reduce(DataFrame.unionByName, results).drop(
                "low", "high", "has_outlier"
            )
        inliers = lookup_join(values, bounds, keys, "value").where(
            "value BETWEEN low AND high"
        )
        group_stats = inliers.groupBy(*keys, "value_count").agg(*aggregations)
