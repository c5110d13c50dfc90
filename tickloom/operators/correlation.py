"""All-pairs correlation search over symbols using blocked matrix multiplication.

A self-join of returns on interval would shuffle symbols^2 x intervals rows. Instead, symbols are
hashed into blocks, and each *tile* (a pair of blocks) runs as one task that computes its
correlations with a few matrix products. Tiles process history in chunks, so their memory use is
independent of symbol count and history length, and they emit only qualifying pairs. The search is
exhaustive: no pair is skipped.
"""

import math
import sys
from collections.abc import Iterator
from itertools import chain, groupby
from operator import attrgetter

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    floor,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from tickloom.functions.clock import time_bucket_index
from tickloom.session import shuffle_partitions
from tickloom.storage import materialize

# Pickle the NumPy helpers by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BLOCK_SYMBOLS = 512
CHUNK_INTERVALS = 2048

_MIN_BLOCK_SYMBOLS = 32
# Below this fraction of the raw sum of squares, a variance has lost precision to cancellation.
_CANCELLATION_THRESHOLD = 1e-6
_VALUES_PER_STEP = 2**20


def tile_returns(
    returns: DataFrame,
    interval_length: int,
    min_shared: int,
    block_symbols: int = BLOCK_SYMBOLS,
    chunk_intervals: int = CHUNK_INTERVALS,
) -> DataFrame:
    """Chunk each eligible symbol's ``log_return`` series and partition the chunks by tile."""
    symbol_window = Window.partitionBy("symbol")
    is_eligible = (F.count("*").over(symbol_window) >= min_shared) & (
        F.min("log_return").over(symbol_window)
        < F.max("log_return").over(symbol_window)
    )
    bucket = time_bucket_index(col("window_end"), interval_length)
    point = struct(
        pmod(bucket, lit(chunk_intervals)).cast("int").alias("place"), "log_return"
    )
    chunks = materialize(
        returns.withColumn("could_qualify", is_eligible)
        .where("could_qualify")
        .groupBy("symbol", floor(bucket / chunk_intervals).alias("chunk"))
        .agg(collect_list(point).alias("points"))
        .select("symbol", "chunk", "points.place", "points.log_return")
    )
    num_symbols = chunks.select("symbol").distinct().count()
    # Even with few symbols, use enough blocks to give every partition a tile.
    num_partitions = shuffle_partitions(returns.sparkSession)
    min_blocks = min(math.isqrt(2 * num_partitions), num_symbols // _MIN_BLOCK_SYMBOLS)
    num_blocks = max(1, min_blocks, math.ceil(num_symbols / block_symbols))
    tile_id = (col("right") * (col("right") + 1) / 2 + col("left")).cast("int")
    return (
        chunks.withColumn("block", pmod(xxhash64("symbol"), lit(num_blocks)))
        .withColumn("other", explode(sequence(lit(0), lit(num_blocks - 1))))
        .withColumns(
            {"left": least("block", "other"), "right": greatest("block", "other")}
        )
        .repartitionById(num_blocks * (num_blocks + 1) // 2, tile_id)
        .sortWithinPartitions("left", "right", "chunk")
    )


def find_correlated_pairs(
    tiles: DataFrame, min_shared: int, min_correlation: float
) -> DataFrame:
    """Return all pairs that meet the shared return count and Pearson correlation thresholds."""
    return tiles.mapInPandas(
        lambda batches: _correlate_tiles(batches, min_shared, min_correlation),
        "symbol_a string, symbol_b string, shared_count bigint, correlation double",
    )


def find_correlation_edges(
    tiles: DataFrame, min_shared: int, min_correlation: float
) -> DataFrame:
    """Return edges that form the same connected components as :func:`find_correlated_pairs`.

    There is at most one edge per symbol and tile, so a large correlated cluster produces a linear
    rather than quadratic number of rows.
    """
    return tiles.mapInPandas(
        lambda batches: map(
            _to_star_edges, _correlate_tiles(batches, min_shared, min_correlation)
        ),
        "symbol_a string, symbol_b string",
    )


def _correlate_tiles(
    batches: Iterator[pd.DataFrame], min_shared: int, min_correlation: float
) -> Iterator[pd.DataFrame]:
    records = chain.from_iterable(batch.itertuples() for batch in batches)
    for (left, right), tile in groupby(records, attrgetter("left", "right")):
        left_index, right_index = {}, {}
        moments = np.zeros((6, 0, 0))
        for _, chunk in groupby(tile, attrgetter("chunk")):
            chunk = list(chunk)
            width = 1 + max(record.place.max() for record in chunk)
            x = _build_returns_matrix(
                [record for record in chunk if record.block == left], left_index, width
            )
            y = _build_returns_matrix(
                [record for record in chunk if record.block == right],
                right_index,
                width,
            )
            moments = _merge_moments(moments, _pair_moments(x, y))

        count, _, _, sum_sq_x, sum_sq_y, sum_xy = moments
        i, j = np.nonzero((count >= min_shared) & (sum_sq_x > 0) & (sum_sq_y > 0))
        correlation = np.clip(
            sum_xy[i, j] / np.sqrt(sum_sq_x[i, j] * sum_sq_y[i, j]), -1, 1
        )
        mask = (correlation >= min_correlation) & ((left != right) | (i < j))
        i, j = i[mask], j[mask]
        symbols_x = np.array(list(left_index), object)[i]
        symbols_y = np.array(list(right_index), object)[j]
        if mask.any():
            yield pd.DataFrame(
                {
                    "symbol_a": np.minimum(symbols_x, symbols_y),
                    "symbol_b": np.maximum(symbols_x, symbols_y),
                    "shared_count": count[i, j].astype(np.int64),
                    "correlation": correlation[mask],
                }
            )


def _build_returns_matrix(
    records: list, symbol_index: dict[str, int], width: int
) -> np.ndarray:
    """Build a matrix with one row per symbol seen so far in the tile and NaN for missing returns.

    New symbols are added to ``symbol_index`` in place.
    """
    for record in records:
        symbol_index.setdefault(record.symbol, len(symbol_index))
    matrix = np.full((len(symbol_index), width), np.nan)
    for record in records:
        matrix[symbol_index[record.symbol], record.place] = record.log_return
    return matrix


def _pair_moments(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Compute moments for each pair of ``x`` and ``y`` rows over their shared non-NaN columns.

    The result stacks six matrices: the count, both means, both centred sums of squares and the
    centred sum of products.
    """
    has_x, has_y = ~np.isnan(x), ~np.isnan(y)
    x = np.where(has_x, x, 0)
    y = np.where(has_y, y, 0)
    mask_x = 1.0 * has_x
    mask_y = 1.0 * has_y
    count = mask_x @ mask_y.T
    sum_x, sum_y = x @ mask_y.T, mask_x @ y.T
    raw_sq_x = x**2 @ mask_y.T
    raw_sq_y = mask_x @ (y**2).T
    mean_x = sum_x / np.maximum(count, 1)
    mean_y = sum_y / np.maximum(count, 1)
    sum_sq_x = raw_sq_x - sum_x * mean_x
    sum_sq_y = raw_sq_y - sum_y * mean_y
    moments = np.stack(
        [count, mean_x, mean_y, sum_sq_x, sum_sq_y, x @ y.T - sum_x * mean_y]
    )

    # Recompute near-constant series after shifting them by one of their own values, so that a
    # constant series gets a variance of exactly zero.
    unstable = (sum_sq_x < _CANCELLATION_THRESHOLD * raw_sq_x) | (
        sum_sq_y < _CANCELLATION_THRESHOLD * raw_sq_y
    )
    pairs = np.argwhere(unstable & (count > 1))
    batch_size = max(_VALUES_PER_STEP // x.shape[1], 1)
    for start in range(0, len(pairs), batch_size):
        i, j = pairs[start : start + batch_size].T
        shared = has_x[i] & has_y[j]
        values = np.stack([x[i], y[j]])
        offsets = values[:, np.arange(len(i)), shared.argmax(axis=1)]
        shifted = (values - offsets[:, :, None]) * shared
        means = shifted.sum(axis=2) / count[i, j]
        dx, dy = (shifted - means[:, :, None]) * shared
        moments[1:, i, j] = [
            *(offsets + means),
            *np.sum([dx * dx, dy * dy, dx * dy], axis=2),
        ]
    return moments


def _merge_moments(acc: np.ndarray, chunk: np.ndarray) -> np.ndarray:
    """Merge a chunk's moments with the accumulated moments (Chan, Golub and LeVeque, 1979)."""
    acc = np.pad(acc, [(0, new - old) for old, new in zip(acc.shape, chunk.shape)])
    count = acc[0] + chunk[0]
    weight = chunk[0] / np.maximum(count, 1)
    delta_x, delta_y = chunk[1:3] - acc[1:3]
    means = acc[1:3] + weight * np.stack([delta_x, delta_y])
    correction = acc[0] * weight * np.stack([delta_x**2, delta_y**2, delta_x * delta_y])
    return np.concatenate([[count], means, acc[3:] + chunk[3:] + correction])


def _to_star_edges(pairs: pd.DataFrame) -> pd.DataFrame:
    """Reduce ``pairs`` to one edge from each symbol to the smallest in its connected component."""
    endpoints, symbols = pd.factorize(
        pd.concat([pairs["symbol_a"], pairs["symbol_b"]]), sort=True
    )
    src, dst = endpoints.reshape(2, -1)
    labels = np.arange(len(symbols))
    while (labels[src] != labels[dst]).any():
        np.minimum.at(labels, src, labels[dst])
        np.minimum.at(labels, dst, labels[src])
    edges = pd.DataFrame({"symbol_a": symbols[labels], "symbol_b": symbols})
    return edges[edges["symbol_a"] != edges["symbol_b"]]
