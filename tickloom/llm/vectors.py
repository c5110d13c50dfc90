"""Vectors inside tasks, and each query's best candidates by inner product."""

import math
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_contains, array_max, array_min, col

from tickloom.llm.arrays import (
    pack_ragged,
    offsets_to_row_indices,
    run_offsets,
    unpack_ragged,
)

CANDIDATES_SCHEMA = "query_id long, vec_ids binary, scores binary"

_PAIRS_PER_STEP = 2**13


def filter_valid_vectors(embeddings: DataFrame) -> DataFrame:
    """``vec_id`` and ``embedding`` of the rows with an id and a finite vector other than zero."""
    least = array_min("embedding")
    greatest = array_max("embedding")
    # NaN is the greatest of all values, and a search that fails past a null gives null.
    is_finite = (greatest < math.inf) & ~array_contains("embedding", -math.inf)
    is_zero = (least == 0) & (greatest == 0)
    rows = embeddings.select(col("vec_id").cast("long").alias("vec_id"), "embedding")
    return rows.where(col("vec_id").isNotNull() & is_finite & ~is_zero)


class Vectors(NamedTuple):
    """Ids with a row of doubles for each."""

    ids: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, rows: pa.Table | pa.RecordBatch, width: int) -> "Vectors":
        """Read ``vec_id`` and ``embedding``. Shorter vectors end in zeros, longer ones are cut."""
        lists = pa.chunked_array(rows["embedding"]).combine_chunks()
        sizes = lists.value_lengths().to_numpy()
        values = np.zeros((len(lists), sizes.max(initial=width)))
        values[np.arange(values.shape[1]) < sizes[:, None]] = lists.flatten().to_numpy()
        return cls(rows["vec_id"].to_numpy(), values[:, :width])

    def take(self, rows) -> "Vectors":
        return Vectors(self.ids[rows], self.values[rows])


class Candidates(NamedTuple):
    """Scored pairs of a query and a stored vector."""

    query_id: np.ndarray
    vec_id: np.ndarray
    score: np.ndarray

    @classmethod
    def best_of(cls, parts: list["Candidates"], k: int) -> "Candidates":
        """Each query's ``k`` best different vectors in order; ties go to the smaller id."""
        query_id, vec_id, score = map(np.concatenate, zip(*parts, strict=True))
        order = np.lexsort((vec_id, -score, query_id))
        order = order[
            np.union1d(run_offsets(query_id[order]), run_offsets(vec_id[order]))[:-1]
        ]
        order = order[_ranks_within_query(query_id[order]) <= k]
        return cls(query_id[order], vec_id[order], score[order])

    def packed(self) -> pa.RecordBatch:
        """One row per query."""
        runs = run_offsets(self.query_id)
        columns = [
            self.query_id[runs[:-1]],
            pack_ragged(self.vec_id, runs),
            pack_ragged(self.score, runs),
        ]
        return pa.record_batch(columns, ["query_id", "vec_ids", "scores"])


def select_top_k_candidates(
    queries: Vectors, stored: Vectors, scores: np.ndarray, k: int
) -> Candidates:
    """The ``k`` best of each row of a matrix of inner products, which is -inf where not computed.

    The rounding of a matrix product depends on where a vector stands in it. So all that come
    within that error of the best are scored again, in a way that gives equal vectors equal scores.
    """
    sizes = np.abs(queries.values).sum(axis=1) * np.abs(stored.values).max()
    error = 4 * stored.values.shape[1] * np.finfo(float).eps * sizes
    floor = np.maximum(_top_k_lower_bound(scores, k + 1) - error, np.finfo(float).min)
    rows, columns = np.divmod(np.flatnonzero(scores >= floor[:, None]), scores.shape[1])
    is_other = queries.ids[rows] != stored.ids[columns]
    rows, columns = rows[is_other], columns[is_other]
    exact = np.empty(len(rows))
    for first in range(0, len(rows), _PAIRS_PER_STEP):
        pairs = slice(first, first + _PAIRS_PER_STEP)
        exact[pairs] = (
            queries.values[rows[pairs]] * stored.values[columns[pairs]]
        ).sum(axis=1)
    return Candidates.best_of(
        [Candidates(queries.ids[rows], stored.ids[columns], exact)], k
    )


def _top_k_lower_bound(scores: np.ndarray, count: int) -> np.ndarray:
    """For each row a high score that ``count`` columns reach, from the maxima of their groups."""
    width = max(scores.shape[1] // (4 * count), 1)
    maxima = np.maximum.reduceat(scores, np.arange(0, scores.shape[1], width), axis=1)
    place = max(maxima.shape[1] - count, 0)
    return np.partition(maxima, place, axis=1)[:, place]


def rank_candidates(candidates: DataFrame, k: int) -> DataFrame:
    """Merge packed shortlists into ``query_id``, ``rank``, ``vec_id`` and ``score``."""
    by_query = candidates.repartition("query_id").sortWithinPartitions("query_id")
    schema = "query_id long, rank int, vec_id long, score double"
    return by_query.mapInArrow(partial(_merge_candidates, k), schema)


def _merge_candidates(
    k: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Only the best of the last query pass from batch to batch, however many shortlists it has."""

    def finished(best: Candidates) -> pa.RecordBatch:
        columns = [
            best.query_id,
            _ranks_within_query(best.query_id).astype(np.int32),
            best.vec_id,
            best.score,
        ]
        return pa.record_batch(columns, ["query_id", "rank", "vec_id", "score"])

    unfinished = Candidates(*np.empty((2, 0), np.int64), np.empty(0))
    for batch in batches:
        vec_id, offsets = unpack_ragged(batch["vec_ids"], np.int64)
        query_id = batch["query_id"].to_numpy()[offsets_to_row_indices(offsets)]
        arrived = Candidates(query_id, vec_id, unpack_ragged(batch["scores"], float)[0])
        best = Candidates.best_of([unfinished, arrived], k)
        is_last = best.query_id == query_id[-1]
        unfinished = Candidates(*(column[is_last] for column in best))
        yield finished(Candidates(*(column[~is_last] for column in best)))
    yield finished(unfinished)


def _ranks_within_query(query_id: np.ndarray) -> np.ndarray:
    runs = run_offsets(query_id)
    return np.arange(1, len(query_id) + 1) - runs[offsets_to_row_indices(runs)]
