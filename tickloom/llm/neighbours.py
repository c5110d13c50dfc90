"""Approximate nearest neighbour search by inner product, using balanced posting lists.

Centroids of equal-sized clusters are fitted on a sample and searched through an in-memory graph.
Each vector is assigned to the posting list of its nearest centroid, and boundary vectors are
replicated to several lists. A query probes the lists whose centroids are almost as close as its
nearest centroid.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    ceil,
    col,
    explode,
    hypot,
    lit,
    pmod,
    sequence,
    size,
    xxhash64,
)

from tickloom.llm.arrays import (
    pack_ragged,
    offsets_to_row_indices,
    run_offsets,
    unpack_ragged,
)
from tickloom.llm.centroids import CentroidGraph
from tickloom.llm.vectors import (
    CANDIDATES_SCHEMA,
    Candidates,
    Vectors,
    rank_candidates,
    select_top_k_candidates,
    filter_valid_vectors,
)
from tickloom.storage import make_checkpointer

_ROUTING_SCHEMA = "shelf int, lists binary"
_LISTS_PER_BUCKET = 32
_SAMPLE_ROWS_PER_LIST = 8
_SCORES_PER_MATRIX = 2**21


class _MipsTransform(NamedTuple):
    """Maps vectors to a sphere with one extra dimension, where closer means higher inner product."""

    width: int
    longest: float

    def stored(self, values: np.ndarray) -> np.ndarray:
        scaled = values / self.longest
        extra_coordinate = np.sqrt(np.maximum(1 - (scaled**2).sum(axis=1), 0))
        return np.column_stack([scaled, extra_coordinate]).astype(np.float32)

    def asked(self, values: np.ndarray) -> np.ndarray:
        norms = np.maximum(
            np.hypot.reduce(values, axis=1, initial=0), np.finfo(float).tiny
        )
        return np.pad(values / norms[:, None], ((0, 0), (0, 1))).astype(np.float32)


@dataclass(frozen=True)
class PostingIndex:
    """A centroid graph and a table of all vectors with their posting list assignments.

    Consecutive lists are grouped into buckets (the ``shelf`` column). A vector is stored at most
    once per bucket.
    """

    space: _MipsTransform
    graph: CentroidGraph
    vectors: DataFrame
    postings: DataFrame
    replicas: int
    closure: float


def build_index(
    embeddings: DataFrame,
    list_size: int = 32,
    replicas: int = 8,
    closure: float = 1.3,
    sample_values: int = 2**22,
) -> PostingIndex | None:
    """Index the valid rows of ``embeddings``, or return None if there are none.

    Centroids are fitted on at most ``sample_values`` scalars (by default, 65,536 vectors of
    dimension 64). There is one centroid per ``list_size`` vectors, limited by the sample size. A
    vector is stored in up to ``replicas`` lists, each within ``closure`` times the squared
    distance to its nearest centroid.
    """
    vectors = filter_valid_vectors(embeddings)
    norm = aggregate("embedding", lit(0.0), lambda acc, x: hypot(acc, x))
    count, dim, max_norm = vectors.agg(
        F.count("*"), F.max(size("embedding")), F.max(norm)
    ).first()
    if not count:
        return None
    transform = _MipsTransform(dim, max_norm)
    sample = _sample_vectors(vectors, max(sample_values // dim, 1), dim)
    num_lists = min(
        math.ceil(count / list_size), math.ceil(len(sample.ids) / _SAMPLE_ROWS_PER_LIST)
    )
    graph = CentroidGraph(transform.stored(sample.values), num_lists)

    def assign_lists(values: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        list_ids = np.sort(
            graph.lists_for(transform.stored(values), replicas, closure), axis=1
        )
        yield np.nonzero(list_ids >= 0)[0], list_ids[list_ids >= 0]

    return PostingIndex(
        transform,
        graph,
        vectors,
        _route_vectors(vectors, dim, assign_lists),
        replicas,
        closure,
    )


def tune_pruning_ratio(
    index: PostingIndex,
    queries: DataFrame,
    k: int,
    recall: float = 0.96,
    sample_queries: int = 256,
) -> float:
    """Return the smallest pruning ratio that reaches the target ``recall`` on a query sample.

    The ground truth comes from one brute-force scan. Neighbours that beam search finds on its own
    count as requiring a ratio of 1.
    """
    transform, graph = index.space, index.graph
    sample = _sample_vectors(
        filter_valid_vectors(queries), sample_queries, transform.width
    )
    ground_truth = _exact_neighbours(index.vectors, sample, k).select(
        "query_id", "vec_id"
    )
    pairs = index.vectors.join(broadcast(ground_truth), "vec_id").toArrow()
    if not len(pairs):
        return 1.0
    query_points = transform.asked(sample.values)
    neighbour_points = transform.stored(Vectors.of(pairs, transform.width).values)
    list_ids = graph.lists_for(neighbour_points, index.replicas, index.closure)
    query_rows = np.searchsorted(sample.ids, pairs["query_id"].to_numpy())
    in_beam = np.zeros((len(query_points), len(graph.centroids) + 1), bool)
    for probed in graph.probes(query_points, 1.0, _beam_width(k)):
        in_beam[probed] = True
    is_found = in_beam[query_rows[:, None], list_ids].any(axis=1)
    required_ratios = np.where(
        is_found, 1, graph.ratios(query_points[query_rows], list_ids)
    )
    return float(np.quantile(required_ratios, recall, method="higher"))


def search(
    index: PostingIndex,
    queries: DataFrame,
    k: int,
    ratio: float,
    tile_rows: int = 16_384,
) -> DataFrame:
    """Return each query's top ``k`` vectors from the lists that remain after pruning by ``ratio``.

    A bucket with more than ``tile_rows`` vectors or queries is split into tiles that together
    cover all vector-query pairs, so skew from identical vectors or queries cannot overload a task.
    """
    transform, graph = index.space, index.graph
    probes = _route_vectors(
        filter_valid_vectors(queries),
        transform.width,
        lambda values: graph.probes(transform.asked(values), ratio, _beam_width(k)),
    )

    def count_splits(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy("shelf").agg(ceil(F.count("*") / tile_rows).alias(name))

    # Safe to broadcast: one row per bucket, and the sample size bounds the number of buckets.
    splits = broadcast(
        count_splits(index.postings, "part").join(count_splits(probes, "turn"), "shelf")
    )

    def group_by_tile(df: DataFrame, salt_col: str, replica_col: str):
        tile_cols = {
            salt_col: pmod(xxhash64("vec_id"), col(salt_col)),
            replica_col: explode(sequence(lit(0), col(replica_col) - 1)),
        }
        return (
            df.join(splits, "shelf")
            .withColumns(tile_cols)
            .groupBy("shelf", "part", "turn")
        )

    tiles = group_by_tile(index.postings, "part", "turn").cogroup(
        group_by_tile(probes, "turn", "part")
    )
    candidates = tiles.applyInArrow(
        lambda postings, tile_probes: _scan_posting_lists(
            postings, tile_probes, transform.width, k
        ),
        CANDIDATES_SCHEMA,
    )
    return rank_candidates(candidates, k)


def nearest_neighbours(
    embeddings: DataFrame, queries: DataFrame, k: int = 10, recall: float = 0.96
) -> DataFrame:
    """Find the ``k`` approximate nearest neighbours of each query.

    Both inputs have ``vec_id`` and ``embedding``. The result has ``query_id``, ``rank``,
    ``vec_id`` and ``score``. The score is the exact inner product in double precision, ties go to
    the smaller id, and a vector with the query's own id is excluded. If there are fewer than ``k``
    candidates, all are returned. Pruning is tuned to the target ``recall``.

    Rows without an id are dropped, as are vectors that are null, empty or zero or have a null or
    non-finite component. Shorter vectors are zero-padded, duplicate rows count once, and other
    columns are ignored.
    """
    index = build_index(embeddings)
    if index is None:
        return rank_candidates(
            embeddings.sparkSession.createDataFrame([], CANDIDATES_SCHEMA), k
        )
    return search(index, queries, k, tune_pruning_ratio(index, queries, k, recall))


def _beam_width(k: int) -> int:
    """Return a beam width that covers ``k`` vectors besides the query, since no list is empty."""
    return max(k + 1, 16)


def _sample_vectors(vectors: DataFrame, max_rows: int, dim: int) -> Vectors:
    sample_ids = vectors.select("vec_id").orderBy(xxhash64("vec_id")).limit(max_rows)
    sample = (
        vectors.join(broadcast(sample_ids), "vec_id", "left_semi")
        .limit(max_rows)
        .toArrow()
    )
    return Vectors.of(sample.sort_by("vec_id"), dim)


def _route_vectors(vectors: DataFrame, dim: int, assign_lists) -> DataFrame:
    """Return one row per vector and bucket, with the vector's posting lists in that bucket."""

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, list_ids in assign_lists(Vectors.of(batch, dim).values):
                buckets, local_ids = np.divmod(list_ids, _LISTS_PER_BUCKET)
                runs = run_offsets(rows << 32 | buckets)
                routed = batch.take(rows[runs[:-1]])
                routed = routed.append_column(
                    "shelf", pa.array(buckets[runs[:-1]], pa.int32())
                )
                yield routed.append_column(
                    "lists", pack_ragged(local_ids.astype(np.uint8), runs)
                )

    schema = (
        f"vec_id long, embedding {dict(vectors.dtypes)['embedding']}, {_ROUTING_SCHEMA}"
    )
    return make_checkpointer(vectors.sparkSession, "posting-lists")(
        vectors.mapInArrow(route, schema)
    )


def _scan_posting_lists(
    postings: pa.Table, probes: pa.Table, dim: int, k: int
) -> pa.Table:
    """Score each posting list in a tile against the queries that probe it."""
    postings = postings.take(
        np.unique(postings["vec_id"].to_numpy(), return_index=True)[1]
    )
    vectors = Vectors.of(postings, dim)
    queries = Vectors.of(probes, dim)
    lists = [
        (np.flatnonzero(mask), vectors.values[mask].T)
        for mask in _membership_mask(postings)
    ]
    probe_mask = _membership_mask(probes)
    candidates = [Candidates(*np.empty((2, 0), np.int64), np.empty(0)).packed()]
    batch_size = max(_SCORES_PER_MATRIX // max(len(postings), 1), 1)
    for start in range(0, len(probes) if len(postings) else 0, batch_size):
        query_batch = queries.take(slice(start, start + batch_size))
        scores = np.full((len(query_batch.ids), len(vectors.ids)), -np.inf)
        for (members, values), query_mask in zip(
            lists, probe_mask[:, start : start + batch_size], strict=True
        ):
            query_rows = np.flatnonzero(query_mask)
            flat_indices = query_rows[:, None] * len(vectors.ids) + members
            scores.ravel()[flat_indices] = query_batch.values[query_rows] @ values
        candidates.append(
            select_top_k_candidates(query_batch, vectors, scores, k).packed()
        )
    return pa.Table.from_batches(candidates)


def _membership_mask(routed: pa.Table) -> np.ndarray:
    local_ids, offsets = unpack_ragged(routed["lists"])
    is_member = np.zeros((_LISTS_PER_BUCKET, len(routed)), bool)
    is_member[local_ids, offsets_to_row_indices(offsets)] = True
    return is_member


def _exact_neighbours(vectors: DataFrame, queries: Vectors, k: int) -> DataFrame:
    """Find the exact nearest neighbours of a small set of queries by brute force."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        top_k = []
        for batch in batches:
            indexed = Vectors.of(batch, queries.values.shape[1])
            candidates = select_top_k_candidates(
                queries, indexed, queries.values @ indexed.values.T, k
            )
            top_k = [Candidates.best_of([*top_k, candidates], k)]
        yield from (candidates.packed() for candidates in top_k)

    return rank_candidates(vectors.mapInArrow(scan, CANDIDATES_SCHEMA), k)
