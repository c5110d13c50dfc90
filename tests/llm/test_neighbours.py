"""Test the posting-list index against brute-force nearest-neighbour search."""

import math
import os

import numpy as np
import pytest
from pyspark.sql.functions import col

from tests.llm.texts import documents
from tickloom.llm.centroids import CentroidGraph
from tickloom.llm.corpus import read_corpus
from tickloom.llm.neighbours import build_index, nearest_neighbours, search
from tickloom.llm.queries import embedding_neighbours

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>"


def brute_force_neighbours(vectors: dict, query_ids, k: int) -> list[tuple]:
    ids = np.array(sorted(vectors))
    matrix = np.array([vectors[vec_id] for vec_id in ids], float)
    rows = []
    for query_id in sorted(query_ids):
        scores = (matrix * np.array(vectors[query_id], float)).sum(axis=1)
        top_k = [i for i in np.lexsort((ids, -scores))[: k + 1] if ids[i] != query_id][
            :k
        ]
        rows += [(query_id, rank, ids[i], scores[i]) for rank, i in enumerate(top_k, 1)]
    return rows


def recall(actual, expected) -> float:
    pairs = [{(row[0], row[2]) for row in rows} for rows in (actual, expected)]
    return len(pairs[0] & pairs[1]) / len(expected)


def make_clustered_vectors(count: int, dim: int = 12) -> np.ndarray:
    rng = np.random.default_rng(0)
    centres = rng.standard_normal((40, dim))
    return centres[rng.integers(40, size=count)] + 0.2 * rng.standard_normal(
        (count, dim)
    )


def test_recall_ranks_and_scores_on_sample_corpus(spark):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    vectors = dict(
        read_corpus(spark, data_dir, "embeddings")
        .select("vec_id", "embedding")
        .collect()
    )
    expected = brute_force_neighbours(
        vectors, [vec_id for vec_id in vectors if vec_id % 20 == 0], 20
    )
    actual = sorted(embedding_neighbours(spark, data_dir).collect())
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    assert recall(actual, expected) >= 0.9
    assert actual == sorted(
        actual, key=lambda row: (row.query_id, -row.score, row.vec_id)
    )
    dot_products = [
        np.dot(vectors[row.query_id], vectors[row.vec_id]) for row in actual
    ]
    assert [row.score for row in actual] == pytest.approx(dot_products, abs=1e-14)


def test_recall_holds_for_varying_norms_and_queries_outside_tuning_sample(spark):
    matrix = make_clustered_vectors(3000) * np.random.default_rng(1).lognormal(
        0, 0.7, (3000, 1)
    )
    vectors = dict(enumerate(matrix.tolist()))
    embeddings = documents(spark, list(vectors.items()), EMBEDDINGS_SCHEMA)
    actual = nearest_neighbours(
        embeddings, embeddings.where(col("vec_id") < 1500), k=10
    ).collect()
    assert recall(actual, brute_force_neighbours(vectors, range(1500), 10)) >= 0.9


def test_tiled_search_is_exact_with_many_duplicate_vectors(spark):
    matrix = make_clustered_vectors(900)
    matrix[::3] = 3 * matrix[0]
    vectors = dict(enumerate(matrix.tolist()))
    embeddings = documents(spark, list(vectors.items()), EMBEDDINGS_SCHEMA)
    index = build_index(embeddings, sample_values=12 * 400)
    actual = search(
        index, embeddings.where(col("vec_id") < 200), 5, ratio=1e30, tile_rows=64
    )
    assert sorted(map(tuple, actual.collect())) == brute_force_neighbours(
        vectors, range(200), 5
    )
    assert index.postings.select("vec_id").distinct().count() == 900


def test_balances_posting_lists_replicates_boundary_points_and_prunes_probes():
    points = make_clustered_vectors(6400).astype(np.float32)
    graph = CentroidGraph(points, 200)
    assignments = graph.lists_for(points, replicas=8, closure=1.3)
    assert np.bincount(assignments[:, 0]).max() < 3 * 32
    assert 1.1 < (assignments >= 0).sum(axis=1).mean() < 4
    probed = {
        pair for batch in graph.probes(points[:500], 2.0, 16) for pair in zip(*batch)
    }
    assert np.mean([(row, assignments[row, 0]) in probed for row in range(500)]) > 0.98
    assert len(probed) < 500 * 20


def test_ignores_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    valid_rows = [
        (1, [1.0, 0.0]),
        (2, [2.0]),
        (2, [2.0]),
        (3, [2.0, 5.0]),
        (4, [-1.0, 1.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [None, 1.0],
        [math.nan, 1.0],
        [-math.inf, 1.0],
    ]
    embeddings = documents(
        spark,
        [*valid_rows, *enumerate(invalid_vectors, 5), (None, [9.0, 9.0])],
        EMBEDDINGS_SCHEMA,
    )
    actual = sorted(
        map(tuple, nearest_neighbours(embeddings, embeddings, k=20).collect())
    )
    assert actual == brute_force_neighbours(
        dict(valid_rows) | {2: [2.0, 0.0]}, [1, 2, 3, 4], 20
    )


@pytest.mark.parametrize(("stored", "asked"), [(0, 1), (1, 0), (1, 1)])
def test_returns_no_rows_without_candidates_or_queries(spark, stored, asked):
    tables = (
        documents(spark, [(1, [1.0])] * count, EMBEDDINGS_SCHEMA)
        for count in (stored, asked)
    )
    assert nearest_neighbours(*tables).collect() == []
