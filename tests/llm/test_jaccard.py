"""Test the Jaccard similarity join against a brute-force pairwise comparison."""

import itertools
import re

import pytest

from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    make_document_rows,
    random_text,
)
from tickloom.llm import jaccard
from tickloom.llm.corpus import read_corpus
from tickloom.llm.jaccard import drop_near_duplicates, cluster_by_jaccard
from tickloom.llm.queries import jaccard_components


def brute_force_jaccard_clusters(
    rows, shingle_size: int, threshold_pct: int
) -> list[tuple]:
    shingles = {}
    for doc_id, text in rows:
        words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
        starts = range(max(len(words) - shingle_size + 1, 1) if words else 0)
        shingles[doc_id] = {
            b" ".join(words[start : start + shingle_size]) for start in starts
        }
    neighbours = {doc_id: [] for doc_id in shingles}
    for a, b in itertools.combinations(shingles, 2):
        overlap = len(shingles[a] & shingles[b])
        if overlap and 100 * overlap >= threshold_pct * (
            len(shingles[a]) + len(shingles[b]) - overlap
        ):
            neighbours[a].append(b)
            neighbours[b].append(a)
    component = {}
    for root in sorted(shingles):
        stack = [root]
        while stack:
            if (doc_id := stack.pop()) not in component:
                component[doc_id] = root
                stack += neighbours[doc_id]
    return sorted(
        (d, len(shingles[d]), component[d], len(neighbours[d])) for d in shingles
    )


def as_tuples(df) -> list[tuple]:
    return sorted(map(tuple, df.collect()))


@pytest.fixture
def compared(monkeypatch) -> list[int]:
    """Record the number of candidate cell pairs verified by each join."""
    original_cell_pairs = jaccard._cell_pairs
    counts = []

    def spy_cell_pairs(*args):
        pairs = original_cell_pairs(*args)
        counts.append(pairs.count())
        return pairs

    monkeypatch.setattr(jaccard, "_cell_pairs", spy_cell_pairs)
    return counts


def test_sample_corpus_clusters_match_brute_force(spark, sample_corpus):
    rows = read_corpus(spark, sample_corpus).select("doc_id", "text").collect()
    assert as_tuples(
        jaccard_components(spark, sample_corpus)
    ) == brute_force_jaccard_clusters(rows, 4, 85)


def test_dense_clusters_chains_and_edge_cases_are_exact_with_small_cells(
    spark, small_blocks, small_tasks
):
    base_text = random_text(0, 150)
    long_text = random_text(1, 40_000)
    chain_words = random_text(2, 400).split()
    boundary_words = random_text(3, 24).split()
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *[base_text] * 30,
        *(replace_random_words(base_text, seed, seed % 5) for seed in range(80)),
        *(" ".join(chain_words[start : start + 100]) for start in range(0, 300, 8)),
        *(" ".join(boundary_words[:length]) for length in (24, 20, 16)),
        *(
            f"{random_text(4, 30)} {random_text(seed + 10, seed % 9)}"
            for seed in range(40)
        ),
        *(long_text, replace_random_words(long_text, 0, 300)),
        *("One Two", "one\x0b\ttwo\n", "one two three", "É", "é", "one two"),
        *("la " * 5, "la " * 50),
    ]
    rows = make_document_rows(texts)
    docs = documents(spark, [*rows, *rows[20:60], (None, base_text)])
    assert as_tuples(
        cluster_by_jaccard(docs, cell_sets=7)
    ) == brute_force_jaccard_clusters(rows, 5, 80)


def test_dense_cluster_is_fully_linked_without_pairwise_comparison(spark, compared):
    base_text = random_text(0, 300)
    rows = make_document_rows(
        [replace_random_words(base_text, seed, 1 + seed % 2) for seed in range(600)]
    )
    clusters = cluster_by_jaccard(documents(spark, rows), cell_sets=20)
    assert as_tuples(clusters) == brute_force_jaccard_clusters(rows, 5, 80)
    assert compared == [0]


def test_documents_sharing_only_boilerplate_are_not_compared(spark, compared):
    rows = make_document_rows(
        [f"{random_text(0, 174)} {random_text(seed + 1, 30)}" for seed in range(300)]
    )
    clusters = cluster_by_jaccard(documents(spark, rows), cell_sets=10)
    assert as_tuples(clusters) == sorted((doc_id, 200, doc_id, 0) for doc_id, _ in rows)
    assert compared == [0]


def test_near_threshold_pairs_match_brute_force_with_many_cells(spark):
    rows = make_document_rows(
        [
            f"{random_text(0, 84)} {random_text(seed + 1, seed // 3)}"
            for seed in range(69)
        ]
    )
    clusters = cluster_by_jaccard(documents(spark, rows), cell_sets=1)
    assert as_tuples(clusters) == brute_force_jaccard_clusters(rows, 5, 80)


def test_keeps_one_row_per_cluster_and_preserves_columns(spark):
    text = random_text(0, 200)
    rows = [
        (5, text),
        (3, replace_random_words(text, 0, 1)),
        (9, text),
        (7, None),
        (8, None),
        (None, "lost"),
    ]
    docs = documents(spark, rows * 2)
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.dtypes == docs.dtypes
    assert sorted(row[:3] for row in deduplicated.collect()) == [
        (*rows[i], "mine") for i in (1, 3, 4)
    ]


def test_empty_table_has_no_clusters(spark):
    assert cluster_by_jaccard(documents(spark, [])).collect() == []


def test_rejects_zero_threshold(spark):
    with pytest.raises(ValueError):
        cluster_by_jaccard(documents(spark, []), threshold=0)
