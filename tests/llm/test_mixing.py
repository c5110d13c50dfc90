"""Test exponent selection and sampling proportions in temperature-based source mixing."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import length

from tests.llm.texts import documents, random_text
from tickloom.llm.corpus import read_corpus
from tickloom.llm.mixing import choose_exponent, mix_sources, build_mixing_schedule
from tickloom.llm.queries import source_mixture

SOURCE_DOCUMENTS_SCHEMA = "doc_id long, text string, source string"
TOKENS = np.array([100.0, 900, 20_000])
SOURCES = np.array([3.0, 1, 1])


@pytest.fixture(scope="module")
def skewed(spark):
    sources = ["web"] * 3000 + ["books"] * 600 + [None] * 150
    rows = [(i, "word " * (1 + i % 19), source) for i, source in enumerate(sources)]
    return documents(spark, rows, SOURCE_DOCUMENTS_SCHEMA)


def expected_source_weights(exponent: float) -> np.ndarray:
    raw_weights = np.repeat(TOKENS, SOURCES.astype(int)) ** exponent
    return raw_weights / raw_weights.sum()


def tokens_by_source(samples) -> Counter:
    totals = Counter()
    for sample in samples:
        totals[sample.source] += sample.n_tokens
    return totals


def test_exponent_meets_entropy_target_unless_limited_by_max_epochs():
    uncapped_weights = expected_source_weights(
        choose_exponent(TOKENS, SOURCES, 1, 0.8, 1000)
    )
    assert -(uncapped_weights * np.log(uncapped_weights)).sum() == pytest.approx(
        0.8 * np.log(5)
    )
    capped_weights = expected_source_weights(
        choose_exponent(TOKENS, SOURCES, 1, 0.8, 4)
    )
    assert capped_weights[0] * (TOKENS @ SOURCES) / TOKENS[0] == pytest.approx(4)
    assert choose_exponent(TOKENS, SOURCES, 1, 0.1, 4) == 1
    assert choose_exponent(TOKENS, SOURCES, 1, 1, 1000) == pytest.approx(0, abs=1e-6)


def test_samples_match_source_weights_overall_and_early_in_schedule(skewed):
    samples = build_mixing_schedule(skewed, budget=1.2, max_epochs=3.5).collect()
    totals = Counter()
    for row in skewed.collect():
        totals[row.source] += len(row.text.split())
    raw_weights = {
        source: total ** samples[0].exponent for source, total in totals.items()
    }
    sampled_tokens = tokens_by_source(samples)
    early_tokens = tokens_by_source(s for s in samples if s.progress <= 0.1)
    for source, weight in raw_weights.items():
        quota = 1.2 * totals.total() * weight / sum(raw_weights.values())
        assert (
            abs(sampled_tokens[source] - quota) <= 10
            and abs(early_tokens[source] - quota / 10) <= 10
        )
    assert sampled_tokens[None] / totals[None] == pytest.approx(3.5, abs=0.01)
    assert len({(sample.doc_id, sample.epoch) for sample in samples}) == len(samples)
    assert set(Counter(s.doc_id for s in samples if s.source is None).values()) == {
        3,
        4,
    }
    sorted_samples = sorted(
        (s for s in samples if s.source is None), key=lambda sample: sample.progress
    )
    first_epoch, second_epoch = (
        [s.doc_id for s in sorted_samples if s.epoch == epoch] for epoch in (0, 1)
    )
    assert sorted(first_epoch) == sorted(second_epoch) and first_epoch != second_epoch


def test_sampling_depends_on_seed_but_not_partitioning(skewed):
    def sample_doc_ids(docs, seed: int) -> list:
        mixed = mix_sources(
            docs, budget=0.5, max_epochs=1, tokens=length("text"), seed=seed
        )
        return sorted(row.doc_id for row in mixed.select("doc_id").collect())

    ids = sample_doc_ids(skewed, 1)
    assert ids == sample_doc_ids(skewed.repartition(5), 1) != sample_doc_ids(skewed, 2)
    assert len(ids) == len(set(ids))


def test_sample_corpus_mixture_meets_token_budget(spark, sample_corpus):
    docs = read_corpus(spark, sample_corpus).collect()
    total_words = sum(len(doc.text.encode().split()) for doc in docs)
    sampled_tokens = tokens_by_source(source_mixture(spark, sample_corpus).collect())
    assert len(sampled_tokens) == 20 and sampled_tokens.total() == pytest.approx(
        1.5 * total_words, rel=0.01
    )


def test_handles_edge_case_rows_and_empty_tables(spark):
    valid_rows = [
        (1, "a b", "s"),
        (1, "a b", "s"),
        (None, "c", "s"),
        (2, random_text(0, 50_000), "s"),
    ]
    docs = documents(
        spark,
        [*valid_rows, (3, None, "s"), (4, " ", "blank"), (5, "", None)],
        SOURCE_DOCUMENTS_SCHEMA,
    )
    mixed = mix_sources(docs, budget=2)
    assert mixed.dtypes == docs.dtypes
    assert Counter(row[:3] for row in mixed.collect()) == Counter(valid_rows * 2)
    assert mix_sources(documents(spark, [], SOURCE_DOCUMENTS_SCHEMA)).collect() == []
    with pytest.raises(ValueError):
        build_mixing_schedule(docs, budget=5, max_epochs=4)
