"""Tests for the additive model on known functions and the classifier on held-out documents."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit, when

from tests.llm.texts import EDGE_CASE_TEXTS, documents, random_text
from tickloom.llm.additive import fit_additive_model
from tickloom.llm.corpus import held_out, read_corpus
from tickloom.llm.quality import (
    FEATURES,
    fit_quality_model,
    score_quality,
    extract_text_features,
)
from tickloom.llm.queries import quality_scores

LABELS_SCHEMA = "doc_id long, quality int"


def test_learns_interaction_only_with_pairwise_term():
    x_train, x_test = np.random.default_rng(0).uniform(-1, 1, (2, 4000, 4))
    y_train, y_test = ((x[:, 1] * x[:, 3] > 0).astype(float) for x in (x_train, x_test))
    baseline, pairwise = (
        fit_additive_model(x_train, y_train, pairs=pairs) for pairs in (0, 1)
    )
    assert pairwise.terms[-1].features == (1, 3)
    assert np.mean(baseline.probabilities(x_test).round() == y_test) < 0.6
    assert np.mean(pairwise.probabilities(x_test).round() == y_test) > 0.95


def test_learns_nonlinear_effect_with_calibrated_probabilities():
    rng = np.random.default_rng(1)
    features = rng.uniform(-2, 2, (20_000, 2))
    probabilities = 1 / (1 + np.exp(features[:, 0] ** 2 - 1.5))
    model = fit_additive_model(
        features, (rng.random(20_000) < probabilities).astype(float)
    )
    assert np.abs(model.probabilities(features) - probabilities).mean() < 0.03


def test_features_are_independent_of_other_texts_in_batch():
    texts = [
        "GO go go on!",
        "on",
        *EDGE_CASE_TEXTS[1:],
        random_text(0, 500_000),
        "on on",
    ]
    batched = extract_text_features(pa.array(texts))
    assert (
        batched
        == np.vstack([extract_text_features(pa.array([text])) for text in texts])
    ).all()
    first_row = dict(zip(FEATURES, batched[0], strict=True))
    ratios = [
        first_row[name] for name in ("upper_case", "distinct_words", "doubled_words")
    ]
    assert ratios == pytest.approx([2 / 12, 2 / 4, 2 / 4])


def test_predicts_held_out_labels_without_leakage(spark, sample_corpus, tmp_path):
    labels = read_corpus(spark, sample_corpus, "labels")
    flipped = when(held_out(), 1 - col("quality")).otherwise(col("quality"))
    labels.withColumn("quality", flipped).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    read_corpus(spark, sample_corpus).write.parquet(str(tmp_path / "documents.parquet"))
    scored = sorted(quality_scores(spark, sample_corpus).collect())
    assert scored == sorted(quality_scores(spark, str(tmp_path)).collect())
    assert len(scored) == 1000 and all(
        row.predicted == (row.score >= 0.7) for row in scored
    )
    expected = dict(labels.where(held_out()).select("doc_id", "quality").collect())
    correct = [
        row.predicted == expected[row.doc_id]
        for row in scored
        if row.doc_id in expected
    ]
    assert sum(correct) / len(correct) > 0.95


@pytest.mark.parametrize(
    "labels", [[], [(1, 1)], [(1, 1), (1, 0), (2, None), (None, 1), (3, 1), (99, 0)]]
)
def test_scores_every_row_with_edge_case_texts_and_labels(spark, labels):
    docs = documents(spark, [*enumerate(EDGE_CASE_TEXTS), (None, "no id")] * 2)
    model = fit_quality_model(docs, documents(spark, labels, LABELS_SCHEMA))
    scored = score_quality(docs.withColumn("score", lit("stale")), model).collect()
    scores = {(row.doc_id, row.score) for row in scored}
    assert len(scored) == 2 * len(scores) and all(0 < score < 1 for _, score in scores)
    assert dict(scores)[0] == dict(scores)[1]
    assert score_quality(documents(spark, []), model).collect() == []
