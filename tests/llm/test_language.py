"""Test PPM code lengths against a bytewise reference coder, and accuracy on held-out documents."""

import math
import zlib
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit, when

from tests.llm.texts import EDGE_CASE_TEXTS, documents, random_text
from tickloom.llm import language
from tickloom.llm.corpus import held_out, read_corpus
from tickloom.llm.language import (
    fit_language_model,
    identify_language,
    keep_known_languages,
)
from tickloom.llm.queries import document_languages

LABELLED_SCHEMA = "doc_id long, text string, lang string"
TRAINING_ROWS = [
    *((seed, random_text(seed, 60, "abcdé"), "ab") for seed in range(20)),
    *((seed, random_text(seed, 60, "dxyzü"), "xy") for seed in range(20, 40)),
    *((40, None, "silent"), (41, "unlabelled", None), (42, "a", "ab")),
]


@pytest.fixture(scope="module")
def model(spark):
    return fit_language_model(documents(spark, TRAINING_ROWS, LABELLED_SCHEMA))


def reference_code_length(
    training_texts: list[str], text: str, max_order: int
) -> float:
    context_counts = defaultdict(Counter)
    for data in map(str.encode, training_texts):
        for pos, byte in enumerate(data):
            for order in range(min(max_order, pos) + 1):
                context_counts[data[pos - order : pos]][byte] += 1
    bits, data = 0.0, text.encode()
    for pos, byte in enumerate(data):
        excluded = set()
        for order in reversed(range(min(max_order, pos) + 1)):
            if counts := context_counts.get(data[pos - order : pos]):
                total = len(counts) + sum(
                    n for b, n in counts.items() if b not in excluded
                )
                bits += math.log2(total / counts.get(byte, len(counts)))
                if byte in counts:
                    break
                excluded |= set(counts)
        else:
            bits += math.log2(256 - len(excluded))
    return bits


def test_code_lengths_match_reference_ppm_with_exclusion(model, monkeypatch):
    monkeypatch.setattr(language, "_SLAB_BYTES", 50)
    texts = [
        random_text(90, 40, "abcdé"),
        *EDGE_CASE_TEXTS[1:],
        "ab",
        "",
        random_text(91, 40, "abxyzq"),
    ]
    lengths = model.code_lengths(pa.array(texts))
    assert list(model.trees) == ["ab", "xy"]
    for lang_idx, label in enumerate(model.trees):
        training_texts = [text for _, text, lang in TRAINING_ROWS if lang == label]
        assert lengths[:, lang_idx] == pytest.approx(
            [reference_code_length(training_texts, t, 4) for t in texts]
        )


def test_classifies_held_out_documents_without_training_on_them(
    spark, sample_corpus, tmp_path
):
    docs = read_corpus(spark, sample_corpus)
    corrupted_label = when(held_out(), "misleading").otherwise(col("lang"))
    docs.withColumn("lang", corrupted_label).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    true_labels = dict(docs.select("doc_id", "lang").collect())
    predictions = document_languages(spark, str(tmp_path)).collect()
    assert sorted(row.doc_id for row in predictions) == sorted(true_labels)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in predictions
    )
    assert all(
        0 <= row.score <= 1 and row.lang_pred != "misleading" for row in predictions
    )
    is_correct = [
        row.lang_pred == true_labels[row.doc_id] for row in predictions if row.held_out
    ]
    assert sum(is_correct) / len(is_correct) > 0.97


def test_texts_without_letters_are_undetermined_and_full_text_is_scored(spark, model):
    mixed_language_text = (
        f"{random_text(1, 5000, 'abcdé')} {random_text(2, 400_000, 'dxyzü')}"
    )
    rows = [
        *enumerate([None, "", " \n", "12 !! 🙂", mixed_language_text]),
        (None, "abcd abba"),
    ]
    docs = documents(spark, rows * 2).withColumn("score", lit("stale"))
    predictions = {
        (row.doc_id, row.lang_pred) for row in identify_language(docs, model).collect()
    }
    assert predictions == {
        (0, "und"),
        (1, "und"),
        (2, "und"),
        (3, "und"),
        (4, "xy"),
        (None, "ab"),
    }


def test_keeps_only_confident_predictions_and_leaves_rows_unchanged(spark, model):
    rows = [
        (1, random_text(7, 30, "abcdé")),
        (2, None),
        (3, "4711"),
        (4, "語の列" * 20),
        (5, "d"),
    ]
    docs = documents(spark, rows).withColumn("score", lit("mine"))
    assert (
        keep_known_languages(docs, model).collect()
        == docs.where("doc_id = 1").collect()
    )


def test_pruned_model_scores_and_breaks_ties_alphabetically(spark):
    duplicate_docs = documents(
        spark,
        [(1, random_text(0, 50), "zz"), (2, random_text(0, 50), "aa")],
        LABELLED_SCHEMA,
    )
    predictions = identify_language(
        duplicate_docs, fit_language_model(duplicate_docs, max_strings=100)
    ).collect()
    assert [(row.lang_pred, row.score) for row in predictions] == [("aa", 0.5)] * 2


def test_pruning_preserves_rare_languages(spark):
    rows = [(seed, random_text(seed, 2000, "abcd"), "ab") for seed in range(20)]
    docs = documents(
        spark, [*rows, (20, random_text(20, 8, "wxyz"), "xy")], LABELLED_SCHEMA
    )
    pruned_model = fit_language_model(docs, max_strings=400)
    unseen_docs = documents(
        spark, [(1, random_text(21, 30, "abcd")), (2, random_text(22, 30, "wxyz"))]
    )
    predictions = (
        identify_language(unseen_docs, pruned_model)
        .select("doc_id", "lang_pred")
        .collect()
    )
    assert dict(predictions) == {1: "ab", 2: "xy"}
    assert keep_known_languages(unseen_docs, pruned_model).count() == 2


def test_fits_a_tree_for_every_labelled_language(spark):
    rows = [(seed, random_text(seed, 5), f"l{seed:03}") for seed in range(300)]
    rows += [(None, "abc", "without_ids")] * 500
    fitted_model = fit_language_model(
        documents(spark, rows, LABELLED_SCHEMA), sample_docs=1
    )
    assert list(fitted_model.trees) == sorted({lang for *_, lang in rows})


@pytest.mark.parametrize("limit", ["max_languages", "max_strings"])
def test_rejects_limit_too_low_for_all_languages(spark, limit):
    with pytest.raises(ValueError, match=limit):
        fit_language_model(
            documents(spark, TRAINING_ROWS, LABELLED_SCHEMA), **{limit: 1}
        )


def test_empty_training_set_predicts_undetermined(spark, model):
    empty_docs = documents(spark, [], LABELLED_SCHEMA)
    (row,) = identify_language(
        documents(spark, [(1, "abc")]), fit_language_model(empty_docs)
    ).collect()
    assert (row.lang_pred, row.score) == ("und", 0)
    assert identify_language(empty_docs, model).collect() == []
