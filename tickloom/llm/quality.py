"""A quality classifier: an additive model over capitalisation, symbol and repetition features."""

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, xxhash64

from tickloom.llm.additive import AdditiveModel, fit_additive_model
from tickloom.llm.arrays import (
    sizes_to_offsets,
    offsets_to_row_indices,
    slices_by_size,
    unpack_ragged,
)
from tickloom.llm.corpus import text_or_empty
from tickloom.llm.words import distinct, shingles, hash_words

_BYTE_CLASSES = {
    "lower_case": string.ascii_lowercase,
    "upper_case": string.ascii_uppercase,
    "digits": string.digits,
    "spaces": " \t",
    "line_ends": "\n",
    "full_stops": ".",
    "commas": ",;:",
    "exclamations": "!?",
    "separators": "|/\\-_=",
    "symbols": "#$%&*+<>@^~{}[]",
}
FEATURES = (
    *_BYTE_CLASSES,
    "other_bytes",
    "log_bytes",
    "bytes_per_word",
    "distinct_words",
    "distinct_trigrams",
    "doubled_words",
)

_SLICE_BYTES = 2**21


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return one row of ``FEATURES`` per full text. Byte classes are fractions of its length."""
    slices = [
        _extract_slice_features(chunk) for chunk in slices_by_size(texts, _SLICE_BYTES)
    ]
    return np.vstack([np.empty((0, len(FEATURES))), *slices])


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    sample_rows: int = 50_000,
) -> AdditiveModel:
    """Fit a classifier for the 0/1 ``label_col`` of ``labels``, joined to ``docs`` on ``doc_id``.

    Training uses at most ``sample_rows`` labelled documents, those with the smallest id hashes.
    Only their features are collected to the driver. Null labels and labels without a matching
    document are ignored. If a document has several labels, the lowest is used.
    """
    binary_labels = labels.select(
        "doc_id", (col(label_col).cast("int") > 0).cast("double").alias("label")
    )
    sample = (
        binary_labels.dropna()
        .join(docs.select("doc_id"), "doc_id", "left_semi")
        .groupBy("doc_id")
        .agg(F.min("label").alias("label"))
        .orderBy(xxhash64("doc_id"))
        .limit(sample_rows)
    )
    texts = docs.select("doc_id", text_or_empty().alias("text"))
    labelled = texts.join(broadcast(sample), "doc_id").select("label", "text")
    schema = ", ".join(f"{name} double" for name in ("label", *FEATURES))
    table = (
        labelled.mapInArrow(_extract_labelled_features, schema)
        .limit(sample_rows)
        .toArrow()
    )
    columns = np.array([column.to_numpy() for column in table.columns])
    columns = columns[:, np.lexsort(columns)]
    return fit_additive_model(columns[1:].T, columns[0])


def score_quality(docs: DataFrame, model: AdditiveModel) -> DataFrame:
    """Add a ``score`` column with the probability of label 1, based only on each row's full text.

    A null text is scored as an empty string, whose features are all zero. Identical texts get
    identical scores, and an existing ``score`` column is replaced.
    """

    @arrow_udf("double")
    def predict_probability(texts: pa.Array) -> pa.Array:
        return pa.array(model.probabilities(extract_text_features(texts)))

    return docs.withColumn("score", predict_probability(text_or_empty()))


def _extract_labelled_features(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        columns = [batch["label"], *extract_text_features(batch["text"]).T]
        yield pa.record_batch(columns, ["label", *FEATURES])


def _extract_slice_features(texts: pa.Array) -> np.ndarray:
    data, offsets = unpack_ragged(texts)
    sizes, words = np.diff(offsets), hash_words(texts)
    trigrams = shingles(words, 3)
    repeats_previous = np.append(words.keys == np.roll(words.keys, 1), False)
    repeats_previous[words.offsets] = False
    return np.column_stack(
        [
            _count_byte_classes(data, offsets) / np.maximum(sizes, 1)[:, None],
            np.log1p(sizes),
            np.log1p(sizes / np.maximum(words.sizes, 1)),
            distinct(words).sizes / np.maximum(words.sizes, 1),
            distinct(trigrams).sizes / np.maximum(trigrams.sizes, 1),
            np.diff(sizes_to_offsets(repeats_previous)[words.offsets])
            / np.maximum(words.sizes, 1),
        ]
    )


def _count_byte_classes(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    num_classes = len(_BYTE_CLASSES) + 1
    byte_to_class = np.full(256, num_classes - 1, np.uint8)
    for class_id, members in enumerate(_BYTE_CLASSES.values()):
        byte_to_class[list(members.encode())] = class_id
    counts = np.zeros((len(offsets) - 1) * num_classes, np.int64)
    for start in range(0, len(data), _SLICE_BYTES):
        chunk = data[start : start + _SLICE_BYTES]
        rows = offsets_to_row_indices(np.clip(offsets - start, 0, len(chunk)))
        counts += np.bincount(
            rows * num_classes + byte_to_class[chunk], minlength=len(counts)
        )
    return counts.reshape(-1, num_classes)
