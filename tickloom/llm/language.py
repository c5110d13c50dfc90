"""Language identification using prediction by partial matching (PPM).

Each language has a tree of byte contexts with next-byte counts. A text is assigned to the language
whose tree encodes it in the fewest bits.

An n-gram of up to seven bytes is packed into an integer: a sentinel 1 bit followed by its bytes.
The empty context is therefore 1, and shifting out an n-gram's last byte gives that byte's context.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    arrow_udf,
    col,
    count,
    desc,
    get,
    greatest,
    lit,
    pmod,
    row_number,
    struct,
    when,
    xxhash64,
)

from tickloom.llm.arrays import unpack_ragged
from tickloom.llm.corpus import carried, text_or_empty

UNDETERMINED = "und"

_ROOT_CONTEXT = 1
_SLAB_BYTES = 2**21
_SAMPLE_RESOLUTION = 2**40
_ADDED_COLUMNS = ("lang_pred", "score", "bits_per_byte")


class ContextTree:
    """A static PPM model of one language, using escape method C and full exclusion.

    In a context with ``total`` observations of ``n_distinct`` distinct bytes, a byte has
    probability ``count / (total + n_distinct)``; the remainder is the probability of escaping to
    the next shorter context. After an escape, bytes seen in the longer context are excluded from
    the shorter context's total. These are the same for every text, so the correction is
    precomputed as part of the escape cost.
    """

    def __init__(self, ngrams: np.ndarray, counts: np.ndarray):
        """Build the tree. ``ngrams`` must also contain the suffixes of each n-gram."""
        order = np.argsort(ngrams)
        self._strings = ngrams[order]
        counts = counts[order].astype(float)
        self._contexts, context_ids = np.unique(self._strings >> 8, return_inverse=True)
        n_distinct = np.bincount(context_ids)
        mass = np.bincount(context_ids, counts) + n_distinct
        self._byte_bits = np.log2(mass[context_ids] / counts)

        non_root = self._strings >> 8 != _ROOT_CONTEXT
        suffix_indices = np.searchsorted(
            self._strings, _without_first_byte(self._strings[non_root])
        )
        excluded_prob = np.bincount(
            context_ids[non_root],
            (counts / mass[context_ids])[suffix_indices],
            len(mass),
        )
        self._escape_bits = np.log2(mass / n_distinct) + np.log2(1 - excluded_prob)
        self._unseen_bits = np.log2(max(256 - np.count_nonzero(~non_root), 1))

    def bits(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the code length of each n-gram's last byte, given the preceding bytes."""
        bits = np.zeros(len(ngrams))
        pending = np.arange(len(ngrams))
        while len(pending):
            indices, is_known = _search_sorted(self._strings, ngrams)
            bits[pending[is_known]] += self._byte_bits[indices[is_known]]
            pending = pending[~is_known]
            ngrams = ngrams[~is_known]
            indices, has_context = _search_sorted(self._contexts, ngrams >> 8)
            bits[pending[has_context]] += self._escape_bits[indices[has_context]]
            at_root = ngrams >> 8 == _ROOT_CONTEXT
            bits[pending[at_root]] += self._unseen_bits
            pending = pending[~at_root]
            ngrams = _without_first_byte(ngrams[~at_root])
        return bits


@dataclass(frozen=True)
class LanguageModel:
    """A context tree for each language, with contexts of up to ``order`` bytes."""

    order: int
    trees: dict[str, ContextTree]

    def code_lengths(self, texts: pa.Array) -> np.ndarray:
        """Return code lengths in bits, with one row per text and one column per language."""
        data, offsets = unpack_ragged(texts)
        lengths = np.zeros((len(texts), len(self.trees)))
        for chunk_start, ngrams in _iter_ngram_chunks(data, offsets, self.order):
            encoded = pa.array(ngrams).dictionary_encode()
            unique_ngrams = encoded.dictionary.to_numpy()
            sort_order = np.argsort(unique_ngrams)
            inverse = np.argsort(sort_order)[encoded.indices.to_numpy()]
            bounds = np.clip(offsets - chunk_start, 0, len(ngrams))
            text_indices = np.flatnonzero(np.diff(bounds))
            for column, tree in enumerate(self.trees.values()):
                bits = tree.bits(unique_ngrams[sort_order])[inverse]
                lengths[text_indices, column] += np.add.reduceat(
                    bits, bounds[text_indices]
                )
        return lengths


def fit_language_model(
    docs: DataFrame,
    order: int = 4,
    sample_docs: int = 4_000,
    max_languages: int | None = None,
    max_strings: int | None = None,
) -> LanguageModel:
    """Train on the ``text`` and ``lang`` columns of ``docs``, skipping rows missing either.

    One tree is built per language from a sample of ``sample_docs`` whole documents on average (all
    of them if there are fewer, and always at least one), selected by hashing ``doc_id``. The trees
    keep every n-gram counted, so the model grows with the number of languages.

    Set ``max_strings`` to cap the model size: the limit is split evenly across languages, and each
    keeps its most frequent n-grams. Raises ``ValueError`` if the number of languages exceeds
    ``max_languages`` or ``max_strings``.
    """
    if not 0 <= order <= 6:
        raise ValueError("The order must lie between 0 and 6.")
    labelled = docs.select(
        "doc_id", col("lang").cast("string"), text_or_empty().alias("text")
    )
    labelled = labelled.where(col("lang").isNotNull() & (col("text") != ""))
    sample_key = pmod(xxhash64("doc_id"), lit(_SAMPLE_RESOLUTION)) / _SAMPLE_RESOLUTION
    languages = labelled.groupBy("lang").agg(
        greatest(sample_docs / count("*"), F.min(sample_key))
    )
    sample_rates = dict(sorted(languages.collect()))
    if not sample_rates:
        return LanguageModel(order, {})
    for name, limit in (("max_languages", max_languages), ("max_strings", max_strings)):
        if limit is not None and len(sample_rates) > limit:
            raise ValueError(
                f"{name}={limit} is too small for {len(sample_rates)} labelled languages."
            )

    lang_id = array_position(lit(list(sample_rates)), col("lang")).cast("int") - 1
    counts = (
        labelled.where(sample_key <= get(lit(list(sample_rates.values())), lang_id))
        .select(lang_id.alias("language"), "text")
        .mapInArrow(
            partial(_count_ngrams, order), "language int, string long, count long"
        )
        .groupBy("language", "string")
        .agg(F.sum("count").alias("count"))
    )
    if max_strings is not None:
        counts = _keep_most_frequent(counts, max_strings // len(sample_rates))
    lang_ids, ngrams, ngram_counts = (
        column.to_numpy() for column in counts.toArrow().columns
    )
    lang_masks = (
        (name, lang_ids == lang_id) for lang_id, name in enumerate(sample_rates)
    )
    return LanguageModel(
        order,
        {
            name: ContextTree(ngrams[mask], ngram_counts[mask])
            for name, mask in lang_masks
        },
    )


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``bits_per_byte``, computed from each row's full text only.

    The score is the posterior probability of the predicted language under a uniform prior; ties go
    to the name that sorts first. Text that is null or has no letters gets ``und``, score 0 and
    null ``bits_per_byte``, as does all text if the model has no languages. Duplicate rows get the
    same result, and existing columns with these names are overwritten.
    """
    text = text_or_empty("row.text")
    undetermined = struct(
        lit(UNDETERMINED).alias("lang_pred"),
        lit(0.0).alias("score"),
        lit(None).cast("double").alias("bits_per_byte"),
    )
    predicted = _predict_language(model, text) if model.trees else undetermined
    result = when(text.rlike(r"\p{L}"), predicted).otherwise(undetermined)
    return (
        carried(docs, *_ADDED_COLUMNS)
        .withColumn("found", result)
        .select("row.*", "found.*")
    )


def keep_known_languages(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 2 / 3,
    max_bits_per_byte: float = 8.0,
) -> DataFrame:
    """Return the rows confidently identified as one of the model's languages, unchanged.

    A text is rejected if it is undetermined, if two languages fit it about equally well, or if
    even the best match fails to compress it, as with an unknown script.
    """
    scored = identify_language(carried(docs).withColumn("text", col("row.text")), model)
    is_confident = (col("score") >= min_score) & (
        col("bits_per_byte") <= max_bits_per_byte
    )
    return scored.where(is_confident).select("row.*")


def _predict_language(model: LanguageModel, text: Column) -> Column:
    @arrow_udf("lang_pred string, score double, bits_per_byte double")
    def predict(texts: pa.Array) -> pa.Array:
        lengths = model.code_lengths(texts)
        min_lengths = lengths.min(axis=1)
        languages = pa.array(list(model.trees)).take(lengths.argmin(axis=1))
        scores = 1 / np.exp2(min_lengths[:, None] - lengths).sum(axis=1)
        bits_per_byte = min_lengths / np.maximum(pc.binary_length(texts).to_numpy(), 1)
        return pa.StructArray.from_arrays(
            [languages, scores, bits_per_byte], _ADDED_COLUMNS
        )

    return predict(text)


def _keep_most_frequent(counts: DataFrame, top_k: int) -> DataFrame:
    # A suffix is at least as frequent as its n-gram and packs to a smaller value, so ranks first.
    rank = row_number().over(
        Window.partitionBy("language").orderBy(desc("count"), "string")
    )
    return counts.withColumn("rank", rank).where(col("rank") <= top_k).drop("rank")


def _count_ngrams(
    order: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Count byte n-grams of every length from 1 to ``order + 1``, per language."""
    for batch in batches:
        for language in batch["language"].unique():
            texts = batch["text"].filter(pc.equal(batch["language"], language))
            for _, longest_ngrams in _iter_ngram_chunks(*unpack_ragged(texts), order):
                ngrams, counts = np.unique(longest_ngrams, return_counts=True)
                while len(ngrams):
                    columns = [pa.repeat(language, len(ngrams)), ngrams, counts]
                    yield pa.record_batch(columns, ["language", "string", "count"])
                    non_root = ngrams >> 8 != _ROOT_CONTEXT
                    ngrams, inverse = np.unique(
                        _without_first_byte(ngrams[non_root]), return_inverse=True
                    )
                    counts = np.bincount(inverse, counts[non_root]).astype(np.int64)


def _iter_ngram_chunks(
    data: np.ndarray, offsets: np.ndarray, order: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each chunk's start offset and the packed n-gram ending at each of its bytes.

    An n-gram includes up to ``order`` preceding bytes and never crosses a text boundary.
    """
    for chunk_start in range(0, len(data), _SLAB_BYTES):
        chunk = np.pad(
            data[max(chunk_start - 7, 0) : chunk_start + _SLAB_BYTES],
            (max(7 - chunk_start, 0), 0),
        )
        byte_windows = np.ndarray(len(chunk) - 7, ">i8", chunk, strides=(1,))
        ngrams = _last_bytes(byte_windows.astype(np.int64), order + 1)
        for context_len in reversed(range(order)):
            indices = offsets[:-1] + context_len - chunk_start
            indices = indices[(indices >= 0) & (indices < len(ngrams))]
            ngrams[indices] = _last_bytes(ngrams[indices], context_len + 1)
        yield chunk_start, ngrams


def _last_bytes(ngrams: np.ndarray, size) -> np.ndarray:
    sentinel_bit = np.int64(1) << 8 * size
    return ngrams & (sentinel_bit - 1) | sentinel_bit


def _without_first_byte(ngrams: np.ndarray) -> np.ndarray:
    return _last_bytes(ngrams, np.frexp(ngrams)[1].astype(np.int64) // 8 - 1)


def _search_sorted(
    sorted_keys: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    indices = np.minimum(np.searchsorted(sorted_keys, values), len(sorted_keys) - 1)
    return indices, sorted_keys[indices] == values
