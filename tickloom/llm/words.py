"""Compute 64-bit hashes of the words and word shingles in a text column."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from tickloom.llm.arrays import sizes_to_offsets, concat_ranges, mix_bits


class Hashes(NamedTuple):
    """A ragged array of hashes, where the hashes of text ``i`` start at ``offsets[i]``."""

    keys: np.ndarray
    offsets: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)


def hash_words(texts: pa.Array) -> Hashes:
    """Lowercase ASCII letters, split on ASCII whitespace and hash each text's words in order."""
    trimmed = pc.ascii_trim_whitespace(pc.ascii_lower(texts))
    words = pc.ascii_split_whitespace(pc.if_else(pc.equal(trimmed, ""), None, trimmed))
    encoded = words.flatten().dictionary_encode()
    vocabulary = encoded.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(map(xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary))
    word_counts = pc.list_value_length(words).fill_null(0).to_numpy()
    return Hashes(hashes[encoded.indices.to_numpy()], sizes_to_offsets(word_counts))


def shingles(words: Hashes, width: int) -> Hashes:
    """Hash every shingle of ``width`` words. A shorter, non-empty text yields a single shingle."""
    counts = np.where(words.sizes > 0, np.maximum(words.sizes - width + 1, 1), 0)
    padded = np.insert(words.keys, np.repeat(words.offsets[1:], width - 1), 0)
    hashes = np.zeros(max(len(padded) - width + 1, 0), np.uint64)
    for offset in range(width):
        hashes = mix_bits(hashes + padded[offset : offset + len(hashes)])
    starts = words.offsets[:-1] + (width - 1) * np.arange(len(counts))
    return Hashes(hashes[concat_ranges(starts, counts)], sizes_to_offsets(counts))


def distinct(hashes: Hashes) -> Hashes:
    """Return each text's distinct hashes in ascending order."""
    keys = hashes.keys.copy()
    bounds = hashes.offsets.tolist()
    for start, stop in zip(bounds[:-1], bounds[1:], strict=True):
        keys[start:stop].sort()
    is_first = np.ones(len(keys) + 1, bool)
    is_first[1:-1] = keys[1:] != keys[:-1]
    is_first[hashes.offsets] = True
    unique_indices = np.flatnonzero(is_first[:-1])
    return Hashes(keys[unique_indices], np.searchsorted(unique_indices, hashes.offsets))
