"""Approximate passage matching within an edit budget, using a q-gram filter and banded alignment.

By the q-gram lemma, a substring of ``m`` characters that occurs with at most ``e`` edits shares at
least ``m + 1 - q * (e + 1)`` of its q-grams with that occurrence, all on ``e + 1`` adjacent
diagonals. Hits in each band of diagonals are counted in a sliding window over the passage. Only
bands with a window that reaches this threshold are aligned, and there are no false negatives.

If a substring is within the error rate, so is one of its halves. Substrings of twice the minimum
length or more therefore do not need to be searched for.
"""

from collections.abc import Iterator, Sequence

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tickloom.llm.arrays import (
    reduce_windows,
    sizes_to_offsets,
    concat_ranges,
    offsets_to_row_indices,
    run_offsets,
    window_hashes,
)

_MAX_QGRAM_LENGTH = 8
_SHORT_QGRAM_LENGTH = 4
_SPACE = ord(" ")
# Sentinels outside the Unicode range that never match: the text separator and passage padding.
_GAP, _PADDING = 0x110000, 0x110001
_SLAB_CHARS = 2**17
_HITS_PER_SORT = 2**20
_BANDS_PER_ALIGNMENT = 2**5
_BIN_BITS = 32


def normalise_texts(
    texts: Sequence[str], gap: int = 1
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of the texts and the start offset of each text.

    Texts are delimited by ``gap`` separators. Letters are lower-cased, and each run of spaces and
    control characters is collapsed to one space.
    """
    lowered = [text.lower().strip() for text in texts]
    separator = "." * gap
    joined = separator + separator.join(lowered) + separator
    chars = np.maximum(np.frombuffer(joined.encode("utf-32-le"), np.uint32), _SPACE)
    starts = sizes_to_offsets([len(text) + gap for text in lowered]) + gap
    chars[concat_ranges(starts - gap, np.full(len(starts), gap))] = _GAP
    is_space = chars == _SPACE
    extra_spaces = np.flatnonzero(is_space[1:] & is_space[:-1])
    return (
        np.delete(chars, extra_spaces),
        (starts - np.searchsorted(extra_spaces, starts))[:-1],
    )


class PassageIndex:
    """A positional q-gram index of normalised passages, with their edit budgets.

    A match may cover any substring of a passage with at least ``min_match_chars`` characters. If
    the passage is shorter, or no minimum is given, the whole passage must match.
    """

    def __init__(
        self,
        passages: Sequence[np.ndarray],
        error_rate: float,
        min_match_chars: int | None = None,
    ):
        self._error_rate = error_rate
        self.sizes = np.array([len(passage) for passage in passages])
        self._chars = np.full(
            (len(passages), self.sizes.max() + 1), _PADDING, np.uint32
        )
        lengths = np.arange(self._chars.shape[1])
        self._chars[lengths < self.sizes[:, None]] = np.concatenate(passages)
        min_lengths = np.minimum(self.sizes, min_match_chars or self.sizes)
        self._longest = np.minimum(self.sizes, 2 * min_lengths - 1)
        allowed_edits = (lengths * error_rate + 1e-9).astype(np.int64)
        self.budgets = allowed_edits[self._longest]
        self._most_edits = int(self.budgets.max())
        # For each passage and edit count, the minimum match length that allows that many edits.
        edits = np.minimum(np.arange(self._most_edits + 1), self.budgets[:, None])
        self._least = np.maximum(
            np.searchsorted(allowed_edits, edits), min_lengths[:, None]
        )
        # Use the largest q that keeps the lemma's threshold above an eighth of every match length.
        q = np.clip(
            ((self._least - self._least // 8) // (edits + 1)).min(axis=1),
            1,
            _MAX_QGRAM_LENGTH,
        )
        self._needed = (self._least + 1 - q[:, None] * (edits + 1)).min(axis=1)
        self._bin_shift = self._most_edits.bit_length()
        self._tables = [
            _GramTable(self._chars, self.sizes, np.flatnonzero(q == size), int(size))
            for size in np.unique(q)
        ]

    def search(self, texts: Sequence[str]) -> np.ndarray:
        """Return a (text, passage, minimum edits) row for each pair that matches within budget."""
        chars, starts = normalise_texts(texts, gap=self._most_edits + 1)
        bounds = np.concatenate([[0], starts[1:], [len(chars)]])
        bands = [np.empty((0, 2), np.int64)]
        for table in self._tables:
            bands += self._crowded_bands(table, chars, bounds)
        bands = np.unique(np.concatenate(bands), axis=0)
        matches = [np.empty((0, 3), np.int64)]
        for start in range(0, len(bands), _BANDS_PER_ALIGNMENT):
            matches += self._align(
                chars, bounds, *bands[start:][:_BANDS_PER_ALIGNMENT].T
            )
        return _keep_best_matches(np.concatenate(matches))

    def _crowded_bands(
        self, table: "_GramTable", chars: np.ndarray, bounds: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield the (band, text) rows that reach the hit threshold.

        A band is a passage and two adjacent bins of diagonals. The text is read in chunks that
        overlap by the longest possible match. A chunk with too many hits for one sort is halved.
        """
        overlap = int(self._longest.max()) + self._most_edits
        min_hits = int(self._needed[table.passages].min())
        chunks = [(offset, _SLAB_CHARS) for offset in range(0, len(chars), _SLAB_CHARS)]
        while chunks:
            offset, size = chunks.pop()
            positions, entry_starts, counts = table.look_up(
                chars[offset : offset + size + overlap]
            )
            if counts.sum() > _HITS_PER_SORT and size > overlap:
                chunks += [(offset, size // 2), (offset + size // 2, size // 2)]
                continue
            entries = concat_ranges(entry_starts, counts)
            text_pos = np.repeat(positions + offset, counts)
            passage_pos = table.place[entries]
            diagonals = text_pos + self._chars.shape[1] - passage_pos
            bin_keys = (
                table.passage[entries] << _BIN_BITS | diagonals >> self._bin_shift
            )
            hits = np.sort(bin_keys)
            dense = np.flatnonzero(
                hits[min_hits - 1 :] - hits[: max(len(hits) - min_hits + 1, 0)] <= 1
            )
            if len(dense):
                bins = np.unique(hits[dense])
                band_starts = np.searchsorted(hits, bins)
                band_counts = np.searchsorted(hits, bins + 2) - band_starts
                hit_indices = np.argsort(bin_keys)[
                    concat_ranges(band_starts, band_counts)
                ]
                text = np.searchsorted(bounds, text_pos[hit_indices], "right") - 1
                yield self._crowded_windows(
                    np.repeat(bins, band_counts), passage_pos[hit_indices], text
                )

    def _crowded_windows(
        self, band: np.ndarray, pos: np.ndarray, text: np.ndarray
    ) -> np.ndarray:
        """Return the (band, text) rows with enough hits in a window of the maximum match length."""
        order = np.lexsort((pos, band))
        band = band[order]
        pos = pos[order]
        text = text[order]
        passage = band >> _BIN_BITS
        keys = offsets_to_row_indices(run_offsets(band)) << 32 | pos
        window_counts = np.searchsorted(
            keys, keys + self._longest[passage]
        ) - np.arange(len(keys))
        is_candidate = window_counts >= self._needed[passage]
        rows = np.column_stack([band[is_candidate], text[is_candidate]])
        return rows[np.diff(rows, axis=0, prepend=-1).any(axis=1)]

    def _align(
        self, chars: np.ndarray, bounds: np.ndarray, band: np.ndarray, text: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield (text, passage, minimum edits) rows for the bands that contain a match.

        For each diagonal and start position in the passage, ``furthest`` holds the furthest
        position an alignment reaches with the edits allowed so far. Applying edits only at
        mismatches preserves optimality.
        """
        passage, bin_index = np.divmod(band, 1 << _BIN_BITS)
        starts = np.arange(self.sizes[passage].max() + 1, dtype=np.int32)
        width = (1 << self._bin_shift) + 2 * self._most_edits
        min_diagonal = (
            (bin_index << self._bin_shift) - self._chars.shape[1] - self._most_edits
        )
        positions = min_diagonal[:, None] + np.arange(len(starts) + width - 1)
        in_bounds = (positions >= bounds[text, None]) & (
            positions < bounds[text + 1, None]
        )
        text_chars = np.where(in_bounds, chars.take(positions, mode="clip"), _GAP)
        passage_chars = self._chars[passage, None, : len(starts)]
        is_mismatch = (
            sliding_window_view(text_chars, len(starts), axis=1) != passage_chars
        )
        active = self._has_enough_short_grams(is_mismatch, passage)
        if not active.any():
            return
        text, passage = text[active], passage[active]
        stops = np.where(is_mismatch[active], starts, starts[-1])
        furthest = stops = np.minimum.accumulate(stops[..., ::-1], axis=2)[..., ::-1]
        for edits in range(self._most_edits + 1):
            ends = np.minimum(furthest.max(axis=1), self.sizes[passage, None])
            is_match = (ends - starts).max(axis=1) >= self._least[passage, edits]
            yield np.column_stack([text, passage, np.full(len(text), edits)])[is_match]
            active = ~is_match & (edits < self.budgets[passage])
            if not active.any():
                return
            text = text[active]
            passage = passage[active]
            stops = stops[active]
            furthest = furthest[active]
            # Apply one substitution, deletion or insertion, then the previously allowed edits.
            edited = np.concatenate([furthest[..., 1:], furthest[..., -1:]], axis=2)
            np.maximum(edited[:, 1:, :-1], furthest[:, :-1, 1:], out=edited[:, 1:, :-1])
            np.maximum(edited[:, :-1], furthest[:, 1:], out=edited[:, :-1])
            furthest = np.take_along_axis(edited, stops, axis=2)

    def _has_enough_short_grams(
        self, is_mismatch: np.ndarray, passage: np.ndarray
    ) -> np.ndarray:
        """Reapply the q-gram lemma with short q-grams, which are too frequent to index.

        This filters out candidates that only share a phrase with the passage.
        """
        q = min(_SHORT_QGRAM_LENGTH, int(self._least[passage, 0].min()))
        missing = reduce_windows(is_mismatch.T, q, np.logical_or).all(axis=1).T
        max_miss_rate = q * self._error_rate
        excess = np.zeros((len(passage), missing.shape[1] + 1))
        np.cumsum(missing - max_miss_rate, axis=1, out=excess[:, 1:])
        last_start = np.arange(excess.shape[1]) - (self._least[passage, :1] - q + 1)
        prefix_max = np.take_along_axis(
            np.maximum.accumulate(excess, axis=1), last_start, axis=1
        )
        return (
            (last_start >= 0) & (excess - prefix_max <= max_miss_rate * (q - 1) + 1e-6)
        ).any(axis=1)


def _keep_best_matches(matches: np.ndarray) -> np.ndarray:
    matches = matches[np.lexsort(matches.T[::-1])]
    return matches[run_offsets(matches[:, 0] << 32 | matches[:, 1])[:-1]]


class _GramTable:
    """A q-gram hash table for a subset of passages. Collisions only add hits, which is safe."""

    def __init__(
        self, chars: np.ndarray, sizes: np.ndarray, passages: np.ndarray, q: int
    ):
        counts = sizes[passages] - q + 1
        passage = passages[offsets_to_row_indices(sizes_to_offsets(counts))]
        positions = concat_ranges(np.zeros_like(counts), counts)
        slot_bits = min(len(positions).bit_length() + 4, 22)
        self.passages = passages
        self._q = q
        self._shift = 32 - slot_bits
        slots = self._slots(chars.ravel())[passage * chars.shape[1] + positions]
        order = np.argsort(slots)
        self.passage = passage[order]
        self.place = positions[order].astype(np.int32)
        slot_counts = np.bincount(slots, minlength=1 << slot_bits)
        self._is_used = slot_counts > 0
        self._first = sizes_to_offsets(slot_counts).astype(np.int32)

    def look_up(self, chars: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text positions with hits, and the first entry and entry count for each."""
        slots = self._slots(chars)
        positions = np.flatnonzero(self._is_used[slots])
        slots = slots[positions]
        entry_starts = self._first[slots]
        return positions, entry_starts, self._first[slots + 1] - entry_starts

    def _slots(self, chars: np.ndarray) -> np.ndarray:
        return (window_hashes(chars, self._q) >> self._shift).astype(np.intp)
