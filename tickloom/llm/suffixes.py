"""Sparse suffix arrays: sample suffixes, serialize them as sorted runs and merge the runs.

A *window* is a substring of the minimum duplicate length. Its *anchor* (minimizer) is its leftmost
k-gram with the smallest hash, so identical windows have their anchors at the same offset.
Adjacent windows usually share an anchor and form a *piece*. Each piece is represented by the
suffix starting at its anchor, together with its left context (the bytes before the anchor).
"""

from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from tickloom.llm.arrays import (
    reduce_windows,
    sizes_to_offsets,
    pack_ragged,
    run_offsets,
    mix_bits,
    unpack_ragged,
    window_hashes,
)
from tickloom.llm.loser_tree import merge_sorted_runs

RUN_SCHEMA = (
    "merger int, shared binary, tails binary, depths binary, befores binary, reaches binary, "
    "doc_ids binary, positions binary, settled binary"
)

_SLAB_BYTES = 2**15
_POSITION_MASK = np.uint64(2**32 - 1)


class Pieces(NamedTuple):
    """The anchor hash, anchor position and covered byte range of each piece."""

    keys: np.ndarray
    anchor: np.ndarray
    start: np.ndarray
    stop: np.ndarray

    def take(self, indices) -> "Pieces":
        return Pieces(*(column[indices] for column in self))


class Spans(NamedTuple):
    """Byte ranges within documents."""

    doc_id: np.ndarray
    start: np.ndarray
    stop: np.ndarray

    def merged(self) -> "Spans":
        """Merge overlapping or adjacent spans and return them in sorted order."""
        order = np.lexsort((self.start, self.doc_id))
        doc_id, start, stop = (column[order] for column in self)
        doc_offset = np.unique(doc_id, return_inverse=True)[1] << 32
        max_stop = np.maximum.accumulate(stop + doc_offset)
        is_boundary = np.ones(len(order) + 1, bool)
        is_boundary[1:-1] = (start + doc_offset)[1:] > max_stop[:-1]
        return Spans(
            doc_id[is_boundary[:-1]],
            start[is_boundary[:-1]],
            (max_stop - doc_offset)[is_boundary[1:]],
        )


class Suffixes(NamedTuple):
    """Sampled suffixes with their position, length within the piece (``depth``) and left context.

    ``before`` has one row per suffix: its ``reach`` preceding bytes, reversed and zero-padded.
    """

    doc_id: np.ndarray
    position: np.ndarray
    depth: np.ndarray
    reach: np.ndarray
    before: np.ndarray

    def take(self, indices) -> "Suffixes":
        return Suffixes(*(column[indices] for column in self))

    def spans(self) -> Spans:
        return Spans(
            self.doc_id, self.position - self.reach, self.position + self.depth
        )


def split_into_pieces(
    data: np.ndarray, offsets: np.ndarray, length: int, anchor_bytes: int
) -> Pieces:
    """Assign each window of ``length`` bytes contained in a single text to exactly one piece."""
    parts = [Pieces(np.empty(0, np.uint64), *np.empty((3, 0), np.int64))]
    for base in range(0, len(data) - length + 1, _SLAB_BYTES):
        chunk = data[base : base + _SLAB_BYTES + length - 1]
        hashes = window_hashes(chunk.astype(np.uint64), anchor_bytes)
        ranks = hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
        min_ranks = reduce_windows(ranks, length - anchor_bytes + 1, np.minimum)
        anchors = (min_ranks & _POSITION_MASK).view(np.int64)
        for text_end in (
            offsets[slice(*np.searchsorted(offsets, [base, base + len(chunk)]))] - base
        ):
            anchors[max(text_end - length + 1, 0) : text_end] = -1
        bounds = run_offsets(anchors)
        anchors = anchors[bounds[:-1]]
        starts = base + bounds[:-1]
        stops = base + bounds[1:] + length - 1
        pieces = Pieces(mix_bits(hashes[anchors]), base + anchors, starts, stops)
        parts.append(pieces.take(anchors >= 0))
    return Pieces(*map(np.concatenate, zip(*parts, strict=True)))


def build_sorted_runs(
    data: np.ndarray,
    pieces: Pieces,
    doc_id: np.ndarray,
    position: np.ndarray,
    merger: np.ndarray,
) -> tuple[pa.Table, Spans]:
    """Sort the suffixes of ``pieces`` into one front-coded run per merger.

    Identical pieces are deduplicated, keeping the earliest. The duplicates are returned as spans.
    """
    depth = pieces.stop - pieces.anchor
    reach = pieces.anchor - pieces.start
    suffix_bytes = _padded_rows(data, pieces.anchor, depth)
    left_context = _padded_rows(data[::-1], len(data) - pieces.anchor, reach)
    order = np.lexsort(
        (
            position,
            doc_id,
            reach,
            _strings(left_context),
            depth,
            _strings(suffix_bytes),
            merger,
        )
    )
    suffixes = Suffixes(doc_id, position, depth, reach, left_context).take(order)
    suffix_bytes = suffix_bytes[order]
    merger = merger[order]
    lcp = _common_prefix_lengths(suffix_bytes, suffixes.depth)
    lcp[run_offsets(merger)[:-1]] = 0
    is_duplicate = lcp == suffixes.depth
    is_duplicate &= (
        _common_prefix_lengths(suffixes.before, suffixes.reach) == suffixes.reach
    )

    unique = suffixes.take(~is_duplicate)
    suffix_bytes = suffix_bytes[~is_duplicate]
    lcp = lcp[~is_duplicate]
    run_bounds = run_offsets(merger[~is_duplicate])
    tail_mask = _length_mask(suffix_bytes, unique.depth) & ~_length_mask(
        suffix_bytes, lcp
    )
    context_bytes = unique.before[_length_mask(unique.before, unique.reach)]
    columns = {
        "merger": merger[~is_duplicate][run_bounds[:-1]].astype(np.int32),
        "shared": pack_ragged(lcp.astype(np.uint16), run_bounds),
        "tails": pack_ragged(
            suffix_bytes[tail_mask], sizes_to_offsets(unique.depth - lcp)[run_bounds]
        ),
        "depths": pack_ragged(unique.depth.astype(np.uint16), run_bounds),
        "befores": pack_ragged(
            context_bytes, sizes_to_offsets(unique.reach)[run_bounds]
        ),
        "reaches": pack_ragged(unique.reach.astype(np.uint16), run_bounds),
        "doc_ids": pack_ragged(unique.doc_id, run_bounds),
        "positions": pack_ragged(unique.position.astype(np.uint32), run_bounds),
    }
    return pa.table(columns), suffixes.take(is_duplicate).spans().merged()


class MergedRuns:
    """A sparse suffix array and longest common prefix (LCP) array built from one merger's runs."""

    def __init__(self, runs: pa.Table):
        def unpack_ints(column: str, dtype) -> np.ndarray:
            return unpack_ragged(runs[column], dtype)[0].astype(np.int64)

        run_lcp, run_bounds = unpack_ragged(runs["shared"], np.uint16)
        depth = unpack_ints("depths", np.uint16)
        reach = unpack_ints("reaches", np.uint16)
        left_context = _padded_rows(
            unpack_ragged(runs["befores"])[0], sizes_to_offsets(reach)[:-1], reach
        )
        doc_id = unpack_ints("doc_ids", np.int64)
        position = unpack_ints("positions", np.uint32)
        tails = pack_ragged(
            unpack_ragged(runs["tails"])[0], sizes_to_offsets(depth - run_lcp)
        )
        self._shared = run_lcp.tolist()
        self._tails = tails.to_numpy(zero_copy_only=False).tolist()
        order, merged_lcp = merge_sorted_runs(
            run_bounds.tolist(), self._shared, self._tails
        )
        self._order = np.array(order, np.int64)
        self._common = np.array(merged_lcp, np.int64)
        self.suffixes = Suffixes(doc_id, position, depth, reach, left_context).take(
            self._order
        )

    def repeats(self, length: int) -> tuple[Spans, np.ndarray]:
        """Return the spans of duplicate windows and a mask of pieces containing a first occurrence.

        Two windows starting ``lookback`` bytes before their anchors are equal if their suffixes
        share ``length - lookback`` bytes and the preceding ``lookback`` bytes also match. Both
        checks use LCP arrays. The windows of a piece overlap, so its duplicates form a single span.
        """
        doc_id, position, depth, reach, left_context = self.suffixes
        context_order = np.lexsort((reach, _strings(left_context)))
        context_lcp = _common_prefix_lengths(
            left_context[context_order], reach[context_order]
        )
        context_rank = np.argsort(context_order)
        corpus_order = np.lexsort((position, doc_id))
        min_lookback = np.full(len(depth), length)
        max_lookback = np.full(len(depth), -1)
        has_first_occurrence = np.zeros(len(depth), bool)
        for lookback in range(reach.max(initial=-1) + 1):
            candidates = corpus_order[
                ((reach >= lookback) & (depth >= length - lookback))[corpus_order]
            ]
            suffix_class = np.cumsum(self._common < length - lookback)[candidates]
            context_class = np.cumsum(context_lcp < lookback)[context_rank[candidates]]
            is_duplicate = pd.Index(suffix_class << 32 | context_class).duplicated()
            duplicates = candidates[is_duplicate]
            min_lookback[duplicates], max_lookback[duplicates] = (
                np.minimum(min_lookback[duplicates], lookback),
                lookback,
            )
            has_first_occurrence[candidates[~is_duplicate]] = True
        spans = Spans(doc_id, position - max_lookback, position - min_lookback + length)
        return (
            Spans(*(column[max_lookback >= 0] for column in spans)),
            has_first_occurrence,
        )

    def piece_bytes(self, indices: np.ndarray) -> list[bytes]:
        """Reconstruct the full pieces for the suffixes at ``indices`` in the merged order."""
        suffix_bytes, suffix = [], b""
        for lcp, tail in zip(self._shared, self._tails, strict=True):
            suffix = suffix[:lcp] + tail
            suffix_bytes.append(suffix)
        left_context = self.suffixes.before
        reach = self.suffixes.reach
        return [
            left_context[i, : reach[i]][::-1].tobytes() + suffix_bytes[self._order[i]]
            for i in indices
        ]


def _padded_rows(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    width = sizes.max(initial=1)
    rows = sliding_window_view(np.pad(data, (0, width)), width)[starts]
    return rows * _length_mask(rows, sizes)


def _length_mask(rows: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    return np.arange(rows.shape[1], dtype=np.uint16) < sizes.astype(np.uint16)[:, None]


def _strings(rows: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(rows).view(f"S{rows.shape[1]}").ravel()


def _common_prefix_lengths(rows: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return the length of each padded row's common prefix with the previous row."""
    is_mismatch = np.ones((len(rows), rows.shape[1] + 1), bool)
    is_mismatch[1:, :-1] = rows[1:] != rows[:-1]
    return np.minimum(is_mismatch.argmax(axis=1), np.minimum(sizes, np.roll(sizes, 1)))
