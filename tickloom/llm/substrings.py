"""Substring deduplication using a distributed merge sort of suffixes.

Each block of documents sorts its sampled suffixes and emits them as front-coded runs. Each merge
partition combines its runs with a loser tree and detects duplicates from the common prefixes.
Suffixes whose anchor occurs once in the corpus cannot be part of a duplicate and are not shuffled.
Hashes are only used to sample and partition suffixes: removed spans are verified byte by byte,
and no duplicate is missed.
"""

import zlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tickloom.llm.arrays import sizes_to_offsets, pack_ragged, unpack_ragged
from tickloom.llm.blocks import Block, Blocks
from tickloom.llm.suffixes import (
    RUN_SCHEMA,
    MergedRuns,
    Pieces,
    Spans,
    split_into_pieces,
    build_sorted_runs,
)
from tickloom.storage import make_checkpointer

_FINDINGS_SCHEMA = "doc_id long, start long, stop long, undecided binary"
_RESULT_SCHEMA = "doc_id long, n_bytes long, removed array<struct<start: long, stop: long>>, kept binary"
_SUFFIXES_PER_SORT = 2**16
_PIECES_PER_EXPANSION = 2**12
_MAX_WINDOW_BYTES = 2**12


def remove_repeated_substrings(
    docs: DataFrame, length: int = 100, hot_count: int = 2**15
) -> DataFrame:
    """Remove every byte covered by a substring of ``length`` bytes that also occurs earlier.

    Earlier means in a document with a smaller ``doc_id``, or at a lower offset in the same one.
    Texts are compared as UTF-8 bytes. Matches may overlap but never cross documents, and all are
    evaluated against the original input. The result has one row per document: ``doc_id``,
    ``n_bytes``, the maximal ``removed`` spans and the ``kept`` bytes, which are binary because
    removing a span may split a multibyte character.

    Suffixes with the same anchor go to the same merge partition, unless the anchor is a hot key
    that occurs about ``hot_count`` times or more. Those suffixes are partitioned by a hash of their
    whole piece, salted per block, and the remaining pieces are merged window by window in a second
    pass. The result does not depend on ``hot_count``.

    Null texts are treated as empty, and texts shorter than ``length`` are unchanged. Rows with a
    null ``doc_id`` are dropped, rows that share a ``doc_id`` count as a single document, and other
    columns are ignored.
    """
    if not 1 <= length <= _MAX_WINDOW_BYTES:
        raise ValueError(
            f"The length of a repeat must lie between 1 and {_MAX_WINDOW_BYTES} bytes."
        )
    blocks = Blocks.of(docs)
    num_partitions = blocks.count
    anchor_bytes = min(32, (length + 2) // 3)

    def merge_runs(runs: DataFrame) -> DataFrame:
        return runs.groupBy("merger").applyInArrow(
            lambda table: _find_duplicate_spans(table, length, num_partitions),
            _FINDINGS_SCHEMA,
        )

    runs = blocks.with_counts(
        lambda block: split_into_pieces(
            *unpack_ragged(block.texts), length, anchor_bytes
        ),
        partial(_build_block_runs, num_partitions, blocks.teams, hot_count),
        RUN_SCHEMA,
    )
    first_pass = make_checkpointer(docs.sparkSession, "repeated-substrings")(
        merge_runs(runs)
    )
    undecided = first_pass.where(col("undecided").isNotNull())
    second_pass = merge_runs(
        undecided.mapInArrow(
            partial(_build_window_runs, length, num_partitions), RUN_SCHEMA
        )
    )
    spans = (
        first_pass.where(col("undecided").isNull())
        .unionByName(second_pass)
        .drop("undecided")
    )
    return blocks.with_rows(spans, _remove_spans, _RESULT_SCHEMA)


def _build_block_runs(
    num_partitions: int,
    teams: int,
    hot_count: int,
    block: Block,
    pieces: Pieces,
    magnitudes: np.ndarray,
) -> pa.Table:
    """Build the sorted suffix runs for a block.

    Pieces with a hot anchor are salted with one of ``teams`` values and assigned to partition IDs
    starting at ``num_partitions``.
    """
    data, offsets = unpack_ragged(block.texts)
    pieces = pieces.take(magnitudes > 1)
    magnitudes = magnitudes[magnitudes > 1]
    partition_ids = (pieces.keys % np.uint64(num_partitions)).astype(np.int64)
    salt = zlib.crc32(block.doc_ids) % teams
    for row in np.flatnonzero(magnitudes >= hot_count.bit_length()):
        piece = data[pieces.start[row] : pieces.stop[row]]
        partition_ids[row] = num_partitions + zlib.crc32(piece, salt) % num_partitions
    doc_indices = np.searchsorted(offsets, pieces.anchor, "right") - 1
    return _build_runs_in_batches(
        data,
        pieces,
        block.doc_ids[doc_indices],
        pieces.anchor - offsets[doc_indices],
        partition_ids,
    )


def _build_window_runs(
    length: int, num_partitions: int, undecided: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield runs with one suffix per window of each undecided piece, partitioned by window hash."""
    for batch in undecided:
        for slice_start in range(0, len(batch), _PIECES_PER_EXPANSION):
            rows = batch.slice(slice_start, _PIECES_PER_EXPANSION)
            data, offsets = unpack_ragged(rows["undecided"])
            windows = split_into_pieces(data, offsets, length, length)
            row_indices = np.searchsorted(offsets, windows.anchor, "right") - 1
            positions = (
                rows["start"].to_numpy()[row_indices]
                + windows.anchor
                - offsets[row_indices]
            )
            partition_ids = (windows.keys % np.uint64(num_partitions)).astype(np.int64)
            runs = _build_runs_in_batches(
                data,
                windows,
                rows["doc_id"].to_numpy()[row_indices],
                positions,
                partition_ids,
            )
            yield from runs.to_batches()


def _build_runs_in_batches(
    data: np.ndarray,
    pieces: Pieces,
    doc_ids: np.ndarray,
    positions: np.ndarray,
    partition_ids: np.ndarray,
) -> pa.Table:
    """Build runs by sorting suffixes in batches of bounded size.

    Duplicate spans already resolved during a sort are emitted in an extra row with no suffixes.
    That row is hashed to a separate partition with a negative ID, so that many copies of the same
    text do not cause skew.
    """
    tables = []
    for batch_start in range(0, max(len(partition_ids), 1), _SUFFIXES_PER_SORT):
        batch_slice = slice(batch_start, batch_start + _SUFFIXES_PER_SORT)
        batch_columns = (
            column[batch_slice] for column in (doc_ids, positions, partition_ids)
        )
        runs, spans = build_sorted_runs(data, pieces.take(batch_slice), *batch_columns)
        runs = runs.append_column("settled", pa.repeat(b"", len(runs)))
        tables.append(runs)
        if serialized_spans := np.column_stack(spans).tobytes():
            span_fields = {
                "merger": ~(zlib.crc32(serialized_spans) >> 1),
                "settled": serialized_spans,
            }
            row = dict.fromkeys(runs.column_names, b"") | span_fields
            tables.append(pa.Table.from_pylist([row], runs.schema))
    return pa.concat_tables(tables)


def _find_duplicate_spans(runs: pa.Table, length: int, num_partitions: int) -> pa.Table:
    """Return the spans to remove and the hot-anchor pieces that need a second merge pass."""
    merged = MergedRuns(runs)
    duplicate_spans, has_first_occurrence = merged.repeats(length)
    resolved_spans = unpack_ragged(runs["settled"], np.int64)[0].reshape(-1, 3).T
    undecided_rows = np.flatnonzero(
        has_first_occurrence & (runs["merger"][0].as_py() >= num_partitions)
    )
    pieces = merged.piece_bytes(undecided_rows) if len(undecided_rows) else []
    doc_ids, starts, stops = np.hstack(
        [duplicate_spans, resolved_spans, merged.suffixes.take(undecided_rows).spans()]
    )
    undecided = pa.array([None] * (len(doc_ids) - len(pieces)) + pieces, pa.binary())
    return pa.table(
        {"doc_id": doc_ids, "start": starts, "stop": stops, "undecided": undecided}
    )


def _remove_spans(block: Block, found: pa.Table) -> pa.Table:
    data, offsets = unpack_ragged(block.texts)
    spans = Spans(*(found[name].to_numpy() for name in Spans._fields)).merged()
    doc_indices = np.searchsorted(block.doc_ids, spans.doc_id)
    span_offsets = np.searchsorted(doc_indices, np.arange(len(offsets)))
    boundaries = np.column_stack(
        [offsets[doc_indices] + spans.start, offsets[doc_indices] + spans.stop]
    ).ravel()
    segment_lengths = np.diff(boundaries, prepend=0, append=len(data))
    keep_mask = np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
    removed_spans = pa.StructArray.from_arrays(
        [spans.start, spans.stop], ["start", "stop"]
    )
    cumulative_removed_bytes = sizes_to_offsets(spans.stop - spans.start)[span_offsets]
    return pa.table(
        {
            "doc_id": block.doc_ids,
            "n_bytes": np.diff(offsets),
            "removed": pa.ListArray.from_arrays(
                span_offsets.astype(np.int32), removed_spans
            ),
            "kept": pack_ragged(data[keep_mask], offsets - cumulative_removed_bytes),
        }
    )
