"""Detection and removal of documents that contain exact or fuzzy matches of benchmark text."""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_distinct, lit, struct
from xxhash import xxh3_128_digest

from tickloom.llm.arrays import slices_by_size
from tickloom.llm.corpus import carried, text_or_empty
from tickloom.llm.qgrams import PassageIndex, normalise_texts
from tickloom.operators.joins import lookup_join
from tickloom.storage import make_checkpointer

_PASSAGE_SCHEMA = (
    "item_id long, passage_start int, passage_chars int, digest binary, chars binary"
)
_MATCH_SCHEMA = "doc_id long, digest binary, edits int"
_SLICE_BYTES = 2**21


def benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    passage_chars: int = 512,
    error_rate: float = 0.1,
    min_chars: int = 20,
    block_passages: int = 2**12,
    quote_chars: int = 72,
) -> DataFrame:
    """Return the benchmark passages that each document quotes, with the minimum edit distance.

    Case and whitespace are normalised. A quote is any substring of an item with at least
    ``quote_chars`` characters (about 13 words), or the entire item if it is shorter. A match allows
    at most ``error_rate`` edits (insertions, deletions and substitutions) per character of the
    substring.

    An item of up to ``passage_chars`` characters is a single passage. Longer items are split into
    passages of that length, with the last aligned to the end of the item. Passages overlap by twice
    ``quote_chars``, so their boundaries do not affect which items match.

    Passages are deduplicated across items and indexed in blocks of at most ``block_passages``,
    which bounds the size of the index sent to executors regardless of item length. The corpus is
    scanned once per block and is not shuffled.

    Output columns are ``doc_id``, ``item_id``, ``passage_start``, ``passage_chars`` and ``edits``.
    Null and empty texts never match. Items shorter than ``min_chars`` characters are skipped to
    avoid chance matches. Rows with the same id, including a null id, share their matches.
    """
    if not (0 <= error_rate < 0.5 and 1 <= min_chars <= passage_chars):
        raise ValueError(
            "Passages need at least min_chars characters, and under half may differ."
        )
    if not min_chars <= quote_chars < passage_chars / 2:
        raise ValueError(
            "Quotes need at least min_chars characters, and under half a passage."
        )
    if block_passages < 1:
        raise ValueError("A block needs room for at least one passage.")
    spark = docs.sparkSession
    checkpoint = make_checkpointer(spark, "benchmark-matches")
    split_items = partial(_split_passages, passage_chars, 2 * quote_chars, min_chars)
    passages = checkpoint(
        _select_texts(benchmark, "item_id")
        .mapInArrow(split_items, _PASSAGE_SCHEMA)
        .distinct()
    )
    match_dfs = [spark.createDataFrame([], _MATCH_SCHEMA).limit(0)]
    for block in _iter_passage_blocks(passages, block_passages):
        code_points = [
            np.frombuffer(passage, np.uint32) for passage in block["chars"].to_pylist()
        ]
        index = PassageIndex(code_points, error_rate, quote_chars)
        search = partial(_search, index, block["digest"].combine_chunks())
        match_dfs.append(
            checkpoint(_select_texts(docs, "doc_id").mapInArrow(search, _MATCH_SCHEMA))
        )
    matches = reduce(DataFrame.unionByName, match_dfs)
    return (
        lookup_join(matches, passages.drop("chars"), ["digest"], "doc_id")
        .groupBy("doc_id", "item_id", "passage_start", "passage_chars")
        .agg(F.min("edits").alias("edits"))
    )


def detect_contamination(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, ``n_items`` and ``min_edits`` for each row of ``docs``.

    ``first_item_id`` is the smallest matching item id. See :func:`benchmark_matches` for options.
    """
    match_stats = (
        benchmark_matches(docs, benchmark, **options)
        .groupBy(col("doc_id").alias("leaking_id"))
        .agg(
            count_distinct(struct("item_id")).alias("n_items"),
            F.min("item_id").alias("first_item_id"),
            F.min("edits").alias("min_edits"),
        )
    )
    doc_ids = docs.select(col("doc_id").cast("long").alias("doc_id"))
    return doc_ids.join(
        match_stats, col("doc_id").eqNullSafe(col("leaking_id")), "left"
    ).select(
        "doc_id",
        col("n_items").isNotNull().alias("contaminated"),
        coalesce("n_items", lit(0)).alias("n_items"),
        "first_item_id",
        "min_edits",
    )


def decontaminate(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Return the rows of ``docs`` with no :func:`benchmark_matches`, preserving all columns."""

    def add_null_safe_keys(rows: DataFrame, id_col: str) -> DataFrame:
        doc_id = col(id_col).cast("long")
        return rows.withColumns(
            {"id": coalesce(doc_id, lit(0)), "has_id": doc_id.isNotNull()}
        )

    contaminated = add_null_safe_keys(
        benchmark_matches(docs, benchmark, **options), "doc_id"
    )
    contaminated = contaminated.select(
        "id", "has_id", lit(True).alias("leaks")
    ).distinct()
    keyed_docs = add_null_safe_keys(carried(docs), "row.doc_id")
    flagged = lookup_join(
        keyed_docs, contaminated, ["id", "has_id"], "row.text", "left"
    )
    return flagged.where(col("leaks").isNull()).select("row.*")


def _select_texts(rows: DataFrame, key: str) -> DataFrame:
    return rows.select(col(key).cast("long"), text_or_empty().cast("binary")).toDF(
        key, "text"
    )


def _split_passages(
    size: int, overlap: int, min_chars: int, items: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each item's passages as normalised code points, with a digest for deduplication."""
    for item_id, text in (
        row for batch in items for row in zip(*batch.columns, strict=True)
    ):
        code_points = normalise_texts([text.as_py().decode(errors="replace")])[0][1:-1]
        if len(code_points) < min_chars:
            continue
        last_start = max(len(code_points) - size, 0)
        starts = [*range(0, last_start, size - overlap), last_start]
        passages = [code_points[start : start + size].tobytes() for start in starts]
        yield pa.record_batch(
            {
                "item_id": pa.repeat(item_id, len(starts)),
                "passage_start": pa.array(starts, pa.int32()),
                "passage_chars": np.full(
                    len(starts), min(size, len(code_points)), np.int32
                ),
                "digest": list(map(xxh3_128_digest, passages)),
                "chars": passages,
            }
        )


def _iter_passage_blocks(passages: DataFrame, size: int) -> Iterator[pa.Table]:
    """Yield the distinct passages in blocks of at most ``size`` rows, ordered by digest."""
    last_digest = b""
    while True:
        remaining = passages.where(col("digest") > lit(last_digest)).select(
            "digest", "chars"
        )
        block = remaining.distinct().orderBy("digest").limit(size).toArrow()
        if len(block):
            yield block
        if len(block) < size:
            return
        last_digest = block["digest"][-1].as_py()


def _search(
    index: PassageIndex, digests: pa.Array, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        row_offset = 0
        for texts in slices_by_size(batch["text"], _SLICE_BYTES):
            matches = index.search(
                [text.decode(errors="replace") for text in texts.to_pylist()]
            )
            text_indices, passage_indices, edits = matches.T
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(row_offset + text_indices),
                    "digest": digests.take(passage_indices),
                    "edits": edits.astype(np.int32),
                }
            )
            row_offset += len(texts)
