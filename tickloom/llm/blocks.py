"""Hash partitioning of documents into task-sized blocks, with corpus-wide key counts."""

import math
from collections.abc import Callable
from dataclasses import dataclass
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, lit, octet_length, pmod, when, xxhash64

from tickloom.llm.arrays import run_offsets
from tickloom.llm.corpus import text_or_empty
from tickloom.llm.counting import compute_count_magnitudes, lookup_count_magnitudes
from tickloom.operators.joins import lookup_join
from tickloom.session import shuffle_partitions
from tickloom.storage import make_checkpointer

BLOCK_BYTES_KEY = "spark.tickloom.textBlockBytes"
MAX_FAN_IN_KEY = "spark.tickloom.maxFanIn"

_DEFAULT_BLOCK_BYTES = 4 * 2**20
_DEFAULT_FAN_IN = 2**14
_BYTES_PER_ROW = 16


class Block(NamedTuple):
    """The documents in one block, sorted by id."""

    doc_ids: np.ndarray
    texts: pa.Array


@dataclass(frozen=True)
class Blocks:
    """A corpus partitioned into ``count`` blocks of about ``spark.tickloom.textBlockBytes`` each.

    Blocks are assigned by hashing ``doc_id``, so a large source or duplicate cluster cannot cause
    skew. Rows with a null id are dropped, null text is treated as empty, and duplicate ids keep
    the row with the lexicographically greatest text. Hot ids, whose duplicates would fill a block,
    are deduplicated before the text is shuffled into blocks.
    """

    texts: DataFrame
    count: int

    @classmethod
    def of(cls, docs: DataFrame) -> "Blocks":
        """Create blocks from ``docs``, deriving the block count from the data size."""
        spark = docs.sparkSession
        texts = docs.select(col("doc_id").cast("long"), text_or_empty()).toDF(
            "doc_id", "text"
        )
        texts = texts.where(col("doc_id").isNotNull())
        block_bytes = int(spark.conf.get(BLOCK_BYTES_KEY, str(_DEFAULT_BLOCK_BYTES)))
        row_bytes = octet_length("text").cast("long") + _BYTES_PER_ROW
        is_hot_id = F.sum(row_bytes) - F.max(row_bytes) > block_bytes
        id_stats = texts.groupBy("doc_id").agg(
            is_hot_id.alias("crowded"),
            when(is_hot_id, F.max(row_bytes))
            .otherwise(F.sum(row_bytes))
            .alias("bytes"),
        )
        total_bytes, has_hot_ids = id_stats.agg(
            F.sum("bytes"), bool_or("crowded")
        ).first()
        if has_hot_ids:
            texts = _deduplicate_hot_ids(texts, id_stats.where("crowded").drop("bytes"))
        return cls(
            texts,
            max(math.ceil((total_bytes or 0) / block_bytes), shuffle_partitions(spark)),
        )

    @property
    def teams(self) -> int:
        """The number of block groups used for partial aggregation before the global aggregation.

        This is 1 unless the block count exceeds the per-task limit ``spark.tickloom.maxFanIn``.
        """
        max_fan_in = int(
            self.texts.sparkSession.conf.get(MAX_FAN_IN_KEY, str(_DEFAULT_FAN_IN))
        )
        return 1 if self.count <= max_fan_in else math.isqrt(self.count)

    def with_rows(
        self,
        df: DataFrame,
        process_block: Callable[[Block, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Apply ``process_block`` to each block and the ``df`` rows whose ``doc_id`` maps to it."""
        cogrouped = self._grouped(self.texts).cogroup(self._grouped(df))
        return cogrouped.applyInArrow(
            lambda texts, rows: process_block(_build_block(texts), rows), schema
        )

    def with_counts(
        self,
        extract: Callable[[Block], Any],
        process_block: Callable[[Block, Any, np.ndarray], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Process each block together with the corpus-wide counts of its keys.

        ``extract`` returns an object whose ``keys`` attribute holds the block's 64-bit hashes.
        ``process_block`` receives the block, that object, and each key's count magnitude (bit
        length): 1 for a count of 1, 2 for 2-3, 3 for 4-7, and so on.

        Counts may be overestimated but never underestimated, and are consistent across blocks.
        """

        def process_with_counts(texts: pa.Table, responses: pa.Table) -> pa.Table:
            block = _build_block(texts)
            extracted = extract(block)
            return process_block(
                block, extracted, lookup_count_magnitudes(extracted.keys, responses)
            )

        def extract_keys(texts: pa.Table) -> np.ndarray:
            return extract(_build_block(texts)).keys

        responses = compute_count_magnitudes(
            self._grouped(self.texts), extract_keys, self.count, self.teams
        )
        return (
            self._grouped(self.texts)
            .cogroup(responses)
            .applyInArrow(process_with_counts, schema)
        )

    def _grouped(self, df: DataFrame):
        block_id = pmod(xxhash64("doc_id"), lit(self.count)).cast("int")
        return df.withColumn("block", block_id).groupBy("block")


def _deduplicate_hot_ids(texts: DataFrame, hot_ids: DataFrame) -> DataFrame:
    """Deduplicate the rows of ``texts`` whose id is in ``hot_ids``, keeping the greatest text."""
    checkpoint = make_checkpointer(texts.sparkSession, "crowded-ids")
    flagged = lookup_join(texts, checkpoint(hot_ids), ["doc_id"], "text", "left")
    deduplicated = checkpoint(
        flagged.where("crowded").groupBy("doc_id").agg(F.max("text").alias("text"))
    )
    return (
        flagged.where(col("crowded").isNull()).drop("crowded").unionByName(deduplicated)
    )


def _build_block(texts: pa.Table) -> Block:
    sorted_texts = texts.sort_by([("doc_id", "ascending"), ("text", "descending")])
    doc_ids = sorted_texts["doc_id"].to_numpy()
    run_starts = run_offsets(doc_ids)[:-1]
    return Block(
        doc_ids[run_starts], sorted_texts["text"].take(run_starts).combine_chunks()
    )
