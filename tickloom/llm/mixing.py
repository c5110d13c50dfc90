"""Source mixing with temperature sampling, which upweights small sources.

A source's weight is its token share raised to an exponent, then normalised. An exponent of 1
preserves the corpus distribution, and 0 weights all sources equally.
"""

import math
from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    lit,
    pmod,
    regexp_count,
    sequence,
    struct,
    xxhash64,
)

from tickloom.llm.corpus import WORD_PATTERN, carried, text_or_empty
from tickloom.storage import make_checkpointer

_BISECTION_ITERATIONS = 60
_SCHEDULE_COLUMNS = (
    "doc_id",
    "source",
    "epoch",
    "n_tokens",
    "weight",
    "exponent",
    "progress",
)


def choose_exponent(
    tokens: np.ndarray,
    source_counts: np.ndarray,
    budget: float,
    entropy: float,
    max_epochs: float,
) -> float:
    """Lower the exponent from 1 until the target entropy or the ``max_epochs`` limit is reached.

    ``source_counts[i]`` is the number of sources with ``tokens[i]`` tokens. ``entropy`` is a
    fraction of the entropy of uniform weights, and ``budget`` a multiple of the total token count.
    """
    if len(tokens) < 2:
        return 1.0
    shares = tokens / (tokens @ source_counts)

    def get_weights(exponent: float) -> np.ndarray:
        return shares**exponent / (shares**exponent @ source_counts)

    def is_below_target_entropy(exponent: float) -> bool:
        actual_entropy = (
            -(get_weights(exponent) * np.log(get_weights(exponent))) @ source_counts
        )
        return actual_entropy < entropy * math.log(source_counts.sum())

    def is_within_epoch_limit(exponent: float) -> bool:
        return (budget * get_weights(exponent) / shares).max() <= max_epochs

    return max(_least(is_below_target_entropy), _least(is_within_epoch_limit))


def _least(predicate: Callable[[float], bool]) -> float:
    """Bisect for the smallest exponent satisfying a monotonic predicate, or 1 if none does."""
    low, high = 0.0, 1.0
    for _ in range(_BISECTION_ITERATIONS):
        mid = (low + high) / 2
        low, high = (low, mid) if predicate(mid) else (mid, high)
    return high


def build_mixing_schedule(
    docs: DataFrame,
    budget: float = 1.0,
    entropy: float = 0.99,
    max_epochs: float = 4.0,
    tokens: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Sample ``budget`` times the corpus token count, split across sources by weight.

    The weights target the fraction ``entropy`` of the maximum entropy, unless a source would then
    be read more than ``max_epochs`` times. ``tokens`` is the per-row token count and defaults to
    the word count. Each source's documents are hashed into blocks. Every epoch reads the blocks in
    a new permutation until the source's quota is met, to within half a document.

    Returns one row per sample: ``doc_id``, ``source``, ``epoch`` (zero-based), ``n_tokens``, the
    source's ``weight``, the ``exponent`` and ``progress``, the fraction of the quota used so far.
    When sorted by ``progress``, any contiguous range of the schedule follows the target weights.

    Null is treated as its own source. Documents without tokens are never sampled. Rows with the
    same ``doc_id`` and ``source`` are sampled together, with their token counts summed. Other
    columns are ignored.
    """
    if not (0 < budget <= max_epochs and 0 <= entropy <= 1):
        raise ValueError(
            "The budget must lie in (0, max_epochs], and the entropy in [0, 1]."
        )
    if tokens is None:
        tokens = regexp_count(text_or_empty(), lit(WORD_PATTERN))
    checkpoint = make_checkpointer(docs.sparkSession, "mixing")
    doc_sizes = checkpoint(
        docs.groupBy("doc_id", "source").agg(F.sum(tokens).alias("n_tokens"))
    )
    doc_sizes = doc_sizes.where(col("n_tokens") > 0).withColumn(
        "origin", struct("source")
    )
    source_totals = doc_sizes.groupBy("origin").agg(
        F.sum("n_tokens").alias("total"), count("*").alias("n")
    )

    # Safe to collect: T tokens give fewer than sqrt(2T) distinct totals, for any number of sources.
    histogram = source_totals.groupBy("total").agg(count("*"), F.sum("n")).collect()
    token_totals, source_counts, doc_counts = (
        np.array(sorted(histogram), float).reshape(-1, 3).T
    )
    exponent = choose_exponent(token_totals, source_counts, budget, entropy, max_epochs)
    weight = F.pow("total", lit(exponent)) / float(
        token_totals**exponent @ source_counts or 1
    )
    quota = F.round(weight * float(budget * (token_totals @ source_counts))).cast(
        "long"
    )
    quotas = source_totals.withColumns({"weight": weight, "quota": quota}).where(
        col("quota") > 0
    )

    # For N documents, sqrt(N) blocks limit partitions of both windows below to about sqrt(N) rows.
    block = pmod(
        xxhash64(lit(seed), "doc_id"), lit(math.isqrt(int(doc_counts.sum())) + 1)
    )
    sampled = _sample_by_quota(doc_sizes.withColumn("block", block), quotas, seed)
    return sampled.withColumn("exponent", lit(exponent)).select(*_SCHEDULE_COLUMNS)


def mix_sources(docs: DataFrame, **options) -> DataFrame:
    """Return each row unchanged, once for every time :func:`build_mixing_schedule` samples it."""
    sampled_keys = build_mixing_schedule(docs, **options).select(
        struct("doc_id", "source").alias("document")
    )
    rows = carried(docs).withColumn("document", struct("row.doc_id", "row.source"))
    return rows.join(sampled_keys, "document").select("row.*")


def _sample_by_quota(doc_sizes: DataFrame, quotas: DataFrame, seed: int) -> DataFrame:
    def sum_preceding_tokens(
        size_col: str, partition_cols: list[str], id_col: str
    ) -> Column:
        window = Window.partitionBy(*partition_cols).orderBy(
            xxhash64(lit(seed), *partition_cols, id_col), id_col
        )
        return F.sum(size_col).over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        ) - col(size_col)

    epochs = sequence(lit(0), expr("(quota - 1) div total").cast("int"))
    block_offset = sum_preceding_tokens("block_tokens", ["origin", "epoch"], "block")
    blocks = (
        doc_sizes.groupBy("origin", "block")
        .agg(F.sum("n_tokens").alias("block_tokens"))
        .join(quotas, "origin")
        .withColumn("epoch", explode(epochs))
        .withColumn("start", col("epoch") * col("total") + block_offset)
        .where(col("start") < col("quota"))
    )
    doc_offset = sum_preceding_tokens(
        "n_tokens", ["origin", "block", "epoch"], "doc_id"
    )
    midpoint = col("start") + doc_offset + col("n_tokens") / 2
    sampled = doc_sizes.join(blocks, ["origin", "block"]).withColumn(
        "progress", midpoint / col("quota")
    )
    return sampled.where(col("progress") <= 1)
