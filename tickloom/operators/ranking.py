"""Symbol rankings by descending score, with ties broken by ascending symbol."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    least,
    lit,
    nth_value,
    row_number,
)

from tickloom.functions.exact import Exact
from tickloom.operators.projection import with_columns_evaluated_once
from tickloom.operators.sequences import range_blocks, with_running_sum

# Upper bound on the bit length of a sum of doubles, in units. Twice this many fractional bits are
# enough to distinguish any two unequal quotients of such sums.
_SUM_BITS = 1120


def with_rank(
    df: DataFrame, name: str, score: Column, keys: Sequence[str]
) -> DataFrame:
    """Add the 1-based rank within each group as ``name``. Groups must have one row per symbol."""
    rank_window = Window.partitionBy(*keys).orderBy(score.desc(), "symbol")
    return df.withColumn(name, row_number().over(rank_window))


def select_top_n(
    df: DataFrame, name: str, score: Column, keys: Sequence[str], n: int
) -> DataFrame:
    """Return the top ``n`` rows per group. Spark prunes the other rows before the shuffle."""
    return with_rank(df, name, score, keys).where(col(name) <= n)


def select_top_quotients(
    df: DataFrame,
    name: str,
    dividend: Exact,
    divisor: Exact,
    keys: Sequence[str],
    n: int,
) -> DataFrame:
    """Return the top ``n`` positive and top ``n`` negative quotients per group, by magnitude.

    The divisor must be positive. Adds ``sign`` and ``quotient`` along with the rank. Candidates are
    prefiltered in double precision, then ranked exactly using Python integers.
    """

    @arrow_udf("binary")
    def magnitude_sort_key(dividends: pa.Array, divisors: pa.Array) -> pa.Array:
        pairs = zip(dividends.to_pylist(), divisors.to_pylist(), strict=True)
        magnitudes = (
            (abs(int(num)) << 2 * _SUM_BITS) // int(denom) for num, denom in pairs
        )
        return pa.array(
            [magnitude.to_bytes(3 * _SUM_BITS // 8) for magnitude in magnitudes],
            pa.binary(),
        )

    rank_keys = [*keys, "sign"]
    magnitude = F.abs("quotient")
    estimates = with_columns_evaluated_once(
        df, {"sign": dividend.sign(), "quotient": dividend.ratio(divisor)}
    )
    nth_largest = nth_value(magnitude, n).over(
        Window.partitionBy(*rank_keys).orderBy(magnitude.desc())
    )
    candidates = (
        estimates.where(col("sign") != 0)
        .withColumn("cut", coalesce(nth_largest * (1 - 1e-12) - 1e-300, lit(0.0)))
        .where(magnitude >= least("cut", lit(1e300)))
    )
    serialized = with_columns_evaluated_once(
        candidates, {"above": dividend.text(), "below": divisor.text()}
    )
    scored = serialized.withColumn("size", magnitude_sort_key("above", "below")).drop(
        "cut", "above", "below"
    )
    return select_top_n(scored, name, col("size"), rank_keys, n).drop("size")


def with_global_rank(df: DataFrame, name: str, score: Column) -> DataFrame:
    """Add the global rank as ``name`` without moving all rows to a single partition."""
    order = [score.desc(), col("symbol")]
    ranked = with_running_sum(range_blocks(df, [], order), name, lit(1), [], order)
    return ranked.withColumn(name, col(name).cast("int")).drop("block")
