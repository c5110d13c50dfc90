"""Lookup joins that handle skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    xxhash64,
)

from tickloom.session import max_broadcast_bytes, shuffle_partitions
from tickloom.storage import materialize

_BYTES_PER_FIELD = 24


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    salt_by: str,
    how: str = "inner",
) -> DataFrame:
    """Join ``df`` to ``lookup`` (``inner`` or ``left``) while avoiding partition skew.

    ``lookup`` is scanned first to estimate its size, so it should be cheap to read twice. A small
    lookup is broadcast to avoid shuffling ``df``. Otherwise both sides are shuffled, and hot keys
    are salted across several partitions using a hash of the ``salt_by`` column.
    """
    if _estimate_size_bytes(lookup) <= max_broadcast_bytes(df.sparkSession):
        return df.join(broadcast(lookup), list(keys), how)
    return _salted_join(df, lookup, list(keys), salt_by, how)


def _estimate_size_bytes(df: DataFrame) -> int:
    """Estimate an upper bound on the in-memory size of a table of scalars and arrays of longs."""
    row_size = lit(_BYTES_PER_FIELD * len(df.columns)).cast("long")
    for name, dtype in df.dtypes:
        if dtype in ("string", "binary"):
            row_size += coalesce(octet_length(name), lit(0))
        elif dtype == "array<bigint>":
            row_size += (
                coalesce(array_size(name), lit(0)).cast("long") * _BYTES_PER_FIELD
            )
    return df.agg(F.sum(row_size)).first()[0] or 0


def _salted_join(
    df: DataFrame, lookup: DataFrame, keys: list[str], salt_by: str, how: str
) -> DataFrame:
    match_counts = lookup.groupBy(*keys).agg(count("*").alias("matches"))
    output_rows = col("count").cast("double") * coalesce("matches", lit(1))
    counts = df.groupBy(*keys).count().join(match_counts, keys, "left")
    rows_per_key = materialize(counts.select(*keys, output_rows.alias("work")))
    target_rows = (
        rows_per_key.agg(F.sum("work")).first()[0] or 1
    ) / shuffle_partitions(df.sparkSession)

    # Safe to broadcast: there are always fewer hot keys than shuffle partitions.
    hot_keys = rows_per_key.where(col("work") > target_rows)
    hot_keys = broadcast(
        hot_keys.select(*keys, ceil(col("work") / target_rows).alias("ways"))
    )
    num_salts = coalesce("ways", lit(1))
    salted_df = df.join(hot_keys, keys, "left").withColumn(
        "salt", pmod(xxhash64(salt_by), num_salts)
    )
    salted_lookup = lookup.join(hot_keys, keys, "left").withColumn(
        "salt", explode(sequence(lit(0), num_salts - 1))
    )
    joined = salted_df.drop("ways").join(
        salted_lookup.drop("ways").hint("merge"), [*keys, "salt"], how
    )
    return joined.drop("salt")
