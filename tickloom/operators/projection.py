"""Row-level transformations that need more than a plain column expression."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    explode,
    inline,
    least,
    lit,
    sequence,
    struct,
)

# Maximum length of each array of steps built when repeating a row.
_STEPS_PER_ARRAY = 4096


def with_columns_evaluated_once(
    df: DataFrame, columns: Mapping[str, Column]
) -> DataFrame:
    """Add ``columns``, evaluating each once per row regardless of downstream references.

    Catalyst's predicate pushdown inlines projected expressions into filters, so a parsed value
    would be parsed again for every predicate on it. Filters on a generator's output are not pushed
    below it, so a single-element generator prevents this without changing the result.
    """
    values = struct(*(value.alias(name) for name, value in columns.items()))
    return df.select("*", inline(array(values)))


def repeat_rows(df: DataFrame, count: Column) -> DataFrame:
    """Repeat each row ``count`` times (at least once), adding a zero-based ``steps`` index."""
    last_step = col("last_step")
    first_step = col("first_step")
    chunk_starts = sequence(lit(0), last_step, lit(_STEPS_PER_ARRAY))
    steps = sequence(first_step, least(first_step + (_STEPS_PER_ARRAY - 1), last_step))
    return (
        df.withColumn("last_step", count - 1)
        .withColumn("first_step", explode(chunk_starts))
        .withColumn("steps", explode(steps))
        .drop("first_step", "last_step")
    )
