"""Feature standardisation."""

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, coalesce, col, lit, signum, stddev_pop

from tickloom.functions.amounts import finite_or_null


def with_standardised_features(
    df: DataFrame, columns: Sequence[str]
) -> DataFrame | None:
    """Add a ``features`` vector of ``columns`` scaled to mean 0 and variance 1; constant columns become 0.

    Each column is first divided by its largest finite magnitude so that squaring cannot overflow.
    Infinite values are clipped to twice that magnitude. Returns None if all columns are constant,
    since there is nothing to fit.
    """
    finite_values = [finite_or_null(col(name)) for name in columns]
    max_abs_values = df.agg(*(F.max(F.abs(value)) for value in finite_values)).first()
    values = [
        coalesce(value / (max_abs or 1.0), 2 * signum(name))
        for name, value, max_abs in zip(
            columns, finite_values, max_abs_values, strict=True
        )
    ]
    moments = df.agg(
        *(array(avg(value), stddev_pop(value)) for value in values)
    ).first()
    if not any(stddev for _, stddev in moments):
        return None
    scaled = (
        (value - mean) / stddev if stddev else lit(0.0)
        for value, (mean, stddev) in zip(values, moments)
    )
    return df.withColumn("features", array_to_vector(array(*scaled)))
