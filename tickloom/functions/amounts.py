"""Helpers for prices and volumes stored as doubles. See ``exact`` for exact arithmetic."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import rint, when

AMOUNT_SCALE_FACTOR = 10**8
# Smallest value that stays positive when rounded to 8 decimal places.
SMALLEST_AMOUNT = 5e-9
# Below this magnitude, a value with 8 decimals has at most 15 digits, within double precision.
FAST_PATH_LIMIT = 1e7


def is_finite(value: Column) -> Column:
    """Return true unless ``value`` is null, NaN or infinite. Spark orders NaN above infinity."""
    return (value > -math.inf) & (value < math.inf)


def is_finite_sql(value: str) -> str:
    """Return :func:`is_finite` as SQL, which is much faster to build than a Column expression."""
    return f"{value} > double('-inf') and {value} < double('inf')"


def finite_or_null(value: Column) -> Column:
    """Return ``value`` if it is finite, otherwise null."""
    return when(is_finite(value), value)


def rounded(value: Column) -> Column:
    """Round a double half up to 8 decimal places, returning a double."""
    is_rounded = rint(value * AMOUNT_SCALE_FACTOR) / AMOUNT_SCALE_FACTOR == value
    return when((F.abs(value) < FAST_PATH_LIMIT) & is_rounded, value).otherwise(
        F.round(value, 8)
    )
