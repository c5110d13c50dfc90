"""Validate, clean and flatten raw tick records for analysis."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, nanvl

from tickloom.functions.amounts import SMALLEST_AMOUNT, is_finite_sql
from tickloom.functions.clock import parse_tick_time
from tickloom.operators.projection import with_columns_evaluated_once
from tickloom.sources.tables import PRICE_FIELDS


def stored(field: str) -> Column:
    """Return the raw value of a ``price_data`` field."""
    return col(f"price_data.{field}")


def flatten(records: DataFrame) -> DataFrame:
    """Add each price field as a column, nulling non-finite values and using absolute volume."""
    field_paths = {field: f"price_data.{field}" for field in PRICE_FIELDS}
    cleaned = {
        field: f"if({is_finite_sql(path)}, {path}, null)"
        for field, path in field_paths.items()
    }
    cleaned["volume"] = f"abs({cleaned['volume']})"
    return records.withColumns({field: expr(sql) for field, sql in cleaned.items()})


def is_valid_tick(
    *finite: str, positive: Sequence[str] = (), exact: bool = False
) -> Column:
    """Build a predicate requiring a symbol and finite values in all of the given fields.

    Fields in ``positive`` must also be greater than zero. Set ``exact`` for fields used in exact
    sums, which must be positive at 8 decimal places. All conditions are simple comparisons on raw
    fields, so they can be pushed down to the Parquet scan.
    """
    positive_check = f">= {SMALLEST_AMOUNT}" if exact else "> 0"
    conditions = [
        is_finite_sql(f"price_data.{field}") for field in (*finite, *positive)
    ]
    conditions += [f"price_data.{field} {positive_check}" for field in positive]
    return expr(" and ".join(["symbol is not null", *conditions]))


def filter_valid_ticks(
    records: DataFrame, *finite: str, positive: Sequence[str] = (), exact: bool = False
) -> DataFrame:
    """Filter records with :func:`is_valid_tick` and flatten their price fields."""
    return flatten(
        records.where(is_valid_tick(*finite, positive=positive, exact=exact))
    )


def with_event_time(ticks: DataFrame) -> DataFrame:
    """Add ``event_time`` parsed from ``tick_time``, or null if parsing fails."""
    return with_columns_evaluated_once(
        ticks, {"event_time": parse_tick_time(col("tick_time"))}
    )


def filter_valid_event_time(ticks: DataFrame) -> DataFrame:
    """Add ``event_time`` and drop ticks where it is null."""
    return with_event_time(ticks).where(col("event_time").isNotNull())


def normalized_price_columns() -> dict[str, Column]:
    """Return the raw price fields as ``sent_<field>``, normalizing signed zeros and NaNs.

    Two ticks have the same prices if and only if these columns are bitwise equal.
    """
    return {
        f"sent_{field}": nanvl(stored(field) + 0.0, lit(float("nan")))
        for field in PRICE_FIELDS
    }
