"""Aggregates per window and symbol, and the metrics derived from those totals.

Totals are additive, so partial results from different tasks, panes or micro-batches can be merged
in any order. The metric functions reference the totals by column name.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, max_by, min_by, percentile_approx, when

from tickloom.functions.exact import (
    LIMB_BASE,
    Exact,
    scientific_notation_sql,
    limbs_sql,
    fallback_units_sql,
    tier_sql,
)
from tickloom.session import shuffle_partitions

Aggregates = dict[str, Column]
# Maps each output name to its partial aggregate over ticks and its merge aggregate.
TwoPhaseAggregates = dict[str, tuple[Column, Column]]

# The rank error of an approximate percentile is at most the group's row count divided by this value.
_PERCENTILE_ACCURACY = 2000
# Packs arrival time and id into one fixed-width number, which unlike a struct allows hash aggregation.
_ARRIVAL_KEY = """
    cast(cast(arrived_at - timestamp_ntz '1970-01-01' as decimal(18,6)) * 1000000 as decimal(18,0))
    * 20000000000000000000 + tick_id"""


@dataclass(frozen=True)
class ExactTotals:
    """Two-phase aggregation of ``tick_count`` and the exact sum of each field as ``<field>_units``.

    Ticks are summed as longs, separately for each magnitude tier. Each group gets one partial
    aggregate for all typical amounts, plus a bounded number of others if it has amounts of about
    10^18 or more. The partial aggregates of each group are then merged.

    Attributes:
        fields: The columns to sum.
        products: Additional sums ``<name>_units``, each over the product of two fields' units.
        others: Additional aggregates of any kind.
    """

    fields: Sequence[str] = ()
    products: Mapping[str, tuple[str, str]] = field(default_factory=dict)
    others: TwoPhaseAggregates = field(default_factory=dict)

    def parts(self, ticks: DataFrame, keys: Sequence[Column | str]) -> DataFrame:
        """Compute partial aggregates of ``ticks`` for each group and magnitude tier."""
        tier_columns = [f"{name}_tier" for name in self.fields]
        limbs = {name: limbs_sql(name, f"{name}_odd") for name in self.fields}
        limbs |= {
            name: _multiply_limbs(limbs[a], limbs[b])
            for name, (a, b) in self.products.items()
        }
        limb_sums = [
            expr(f"sum(coalesce({limb}, 0)) as {name}_{index}")
            for name in limbs
            for index, limb in enumerate(limbs[name])
        ]
        others = {name: phases[0] for name, phases in self.others.items()}
        return (
            ticks.selectExpr(
                "*",
                *(f"{tier_sql(name)} as {name}_tier" for name in self.fields),
                *(
                    f"{scientific_notation_sql(name)} as {name}_text"
                    for name in self.fields
                ),
            )
            .selectExpr(
                "*",
                *(
                    f"{_field_fallback_units_sql(name)} as {name}_odd"
                    for name in self.fields
                ),
            )
            .groupBy(*keys, *tier_columns)
            .agg(expr("count(*) as tick_count"), *limb_sums, *alias_aggregates(others))
        )

    def merged(
        self, partials: DataFrame, keys: Sequence[str], partition_key: str
    ) -> DataFrame:
        """Merge ``partials`` into one row of totals per group, partitioned by ``partition_key``.

        The partition count is explicit because Spark would otherwise coalesce the partitions based
        on their small byte size, ignoring the compute cost of their rows.
        """

        def sum_limbs(name: str, *factors: str) -> Column:
            limbs = [f"{name}_{index}" for index in range(3 * len(factors))]
            return Exact.of_limbs(
                limbs, " + ".join(f"{factor}_tier" for factor in factors)
            ).total()

        aggregates = {"tick_count": F.sum("tick_count")}
        aggregates |= {f"{name}_units": sum_limbs(name, name) for name in self.fields}
        aggregates |= {
            f"{name}_units": sum_limbs(name, *pair)
            for name, pair in self.products.items()
        }
        aggregates |= {name: phases[1] for name, phases in self.others.items()}
        repartitioned = partials.repartition(
            shuffle_partitions(partials.sparkSession), partition_key
        )
        return repartitioned.groupBy(*keys).agg(*alias_aggregates(aggregates))


def _field_fallback_units_sql(name: str) -> str:
    return fallback_units_sql(name, f"{name}_tier", f"{name}_text")


def _multiply_limbs(left: Sequence[str], right: Sequence[str]) -> list[str]:
    """Return the limbs of a product, using long multiplication with a single carry pass."""
    product_sums = [
        " + ".join(
            f"{left[i]} * {right[position - i]}"
            for i in range(3)
            if 0 <= position - i < 3
        )
        for position in range(5)
    ]
    pairs = zip([*product_sums, "0"], ["0", *product_sums], strict=True)
    return [
        f"({current}) % {LIMB_BASE} + ({previous}) div {LIMB_BASE}"
        for current, previous in pairs
    ]


def alias_aggregates(aggregates: Aggregates) -> list[Column]:
    """Return the aggregates as aliased columns to pass to ``agg``."""
    return [aggregate.alias(name) for name, aggregate in aggregates.items()]


def totals(*fields: str, **others: tuple[Column, Column]) -> ExactTotals:
    """Build an :class:`ExactTotals` for the given fields and additional aggregates."""
    return ExactTotals(fields, others=others)


def two_phase_aggregates(agg_func, **values: Column | str) -> TwoPhaseAggregates:
    """Build partial and merge aggregates for a function that can merge its own results, such as sum or max."""
    return {name: (agg_func(value), agg_func(name)) for name, value in values.items()}


def last_by_arrival(value: Column | str) -> Column:
    """Return an aggregate selecting ``value`` from the latest tick by arrival time, then by id."""
    return max_by(value, expr(_ARRIVAL_KEY))


def first_tick_aggregates(**values: str) -> TwoPhaseAggregates:
    """Build aggregates selecting columns from the earliest tick by arrival time, then by id."""
    return _boundary_tick_aggregates(F.min, min_by, "first_tick", values)


def last_tick_aggregates(**values: str) -> TwoPhaseAggregates:
    """Build aggregates selecting columns from the latest tick by arrival time, then by id."""
    return _boundary_tick_aggregates(F.max, max_by, "last_tick", values)


def _boundary_tick_aggregates(
    agg_func, agg_by_func, key: str, values: dict[str, str]
) -> TwoPhaseAggregates:
    sort_key = expr(_ARRIVAL_KEY)
    aggregates = {
        name: (agg_by_func(value, sort_key), agg_by_func(name, key))
        for name, value in values.items()
    }
    return two_phase_aggregates(agg_func, **{key: sort_key}) | aggregates


def sum_if(condition: Column, value: Column) -> Column:
    """Sum ``value`` over the rows matching ``condition``, returning 0 if none match."""
    return F.sum(when(condition, value).otherwise(0))


def approximate_percentiles(column: str, quantiles: dict[str, float]) -> Aggregates:
    """Build an approximate percentile for each ``name: quantile``. Each result is an observed value."""
    estimates = percentile_approx(
        column, list(quantiles.values()), _PERCENTILE_ACCURACY
    )
    return {name: estimates[index] for index, name in enumerate(quantiles)}


def units(name: str) -> Exact:
    """Return the exact total stored in the column ``<name>_units``."""
    return Exact.stored(f"{name}_units")


def average(name: str) -> Column:
    """Return the mean of a summed field, aliased as ``avg_<name>``."""
    return units(name).mean("tick_count").alias(f"avg_{name}")


def amount(name: str) -> Column:
    """Return the total ``<name>_units`` as a double, aliased as ``name``."""
    return units(name).mean().alias(name)


def gain_units() -> Exact:
    """Return the sum of close prices minus the sum of open prices."""
    return units("close") - units("open")


def profit() -> Column:
    """Return the mean close price minus the mean open price."""
    return gain_units().mean("tick_count").alias("profit")


def profit_sort_key() -> Column:
    """Return a sort key that orders profits exactly."""
    return gain_units().mean_key("tick_count")
