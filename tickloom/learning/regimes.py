"""Detection of calm and turbulent market regimes, with the hit rate of buy recommendations in each.

Each symbol's price move and volume are first converted to percentile ranks within its own history.
A bad price therefore weighs no more than any large move, and it does not matter which symbols trade.
"""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    cume_dist,
    exp,
    lead,
    lit,
    min_by,
    rank,
    when,
)

from tickloom.catalog import job
from tickloom.functions.clock import INTERVAL_WINDOWS, Windows
from tickloom.functions.measures import (
    last_tick_aggregates,
    profit_sort_key,
    totals,
    units,
)
from tickloom.learning.scaling import with_standardised_features
from tickloom.operators.cleaning import filter_valid_ticks
from tickloom.operators.ranking import with_rank
from tickloom.operators.returns import with_log_return
from tickloom.operators.windows import (
    WINDOW,
    aggregate_windows,
    symbol_time_window,
    sum_windows,
)
from tickloom.sources.tables import read_ticks
from tickloom.storage import materialize

LEVELS = ("move_level", "volume_level")

# Each level is a mean smoothed with a prior of this many median returns, so small samples cannot dominate.
_PRIOR_RETURNS = 5


def market_intervals(records: DataFrame, memory: int = 3) -> DataFrame:
    """Build one row per interval in which at least one symbol has a return, with ``return_count``.

    ``move_level`` and ``volume_level`` are the smoothed mean percentile ranks (-0.5 to 0.5) of the
    symbols' absolute returns and volumes within their own histories, over this interval and the
    previous ``memory - 1``. ``pick_symbol`` is the symbol with the highest profit, and
    ``pick_next_return`` is its return in the next interval.
    """
    ticks = filter_valid_ticks(
        records, "open", "volume", positive=["close"], exact=True
    )
    aggregates = totals(
        "open", "close", "volume", **last_tick_aggregates(last_close="close")
    )
    bars = with_log_return(
        sum_windows(ticks, INTERVAL_WINDOWS, aggregates, together="symbol")
    ).withColumns(
        {
            "next_return": lead("log_return").over(symbol_time_window()),
            "move_level": _centred_percentile_rank(F.abs("log_return")),
            "volume_level": _centred_percentile_rank(units("volume").mean()),
        }
    )
    intervals = materialize(
        with_rank(bars, "rank", profit_sort_key(), WINDOW)
        .groupBy(*WINDOW)
        .agg(
            count("log_return").alias("return_count"),
            *(F.sum(level).alias(level) for level in LEVELS),
            min_by("symbol", "rank").alias("pick_symbol"),
            min_by("next_return", "rank").alias("pick_next_return"),
        )
        .where(col("return_count") > 0)
    )
    sliding_windows = Windows(memory * INTERVAL_WINDOWS.length, INTERVAL_WINDOWS.length)
    smoothed_means = {
        level: F.sum(level) / (F.sum("return_count") + _PRIOR_RETURNS)
        for level in LEVELS
    }
    levels = aggregate_windows(
        intervals, sliding_windows, smoothed_means, keys=(), time="window_start"
    )
    joined = intervals.drop(*LEVELS).join(levels.drop("window_start"), "window_end")
    return joined.select(intervals.columns)


def market_regimes(records: DataFrame, memory: int = 3, seed: int = 0) -> DataFrame:
    """Return :func:`market_intervals` with each interval's ``turbulence`` (0 to 1) and ``regime``.

    K-means splits the levels into two clusters; the one with the larger moves is labelled turbulent.
    ``regime_hit_rate`` is the fraction of the regime's picks with a positive next return. Ranks and
    clusters use the full history, so the result is retrospective and is not a forecast.
    """
    # A fixed row order makes the seeded centroid initialisation deterministic.
    intervals = materialize(market_intervals(records, memory).orderBy("window_start"))
    regime = when(col("turbulence") > 0.5, "turbulent").otherwise("calm")
    labelled = _with_turbulence(intervals, seed).withColumn("regime", regime)
    hit_rate = avg((col("pick_next_return") > 0).cast("double")).alias(
        "regime_hit_rate"
    )
    # Safe to broadcast: there is one row per regime, so at most two rows.
    regime_hit_rates = broadcast(labelled.groupBy("regime").agg(hit_rate))
    return labelled.join(regime_hit_rates, "regime").select(
        *intervals.columns, "turbulence", "regime", "regime_hit_rate"
    )


def _centred_percentile_rank(value: Column) -> Column:
    """Rank ``value`` from -0.5 to 0.5 among the symbol's intervals with a return. Ties share a rank."""
    has_return = col("log_return").isNotNull()
    symbol_window = Window.partitionBy("symbol", has_return)
    ordered_window = symbol_window.orderBy(value)
    fraction_below = (rank().over(ordered_window) - 1) / count("*").over(symbol_window)
    return when(has_return, (fraction_below + cume_dist().over(ordered_window) - 1) / 2)


def _with_turbulence(intervals: DataFrame, seed: int) -> DataFrame:
    """Add the probability of the turbulent regime, modelling the clusters as equal-variance Gaussians."""
    scaled = with_standardised_features(intervals, LEVELS)
    if scaled is None:
        return intervals.withColumn("turbulence", lit(0.0))
    model = KMeans(k=2, seed=seed, maxIter=100, tol=1e-2).fit(scaled)
    calm, turbulent = sorted(centroid.tolist() for centroid in model.clusterCenters())
    variance = model.summary.trainingCost / (
        sum(model.summary.clusterSizes) * len(LEVELS)
    )

    def squared_distance(centroid: list[float]) -> Column:
        point = vector_to_array("features")
        return sum((point[axis] - value) ** 2 for axis, value in enumerate(centroid))

    log_odds = (squared_distance(calm) - squared_distance(turbulent)) / (
        2 * max(variance, 1e-9)
    )
    return scaled.withColumn("turbulence", 1 / (1 + exp(-log_odds)))


@job
def learned_market_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect calm and turbulent market regimes to show when buy recommendations are reliable."""
    return market_regimes(read_ticks(spark, data_dir))
