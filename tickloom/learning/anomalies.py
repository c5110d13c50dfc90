"""Anomaly detection: score how far each interval deviates from its symbol's baseline.

Each symbol has its own model: the location and scale of four features, and their correlations.
Location and scale are estimated with medians, and values are clipped before computing correlations,
so the model is robust to the anomalies themselves. The score is the Mahalanobis distance, which also
detects unusual combinations of typical values, such as high volume with a low tick count.

All models are fitted at once, using window aggregates partitioned by symbol.
"""

from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    greatest,
    least,
    lit,
    log,
    log1p,
    percentile_approx,
    sqrt,
    struct,
    try_divide,
    when,
)

from tickloom.catalog import job
from tickloom.functions.clock import INTERVAL_WINDOWS
from tickloom.operators.cleaning import filter_valid_ticks
from tickloom.operators.windows import WINDOW, aggregate_windows
from tickloom.sources.tables import read_ticks
from tickloom.storage import materialize

# Standard deviation floor per feature, so that a pegged coin's first small move or an illiquid
# coin's second tick in an interval does not get an infinite z-score.
_MIN_STDDEV = {"profit": 1e-4, "price_range": 0.25, "volume": 0.25, "tick_rate": 0.25}
# Converts a median absolute deviation to a standard deviation, assuming a normal distribution.
_MAD_TO_STDDEV = 1.4826
_P5_P95_RANGE_STDDEVS = 3.29
_Z_SCORE_CAP = 3.0
# Correlations are shrunk with a prior of this many uncorrelated intervals, and the shrinkage factor
# stays below 1. This keeps the correlation matrix invertible.
_PRIOR_INTERVALS = 10
_MAX_SHRINKAGE_FACTOR = 0.95


def score_intervals(
    records: DataFrame, min_intervals: int = 12, threshold: float = 5.0
) -> DataFrame:
    """Return each symbol's intervals with an ``anomaly_score`` in standard deviations.

    ``is_anomaly`` flags scores above ``threshold``, and ``main_cause`` names the feature with the
    largest absolute z-score. Symbols with fewer than ``min_intervals`` intervals have too little
    history for their own baseline, so they use the market-wide location and scale.
    """
    features = materialize(_interval_features(records))
    has_enough_history = col("interval_count") >= min_intervals
    z_scores = {
        name: when(has_enough_history, col(name)).otherwise(pooled)
        for name, pooled in _pooled_z_scores(features).items()
    }
    whitened = _with_whitened_features(
        _with_robust_z_scores(features).withColumns(z_scores)
    )
    score = sqrt(sum(col(f"{name}_part") ** 2 for name in _MIN_STDDEV))
    largest_deviation = greatest(
        *(
            struct(F.abs(f"{name}_z").alias("size"), lit(name).alias("name"))
            for name in _MIN_STDDEV
        )
    )
    return whitened.select(
        "symbol",
        *WINDOW,
        "tick_count",
        "volume",
        "profit",
        "price_range",
        score.alias("anomaly_score"),
        (score > threshold).alias("is_anomaly"),
        largest_deviation["name"].alias("main_cause"),
    )


def _interval_features(records: DataFrame) -> DataFrame:
    """Compute per-interval metrics, plus ``<feature>_x`` versions transformed to reduce skewness."""
    ticks = filter_valid_ticks(records, "volume", positive=["open", "close"])
    prices = [
        when(col(name) > 0, col(name)) for name in ("open", "high", "low", "close")
    ]
    aggregates = {
        "tick_count": F.count("*"),
        "volume": F.sum("volume"),
        "mean_open": avg("open"),
        "profit": avg(col("close") - col("open")),
        "price_range": F.max(greatest(*prices)) - F.min(least(*prices)),
    }
    range_in_basis_points = col("price_range") / col("mean_open") * 10_000
    return aggregate_windows(ticks, INTERVAL_WINDOWS, aggregates).withColumns(
        {
            "profit_x": col("profit") / col("mean_open"),
            "price_range_x": log1p(range_in_basis_points),
            "volume_x": log1p("volume"),
            "tick_rate_x": log("tick_count"),
        }
    )


def _over_symbol_window(aggregate: Column) -> Column:
    return aggregate.over(Window.partitionBy("symbol"))


def _with_robust_z_scores(df: DataFrame) -> DataFrame:
    """Add ``<feature>_z``: the deviation from the symbol's median, in robust standard deviations."""
    deviations = {
        f"{name}_z": col(f"{name}_x") - _over_symbol_window(F.median(f"{name}_x"))
        for name in _MIN_STDDEV
    }

    def scale_by_mad(column: str, min_stddev: float) -> Column:
        stddev = _over_symbol_window(F.median(F.abs(column))) * _MAD_TO_STDDEV
        return col(column) / greatest(stddev, lit(min_stddev))

    return df.withColumns(
        {**deviations, "interval_count": _over_symbol_window(F.count("*"))}
    ).withColumns(
        {
            f"{name}_z": scale_by_mad(f"{name}_z", min_stddev)
            for name, min_stddev in _MIN_STDDEV.items()
        }
    )


def _pooled_z_scores(features: DataFrame) -> dict[str, Column]:
    """Build each ``<feature>_z`` from statistics pooled across all symbols.

    The market mixes low- and high-volatility symbols, so the scale is estimated from the 5th to 95th
    percentile range instead of the interquartile range.
    """
    estimates = (
        percentile_approx(f"{name}_x", [0.05, 0.5, 0.95]) for name in _MIN_STDDEV
    )
    z_scores = {}
    for name, percentiles in zip(
        _MIN_STDDEV, features.agg(*estimates).first(), strict=True
    ):
        p5, median, p95 = percentiles or (0.0, 0.0, 0.0)
        stddev = max(_MIN_STDDEV[name], (p95 - p5) / _P5_P95_RANGE_STDDEVS)
        z_scores[f"{name}_z"] = (col(f"{name}_x") - median) / stddev
    return z_scores


def _with_whitened_features(df: DataFrame) -> DataFrame:
    """Add ``<feature>_part``: each z-score's residual after regressing out the preceding features.

    The residuals are uncorrelated with unit variance, so their norm is the Mahalanobis distance.
    Features are regressed out one at a time, leaving the partial correlations of the remaining ones.
    """
    names = list(_MIN_STDDEV)
    count = col("interval_count")
    shrinkage_factor = _MAX_SHRINKAGE_FACTOR * count / (count + _PRIOR_INTERVALS)

    def cross_moment(a: str, b: str) -> Column:
        x, y = (
            greatest(least(f"{name}_z", lit(_Z_SCORE_CAP)), lit(-_Z_SCORE_CAP))
            for name in (a, b)
        )
        return _over_symbol_window(avg(x * y))

    def estimate_correlation(a: str, b: str) -> Column:
        raw_corr = try_divide(
            cross_moment(a, b), sqrt(cross_moment(a, a) * cross_moment(b, b))
        )
        return shrinkage_factor * coalesce(raw_corr, lit(0.0))

    df = df.withColumns(
        {f"{a}_{b}": estimate_correlation(a, b) for a, b in combinations(names, 2)}
        | {f"{name}_part": col(f"{name}_z") for name in names}
    )
    while len(names) > 1:
        pivot, *names = names
        corr = {name: col(f"{pivot}_{name}") for name in names}
        residual_stddev = {name: sqrt(1 - corr[name] ** 2) for name in names}
        regressor = col(f"{pivot}_part")
        residuals = {
            f"{name}_part": (col(f"{name}_part") - corr[name] * regressor)
            / residual_stddev[name]
            for name in names
        }
        partial_correlations = {
            f"{a}_{b}": (col(f"{a}_{b}") - corr[a] * corr[b])
            / (residual_stddev[a] * residual_stddev[b])
            for a, b in combinations(names, 2)
        }
        df = df.withColumns(residuals | partial_correlations)
    return df


@job
def learned_trading_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each symbol's 10-minute intervals by their deviation from its usual trading."""
    return score_intervals(read_ticks(spark, data_dir))
