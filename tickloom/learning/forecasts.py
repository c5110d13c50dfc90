"""Next-interval forecasts per symbol. All features come from intervals before the predicted one."""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    exp,
    expm1,
    expr,
    greatest,
    lag,
    least,
    lit,
    log,
    log1p,
    sqrt,
)

from tickloom.catalog import job
from tickloom.functions.clock import INTERVAL_WINDOWS
from tickloom.functions.measures import gain_units, two_phase_aggregates, totals
from tickloom.learning.holdout import Evaluation, trailing_mean, train_test_split
from tickloom.operators.cleaning import filter_valid_ticks
from tickloom.operators.windows import (
    WINDOW,
    aggregate_windows,
    sum_windows,
    symbol_time_window,
)
from tickloom.sources.tables import read_ticks

_RIDGE = 0.01
# Approximately the natural log of the largest double.
_MAX_LOG_VOLUME = 709.0


def forecast_volume(records: DataFrame) -> Evaluation:
    """Forecast each symbol's volume, using the previous interval's volume as the baseline.

    The model is a ridge regression of log(1 + volume) on the symbol's recent volumes and tick rates
    and on recent market-wide tick counts.
    """
    aggregates = {"tick_count": count("*"), "volume": F.sum("volume")}
    log_volume = _log_volume("volume")
    log_ticks = log("tick_count")
    market_ticks = log(F.sum("tick_count").over(Window.partitionBy("window_end")))
    features = array(
        *(trailing_mean(log_volume, lookback) for lookback in (1, 3, 12, 36)),
        *(trailing_mean(log_ticks, lookback) for lookback in (1, 12)),
        *(trailing_mean("market_ticks", lookback) for lookback in (1, 12)),
    )
    intervals = aggregate_windows(
        filter_valid_ticks(records, "volume"), INTERVAL_WINDOWS, aggregates
    )
    train_df, test_df = train_test_split(
        intervals.withColumn("market_ticks", market_ticks).select(
            "symbol",
            *WINDOW,
            col("volume").alias("actual_volume"),
            lag("volume").over(symbol_time_window()).alias("previous_volume"),
            log_volume.alias("label"),
            features.alias("features"),
        )
    )

    if train_df.isEmpty():
        scored = test_df.withColumn("prediction", _log_volume("previous_volume"))
    else:
        model = LinearRegression(solver="normal", regParam=_RIDGE).fit(
            _with_feature_vector(train_df)
        )
        scored = test_df.withColumn("prediction", _linear_score(model))
    clipped = least(greatest("prediction", lit(0.0)), lit(_MAX_LOG_VOLUME))
    predictions = scored.withColumn("predicted_volume", expm1(clipped)).select(
        "symbol", "window_start", "actual_volume", "previous_volume", "predicted_volume"
    )

    def rmsle(prediction_column: str) -> Column:
        return sqrt(
            avg((_log_volume(prediction_column) - _log_volume("actual_volume")) ** 2)
        )

    errors = predictions.agg(
        rmsle("predicted_volume"), rmsle("previous_volume")
    ).first()
    return Evaluation(
        predictions, "root mean squared error of log(1 + volume)", *errors
    )


def predict_gains(records: DataFrame) -> Evaluation:
    """Predict each symbol's probability of a profit, using the training base rate as the baseline.

    The model is a logistic regression on the symbol's recent momentum, how often its price was flat,
    and the market's recent direction. Only signs are used, so bad prices cannot dominate.
    """
    ticks = filter_valid_ticks(records, "open", "close")
    aggregates = totals(
        "open",
        "close",
        **two_phase_aggregates(F.sum, signs=expr("signum(close - open)")),
    )
    direction = col("direction")
    features = array(
        *(trailing_mean(direction, lookback) for lookback in (1, 3, 36)),
        *(trailing_mean("balance", lookback) for lookback in (1, 3, 6)),
        *(trailing_mean(F.abs(direction), lookback) for lookback in (1, 36)),
        *(trailing_mean("market_direction", lookback) for lookback in (1, 3)),
    )
    train_df, test_df = train_test_split(
        sum_windows(ticks, INTERVAL_WINDOWS, aggregates)
        .withColumn("balance", col("signs") / col("tick_count"))
        .withColumn("direction", gain_units().sign())
        .withColumn(
            "market_direction", avg(direction).over(Window.partitionBy("window_end"))
        )
        .withColumn("label", (direction > 0).cast("double"))
        .select("symbol", *WINDOW, "label", features.alias("features"))
    )

    (base_rate,) = train_df.agg(coalesce(avg("label"), lit(0.5))).first()
    if base_rate in (0.0, 1.0) or train_df.isEmpty():
        scored = test_df.withColumn("gain_probability", lit(base_rate))
    else:
        model = LogisticRegression(regParam=_RIDGE, tol=1e-4).fit(
            _with_feature_vector(train_df)
        )
        scored = test_df.withColumn(
            "gain_probability", 1 / (1 + exp(-_linear_score(model)))
        )

    def brier_score(probability: Column) -> Column:
        return avg((probability - col("label")) ** 2)

    errors = scored.agg(
        brier_score(col("gain_probability")), brier_score(lit(base_rate))
    ).first()
    gained = (col("label") == 1).alias("gained")
    predictions = scored.select("symbol", "window_start", gained, "gain_probability")
    return Evaluation(predictions, "mean squared error", *errors)


def _log_volume(column: str) -> Column:
    return least(log1p(column), lit(_MAX_LOG_VOLUME))


def _with_feature_vector(df: DataFrame) -> DataFrame:
    return df.withColumn("features", array_to_vector("features"))


def _linear_score(model: LinearRegressionModel | LogisticRegressionModel) -> Column:
    """Return the model's linear predictor over ``features`` as a column expression.

    ``transform`` would send the model to the executors with its training summary. That summary
    holds the session, which cannot be serialised once any query has used an ``Observation``.
    """
    weights = model.coefficients.toArray().tolist()
    terms = (col("features")[index] * weight for index, weight in enumerate(weights))
    return sum(terms, lit(model.intercept))


@job
def forecast_interval_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each symbol's volume 10 minutes ahead, so that buy decisions can be made early."""
    return forecast_volume(read_ticks(spark, data_dir)).predictions


@job
def predict_profit_direction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each symbol shows a profit in the next 10 minutes."""
    return predict_gains(read_ticks(spark, data_dir)).predictions
