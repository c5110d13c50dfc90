"""Chronological train/test splitting and holdout evaluation."""

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col

from tickloom.functions.clock import time_literal
from tickloom.operators.returns import previous_interval_value
from tickloom.operators.windows import symbol_time_window
from tickloom.storage import materialize

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Evaluation:
    """Test set predictions, with the model and baseline errors.

    The errors are None if the test set is empty.
    """

    predictions: DataFrame
    measure: str
    model_error: float | None
    baseline_error: float | None

    def __post_init__(self) -> None:
        errors = (self.model_error, self.baseline_error)
        _log.info("Held-out %s: model %s, baseline %s", self.measure, *errors)


def trailing_mean(value: Column | str, lookback: int) -> Column:
    """Average ``value`` over the symbol's last ``lookback`` traded intervals, excluding the current one."""
    return avg(value).over(symbol_time_window().rowsBetween(-lookback, -1))


def train_test_split(
    intervals: DataFrame, train_fraction: float = 0.75
) -> tuple[DataFrame, DataFrame]:
    """Split ``intervals``, with one row per symbol and interval, into training and test sets.

    Only rows whose symbol also traded in the immediately preceding interval are kept. All symbols
    share one cutoff time, ``train_fraction`` of the way from the first interval to the last.
    """
    df = materialize(
        intervals.withColumn("preceding", previous_interval_value("window_start"))
    )
    samples = df.where(col("preceding").isNotNull()).drop("preceding")
    min_start, max_start = df.agg(F.min("window_start"), F.max("window_start")).first()
    if min_start is None:
        return samples, samples
    before_cutoff = col("window_start") < time_literal(
        min_start + (max_start - min_start) * train_fraction
    )
    return samples.where(before_cutoff), samples.where(~before_cutoff)
