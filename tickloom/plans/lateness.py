"""Analysis of late and out-of-order ticks based on event time."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, count, count_if, inline, lit, struct

from tickloom.catalog import job
from tickloom.functions.clock import INTERVAL_WINDOWS, Windows, epoch_millis, minutes
from tickloom.functions.measures import sum_if
from tickloom.operators.cleaning import filter_valid_event_time, filter_valid_ticks
from tickloom.operators.sequences import ARRIVAL_ORDER, with_preceding_max_by_time
from tickloom.operators.windows import with_window
from tickloom.sources.tables import read_ticks


def loss_by_allowed_lateness(
    records: DataFrame,
    delays: Sequence[int] = (0, 1, 5, 15, 60, 360),
    intervals: Windows = INTERVAL_WINDOWS,
) -> DataFrame:
    """Compute data loss per symbol if event-time windows close ``delays`` minutes after ending."""

    def build_loss_struct(delay: int) -> Column:
        is_dropped = col("overdue") >= minutes(delay)
        return struct(
            lit(delay).alias("wait_minutes"),
            count("*").alias("tick_count"),
            count_if(is_dropped).alias("lost_count"),
            sum_if(is_dropped, col("volume")).alias("lost_volume"),
        )

    return (
        with_window(
            filter_valid_event_time(filter_valid_ticks(records, "volume")),
            intervals,
            "event_time",
        )
        .withColumn("overdue", col("arrived_at") - col("window_end"))
        .groupBy("symbol")
        .agg(array(*map(build_loss_struct, delays)).alias("losses"))
        .select("symbol", inline("losses"))
    )


def find_out_of_order_ticks(records: DataFrame) -> DataFrame:
    """Find ticks that arrived after a newer tick of the same symbol, with their event-time lag.

    Ticks with an event time after their arrival are excluded, since a single future-dated tick
    would make all subsequent ticks appear out of order.
    """
    ticks = filter_valid_ticks(records).select(
        "tick_id", "symbol", "arrived_at", "tick_time"
    )
    event_time = col("event_time")
    max_event_time = col("newest_seen")
    valid_ticks = filter_valid_event_time(ticks).where(event_time <= col("arrived_at"))
    lag_ms = (epoch_millis(max_event_time) - epoch_millis(event_time)).alias(
        "behind_ms"
    )
    return (
        with_preceding_max_by_time(
            valid_ticks, "newest_seen", event_time, ["symbol"], ARRIVAL_ORDER
        )
        .where(event_time < max_event_time)
        .select("tick_id", "symbol", event_time, max_event_time, lag_ms)
    )


@job
def lateness_loss_by_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the ticks and volume that each delay would drop, to help tune allowed lateness."""
    return loss_by_allowed_lateness(read_ticks(spark, data_dir))


@job
def out_of_order_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each symbol's out-of-order ticks and their event-time lag."""
    return find_out_of_order_ticks(read_ticks(spark, data_dir))
