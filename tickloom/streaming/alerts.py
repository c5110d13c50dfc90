"""Alerts on the tick stream.

Both jobs aggregate ticks into windows first and compare only the aggregates. The state needed from
earlier batches is carried forward in a small table.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lead, lit

from tickloom.catalog import job
from tickloom.functions.clock import (
    INTERVAL_WINDOWS,
    MINUTE_WINDOWS,
    Windows,
    minutes,
    time_bucket_index,
)
from tickloom.functions.measures import amount, two_phase_aggregates, totals, units
from tickloom.operators.cleaning import is_valid_tick
from tickloom.operators.projection import with_columns_evaluated_once
from tickloom.operators.windows import WINDOW, WINDOW_SCHEMA
from tickloom.streaming.windowed import WindowRange, WindowJob, mask_invalid_ticks


class InactiveSymbolAlerts(WindowJob):
    """Alerts for symbols with no ticks for more than ``max_pause`` minutes.

    Inactivity is measured against the arrival times of other symbols, once per window. The output
    is a changelog: an alert is written with a null ``resumed_at`` as soon as it fires, and again
    with ``resumed_at`` set when the symbol resumes. :meth:`result` returns each alert's latest
    state.
    """

    windows = MINUTE_WINDOWS
    schema = (
        "symbol string, last_seen timestamp_ntz, alert_at timestamp_ntz, resumed_at timestamp_ntz, "
        "window_end timestamp_ntz"
    )
    carries = True

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        windows: Windows | None = None,
        max_pause: int = 10,
    ) -> None:
        super().__init__(spark, folder, windows)
        if self.windows.length > max_pause:
            raise ValueError("A window longer than the allowed pause could hide one.")
        self.max_pause = max_pause
        first_seen_agg = two_phase_aggregates(F.min, first_seen="arrived_at")
        self.totals = totals(
            **first_seen_agg, **two_phase_aggregates(F.max, last_seen="arrived_at")
        )

    def ticks(self, df: DataFrame) -> DataFrame:
        return mask_invalid_ticks(df, is_valid_tick())

    def carry(self, closed_df: DataFrame, as_of: Column) -> DataFrame:
        last_seen_df = closed_df.groupBy("symbol").agg(
            F.max("last_seen").alias("last_seen")
        )
        return last_seen_df.withColumn("window_end", as_of)

    def finish(self, closed_df: DataFrame, span: WindowRange) -> DataFrame:
        reported_df = closed_df.where(
            (col("window_end") <= span.since) & lit(span.continues)
        )
        max_ts, prev_max_ts = (
            df.agg(F.max("last_seen")).scalar() for df in (closed_df, reported_df)
        )
        alert_at = col("alert_at")
        resumed_at = col("resumed_at")
        symbol_window = Window.partitionBy("symbol").orderBy("last_seen")
        gaps_df = closed_df.select(
            "symbol",
            "last_seen",
            (col("last_seen") + minutes(self.max_pause)).alias("alert_at"),
            lead("first_seen").over(symbol_window).alias("resumed_at"),
            coalesce(lead("window_end").over(symbol_window), span.through).alias(
                "window_end"
            ),
        )
        is_unreported = resumed_at.isNotNull() | (
            coalesce(prev_max_ts, alert_at) <= alert_at
        )
        return gaps_df.where((coalesce(resumed_at, max_ts) > alert_at) & is_unreported)

    def result(self) -> DataFrame:
        grouped_alerts = super().result().groupBy("symbol", "last_seen", "alert_at")
        return grouped_alerts.agg(F.max("resumed_at").alias("resumed_at"))


class VolumeSurgeAlerts(WindowJob):
    """Alerts for intervals in which a symbol's volume exceeds ``factor`` times its baseline.

    The baseline is the symbol's mean volume over the preceding ``lookback`` intervals, counting
    only those in which it traded. At least ``min_intervals`` such intervals are required.
    """

    schema = f"{WINDOW_SCHEMA}, symbol string, volume double, usual_volume double, surge_ratio double"
    totals = totals("volume")
    carries = True

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        windows: Windows | None = None,
        factor: int = 3,
        lookback: int = 6,
        min_intervals: int = 3,
    ) -> None:
        super().__init__(spark, folder, windows)
        self.factor = factor
        self.lookback = lookback
        self.min_intervals = min_intervals

    def ticks(self, df: DataFrame) -> DataFrame:
        return mask_invalid_ticks(df, is_valid_tick("volume"), "volume")

    def carry(self, closed_df: DataFrame, as_of: Column) -> DataFrame:
        cutoff = as_of - minutes(self.lookback * self.windows.length)
        return closed_df.where(col("window_end") > cutoff)

    def finish(self, closed_df: DataFrame, span: WindowRange) -> DataFrame:
        lookback_window = f"""partition by symbol order by slot
            range between {self.lookback} preceding and 1 preceding"""
        lookback_total = units("earlier")
        scaled_volume = units("scaled")
        with_lookback_df = (
            closed_df.withColumn(
                "slot", time_bucket_index(col("window_end"), self.windows.length)
            )
            .withColumn("earlier_units", units("volume").total(lookback_window))
            .withColumn("earlier_count", expr(f"count(*) over ({lookback_window})"))
            .where(col("earlier_count") >= self.min_intervals)
            .withColumn("scaled_units", (units("volume") * "earlier_count").column())
        )
        excess_columns = {
            "excess_units": (scaled_volume - lookback_total * self.factor).column()
        }
        return (
            with_columns_evaluated_once(with_lookback_df, excess_columns)
            .where((lookback_total.sign() > 0) & (units("excess").sign() > 0))
            .select(
                *WINDOW,
                "symbol",
                amount("volume"),
                lookback_total.mean("earlier_count").alias("usual_volume"),
                scaled_volume.ratio(lookback_total).alias("surge_ratio"),
            )
        )


@job
def stream_quiet_symbol_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert when a symbol is inactive for over 10 minutes, and record when it resumes."""
    # Latency is irrelevant in a replay, so use the longest windows that still detect every gap.
    return InactiveSymbolAlerts.in_new_folder(spark, windows=INTERVAL_WINDOWS).replay(
        data_dir
    )


@job
def stream_volume_surges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert when a symbol's 10-minute volume far exceeds its average over the previous hour."""
    return VolumeSurgeAlerts.in_new_folder(spark).replay(data_dir)
