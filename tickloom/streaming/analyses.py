"""The three streaming analyses, from broker records to output.

1. Each symbol's mean close over the last 10 minutes, every 5 minutes.
2. The symbol with the highest profit (mean close minus mean open) in the same windows.
3. The top symbols by volume every 10 minutes, either cumulative or per interval.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lead

from tickloom.catalog import job
from tickloom.functions.clock import SLIDING_WINDOWS, Windows, minutes
from tickloom.functions.measures import (
    amount,
    average,
    two_phase_aggregates,
    profit,
    profit_sort_key,
    totals,
    units,
)
from tickloom.operators.picks import (
    TOP,
    average_closes,
    select_top_candidates,
    select_profit_leaders,
    select_purchase_picks,
    select_running_leaders,
    with_running_volume,
)
from tickloom.operators.ranking import with_rank
from tickloom.operators.reports import (
    format_average_report,
    profit_report,
    volume_report,
)
from tickloom.operators.windows import WINDOW, WINDOW_SCHEMA, repeat_steps
from tickloom.sources.messages import CORE_FIELDS
from tickloom.streaming.base import REPLAY_RUNS
from tickloom.streaming.windowed import MessageJob, WindowRange


class MovingAverageClose(MessageJob):
    """Moving average close (analysis 1). The console shows up to ten symbols per slide."""

    windows = SLIDING_WINDOWS
    fields = ("open", "close")
    totals = totals("close")
    schema = f"{WINDOW_SCHEMA}, symbol string, tick_count bigint, avg_close double"

    def finish(self, closed_df: DataFrame, span: WindowRange) -> DataFrame:
        return average_closes(closed_df)

    def report(self, output_df: DataFrame) -> DataFrame:
        return format_average_report(output_df)


class TopProfit(MessageJob):
    """Most profitable symbol per window (analysis 2).

    Only symbols with a tick in the window are ranked, and the highest profit may be negative.
    """

    windows = SLIDING_WINDOWS
    fields = ("open", "close")
    totals = totals(*fields)
    schema = f"{WINDOW_SCHEMA}, symbol string, profit double"

    def finish(self, closed_df: DataFrame, span: WindowRange) -> DataFrame:
        return select_profit_leaders(closed_df)

    def report(self, output_df: DataFrame) -> DataFrame:
        return profit_report(output_df)


class VolumeJob(MessageJob):
    """Base class for jobs that rank symbols by volume and output the first ``top``."""

    fields = ("volume",)
    totals = totals(*fields)

    def __init__(
        self, spark: SparkSession, folder: str, *, top: int = TOP, **options
    ) -> None:
        super().__init__(spark, folder, **options)
        self.top = top


class PurchasePick(VolumeJob):
    """Top symbols by volume per interval (analysis 3), with the first flagged as a buy."""

    schema = (
        f"{WINDOW_SCHEMA}, volume_rank int, symbol string, volume double, buy boolean"
    )

    def finish(self, closed_df: DataFrame, span: WindowRange) -> DataFrame:
        return select_purchase_picks(closed_df, self.top)


class RunningVolumeJob(MessageJob):
    """Base class for jobs that keep each symbol's cumulative volume as non-expiring state."""

    carries = True

    def carry(self, closed_df: DataFrame, as_of: Column) -> DataFrame:
        aggs = (merge.alias(name) for name, (_, merge) in self.totals.others.items())
        state = closed_df.groupBy("symbol").agg(
            units("volume").total().alias("volume_units"), *aggs
        )
        return state.withColumn("window_end", as_of)


class TopRunningVolume(RunningVolumeJob, VolumeJob):
    """Top symbols by cumulative volume (analysis 3).

    Totals never expire, so inactive symbols stay in the ranking. A live feed produces a report
    every interval, with or without ticks. For a bounded feed, reports end at the last interval that
    contains a tick.
    """

    schema = "window_end timestamp_ntz, volume_rank int, symbol string, running_volume double"

    def finish(self, closed_df: DataFrame, span: WindowRange) -> DataFrame:
        top_df = select_top_candidates(
            with_running_volume(closed_df), self.windows.length, self.top
        )
        return select_running_leaders(
            top_df, span.through, self.windows.length, self.top
        )

    def report(self, output_df: DataFrame) -> DataFrame:
        return volume_report(output_df)


class VolumeFreshnessReport(TopRunningVolume):
    """Cumulative volume ranking (analysis 3) with a data freshness timestamp.

    ``last_tick_at`` is the latest arrival time included in the totals. For a bounded feed, reports
    continue for ``linger`` minutes after the topic's last record.
    """

    schema = f"{TopRunningVolume.schema}, last_tick_at timestamp_ntz"

    def __init__(
        self, spark: SparkSession, folder: str, *, linger: int = 60, **options
    ) -> None:
        super().__init__(spark, folder, **options)
        self.linger = linger
        self.totals = totals(
            "volume", **two_phase_aggregates(F.max, last_tick_at="arrived_at")
        )

    def stops_at(self, clock: int, last_window_end: int) -> int:
        return clock + self.linger

    def finish(self, closed_df: DataFrame, span: WindowRange) -> DataFrame:
        step = self.windows.length
        # This unpartitioned window has one row per interval, regardless of symbol or tick count.
        next_change = lead("window_end").over(Window.orderBy("window_end"))
        changes = (
            closed_df.groupBy("window_end")
            .agg(F.max("last_tick_at").alias("last_tick_at"))
            .withColumn("through", coalesce(next_change - minutes(step), span.through))
        )
        filled = repeat_steps(changes, "window_end", col("through"), step).drop(
            "through", "steps"
        )
        return super().finish(closed_df, span).join(filled, "window_end")

    def result(self) -> DataFrame:
        return super().result().withColumnRenamed("window_end", "report_at")


class IntervalVolumes(RunningVolumeJob):
    """Tick count, volume and cumulative volume for each symbol traded in an interval."""

    fields = ("volume",)
    totals = totals(*fields)
    schema = f"{WINDOW_SCHEMA}, symbol string, tick_count bigint, volume double, running_volume double"

    def finish(self, closed_df: DataFrame, span: WindowRange) -> DataFrame:
        return with_running_volume(closed_df).select(
            *WINDOW, "symbol", "tick_count", amount("volume"), amount("running_volume")
        )


class CombinedDashboard(RunningVolumeJob):
    """All three analyses per interval, computed in a single pass over the feed."""

    fields = CORE_FIELDS
    totals = totals(*fields)
    schema = (
        f"{WINDOW_SCHEMA}, symbol string, avg_close double, profit double, volume double, "
        "running_volume double, profit_rank int, volume_rank int, both_pick boolean"
    )

    def finish(self, closed_df: DataFrame, span: WindowRange) -> DataFrame:
        dashboard_df = with_running_volume(closed_df).where(
            col("window_end") > span.since
        )
        dashboard_df = with_rank(
            dashboard_df, "profit_rank", profit_sort_key(), ["window_end"]
        )
        dashboard_df = with_rank(
            dashboard_df, "volume_rank", units("volume").key(), ["window_end"]
        )
        return dashboard_df.select(
            *WINDOW,
            "symbol",
            average("close"),
            profit(),
            amount("volume"),
            amount("running_volume"),
            "profit_rank",
            "volume_rank",
            ((col("profit_rank") == 1) & (col("volume_rank") == 1)).alias("both_pick"),
        )


@job
def stream_moving_avg_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's mean close over 10-minute windows sliding every 5 minutes."""
    return MovingAverageClose.in_new_folder(spark).replay(data_dir)


@job
def stream_hourly_moving_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the one-hour moving average close from 5-minute panes, aggregating each tick once."""
    hourly_job = MovingAverageClose.in_new_folder(
        spark, windows=Windows(length=60, slide=5)
    )
    return hourly_job.replay(data_dir)


@job
def stream_top_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most profitable symbol in 10-minute windows sliding every 5 minutes."""
    return TopProfit.in_new_folder(spark).replay(data_dir)


@job
def stream_running_volume_top_four(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the top four symbols by cumulative volume every 10 minutes."""
    return TopRunningVolume.in_new_folder(spark).replay(data_dir)


@job
def stream_report_through_silence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report top cumulative volumes on schedule during feed gaps and for an hour after it ends."""
    return VolumeFreshnessReport.in_new_folder(spark).replay(data_dir)


@job
def stream_purchase_pick(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top four symbols by volume per 10-minute interval and flag the one to buy."""
    return PurchasePick.in_new_folder(spark).replay(data_dir)


@job
def stream_combined_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine all three analyses and flag symbols that rank first in both profit and volume."""
    return CombinedDashboard.in_new_folder(spark).replay(data_dir)


@job
def stream_resume_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the volume job with two mid-stream restarts, resuming from its checkpoint each time."""
    return IntervalVolumes.in_new_folder(spark).replay(data_dir, REPLAY_RUNS)
