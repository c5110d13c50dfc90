"""Event-time streaming jobs, each with a different strategy for handling late data."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    concat_ws,
    count,
    count_if,
    greatest,
    lit,
    md5,
    to_date,
    unhex,
    when,
)

from tickloom.catalog import job
from tickloom.functions.clock import (
    INTERVAL_WINDOWS,
    SLIDING_WINDOWS,
    Windows,
    epoch_day,
    epoch_millis,
    epoch_minute,
    minutes,
)
from tickloom.functions.measures import alias_aggregates, sum_if, totals
from tickloom.operators.cleaning import (
    normalized_price_columns,
    is_valid_tick,
    filter_valid_event_time,
    filter_valid_ticks,
    with_event_time,
)
from tickloom.operators.picks import average_closes
from tickloom.operators.windows import (
    WINDOW,
    WINDOW_SCHEMA,
    aggregate_windows,
    with_window,
)
from tickloom.sinks.batch_log import DailyBatchLog
from tickloom.sinks.partitioned import PartitionedTable
from tickloom.storage import cached
from tickloom.streaming.base import REPLAY_RUNS, StreamJob
from tickloom.streaming.feeds import Feed
from tickloom.streaming.windowed import WindowRange, WindowJob, mask_invalid_ticks


class EventTimeAverage(WindowJob):
    """Average close price per event-time window, with ``grace`` minutes of allowed lateness.

    Lateness depends only on a tick's own arrival time, so neither batch boundaries nor a
    future-dated tick can make another tick late. Late ticks are available from :meth:`missed`.
    """

    windows = SLIDING_WINDOWS
    totals = totals("close")
    schema = f"{WINDOW_SCHEMA}, symbol string, tick_count bigint, avg_close double"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        windows: Windows | None = None,
        grace: int = 1,
    ) -> None:
        super().__init__(spark, folder, windows)
        self.grace = grace
        self._missed = self.log(
            "missed",
            f"{WINDOW_SCHEMA}, tick_id bigint, symbol string, event_time timestamp_ntz, "
            "arrived_at timestamp_ntz",
        )

    def ticks(self, df: DataFrame) -> DataFrame:
        is_valid = is_valid_tick("open", "close") & col("event_time").isNotNull()
        ticks_df = mask_invalid_ticks(
            with_event_time(df), is_valid, "tick_id", "event_time", "close"
        )
        is_late = col("symbol").isNotNull() & (
            self._own_ends()[0] < self._first_open_end()
        )
        return ticks_df.withColumn("aside", when(is_late, True))

    def window_ends(self) -> tuple[Column, Column]:
        first_end, last_end = self._own_ends()
        return greatest(first_end, self._first_open_end()), last_end

    def finish(self, closed_df: DataFrame, window_range: WindowRange) -> DataFrame:
        return average_closes(closed_df)

    def set_aside(self, df: DataFrame, batch_id: int) -> None:
        late_df = (
            with_window(df, self.windows, "event_time")
            .where(col("arrived_at") >= col("window_end") + minutes(self.grace))
            .select(*WINDOW, "tick_id", "symbol", "event_time", "arrived_at")
        )
        self._missed.write(late_df, batch_id, skip_empty=True)

    def missed(self) -> DataFrame:
        """Return the late ticks, with one row for each window a tick missed."""
        return self._missed.read().drop("batch_id")

    def _own_ends(self) -> tuple[Column, Column]:
        return self.windows.ends_around(epoch_minute(col("event_time")))

    def _first_open_end(self) -> Column:
        return self.windows.ends_around(epoch_minute(col("arrived_at")) - self.grace)[0]


class DeduplicatedVolume(StreamJob):
    """Tick count and volume per event-time interval, after deduplicating resent ticks.

    Only ticks with an event time within ``max_offset`` minutes of their arrival time are used. A
    state table stores a 16-byte fingerprint per tick, partitioned by event date, and each batch
    reads only the time range it covers. Duplicates are detected regardless of order or delay.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        intervals: Windows = INTERVAL_WINDOWS,
        max_offset: int = 12 * 60,
    ) -> None:
        super().__init__(spark, folder)
        self.intervals = intervals
        self.max_offset = max_offset
        schema = f"{WINDOW_SCHEMA}, symbol string, tick_count bigint, volume double"
        self._additions = self.log("output", schema)
        self._seen = DailyBatchLog(
            spark, f"{self.folder}/seen", "minute bigint, fingerprint binary"
        )

    def plan(self, feed: Feed) -> DataFrame:
        event_time = col("event_time")
        is_within_offset = F.abs(event_time - col("arrived_at")) <= minutes(
            self.max_offset
        )
        prices = array(*normalized_price_columns().values()).cast("string")
        dedup_key = concat_ws(
            " ", epoch_millis(event_time).cast("string"), prices, "symbol"
        )
        ticks_df = filter_valid_event_time(
            filter_valid_ticks(feed.rows, "volume")
        ).where(is_within_offset)
        return ticks_df.select(
            unhex(md5(dedup_key)).alias("fingerprint"), "symbol", event_time, "volume"
        )

    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        day = epoch_day(col("event_time"))
        minute = epoch_minute(col("event_time"))
        aggregates = {"tick_count": count("*"), "volume": F.sum("volume")}
        with cached(batch_df.distinct()) as ticks_df:
            days, min_minute, max_minute = ticks_df.agg(
                collect_set(day), F.min(minute), F.max(minute)
            ).first()
            if not days:
                return
            seen_filter = (col("batch_id") < batch_id) & col("minute").between(
                min_minute, max_minute
            )
            seen_df = self._seen.read(set(days)).where(seen_filter)
            with cached(ticks_df.join(seen_df, "fingerprint", "left_anti")) as new_df:
                increments_df = aggregate_windows(
                    new_df, self.intervals, aggregates, time="event_time"
                )
                self._additions.write(increments_df, batch_id)
                fingerprints_df = new_df.select(
                    minute.alias("minute"), "fingerprint", day.alias("day")
                )
                self._seen.write(fingerprints_df, col("day"), batch_id)

    def result(self) -> DataFrame:
        aggregates = {name: F.sum(name) for name in ("tick_count", "volume")}
        return (
            self._additions.read()
            .groupBy(*WINDOW, "symbol")
            .agg(*alias_aggregates(aggregates))
        )


class CorrectedVolume(StreamJob):
    """Volume per event-time interval, upserted as late ticks arrive.

    Allowed lateness is unbounded, so no interval can be evicted. Totals are therefore kept in the
    output table instead of the state store, and a batch rewrites only the affected date partitions.
    Each row records the last batch merged into it, which makes batch retries idempotent.
    """

    def __init__(
        self, spark: SparkSession, folder: str, intervals: Windows = INTERVAL_WINDOWS
    ) -> None:
        super().__init__(spark, folder)
        self.intervals = intervals
        schema = (
            f"{WINDOW_SCHEMA}, symbol string, tick_count bigint, volume double, late_count bigint, "
            "late_volume double, last_batch bigint, event_date date"
        )
        self._volumes = PartitionedTable(
            spark, f"{self.folder}/output", schema, "event_date"
        )

    def plan(self, feed: Feed) -> DataFrame:
        ticks_df = filter_valid_event_time(filter_valid_ticks(feed.rows, "volume"))
        return ticks_df.select("symbol", "event_time", "arrived_at", "volume")

    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        is_late = col("arrived_at") >= col("window_end")
        aggregates = {
            "tick_count": count("*"),
            "volume": F.sum("volume"),
            "late_count": count_if(is_late),
            "late_volume": sum_if(is_late, col("volume")),
        }
        merge_keys = [*WINDOW, "symbol", "event_date"]

        def merge_totals(current_df: DataFrame, updates_df: DataFrame) -> DataFrame:
            pending_df = updates_df.join(
                current_df.where(col("last_batch") >= batch_id), merge_keys, "left_anti"
            )
            merge_aggregates = {name: F.sum(name) for name in aggregates} | {
                "last_batch": F.max("last_batch")
            }
            return (
                current_df.unionByName(pending_df)
                .groupBy(merge_keys)
                .agg(*alias_aggregates(merge_aggregates))
            )

        updates_df = aggregate_windows(
            batch_df, self.intervals, aggregates, time="event_time"
        ).withColumns(
            {
                "last_batch": lit(batch_id).cast("bigint"),
                "event_date": to_date("window_start"),
            }
        )
        with cached(updates_df):
            self._volumes.upsert(updates_df, merge_totals)

    def result(self) -> DataFrame:
        return self._volumes.read().drop("last_batch", "event_date")


@job
def stream_event_time_moving_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run analysis 1 (moving average close) on event time, with one minute of allowed lateness."""
    return EventTimeAverage.in_new_folder(spark).replay(data_dir)


@job
def stream_distinct_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute volume per 10-minute event-time window, deduplicating resent ticks."""
    return DeduplicatedVolume.in_new_folder(spark).replay(data_dir, REPLAY_RUNS)


@job
def stream_late_volume_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain volume per 10-minute event-time window, upserting corrections for late ticks."""
    return CorrectedVolume.in_new_folder(spark).replay(data_dir, REPLAY_RUNS)
