"""Base classes for jobs that aggregate ticks by symbol and time window.

Each micro-batch is pre-aggregated by symbol and *pane* (the ticks that belong to the same set of
windows) and written to a table. Once the clock passes a window's end, its panes are merged and its
output is written. A window closes for all symbols at once, so cross-symbol logic such as ranking
is ordinary batch code.

No aggregation state is held in memory between batches, however long or out of order the input is.
Late ticks are never dropped: a tick for a closed window rewrites the output from that window on.

Progress is tracked in minutes since the epoch.
"""

import logging
from abc import abstractmethod
from contextlib import nullcontext
from dataclasses import asdict, dataclass, field, replace
from typing import ClassVar, NamedTuple

from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    explode,
    floor,
    lit,
    sequence,
    struct,
    to_json,
    when,
)

from tickloom.functions.clock import (
    INTERVAL_WINDOWS,
    MINUTES_PER_DAY,
    Windows,
    epoch_day,
    epoch_minute,
    from_epoch_minute,
)
from tickloom.functions.measures import ExactTotals
from tickloom.operators.cleaning import flatten
from tickloom.operators.windows import WINDOW
from tickloom.sinks.batch_log import DailyBatchLog, MetadataLog
from tickloom.sinks.console import print_report
from tickloom.sinks.partitioned import PartitionedTable
from tickloom.sources.messages import (
    LIVE_TOPIC,
    QUARANTINE_SCHEMA,
    RECORD_COLUMNS,
    decode,
    rejection_reason,
)
from tickloom.storage import cached
from tickloom.streaming.base import StreamJob
from tickloom.streaming.feeds import CLOCK_COLUMNS, Feed
from tickloom.streaming.replay import Replay

_log = logging.getLogger(__name__)


class WindowRange(NamedTuple):
    """The windows that end after ``since``, up to and including ``through``.

    ``continues`` is false for the first range and for any range that recomputes earlier output.
    """

    since: Column
    through: Column
    continues: bool


@dataclass(frozen=True)
class _Progress:
    """Job progress, persisted after each batch.

    Attributes:
        clock: The latest arrival or heartbeat time.
        first_end: End of the earliest window that contains a tick.
        last_end: End of the latest window that contains a tick.
        published: The output is up to date for all windows that end at or before this time.
        carried_by: ID of the batch that wrote the carry-over state as of ``published``, if any.
        origins: IDs of the replay splits read in this batch.
    """

    clock: int | None = None
    first_end: int | None = None
    last_end: int | None = None
    published: int | None = None
    carried_by: int | None = None
    origins: list[int] = field(default_factory=list)


def mask_invalid_ticks(df: DataFrame, is_valid: Column, *columns: str) -> DataFrame:
    """Select the clock columns, ``symbol`` (null unless ``is_valid``) and flattened ``columns``."""
    symbol = when(is_valid, col("symbol")).alias("symbol")
    return flatten(df).select(*CLOCK_COLUMNS, symbol, *columns)


class WindowJob(StreamJob):
    """Maintains an output table that contains each closed window's rows exactly once."""

    # Output schema. Must include window_end.
    schema: ClassVar[str]
    totals: ExactTotals
    # Grace period: minutes that a window stays open after its end.
    grace: int = 0
    # Whether a window's output depends on earlier windows; see carry().
    carries: ClassVar[bool] = False
    windows: Windows = INTERVAL_WINDOWS

    def __init__(
        self, spark: SparkSession, folder: str, windows: Windows | None = None
    ) -> None:
        super().__init__(spark, folder)
        if windows and windows.overlap and not self.windows.overlap:
            raise ValueError(
                f"{type(self).__name__} needs windows that do not overlap."
            )
        self.windows = windows or self.windows
        output_schema = f"{self.schema}, day int"
        self.output = PartitionedTable(
            spark, f"{self.folder}/output", output_schema, "day"
        )
        self._progress = MetadataLog(spark, f"{self.folder}/progress")

    @abstractmethod
    def ticks(self, df: DataFrame) -> DataFrame:
        """Return every row's clock columns, values to aggregate and ``symbol`` (null if invalid).

        Rows where the optional ``aside`` column is not null are passed to :meth:`set_aside`.
        """

    @abstractmethod
    def finish(self, closed_df: DataFrame, window_range: WindowRange) -> DataFrame:
        """Build the output for a window range from its aggregates and any carry-over state."""

    def carry(self, closed_df: DataFrame, as_of: Column) -> DataFrame:
        """Reduce aggregates and prior state up to ``as_of`` to the state that later windows need."""
        raise NotImplementedError

    def set_aside(self, df: DataFrame, batch_id: int) -> None:
        """Write any rows that :meth:`ticks` flagged in this batch to a side output.

        This write also collects the batch's observed metrics, so it must always run and must not
        shuffle. With a shuffle, Spark would drop the metrics of a batch that has no flagged rows.
        """
        raise NotImplementedError

    def announce(self, output_df: DataFrame) -> None:
        """Hook called with each window range's output after it is written."""

    def window_ends(self) -> tuple[Column, Column]:
        """Return the end times of the first and last windows that a tick contributes to."""
        return self.windows.ends_around(epoch_minute(col("arrived_at")))

    def stops_at(self, clock: int, last_end: int) -> int:
        """Return the upper limit for a bounded feed's clock."""
        return last_end

    def plan(self, feed: Feed) -> DataFrame:
        self._feed, self._backlog = feed, dict(feed.backlog or {})
        first_end, last_end = self.window_ends()
        is_included = col("symbol").isNotNull() & (first_end <= last_end)
        pane_bounds = {
            "first_end": when(is_included, first_end),
            "last_end": when(is_included, last_end),
        }
        return self.ticks(feed.clocked()).withColumns(pane_bounds)

    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        included_df = batch_df.where(col("first_end").isNotNull())
        partials_df = self.totals.parts(
            included_df, ["first_end", "last_end", "symbol"]
        )
        pane_log = DailyBatchLog(
            self.spark, f"{self.folder}/panes", partials_df.schema.toDDL()
        )
        with cached(batch_df):
            metrics = self._screen(batch_df, batch_id)
            if metrics.first_end is not None:
                pane_log.write(
                    partials_df, floor(col("last_end") / MINUTES_PER_DAY), batch_id
                )

        progress = self._advanced(
            _Progress(**self._progress.read(batch_id - 1) or {}), metrics
        )
        if progress.published is not None:
            through = self._closed_through(progress)
            if through > progress.published:
                self._publish(pane_log, progress, through, batch_id)
                progress = replace(progress, published=through, carried_by=batch_id)
        self._progress.write(asdict(progress), batch_id)

    def result(self) -> DataFrame:
        return self.output.read().drop("day")

    def replay_of(self, path: str) -> Replay:
        def get_processed_origins() -> set[int]:
            return {
                origin
                for entry in self._progress.read_all().values()
                for origin in entry["origins"]
            }

        return replace(super().replay_of(path), played=get_processed_origins)

    def _screen(self, batch_df: DataFrame, batch_id: int) -> Row:
        """Write flagged rows to the side output and collect batch metrics in a single pass."""
        if "aside" not in batch_df.columns:
            return batch_df.agg(*_progress_aggregates()).first()
        observation = Observation()
        observed_df = batch_df.observe(observation, *_progress_aggregates())
        self.set_aside(observed_df.where(col("aside").isNotNull()), batch_id)
        return Row(**observation.get)

    def _advanced(self, previous: _Progress, metrics: Row) -> _Progress:
        for origin in metrics.origins:
            self._backlog.pop(origin, None)
        updated = replace(
            previous,
            clock=_reduce_non_null(max, previous.clock, metrics.clock),
            origins=metrics.origins,
        )
        if metrics.first_end is None:
            return updated
        published = _reduce_non_null(
            min, previous.published, metrics.first_end - self.windows.slide
        )
        if (
            previous.published not in (None, published)
            and previous.carried_by is not None
        ):
            _log.warning(
                "Late ticks reopen %d minutes of output.",
                previous.published - published,
            )
        return replace(
            updated,
            first_end=_reduce_non_null(min, previous.first_end, metrics.first_end),
            last_end=_reduce_non_null(max, previous.last_end, metrics.last_end),
            published=published,
            carried_by=previous.carried_by if published == previous.published else None,
        )

    def _closed_through(self, progress: _Progress) -> int:
        limits = list(self._backlog.values())
        if self._feed.backlog is None:
            limits.append(progress.clock - self._feed.max_disorder)
        if self._feed.bounded:
            limits.append(self.stops_at(progress.clock, progress.last_end) + self.grace)
        return self.windows.last_end_by(min(limits) - self.grace)

    def _publish(
        self, pane_log: DailyBatchLog, progress: _Progress, through: int, batch_id: int
    ) -> None:
        since = progress.published
        is_continuation = progress.carried_by is not None
        window_range = WindowRange(
            from_epoch_minute(lit(since)),
            from_epoch_minute(lit(through)),
            is_continuation,
        )
        closed_df = self._closed(pane_log, since, through)
        if self.carries:
            state_log = self.log(
                "carried", self.carry(closed_df, window_range.since).schema.toDDL()
            )
            prior_state_df = state_log.read_batch(progress.carried_by)
            if not is_continuation and progress.first_end <= since:
                prior_state_df = self.carry(
                    self._closed(pane_log, progress.first_end - 1, since),
                    window_range.since,
                )
            closed_df = closed_df.unionByName(prior_state_df, allowMissingColumns=True)

        is_new = col("window_end") > window_range.since
        with cached(closed_df) if self.carries else nullcontext():
            if self.carries:
                state_log.write(self.carry(closed_df, window_range.through), batch_id)
            output_df = self.finish(closed_df, window_range).where(is_new)
            output_df = output_df.withColumn("day", epoch_day(col("window_end")))
            self.output.replace_tail(since // MINUTES_PER_DAY, is_new, output_df)
        self.announce(
            self.output.read_tail(since // MINUTES_PER_DAY).where(is_new).drop("day")
        )

    def _closed(self, pane_log: DailyBatchLog, since: int, through: int) -> DataFrame:
        """Merge panes into per-symbol aggregates for windows ending in ``(since, through]``."""
        length = self.windows.length
        end = col("ends_at")
        bounds = {
            "window_start": from_epoch_minute(end - length),
            "window_end": from_epoch_minute(end),
        }
        window_ends = explode(
            sequence("first_end", "last_end", lit(self.windows.slide))
        )
        days = range(
            since // MINUTES_PER_DAY, (through + length) // MINUTES_PER_DAY + 1
        )
        partials_df = (
            pane_log.read(days)
            .where(f"last_end > {since} and first_end <= {through}")
            .withColumn("ends_at", window_ends)
            .where(end.between(since + 1, through))
            .withColumns(bounds)
        )
        partition_key = "symbol" if self.carries else "window_end"
        return self.totals.merged(partials_df, [*WINDOW, "symbol"], partition_key)


def _progress_aggregates() -> list[Column]:
    """Return the aggregate expressions for a batch's progress metrics.

    The wall clock is used only for batches with no records, so a backlog does not close windows
    prematurely.
    """
    return [
        epoch_minute(coalesce(F.max("arrived_at"), F.max("wall_clock"))).alias("clock"),
        F.min("first_end").alias("first_end"),
        F.max("last_end").alias("last_end"),
        collect_set("origin").alias("origins"),
    ]


def _reduce_non_null(agg_func, *values: int | None) -> int | None:
    return agg_func((value for value in values if value is not None), default=None)


class MessageJob(WindowJob):
    """A window job that computes exact totals of the required fields from one topic's raw records.

    Each record is read and decoded once. Invalid records are available from :meth:`quarantined`
    once the batch that read them completes.
    """

    table = "tick_messages"
    # Price fields required in every message.
    fields: ClassVar[tuple[str, ...]]

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        topic: str = LIVE_TOPIC,
        windows: Windows | None = None,
        console: bool = False,
    ) -> None:
        super().__init__(spark, folder, windows)
        self.topic = topic
        self.console = console
        self._quarantine = self.log("quarantine", QUARANTINE_SCHEMA)

    def report(self, output_df: DataFrame) -> DataFrame:
        """Format ``output_df`` for the console as ``window_end`` and ``text`` columns."""
        return output_df.select("window_end", to_json(struct("*")).alias("text"))

    def quarantined(self) -> DataFrame:
        """Return the quarantined records, each with its rejection ``reason``."""
        return self._quarantine.read().drop("batch_id")

    def ticks(self, df: DataFrame, *passthrough_columns: str) -> DataFrame:
        # Null out other topics' records instead of dropping them, so their file is marked as read.
        is_target_topic = col("topic") == self.topic
        reason = col("reason")
        masked_columns = {
            "payload": when(is_target_topic, col("payload")),
            "arrived_at": when(
                is_target_topic | col("topic").isNull(), col("arrived_at")
            ),
        }
        decoded_df = decode(df.withColumns(masked_columns), self.fields)
        rejected = when(
            is_target_topic & reason.isNotNull(),
            struct(*RECORD_COLUMNS, "payload", reason),
        )
        return decoded_df.withColumn("reason", rejection_reason(self.fields)).select(
            *CLOCK_COLUMNS,
            when(reason.isNull(), col("symbol")).alias("symbol"),
            *self.fields,
            *passthrough_columns,
            rejected.alias("aside"),
        )

    def set_aside(self, df: DataFrame, batch_id: int) -> None:
        self._quarantine.write(df.select("aside.*"), batch_id, skip_empty=True)

    def announce(self, output_df: DataFrame) -> None:
        if self.console:
            print_report(self.report(output_df))
