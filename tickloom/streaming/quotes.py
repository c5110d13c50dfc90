"""OHLCV candles and latest quotes from the tick stream."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, least, lit, pmod, struct

from tickloom.catalog import job
from tickloom.functions.measures import (
    ExactTotals,
    two_phase_aggregates,
    first_tick_aggregates,
    last_tick_aggregates,
)
from tickloom.operators.cleaning import (
    is_valid_tick,
    filter_valid_event_time,
    filter_valid_ticks,
)
from tickloom.operators.windows import WINDOW, WINDOW_SCHEMA
from tickloom.sinks.partitioned import PartitionedTable
from tickloom.sources.messages import CORE_FIELDS
from tickloom.sources.tables import FLAT_PRICE_NAMES, FLAT_PRICE_SCHEMA
from tickloom.storage import cached
from tickloom.streaming.base import REPLAY_RUNS, StreamJob
from tickloom.streaming.feeds import Feed
from tickloom.streaming.windowed import WindowRange, WindowJob, mask_invalid_ticks

# Order matters: the first three columns are the sort key for selecting the latest quote.
_QUOTE_COLUMNS = (
    "event_time",
    "arrived_at",
    "tick_id",
    "open_price",
    "close_price",
    "volume",
)


class Candles(WindowJob):
    """Open, high, low, close and volume per arrival-time interval and symbol.

    High and low are computed across all four price fields, since a tick's own high and low may be
    missing or swapped.
    """

    schema = f"{WINDOW_SCHEMA}, symbol string, {FLAT_PRICE_SCHEMA}, tick_count bigint"

    @property
    def totals(self) -> ExactTotals:
        price_columns = ("open", "high", "low", "close")
        aggregates = first_tick_aggregates(open_price="open") | last_tick_aggregates(
            close_price="close"
        )
        aggregates |= two_phase_aggregates(F.max, high_price=greatest(*price_columns))
        aggregates |= two_phase_aggregates(F.min, low_price=least(*price_columns))
        return ExactTotals(
            others=aggregates | two_phase_aggregates(F.sum, volume="volume")
        )

    def ticks(self, df: DataFrame) -> DataFrame:
        return mask_invalid_ticks(
            df, is_valid_tick(*CORE_FIELDS), "tick_id", *FLAT_PRICE_NAMES
        )

    def finish(self, closed_df: DataFrame, window_range: WindowRange) -> DataFrame:
        return closed_df.select(
            *WINDOW, "symbol", *FLAT_PRICE_NAMES.values(), "tick_count"
        )


class LatestQuotes(StreamJob):
    """A table of the latest quote per symbol, by event time.

    The upsert is order-independent and idempotent, so late ticks and batch retries need no special
    handling. Symbols are hashed into ``buckets`` partitions, and a batch rewrites only the affected
    ones. The bucket count must not change once the table exists.
    """

    def __init__(self, spark: SparkSession, folder: str, buckets: int = 4) -> None:
        super().__init__(spark, folder)
        self.buckets = buckets
        schema = (
            "symbol string, tick_id bigint, event_time timestamp_ntz, arrived_at timestamp_ntz, "
            "open_price double, close_price double, volume double, bucket int"
        )
        self._quotes = PartitionedTable(
            spark, f"{self.folder}/output", schema, "bucket"
        )

    def plan(self, feed: Feed) -> DataFrame:
        ticks_df = filter_valid_event_time(filter_valid_ticks(feed.rows, "close"))
        # Drop future-dated ticks, which would block all valid updates until their event time.
        valid_df = ticks_df.where(col("event_time") <= col("arrived_at"))
        return valid_df.withColumnsRenamed(FLAT_PRICE_NAMES).select(
            "symbol", *_QUOTE_COLUMNS
        )

    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(self._newest(batch_df)) as updates_df:
            self._quotes.upsert(
                updates_df,
                lambda old_df, new_df: self._newest(old_df.unionByName(new_df)),
            )

    def result(self) -> DataFrame:
        return self._quotes.read().drop("bucket")

    def _newest(self, quotes_df: DataFrame) -> DataFrame:
        bucket = pmod(F.hash("symbol"), lit(self.buckets)).alias("bucket")
        latest_df = quotes_df.groupBy("symbol").agg(
            F.max(struct(*_QUOTE_COLUMNS)).alias("quote")
        )
        return latest_df.select("symbol", "quote.*", bucket)


@job
def stream_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build 10-minute OHLCV candles from the tick stream."""
    return Candles.in_new_folder(spark).replay(data_dir)


@job
def stream_latest_quote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the latest quote per symbol. Late ticks never overwrite a newer quote."""
    return LatestQuotes.in_new_folder(spark).replay(data_dir, REPLAY_RUNS)
