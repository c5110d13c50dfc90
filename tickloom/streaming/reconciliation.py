"""Reconciliation of the live feed against a second collector's stream for the same market."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, struct, when

from tickloom.catalog import job
from tickloom.functions.measures import two_phase_aggregates, totals, units
from tickloom.operators.cleaning import is_valid_tick, stored
from tickloom.operators.projection import with_columns_evaluated_once
from tickloom.operators.windows import WINDOW, WINDOW_SCHEMA
from tickloom.sources.tables import table_path
from tickloom.streaming.feeds import CLOCK_COLUMNS, Feed
from tickloom.streaming.windowed import MessageJob, WindowRange

_SIDES = ("feed", "store")


def build_reconciliation_feed(message_feed: Feed, tick_feed: Feed) -> Feed:
    """Union broker records and another collector's ticks into a :class:`Reconciliation` feed."""
    quote = when(is_valid_tick("close"), struct("symbol", stored("close"))).alias(
        "store"
    )
    quotes_df = tick_feed.clocked().select(*CLOCK_COLUMNS, quote)
    is_replay = message_feed.backlog is not None and tick_feed.backlog is not None
    return Feed(
        message_feed.clocked().unionByName(quotes_df, allowMissingColumns=True),
        max(message_feed.max_disorder, tick_feed.max_disorder),
        message_feed.bounded and tick_feed.bounded,
        {**message_feed.backlog, **tick_feed.backlog} if is_replay else None,
    )


class Reconciliation(MessageJob):
    """Comparison of both sources' tick counts and average close prices per interval and symbol.

    The sources are combined in one aggregation instead of a join, so missing symbols and a lagging
    source need no special handling. The status is ``differ`` when the gap between the averages
    exceeds ``percent`` percent of the store's average.
    """

    fields = ("close",)
    schema = (
        f"{WINDOW_SCHEMA}, symbol string, feed_count bigint, store_count bigint, "
        "feed_close double, store_close double, status string"
    )

    def __init__(
        self, spark: SparkSession, folder: str, *, percent: int = 1, **options
    ) -> None:
        super().__init__(spark, folder, **options)
        self.percent = percent
        counts = {f"{side}_count": col(side).isNotNull().cast("int") for side in _SIDES}
        self.totals = totals(*_SIDES, **two_phase_aggregates(F.sum, **counts))

    def ticks(self, df: DataFrame) -> DataFrame:
        columns = {
            "symbol": coalesce("symbol", "store.symbol"),
            "store": col("store.close"),
        }
        return (
            super()
            .ticks(df, "store")
            .withColumns(columns)
            .withColumnRenamed("close", "feed")
        )

    def finish(self, closed_df: DataFrame, window_range: WindowRange) -> DataFrame:
        # Cross-multiply to compare averages. Margins of the same sign mean out of tolerance.
        cross_products = {
            "ours_units": (units("feed") * "store_count").column(),
            "theirs_units": (units("store") * "feed_count").column(),
        }
        margins = {
            f"{bound}_units": (
                units("ours") * 100 - units("theirs") * (100 + offset_pct)
            ).column()
            for bound, offset_pct in (("upper", self.percent), ("lower", -self.percent))
        }
        status = (
            when(col("store_count") == 0, "feed_only")
            .when(col("feed_count") == 0, "store_only")
            .when(units("upper").sign() * units("lower").sign() > 0, "differ")
            .otherwise("agree")
        )
        return with_columns_evaluated_once(
            with_columns_evaluated_once(closed_df, cross_products), margins
        ).select(
            *WINDOW,
            "symbol",
            *(f"{side}_count" for side in _SIDES),
            *(
                units(side).mean(f"{side}_count").alias(f"{side}_close")
                for side in _SIDES
            ),
            status.alias("status"),
        )

    def replay(self, data_dir: str, runs: int = 1) -> DataFrame:
        message_replay = self.replay_of(table_path(data_dir, self.table))
        path = table_path(data_dir, "ticks")
        folder = f"{message_replay.folder}_ticks"
        tick_replay = replace(message_replay, path=path, table="ticks", folder=folder)
        return self.run(
            build_reconciliation_feed(feed, next(tick_replay.feeds()))
            for feed in message_replay.feeds(runs)
        )


@job
def stream_reconcile_collectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the feed with a second collector, flagging missing symbols and price mismatches."""
    return Reconciliation.in_new_folder(spark).replay(data_dir)
