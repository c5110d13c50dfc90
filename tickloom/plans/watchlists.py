"""Volume and profit analyses scoped to each buyer's watchlist.

Ticks are aggregated to one row per window and symbol, then ranked across the whole market before
the watchlist join. A watchlist's top symbol is simply its best-ranked member. This way a symbol
on many watchlists is aggregated only once, and the large watchlist-by-window table holds only a
few numeric columns, which Spark can aggregate without sorting.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    bool_or,
    col,
    count,
    count_if,
    min_by,
    posexplode,
)

from tickloom.catalog import job
from tickloom.functions.clock import INTERVAL_WINDOWS, SLIDING_WINDOWS, Windows, minutes
from tickloom.functions.measures import amount, gain_units, profit_sort_key, units
from tickloom.operators.joins import lookup_join
from tickloom.operators.ranking import with_rank
from tickloom.plans.profit import price_totals
from tickloom.plans.volume import volume_totals
from tickloom.session import shuffle_partitions
from tickloom.sources.tables import read_table, read_ticks
from tickloom.storage import materialize

_MEMBER_KEYS = ["watchlist_id", "place"]


def members(watchlists: DataFrame) -> DataFrame:
    """Explode each watchlist to one row per distinct, non-null ``symbol``, indexed by ``place``."""
    symbols = array_distinct(array_compact("symbols"))
    return watchlists.select(
        "watchlist_id", posexplode(symbols).alias("place", "symbol")
    )


def pick_by_volume(
    records: DataFrame, watchlists: DataFrame, intervals: Windows = INTERVAL_WINDOWS
) -> DataFrame:
    """Return the top symbol, traded member count and total volume per watchlist and interval."""
    watchlist_members = members(watchlists)
    ranked = _with_market_rank(volume_totals(records, intervals), units("volume").key())
    volumes = ranked.select("window_end", "symbol", "rank", amount("volume"))
    picks = (
        lookup_join(volumes, watchlist_members, ["symbol"], "window_end")
        .groupBy("watchlist_id", "window_end")
        .agg(
            min_by("place", "rank").alias("place"),
            F.max("volume").alias("volume"),
            count("*").cast("int").alias("traded_members"),
            F.sum("volume").alias("list_volume"),
        )
    )
    window_start = (col("window_end") - minutes(intervals.length)).alias("window_start")
    return picks.join(watchlist_members, _MEMBER_KEYS).select(
        "watchlist_id",
        window_start,
        "window_end",
        "symbol",
        "volume",
        "traded_members",
        "list_volume",
    )


def count_profit_wins(
    records: DataFrame, watchlists: DataFrame, windows: Windows = SLIDING_WINDOWS
) -> DataFrame:
    """Count the windows where each watchlist member traded, led, and led with a positive profit."""
    watchlist_members = members(watchlists)
    sums = materialize(price_totals(records, windows))
    ranked = _with_market_rank(sums, profit_sort_key()).select(
        "window_end", "symbol", "rank", (gain_units().sign() > 0).alias("gainful")
    )
    win_counts = (
        lookup_join(ranked, watchlist_members, ["symbol"], "window_end")
        .groupBy("watchlist_id", "window_end")
        .agg(
            min_by("place", "rank").alias("place"), bool_or("gainful").alias("gainful")
        )
        .groupBy(_MEMBER_KEYS)
        .agg(
            count("*").alias("win_count"),
            count_if("gainful").alias("gainful_win_count"),
        )
    )
    window_counts = sums.groupBy("symbol").agg(count("*").alias("window_count"))
    count_columns = ["window_count", "win_count", "gainful_win_count"]
    return (
        lookup_join(
            watchlist_members, window_counts, ["symbol"], "watchlist_id", "left"
        )
        .join(win_counts, _MEMBER_KEYS, "left")
        .fillna(0, count_columns)
        .select("watchlist_id", "symbol", *count_columns)
    )


def _with_market_rank(totals: DataFrame, score: Column) -> DataFrame:
    """Add each symbol's ``rank`` in its window.

    The partition count is explicit because AQE would otherwise coalesce partitions based on their
    current size, ignoring the fan-out of the subsequent watchlist join.
    """
    repartitioned = totals.repartition(
        shuffle_partitions(totals.sparkSession), "window_end"
    )
    return with_rank(repartitioned, "rank", score, ["window_end"])


@job
def watchlist_purchase_pick(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend the highest-volume symbol on each watchlist per 10-minute interval."""
    return pick_by_volume(
        read_ticks(spark, data_dir), read_table(spark, data_dir, "watchlists")
    )


@job
def watchlist_profit_wins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often analysis 2 would recommend each symbol within its watchlist."""
    return count_profit_wins(
        read_ticks(spark, data_dir), read_table(spark, data_dir, "watchlists")
    )
