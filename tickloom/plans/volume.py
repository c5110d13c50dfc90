"""Per-interval and running trading volume, computed from absolute volume values."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    explode,
    get,
    grouping_id,
    inline,
    lit,
    map_from_entries,
    row_number,
    sequence,
    struct,
    to_date,
    try_element_at,
    when,
)

from tickloom.catalog import job
from tickloom.functions.clock import HOUR_WINDOWS, INTERVAL_WINDOWS, Windows, minutes
from tickloom.functions.measures import amount, totals, units
from tickloom.operators.cleaning import filter_valid_ticks
from tickloom.operators.picks import (
    TOP,
    select_top_candidates,
    select_purchase_picks,
    rank_standings,
    select_running_leaders,
    build_standings,
    with_running_volume,
)
from tickloom.operators.ranking import with_rank
from tickloom.operators.windows import WINDOW, aggregate_windows, sum_windows
from tickloom.sources.tables import read_ticks
from tickloom.storage import materialize


def volume_totals(
    records: DataFrame,
    intervals: Windows = INTERVAL_WINDOWS,
    together: str = "window_end",
) -> DataFrame:
    """Compute the tick count and exact volume per arrival-time interval and symbol."""
    if intervals.overlap:
        raise ValueError(
            "Volume intervals must not overlap, or ticks would be counted twice."
        )
    ticks = filter_valid_ticks(records, "volume")
    return sum_windows(ticks, intervals, totals("volume"), together=together)


def rank_by_volume(
    records: DataFrame, intervals: Windows = INTERVAL_WINDOWS
) -> DataFrame:
    """Compute each symbol's volume, market share and rank per interval."""
    ranked = with_rank(
        volume_totals(records, intervals),
        "volume_rank",
        units("volume").key(),
        ["window_end"],
    )
    return _with_volume_share(ranked, within="window_end").select(
        *WINDOW, "symbol", "tick_count", amount("volume"), "volume_share", "volume_rank"
    )


def rank_by_running_volume(
    records: DataFrame, intervals: Windows = INTERVAL_WINDOWS
) -> DataFrame:
    """Rank all symbols seen so far by running volume per interval, including inactive symbols."""
    standings = build_standings(_running_volumes(records, intervals), intervals.length)
    value_columns = (
        "stands_through",
        "score",
        amount("volume"),
        amount("running_volume"),
    )
    standings = materialize(standings.select("symbol", "window_end", *value_columns))
    volume = when(col("steps") == 0, col("volume")).otherwise(0.0).alias("volume")
    return rank_standings(
        standings, _last_window_end(standings), intervals.length
    ).select("window_end", "symbol", volume, "running_volume", "volume_rank")


def top_running_volume(
    records: DataFrame, intervals: Windows = INTERVAL_WINDOWS, top: int = TOP
) -> DataFrame:
    """Return the ``top`` symbols by running volume per interval, including empty intervals."""
    return _get_volume_leaders(records, intervals, top)[0]


def top_volume_changes(
    records: DataFrame, intervals: Windows = INTERVAL_WINDOWS, top: int = TOP
) -> DataFrame:
    """Return one row per entry, exit or rank change in :func:`top_running_volume`."""
    leaders, last_window_end = _get_volume_leaders(records, intervals, top)
    window_end = col("window_end")
    rank = col("volume_rank")
    null_rank = lit(None).cast("int")

    def build_rank_struct(time: Column, old: Column, new: Column) -> Column:
        return struct(
            time.alias("window_end"), old.alias("old_rank"), new.alias("new_rank")
        )

    current_entry = build_rank_struct(window_end, null_rank, rank)
    next_entry = build_rank_struct(
        window_end + minutes(intervals.length), rank, null_rank
    )
    old_rank = col("old_rank")
    new_rank = col("new_rank")
    change_kind = (
        when(old_rank.isNull(), "entered")
        .when(new_rank.isNull(), "left")
        .otherwise("moved")
    )
    return (
        leaders.select("symbol", inline(array(current_entry, next_entry)))
        .where(window_end <= last_window_end)
        .groupBy("window_end", "symbol")
        .agg(F.max(old_rank).alias("old_rank"), F.max(new_rank).alias("new_rank"))
        .where(~old_rank.eqNullSafe(new_rank))
        .withColumn("change_kind", change_kind)
    )


def volume_subtotals(records: DataFrame) -> DataFrame:
    """Aggregate tick count, volume and active 10-minute intervals over a cube of symbol and day."""
    agg_exprs = {"tick_count": count("*"), "volume": F.sum("volume")}
    interval_totals = aggregate_windows(
        filter_valid_ticks(records, "volume"), INTERVAL_WINDOWS, agg_exprs
    )
    grains = lit(["symbol_day", "symbol", "day", "total"])
    return (
        interval_totals.withColumn("trade_date", to_date("window_start"))
        .cube("symbol", "trade_date")
        .agg(
            get(grains, grouping_id().cast("int")).alias("grain"),
            *(F.sum(name).alias(name) for name in agg_exprs),
            count_distinct("window_start").alias("active_intervals"),
        )
        .select("grain", "symbol", "trade_date", *agg_exprs, "active_intervals")
    )


def hourly_volume_profile(records: DataFrame) -> DataFrame:
    """Compute each symbol's tick count and volume for all 24 UTC hours and flag the peak hour."""
    hourly_totals = volume_totals(records, HOUR_WINDOWS, together="symbol")
    hour = col("hour_of_day")
    volume = units("volume")
    active_hours = hourly_totals.groupBy(
        "symbol", F.hour("window_start").alias("hour_of_day")
    ).agg(
        struct(F.sum("tick_count").alias("ticks"), volume.total().alias("units")).alias(
            "sums"
        )
    )
    sums_by_hour = map_from_entries(collect_list(struct(hour, "sums"))).alias("by_hour")
    sums = try_element_at("by_hour", hour)
    all_hours = (
        active_hours.groupBy("symbol")
        .agg(sums_by_hour)
        .withColumn("hour_of_day", explode(sequence(lit(0), lit(23))))
        .withColumn("tick_count", coalesce(sums["ticks"], lit(0)))
        .withColumn("volume_units", sums["units"])
    )
    rank_window = Window.partitionBy("symbol").orderBy(volume.key().desc(), hour)
    is_peak = (row_number().over(rank_window) == 1).alias("is_peak")
    return _with_volume_share(all_hours, within="symbol").select(
        "symbol", hour, "tick_count", amount("volume"), "volume_share", is_peak
    )


def _with_volume_share(df: DataFrame, within: str) -> DataFrame:
    with_totals = df.withColumn(
        "all_units", units("volume").total(f"partition by {within}")
    )
    return with_totals.withColumn("volume_share", units("volume").ratio(units("all")))


def _running_volumes(records: DataFrame, intervals: Windows) -> DataFrame:
    return with_running_volume(volume_totals(records, intervals, together="symbol"))


def _get_volume_leaders(
    records: DataFrame, intervals: Windows, top: int
) -> tuple[DataFrame, Column]:
    """Return running leaders and the last window end, materializing ``top`` rows per interval."""
    candidates = materialize(
        select_top_candidates(
            _running_volumes(records, intervals), intervals.length, top
        )
    )
    last_window_end = _last_window_end(candidates)
    return (
        select_running_leaders(candidates, last_window_end, intervals.length, top),
        last_window_end,
    )


def _last_window_end(df: DataFrame) -> Column:
    return df.agg(F.max("window_end")).scalar()


@job
def interval_volume_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's volume, rank and market share per 10-minute interval."""
    return rank_by_volume(read_ticks(spark, data_dir))


@job
def interval_purchase_pick(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the four most traded symbols per historical 10-minute interval and the one to buy."""
    return select_purchase_picks(volume_totals(read_ticks(spark, data_dir)))


@job
def running_volume_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each known symbol's running volume and rank per interval (full analysis 3 state)."""
    return rank_by_running_volume(read_ticks(spark, data_dir))


@job
def running_volume_top_four(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top four symbols by running volume every 10 minutes (batch analysis 3)."""
    return top_running_volume(read_ticks(spark, data_dir))


@job
def volume_top_four_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a changelog of entries, exits and rank changes in the top four by running volume."""
    return top_volume_changes(read_ticks(spark, data_dir))


@job
def volume_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate volume by symbol and day, with subtotals for each and a grand total."""
    return volume_subtotals(read_ticks(spark, data_dir))


@job
def volume_by_hour_of_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's volume by hour of day to show its peak trading hours."""
    return hourly_volume_profile(read_ticks(spark, data_dir))
