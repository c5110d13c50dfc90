"""Backfill stored history with ticks refetched from the provider.

Ticks are keyed by symbol and event time and deduplicated to the latest version. Any fetched
version takes precedence over a stored one.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, max_by, struct, to_date, when

from tickloom.catalog import job
from tickloom.functions.clock import INTERVAL_WINDOWS, Windows
from tickloom.functions.measures import amount, two_phase_aggregates, totals, units
from tickloom.operators.cleaning import (
    flatten,
    filter_valid_event_time,
    filter_valid_ticks,
    with_event_time,
)
from tickloom.operators.joins import lookup_join
from tickloom.operators.windows import WINDOW, sum_windows, with_window
from tickloom.sinks.files import save_table
from tickloom.sinks.partitioned import PartitionedTable
from tickloom.sources.messages import CORE_FIELDS
from tickloom.sources.tables import (
    FLAT_PRICE_NAMES,
    FLAT_PRICE_SCHEMA,
    flat_price_columns,
    read_table,
    read_ticks,
)
from tickloom.storage import materialize, new_run_folder

_MERGE_KEYS = ["event_time", "symbol"]
_STORED_ORDER = ("arrived_at", "tick_id")
_FETCHED_ORDER = ("fetched_at", "backfill_id")


def history_table(spark: SparkSession, path: str) -> PartitionedTable:
    """Return the history table, which holds one version per tick, partitioned by event date."""
    schema = (
        f"symbol string, event_time timestamp_ntz, {FLAT_PRICE_SCHEMA}, merge_action string, "
        "event_date date"
    )
    return PartitionedTable(spark, path, schema, "event_date")


def load_history(records: DataFrame, history: PartitionedTable) -> None:
    """Overwrite ``history`` with the latest stored version of each valid tick."""
    stored = _get_latest_versions(
        filter_valid_event_time(filter_valid_ticks(records, *CORE_FIELDS)),
        _STORED_ORDER,
    )
    history.replace(_to_history_rows(stored.withColumn("merge_action", lit("kept"))))


def apply_backfill(
    backfill: DataFrame, history: PartitionedTable, quarantine_path: str
) -> None:
    """Upsert the latest fetched versions into ``history``, rewriting only affected date partitions.

    Invalid rows are written to ``quarantine_path``. The operation is idempotent.
    """
    save_table(get_rejected_backfill(backfill), quarantine_path)
    fetched = _get_latest_versions(
        filter_valid_event_time(filter_valid_ticks(backfill, *CORE_FIELDS)),
        _FETCHED_ORDER,
    )
    history.upsert(
        fetched.withColumn("event_date", to_date("event_time")), _upsert_versions
    )


def get_rejected_backfill(backfill: DataFrame) -> DataFrame:
    """Return the backfill rows that fail validation, with the first applicable ``reason``."""
    reason = (
        when(col("symbol").isNull(), "no_symbol")
        .when(col("event_time").isNull(), "bad_time")
        .when(col("open").isNull() | col("close").isNull(), "bad_price")
        .when(col("volume").isNull(), "bad_volume")
    )
    checked = with_event_time(flatten(backfill)).select(
        *backfill.columns, reason.alias("reason")
    )
    return checked.where(col("reason").isNotNull())


def restated_intervals(
    records: DataFrame, backfill: DataFrame, intervals: Windows = INTERVAL_WINDOWS
) -> DataFrame:
    """Return old and new count, profit and volume for each symbol and interval the backfill changes.

    Stored ticks outside the affected intervals are filtered out before any shuffle.
    """
    fetched = filter_valid_event_time(filter_valid_ticks(backfill, *CORE_FIELDS))
    stored = filter_valid_event_time(filter_valid_ticks(records, *CORE_FIELDS))
    join_keys = ["symbol", "window_start"]
    affected = materialize(
        with_window(fetched, intervals, "event_time").select(join_keys).distinct()
    )
    stored = lookup_join(
        with_window(stored, intervals, "event_time"), affected, join_keys, "tick_id"
    )
    versions = (
        _get_latest_versions(stored, _STORED_ORDER)
        .withColumnRenamed("prices", "old")
        .join(_get_latest_versions(fetched, _FETCHED_ORDER), _MERGE_KEYS, "full")
        .withColumn("new", coalesce("prices", "old"))
    )
    sides = ("old", "new")
    prices = {
        f"{side}_{field}": col(side)[FLAT_PRICE_NAMES[field]]
        for side in sides
        for field in CORE_FIELDS
    }
    counts = {f"{side}_count": col(side).isNotNull().cast("int") for side in sides}
    sums = totals(*prices, **two_phase_aggregates(F.sum, **counts))
    gains = {side: units(f"{side}_close") - units(f"{side}_open") for side in sides}

    def has_changed(measure: str) -> Column:
        return (units(f"new_{measure}") - units(f"old_{measure}")).sign() != 0

    def mean_gain(side: str) -> Column:
        return units(f"{side}_gain").mean(f"{side}_count").alias(f"{side}_profit")

    return (
        sum_windows(versions.withColumns(prices), intervals, sums, time="event_time")
        .withColumns(
            {f"{side}_gain_units": gain.column() for side, gain in gains.items()}
        )
        .where(
            (col("old_count") != col("new_count"))
            | has_changed("gain")
            | has_changed("volume")
        )
        .select(
            *WINDOW,
            "symbol",
            *counts,
            *map(mean_gain, sides),
            *(amount(f"{side}_volume") for side in sides),
        )
    )


def _get_latest_versions(ticks: DataFrame, order: tuple[str, str]) -> DataFrame:
    latest = max_by(struct(*flat_price_columns()), struct(*order))
    return ticks.groupBy(_MERGE_KEYS).agg(latest.alias("prices"))


def _upsert_versions(current: DataFrame, fetched: DataFrame) -> DataFrame:
    stored_prices = struct(*FLAT_PRICE_NAMES.values())
    stored = current.select(*_MERGE_KEYS, "merge_action", stored_prices.alias("old"))
    old = col("old")
    new = col("prices")
    previous_action = col("merge_action")
    action = (
        when(old.isNull(), "inserted")
        .when(new != old, "updated")
        .when(new.isNotNull() & (previous_action == "kept"), "confirmed")
        .otherwise(previous_action)
    )
    joined = stored.join(fetched, _MERGE_KEYS, "full")
    return _to_history_rows(
        joined.withColumns({"prices": coalesce(new, old), "merge_action": action})
    )


def _to_history_rows(versions: DataFrame) -> DataFrame:
    event_date = to_date("event_time").alias("event_date")
    return versions.select(*_MERGE_KEYS, "prices.*", "merge_action", event_date)


@job
def merge_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill history after an outage, returning one row per tick with its merge action."""
    run_dir = new_run_folder(spark, "repaired-history")
    history = history_table(spark, f"{run_dir}/ticks")
    load_history(read_ticks(spark, data_dir), history)
    apply_backfill(
        read_table(spark, data_dir, "backfill_ticks"), history, f"{run_dir}/set_aside"
    )
    return history.read().drop("event_date")


@job
def restate_after_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return old and new values for the 10-minute profits and volumes changed by a backfill."""
    backfill = read_table(spark, data_dir, "backfill_ticks")
    return restated_intervals(read_ticks(spark, data_dir), backfill)
