"""Tests that table maintenance jobs are idempotent and touch only the affected data."""

from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from tests.compare import assert_matches_sql, assert_same_rows, query
from tests.rows import (
    at_minute,
    make_backfill_tick,
    make_dataframe,
    make_tick,
    write_file,
)
from tickloom import storage
from tickloom.plans.backfill import apply_backfill, history_table, load_history
from tickloom.plans.incremental import (
    update_running_volume,
    daily_summary_refresh,
    load_day,
    load_days_before,
    summary_table,
)
from tickloom.plans.quality import drop_resent_ticks
from tickloom.session import using_settings
from tickloom.sinks.files import save_table
from tickloom.sinks.batch_log import MetadataLog
from tickloom.sinks.partitioned import PartitionedTable
from tickloom.sources.tables import read_table, read_ticks

DAY_MINUTES = 24 * 60


def list_files(directory: Path) -> list[Path]:
    files = sorted(directory.glob("*.parquet"))
    assert files
    return files


def test_backfill_is_idempotent(spark, awkward_market, tmp_path):
    history = history_table(spark, str(tmp_path / "history"))
    load_history(read_ticks(spark, awkward_market), history)
    for attempt in ("first", "second"):
        backfill = read_table(spark, awkward_market, "backfill_ticks")
        apply_backfill(backfill, history, str(tmp_path / attempt))
    assert_matches_sql(
        history.read().drop("event_date"), "merge_backfill", awkward_market
    )


def test_backfill_preserves_other_partitions_and_quarantines_invalid_rows(
    spark, tmp_path
):
    history = history_table(spark, str(tmp_path / "history"))
    load_history(
        make_dataframe(spark, [make_tick(0, "AAA"), make_tick(DAY_MINUTES, "AAA")]),
        history,
    )
    first_partition = tmp_path / "history" / f"event_date={at_minute(0).date()}"
    files_before = list_files(first_partition)
    invalid_by_reason = {
        "no_symbol": make_backfill_tick(make_tick(0, None)),
        "bad_time": make_backfill_tick(make_tick(0, "AAA", tick_time="soon")),
        "bad_price": make_backfill_tick(make_tick(0, "AAA", close=float("nan"))),
        "bad_volume": make_backfill_tick(make_tick(0, "AAA", volume=None)),
    }
    rows = [
        make_backfill_tick(make_tick(DAY_MINUTES, "AAA", close=2.0)),
        *invalid_by_reason.values(),
    ]
    apply_backfill(
        make_dataframe(spark, rows, "backfill_ticks"), history, str(tmp_path / "aside")
    )

    merged = history.read().select("close_price", "merge_action")
    assert_same_rows(merged, [(1.0, "kept"), (2.0, "updated")])
    assert list_files(first_partition) == files_before
    quarantined = spark.read.parquet(str(tmp_path / "aside")).select(
        "reason", "backfill_id"
    )
    assert_same_rows(
        quarantined,
        [(reason, row["backfill_id"]) for reason, row in invalid_by_reason.items()],
    )


def test_reloading_day_overwrites_only_its_partition(spark, tmp_path):
    summary = summary_table(spark, str(tmp_path))
    latest_date = at_minute(DAY_MINUTES).date()
    ticks = make_dataframe(
        spark, [make_tick(0, "OLD"), make_tick(DAY_MINUTES, "WITHDRAWN")]
    )
    load_days_before(ticks, summary, latest_date)
    load_day(ticks, summary, latest_date)
    first_partition = tmp_path / f"trade_date={at_minute(0).date()}"
    files_before = list_files(first_partition)

    load_day(
        make_dataframe(spark, [make_tick(0, "IGNORED"), make_tick(DAY_MINUTES, "NEW")]),
        summary,
        latest_date,
    )
    assert_same_rows(summary.read().select("symbol"), [("OLD",), ("NEW",)])
    load_day(make_dataframe(spark, []), summary, latest_date)
    assert_same_rows(summary.read().select("symbol"), [("OLD",)])
    assert list_files(first_partition) == files_before


def test_rerun_from_saved_snapshot_adds_no_volume(spark, market, tmp_path):
    ticks = read_ticks(spark, market)
    snapshot_path = str(tmp_path / "first")
    first_run = update_running_volume(
        ticks, read_table(spark, market, "volume_snapshots"), snapshot_path
    )
    second_run = update_running_volume(
        ticks, spark.read.parquet(snapshot_path), str(tmp_path / "second")
    )
    assert second_run.where("added_volume != 0").isEmpty()
    ranking_columns = ("symbol", "running_volume", "volume_rank")
    assert_same_rows(
        second_run.select(*ranking_columns), first_run.select(*ranking_columns)
    )


def test_deduplicated_ticks_are_written_intact_to_checkpoint_dir(
    spark, market, tmp_path
):
    with using_settings(
        spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    ):
        with using_settings(spark, {"spark.checkpoint.dir": str(tmp_path)}):
            deduplicated = drop_resent_ticks(spark, market)
    written_rows_sql = (
        f"SELECT * EXCLUDE (copy_count) FROM '{tmp_path}/unique-ticks-*/*.parquet'"
    )
    assert (
        query(market, f"{written_rows_sql} INTERSECT FROM ticks").num_rows
        == deduplicated.count()
        > 0
    )


def test_upsert_recovers_from_failure_during_partition_swap(
    spark, tmp_path, monkeypatch
):
    table = PartitionedTable(spark, str(tmp_path), "name string, part int", "part")

    def make_df(*rows):
        return spark.createDataFrame(rows, table.schema)

    def merge(current, changes):
        return current.union(changes).distinct()

    def drop_partition_and_fail(self, merged):
        self.replace_one("1", make_df())
        raise OSError("failure made up for the test")

    table.upsert(make_df(("a", 1)), merge)
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(PartitionedTable, "replace", drop_partition_and_fail)
        table.upsert(make_df(("b", 1)), merge)
    table.upsert(make_df(("c", 2)), merge)
    assert_same_rows(table.read(), [("a", 1), ("b", 1), ("c", 2)])


def test_save_table_does_not_overwrite_existing_files(spark, tmp_path):
    (tmp_path / "precious").touch()
    with pytest.raises(AnalysisException):
        save_table(spark.range(1), str(tmp_path))
    assert (tmp_path / "precious").exists()


def test_daily_load_reads_only_files_for_target_date(spark, tmp_path, monkeypatch):
    for day in range(3):
        write_file(
            tmp_path / f"ticks.parquet/{day}.parquet",
            "ticks",
            [make_tick(day * DAY_MINUTES, "AAA")],
        )

    def corrupt_earlier_files_and_load(*args):
        for day in range(2):
            (tmp_path / f"ticks.parquet/{day}.parquet").write_text(
                "Spoiled for the test."
            )
        load_day(*args)

    monkeypatch.setattr(
        "tickloom.plans.incremental.load_day", corrupt_earlier_files_and_load
    )
    assert daily_summary_refresh(spark, str(tmp_path)).count() == 3


def test_metadata_log_ignores_truncated_entry(spark, tmp_path):
    metadata_log = MetadataLog(spark, str(tmp_path))
    metadata_log.write({"clock": 5}, 0)
    (tmp_path / "1").write_text('{"clo')
    assert metadata_log.read_all() == {0: {"clock": 5}}


def test_checkpoint_dir_is_required_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(type(spark.conf), "get", lambda conf, key, default: default)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.get_checkpoint_folder(spark)
