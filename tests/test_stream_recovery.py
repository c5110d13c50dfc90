"""Tests that streaming results are independent of batching, stops, crashes and restarts."""

import os
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests.compare import assert_matches_sql, assert_same_rows, query
from tests.inbox import FileStreamHarness, make_heartbeat_tick
from tests.rows import (
    at_minute,
    message,
    make_broker_record,
    make_tick,
    write_file,
    write_tables,
)
from tickloom.catalog import expected_sql
from tickloom.session import REPLAY_BATCH_BYTES, using_settings
from tickloom.streaming.alerts import InactiveSymbolAlerts, VolumeSurgeAlerts
from tickloom.streaming.analyses import (
    VolumeFreshnessReport,
    CombinedDashboard,
    IntervalVolumes,
    MovingAverageClose,
    PurchasePick,
    TopProfit,
    TopRunningVolume,
)
from tickloom.streaming.archive import TickArchive, archive_summary
from tickloom.streaming.base import LateInputError, StreamJob
from tickloom.streaming.event_time import (
    CorrectedVolume,
    DeduplicatedVolume,
    EventTimeAverage,
)
from tickloom.streaming.monitors import DelayPercentiles
from tickloom.streaming.quotes import Candles, LatestQuotes
from tickloom.streaming.reconciliation import Reconciliation

# Maps each job class to the name of the SQL query that defines its expected result.
SQL_NAME_BY_JOB = {
    MovingAverageClose: "stream_moving_avg_close",
    TopProfit: "stream_top_profit",
    TopRunningVolume: "stream_running_volume_top_four",
    PurchasePick: "stream_purchase_pick",
    IntervalVolumes: "stream_resume_after_stop",
    CombinedDashboard: "stream_combined_board",
    TickArchive: "stream_archive_ticks",
    EventTimeAverage: "stream_event_time_moving_avg",
    DeduplicatedVolume: "stream_distinct_volume",
    CorrectedVolume: "stream_late_volume_upsert",
    Candles: "stream_candles",
    LatestQuotes: "stream_latest_quote",
    InactiveSymbolAlerts: "stream_quiet_symbol_alerts",
    VolumeSurgeAlerts: "stream_volume_surges",
}
CENTURY_MINUTES = 100 * 365 * 24 * 60


@pytest.fixture
def one_file_per_batch(spark):
    with using_settings(spark, {REPLAY_BATCH_BYTES: "1"}):
        yield


def add_file(data_dir: Path, table: str, file_index: int, rows: list[dict]) -> None:
    """Write a table file, setting its mtime so the stream reads files in index order."""
    path = write_file(data_dir / f"{table}.parquet/{file_index}.parquet", table, rows)
    os.utime(path, (file_index + 1, file_index + 1))


def assert_complete(job: StreamJob, market: str) -> None:
    result = (
        archive_summary(job.result()) if isinstance(job, TickArchive) else job.result()
    )
    assert_matches_sql(result, SQL_NAME_BY_JOB[type(job)], market)


def inject_crash_before_commit(job: StreamJob, after_writes: int) -> StreamJob:
    """Make ``job`` fail after writing a batch but before Spark commits it to the checkpoint."""
    original_write, written_batch_ids = job.write, []

    def write_and_crash(batch_df, batch_id):
        original_write(batch_df, batch_id)
        written_batch_ids.append(batch_id)
        if len(written_batch_ids) == after_writes:
            raise RuntimeError("crash made up for the test")

    job.write = write_and_crash
    return job


def split_into_thirds(rows: list[dict]) -> list[list[dict]]:
    return [rows[len(rows) * i // 3 : len(rows) * (i + 1) // 3] for i in range(3)]


def committed_batches(job: StreamJob) -> list[Path]:
    return list(Path(job.folder, "checkpoint", "commits").glob("[0-9]*"))


def test_completed_replay_removes_staged_input(spark, tmp_path):
    market = write_tables(
        tmp_path / "tables", ticks=[make_tick(minute, "AAA") for minute in range(9)]
    )
    job = LatestQuotes(spark, tmp_path / "job")
    job.replay(market, runs=3)
    assert len(committed_batches(job)) == 3
    assert not list(Path(job.folder, "replay").rglob("*.parquet"))


def test_restart_does_not_reprocess_committed_input(spark, tmp_path):
    harness = FileStreamHarness(spark, tmp_path, IntervalVolumes)
    harness.deliver([message(1, "AAA", volume=2.0), message(12, "AAA", volume=3.0)])
    (processed_file,) = harness.files.iterdir()
    processed_file.write_text(
        "Spoiled for the test: reading this file again would fail the job."
    )

    volumes = harness.deliver(
        [message(13, "AAA", volume=4.0), make_heartbeat_tick(30)]
    ).collect()
    assert sorted((row.volume, row.running_volume) for row in volumes) == [
        (2.0, 2.0),
        (7.0, 9.0),
    ]
    batches = committed_batches(harness.job)
    assert_same_rows(harness.run(), volumes)
    assert committed_batches(harness.job) == batches


def test_input_behind_watermark_raises_late_input_error(spark, tmp_path):
    harness = FileStreamHarness(spark, tmp_path, DelayPercentiles)
    harness.deliver([make_tick(1, "AAA"), make_tick(300, "AAA")])
    with pytest.raises(LateInputError):
        harness.deliver([make_tick(2, "AAA")])


def test_late_tick_for_closed_window_corrects_output(spark, tmp_path):
    harness = FileStreamHarness(spark, tmp_path, InactiveSymbolAlerts)
    assert (
        harness.deliver(
            [make_tick(0, "AAA"), make_tick(15, "AAA"), make_heartbeat_tick(20)]
        ).count()
        == 1
    )
    assert harness.deliver([make_tick(7, "AAA")]).isEmpty()


@pytest.mark.usefixtures("one_file_per_batch")
def test_replay_closes_windows_incrementally_without_stateful_operators(
    spark, tmp_path
):
    for day in range(4):
        add_file(tmp_path, "tick_messages", day, [message(1440 * day + 1, "AAA")])
    job = PurchasePick(spark, tmp_path / "job")
    emitted_window_ends = []
    job.announce = lambda output: emitted_window_ends.append(
        [row.window_end for row in output.collect()]
    )
    query = job.start(
        next(job.replay_of(str(tmp_path / "tick_messages.parquet")).feeds())
    )
    query.awaitTermination()
    assert emitted_window_ends == [[at_minute(1440 * day + 10)] for day in range(4)]
    assert not any(progress.stateOperators for progress in query.recentProgress)


@pytest.mark.parametrize(
    ("job_class", "statement"),
    [
        (VolumeFreshnessReport, "stream_report_through_silence"),
        (Reconciliation, "stream_reconcile_collectors"),
    ],
)
@pytest.mark.usefixtures("one_file_per_batch")
def test_replay_result_is_unaffected_by_crash_or_source_order(
    spark, awkward_market, tmp_path, job_class, statement
):
    for table, direction in (("tick_messages", "ASC"), ("ticks", "DESC")):
        rows = query(
            awkward_market, f"FROM {table} ORDER BY arrived_at {direction}"
        ).to_pylist()
        for file_index, chunk in enumerate(split_into_thirds(rows)):
            add_file(tmp_path, table, file_index, chunk)
    with pytest.raises(StreamingQueryException, match="made up for the test"):
        inject_crash_before_commit(
            job_class(spark, tmp_path / "job"), after_writes=2
        ).replay(tmp_path)
    result = job_class(spark, tmp_path / "job").replay(tmp_path)
    assert_matches_sql(result, statement, awkward_market)


def test_malformed_messages_are_quarantined_immediately_and_excluded_from_panes(
    spark, tmp_path
):
    harness = FileStreamHarness(spark, tmp_path, TopProfit)
    harness.add(
        [
            message(1, "AAA"),
            *(make_broker_record(1, f"made-up junk {n}") for n in range(1000)),
        ]
    )
    with pytest.raises(StreamingQueryException, match="made up for the test"):
        inject_crash_before_commit(harness.job, after_writes=1).run([harness.feed()])
    assert harness.run().isEmpty()
    assert (
        harness.job.quarantined().count()
        == harness.job.quarantined().distinct().count()
        == 1000
    )
    assert spark.read.parquet(f"{harness.job.folder}/panes").count() == 1
