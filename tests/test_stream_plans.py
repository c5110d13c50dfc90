"""Tests for the work done per micro-batch. All ticks and malformed messages are synthetic."""

import pytest
from pyspark.sql import DataFrameWriter

from tests.compare import assert_same_rows
from tests.inbox import FileStreamHarness
from tests.rows import at_minute, message, make_broker_record, make_tick, write_tables
from tickloom.streaming.analyses import TopProfit, TopRunningVolume
from tickloom.streaming.reconciliation import Reconciliation


@pytest.fixture
def plans(spark, monkeypatch, capsys) -> list[str]:
    """Capture the physical plan of every subsequent collect and Parquet write."""
    captured_plans = []

    def spy_on(target_class: type, method_name: str, get_df) -> None:
        original_method = getattr(target_class, method_name)

        def wrapper(self, *args, **kwargs):
            get_df(self).explain()
            captured_plans.append(capsys.readouterr().out)
            return original_method(self, *args, **kwargs)

        monkeypatch.setattr(target_class, method_name, wrapper)

    spy_on(type(spark.range(0)), "collect", lambda df: df)
    spy_on(DataFrameWriter, "parquet", lambda writer: writer._df)
    return captured_plans


def test_batch_is_scanned_once_for_quarantine_and_once_for_panes(
    spark, tmp_path, plans
):
    harness = FileStreamHarness(spark, tmp_path, TopProfit)
    top_profits = harness.deliver(
        [message(1, "AAA", 1.0, 3.0), make_broker_record(11, "not a tick")]
    )
    assert sum("InMemoryTableScan" in plan for plan in plans) == 2
    assert_same_rows(
        top_profits.select("window_end", "profit"),
        [(at_minute(5), 2.0), (at_minute(10), 2.0)],
    )
    assert_same_rows(harness.job.quarantined().select("reason"), [("malformed",)])


def test_invalid_messages_advance_stream_time_and_clean_batches_skip_quarantine(
    spark, tmp_path
):
    harness = FileStreamHarness(spark, tmp_path, TopRunningVolume)
    duplicate = message(1, "AAA", volume=2.0)
    null_symbol = message(3, None)
    assert harness.deliver([duplicate, duplicate, message(2, "", volume=3.0)]).isEmpty()
    assert harness.deliver([]).isEmpty()
    assert harness.job.quarantined().isEmpty()

    totals = harness.deliver([null_symbol, null_symbol, make_broker_record(11, None)])
    assert_same_rows(
        totals, [(at_minute(10), 1, "AAA", 4.0), (at_minute(10), 2, "", 3.0)]
    )
    reasons = harness.job.quarantined().select("reason")
    assert_same_rows(reasons, [("no_symbol",), ("no_symbol",), ("empty",)])
    assert [path.name for path in tmp_path.glob("job/quarantine/batch_id=*")] == [
        "batch_id=2"
    ]


def test_reconciliation_handles_invalid_and_duplicate_rows_in_two_shared_scans(
    spark, tmp_path, plans
):
    feed_message = message(1, "AAA", close=2.0)
    stored_tick = make_tick(2, "AAA", close=2.0)
    market = write_tables(
        tmp_path,
        tick_messages=[
            feed_message,
            feed_message,
            message(3, None),
            make_broker_record(4, None),
            message(5, "", close=4.0),
        ],
        ticks=[
            stored_tick,
            stored_tick,
            make_tick(3, None),
            make_tick(4, "BBB", close=None),
            make_tick(11, "BBB"),
        ],
    )
    job = Reconciliation(spark, tmp_path / "job")
    reconciled = job.replay(market).drop("window_start")
    assert sum("InMemoryTableScan" in plan for plan in plans) == 2
    expected = [
        (at_minute(10), "AAA", 2, 2, 2.0, 2.0, "agree"),
        (at_minute(10), "", 1, 0, 4.0, None, "feed_only"),
        (at_minute(20), "BBB", 0, 1, None, 1.0, "store_only"),
    ]
    assert_same_rows(reconciled, expected)
    assert_same_rows(job.quarantined().select("reason"), [("no_symbol",), ("empty",)])
