"""Tests for the incremental output of streaming jobs. All ticks are synthetic."""

import random
from collections import Counter
from datetime import datetime, timedelta

import pytest

from tests.compare import (
    arrival_hour,
    assert_is_percentile,
    assert_same_rows,
    flat_ticks,
    grouped,
)
from tests.inbox import FileStreamHarness, make_heartbeat_tick
from tests.rows import (
    at_minute,
    make_dataframe,
    message,
    make_broker_record,
    make_tick,
    write_tables,
)
from tickloom.plans.profit import top_profit
from tickloom.streaming.alerts import InactiveSymbolAlerts
from tickloom.streaming.analyses import (
    MovingAverageClose,
    PurchasePick,
    TopRunningVolume,
)
from tickloom.streaming.archive import TickArchive, as_tick_records
from tickloom.streaming.event_time import (
    CorrectedVolume,
    DeduplicatedVolume,
    EventTimeAverage,
)
from tickloom.streaming.monitors import (
    HeavyHitters,
    stream_approx_delay_percentiles,
    stream_heavy_symbols,
)
from tickloom.streaming.quotes import LatestQuotes

DAY_MINUTES = 24 * 60


def test_window_is_emitted_after_stream_time_passes_its_end(spark, tmp_path):
    harness = FileStreamHarness(spark, tmp_path, PurchasePick)
    assert harness.deliver(
        [message(9, "AAA", volume=2.0), message(10.5, "AAA")]
    ).isEmpty()
    picks = harness.deliver(
        [message(9.9, "BBB", volume=-3.0), make_broker_record(11, "not a tick")]
    )
    assert_same_rows(picks.select("symbol", "buy"), [("BBB", True), ("AAA", False)])


def test_empty_intervals_carry_running_totals_forward(spark, tmp_path, capsys):
    harness = FileStreamHarness(spark, tmp_path, TopRunningVolume, console=True)
    harness.deliver([message(1, "AAA", volume=2.0), make_heartbeat_tick(11)])
    totals = harness.deliver([message(35, "AAA", volume=-1.0), make_heartbeat_tick(41)])
    expected = [
        (at_minute(end), total)
        for end, total in {10: 2.0, 20: 2.0, 30: 2.0, 40: 3.0}.items()
    ]
    assert_same_rows(totals.select("window_end", "running_volume"), expected)
    printed = [
        line for line in capsys.readouterr().out.splitlines() if line.startswith("AAA")
    ]
    assert printed == ["AAA --> 2.0"] * 3 + ["AAA --> 3.0"]


def test_console_is_truncated_to_ten_symbols_but_output_is_complete(
    spark, tmp_path, capsys
):
    harness = FileStreamHarness(spark, tmp_path, MovingAverageClose, console=True)
    ticks = [message(1, f"S{i:02}", close=float(i)) for i in range(12)]
    assert harness.deliver([*ticks, make_heartbeat_tick(6)]).count() == 12
    expected_lines = [f"(S{i:02},{i}.0)" for i in range(10)]
    heading = f"Window ending {at_minute(5)} UTC"
    assert capsys.readouterr().out.strip().splitlines() == [
        heading,
        *expected_lines,
        "...",
    ]


def test_job_quarantines_only_records_it_cannot_process(spark, tmp_path):
    harness = FileStreamHarness(spark, tmp_path, MovingAverageClose)
    null_close = message(1, "AAA", close=None)
    records = [
        null_close,
        null_close,
        message(1, "BIG", close=1e20),
        make_broker_record(2, None),
    ]
    records += [
        message(1, "BBB", volume=None),
        make_broker_record(2, None, topic="other"),
        make_heartbeat_tick(20),
    ]
    assert_same_rows(
        harness.deliver(records).select("symbol"), [("BBB",), ("BIG",)] * 2
    )
    reasons = Counter(row.reason for row in harness.job.quarantined().collect())
    assert reasons == {"bad_price": 2, "empty": 1}


def test_inactive_symbol_is_reported_before_it_resumes(spark, tmp_path):
    harness = FileStreamHarness(spark, tmp_path, InactiveSymbolAlerts)
    active_ticks = [make_tick(minute, "STEADY") for minute in range(0, 40, 2)]
    assert harness.deliver([make_tick(0, "QUIET"), *active_ticks[:7]]).isEmpty()
    assert_same_rows(
        harness.deliver(active_ticks[7:10]),
        [("QUIET", at_minute(0), at_minute(10), None)],
    )
    harness.deliver(active_ticks[10:13])
    assert harness.job.output.read().count() == 1
    alerts = harness.deliver([make_tick(27, "QUIET"), *active_ticks[13:17]])
    assert_same_rows(alerts, [("QUIET", at_minute(0), at_minute(10), at_minute(27))])


def test_late_tick_counts_only_in_open_windows(spark, tmp_path):
    harness = FileStreamHarness(spark, tmp_path, EventTimeAverage)
    assert harness.deliver([make_tick(0, "AHEAD", own_minute=DAY_MINUTES)]).isEmpty()
    on_time, late, too_late = (
        make_tick(minute, "AAA", own_minute=7) for minute in (10.99, 11, 16)
    )
    counts = harness.deliver([on_time, late, too_late, make_heartbeat_tick(20)]).select(
        "window_end", "tick_count"
    )
    assert_same_rows(counts, [(at_minute(10), 1), (at_minute(15), 2)])
    missed = [
        (late["tick_id"], at_minute(10)),
        (too_late["tick_id"], at_minute(10)),
        (too_late["tick_id"], at_minute(15)),
    ]
    assert_same_rows(harness.job.missed().select("tick_id", "window_end"), missed)


def test_replay_closes_windows_in_year_9999(spark, tmp_path):
    market = write_tables(
        tmp_path, ticks=[make_tick(0, "AAA", tick_time="9999-12-31 12:01:00.000")]
    )
    window_ends = (
        EventTimeAverage(spark, tmp_path / "job").replay(market).select("window_end")
    )
    assert_same_rows(
        window_ends, [(datetime(9999, 12, 31, 12, minute),) for minute in (5, 10)]
    )


def test_resent_ticks_are_deduplicated_within_allowed_lateness(spark, tmp_path):
    harness = FileStreamHarness(spark, tmp_path, DeduplicatedVolume)

    def make_arrival(minute: float, volume: float) -> dict:
        return make_tick(minute, "AAA", volume=volume, own_minute=DAY_MINUTES / 2)

    assert harness.deliver([make_arrival(0, 5.0)] * 3).first().tick_count == 1
    harness.deliver([make_tick(DAY_MINUTES, "AHEAD", own_minute=DAY_MINUTES * 1.5)])
    volumes = harness.deliver(
        [
            make_arrival(DAY_MINUTES, 5.0),
            make_arrival(DAY_MINUTES, -5.0),
            make_arrival(DAY_MINUTES + 1, 7.0),
        ]
    )
    assert_same_rows(
        volumes.where("symbol = 'AAA'").select("tick_count", "volume"), [(2, 10.0)]
    )


def test_late_tick_rewrites_only_its_event_date_partition(spark, tmp_path):
    harness = FileStreamHarness(spark, tmp_path, CorrectedVolume)
    harness.deliver([make_tick(1, "AAA", volume=2.0), make_tick(DAY_MINUTES, "AAA")])
    other_partition = (
        tmp_path / "job" / "output" / f"event_date={at_minute(DAY_MINUTES).date()}"
    )
    files_before = sorted(other_partition.iterdir())
    volumes = harness.deliver(
        [make_tick(400 * DAY_MINUTES, "AAA", volume=-3.0, own_minute=2)]
    )
    assert volumes.orderBy("window_start").first()[3:] == (2, 5.0, 1, 3.0)
    assert sorted(other_partition.iterdir()) == files_before


def test_late_tick_does_not_overwrite_newer_quote(spark, tmp_path):
    harness = FileStreamHarness(spark, tmp_path, LatestQuotes)
    harness.deliver(
        [make_tick(5, "AAA", None, 2.0), make_tick(5, "AAA", close=9.0, own_minute=6)]
    )
    quotes = harness.deliver([make_tick(7, "AAA", 1.0, 3.0, own_minute=4)])
    assert_same_rows(
        quotes.select("event_time", "open_price", "close_price"),
        [(at_minute(5), None, 2.0)],
    )


def test_archive_deduplicates_records_regardless_of_age(spark, tmp_path):
    harness = FileStreamHarness(spark, tmp_path, TickArchive)
    record = message(0, "AAA", record_offset=1)
    harness.deliver(
        [record, record, message(400 * DAY_MINUTES, "AAA", record_offset=2)]
    )
    archived = harness.deliver([record, record | {"record_offset": 3}])
    assert_same_rows(archived.select("record_offset"), [(1,), (2,), (3,)])
    assert len(list((tmp_path / "job" / "ticks").glob("trade_date=*"))) == 2


def test_batch_analyses_run_on_archived_ticks(spark, tmp_path):
    records = [
        message(1, symbol, 1.0, close, partition_id=partition, record_offset=offset)
        for symbol, close, partition, offset in [
            ("AAA", 2.0, 0, 6),
            ("BBB", 4.0, 65_536, 5),
        ]
    ]
    ticks = as_tick_records(
        FileStreamHarness(spark, tmp_path, TickArchive).deliver(records)
    )
    assert ticks.dtypes == make_dataframe(spark, []).dtypes
    assert ticks.select("tick_id").distinct().count() == 2
    assert_same_rows(top_profit(ticks).select("symbol", "profit"), [("BBB", 3.0)] * 2)


def test_delay_percentiles(spark, market):
    ticks_by_hour = grouped(flat_ticks(market, "event_time IS NOT NULL"), arrival_hour)
    for hour, count, max_delay, *estimates in stream_approx_delay_percentiles(
        spark, market
    ).collect():
        deltas = (
            row["arrived_at"] - row["event_time"] for row in ticks_by_hour.pop(hour)
        )
        delays = [delta // timedelta(milliseconds=1) for delta in deltas]
        assert (count, max_delay) == (len(delays), max(delays))
        for estimate, quantile in zip(estimates, (0.5, 0.95, 0.99), strict=True):
            assert_is_percentile(estimate, delays, quantile)
    assert not ticks_by_hour


def assert_heavy_hitters(reported: list, volumes: Counter) -> None:
    total = volumes.total()
    heavy_hitters = {
        symbol for symbol, volume in volumes.items() if volume >= 0.02 * total
    }
    assert heavy_hitters and heavy_hitters <= {row.symbol for row in reported}
    for symbol, estimate, reported_total in reported:
        assert volumes[symbol] >= 0.015 * total
        assert estimate == pytest.approx(volumes[symbol], abs=0.005 * total)
        assert reported_total == pytest.approx(total, rel=1e-12)


def test_heavy_hitters(spark, market):
    volumes = Counter()
    for row in flat_ticks(market, "symbol IS NOT NULL AND volume IS NOT NULL"):
        volumes[row["symbol"]] += row["volume"]
    assert_heavy_hitters(stream_heavy_symbols(spark, market).collect(), volumes)


def test_heavy_hitters_with_far_more_symbols_than_counters(spark, tmp_path):
    rng, volumes = random.Random(2), Counter()
    harness = FileStreamHarness(spark, tmp_path, HeavyHitters, counters=250)
    for batch in range(3):
        batch_volumes = {f"S{batch}-{i}": rng.uniform(0, 2) for i in range(2000)}
        batch_volumes |= {
            "JUST ABOVE": 46.0,
            "JUST BELOW": 31.0,
            f"BURST {batch}": 140.0,
        }
        volumes.update(batch_volumes)
        reported = harness.deliver(
            [
                make_tick(0, symbol, volume=-batch_volumes[symbol])
                for symbol in batch_volumes
            ]
        )
        assert harness.job.summary().count() == 250
        assert_heavy_hitters(reported.collect(), volumes)


def test_zero_volume_yields_no_heavy_hitters(spark, tmp_path):
    assert (
        FileStreamHarness(spark, tmp_path, HeavyHitters)
        .deliver([make_tick(0, "AAA", volume=0.0)])
        .isEmpty()
    )
