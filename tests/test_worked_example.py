"""Tests for the three analyses on five synthetic ticks, with hand-computed expected results."""

import pytest

from tests.compare import assert_same_rows
from tests.rows import at_minute, make_dataframe, message, make_tick, write_tables
from tickloom.catalog import all_jobs
from tickloom.functions.clock import Windows
from tickloom.plans.prices import moving_average_close
from tickloom.plans.profit import top_profit
from tickloom.plans.volume import top_running_volume

# Arrival minute, symbol, open, close, volume.
TICKS = [
    (1, "AAA", 10.0, 12.0, -5.0),
    (4, "BBB", 20.0, 21.0, 3.0),
    (6, "AAA", 12.0, 11.0, 2.0),
    (12, "BBB", 21.0, 24.0, -4.0),
    (23, "AAA", 11.0, 15.0, 1.0),
]


@pytest.fixture(scope="module")
def run(spark, tmp_path_factory):
    data_dir = write_tables(
        tmp_path_factory.mktemp("example"),
        ticks=[make_tick(*row) for row in TICKS],
        tick_messages=[message(*row) for row in TICKS],
    )
    return lambda name: all_jobs()[name](spark, data_dir)


def with_window_end_times(*rows: tuple) -> list[tuple]:
    return [(at_minute(minute), *rest) for minute, *rest in rows]


@pytest.mark.parametrize("name", ["sliding_avg_close", "stream_moving_avg_close"])
def test_moving_average_omits_symbols_without_ticks_in_window(run, name):
    aaa_averages = [(5, 12.0), (10, 11.5), (15, 11.0), (25, 15.0), (30, 15.0)]
    bbb_averages = [(5, 21.0), (10, 21.0), (15, 24.0), (20, 24.0)]
    expected = [(*row, "AAA") for row in aaa_averages] + [
        (*row, "BBB") for row in bbb_averages
    ]
    assert_same_rows(
        run(name).select("window_end", "avg_close", "symbol"),
        with_window_end_times(*expected),
    )


@pytest.mark.parametrize("name", ["sliding_top_profit", "stream_top_profit"])
def test_top_profit_selects_most_profitable_symbol_per_window(run, name):
    expected = with_window_end_times(
        (5, "AAA", 2.0),
        (10, "BBB", 1.0),
        (15, "BBB", 3.0),
        (20, "BBB", 3.0),
        (25, "AAA", 4.0),
        (30, "AAA", 4.0),
    )
    assert_same_rows(run(name).select("window_end", "symbol", "profit"), expected)


@pytest.mark.parametrize(
    "name", ["running_volume_top_four", "stream_running_volume_top_four"]
)
def test_running_totals_carry_forward_and_ties_break_by_ascending_symbol(run, name):
    expected = with_window_end_times(
        (10, 1, "AAA", 7.0),
        (10, 2, "BBB", 3.0),
        (20, 1, "AAA", 7.0),
        (20, 2, "BBB", 7.0),
        (30, 1, "AAA", 8.0),
        (30, 2, "BBB", 7.0),
    )
    assert_same_rows(run(name), expected)


@pytest.mark.parametrize("name", ["interval_purchase_pick", "stream_purchase_pick"])
def test_purchase_pick_selects_highest_volume_symbol(run, name):
    expected = with_window_end_times(
        (10, "AAA", 7.0, True),
        (10, "BBB", 3.0, False),
        (20, "BBB", 4.0, True),
        (30, "AAA", 1.0, True),
    )
    assert_same_rows(
        run(name).select("window_end", "symbol", "volume", "buy"), expected
    )


def test_top_profit_can_be_negative(spark):
    ticks = make_dataframe(
        spark, [make_tick(0, "AAA", 5.0, 1.0), make_tick(0, "BBB", 5.0, 4.0)]
    )
    top_profits = top_profit(ticks).select("window_end", "symbol", "profit")
    assert_same_rows(
        top_profits, with_window_end_times((5, "BBB", -1.0), (10, "BBB", -1.0))
    )


def test_symbol_outside_top_n_retains_running_total(spark):
    rows = [
        make_tick(0, "AAA", volume=5.0),
        make_tick(0, "BBB", volume=4.0),
        make_tick(30, "BBB", volume=2.0),
    ]
    expected = [(end, 1, "AAA", 5.0) for end in (10, 20, 30)] + [(40, 1, "BBB", 6.0)]
    assert_same_rows(
        top_running_volume(make_dataframe(spark, rows), top=1),
        with_window_end_times(*expected),
    )


@pytest.mark.parametrize(
    "windows", [Windows(10, 5, 2), Windows(10, 4, 3), Windows(60, 5)]
)
def test_pane_aggregation_matches_direct_window_aggregation(spark, windows):
    close_prices = {}
    for start in range(windows.offset - 60, 60, windows.slide):
        end = start + windows.length
        for minute, symbol, _, close, _ in TICKS:
            if start <= minute < end:
                close_prices.setdefault((end, symbol), []).append(close)
    expected = [
        (*key, sum(values) / len(values)) for key, values in close_prices.items()
    ]
    averages = moving_average_close(
        make_dataframe(spark, [make_tick(*row) for row in TICKS]), windows
    )
    assert_same_rows(
        averages.select("window_end", "symbol", "avg_close"),
        with_window_end_times(*expected),
    )
