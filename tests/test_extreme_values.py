"""Finite numbers of any size count, exactly. All of them are made up for the tests."""

import math
import random
from collections import Counter
from datetime import timedelta
from fractions import Fraction

import pytest

from tests.compare import as_double, assert_same_rows, exact, grouped
from tests.rows import (
    START,
    at_minute,
    make_dataframe,
    payload,
    make_broker_record,
    make_tick,
    write_tables,
)
from tickloom.catalog import all_jobs
from tickloom.plans.bad_prices import sigma_clip_closes, find_price_spikes
from tickloom.plans.prices import volume_weighted_close
from tickloom.plans.profit import top_movers
from tickloom.plans.volume import rank_by_volume
from tickloom.session import MAX_GROUP_ROWS, using_settings

JOBS = all_jobs()
EXTREMES = (
    1.7e308,
    -1.7e308,
    1e300,
    1e20,
    9e19,
    -9e19,
    1e15,
    2.5,
    1e-8,
    1e-300,
    5e-324,
)


def make_extreme_ticks() -> list[dict]:
    rng = random.Random(1)
    ticks = []
    for minute in range(0, 300, 2):
        ticks.append(make_tick(minute, "WILD", *rng.choices(EXTREMES, k=3)))
        ticks.append(make_tick(minute, "HUGE", 1e-8, 9e19 * rng.random(), 9e19))
        ticks.append(make_tick(minute, "TOP", 5e-324, 1.7e308 * rng.random(), 1.7e308))
        ticks += [
            make_tick(minute, symbol, 5.0, rng.gauss(5, 0.1), rng.random())
            for symbol in "ABC"
        ]
    return ticks


@pytest.fixture(scope="module")
def wild_market(tmp_path_factory) -> str:
    ticks = make_extreme_ticks()
    messages = [
        make_broker_record(0, payload(row), arrived_at=row["arrived_at"])
        for row in ticks
    ]
    return write_tables(
        tmp_path_factory.mktemp("wild"), ticks=ticks, tick_messages=messages
    )


def window_totals(slide: int) -> dict:
    """Return tick counts and exact sums for 10-minute windows, keyed by window end and symbol."""
    windows = {}
    for row in make_extreme_ticks():
        minute = (row["arrived_at"] - START) // timedelta(minutes=slide) * slide
        metrics = {name: exact(value) for name, value in row["price_data"].items()}
        volume = abs(metrics["volume"])
        metrics |= {"count": 1, "volume": volume, "turnover": metrics["close"] * volume}
        for end in range(minute + slide, minute + 11, slide):
            windows.setdefault(at_minute(end), {}).setdefault(
                row["symbol"], Counter()
            ).update(metrics)
    return windows


def rank_symbols(scores: dict) -> list[tuple[int, str, Fraction]]:
    sorted_symbols = sorted(scores, key=lambda symbol: (-scores[symbol], symbol))
    return [
        (rank, symbol, scores[symbol]) for rank, symbol in enumerate(sorted_symbols, 1)
    ]


@pytest.mark.parametrize(
    "name",
    [
        "clipped_avg_close",
        "cluster_symbols",
        "comovement_groups",
        "forecast_interval_volume",
        "learned_market_regimes",
        "moving_avg_crossovers",
        "predict_profit_direction",
    ],
)
def test_job_handles_extreme_values(spark, wild_market, name):
    assert JOBS[name](spark, wild_market).collect()


def test_profits_and_ranks_are_exact_in_batch_and_streaming(spark, wild_market):
    expected = []
    for end, sums in window_totals(5).items():
        profits = {
            symbol: (s["close"] - s["open"]) / s["count"] for symbol, s in sums.items()
        }
        for rank, symbol, profit in rank_symbols(profits):
            avg_close = as_double(sums[symbol]["close"] / sums[symbol]["count"])
            expected.append(
                (end, symbol, as_double(profit), rank, sums[symbol]["count"], avg_close)
            )
    columns = [
        "window_end",
        "symbol",
        "profit",
        "profit_rank",
        "tick_count",
        "avg_close",
    ]
    assert_same_rows(
        JOBS["sliding_profit_ranking"](spark, wild_market).select(columns), expected
    )
    top_ranked = JOBS["stream_top_profit"](spark, wild_market).select(columns[:3])
    assert_same_rows(top_ranked, [row[:3] for row in expected if row[3] == 1])


@pytest.mark.parametrize(
    "name", ["running_volume_top_four", "stream_running_volume_top_four"]
)
def test_running_volume_ranks_are_exact_beyond_double_range(spark, wild_market, name):
    running_totals, expected = Counter(), []
    for end, sums in window_totals(10).items():
        running_totals.update(
            {symbol: totals["volume"] for symbol, totals in sums.items()}
        )
        expected += [
            (end, *rank_and_symbol, as_double(total))
            for *rank_and_symbol, total in rank_symbols(running_totals)[:4]
        ]
    assert_same_rows(JOBS[name](spark, wild_market), expected)


def test_weighted_prices_and_percentages_are_exact(spark, wild_market):
    expected_prices, expected_movers = [], []
    for end, sums in window_totals(5).items():
        for symbol, s in sums.items():
            price = float(s["turnover"] / s["volume"]) if s["volume"] else None
            expected_prices.append((end, symbol, price))
        gains = {
            symbol: sums[symbol]["close"] / sums[symbol]["open"] - 1
            for symbol in ("HUGE", *"ABC")
        }
        for symbols in grouped(gains, lambda symbol: gains[symbol] > 0).values():
            ranked = rank_symbols({symbol: abs(gains[symbol]) for symbol in symbols})
            expected_movers += [
                (end, rank, symbol, float(100 * gains[symbol]))
                for rank, symbol, _ in ranked
            ]
    prices = JOBS["sliding_volume_weighted_price"](spark, wild_market)
    assert_same_rows(
        prices.select("window_end", "symbol", "weighted_close"), expected_prices
    )
    movers = top_movers(
        make_dataframe(
            spark, [row for row in make_extreme_ticks() if row["symbol"] != "WILD"]
        )
    )
    assert_same_rows(
        movers.select("window_end", "side_rank", "symbol", "gain_percent"),
        expected_movers,
    )


def test_extreme_volume_ranks_first_with_correct_volume_share(spark):
    ticks = make_dataframe(
        spark, [make_tick(0, "BIG", volume=1e20), make_tick(0, "AAA", volume=5.0)]
    )
    ranked = rank_by_volume(ticks).select(
        "symbol", "volume", "volume_share", "volume_rank"
    )
    assert sorted(ranked.collect()) == [
        ("AAA", 5, pytest.approx(5e-20), 2),
        ("BIG", 1e20, 1, 1),
    ]


def test_weighted_close_avoids_catastrophic_cancellation(spark):
    trades = {
        "A": [(0.01, 1.0), (5e6, 1e9), (-5e6, 1e9)],
        "B": [(1.0, 1), (1e17, 1), (-1e17, 1)],
    }
    ticks = [
        make_tick(0, symbol, 1.0, *pair)
        for symbol, pairs in trades.items()
        for pair in pairs
    ]
    actual = dict(
        volume_weighted_close(make_dataframe(spark, ticks))[
            "symbol", "weighted_close"
        ].collect()
    )
    assert actual == pytest.approx(
        {"A": 0.01 / (2e9 + 1), "B": 1 / 3}, rel=1e-12, abs=0
    )


def test_percentage_gains_rank_correctly_across_price_magnitudes(spark):
    prices = {"A": (2.0, 3.2), "B": (6e19, 9e19), "C": (1e-8, 9e19), "D": (2.0, 2.8)}
    ticks = [make_tick(0, symbol, *prices[symbol]) for symbol in prices]
    # E's relative gain exceeds B's by about 10^-108, too little to resolve in double precision.
    ticks += [make_tick(0, "E", 6e99, 9e99), make_tick(0, "E", 1e-8, 2e-8)]
    movers = top_movers(make_dataframe(spark, ticks), top=5)
    ranks = [
        (row.side_rank, row.symbol)
        for row in movers.collect()
        if row.window_start == at_minute(0)
    ]
    assert_same_rows(ranks, enumerate("CAEBD", 1))


def test_spike_detection_is_exact_for_extreme_prices(spark):
    closes = [1e300] * 5 + [1.2e300, 1.2000000000000004e300, 8e299, 1.0]
    spikes = find_price_spikes(
        make_dataframe(spark, [make_tick(0, "AAA", close=close) for close in closes])
    )
    assert sorted(row.close_price for row in spikes.collect()) == [
        1.0,
        1.2000000000000004e300,
    ]


@pytest.mark.parametrize("group_rows", ["10", "1000"])
def test_both_sigma_clipping_paths_drop_outliers_of_any_magnitude(spark, group_rows):
    inliers = [10 + step / 100 for step in range(30)]
    cases = {"A": (1.0, 1e160), "B": (1e-200, 1e-190), "C": (1e300, -1.7e308)}
    ticks = [
        make_tick(0, symbol, close=close * cases[symbol][0])
        for symbol in cases
        for close in inliers
    ]
    ticks += [
        make_tick(0, symbol, close=outlier) for symbol, (_, outlier) in cases.items()
    ]
    with using_settings(spark, {MAX_GROUP_ROWS: group_rows}):
        clipped = sigma_clip_closes(make_dataframe(spark, ticks)).collect()
    unscaled = [
        (r.symbol, r.kept_count, r.avg_close / cases[r.symbol][0]) for r in clipped
    ]
    assert_same_rows(
        unscaled, [(symbol, 30, math.fsum(inliers) / 30) for symbol in cases]
    )
