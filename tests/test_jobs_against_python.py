"""Test jobs that have no SQL equivalent against brute-force Python reference implementations."""

import random
import re
import statistics
import unicodedata
from datetime import datetime, time
from operator import itemgetter
from pathlib import Path

import pytest

from tests.compare import (
    arrival_hour,
    assert_is_percentile,
    assert_same_rows,
    flat_ticks,
    grouped,
    query,
)
from tests.rows import make_dataframe, make_tick
from tickloom.catalog import expected_sql
from tickloom.plans.bad_prices import clipped_avg_close, sigma_clip_closes
from tickloom.plans.estimates import (
    approx_distinct_ticks,
    approx_volume_quantiles,
    volume_percentiles,
)
from tickloom.plans.quality import symbol_spelling_variants
from tickloom.plans.reports import (
    profit_report_lines,
    volume_report_lines,
    write_profit_report,
    write_volume_report,
)


def clipped(closes: list[float]) -> tuple[int, int, int, float]:
    inliers, iterations = closes, 0
    while True:
        mean, threshold = statistics.mean(inliers), 3 * statistics.pstdev(inliers) * (
            1 + 1e-9
        )
        remaining = [close for close in inliers if abs(close - mean) <= threshold]
        if len(remaining) == len(inliers):
            return len(closes), len(inliers), iterations, mean
        inliers, iterations = remaining, iterations + 1


def reference_hourly_clipped_averages(data_dir: str) -> list[tuple]:
    ticks = flat_ticks(data_dir, "symbol IS NOT NULL AND close IS NOT NULL")
    groups = grouped(ticks, lambda row: (row["symbol"], arrival_hour(row)))
    return [
        (*key, *clipped([row["close"] for row in rows])) for key, rows in groups.items()
    ]


def test_clipped_means(spark, market):
    assert_same_rows(
        clipped_avg_close(spark, market), reference_hourly_clipped_averages(market)
    )


def test_clipped_means_of_oversized_groups(spark, awkward_market, small_tasks):
    assert_same_rows(
        clipped_avg_close(spark, awkward_market),
        reference_hourly_clipped_averages(awkward_market),
    )


def test_sigma_clipping_iterates_until_convergence(spark):
    closes = {
        "STAIRS": [1.0] * 30 + [10.0**power for power in range(1, 41)],
        "ON THE LIMIT": [0.1] * 9 + [0.7],
        "PEGGED": [0.1] * 7,
    }
    ticks = [
        make_tick(0, symbol, close=close)
        for symbol in closes
        for close in closes[symbol]
    ]
    expected = [(symbol, *clipped(values)) for symbol, values in closes.items()]
    assert [row[3] for row in expected] == [40, 0, 0]
    assert_same_rows(
        sigma_clip_closes(make_dataframe(spark, ticks)).drop("hour_start"), expected
    )


def test_volume_percentiles(spark, market):
    ticks = flat_ticks(market, "symbol IS NOT NULL AND volume IS NOT NULL")
    daily_ticks = grouped(ticks, lambda row: (row["symbol"], row["arrived_at"].date()))
    for symbol, day, count, *estimates in approx_volume_quantiles(
        spark, market
    ).collect():
        volumes = [row["volume"] for row in daily_ticks.pop((symbol, day))]
        assert count == len(volumes)
        for estimate, quantile in zip(estimates, (0.5, 0.9, 0.99), strict=True):
            assert_is_percentile(estimate, volumes, quantile)
    assert not daily_ticks


def test_volume_percentiles_when_group_exceeds_sketch_size(spark):
    rng = random.Random(5)
    volumes = [rng.lognormvariate(0, 3) for _ in range(30_000)]
    row = volume_percentiles(
        make_dataframe(spark, [make_tick(0, "AAA", volume=-x) for x in volumes])
    ).first()
    for estimate, quantile in ((row.p50, 0.5), (row.p90, 0.9), (row.p99, 0.99)):
        assert_is_percentile(estimate, volumes, quantile)


def test_distinct_counts(spark, market):
    ticks = flat_ticks(market, "symbol IS NOT NULL AND tick_time IS NOT NULL")
    periods = grouped(
        ticks, lambda row: ("day", datetime.combine(row["arrived_at"], time()))
    )
    periods["total", min(periods)[1]] = ticks
    periods |= grouped(ticks, lambda row: ("hour", arrival_hour(row)))
    for grain, start, count, distinct_symbols, distinct_ticks in approx_distinct_ticks(
        spark, market
    ).collect():
        rows = periods.pop((grain, start))
        assert count == len(rows)
        for estimate, columns in (
            (distinct_symbols, ["symbol"]),
            (distinct_ticks, ["symbol", "tick_time"]),
        ):
            exact_count = len(set(map(itemgetter(*columns), rows)))
            assert estimate == pytest.approx(exact_count, rel=0.05, abs=2)
    assert not periods


def canonical(symbol: str) -> str:
    normalized = unicodedata.normalize("NFKC", symbol).strip(" ")
    return re.sub("[a-z]", lambda match: match[0].upper(), normalized)


def test_spelling_variants(spark, market):
    ticks = grouped(flat_ticks(market, "symbol IS NOT NULL"), itemgetter("symbol"))
    expected = []
    for canonical_name, spellings in grouped(ticks, canonical).items():
        primary = min(spellings, key=lambda symbol: (-len(ticks[symbol]), symbol))
        for symbol in spellings if len(spellings) > 1 else []:
            volume = sum(row["volume"] or 0.0 for row in ticks[symbol])
            expected.append(
                (symbol, canonical_name, len(ticks[symbol]), volume, symbol == primary)
            )
    assert expected
    assert_same_rows(symbol_spelling_variants(spark, market), expected)


def test_parsed_profit_report_matches_top_profit_query(spark, market):
    report = profit_report_lines(spark, market).collect()
    parsed = [
        (row.window_end, *row.report_line.rsplit(" Profit: ", 1)) for row in report
    ]
    expected = query(market, expected_sql("sliding_top_profit")).drop("window_start")
    assert_same_rows(
        [(end, symbol, float(profit)) for end, symbol, profit in parsed], expected
    )
    assert_same_rows([row[:3] for row in report], expected)


def test_parsed_volume_report_matches_ranking_query(spark, market):
    report = volume_report_lines(spark, market).collect()
    parsed = [(*row[:2], *row.report_line.rsplit(" --> ", 1)) for row in report]
    expected = query(market, expected_sql("running_volume_top_four"))
    assert_same_rows([(*rest, float(volume)) for *rest, volume in parsed], expected)
    assert_same_rows([row[:4] for row in report], expected)


def read_output_lines(output_dir: Path) -> list[str]:
    return "".join(
        file.read_text() for file in sorted(output_dir.glob("part-*"))
    ).splitlines()


def test_reports_are_sorted_by_time_and_rank(spark, tmp_path):
    ticks_df = make_dataframe(
        spark,
        [make_tick(11, "AAA", 1.0, 0.5, 2e7), make_tick(1, "BBB", 1.0, 3.0, -4.0)],
    )
    write_profit_report(ticks_df, str(tmp_path / "profit"))
    write_volume_report(ticks_df, str(tmp_path / "volume"))

    header = "Top Cryptocurrency to buy:"
    profit_lines = [header, "BBB Profit: 2.0"] * 2 + [header, "AAA Profit: -0.5"] * 2
    assert read_output_lines(tmp_path / "profit") == profit_lines
    separator = "-" * 29
    header = "Top Cryptocurrency by volume traded(Symbol, Volume):"
    first_report = [separator, header, "BBB --> 4.0", separator]
    second_report = [separator, header, "AAA --> 2.0E7", "BBB --> 4.0", separator]
    assert read_output_lines(tmp_path / "volume") == first_report + second_report
