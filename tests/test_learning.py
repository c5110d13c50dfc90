"""Test the models on holdout data and on synthetic markets with known structure."""

import math
import random
import statistics
from datetime import timedelta
from operator import itemgetter

import numpy as np
import pytest
from pyspark.sql import Observation
from pyspark.sql.functions import col, count

from tests.compare import assert_same_rows, flat_ticks, grouped
from tests.rows import at_minute, make_dataframe, make_tick
from tickloom.functions.clock import time_literal
from tickloom.learning.anomalies import learned_trading_anomalies, score_intervals
from tickloom.learning.forecasts import forecast_volume, predict_gains
from tickloom.learning.peers import cluster_symbols, cluster_peer_groups
from tickloom.learning.regimes import learned_market_regimes, market_regimes
from tickloom.sources.tables import read_ticks

STEP = timedelta(minutes=10)


def group_ticks_by_interval(data_dir: str, condition: str) -> dict[tuple, list[dict]]:
    ticks = flat_ticks(data_dir, f"symbol IS NOT NULL AND {condition}")
    return grouped(ticks, itemgetter("symbol", "interval_start"))


def split(intervals: dict) -> tuple[list[tuple], list[tuple]]:
    starts = [start for _, start in intervals]
    cutoff = min(starts) + (max(starts) - min(starts)) * 0.75
    keys = [
        (symbol, start)
        for symbol, start in intervals
        if (symbol, start - STEP) in intervals
    ]
    return [key for key in keys if key[1] < cutoff], [
        key for key in keys if key[1] >= cutoff
    ]


def test_volume_forecast_outperforms_naive_baseline(spark, sample_market):
    intervals = group_ticks_by_interval(sample_market, "volume IS NOT NULL")
    volume = {
        key: sum(row["volume"] for row in rows) for key, rows in intervals.items()
    }
    evaluation = forecast_volume(read_ticks(spark, sample_market))
    rows = evaluation.predictions.collect()
    expected = [
        (*key, volume[key], volume[key[0], key[1] - STEP]) for key in split(volume)[1]
    ]
    assert_same_rows([row[:4] for row in rows], expected)

    actual, previous, predicted = np.log1p([row[2:] for row in rows]).T
    errors = [
        math.sqrt(np.mean((estimate - actual) ** 2))
        for estimate in (predicted, previous)
    ]
    assert [evaluation.model_error, evaluation.baseline_error] == pytest.approx(errors)
    assert errors[0] < errors[1]


def test_gain_probabilities_outperform_base_rate(spark, sample_market):
    intervals = group_ticks_by_interval(
        sample_market, "open IS NOT NULL AND close IS NOT NULL"
    )
    labels = {
        key: sum(row["close_units"] - row["open_units"] for row in rows) > 0
        for key, rows in intervals.items()
    }
    train_keys, holdout_keys = split(labels)
    evaluation = predict_gains(read_ticks(spark, sample_market))
    rows = evaluation.predictions.collect()
    assert_same_rows(
        [row[:3] for row in rows], [(*key, labels[key]) for key in holdout_keys]
    )

    actual, predicted = np.array([row[2:] for row in rows]).T
    base_rate = statistics.fmean(labels[key] for key in train_keys)
    errors = [np.mean((estimate - actual) ** 2) for estimate in (predicted, base_rate)]
    assert [evaluation.model_error, evaluation.baseline_error] == pytest.approx(errors)
    assert errors[0] < errors[1]


def random_ticks(seed: int, slots: range) -> list[dict]:
    rng = random.Random(seed)
    return [
        make_tick(10 * slot, symbol, 5.0, rng.gauss(5, 0.1), rng.lognormvariate(2, 1))
        for slot in slots
        for symbol in "ABC"
        for _ in range(rng.randint(1, 3))
    ]


@pytest.mark.parametrize("predict", [forecast_volume, predict_gains])
def test_predictions_have_no_lookahead_bias(spark, predict):
    past_ticks = random_ticks(0, range(30))

    def predict_first_holdout(future_ticks: list[dict]) -> list[tuple]:
        rows = predict(
            make_dataframe(spark, past_ticks + future_ticks)
        ).predictions.collect()
        return [
            (row.symbol, row[-1]) for row in rows if row.window_start == at_minute(300)
        ]

    first, second = (
        predict_first_holdout(random_ticks(seed, range(30, 41))) for seed in (1, 2)
    )
    assert len(first) == 3
    assert_same_rows(first, second)


@pytest.mark.parametrize(
    ("predict", "most"), [(forecast_volume, 1e300), (predict_gains, 1)]
)
def test_predictions_stay_in_range_on_edge_cases(spark, awkward_market, predict, most):
    # Using an Observation makes the session non-serializable.
    spark.range(1).observe(Observation(), count("*")).collect()
    short_history_df = make_dataframe(
        spark, [make_tick(0, "AAA"), make_tick(10, "AAA")]
    )
    constant_df = make_dataframe(
        spark, [make_tick(minute, "AAA", volume=0.0) for minute in range(0, 100, 10)]
    )
    before_late_ticks = col("arrived_at") < time_literal(at_minute(500))
    edge_case_df = read_ticks(spark, awkward_market).where(before_late_ticks)
    for df in (edge_case_df, short_history_df, constant_df):
        predictions = [row[-1] for row in predict(df).predictions.collect()]
        assert predictions and all(0 <= value <= most for value in predictions)


def test_peer_clusters_are_compact_and_features_match_reference(spark, market):
    condition = (
        "symbol IS NOT NULL AND close IS NOT NULL AND volume IS NOT NULL AND open > 0"
    )
    expected = [
        (
            symbol,
            math.log(len(rows)),
            math.log1p(statistics.fmean(row["volume"] for row in rows)),
            statistics.median(
                abs(row["close"] - row["open"]) / row["open"] for row in rows
            ),
        )
        for symbol, rows in grouped(
            flat_ticks(market, condition), itemgetter("symbol")
        ).items()
        if len(rows) >= 20
    ]
    rows = cluster_symbols(spark, market).collect()
    assert_same_rows([row[:4] for row in rows], expected)

    features, labels = np.array([row[1:4] for row in rows]), np.array(
        [row[4] for row in rows]
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(labels) == {0, 1, 2, 3}
    centroids = np.array([features[labels == label].mean(axis=0) for label in range(4)])
    assert ((features - centroids[labels]) ** 2).sum() <= 0.7 * (features**2).sum()
    nearest = ((features[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    assert (nearest == labels).mean() >= 0.9


def test_cluster_ids_are_ordered_by_activity_with_fewer_symbols_than_clusters(spark):
    counts = {"BUSY": 90, "CALM": 20, "TOO RARE": 19}
    df = make_dataframe(
        spark,
        [make_tick(0, symbol) for symbol in counts for _ in range(counts[symbol])],
    )
    assert_same_rows(
        cluster_peer_groups(df).select("symbol", "cluster_id"),
        [("CALM", 0), ("BUSY", 1)],
    )


def test_detects_injected_anomalies_against_per_symbol_baseline(spark):
    rng = random.Random(9)

    def make_interval(slot, symbol, price, volume, tick_count=8, mean_return=0.0):
        closes = (
            price * (1 + rng.gauss(mean_return, 0.002)) for _ in range(tick_count)
        )
        return [
            make_tick(10 * slot, symbol, price, x, volume * rng.uniform(0.5, 1.5))
            for x in closes
        ]

    ticks = make_interval(0, "NEW", 1.0, 1.0)
    for slot in range(100):
        ticks += make_interval(slot, "SMALL", 0.01, 10.0, rng.randint(6, 10))
        ticks += make_interval(slot, "LARGE", 900.0, 1000.0, rng.randint(6, 10))
    ticks += make_interval(100, "SMALL", 0.01, 1000.0) + make_interval(
        100, "LARGE", 900.0, 1000.0, mean_return=0.03
    )
    ticks += make_interval(101, "LARGE", 900.0, 50.0, tick_count=160)

    scored = score_intervals(make_dataframe(spark, ticks)).collect()
    detected = [
        (row.symbol, row.window_start, row.main_cause)
        for row in scored
        if row.is_anomaly
    ]
    injected = [
        ("SMALL", 1000, "volume"),
        ("LARGE", 1000, "profit"),
        ("LARGE", 1010, "tick_rate"),
    ]
    assert_same_rows(
        detected,
        [(symbol, at_minute(minute), cause) for symbol, minute, cause in injected],
    )
    assert [0 < row.anomaly_score < 5 for row in scored if row.symbol == "NEW"] == [
        True
    ]


def test_all_intervals_are_scored_and_anomaly_rate_is_low(spark, market):
    scored = learned_trading_anomalies(spark, market).collect()
    intervals = group_ticks_by_interval(
        market, "volume IS NOT NULL AND open > 0 AND close > 0"
    )
    assert_same_rows([(row.symbol, row.window_start) for row in scored], intervals)
    assert all(0 <= row.anomaly_score < math.inf for row in scored)
    assert 0 < statistics.fmean(row.is_anomaly for row in scored) < 0.1


def test_recovers_regimes_from_synthetic_data(spark):
    rng = random.Random(10)
    ticks = []
    prices = dict.fromkeys("ABCDEFGHI", 50.0)
    true_regimes = {}
    for slot in range(120):
        is_turbulent = slot % 40 >= 28
        true_regimes[at_minute(10 * slot)] = "turbulent" if is_turbulent else "calm"
        for symbol, price in prices.items():
            # One symbol trends up in the calm regime, so picking the last top gainer is profitable.
            drift = 0.004 if symbol == "A" and not is_turbulent else 0
            prices[symbol] *= math.exp(
                rng.gauss(drift, 0.01 if is_turbulent else 0.001)
            )
            volume = rng.lognormvariate(4 if is_turbulent else 3, 0.5)
            ticks.append(make_tick(10 * slot, symbol, price, prices[symbol], volume))
    # Only a high-volume pegged coin trades in the final intervals: unusual, but not turbulent.
    for slot in range(125, 131):
        true_regimes[at_minute(10 * slot)] = "calm"
        ticks.append(make_tick(10 * slot, "PEGGED", volume=1e9))

    rows = market_regimes(make_dataframe(spark, ticks), memory=1).collect()
    assert len(rows) == 124
    assert (
        statistics.fmean(row.regime == true_regimes[row.window_start] for row in rows)
        >= 0.95
    )
    assert {row.regime for row in rows if row.pick_symbol == "PEGGED"} == {"calm"}
    hit_rates = {row.regime: row.regime_hit_rate for row in rows}
    assert hit_rates["calm"] > hit_rates["turbulent"] + 0.2


def test_regimes_rarely_switch_and_most_intervals_are_calm(spark, sample_market):
    rows = (
        learned_market_regimes(spark, sample_market).orderBy("window_start").collect()
    )
    assert sum(a.regime != b.regime for a, b in zip(rows, rows[1:])) < len(rows) / 10
    assert 0.05 < statistics.fmean(row.regime == "turbulent" for row in rows) < 0.5


def test_turbulent_regime_has_larger_price_moves(spark, market):
    regimes = grouped(
        learned_market_regimes(spark, market).collect(), itemgetter("regime")
    )
    moves = {
        name: statistics.fmean(row.move_level for row in regimes[name])
        for name in regimes
    }
    assert moves["turbulent"] > moves["calm"]
    for rows in regimes.values():
        hits = [
            row.pick_next_return > 0 for row in rows if row.pick_next_return is not None
        ]
        assert rows[0].regime_hit_rate == pytest.approx(statistics.fmean(hits))
