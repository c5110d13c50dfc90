"""Test operators that partition large groups against plain Python, using small synthetic data."""

import random
import statistics
from itertools import accumulate, combinations

import pytest
from pyspark.sql.functions import col, greatest, lit, spark_partition_id, when

from tests.compare import assert_same_rows, grouped
from tests.rows import at_minute, make_dataframe, make_tick
from tickloom.operators import medians
from tickloom.operators.clipping import clipped_means
from tickloom.operators.components import find_connected_components
from tickloom.operators.correlation import (
    find_correlation_edges,
    find_correlated_pairs,
    tile_returns,
)
from tickloom.operators.joins import lookup_join
from tickloom.operators.medians import middle_values
from tickloom.operators.projection import repeat_rows
from tickloom.operators.ranking import with_global_rank
from tickloom.operators.sequences import (
    ARRIVAL_ORDER,
    assign_time_blocks,
    with_running_sum,
)
from tickloom.operators.smoothing import with_decayed_sums
from tickloom.session import using_settings

RETURNS_SCHEMA = "symbol string, window_end timestamp_ntz, log_return double"


def make_return_series() -> dict[str, dict[int, float]]:
    rng = random.Random(11)
    trends = [[rng.gauss(0, 0.01) for _ in range(70)] for _ in range(3)]
    series = {
        f"S{i}": {
            slot: ret + rng.gauss(0, 0.008)
            for slot, ret in enumerate(trends[i % 3])
            if rng.random() < 0.65
        }
        for i in range(40)
    }
    series["STEADY"] = series["ALSO STEADY"] = dict.fromkeys(range(70), 0.1)
    series["STEADY WHEN SHARED"] = series["STEADY"] | {99: 0.5}
    series["NEARLY STEADY"] = {
        slot: 0.1 + ret * 1e-4 for slot, ret in enumerate(trends[0])
    }
    series["OPPOSITE"] = {slot: -ret for slot, ret in enumerate(trends[0])}
    return series


def make_returns_df(spark, series: dict[str, dict[int, float]]):
    rows = [
        (symbol, at_minute(10 * slot), ret)
        for symbol in series
        for slot, ret in series[symbol].items()
    ]
    return spark.createDataFrame(rows, RETURNS_SCHEMA)


@pytest.mark.parametrize(("block_symbols", "chunk_intervals"), [(512, 2048), (9, 16)])
def test_tiled_correlation_finds_all_correlated_pairs(
    spark, block_symbols, chunk_intervals
):
    series, eligible_pairs = make_return_series(), []
    for a, b in combinations(sorted(series), 2):
        shared_slots = series[a].keys() & series[b].keys()
        x, y = ([series[symbol][slot] for slot in shared_slots] for symbol in (a, b))
        if len(shared_slots) >= 24 and len(set(x)) > 1 and len(set(y)) > 1:
            eligible_pairs.append(
                (a, b, len(shared_slots), statistics.correlation(x, y))
            )
    expected = [pair for pair in eligible_pairs if pair[3] >= 0.6]
    assert 50 < len(expected) < len(eligible_pairs)
    tiles = tile_returns(
        make_returns_df(spark, series), 10, 24, block_symbols, chunk_intervals
    )
    assert_same_rows(find_correlated_pairs(tiles, 24, 0.6), expected)


def test_correlation_edges_connect_large_component_without_emitting_all_pairs(spark):
    log_returns = {slot: (-1.0) ** slot for slot in range(24)}
    returns_df = make_returns_df(spark, {f"S{i:03}": log_returns for i in range(200)})
    edges_df = find_correlation_edges(
        tile_returns(returns_df, 10, 24, block_symbols=50), 24, 0.6
    )
    assert edges_df.count() < 4 * 200
    assert_same_rows(
        find_connected_components(edges_df),
        [(f"S{n:03}", "S000") for n in range(1, 200)],
    )


def test_chains_of_any_length_form_one_connected_component(spark):
    nodes = [f"S{i}" for i in range(400)]
    random.Random(4).shuffle(nodes)
    chains = [nodes[:300], sorted(nodes[300:398]), nodes[398:]]
    edges = [pair for chain in chains for pair in zip(chain, chain[1:])] + [
        ("SELF", "SELF")
    ]
    components_df = find_connected_components(
        spark.createDataFrame(edges * 2, ["symbol_a", "symbol_b"])
    )
    expected = [
        (node, min(chain)) for chain in chains for node in chain if node != min(chain)
    ]
    assert_same_rows(components_df, expected)


@pytest.mark.parametrize("how", ["inner", "left"])
def test_skewed_key_is_split_across_partitions_when_lookup_exceeds_broadcast_threshold(
    spark, small_tasks, how
):
    join_key = when(col("id") % 2 == 0, 0).when(col("id") > 9, col("id"))
    skewed_df = spark.range(4000).withColumn("key", join_key)
    lookup_df = spark.range(2000).select(
        (col("id") % 1500).alias("key"), col("id").alias("found")
    )
    with using_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        joined_df = lookup_join(skewed_df, lookup_df, ["key"], "id", how)
        partition_sizes = joined_df.groupBy(spark_partition_id()).count().collect()
    assert_same_rows(joined_df, skewed_df.join(lookup_df, "key", how))
    assert max(size for _, size in partition_sizes) < joined_df.where("key = 0").count()


def test_medians_of_oversized_groups(spark, small_tasks):
    rng = random.Random(6)
    sizes = {"one": 1, "two": 2, "even": 400, "odd": 701}
    rows = [
        (key, float(rng.randint(-150, 150))) for key in sizes for _ in range(sizes[key])
    ]
    rows += [("constant", 0.5)] * 300
    expected = [
        (
            key,
            len(group),
            statistics.median_low(group)[1],
            statistics.median_high(group)[1],
        )
        for key, group in grouped(rows, lambda row: row[0]).items()
    ]
    df = spark.createDataFrame(rows, "key string, value double")
    assert_same_rows(middle_values(df, ["key"], "value"), expected)


def test_small_groups_are_distributed_across_partitions(spark, small_tasks):
    df = spark.range(3000).select(
        (col("id") % 600).alias("key"), col("id").cast("double")
    )
    for aggregate in (middle_values, clipped_means):
        result_df = aggregate(df, ["key"], "id").withColumn(
            "task", spark_partition_id()
        )
        row_counts = [
            count for _, count in result_df.groupBy("task").sum("value_count").collect()
        ]
        assert sum(row_counts) == 3000 and max(row_counts) < 200


@pytest.mark.parametrize(
    "spacing", [1, 0.05, 0], ids=["hours", "minutes", "one instant"]
)
def test_block_size_is_bounded_regardless_of_tick_density(spark, small_tasks, spacing):
    ticks = [make_tick(i * spacing, "AAA", tick_id=i) for i in range(600)]
    blocks_df = assign_time_blocks(make_dataframe(spark, ticks), ["symbol"])
    assert max(size for _, size in blocks_df.groupBy("block").count().collect()) <= 100
    sums_df = with_running_sum(
        blocks_df, "sum", col("tick_id"), ["symbol"], ARRIVAL_ORDER
    )
    assert_same_rows(
        sums_df.select("tick_id", "sum"), enumerate(accumulate(range(600)))
    )


def test_global_ranks_are_consecutive_across_partitions(spark):
    rows = [(f"S{i}", i % 7) for i in range(300)]
    ranked_df = with_global_rank(
        spark.createDataFrame(rows, ["symbol", "x"]), "rank", col("x")
    )
    sorted_rows = sorted(rows, key=lambda row: (-row[1], row[0]))
    assert_same_rows(
        ranked_df, [(*row, rank) for rank, row in enumerate(sorted_rows, 1)]
    )


@pytest.mark.parametrize("decay", [0.25, 11 / 13, 0.999])
def test_decayed_sums_do_not_truncate_long_history(spark, decay):
    rng = random.Random(8)
    terms = [1e12] + [rng.random() for _ in range(3000)]
    returns_df = make_returns_df(spark, {"AAA": dict(enumerate(terms))})
    smoothed_df = with_decayed_sums(returns_df, {"sum": (col("log_return"), decay)})
    actual = [row.sum for row in smoothed_df.orderBy("window_end").collect()]
    expected = list(accumulate(terms, lambda total, term: total * decay + term))
    assert actual == pytest.approx(expected, rel=1e-11)


def test_repeat_rows_supports_counts_above_array_size_limit(spark):
    df = repeat_rows(
        spark.createDataFrame([(1,), (4096,), (9000,)], ["times"]), col("times")
    )
    assert_same_rows(
        df, [(count, i) for count in (1, 4096, 9000) for i in range(count)]
    )


def test_only_oversized_groups_use_distributed_sort(spark, small_tasks, monkeypatch):
    df = spark.range(600).withColumn("key", greatest(col("id") % 6, lit(3)))
    original_sort = medians._sorted_across_tasks
    captured_keys = set()

    def spy_on_sort(input_df, *args):
        captured_keys.update(row.key for row in input_df.collect())
        return original_sort(input_df, *args)

    monkeypatch.setattr(medians, "_sorted_across_tasks", spy_on_sort)
    expected = [(3, 400, 297, 300), (4, 100, 298, 304), (5, 100, 299, 305)]
    assert_same_rows(middle_values(df, ["key"], "id"), expected)
    assert captured_keys == {3}
