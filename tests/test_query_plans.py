"""Test the physical plan properties that jobs need to scale to very large tables."""

import re

import pytest
from pyspark.sql import DataFrame, DataFrameWriter

from tickloom.catalog import all_jobs
from tickloom.operators.joins import lookup_join
from tickloom.session import MAX_BROADCAST_BYTES, using_settings

JOBS = all_jobs()
BATCH_JOBS = [name for name, job in JOBS.items() if ".plans." in job.__module__]
JOBS_WITH_PYTHON_STEP = {
    "clipped_avg_close",
    "comovement_groups",
    "correlated_pairs",
    "percent_gainers_losers",
    "symbol_spelling_variants",
}


@pytest.fixture
def plan_of(capsys):
    def explain(df: DataFrame, mode: str = "simple") -> str:
        df.explain(mode=mode)
        return capsys.readouterr().out

    return explain


@pytest.fixture
def all_plans(spark, awkward_market, plan_of, monkeypatch):
    """Capture the plans for a job's result and each intermediate collect, checkpoint and write."""
    plans = []

    def patch_action(target_class: type, action: str, get_df=lambda df: df) -> None:
        original_method = getattr(target_class, action)

        def capture_plan(self, *args, **kwargs):
            plans.append(plan_of(get_df(self)))
            return original_method(self, *args, **kwargs)

        monkeypatch.setattr(target_class, action, capture_plan)

    patch_action(type(spark.range(0)), "collect")
    patch_action(type(spark.range(0)), "checkpoint")
    patch_action(DataFrameWriter, "parquet", lambda writer: writer._df)
    return lambda name: plan_of(JOBS[name](spark, awkward_market)) + "".join(plans)


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_plans_have_no_cross_joins_or_unexpected_python_udfs(all_plans, name):
    plan = all_plans(name)
    assert not re.search("CartesianProduct|NestedLoopJoin|BatchEvalPython", plan)
    assert bool(re.search("EvalPython|InPandas|InArrow", plan)) == (
        name in JOBS_WITH_PYTHON_STEP
    )


@pytest.mark.parametrize(
    "name",
    [
        "sliding_top_profit",
        "interval_volume_ranking",
        "price_bands",
        "top_profit_by_clock",
    ],
)
def test_ticks_are_scanned_once_and_partially_aggregated_before_shuffle(
    spark, awkward_market, plan_of, name
):
    plan = plan_of(JOBS[name](spark, awkward_market))
    assert plan.count("FileScan") == 1
    assert "partial_" in plan.rpartition("Exchange")[2]


@pytest.mark.parametrize(
    ("name", "scans"),
    [("running_volume_top_four", 1), ("out_of_order_ticks", 2), ("cross_rates", 3)],
)
def test_total_file_scan_count_per_job(all_plans, name, scans):
    assert all_plans(name).count("FileScan") == scans


def test_scan_uses_predicate_pushdown_and_nested_column_pruning(
    spark, awkward_market, plan_of
):
    plan = plan_of(JOBS["interval_purchase_pick"](spark, awkward_market), "formatted")
    assert (
        "struct<arrived_at:timestamp_ntz,symbol:string,price_data:struct<volume:double>>"
        in plan
    )
    assert re.search(
        r"PushedFilters:.*IsNotNull\(symbol\).*LessThan\(price_data.volume", plan
    )


def test_ranking_avoids_extra_shuffle_or_uses_partial_window_group_limit(all_plans):
    plan = all_plans("sliding_top_profit")
    assert plan.count("Exchange") == 2 and plan.index("Aggregate") < plan.index(
        "Exchange"
    )
    assert re.search("WindowGroupLimit.*Partial", all_plans("running_volume_top_four"))


@pytest.mark.parametrize(("limit", "broadcasts"), [(10_000, True), (1_000, False)])
def test_lookup_join_respects_broadcast_threshold(spark, plan_of, limit, broadcasts):
    with using_settings(spark, {MAX_BROADCAST_BYTES: str(limit)}):
        plan = plan_of(lookup_join(spark.range(1000), spark.range(100), ["id"], "id"))
    assert ("SortMergeJoin" not in plan) == broadcasts
