"""Plan shape: no Python in the scalar path, filters and column lists reach the scan, and
lookup tables are broadcast only when small."""

from __future__ import annotations

from ledgerscope.operators import activity, temporal
from ledgerscope.plans import activity as activity_jobs, wealth as wealth_jobs
from ledgerscope.sources.tables import read_table
from tests.conftest import data_dir


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_in_activity_and_wealth_plans(spark):
    base = data_dir("sf0.001")
    for df in (activity_jobs.daily_network_activity_job(spark, base),
               wealth_jobs.wealth_concentration_job(spark, base),
               wealth_jobs.whale_flow_daily_usd_job(spark, base)):
        plan = _plan(df)
        assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_filters_and_columns_reach_the_scan(spark):
    txs = read_table(spark, data_dir("sf0.001"), "txs")
    plan = _plan(activity.txs_per_block(txs, 100, 200))
    assert "PushedFilters: [IsNotNull(block_height), GreaterThanOrEqual(block_height,100)" in plan
    assert "ReadSchema: struct<tx_id:binary,block_height:bigint" in plan


def test_day_map_is_broadcast_when_small(spark):
    base = data_dir("sf0.001")
    events = read_table(spark, base, "stx_events")
    blocks = read_table(spark, base, "blocks")
    import datetime as dt
    plan = _plan(activity.daily_active_addresses(events, blocks, dt.date(2024, 1, 1), dt.date(2024, 1, 30)))
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan
    small = temporal.bounded_broadcast(blocks, max_rows=10)
    assert "broadcast" not in small._jdf.queryExecution().logical().toString().lower()


def _final_plan(df) -> str:
    """The executed plan after the query ran, so adaptive execution has settled its stages."""
    df.collect()
    plan = _plan(df)
    return plan.split("== Initial Plan ==")[0]


def test_wealth_branches_share_their_shuffles(spark):
    plan = _final_plan(wealth_jobs.wealth_concentration_job(spark, data_dir("sf0.001")))
    assert plan.count("ReusedExchange") >= 2
    assert plan.count("FileScan parquet") == 1


def test_holder_concentration_counts_holders_once(spark):
    from ledgerscope.plans import nft as nft_jobs
    plan = _final_plan(nft_jobs.nft_holder_concentration_job(spark, data_dir("sf0.001")))
    assert plan.count("Exchange hashpartitioning(asset_identifier") == 4
    assert "holder" in plan and plan.count("FileScan parquet [event_id") == 1
