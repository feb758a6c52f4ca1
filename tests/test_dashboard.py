"""The dashboard documents hold what the single jobs return."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from ledgerscope.plans import activity, market, mining, nft, staking, wealth
from ledgerscope.plans.common import last_day, ledger, publish_root
from ledgerscope.plans.dashboard import dashboard_series_documents_job
from tests.conftest import data_dir


def _flat(name, rows, key, leave=()):
    """{(dataset, key, field): value} of the rows, later ones replacing earlier ones with the same key."""
    found = {}
    for row in rows.collect():
        k = row[key]
        k = (k - dt.date(1970, 1, 1)).days * 86400 if isinstance(k, dt.date) else k
        found |= {(name, str(k), f): v if v is None else float(v) for f, v in row.asDict().items() if f not in (key, *leave)}
    return found


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_documents_hold_the_rows_of_the_single_jobs(spark, scale):
    base = data_dir(scale)
    d = last_day(ledger(spark, base).blocks.where("canonical"))
    prices = market.price_over_time_intervals_job(spark, base, d)
    want = (_flat("addx_growth", activity.address_growth_job(spark, base, run_date=d), "day")
            | _flat("addx_dailyactive", activity.daily_active_addresses_job(spark, base, run_date=d), "day")
            | _flat("latest_nonzero", wealth.nonzero_balances_over_time_job(spark, base, run_date=d), "snapshot_date")
            | _flat("microblocks", activity.microblocks_per_day_job(spark, base), "day")
            | _flat("tx_per_block", activity.txs_per_block_last100_job(spark, base), "block_height")
            | _flat("riskreward", mining.mining_risk_reward_job(spark, base), "block_height")
            | _flat("most_successful", mining.most_successful_miners_job(spark, base), "miner")
            | _flat("stx_stacked_over_time", staking.stacked_over_time_job(spark, base), "ts")
            | _flat("recent_rewards_small", staking.stacking_rewards_recent_job(spark, base), "burn_block_height")
            | _flat("stx_tradingvol_per_day", nft.nft_trade_volume_per_day_job(spark, base), "day")
            | _flat("lunar_hist", market.social_metrics_history_job(spark, base), "time")
            | _flat("latest_7d", prices.where("days = 7"), "unix_timestamp", ["days"])
            | _flat("latest_30d", prices.where("days = 30"), "unix_timestamp", ["days"])
            | _flat("latest_90d", prices.where("days = 90"), "unix_timestamp", ["days"])
            | _flat("top_pools", staking.top_stacking_pools_job(spark, base).orderBy("rank"), "name", ["rank", "address"]))
    rows = dashboard_series_documents_job(spark, base).collect()
    got = {(r["dataset"], r["key"], r["field"]): r["value"] for r in rows}
    assert len(rows) == len(got)
    assert got == pytest.approx(want, nan_ok=True)

    pools = {r["name"]: r["address"] for r in staking.top_stacking_pools_job(spark, base).collect()}
    for name in {k[0] for k in want}:
        text = "".join(r[0] for r in spark.read.text(f"{publish_root(spark, base)}/dashboard/{name}").collect())
        document = json.loads(text)
        if name == "top_pools":
            assert {k: entry.pop("address") for k, entry in document.items()} == pools
        assert {(name, k, f): v for k, entry in document.items() for f, v in entry.items()} == pytest.approx(
            {k: v for k, v in want.items() if k[0] == name}, nan_ok=True)


def test_an_earlier_run_date_empties_documents(spark):
    base = data_dir("sf0.001")
    dashboard_series_documents_job(spark, base)
    rows = dashboard_series_documents_job(spark, base, dt.date(2020, 1, 1))
    assert rows.where("dataset = 'latest_nonzero'").count() == 0
    assert spark.read.text(f"{publish_root(spark, base)}/dashboard/latest_nonzero").first()[0] == "{}"
