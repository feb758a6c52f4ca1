"""Every value of the headline row, against SQL statements and plain readings of the landed responses."""

from __future__ import annotations

import json

import pytest

from ledgerscope.plans import activity, spot, staking, wealth
from tests.conftest import data_dir, duckdb_over, normalise


def _newest(con, resource, read, table="payloads"):
    """The value of the newest response with status 200 that ``read`` can use."""
    rows = con.execute(f"SELECT body FROM {table} WHERE resource = '{resource}' AND status = 200 AND body IS NOT NULL "
                       "ORDER BY fetched_at DESC, payload_id DESC").fetchall()
    for (body,) in rows:
        try:
            return read(body)
        except (ValueError, KeyError, TypeError):
            continue
    return None


def _mempool(con):
    """Size at the latest time that any report gives; of equal times that of the newest report."""
    best = None
    for fetched, number, body in con.execute("SELECT fetched_at, payload_id, body FROM payloads WHERE resource = 'mempool' "
                                             "AND status = 200 AND body IS NOT NULL").fetchall():
        try:
            columns = json.loads(body)["columns"]
        except ValueError:
            continue
        for ts, value in zip(columns["ts"], columns["value"]):
            best = max(best or (0,), (ts, fetched, number, value))
    return best[3]


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_all_values(spark, scale):
    base = data_dir(scale)
    con = duckdb_over(base)
    one = lambda sql: (lambda q: dict(zip([d[0] for d in q.description], q.fetchone())))(con.execute(sql))
    now = one("SELECT max(burn_block_time) + 1 AS t FROM txs")["t"]
    rate = one(f"SELECT arg_max(price_usd, unix_timestamp) AS r FROM usd_rates WHERE symbol = 'STX' AND unix_timestamp <= {now}")["r"]
    cycle = one(staking.CURRENT_CYCLE_SUMMARY_SQL)
    held = one(f"SELECT * FROM ({wealth.WEALTH_CONCENTRATION_SQL}) ORDER BY snapshot_date DESC LIMIT 1")
    whale, coin = one(wealth.LATEST_WHALE_TX_SQL), _newest(con, "coin_details", lambda b: json.loads(b)["market_data"])
    fee = _newest(con, "fee_rate", int)
    expected = {
        "refresh_ts": now, "current_stx_block_height": _newest(con, "node_info", lambda b: json.loads(b)["chain_tip_height"]),
        **one(activity.TX_TOTALS_SQL), **cycle, "total_stacked_usd": round(cycle["total_stacked"] * rate, 3),
        "stacking_apy": _newest(con, "stacking_apy", lambda b: float(b.rstrip("%")) if b != "-.-%" else None, "extra_payloads"),
        "gini_coefficient": held["gini"], "median_balance": held["median_balance"], "whale_percent": held["whale_percent"],
        "nonzero_bal_addx": held["nonzero_addresses"], "latest_whale_amount": whale["latest_whale_amount"],
        "latest_whale_timestamp": whale["latest_whale_timestamp"], "ath": coin["ath"]["usd"],
        "perc_from_ath": round(coin["ath_change_percentage"]["usd"], 2), "circulating_supply": round(_newest(con, "supply", float), 3),
        "mstx_fee": fee / 1e6, "usd_fee": fee / 1e6 * rate, **one(activity.RECENT_TRANSFER_FEE_SQL), "now_in_mempool": _mempool(con)}
    found = spot.spot_stats_job(spark, base, publish=False).first().asDict()
    assert len(expected) == 26 and set(found) == set(expected)
    assert {k: normalise(v) for k, v in found.items()} == {k: normalise(v) for k, v in expected.items()}
