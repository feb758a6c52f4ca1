"""Hand-made rows for details that the sample tables do not contain."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from ledgerscope import schemas
from ledgerscope.functions import day_start, format_epoch, nested_lookup
from ledgerscope.operators import activity, mining, nft, staking, temporal, wealth
from ledgerscope.plans import loads, nft as nft_jobs, wealth as wealth_jobs
from ledgerscope.sources import payloads as pl

T0 = dt.datetime(2024, 1, 2, tzinfo=dt.timezone.utc)
DAY0 = 1704067200  # 2024-01-01 00:00:00 UTC


def _payloads(spark, rows):
    """(resource, id, status, body) rows, each fetched an hour after the one before."""
    return spark.createDataFrame([(i, "api", r, n, T0 + dt.timedelta(hours=i), s, b) for i, (r, n, s, b) in enumerate(rows)],
                                 schemas.PAYLOADS)


def _blocks(spark, days):
    """One canonical block per height 1, 2, ... on the given days after the first."""
    return spark.createDataFrame([(bytes([h]), h, h, DAY0 + 86400 * d, True) for h, d in enumerate(days, 1)], schemas.BLOCKS)


def _nft(spark, rows):
    """(event id, asset, token, height, kind, recipient, price) rows."""
    return spark.createDataFrame([(e, a, t, h, True, k, None, r, p) for e, a, t, h, k, r, p in rows], schemas.NFT_EVENTS)


def test_bodies_with_repeated_keys_are_used_and_broken_ones_refused(spark):
    bodies = ['{"prices":[[1000,1]],"prices":[[1000,2]]}', '{"prices":[[1000,', "<html></html>", "", "7"]
    rows = pl.usable(_payloads(spark, [("market_chart", "stx", 200, b) for b in bodies]), "market_chart")
    assert {r["body"] for r in rows.collect()} == {bodies[0], "7"}


def test_cycle_ids_are_numbers(spark):
    rows = [("cycle_rewards", "7", 200, '{"5":{"total_amount":1}}'), ("cycle_rewards", "07", 200, '{"5":{"total_amount":2}}')]
    assert [tuple(r) for r in pl.cycle_reward_rows(_payloads(spark, rows)).collect()] == [(7, 5, 2)]


def test_dates_without_a_known_balance_count_zero(spark):
    day = dt.date(2024, 1, 1)
    balances = spark.createDataFrame([(day, "a", None), (day, "b", None)], schemas.BALANCES)
    counts = wealth.nonzero_counts(wealth.one_balance_per_address(balances)).collect()
    assert [tuple(r) for r in counts] == [(day, 0)]


def test_daily_holders_follow_heights_when_dates_go_back(spark):
    blocks = _blocks(spark, [0, 2, 1, 3])
    events = _nft(spark, [(1, "x.y::z", 1, 1, "mint", "a", None), (2, "x.y::z", 1, 3, "burn", None, None),
                          (3, "x.y::z", 1, 2, "transfer", "b", None), (4, "x.y::z", 2, 4, "mint", "c", None)])
    dated = nft.dated_events(events, blocks)
    daily = {r["day"]: r["holders"] for r in nft.holders_daily(dated).collect()}
    assert list(daily.values()) and daily == {
        day: nft.holders_at(dated, day).first()["holders"] for day in daily}
    assert [daily[d] for d in sorted(daily)] == [1, 0, 0, 1]


def test_mint_boards(spark):
    blocks = _blocks(spark, [0, 1])
    mint = lambda e, a, h: (e, a, e, h, "mint", "r", None)
    events = _nft(spark, [mint(1, "p.a::t", 1), mint(2, "p.a::t", 2), mint(3, "p.a::t", 2), mint(4, "p.b::t", 1),
                          mint(5, "p.b::t", 1), mint(6, "p.b::t", 2), mint(7, "p.c::t", 2), mint(7, "p.c::t", 2)])
    growth = nft.mint_growth(nft.dated_events(events, blocks), dt.date(2024, 1, 2))
    assert [(r["asset"], r["percentage"]) for r in growth.orderBy("rank").collect()] == [
        ("p.a::t", 100.0), ("p.b::t", -50.0), ("p.c::t", None)]
    leaders = nft.recent_leaders(events, "mints").orderBy("rank").collect()
    assert [tuple(r) for r in leaders] == [(1, "a::t", 3.0, "p"), (2, "b::t", 3.0, "p"), (3, "c::t", 1.0, "p")]


def test_filters_run_before_copies_are_dropped(spark):
    events = _nft(spark, [(1, "x.y::z", 1, 5, "mint", "a", 3)])
    plan = nft.recent_leaders(events, "volume")._jdf.queryExecution().optimizedPlan().toString()
    assert plan.rindex("Filter") > plan.rindex("Aggregate [event_id")
    held = wealth.ledger_balances(spark.createDataFrame([], schemas.STX_EVENTS))
    assert "SortAggregate" not in held._jdf.queryExecution().executedPlan().toString()


def test_current_supply_is_published(spark, scratch):
    base = f"{scratch}/tables"
    _nft(spark, [(1, "x", 1, 1, "mint", "a", None), (2, "x", 2, 1, "mint", "a", None), (3, "x", 2, 1, "burn", None, None)]
         ).write.parquet(f"{base}/nft_events.parquet")
    _blocks(spark, [0]).write.parquet(f"{base}/blocks.parquet")
    assert [tuple(r) for r in nft_jobs.nft_supply_history_job(spark, base).collect()] == [(dt.date(2024, 1, 1), 1)]
    current = spark.read.parquet(f"{nft_jobs.publish_root(spark, base)}/nfts_in_existence")
    assert current.first()["supply"] == 1


def test_freshness_check_fails_on_an_empty_table(spark, scratch):
    import pytest
    base = f"{scratch}/tables"
    spark.createDataFrame([], schemas.TXS).write.parquet(f"{base}/txs.parquet")
    spark.createDataFrame([(5,)], loads.CHECKPOINT_SCHEMA).write.parquet(f"{scratch}/checkpoint")
    with pytest.raises(loads.StaleChainError):
        loads.sync_sanity_check_job(spark, base, f"{scratch}/checkpoint")


def test_address_set_reaches_the_balance_job(spark, scratch):
    base, day = f"{scratch}/tables", dt.date(2024, 1, 1)
    rows = [(day, "a", 10_000 * 10 ** 6), (day, "b", 10_000 * 10 ** 6)]
    spark.createDataFrame(rows, schemas.BALANCES).write.parquet(f"{base}/balances.parquet")
    assert wealth_jobs.handed_addresses(spark, base) is None
    spark.createDataFrame([("a", day)], "address string, first_day date").write.parquet(
        f"{wealth_jobs.publish_root(spark, base)}/known_addresses")
    known = wealth_jobs.handed_addresses(spark, base)
    assert wealth_jobs.wallet_balance_distribution_job(spark, base, addresses=known).first()["address_count"] == 1


def test_mining_documents(spark):
    block = lambda h, commits: json.dumps({"block_info": [{"block_height": h, "winner_stx_address": "m", "blockCommits": commits}]})
    commit = lambda i, v: {"commit_btc_tx_id": i, "commit_value": v, "stx_address": "m", "is_winner": True}
    documents = mining.mining_documents(_payloads(spark, [
        ("mining_block", "1", 200, block(1, [commit("old", 9)])),
        ("mining_block", "9", 200, block(1, [commit("a", 1), commit("b", None), commit("a", 5), commit(None, 7)])),
        ("mining_block", "2", 200, '{"block_info": []}'), ("mining_block", "3", 500, block(3, []))]))
    assert documents.where("block is null").count() == 2
    rows = mining.block_commit_rows(mining.newest_blocks(documents)).orderBy("position").collect()
    assert [(r[0], r[1], r[3], r[5]) for r in rows] == [(1, "a", 1, 1), (1, "b", None, 1)]


def test_daily_fee_percentiles(spark):
    fees = [5, 1, 9, 1, 40]
    txs = spark.createDataFrame([(bytes([i]), 1, DAY0 + i, True, "t", "success", "s", None, None, f, i)
                                 for i, f in enumerate(fees)], schemas.TXS)
    row = activity.fee_rate_daily(txs).first()
    assert (row["transactions"], row["total_fees_stx"]) == (5, 56 / 1e6)
    assert abs(row["median_fee_stx"] - 5e-6) < 1e-15 and abs(row["p90_fee_stx"] - 27.6e-6) < 1e-15


def test_rates_hold_until_the_next_one(spark):
    rates = spark.createDataFrame([("STX", t, float(t)) for t in (10, 20, 90_000, 400_000)], schemas.USD_RATES)
    times = spark.createDataFrame([(t,) for t in (5, 10, 19, 25, 89_999, 300_000, 900_000)], "t long")
    found = {r["t"]: r["rate"] for r in temporal.asof_rate(times, rates, "t", "STX").collect()}
    assert found == {5: None, 10: 10.0, 19: 10.0, 25: 20.0, 89_999: 20.0, 300_000: 90_000.0, 900_000: 400_000.0}


def test_time_and_map_expressions(spark):
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        assert spark.range(1).select(format_epoch(F.lit(DAY0))).first()[0] == "2024-01-01 00:00:00"
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    row = spark.sql("select map('5', named_struct('stx', 2.5)) m, 5 k, 1704070801 t")
    assert tuple(row.select(nested_lookup("m", "k", "stx"), day_start("t", 1)).first()) == (2.5, DAY0 + 86400)


def test_cycle_yield_of_two_cycles(spark):
    # Bitcoin heights 1 to 6, a day apart; cycle 1 holds heights 1 to 4 and cycle 2, still running, 5 to 8.
    blocks = _blocks(spark, range(6))
    cycles = spark.createDataFrame([(1, 1, 5, 1, 2_000_000_000, 1, 0.5), (2, 5, 9, 1, 0, 1, 0.5), (3, 9, 13, 1, 1, 1, 0.5)],
                                   schemas.CYCLES)
    # Height 4 is in both reward maps and counts for cycle 1; height 99 has no block.
    rewards = spark.createDataFrame([(1, 1, 100_000_000), (1, 4, 50_000_000), (2, 4, 7), (2, 5, 200_000_000), (2, 99, 1)],
                                    "cycle_no int, burn_block_height long, total_amount long")
    # No rate is in force at height 1.
    rates = spark.createDataFrame([("BTC", DAY0 + 100, 10.0), ("STX", DAY0, 9.0)], schemas.USD_RATES)
    quoted = [("stacking_apy", "current", 200, "8%"), ("stacking_apy", "current", 200, "-.-%"), ("stacking_apy", "current", 500, "9%"),
              ("stacking_apy", "current", 200, "9.5%")]
    quotes = pl.quoted_yields(_payloads(spark, quoted).union(_payloads(spark, quoted)))
    got = {r["cycle_no"]: tuple(r)[1:] for r in staking.cycle_yield(cycles, blocks, rewards, rates, quotes).collect()}
    assert got == {1: (1.5, 5.0, 1000.0, 100 * 5.0 / 1000.0 * 52560 / 4, 8.75), 2: (2.0, 20.0, 0.0, None, None)}


def test_resales_need_a_purchase_by_the_seller(spark):
    rows = [(1, "a::x", 1, 1, "mint", None, "ann", None), (2, "a::x", 1, 2, "transfer", "ann", "bob", 5_000_000),
            (3, "a::x", 1, 3, "transfer", "bob", "cy", 2_000_000), (4, "a::x", 1, 4, "transfer", "cy", "di", None),
            (5, "a::x", 1, 5, "transfer", "di", "ed", 9_000_000), (6, "a::x", 1, 6, "transfer", "bob", "flo", 1)]
    events = spark.createDataFrame([(e, a, t, h, True, k, s, r, p) for e, a, t, h, k, s, r, p in rows], schemas.NFT_EVENTS)
    got = nft.resale_profits(events.union(events)).collect()
    assert [tuple(r) for r in got] == [(3, "a::x", 1, "bob", 2, 3, 5.0, 2.0, -3.0)]


def test_unknown_and_missing_balances_differ_between_snapshots(spark):
    one, two, big = dt.date(2024, 1, 1), dt.date(2024, 1, 5), 20_000_000_000
    balances = spark.createDataFrame(
        [(one, "left", big), (two, "left", 1), (one, "lost", big), (two, "lost", None), (two, "new", big), (one, "gone", big),
         (one, "small", 5), (two, "small", 6)], schemas.BALANCES)
    got = {r["address"]: (r["previous_balance"], r["balance"], r["status"]) for r in wealth.balance_changes(balances).collect()}
    assert got == {"left": (20000.0, 1e-6, "left"), "lost": (20000.0, None, "unknown"), "new": (0.0, 20000.0, "entered"),
                   "gone": (20000.0, 0.0, "left")}
