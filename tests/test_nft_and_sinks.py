"""NFT holders against a day-by-day simulation, and the idempotence of every sink."""

from __future__ import annotations

import datetime as dt
import gzip
import glob
import json
import random

from pyspark.sql import functions as F

from ledgerscope import schemas
from ledgerscope.operators import nft
from ledgerscope.plans import activity as activity_jobs, loads, wealth as wealth_jobs
from ledgerscope.sinks import (history_insert_if_absent, latest_snapshot, publish_dated, replace_snapshot,
                               write_keyed_json)
from tests.conftest import data_dir

DAY0 = dt.date(2024, 1, 1)


def _made_up_events(seed: int, n: int = 400):
    """Made-up NFT events: a few collections and tokens, burns before mints, shared heights."""
    rng = random.Random(seed)
    rows = []
    for eid in range(n):
        asset = rng.choice(["SP1.a::x", "SP2.b::y", "SP3.c::z"])
        token = rng.randint(0, 12)
        kind = rng.choice(["mint", "transfer", "transfer", "burn"])
        recipient = None if kind == "burn" or rng.random() < 0.05 else f"SP{rng.randint(0, 6)}"
        day = rng.randint(0, 9)
        height = day * 10 + rng.randint(0, 3)
        rows.append((eid, asset, token, height, True, kind, None, recipient, None, day))
    return rows


def _simulate(rows):
    last_day = max(r[9] for r in rows)
    first = {}
    for r in rows:
        first[r[1]] = min(first.get(r[1], 99), r[9])
    out = {}
    for asset, f in first.items():
        for d in range(f, last_day + 1):
            state = {}
            for r in sorted((r for r in rows if r[1] == asset and r[9] <= d), key=lambda r: (r[3], r[0])):
                state[r[2]] = r[7] if r[5] != "burn" else None
            out[(asset, DAY0 + dt.timedelta(days=d))] = len({h for h in state.values() if h is not None})
    return out


def test_holders_daily_matches_simulation(spark):
    for seed in (1, 2):
        rows = _made_up_events(seed)
        df = spark.createDataFrame(
            [(*r[:9], DAY0 + dt.timedelta(days=r[9])) for r in rows],
            "event_id long, asset_identifier string, token_id long, block_height long, canonical boolean, "
            "asset_event_type string, sender string, recipient string, price long, day date")
        got = {(r[0], r[1]): r[2] for r in nft.holders_daily(df).collect()}
        assert got == _simulate(rows)
        last = DAY0 + dt.timedelta(days=5)
        at = {r[0]: r[1] for r in nft.holders_at(df, last).collect()}
        assert at == {a: v for (a, d), v in _simulate(rows).items() if d == last}


def test_collection_spans_match_deduplicated_events(spark):
    from pyspark.sql import functions as F
    from ledgerscope.sources.tables import read_table
    base = data_dir("odd")
    events, blocks = read_table(spark, base, "nft_events"), read_table(spark, base, "blocks")
    dated = nft.dated_events(events, blocks)
    last = dated.agg(F.max("day")).first()[0]
    want = {r[0]: (r[1], last) for r in dated.groupBy("asset_identifier").agg(F.min("day")).collect()}
    got = {r[0]: (r[1], r[2]) for r in nft.collection_spans(events, blocks).collect()}
    assert got == want


def _concentration(rows, d, k):
    out = {}
    for asset in {r[1] for r in rows}:
        state = {}
        for r in sorted((r for r in rows if r[1] == asset and r[9] <= d), key=lambda r: (r[3], r[0])):
            state[r[2]] = r[7] if r[5] != "burn" else None
        counts = {}
        for h in state.values():
            if h is not None:
                counts[h] = counts.get(h, 0) + 1
        if counts:
            top = sum(sorted(counts.values(), reverse=True)[:k])
            out[asset] = (len(counts), sum(counts.values()), top, top / sum(counts.values()))
    return out


def test_holder_concentration_matches_simulation(spark):
    for seed, buckets in ((3, 1), (4, 2), (5, 64)):
        rows = _made_up_events(seed)
        df = spark.createDataFrame(
            [(*r[:9], DAY0 + dt.timedelta(days=r[9])) for r in rows],
            "event_id long, asset_identifier string, token_id long, block_height long, canonical boolean, "
            "asset_event_type string, sender string, recipient string, price long, day date")
        for k in (1, 3):
            got = {r[0]: tuple(r[1:]) for r in nft.holder_concentration(df, DAY0 + dt.timedelta(days=6), k, buckets).collect()}
            assert got == _concentration(rows, 6, k)


def test_replace_snapshot_rerun_and_empty(spark, scratch):
    table = f"{scratch}/whales"
    rows = spark.createDataFrame([(1, "SPA", 2.0), (1, "SPB", 3.0)], schemas.WHALE_HISTORY)
    other = spark.createDataFrame([(2, "SPC", 4.0)], schemas.WHALE_HISTORY)
    replace_snapshot(other, table, "timestamp", 2)
    for _ in range(2):
        replace_snapshot(rows, table, "timestamp", 1)
    stored = spark.read.parquet(table)
    assert stored.where("timestamp = 1").count() == 2 and stored.where("timestamp = 2").count() == 1
    replace_snapshot(rows.limit(0), table, "timestamp", 1)
    stored = spark.read.parquet(table)
    assert stored.where("timestamp = 1").count() == 0 and stored.where("timestamp = 2").count() == 1


def test_history_insert_if_absent(spark, scratch):
    path = f"{scratch}/history"
    d1, d2 = dt.date(2024, 1, 1), dt.date(2024, 1, 2)
    history_insert_if_absent(spark, path, spark.createDataFrame([(d1, 1)], schemas.SUPPLY_HISTORY), ["day"],
                             schemas.SUPPLY_HISTORY)
    new = spark.createDataFrame([(d1, 2), (d2, 3)], schemas.SUPPLY_HISTORY)
    for _ in range(2):
        out = history_insert_if_absent(spark, path, new, ["day"], schemas.SUPPLY_HISTORY)
        assert sorted(tuple(r) for r in out.collect()) == [(d1, 1), (d2, 3)]


def test_keyed_document(spark, scratch):
    df = spark.createDataFrame([(dt.date(2024, 1, 2), 5), (dt.date(2024, 1, 1), None)], "day date, n long")
    for _ in range(2):
        write_keyed_json(df, "day", "n", f"{scratch}/doc")
    files = glob.glob(f"{scratch}/doc/*.gz")
    assert len(files) == 1
    assert json.loads(gzip.open(files[0]).read()) == {"2024-01-01": None, "2024-01-02": 5}


def test_latest_snapshot_ignores_backfill(spark, scratch):
    df = spark.createDataFrame([(1,)], "x int")
    publish_dated(df, scratch, "ds", dt.date(2024, 1, 5))
    publish_dated(df.selectExpr("x + 1 AS x"), scratch, "ds", dt.date(2024, 1, 7))
    publish_dated(df.selectExpr("x + 9 AS x"), scratch, "ds", dt.date(2024, 1, 6))
    latest = latest_snapshot(spark, scratch, "ds").collect()
    assert [(r["x"], str(r["run_date"])) for r in latest] == [(2, "2024-01-07")]


def test_publish_latest_datasets_backfill_keeps_latest(spark, scratch):
    base = data_dir("sf0.001")
    first = {r["dataset"]: r for r in loads.publish_latest_datasets_job(spark, base, root=scratch).collect()}
    assert set(first) == {*loads.DATED_SERIES, *loads.DATED_BALANCES}
    newest = first["daily_txs"]["latest_run_date"]
    backfill = newest - dt.timedelta(days=5)
    again = {r["dataset"]: r for r in loads.publish_latest_datasets_job(spark, base, root=scratch, run_date=backfill).collect()}
    for name in loads.DATED_SERIES:
        assert again[name]["latest_run_date"] == newest
        assert again[name]["rows"] == first[name]["rows"]
    growth = activity_jobs.address_growth_job(spark, base, run_date=newest, publish=False).count()
    assert first["addx_growth"]["rows"] == growth


def test_ledger_load_rerun_is_stable(spark, scratch):
    base = data_dir("odd")
    first = loads.ledger_load_job(spark, base, f"{scratch}/txs", f"{scratch}/bad")
    n1 = first.count()
    again = loads.ledger_load_job(spark, base, f"{scratch}/txs", f"{scratch}/bad")
    assert again.count() == n1 == again.distinct().count()
    raw = spark.read.parquet(f"{base}/txs.parquet")
    required = " AND ".join(f"{c} IS NOT NULL" for c in loads.REQUIRED_TX_COLUMNS)
    assert n1 == raw.where(required).distinct().count()
    assert spark.read.parquet(f"{scratch}/bad").count() == raw.where(f"NOT ({required})").count()


def test_sync_check_advances_then_fails(spark, scratch):
    base = data_dir("sf0.001")
    row = loads.sync_sanity_check_job(spark, base, f"{scratch}/ckpt").first()
    assert row["old_height"] is None and row["ok"]
    try:
        loads.sync_sanity_check_job(spark, base, f"{scratch}/ckpt")
        raised = False
    except loads.StaleChainError:
        raised = True
    assert raised


def test_whale_snapshot_rerun(spark, scratch):
    base = data_dir("odd")
    a = wealth_jobs.whale_balance_snapshot_job(spark, base, history=f"{scratch}/w").count()
    b = wealth_jobs.whale_balance_snapshot_job(spark, base, history=f"{scratch}/w").count()
    assert a == b == spark.read.parquet(f"{scratch}/w").count()
    assert spark.read.parquet(f"{scratch}/w").groupBy("whale_address").count().where(F.col("count") > 1).count() == 0
