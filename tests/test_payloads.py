"""Landed-response parsers against a plain-Python reading of the same rows."""

from __future__ import annotations

import json
import math

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ledgerscope.plans import market, staking
from ledgerscope.sources import payloads as pl
from tests.conftest import data_dir, rows_of

SCALES = ["sf0.01", "odd"]


def _payloads(scale):
    rows = pq.read_table(f"{data_dir(scale)}/payloads.parquet").to_pylist()
    return list({r["payload_id"]: r for r in rows}.values())


def _json(body):
    try:
        return json.loads(body)
    except (TypeError, ValueError):
        return None


def _usable(rows, resource):
    return [r for r in rows if r["resource"] == resource and r["status"] == 200 and _json(r["body"]) is not None]


def _newest(rows):
    return max(rows, key=lambda r: (r["fetched_at"], r["payload_id"])) if rows else None


@pytest.mark.parametrize("scale", SCALES)
def test_market_chart_rows(spark, scale):
    best = {}
    for r in _usable(_payloads(scale), "market_chart"):
        doc = _json(r["body"])
        for field, metric in pl.MARKET_METRICS:
            for pos, pair in enumerate(doc.get(field) or []):
                if not isinstance(pair, list) or len(pair) < 2 or pair[0] is None or pair[1] is None:
                    continue
                key = (r["resource_id"], metric, math.floor(pair[0] / 1000))
                rank = (r["fetched_at"], r["payload_id"], pos)
                if key not in best or rank > best[key][0]:
                    best[key] = (rank, float(pair[1]))
    want = rows_of([(*k, v[1]) for k, v in best.items()])
    got = rows_of(market.market_chart_rows_job(spark, data_dir(scale)).collect())
    assert got == want


@pytest.mark.parametrize("scale", SCALES)
def test_mempool(spark, scale):
    usable = _usable(_payloads(scale), "mempool")
    readings = []
    for r in usable:
        cols = (_json(r["body"]) or {}).get("columns") or {}
        for ts, v in zip(cols.get("ts") or [], cols.get("value") or []):
            readings.append(((ts, r["fetched_at"], r["payload_id"]), ts, v))
    got = market.latest_mempool_value_job(spark, data_dir(scale)).collect()
    if readings:
        _, ts, v = max(readings, key=lambda x: x[0])
        assert rows_of(got) == rows_of([(ts // 1000, round(v, 8))])
    newest = _newest(usable)
    series = market.mempool_over_time_job(spark, data_dir(scale), publish=False).collect()
    if newest is not None:
        cols = _json(newest["body"])["columns"]
        pairs = list(zip(cols["ts"], cols["value"]))
        keep = [(i, t // 1000, float(v)) for i, (t, v) in enumerate(pairs) if i % 3 == 0 or i == len(pairs) - 1]
        assert rows_of(series) == rows_of(keep)


@pytest.mark.parametrize("scale", SCALES)
def test_cycle_reward_rows(spark, scale):
    per_cycle = {}
    for r in _usable(_payloads(scale), "cycle_rewards"):
        if r["resource_id"].lstrip("-").isdigit():
            c = int(r["resource_id"])
            if c not in per_cycle or (r["fetched_at"], r["payload_id"]) > (per_cycle[c]["fetched_at"], per_cycle[c]["payload_id"]):
                per_cycle[c] = r
    want = []
    for c, r in per_cycle.items():
        for k, v in _json(r["body"]).items():
            if k.lstrip("-").isdigit():
                want.append((c, int(k), v["total_amount"] / 1e8))
    got = staking.cycle_reward_rows_job(spark, data_dir(scale)).collect()
    assert rows_of(got) == rows_of(want)


@pytest.mark.parametrize("scale", SCALES)
def test_social(spark, scale):
    newest = _newest(_usable(_payloads(scale), "social"))
    spot = market.social_metrics_spot_job(spark, data_dir(scale)).collect()
    hist = market.social_metrics_history_job(spark, data_dir(scale)).collect()
    data = (_json(newest["body"]) or {}).get("data") if newest else None
    if not data:
        assert [tuple(r) for r in spot] == [(None, None, None)] and hist == []
        return
    first = data[0]
    assert rows_of(spot) == rows_of([(first["galaxy_score"], first["alt_rank"], first["alt_rank_30d"])])
    by_time = {}
    for p in first["timeSeries"]:
        by_time[p["time"]] = (p["time"], p["galaxy_score"], p["alt_rank"])
    assert rows_of(hist) == rows_of(by_time.values())


@pytest.mark.parametrize("scale", SCALES)
def test_spot_quotes(spark, scale):
    rows = _payloads(scale)

    def newest(resource, ok):
        cands = [r for r in rows if r["resource"] == resource and r["status"] == 200 and ok(r["body"])]
        return _newest(cands)

    def number(text, kind):
        try:
            return kind(text)
        except (TypeError, ValueError):
            return None

    coin = newest("coin_details", lambda b: _json(b) is not None)
    node = newest("node_info", lambda b: _json(b) is not None)
    supply = newest("supply", lambda b: number(b, float) is not None)
    fee = newest("fee_rate", lambda b: number(b, int) is not None)
    md = ((_json(coin["body"]) or {}).get("market_data") or {}) if coin else {}
    nd = _json(node["body"]) if node else {}
    change = (md.get("ath_change_percentage") or {}).get("usd")
    want = ((md.get("ath") or {}).get("usd"), round(change, 2) if change is not None else None,
            round(float(supply["body"]), 3) if supply else None,
            nd.get("chain_tip_height"), nd.get("burn_block_height"), int(fee["body"]) if fee else None)
    got = market.spot_quotes_job(spark, data_dir(scale)).collect()
    assert rows_of(got) == rows_of([want])


def test_payload_resolve_strict(spark, scratch):
    rows = spark.createDataFrame(
        [(1, "p", "r", "a", "2024-01-01 00:00:00", 200, "{}"), (2, "p", "r", "a", "2024-01-02 00:00:00", 500, "x"),
         (3, "p", "r", "b", "2024-01-01 00:00:00", 404, None)],
        "payload_id long, provider string, resource string, resource_id string, fetched_at string, status int, body string"
    ).withColumn("fetched_at", F.col("fetched_at").cast("timestamp"))
    req = spark.createDataFrame([("r", "a"), ("r", "c")], "resource string, resource_id string")
    got = rows_of(pl.resolve_resources(req, rows).collect())
    assert got == rows_of([("r", "a", 500, None), ("r", "c", None, None)])
    req404 = spark.createDataFrame([("r", "b")], "resource string, resource_id string")
    with pytest.raises(Exception):
        pl.resolve_resources(req404, rows, strict=True).collect()
