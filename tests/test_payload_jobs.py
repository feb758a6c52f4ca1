"""Jobs over landed responses and chain tables, against a plain-Python reading of the same rows:
stacking documents and rewards, the price history and its look-back windows, the indicator table
built from the newest chart, and the NFT supply point."""

from __future__ import annotations

import datetime as dt
import json
import math

import pyarrow.parquet as pq
import pytest

from ledgerscope.plans import market, nft, staking
from tests.conftest import data_dir, rows_of

SCALES = ["sf0.01", "odd"]


def _table(scale, name):
    return pq.read_table(f"{data_dir(scale)}/{name}.parquet").to_pylist()


def _json(body):
    try:
        return json.loads(body)
    except (TypeError, ValueError):
        return None


def _half_even(x, places):
    """Half-to-even on the scaled double, as published figures are rounded: rint(x * 10^p) / 10^p."""
    if x is None:
        return None
    scale = 10.0 ** places
    return round(x * scale) / scale


def _latest(payloads, resource, resource_id):
    usable = [r for r in payloads if r["resource"] == resource and r["resource_id"] == str(resource_id)
              and r["status"] == 200 and _json(r["body"]) is not None]
    return max(usable, key=lambda r: (r["fetched_at"], r["payload_id"])) if usable else None


def _payloads(scale):
    return list({r["payload_id"]: r for r in _table(scale, "payloads")}.values())


def _current_cycle(scale):
    canon = [b for b in _table(scale, "blocks") if b["canonical"]]
    h = max(canon, key=lambda b: b["block_height"])["burn_block_height"]
    holding = [c["cycle_no"] for c in _table(scale, "cycles") if c["start_height"] <= h < c["end_height"]]
    return (min(holding) if holding else None), canon


@pytest.mark.parametrize("scale", SCALES)
def test_stacked_over_time(spark, scale):
    c, _ = _current_cycle(scale)
    doc = _latest(_payloads(scale), "cycle", c + 1)
    want = {}
    for point in (_json(doc["body"]).get("cumulativeStacked") or []) if doc else []:
        want[point["x"]] = point["y"] / 1e6
    got = staking.stacked_over_time_job(spark, data_dir(scale)).collect()
    assert rows_of(got) == rows_of(want.items())


@pytest.mark.parametrize("scale", SCALES)
def test_stacking_rewards_recent(spark, scale):
    c, canon = _current_cycle(scale)
    payloads = _payloads(scale)
    merged = {}
    for cycle in (c, c - 1):  # the previous cycle is read last, so it wins a shared height
        doc = _latest(payloads, "cycle_rewards", cycle)
        for key, value in (_json(doc["body"]).items() if doc else []):
            if key.lstrip("-").isdigit():
                merged[int(key)] = value["total_amount"]
    times = {b["burn_block_height"]: b["burn_block_time"] for b in canon}
    btc_rates = sorted((r["unix_timestamp"], r["price_usd"]) for r in _table(scale, "usd_rates") if r["symbol"] == "BTC")

    def rate_at(t):
        before = [p for ts, p in btc_rates if ts <= t]
        return before[-1] if before else None

    want = []
    for height in sorted(merged, reverse=True)[:20]:
        if height in times:
            btc = merged[height] / 1e8
            rate = rate_at(times[height])
            want.append((height, times[height], btc, _half_even(btc * rate, 3) if rate is not None else None))
    got = staking.stacking_rewards_recent_job(spark, data_dir(scale)).collect()
    assert rows_of(got) == rows_of(want)


def _first_seen_prices(scale):
    """unix_timestamp -> price from the earliest fetched chart holding it (then smallest id, then position)."""
    best = {}
    for r in _payloads(scale):
        doc = _json(r["body"]) if r["resource"] == "market_chart" and r["resource_id"] == "stx" and r["status"] == 200 else None
        for pos, pair in enumerate((doc or {}).get("prices") or []):
            if not isinstance(pair, list) or len(pair) < 2 or pair[0] is None or pair[1] is None:
                continue
            ts = math.floor(pair[0] / 1000)
            rank = (r["fetched_at"], r["payload_id"], pos)
            if ts not in best or rank < best[ts][0]:
                best[ts] = (rank, float(pair[1]))
    return {ts: v for ts, (_, v) in best.items()}


@pytest.mark.parametrize("scale", SCALES)
def test_price_history_ingest_and_rerun(spark, scale, scratch):
    want = _first_seen_prices(scale)
    history = f"{scratch}/prices"
    first = market.price_history_ingest_job(spark, data_dir(scale), history=history).collect()
    assert rows_of(first) == rows_of(want.items())
    again = market.price_history_ingest_job(spark, data_dir(scale), history=history).collect()
    assert rows_of(again) == rows_of(want.items())


@pytest.mark.parametrize("scale", SCALES)
def test_price_over_time_intervals(spark, scale):
    prices = _first_seen_prices(scale)
    d = max(dt.datetime.fromtimestamp(t, dt.timezone.utc).date() for t in prices)
    midnight = (d - dt.date(1970, 1, 1)).days * 86400
    want = [(n, t, _half_even(v, 3)) for n in (7, 30, 90) for t, v in prices.items()
            if t >= midnight - (n - 1) * 86400]
    got = market.price_over_time_intervals_job(spark, data_dir(scale), run_date=d).collect()
    assert rows_of(got) == rows_of(want)


def _wilder(x, start, n=7):
    out = [None] * len(x)
    if len(x) >= start + n:
        s = sum(x[start:start + n]) / n
        out[start + n - 1] = s
        for t in range(start + n, len(x)):
            s = (6 * s + x[t]) / 7
            out[t] = s
    return out


def _ratio(u, d):
    return None if u is None or d is None or u + d == 0 else 100 * u / (u + d)


def _indicators(points):
    """The indicator table of one chart, row by row, as the published definition states it."""
    ts = sorted(points)
    p = [_half_even(points[t][0], 3) for t in ts]
    n = len(p)
    r = [None] + [math.log(p[t] / p[t - 1]) for t in range(1, n)]
    sd = [0.0] * n
    for t in range(7, n):
        window = r[t - 6:t + 1]
        mean = sum(window) / 7
        sd[t] = math.sqrt(sum((v - mean) ** 2 for v in window) / 7)
    gain = [0.0] + [max(p[t] - p[t - 1], 0) for t in range(1, n)]
    loss = [0.0] + [max(p[t - 1] - p[t], 0) for t in range(1, n)]
    rsi = [_ratio(u, d) for u, d in zip(_wilder(gain, 1), _wilder(loss, 1))]
    up = [sd[t - 1] if t > 0 and p[t] > p[t - 1] else 0.0 for t in range(n)]
    down = [sd[t - 1] if t > 0 and p[t] < p[t - 1] else 0.0 for t in range(n)]
    rvi = [_ratio(u, d) for u, d in zip(_wilder(up, 7), _wilder(down, 7))]
    ema = [p[0]] if n else []
    for t in range(1, n):
        ema.append(0.75 * ema[-1] + 0.25 * p[t])
    nvt = [points[t][1] / points[t][2] if points[t][2] else None for t in ts]
    rows = []
    for t in range(n):
        rsi3, rvi3 = _half_even(rsi[t], 3), _half_even(rvi[t], 3)
        prev_rsi = _half_even(rsi[t - 1], 3) if t else None
        prev_rvi = _half_even(rvi[t - 1], 3) if t else None
        window = nvt[t - 27:t + 1] if t >= 27 else None
        classic = sum(window) / 28 if window and None not in window else None
        rows.append((ts[t], p[t], _half_even((p[t] / p[t - 1] - 1) * 100, 3) if t else None, sd[t], rsi3, rvi3,
                     _half_even((rsi3 or 0) - (prev_rsi or 0), 3), _half_even((rvi3 or 0) - (prev_rvi or 0), 3),
                     _half_even(ema[t], 3), _half_even(nvt[t], 3), _half_even(classic, 3),
                     _half_even(points[ts[t]][1], 3), _half_even(points[ts[t]][2], 3)))
    return rows


def _close(a, b):
    if a is None or b is None:
        return a is b
    return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)


@pytest.mark.parametrize("scale", SCALES)
def test_market_indicators_from_newest_chart(spark, scale):
    doc = _json(_latest(_payloads(scale), "market_chart", "stx")["body"])
    series = {}
    for field, slot in (("prices", 0), ("market_caps", 1), ("total_volumes", 2)):
        for pair in doc.get(field) or []:
            if isinstance(pair, list) and len(pair) >= 2 and pair[0] is not None and pair[1] is not None:
                series.setdefault(math.floor(pair[0] / 1000), [None, None, None])[slot] = float(pair[1])
    points = {t: v for t, v in series.items() if None not in v}
    want = _indicators(points)
    got = sorted(market.market_indicators_job(spark, data_dir(scale), publish=False).collect(), key=lambda r: r["ts"])
    assert [r["ts"] for r in got] == [w[0] for w in want]
    for g, w in zip(got, want):
        diff = [(name, a, b) for name, a, b in zip(g.asDict(), tuple(g), w) if not _close(a, b)]
        assert not diff, (g["ts"], diff)


@pytest.mark.parametrize("scale", SCALES)
def test_indicator_series_export_drops_zero_and_null(spark, scale):
    table = market.market_indicators_job(spark, data_dir(scale), publish=False).collect()
    want = [(name, r["ts"], r[name]) for r in table for name in ("rsi", "rvi", "ema") if r[name]]
    got = market.indicator_series_export_job(spark, data_dir(scale), publish=False).collect()
    assert rows_of(got) == rows_of(want)


@pytest.mark.parametrize("scale", SCALES)
def test_nft_supply_point(spark, scale):
    events = {r["event_id"]: r for r in _table(scale, "nft_events") if r["canonical"]}.values()
    kinds = [r["asset_event_type"] for r in events]
    history = nft.nft_supply_history_job(spark, data_dir(scale)).collect()
    assert len(history) == 1 and history[0]["supply"] == kinds.count("mint") - kinds.count("burn")
