"""Indicator values on a hand-made price series, and look-back windows."""

from __future__ import annotations

import datetime as dt

import pytest

from ledgerscope.operators import market

PRICES = [1.00, 1.10, 1.05, 1.20, 1.20, 1.15, 1.30, 1.25, 1.40, 1.35, 1.50, 1.45, 1.30, 1.60, 1.55, 1.70]
# (standard_deviation to 6 places, rsi, rvi, ema) per position.
EXPECTED = [
    (0, None, None, 1.000), (0, None, None, 1.025), (0, None, None, 1.031), (0, None, None, 1.073),
    (0, None, None, 1.105), (0, None, None, 1.116), (0, None, None, 1.162),
    (0.075920, 72.727, None, 1.184), (0.078295, 79.310, None, 1.238), (0.076862, 72.504, None, 1.266),
    (0.072244, 78.855, None, 1.325), (0.075291, 72.356, None, 1.356), (0.086819, 56.156, None, 1.342),
    (0.104768, 71.201, 51.479, 1.406), (0.104096, 66.747, 40.772, 1.442), (0.101957, 72.720, 52.278, 1.507),
]


def _series(spark, prices, caps=None, vols=None):
    rows = [("stx", 86400 * i, p, (caps or [1e6] * len(prices))[i], (vols or [1e3] * len(prices))[i])
            for i, p in enumerate(prices)]
    return spark.createDataFrame(rows, "asset string, ts long, price double, market_cap double, volume double")


def test_indicator_table_expected(spark):
    out = sorted(market.indicator_table(_series(spark, PRICES)).collect(), key=lambda r: r["ts"])
    for row, (sd, rsi, rvi, ema) in zip(out, EXPECTED):
        assert round(row["standard_deviation"], 6) == pytest.approx(sd, abs=1e-6)
        assert row["rsi"] == rsi
        assert row["rvi"] == rvi
        assert row["ema"] == ema
    assert out[0]["pct_change"] is None and out[1]["pct_change"] == 10.0
    assert out[7]["rsi_change"] == 72.727 and out[8]["rsi_change"] == round(79.310 - 72.727, 3)
    assert out[13]["rvi_change"] == 51.479 and out[12]["rvi_change"] == 0.0


def test_short_and_flat_series_give_nulls(spark):
    flat = sorted(market.indicator_table(_series(spark, [2.0] * 16)).collect(), key=lambda r: r["ts"])
    assert all(r["rsi"] is None and r["rvi"] is None for r in flat)
    short = market.indicator_table(_series(spark, PRICES[:10])).collect()
    assert len(short) == 10 and all(r["rvi"] is None for r in short)


def test_nvt_and_zero_volume(spark):
    n = 30
    vols = [0.0] + [2.0] * (n - 1)
    out = sorted(market.indicator_table(_series(spark, [1.0] * n, [10.0] * n, vols)).collect(), key=lambda r: r["ts"])
    assert out[0]["nvt"] is None and out[1]["nvt"] == 5.0
    assert out[26]["nvt_classic"] is None and out[27]["nvt_classic"] == 5.0


def test_indicator_series_drops_zero_and_null(spark):
    table = market.indicator_table(_series(spark, PRICES))
    series = market.indicator_series(table).collect()
    assert {r["indicator"] for r in series} == {"rsi", "rvi", "ema"}
    assert all(r["value"] not in (None, 0) for r in series)
    assert sum(r["indicator"] == "rvi" for r in series) == 3


def test_price_lookback(spark):
    d = dt.date(2024, 1, 30)
    midnight = (d - dt.date(1970, 1, 1)).days * 86400
    rows = [(midnight - 6 * 86400, 1.0004), (midnight - 6 * 86400 - 1, 2.0), (midnight + 99999, 3.0)]
    prices = spark.createDataFrame(rows, "unix_timestamp long, price_usd double")
    got = sorted(tuple(r) for r in market.price_lookback(prices, d).collect())
    assert (7, midnight - 6 * 86400, 1.0) in got and (7, midnight - 6 * 86400 - 1, 2.0) not in got
    assert len([g for g in got if g[0] == 90]) == 3 and len([g for g in got if g[0] == 7]) == 2
