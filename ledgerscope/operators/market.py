"""Market indicators over daily price, market-cap and volume series.

Lag and rolling-window inputs are Spark window functions partitioned by asset.  The three
recurrences (Wilder-smoothed RSI and RVI, and the EMA) refer to their own previous output,
which no window frame can express, so they run in one Arrow-batched pandas pass per asset
over its already-prepared daily series.
"""

from __future__ import annotations

import datetime as dt
import sys

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerscope.functions import SECONDS_PER_DAY, nvt, ratio, round_half_even
from ledgerscope.session import ship_by_value

# Indicator periods: 7 rows for RSI, RVI and volatility, 28 rows for the classic NVT.
PERIOD = 7
NVT_PERIOD = 28
# EMA smoothing factor 2 / (span + 1) for a 7-row span.
EMA_ALPHA = 0.25

RECURRENCE_SCHEMA = ("asset string, ts bigint, rsi double, rvi double, rsi_change double, "
                     "rvi_change double, ema double")


def wilder(x: np.ndarray, start: int, n: int = PERIOD) -> np.ndarray:
    """Wilder smoothing of x from position ``start``: the first value (at start + n - 1) is
    the mean of n inputs, then S[t] = ((n - 1) S[t-1] + x[t]) / n.  Earlier values are NaN."""
    out = np.full(len(x), np.nan)
    first = start + n - 1
    if first < len(x):
        s = float(np.mean(x[start:first + 1]))
        out[first] = s
        for t in range(first + 1, len(x)):
            s = ((n - 1) * s + x[t]) / n
            out[t] = s
    return out


def _index(up: np.ndarray, down: np.ndarray) -> np.ndarray:
    total = up + down
    with np.errstate(divide="ignore", invalid="ignore"):
        return np.where(total != 0, 100.0 * up / total, np.nan)


def _round3(x: np.ndarray) -> np.ndarray:
    return np.rint(x * 1000.0) / 1000.0


def recurrences(pdf: pd.DataFrame) -> pd.DataFrame:
    """RSI, RVI, EMA and the indicator changes for one asset's series (sorted by ts here)."""
    pdf = pdf.sort_values("ts", kind="stable")
    gain = pdf["gain"].to_numpy(dtype=float)
    loss = pdf["loss"].to_numpy(dtype=float)
    up = pdf["vol_up"].to_numpy(dtype=float)
    down = pdf["vol_down"].to_numpy(dtype=float)
    price = pdf["p"].to_numpy(dtype=float)
    rsi = _round3(_index(wilder(gain, 1), wilder(loss, 1)))
    rvi = _round3(_index(wilder(up, PERIOD), wilder(down, PERIOD)))
    ema = np.empty(len(price))
    for t, p in enumerate(price):
        ema[t] = p if t == 0 else (1 - EMA_ALPHA) * ema[t - 1] + EMA_ALPHA * p

    def change(x: np.ndarray) -> np.ndarray:
        filled = np.nan_to_num(x, nan=0.0)
        prev = np.concatenate([[0.0], filled[:-1]])
        return _round3(filled - prev)

    return pd.DataFrame({"asset": pdf["asset"].to_numpy(), "ts": pdf["ts"].to_numpy(),
                         "rsi": rsi, "rvi": rvi, "rsi_change": change(rsi), "rvi_change": change(rvi),
                         "ema": _round3(ema)})


def indicator_table(series: DataFrame) -> DataFrame:
    """Indicators for (asset, ts, price, market_cap, volume) daily rows, per asset.

    Prices are rounded to 3 places before any indicator.  Columns: asset, ts, price,
    pct_change, standard_deviation, rsi, rvi, rsi_change, rvi_change, ema, nvt, nvt_classic,
    market_cap, volume; all but standard_deviation rounded to 3 places.
    """
    w = Window.partitionBy("asset").orderBy("ts")
    p = round_half_even("price", 3)
    base = series.select("asset", "ts", p.alias("p"), "market_cap", "volume")
    t = F.row_number().over(w) - 1
    prev = F.lag("p").over(w)
    d = F.col("p") - prev
    inputs = base.select(
        "*", t.alias("t"), prev.alias("prev"),
        F.when(d > 0, d).otherwise(F.when(d.isNotNull(), F.lit(0.0))).alias("gain"),
        F.when(d < 0, -d).otherwise(F.when(d.isNotNull(), F.lit(0.0))).alias("loss"),
        F.ln(ratio("p", prev)).alias("log_return"),
        nvt("market_cap", "volume").alias("nvt_raw"))
    sd = F.stddev_pop("log_return").over(w.rowsBetween(-(PERIOD - 1), 0))
    nvt_mean = F.avg("nvt_raw").over(w.rowsBetween(-(NVT_PERIOD - 1), 0))
    rolled = inputs.select(
        "*", F.when(F.col("t") < PERIOD, F.lit(0.0)).otherwise(sd).alias("standard_deviation"),
        F.when(F.col("t") < NVT_PERIOD - 1, F.lit(None)).otherwise(nvt_mean).alias("nvt_classic_raw"))
    prev_sd = F.lag("standard_deviation").over(w)
    staged = rolled.select(
        "*",
        F.when(F.col("p") > F.col("prev"), prev_sd).otherwise(F.lit(0.0)).alias("vol_up"),
        F.when(F.col("p") < F.col("prev"), prev_sd).otherwise(F.lit(0.0)).alias("vol_down"))
    ship_by_value(sys.modules[__name__])
    rec = (staged.select("asset", "ts", "p", F.coalesce("gain", F.lit(0.0)).alias("gain"),
                         F.coalesce("loss", F.lit(0.0)).alias("loss"),
                         F.coalesce("vol_up", F.lit(0.0)).alias("vol_up"),
                         F.coalesce("vol_down", F.lit(0.0)).alias("vol_down"))
           .groupBy("asset").applyInPandas(recurrences, RECURRENCE_SCHEMA))
    pct = round_half_even((ratio("p", "prev") - 1) * 100, 3)
    return staged.join(rec, ["asset", "ts"]).select(
        "asset", "ts", F.col("p").alias("price"), pct.alias("pct_change"), "standard_deviation",
        "rsi", "rvi", "rsi_change", "rvi_change", "ema",
        round_half_even("nvt_raw", 3).alias("nvt"), round_half_even("nvt_classic_raw", 3).alias("nvt_classic"),
        round_half_even("market_cap", 3).alias("market_cap"), round_half_even("volume", 3).alias("volume"))


def indicator_series(table: DataFrame) -> DataFrame:
    """(indicator, ts, value) for rsi, rvi and ema, leaving out null and zero values."""
    stacked = table.select("ts", F.explode(F.array(
        *[F.struct(F.lit(n).alias("indicator"), F.col(n).alias("value")) for n in ("rsi", "rvi", "ema")]
    )).alias("s")).select("s.indicator", "ts", "s.value")
    return stacked.where(F.col("value").isNotNull() & (F.col("value") != 0) & ~F.isnan("value"))


LOOKBACK_DAYS = (7, 30, 90)


def price_lookback(prices: DataFrame, run_date: dt.date, days=LOOKBACK_DAYS) -> DataFrame:
    """(days, unix_timestamp, price): prices from the UTC midnight of run_date - (n - 1) days
    on, for each n; no upper bound; 3 places."""
    midnight = (run_date - dt.date(1970, 1, 1)).days * SECONDS_PER_DAY
    n = F.explode(F.array(*[F.lit(int(x)) for x in days])).alias("days")
    rows = prices.select(n, "unix_timestamp", "price_usd")
    return rows.where(F.col("unix_timestamp") >= F.lit(midnight) - (F.col("days") - 1) * SECONDS_PER_DAY).select(
        F.col("days").cast("int").alias("days"), "unix_timestamp", round_half_even("price_usd", 3).alias("price"))
