"""Market and landed-response jobs: chart rows, price history, indicators, social metrics,
mempool readings, quotes and resource resolution."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerscope import schemas
from ledgerscope.functions import epoch_day, millis_to_seconds, round_half_even
from ledgerscope.operators import market
from ledgerscope.operators.temporal import as_date, every_nth_position
from ledgerscope.plans.common import ledger, publish_root, state_root
from ledgerscope.sinks import (history_insert_if_absent, write_csv_export, write_keyed_json,
                               write_table)
from ledgerscope.sources import payloads as pl

DEFAULT_ASSET = "stx"


def market_chart_rows_job(spark: SparkSession, base: str) -> DataFrame:
    """One long series of price, market cap and volume per asset and second, each value taken
    from the newest response that holds it."""
    return pl.market_chart_rows(ledger(spark, base).payloads)


def price_history_ingest_job(spark: SparkSession, base: str, history: str | None = None,
                             asset: str = DEFAULT_ASSET) -> DataFrame:
    """Append price points not stored yet to the price history (each timestamp once, valued
    from the earliest response holding it); returns the history after the run."""
    path = history or f"{state_root(spark, base)}/stx_historical_prices"
    fresh = pl.first_seen_prices(pl.price_points(ledger(spark, base).payloads, asset))
    return history_insert_if_absent(spark, path, fresh, ["unix_timestamp"], schemas.PRICE_HISTORY)


def price_over_time_intervals_job(spark: SparkSession, base: str, run_date: dt.date | None = None,
                                  asset: str = DEFAULT_ASSET) -> DataFrame:
    """Prices of the last 7, 30 and 90 days before the run date (default: the newest price's
    day), to 3 places, from the full price history of the landed charts."""
    prices = pl.first_seen_prices(pl.price_points(ledger(spark, base).payloads, asset))
    d = as_date(run_date) if run_date is not None else prices.agg(F.max(epoch_day("unix_timestamp"))).first()[0]
    if d is None:
        return spark.createDataFrame([], "days int, unix_timestamp bigint, price double")
    return market.price_lookback(prices, d)


def market_indicators_job(spark: SparkSession, base: str, asset: str = DEFAULT_ASSET,
                          publish: bool = True) -> DataFrame:
    """Daily market table with percent change, volatility, RSI, RVI, EMA and NVT from the
    asset's newest chart.  Publishes the full table as a gzipped CSV and the volume and
    market-cap series (3 places) as keyed documents."""
    table = market.indicator_table(pl.latest_market_table(ledger(spark, base).payloads, asset)).drop("asset")
    if publish:
        root = publish_root(spark, base)
        write_table(table, f"{root}/market_indicators_table")
        table = spark.read.parquet(f"{root}/market_indicators_table")
        write_csv_export(table.orderBy("ts"), f"{root}/market_indicators_csv")
        write_keyed_json(table, "ts", "volume", f"{root}/vols")
        write_keyed_json(table, "ts", "market_cap", f"{root}/caps")
    return table


def indicator_series_export_job(spark: SparkSession, base: str, asset: str = DEFAULT_ASSET,
                                publish: bool = True) -> DataFrame:
    """Published RSI, RVI and EMA series without zero or missing values; one keyed document
    per indicator."""
    table = market.indicator_table(pl.latest_market_table(ledger(spark, base).payloads, asset))
    series = market.indicator_series(table)
    if publish:
        root = publish_root(spark, base)
        write_table(series, f"{root}/indicator_series")
        series = spark.read.parquet(f"{root}/indicator_series")
        for name in ("rsi", "rvi", "ema"):
            write_keyed_json(series.where(F.col("indicator") == name), "ts", "value", f"{root}/{name}")
    return series


def social_metrics_spot_job(spark: SparkSession, base: str) -> DataFrame:
    """Current social score and ranks from the newest landed social response."""
    return pl.social_spot(ledger(spark, base).payloads)


def social_metrics_history_job(spark: SparkSession, base: str) -> DataFrame:
    """Social score and rank over time from the newest landed social response."""
    return pl.social_history(ledger(spark, base).payloads)


def spot_quotes_job(spark: SparkSession, base: str) -> DataFrame:
    """All-time high, distance from it, supply, tip heights and fee rate from the newest
    usable responses."""
    return pl.spot_quotes(ledger(spark, base).payloads)


def latest_mempool_value_job(spark: SparkSession, base: str) -> DataFrame:
    """The newest mempool size reading across all landed mempool reports."""
    readings = pl.column_pairs(pl.usable(ledger(spark, base).payloads, "mempool"))
    best = readings.agg(F.max_by(F.struct("ts", "value"), F.struct("ts", "fetched_at", "payload_id")).alias("r"))
    return best.where(F.col("r").isNotNull()).select(
        millis_to_seconds("r.ts").alias("ts"), round_half_even("r.value", 8).alias("value"))


def mempool_over_time_job(spark: SparkSession, base: str, every: int = 3, publish: bool = True) -> DataFrame:
    """The newest mempool report thinned to every third point plus the last, times in
    seconds; published as one keyed document {ts: value}."""
    report = pl.latest(pl.usable(ledger(spark, base).payloads, "mempool"))
    pairs = pl.column_pairs(report).select(F.col("position").cast("int").alias("position"),
                                           millis_to_seconds("ts").alias("ts"), "value")
    out = every_nth_position(pairs, "position", every)
    if publish:
        write_keyed_json(out, "ts", "value", f"{publish_root(spark, base)}/mempool")
    return out


def payload_resolve_job(spark: SparkSession, base: str, requested: DataFrame | None = None,
                        strict: bool = False) -> DataFrame:
    """One response body per requested (resource, resource_id) pair (default: every pair
    ever fetched); non-200 responses give null, and strict mode fails on a 404."""
    payloads = ledger(spark, base).payloads
    if requested is None:
        requested = payloads.select("resource", "resource_id").distinct()
    return pl.resolve_resources(requested, payloads, strict)
