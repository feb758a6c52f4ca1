"""The dashboard's series, published together as the keyed documents that the site reads."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerscope.functions import date_epoch
from ledgerscope.operators.market import LOOKBACK_DAYS
from ledgerscope.operators.temporal import as_date
from ledgerscope.plans import activity, market, mining, nft, staking, wealth
from ledgerscope.plans.common import last_day, ledger, publish_root
from ledgerscope.sinks import write_keyed_json, write_table


def _entries(dataset: str, rows: DataFrame, key: str) -> DataFrame:
    """(dataset, key, entry, address): every row as a map from its columns outside the key to their values.

    Of rows with equal keys the one with the greatest rank stays, where the rows have one.
    """
    name = F.col(key)
    text = (date_epoch(key) if rows.schema[key].dataType.typeName() == "date" else name).cast("string")
    fields = [c for c in rows.columns if c not in (key, "rank", "address")]
    entry = F.create_map(*[part for c in fields for part in (F.lit(c), F.col(c).cast("double"))])
    address = F.col("address") if "address" in rows.columns else F.lit(None).cast("string")
    found = rows.where(name.isNotNull()).select(
        F.lit(dataset).alias("dataset"), text.alias("key"), entry.alias("entry"), address.alias("address"), *(["rank"] if "rank" in rows.columns else []))
    if "rank" not in rows.columns:
        return found
    last = F.max_by(F.struct("entry", "address"), "rank").alias("last")
    return found.groupBy("dataset", "key").agg(last).select("dataset", "key", "last.*")


def dashboard_series_documents_job(spark: SparkSession, base: str, run_date: dt.date | None = None) -> DataFrame:
    """Publish the network, mining, stacking, price and pool series up to the run date (default: the newest block's day).

    Each dataset becomes one JSON document, ``{key: {field: value, ...}, ...}``, that replaces the last one, also when
    it is empty; dates are keyed by the epoch seconds of their midnight, pools by name with their address beside the
    values.  Returns one row per dataset, key and field.  Each series is computed and written once, one after
    the other, so that the driver never holds the plan of all of them; rows and documents are read from there.
    """
    d = as_date(run_date) if run_date is not None else last_day(ledger(spark, base).blocks.where("canonical")) or dt.date(1970, 1, 1)
    prices = market.price_over_time_intervals_job(spark, base, d)
    series = {
        "addx_growth": (activity.address_growth_job(spark, base, run_date=d), "day"),
        "addx_dailyactive": (activity.daily_active_addresses_job(spark, base, run_date=d), "day"),
        "latest_nonzero": (wealth.nonzero_balances_over_time_job(spark, base, run_date=d), "snapshot_date"),
        "microblocks": (activity.microblocks_per_day_job(spark, base), "day"),
        "tx_per_block": (activity.txs_per_block_last100_job(spark, base), "block_height"),
        "riskreward": (mining.mining_risk_reward_job(spark, base), "block_height"),
        "most_successful": (mining.most_successful_miners_job(spark, base), "miner"),
        "stx_stacked_over_time": (staking.stacked_over_time_job(spark, base), "ts"),
        "recent_rewards_small": (staking.stacking_rewards_recent_job(spark, base), "burn_block_height"),
        "stx_tradingvol_per_day": (nft.nft_trade_volume_per_day_job(spark, base), "day"),
        "lunar_hist": (market.social_metrics_history_job(spark, base), "time"),
        **{f"latest_{n}d": (prices.where(F.col("days") == n).drop("days"), "unix_timestamp") for n in LOOKBACK_DAYS},
        "top_pools": (staking.top_stacking_pools_job(spark, base), "name"),
    }
    root = f"{publish_root(spark, base)}/dashboard"
    for name, (rows, key) in series.items():
        entries = _entries(name, rows, key)
        write_table(entries, f"{root}/entries/{name}")
        entries = spark.read.schema(entries.schema).parquet(f"{root}/entries/{name}")
        fields = [F.col("entry")[c].alias(c) for c in rows.columns if c not in (key, "rank", "address")]
        shown = F.struct(*fields, *(["address"] if "address" in rows.columns else []))
        write_keyed_json(entries.select("key", shown.alias("entry")), "key", "entry", f"{root}/{name}")
    entries = spark.read.schema(entries.schema).parquet(*[f"{root}/entries/{name}" for name in series])
    return entries.select("dataset", "key", F.explode("entry").alias("field", "value"))
