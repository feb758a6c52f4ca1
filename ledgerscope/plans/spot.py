"""The spot statistics job: one headline row from ledger, cycle, balance, market and node
data, plus a daily history of its slow-moving figures where the first value of a day wins."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType, StructField, StructType

from ledgerscope.functions import epoch_day, parse_percent, round_half_even
from ledgerscope.operators import activity, staking, wealth, whales
from ledgerscope.operators.temporal import latest_rate_at
from ledgerscope.plans.common import WHALE_MIN_AMOUNT, ledger, publish_root, state_root
from ledgerscope.sinks import history_insert_if_absent, write_table
from ledgerscope.sources import payloads as pl

SPOT_HISTORY = StructType([StructField("day", DateType()), StructField("median_balance", DoubleType()),
                           StructField("whale_percent", DoubleType()), StructField("stacking_apy", DoubleType())])


def one_row(df: DataFrame) -> DataFrame:
    """Exactly one row: the values of ``df``'s (at most one) row, or nulls when it is empty."""
    return df.agg(*[F.first(c).alias(c) for c in df.columns])


def spot_stats(lg, now: int, apy_text: str | None = None) -> DataFrame:
    """The 26 headline values as one row; every part is a global aggregate, so an empty
    input gives null fields and never removes the row."""
    txs = lg.txs
    totals = activity.tx_totals(txs, now)
    cycle = one_row(staking.current_cycle_summary(lg.blocks, lg.cycles, lg.usd_rates, now))
    per = wealth.one_balance_per_address(lg.balances)
    newest = per.agg(F.max("snapshot_date")).scalar()
    latest = per.where(F.col("snapshot_date") == newest)
    raw = lg.balances.where(F.col("snapshot_date") == newest)
    conc = one_row(wealth.concentration(latest, raw=raw).drop("snapshot_date"))
    nonzero = latest.agg(F.count_if(F.col("balance") > 0).alias("nonzero_bal_addx"))
    whale = one_row(whales.latest_whale_tx(txs, WHALE_MIN_AMOUNT).drop("tx_id"))
    quotes = pl.spot_quotes(lg.payloads)
    fee = activity.recent_fee_median(txs)
    readings = pl.column_pairs(pl.usable(lg.payloads, "mempool"))
    mempool = readings.agg(F.max_by("value", F.struct("ts", "fetched_at", "payload_id")).alias("v")).select(
        round_half_even("v", 8).alias("now_in_mempool"))
    rate = latest_rate_at(lg.usd_rates, "STX", now)
    apy = parse_percent(F.lit(apy_text).cast("string"))
    row = (totals.crossJoin(cycle).crossJoin(conc).crossJoin(nonzero).crossJoin(whale)
           .crossJoin(quotes).crossJoin(fee).crossJoin(mempool))
    mstx_fee = F.col("fee_rate") / 1e6
    return row.select(
        F.lit(now).cast("long").alias("refresh_ts"),
        F.col("chain_tip_height").alias("current_stx_block_height"),
        "total_txs_alltime", "total_txs_past24", "current_cycle_no", "cycle_blocks_left",
        "current_cycle_phase", "current_cycle_open_price", "total_stackers", "slot_minimum",
        "total_stacked", "total_stacked_usd", apy.alias("stacking_apy"),
        F.col("gini").alias("gini_coefficient"), "median_balance", "whale_percent", "nonzero_bal_addx",
        "latest_whale_amount", "latest_whale_timestamp", "ath", "perc_from_ath", "circulating_supply",
        mstx_fee.alias("mstx_fee"), (mstx_fee * rate).alias("usd_fee"), "latest_transfer_fee", "now_in_mempool")


def spot_stats_job(spark: SparkSession, base: str, now: int | None = None, apy_text: str | None = None,
                   publish: bool = True) -> DataFrame:
    """One headline row (default ``now``: one second after the newest transaction).

    Publishes the row, and adds the day's median balance, whale percent and stacking APY to
    the spot history only when that day is not stored yet.  ``apy_text`` is the published
    APY text such as '9.7%' ('-.-%' means unknown), by default that of the newest good response.
    """
    lg = ledger(spark, base)
    if now is None:
        newest = lg.txs.agg(F.max("burn_block_time")).first()[0]
        now = (newest or 0) + 1
    if apy_text is None:
        quoted = lg.extra_payloads.where("resource = 'stacking_apy' AND status = 200 AND body IS NOT NULL")
        apy_text = quoted.agg(F.max_by("body", F.struct("fetched_at", "payload_id"))).first()[0]
    row = spot_stats(lg, now, apy_text)
    if publish:
        path = f"{publish_root(spark, base)}/spot_stats"
        write_table(row, path)
        row = spark.read.parquet(path)
        day = row.select(epoch_day("refresh_ts").alias("day"), "median_balance", "whale_percent", "stacking_apy")
        history_insert_if_absent(spark, f"{state_root(spark, base)}/spot_stats_history", day, ["day"], SPOT_HISTORY)
    return row



