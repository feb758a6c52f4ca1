"""Large transfers: whale movements, the newest whale transaction and USD valuations."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerscope.functions import epoch_day, event_type_label, exact_sum, round_half_even, scale_units, tx_link
from ledgerscope.operators.temporal import asof_rate, top_k_distinct, with_canonical_time
from ledgerscope.sources.tables import clean_stx_events, clean_txs

# Public block explorer of the chain; a transaction page is this prefix plus the 0x id.
DEFAULT_EXPLORER_URL = "https://explorer.stacks.co/txid/"

WHALE_COLUMNS = ["tx_id", "event_index", "block_height", "canonical", "amount", "sender", "recipient"]


def _whale_events(events: DataFrame, min_amount: int) -> DataFrame:
    big = events.where((F.col("amount") >= min_amount) & F.col("sender").isNotNull()
                       & F.col("recipient").isNotNull())
    return clean_stx_events(big)


def whale_transfers(events: DataFrame, min_amount: int) -> DataFrame:
    """Token movements of at least ``min_amount`` micro-STX with both parties known, once each."""
    return _whale_events(events, min_amount).select(*WHALE_COLUMNS)


def latest_whale_tx(txs: DataFrame, min_amount: int) -> DataFrame:
    """The newest transfer transaction of at least ``min_amount``: zero or one row."""
    cands = txs.where(F.col("token_transfer_amount") >= min_amount)
    top = cands.orderBy(F.desc("block_height"), F.desc("token_transfer_amount"), F.asc("tx_id"),
                        F.desc("canonical")).limit(1)
    return top.select("tx_id", F.col("burn_block_time").alias("latest_whale_timestamp"),
                      round_half_even(scale_units("token_transfer_amount"), 2).alias("latest_whale_amount"))


def latest_whale_movements(events: DataFrame, blocks: DataFrame, min_amount: int, k: int = 500,
                           explorer_url: str = DEFAULT_EXPLORER_URL) -> DataFrame:
    """The k newest whale movements, ranked, then joined to their canonical block.

    The top-k runs before the join (so fewer than k rows can remain) and is distributed:
    each task keeps only its own best rows, and copies are removed among those only.
    """
    order = [F.desc("block_height"), F.desc("amount"), F.asc("tx_id"), F.asc("event_index")]
    big = events.where((F.col("amount") >= min_amount) & F.col("sender").isNotNull()
                       & F.col("recipient").isNotNull())
    top = top_k_distinct(big, order, k, ["tx_id", "event_index"])
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    timed = with_canonical_time(ranked, blocks)
    tx_hex, url = tx_link("tx_id", explorer_url)
    return timed.select(
        F.col("rank").cast("int").alias("rank"), tx_hex.alias("tx_id"), "block_height",
        scale_units("amount").alias("amount"), "sender", "recipient", "burn_block_time",
        event_type_label("asset_event_type_id").alias("tx_type"), url.alias("explorer_url"))


def transfer_usd_values(txs: DataFrame, rates: DataFrame) -> DataFrame:
    """USD value of each canonical transfer transaction at the STX rate in force at its block time."""
    transfers = clean_txs(txs.where(F.col("canonical") & F.col("token_transfer_amount").isNotNull())
                          .select("tx_id", "burn_block_time", "token_transfer_amount", "canonical"))
    valued = asof_rate(transfers.select("tx_id", "burn_block_time", "token_transfer_amount"),
                       rates, "burn_block_time", "STX")
    amount = scale_units("token_transfer_amount")
    return valued.select("tx_id", "burn_block_time", amount.alias("amount_stx"), "rate",
                         (amount * F.col("rate")).alias("usd"))


def whale_flow_daily_usd(events: DataFrame, blocks: DataFrame, rates: DataFrame, min_amount: int) -> DataFrame:
    """(day, transfers, stx, usd) of canonical whale movements, valued at block time.

    The USD values are added as decimals held to nine places, so a day's total does not
    depend on the order in which tasks add them up."""
    whales = whale_transfers(events.where("canonical"), min_amount).select("block_height", "amount")
    timed = with_canonical_time(whales, blocks)
    valued = asof_rate(timed, rates, "burn_block_time", "STX")
    stx = scale_units("amount")
    return (valued.groupBy(epoch_day("burn_block_time").alias("day"))
            .agg(F.count("*").alias("transfers"),
                 (F.sum(F.col("amount").cast("decimal(38,0)")).cast("double") / 1e6).alias("stx"),
                 F.coalesce(exact_sum(stx * F.col("rate")), F.lit(0.0)).alias("usd")))
