"""Mining economics over Bitcoin commitments and block rewards."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerscope.functions import SATS_PER_BTC, epoch_day, exact_sum, round_half_even, scale_units
from ledgerscope.operators.temporal import asof_rate, with_canonical_time
from ledgerscope.sources.payloads import parses
from ledgerscope.sources.tables import clean_commits


def block_commit_stats(commits: DataFrame) -> DataFrame:
    """Per height: total committed satoshi and the winning commit.

    With two winners the one with the smaller miner address (then smaller value) counts.
    """
    win = F.min(F.when(F.col("is_winner"), F.struct("stx_address", "commit_value")))
    return (clean_commits(commits).groupBy("block_height")
            .agg(F.sum("commit_value").alias("total_sats"), win.alias("winner")))


def mining_blocks(commits: DataFrame, block_info: DataFrame, lo: int, hi: int) -> DataFrame:
    """Per block in [lo, hi] present in block_info: BTC committed (3 places), winning BTC,
    win probability (3 places), rewards and winner."""
    info = block_info.where(F.col("block_height").between(lo, hi))
    stats = block_commit_stats(commits.where(F.col("block_height").between(lo, hi)))
    w = F.col("winner.commit_value")
    return info.join(stats, "block_height", "left").select(
        "block_height",
        round_half_even(scale_units("total_sats", 8), 3).alias("total_btc"),
        scale_units(w, 8).alias("winner_btc"),
        round_half_even(F.try_divide(w.cast("double"), F.col("total_sats").cast("double")), 3).alias("win_probability"),
        "block_reward", "tx_reward", "winner_stx_address")


def mining_summary(blocks: DataFrame, tip: int | None) -> DataFrame:
    """One row over a mining_blocks frame: mean winning BTC (winners only), mean fee reward
    in STX, total block reward and the reward at the tip."""
    return blocks.agg(
        round_half_even(F.avg("winner_btc"), 3).alias("avg_btc_committed"),
        round_half_even(F.avg(scale_units("tx_reward")), 3).alias("avg_fee_per_block"),
        F.sum("block_reward").cast("long").alias("total_stx_rewards"),
        F.max(F.when(F.col("block_height") == F.lit(tip), F.col("block_reward"))).cast("long").alias("last_block_reward"))


def total_btc_committed(commits: DataFrame) -> DataFrame:
    """One row: all BTC ever committed, commits plus gas fees, 3 places (0 when empty)."""
    c = clean_commits(commits)
    total = F.coalesce(F.sum(F.col("commit_value").cast("decimal(38,0)"))
                       + F.sum(F.col("commit_btc_gas_fee").cast("decimal(38,0)")), F.lit(0))
    return c.agg(round_half_even(total.cast("double") / SATS_PER_BTC, 3).alias("total_btc_committed"))


def miner_wins(block_info: DataFrame, lo: int, hi: int) -> DataFrame:
    """(miner, wins) over heights [lo, hi], neither sorted nor cut."""
    return (block_info.where(F.col("block_height").between(lo, hi) & F.col("winner_stx_address").isNotNull())
            .groupBy(F.col("winner_stx_address").alias("miner")).agg(F.count("*").alias("wins")))


def mining_risk_reward(blocks: DataFrame, chain_blocks: DataFrame, rates: DataFrame) -> DataFrame:
    """Per block with a winner: USD spent on the winning commit and USD value of the reward,
    both at the rates in force at the canonical block's time."""
    won = blocks.where(F.col("winner_btc").isNotNull()).select("block_height", "winner_btc", "block_reward")
    timed = with_canonical_time(won, chain_blocks)
    btc = asof_rate(timed, rates, "burn_block_time", "BTC", "btc_rate")
    both = asof_rate(btc, rates, "burn_block_time", "STX", "stx_rate")
    return both.select("block_height", "burn_block_time",
                       (F.col("winner_btc") * F.col("btc_rate")).alias("spent_usd"),
                       (scale_units("block_reward") * F.col("stx_rate")).alias("rewarded_usd"))


def miner_economics(commits: DataFrame, block_info: DataFrame) -> DataFrame:
    """Per miner over all heights: commits, distinct heights, BTC spent, wins, STX earned, win rate."""
    c = clean_commits(commits)
    spent = (F.sum(F.col("commit_value").cast("decimal(38,0)"))
             + F.sum(F.col("commit_btc_gas_fee").cast("decimal(38,0)")))
    per_miner = c.groupBy(F.col("stx_address").alias("miner")).agg(
        F.count("*").alias("commits"), F.count_distinct("block_height").alias("heights"),
        (spent.cast("double") / SATS_PER_BTC).alias("btc_spent"))
    earned = (F.sum(F.col("block_reward").cast("decimal(38,0)") + F.col("tx_reward").cast("decimal(38,0)"))
              .cast("double") / 1e6)
    wins = (block_info.where(F.col("winner_stx_address").isNotNull())
            .groupBy(F.col("winner_stx_address").alias("miner"))
            .agg(F.count("*").alias("wins"), earned.alias("stx_earned")))
    out = per_miner.join(wins, "miner", "left")
    return out.select("miner", "commits", "heights", "btc_spent",
                      F.coalesce("wins", F.lit(0)).cast("long").alias("wins"),
                      F.coalesce("stx_earned", F.lit(0.0)).alias("stx_earned"),
                      (F.coalesce("wins", F.lit(0)) / F.col("heights")).alias("win_rate"))


def miner_economics_daily(commits: DataFrame, block_info: DataFrame, chain_blocks: DataFrame,
                          rates: DataFrame) -> DataFrame:
    """Per miner and UTC day of the canonical block: commits, BTC spent (commits plus gas fees),
    blocks won and STX earned (block plus fee reward), each also in USD at the BTC or STX rate
    in force at the block's time, and the net USD result.

    Commits are first summed per (height, miner) and rewards are one row per won height, so
    only those small rows meet the block times and the as-of rate join; heights without a
    canonical block drop out.
    """
    spent = (clean_commits(commits).groupBy("block_height", F.col("stx_address").alias("miner"))
             .agg(F.count("*").alias("commits"),
                  F.sum(F.col("commit_value").cast("decimal(38,0)")
                        + F.col("commit_btc_gas_fee").cast("decimal(38,0)")).alias("sats")))
    won = (block_info.where(F.col("winner_stx_address").isNotNull())
           .select("block_height", F.col("winner_stx_address").alias("miner"),
                   (F.col("block_reward").cast("decimal(38,0)") + F.col("tx_reward").cast("decimal(38,0)"))
                   .alias("ustx")))
    legs = spent.select("block_height", "miner", "commits", "sats", F.lit(None).cast("decimal(38,0)").alias("ustx")) \
        .unionByName(won.select("block_height", "miner", F.lit(0).cast("long").alias("commits"),
                                F.lit(None).cast("decimal(38,0)").alias("sats"), "ustx"))
    timed = with_canonical_time(legs, chain_blocks)
    valued = asof_rate(asof_rate(timed, rates, "burn_block_time", "BTC", "btc_rate"),
                       rates, "burn_block_time", "STX", "stx_rate")
    btc = F.col("sats").cast("double") / SATS_PER_BTC
    stx = F.col("ustx").cast("double") / 1e6
    daily = valued.groupBy("miner", epoch_day("burn_block_time").alias("day")).agg(
        F.sum("commits").cast("long").alias("commits"),
        F.coalesce(F.sum("sats").cast("double") / SATS_PER_BTC, F.lit(0.0)).alias("btc_spent"),
        F.coalesce(exact_sum(btc * F.col("btc_rate")), F.lit(0.0)).alias("usd_spent"),
        F.count("ustx").alias("blocks_won"),
        F.coalesce(F.sum("ustx").cast("double") / 1e6, F.lit(0.0)).alias("stx_earned"),
        F.coalesce(exact_sum(stx * F.col("stx_rate")), F.lit(0.0)).alias("usd_earned"))
    return daily.withColumn("net_usd", F.col("usd_earned") - F.col("usd_spent"))


MINING_DOCUMENT = ("struct<block_info:array<struct<block_height:bigint, block_reward:bigint, tx_reward:bigint,"
                   " winner_stx_address:string, blockCommits:array<struct<is_winner:boolean, commit_value:bigint,"
                   " stx_address:string, commit_btc_tx_id:string>>>>>")


def mining_documents(payloads: DataFrame) -> DataFrame:
    """Every landed per-block mining response with ``block``, the block it describes.

    ``block`` is null where the response is unusable: another status than 200, a body that does not
    parse, or no block with a height.
    """
    first = F.get(F.from_json("body", MINING_DOCUMENT)["block_info"], 0)
    good = (F.col("status") == 200) & parses() & first["block_height"].isNotNull()
    return payloads.where(F.col("resource") == "mining_block").withColumn("block", F.when(good, first))


def newest_blocks(documents: DataFrame) -> DataFrame:
    """The block of the newest usable response per height (ties: largest payload_id)."""
    usable = documents.where(F.col("block").isNotNull())
    newest = F.max_by("block", F.struct("fetched_at", "payload_id")).alias("block")
    return usable.groupBy(F.col("block.block_height").alias("height")).agg(newest).select("block.*")


def block_commit_rows(blocks: DataFrame) -> DataFrame:
    """One row per commit of each block, in the document's order, with the height's total.

    A commit without a transaction id is left out; an id listed again counts once, as its first entry.
    """
    listed = blocks.select("block_height", F.posexplode("blockCommits").alias("position", "c")).where(
        F.col("c.commit_btc_tx_id").isNotNull())
    once = listed.groupBy("block_height", F.col("c.commit_btc_tx_id").alias("commit_btc_tx_id")).agg(
        F.min_by("c", "position").alias("c"), F.min("position").alias("position"))
    total = F.sum(F.coalesce("c.commit_value", F.lit(0))).over(Window.partitionBy("block_height"))
    return once.select("block_height", "commit_btc_tx_id", "c.stx_address", "c.commit_value", "c.is_winner",
                       total.cast("long").alias("total_burn_fee"), "position")
