"""Mining jobs: the newest 101 blocks, totals, USD risk and reward, and per-miner economics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerscope.operators import mining
from ledgerscope.plans.common import ledger, max_value, publish_root
from ledgerscope.sinks import write_series_document, write_table

# "Last 100" covers the tip and the 100 heights below it.
RECENT_SPAN = 100


def _recent(lg, span: int):
    tip = max_value(lg.block_info, "block_height")
    lo, hi = (tip - span, tip) if tip is not None else (0, -1)
    return tip, mining.mining_blocks(lg.block_commits, lg.block_info, lo, hi)


def mining_blocks_last100_job(spark: SparkSession, base: str, span: int = RECENT_SPAN,
                              publish: bool = True) -> DataFrame:
    """Per block over the newest 101 heights: BTC committed, winning commit, win probability,
    reward and winner.  Publishes the overview: the per-block table, per-block series as keyed
    documents, and the one-row totals."""
    lg = ledger(spark, base)
    tip, blocks = _recent(lg, span)
    if publish:
        root = f"{publish_root(spark, base)}/last100_overview"
        write_table(blocks, f"{root}/blocks")
        blocks = spark.read.parquet(f"{root}/blocks")
        write_series_document(blocks, "block_height", ["total_btc", "winner_btc", "win_probability",
                                                        "block_reward", "winner_stx_address"], f"{root}/series")
        write_table(mining.mining_summary(blocks, tip).crossJoin(mining.total_btc_committed(lg.block_commits)),
                    f"{root}/totals")
    return blocks


def mining_summary_job(spark: SparkSession, base: str, span: int = RECENT_SPAN) -> DataFrame:
    """Totals over the newest 101 heights: mean winning commit, mean fee reward, total and
    last block reward."""
    tip, blocks = _recent(ledger(spark, base), span)
    return mining.mining_summary(blocks, tip)


def total_btc_committed_job(spark: SparkSession, base: str) -> DataFrame:
    """All Bitcoin ever committed by miners, commits plus gas fees."""
    return mining.total_btc_committed(ledger(spark, base).block_commits)


def mining_risk_reward_job(spark: SparkSession, base: str, span: int = RECENT_SPAN) -> DataFrame:
    """Per recent block with a winner: USD spent on the winning commit against the USD value
    of the block reward, at the rates in force at block time."""
    lg = ledger(spark, base)
    _, blocks = _recent(lg, span)
    return mining.mining_risk_reward(blocks, lg.blocks, lg.usd_rates)


def most_successful_miners_job(spark: SparkSession, base: str, span: int = RECENT_SPAN) -> DataFrame:
    """Blocks won per miner over the newest 101 heights."""
    info = ledger(spark, base).block_info
    tip = max_value(info, "block_height")
    lo, hi = (tip - span, tip) if tip is not None else (0, -1)
    return mining.miner_wins(info, lo, hi)


def miner_economics_job(spark: SparkSession, base: str) -> DataFrame:
    """Per miner over all heights: commits, Bitcoin spent, blocks won and STX earned."""
    lg = ledger(spark, base)
    return mining.miner_economics(lg.block_commits, lg.block_info)


def miner_economics_daily_job(spark: SparkSession, base: str) -> DataFrame:
    """Per miner and UTC day: Bitcoin spent against STX earned, both in USD at the rates in
    force at each block's time, and the net result."""
    lg = ledger(spark, base)
    return mining.miner_economics_daily(lg.block_commits, lg.block_info, lg.blocks, lg.usd_rates)


_RECENT = """c AS (SELECT DISTINCT * FROM block_commits),
tip AS (SELECT max(block_height) AS tip FROM block_info),
s AS (SELECT block_height, sum(commit_value) AS tot,
             arg_min(commit_value, (stx_address, commit_value)) FILTER (WHERE is_winner) AS win
      FROM c GROUP BY 1),
blk AS (SELECT i.block_height, round_even(s.tot / 1e8 * 1000, 0) / 1000 AS total_btc, s.win / 1e8 AS winner_btc,
               round_even(s.win / s.tot * 1000, 0) / 1000 AS win_probability,
               i.block_reward, i.tx_reward, i.winner_stx_address
        FROM block_info i LEFT JOIN s USING (block_height), tip
        WHERE i.block_height BETWEEN tip.tip - 100 AND tip.tip)"""


def mining_document_load_job(spark: SparkSession, base: str) -> DataFrame:
    """Load landed per-block mining documents: one block row per height and one row per commit.

    The newest usable document of a height replaces older ones whole; unusable responses go to a
    quarantine table.  Every table is replaced by its full content, so a rerun adds nothing.
    """
    root = f"{publish_root(spark, base)}/mining"
    documents = mining.mining_documents(ledger(spark, base).extra_payloads)
    write_table(documents.where("block is null").drop("block").distinct(), f"{root}/quarantine")
    write_table(mining.newest_blocks(documents), f"{root}/documents")
    blocks = spark.read.parquet(f"{root}/documents")
    write_table(blocks.drop("blockCommits"), f"{root}/blocks")
    write_table(mining.block_commit_rows(blocks).drop("position"), f"{root}/commits")
    return spark.read.parquet(f"{root}/commits")


def mining_document_rows_job(spark: SparkSession, base: str) -> DataFrame:
    """Every commit of the landed mining documents with its place there and its block's header."""
    blocks = mining.newest_blocks(mining.mining_documents(ledger(spark, base).extra_payloads))
    return mining.block_commit_rows(blocks).join(blocks.drop("blockCommits"), "block_height")


MINING_BLOCKS_LAST100_SQL = f"WITH {_RECENT} SELECT * FROM blk"

MINING_SUMMARY_SQL = f"""WITH {_RECENT}
SELECT round_even(avg(winner_btc) * 1000, 0) / 1000 AS avg_btc_committed,
       round_even(avg(tx_reward / 1e6) * 1000, 0) / 1000 AS avg_fee_per_block,
       CAST(sum(block_reward) AS BIGINT) AS total_stx_rewards,
       CAST(max(block_reward) FILTER (WHERE block_height = (SELECT tip FROM tip)) AS BIGINT) AS last_block_reward
FROM blk"""

TOTAL_BTC_COMMITTED_SQL = """
SELECT round_even(CAST(coalesce(sum(commit_value) + sum(commit_btc_gas_fee), 0) AS DOUBLE) / 1e8 * 1000, 0) / 1000
       AS total_btc_committed FROM (SELECT DISTINCT * FROM block_commits)
"""

_RATE = """(SELECT price_usd FROM usd_rates r WHERE r.symbol = '{s}' AND r.unix_timestamp <= b.burn_block_time
            ORDER BY r.unix_timestamp DESC LIMIT 1)"""

MINING_RISK_REWARD_SQL = f"""WITH {_RECENT}
SELECT blk.block_height, b.burn_block_time, blk.winner_btc * {_RATE.format(s='BTC')} AS spent_usd,
       blk.block_reward / 1e6 * {_RATE.format(s='STX')} AS rewarded_usd
FROM blk JOIN blocks b ON b.block_height = blk.block_height AND b.canonical
WHERE blk.winner_btc IS NOT NULL
"""

MOST_SUCCESSFUL_MINERS_SQL = """
SELECT winner_stx_address AS miner, count(*) AS wins FROM block_info
WHERE winner_stx_address IS NOT NULL
  AND block_height BETWEEN (SELECT max(block_height) FROM block_info) - 100 AND (SELECT max(block_height) FROM block_info)
GROUP BY 1
"""

MINER_ECONOMICS_SQL = """
WITH c AS (SELECT DISTINCT * FROM block_commits),
m AS (SELECT stx_address AS miner, count(*) AS commits, count(DISTINCT block_height) AS heights,
             CAST(sum(commit_value) + sum(commit_btc_gas_fee) AS DOUBLE) / 1e8 AS btc_spent FROM c GROUP BY 1),
w AS (SELECT winner_stx_address AS miner, count(*) AS wins,
             CAST(sum(block_reward + tx_reward) AS DOUBLE) / 1e6 AS stx_earned
      FROM block_info WHERE winner_stx_address IS NOT NULL GROUP BY 1)
SELECT m.miner, m.commits, m.heights, m.btc_spent, CAST(coalesce(w.wins, 0) AS BIGINT) AS wins,
       coalesce(w.stx_earned, 0.0) AS stx_earned, coalesce(w.wins, 0) / m.heights AS win_rate
FROM m LEFT JOIN w USING (miner)
"""

MINER_ECONOMICS_DAILY_SQL = f"""
WITH c AS (SELECT DISTINCT * FROM block_commits),
spent AS (SELECT block_height, stx_address AS miner, count(*) AS commits,
                 sum(commit_value) + sum(commit_btc_gas_fee) AS sats FROM c GROUP BY 1, 2),
won AS (SELECT block_height, winner_stx_address AS miner, block_reward + tx_reward AS ustx
        FROM block_info WHERE winner_stx_address IS NOT NULL),
legs AS (SELECT block_height, miner, commits, sats, NULL AS ustx FROM spent
         UNION ALL SELECT block_height, miner, 0, NULL, ustx FROM won),
v AS (SELECT l.*, b.burn_block_time, {_RATE.format(s='BTC')} AS btc_rate, {_RATE.format(s='STX')} AS stx_rate
      FROM legs l JOIN blocks b ON b.block_height = l.block_height AND b.canonical)
SELECT miner, CAST(to_timestamp(burn_block_time) AS DATE) AS day, CAST(sum(commits) AS BIGINT) AS commits,
       coalesce(CAST(sum(sats) AS DOUBLE) / 1e8, 0.0) AS btc_spent, coalesce(CAST(sum(CAST(sats / 1e8 * btc_rate AS DECIMAL(38,9))) AS DOUBLE), 0.0) AS usd_spent,
       count(ustx) AS blocks_won, coalesce(CAST(sum(ustx) AS DOUBLE) / 1e6, 0.0) AS stx_earned,
       coalesce(CAST(sum(CAST(ustx / 1e6 * stx_rate AS DECIMAL(38,9))) AS DOUBLE), 0.0) AS usd_earned,
       coalesce(CAST(sum(CAST(ustx / 1e6 * stx_rate AS DECIMAL(38,9))) AS DOUBLE), 0.0)
       - coalesce(CAST(sum(CAST(sats / 1e8 * btc_rate AS DECIMAL(38,9))) AS DOUBLE), 0.0) AS net_usd
FROM v GROUP BY 1, 2
"""
