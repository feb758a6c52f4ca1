"""Stacking jobs: cycle positions, the current cycle, stacked amounts, rewards and pools."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerscope import schemas
from ledgerscope.operators import staking
from ledgerscope.sources import payloads as pl
from ledgerscope.plans.common import ledger


def _current_cycle_no(lg) -> int | None:
    row = staking.current_cycle(lg.blocks, lg.cycles).select("cycle_no").first()
    return row[0] if row else None


def _tip_time(lg) -> int | None:
    row = staking.chain_tip_block(lg.blocks).select("burn_block_time").first()
    return row[0] if row else None


def block_cycle_positions_job(spark: SparkSession, base: str) -> DataFrame:
    """For each canonical block: its stacking cycle, blocks left and the cycle phase."""
    lg = ledger(spark, base)
    return staking.block_cycle_positions(lg.blocks, lg.cycles)


def stacker_pool_moves_job(spark: SparkSession, base: str) -> DataFrame:
    """Per cycle, how many stackers and how much STX each pool kept, gained or took from every other pool."""
    lg = ledger(spark, base)
    return staking.pool_moves(lg.pool_deposits, lg.blocks, lg.cycles)


def current_cycle_summary_job(spark: SparkSession, base: str, now: int | None = None) -> DataFrame:
    """Headline figures of the cycle holding the chain tip, valued at the STX rate in force at
    ``now`` (default: the tip block's time)."""
    lg = ledger(spark, base)
    now = now if now is not None else (_tip_time(lg) or 0)
    return staking.current_cycle_summary(lg.blocks, lg.cycles, lg.usd_rates, now)


def stacked_over_time_job(spark: SparkSession, base: str) -> DataFrame:
    """Cumulative STX stacked over time for the cycle after the current one."""
    lg = ledger(spark, base)
    c = _current_cycle_no(lg)
    if c is None:
        return spark.createDataFrame([], "ts bigint, stx double")
    return pl.stacked_over_time(pl.cycle_document(lg.payloads, c + 1))


def cycle_reward_rows_job(spark: SparkSession, base: str) -> DataFrame:
    """Stacking rewards per cycle and Bitcoin height, from the newest reward map of each cycle."""
    rows = pl.cycle_reward_rows(ledger(spark, base).payloads)
    return rows.select("cycle_no", "burn_block_height", (F.col("total_amount") / 1e8).alias("btc"))


def stacking_rewards_recent_job(spark: SparkSession, base: str, k: int = 20) -> DataFrame:
    """Bitcoin paid to stackers at the 20 newest Bitcoin heights of the current and previous
    cycles, in BTC and in USD at the rate in force at each block."""
    lg = ledger(spark, base)
    c = _current_cycle_no(lg)
    if c is None:
        return spark.createDataFrame([], "burn_block_height bigint, burn_block_time bigint, btc double, usd double")
    merged = staking.merge_cycle_rewards(pl.cycle_reward_rows(lg.payloads), c)
    return staking.recent_rewards(merged, lg.blocks, lg.usd_rates, k)


def pool_totals_job(spark: SparkSession, base: str) -> DataFrame:
    """Deposit total and count per stacking pool."""
    return staking.pool_totals(ledger(spark, base).pool_deposits)


def top_stacking_pools_job(spark: SparkSession, base: str, names: DataFrame | None = None, k: int = 10) -> DataFrame:
    """The ten pools with the largest deposits, display-named from ``names`` (pool_address,
    name) when given, plus the number of pools."""
    if names is None:
        names = spark.createDataFrame([], schemas.POOL_NAMES)
    return staking.top_pools(ledger(spark, base).pool_deposits, names, k)


def stacking_cycle_yield_job(spark: SparkSession, base: str) -> DataFrame:
    """Per stacking cycle: Bitcoin paid against the value stacked, as a yearly yield beside the quoted one."""
    lg = ledger(spark, base)
    return staking.cycle_yield(lg.cycles, lg.blocks, pl.cycle_reward_rows(lg.payloads), lg.usd_rates,
                               pl.quoted_yields(lg.extra_payloads))


_TIP = """tip AS (SELECT burn_block_height AS h, burn_block_time AS t FROM blocks WHERE canonical
              ORDER BY block_height DESC LIMIT 1)"""
_PHASE = """CASE WHEN {h} BETWEEN c.start_height AND c.start_height + 100 THEN 'Prepare'
                 WHEN {h} BETWEEN c.end_height - 90 AND c.end_height THEN 'Burn' ELSE 'PoX' END"""

BLOCK_CYCLE_POSITIONS_SQL = f"""
WITH b AS (SELECT block_height, burn_block_height FROM blocks WHERE canonical),
m AS (SELECT b.block_height, min(c.cycle_no) AS cycle_no FROM b JOIN cycles c
      ON b.burn_block_height >= c.start_height AND b.burn_block_height < c.end_height GROUP BY 1)
SELECT b.block_height, b.burn_block_height, c.cycle_no, c.end_height - b.burn_block_height AS blocks_left,
       CASE WHEN c.cycle_no IS NULL THEN NULL ELSE {_PHASE.format(h='b.burn_block_height')} END AS phase
FROM b LEFT JOIN m USING (block_height) LEFT JOIN cycles c ON c.cycle_no = m.cycle_no
"""

CURRENT_CYCLE_SUMMARY_SQL = f"""
WITH {_TIP},
c AS (SELECT c.* FROM cycles c, tip WHERE tip.h >= c.start_height AND tip.h < c.end_height ORDER BY cycle_no LIMIT 1),
r AS (SELECT price_usd FROM usd_rates, tip WHERE symbol = 'STX' AND unix_timestamp <= tip.t
      ORDER BY unix_timestamp DESC LIMIT 1)
SELECT c.cycle_no AS current_cycle_no, c.end_height - tip.h AS cycle_blocks_left,
       {_PHASE.format(h='tip.h')} AS current_cycle_phase,
       round_even(c.open_price * 100, 0) / 100 AS current_cycle_open_price, c.total_stackers,
       c.minimum_threshold AS slot_minimum, round_even(c.total_stacked / 1e6 * 1000, 0) / 1000 AS total_stacked,
       round_even(round_even(c.total_stacked / 1e6 * 1000, 0) / 1000 * (SELECT price_usd FROM r) * 1000, 0) / 1000
         AS total_stacked_usd
FROM c, tip
"""

def pool_deposits_daily_job(spark: SparkSession, base: str) -> DataFrame:
    """Per stacking pool and day: deposits, STX deposited, distinct stackers and the running total."""
    lg = ledger(spark, base)
    return staking.pool_deposits_daily(lg.pool_deposits, lg.blocks)


POOL_DEPOSITS_DAILY_SQL = """
WITH d AS (SELECT p.pool_address AS address, DATE '1970-01-01' + CAST(b.burn_block_time // 86400 AS INTEGER) AS day,
                  count(*) AS deposits, sum(p.amount) AS micro, count(DISTINCT p.stacker_address) AS stackers
           FROM pool_deposits p JOIN blocks b ON b.block_height = p.block_height AND b.canonical GROUP BY 1, 2)
SELECT address, day, deposits, CAST(micro AS DOUBLE) / 1e6 AS stx, stackers,
       CAST(sum(micro) OVER (PARTITION BY address ORDER BY day) AS DOUBLE) / 1e6 AS cumulative_stx
FROM d
"""

POOL_TOTALS_SQL = """
SELECT pool_address AS address, CAST(sum(amount) AS DECIMAL(38,0)) AS total, count(*) AS cnt
FROM pool_deposits GROUP BY 1
"""

TOP_STACKING_POOLS_SQL = """
WITH t AS (SELECT pool_address AS address, sum(amount) AS total FROM pool_deposits GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY total DESC, address) AS INTEGER) AS rank, address AS name,
       round_even(CAST(total AS DOUBLE) / 1e6 * 1000, 0) / 1000 AS stx, address,
       (SELECT count(*) FROM t) AS pool_count
FROM t ORDER BY total DESC, address LIMIT 10
"""

STACKER_POOL_MOVES_SQL = """
WITH h AS (SELECT block_height, min(burn_block_height) AS b FROM blocks WHERE canonical GROUP BY 1),
d AS (SELECT p.*, (SELECT min(cycle_no) FROM cycles c WHERE c.start_height <= h.b AND h.b < c.end_height) AS cycle_no
      FROM (SELECT DISTINCT * FROM pool_deposits) p JOIN h USING (block_height)),
s AS (SELECT stacker_address, cycle_no, arg_max(pool_address, (block_height, deposit_id)) AS to_pool, sum(amount) AS stake
      FROM d WHERE cycle_no IS NOT NULL GROUP BY 1, 2),
m AS (SELECT *, lag(to_pool) OVER (PARTITION BY stacker_address ORDER BY cycle_no) AS from_pool FROM s)
SELECT cycle_no, from_pool, to_pool, count(*) AS stackers, sum(stake) / 1e6 AS stx FROM m GROUP BY 1, 2, 3
"""
