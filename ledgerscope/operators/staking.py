"""Stacking: cycle positions, the current cycle, rewards and pools."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerscope.functions import epoch_day, exact_sum, round_half_even, scale_units
from ledgerscope.operators.temporal import asof_rate, bounded_broadcast, latest_rate_at, with_canonical_time, with_cycle


def block_cycle_positions(blocks: DataFrame, cycles: DataFrame) -> DataFrame:
    """Per canonical block: its cycle, blocks left in it and the cycle phase."""
    canon = blocks.where("canonical").select("block_height", "burn_block_height")
    return with_cycle(canon, cycles).select("block_height", "burn_block_height", "cycle_no",
                                            "blocks_left", "phase")


def chain_tip_block(blocks: DataFrame) -> DataFrame:
    """One row (or none): the highest canonical block's heights and time."""
    tip = blocks.where("canonical").agg(F.max_by(F.struct("block_height", "burn_block_height", "burn_block_time"),
                                                 "block_height").alias("t"))
    return tip.where(F.col("t").isNotNull()).select("t.*")


def current_cycle(blocks: DataFrame, cycles: DataFrame) -> DataFrame:
    """The cycle holding the tip's Bitcoin height, with the tip; no row when none holds it."""
    located = with_cycle(chain_tip_block(blocks), cycles)
    return located.where(F.col("cycle_no").isNotNull()).join(
        cycles.withColumnRenamed("start_height", "cycle_start_height")
        .withColumnRenamed("end_height", "cycle_end_height"),
        ["cycle_no", "cycle_start_height", "cycle_end_height"])


def current_cycle_summary(blocks: DataFrame, cycles: DataFrame, rates: DataFrame, now: int) -> DataFrame:
    """Headline figures of the current cycle; stacked STX is rounded before it is valued."""
    cur = current_cycle(blocks, cycles)
    stacked = round_half_even(scale_units("total_stacked"), 3)
    rate = latest_rate_at(rates, "STX", now)
    return cur.select(
        F.col("cycle_no").alias("current_cycle_no"), F.col("blocks_left").alias("cycle_blocks_left"),
        F.col("phase").alias("current_cycle_phase"),
        round_half_even("open_price", 2).alias("current_cycle_open_price"),
        "total_stackers", F.col("minimum_threshold").alias("slot_minimum"),
        stacked.alias("total_stacked"), round_half_even(stacked * rate, 3).alias("total_stacked_usd"))


def merge_cycle_rewards(rewards: DataFrame, cycle_no: int) -> DataFrame:
    """(burn_block_height, total_amount) of cycles ``cycle_no`` and ``cycle_no - 1``; a height
    in both takes the earlier cycle's amount."""
    both = rewards.where(F.col("cycle_no").isin(cycle_no, cycle_no - 1))
    return both.groupBy("burn_block_height").agg(F.min_by("total_amount", "cycle_no").alias("total_amount"))


def recent_rewards(merged: DataFrame, blocks: DataFrame, rates: DataFrame, k: int = 20) -> DataFrame:
    """The k greatest Bitcoin heights (chosen before the block join), valued in BTC and USD."""
    top = merged.orderBy(F.desc("burn_block_height")).limit(k)
    canon = blocks.where("canonical").select("burn_block_height", "burn_block_time")
    timed = top.join(canon, "burn_block_height")
    valued = asof_rate(timed, rates, "burn_block_time", "BTC", "btc_rate")
    btc = scale_units("total_amount", 8)
    return valued.select("burn_block_height", "burn_block_time", btc.alias("btc"),
                         round_half_even(btc * F.col("btc_rate"), 3).alias("usd"))


# Bitcoin blocks of a year at one every ten minutes.
BLOCKS_PER_YEAR = 52_560


def cycle_yield(cycles: DataFrame, blocks: DataFrame, rewards: DataFrame, rates: DataFrame, quotes: DataFrame) -> DataFrame:
    """Per cycle that has begun: Bitcoin paid to stackers, the value stacked, the yearly yield that
    follows from both, and the mean yield quoted while the cycle ran.

    ``rewards`` is (cycle_no, burn_block_height, total_amount); a height of several cycles counts for
    the lowest.  ``quotes`` is (fetched_at, percent).
    """
    times = blocks.where("canonical").groupBy("burn_block_height").agg(
        F.min("burn_block_time").alias("burn_block_time"), F.max("burn_block_time").alias("latest"))
    paid = rewards.groupBy("burn_block_height").agg(
        F.min(F.struct("cycle_no", "total_amount")).alias("r")).select("burn_block_height", "r.*")
    valued = asof_rate(paid.join(times, "burn_block_height"), rates, "burn_block_time", "BTC", "btc_rate")
    sums = valued.groupBy("cycle_no").agg(
        (F.sum(F.col("total_amount").cast("decimal(38,0)")).cast("double") / 1e8).alias("reward_btc"),
        exact_sum(scale_units("total_amount", 8) * F.col("btc_rate"), 9).alias("reward_usd"))
    tip = blocks.where("canonical").agg(F.max("burn_block_height")).scalar()
    begun = cycles.where(F.col("start_height") <= tip)
    heights = begun.where("start_height < end_height").select(
        "cycle_no", F.explode(F.sequence("start_height", F.col("end_height") - 1)).alias("burn_block_height"))
    spans = heights.join(times, "burn_block_height").groupBy("cycle_no").agg(
        F.timestamp_seconds(F.min("burn_block_time")).alias("since"), F.timestamp_seconds(F.max("latest")).alias("until"))
    # Quotes meet the cycles that ran on their day, then the exact times decide.
    days = spans.withColumn("day", F.explode(F.sequence(F.to_date("since"), F.to_date("until"))))
    quoted = (quotes.withColumn("day", F.to_date("fetched_at")).join(days, "day")
              .where(F.col("fetched_at").between(F.col("since"), F.col("until")))
              .groupBy("cycle_no").agg(F.avg("percent").alias("quoted_percent")))
    stacked = F.col("total_stacked") / 1e6 * F.col("open_price")
    passed = F.least(F.col("end_height"), tip + 1) - F.col("start_height")
    yearly = F.try_divide(F.try_divide(100 * F.col("reward_usd"), stacked) * BLOCKS_PER_YEAR, passed.cast("double"))
    return begun.join(sums, "cycle_no", "left").join(quoted, "cycle_no", "left").select(
        "cycle_no", "reward_btc", "reward_usd", stacked.alias("stacked_usd"), yearly.alias("yearly_percent"), "quoted_percent")


def pool_totals(deposits: DataFrame) -> DataFrame:
    """(address, total, cnt): exact deposit sum and count per pool."""
    return deposits.groupBy(F.col("pool_address").alias("address")).agg(
        F.sum(F.col("amount").cast("decimal(38,0)")).cast("decimal(38,0)").alias("total"),
        F.count("*").alias("cnt"))


def pool_deposits_daily(deposits: DataFrame, blocks: DataFrame) -> DataFrame:
    """Per pool and UTC day of the canonical block at the deposit's height: deposits, STX
    deposited, distinct stackers and the pool's running STX total.

    A pool taking a large share of deposits is folded per task before the (pool, day)
    shuffle; the running total is a window over one row per pool and day.
    """
    timed = with_canonical_time(deposits.select("pool_address", "stacker_address", "amount", "block_height"), blocks)
    daily = timed.groupBy(F.col("pool_address").alias("address"), epoch_day("burn_block_time").alias("day")).agg(
        F.count("*").alias("deposits"),
        F.sum(F.col("amount").cast("decimal(38,0)")).alias("micro"),
        F.count_distinct("stacker_address").alias("stackers"))
    running = Window.partitionBy("address").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return daily.select("address", "day", "deposits", (F.col("micro").cast("double") / 1e6).alias("stx"), "stackers",
                        (F.sum("micro").over(running).cast("double") / 1e6).alias("cumulative_stx"))


def top_pools(deposits: DataFrame, names: DataFrame | None = None, k: int = 10) -> DataFrame:
    """The k pools with the largest deposits, display-named, with the number of pools."""
    totals = pool_totals(deposits)
    count = totals.agg(F.count("*").alias("pool_count"))
    top = totals.orderBy(F.desc("total"), F.asc("address")).limit(k)
    ranked = top.select("*", F.row_number().over(Window.orderBy(F.desc("total"), F.asc("address"))).alias("rank"))
    if names is not None:
        # The name table is joined to the k ranked pools only, so its size never matters.
        lookup = names.select(F.col("pool_address").alias("address"), F.col("name")).dropDuplicates(["address"])
        ranked = ranked.join(lookup, "address", "left")
    else:
        ranked = ranked.withColumn("name", F.lit(None).cast("string"))
    return ranked.crossJoin(count).select(
        F.col("rank").cast("int").alias("rank"), F.coalesce("name", "address").alias("name"),
        round_half_even(F.col("total").cast("double") / 1e6, 3).alias("stx"), "address", "pool_count")


def pool_moves(deposits: DataFrame, blocks: DataFrame, cycles: DataFrame) -> DataFrame:
    """(cycle_no, from_pool, to_pool, stackers, stx): how stackers moved between pools from the last cycle in which
    they deposited to each cycle; from_pool is null for new stackers.

    A stacker's pool is that of its last deposit in the cycle, its stake all its deposits there.
    """
    heights = blocks.where("canonical").groupBy("block_height").agg(F.min("burn_block_height").alias("burn_block_height"))
    located = with_cycle(deposits.join(bounded_broadcast(heights), "block_height"), cycles).where("cycle_no is not null")
    stakes = located.groupBy("stacker_address", "cycle_no").agg(
        F.max_by("pool_address", F.struct("block_height", "deposit_id")).alias("to_pool"), F.sum(F.col("amount").cast("decimal(38,0)")).alias("stake"))
    before = F.lag("to_pool").over(Window.partitionBy("stacker_address").orderBy("cycle_no"))
    return stakes.withColumn("from_pool", before).groupBy("cycle_no", "from_pool", "to_pool").agg(
        F.count("*").alias("stackers"), (F.sum("stake").cast("double") / 1e6).alias("stx"))
