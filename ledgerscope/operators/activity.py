"""Network activity: transaction counts, active and known addresses, microblocks.

Daily series are computed for every day of [genesis, run date] from the whole history, with
one shuffle on (day, address) for distinct counts and one on address for first-seen days.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerscope.functions import ALL_TIME_END, epoch_day, round_half_even, timestamp_day
from ledgerscope.operators.temporal import day_bounds, day_spine, top_k_distinct, with_days
from ledgerscope.operators.wealth import value_ranks
from ledgerscope.sources.tables import clean_microblocks, clean_txs

GENESIS = dt.date(2024, 1, 1)


def event_parties(events: DataFrame, *keep: str | Column) -> DataFrame:
    """One row per non-null sender or recipient of each event (a self-transfer gives two)."""
    parties = F.explode(F.array_compact(F.array("sender", "recipient"))).alias("address")
    return events.select(*keep, parties)


def daily_tx_counts(txs: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """(day, tx_count) for days in [start, end] with transactions; repeated rows once."""
    lo, hi = day_bounds(start, end)
    dated = txs.where((F.col("burn_block_time") >= lo) & (F.col("burn_block_time") < hi))
    return (clean_txs(dated, epoch_day("burn_block_time").alias("day")).groupBy("day").agg(F.count("*").alias("tx_count")))


def zero_filled(spark, counts: DataFrame, value_col: str, start: dt.date, end: dt.date) -> DataFrame:
    """Left-join a per-day series onto every day of [start, end], missing days as 0."""
    return (day_spine(spark, start, end).join(counts, "day", "left")
            .select("day", F.coalesce(F.col(value_col), F.lit(0)).cast("long").alias(value_col)))


def dated_parties(events: DataFrame, blocks: DataFrame, start: dt.date, end: dt.date,
                  days: DataFrame | None = None) -> DataFrame:
    """(day, address) for every party of every event dated into [start, end] by height range."""
    rows = events.select("block_height", "sender", "recipient")
    return event_parties(with_days(rows, blocks, start, end, days), "day")


def daily_active_addresses(events: DataFrame, blocks: DataFrame, start: dt.date, end: dt.date,
                           days: DataFrame | None = None) -> DataFrame:
    """(day, active_addresses) for days with events: distinct non-null parties."""
    return (dated_parties(events, blocks, start, end, days).distinct()
            .groupBy("day").agg(F.count("*").alias("active_addresses")))


def known_addresses(events: DataFrame, blocks: DataFrame, start: dt.date, end: dt.date,
                    days: DataFrame | None = None) -> DataFrame:
    """(address, first_day): every party seen in [start, end] and its earliest day."""
    return (dated_parties(events, blocks, start, end, days)
            .groupBy("address").agg(F.min("day").alias("first_day")))


def address_growth(spark, known: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """(day, new_addresses, total_addresses) for every day in [start, end].

    Counts first-seen days, then runs a cumulative sum over the day spine; the window holds
    one row per day, so it stays small whatever the number of addresses.
    """
    new = known.groupBy(F.col("first_day").alias("day")).agg(F.count("*").alias("new_addresses"))
    series = zero_filled(spark, new, "new_addresses", start, end)
    running = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return series.withColumn("total_addresses", F.sum("new_addresses").over(running).cast("long"))


def tx_totals(txs: DataFrame, now: int) -> DataFrame:
    """One row: transactions of all time and of [now - 86400, now); repeated rows once."""
    t = F.col("burn_block_time")
    return clean_txs(txs, "burn_block_time").agg(
        F.count_if((t >= 0) & (t < ALL_TIME_END)).alias("total_txs_alltime"),
        F.count_if((t >= now - 86400) & (t < now)).alias("total_txs_past24"))


def chain_tip(txs: DataFrame) -> DataFrame:
    """One row: the highest block_height in the transaction table (canonical or not)."""
    return txs.agg(F.max("block_height").alias("current_height"))


def txs_per_block(txs: DataFrame, lo: int, hi: int) -> DataFrame:
    """(block_height, tx_count) for heights in [lo, hi] that hold transactions."""
    return (clean_txs(txs.where(F.col("block_height").between(lo, hi)), "block_height")
            .groupBy("block_height").agg(F.count("*").alias("tx_count")))


def microblocks_per_day(microblocks: DataFrame) -> DataFrame:
    """(day, microblock_count) per UTC receipt day; repeated microblocks once, no zero filling."""
    return (clean_microblocks(microblocks)
            .groupBy(timestamp_day("receive_timestamp").alias("day"))
            .agg(F.count("*").alias("microblock_count")))


def weekly_cohort_retention(dated: DataFrame) -> DataFrame:
    """(cohort_week, week, weeks_since, addresses, cohort_size, retention) from (day, address)
    rows: of the addresses first seen in a week (Monday start), how many are active in that
    week and in each later week.

    An address is active in at most one row per week of the covered span, so its sorted list
    of active weeks is bounded by the length of the span, not by its event count.  One
    shuffle on address (with partial aggregation, so a very busy address is folded inside
    each task) yields that list, whose first element is the cohort; the counts per
    (cohort, week) are then small.
    """
    weeks = (dated.select("address", F.trunc("day", "week").alias("week"))
             .groupBy("address").agg(F.array_sort(F.collect_set("week")).alias("weeks")))
    per = (weeks.select(F.get("weeks", 0).alias("cohort_week"), F.explode("weeks").alias("week"))
           .groupBy("cohort_week", "week").agg(F.count("*").alias("addresses")))
    size = F.max(F.when(F.col("week") == F.col("cohort_week"), F.col("addresses"))).over(
        Window.partitionBy("cohort_week"))
    return per.select(
        "cohort_week", "week", (F.datediff("week", "cohort_week") / 7).cast("int").alias("weeks_since"),
        "addresses", size.alias("cohort_size"), (F.col("addresses") / size).alias("retention"))


def tx_type_daily(txs: DataFrame) -> DataFrame:
    """Per UTC day and transaction type over canonical transactions (exact copies once):
    transactions, successful ones, distinct senders and fees in STX."""
    canon = clean_txs(txs.where("canonical"), "burn_block_time", "tx_type", "tx_status", "sender_address", "fee_rate")
    return canon.groupBy(epoch_day("burn_block_time").alias("day"), "tx_type").agg(
        F.count("*").alias("transactions"),
        F.count_if(F.col("tx_status") == "success").alias("successful"),
        F.count_distinct("sender_address").alias("senders"),
        F.coalesce(F.sum(F.col("fee_rate").cast("decimal(38,0)")).cast("double") / 1e6, F.lit(0.0)).alias("fees_stx"))


def fee_rate_daily(txs: DataFrame) -> DataFrame:
    """Per UTC day over canonical transactions with a known fee (exact copies once): count,
    median and 90th percentile fee, and total fees, all in STX.

    The percentiles are exact: distinct fees are ranked inside bands of similar size, so a busy day is
    ranked by many tasks, and only the values around each percentile's position are read off.
    """
    fees = (clean_txs(txs.where(F.col("canonical") & F.col("fee_rate").isNotNull()), "burn_block_time", "fee_rate")
            .select(epoch_day("burn_block_time").alias("day"), "fee_rate"))
    values = value_ranks(fees, ["day"], "fee_rate", like=txs.where("canonical"))
    fee, below, count, total = (F.col(c) for c in ("fee_rate", "k", "m", "n"))

    def percentile(share: float) -> Column:
        place = (total - 1) * F.lit(share)
        at = lambda p: F.max(F.when((below <= p) & (p < below + count), fee))
        part = F.max(place - F.floor(place))
        return ((1 - part) * at(F.floor(place)) + part * at(F.ceil(place))) / 1e6

    return values.groupBy("day").agg(
        F.max("n").cast("long").alias("transactions"), percentile(0.5).alias("median_fee_stx"),
        percentile(0.9).alias("p90_fee_stx"),
        (F.sum(fee.cast("decimal(38,0)") * count).cast("double") / 1e6).alias("total_fees_stx"))


def active_and_whales_per_day(events: DataFrame, blocks: DataFrame, start: dt.date, end: dt.date,
                              min_amount: int, days: DataFrame | None = None) -> DataFrame:
    """(day, active_addresses, whale_movements) from one read of the events.

    Each event gives one row per known party; the sender's row also carries the event's key
    when the event is a whale movement (whales always have a sender).  One aggregation then
    counts distinct addresses and distinct whale keys per day: nulls are not counted, and
    each task folds its rows per (day, value) before the shuffle.
    """
    rows = events.select("block_height", "sender", "recipient", "tx_id", "event_index", "amount")
    whale = ((F.col("amount") >= min_amount) & F.col("sender").isNotNull() & F.col("recipient").isNotNull())
    key = F.when(whale, F.struct("tx_id", "event_index"))
    no_key = F.lit(None).cast("struct<tx_id:binary,event_index:int>")
    legs = F.explode(F.array_compact(F.array(
        F.when(F.col("sender").isNotNull(), F.struct(F.col("sender").alias("address"), key.alias("wkey"))),
        F.when(F.col("recipient").isNotNull(), F.struct(F.col("recipient").alias("address"), no_key.alias("wkey"))))))
    dated = with_days(rows, blocks, start, end, days).select("day", legs.alias("leg"))
    return dated.groupBy("day").agg(F.count_distinct("leg.address").alias("active_addresses"),
                                    F.count_distinct("leg.wkey").alias("whale_movements"))


def approx_daily_active_addresses(dated: DataFrame, rsd: float = 0.01) -> DataFrame:
    """(day, active_addresses) estimated with HyperLogLog++ at relative standard deviation rsd.

    Each task keeps one fixed-size sketch per day, so nothing per address is shuffled.
    """
    return dated.groupBy("day").agg(F.approx_count_distinct("address", rsd).alias("active_addresses"))


def recent_fee_median(txs: DataFrame, k: int = 10) -> DataFrame:
    """One row: median fee_rate in STX (3 places) of the k newest transfer transactions.

    The k rows are found with a distributed top-k over the raw rows (copies removed among
    the leaders only), so the transaction table is never de-duplicated as a whole.
    """
    cands = txs.where(F.col("fee_rate").isNotNull() & F.col("token_transfer_recipient_address").isNotNull())
    top = top_k_distinct(cands, [F.desc("burn_block_time"), F.asc("tx_id"), F.desc("canonical")], k)
    return top.agg(round_half_even(F.median("fee_rate") / 1e6, 3).alias("latest_transfer_fee"))
