"""Where tokens go: realised profit of each address and its rank in the flow of tokens."""

from __future__ import annotations

from itertools import count

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerscope.functions import exact_sum, round_half_even
from ledgerscope.operators.temporal import asof_rate, bounded_broadcast
from ledgerscope.operators.wealth import signed_legs
from ledgerscope.session import fresh_run_dir
from ledgerscope.sinks import write_table
from ledgerscope.sinks.versions import VersionLog
from ledgerscope.sources.tables import clean_stx_events


def realized_profit(events: DataFrame, blocks: DataFrame, rates: DataFrame) -> DataFrame:
    """Per sender: what its tokens were worth when they left against what they were worth when they came in.

    Tokens leave in the order in which they came.  All tokens of one height have one rate, so events are first folded to
    one row per address and height: even the busiest address has no more rows than the chain has heights.  Counted from
    an address's first token on, every height then takes in one stretch of tokens and gives out another; where two
    stretches overlap, both rates are known.
    """
    moved = events.where(F.col("canonical") & (F.col("amount") > 0) & ~F.col("sender").eqNullSafe(F.col("recipient")))
    legs = signed_legs(clean_stx_events(moved, "block_height", "sender", "recipient", "amount"), "block_height")
    delta = F.col("delta")
    folded = legs.groupBy("address", "block_height").agg(F.sum(F.when(delta > 0, delta)).alias("received"),
                                                        F.sum(F.when(delta < 0, -delta)).alias("sent"))
    times = blocks.where("canonical").groupBy("block_height").agg(F.min("burn_block_time").alias("at"))
    priced = bounded_broadcast(asof_rate(times, rates, "at", "STX").select("block_height", "rate"))

    zero = F.lit(0).cast("decimal(38,0)")
    so_far = Window.partitionBy("address").orderBy("block_height").rowsBetween(Window.unboundedPreceding, 0)
    totals = folded.join(priced, "block_height", "left").select(
        "*", F.coalesce(F.sum("received").over(so_far), zero).alias("all_received"),
        F.coalesce(F.sum("sent").over(so_far), zero).alias("all_sent"))
    # What was sent beyond the holding, up to here, is the deepest the balance would have fallen below zero.
    overdrawn = F.least(F.min(F.col("all_received") - F.col("all_sent")).over(so_far), zero)
    used = totals.withColumn("all_used", (F.col("all_sent") + overdrawn).cast("decimal(38,0)"))
    lot, no_lot = F.struct("block_height", "rate"), F.lit(None).cast("struct<block_height:bigint,rate:double>")
    ends = used.select("address", F.explode(F.array(
        F.struct(F.col("all_received").alias("end"), F.when(F.col("received").isNotNull(), lot).alias("came"), no_lot.alias("left"),
                 F.lit(None).cast("decimal(38,0)").alias("sent")),
        F.struct(F.col("all_used").alias("end"), no_lot.alias("came"), F.when(F.col("sent").isNotNull(), lot).alias("left"),
                 F.col("sent").cast("decimal(38,0)").alias("sent")))).alias("e")).select("address", "e.*")
    # Heights that used up nothing end where an earlier one does, which is the one that counts.
    ends = ends.where("came is not null or left is not null").groupBy("address", "end").agg(
        F.min("came").alias("came"), F.min("left").alias("left"), F.sum("sent").alias("sent"))

    from_end = Window.partitionBy("address").orderBy(F.desc("end"))
    after = from_end.rowsBetween(Window.unboundedPreceding, 0)
    stretches = ends.select(
        "address", "sent", (F.col("end") - F.lead("end", 1, 0).over(from_end)).alias("amount"),
        F.last("came", True).over(after)["rate"].alias("cost"), F.last("left", True).over(after)["rate"].alias("price"))
    both = F.col("cost").isNotNull() & F.col("price").isNotNull()
    stx = F.when(both, F.col("amount").cast("double") / 1e6)
    sums = stretches.groupBy("address").agg(
        (F.sum("sent").cast("double") / 1e6).alias("sent_stx"),
        (F.coalesce(F.sum(F.when(both, F.col("amount"))), zero).cast("double") / 1e6).alias("priced_stx"),
        F.coalesce(exact_sum(stx * F.col("price")), F.lit(0.0)).alias("proceeds_usd"),
        F.coalesce(exact_sum(stx * F.col("cost")), F.lit(0.0)).alias("cost_usd"))
    return sums.where("sent_stx is not null").select(
        "*", round_half_even(F.col("proceeds_usd") - F.col("cost_usd"), 2).alias("profit_usd"))


# Most recipients of one sender that a task takes at a time.
RECIPIENTS_AT_ONCE = 100_000
# Steps between two looks at how far the ranks still are from their final values.
STEPS_AT_ONCE = 4


def _hashed(address: str, seed: int) -> Column:
    return F.xxhash64(F.lit(seed), F.col(address))


def _telling_seed(addresses: DataFrame) -> int:
    """The first seed with which no two of the distinct ``addresses`` have the same hash."""
    n = addresses.count()
    return next(seed for seed in count() if addresses.select(_hashed("address", seed)).distinct().count() == n)


def flow_rank(events: DataFrame, followed: float = 0.85, tolerance: float = 0.005) -> DataFrame:
    """(address, rank): an address ranks high when much of what high-ranking addresses send goes to it.

    ``followed`` (at least 0, below 1) is the part of an address's rank that follows its tokens; the rest is shared
    equally by all.  Every rank is within ``tolerance`` of its exact value, as a share of that value.  All ranks add up to 1.

    What addresses without transfers would hand to all alike only scales the ranks, so it is left to the last division.
    Sums then only grow, from 1 per address, by what one more step along the transfers brings.  If each address gains at
    most a part q of what it gained in the steps before, all later gains together are at most q / (1 - q) of the last.

    Steps move a number for each address in place of its text: a hash that no two of these addresses share.
    """
    if not 0 <= followed < 1:
        raise ValueError(f"followed must be at least 0 and below 1, not {followed}")
    spark = events.sparkSession
    folder = fresh_run_dir(spark, "flow_rank")
    files = VersionLog(spark, folder)
    moved = events.where(F.col("canonical") & (F.col("amount") > 0) & (F.col("sender") != F.col("recipient")))
    named = moved.select(F.explode(F.array("sender", "recipient")).alias("address")).distinct()
    write_table(named, f"{folder}/addresses")
    named = spark.read.schema(named.schema).parquet(f"{folder}/addresses")
    seed = _telling_seed(named)
    moved = moved.withColumns({party: _hashed(party, seed) for party in ("sender", "recipient")})
    pairs = (clean_stx_events(moved, "sender", "recipient", "amount").groupBy("sender", "recipient")
             .agg(F.sum(F.col("amount").cast("decimal(38,0)")).cast("double").alias("amount")))
    write_table(pairs, f"{folder}/pairs")
    pairs = spark.read.schema(pairs.schema).parquet(f"{folder}/pairs")
    senders = pairs.groupBy(F.col("sender").alias("address")).agg(
        F.sum("amount").alias("total"), F.ceil(F.count("*") / RECIPIENTS_AT_ONCE).cast("int").alias("parts"))
    nodes = (pairs.select(F.col("recipient").alias("address")).distinct().join(senders, "address", "full")
             .select("address", F.lit(1.0).alias("value"), F.coalesce("parts", F.lit(0)).alias("parts")))
    write_table(nodes, f"{folder}/nodes")
    nodes = spark.read.schema(nodes.schema).parquet(f"{folder}/nodes")
    # A sender's recipients are dealt out to parts, each of which meets its own copy of the sender's rank.
    shares = pairs.join(senders.withColumnRenamed("address", "sender"), "sender").select(
        F.col("sender").alias("address"), F.pmod(F.xxhash64("recipient"), "parts").cast("int").alias("part"), "recipient",
        (F.col("amount") / F.col("total") * followed).alias("share"))
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    shares = shares.repartition(tasks, "address", "part").persist(StorageLevel.DISK_ONLY)

    def step(values: DataFrame) -> DataFrame:
        copies = values.where("parts > 0").select("address", "value", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"))
        handed = copies.join(shares, ["address", "part"]).select(
            F.col("recipient").alias("address"), (F.col("value") * F.col("share")).alias("value"), F.lit(0).alias("parts"))
        return handed.unionByName(nodes).groupBy("address").agg(F.sum("value").alias("value"), F.max("parts").alias("parts"))

    state, settled, done = nodes.withColumn("gain", F.lit(None).cast("double")), None, 0
    while settled is None:
        values = state.select("address", "value", "parts")
        for _ in range(STEPS_AT_ONCE):
            values = step(values)
        before = state.select("address", F.col("value").alias("was"), F.col("gain").alias("gained"))
        # Gains that are no more than rounding count as none.
        gain = F.col("value") - F.col("was")
        new = values.join(before, "address").select(
            "address", "value", "parts", F.when(gain > 1e-12 * F.col("value"), gain).otherwise(0.0).alias("gain"), "gained")
        write_table(new, f"{folder}/state-{done}")
        new = spark.read.schema(new.schema).parquet(f"{folder}/state-{done}")
        most, part, kept = new.agg(F.max("gain"), F.max(F.col("gain") / F.col("value")),
                                   F.max(F.when(F.col("gain") > 0, F.try_divide("gain", "gained")))).first()
        if done:
            files.discard(f"state-{done - 1}")
        if not most or most <= tolerance or (kept is not None and kept < 1 and part * kept / (1 - kept) <= tolerance):
            settled = new
        state, done = new.drop("gained"), done + 1
    shares.unpersist()
    for name in ("pairs", "nodes"):
        files.discard(name)
    ranks = settled.select(F.col("address").alias("id"), (F.col("value") / settled.agg(F.sum("value")).scalar()).alias("rank"))
    return named.withColumn("id", _hashed("address", seed)).join(ranks, "id").select("address", "rank")
