"""Balances at any height from the nearest checkpoint and the token events after it.

Token events that land as a folder of files are kept once each in buckets of a week of blocks.  Every eight weeks the
balance of every address is written down.  A late event changes its own week and the checkpoints after it; those are
the one before plus the events since, summed in one pass, so no run sums all of history again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerscope import schemas
from ledgerscope.operators.wealth import signed_legs, summed_balances
from ledgerscope.plans.common import state_root
from ledgerscope.plans.kept_series import WEEK_BLOCKS, new_files
from ledgerscope.sinks.versions import BucketedTable, union_distinct

CHECKPOINT_WEEKS = 8
_EVENT = ["tx_id", "event_index", "block_height", "sender", "recipient", "amount"]


class KeptBalances:
    """The stored events and checkpoints of one source."""

    def __init__(self, spark: SparkSession, base: str, weeks: int = CHECKPOINT_WEEKS):
        self.spark, self.base, self.weeks = spark, base, weeks
        root = f"{state_root(spark, base)}/balances"
        self.events = BucketedTable(spark, f"{root}/events", "tx_id binary, event_index int, block_height bigint, sender string, "
                                    "recipient string, amount bigint", F.floor(F.col("block_height") / WEEK_BLOCKS))
        self.checkpoints = BucketedTable(spark, f"{root}/after_{weeks}_weeks", "number int, address string, balance decimal(38,0)", F.col("number"))

    def refresh(self) -> "KeptBalances":
        """Take in new event files and write the checkpoints from the first one they change."""
        facts = self.checkpoints.facts()
        files, new, afresh = new_files(self.spark, self.base, "stx_events", facts.get("files"))
        if not new and not afresh:
            return self
        arrived = (self.spark.read.schema(schemas.STX_EVENTS).parquet(*new) if new else self.spark.createDataFrame([], schemas.STX_EVENTS))
        # Events without a party change no balance.
        arrived = arrived.where(F.col("canonical") & F.coalesce("sender", "recipient").isNotNull()).select(*_EVENT)
        touched = self.events.buckets_of(arrived)
        self.events.update(arrived, union_distinct, afresh=afresh, buckets=touched)
        if afresh:
            facts = {}
        weeks = [*touched, *([facts["last_week"]] if "last_week" in facts else [])]
        # The checkpoint of a span of weeks is written once a later week has begun.
        first, end = (min(weeks) // self.weeks, max(weeks) // self.weeks) if weeks else (0, 0)
        self.checkpoints.update(self._after_spans(first, end, afresh), lambda _, arrived: arrived,
                                {"files": files} | ({"last_week": max(weeks)} if weeks else {}), afresh, list(range(first, end)))
        return self

    def _after_spans(self, first: int, end: int, afresh: bool) -> DataFrame:
        """(number, address, balance) of the checkpoints from ``first`` up to, without, ``end``.

        Events are read once and folded to what each address gained in each span; its running total then holds until the next
        span in which it moved tokens.
        """
        events = self.events.read(list(range(first * self.weeks, end * self.weeks)))
        number = F.floor(F.col("block_height") / (WEEK_BLOCKS * self.weeks)).cast("int")
        before = self.checkpoints.read([] if afresh else [first - 1]).select(
            F.lit(first).alias("number"), "address", F.col("balance").alias("delta"))
        gained = before.unionByName(signed_legs(events.withColumn("number", number), "number")).groupBy("address", "number").agg(
            F.sum("delta").alias("delta"))
        spans = Window.partitionBy("address").orderBy("number")
        held = gained.select("address", F.sum("delta").over(spans).cast("decimal(38,0)").alias("balance"),
                             F.sequence("number", F.lead("number", 1, end).over(spans) - 1).alias("numbers"))
        return held.select(F.explode("numbers").alias("number"), "address", "balance")

    def _since(self, number: int, weeks: range, height: int | None = None) -> DataFrame:
        """(address, balance) of checkpoint ``number`` plus the events of ``weeks``, up to ``height`` if given."""
        events = self.events.read(list(weeks))
        if height is not None:
            events = events.where(F.col("block_height") <= height)
        before = self.checkpoints.read([number]).select("address", F.col("balance").alias("delta"))
        return summed_balances(before.unionByName(signed_legs(events)))

    def at(self, height: int | None = None) -> DataFrame:
        """(address, balance) after all events up to ``height`` (default: all), read from the nearest checkpoint on."""
        last = self.checkpoints.facts().get("last_week", 0)
        # A checkpoint counts if its last week ends at or before the height.
        week = last if height is None else min((height + 1) // WEEK_BLOCKS, last)
        number = week // self.weeks - 1
        return self._since(number, range((number + 1) * self.weeks, week + 1), height)
