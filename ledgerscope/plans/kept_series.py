"""Daily series kept up to date from new input files alone.

Tables that land as folders of files grow by a few files a day, while a daily series spans years.  So the jobs store
their results per day and a record of the files behind them.  A run reads the new files and counts only the days they
touch again.  Transactions of those days come from stored hashes, in buckets of a week; token events come from the source, by
their heights.  If a recorded file has changed or gone, the series starts afresh.  One run at a time may update the series
of a source.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerscope import schemas
from ledgerscope.functions import epoch_day
from ledgerscope.operators.activity import event_parties
from ledgerscope.operators.temporal import bounded_broadcast, day_height_index, day_height_ranges, on_days
from ledgerscope.plans.common import ledger, state_root
from ledgerscope.sinks.versions import BucketedTable, replace_by, union_distinct
from ledgerscope.sources.tables import row_hashes, source_files

# Blocks in a bucket of stored events: a week at one block every ten minutes.
WEEK_BLOCKS = 1_008
ADDRESS_BUCKETS = 64
# Spans of heights that one scan compares singly.
MOST_SPANS = 100


def new_files(spark: SparkSession, base: str, name: str, known: dict | None) -> tuple[dict, list[str], bool]:
    """All files of a table, those not in ``known``, and whether a known one has changed or gone."""
    files = source_files(spark, base, name)
    afresh = known is None or any(files.get(path) != state for path, state in known.items())
    return files, [path for path in files if afresh or path not in known], afresh


def kept_tx_counts(spark: SparkSession, base: str) -> DataFrame:
    """(day, tx_count) of every day with transactions; exact repeated rows count once."""
    root = f"{state_root(spark, base)}/daily_series"
    rows = BucketedTable(spark, f"{root}/tx_rows", "day date, h1 bigint, h2 bigint",
                         F.floor(F.datediff("day", F.lit("1970-01-01").cast("date")) / 7))
    counts = BucketedTable(spark, f"{root}/tx_counts", "day date, tx_count bigint", F.lit(0))
    files, new, afresh = new_files(spark, base, "txs", counts.facts().get("files"))
    if new or afresh:
        txs = spark.read.schema(schemas.TXS).parquet(*new) if new else spark.createDataFrame([], schemas.TXS)
        touched = rows.update(txs.select(epoch_day("burn_block_time").alias("day"), *row_hashes(txs)).distinct(), union_distinct, afresh=afresh)
        counted = rows.read(touched).groupBy("day").agg(F.count("*").alias("tx_count"))
        counts.update(counted, replace_by("day"), {"files": files}, afresh)
    return counts.read()


def within(column: str, spans: list[list[int]]) -> Column:
    """Whether a value lies in one of ``spans``, so that a scan can pass over files and row groups without any.

    Spans that touch are joined; of very many that do not, only the outer ends are compared.
    """
    joined: list[list[int]] = []
    for low, high in sorted(spans):
        if joined and low <= joined[-1][1] + 1:
            joined[-1][1] = max(joined[-1][1], high)
        else:
            joined.append([low, high])
    if len(joined) > MOST_SPANS:
        joined = [[joined[0][0], joined[-1][1]]]
    return reduce(or_, [F.col(column).between(low, high) for low, high in joined], F.lit(False))


class KeptParties:
    """From ``genesis`` on: how many addresses took part in token events on each day, and on which day each one first did.

    Only these results are stored, not the events behind them.  Where old events count again, they are read from the source by
    their heights.
    """

    def __init__(self, spark: SparkSession, base: str, genesis: dt.date):
        self.spark, self.base, self.genesis = spark, base, genesis
        own = f"{state_root(spark, base)}/daily_series/from_{genesis}"
        self.active = BucketedTable(spark, f"{own}/active_addresses", "day date, active_addresses bigint", F.lit(0))
        self.first = BucketedTable(spark, f"{own}/first_days", "address string, first_day date",
                                   F.pmod(F.xxhash64("address"), F.lit(ADDRESS_BUCKETS)))

    def _news(self, table: BucketedTable) -> tuple[dict, list[str], dict[str, list[int]], bool]:
        """What ``table`` has not taken in: the facts to store, new files, days with a new range of heights, and whether it starts afresh."""
        facts = table.facts()
        files, new, afresh = new_files(self.spark, self.base, "stx_events", facts.get("files"))
        found = day_height_ranges(ledger(self.spark, self.base).blocks, self.genesis, dt.date(9999, 12, 30))
        ranges, before = {str(r["day"]): [r["lo"], r["hi"]] for r in found.collect()}, facts.get("ranges", {})
        # Ranges grow with new blocks; where one has shrunk, first days may have moved later.
        if afresh or any(day not in ranges or lo < ranges[day][0] or hi > ranges[day][1] for day, (lo, hi) in before.items()):
            afresh, new, before = True, list(files), {}
        return {"files": files, "ranges": ranges}, new, {d: r for d, r in ranges.items() if before.get(d) != r}, afresh

    def _dated(self, files: list[str], ranges: dict[str, list[int]]) -> DataFrame:
        """(day, sender, recipient) of the events in ``files`` on the days of ``ranges``."""
        heights = self.spark.createDataFrame([(dt.date.fromisoformat(d), *r) for d, r in ranges.items()], "day date, lo bigint, hi bigint")
        events = self.spark.read.schema(schemas.STX_EVENTS).parquet(*files) if files else self.spark.createDataFrame([], schemas.STX_EVENTS)
        dated = events.where(within("block_height", list(ranges.values()))).select("block_height", "sender", "recipient")
        return on_days(dated, bounded_broadcast(day_height_index(heights))).select("day", "sender", "recipient")

    def active_addresses(self) -> DataFrame:
        """(day, active_addresses) of every day with events; days with new events or heights are counted anew."""
        facts, new, changed, afresh = self._news(self.active)
        if new or changed or afresh:
            if not afresh:
                touched = self._dated(new, facts["ranges"]).select("day").distinct().collect()
                changed |= {str(r["day"]): facts["ranges"][str(r["day"])] for r in touched}
            parties = event_parties(self._dated(list(facts["files"]), changed), "day").distinct()
            self.active.update(parties.groupBy("day").agg(F.count("*").alias("active_addresses")), replace_by("day"), facts, afresh)
        return self.active.read()

    def known_addresses(self, end: dt.date) -> DataFrame:
        """(address, first_day) of every address seen by ``end``."""
        facts, new, changed, afresh = self._news(self.first)
        if new or changed or afresh:
            dated = self._dated(new, facts["ranges"])
            old = [path for path in facts["files"] if path not in set(new)]
            if old and changed:
                dated = dated.unionByName(self._dated(old, changed))
            earliest = lambda rows, *key: rows.groupBy("address", *key).agg(F.min("first_day").alias("first_day"))
            self.first.update(earliest(event_parties(dated, F.col("day").alias("first_day"))),
                              lambda stored, arrived: earliest(stored.unionByName(arrived), "bucket"), facts, afresh)
        return self.first.read().where(F.col("first_day") <= F.lit(end))
