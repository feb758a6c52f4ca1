"""Wealth distribution over balance snapshots and over the token ledger.

Gini and median are exact and distributed: balances are counted per distinct value, each
value's rank offset comes from a running count inside value bands of similar size (edges
from an approximate quantile sketch) plus the (small) per-band offsets, so no snapshot, and
no dense stretch of values, is ever sorted in a single task.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerscope.functions import MICRO_PER_STX, epoch_day, round_half_even
from ledgerscope.operators.temporal import bounded_broadcast, with_canonical_time
from ledgerscope.sources.tables import clean_stx_events

# Tracked balances start at 10,000 STX; whales hold 100,000 STX or more.
TRACKED_FLOOR_STX = 10_000
WHALE_FLOOR_STX = 100_000
# Histogram: 500-STX bins labelled by upper edge from the floor, overflow at 10,000,000 STX.
HIST_WIDTH_STX = 500
HIST_TOP_STX = 10_000_000
# Shift added to every tracked balance before the Gini sum, so zero balances still count.
GINI_EPSILON = 1e-7
# Value bands used for distributed ranks: each band's distinct values are ordered by one task.
RANK_BANDS = 1024


def one_balance_per_address(balances: DataFrame) -> DataFrame:
    """(snapshot_date, address, balance): the largest non-null balance of each address per date,
    or null where every lookup of the address failed that day.

    Rows without a date are left out; the explicit test also keeps jobs that join several
    results of this frame on the date sharing one shuffle of it."""
    return (balances.where(F.col("snapshot_date").isNotNull())
            .groupBy("snapshot_date", "address").agg(F.max("balance").alias("balance")))


def tracked(per_address: DataFrame, floor_stx: int = TRACKED_FLOOR_STX) -> DataFrame:
    return per_address.where(F.col("balance") >= floor_stx * MICRO_PER_STX)


def balance_histogram(per_address: DataFrame, floor_stx: int = TRACKED_FLOOR_STX,
                      width_stx: int = HIST_WIDTH_STX, top_stx: int = HIST_TOP_STX) -> DataFrame:
    """(label, address_count): tracked balances in bins labelled by their upper edge.

    Exact integer arithmetic on micro-STX: a balance of exactly the floor lands in the first
    bin, and everything from top - width up lands in the overflow label ``top``.
    """
    offset = (F.col("balance") - floor_stx * MICRO_PER_STX) / F.lit(width_stx * MICRO_PER_STX)
    label = F.lit(floor_stx) + F.lit(width_stx) * (F.floor(offset) + 1)
    return (tracked(per_address, floor_stx)
            .groupBy(F.least(label, F.lit(top_stx)).cast("long").alias("label"))
            .agg(F.count("*").alias("address_count")))


def balance_histogram_by(per_address: DataFrame, key: str, floor_stx: int = TRACKED_FLOOR_STX,
                         width_stx: int = HIST_WIDTH_STX, top_stx: int = HIST_TOP_STX) -> DataFrame:
    """(key, label, address_count): the histogram of every value of ``key`` (e.g. each date)."""
    offset = (F.col("balance") - floor_stx * MICRO_PER_STX) / F.lit(width_stx * MICRO_PER_STX)
    label = F.lit(floor_stx) + F.lit(width_stx) * (F.floor(offset) + 1)
    return (tracked(per_address, floor_stx)
            .groupBy(key, F.least(label, F.lit(top_stx)).cast("long").alias("label"))
            .agg(F.count("*").alias("address_count")))


def whale_rows(per_address: DataFrame, timestamp: int, floor_stx: int = TRACKED_FLOOR_STX) -> DataFrame:
    """(timestamp, whale_address, balance in STX) of tracked balances for one snapshot."""
    return tracked(per_address, floor_stx).select(
        F.lit(timestamp).cast("long").alias("timestamp"), F.col("address").alias("whale_address"),
        (F.col("balance") / float(MICRO_PER_STX)).alias("balance"))


def nonzero_counts(per_address: DataFrame) -> DataFrame:
    """(snapshot_date, nonzero_addresses): addresses with a positive balance per date."""
    return per_address.groupBy("snapshot_date").agg(F.count_if(F.col("balance") > 0).alias("nonzero_addresses"))


def rank_band_splits(values: DataFrame, value_col: str, bands: int = RANK_BANDS) -> list[float]:
    """Edges of about ``bands`` value bands holding similar numbers of rows.

    The edges are approximate quantiles (one mergeable sketch per task, merged once), so a
    dense stretch of values gets many narrow bands and a sparse one few wide bands.  They are
    returned as plain numbers: a value's band then depends on the value alone, and a
    recomputed task puts every value in the same band again.
    """
    qs = [i / bands for i in range(1, bands)]
    edges = values.agg(F.percentile_approx(F.col(value_col).cast("double"), qs, 10 * bands)).first()[0]
    inner = sorted({e for e in (edges or []) if e is not None})
    return [float("-inf"), *(inner or [0.0]), float("inf")]


def value_ranks(values: DataFrame, keys: list[str], value_col: str, bands: int = RANK_BANDS,
                like: DataFrame | None = None) -> DataFrame:
    """Per group ``keys`` and distinct value: m (its count), k (rows with a smaller value) and n.

    Values are placed in bands of similar size (see :func:`rank_band_splits`); the ordering
    window is partitioned by (keys, band), and band offsets come from a small per-band count
    table.  However the values crowd, no task ranks more than about 1/bands of them.
    ``like`` is a cheaper frame with about the same values (e.g. the raw rows before
    de-duplication) to draw the band edges from; the ranks are exact either way.
    """
    splits = rank_band_splits(values if like is None else like, value_col, bands)
    counts = values.groupBy(*keys, value_col).agg(F.count("*").alias("m"))
    banded = Bucketizer(splits=splits, inputCol="_value", outputCol="_band").transform(
        counts.withColumn("_value", F.col(value_col).cast("double")))
    # Bands are never null; saying so keeps both uses of the counts below identical (the join
    # would otherwise add the test to one of them only), so their shuffle runs once.
    counts = (banded.select(*keys, value_col, "m", F.col("_band").cast("long").alias("bucket"))
              .where(F.col("bucket").isNotNull()))
    per_bucket = counts.groupBy(*keys, "bucket").agg(F.sum("m").alias("bm"))
    before = Window.partitionBy(*keys).orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (per_bucket
               .withColumn("offset", F.coalesce(F.sum("bm").over(before), F.lit(0)))
               .withColumn("n", F.sum("bm").over(Window.partitionBy(*keys)))
               .drop("bm"))
    inside = Window.partitionBy(*keys, "bucket").orderBy(value_col).rowsBetween(Window.unboundedPreceding, -1)
    ranked = counts.withColumn("k_in", F.coalesce(F.sum("m").over(inside), F.lit(0)))
    return (ranked.join(offsets, [*keys, "bucket"])
            .select(*keys, value_col, "m", (F.col("offset") + F.col("k_in")).alias("k"), "n"))


def concentration(per_address: DataFrame, floor_stx: int = TRACKED_FLOOR_STX,
                  whale_stx: int = WHALE_FLOOR_STX, raw: DataFrame | None = None) -> DataFrame:
    """Per snapshot: Gini (2 places), median and whale percent of tracked balances in STX.

    Gini of x = b + 1e-7 sorted ascending is sum((2i - n - 1) x_i) / (n sum x_i); for a value
    held by m rows after k smaller ones its rows contribute m (2k + m - n) x.  ``raw`` (the
    balance rows ``per_address`` was built from) lets the rank bands be drawn without a
    second de-duplicating shuffle.
    """
    key = ["snapshot_date"]
    like = tracked(raw.where(F.col("balance").isNotNull()), floor_stx) if raw is not None else None
    r = value_ranks(tracked(per_address, floor_stx), key, "balance", like=like)
    b = F.col("balance") / float(MICRO_PER_STX)
    x = b + GINI_EPSILON
    m, k, n = F.col("m"), F.col("k"), F.col("n")
    lo_pos = F.floor((n + 1) / 2)          # 1-based middle positions
    hi_pos = F.floor(n / 2) + 1
    return (r.groupBy(*key).agg(
        F.first("n").alias("n"),
        F.sum(m * (2 * k + m - n) * x).alias("gnum"),
        F.sum(m * x).alias("xsum"),
        F.max(F.when((k < lo_pos) & (lo_pos <= k + m), b)).alias("mlo"),
        F.max(F.when((k < hi_pos) & (hi_pos <= k + m), b)).alias("mhi"),
        F.sum(F.when(b >= whale_stx, m).otherwise(0)).alias("whales"))
        .select(*key,
                round_half_even(F.col("gnum") / (F.col("n") * F.col("xsum")), 2).alias("gini"),
                ((F.col("mlo") + F.col("mhi")) / 2).alias("median_balance"),
                (F.lit(100.0) * F.col("whales") / F.col("n")).alias("whale_percent")))


# Lowest number of idle days of each dormancy band but the first.
DORMANCY_BANDS = ((30, "30 to 89"), (90, "90 to 179"), (180, "180 to 364"), (365, "365 or more"))


def send_days(events: DataFrame, blocks: DataFrame) -> DataFrame:
    """(address, sent): the UTC days on which each address sent tokens, by the canonical block."""
    sends = events.where(F.col("canonical") & F.col("sender").isNotNull()).select(F.col("sender").alias("address"), "block_height")
    return with_canonical_time(sends, blocks).select("address", epoch_day("burn_block_time").alias("sent")).distinct()


def supply_by_dormancy(per_address: DataFrame, sends: DataFrame) -> DataFrame:
    """Per snapshot and band of days since an address last sent tokens: addresses, STX and its share.

    Balances and send days of an address are put in one order by date, so each balance sees the
    latest send day up to it without being paired with the others.
    """
    funded = per_address.where(F.col("balance") > 0)
    events = funded.withColumn("sent", F.lit(None).cast("date")).unionByName(
        sends.select("address", "sent", F.col("sent").alias("snapshot_date"), F.lit(None).cast("long").alias("balance")))
    # The window's range holds all rows of the same date, so a send on the snapshot date counts.
    last = F.max("sent").over(Window.partitionBy("address").orderBy("snapshot_date"))
    idle = F.datediff("snapshot_date", "last_sent")
    band = F.when(idle.isNull(), "never sent")
    for days, name in reversed(DORMANCY_BANDS):
        band = band.when(idle >= days, name)
    banded = (events.withColumn("last_sent", last).where("balance is not null")
              .groupBy("snapshot_date", band.otherwise("under 30").alias("band"))
              .agg(F.count("*").alias("addresses"), F.sum(F.col("balance").cast("decimal(38,0)")).alias("held")))
    total = F.sum("held").over(Window.partitionBy("snapshot_date")).cast("double")
    held = F.col("held").cast("double")
    return banded.select("snapshot_date", "band", "addresses", (held / 1e6).alias("stx"), (held / total).alias("share"))


def balance_changes(balances: DataFrame, floor_stx: int = TRACKED_FLOOR_STX) -> DataFrame:
    """Every address that is large on a snapshot date or on the one before, with both balances.

    An address without a row on a date had nothing yet; where all its lookups failed its balance is
    unknown.  Each balance is sent to its own date and to the next, where the two meet.
    """
    dates = balances.select("snapshot_date").where("snapshot_date is not null").distinct()
    # One row per snapshot date meets in this window.
    in_order = Window.orderBy("snapshot_date")
    dates = dates.select("snapshot_date", F.lag("snapshot_date").over(in_order).isNotNull().alias("compared"),
                         F.lead("snapshot_date").over(in_order).alias("next"))
    sides = one_balance_per_address(balances).join(bounded_broadcast(dates), "snapshot_date").select(
        "address", "balance", F.explode(F.array(
            F.struct(F.when(F.col("compared"), F.col("snapshot_date")).alias("snapshot_date"), F.lit(True).alias("now")),
            F.struct(F.col("next").alias("snapshot_date"), F.lit(False).alias("now")))).alias("side"))
    side = lambda now: F.when(F.count_if(F.col("side.now") == now) == 0, 0).otherwise(
        F.max(F.when(F.col("side.now") == now, F.col("balance"))))
    met = (sides.where("side.snapshot_date is not null").groupBy(F.col("side.snapshot_date").alias("snapshot_date"), "address")
           .agg(side(False).alias("before"), side(True).alias("after")))
    floor = floor_stx * MICRO_PER_STX
    before, after = F.col("before"), F.col("after")
    status = (F.when(before.isNull() | after.isNull(), "unknown").when(before < floor, "entered")
              .when(after < floor, "left").otherwise("stayed"))
    return met.where(F.coalesce(F.greatest(before, after) >= floor, F.lit(False))).select(
        "snapshot_date", "address", (before / 1e6).alias("previous_balance"), (after / 1e6).alias("balance"),
        ((after - before) / 1e6).alias("change"), status.alias("status"))


def ledger_balances(events: DataFrame, max_height: int | None = None) -> DataFrame:
    """(address, balance): received minus sent over canonical events up to ``max_height``.

    Every event is split into a signed leg per known party; the sum is exact (decimal) and
    partial aggregation folds a hot address inside each task before the shuffle.
    """
    ev = events.where("canonical")
    if max_height is not None:
        ev = ev.where(F.col("block_height") <= max_height)
    return summed_balances(signed_legs(clean_stx_events(ev, "sender", "recipient", "amount")))


def signed_legs(events: DataFrame, *keep: str) -> DataFrame:
    """(address, delta), with the columns ``keep``, for each known party of every event: the recipient gains the amount, the sender loses it."""
    amt = F.col("amount").cast("decimal(38,0)")
    legs = F.explode(F.array(F.struct(F.col("recipient").alias("address"), amt.alias("delta")),
                             F.struct(F.col("sender").alias("address"), (-amt).alias("delta"))))
    return events.select(*keep, legs.alias("leg")).select(*keep, "leg.*").where(F.col("address").isNotNull())


def summed_balances(legs: DataFrame) -> DataFrame:
    """(address, balance): the exact sum of all legs of each address."""
    return legs.groupBy("address").agg(F.sum("delta").cast("decimal(38,0)").alias("balance"))


def address_activity_profile(events: DataFrame) -> DataFrame:
    """Per address over canonical events: first and last height, events and amounts by role."""
    amt = F.col("amount").cast("decimal(38,0)")
    legs = F.explode(F.array(
        F.struct(F.col("sender").alias("address"), F.lit(True).alias("sent"), amt.alias("amount")),
        F.struct(F.col("recipient").alias("address"), F.lit(False).alias("sent"), amt.alias("amount"))))
    rows = (clean_stx_events(events.where("canonical"), "block_height", "sender", "recipient", "amount")
            .select("block_height", legs.alias("leg")).select("block_height", "leg.*")
            .where(F.col("address").isNotNull()))
    zero = F.lit(0).cast("decimal(38,0)")
    return rows.groupBy("address").agg(
        F.min("block_height").alias("first_height"), F.max("block_height").alias("last_height"),
        F.count_if("sent").alias("events_sent"), F.count_if(~F.col("sent")).alias("events_received"),
        F.coalesce(F.sum(F.when(F.col("sent"), F.col("amount"))), zero).cast("decimal(38,0)").alias("amount_sent"),
        F.coalesce(F.sum(F.when(~F.col("sent"), F.col("amount"))), zero).cast("decimal(38,0)").alias("amount_received"))


DEFAULT_QUANTILES = (0.1, 0.25, 0.5, 0.75, 0.9, 0.99)


def balance_quantiles_approx(per_address: DataFrame, quantiles=DEFAULT_QUANTILES, accuracy: int = 10_000) -> DataFrame:
    """(snapshot_date, quantile, balance) from a mergeable quantile sketch per date.

    Rank error is about 1 / accuracy of the addresses (0.01% by default), far inside 1%.
    """
    qs = F.array(*[F.lit(float(q)) for q in quantiles])
    est = per_address.groupBy("snapshot_date").agg(
        F.percentile_approx("balance", qs, accuracy).alias("vals"))
    return est.select("snapshot_date", F.posexplode("vals").alias("i", "balance")).select(
        "snapshot_date", F.get(qs, F.col("i")).alias("quantile"), F.col("balance").cast("long").alias("balance"))


def reconciled_balances(balances: DataFrame, events: DataFrame, blocks: DataFrame) -> DataFrame:
    """Every snapshot's balance of an address against the sum of its token events by then.

    Events are folded to one change per address and snapshot, so what grows with time is one row per address and snapshot,
    not per event.  status is missing (not in the snapshot), failed (looked up without a result), equal or different.
    """
    dates = sorted(row[0] for row in balances.select("snapshot_date").distinct().collect() if row[0])
    listed = F.array(*[F.lit(d) for d in dates]).cast("array<date>")
    timed = blocks.where("canonical").groupBy("block_height").agg(epoch_day(F.min("burn_block_time")).alias("day"))
    # Number of the first snapshot that an event of each height counts for.
    heights = timed.select("block_height", F.size(F.filter(listed, lambda d: d < F.col("day"))).alias("nth")).where(F.col("nth") < len(dates))
    once = clean_stx_events(events.where("canonical"), "block_height", "sender", "recipient", "amount").join(bounded_broadcast(heights), "block_height")
    changes = signed_legs(once, "nth").groupBy("address", "nth").agg(F.sum("delta").alias("delta"))
    looked_up = balances.where("snapshot_date is not null and address is not null").groupBy("address", "snapshot_date").agg(
        F.max("balance").alias("balance")).select("address", (F.array_position(listed, F.col("snapshot_date")) - 1).cast("int").alias("nth"),
                                                  "balance", F.lit(True).alias("listed"))
    met = changes.join(looked_up, ["address", "nth"], "full")
    own = Window.partitionBy("address").orderBy("nth")
    zero = F.lit(0).cast("decimal(38,0)")
    running = met.select("*", F.coalesce(F.sum("delta").over(own), zero).cast("decimal(38,0)").alias("ledger_balance"),
                         F.count("delta").over(own).alias("changes"), F.lead("nth", 1, len(dates)).over(own).alias("until"))
    # A balance stands until the next change, also in snapshots that do not list the address.
    lasting = running.withColumn("at", F.explode(F.sequence("nth", F.when(F.col("changes") > 0, F.col("until") - 1).otherwise(F.col("nth")))))
    here = (F.col("at") == F.col("nth")) & F.col("listed")
    found = lasting.select(F.get(listed, F.col("at")).alias("snapshot_date"), "address", F.when(here, F.col("balance")).alias("snapshot_balance"),
                           "ledger_balance", F.coalesce(here, F.lit(False)).alias("listed"))
    difference = (F.col("snapshot_balance") - F.col("ledger_balance")).cast("decimal(38,0)")
    status = (F.when(~F.col("listed"), "missing").when(F.col("snapshot_balance").isNull(), "failed")
              .when(difference == 0, "equal").otherwise("different"))
    return found.select("snapshot_date", "address", "snapshot_balance", "ledger_balance", difference.alias("difference"), status.alias("status"))
