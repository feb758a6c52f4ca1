"""NFT collections: volumes, floors, holders, supply and leaderboards.

Events count once per event_id and only when canonical; a day is the UTC date of the
canonical block at the event's height.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerscope.functions import epoch_day, exact_sum, round_half_even, split_asset_id
from ledgerscope.operators.temporal import date_lit, with_canonical_time
from ledgerscope.sources.tables import clean_nft_events

ASSET = "asset_identifier"


def _order() -> F.Column:
    return F.struct("block_height", "event_id")


def dated_events(nft_events: DataFrame, blocks: DataFrame) -> DataFrame:
    """Canonical events, once per event_id, with the day of their canonical block."""
    timed = with_canonical_time(nft_events.where("canonical"), blocks)
    # Events are dated before copies are dropped, so a filter on the day or price runs first too.
    return timed.withColumn("day", epoch_day("burn_block_time")).distinct()


def newest_day(nft_events: DataFrame, blocks: DataFrame) -> dt.date | None:
    """The UTC day of the newest dated canonical event; copies cannot change it."""
    timed = with_canonical_time(nft_events.where("canonical").select("block_height"), blocks)
    return timed.agg(F.max(epoch_day("burn_block_time"))).first()[0]


def volume_per_block(nft_events: DataFrame) -> DataFrame:
    """(block_height, volume in STX) for heights with at least one sale (non-null price)."""
    sales = clean_nft_events(nft_events.where(F.col("price").isNotNull()), "block_height", "price")
    return sales.groupBy("block_height").agg(
        (F.sum(F.col("price").cast("decimal(38,0)")).cast("double") / 1e6).alias("volume"))


def volume_per_day(per_block: DataFrame, blocks: DataFrame) -> DataFrame:
    """(day, volume): per-block volumes summed per UTC day of their canonical block.

    Block volumes are whole micro-STX over 10^6, so they are added as six-place decimals:
    the total is exact and does not depend on the order in which tasks add them up."""
    timed = with_canonical_time(per_block, blocks)
    return timed.groupBy(epoch_day("burn_block_time").alias("day")).agg(exact_sum("volume", 6).alias("volume"))


def daily_floor(dated: DataFrame) -> DataFrame:
    """(asset_identifier, day, floor): lowest positive sale price per collection and day, STX."""
    return (dated.where(F.col("price") > 0).groupBy(ASSET, "day")
            .agg((F.min("price") / 1e6).alias("floor")))


def collection_daily_stats(dated: DataFrame) -> DataFrame:
    """Per collection and day: mints, transfers, burns, sales, sale volume and floor price."""
    t = F.col("asset_event_type")
    return dated.groupBy(ASSET, "day").agg(
        F.count_if(t == "mint").alias("mints"), F.count_if(t == "transfer").alias("transfers"),
        F.count_if(t == "burn").alias("burns"), F.count_if(F.col("price").isNotNull()).alias("sales"),
        F.coalesce(F.sum(F.col("price").cast("decimal(38,0)")).cast("double") / 1e6, F.lit(0.0)).alias("volume"),
        (F.min(F.when(F.col("price") > 0, F.col("price"))) / 1e6).alias("floor"))


def _holder() -> F.Column:
    return F.when((F.col("asset_event_type") != "burn") & F.col("recipient").isNotNull(), F.col("recipient"))


def collection_spans(nft_events: DataFrame, blocks: DataFrame) -> DataFrame:
    """(asset_identifier, first, last): each collection's first event day and the last event
    day of the table, over canonical events dated by their canonical block.

    Copies change neither a first nor a last day, so no de-duplication is needed: each task
    folds its events to one row per collection before the shuffle, and the table-wide last
    day is a window over one row per collection.
    """
    ev = with_canonical_time(nft_events.where("canonical").select(ASSET, "block_height"), blocks)
    day = epoch_day("burn_block_time")
    per = ev.groupBy(ASSET).agg(F.min(day).alias("first"), F.max(day).alias("last_of_asset"))
    return per.select(ASSET, "first", F.max("last_of_asset").over(Window.partitionBy()).alias("last"))


def holder_changes(dated: DataFrame) -> DataFrame:
    """(asset_identifier, holder, day, net, cnt): each day on which a holder's number of tokens
    changes, with the change and the number at the end of the day.

    A token's state is that of its highest event so far, also where a higher block has an earlier date.
    """
    newest = F.max(F.struct("block_height", "event_id", _holder().alias("h"))).alias("s")
    so_far = F.max("s").over(Window.partitionBy(ASSET, "token_id").orderBy("day"))
    tokens = dated.groupBy(ASSET, "token_id", "day").agg(newest).select(ASSET, "token_id", "day", so_far["h"].alias("h"))
    prev = F.lag("h").over(Window.partitionBy(ASSET, "token_id").orderBy("day"))
    changed = tokens.select(ASSET, "day", "h", prev.alias("prev")).where(~F.col("h").eqNullSafe(F.col("prev")))
    deltas = changed.select(ASSET, "day", F.explode(F.array(
        F.struct(F.col("prev").alias("holder"), F.lit(-1).alias("d")),
        F.struct(F.col("h").alias("holder"), F.lit(1).alias("d")))).alias("x")).select(ASSET, "day", "x.*")
    net = (deltas.where(F.col("holder").isNotNull())
           .groupBy(ASSET, "holder", "day").agg(F.sum("d").alias("net")))
    return net.withColumn("cnt", F.sum("net").over(
        Window.partitionBy(ASSET, "holder").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)))


def holders_daily(dated: DataFrame, spans: DataFrame | None = None) -> DataFrame:
    """(asset_identifier, day, holders) for every day from a collection's first event day to
    the last event day of the table.

    Works on changes only: the days on which a holder starts or stops holding.
    Rows grow with events, not with tokens times days, until the final per-day spine.
    ``spans`` (from :func:`collection_spans`) gives the spine's bounds from a cheaper pass;
    without it they are read from ``dated``.
    """
    held = holder_changes(dated)
    before = F.col("cnt") - F.col("net")
    trans = (held.select(ASSET, "day", (F.when((before <= 0) & (F.col("cnt") > 0), 1)
                                        .when((before > 0) & (F.col("cnt") <= 0), -1).otherwise(0)).alias("t"))
             .groupBy(ASSET, "day").agg(F.sum("t").alias("dh")))
    if spans is None:
        last = dated.agg(F.max("day")).scalar()
        spans = dated.groupBy(ASSET).agg(F.min("day").alias("first"), last.alias("last"))
    spine = spans.select(ASSET, F.explode(F.sequence("first", "last")).alias("day"))
    running = Window.partitionBy(ASSET).orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return (spine.join(trans, [ASSET, "day"], "left")
            .select(ASSET, "day", F.sum(F.coalesce("dh", F.lit(0))).over(running).cast("long").alias("holders")))


def holders_at(dated: DataFrame, day: dt.date) -> DataFrame:
    """(asset_identifier, holders) at the end of ``day``, for collections with events by then."""
    upto = dated.where(F.col("day") <= date_lit(day))
    tokens = upto.groupBy(ASSET, "token_id").agg(F.max_by(F.struct(_holder().alias("h")), _order()).alias("s"))
    return tokens.groupBy(ASSET).agg(F.count_distinct("s.h").alias("holders"))


# Buckets that spread one collection's holders before its top holders are picked.
HOLDER_BUCKETS = 64


def holder_concentration(dated: DataFrame, day: dt.date, k: int = 10,
                         buckets: int = HOLDER_BUCKETS) -> DataFrame:
    """Per collection at the end of ``day``: holders, tokens held, tokens of the k largest
    holders and their share of all tokens held.

    A token is held by the recipient of its last event up to that day unless that event is a
    burn.  The k largest holders are found in two steps, first within hash buckets of the
    holder address and then among those bucket winners, so a collection with very many holders
    is ranked by many tasks and only k * buckets rows per collection meet in one.
    """
    upto = dated.where(F.col("day") <= date_lit(day))
    tokens = upto.groupBy(ASSET, "token_id").agg(F.max_by(F.struct(_holder().alias("h")), _order()).alias("s"))
    counts = (tokens.where(F.col("s.h").isNotNull())
              .groupBy(ASSET, F.col("s.h").alias("holder")).agg(F.count("*").alias("tokens")))
    order = [F.desc("tokens"), F.asc("holder")]
    in_bucket = Window.partitionBy(ASSET, "bucket")
    # Each bucket keeps its k best holders and carries its own holder and token totals, so
    # the whole answer comes from one pass over the holder counts.
    local = (counts.withColumn("bucket", F.pmod(F.xxhash64("holder"), F.lit(buckets)))
             .select("*", F.row_number().over(in_bucket.orderBy(*order)).alias("r"),
                     F.count("*").over(in_bucket).alias("bucket_holders"),
                     F.sum("tokens").over(in_bucket).alias("bucket_tokens"))
             .where(F.col("r") <= k))
    ranked = local.withColumn("r_all", F.row_number().over(Window.partitionBy(ASSET).orderBy(*order)))
    first = F.col("r") == 1
    out = ranked.groupBy(ASSET).agg(
        F.sum(F.when(first, F.col("bucket_holders"))).cast("long").alias("holders"),
        F.sum(F.when(first, F.col("bucket_tokens"))).cast("long").alias("tokens_held"),
        F.sum(F.when(F.col("r_all") <= k, F.col("tokens"))).cast("long").alias("top_holder_tokens"))
    return out.withColumn("top_share", F.col("top_holder_tokens") / F.col("tokens_held"))


def concentration_daily(dated: DataFrame, spans: DataFrame, k: int = 10) -> DataFrame:
    """Per collection and day, as in :func:`holders_daily`: holders, tokens held and the share of the
    ``k`` largest holders (null when nobody holds a token).

    Holders are counted by how many tokens they hold.  A collection has few such sizes (at most about
    the root of twice its tokens), so the daily rows grow with sizes, not with holders.
    """
    sizes = holder_changes(dated).select(ASSET, "day", F.explode(F.array(
        F.struct((F.col("cnt") - F.col("net")).alias("size"), F.lit(-1).alias("d")),
        F.struct(F.col("cnt").alias("size"), F.lit(1).alias("d")))).alias("x")).select(ASSET, "day", "x.*")
    changes = sizes.where("size > 0").groupBy(ASSET, "size", "day").agg(F.sum("d").alias("d")).where("d != 0")
    in_order = Window.partitionBy(ASSET, "size").orderBy("day")
    levels = changes.select(ASSET, "size", "day", F.sum("d").over(in_order).alias("n"),
                            F.lead("day").over(in_order).alias("until")).where("n > 0")
    lasting = F.sequence("day", F.coalesce(F.date_sub("until", 1), "last"))
    daily = levels.join(spans.select(ASSET, "last"), ASSET).select(ASSET, "size", "n", F.explode(lasting).alias("day"))
    larger = F.coalesce(F.sum("n").over(Window.partitionBy(ASSET, "day").orderBy(F.desc("size"))
                                        .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    in_top = F.least(F.col("n"), F.greatest(F.lit(k) - larger, F.lit(0)))
    totals = (daily.withColumn("in_top", in_top).groupBy(ASSET, "day")
              .agg(F.sum("n").alias("holders"), F.sum(F.col("n") * F.col("size")).alias("tokens"),
                   F.sum(F.col("in_top") * F.col("size")).alias("top")))
    spine = spans.select(ASSET, F.explode(F.sequence("first", "last")).alias("day"))
    zero = F.lit(0).cast("long")
    return spine.join(totals, [ASSET, "day"], "left").select(
        ASSET, "day", F.coalesce("holders", zero).alias("holders"), F.coalesce("tokens", zero).alias("tokens"),
        (F.col("top") / F.col("tokens")).alias(f"top{k}_share"))


def resale_profits(nft_events: DataFrame) -> DataFrame:
    """One row per sale of a token whose seller had bought it in the token's event before: both
    prices in STX and the difference.

    Sellers who minted a token or were given it paid no price, so their sales are left out.
    """
    events = clean_nft_events(nft_events, ASSET, "token_id", "block_height", "sender", "recipient", "price")
    token = Window.partitionBy(ASSET, "token_id").orderBy("block_height", "event_id")
    before = F.lag(F.struct("block_height", "recipient", "price")).over(token)
    resold = events.withColumn("before", before).where(
        F.col("price").isNotNull() & F.col("before.price").isNotNull() & (F.col("before.recipient") == F.col("sender")))
    return resold.select(
        "event_id", ASSET, "token_id", F.col("sender").alias("seller"), F.col("before.block_height").alias("bought_height"),
        F.col("block_height").alias("sold_height"), (F.col("before.price") / 1e6).alias("bought"),
        (F.col("price") / 1e6).alias("sold"), ((F.col("price") - F.col("before.price")) / 1e6).alias("profit"))


def circular_trading(nft_events: DataFrame) -> DataFrame:
    """Per collection with sales: how many, and how much of their volume in STX, went back to someone who had sold the
    same token before, or to the seller.

    Each sale stands once under its seller and once under its buyer, so a party's own sales of a token meet
    what it buys of it, and no list of earlier sellers is gathered.
    """
    sales = clean_nft_events(nft_events.where(F.col("price").isNotNull()), ASSET, "token_id", "block_height", "sender", "recipient", "price")
    sides = sales.select(ASSET, "token_id", "price", F.struct("block_height", "event_id").alias("at"), F.explode(F.array(
        F.struct(F.col("sender").alias("party"), F.lit(True).alias("sold"), F.lit(None).cast("boolean").alias("own")),
        F.struct(F.col("recipient").alias("party"), F.lit(False).alias("sold"), (F.col("sender") == F.col("recipient")).alias("own")))).alias("side")).select("*", "side.*")
    first_sold = F.min(F.when(F.col("sold"), F.col("at"))).over(Window.partitionBy(ASSET, "token_id", "party"))
    bought = sides.withColumn("circular", F.coalesce(F.col("own") | (F.col("party").isNotNull() & (first_sold < F.col("at"))), F.lit(False)))
    price = F.col("price").cast("decimal(38,0)")
    stx = lambda of: F.coalesce(F.sum(of).cast("double") / 1e6, F.lit(0.0))
    totals = bought.where("not sold").groupBy(ASSET).agg(
        F.count("*").alias("sales"), F.count_if("circular").alias("circular_sales"), stx(price).alias("volume"),
        stx(F.when(F.col("circular"), price)).alias("circular_volume"))
    return totals.withColumn("circular_share", F.try_divide("circular_volume", "volume"))


def supply(nft_events: DataFrame) -> DataFrame:
    """One row: tokens in existence, mints minus burns over canonical events."""
    t = F.col("asset_event_type")
    return clean_nft_events(nft_events, "asset_event_type").agg((F.count_if(t == "mint") - F.count_if(t == "burn")).alias("supply"))


def popular(nft_events: DataFrame, k: int = 20) -> DataFrame:
    """(rank, asset_identifier, events): the k collections with the most canonical events."""
    counts = clean_nft_events(nft_events, ASSET).groupBy(ASSET).agg(F.count("*").alias("events"))
    return top_k(counts, [F.desc("events"), F.asc(ASSET)], k).select("rank", ASSET, "events")


def top_k(df: DataFrame, order: list, k: int) -> DataFrame:
    """The first k rows in ``order`` with rank 1..k; a distributed top-k, then a k-row window."""
    top = df.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def leaderboard(ranked: DataFrame, value_col: str, value_name: str = "value", with_contract: bool = True) -> DataFrame:
    """(rank, name, value, contract) rows with the identifier split into contract and name."""
    contract, name = split_asset_id(ASSET)
    cols = [F.col("rank"), name.alias("name"), F.col(value_col).alias(value_name)]
    if with_contract:
        cols.append(contract.alias("contract"))
    return ranked.select(*cols)


def cheapest_first(floors: DataFrame, k: int) -> DataFrame:
    """Leaderboard of the k lowest floors, listed from dearest to cheapest."""
    cheap = floors.orderBy(F.asc("floor"), F.asc(ASSET)).limit(k)
    listed = cheap.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("floor"), F.asc(ASSET))).cast("int"))
    return leaderboard(listed, "floor", "floor", with_contract=False)


def collection_figures(nft_events: DataFrame, blocks: DataFrame, tip: int, day: dt.date, span: int = 100) -> DataFrame:
    """One row per collection with all that the leaderboards rank by, from a single read of the events.

    volume and mints cover the ``span`` + 1 heights up to ``tip``; m1, m0 and floor are the mints of ``day`` and of the
    day before and the lowest positive price of ``day``; holders counts those at its end, and seen tells whether the
    collection had events by then; events and supply cover everything.  Figures are folded by token, then by
    holder, then by collection, so a large collection is spread over many tasks.
    """
    events = with_canonical_time(clean_nft_events(nft_events, ASSET, "token_id", "block_height", "asset_event_type", "recipient", "price"),
                                 blocks, how="left").withColumn("day", epoch_day("burn_block_time"))
    kind, recent, on = F.col("asset_event_type"), F.col("block_height").between(tip - span, tip), F.col("day") == date_lit(day)
    by_then, before = F.col("day") <= date_lit(day), F.col("day") == F.date_sub(date_lit(day), 1)
    last = F.max(F.when(by_then, F.struct("block_height", "event_id", _holder().alias("h"))))["h"]
    tokens = events.groupBy(ASSET, "token_id").agg(
        F.count("*").alias("events"), F.sum(F.when(recent, F.col("price").cast("decimal(38,0)"))).alias("volume"),
        F.count_if(recent & (kind == "mint")).alias("mints"), F.count_if(on & (kind == "mint")).alias("m1"),
        F.count_if(before & (kind == "mint")).alias("m0"), F.min(F.when(on & (F.col("price") > 0), F.col("price"))).alias("floor"),
        (F.count_if(kind == "mint") - F.count_if(kind == "burn")).alias("supply"), F.max(by_then).alias("seen"), last.alias("holder"))
    sums = [F.sum(c).alias(c) for c in ("events", "volume", "mints", "m1", "m0", "supply")] + [F.min("floor").alias("floor"), F.max("seen").alias("seen")]
    per = tokens.groupBy(ASSET, "holder").agg(*sums).groupBy(ASSET).agg(*sums, F.count("holder").alias("holders"))
    return per.withColumns({"volume": F.col("volume").cast("double") / 1e6, "floor": F.col("floor") / 1e6})


def recent_leaders(nft_events: DataFrame, metric: str, span: int = 100, k: int = 10) -> DataFrame:
    """Collections ranked by sale volume ('volume') or by mints ('mints') over the newest
    span + 1 heights of the table."""
    tip = nft_events.agg(F.max("block_height")).scalar()
    ev = clean_nft_events(nft_events.where(F.col("block_height").between(tip - span, tip)),
                          ASSET, "asset_event_type", "price")
    if metric == "volume":
        value = F.sum(F.when(F.col("price").isNotNull(), F.col("price").cast("decimal(38,0)"))).cast("double") / 1e6
    else:
        value = F.count_if(F.col("asset_event_type") == "mint").cast("double")
    per = ev.groupBy(ASSET).agg(value.alias("value")).where(F.col("value") > 0)
    return leaderboard(top_k(per, [F.desc("value"), F.asc(ASSET)], k), "value")


def mint_growth(dated: DataFrame, day: dt.date, k: int = 10) -> DataFrame:
    """Collections with mints on ``day`` ranked by percentage growth from the day before."""
    d, d0 = date_lit(day), F.date_sub(date_lit(day), 1)
    mints = dated.where((F.col("asset_event_type") == "mint") & F.col("day").between(d0, d))
    return growth_board(mints.groupBy(ASSET).agg(F.count_if(F.col("day") == d).alias("m1"),
                                                 F.count_if(F.col("day") == d0).alias("m0")), k)


def growth_board(per: DataFrame, k: int) -> DataFrame:
    """Leaderboard by growth from ``m0`` mints on one day to ``m1`` (at least one) on the next."""
    per = per.where(F.col("m1") > 0)
    pct = round_half_even(F.try_divide((F.col("m1") - F.col("m0")).cast("double"), F.col("m0").cast("double")) * 100, 3)
    ranked = top_k(per.withColumn("percentage", pct), [F.desc_nulls_last("percentage"), F.asc(ASSET)], k)
    contract, name = split_asset_id(ASSET)
    return ranked.select("rank", name.alias("name"), "percentage", contract.alias("contract"),
                         F.col(ASSET).alias("asset"))
