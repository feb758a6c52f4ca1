"""Normalise landed API responses (one row per fetch in ``payloads``) into tables.

A response is *usable* when its status is 200 and its body parses; "latest" means the
newest ``fetched_at``, ties going to the largest ``payload_id``.  Choosing the latest
response is an aggregate (``max_by``) per resource id, so it never needs a sort.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerscope.functions import millis_to_seconds, parse_percent, scale_units

MARKET_CHART = ("struct<prices:array<array<double>>, market_caps:array<array<double>>,"
                " total_volumes:array<array<double>>>")
COIN_DETAILS = "struct<market_data:struct<ath:map<string,double>, ath_change_percentage:map<string,double>>>"
SOCIAL = ("struct<data:array<struct<galaxy_score:double, alt_rank:bigint, alt_rank_30d:bigint, price:double,"
          " timeSeries:array<struct<time:bigint, galaxy_score:double, alt_rank:bigint>>>>>")
NODE_INFO = "struct<chain_tip_height:bigint, burn_block_height:bigint>"
CYCLE = ("struct<cycleStartHeight:bigint, cycleEndHeight:bigint, currentHeight:bigint, totalStackers:bigint,"
         " totalStacked:bigint, minimumThreshold:bigint, historicalPrices:map<string,struct<stx:double>>,"
         " cumulativeStacked:array<struct<x:bigint, y:bigint>>>")
CYCLE_REWARDS = "map<string,struct<total_amount:bigint>>"
# Column-major report: named arrays under ``columns`` plus an optional redirect (text or list).
MEMPOOL_REPORT = "struct<columns:struct<ts:array<bigint>, value:array<double>>>"

# Metric names of the three market-chart arrays.
MARKET_METRICS = (("prices", "price"), ("market_caps", "market_cap"), ("total_volumes", "total_volume"))



def _newest() -> Column:
    return F.struct("fetched_at", "payload_id")


def parses(body: str = "body") -> Column:
    """True when the body is one whole JSON text, of any size and with repeated keys allowed.

    As the only element of a list, it can be neither cut off nor followed by anything else.
    """
    return F.coalesce(F.json_array_length(F.concat(F.lit("["), F.col(body), F.lit("]"))) == 1, F.lit(False))


def usable(payloads: DataFrame, resource: str, resource_id: str | None = None,
           check: Column | None = None) -> DataFrame:
    """Fetches of ``resource`` with status 200 whose body passes ``check`` (default: parses).

    Repeated rows stay: every caller picks a newest or first value, which copies do not change.
    """
    rows = payloads.where((F.col("resource") == resource) & (F.col("status") == 200))
    if resource_id is not None:
        rows = rows.where(F.col("resource_id") == resource_id)
    return rows.where(check if check is not None else parses())


def latest_per_id(rows: DataFrame) -> DataFrame:
    """The newest fetch per resource_id (ties: largest payload_id)."""
    cols = rows.columns
    best = F.max_by(F.struct(*cols), _newest()).alias("p")
    return rows.groupBy("resource_id").agg(best).select("p.*")


def latest(rows: DataFrame) -> DataFrame:
    """The single newest fetch among ``rows`` (zero or one row)."""
    return rows.agg(F.max_by(F.struct(*rows.columns), _newest()).alias("p")).where(
        F.col("p").isNotNull()).select("p.*")


def market_chart_points(charts: DataFrame) -> DataFrame:
    """(asset, metric, ts, value, fetched_at, payload_id, pos) for every complete pair."""
    doc = charts.select(F.col("resource_id").alias("asset"), "fetched_at", "payload_id",
                        F.from_json("body", MARKET_CHART).alias("d"))
    arrays = F.array(*[F.struct(F.lit(metric).alias("metric"), F.col(f"d.{field}").alias("pairs"))
                       for field, metric in MARKET_METRICS])
    per_metric = doc.select("asset", "fetched_at", "payload_id", F.explode(arrays).alias("m"))
    pts = per_metric.select("asset", "fetched_at", "payload_id", F.col("m.metric").alias("metric"),
                            F.posexplode("m.pairs").alias("pos", "pair"))
    ms, val = F.get(F.col("pair"), 0), F.get(F.col("pair"), 1)
    return (pts.where(ms.isNotNull() & val.isNotNull())
            .select("asset", "metric", millis_to_seconds(ms).alias("ts"), val.alias("value"),
                    "fetched_at", "payload_id", "pos"))


def market_chart_rows(payloads: DataFrame) -> DataFrame:
    """(asset, metric, ts, value): one value per asset, metric and second, from the newest
    fetch that holds it."""
    pts = market_chart_points(usable(payloads, "market_chart"))
    pick = F.max_by("value", F.struct("fetched_at", "payload_id", "pos"))
    return pts.groupBy("asset", "metric", "ts").agg(pick.alias("value"))


def latest_market_table(payloads: DataFrame, asset: str) -> DataFrame:
    """(asset, ts, price, market_cap, volume) from the newest usable chart of ``asset``,
    keeping seconds present in all three arrays."""
    chart = latest(usable(payloads, "market_chart", asset))
    pts = market_chart_points(chart)
    per_ts = pts.groupBy("asset", "ts").pivot("metric", [m for _, m in MARKET_METRICS]).agg(
        F.max_by("value", "pos"))
    return per_ts.where(F.col("price").isNotNull() & F.col("market_cap").isNotNull()
                        & F.col("total_volume").isNotNull()).select(
        "asset", "ts", "price", "market_cap", F.col("total_volume").alias("volume"))


def price_points(payloads: DataFrame, asset: str = "stx") -> DataFrame:
    """(unix_timestamp, price_usd, fetched_at, payload_id, pos) from every usable chart."""
    pts = market_chart_points(usable(payloads, "market_chart", asset)).where(F.col("metric") == "price")
    return pts.select(F.col("ts").alias("unix_timestamp"), F.col("value").alias("price_usd"),
                      "fetched_at", "payload_id", "pos")


def first_seen_prices(points: DataFrame) -> DataFrame:
    """(unix_timestamp, price_usd) taken from the earliest fetch that holds each timestamp
    (ties: smallest payload_id, then first in the array)."""
    first = F.min_by("price_usd", F.struct("fetched_at", "payload_id", "pos"))
    return points.groupBy("unix_timestamp").agg(first.alias("price_usd"))


def column_pairs(report: DataFrame, schema: str = MEMPOOL_REPORT) -> DataFrame:
    """Transpose a column-major report: (fetched_at, payload_id, position, ts, value) for
    every position present in both arrays, in array order."""
    doc = report.select("fetched_at", "payload_id", F.from_json("body", schema).alias("d"))
    n = F.least(F.size(F.coalesce("d.columns.ts", F.array())), F.size(F.coalesce("d.columns.value", F.array())))
    return doc.select("fetched_at", "payload_id", F.posexplode(
        F.arrays_zip(F.slice(F.coalesce("d.columns.ts", F.array()), 1, n),
                     F.slice(F.coalesce("d.columns.value", F.array().cast("array<double>")), 1, n))
    ).alias("position", "z")).select("fetched_at", "payload_id", "position",
                                     F.col("z").getField("0").alias("ts"),
                                     F.col("z").getField("1").alias("value"))


def social_latest(payloads: DataFrame) -> DataFrame:
    """The first data element of the newest usable social response (zero or one row)."""
    doc = latest(usable(payloads, "social")).select(F.from_json("body", SOCIAL).alias("d"))
    return doc.select(F.get(F.col("d.data"), 0).alias("s")).where(F.col("s").isNotNull())


def social_spot(payloads: DataFrame) -> DataFrame:
    """One row: galaxy score, alt rank and 30-day alt rank (all null without a response)."""
    s = social_latest(payloads)
    return s.agg(F.first("s.galaxy_score").alias("galaxy_score"), F.first("s.alt_rank").alias("alt_rank"),
                 F.first("s.alt_rank_30d").alias("alt_rank_30d"))


def social_history(payloads: DataFrame) -> DataFrame:
    """(time, galaxy_score, alt_rank) per distinct time; a repeated time keeps its later element."""
    pts = social_latest(payloads).select(F.posexplode("s.timeSeries").alias("pos", "p"))
    return pts.groupBy(F.col("p.time").alias("time")).agg(
        F.max_by("p.galaxy_score", "pos").alias("galaxy_score"), F.max_by("p.alt_rank", "pos").alias("alt_rank"))


def cycle_document(payloads: DataFrame, cycle_no: Column | int) -> DataFrame:
    """The newest usable cycle document of one cycle, parsed (zero or one row)."""
    rows = usable(payloads, "cycle").where(F.col("resource_id").try_cast("int") == cycle_no)
    return latest(rows).select(F.from_json("body", CYCLE).alias("d"))


def stacked_over_time(cycle_doc: DataFrame) -> DataFrame:
    """(ts, stx): cumulative stacked per distinct x, the last element with that x winning."""
    pts = cycle_doc.select(F.posexplode("d.cumulativeStacked").alias("pos", "p"))
    return pts.groupBy(F.col("p.x").alias("ts")).agg(
        scale_units(F.max_by("p.y", "pos")).alias("stx"))


def cycle_reward_rows(payloads: DataFrame) -> DataFrame:
    """(cycle_no, burn_block_height, btc) from the newest usable reward map of each cycle."""
    # Ids are numbers: "7" and "07" name the same cycle.
    rows = (usable(payloads, "cycle_rewards").withColumn("resource_id", F.col("resource_id").try_cast("int"))
            .where(F.col("resource_id").isNotNull()))
    newest = latest_per_id(rows)
    entries = newest.select(F.col("resource_id").alias("cycle_no"),
                            F.explode(F.from_json("body", CYCLE_REWARDS)).alias("k", "v"))
    return entries.select("cycle_no", F.col("k").try_cast("bigint").alias("burn_block_height"),
                          F.col("v.total_amount").alias("total_amount")).where(
        F.col("burn_block_height").isNotNull())


def quoted_yields(payloads: DataFrame) -> DataFrame:
    """(payload_id, fetched_at, percent): the yearly stacking yield of every good response, once each.

    Text that is not a percentage, such as ``-.-%``, is skipped.
    """
    return usable(payloads, "stacking_apy", check=F.col("body").rlike("^[0-9]+([.][0-9]+)?%$")).select(
        "payload_id", "fetched_at", parse_percent("body").alias("percent")).distinct()


def resolve_resources(requested: DataFrame, payloads: DataFrame, strict: bool = False) -> DataFrame:
    """(resource, resource_id, status, body): the newest fetch per requested pair.

    Non-200 responses give a null body; a pair never fetched gives null status and body.
    In strict mode a 404 fails the job.
    """
    newest = payloads.groupBy("resource", "resource_id").agg(
        F.max_by(F.struct("status", "body"), _newest()).alias("p"))
    out = requested.join(newest, ["resource", "resource_id"], "left").select(
        "resource", "resource_id", F.col("p.status").alias("status"),
        F.when(F.col("p.status") == 200, F.col("p.body")).alias("body"))
    if strict:
        # A filter is always evaluated, so a 404 anywhere stops the job.
        out = out.where(F.when(F.col("status") == 404, F.raise_error(F.concat(
            F.lit("resource not found: "), F.col("resource"), F.lit("/"), F.col("resource_id"))))
            .otherwise(F.lit(True)))
    return out


def spot_quotes(payloads: DataFrame) -> DataFrame:
    """One row of the newest market and node quotes: all-time high, distance from it,
    circulating supply, tip heights and fee rate."""
    from ledgerscope.functions import round_half_even
    coin = latest(usable(payloads, "coin_details")).select(F.from_json("body", COIN_DETAILS).alias("d"))
    node = latest(usable(payloads, "node_info")).select(F.from_json("body", NODE_INFO).alias("d"))
    supply = latest(usable(payloads, "supply", check=F.col("body").try_cast("double").isNotNull()))
    fee = latest(usable(payloads, "fee_rate", check=F.col("body").try_cast("bigint").isNotNull()))
    parts = [
        _one(coin, F.col("d.market_data.ath")["usd"], "ath"),
        _one(coin, round_half_even(F.col("d.market_data.ath_change_percentage")["usd"], 2), "perc_from_ath"),
        _one(supply, round_half_even(F.col("body").try_cast("double"), 3), "circulating_supply"),
        _one(node, F.col("d.chain_tip_height"), "chain_tip_height"),
        _one(node, F.col("d.burn_block_height"), "burn_block_height"),
        _one(fee, F.col("body").try_cast("bigint"), "fee_rate"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.crossJoin(p)
    return out


def _one(df: DataFrame, expr: Column, name: str) -> DataFrame:
    """A one-row aggregate: the value of ``expr`` in the (at most one) row of ``df``."""
    return df.agg(F.first(expr).alias(name))
