"""NFT jobs: volumes, floors, holders, supply history and collection leaderboards."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerscope import schemas
from ledgerscope.operators import nft
from ledgerscope.operators.temporal import as_date, date_lit
from ledgerscope.plans.common import last_day, ledger, max_value, publish_root, state_root
from ledgerscope.sinks import history_insert_if_absent, write_keyed_json, write_long_keyed_json, write_table

POPULAR_K = 20
BOARD_K = 10


def _dated(spark, base):
    lg = ledger(spark, base)
    return nft.dated_events(lg.nft_events, lg.blocks)


def _run_date(spark, base, run_date) -> dt.date:
    """The given date, else the newest day with NFT events, else (without events) the epoch."""
    if run_date is not None:
        return as_date(run_date)
    lg = ledger(spark, base)
    return nft.newest_day(lg.nft_events, lg.blocks) or dt.date(1970, 1, 1)


def nft_trade_volume_per_block_job(spark: SparkSession, base: str, publish: bool = True) -> DataFrame:
    """NFT sale volume in STX per block height; published as one keyed document, written in parts."""
    out = nft.volume_per_block(ledger(spark, base).nft_events)
    if publish:
        rows = f"{publish_root(spark, base)}/nft_volume_per_block_rows"
        write_table(out, rows)
        out = spark.read.schema(out.schema).parquet(rows)
        write_long_keyed_json(out, "block_height", "volume", f"{publish_root(spark, base)}/nft_volume_per_block")
    return out


def nft_trade_volume_per_day_job(spark: SparkSession, base: str) -> DataFrame:
    """NFT sale volume in STX per UTC day of block time."""
    lg = ledger(spark, base)
    return nft.volume_per_day(nft.volume_per_block(lg.nft_events), lg.blocks)


def nft_daily_floor_job(spark: SparkSession, base: str) -> DataFrame:
    """Lowest positive sale price per collection and day."""
    return nft.daily_floor(_dated(spark, base))


def nft_collection_daily_stats_job(spark: SparkSession, base: str) -> DataFrame:
    """Per collection and day: mints, transfers, burns, sales, volume and floor."""
    return nft.collection_daily_stats(_dated(spark, base))


def nft_holders_daily_job(spark: SparkSession, base: str) -> DataFrame:
    """Distinct holders per collection at the end of each day."""
    lg = ledger(spark, base)
    return nft.holders_daily(nft.dated_events(lg.nft_events, lg.blocks), nft.collection_spans(lg.nft_events, lg.blocks))


def nft_supply_history_job(spark: SparkSession, base: str, run_date: dt.date | None = None,
                           history: str | None = None) -> DataFrame:
    """Tokens in existence now, added to the daily supply history only when the run date is
    not stored yet (the first value of a day wins); returns the history after the run.

    The current number is also published as a table of its own, replaced on every run."""
    lg = ledger(spark, base)
    d = as_date(run_date) if run_date is not None else last_day(lg.blocks.where("canonical")) or dt.date(1970, 1, 1)
    path = history or f"{state_root(spark, base)}/nft_supply_history"
    current = f"{publish_root(spark, base)}/nfts_in_existence"
    write_table(nft.supply(lg.nft_events).select(date_lit(d).alias("day"), F.col("supply").cast("long")), current)
    today = spark.read.schema(schemas.SUPPLY_HISTORY).parquet(current)
    return history_insert_if_absent(spark, path, today, ["day"], schemas.SUPPLY_HISTORY)


def popular_nft_collections_job(spark: SparkSession, base: str, k: int = POPULAR_K) -> DataFrame:
    """The k collections with the most events; the asset list of the holder and floor boards."""
    return nft.popular(ledger(spark, base).nft_events, k)


def top_nfts_by_trade_volume_job(spark: SparkSession, base: str) -> DataFrame:
    """The ten collections with the highest sale volume over the newest 101 heights."""
    return nft.recent_leaders(ledger(spark, base).nft_events, "volume", k=BOARD_K)


def top_nfts_by_mints_job(spark: SparkSession, base: str) -> DataFrame:
    """The ten collections with the most mints over the newest 101 heights."""
    return nft.recent_leaders(ledger(spark, base).nft_events, "mints", k=BOARD_K)


def fastest_growing_nfts_job(spark: SparkSession, base: str, run_date: dt.date | None = None) -> DataFrame:
    """The ten collections whose mints grew most from the previous day to the run date
    (default: the newest day with NFT events)."""
    dated = _dated(spark, base)
    return nft.mint_growth(dated, _run_date(spark, base, run_date), BOARD_K)


def _popular_assets(spark, base, k):
    return nft.popular(ledger(spark, base).nft_events, k).select(nft.ASSET)


def top_nfts_by_holders_job(spark: SparkSession, base: str, run_date: dt.date | None = None,
                            k: int = POPULAR_K) -> DataFrame:
    """Among the popular collections, the ten with the most holders at the end of the run date."""
    dated = _dated(spark, base)
    d = _run_date(spark, base, run_date)
    held = nft.holders_at(dated, d).join(_popular_assets(spark, base, k), nft.ASSET, "left_semi")
    ranked = nft.top_k(held, [F.desc("holders"), F.asc(nft.ASSET)], BOARD_K)
    return nft.leaderboard(ranked, "holders")


def nft_holder_concentration_job(spark: SparkSession, base: str, run_date: dt.date | None = None,
                                 k: int = BOARD_K) -> DataFrame:
    """Per collection at the end of the run date (default: the newest day with NFT events):
    holders, tokens held and the share of those tokens held by the ten largest holders."""
    dated = _dated(spark, base)
    d = _run_date(spark, base, run_date)
    return nft.holder_concentration(dated, d, k)


def _floors_on(spark, base, run_date, k):
    dated = _dated(spark, base)
    d = _run_date(spark, base, run_date)
    floors = nft.daily_floor(dated.where(F.col("day") == date_lit(d)))
    return floors.join(_popular_assets(spark, base, k), nft.ASSET, "left_semi")


def most_expensive_nfts_job(spark: SparkSession, base: str, run_date: dt.date | None = None,
                            k: int = POPULAR_K) -> DataFrame:
    """Among the popular collections, the ten with the highest positive floor on the run date."""
    ranked = nft.top_k(_floors_on(spark, base, run_date, k), [F.desc("floor"), F.asc(nft.ASSET)], BOARD_K)
    return nft.leaderboard(ranked, "floor", "floor")


def cheapest_nfts_job(spark: SparkSession, base: str, run_date: dt.date | None = None,
                      k: int = POPULAR_K) -> DataFrame:
    """Among the popular collections, the ten with the lowest positive floor on the run date,
    listed from dearest to cheapest."""
    return nft.cheapest_first(_floors_on(spark, base, run_date, k), BOARD_K)


def nft_holder_concentration_daily_job(spark: SparkSession, base: str, k: int = BOARD_K) -> DataFrame:
    """Per collection and day: holders, tokens held and the share held by the ten largest holders."""
    lg = ledger(spark, base)
    return nft.concentration_daily(nft.dated_events(lg.nft_events, lg.blocks), nft.collection_spans(lg.nft_events, lg.blocks), k)


def nft_resale_profits_job(spark: SparkSession, base: str) -> DataFrame:
    """What each reseller of a token paid for it, what it sold for and the difference."""
    return nft.resale_profits(ledger(spark, base).nft_events)


def nft_circular_trading_job(spark: SparkSession, base: str) -> DataFrame:
    """How much of each collection's sale volume comes from tokens going back to an earlier seller."""
    return nft.circular_trading(ledger(spark, base).nft_events)


def nft_dashboard_documents_job(spark: SparkSession, base: str, run_date: dt.date | None = None, k: int = POPULAR_K) -> DataFrame:
    """Publish the NFT page: the six leaderboards and the number of tokens in existence.

    Each dataset becomes one JSON document, keyed by name, that replaces the last one, also when a board
    is empty.  Of equal names on a board the lowest placed stays.  Returns the rows of all documents.

    The events are read for their newest day and height, and once more for one row of figures per collection;
    every board is drawn from those rows.
    """
    root, lg = f"{publish_root(spark, base)}/nft_dashboard", ledger(spark, base)
    d, tip = _run_date(spark, base, run_date), max_value(lg.nft_events, "block_height") or 0
    figures = nft.collection_figures(lg.nft_events, lg.blocks, tip, d)
    write_table(figures, f"{root}/collections")
    figures = spark.read.schema(figures.schema).parquet(f"{root}/collections")
    known = figures.join(nft.top_k(figures, [F.desc("events"), F.asc(nft.ASSET)], k).select(nft.ASSET), nft.ASSET, "left_semi")
    no_contract = F.lit(None).cast("string").alias("contract")

    def board(rows: DataFrame, value: str) -> DataFrame:
        return nft.leaderboard(nft.top_k(rows, [F.desc(value), F.asc(nft.ASSET)], BOARD_K), value)

    boards = {
        "top_by_tradevol_last100": (board(figures.where("volume > 0"), "volume"), "value"),
        "top_by_mints_last100": (board(figures.where("mints > 0"), "mints"), "value"),
        "fastest_growing": (nft.growth_board(figures, BOARD_K), "percentage"),
        "top_by_holders": (board(known.where("seen"), "holders"), "value"),
        "top_10_most_expensive": (board(known.where("floor is not null"), "floor"), "value"),
        "top_10_cheapest": (nft.cheapest_first(known.where("floor is not null"), BOARD_K).withColumn("contract", no_contract), "floor"),
        "in_existence_now": (figures.agg(F.coalesce(F.sum("supply"), F.lit(0)).alias("supply")).select(
            F.lit(1).alias("rank"), F.lit("result").alias("name"), "supply", no_contract), "supply"),
    }
    rows = None
    for dataset, (board, value) in boards.items():
        entry = F.max_by(F.struct(F.col(value).cast("double").alias("value"), "contract"), "rank").alias("entry")
        part = board.groupBy(F.lit(dataset).alias("dataset"), "name").agg(entry).select("dataset", "name", "entry.*")
        rows = part if rows is None else rows.unionByName(part)
    write_table(rows, f"{root}/rows")
    rows = spark.read.schema(rows.schema).parquet(f"{root}/rows")
    for dataset in boards:
        entries = rows.where(F.col("dataset") == dataset).select("name", F.struct("value", "contract").alias("entry"))
        write_keyed_json(entries, "name", "entry", f"{root}/{dataset}")
    return rows


_DATED = """e AS (SELECT DISTINCT ON (event_id) * FROM nft_events WHERE canonical),
de AS (SELECT e.*, DATE '1970-01-01' + CAST(b.burn_block_time // 86400 AS INTEGER) AS day
       FROM e JOIN blocks b ON b.block_height = e.block_height AND b.canonical)"""
_NAME = """CASE WHEN strpos(asset_identifier, '.') > 0 THEN split_part(asset_identifier, '.', 2)
            ELSE asset_identifier END AS name"""
_CONTRACT = "split_part(asset_identifier, '.', 1) AS contract"

NFT_TRADE_VOLUME_PER_BLOCK_SQL = """
SELECT block_height, CAST(sum(price) AS DOUBLE) / 1e6 AS volume
FROM (SELECT DISTINCT ON (event_id) * FROM nft_events WHERE canonical) WHERE price IS NOT NULL GROUP BY 1
"""

NFT_TRADE_VOLUME_PER_DAY_SQL = """
WITH v AS (SELECT block_height, CAST(sum(price) AS DOUBLE) / 1e6 AS volume
           FROM (SELECT DISTINCT ON (event_id) * FROM nft_events WHERE canonical) WHERE price IS NOT NULL GROUP BY 1)
SELECT DATE '1970-01-01' + CAST(b.burn_block_time // 86400 AS INTEGER) AS day,
       CAST(sum(CAST(volume AS DECIMAL(38,6))) AS DOUBLE) AS volume
FROM v JOIN blocks b ON b.block_height = v.block_height AND b.canonical GROUP BY 1
"""

NFT_DAILY_FLOOR_SQL = f"""WITH {_DATED}
SELECT asset_identifier, day, min(price) / 1e6 AS floor FROM de WHERE price > 0 GROUP BY 1, 2
"""

NFT_COLLECTION_DAILY_STATS_SQL = f"""WITH {_DATED}
SELECT asset_identifier, day, count(*) FILTER (WHERE asset_event_type = 'mint') AS mints,
       count(*) FILTER (WHERE asset_event_type = 'transfer') AS transfers,
       count(*) FILTER (WHERE asset_event_type = 'burn') AS burns, count(price) AS sales,
       coalesce(CAST(sum(price) AS DOUBLE) / 1e6, 0.0) AS volume, min(price) FILTER (WHERE price > 0) / 1e6 AS floor
FROM de GROUP BY 1, 2
"""

NFT_HOLDERS_DAILY_SQL = f"""WITH {_DATED},
spine AS (SELECT asset_identifier, CAST(x AS DATE) AS day FROM
          (SELECT asset_identifier, min(day) AS f FROM de GROUP BY 1) a,
          generate_series(a.f, (SELECT max(day) FROM de), INTERVAL 1 DAY) g(x)),
st AS (SELECT s.asset_identifier, s.day, e.token_id,
              arg_max_null(CASE WHEN e.asset_event_type <> 'burn' THEN e.recipient END, (e.block_height, e.event_id)) AS h
       FROM spine s JOIN de e ON e.asset_identifier = s.asset_identifier AND e.day <= s.day
       GROUP BY 1, 2, 3)
SELECT s.asset_identifier, s.day, CAST(count(DISTINCT st.h) AS BIGINT) AS holders
FROM spine s LEFT JOIN st USING (asset_identifier, day) GROUP BY 1, 2
"""

POPULAR_NFT_COLLECTIONS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, asset_identifier) AS INTEGER) AS rank, asset_identifier,
       count(*) AS events
FROM (SELECT DISTINCT ON (event_id) * FROM nft_events WHERE canonical) GROUP BY asset_identifier
ORDER BY rank LIMIT 20
"""

_RECENT = """r AS (SELECT * FROM (SELECT DISTINCT ON (event_id) * FROM nft_events WHERE canonical)
       WHERE block_height BETWEEN (SELECT max(block_height) FROM nft_events) - 100
                              AND (SELECT max(block_height) FROM nft_events))"""

TOP_NFTS_BY_TRADE_VOLUME_SQL = f"""WITH {_RECENT},
v AS (SELECT asset_identifier, CAST(sum(price) AS DOUBLE) / 1e6 AS value FROM r WHERE price IS NOT NULL GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY value DESC, asset_identifier) AS INTEGER) AS rank,
       {_NAME}, value, {_CONTRACT}
FROM v WHERE value > 0 ORDER BY rank LIMIT 10
"""

TOP_NFTS_BY_MINTS_SQL = f"""WITH {_RECENT},
v AS (SELECT asset_identifier, CAST(count(*) FILTER (WHERE asset_event_type = 'mint') AS DOUBLE) AS value
      FROM r GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY value DESC, asset_identifier) AS INTEGER) AS rank,
       {_NAME}, value, {_CONTRACT}
FROM v WHERE value > 0 ORDER BY rank LIMIT 10
"""

FASTEST_GROWING_NFTS_SQL = f"""WITH {_DATED},
d AS (SELECT max(day) AS d FROM de),
m AS (SELECT asset_identifier, count(*) FILTER (WHERE day = d.d) AS m1, count(*) FILTER (WHERE day = d.d - 1) AS m0
      FROM de, d WHERE asset_event_type = 'mint' GROUP BY 1),
p AS (SELECT asset_identifier, CASE WHEN m0 = 0 THEN NULL ELSE round_even((m1 - m0) / m0 * 100 * 1000, 0) / 1000 END
             AS percentage FROM m WHERE m1 > 0)
SELECT CAST(row_number() OVER (ORDER BY percentage DESC NULLS LAST, asset_identifier) AS INTEGER) AS rank,
       {_NAME}, percentage, {_CONTRACT}, asset_identifier AS asset
FROM p ORDER BY rank LIMIT 10
"""

_POPULAR = """pop AS (SELECT asset_identifier FROM (SELECT DISTINCT ON (event_id) * FROM nft_events WHERE canonical)
                 GROUP BY 1 ORDER BY count(*) DESC, asset_identifier LIMIT 20)"""

TOP_NFTS_BY_HOLDERS_SQL = f"""WITH {_DATED}, {_POPULAR},
d AS (SELECT max(day) AS d FROM de),
t AS (SELECT asset_identifier, token_id,
             arg_max_null(CASE WHEN asset_event_type <> 'burn' THEN recipient END, (block_height, event_id)) AS h
      FROM de, d WHERE de.day <= d.d GROUP BY 1, 2),
h AS (SELECT asset_identifier, count(DISTINCT h) AS holders FROM t WHERE asset_identifier IN (SELECT * FROM pop) GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY holders DESC, asset_identifier) AS INTEGER) AS rank,
       {_NAME}, holders AS value, {_CONTRACT}
FROM h ORDER BY rank LIMIT 10
"""

_FLOORS = f"""WITH {_DATED}, {_POPULAR},
f AS (SELECT asset_identifier, min(price) / 1e6 AS floor FROM de
      WHERE price > 0 AND day = (SELECT max(day) FROM de) AND asset_identifier IN (SELECT * FROM pop) GROUP BY 1)"""

MOST_EXPENSIVE_NFTS_SQL = f"""{_FLOORS}
SELECT CAST(row_number() OVER (ORDER BY floor DESC, asset_identifier) AS INTEGER) AS rank,
       {_NAME}, floor, {_CONTRACT}
FROM f ORDER BY rank LIMIT 10
"""

CHEAPEST_NFTS_SQL = f"""{_FLOORS},
c AS (SELECT * FROM f ORDER BY floor, asset_identifier LIMIT 10)
SELECT CAST(row_number() OVER (ORDER BY floor DESC, asset_identifier) AS INTEGER) AS rank,
       CASE WHEN strpos(asset_identifier, '.') > 0 THEN split_part(asset_identifier, '.', 2) ELSE asset_identifier END
       AS name, floor
FROM c
"""

NFT_HOLDER_CONCENTRATION_SQL = f"""WITH {_DATED},
d AS (SELECT max(day) AS d FROM de),
t AS (SELECT asset_identifier, token_id,
             arg_max_null(CASE WHEN asset_event_type <> 'burn' THEN recipient END, (block_height, event_id)) AS h
      FROM de, d WHERE de.day <= d.d GROUP BY 1, 2),
c AS (SELECT asset_identifier, h AS holder, count(*) AS tokens FROM t WHERE h IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY asset_identifier ORDER BY tokens DESC, holder) AS rn FROM c)
SELECT asset_identifier, count(*) AS holders, CAST(sum(tokens) AS BIGINT) AS tokens_held,
       CAST(sum(tokens) FILTER (WHERE rn <= 10) AS BIGINT) AS top_holder_tokens,
       sum(tokens) FILTER (WHERE rn <= 10) / sum(tokens) AS top_share
FROM r GROUP BY 1
"""

NFT_HOLDER_CONCENTRATION_DAILY_SQL = f"""WITH {_DATED},
spine AS (SELECT asset_identifier, CAST(x AS DATE) AS day FROM
          (SELECT asset_identifier, min(day) AS f FROM de GROUP BY 1) a,
          generate_series(a.f, (SELECT max(day) FROM de), INTERVAL 1 DAY) g(x)),
st AS (SELECT s.asset_identifier, s.day, e.token_id,
              arg_max_null(CASE WHEN e.asset_event_type <> 'burn' THEN e.recipient END, (e.block_height, e.event_id)) AS h
       FROM spine s JOIN de e ON e.asset_identifier = s.asset_identifier AND e.day <= s.day GROUP BY 1, 2, 3),
c AS (SELECT asset_identifier, day, h, count(*) AS n, row_number() OVER (PARTITION BY asset_identifier, day ORDER BY n DESC) AS r
      FROM st WHERE h IS NOT NULL GROUP BY 1, 2, 3)
SELECT s.asset_identifier, s.day, count(c.h) AS holders, CAST(coalesce(sum(c.n), 0) AS BIGINT) AS tokens,
       sum(c.n) FILTER (WHERE r <= 10) / sum(c.n) AS top10_share
FROM spine s LEFT JOIN c USING (asset_identifier, day) GROUP BY 1, 2
"""

NFT_RESALE_PROFITS_SQL = """
WITH e AS (SELECT DISTINCT ON (event_id) * FROM nft_events WHERE canonical),
p AS (SELECT *, lag(block_height) OVER t AS h0, lag(price) OVER t AS p0, lag(recipient) OVER t AS r0 FROM e
      WINDOW t AS (PARTITION BY asset_identifier, token_id ORDER BY block_height, event_id))
SELECT event_id, asset_identifier, token_id, sender AS seller, h0 AS bought_height, block_height AS sold_height,
       p0 / 1e6 AS bought, price / 1e6 AS sold, (price - p0) / 1e6 AS profit
FROM p WHERE price IS NOT NULL AND p0 IS NOT NULL AND r0 = sender
"""

_BOARDS = (("top_by_tradevol_last100", TOP_NFTS_BY_TRADE_VOLUME_SQL, "value, contract"),
           ("top_by_mints_last100", TOP_NFTS_BY_MINTS_SQL, "value, contract"),
           ("fastest_growing", FASTEST_GROWING_NFTS_SQL, "percentage, contract"),
           ("top_by_holders", TOP_NFTS_BY_HOLDERS_SQL, "value, contract"),
           ("top_10_most_expensive", MOST_EXPENSIVE_NFTS_SQL, "floor, contract"),
           ("top_10_cheapest", CHEAPEST_NFTS_SQL, "floor, NULL"))
NFT_DASHBOARD_DOCUMENTS_SQL = " UNION ALL ".join(
    f"SELECT * FROM (SELECT DISTINCT ON (name) '{dataset}' AS dataset, name, {values} FROM ({sql}) ORDER BY name, rank DESC)"
    for dataset, sql, values in _BOARDS) + """ UNION ALL
SELECT 'in_existence_now', 'result', CAST(count(*) FILTER (WHERE asset_event_type = 'mint')
       - count(*) FILTER (WHERE asset_event_type = 'burn') AS DOUBLE), NULL
FROM (SELECT DISTINCT ON (event_id) * FROM nft_events WHERE canonical)
"""

NFT_CIRCULAR_TRADING_SQL = """
WITH s AS (SELECT DISTINCT ON (event_id) * FROM nft_events WHERE canonical AND price IS NOT NULL),
c AS (SELECT *, coalesce(sender = recipient, false) OR EXISTS (
        SELECT 1 FROM s b WHERE b.asset_identifier = s.asset_identifier AND b.token_id = s.token_id AND b.sender = s.recipient
        AND (b.block_height, b.event_id) < (s.block_height, s.event_id)) AS circular FROM s)
SELECT asset_identifier, count(*) AS sales, count(*) FILTER (WHERE circular) AS circular_sales, sum(price) / 1e6 AS volume,
       coalesce(sum(price) FILTER (WHERE circular), 0) / 1e6 AS circular_volume,
       coalesce(sum(price) FILTER (WHERE circular), 0) / nullif(sum(price), 0) AS circular_share FROM c GROUP BY 1
"""
